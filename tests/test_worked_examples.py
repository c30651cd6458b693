"""Tests for each report using small edge-case inputs and hand-calculated expected results."""

from datetime import date, timedelta

import pytest

from tests.examples import (
    CONSULT,
    DENTAL,
    DENTAL_CONSULT,
    FOOD,
    UNKNOWN_KEY,
    VACCINE,
    Example,
    make_account,
    make_journal_line,
    make_sale,
)

# Ten weeks ending Sunday 2025-06-15. The clinic is closed on Sundays, and the loads for 12 to 17 May are missing.
OPEN_DAYS = [
    str(date(2025, 4, 7) + timedelta(days=day))
    for day in range(70)
    if day % 7 < 6 and day // 7 != 5
]

YEAR_BOUNDARY_SALES = [
    make_sale(1, "2023-01-01", 5),
    make_sale(1, "2023-12-31", None),
    make_sale(1, "2025-01-01"),
    make_sale(2, "2023-06-01", 7),
    make_sale(2, "2024-12-31", -3),
    make_sale(3, "2022-12-31"),
    make_sale(None, "2023-06-01"),
]

LEDGER_EXAMPLES = {
    "account_monthly_balances": Example(
        [],
        [
            "journal_a 0110 2024-01-01 100 30 70",
            "journal_a 0110 2024-03-01 0 70 0",
            "journal_a 110 2024-01-01 5 0 5",
        ],
        {
            "journal_a": [
                make_journal_line(1, "2024-01-31", 100),
                make_journal_line(1, "2024-01-31", 100),
                make_journal_line(2, "2024-01-01", -30),
                make_journal_line(3, "2024-02-01", -1, "2024-02-02"),
                make_journal_line(3, "2024-03-01", -70),
                make_journal_line(4, None, 9),
                make_journal_line(5, "2024-01-05", 5, account_code="110"),
                make_journal_line(6, "2024-04-01", None),
            ]
        },
    ),
    "ledger_profit_and_loss": Example(
        [],
        [
            "journal_a 2023-12-01 100 40 0 60 60",
            "journal_a 2024-01-01 0 0 10 -10 -10",
            "journal_c 2024-02-01 25 0 0 25 25",
            "all 2023-12-01 100 40 0 60 60",
            "all 2024-01-01 0 0 10 -10 -10",
            "all 2024-02-01 25 0 0 25 15",
        ],
        {
            "journal_a": [
                make_journal_line(1, "2023-12-31", -100, account_type="REVENUE"),
                make_journal_line(2, "2023-12-01", 40, account_type="COST"),
                make_journal_line(3, "2024-01-01", 10, account_type="EXPENSE"),
                make_journal_line(4, "2024-01-01", 7, account_type=" COST"),
            ],
            "journal_c": [
                make_journal_line(1, "2024-02-29", -25, account_type="Revenue")
            ],
        },
    ),
    "receivables_aging": Example(
        [],
        ["journal_a 0 1 10", "journal_a 31 1 15", "journal_a 366 1 40"],
        {
            "journal_a": [
                make_journal_line(1, "2025-05-16", 10, invoice_no=1),
                make_journal_line(2, "2025-06-16", -10, invoice_no=1),
                make_journal_line(3, "2025-05-15", 20, invoice_no=2),
                make_journal_line(4, "2025-06-15", -5, invoice_no=2),
                make_journal_line(5, "2025-01-01", 30, invoice_no=3),
                make_journal_line(6, "2025-01-02", -30, invoice_no=3),
                make_journal_line(7, "2024-06-14", 40, invoice_no=4),
                make_journal_line(
                    8, "2024-06-14", 9, invoice_no=4, account_code="0200"
                ),
            ]
        },
    ),
    "unbalanced_journals": Example(
        [],
        ["journal_a 2 - 1 1 0", "journal_b 1 2024-01-03 1 0 4"],
        {
            "journal_a": [
                make_journal_line(1, "2024-01-02", 5),
                make_journal_line(1, "2024-01-02", 5),
                make_journal_line(2, "2024-01-02", -9, "2024-01-03"),
                make_journal_line(2, "2024-01-02", -5),
                make_journal_line(3, None, None, journal_id=2),
            ],
            "journal_b": [make_journal_line(1, "2024-01-03", 4)],
        },
    ),
    "journal_empty_columns": Example(
        [],
        [
            "journal_a note True 1 0 False",
            "journal_b note False 2 0 False",
            "journal_c note False 0 0 False",
            "journal_a status False 1 0 True",
            "journal_b status True 2 1 True",
            "journal_c status False 0 0 True",
        ],
        {
            "journal_a": [make_journal_line(1, None, 0)],
            "journal_b": [
                make_journal_line(1, None, 0, status=""),
                make_journal_line(2, None, 0),
            ],
        },
        where="column_name IN ('note', 'status')",
    ),
}

REVENUE = {
    "clinic_monthly_performance": Example(
        [
            make_sale(1, "2024-01-01", 10, DENTAL_CONSULT),
            make_sale(1, "2024-01-31", 5, CONSULT, visit_id=2),
            make_sale(None, "2024-01-31", 7, unit_cost=None, visit_id=None),
            make_sale(2, None, None, clinic_tk=UNKNOWN_KEY),
        ],
        ["1 2024-01-01 K1 3 2 1 22 13 15 10", "99 - - 1 1 1 0 0 0 0"],
    ),
    "revenue_rollup": Example(
        [
            make_sale(1, "2024-01-01", 10),
            make_sale(1, "2024-12-31", 5, clinic_tk=None),
            make_sale(2, None, 1),
        ],
        [
            "total - - - 3 2 16",
            "year 2024 - - 2 1 15",
            "year - - - 1 1 1",
            "practice 2024 1 - 2 1 15",
            "practice - 1 - 1 1 1",
            "clinic 2024 1 1 1 1 10",
            "clinic 2024 1 - 1 1 5",
            "clinic - 1 1 1 1 1",
        ],
    ),
    "revenue_year_over_year": Example(
        [
            make_sale(1, "2024-05-31", -4),
            make_sale(1, "2024-06-01", 10),
            make_sale(1, "2025-06-30", 15),
            make_sale(1, "2025-07-01", 99),
        ],
        ["1 2025-04-01 0 0 6 -", "1 2025-05-01 0 -4 10 -", "1 2025-06-01 15 10 15 0.5"],
        where="month_start >= '2025-04-01'",
    ),
    "sales_month_calendar": Example(
        [
            make_sale(1, "2024-01-31"),
            make_sale(2, "2024-01-31"),
            make_sale(1, "2024-03-01"),
            make_sale(1, "2024-04-01", clinic_tk=None),
        ],
        [
            "1 2024-01-01 2024-01-31 31 1 2",
            "1 2024-02-01 2024-02-29 29 0 0",
            "1 2024-03-01 2024-03-31 31 1 1",
        ],
    ),
    "top_products_by_clinic": Example(
        [
            *(make_sale(1, "2024-05-05", 10, product) for product in range(1, 13)),
            make_sale(1, "2024-12-31", -1, FOOD),
        ],
        ["1 2024 1 2 Consult 1 10", "1 2024 10 11 - 1 10"],
        where="position = 1 OR position >= 10",
    ),
    "customer_revenue_bridge": Example(
        [
            make_sale(1, "2023-12-31", 10),
            make_sale(1, "2024-01-01", 14),
            make_sale(2, "2023-05-05", 20),
            make_sale(3, "2024-05-05", 30),
            make_sale(None, "2023-05-05", 5),
            make_sale(None, "2024-05-05", 3),
            make_sale(2, "2025-01-01", 99),
        ],
        ["1 2023 0 30 0 0 5 35", "1 2024 35 30 20 4 -2 47"],
    ),
    "frequent_product_bundles": Example(
        [
            *(
                make_sale(1, None, product=product, visit_id=visit)
                for visit in range(5)
                for product in (2, 3, 3, 10)
            ),
            *(
                make_sale(1, None, product=1, visit_id=visit)
                for visit in (0, 1, 2, 3, 5, 6, 7, None)
            ),
        ],
        ["2,3 2 5 0.625", "2,10 2 5 0.625", "3,10 2 5 0.625", "2,3,10 3 5 0.625"],
    ),
}

AUDIT_EXAMPLES = {
    "clinic_load_gaps": Example(
        [make_sale(1, day, visit_id=visit) for day in OPEN_DAYS for visit in range(15)],
        ["1 2025-05-11 2025-05-18 8 81"],
    ),
    "revenue_overstatement": Example(
        [
            make_sale(1, "2024-01-05", 10, loaded="2024-01-06"),
            make_sale(1, "2024-01-05", 12),
            make_sale(1, "2024-01-05", 12),
            make_sale(1, "2024-01-05", 3, CONSULT),
            make_sale(1, "2024-01-05", 100, visit_id=2, loaded="2024-01-06"),
            make_sale(2, "2024-01-09", 1, sale_id=None),
            make_sale(2, "2024-01-09", 1, sale_id=None),
        ],
        ["1 2024-01-01 7 5 139 117 22"],
    ),
    "repeated_sale_ids": Example(
        [
            make_sale(1, None),
            make_sale(1, None),
            make_sale(2, None, visit_id=None, loaded="2025-06-02"),
            make_sale(1, None, sale_id=2),
            make_sale(1, None, sale_id=None),
            make_sale(1, None, sale_id=None),
        ],
        ["1 3 2 2 1 2"],
    ),
    "late_arrival_profile": Example(
        [
            *[make_sale(1, "2025-05-31")] * 97,
            make_sale(1, "2025-06-02"),
            make_sale(1, "2025-05-30"),
            make_sale(1, "2025-05-01"),
            make_sale(1, None),
        ],
        ["1 100 1 2 2 31"],
    ),
    "dropped_visit_lines": Example(
        [
            make_sale(1, "2024-01-01", practice_tk=UNKNOWN_KEY),
            make_sale(None, None, sale_id=2, patient_tk=UNKNOWN_KEY),
            make_sale(1, "2024-01-01", sale_id=3, clinic_tk=4),
            *[make_sale(1, "2024-01-01", sale_id=4, clinic_tk=UNKNOWN_KEY)] * 2,
        ],
        ["2 customer,date,patient", "3 practice", "4 clinic", "4 clinic"],
        columns="sale_id missing",
    ),
    "practice_attribution_gap": Example(
        [
            make_sale(1, "2024-01-01", 1),
            make_sale(UNKNOWN_KEY, "2024-01-01", 20),
            make_sale(1, "2024-01-01", 300, clinic_tk=3),
            make_sale(1, "2024-01-01", 4, practice_tk=None),
        ],
        ["1 321 20 300 4 5", "2 0 0 0 300 300", "- 4 0 4 0 0"],
    ),
    "clinic_ownership_history": Example(
        [
            make_sale(1, "2020-01-01"),
            make_sale(1, "2020-01-01", practice_tk=2),
            make_sale(1, "2020-06-01"),
            make_sale(1, "2021-01-01", practice_tk=2),
            make_sale(1, "2021-06-01", practice_tk=UNKNOWN_KEY),
            make_sale(1, "2025-06-15"),
            make_sale(1, "2025-06-16", practice_tk=2),
        ],
        [
            "1 1 1 2020-01-01 2020-12-31 3 True",
            "1 2 2 2021-01-01 2025-06-14 1 False",
            "1 3 1 2025-06-15 - 1 True",
        ],
    ),
    "warehouse_key_audit": Example(
        [
            make_sale(1, None),
            make_sale(None, None),
            make_sale(UNKNOWN_KEY, None),
            make_sale(UNKNOWN_KEY, None),
        ],
        [
            "f_sales customer_tk 4 1 2 1",
            "f_sales user_tk 4 0 0 0",
            "d_clinic practice_tk 4 1 0 0",
        ],
        where="column_name IN ('customer_tk', 'user_tk') OR table_name = 'd_clinic'",
    ),
}

CONSULT_EXAMPLES = {
    "keyword_products": Example(
        [
            make_sale(1, None, product=DENTAL_CONSULT),
            make_sale(1, None, product=DENTAL_CONSULT),
            make_sale(1, None, product=DENTAL),
        ],
        ["consult DENTAL consult 2", "dental DENTAL consult 2", "dental Dental 1"],
    ),
    "category_visits": Example(
        [
            make_sale(1, "2024-01-01", product=DENTAL_CONSULT),
            make_sale(1, "2024-01-01", product=CONSULT),
            make_sale(1, "2024-01-01"),
            *[make_sale(None, None, product=DENTAL)] * 2,
        ],
        ["consult 1 1 2024-01-01 2", "dental 1 1 2024-01-01 1", "dental 1 - - 2"],
    ),
    "clinician_follow_up_rate": Example(
        [
            make_sale(1, "2023-12-25", product=CONSULT),
            make_sale(1, "2024-01-08", product=CONSULT, user_tk=3),
            make_sale(2, "2023-03-01", product=CONSULT),
            make_sale(2, "2023-03-01", product=CONSULT, user_tk=2),
            make_sale(2, "2023-03-16", product=CONSULT, user_tk=None),
        ],
        ["1 2023 U1 2 1 0.5", "2 2023 U2 1 0 0"],
    ),
    "follow_up_threshold_sweep": Example(
        [
            make_sale(1, "2024-01-01", product=CONSULT),
            make_sale(1, "2024-01-15", product=CONSULT, sale_id=2),
            make_sale(None, None, product=CONSULT, sale_id=2),
            make_sale(1, "2024-01-30", product=DENTAL, sale_id=3),
        ],
        ["13 0 0", "14 2 0", "15 2 1", "60 2 1"],
        where="days_threshold IN (13, 14, 15, 60, 61)",
    ),
    "dental_conversion_by_clinic": Example(
        [
            make_sale(1, "2024-01-31", product=CONSULT),
            make_sale(1, "2024-02-14", product=DENTAL, clinic_tk=2),
            make_sale(1, "2024-01-30", product=CONSULT),
            make_sale(2, "2024-01-01", product=DENTAL_CONSULT),
            make_sale(2, "2024-01-02", product=CONSULT, clinic_tk=None),
        ],
        ["1 2024-01-01 3 2 0.6667 7", "- 2024-01-01 1 0 0 -"],
    ),
    "dental_revenue_attribution": Example(
        [
            make_sale(1, "2023-12-19", product=CONSULT),
            make_sale(1, "2023-12-20", product=CONSULT, user_tk=None),
            make_sale(1, "2023-12-20", product=CONSULT, user_tk=2),
            make_sale(1, "2024-01-03", 50, DENTAL),
            make_sale(1, "2024-01-04", 99, DENTAL),
            make_sale(2, "2024-05-05", 7, DENTAL_CONSULT, user_tk=None),
        ],
        ["2 2024 1 1 50", "- 2024 1 1 7"],
    ),
    "initial_consult_windows": Example(
        [
            make_sale(1, f"2024-01-{day:02}", product=CONSULT)
            for day in (1, 1, 11, 15, 16, 30, 31)
        ],
        [
            "1 2024-01-01 2024-01-15 2",
            "1 2024-01-16 2024-01-30 1",
            "1 2024-01-31 2024-01-31 0",
        ],
    ),
    "patient_care_episodes": Example(
        [
            *(
                make_sale(1, day, 10, CONSULT)
                for day in ("2024-01-01", "2024-01-15", "2024-01-29", "2024-02-13")
            ),
            make_sale(1, "2024-01-29", 5),
            make_sale(1, "2024-01-30", 99),
            make_sale(1, "2024-01-10", 99, patient_tk=2),
        ],
        ["1 1 2024-01-01 2024-01-29 3 35", "1 1 2024-02-13 2024-02-13 1 10"],
    ),
}

RETENTION_EXAMPLES = {
    "overdue_patients": Example(
        [
            make_sale(1, "2022-06-14", product=VACCINE),
            make_sale(None, "2025-03-01"),
            make_sale(1, "2025-06-16", product=VACCINE),
            make_sale(2, "2024-06-14", product=VACCINE, patient_tk=2),
            make_sale(3, "2024-06-15", product=VACCINE, patient_tk=3),
            make_sale(UNKNOWN_KEY, "2020-01-01", product=VACCINE, patient_tk=4),
            make_sale(5, "2021-06-15", product=VACCINE, patient_tk=5),
        ],
        [
            "1 A1 1 N1 1 2022-06-14 2023-06-14 732 3 2025-03-01",
            "2 A2 2 N2 1 2024-06-14 2025-06-14 1 1 2024-06-14",
            "5 A5 5 N5 1 2021-06-15 2022-06-15 1096 3 2021-06-15",
        ],
    ),
    "lost_customers": Example(YEAR_BOUNDARY_SALES, ["1 2023-12-31 2 5"]),
    "retained_customers": Example(YEAR_BOUNDARY_SALES, ["2 7 -3"]),
    "lapse_spells": Example(
        [
            make_sale(1, "2023-01-31"),
            make_sale(1, "2024-02-01"),
            make_sale(1, "2025-01-31"),
            make_sale(2, "2024-06-30"),
            make_sale(2, "2025-07-01"),
            make_sale(3, "2024-07-01"),
        ],
        ["1 2023-01-31 2024-02-01 12", "2 2024-06-30 - 12"],
    ),
    "lapse_period_summary": Example(
        [
            make_sale(1, "2017-08-01"),
            make_sale(1, "2019-08-01"),
            make_sale(2, "2018-07-31"),
            make_sale(2, "2019-07-31"),
            make_sale(3, "2017-07-31"),
        ],
        [
            "1 1. 01-Aug-2018 to 31-Jul-2019 2017-08-01 2018-07-31 2018-08-01 2019-07-31 2 1 0.5",
            "72 72. 01-Jul-2024 to 30-Jun-2025 2023-07-01 2024-06-30 2024-07-01 2025-06-30 0 0 -",
        ],
        where="period_no = 1 OR period_no >= 72",
    ),
    "lapsed_recall_list": Example(
        [
            make_sale(1, "2023-07-01", 5),
            make_sale(2, "2024-06-30", 2),
            make_sale(2, "2023-08-01", 3, patient_tk=2),
            make_sale(2, "2025-07-01"),
            make_sale(3, "2024-01-01"),
            make_sale(3, "2025-06-30"),
            make_sale(4, "2024-01-01"),
        ],
        ["1 C1 N1 1 2023-07-01 1 5 1", "2 C2 N2 1 2024-06-30 2 5 2"],
        {
            "d_customer": [
                make_account(1),
                make_account(2),
                make_account(3),
                make_account(4, active=0),
            ]
        },
    ),
    "lapsed_revenue_by_clinic": Example(
        [
            make_sale(1, "2024-06-30", 5),
            make_sale(2, "2024-06-01", 7),
            make_sale(2, "2025-06-30", clinic_tk=2),
        ],
        ["2024-07-01 1 2 12 1 5"],
    ),
    "aftercare_retention": Example(
        [
            make_sale(1, "2023-06-30", product=CONSULT),
            make_sale(1, "2023-07-14", product=CONSULT, sale_id=2),
            make_sale(1, "2025-06-30"),
            make_sale(2, "2024-06-30", product=DENTAL_CONSULT),
            make_sale(2, "2024-06-30"),
            make_sale(3, "2024-01-01"),
            make_sale(3, "2024-01-31"),
        ],
        [
            "2024-07-01 True False 1 0 0.5",
            "2024-07-01 False True 1 1 0.5",
            "2024-07-01 False False 1 1 1",
        ],
        where="anchor_month >= '2024-07-01'",
    ),
    "active_customer_counts": Example(
        [
            make_sale(1, "2018-07-01", clinic_tk=2),
            make_sale(1, "2020-01-31", 4),
            make_sale(1, "2020-01-01", 5, patient_tk=2),
            make_sale(2, "2018-06-30"),
            make_sale(2, "2019-12-01", user_tk=UNKNOWN_KEY),
            make_sale(2, "2020-01-01"),
            make_sale(2, "2020-01-02"),
        ],
        ["1 2020-01-01 2 1 2 9"],
    ),
    "trailing_customer_base": Example(
        [
            make_sale(1, "2018-07-31"),
            make_sale(1, "2018-08-01", patient_tk=2),
            make_sale(None, "2018-08-01", patient_tk=None),
            make_sale(2, "2018-06-30"),
            make_sale(3, "2025-12-01"),
        ],
        ["1 2020-01-01 1 2", "1 2020-02-01 1 1"],
    ),
    "customer_lifecycle_flows": Example(
        [
            make_sale(1, "2020-01-01"),
            make_sale(2, "2018-07-01"),
            make_sale(2, "2020-01-31"),
            make_sale(3, "2018-06-30"),
            make_sale(3, "2020-01-01"),
            make_sale(4, "2018-07-31"),
        ],
        ["2020-01-01 1 1 1 1 3", "2021-06-01 0 0 0 0 3", "2021-07-01 0 0 0 3 0"],
        where="month_start IN ('2020-01-01', '2021-06-01', '2021-07-01')",
    ),
    "cohort_retention": Example(
        [
            make_sale(1, "2023-12-31", 1),
            make_sale(1, "2024-01-01", 2),
            make_sale(1, "2024-01-31", 3),
            make_sale(2, "2023-12-01", 4),
        ],
        ["2023-12-01 0 2 2 1 5", "2023-12-01 1 2 1 0.5 5"],
    ),
    "return_time_curve": Example(
        [
            make_sale(1, "2025-06-01"),
            make_sale(1, "2025-06-03"),
            make_sale(1, "2025-06-13"),
            make_sale(2, "2025-06-05"),
            make_sale(2, "2025-06-16"),
        ],
        ["2 4 1 0.75", "10 2 1 0.375"],
    ),
}

CUSTOMER_EXAMPLES = {
    "customer_households": Example(
        [
            make_sale(2, None),
            make_sale(3, None),
            make_sale(3, None, patient_tk=UNKNOWN_KEY),
            make_sale(4, None, patient_tk=UNKNOWN_KEY),
        ],
        ["1 1 3", "2 1 3", "3 1 3", "4 4 1", "5 5 1"],
        {
            "d_customer": [
                make_account(key, customer_id=customer_id)
                for key, customer_id in enumerate(("X", "X", "", "", "x"), 1)
            ]
        },
    ),
    "household_lapses": Example(
        [
            make_sale(1, "2024-06-30"),
            make_sale(2, "2024-07-01"),
            make_sale(3, "2023-07-01", patient_tk=2),
            make_sale(4, "2023-06-30", patient_tk=2),
        ],
        ["1 1 2024-06-30 False", "3 3 2023-07-01 True"],
        columns="customer_tk household_tk last_date household_lapsed",
    ),
    "duplicate_customer_pairs": Example(
        [],
        ["1 2 1 0", "1 3 1 1", "2 3 1 1"],
        {
            "d_customer": [
                make_account(1, name=" Ana Lee"),
                make_account(2, name="ANA LEE"),
                make_account(3, name="Ána Lee", active=0),
                make_account(4, name="Aan Lee"),
                make_account(5, name="Ana Lee", clinic_tk=2),
                make_account(6, name=" "),
                make_account(7, name="A"),
            ]
        },
    ),
    "clinic_transfers": Example(
        [
            make_sale(1, "2024-01-01"),
            make_sale(1, "2024-01-01", clinic_tk=3),
            make_sale(1, "2024-01-02", clinic_tk=UNKNOWN_KEY),
            make_sale(1, "2024-01-03", clinic_tk=2),
            make_sale(1, "2024-01-04"),
            make_sale(1, "2025-01-01", clinic_tk=2),
            make_sale(1, "2025-01-02", clinic_tk=4),
        ],
        ["1 2 2 1 True", "2 1 1 1 True", "2 4 1 1 False"],
    ),
    "roster_growth": Example(
        [make_sale(1, None)] * 2,
        ["1 2020-01-01 2 1 2", "1 2020-03-01 1 0 3"],
        {
            "d_customer": [
                make_account(1, "2020-01-01"),
                make_account(2, "2020-01-31"),
                make_account(3, "2020-03-01"),
                make_account(4, None),
                make_account(5, "2020-02-01", active=2),
            ]
        },
    ),
    "customer_value_scores": Example(
        [
            make_sale(1, "2025-06-15", 1),
            make_sale(1, "2025-06-01", 1),
            make_sale(2, "2025-06-05", 50),
            make_sale(2, "2025-06-16"),
            make_sale(3, "2025-06-05", 9),
            make_sale(3, "2025-06-05", 9),
        ],
        ["1 0 2 2 4 4 1", "2 10 1 50 1 1 4", "3 10 1 18 1 1 2"],
    ),
}

EXAMPLES = (
    LEDGER_EXAMPLES
    | REVENUE
    | AUDIT_EXAMPLES
    | CONSULT_EXAMPLES
    | RETENTION_EXAMPLES
    | CUSTOMER_EXAMPLES
)


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_matches_expected_rows(spark, tmp_path, side_by_side, name):
    side_by_side(lambda name: EXAMPLES[name].check(spark, name, tmp_path / name))
