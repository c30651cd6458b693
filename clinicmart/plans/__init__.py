"""Batch jobs, grouped by subject area.

Each is called as ``job(spark, source, **parameters)`` and returns a DataFrame. ``source`` is a folder of Parquet
tables, a mapping of DataFrames or any ``Source``, such as a database.
"""

from clinicmart.plans.audits.keys import (
    dropped_visit_lines,
    practice_attribution_gap,
    warehouse_key_audit,
)
from clinicmart.plans.audits.loads import (
    approx_heavy_keys,
    clinic_load_gaps,
    late_arrival_profile,
    repeated_sale_ids,
    revenue_overstatement,
)
from clinicmart.plans.audits.ownership import clinic_ownership_history
from clinicmart.plans.consults.categories import category_visits, keyword_products
from clinicmart.plans.consults.dental import (
    dental_after_consult,
    dental_conversion_by_clinic,
    dental_revenue_attribution,
)
from clinicmart.plans.consults.episodes import (
    initial_consult_windows,
    patient_care_episodes,
)
from clinicmart.plans.consults.follow_ups import (
    clinician_follow_up_rate,
    consult_gaps,
    follow_up_consults,
    follow_up_threshold_sweep,
)
from clinicmart.plans.customers.clinics import clinic_transfers, roster_growth
from clinicmart.plans.customers.identity import (
    customer_households,
    duplicate_customer_pairs,
    household_lapses,
)
from clinicmart.plans.customers.value import customer_value_scores
from clinicmart.plans.extracts.custom import (
    customer_history_sample,
    warehouse_query_extract,
)
from clinicmart.plans.extracts.export import roster_file_export
from clinicmart.plans.extracts.views import (
    customer_roster,
    sales_enriched,
    visit_lines,
    visit_lines_in_date_range,
)
from clinicmart.plans.ledgers.accounts import (
    account_monthly_balances,
    ledger_profit_and_loss,
    receivables_aging,
    unbalanced_journals,
)
from clinicmart.plans.ledgers.journals import (
    journal_empty_columns,
    journals_limited,
    journals_union,
)
from clinicmart.plans.ledgers.reconciliation import ledger_sales_reconciliation
from clinicmart.plans.refresh.full import full_refresh, limited_refresh
from clinicmart.plans.refresh.incremental import (
    incremental_lapse_refresh,
    incremental_sales_refresh,
)
from clinicmart.plans.refresh.upserts import (
    journal_sync_upsert,
    sales_correction_upsert,
)
from clinicmart.plans.retention.activity import (
    active_customer_counts,
    active_customers,
    approx_trailing_customers,
    customer_lifecycle_flows,
    trailing_customer_base,
)
from clinicmart.plans.retention.aftercare import aftercare_retention
from clinicmart.plans.retention.cohorts import (
    cohort_retention,
    customer_revenue_bridge,
    lost_customers,
    retained_customers,
    return_time_curve,
)
from clinicmart.plans.retention.lapses import (
    lapse_period_summary,
    lapse_spells,
    lapsed_clients,
    lapsed_recall_list,
    lapsed_revenue_by_clinic,
)
from clinicmart.plans.retention.reminders import overdue_patients
from clinicmart.plans.revenue.clinics import (
    approx_visit_value_quantiles,
    clinic_monthly_performance,
    revenue_rollup,
    revenue_year_over_year,
    sales_month_calendar,
)
from clinicmart.plans.revenue.products import (
    frequent_product_bundles,
    top_products_by_clinic,
)

__all__ = [
    "account_monthly_balances",
    "active_customer_counts",
    "active_customers",
    "aftercare_retention",
    "approx_heavy_keys",
    "approx_trailing_customers",
    "approx_visit_value_quantiles",
    "category_visits",
    "clinic_load_gaps",
    "clinic_monthly_performance",
    "clinic_ownership_history",
    "clinic_transfers",
    "clinician_follow_up_rate",
    "cohort_retention",
    "consult_gaps",
    "customer_history_sample",
    "customer_households",
    "customer_lifecycle_flows",
    "customer_revenue_bridge",
    "customer_roster",
    "customer_value_scores",
    "dental_after_consult",
    "dental_conversion_by_clinic",
    "dental_revenue_attribution",
    "dropped_visit_lines",
    "duplicate_customer_pairs",
    "follow_up_consults",
    "follow_up_threshold_sweep",
    "frequent_product_bundles",
    "full_refresh",
    "household_lapses",
    "incremental_lapse_refresh",
    "incremental_sales_refresh",
    "initial_consult_windows",
    "journal_empty_columns",
    "journal_sync_upsert",
    "journals_limited",
    "journals_union",
    "keyword_products",
    "lapse_period_summary",
    "lapse_spells",
    "lapsed_clients",
    "lapsed_recall_list",
    "lapsed_revenue_by_clinic",
    "late_arrival_profile",
    "ledger_profit_and_loss",
    "ledger_sales_reconciliation",
    "limited_refresh",
    "lost_customers",
    "overdue_patients",
    "patient_care_episodes",
    "practice_attribution_gap",
    "receivables_aging",
    "repeated_sale_ids",
    "retained_customers",
    "return_time_curve",
    "revenue_overstatement",
    "revenue_rollup",
    "revenue_year_over_year",
    "roster_file_export",
    "roster_growth",
    "sales_correction_upsert",
    "sales_enriched",
    "sales_month_calendar",
    "top_products_by_clinic",
    "trailing_customer_base",
    "unbalanced_journals",
    "visit_lines",
    "visit_lines_in_date_range",
    "warehouse_key_audit",
    "warehouse_query_extract",
]
