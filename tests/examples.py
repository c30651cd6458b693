"""Helpers for defining test cases with hand-computed results. All names and amounts are synthetic."""

from dataclasses import dataclass, field
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql import SparkSession

from clinicmart import plans
from tests.builders import SCHEMAS, write_tables
from tests.compare import to_tuples

FOOD, CONSULT, DENTAL, DENTAL_CONSULT, VACCINE = range(1, 6)
UNKNOWN_KEY = 99

_PRODUCTS = ("Food", "Consult", "Dental", "DENTAL consult", "Vaccine")


def to_date_key(iso_date: str | None) -> int | None:
    return iso_date and date.fromisoformat(iso_date).toordinal()


def make_sale(
    customer_key: int | None,
    invoice_date: str | None,
    amount: int | None = 10,
    product: int | None = FOOD,
    **overrides,
) -> dict:
    """Build a sale line. The remaining keys and the unit cost default to 1."""
    loaded_at = datetime.fromisoformat(overrides.pop("loaded", "2025-06-01"))
    default_keys = dict.fromkeys(
        ("sale_id", "visit_id", "practice_tk", "clinic_tk", "patient_tk", "user_tk"), 1
    )
    amounts = {"unit_sale": amount, "fixed_sale": 0, "unit_cost": 1, "fixed_cost": 0}
    sale_fields = {
        "customer_tk": customer_key,
        "invoice_date_tk": to_date_key(invoice_date),
        "product_tk": product,
        "loaded_at": loaded_at,
    }
    return {**default_keys, **amounts, **sale_fields, **overrides}


def make_account(
    customer_key: int, created_date: str | None = "2015-01-01", **overrides
) -> dict:
    """Build a customer row, by default an active account at clinic 1."""
    defaults = {
        "customer_id": f"C{customer_key}",
        "name": f"N{customer_key}",
        "active": 1,
        "practice_tk": 1,
        "clinic_tk": 1,
    }
    return {
        **defaults,
        "customer_tk": customer_key,
        "created_tk": to_date_key(created_date),
        **overrides,
    }


def make_journal_line(
    line_id: int,
    posting_date: str | None,
    amount: int | None,
    sync_time: str = "2025-06-01",
    **overrides,
) -> dict:
    """Build a journal line, by default in journal 1 on the receivables account."""
    time_fields = {
        "journal_date": posting_date and date.fromisoformat(posting_date),
        "synced_at": datetime.fromisoformat(sync_time),
    }
    return {
        "journal_line_id": line_id,
        "journal_id": 1,
        "account_code": "0110",
        "amount": amount,
        **time_fields,
        **overrides,
    }


@dataclass(frozen=True)
class Example:
    """Input sale lines and a job's expected output: one string per row, with ``-`` for null.

    Clinics 1 and 2 belong to practice 1, clinic 3 to practice 2, and clinic 4 has no practice. Users 1 and 2 are
    clinicians. Customers and patients 1 to 6 exist unless overridden in ``tables``.
    """

    sales: list[dict]
    rows: list[str]
    tables: dict[str, list[dict]] = field(default_factory=dict)
    where: str = "true"
    columns: str = "*"

    def check(self, spark: SparkSession, job_name: str, data_dir: Path) -> None:
        result_df = getattr(plans, job_name)(
            spark, write_tables(data_dir, self._warehouse())
        )
        actual_rows = to_tuples(
            result_df.filter(self.where).select(*self.columns.split())
        )
        formatted_rows = sorted(
            " ".join(map(_format_value, row)) for row in actual_rows
        )
        assert formatted_rows == sorted(self.rows), formatted_rows

    def _warehouse(self) -> dict[str, list[dict]]:
        def build_dimension(table: str, *values: tuple) -> dict[str, list[dict]]:
            return {
                table: [
                    dict(zip(SCHEMAS[table], (key, *row)))
                    for key, row in enumerate(values, start=1)
                ]
            }

        tables = {
            **dict.fromkeys(SCHEMAS, []),
            **build_dimension("d_practice", ("P1",), ("P2",)),
            **build_dimension(
                "d_clinic", (1, "K1"), (1, "K2"), (2, "K3"), (None, "K4")
            ),
            **build_dimension("d_user", ("U1", 1), ("U2", 1), ("U3", 0)),
            **build_dimension("d_product", *zip(_PRODUCTS)),
            **build_dimension("d_patient", *((f"A{key}",) for key in range(1, 7))),
            "d_customer": [make_account(key) for key in range(1, 7)],
            "f_sales": self.sales,
            **self.tables,
        }
        date_keys = {row["invoice_date_tk"] for row in self.sales} | {
            row["created_tk"] for row in tables["d_customer"]
        }
        return {
            **tables,
            "d_date": [
                {"date_tk": key, "date_field": date.fromordinal(key)}
                for key in date_keys - {None}
            ],
        }


def _format_value(value: object) -> str:
    if isinstance(value, Decimal | float):
        return f"{float(value):.4g}"
    return "-" if value is None else str(value)
