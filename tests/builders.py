"""Builders for small test datasets. All names, remarks and amounts are synthetic."""

import random
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from clinicmart.storage.commits import CommitLog

_KEY = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_DAY = pa.date32()
_AMOUNT = pa.decimal128(12, 2)
_MOMENT = pa.timestamp("us")

_JOURNAL_SCHEMA = {
    "journal_line_id": _KEY,
    "journal_id": _KEY,
    "journal_date": _DAY,
    "source_type": _TEXT,
    "invoice_no": _KEY,
    "account_code": _TEXT,
    "account_name": _TEXT,
    "account_type": _TEXT,
    "description": _TEXT,
    "amount": _AMOUNT,
    "synced_at": _MOMENT,
}

SCHEMAS = {
    "f_sales": {
        "sale_id": _KEY,
        "visit_id": _KEY,
        "practice_tk": _KEY,
        "clinic_tk": _KEY,
        "customer_tk": _KEY,
        "patient_tk": _KEY,
        "user_tk": _KEY,
        "product_tk": _KEY,
        "invoice_date_tk": _KEY,
        "unit_cost": _AMOUNT,
        "fixed_cost": _AMOUNT,
        "unit_sale": _AMOUNT,
        "fixed_sale": _AMOUNT,
        "loaded_at": _MOMENT,
    },
    "d_customer": {
        "customer_tk": _KEY,
        "customer_id": _TEXT,
        "name": _TEXT,
        "active": _INT,
        "created_tk": _KEY,
        "practice_tk": _KEY,
        "clinic_tk": _KEY,
        "remarks": _TEXT,
    },
    "d_patient": {"patient_tk": _KEY, "patient_id": _TEXT},
    "d_practice": {"practice_tk": _KEY, "practice_name": _TEXT},
    "d_clinic": {"clinic_tk": _KEY, "practice_tk": _KEY, "clinic_name": _TEXT},
    "d_user": {"user_tk": _KEY, "user_name": _TEXT, "clinician": _INT},
    "d_product": {"product_tk": _KEY, "product_name": _TEXT},
    "d_date": {
        "date_tk": _KEY,
        "date_field": _DAY,
        "year": _INT,
        "month": _INT,
        "month_desc": _TEXT,
        "month_short_desc": _TEXT,
    },
    "journal_a": {**_JOURNAL_SCHEMA, "note": _TEXT},
    "journal_b": {**_JOURNAL_SCHEMA, "status": _TEXT},
    "journal_c": dict(reversed(_JOURNAL_SCHEMA.items())),
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "  padded  ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "\\N",
    "null",
    "NULL",
    "#hash",
    "two\nlines",
    "ends\n",
    "\n",
    "windows\r\nlines",
    "lone\rreturn",
    "\r",
    "tab\there",
    "café 🐾",
    "\ufeffmark",
    "nul\x00inside",
    "long " * 3_000,
)

_PRODUCT_NAMES = (
    "Consultation",
    "Repeat CONSULT",
    "teleconsult",
    "Dental Consult",
    "DENTAL scale",
    "Accidental injury",
    "Ｄｅｎｔａｌ pack",
    "Vaccine",
    "Vaccine",
    " Dry food 100%_\\ ",
    "",
    None,
)
_CUSTOMER_NAMES = (
    "Ana Lee",
    " ANA LEE ",
    "Anna Lee",
    "Ana Le",
    "Ana Lee\t",
    "Ána Lee",
    "Ana  Lee",
    "naA Lee",
    "Bo",
    "B",
    "b🐾",
    "🐾",
    "aaaa",
    "aaa",
    "",
    "  ",
    None,
)


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame by casting values to the schema, so a date can be given as ``"2023-01-31"``."""
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    string_arrays = [
        pa.array([None if value is None else str(value) for value in values], _TEXT)
        for values in columns
    ]
    df = spark.createDataFrame(
        pa.table(string_arrays, names=[name for name, _ in fields])
    )
    return df.selectExpr(
        *(f"CAST({name} AS {data_type}) AS {name}" for name, data_type in fields)
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def write_tables(
    output_dir: Path, tables: Mapping[str, list[dict]], files: int = 1
) -> str:
    """Write warehouse tables as Parquet. Columns missing from a row are null."""
    for name, rows in tables.items():
        (output_dir / f"{name}.parquet").mkdir(parents=True)
        num_files = files if name == "f_sales" else 1
        for file_index in range(num_files):
            table = pa.Table.from_pylist(
                rows[file_index::num_files], pa.schema(SCHEMAS[name])
            )
            pq.write_table(
                table, output_dir / f"{name}.parquet" / f"part-{file_index}.parquet"
            )
    return str(output_dir)


def write_empty_warehouse(output_dir: Path) -> str:
    return write_tables(output_dir, dict.fromkeys(SCHEMAS, []))


def write_edge_case_warehouse(output_dir: Path, seed: int = 7) -> str:
    """Write a warehouse with only the production guarantees: unique dimension keys and non-null arrival times."""
    rng = random.Random(seed)
    dates = _generate_boundary_dates(rng)
    tables = {
        **_generate_dimensions(rng, dates),
        "f_sales": _generate_sales(rng, dates),
        **{
            name: _generate_ledger(rng, dates)
            for name in ("journal_a", "journal_b", "journal_c")
        },
    }
    return write_tables(output_dir, tables, files=4)


def _maybe_null(
    rng: random.Random, value: object, null_probability: float = 0.06
) -> object:
    return None if rng.random() < null_probability else value


def _random_key(rng: random.Random, num_keys: int) -> int | None:
    """Return a random key below ``num_keys``, or occasionally a null or orphaned key."""
    return _maybe_null(
        rng,
        rng.randrange(num_keys) if rng.random() < 0.96 else rng.choice((-5, 2**40)),
        0.04,
    )


def _random_amount(rng: random.Random) -> Decimal | None:
    return _maybe_null(
        rng,
        Decimal(rng.choice((0, 0, 1_000, 1_000, -1_000, rng.randrange(-5_000, 90_000))))
        / 100,
    )


def _generate_boundary_dates(rng: random.Random) -> list[date]:
    """Generate dates at business rule boundaries: around month ends, and 14 and 15 days after each month start."""
    month_starts = [
        date(year, month, 1) for year in range(2017, 2027) for month in range(1, 13)
    ][:-9]
    dates = [
        month_start + timedelta(days=offset)
        for month_start in month_starts
        for offset in (-1, 0, 14, 15)
    ]
    rng.shuffle(dates)
    return dates


def _generate_dimensions(
    rng: random.Random, dates: list[date]
) -> dict[str, list[dict]]:
    def build_dimension(table: str, values: Iterable[tuple]) -> tuple[str, list[dict]]:
        return table, [
            dict(zip(SCHEMAS[table], (key, *row))) for key, row in enumerate(values)
        ]

    customers = (
        (
            rng.choice(
                (None, "", "c1", "C1", "C1 ", *(f"C{index}" for index in range(150)))
            ),
            rng.choice(_CUSTOMER_NAMES),
            rng.choice((1, 1, 1, 1, 1, 1, 0, 2, None)),
            _random_key(rng, len(dates)),
            _random_key(rng, 3),
            _random_key(rng, 3),
            EDGE_CASE_TEXTS[index % len(EDGE_CASE_TEXTS)],
        )
        for index in range(120)
    )
    calendar = [
        (
            (day, day.year, day.month, f"{day:%B}", f"{day:%b}")
            if rng.random() < 0.98
            else ()
        )
        for day in dates
    ]
    return dict(
        [
            build_dimension("d_customer", customers),
            build_dimension(
                "d_patient",
                ((_maybe_null(rng, f"P{index % 150}"),) for index in range(200)),
            ),
            build_dimension(
                "d_practice", [("North",), ("North",), (None,), ("Without clinics",)]
            ),
            build_dimension(
                "d_clinic",
                [
                    (0, "A"),
                    (0, "A"),
                    (1, None),
                    (2, "D"),
                    (1, "E"),
                    (None, "F"),
                    (77, "Sold"),
                ],
            ),
            build_dimension(
                "d_user",
                [
                    ("Vet", 1),
                    ("Vet", 1),
                    (None, 1),
                    ("Nurse", 0),
                    ("Locum", None),
                    ("Other", 2),
                ],
            ),
            build_dimension("d_product", ((name,) for name in _PRODUCT_NAMES)),
            build_dimension("d_date", calendar),
        ]
    )


def _random_arrival_time(rng: random.Random, event_date: date) -> datetime:
    delay_days = rng.choice((1, 1, 1, 1, 1, 0, 2, -30, rng.randrange(600)))
    return datetime.combine(
        event_date + timedelta(days=delay_days),
        rng.choice((time.min, time(3, 0, 0, 120), time.max)),
    )


def _add_duplicates_and_versions(
    rng: random.Random, rows: list[dict], arrival_col: str, amount_col: str
) -> list[dict]:
    """Add exact duplicates, later versions, and conflicting rows with the same arrival time."""
    sampled_rows = rng.sample(rows, len(rows) // 10)
    later_versions = [
        {
            **row,
            amount_col: _random_amount(rng),
            arrival_col: row[arrival_col] + timedelta(days=rng.randrange(700)),
        }
        for row in sampled_rows
    ]
    tied_versions = [
        {**row, amount_col: _random_amount(rng)}
        for row in rng.sample(rows, len(rows) // 30)
    ]
    rows = (
        rows
        + later_versions
        + tied_versions
        + rng.sample(rows + later_versions, len(rows) // 10)
        + [rows[0]] * 60
    )
    rng.shuffle(rows)
    return rows


def _generate_sales(rng: random.Random, dates: list[date]) -> list[dict]:
    rows = []
    for visit_id in range(900):
        customer_key = 0 if visit_id % 3 == 0 else _random_key(rng, 110)
        patient_key = _random_key(rng, 200) if rng.random() < 0.12 else customer_key
        date_key = rng.randrange(len(dates))
        clinic_key = _random_key(rng, 7)
        if clinic_key == 4 and dates[date_key].year in (2020, 2021):
            continue  # Simulate two years of missing loads for this clinic.
        loaded_at = _random_arrival_time(rng, dates[date_key])
        for _ in range(rng.choice((1, 1, 2, 3, 6))):
            sale_id = rng.choice(
                (
                    1_000 * visit_id,
                    1_000 * visit_id + len(rows) % 7,
                    1_000 * rng.randrange(-9, 900),
                )
            )
            keys = (
                _maybe_null(rng, sale_id),
                _maybe_null(rng, visit_id),
                _random_key(rng, 4),
                clinic_key,
                customer_key,
                patient_key,
                _random_key(rng, 6),
            )
            amounts = (_random_amount(rng) for _ in range(4))
            values = (
                *keys,
                _random_key(rng, len(_PRODUCT_NAMES)),
                _maybe_null(rng, date_key, 0.03),
                *amounts,
                loaded_at,
            )
            rows.append(dict(zip(SCHEMAS["f_sales"], values)))
    rows[0].update(sale_id=0, product_tk=0)
    return _add_duplicates_and_versions(rng, rows, "loaded_at", "unit_sale")


def _generate_ledger(rng: random.Random, dates: list[date]) -> list[dict]:
    rows = []
    for journal_id in range(150):
        journal_date = rng.choice(dates)
        amount = _random_amount(rng)
        for sign in (1, -1):
            rows.append(
                {
                    "journal_line_id": 900 * len(rows),
                    "journal_id": journal_id,
                    "journal_date": _maybe_null(rng, journal_date),
                    "source_type": "INVOICE",
                    "invoice_no": _maybe_null(rng, rng.randrange(1_000)),
                    "account_code": rng.choice(
                        ("0110", "0110", "110", "4-100", "4100", " ", "", None)
                    ),
                    "account_name": "Account",
                    "account_type": rng.choice(
                        (
                            "REVENUE",
                            "Revenue",
                            "revenue ",
                            "Cost",
                            "EXPENSE",
                            "ASSET",
                            None,
                        )
                    ),
                    "description": rng.choice(EDGE_CASE_TEXTS),
                    "amount": amount and sign * amount,
                    "synced_at": _random_arrival_time(rng, journal_date),
                    "status": rng.choice(("POSTED", None)),
                }
            )
    reclassified_rows = [
        {
            **row,
            "account_code": "9",
            "synced_at": row["synced_at"] + timedelta(days=400),
        }
        for row in rows[::25]
    ]
    return _add_duplicates_and_versions(
        rng, rows + reclassified_rows, "synced_at", "amount"
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before_commit(number: int) -> Iterator[None]:
    """Simulate a crash on the ``number``-th commit, after writing the data but before writing the commit record."""
    original_commit = CommitLog.commit
    call_counter = count(1)

    def commit_or_crash(log: CommitLog, record: dict) -> None:
        if next(call_counter) == number:
            raise SimulatedCrash
        original_commit(log, record)

    with patch.object(CommitLog, "commit", commit_or_crash):
        yield
