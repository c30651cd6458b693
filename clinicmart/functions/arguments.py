"""Argument validation that fails fast, before any Spark job starts."""

import os
from datetime import date, datetime
from numbers import Integral

from pyspark.sql import DataFrame

from clinicmart.defaults import AS_OF_ENV_VAR

DateLike = date | datetime | str

# Accepted in addition to ISO 8601. Formats such as 01/07/2023 are excluded because day and month are ambiguous.
_DATE_FORMATS = (
    "%Y/%m/%d",
    "%Y-%m-%d",
    "%d-%b-%Y",
    "%d %b %Y",
    "%d %B %Y",
    "%b %d, %Y",
    "%B %d, %Y",
)


def validate_integer(value: object, name: str, minimum: int = 0) -> int:
    """Return ``value`` if it is an integer of at least ``minimum``; otherwise raise ``ValueError``."""
    if isinstance(value, bool) or not isinstance(value, Integral) or value < minimum:
        raise ValueError(
            f"{name} must be a whole number of at least {minimum}, got {value!r}"
        )
    return int(value)


def validate_row_limit(limit: object) -> int | None:
    """Validate and return a row limit. ``None`` means unlimited and 0 means no rows."""
    return None if limit is None else validate_integer(limit, "limit")


def validate_proportion(value: float, name: str) -> float:
    """Return ``value`` if it is between 0 and 1 inclusive; otherwise raise ``ValueError``."""
    if not 0 <= value <= 1:
        raise ValueError(f"{name} must lie from 0 to 1, got {value!r}")
    return value


def parse_date(value: DateLike, name: str) -> date:
    """Convert a date, datetime or string to a date, or raise ``ValueError`` naming the invalid argument."""
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    if isinstance(value, str):
        text = value.strip()
        for date_format in (None, *_DATE_FORMATS):
            try:
                return (
                    datetime.strptime(text, date_format)
                    if date_format
                    else datetime.fromisoformat(text)
                ).date()
            except ValueError:
                continue
    raise ValueError(f"{name} is not a date: {value!r}")


def resolve_as_of_date(as_of: DateLike | None) -> date:
    """Return ``as_of`` as a date, falling back to ``CLINICMART_AS_OF`` and then to the current date."""
    if as_of is not None:
        return parse_date(as_of, "as_of")
    return parse_date(os.environ.get(AS_OF_ENV_VAR) or date.today(), AS_OF_ENV_VAR)


def require_columns(df: DataFrame, *columns: str) -> None:
    """Raise ``ValueError`` listing any of ``columns`` that are missing from ``df``."""
    existing = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in existing]
    if missing:
        raise ValueError(f"the input lacks the columns {', '.join(missing)}")
