"""Split an incrementally loaded table into batches by arrival time."""

from collections.abc import Collection, Iterable, Iterator, Sequence
from datetime import date
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicmart.functions.arguments import DateLike, parse_date

_MAX_TIME_RANGES = 50


def to_timestamp_literal(value: date | str) -> Column:
    """Return a ``timestamp_ntz`` literal, independent of the session time zone. A date maps to the start of that day."""
    return F.lit(str(value)).cast("timestamp_ntz")


def normalize_cutoffs(cutoffs: Sequence[DateLike]) -> list[date]:
    return sorted({parse_date(cutoff, "cutoff") for cutoff in cutoffs})


def filter_by_arrival_time(
    df: DataFrame,
    arrival_col: str,
    since: date | str | None = None,
    before: date | str | None = None,
) -> DataFrame:
    """Return the rows that arrived at or after ``since`` and before ``before``. Both bounds are optional."""
    if since is not None:
        df = df.filter(F.col(arrival_col) >= to_timestamp_literal(since))
    if before is not None:
        df = df.filter(F.col(arrival_col) < to_timestamp_literal(before))
    return df


def build_arrival_day_filter(
    arrival_col: str, days: Collection[str], all_days: Iterable[str]
) -> Column:
    """Build a predicate matching rows that arrived on the ISO dates in ``days``. ``all_days`` lists every arrival date.

    The predicate also includes a few timestamp ranges, which can be pushed down to a database or file scan.
    """
    if not days:
        return F.lit(False)
    day_ranges = [
        list(group)
        for is_selected, group in groupby(sorted(all_days), days.__contains__)
        if is_selected
    ]
    range_predicate = " OR ".join(
        f"{arrival_col} >= TIMESTAMP_NTZ '{min(day_range)}' AND {arrival_col} < TIMESTAMP_NTZ '{max(day_range)}' + INTERVAL 1 DAY"
        for day_range in (day_ranges if len(day_ranges) <= _MAX_TIME_RANGES else [days])
    )
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return F.expr(
        f"({range_predicate}) AND CAST({arrival_col} AS DATE) IN ({date_literals})"
    )


def split_into_batches(
    df: DataFrame, arrival_col: str, cutoffs: Sequence[DateLike], since: DateLike | None
) -> Iterator[DataFrame]:
    """Yield the rows that arrived on or after ``since`` as one batch per cutoff, plus a final batch for the rest."""
    start_date = None if since is None else parse_date(since, "since")
    boundaries = [
        cutoff
        for cutoff in normalize_cutoffs(cutoffs)
        if start_date is None or cutoff > start_date
    ]
    for lower, upper in pairwise([start_date, *boundaries, None]):
        yield filter_by_arrival_time(df, arrival_col, lower, upper)
