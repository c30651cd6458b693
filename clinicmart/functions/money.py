"""Line totals and monetary aggregates. Amounts stay decimal throughout, so totals are exact."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(23,2)"


def line_sale() -> Column:
    """Return a line's billed amount (price plus fee), or null if either is null."""
    return F.col("unit_sale") + F.col("fixed_sale")


def line_cost() -> Column:
    """Return a line's cost to the clinic (unit plus fixed cost), or null if either is null."""
    return F.col("unit_cost") + F.col("fixed_cost")


def to_money(amount: Column | str) -> Column:
    """Cast an amount to the decimal type used in reports, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TYPE)


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum the non-null amounts, optionally only for rows matching ``where``. Return 0 if there are none."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return to_money(F.sum(amount if where is None else F.when(where, amount)))


def revenue(where: Column | None = None) -> Column:
    """Sum the billed amounts in a group, net of refunds. Lines with a null amount are ignored."""
    return total(line_sale(), where)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null when ``denominator`` is 0."""
    numerator, denominator = (
        F.col(value) if isinstance(value, str) else value
        for value in (numerator, denominator)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
