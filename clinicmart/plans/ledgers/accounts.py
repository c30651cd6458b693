"""Financial reports based on the latest synced version of each journal line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicmart.defaults import LEDGERS
from clinicmart.functions.arguments import DateLike, resolve_as_of_date
from clinicmart.functions.money import to_money, total
from clinicmart.sources.base import SourceLike
from clinicmart.sources.ledgers import read_current_journal_lines

ALL_LEDGERS = "all"

# Lower bound, in days, of each aging bucket for unpaid invoices.
_AGING_BUCKETS = (0, 31, 61, 91, 366)


def _read_posted_lines(
    spark: SparkSession, source: SourceLike, ledgers: Sequence[str]
) -> DataFrame:
    """Read the current journal lines with a non-null amount and date, and add ``month_start``."""
    return (
        read_current_journal_lines(spark, source, ledgers)
        .filter(F.col("journal_date").isNotNull() & F.col("amount").isNotNull())
        .withColumn("month_start", F.trunc("journal_date", "month"))
    )


def account_monthly_balances(
    spark: SparkSession, source: SourceLike, *, ledgers: Sequence[str] = LEDGERS
) -> DataFrame:
    """Compute each ledger's monthly trial balance: the debits, credits and closing balance of every account."""
    amount = F.col("amount")
    account_window = Window.partitionBy("ledger", "account_code").orderBy("month_start")
    return (
        _read_posted_lines(spark, source, ledgers)
        .groupBy("ledger", "account_code", "month_start")
        .agg(
            total(amount, amount > 0).alias("debits"),
            total(-amount, amount < 0).alias("credits"),
        )
        .withColumn(
            "closing_balance",
            to_money(F.sum(F.col("debits") - F.col("credits")).over(account_window)),
        )
    )


def ledger_profit_and_loss(
    spark: SparkSession, source: SourceLike, *, ledgers: Sequence[str] = LEDGERS
) -> DataFrame:
    """Compute monthly profit and loss per ledger, plus a consolidated total under the name ``all``."""
    amount = F.col("amount")
    account_type = F.upper("account_type")
    agg_exprs = {
        "income": total(-amount, account_type == "REVENUE"),
        "direct_costs": total(amount, account_type == "COST"),
        "expenses": total(amount, account_type == "EXPENSE"),
    }
    ytd_window = Window.partitionBy("ledger", F.year("month_start")).orderBy(
        "month_start"
    )
    return (
        _read_posted_lines(spark, source, ledgers)
        .filter(account_type.isin("REVENUE", "COST", "EXPENSE"))
        .groupBy("ledger", "month_start")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumn("ledger", F.explode(F.array("ledger", F.lit(ALL_LEDGERS))))
        .groupBy("ledger", "month_start")
        .agg(*(total(name).alias(name) for name in agg_exprs))
        .withColumn(
            "profit",
            to_money(F.col("income") - F.col("direct_costs") - F.col("expenses")),
        )
        .withColumn("profit_to_date", to_money(F.sum("profit").over(ytd_window)))
    )


def unbalanced_journals(
    spark: SparkSession, source: SourceLike, *, ledgers: Sequence[str] = LEDGERS
) -> DataFrame:
    """Find journals whose lines do not sum to zero or have a null amount, which indicates an incomplete sync."""
    return (
        read_current_journal_lines(spark, source, ledgers)
        .groupBy("ledger", "journal_id")
        .agg(
            F.min("journal_date").alias("first_date"),
            F.count("*").alias("line_count"),
            F.count_if(F.col("amount").isNull()).alias("missing_amounts"),
            total("amount").alias("imbalance"),
        )
        .filter((F.col("imbalance") != 0) | (F.col("missing_amounts") > 0))
    )


def receivables_aging(
    spark: SparkSession,
    source: SourceLike,
    *,
    ledgers: Sequence[str] = LEDGERS,
    account_code: str = "0110",
    as_of: DateLike | None = None,
) -> DataFrame:
    """Sum outstanding receivables per ledger and aging bucket: up to 30, 60, 90 and 365 days, and older.

    An invoice is unpaid if its lines on the receivables account, up to the as-of date, have a positive sum.
    Its age is measured from the earliest of those lines, and ``age_from_days`` is the lower bound of its bucket.
    """
    as_of_date = resolve_as_of_date(as_of)
    age_days = F.datediff(F.lit(as_of_date), "invoiced")
    bucket = F.greatest(
        *(
            F.when(age_days >= lower_bound, lower_bound)
            for lower_bound in _AGING_BUCKETS
        )
    )
    return (
        read_current_journal_lines(spark, source, ledgers)
        .filter(
            (F.col("account_code") == account_code) & F.col("invoice_no").isNotNull()
        )
        .filter(F.col("journal_date") <= as_of_date)
        .groupBy("ledger", "invoice_no")
        .agg(F.min("journal_date").alias("invoiced"), total("amount").alias("owed"))
        .filter(F.col("owed") > 0)
        .groupBy("ledger", bucket.alias("age_from_days"))
        .agg(F.count("*").alias("invoices"), total("owed").alias("owed"))
    )
