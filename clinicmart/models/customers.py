"""Twelve-month lapse risk and spend forecasts for active customers.

Both models train on point-in-time *snapshots*: customer features as of the start of an earlier month, labelled with the
outcomes of the following year. Every training label window ends before the cut-off, which prevents data leakage.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicmart.defaults import LAPSE_MONTHS, MODEL_CUTOFF
from clinicmart.functions.arguments import DateLike, parse_date
from clinicmart.functions.dates import date_to_month_index, month_index, month_start
from clinicmart.functions.money import revenue, total
from clinicmart.models.regression import (
    fit_expected_amount,
    fit_probability,
    safe_log1p,
)
from clinicmart.operators.joins import lookup_join
from clinicmart.sources.base import SourceLike
from clinicmart.sources.warehouse import Warehouse
from clinicmart.storage.scratch import materialize

# Months between training snapshots, which run from a year before the cut-off back to the start of the history.
_SNAPSHOT_MONTHS = 6


def _build_snapshots(lines: DataFrame, cutoff: DateLike) -> DataFrame:
    """Build one row per snapshot ``lag`` (0 at the cut-off) and customer with a purchase in the preceding year."""
    months_back = date_to_month_index(parse_date(cutoff, "cutoff")) - F.col(
        "month_index"
    )
    age = months_back - F.col("lag")
    max_lag = F.greatest(F.col("oldest"), F.lit(LAPSE_MONTHS))
    lags = F.array_prepend(
        F.sequence(F.lit(LAPSE_MONTHS), max_lag, F.lit(_SNAPSHOT_MONTHS)), 0
    )
    snapshot_date = month_start(age + F.col("month_index"))
    in_history, in_next_year = age >= 1, age <= 0
    in_last_year = age.between(1, LAPSE_MONTHS)
    in_year_before = age.between(LAPSE_MONTHS + 1, 2 * LAPSE_MONTHS)
    snapshots = (
        lines.groupBy("customer_tk", month_index("invoice_date").alias("month_index"))
        .agg(
            F.max("invoice_date").alias("last_date"),
            F.count("*").alias("lines"),
            revenue().alias("revenue"),
        )
        # Repartition before the explode so that each monthly row is shuffled once instead of once per snapshot.
        .repartition("customer_tk")
        .withColumn(
            "oldest", F.max(months_back).over(Window.partitionBy("customer_tk"))
        )
        .withColumn("lag", F.explode(lags))
        .filter(age > -LAPSE_MONTHS)
        .groupBy("customer_tk", "lag")
        .agg(
            F.min(F.when(in_history, F.datediff(snapshot_date, "last_date"))).alias(
                "days_away"
            ),
            F.max(age).alias("months_known"),
            F.count_if(in_history).alias("months_bought"),
            F.count_if(in_last_year).alias("months_bought_last_year"),
            F.count_if(in_year_before).alias("months_bought_year_before"),
            F.sum(F.when(in_history, F.col("lines"))).alias("lines"),
            F.sum(F.when(in_last_year, F.col("lines"))).alias("lines_last_year"),
            total("revenue", in_history).alias("lifetime_revenue"),
            total("revenue", in_last_year).alias("prior_revenue"),
            total("revenue", in_next_year).alias("actual_revenue"),
            (F.count_if(in_next_year) == 0).alias("lapsed"),
        )
        .filter(F.col("months_bought_last_year") > 0)
    )
    return materialize(snapshots, "snapshots")


def _customer_features(price_level: Column) -> list[Column]:
    """Build recency, frequency and spend features. Rates add a year of tenure to avoid extremes for new customers."""
    smoothed_tenure_years = F.col("months_known") / 12 + 1
    recency_years = F.col("days_away") / 365
    purchase_rate = (F.col("months_bought") + 1) / smoothed_tenure_years
    return [
        recency_years,
        safe_log1p("days_away"),
        safe_log1p("months_known"),
        F.log(purchase_rate),
        # Expected number of purchases missed since the last one, at the customer's historical rate.
        purchase_rate * recency_years,
        F.col("months_bought") == 1,
        safe_log1p("months_bought_last_year"),
        safe_log1p("months_bought_year_before"),
        safe_log1p("lines_last_year"),
        safe_log1p(F.col("lines") / smoothed_tenure_years),
        safe_log1p(F.col("prior_revenue").cast("double") / price_level),
        safe_log1p(
            F.col("lifetime_revenue").cast("double")
            / smoothed_tenure_years
            / price_level
        ),
    ]


def lapse_risk_model(
    spark: SparkSession, source: SourceLike, *, cutoff: DateLike = MODEL_CUTOFF
) -> DataFrame:
    """Predict each active customer's ``risk`` of making no purchase in the twelve months from the cut-off month.

    ``lapsed`` is the outcome recorded in the warehouse for those months, so a cut-off a year back backtests the model.
    """
    snapshots = _build_snapshots(Warehouse(spark, source).customer_lines(), cutoff)
    risk = fit_probability(
        snapshots.filter(F.col("lag") > 0),
        _customer_features(F.lit(1.0)),
        F.col("lapsed"),
    )
    return snapshots.filter(F.col("lag") == 0).select(
        "customer_tk", "lapsed", F.round(risk, 6).alias("risk")
    )


def customer_spend_forecast(
    spark: SparkSession, source: SourceLike, *, cutoff: DateLike = MODEL_CUTOFF
) -> DataFrame:
    """Forecast each active customer's spend in the twelve months from the cut-off month, alongside actual spend.

    Amounts are normalised by each snapshot's typical revenue per line, so that old prices do not bias the model.
    """
    snapshots = _build_snapshots(Warehouse(spark, source).customer_lines(), cutoff)
    typical_line_revenue = F.exp(
        F.avg(
            safe_log1p(F.col("prior_revenue").cast("double") / F.col("lines_last_year"))
        )
    )
    levels = snapshots.groupBy("lag").agg(
        F.round(typical_line_revenue, 2).alias("price_level")
    )
    snapshots = lookup_join(snapshots, materialize(levels, "price-levels"), "lag")
    price_level = F.col("price_level")

    target = F.col("actual_revenue").cast("double") / price_level
    predicted = (
        fit_expected_amount(
            snapshots.filter(F.col("lag") > 0), _customer_features(price_level), target
        )
        * price_level
    )
    return snapshots.filter(F.col("lag") == 0).select(
        "customer_tk",
        "prior_revenue",
        "actual_revenue",
        F.round(predicted, 2).alias("predicted_revenue"),
    )
