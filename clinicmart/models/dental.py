"""Propensity model for conversion from a consult to a dental sale."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicmart.defaults import FOLLOW_UP_DAYS
from clinicmart.functions.arguments import DateLike, parse_date, validate_integer
from clinicmart.models.regression import fit_probability, safe_log1p
from clinicmart.operators.filters import VISIT_KEY
from clinicmart.operators.joins import lookup_join
from clinicmart.sources.base import SourceLike
from clinicmart.sources.warehouse import Warehouse
from clinicmart.storage.scratch import materialize

# Smoothing prior: at this many consult visits, a clinic's conversion rate and the global rate have equal weight.
_PRIOR_VISITS = 20


def _consult_visits(lines: DataFrame, follow_up_days: int) -> DataFrame:
    """Return each consult visit with the customer's history before that day and the ``converted`` label."""
    day = F.unix_date("invoice_date")
    is_consult = F.col("consult")
    is_dental = F.col("dental")
    customer_window = Window.partitionBy("customer_tk")
    history_window = customer_window.orderBy(day).rangeBetween(
        Window.unboundedPreceding, -1
    )
    next_dental_day = F.min(F.when(is_dental, day)).over(
        customer_window.orderBy(day.desc())
    )
    return (
        lines.groupBy(*VISIT_KEY)
        .agg(
            F.bool_or("is_consult").alias("consult"),
            F.bool_or("is_dental").alias("dental"),
        )
        .select(
            *VISIT_KEY,
            is_consult,
            F.count("*").over(history_window).alias("visits"),
            F.count_if(is_consult).over(history_window).alias("consult_visits"),
            F.count_if(is_dental).over(history_window).alias("dental_visits"),
            F.count_if(is_consult & is_dental)
            .over(history_window)
            .alias("combined_visits"),
            (day - F.min(day).over(history_window)).alias("days_known"),
            (day - F.max(F.when(is_consult, day)).over(history_window)).alias(
                "days_since_consult"
            ),
            (day - F.max(F.when(is_dental, day)).over(history_window)).alias(
                "days_since_dental"
            ),
            F.coalesce(next_dental_day - day <= follow_up_days, F.lit(False)).alias(
                "converted"
            ),
        )
        .filter(is_consult)
    )


def _history_features(follow_up_days: int) -> list[Column]:
    def log_odds(count_col: str, total_col: str) -> Column:
        return F.log(
            (F.col(count_col) + 0.5) / (F.col(total_col) - F.col(count_col) + 3)
        )

    def is_within_days(recency_col: str, max_days: int) -> Column:
        return F.coalesce(F.col(recency_col) <= max_days, F.lit(False))

    return [
        log_odds("combined_visits", "consult_visits"),
        log_odds("dental_visits", "visits"),
        safe_log1p("consult_visits"),
        safe_log1p("dental_visits"),
        safe_log1p("days_known"),
        safe_log1p(F.col("dental_visits") / (F.col("days_known") / 365 + 1)),
        is_within_days("days_since_consult", follow_up_days),
        is_within_days("days_since_dental", follow_up_days),
        is_within_days("days_since_dental", 180),
    ]


def dental_uptake_model(
    spark: SparkSession,
    source: SourceLike,
    *,
    start: DateLike = "2024-01-01",
    end: DateLike = "2025-05-31",
    days: int = FOLLOW_UP_DAYS,
) -> DataFrame:
    """Score each consult visit from ``start`` to ``end`` with its ``chance`` of a dental sale within ``days`` days.

    The model trains on visits whose follow-up window closed before ``start``. Features use only what is known when the
    consult begins: the clinic and the customer's history before that day. ``converted`` is the observed outcome.
    """
    start_date = parse_date(start, "start")
    end_date = parse_date(end, "end")
    warehouse = Warehouse(spark, source)
    lines = warehouse.categorized(warehouse.customer_lines())
    visits = materialize(
        _consult_visits(lines, validate_integer(days, "days")), "consult-visits"
    )
    is_training = F.col("invoice_date") < start_date - timedelta(days=days)

    conversion_count = F.count_if("converted")
    visit_count = F.count("*")
    (global_rate,) = (
        visits.filter(is_training)
        .agg((conversion_count + 1) / (visit_count + 2))
        .first()
    )
    clinic_rate = (conversion_count + _PRIOR_VISITS * global_rate) / (
        visit_count + _PRIOR_VISITS
    )
    rates = materialize(
        visits.filter(is_training).groupBy("clinic_tk").agg(clinic_rate.alias("rate")),
        "clinic-rates",
    )
    visits = lookup_join(visits, rates, "clinic_tk").fillna({"rate": global_rate})

    features = [F.log(F.col("rate") / (1 - F.col("rate"))), *_history_features(days)]
    probability = fit_probability(
        visits.filter(is_training), features, F.col("converted")
    )
    scoring_visits = visits.filter(F.col("invoice_date").between(start_date, end_date))
    return scoring_visits.select(
        *VISIT_KEY, "converted", F.round(probability, 6).alias("chance")
    )
