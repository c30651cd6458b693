"""Twelve-month revenue forecast per clinic."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicmart.functions.arguments import DateLike, parse_date
from clinicmart.functions.dates import (
    date_to_month_index,
    month_end_date,
    month_index,
    month_start,
)
from clinicmart.functions.money import to_money, revenue
from clinicmart.plans.revenue.clinics import fill_missing_months
from clinicmart.sources.base import SourceLike
from clinicmart.sources.warehouse import Warehouse
from clinicmart.storage.scratch import materialize

# Half-life of the exponentially decaying weights used to estimate a clinic's revenue level.
_HALF_LIFE_MONTHS = 9
# A short history gives noisy estimates, so growth and seasonal factors are clamped to these ranges.
_GROWTH_RANGE = (0.8, 1.25)
_SEASON_RANGE = (0.25, 4.0)


def _clamp(value: float, bounds: tuple[float, float]) -> float:
    return min(max(value, bounds[0]), bounds[1])


def _estimate_growth_and_seasonality(history: DataFrame) -> tuple[float, list[float]]:
    """Estimate the year-over-year growth factor and the twelve seasonal factors, pooled over all clinics.

    Growth uses only months in which a clinic was open in both years, so openings do not inflate it. A seasonal factor
    is the ratio of a month's revenue to its centred moving average, shrunk towards 1 when there are few years of data.
    """
    clinic_window = Window.partitionBy("clinic_tk").orderBy("month_index")
    centred_window = clinic_window.rowsBetween(-6, 5)
    has_prior_year = F.col("year_ago").isNotNull()
    has_full_window = F.col("year_around").isNotNull()
    monthly_totals = (
        history.withColumns(
            {
                "year_ago": F.lag("revenue", 12).over(clinic_window),
                "year_around": F.when(
                    F.count("*").over(centred_window) == 12,
                    F.sum("revenue").over(centred_window),
                ),
            }
        )
        .groupBy((F.col("month_index") % 12).alias("month"))
        .agg(
            to_money(F.sum(F.when(has_prior_year, F.col("revenue")))).alias(
                "this_year"
            ),
            to_money(F.sum("year_ago")).alias("year_ago"),
            to_money(F.sum(F.when(has_full_window, F.col("revenue")))).alias("own"),
            to_money(F.sum("year_around")).alias("year_around"),
            F.count_distinct(F.when(has_full_window, F.col("month_index"))).alias(
                "years"
            ),
        )
        .collect()
    )
    current_total, prior_total = (
        sum(row[name] for row in monthly_totals) for name in ("this_year", "year_ago")
    )
    growth = (
        _clamp(float(current_total / prior_total), _GROWTH_RANGE)
        if prior_total > 0
        else 1.0
    )
    seasonal_factors = [1.0] * 12
    for row in monthly_totals:
        if row.year_around > 0:
            observed_factor = _clamp(
                float(12 * row.own / row.year_around), _SEASON_RANGE
            )
            seasonal_factors[row.month] = (row.years * observed_factor + 1) / (
                row.years + 1
            )
    return growth, seasonal_factors


def clinic_revenue_forecast(
    spark: SparkSession, source: SourceLike, *, cutoff: DateLike = "2024-06-01"
) -> DataFrame:
    """Forecast each clinic's revenue in the twelve months from the cut-off month, alongside actual revenue.

    The forecast multiplies the clinic's recent revenue level by growth and seasonal factors pooled over all clinics,
    so even a clinic with a single month of history gets a reasonable forecast.
    """
    warehouse = Warehouse(spark, source)
    cutoff_month = date_to_month_index(parse_date(cutoff, "cutoff"))
    monthly_revenue = (
        warehouse.with_known(warehouse.dated_lines(), "clinic_tk")
        .filter(F.col("invoice_date") <= month_end_date(cutoff_month + 11))
        .groupBy("clinic_tk", month_index("invoice_date").alias("month_index"))
        .agg(revenue().alias("revenue"))
    )
    clinic_months = materialize(
        fill_missing_months(monthly_revenue, F.lit(cutoff_month + 11)), "clinic-months"
    )
    month_offset = F.col("month_index") - cutoff_month
    growth, seasonal_factors = _estimate_growth_and_seasonality(
        clinic_months.filter(month_offset < 0)
    )

    by_clinic = Window.partitionBy("clinic_tk")
    multiplier = F.lit(seasonal_factors)[F.col("month_index") % 12] * F.pow(
        F.lit(growth), month_offset / 12
    )
    weight = F.when(month_offset < 0, F.pow(F.lit(2), month_offset / _HALF_LIFE_MONTHS))
    window = by_clinic.orderBy("month_index")
    level = F.try_divide(
        F.sum(weight * F.col("revenue")).over(window),
        F.sum(weight * multiplier).over(window),
    )
    return (
        clinic_months.withColumns(
            {
                "level": level,
                "prior_year_revenue": to_money(F.lag("revenue", 12).over(window)),
            }
        )
        .filter((month_offset >= 0) & F.col("level").isNotNull())
        .select(
            "clinic_tk",
            month_start("month_index").alias("month_start"),
            "prior_year_revenue",
            F.col("revenue").alias("actual_revenue"),
            F.round(F.greatest(F.col("level") * multiplier, F.lit(0)), 2).alias(
                "forecast"
            ),
        )
    )
