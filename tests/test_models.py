"""Tests that the models beat baselines on held-out sales, avoid data leakage, and handle sparse or edge-case data."""

import random
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clinicmart import Warehouse, models
from clinicmart.models import recommendations
from clinicmart.models.regression import fit_expected_amount, fit_probability
from clinicmart.plans.definitions import load_sql_definitions
from tests.builders import write_tables
from tests.compare import to_multiset, run_sql, to_tuples
from tests.shuffles import count_shuffled_rows

LINES_CTE = """
    WITH dated AS (
        SELECT f_sales.*, date_field AS day, unit_sale + fixed_sale AS billed
        FROM f_sales JOIN d_date ON date_tk = invoice_date_tk WHERE date_field IS NOT NULL
    ),
    lines AS (SELECT * FROM dated WHERE customer_tk IS NOT NULL)
"""
CURRENT_CUSTOMERS_SQL = f"""{LINES_CTE}
    SELECT customer_tk,
           DATE '2024-07-01' - max(day) FILTER (day < '2024-07-01') AS days_away,
           max(day) < '2024-07-01' AS lapsed,
           coalesce(sum(billed) FILTER (day < '2024-07-01'), 0) AS prior_revenue,
           coalesce(sum(billed) FILTER (day >= '2024-07-01'), 0) AS actual_revenue
    FROM lines WHERE day BETWEEN '2023-07-01' AND '2025-06-30'
    GROUP BY customer_tk HAVING min(day) < '2024-07-01'
"""
CONSULT_VISITS_SQL = f"""{LINES_CTE},
    named AS (SELECT *, lower(product_name) AS text FROM lines JOIN d_product USING (product_tk))
    SELECT *, EXISTS (
        SELECT 1 FROM named
        WHERE contains(text, 'dental') AND named.customer_tk = visit.customer_tk AND day - invoice_date BETWEEN 0 AND 14
    ) AS converted
    FROM (SELECT DISTINCT clinic_tk, customer_tk, day AS invoice_date FROM named WHERE contains(text, 'consult')) visit
    WHERE invoice_date BETWEEN '2024-01-01' AND '2025-05-31'
"""
CLINIC_MONTHS_SQL = f"""{LINES_CTE}
    SELECT clinic_tk, start::DATE AS month_start,
           coalesce(sum(billed) FILTER (date_diff('month', day, start) = 12), 0) AS prior_year_revenue,
           coalesce(sum(billed) FILTER (date_diff('month', day, start) = 0), 0) AS actual_revenue
    FROM dated SEMI JOIN d_clinic USING (clinic_tk),
         generate_series(DATE '2024-06-01', DATE '2025-05-01', INTERVAL 1 MONTH) months (start)
    GROUP BY clinic_tk, start HAVING min(day) < '2024-06-01'
"""

# Model name -> (reference SQL for its expected rows and non-score columns, upper bound of its last column).
MODEL_EXPECTATIONS = {
    "lapse_risk_model": (CURRENT_CUSTOMERS_SQL, 1),
    "customer_spend_forecast": (CURRENT_CUSTOMERS_SQL, 1e12),
    "dental_uptake_model": (CONSULT_VISITS_SQL, 1),
    "clinic_revenue_forecast": (CLINIC_MONTHS_SQL, 1e12),
    "customer_segments": (load_sql_definitions()["customer_value_scores"], 4),
}


def run_and_validate_model(spark, warehouse_dir, name) -> pd.DataFrame:
    """Run a model, check that its rows match the reference SQL and its scores are in range, and return the result."""
    sql, max_score = MODEL_EXPECTATIONS[name]
    result = getattr(models, name)(spark, warehouse_dir).toArrow()
    *reference_cols, score_col = result.column_names
    assert to_multiset(result.select(reference_cols)) == to_multiset(
        run_sql(warehouse_dir, sql).select(reference_cols)
    )
    assert all(0 <= value <= max_score for value in result[score_col].to_pylist())
    return result.to_pandas()


def auc(labels: pd.Series, scores: pd.Series) -> float:
    """Return the ROC AUC: the probability that a positive row outscores a negative one, with ties counting as half."""
    num_pos, num_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )


@pytest.mark.parametrize("name", MODEL_EXPECTATIONS)
@pytest.mark.parametrize("warehouse", ["awkward", "empty"])
def test_models_score_every_row_on_edge_case_data(
    spark, awkward, empty, side_by_side, warehouse, name
):
    side_by_side(
        lambda warehouse, name: run_and_validate_model(
            spark, {"awkward": awkward, "empty": empty}[warehouse], name
        )
    )


@pytest.mark.parametrize(
    "name", ["product_recommendations", "unusual_sale_lines", "product_name_groups"]
)
def test_empty_input_returns_no_rows(spark, empty, name):
    assert getattr(models, name)(spark, empty).count() == 0


def test_lapse_risk_beats_recency_baseline(spark, medium):
    pdf = run_and_validate_model(spark, medium, "lapse_risk_model").merge(
        run_sql(medium, CURRENT_CUSTOMERS_SQL).to_pandas()
    )
    assert auc(pdf.lapsed, pdf.risk) > max(0.7, auc(pdf.lapsed, pdf.days_away))
    assert pdf.risk.mean() == pytest.approx(pdf.lapsed.mean(), abs=0.05)


def test_spend_forecast_beats_prior_year_baseline(spark, medium):
    pdf = run_and_validate_model(spark, medium, "customer_spend_forecast").astype(float)
    pdf = pdf.drop(pdf.prior_revenue.idxmax())
    errors = (
        pdf[["predicted_revenue", "prior_revenue"]]
        .sub(pdf.actual_revenue, axis=0)
        .abs()
        .mean()
    )
    assert errors.predicted_revenue < 0.9 * errors.prior_revenue
    assert pdf.predicted_revenue.sum() == pytest.approx(
        pdf.actual_revenue.sum(), rel=0.15
    )


def test_amount_model_is_robust_to_extreme_outlier(spark):
    size = (F.col("id") % 50 + 1).cast("double")
    train_df = spark.range(2_000).select(
        size.alias("size"), F.when(F.col("id") % 3 > 0, 3 * size).alias("amount")
    )
    outlier_df = spark.range(1).select(
        F.lit(1e7).alias("size"), F.lit(0.0).alias("amount")
    )
    prediction = fit_expected_amount(
        train_df.union(outlier_df), [F.log("size"), F.lit(1)], F.col("amount")
    )
    assert train_df.agg(F.sum(prediction) / F.sum("amount")).first()[
        0
    ] == pytest.approx(1, abs=0.3)


@pytest.mark.parametrize("count", [2, 6])
def test_regression_fits_small_training_sets(spark, count):
    train_df, size = spark.range(count), F.col("id")
    is_large = size >= count / 2
    probability = fit_probability(train_df, [size], is_large)
    amount = fit_expected_amount(train_df, [size], F.when(is_large, 10 * size))
    (low_prob, low_amount), *_, (high_prob, high_amount) = train_df.select(
        probability, amount
    ).collect()
    assert low_prob < 0.5 < high_prob and low_amount < 5 < high_amount


def test_dental_uptake_meets_auc_and_calibration_thresholds(spark, medium):
    pdf = run_and_validate_model(spark, medium, "dental_uptake_model")
    assert auc(pdf.converted, pdf.chance) > 0.62
    assert pdf.chance.mean() == pytest.approx(pdf.converted.mean(), abs=0.04)


def test_clinic_forecast_beats_prior_year_baseline(spark, medium):
    pdf = (
        run_and_validate_model(spark, medium, "clinic_revenue_forecast")
        .drop(columns="month_start")
        .astype(float)
    )
    errors = (
        pdf[["forecast", "prior_year_revenue"]]
        .sub(pdf.actual_revenue, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast < 0.9 * errors.prior_year_revenue


def test_segments_are_compact_and_ordered_by_revenue(spark, small):
    pdf = run_and_validate_model(spark, small, "customer_segments")
    features = np.log1p(
        pdf[["revenue", "visit_days", "recency_days"]].astype(float).clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(pdf.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.revenue.is_monotonic_increasing
    )
    assert (
        distances[np.arange(len(pdf)), pdf.segment].sum()
        <= 0.35 * (features**2).to_numpy().sum()
    )
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.95


def test_identical_customers_share_one_segment(spark, tmp_path):
    sales = [
        {"customer_tk": key, "invoice_date_tk": 1, "loaded_at": datetime(2024, 1, 2)}
        for key in range(3)
    ]
    warehouse_dir = write_tables(
        tmp_path,
        {"f_sales": sales, "d_date": [{"date_tk": 1, "date_field": date(2024, 1, 1)}]},
    )
    assert list(
        run_and_validate_model(spark, warehouse_dir, "customer_segments").segment
    ) == [0, 0, 0]


def get_products_by_customer(warehouse_dir: str, predicate: str) -> dict[int, set[int]]:
    sql = f"{LINES_CTE} SELECT customer_tk, list(product_tk) FROM lines SEMI JOIN d_product USING (product_tk)"
    return {
        customer: set(products)
        for customer, products in to_tuples(
            run_sql(warehouse_dir, f"{sql} WHERE {predicate} GROUP BY 1")
        )
    }


@pytest.mark.parametrize("warehouse", ["awkward", "small"])
def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, request, warehouse
):
    warehouse_dir = request.getfixturevalue(warehouse)
    history = get_products_by_customer(warehouse_dir, "day < '2024-07-01'")
    holdout = get_products_by_customer(warehouse_dir, "day >= '2024-07-01'")
    buyer_counts = pd.Series(
        [product for products in history.values() for product in products]
    ).value_counts()
    popularity_ranking = sorted(
        buyer_counts.index, key=lambda product: (-buyer_counts[product], product)
    )
    recommended = {customer: {} for customer in history}
    for customer, position, product in to_tuples(
        models.product_recommendations(spark, warehouse_dir)
    ):
        recommended[customer][position] = product

    hits = baseline_hits = 0
    for customer, purchased in history.items():
        candidates = [
            product for product in popularity_ranking if product not in purchased
        ]
        products = set(recommended[customer].values())
        assert products <= set(candidates) and len(products) == min(5, len(candidates))
        assert sorted(recommended[customer]) == list(range(1, len(products) + 1))
        hits += len(products & holdout.get(customer, set()))
        baseline_hits += len(set(candidates[:5]) & holdout.get(customer, set()))
    assert warehouse == "awkward" or hits > 1.5 * baseline_hits


def test_customer_factors_are_not_shuffled(spark, tiny, monkeypatch):
    shuffle_counts = []
    compute_factors = recommendations._tastes
    materialize = recommendations.materialize

    def compute_factors_spy(*args):
        shuffle_counts.append(count_shuffled_rows(compute_factors(*args), "sum"))
        return compute_factors(*args)

    def materialize_spy(df, purpose):
        if purpose == "customers":
            shuffle_counts.append(count_shuffled_rows(df, "sum"))
        return materialize(df, purpose)

    monkeypatch.setattr(recommendations, "_tastes", compute_factors_spy)
    monkeypatch.setattr(recommendations, "materialize", materialize_spy)
    models.product_recommendations(spark, tiny)
    assert set(shuffle_counts) == {0}


def test_recommendations_are_independent_of_tile_size(spark, tiny, monkeypatch):
    single_tile_result = to_multiset(models.product_recommendations(spark, tiny))
    monkeypatch.setattr(recommendations, "TILE_SIDE", 60)
    assert (
        to_multiset(models.product_recommendations(spark, tiny)) == single_tile_result
    )


@pytest.mark.parametrize(
    ("name", "cutoff", "columns"),
    [
        ("lapse_risk_model", "2024-07-01", ["customer_tk", "risk"]),
        ("customer_spend_forecast", "2024-07-01", ["customer_tk", "predicted_revenue"]),
        (
            "clinic_revenue_forecast",
            "2024-06-01",
            ["clinic_tk", "month_start", "forecast"],
        ),
        (
            "product_recommendations",
            "2024-07-01",
            ["customer_tk", "position", "product_tk"],
        ),
    ],
)
def test_future_sales_do_not_leak_into_predictions(
    spark, small, side_by_side, name, cutoff, columns
):
    def get_predictions(name, cutoff, columns):
        warehouse = Warehouse(spark, small)
        model = getattr(models, name)
        history_tables = {
            table: warehouse.table(table)
            for table in ("d_date", "d_product", "d_clinic")
        }
        history_tables["f_sales"] = (
            warehouse.lines()
            .where(F.col("invoice_date") < cutoff)
            .drop("invoice_date")
            .repartition(3)
        )
        return to_multiset(model(spark, history_tables).select(columns)), to_multiset(
            model(spark, small).select(columns)
        )

    without_future_sales, with_future_sales = side_by_side(get_predictions)
    assert without_future_sales == with_future_sales


def test_same_day_and_future_sales_do_not_leak_into_dental_uptake(spark, small):
    warehouse = Warehouse(spark, small)
    invoice_date = F.col("invoice_date")
    full_scores_df = models.dental_uptake_model(spark, small)
    (cutoff,) = (
        full_scores_df.where("converted").agg(F.mode(invoice_date, True)).first()
    )
    history_tables = {
        table: warehouse.table(table) for table in ("d_date", "d_product")
    }
    # On the cutoff date, keep only consult lines and map them all to one generic consult product.
    lines_df = warehouse.categorized(warehouse.lines()).where(
        (invoice_date < cutoff) | ((invoice_date == cutoff) & F.col("is_consult"))
    )
    masked_product_key = F.when(invoice_date == cutoff, 1).otherwise(
        F.col("product_tk")
    )
    history_tables["f_sales"] = lines_df.withColumn(
        "product_tk", masked_product_key
    ).select(warehouse.sales.columns)
    history_scores_df = models.dental_uptake_model(spark, history_tables)
    assert to_multiset(history_scores_df.drop("converted")) == to_multiset(
        full_scores_df.where(invoice_date <= cutoff).drop("converted")
    )


def test_detects_injected_price_errors_despite_pack_sizes_and_discounts(
    spark, tmp_path
):
    rng = random.Random(4)
    error_factors = {10: 100, 500: 0.01, 901: 10, 1_305: 100}
    sales = []
    for sale_id in range(1_500):
        product, clinic, year, packs = (
            rng.randrange(4),
            rng.randrange(3),
            rng.randrange(2),
            rng.choice((1, 1, 2, 3)),
        )
        base_price = (
            (product + 1)
            * 20
            * packs
            * (1 + clinic / 10)
            * 1.05**year
            * (4 if (product, clinic) == (0, 2) else 1)
        )
        price = base_price * error_factors.get(
            sale_id, rng.choices((1, 0.9, 0.5, 0), (90, 6, 2, 2))[0]
        )
        cost = None if sale_id % 15 == 0 else Decimal((product + 1) * 8 * packs)
        keys = {
            "sale_id": sale_id,
            "product_tk": product,
            "clinic_tk": clinic or None,
            "invoice_date_tk": year,
        }
        sales.append(
            {
                **keys,
                "unit_cost": cost,
                "unit_sale": round(Decimal(price), 2),
                "loaded_at": datetime.min,
            }
        )
    # Two products that were sold only once, one of them at a hundred times the usual markup.
    for sale_id, price in ((2_000, 30), (2_001, 3_000)):
        one_off_sale = {
            "sale_id": sale_id,
            "product_tk": sale_id,
            "unit_cost": Decimal(11),
            "unit_sale": Decimal(price),
        }
        sales.append({**one_off_sale, "loaded_at": datetime.min})
    error_factors[2_001] = 100
    tables = {
        "f_sales": sales,
        "d_date": [
            {"date_tk": year, "date_field": date(2023 + year, 5, 1)}
            for year in range(2)
        ],
        "d_product": [],
    }
    anomalies_df = models.unusual_sale_lines(spark, write_tables(tmp_path, tables))
    assert dict(
        to_tuples(anomalies_df.where("basis = 'cost'")[["sale_id", "price_ratio"]])
    ) == pytest.approx({10: 100, 500: 0.01, 901: 10, 2_001: 100}, rel=0.05)
    assert {
        sale_id for (sale_id,) in to_tuples(anomalies_df[["sale_id"]])
    } == error_factors.keys()


@pytest.mark.parametrize("warehouse", ["small", "medium"])
def test_name_groups_detect_keyword_misclassifications(spark, request, warehouse):
    products_pdf = (
        models.product_name_groups(spark, request.getfixturevalue(warehouse))
        .toArrow()
        .to_pandas()
    )
    assert products_pdf.product_tk.is_unique and len(products_pdf) == 3_000
    labels = (
        products_pdf.finding.fillna("agrees")
        + " "
        + products_pdf.category.fillna("other")
    )

    def get_label_rate(name_pattern: str, label: str) -> float:
        return (
            labels[
                products_pdf.product_name.str.strip().str.match(
                    name_pattern, case=False, na=False
                )
            ]
            == label
        ).mean()

    assert get_label_rate("revisit|cons\\b", "missed consult") >= 0.9
    assert get_label_rate("tooth|periodontal|Ｄｅｎｔａｌ", "missed dental") >= 0.9
    assert get_label_rate("accidental|incidental", "wrongly_picked other") >= 0.9
    assert get_label_rate("dental (?:scale|extraction|x)", "agrees dental") >= 0.9
    assert (
        get_label_rate("consult|recheck consult|follow-up consult", "agrees consult")
        >= 0.9
    )
    assert get_label_rate(".*(?:vacc|desexing|food|tablets)", "agrees other") >= 0.98
