"""Verify that approximate and sampled results match exact results within their documented error bounds."""

import math
from collections import Counter

import pytest

from clinicmart import plans
from tests.compare import to_multiset, run_sql, to_tuples

DATED_SALES_SQL = "(SELECT * FROM f_sales JOIN d_date ON date_tk = invoice_date_tk WHERE date_field IS NOT NULL)"


@pytest.fixture(params=["awkward", "medium", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_trailing_customer_estimates(spark, folder):
    exact = run_sql(
        folder,
        f"""
        SELECT clinic_tk, start::DATE, count(*), count(DISTINCT customer_tk)
        FROM {DATED_SALES_SQL}
        JOIN generate_series(DATE '2020-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) months (start)
          ON date_field >= start - INTERVAL 18 MONTH AND date_field < start
        WHERE clinic_tk IS NOT NULL AND customer_tk IS NOT NULL
        GROUP BY ALL
        """,
    )
    exact, approx = sorted(to_tuples(exact)), sorted(
        to_tuples(plans.approx_trailing_customers(spark, folder))
    )
    assert [row[:3] for row in approx] == [row[:3] for row in exact]
    for (*_, estimate), (*_, exact_count) in zip(approx, exact):
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_visit_value_quantiles(spark, folder):
    visits = run_sql(
        folder,
        f"""
        SELECT clinic_tk, sale_year, list(value) FROM (
            SELECT clinic_tk, year(date_field) AS sale_year, visit_id, coalesce(sum(unit_sale + fixed_sale), 0) AS value
            FROM {DATED_SALES_SQL} WHERE clinic_tk IS NOT NULL AND visit_id IS NOT NULL GROUP BY ALL
        ) GROUP BY ALL
        """,
    )
    exact = sorted(to_tuples(visits))
    approx = sorted(to_tuples(plans.approx_visit_value_quantiles(spark, folder)))
    assert [row[:3] for row in approx] == [
        (clinic, year, len(values)) for clinic, year, values in exact
    ]
    for row, (_, _, values) in zip(approx, exact):
        assert list(row[3:]) == sorted(row[3:])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert estimate in values
            assert (
                sum(value < estimate for value in values) / len(values)
                <= quantile + 0.005
            )
            assert (
                sum(value <= estimate for value in values) / len(values)
                >= quantile - 0.005
            )


def test_heavy_hitter_estimates(spark, folder):
    columns = ("customer_tk", "patient_tk", "product_tk")
    rows = to_tuples(run_sql(folder, f"SELECT {', '.join(columns)} FROM f_sales"))
    exact = Counter(
        pair for row in rows for pair in zip(columns, row) if pair[1] is not None
    )
    approx = {
        (column, key): estimate
        for column, key, estimate in to_tuples(plans.approx_heavy_keys(spark, folder))
    }
    assert approx.keys() >= {
        key for key, count in exact.items() if count >= 0.002 * len(rows)
    }
    for key, estimate in approx.items():
        assert exact[key] >= 0.001 * len(rows)
        assert abs(estimate - exact[key]) <= 0.0005 * len(rows)


def test_sample_contains_full_histories_for_ten_percent_of_customers(spark, small):
    sales = to_multiset(
        run_sql(small, "SELECT * FROM f_sales WHERE customer_tk IS NOT NULL")
    )
    sample = to_multiset(plans.customer_history_sample(spark, small))
    all_keys, sampled_keys = ({row[4] for row in rows} for rows in (sales, sample))
    assert sample == Counter(
        {row: count for row, count in sales.items() if row[4] in sampled_keys}
    )
    assert (
        abs(len(sampled_keys) - 0.1 * len(all_keys))
        <= 1.5 * math.sqrt(len(all_keys)) + 1
    )


def test_customer_sample_membership_depends_only_on_seed_and_fraction(spark, small):
    sales = spark.read.parquet(f"{small}/f_sales.parquet")

    def get_sampled_keys(df, **options):
        sample_df = plans.customer_history_sample(spark, {"f_sales": df}, **options)
        return {key for (key,) in to_tuples(sample_df.select("customer_tk"))}

    assert get_sampled_keys(sales.filter("customer_tk < 500").repartition(5)) == {
        key for key in get_sampled_keys(sales) if key < 500
    }
    assert get_sampled_keys(sales, seed=1) != get_sampled_keys(sales)
    assert (
        set()
        == get_sampled_keys(sales, share=0)
        < get_sampled_keys(sales)
        < get_sampled_keys(sales, share=0.5)
    )
    assert (
        len(get_sampled_keys(sales, share=1))
        == sales.select("customer_tk").dropna().distinct().count()
    )
