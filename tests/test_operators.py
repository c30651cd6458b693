"""Tests for the generic operators, checked against built-in Spark operations or brute-force implementations."""

import random
from collections import Counter
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicmart.operators import filters
from clinicmart.operators.columns import drop_empty_columns, stack
from clinicmart.operators.components import connected_components
from clinicmart.operators.itemsets import frequent_itemsets
from clinicmart.operators.joins import (
    BROADCAST_BYTES_SETTING,
    ROWS_PER_KEY_SETTING,
    lookup_join,
    repeat_rows,
    sparse_lookup_join,
)
from clinicmart.operators.near_duplicates import find_near_duplicate_pairs
from clinicmart.operators.ranking import add_exclusive_running_total
from clinicmart.operators.versions import get_latest_versions
from clinicmart.storage.sizes import estimate_source_bytes
from tests.builders import make_dataframe, session_settings
from tests.compare import to_multiset, to_tuples
from tests.shuffles import count_shuffled_rows

FIXED_PARTITIONS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = [
        size for _, size in to_tuples(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame (one third duplicates with key 0, one third null keys) and a lookup of even keys."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    df = spark.range(30_000, numPartitions=32).select(
        F.lit("x").alias("payload"), key.alias("key")
    )
    lookup_df = spark.range(0, 30_000, 2).select(
        F.col("id").alias("key"), (F.col("id") + 1).alias("value")
    )
    return df, lookup_df


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(skewed, as_if_huge, how):
    df, lookup_df = skewed
    joined_df = lookup_join(df, lookup_df, "key", how)
    assert joined_df.columns[:2] == df.columns
    assert to_multiset(joined_df) == to_multiset(
        df.join(lookup_df, "key", how).select(joined_df.columns)
    )


def test_lookup_join_distributes_hot_and_null_keys_across_partitions(
    spark, skewed, as_if_huge
):
    df, lookup_df = skewed
    with session_settings(spark, {**FIXED_PARTITIONS, ROWS_PER_KEY_SETTING: "300"}):
        assert largest_task_share(df.join(lookup_df, "key", "left")) > 1 / 3
        assert largest_task_share(lookup_join(df, lookup_df, "key")) < 0.1


def test_lookup_join_distributes_hot_key_from_single_partition(spark, as_if_huge):
    key = F.when(F.col("id") < 10_000, 0).otherwise(F.col("id"))
    df = spark.range(30_000, numPartitions=3).withColumn("key", key)
    lookup_df = spark.range(30_000).select(
        F.col("id").cast("int").alias("key"), F.lit("x").alias("value")
    )
    with session_settings(spark, {**FIXED_PARTITIONS, ROWS_PER_KEY_SETTING: "300"}):
        joined_df = lookup_join(df, lookup_df, "key", "inner")
        assert joined_df.count() == 30_000
        assert largest_task_share(joined_df) < 0.1


@pytest.mark.parametrize("width, broadcast", [(10, True), (100_000, False)])
def test_broadcast_decision_uses_decoded_size_not_file_size(
    spark, tmp_path, width, broadcast
):
    path = str(tmp_path / "table")
    spark.range(1_000).select(
        F.col("id").alias("key"), F.repeat(F.lit("x"), width).alias("text")
    ).write.parquet(path)
    lookup_df = spark.read.parquet(path)
    assert estimate_source_bytes(lookup_df) < 1_000_000
    joined_df = lookup_join(spark.range(100_000_000).toDF("key"), lookup_df, "key")
    assert (
        "BroadcastHashJoin" in joined_df._jdf.queryExecution().executedPlan().toString()
    ) == broadcast


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_small_input_with_large_lookup_matches_plain_join(spark, skewed, how):
    _, lookup_df = skewed
    df = make_dataframe(spark, "key bigint", [(0,), (0,), (1,), (2,), (None,)])
    with session_settings(spark, {BROADCAST_BYTES_SETTING: "1000"}):
        assert to_multiset(lookup_join(df, lookup_df, "key", how)) == to_multiset(
            df.join(lookup_df, "key", how)
        )


def test_lookup_join_rejects_column_name_collision(skewed):
    df, lookup_df = skewed
    with pytest.raises(ValueError, match="payload"):
        lookup_join(df, lookup_df.withColumnRenamed("value", "payload"), "key")


def test_repeat_rows_distributes_output_across_partitions(spark, as_if_huge):
    counts = {"none": 0, "one": 1, "full": 20, "over": 21, "many": 5_003}
    repeated_df = repeat_rows(
        make_dataframe(spark, "name string, copies bigint", counts.items()), "copies"
    )
    assert to_multiset(repeated_df) == Counter(
        {(name,): copies for name, copies in counts.items()}
    )
    assert (
        spark.sparkContext.defaultParallelism < 4
        or largest_task_share(repeated_df) < 0.5
    )


def test_exclusive_running_total_matches_window_function(spark):
    group = F.when(F.col("id") % 9 > 0, F.col("id") % 2)
    df = spark.range(3_000).select(
        "id", group.alias("group"), (F.col("id") % 3).alias("value")
    )
    order_by = [F.desc("value"), "id"]
    preceding_window = (
        Window.partitionBy("group")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with session_settings(spark, FIXED_PARTITIONS):
        actual = to_multiset(
            add_exclusive_running_total(df, ["group"], order_by, F.col("id"), "before")
        )
    assert actual == to_multiset(
        df.withColumn(
            "before", F.coalesce(F.sum("id").over(preceding_window), F.lit(0))
        )
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(400)] + [
        (1_000, node) for node in range(1_000, 1_300)
    ]
    edges += [
        (rng.randrange(-400, -1), rng.randrange(-400, -1)) for _ in range(180)
    ] + [(5_000, 5_000)]
    component_by_node = {}
    for a, b in edges:
        if a != b:
            merged = frozenset(
                component_by_node.get(a, {a}) | component_by_node.get(b, {b})
            )
            component_by_node.update(dict.fromkeys(merged, merged))

    labelled_df = connected_components(
        make_dataframe(spark, "a bigint, b bigint", edges)
    )
    components_df = labelled_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node"))
    )
    assert sorted(nodes for _, nodes in to_tuples(components_df)) == sorted(
        map(sorted, set(component_by_node.values()))
    )


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (source_char != target_char),
                )
            )
    return costs[-1]


def test_near_duplicate_pairs_match_brute_force(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices("aé🐾 ", k=rng.randint(1, 5))) for _ in range(300)]
    long_text = "x" * 200
    records = [
        (record_id, rng.randrange(2), text) for record_id, text in enumerate(texts)
    ]
    records += [
        (-1, 0, long_text + "a"),
        (-2, 0, long_text + "b"),
        (-3, 0, "b" + long_text),
        (-4, 0, long_text),
        (-5, 1, long_text),
    ]
    expected = Counter(
        (left[0], right[0], left[1], distance)
        for left, right in combinations(sorted(records), 2)
        if left[1] == right[1] and (distance := edit_distance(left[2], right[2])) <= 1
    )
    assert (
        to_multiset(
            find_near_duplicate_pairs(
                make_dataframe(spark, "id bigint, group bigint, text string", records)
            )
        )
        == expected
    )


@pytest.mark.parametrize("max_size", [2, 5])
def test_frequent_itemsets_match_brute_force(spark, max_size):
    rng = random.Random(3)
    baskets = [rng.choices(range(12), k=rng.randint(1, 9)) for _ in range(195)] + [
        range(8, 22)
    ] * 5
    subset_counts = Counter(
        subset
        for basket in baskets
        for size in range(2, max_size + 1)
        for subset in combinations(sorted(set(basket)), size)
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    itemsets_df = frequent_itemsets(
        make_dataframe(spark, "basket int, item int", basket_items), max_size, 2, 0.025
    )
    assert sorted(to_tuples(itemsets_df)) == sorted(
        (list(items), n, n / 200) for items, n in subset_counts.items() if n >= 5
    )


def test_get_latest_versions_keeps_ties_and_removes_duplicates(spark):
    expected = [
        (1, None, 2, "new"),
        (1, None, 2, None),
        (1, 7, 1, "other key"),
        (None, None, 5, "only"),
    ]
    rows = [*expected, (1, None, 1, "old"), (1, None, 2, None), (None, None, 5, "only")]
    versions_df = make_dataframe(spark, "a int, b int, version int, value string", rows)
    assert to_multiset(
        get_latest_versions(versions_df, ["a", "b"], "version")
    ) == Counter(expected)


def test_drop_empty_columns_checks_all_rows(spark):
    df = spark.range(5_000, numPartitions=4).select(
        F.lit(None).cast("int").alias("never.set"),
        F.when(F.col("id") == 4_999, "").alias("set `once`"),
        F.lit(float("nan")).alias("not_a_number"),
        F.lit(0).alias("zero"),
    )
    assert drop_empty_columns(df).columns == ["set `once`", "zero"]
    assert drop_empty_columns(df.limit(0)).columns == df.columns


def test_stack_unions_by_column_name(spark):
    union_df = stack(
        [
            make_dataframe(spark, "a int, b string", [(1, "x")] * 2),
            make_dataframe(spark, "c int, a int", [(3, 2)]),
        ]
    )
    assert to_multiset(union_df) == Counter({(1, "x", None): 2, (2, None, 3): 1})
    with pytest.raises(ValueError, match="no tables"):
        stack([])


def test_filters_lines_and_visits_by_product(spark):
    lines_df = make_dataframe(
        spark,
        "clinic_tk int, customer_tk int, invoice_date date, product_name string",
        [
            (1, 1, "2024-01-01", name)
            for name in ("Consult", "Consult", "consult 2", "Food", None)
        ],
    )
    products_df = filters.products_with_keyword(lines_df, "CONSULT")
    assert sorted(to_tuples(products_df)) == [("Consult",), ("consult 2",)]
    assert filters.lines_of_products(lines_df, products_df).count() == 3
    assert filters.lines_of_products(lines_df, []).count() == 0
    assert to_tuples(filters.visits_for_products(lines_df, ["Consult", "Food"])) == [
        (1, 1, date(2024, 1, 1))
    ]


def test_date_range_includes_entire_start_and_end_days(spark):
    timestamps = [
        "2023-12-31 23:59:59",
        "2024-01-01 00:00:00",
        "2024-01-31 18:00:00",
        "2024-02-01 00:00:00",
        None,
    ]
    df = make_dataframe(
        spark, "number int, date_field timestamp_ntz", enumerate(timestamps)
    )
    assert sorted(
        to_tuples(
            filters.in_date_range(df, "2024-01-01", date(2024, 1, 31)).select("number")
        )
    ) == [(1,), (2,)]
    with pytest.raises(ValueError, match="start is not a date"):
        filters.in_date_range(df, "yesterday", "2024-01-31")


def test_single_version_records_are_not_shuffled_at_scale(spark, as_if_huge):
    initial_rows = [(key, None if key % 2 else key, 1, "first") for key in range(3_000)]
    updated_rows = [(key, part, 2, "again") for key, part, *_ in initial_rows[:50]]
    df = make_dataframe(
        spark,
        "id BIGINT, part BIGINT, version INT, content STRING",
        initial_rows + updated_rows * 2,
    )
    latest_df = get_latest_versions(df, ["id", "part"], "version")
    assert count_shuffled_rows(latest_df, "content") < 300
    assert to_multiset(latest_df) == Counter(updated_rows + initial_rows[50:])


@pytest.mark.parametrize(
    ("how", "kind"), [("left", "BIGINT"), ("left", "INT"), ("left_semi", "BIGINT")]
)
def test_sparse_lookup_join_is_exact_despite_filter_false_positives(
    spark, as_if_huge, monkeypatch, how, kind
):
    monkeypatch.setattr("clinicmart.operators.joins._FILTER_WORDS", 2)
    df = make_dataframe(
        spark,
        "id BIGINT, content INT",
        [(key, 0) for key in (None, *range(-150, 150))] * 2,
    )
    lookup_df = make_dataframe(
        spark,
        f"id {kind}, detail INT",
        [(key, 1) for key in (None, *range(-200, 200, 9))],
    )
    assert to_multiset(sparse_lookup_join(df, lookup_df, "id", how)) == to_multiset(
        df.join(lookup_df, "id", how)
    )
