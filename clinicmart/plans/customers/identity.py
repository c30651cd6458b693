"""Customer identity resolution. Without it, an active customer with a second account looks lapsed on the first."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicmart.functions.arguments import DateLike
from clinicmart.functions.dates import month_start_date
from clinicmart.operators.components import connected_components
from clinicmart.operators.joins import lookup_join
from clinicmart.operators.near_duplicates import find_near_duplicate_pairs
from clinicmart.operators.retention import get_latest_anchor, get_comparison_range
from clinicmart.sources.base import SourceLike
from clinicmart.sources.warehouse import Warehouse
from clinicmart.storage.scratch import materialize


def duplicate_customer_pairs(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find pairs of accounts at the same clinic whose names have an edit distance of at most 1.

    Names are lowercased and trimmed. Closed accounts are included, since the first registration is often closed.
    """
    accounts = (
        Warehouse(spark, source)
        .customers.select("customer_tk", "clinic_tk", F.trim(F.lower("name")))
        .toDF("id", "group", "text")
        .filter(F.col("group").isNotNull() & (F.col("text") != ""))
    )
    return find_near_duplicate_pairs(accounts).toDF(
        "customer_tk", "other_customer_tk", "clinic_tk", "distance"
    )


def _link_accounts_by(accounts: DataFrame, join_key: str) -> DataFrame:
    """Link each account to the lowest ``customer_tk`` with the same ``join_key`` value, avoiding all-pairs edges."""
    account_groups = (
        accounts.groupBy(join_key)
        .agg(
            F.min("customer_tk").alias("lowest"), F.max("customer_tk").alias("highest")
        )
        .filter(F.col("lowest") < F.col("highest"))
    )
    return (
        lookup_join(accounts, account_groups, join_key, "inner")
        .select("customer_tk", "lowest")
        .toDF("a", "b")
    )


def _resolve_households(warehouse: Warehouse) -> DataFrame:
    patient_owners = materialize(
        warehouse.sales.select("customer_tk", "patient_tk").dropna().distinct(),
        "keepers",
    )
    valid_owners = patient_owners
    for key in patient_owners.columns:
        valid_owners = lookup_join(
            valid_owners,
            warehouse.dimension(key),
            key,
            "left_semi",
            keys_from=patient_owners,
        )
    accounts_with_id = warehouse.dimension("customer_tk", "customer_id").filter(
        F.col("customer_id") != ""
    )

    edges = _link_accounts_by(valid_owners, "patient_tk").union(
        _link_accounts_by(accounts_with_id, "customer_id")
    )
    members = materialize(
        connected_components(edges).withColumnRenamed("node", "customer_tk"), "members"
    )
    households = members.groupBy("component").agg(
        F.min("customer_tk").alias("lowest"), F.count("*").alias("size")
    )
    return (
        warehouse.dimension("customer_tk")
        .join(lookup_join(members, households, "component"), "customer_tk", "left")
        .select(
            "customer_tk",
            F.coalesce("lowest", "customer_tk").alias("household_tk"),
            F.coalesce("size", F.lit(1)).alias("household_size"),
        )
    )


def customer_households(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Group accounts that share a patient or a customer ID, directly or transitively, into households.

    A household is identified by its lowest ``customer_tk``. An unlinked account is a household of one.
    """
    return _resolve_households(Warehouse(spark, source))


def household_lapses(
    spark: SparkSession, source: SourceLike, *, as_of: DateLike | None = None
) -> DataFrame:
    """Return the accounts that lapsed in the latest period, flagging those whose whole household lapsed.

    An account whose household is still active has not churned, so its owner should not get a win-back call.
    """
    warehouse = Warehouse(spark, source)
    anchor = get_latest_anchor(as_of)
    buyers = (
        warehouse.between(*get_comparison_range(anchor).days)
        .customer_lines()
        .groupBy("customer_tk")
    )
    accounts = materialize(
        _resolve_households(warehouse).join(
            buyers.agg(F.max("invoice_date").alias("last_date")), "customer_tk"
        ),
        "accounts",
    )
    households = accounts.groupBy("household_tk").agg(
        F.max("last_date").alias("household_last_date")
    )
    lapsed = lookup_join(
        accounts.filter(F.col("last_date") < month_start_date(anchor)),
        households,
        "household_tk",
    )
    return lapsed.withColumn(
        "household_lapsed", F.col("household_last_date") < month_start_date(anchor)
    )
