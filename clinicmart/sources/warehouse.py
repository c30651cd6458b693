"""The sales warehouse: one fact table of sale lines and seven dimensions, joined on ``*_tk`` keys."""

import copy
from contextvars import Context

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicmart.defaults import CONSULT, DENTAL
from clinicmart.functions.arguments import DateLike
from clinicmart.functions.dates import month_index
from clinicmart.functions.text import has_keyword
from clinicmart.operators.filters import in_date_range
from clinicmart.operators.joins import (
    is_broadcastable,
    flag_candidates,
    is_cheap_to_scan,
    lookup_join,
)
from clinicmart.session import run_concurrently
from clinicmart.sources.base import SourceLike, as_source
from clinicmart.storage.scratch import materialize

SALES_SCHEMA = (
    "sale_id BIGINT, visit_id BIGINT, practice_tk BIGINT, clinic_tk BIGINT, customer_tk BIGINT, patient_tk BIGINT, "
    "user_tk BIGINT, product_tk BIGINT, invoice_date_tk BIGINT, unit_cost DECIMAL(12,2), fixed_cost DECIMAL(12,2), "
    "unit_sale DECIMAL(12,2), fixed_sale DECIMAL(12,2), loaded_at TIMESTAMP_NTZ"
)

# Upsert key for reloaded sales. The same sale_id can appear under more than one visit.
SALE_KEY = ("sale_id", "visit_id")

# Maps each foreign key column to its dimension table and that table's primary key.
DIMENSIONS = {
    "practice_tk": ("d_practice", "practice_tk"),
    "clinic_tk": ("d_clinic", "clinic_tk"),
    "customer_tk": ("d_customer", "customer_tk"),
    "patient_tk": ("d_patient", "patient_tk"),
    "user_tk": ("d_user", "user_tk"),
    "product_tk": ("d_product", "product_tk"),
    "invoice_date_tk": ("d_date", "date_tk"),
    "created_tk": ("d_date", "date_tk"),
}


class Warehouse:
    """Provides access to the warehouse tables in a source, loading each lazily and only once."""

    def __init__(self, spark: SparkSession, source: SourceLike):
        self.spark = spark
        self.source = as_source(source)
        self._tables: dict[str, DataFrame] = {}
        self._stand_ins: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        self._open([name])
        return self._stand_ins[name] if name in self._stand_ins else self._tables[name]

    def open_sales_with(self, *keys: str) -> None:
        """Load the fact table and the dimensions for ``keys`` concurrently, since loading is mostly I/O-bound."""
        self._open(["f_sales", *(DIMENSIONS[key][0] for key in keys)])

    def _open(self, names: list[str]) -> None:
        to_load = [
            name
            for name in dict.fromkeys(names)
            if name not in self._tables and name not in self._stand_ins
        ]
        self._tables.update(run_concurrently(self.spark, self._read, to_load))

    def _read(self, name: str) -> DataFrame:
        # Tables are reused across batches, so use an empty context to keep any copy out of the batch's scratch scope.
        df = Context().run(self.source.table, self.spark, name)
        if name != "f_sales":
            # Every join needs the dimension's size, so warm the statistics cache here, where reads run concurrently.
            is_broadcastable(df)
        return df

    @property
    def sales(self) -> DataFrame:
        return self.table("f_sales")

    @property
    def customers(self) -> DataFrame:
        return self.table("d_customer")

    def replacing(self, **overrides: DataFrame) -> "Warehouse":
        """Return a copy with some tables overridden, such as ``f_sales`` with a batch of newly loaded lines."""
        warehouse = copy.copy(self)
        warehouse._stand_ins = {**self._stand_ins, **overrides}
        return warehouse

    def rows_per_load(self) -> DataFrame:
        """Return the ``count`` of sale lines for each ``loaded_at``."""
        if "f_sales" in self._stand_ins:
            return self.sales.groupBy("loaded_at").count()
        return self.source.value_counts(self.spark, "f_sales", "loaded_at")

    def sales_where(self, condition: Column) -> DataFrame:
        """Return matching sale lines. Unlike filtering ``sales``, this pushes the predicate down to a database."""
        if "f_sales" in self._stand_ins:
            return self.sales.filter(condition)
        return self.source.rows_where(self.spark, "f_sales", condition)

    def between(self, start: DateLike, end: DateLike) -> "Warehouse":
        """Return a copy of this warehouse with only the sales dated from ``start`` to ``end``, inclusive.

        A date predicate would only be pushed down to the date dimension. For a large fact table, the date keys are
        therefore inlined in the filter so that the scan can skip files and row groups containing none of them.
        """
        key = "invoice_date_tk"
        self.open_sales_with(key)
        date_keys = in_date_range(self.dimension(key, "date_field"), start, end).select(
            key
        )
        if is_cheap_to_scan(self.sales):
            return self.replacing(
                f_sales=lookup_join(self.sales, date_keys, key, "left_semi")
            )
        return self.replacing(
            f_sales=self.sales.filter(
                F.col(key).isin([row[key] for row in date_keys.collect()])
            )
        )

    def dimension(self, key: str, *columns: Column | str) -> DataFrame:
        """Select columns from the dimension that ``key`` references, with its primary key aliased to ``key``."""
        table_name, primary_key = DIMENSIONS[key]
        return self.table(table_name).select(F.col(primary_key).alias(key), *columns)

    def attach(
        self, lines: DataFrame, key: str, *columns: Column | str, how: str = "left"
    ) -> DataFrame:
        """Join dimension columns onto sale lines. Skewed keys are detected on the fact table, before any join."""
        return lookup_join(
            lines, self.dimension(key, *columns), key, how, keys_from=self.sales
        )

    def owned_clinics(self) -> DataFrame:
        """Return clinics currently owned by a known practice, with that practice's key (``owner_tk``) and name."""
        clinics = self.dimension("clinic_tk", "clinic_name", "practice_tk")
        joined = lookup_join(
            clinics,
            self.dimension("practice_tk", "practice_name"),
            "practice_tk",
            "inner",
        )
        return joined.withColumnRenamed("practice_tk", "owner_tk")

    def lines(self) -> DataFrame:
        """Return all sale lines with their ``invoice_date``, which is null for undated lines."""
        self.open_sales_with("invoice_date_tk")
        return self.attach(
            self.sales,
            "invoice_date_tk",
            F.col("date_field").cast("date").alias("invoice_date"),
        )

    def dated_lines(self) -> DataFrame:
        """Return sale lines with a non-null ``invoice_date``."""
        return self.lines().filter(F.col("invoice_date").isNotNull())

    def customer_lines(self) -> DataFrame:
        """Return sale lines with a date and a customer key, both of which customer histories require."""
        return self.dated_lines().filter(F.col("customer_tk").isNotNull())

    def catalogued(self, lines: DataFrame) -> DataFrame:
        """Keep lines whose product, staff member, clinic and clinic owner all exist in their dimensions."""
        lines = lookup_join(
            lines, self.owned_clinics(), "clinic_tk", "left_semi", keys_from=self.sales
        )
        return self.with_known(lines, "user_tk", "product_tk")

    def with_known(self, lines: DataFrame, *keys: str) -> DataFrame:
        """Keep the sale lines, or aggregated rows, that match a dimension row on every one of ``keys``."""
        for key in keys:
            lines = self.attach(lines, key, how="left_semi")
        return lines

    def flag_known(self, lines: DataFrame, *keys: str) -> DataFrame:
        """Add a ``_known_<key>`` flag for each foreign key, indicating whether its value exists in the dimension.

        A large dimension is anti-joined with only the fact table's distinct keys to find orphan keys. Only lines that
        may contain an orphan key are joined to that result, so the remaining lines are never shuffled.
        """
        orphans_by_key = {}
        for key in keys:
            if is_broadcastable(self.dimension(key)):
                lines = self.attach(lines, key, F.lit(True).alias("_found"))
                lines = lines.withColumn(
                    f"_known_{key}", F.col("_found").isNotNull()
                ).drop("_found")
            else:
                fact_keys = self.sales.select(key).dropna().distinct()
                orphans_by_key[key] = materialize(
                    fact_keys.join(self.dimension(key).hint("merge"), key, "left_anti"),
                    "strays",
                )
        if not orphans_by_key:
            return lines

        lines = lines.withColumn("_doubtful", F.lit(False))
        is_candidate = F.col("_doubtful")
        for key, orphans in orphans_by_key.items():
            flagged = flag_candidates(lines, orphans, key, "_stray")
            lines = flagged.withColumn(
                "_doubtful", is_candidate | F.col("_stray")
            ).drop("_stray")
        non_candidates = lines.filter(~is_candidate).withColumns(
            {f"_known_{key}": F.col(key).isNotNull() for key in orphans_by_key}
        )
        candidates = lines.filter(is_candidate)
        for key, orphans in orphans_by_key.items():
            joined = lookup_join(
                candidates,
                orphans.withColumn("_stray", F.lit(True)),
                key,
                keys_from=self.sales,
            )
            is_known = F.col(key).isNotNull() & F.col("_stray").isNull()
            candidates = joined.withColumn(f"_known_{key}", is_known).drop("_stray")
        return non_candidates.unionByName(candidates).drop("_doubtful")

    def attendance(self, *aggregations: Column) -> DataFrame:
        """Aggregate the visit extract's dated lines by clinic, customer, patient and month.

        The result has ``line_count`` plus ``aggregations``. Lines are aggregated before the customer and patient keys
        are validated, so those two joins shuffle far fewer rows.
        """
        self.open_sales_with(*DIMENSIONS)
        aggregated = (
            self.catalogued(self.dated_lines())
            .groupBy(
                "clinic_tk",
                "customer_tk",
                "patient_tk",
                month_index("invoice_date").alias("month_index"),
            )
            .agg(F.count("*").alias("line_count"), *aggregations)
        )
        return self.with_known(aggregated, "patient_tk", "customer_tk")

    def categorized(self, lines: DataFrame) -> DataFrame:
        """Add ``is_consult`` and ``is_dental`` flags, which are null when the product name is missing.

        Keywords are matched once per product rather than once per line.
        """
        return self.attach(
            lines,
            "product_tk",
            has_keyword("product_name", CONSULT).alias("is_consult"),
            has_keyword("product_name", DENTAL).alias("is_dental"),
        )

    def consult_lines(self) -> DataFrame:
        """Return consult lines that have a date and a customer key."""
        return self.categorized(self.customer_lines()).filter(F.col("is_consult"))
