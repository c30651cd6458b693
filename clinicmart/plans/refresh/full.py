"""Rebuild and publish every dashboard dataset in one run."""

from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clinicmart.defaults import ACTIVE_START_YEAR, LAPSE_START_YEAR, LEDGERS
from clinicmart.functions.arguments import (
    DateLike,
    resolve_as_of_date,
    validate_row_limit,
)
from clinicmart.operators.retention import (
    active_customer_lines,
    get_lapse_anchors,
    lapsed_customer_lines,
    get_reporting_months,
)
from clinicmart.operators.sequences import dental_visits_after_consult, follow_up_lines
from clinicmart.plans.ledgers.journals import journals_union
from clinicmart.plans.retention.activity import get_active_customer_lines
from clinicmart.plans.retention.lapses import get_lapsed_customer_lines
from clinicmart.session import run_concurrently
from clinicmart.sources.base import SourceLike
from clinicmart.sources.views import roster_view, sales_view, visit_view
from clinicmart.sources.warehouse import Warehouse
from clinicmart.storage.releases import get_current_release, new_release
from clinicmart.storage.scratch import (
    Location,
    materialize,
    resolve_output_folder,
    create_scratch_folder,
    shared_folder,
)

# An extract is defined by a function over the warehouse tables, or by a SQL query that runs on the source.
Extract = Callable[[Warehouse], DataFrame] | str

EXTRACTS: Mapping[str, Extract] = {
    "sales_enriched": sales_view,
    "customer_roster": roster_view,
    "visit_lines": visit_view,
}

# Maps each published dataset to its upstream extract.
DATASETS = {
    "sales_enriched": "sales_enriched",
    "customer_roster": "customer_roster",
    "journals_union": "journals_union",
    "follow_up_consults": "sales_enriched",
    "dental_after_consult": "sales_enriched",
    "lapsed_clients": "sales_enriched",
    "active_customers": "visit_lines",
}

# Every release rewrites all datasets, so use a codec with a higher compression ratio than Spark's default.
DATASET_COMPRESSION = "zstd"

# A limit moves its rows into a single partition. An extract that needs more sale lines than this uses the full table.
_MOST_GATHERED_LINES = 1_000_000


@dataclass(frozen=True)
class WriteResult:
    """A written dataset or extract, with the row count observed during the write."""

    rows: DataFrame
    row_count: int


@dataclass(frozen=True)
class RefreshResult:
    """The release folder of a completed refresh and its write results, keyed by name."""

    folder: str
    stored: Mapping[str, WriteResult]

    def sizes(self) -> DataFrame:
        """Return ``row_count`` and ``column_count`` per ``dataset``, and its extract's ``fetched_rows`` if written."""
        row_counts = {name: result.row_count for name, result in self.stored.items()}
        dataset_stats = (
            F.struct(
                F.lit(dataset).alias("dataset"),
                F.lit(row_counts.get(extract)).cast("long").alias("fetched_rows"),
                F.lit(row_counts[dataset]).cast("long").alias("row_count"),
                F.lit(len(self.stored[dataset].rows.columns)).alias("column_count"),
            )
            for dataset, extract in DATASETS.items()
        )
        return (
            self.stored["sales_enriched"]
            .rows.sparkSession.range(1)
            .select(F.inline(F.array(*dataset_stats)))
        )


def refresh_dashboard(
    spark: SparkSession,
    source: SourceLike,
    output: Location | None = None,
    *,
    ledgers: Sequence[str] = LEDGERS,
    ledger_source: SourceLike | None = None,
    extracts: Mapping[str, Extract] = EXTRACTS,
    limit: int | None = None,
    as_of: DateLike | None = None,
) -> RefreshResult:
    """Build all seven datasets and publish them atomically, replacing the previous release.

    Independent datasets are written concurrently. If anything fails, the previous release stays current.

    Args:
        output: the root folder for releases. If omitted, this is a dry run that publishes to scratch space.
        ledger_source: the source to read the ledgers from. Defaults to ``source``.
        extracts: the definitions of the three warehouse extracts.
        limit: the maximum number of rows to read from each extract and each ledger, before any analysis.
        as_of: the reference date to treat as today.
    """
    limit, as_of_date = validate_row_limit(limit), resolve_as_of_date(as_of)
    _validate_settings(spark, source, ledgers, extracts)
    warehouse = Warehouse(spark, source)
    inputs = {
        name: _build_extract(warehouse, extracts[name], limit) for name in EXTRACTS
    }
    inputs["journals_union"] = journals_union(
        spark, ledger_source or source, ledgers=ledgers, limit=limit
    )
    full_extracts = {
        name for name in EXTRACTS if limit is None and extracts[name] is EXTRACTS[name]
    }
    with new_release(
        spark, resolve_output_folder(spark, output, "dashboard")
    ) as release:
        return RefreshResult(
            release,
            _write_datasets(warehouse, inputs, full_extracts, release, as_of_date),
        )


def _build_extract(
    warehouse: Warehouse, definition: Extract, limit: int | None
) -> DataFrame:
    if isinstance(definition, str):
        return warehouse.source.query(warehouse.spark, definition, limit)
    if limit is None:
        return definition(warehouse)
    if definition in (sales_view, visit_view):
        return _build_limited_view(warehouse, definition, limit)
    return definition(warehouse).limit(limit)


def _build_limited_view(
    warehouse: Warehouse, view: Callable[[Warehouse], DataFrame], limit: int
) -> DataFrame:
    """Return up to ``limit`` rows of a view that processes each sale line independently.

    Spark would shuffle every line for the joins before applying the limit. Instead, the view is built from
    progressively larger subsets until it reaches the limit, falling back to the full table.
    """
    input_limit = 2 * limit
    while input_limit <= _MOST_GATHERED_LINES:
        sales_df = materialize(warehouse.sales.limit(input_limit), "lines")
        extract_df = materialize(
            view(warehouse.replacing(f_sales=sales_df)).limit(limit), "extract"
        )
        if extract_df.count() == limit or sales_df.count() < input_limit:
            return extract_df
        input_limit *= 8
    return view(warehouse).limit(limit)


def _write_datasets(
    warehouse: Warehouse,
    inputs: Mapping[str, DataFrame],
    full_extracts: set[str],
    release: str,
    as_of: date,
) -> dict[str, WriteResult]:
    """Write each extract that is published or reused, then the datasets derived from it.

    For ``full_extracts`` (default definition, no row limit), the lapsed and active lines are built directly from the
    warehouse. This lets them share the extract's customer join instead of shuffling its wide rows again.
    """
    spark = warehouse.spark
    extract_transforms = {
        "follow_up_consults": follow_up_lines,
        "dental_after_consult": dental_visits_after_consult,
        "lapsed_clients": lambda sales_df: lapsed_customer_lines(sales_df, as_of=as_of),
        "active_customers": lambda visits_df: active_customer_lines(
            visits_df, as_of=as_of
        ),
    }
    direct_builders = {
        "lapsed_clients": lambda: get_lapsed_customer_lines(
            warehouse, get_lapse_anchors(LAPSE_START_YEAR, as_of)
        ),
        "active_customers": lambda: get_active_customer_lines(
            warehouse, get_reporting_months(ACTIVE_START_YEAR, as_of)
        ),
    }
    direct_datasets = [
        name for name in direct_builders if DATASETS[name] in full_extracts
    ]

    def write_dataset(name: str, df: DataFrame) -> WriteResult:
        folder = f"{release if name in DATASETS else create_scratch_folder(spark, 'extract')}/{name}"
        observation = Observation()
        df.observe(observation, F.count("*").alias("rows")).write.parquet(
            folder, compression=DATASET_COMPRESSION
        )
        return WriteResult(
            spark.read.schema(df.schema).parquet(folder), observation.get["rows"]
        )

    def write_with_dependents(name: str) -> dict[str, WriteResult]:
        if name in direct_datasets:
            return {name: write_dataset(name, direct_builders[name]())}
        dependents = [
            dataset
            for dataset in extract_transforms
            if DATASETS[dataset] == name and dataset not in direct_datasets
        ]
        if name not in DATASETS and not dependents:
            return {}
        extract = write_dataset(name, inputs[name])
        dependent_results = run_concurrently(
            spark,
            lambda dataset: write_dataset(
                dataset, extract_transforms[dataset](extract.rows)
            ),
            dependents,
        )
        return {name: extract, **dependent_results}

    return dict(
        ChainMap(
            *run_concurrently(
                spark, write_with_dependents, [*inputs, *direct_datasets]
            ).values()
        )
    )


def _validate_settings(
    spark: SparkSession,
    source: SourceLike,
    ledgers: Sequence[str],
    extracts: Mapping[str, Extract],
) -> None:
    """Fail fast with an error that lists all missing settings."""
    missing = [
        f"the definition of the extract {name}"
        for name in EXTRACTS
        if not extracts.get(name)
    ]
    if not source:
        missing.append("the warehouse source")
    if not ledgers:
        missing.append("the list of ledgers")
    if missing:
        raise ValueError(f"cannot refresh without {', '.join(missing)}")
    shared_folder(spark)


def published_dataset(spark: SparkSession, output: Location, name: str) -> DataFrame:
    """Read a dataset from the latest complete release in ``output``."""
    if name not in DATASETS:
        raise ValueError(f"{name} is not one of the datasets {', '.join(DATASETS)}")
    return spark.read.parquet(f"{get_current_release(spark, output)}/{name}")


def full_refresh(
    spark: SparkSession,
    source: SourceLike,
    *,
    output: Location | None = None,
    ledgers: Sequence[str] = LEDGERS,
    ledger_source: SourceLike | None = None,
    extracts: Mapping[str, Extract] = EXTRACTS,
    limit: int | None = None,
    as_of: DateLike | None = None,
) -> DataFrame:
    """Rebuild and publish every dashboard dataset, and return the row and column counts of each."""
    result = refresh_dashboard(
        spark,
        source,
        output,
        ledgers=ledgers,
        ledger_source=ledger_source,
        extracts=extracts,
        limit=limit,
        as_of=as_of,
    )
    return result.sizes().select("dataset", "row_count", "column_count")


def limited_refresh(
    spark: SparkSession,
    source: SourceLike,
    *,
    ledgers: Sequence[str] = LEDGERS,
    ledger_source: SourceLike | None = None,
    extracts: Mapping[str, Extract] = EXTRACTS,
    limit: int = 10_000,
    as_of: DateLike | None = None,
) -> DataFrame:
    """Smoke test the full refresh on a limited number of rows, and return the input and output row counts.

    The limit truncates customer histories, so this verifies that the job runs, but its results are not meaningful.
    It therefore publishes to scratch space and never replaces the dashboard's data.
    """
    result = refresh_dashboard(
        spark,
        source,
        ledgers=ledgers,
        ledger_source=ledger_source,
        extracts=extracts,
        limit=limit,
        as_of=as_of,
    )
    return result.sizes().select("dataset", "fetched_rows", "row_count")
