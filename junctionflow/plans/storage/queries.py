"""Queries that write, export or repair the stored tables, and report what was written."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial, reduce
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from junctionflow.config import RETENTION_DAYS
from junctionflow.distributed.concurrency import run_concurrently
from junctionflow.functions.clock import local_day
from junctionflow.functions.traffic import speed_sum
from junctionflow.jobs import exports, nightly
from junctionflow.operators import clocks, repair
from junctionflow.operators.congestion import WINDOW_KEY, current_windows
from junctionflow.plans.defaults import (
    FIRST_DAY,
    LAST_DAY,
    NIGHTLY_RUNS,
    NOW,
    REPORT_DAY,
)
from junctionflow.plans.workspace import resolve_output_folder
from junctionflow.schemas import ALERTS, HISTORY_TABLES, READINGS, WINDOWS
from junctionflow.sources.dataset import Dataset
from junctionflow.sources.formats import CSV_DIALECT, read_csv
from junctionflow.sources.scratch import materialize, create_scratch_folder
from junctionflow.sources.store import TrafficStore

# Maps the window log's time, count and speed columns to their names in readings and alerts.
_MEASUREMENT_COLUMN_MAPPING = {
    "window_start": "event_time",
    "total_vehicle_count": "vehicle_count",
    "avg_speed_window": "avg_speed",
}
# The column in each table that records when a row was written.
_AUDIT_TIME_COLUMNS = {
    READINGS.name: "processing_time",
    WINDOWS.name: "computed_at",
    ALERTS.name: "alerted_at",
}
_LIVE_BATCHES = 3


def create_traffic_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Create a store, load the history, rerun the setup, and summarize each table per day.

    Tables are read back through the Spark catalog. If `database` is omitted, its name is derived
    from the store location.
    """
    store = TrafficStore(spark, resolve_output_folder(spark, out_dir)).create()
    store.load(Dataset(spark, data_dir))
    database = database or f"traffic_{uuid5(NAMESPACE_URL, store.location).hex}"
    store.create().register(database)
    combined_df = _union_tables(
        {t.name: spark.table(f"`{database}`.{t.name}") for t in HISTORY_TABLES}
    )
    return combined_df.groupBy("table_name", "local_day").agg(
        F.count("*").alias("row_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.sum("vehicle_count").alias("vehicles"),
    )


def daily_csv_export(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Export one day of each stored table as sorted CSV, and return the records written."""
    folder = resolve_output_folder(spark, out_dir)
    exports.export_day(Dataset(spark, data_dir), day, folder)
    # A record may span multiple lines, so parse it and serialize it back to CSV.
    record = F.to_csv(F.struct("*"), CSV_DIALECT).alias("line_text")
    return _union_tables(
        {
            spec.name: read_csv(
                spark,
                f"{folder}/{exports.export_name(spec.name, day)}.csv",
                spec.text_ddl,
            ).select(F.col("id").cast("bigint"), record)
            for spec in HISTORY_TABLES
        }
    )


def export_manifest(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the nightly export and return each dataset's name and row count."""
    return exports.export_day(
        Dataset(spark, data_dir), day, resolve_output_folder(spark, out_dir)
    )


def export_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill the nightly export over a date range and return the row counts per day."""
    folder = resolve_output_folder(spark, out_dir)
    return exports.backfill(Dataset(spark, data_dir), first_day, last_day, folder)


def nightly_store_job(
    spark: SparkSession, data_dir: str, runs: Sequence[datetime] = NIGHTLY_RUNS
) -> DataFrame:
    """Run the nightly job after each incremental load and return daily row counts per run."""
    dataset = Dataset(spark, data_dir)
    folder = create_scratch_folder(spark, "nightly")
    store = TrafficStore(spark, f"{folder}/store").create()
    reports_dir = f"{folder}/reports"
    metrics = ("new_rows", "exported_rows", "stored_rows")
    run_summaries = []
    for run_index, now in enumerate(runs):
        batch_filters = {
            name: sum(
                ((F.col(audit_column) >= run).cast("int") for run in runs[:-1]),
                F.lit(0),
            )
            == run_index
            for name, audit_column in _AUDIT_TIME_COLUMNS.items()
        }
        loaded = _load_batch(store, dataset, batch_filters, run_index)
        nightly.export_and_expire(store, reports_dir, now)
        tagged_by_table = {}
        for spec in HISTORY_TABLES:
            days = exports.list_exported_days(spark, spec, reports_dir)
            exported = exports.read_exports(spark, spec, days, reports_dir)
            day = local_day(spec.time_column).alias("local_day")
            sources = zip(metrics, (loaded[spec.name], exported, store.read(spec)))
            tagged_dfs = [
                df.select(day, F.lit(metric).alias("figure")) for metric, df in sources
            ]
            tagged_by_table[spec.name] = reduce(DataFrame.union, tagged_dfs)
        per_day = _union_tables(tagged_by_table).groupBy(
            local_day(F.lit(now)).alias("run_day"), "table_name", "local_day"
        )
        counts = [
            F.count_if(F.col("figure") == metric).alias(metric) for metric in metrics
        ]
        run_summaries.append(materialize(per_day.agg(*counts)))
    return reduce(DataFrame.union, run_summaries)


def archive_finished_days(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Load a store in batches, archive its completed days, and return the archived rows."""
    dataset = Dataset(spark, data_dir)
    folder = create_scratch_folder(spark, "archiving")
    live_store = TrafficStore(spark, f"{folder}/live").create()
    for batch_id in range(_LIVE_BATCHES):
        batch_filter = F.pmod("id", F.lit(_LIVE_BATCHES)) == batch_id
        _load_batch(
            live_store,
            dataset,
            dict.fromkeys(_AUDIT_TIME_COLUMNS, batch_filter),
            batch_id,
        )
    archive = nightly.archive_finished_days(live_store, f"{folder}/archive", now)
    tables = {
        spec.name: archive.table(spec)
        .scan()
        .select("id", "local_day", *spec.columns[1:])
        for spec in HISTORY_TABLES
    }
    return _union_tables(tables, renamed={})


def deduplicate_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove duplicate readings caused by retries, flag conflicts, and write the result."""
    deduplicated = repair.deduplicate(Dataset(spark, data_dir).read(READINGS))
    return _overwrite_and_read(
        deduplicated, f"{resolve_output_folder(spark, out_dir)}/deduplicated_readings"
    )


def correct_sensor_clocks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write readings corrected for each sensor's clock offset and return the new timestamps."""
    readings = Dataset(spark, data_dir).read(READINGS)
    corrected = clocks.correct_event_times(
        readings, clocks.estimate_clock_offsets(readings)
    )
    output_df = _overwrite_and_read(
        corrected, f"{resolve_output_folder(spark, out_dir)}/retimed_readings"
    )
    return output_df.drop(
        "processing_time", "vehicle_count", "avg_speed", "ingested_at"
    )


def _load_batch(
    store: TrafficStore,
    dataset: Dataset,
    batch_filters: dict[str, Column],
    batch_id: int,
) -> dict[str, DataFrame]:
    """Append each table's filtered rows as a simulated micro-batch and return them by table."""
    batch_dfs = {
        spec.name: dataset.read(spec).filter(batch_filters[spec.name])
        for spec in HISTORY_TABLES
    }
    load_tasks = [
        partial(store.table(t).append, batch_dfs[t.name], f"load{batch_id}")
        for t in HISTORY_TABLES
    ]
    run_concurrently(store.spark, load_tasks)
    return batch_dfs


def _overwrite_and_read(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` and read it back."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _union_tables(
    tables: dict[str, DataFrame], renamed: dict[str, str] = _MEASUREMENT_COLUMN_MAPPING
) -> DataFrame:
    """Rename columns and union the tables by column name, tagging each row with `table_name`."""
    tagged_dfs = [
        df.withColumnsRenamed(renamed).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
