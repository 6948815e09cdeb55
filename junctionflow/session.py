"""SparkSession setup for the CLI."""

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Spark's default, INT96, has no statistics, which prevents row group skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split join partitions skewed by high-volume sensors, even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prevent long-running jobs from accumulating checkpoints for every batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The tuning does not affect results.

    Omit `master` when using spark-submit, which supplies it along with the cluster resources.
    """
    builder = SparkSession.builder.appName("junctionflow")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()
