"""Fault injection: crash the application between write and commit to test recovery on restart."""

from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from junctionflow.streaming.application import TrafficApplication
from junctionflow.streaming.runner import Batch, Runner, Sink


class DrillCrash(Exception):
    """Raised to fail a query after a batch is written but before Spark commits it."""


class CrashingRunner(Runner):
    """A runner whose queries crash in their first batch, forcing a replay on restart."""

    def start_batches(
        self, name: str, stream: DataFrame, sink: Sink, **options
    ) -> StreamingQuery:
        def write_then_crash(batch_df: DataFrame, batch: Batch) -> None:
            sink(batch_df, batch)
            raise DrillCrash(str(batch))

        return super().start_batches(name, stream, write_then_crash, **options)


def await_crash(*queries: StreamingQuery) -> None:
    """Wait for `CrashingRunner` queries to terminate, re-raising any unexpected failure."""
    try:
        for query in queries:
            try:
                query.awaitTermination()
            except StreamingQueryException as exc:
                if DrillCrash.__name__ not in str(exc):
                    raise
    finally:
        for query in queries:
            query.stop()


def run_until_crash(application: TrafficApplication, messages: DataFrame) -> None:
    """Write the next batch to every table of the application without committing it."""
    crashing_app = replace(
        application, runner=CrashingRunner(application.runner.checkpoints)
    )
    await_crash(*crashing_app.start(messages))
