"""Output folders and streaming workspaces for the built-in queries."""

from pyspark.sql import SparkSession

from junctionflow.operators.congestion import DEFAULT_WINDOW_RULE, WindowRule
from junctionflow.schemas import HISTORY_TABLES, TableSpec
from junctionflow.sources.dataset import Dataset
from junctionflow.sources.scratch import create_scratch_folder
from junctionflow.sources.store import TrafficStore
from junctionflow.streaming.application import TrafficApplication
from junctionflow.streaming.runner import Runner


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if provided, otherwise a new scratch folder."""
    return out_dir or create_scratch_folder(spark, "output")


def prepare_stream_workspace(
    spark: SparkSession, out_dir: str | None
) -> tuple[str, Runner]:
    """Return an output folder and a runner that stores its checkpoints there."""
    folder = resolve_output_folder(spark, out_dir)
    return folder, Runner(f"{folder}/checkpoints")


def stream_backlog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    tables: tuple[TableSpec, ...] = HISTORY_TABLES,
    rule: WindowRule = DEFAULT_WINDOW_RULE,
) -> TrafficStore:
    """Stream unprocessed messages into a store in the output folder without dropping late data."""
    folder, runner = prepare_stream_workspace(spark, out_dir)
    store = TrafficStore(spark, folder)
    application = TrafficApplication(store, runner, tables, lateness=None, rule=rule)
    application.run(Dataset(spark, data_dir).message_stream())
    return store
