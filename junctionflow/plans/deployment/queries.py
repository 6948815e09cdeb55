"""Traffic police deployment queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from junctionflow.config import TIME_ZONE
from junctionflow.functions.clock import to_local_date
from junctionflow.jobs import exports
from junctionflow.operators import deployment
from junctionflow.plans.defaults import NOW, REPORT_DAY
from junctionflow.plans.workspace import (
    resolve_output_folder,
    stream_backlog,
    prepare_stream_workspace,
)
from junctionflow.schemas import ALERTS, JUNCTIONS, READINGS
from junctionflow.sources.dataset import Dataset
from junctionflow.sources.formats import write_json
from junctionflow.streaming.runner import await_all
from junctionflow.streaming.views import DeploymentBoard


def deployment_ranking(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    zone: str = TIME_ZONE,
    out_dir: str | None = None,
) -> DataFrame:
    """Rank junctions by today's police deployment priority and write the result as JSON."""
    dataset = Dataset(spark, data_dir, zone)
    today = to_local_date(now, zone)
    ranking = deployment.ranking(
        dataset.read(READINGS, today), dataset.read(ALERTS, today), zone=zone
    )
    return write_json(
        ranking, resolve_output_folder(spark, out_dir), "deployment_ranking"
    )


def daily_report_export(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Export a day's hourly volumes and ranking as CSV, and return them joined on `sensor_id`."""
    reports = exports.export_reports(
        Dataset(spark, data_dir), day, resolve_output_folder(spark, out_dir)
    )
    ranking = reports.ranking.withColumnRenamed("junction", "sensor_id")
    recommendations = ranking.select(
        "sensor_id", "peak_hour", "deployment_score", "action"
    )
    return reports.hourly.join(recommendations, "sensor_id")


def messages_to_deployment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream messages into a store, then export and return each day's deployment scores."""
    store = stream_backlog(spark, data_dir, out_dir, tables=(READINGS, ALERTS))
    scores = exports.export_daily_rankings(store, f"{store.location}/reports")
    return deployment.with_hour_label(scores).drop("peak_avg_speed_kmh")


def deployment_ranking_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update daily scores per junction from the reading and alert streams, and return them."""
    dataset = Dataset(spark, data_dir)
    folder, runner = prepare_stream_workspace(spark, out_dir)
    board = DeploymentBoard(spark, folder)
    await_all(*board.start(dataset.stream(READINGS), dataset.stream(ALERTS), runner))
    return board.read().drop("peak_vehicle_count", "peak_avg_speed_kmh")


def daily_deployment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily rankings with each junction's count of consecutive days needing police."""
    return deployment.history(
        _compute_daily_scores(Dataset(spark, data_dir)).drop("peak_avg_speed_kmh")
    )


def deployment_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare next-day alert rates between junctions flagged for deployment and the rest."""
    dataset = Dataset(spark, data_dir)
    return deployment.backtest_scores(
        _compute_daily_scores(dataset), dataset.read(ALERTS)
    )


def deployment_fairness_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each district's deployment rate with the city's, alongside its night-time speed."""
    dataset = Dataset(spark, data_dir)
    readings = dataset.read(READINGS)
    junctions = dataset.read(JUNCTIONS)
    return deployment.compute_district_fairness(
        _compute_daily_scores(dataset), readings, junctions
    )


def _compute_daily_scores(dataset: Dataset) -> DataFrame:
    return deployment.scores(dataset.read(READINGS), dataset.read(ALERTS))
