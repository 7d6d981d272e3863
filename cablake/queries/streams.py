"""Queries that replay a table through a streaming job, with restarts, and return its output."""

from pyspark.sql import DataFrame, SparkSession

from cablake.functions.clock import epoch_micros
from cablake.jobs.processing import publish_models
from cablake.plans.staging import stage
from cablake.queries.inputs import read_delivery, create_scratch_lake, read_raw_trips
from cablake.sources.scratch import create_scratch_dir
from cablake.sources.tables import read_table
from cablake.streaming.replay import replay
from cablake.streaming.requests import DemandWindowsStream, FareQuotesStream
from cablake.streaming.spells import ZoneSessionsStream
from cablake.streaming.trips import (
    CorrectionsStream,
    DailyMetricsStream,
    FareModelStream,
    StagedTripsStream,
)


def stream_stage_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Stage a stream of raw trips, deduplicating across micro-batches."""
    return replay(
        StagedTripsStream(create_scratch_dir(spark, "stream")),
        read_raw_trips(spark, tables),
    )


def stream_analyst_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Incrementally update the analyst metrics by date and time bin from a stream of raw trips."""
    return replay(
        DailyMetricsStream(create_scratch_dir(spark, "stream")),
        read_raw_trips(spark, tables),
    )


def stream_refit_fare_model(spark: SparkSession, tables: str) -> DataFrame:
    """Update the full-history fare model after each micro-batch of raw trips."""
    job = FareModelStream(create_scratch_dir(spark, "stream"))
    return replay(job, read_raw_trips(spark, tables)).drop("mean_fare")


def stream_latest_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest correction for each trip, handling duplicate and out-of-order events."""
    job = CorrectionsStream(create_scratch_dir(spark, "stream"))
    return replay(job, read_table(spark, tables, "trip_corrections"))


def stream_zone_busy_spells(spark: SparkSession, tables: str) -> DataFrame:
    """Sessionize pickups by zone with a maximum gap of 30 minutes, including late-arriving trips."""
    job = ZoneSessionsStream(create_scratch_dir(spark, "stream"))
    return replay(job, read_table(spark, tables, "zone_trips"))


def stream_request_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Count on-time requests per area in one-hour windows that slide every 15 minutes."""
    job = DemandWindowsStream(create_scratch_dir(spark, "stream"))
    return replay(
        job, read_table(spark, tables, "fare_requests"), epoch_micros("received_at")
    )


def stream_score_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Return one fare quote per streamed request, using the latest saved monthly model."""
    lake = create_scratch_lake(spark)
    delivery = read_delivery(spark, tables)
    publish_models(lake, stage(delivery.rows), delivery.months)
    job = FareQuotesStream(create_scratch_dir(spark, "stream"), lake.models.read())
    return replay(job, read_table(spark, tables, "fare_requests"))
