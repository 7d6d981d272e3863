"""Fault injection that simulates an application crash at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import SparkSession

from cablake.session import default_settings
from cablake.sources.storage import Location


class SimulatedJobFailure(Exception):
    """Raised to deliberately fail a job in a test."""


@contextmanager
def stop_before_marker(spark: SparkSession, fragment: str) -> Iterator[None]:
    """Fail writes to paths containing ``fragment``, leaving data files but no success marker."""
    original_mark_finished = Location.mark_finished

    def fail_or_mark_finished(location: Location) -> None:
        if fragment in location.uri:
            raise SimulatedJobFailure(location.uri)
        original_mark_finished(location)

    no_marker_conf = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    with default_settings(spark, no_marker_conf), patch.object(
        Location, "mark_finished", fail_or_mark_finished
    ):
        yield
