"""Run streaming jobs on files arriving in an inbox directory.

Spark's file source tracks which files belong to each batch, but is only used to list them. Rows are
read after the job's `SchemaValidator` has checked each file's actual schema. Jobs store their state
in tables rather than on the executors, and are idempotent when a batch is replayed.
"""

from abc import ABC, abstractmethod
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cablake.session import WRITE_SETTINGS, default_settings, sized_shuffle_partitions
from cablake.sources.storage import Location
from cablake.streaming.inbox import SchemaValidator

# Maximum input size per batch when the inbox has a backlog.
BATCH_BYTES = 64 * 2**30
# Scale the task count with batch size, not the task size, so hash tables and sorts do not spill.
# This much Parquet holds under half a million trips, whose fingerprints take about half the space.
TASK_BYTES = 16 * 2**20
SMALL_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": str(TASK_BYTES),
    "spark.sql.files.openCostInBytes": str(TASK_BYTES // 32),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TASK_BYTES // 2),
}
# The fixed schema of Spark's "binaryFile" source.
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


class StreamJob(ABC):
    """Incrementally updates a table under ``location`` from files matching ``input_schema``."""

    input_schema: StructType

    def __init__(self, location: Location):
        self.location = location
        self.gate = SchemaValidator(location / "refused", self.input_schema)

    @abstractmethod
    def consume(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a batch and write its changes. The latest batch may be replayed on restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's committed output."""


def run_available_now(
    job: StreamJob, inbox: Location, batch_bytes: int = BATCH_BYTES
) -> None:
    """Recursively process all files currently under ``inbox``, oldest first, then stop."""
    _run(job, inbox, batch_bytes, availableNow=True)


def run_on_interval(
    job: StreamJob, inbox: Location, seconds: int, batch_bytes: int = BATCH_BYTES
) -> None:
    """Poll the inbox every ``seconds`` until the query fails or is stopped."""
    _run(job, inbox, batch_bytes, processingTime=f"{seconds} seconds")


def _run(job: StreamJob, inbox: Location, batch_bytes: int, **trigger_options) -> None:
    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        file_sizes = {unquote(uri): size for uri, size in files_df.collect()}
        with (
            sized_shuffle_partitions(inbox.spark, sum(file_sizes.values()), TASK_BYTES),
            default_settings(inbox.spark, SMALL_TASK_SETTINGS | WRITE_SETTINGS),
        ):
            job.consume(job.gate.admit(sorted(file_sizes), batch_id), batch_id)

    # By default, Spark ignores files more than a week older than the latest file.
    reader = inbox.spark.readStream.options(
        recursiveFileLookup=True, maxFileAge="36500d", maxBytesPerTrigger=batch_bytes
    )
    query = (
        reader.load(inbox.uri, "binaryFile", FILE_SCHEMA)
        .select("_metadata.file_path", "length")
        .writeStream.foreachBatch(process_batch)
        .trigger(**trigger_options)
        .start(checkpointLocation=(job.location / "checkpoint").uri)
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
