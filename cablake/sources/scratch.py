"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from cablake.session import is_local
from cablake.sources.storage import Location, OwnedDirectories

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def create_scratch_dir(spark: SparkSession, prefix: str) -> Location:
    """Create a directory that all executors can access and that is deleted on application exit."""
    return _scratch_root(spark).make_temporary_folder(f"{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, directory: Location | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that it is computed only once.

    Unlike a cache, the table survives executor loss, and later scans benefit from column
    pruning. ``directory`` must be empty and defaults to a new scratch directory.
    """
    directory = directory or create_scratch_dir(df.sparkSession, "table")
    df.write.mode("append").parquet(directory.uri)
    return df.sparkSession.read.schema(df.schema).parquet(directory.uri)


class IterationCheckpointer:
    """Checkpoints an iterative computation where each iteration reads only the previous one."""

    def __init__(self, spark: SparkSession):
        self._root = create_scratch_dir(spark, "passes")
        self._own = OwnedDirectories()
        self._count = 0

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, then delete the previous checkpoint once the write has succeeded."""
        self._count += 1
        checkpoint_df = materialize(
            df, self._own.claim(self._root / f"pass-{self._count}")
        )
        self._own.remove(self._root / f"pass-{self._count - 1}")
        return checkpoint_df


def _scratch_root(spark: SparkSession) -> Location:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if root is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cablake-"))
        root = sc.getCheckpointDir()
    return Location(spark, root)
