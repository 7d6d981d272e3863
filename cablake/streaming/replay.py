"""Replay a stored table through a streaming job to backfill history or test checkpoint recovery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from cablake.sources.scratch import create_scratch_dir
from cablake.streaming.runtime import StreamJob, run_available_now

# Each batch is written by only some of the tasks; small row groups let all tasks read it in parallel.
ROW_GROUP_BYTES = 4 * 2**20


def replay(
    job: StreamJob,
    df: DataFrame,
    arrival_order: Column | None = None,
    num_batches: int = 3,
) -> DataFrame:
    """Replay ``df`` through ``job`` in roughly equal batches and return the job's output.

    Rows are batched by the numeric ``arrival_order``, which defaults to their row index within their
    Parquet file. The job is stopped after each batch and restarted from its checkpoint.
    """
    scratch_dir = create_scratch_dir(df.sparkSession, "replay")
    pending_dir = scratch_dir / "waiting"
    inbox_dir = scratch_dir / "inbox"
    inbox_dir.make_folder()

    arrival_order = (
        col("_metadata.row_index") if arrival_order is None else arrival_order
    )
    arrival_df = df.withColumn("arrival", arrival_order.cast("double"))
    boundaries = arrival_df.approxQuantile(
        "arrival", [n / num_batches for n in range(1, num_batches)], 0.01
    )
    batch_expr = sum(
        ((col("arrival") > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    writer = arrival_df.withColumn("batch", batch_expr).drop("arrival").write
    writer.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
        pending_dir.uri, partitionBy="batch"
    )

    for batch_index in range(num_batches):
        if (batch_dir := pending_dir / f"batch={batch_index}").exists():
            batch_dir.move_to(inbox_dir / f"delivery-{batch_index}")
            run_available_now(job, inbox_dir)
    return job.read()
