"""Bitmap filtering of Parquet rows, so that only a few columns are shuffled instead of full rows.

Each row is identified by its file and row index. The selected row IDs are encoded as a bitmap,
which is used to filter a second scan of the same files.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bit_or, broadcast, col, expr, when

from cablake.sources.tables import create_local_df

ROW_ID_COL = "row_place"
# Number of low bits of a row ID that hold the row index; the higher bits hold the file index.
INDEX_BITS = 40
# Number of 64-bit words per bitmap block.
BLOCK_WORDS = 16


def supports_row_ids(df: DataFrame) -> bool:
    """Return whether each row maps to a distinct row in a Parquet file."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    if (
        plan.nodeName() != "LogicalRelation"
        or plan.relation().toString().lower() != "parquet"
    ):
        return False
    # A file listed twice is read twice, which would produce duplicate row IDs.
    return len(plan.relation().inputFiles()) == len(df._jdf.inputFiles())


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add `ROW_ID_COL`, an ID that is stable across scans regardless of how files are split."""
    indexed_df = df.withColumns(
        {"row_file": col("_metadata.file_path"), ROW_ID_COL: col("_metadata.row_index")}
    )
    files = sorted(
        file for (file,) in indexed_df.select("row_file").distinct().collect()
    )
    file_offsets = [
        (file, file_index << INDEX_BITS) for file_index, file in enumerate(files)
    ]
    offsets_df = create_local_df(
        df.sparkSession, file_offsets, "row_file string, file_start bigint"
    )
    return (
        indexed_df.join(broadcast(offsets_df), "row_file")
        .withColumn(ROW_ID_COL, col("file_start") + col(ROW_ID_COL))
        .drop("row_file", "file_start")
    )


def build_row_bitmap(selected_df: DataFrame) -> DataFrame:
    """Encode the row IDs in ``selected_df`` as a bitmap, with one row per non-empty block."""
    block, word, mask = _bitmap_address()
    words = (bit_or(when(word == n, mask).otherwise(0)) for n in range(BLOCK_WORDS))
    return selected_df.groupBy(block.alias("row_block")).agg(
        array(*words).alias("row_marks")
    )


def filter_by_bitmap(df: DataFrame, bitmap_df: DataFrame) -> DataFrame:
    """Keep the rows whose IDs are set in ``bitmap_df``, then drop `ROW_ID_COL`."""
    block, word, mask = _bitmap_address()
    is_set = col("row_marks")[word].bitwiseAND(mask) != 0
    return df.join(bitmap_df, (col("row_block") == block) & is_set, "left_semi").drop(
        ROW_ID_COL
    )


def _bitmap_address() -> tuple[Column, Column, Column]:
    """Return a row ID's block index, word index within the block, and bit mask within the word."""
    return (
        expr(f"{ROW_ID_COL} div {64 * BLOCK_WORDS}"),
        expr(f"int({ROW_ID_COL} div 64 % {BLOCK_WORDS})"),
        expr(f"shiftleft(1L, int({ROW_ID_COL} % 64))"),
    )
