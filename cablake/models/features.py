"""Feature tables for data scientists: a feature vector, with the fare as the label."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from cablake.schemas import FARE_COL, FEATURE_COLS


def assemble_features(
    trips: DataFrame, keep: Sequence[str] = (), handle_invalid: str = "error"
) -> DataFrame:
    """Return the ``keep`` columns, ``features`` (miles, minutes, great-circle km) and the fare.

    ``handle_invalid`` sets how null or NaN features are handled: ``error``, ``skip`` or ``keep``.
    """
    assembler = VectorAssembler(
        inputCols=list(FEATURE_COLS), outputCol="features", handleInvalid=handle_invalid
    )
    return assembler.transform(trips).select(*keep, "features", FARE_COL)


def unpack_features(feature_table: DataFrame) -> DataFrame:
    """Expand the ``features`` vector into one named column per feature."""
    passthrough_cols = feature_table.drop("features", FARE_COL).columns
    with_arrays = feature_table.withColumn(
        "features", vector_to_array(feature_table.features)
    )
    feature_cols = (
        with_arrays.features[idx].alias(name) for idx, name in enumerate(FEATURE_COLS)
    )
    return with_arrays.select(*passthrough_cols, *feature_cols, FARE_COL)
