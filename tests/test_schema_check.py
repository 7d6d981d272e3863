"""Tests for validating a DataFrame against the contract schema."""

import pytest
from pyspark.sql.types import StructType

from cablake.operators.schema_check import (
    SchemaMismatchError,
    compare_schemas,
    require_schema,
)
from cablake.schemas import CONTRACT_SCHEMA
from tests.builders import make_raw_trip, table


def test_valid_dataframe_is_returned_unchanged_regardless_of_metadata(spark):
    df = table(spark, [make_raw_trip()], CONTRACT_SCHEMA).withMetadata(
        "Fare_Amt", {"unit": "dollar"}
    )
    assert require_schema(df) is df


def test_mismatch_error_lists_all_differences(spark):
    df = table(spark, [], CONTRACT_SCHEMA).withColumnRenamed("Total_Amt", "total")
    with pytest.raises(SchemaMismatchError, match="total: extra.*Total_Amt: missing"):
        require_schema(df)


@pytest.mark.parametrize(
    ("found", "problems"),
    [
        ("a int, b string", {}),
        ("a int", {"b": "missing"}),
        ("a int, B string", {"B": "extra", "b": "missing"}),
        ("a int, b string, a int", {"a": "extra"}),
        ("a bigint, b string", {"a": "retyped"}),
        ("b string, a bigint", {"a": "retyped", "b": "moved"}),
        ("a int not null, b string", {"a": "nullability"}),
    ],
)
def test_compare_schemas_reports_most_severe_problem_per_column(spark, found, problems):
    differences = compare_schemas(
        StructType.fromDDL(found), StructType.fromDDL("a int, b string")
    )
    assert {
        difference.column_name: difference.problem for difference in differences
    } == problems
