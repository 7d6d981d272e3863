"""Validate a table's schema against a schema contract. Only metadata is read."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from cablake.schemas import CONTRACT_SCHEMA, INT, STRING, build_schema

DIFFERENCE_SCHEMA = build_schema(
    column_name=STRING,
    problem=STRING,
    expected_type=STRING,
    found_type=STRING,
    expected_position=INT,
    found_position=INT,
)


class SchemaDifference(NamedTuple):
    """A schema mismatch for a single column. Positions are 1-based."""

    column_name: str
    problem: str
    expected_type: str | None
    found_type: str | None
    expected_position: int | None
    found_position: int | None

    def __str__(self) -> str:
        sides = (
            ("expected", self.expected_type, self.expected_position),
            ("found", self.found_type, self.found_position),
        )
        detail = ", ".join(
            f"{side} {dtype} at {position}" for side, dtype, position in sides if dtype
        )
        return f"{self.column_name}: {self.problem} ({detail})"


class SchemaMismatchError(AssertionError):
    """Raised when a table does not match the expected schema; see ``differences`` for details."""

    def __init__(self, differences: list[SchemaDifference]):
        super().__init__("not the agreed schema: " + "; ".join(map(str, differences)))
        self.differences = differences


def require_schema(df: DataFrame, expected: StructType = CONTRACT_SCHEMA) -> DataFrame:
    """Return ``df`` if its schema matches ``expected`` exactly, or raise `SchemaMismatchError`."""
    if differences := compare_schemas(df.schema, expected):
        raise SchemaMismatchError(differences)
    return df


def compare_schemas(
    actual: StructType, expected: StructType = CONTRACT_SCHEMA
) -> list[SchemaDifference]:
    """List the columns that are missing, extra, or differ in type, position or nullability.

    Names are matched exactly, and duplicate names are reported as extra. Field metadata is ignored.
    """
    unmatched_fields = {
        field.name: (position, field) for position, field in enumerate(expected, 1)
    }
    differences = []
    for position, field in enumerate(actual, 1):
        expected_position, expected_field = unmatched_fields.pop(
            field.name, (None, None)
        )
        if expected_field is None:
            problem = "extra"
        elif expected_field.dataType != field.dataType:
            problem = "retyped"
        elif expected_position != position:
            problem = "moved"
        elif expected_field.nullable != field.nullable:
            problem = "nullability"
        else:
            continue
        differences.append(
            SchemaDifference(
                field.name,
                problem,
                _type_name(expected_field),
                _type_name(field),
                expected_position,
                position,
            )
        )
    return differences + [
        SchemaDifference(name, "missing", _type_name(field), None, position, None)
        for name, (position, field) in unmatched_fields.items()
    ]


def _type_name(field: StructField | None) -> str | None:
    return field and field.dataType.simpleString()
