"""Helpers for column references and literals."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier.

    Expressions used by nearly every plan are written in SQL because a SQL string takes one JVM
    call, whereas each Column API operator takes a dozen.
    """
    return "`" + name.replace("`", "``") + "`"


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM as one JSON string, regardless of length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
