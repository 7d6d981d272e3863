"""Cleaning steps that can each be applied with ``DataFrame.transform``.

Default arguments refer to columns of the raw schema contract. Invalid values become null instead
of failing the job, whether or not the session is in ANSI mode.
"""

import re
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType, StringType

from cablake.functions.clock import parse_timestamp
from cablake.functions.geo import Point, has_valid_coordinates
from cablake.functions.values import normalize_code, parse_number
from cablake.schemas import (
    FLOAT,
    INT,
    RAW_END_COLS,
    RAW_EXTRA_CHARGE_COLS,
    RAW_START_COLS,
    RAW_TIME_COLS,
)

# Defaults for missing values in raw trips.
TRIP_DEFAULTS = {
    "Rate_Code": "Standard",
    "store_and_forward": "N",
    **dict.fromkeys(RAW_EXTRA_CHARGE_COLS, 0),
}
# Target types for downcasting raw numeric columns during staging.
TRIP_NUMERIC_TYPES = {"Passenger_Count": INT, "Trip_Distance": FLOAT}
# Raw code columns, which meters format inconsistently.
TRIP_CODE_COLS = ("vendor_name", "Payment_Type")


class ColumnNameCollisionError(ValueError):
    """Raised when multiple columns normalize to the same name."""


def get_string_columns(rows: DataFrame, names: Collection[str]) -> list[str]:
    """Return the string columns among ``names``, matching case-insensitively as Spark does."""
    types = {field.name.lower(): field.dataType for field in rows.schema}
    if missing_cols := [name for name in names if name.lower() not in types]:
        raise ValueError(f"no columns {missing_cols} among {rows.columns}")
    return [name for name in names if isinstance(types[name.lower()], StringType)]


def deduplicate(rows: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop duplicate rows, treating null as equal to null and NaN as equal to NaN.

    Each task deduplicates locally before the shuffle, so heavily duplicated rows cause no skew.
    """
    return rows.distinct() if subset is None else rows.dropDuplicates(list(subset))


def fill_defaults(
    rows: DataFrame,
    defaults: Mapping[str, str | float] = TRIP_DEFAULTS,
    skip_absent: bool = False,
) -> DataFrame:
    """Fill nulls, and NaNs in numeric columns, with each column's default.

    String defaults apply only to string columns and numeric defaults only to numeric ones, so the
    same defaults work across schemas with different column types. A column missing from ``rows``
    raises an error unless ``skip_absent`` is set.
    """
    existing_cols = {name.lower() for name in rows.columns}
    names = [
        name for name in defaults if name.lower() in existing_cols or not skip_absent
    ]
    string_cols = get_string_columns(rows, names)
    fill_values = {
        n: defaults[n]
        for n in names
        if isinstance(defaults[n], str) == (n in string_cols)
    }
    return rows.fillna(fill_values) if fill_values else rows


def cast_numbers(
    rows: DataFrame, types: Mapping[str, NumericType] = TRIP_NUMERIC_TYPES
) -> DataFrame:
    """Cast string or numeric columns to ``types``; invalid or out-of-range values become null."""
    string_cols = get_string_columns(rows, types)

    def cast_column(name: str, dtype: NumericType) -> Column:
        return (
            parse_number(name, dtype)
            if name in string_cols
            else col(name).try_cast(dtype)
        )

    return rows.withColumns(
        {name: cast_column(name, dtype) for name, dtype in types.items()}
    )


def normalize_codes(
    rows: DataFrame, columns: Sequence[str] = TRIP_CODE_COLS
) -> DataFrame:
    """Trim and upper-case the values of code columns."""
    return rows.withColumns({name: normalize_code(name) for name in columns})


def parse_times(rows: DataFrame, columns: Sequence[str] = RAW_TIME_COLS) -> DataFrame:
    """Parse ``yyyy-MM-dd HH:mm:ss`` strings as wall-clock timestamps; skip non-string columns."""
    return rows.withColumns(
        {name: parse_timestamp(name) for name in get_string_columns(rows, columns)}
    )


def keep_on_globe(
    rows: DataFrame, start: Point = RAW_START_COLS, end: Point = RAW_END_COLS
) -> DataFrame:
    """Keep rows with valid start and end coordinates."""
    return rows.filter(has_valid_coordinates(start, end))


def normalize_headers(rows: DataFrame) -> DataFrame:
    """Lower-case column names and replace all but ASCII letters and digits with ``_``."""
    headers_by_name = defaultdict(list)
    for header in rows.columns:
        headers_by_name[re.sub("[^a-z0-9]", "_", header.lower())].append(header)
    if collisions := {
        name: headers for name, headers in headers_by_name.items() if len(headers) > 1
    }:
        raise ColumnNameCollisionError(f"headers would share a name: {collisions}")
    return rows.toDF(*headers_by_name)
