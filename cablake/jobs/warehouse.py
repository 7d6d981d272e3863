"""Star schema warehouse with one fact row per staged trip and dimensions shared by all months.

Surrogate keys are hashes of the dimension attributes. Facts therefore get their foreign keys
without a join or a shuffle, and keys stay stable when a month is reloaded. On a hash collision,
the load fails before publishing anything that depends on the colliding members.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, isnull, struct, xxhash64
from pyspark.sql.types import StructType

from cablake.functions.clock import date_of, time_bin
from cablake.functions.geo import grid_cell
from cablake.operators.joins import Lookup
from cablake.schemas import (
    DATE,
    END_COLS,
    FARE_COL,
    INT,
    LONG,
    MONTH_COL,
    PICKUP_COL,
    STAGED_SCHEMA,
    START_COLS,
    STRING,
    VENDOR_COL,
    select_fields,
    build_schema,
)
from cablake.session import run_concurrently
from cablake.sources.monthly import MonthlyTable
from cablake.sources.scratch import materialize
from cablake.sources.storage import Location
from cablake.sources.tables import create_empty_df

CELLS_PER_DEGREE = 1000
MEASURES = ("passenger_count", FARE_COL, "haversine_distance")
DIMENSION_SCHEMAS = {
    "vendor": build_schema(vendor_name=STRING),
    "payment": build_schema(payment_type=STRING),
    "period": build_schema(pickup_date=DATE, time_bin=STRING),
    "place": build_schema(x=INT, y=INT),
}
# Foreign key column -> (referenced dimension, trip columns holding that dimension's attributes).
FOREIGN_KEYS = {
    "vendor_key": ("vendor", ["vendor_name"]),
    "payment_key": ("payment", ["payment_type"]),
    "period_key": ("period", ["pickup_date", "time_bin"]),
    "start_key": ("place", ["start_x", "start_y"]),
    "end_key": ("place", ["end_x", "end_y"]),
}
FACT_SCHEMA = build_schema(
    select_fields(STAGED_SCHEMA, MONTH_COL, PICKUP_COL, *MEASURES),
    **dict.fromkeys(FOREIGN_KEYS, LONG),
)


class KeyCollisionError(RuntimeError):
    """Raised when two members of a dimension hash to the same surrogate key."""


def key_of(*cols: Column) -> Column:
    """Compute a surrogate key. xxhash64 skips nulls, so null flags are hashed as well."""
    return xxhash64(*cols, *map(isnull, cols))


@dataclass(frozen=True)
class Dimension:
    """A dimension table with one row per ``key``. Each load with new members adds a partition."""

    location: Location
    values: StructType

    def read(self) -> DataFrame:
        spark = self.location.spark
        schema = build_schema(build_schema(key=LONG), self.values)
        if not (load_ids := self.location.finished_partitions("load")):
            return create_empty_df(spark, schema)
        return spark.read.schema(schema).parquet(
            *(self._folder(load_id).uri for load_id in load_ids)
        )

    def add(self, members_df: DataFrame) -> None:
        """Deduplicate ``members_df`` and append the members that are not already stored."""
        attribute_cols = self.values.names
        incoming_df = members_df.distinct().select(
            key_of(*map(col, attribute_cols)).alias("key"), *attribute_cols
        )
        existing_df = self.read()
        new_df = materialize(incoming_df.subtract(existing_df))
        if new_df.isEmpty():
            return
        if (
            collision := existing_df.union(new_df)
            .groupBy("key")
            .count()
            .filter("count > 1")
            .first()
        ):
            raise KeyCollisionError(
                f"{self.location.uri}: two members have key {collision.key}"
            )
        partition_dir = self._folder(len(self.location.finished_partitions("load")))
        new_df.write.parquet(partition_dir.uri, mode="overwrite")
        partition_dir.mark_finished()

    def _folder(self, load_id: int | str) -> Location:
        return self.location / f"load={load_id}"


class Warehouse:
    """A fact table partitioned by month, and its four dimension tables."""

    def __init__(self, location: Location):
        self.facts = MonthlyTable(location / "trip_facts", FACT_SCHEMA)
        self.dimensions = {
            name: Dimension(location / name, schema)
            for name, schema in DIMENSION_SCHEMAS.items()
        }

    def load(self, staged_df: DataFrame, months: Sequence[str]) -> None:
        """Overwrite the facts for ``months``, loading dimensions first for referential integrity."""
        trips_df = staged_df.filter(col(MONTH_COL).isin(*months)).select(
            MONTH_COL,
            PICKUP_COL,
            *MEASURES,
            VENDOR_COL,
            "payment_type",
            date_of(PICKUP_COL).alias("pickup_date"),
            time_bin(PICKUP_COL).alias("time_bin"),
            *grid_cell(START_COLS, CELLS_PER_DEGREE, ("start_x", "start_y")),
            *grid_cell(END_COLS, CELLS_PER_DEGREE, ("end_x", "end_y")),
        )

        def load_dimension(name: str) -> None:
            members = (
                struct(cols).cast(DIMENSION_SCHEMAS[name])
                for dim, cols in FOREIGN_KEYS.values()
                if dim == name
            )
            self.dimensions[name].add(trips_df.select(inline(array(*members))))

        run_concurrently(
            staged_df.sparkSession,
            *(partial(load_dimension, name) for name in DIMENSION_SCHEMAS),
        )
        key_exprs = {
            key_col: key_of(*map(col, cols))
            for key_col, (_, cols) in FOREIGN_KEYS.items()
        }
        self.facts.replace(trips_df.withColumns(key_exprs), months)

    def read(self) -> DataFrame:
        """Return denormalised facts, with each foreign key followed by its dimension attributes."""
        lookups = {
            name: Lookup(dimension.read())
            for name, dimension in self.dimensions.items()
        }
        facts_df = self.facts.read()
        output_cols = [MONTH_COL, PICKUP_COL]
        for key_col, (name, attribute_cols) in FOREIGN_KEYS.items():
            joined_df = lookups[name].join_to(
                facts_df.withColumnRenamed(key_col, "key"), ["key"]
            )
            renames = zip(
                lookups[name].rows.columns, [key_col, *attribute_cols], strict=True
            )
            facts_df = joined_df.withColumnsRenamed(dict(renames))
            output_cols += [key_col, *attribute_cols]
        return facts_df.select(*output_cols, *MEASURES)
