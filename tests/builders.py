"""Test data builders with valid defaults that tests can override per column."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from cablake.plans.staging import stage
from cablake.schemas import DOUBLE, LONG, RAW_SCHEMA, STRING, build_schema
from cablake.sources.storage import Location

NAN, INF = float("nan"), float("inf")
ZONE_SCHEMA = build_schema(
    zone_id=LONG,
    zone_name=STRING,
    borough=STRING,
    ring=ArrayType(build_schema(lon=DOUBLE, lat=DOUBLE)),
)
STAND_SCHEMA = build_schema(stand_id=LONG, stand_name=STRING, lon=DOUBLE, lat=DOUBLE)

ts = datetime.fromisoformat


def make_raw_trip(**overrides) -> dict:
    trip = {
        "vendor_name": "ABC",
        "Trip_Pickup_DateTime": "2009-01-15 08:00:00",
        "Trip_Dropoff_DateTime": "2009-01-15 08:12:30",
        "Passenger_Count": 2,
        "Trip_Distance": 2.5,
        "Start_Lon": -63.5,
        "Start_Lat": 38.7,
        "Rate_Code": None,
        "store_and_forward": None,
        "End_Lon": -63.48,
        "End_Lat": 38.72,
        "Payment_Type": "Cash",
        "Fare_Amt": 10.0,
        "surcharge": 0.5,
        "mta_tax": None,
        "Tip_Amt": 0.0,
        "Tolls_Amt": 0.0,
        "Total_Amt": 10.5,
        "source_month": "2009-01",
    }
    assert overrides.keys() <= trip.keys()
    return trip | overrides


def make_metered_trips(
    month: str, count: int = 12, per_mile: float = 2.0
) -> list[dict]:
    """Build distinct trips with a fare of exactly ``3 + per_mile * miles + 0.25 * minutes``."""
    trips = []
    for n in range(count):
        miles = 1 + n * 7 % 11 / 2
        minutes = 5 + n * 5 % 13
        hour = f"{month}-{1 + n % 28:02} {n % 24:02}"
        trips.append(
            make_raw_trip(
                Trip_Pickup_DateTime=f"{hour}:00:00",
                Trip_Dropoff_DateTime=f"{hour}:{minutes:02}:00",
                Trip_Distance=miles,
                End_Lat=38.71 + n * n % 17 / 500,
                Fare_Amt=3 + per_mile * miles + 0.25 * minutes,
                source_month=month,
            )
        )
    return trips


def make_correction(
    correction_id: int, issued_at: str, change_kind: str = "put", **overrides
) -> dict:
    header = {"correction_id": correction_id, "issued_at": ts(issued_at)}
    return header | {"change_kind": change_kind} | make_raw_trip(**overrides)


def make_zone_trip(**overrides) -> dict:
    return {
        "vendor_code": "ABC",
        "pickup_at": ts("2010-04-15 08:00:00"),
        "dropoff_at": ts("2010-04-15 08:10:00"),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "pickup_zone_id": 1,
        "dropoff_zone_id": 2,
        "payment_code": 2,
        "fare_amount": 10.0,
        "total_amount": 10.0,
        "source_month": "2010-04",
    } | overrides


def make_fare_request(
    request_id: int, request_time: str = "2009-01-15 07:55:00", **overrides
) -> dict:
    return {
        "request_id": request_id,
        "requested_at": ts(request_time),
        "received_at": ts(request_time),
        "start_lon": -63.5,
        "start_lat": 38.7,
        "end_lon": -63.48,
        "end_lat": 38.72,
        "planned_miles": 2.0,
        "planned_minutes": 8.0,
    } | overrides


def make_zone(
    zone_id: int, vertices: list[tuple] | None, borough: str | None = "Centre"
) -> dict:
    ring = vertices and [{"lon": lon, "lat": lat} for lon, lat in vertices]
    return {
        "zone_id": zone_id,
        "zone_name": f"Zone {zone_id}",
        "borough": borough,
        "ring": ring,
    }


def make_box(west: float, south: float, east: float, north: float) -> list[tuple]:
    return [(west, south), (east, south), (east, north), (west, north)]


def table(
    spark: SparkSession, rows: list[dict], schema: StructType = RAW_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def staged(spark: SparkSession, raw_trips: list[dict]) -> DataFrame:
    return stage(table(spark, raw_trips))


def write_file(path: Path, rows: list[dict], schema: StructType = RAW_SCHEMA) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)
    return str(path)


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values into a list, preserving row order."""
    return [value for (value,) in df.select(column).collect()]


def snapshot_files(location: Location) -> set[tuple[str, int]]:
    """Return the path and modification time of every file, for detecting changes."""
    files = (path for path in Path(location.uri).rglob("*") if path.is_file())
    return {(str(path), path.stat().st_mtime_ns) for path in files}
