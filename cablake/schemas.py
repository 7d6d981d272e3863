"""Column names and schemas for the lake's source and stored tables."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONTH_COL = "source_month"
VENDOR_COL = "vendor_name"
PICKUP_COL = "trip_pickup_datetime"
DROPOFF_COL = "trip_dropoff_datetime"
START_COLS = ("start_lon", "start_lat")
END_COLS = ("end_lon", "end_lat")
COORDINATE_COLS = (*START_COLS, *END_COLS)

RAW_TIME_COLS = ("Trip_Pickup_DateTime", "Trip_Dropoff_DateTime")
RAW_START_COLS = ("Start_Lon", "Start_Lat")
RAW_END_COLS = ("End_Lon", "End_Lat")
RAW_EXTRA_CHARGE_COLS = ("surcharge", "mta_tax", "Tip_Amt", "Tolls_Amt")

FEATURE_COLS = ("trip_distance", "trip_duration", "haversine_distance")
FARE_COL = "fare_amt"
FEATURE_AND_FARE_COLS = (*FEATURE_COLS, FARE_COL)
COEFFICIENT_COLS = ("intercept", "coef_distance", "coef_duration", "coef_haversine")

STRING = StringType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by nullable ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the order given."""
    return StructType([schema[name] for name in names])


# Data contract with the publisher of the monthly files: column names, order and types must match.
CONTRACT_SCHEMA = build_schema(
    vendor_name=STRING,
    Trip_Pickup_DateTime=STRING,
    Trip_Dropoff_DateTime=STRING,
    Passenger_Count=LONG,
    Trip_Distance=DOUBLE,
    Start_Lon=DOUBLE,
    Start_Lat=DOUBLE,
    Rate_Code=DOUBLE,
    store_and_forward=DOUBLE,
    End_Lon=DOUBLE,
    End_Lat=DOUBLE,
    Payment_Type=STRING,
    Fare_Amt=DOUBLE,
    surcharge=DOUBLE,
    mta_tax=DOUBLE,
    Tip_Amt=DOUBLE,
    Tolls_Amt=DOUBLE,
    Total_Amt=DOUBLE,
)

RAW_SCHEMA = build_schema(CONTRACT_SCHEMA, source_month=STRING)

QUARANTINE_SCHEMA = build_schema(
    RAW_SCHEMA, bad_column=STRING, reason=STRING, copies=LONG
)

STAGED_SCHEMA = build_schema(
    vendor_name=STRING,
    trip_pickup_datetime=TIMESTAMP_NTZ,
    trip_dropoff_datetime=TIMESTAMP_NTZ,
    passenger_count=INT,
    trip_distance=FLOAT,
    start_lon=DOUBLE,
    start_lat=DOUBLE,
    rate_code=DOUBLE,
    store_and_forward=DOUBLE,
    end_lon=DOUBLE,
    end_lat=DOUBLE,
    payment_type=STRING,
    fare_amt=DOUBLE,
    surcharge=DOUBLE,
    mta_tax=DOUBLE,
    tip_amt=DOUBLE,
    tolls_amt=DOUBLE,
    total_amt=DOUBLE,
    trip_duration=DOUBLE,
    haversine_distance=DOUBLE,
    source_month=STRING,
)

CORRECTED_SCHEMA = build_schema(STAGED_SCHEMA, correction_id=LONG)

_CORRECTION_HEADER = build_schema(
    correction_id=LONG, issued_at=TIMESTAMP_NTZ, change_kind=STRING
)
RAW_CORRECTION_SCHEMA = build_schema(_CORRECTION_HEADER, RAW_SCHEMA)
STAGED_CORRECTION_SCHEMA = build_schema(_CORRECTION_HEADER, STAGED_SCHEMA)
REJECTED_CORRECTION_SCHEMA = build_schema(RAW_CORRECTION_SCHEMA, reason=STRING)

FEATURE_SCHEMA = build_schema(
    source_month=STRING, features=VectorUDT(), fare_amt=DOUBLE
)

FIT_SCHEMA = build_schema(
    training_rows=LONG,
    **dict.fromkeys(COEFFICIENT_COLS, DOUBLE),
    rmse=DOUBLE,
    mean_fare=DOUBLE,
)
MODEL_SCHEMA = build_schema(build_schema(source_month=STRING), FIT_SCHEMA)

DAILY_METRICS_SCHEMA = build_schema(
    pickup_date=DATE,
    time_bin=STRING,
    avg_fare=DOUBLE,
    total_passengers=LONG,
    total_trips=LONG,
    avg_distance=DOUBLE,
)
DAILY_SUMS_SCHEMA = build_schema(
    DAILY_METRICS_SCHEMA,
    fare_sum=DOUBLE,
    fares=LONG,
    distance_sum=DOUBLE,
    distances=LONG,
)
ANALYST_SCHEMA = build_schema(
    build_schema(source_month=STRING), DAILY_METRICS_SCHEMA, row_order=INT
)

HISTORY_SCHEMA = build_schema(
    delivery=STRING,
    source_month=STRING,
    vendor_name=STRING,
    pickup_at=TIMESTAMP_NTZ,
    dropoff_at=TIMESTAMP_NTZ,
    passenger_count=INT,
    trip_distance=FLOAT,
    payment_type=STRING,
    fare_amt=DOUBLE,
    tip_amt=DOUBLE,
    total_amt=DOUBLE,
)

ROUTE_SKETCH_SCHEMA = build_schema(source_month=STRING, trips=LONG, sketch=BinaryType())

ZONE_TRIP_SCHEMA = build_schema(
    vendor_code=STRING,
    pickup_at=TIMESTAMP_NTZ,
    dropoff_at=TIMESTAMP_NTZ,
    passenger_count=LONG,
    trip_distance=DOUBLE,
    pickup_zone_id=LONG,
    dropoff_zone_id=LONG,
    payment_code=INT,
    fare_amount=DOUBLE,
    surcharge=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    total_amount=DOUBLE,
    source_month=STRING,
)

FARE_REQUEST_SCHEMA = build_schema(
    request_id=LONG,
    requested_at=TIMESTAMP_NTZ,
    received_at=TIMESTAMP_NTZ,
    **dict.fromkeys(COORDINATE_COLS, DOUBLE),
    passenger_count=INT,
    planned_miles=DOUBLE,
    planned_minutes=DOUBLE,
)
