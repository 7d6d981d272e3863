"""Synthetic input tables for a small city, with the data quality issues the jobs must handle."""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from cablake import schemas
from cablake.schemas import (
    RAW_END_COLS,
    RAW_EXTRA_CHARGE_COLS,
    RAW_START_COLS,
    RAW_TIME_COLS,
    STRING,
    build_schema,
)
from tests.builders import (
    INF,
    NAN,
    STAND_SCHEMA,
    ZONE_SCHEMA,
    ts,
    make_box,
    make_correction,
    make_fare_request,
    make_raw_trip,
    write_file,
    make_zone,
    make_zone_trip,
)

EDGE_CASE_TIMES = [
    *(
        None,
        "",
        "clock not set",
        "2009-02-30 10:00:00",
        "2009-01-14 25:00:00",
        "2009-1-5 1:02:03",
    ),
    *(
        "2009-01-05T10:00:00",
        "2009-01-05 10:00:00.250",
        "2009-01-05",
        " 2009-01-05 10:00:00 ",
    ),
    *(
        "1969-12-31 23:59:59",
        "2036-02-07 06:28:16",
        "2009-03-08 02:30:00",
        "2009-11-01 01:30:00",
    ),
]
EDGE_CASE_COORDINATES = [
    None,
    NAN,
    INF,
    -INF,
    0.0,
    -0.0,
    90.0,
    -90.0,
    180.0,
    -180.0,
    180.000001,
    -635.2,
]
EDGE_CASE_AMOUNTS = [None, NAN, INF, 0.0, -7.5, 0.125, 655.35]
EDGE_CASE_COUNTS = [None, 0, -1, 2**31 - 1, 2**31, 2**63 - 1]
EDGE_CASE_CODES = [None, "", "   ", " abc ", "ABC\t", "\xa0ABC", "örb", "x" * 4000]
EDGE_CASE_RAW_VALUES = {
    **dict.fromkeys(RAW_TIME_COLS, EDGE_CASE_TIMES),
    **dict.fromkeys(RAW_START_COLS + RAW_END_COLS, EDGE_CASE_COORDINATES),
    **dict.fromkeys(
        (*RAW_EXTRA_CHARGE_COLS, "Fare_Amt", "Total_Amt", "Trip_Distance"),
        EDGE_CASE_AMOUNTS,
    ),
    **dict.fromkeys(("vendor_name", "Payment_Type"), EDGE_CASE_CODES),
    "Passenger_Count": EDGE_CASE_COUNTS,
}
EDGE_CASE_ZONE_VALUES = {
    **dict.fromkeys(("pickup_at", "dropoff_at"), [None, ts("1969-12-31 23:59:59.5")]),
    **dict.fromkeys(
        ("pickup_zone_id", "dropoff_zone_id", "payment_code"), [None, 99, -1]
    ),
    **dict.fromkeys(("fare_amount", "tip_amount", "trip_distance"), EDGE_CASE_AMOUNTS),
    "vendor_code": EDGE_CASE_CODES,
    "passenger_count": EDGE_CASE_COUNTS,
}
EDGE_CASE_REQUEST_VALUES = {
    **dict.fromkeys(schemas.COORDINATE_COLS, EDGE_CASE_COORDINATES),
    **dict.fromkeys(("planned_miles", "planned_minutes"), EDGE_CASE_AMOUNTS),
}
TEXT_VALUES = {
    "Passenger_Count": [
        None,
        "",
        "2",
        " 03\t",
        "+1",
        "-1",
        "2.7",
        "two",
        "２",
        "2147483648",
    ],
    "Trip_Distance": [
        None,
        " ",
        "1.4",
        ".85",
        "3.",
        "1.2e1",
        "-0.6",
        "2,35",
        "4 mi",
        "NaN",
        "1f",
    ],
    "Rate_Code": [None, "", " Airport ", "Standard"],
    "store_and_forward": [None, " ", "y", "N"],
}
TEXT_TRIP_SCHEMA = build_schema(
    **{
        f.name: STRING if f.name in TEXT_VALUES else f.dataType
        for f in schemas.RAW_SCHEMA
    }
)
SCHEMAS = {
    "cab_trips": schemas.RAW_SCHEMA,
    "reissued_trips": schemas.RAW_SCHEMA,
    "text_trips": TEXT_TRIP_SCHEMA,
    "zone_trips": schemas.ZONE_TRIP_SCHEMA,
    "trip_corrections": schemas.RAW_CORRECTION_SCHEMA,
    "fare_requests": schemas.FARE_REQUEST_SCHEMA,
    "city_zones": ZONE_SCHEMA,
    "cab_stands": STAND_SCHEMA,
}


def write_tables(output_dir: Path, **rows: list[dict]) -> str:
    """Write every input table to ``output_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_file(output_dir / f"{name}.parquet", rows.get(name, []), schema)
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    rng = Random(seed)
    months = ("2008-12", "2009-01", "2009-03")
    valid_trips = [_random_trip(rng, month) for month in months for _ in range(150)]
    trips = _inject_edge_cases(
        rng, valid_trips, EDGE_CASE_RAW_VALUES
    ) + _make_boundary_trips(valid_trips)
    trips += [trips[0]] * (len(trips) // 2)
    rng.shuffle(trips)
    january_trips = [trip for trip in trips if trip["source_month"] == "2009-01"]
    return write_tables(
        output_dir,
        cab_trips=trips,
        reissued_trips=_inject_edge_cases(rng, january_trips[10:], EDGE_CASE_RAW_VALUES)
        + [_random_trip(rng, "2010-01")],
        text_trips=[_to_text_trip(rng, trip) for trip in trips[:200]],
        zone_trips=_inject_edge_cases(
            rng, [_random_zone_trip(rng) for _ in range(300)], EDGE_CASE_ZONE_VALUES
        ),
        trip_corrections=_inject_edge_cases(
            rng, _random_corrections(rng, valid_trips[:25]), EDGE_CASE_RAW_VALUES
        ),
        fare_requests=_inject_edge_cases(
            rng, _requests(rng, valid_trips[::2]), EDGE_CASE_REQUEST_VALUES
        ),
        city_zones=_make_zones(),
        cab_stands=_random_stands(rng),
    )


def _inject_edge_cases(
    rng: Random, rows: list[dict], edge_cases: dict[str, list]
) -> list[dict]:
    """Randomly replace values with edge cases, then duplicate 10% of the rows."""
    corrupted_rows = [
        row
        | {
            column: rng.choice(choices)
            for column, choices in edge_cases.items()
            if rng.random() < 0.03
        }
        for row in rows
    ]
    return corrupted_rows + rng.sample(corrupted_rows, len(corrupted_rows) // 10)


def _random_location(rng: Random) -> tuple[float, float]:
    if rng.random() < 1 / 3:
        return -63.5, 38.7
    return round(rng.gauss(-63.5, 0.004), 6), round(rng.gauss(38.7, 0.004), 6)


def _random_trip(rng: Random, month: str) -> dict:
    pickup = ts(f"{month}-01") + timedelta(seconds=rng.randrange(12 * 86_400))
    seconds = rng.randrange(60, 9000)
    miles = round(rng.uniform(0.2, 4), 2)
    fare = round(2.5 + 2 * miles + seconds / 300 + rng.random())
    tip = rng.choice([0.0, 2.0])
    return make_raw_trip(
        vendor_name=rng.choice(["ABC", "DEF", "ÖRB"]),
        Trip_Pickup_DateTime=str(pickup),
        Trip_Dropoff_DateTime=str(pickup + timedelta(seconds=seconds)),
        Trip_Distance=miles,
        Payment_Type=rng.choice(["Cash", "Credit", "Chèque"]),
        Fare_Amt=float(fare),
        Tip_Amt=tip,
        Total_Amt=fare + 0.5 + tip,
        source_month=month,
        **dict(
            zip(
                RAW_START_COLS + RAW_END_COLS,
                _random_location(rng) + _random_location(rng),
                strict=True,
            )
        ),
    )


def _make_boundary_trips(valid_trips: list[dict]) -> list[dict]:
    def make_trip_with_times(pickup: str, dropoff: str) -> dict:
        return make_raw_trip(Trip_Pickup_DateTime=pickup, Trip_Dropoff_DateTime=dropoff)

    def make_trip_with_coordinates(*coordinates: float) -> dict:
        return make_raw_trip(
            **dict(zip(RAW_START_COLS + RAW_END_COLS, coordinates, strict=True))
        )

    return [
        make_trip_with_times("2009-01-20 23:59:30", "2009-01-21 00:00:00"),
        make_trip_with_times("2009-01-20 23:59:50", "2009-01-21 02:59:50"),
        make_trip_with_times("2009-01-21 00:00:50", "2009-01-21 00:00:50"),
        make_trip_with_times("2009-01-21 00:01:51", "2009-01-20 23:00:00"),
        make_trip_with_times("2009-03-08 01:50:00", "2009-03-08 03:10:00"),
        make_trip_with_times("2008-12-31 23:50:00", "2009-01-01 00:10:00"),
        make_trip_with_coordinates(0.0, 0.0, 0.0, 0.0),
        make_trip_with_coordinates(-63.5, 38.7, 116.5, -38.7),
        make_trip_with_coordinates(38.7, -63.5, -63.49, 38.71),
        make_trip_with_coordinates(38.7, -63.5, 38.701, -63.501),
        make_trip_with_coordinates(179.9999, 10.0, -180.0, 90.0),
        # A duplicate in the next month, and rows that become duplicates only after cleaning.
        valid_trips[1] | {"source_month": "2009-01"},
        valid_trips[2] | {"vendor_name": f" {valid_trips[2]['vendor_name'].lower()}"},
        valid_trips[2] | {"Tolls_Amt": None},
        # Months with no staged trips, too few trips to fit a model, and a constant feature.
        make_raw_trip(source_month="2009-04", Start_Lon=None),
        *(trip | {"source_month": "2009-05"} for trip in valid_trips[:3]),
        *(
            trip | {"source_month": "2009-06", "Trip_Distance": 1.1}
            for trip in valid_trips[:20]
        ),
    ]


def _to_text_trip(rng: Random, trip: dict) -> dict:
    string_values = {
        column: rng.choice(choices) for column, choices in TEXT_VALUES.items()
    }
    return trip | string_values | {"source_month": "2010-02"}


def _random_zone_trip(rng: Random) -> dict:
    pickup = ts("2010-04-30 12:00") + timedelta(minutes=5 * rng.randrange(300))
    return make_zone_trip(
        pickup_at=pickup,
        dropoff_at=pickup
        + timedelta(seconds=rng.choice([59.9, 60, 120, 180.5, 900, 10_800.9])),
        pickup_zone_id=rng.choice([1, 1, 1, 1, *range(1, 9)]),
        dropoff_zone_id=rng.randrange(1, 9),
        payment_code=rng.randrange(1, 6),
        fare_amount=rng.choice([5.0, 5.0, 6.0, 10.0, 10.01, 30.0]),
        source_month=f"{pickup:%Y-%m}",
    )


def _random_corrections(rng: Random, trips: list[dict]) -> list[dict]:
    return [
        make_correction(
            correction_id,
            f"2009-07-0{rng.randrange(1, 4)}",
            rng.choice(["put", "put", "void", "PUT", "note"]),
            **rng.choice(trips) | {"Fare_Amt": float(correction_id)},
        )
        for correction_id in range(80)
    ] + [make_correction(80, "2009-07-01", source_month="2009-02")]


def _requests(rng: Random, trips: list[dict]) -> list[dict]:
    requests = []
    for request_id, trip in enumerate(trips):
        wait = timedelta(seconds=rng.choice([-0.5, 0, 0.25, 300, 900, 900.000001]))
        requested_at = datetime.fromisoformat(trip["Trip_Pickup_DateTime"]) - wait
        delay = timedelta(seconds=rng.choice([2, 2, 600, 600.5, 300_000, -500_000]))
        coordinates = {
            column.lower(): trip[column] + rng.gauss(0, 4e-4)
            for column in RAW_START_COLS + RAW_END_COLS
        }
        requests.append(
            make_fare_request(
                request_id,
                str(requested_at),
                received_at=requested_at + delay,
                **coordinates,
            )
        )
    return [
        *requests,
        make_fare_request(-1, "2036-02-07"),
        make_fare_request(-2, "1969-12-31 23:59:59"),
    ]


def _make_zones() -> list[dict]:
    self_intersecting_ring = [
        (-63.5101, 38.6901),
        (-63.4901, 38.7103),
        (-63.4901, 38.6901),
        (-63.5101, 38.7103),
    ]
    return [
        make_zone(2, self_intersecting_ring),
        make_zone(1, make_box(-63.5030005, 38.6980005, -63.4990005, 38.7010005), "Île"),
        make_zone(3, make_box(-70.0000005, 30.0000005, -63.4980005, 45.0000005), None),
        make_zone(4, make_box(-400.5, -100.5, -170.5, 100.5)),
        make_zone(5, [(-63.6, 38.6), (-63.4, 38.8)]),
        make_zone(6, [*make_box(-64, 38, -63, 39), (NAN, 38.5)]),
        make_zone(7, [*make_box(-64, 38, -63, 39), (None, 38.5)], "centre"),
        make_zone(8, None, None),
    ]


def _random_stands(rng: Random) -> list[dict]:
    locations = [_random_location(rng) for _ in range(12)]
    locations += [(None, 38.7), (NAN, 38.7), (296.5, 38.7)]
    locations += [(-179.9999, 10.0), (0.0, 0.0), (20.0, 90.0)]
    return [
        {
            "stand_id": 100 - index,
            "stand_name": f"Stand {index}",
            "lon": lon,
            "lat": lat,
        }
        for index, (lon, lat) in enumerate(locations)
    ]
