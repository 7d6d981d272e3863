"""Tests for the individual cleaning steps and the staging pipeline, using synthetic bad data."""

import pytest

from cablake.operators import cleaning
from cablake.schemas import STAGED_SCHEMA
from cablake.sources.tables import create_local_df
from tests.builders import INF, NAN, ts, make_raw_trip, staged, table, values


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def any_mode(request, spark):
    """Yield the Spark session, parametrized with ANSI mode enabled and disabled."""
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.unset("spark.sql.ansi.enabled")


def test_deduplicate_handles_null_nan_and_signed_zero(spark):
    numbers = [None, None, NAN, NAN, 0.0, -0.0, 1.0]
    df = create_local_df(
        spark, [(number, "a") for number in numbers], "number double, code string"
    )
    assert cleaning.deduplicate(df).count() == 4
    assert cleaning.deduplicate(df, subset=["code"]).count() == 1


def test_defaults_fill_only_columns_of_matching_type(any_mode):
    row = cleaning.fill_defaults(
        table(any_mode, [make_raw_trip(Tip_Amt=NAN, Fare_Amt=None)])
    ).first()
    assert (row.Tip_Amt, row.mta_tax, row.surcharge) == (0, 0, 0.5)
    assert (row.Rate_Code, row.store_and_forward, row.Fare_Amt) == (None, None, None)


def test_string_defaults_fill_nulls_but_not_blanks(spark):
    schema = "rate_code string, store_and_forward string"
    df = create_local_df(spark, [(None, None), ("", " ")], schema)
    filled_df = cleaning.fill_defaults(df, skip_absent=True)
    assert filled_df.collect() == [("Standard", "N"), ("", " ")]
    with pytest.raises(ValueError, match="Tip_Amt"):
        cleaning.fill_defaults(df)


def test_casts_only_well_formed_numeric_strings(any_mode):
    expected = {
        "1": (1, 1.0),
        " +03\t": (3, 3.0),
        "-2": (-2, -2.0),
        "2.5": (None, 2.5),
        ".5": (None, 0.5),
        "3.": (None, 3.0),
        "1.2e1": (None, 12.0),
        "2147483648": (None, 2.0**31),
        **dict.fromkeys(
            [None, "", "two", "2,5", "2 mi", "２", "NaN", "inf", "2f"], (None, None)
        ),
    }
    schema = "Passenger_Count string, Trip_Distance string"
    numeric_df = cleaning.cast_numbers(
        create_local_df(any_mode, [(t, t) for t in expected], schema)
    )
    assert numeric_df.dtypes == [("Passenger_Count", "int"), ("Trip_Distance", "float")]
    assert numeric_df.collect() == list(expected.values())


def test_count_overflowing_int32_becomes_null(any_mode):
    df = table(
        any_mode,
        [make_raw_trip(Passenger_Count=count) for count in (2**31 - 1, 2**31, -1)],
    )
    assert values(cleaning.cast_numbers(df), "Passenger_Count") == [2**31 - 1, None, -1]


def test_normalize_codes_trims_only_spaces_and_uppercases_unicode(spark):
    expected = {
        " a b  ": "A B",
        "a\t": "A\t",
        "\xa0a": "\xa0A",
        "straße": "STRASSE",
        None: None,
    }
    df = table(
        spark, [make_raw_trip(vendor_name=code, Payment_Type=code) for code in expected]
    )
    for column in cleaning.TRIP_CODE_COLS:
        assert values(cleaning.normalize_codes(df), column) == list(expected.values())


def test_parses_only_valid_timestamps_in_expected_format(any_mode):
    # The second timestamp falls in the session time zone's DST gap (02:00 to 03:00).
    valid = ["2008-02-29 23:59:59", "2009-03-08 02:30:00"]
    invalid = [
        None,
        "",
        "2009-02-29 10:00:00",
        "2009-01-01 24:00:00",
        "2009-01-01 10:00:60",
    ]
    invalid += [
        "2009-01-01T10:00:00",
        "2009-01-01 10:00:00.5",
        "2009-1-1 1:00:00",
        "2009-01-01",
    ]
    invalid += [" 2009-01-01 10:00:00", "2009-01-01 10:00:00\n", "2009-01-01 10:00:00Z"]
    df = table(
        any_mode, [make_raw_trip(Trip_Pickup_DateTime=text) for text in valid + invalid]
    )
    parsed_df = cleaning.parse_times(df)
    assert values(parsed_df, "Trip_Pickup_DateTime") == [
        *map(ts, valid),
        *[None] * len(invalid),
    ]
    assert cleaning.parse_times(parsed_df).collect() == parsed_df.collect()


@pytest.mark.parametrize(
    ("column", "limit"),
    [("Start_Lon", 180), ("Start_Lat", 90), ("End_Lon", 180), ("End_Lat", 90)],
)
def test_keeps_only_coordinates_within_inclusive_bounds(spark, column, limit):
    valid = [-limit, 0, limit]
    invalid = [limit + 1e-9, -limit - 1e-9, None, NAN, INF]
    df = table(spark, [make_raw_trip(**{column: value}) for value in valid + invalid])
    assert values(cleaning.keep_on_globe(df), column) == valid


def test_normalize_headers_replaces_each_special_character_with_underscore(spark):
    df = spark.range(1).selectExpr(
        "1 AS `a B`", "2 AS `Pick-up.Time`", "3 AS `Péage ($)`"
    )
    renamed_df = cleaning.normalize_headers(df)
    assert renamed_df.first().asDict() == {"a_b": 1, "pick_up_time": 2, "p_age____": 3}
    assert cleaning.normalize_headers(renamed_df).columns == renamed_df.columns


def test_header_collision_error_lists_conflicting_columns(spark):
    with pytest.raises(cleaning.ColumnNameCollisionError, match="'a b', 'A_B'"):
        cleaning.normalize_headers(
            spark.range(1).selectExpr("id AS `a b`", "id", "id AS A_B")
        )


def test_staging_deduplicates_within_each_month_before_cleaning(any_mode):
    duplicates = [make_raw_trip(), make_raw_trip(), make_raw_trip(vendor_name=" abc")]
    staged_df = staged(
        any_mode,
        [
            *duplicates,
            make_raw_trip(source_month="2009-02"),
            make_raw_trip(End_Lat=None),
        ],
    )
    assert staged_df.schema.simpleString() == STAGED_SCHEMA.simpleString()
    assert sorted(values(staged_df, "source_month")) == [
        "2009-01",
        "2009-01",
        "2009-02",
    ]
    assert staged_df.drop("source_month").distinct().count() == 1
