-- Steps that every statement may build on.
staged AS (
    WITH delivered AS (SELECT * FROM cab_trips) $staging
), binned AS (
    SELECT *, $bin_and_date FROM staged
), usable AS (
    SELECT * FROM binned
    WHERE isfinite(trip_distance) AND isfinite(trip_duration)
        AND isfinite(haversine_distance) AND isfinite(fare_amt)
), plausible AS (
    SELECT * FROM binned
    WHERE fare_amt > 0 AND fare_amt <= 500 AND trip_distance > 0 AND trip_distance <= 100
        AND trip_duration > 0 AND trip_duration <= 180
        AND haversine_distance > 0 AND haversine_distance <= 100
), delivered_dates AS (
    SELECT unnest(generate_series(
        (min(source_month) || '-01')::DATE,
        last_day((max(source_month) || '-01')::DATE),
        INTERVAL 1 DAY
    ))::DATE AS pickup_date
    FROM cab_trips
), models AS (
    WITH training AS (SELECT * FROM usable) SELECT * FROM ($least_squares)
), predicted AS (
    SELECT usable.*, intercept + coef_distance * trip_distance + coef_duration * trip_duration
        + coef_haversine * haversine_distance AS prediction
    FROM usable JOIN models USING (source_month)
), corrections_in_force AS (
    SELECT *,
        date_diff('second', trip_pickup_datetime, trip_dropoff_datetime) / 60 AS trip_duration,
        $great_circle_km AS haversine_distance
    FROM (
        SELECT $clean_columns, source_month, correction_id, issued_at, change_kind
        FROM trip_corrections
    )
    WHERE $is_located
        AND vendor_name IS NOT NULL AND trip_pickup_datetime IS NOT NULL
        AND change_kind IN ('put', 'void')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY source_month, vendor_name, trip_pickup_datetime,
            start_lon, start_lat, end_lon, end_lat
        ORDER BY issued_at DESC, correction_id DESC
    )
), checked_requests AS (
    SELECT *,
        $is_located AS is_located,
        (is_located AND isfinite(planned_miles) AND planned_miles >= 0
            AND isfinite(planned_minutes) AND planned_minutes >= 0) IS TRUE AS is_valid,
        CASE WHEN is_located THEN $great_circle_km END AS km
    FROM (SELECT DISTINCT * FROM fare_requests)
)
