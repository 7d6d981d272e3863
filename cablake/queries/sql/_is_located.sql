-- Whether all four coordinates are in range. They go through text, as DuckDB may otherwise answer
-- from Parquet statistics, which omit NaN.
abs(start_lon::VARCHAR::DOUBLE) <= 180 AND abs(start_lat::VARCHAR::DOUBLE) <= 90
    AND abs(end_lon::VARCHAR::DOUBLE) <= 180 AND abs(end_lat::VARCHAR::DOUBLE) <= 90
