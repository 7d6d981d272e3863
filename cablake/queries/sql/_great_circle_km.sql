-- The kilometres from start to end.
2 * 6371 * asin(least(1, sqrt(
    pow(sin(radians(end_lat - start_lat) / 2), 2) + cos(radians(start_lat))
    * cos(radians(end_lat)) * pow(sin(radians(end_lon - start_lon) / 2), 2)
)))
