SELECT * EXCLUDE (start_lon, start_lat, end_lon, end_lat) FROM binned
