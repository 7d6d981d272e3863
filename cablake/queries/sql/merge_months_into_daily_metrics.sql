SELECT pickup_date, time_bin, $measures FROM binned GROUP BY pickup_date, time_bin
