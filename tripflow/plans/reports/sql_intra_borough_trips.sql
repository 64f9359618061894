$intra_borough_trips
