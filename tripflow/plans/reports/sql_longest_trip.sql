$longest_trip_bounded
