(2 * 6371 * asin(sqrt(least(1, greatest(0,
    pow(sin((radians(dropoff_latitude) - radians(pickup_latitude)) / 2), 2)
    + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
    * pow(sin((radians(dropoff_longitude) - radians(pickup_longitude)) / 2), 2)
)))))
