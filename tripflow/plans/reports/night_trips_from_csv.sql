WITH trips AS ($delivered_trips)
$night_trips
