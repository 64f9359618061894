WITH trips AS ($delivered_trips), zones AS ($delivered_zones)
$intra_borough_trips
