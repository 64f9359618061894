$night_trips
