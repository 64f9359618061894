$trips_with_route
