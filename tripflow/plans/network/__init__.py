"""Graph analysis of trips between zones or grid cells."""
