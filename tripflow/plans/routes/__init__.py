"""Trip destination and travel time reports."""
