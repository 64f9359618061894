"""Models trained on trip data. Each uses all eligible rows, pre-aggregated in Spark."""
