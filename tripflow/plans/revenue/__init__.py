"""Revenue breakdowns and comparisons between the two trip datasets."""
