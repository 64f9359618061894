"""Data quality checks that identify invalid trips and measure their impact on reports."""
