"""Models that are fitted by aggregation, stored as tables and applied by joins."""
