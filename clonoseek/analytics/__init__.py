"""Reports on hits, catalogues and cohorts, computed from per-sequence counts."""
