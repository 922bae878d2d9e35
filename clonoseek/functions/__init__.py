"""Column expressions for cleaning, scoring and decoding individual values."""
