"""Extract k-mer motifs from the epitope-contacting region of a CDR3."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Number of residues at each end of a CDR3 that are germline-encoded and so carry little signal.
GERMLINE_LETTERS = 3


def core_motifs(sequence: str, width: int = 3) -> Column:
    """Return the distinct k-mers of length ``width`` in the named column, excluding the germline ends."""
    core = f"substr({sequence}, {GERMLINE_LETTERS + 1}, length({sequence}) - {2 * GERMLINE_LETTERS})"
    return expr(f"array_distinct(regexp_extract_all({core}, '(?=(.{{{width}}}))', 1))")
