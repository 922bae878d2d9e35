"""Build constant lookup tables as single expressions."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def constant(values: list, data_type: str) -> Column:
    """Build a nested value that Spark constant-folds to one literal, avoiding a plan node per element."""
    return from_json(lit(json.dumps(values, separators=(",", ":"))), data_type)
