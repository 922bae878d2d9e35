"""Keep a stored catalogue up to date from a stream of receptor entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from clonoseek.functions.text import is_valid
from clonoseek.operators.catalogue import clean_entries, null_invalid_alpha
from clonoseek.streaming.output import StreamOutput, StreamTable

_ENTRY = """source_db string, cdr3b string, epitope string, entry_id bigint, cdr3a string,
            antigen string, pathogen string, hla string"""

CATALOGUE = StreamTable(
    "catalogue",
    f"{_ENTRY}, times_listed bigint, last_added_at timestamp",
    ("source_db", "cdr3b", "epitope"),
)
REJECTED_ENTRIES = StreamTable(
    "quarantine", f"{_ENTRY}, added_at timestamp, reason string"
)


def upsert_entries(entries: DataFrame, output: StreamOutput) -> DataFrame:
    """Upsert the entry with the lowest ``entry_id`` per source, beta and epitope, regardless of arrival order.

    Entries without a valid beta are quarantined in :data:`REJECTED_ENTRIES`. They pass through the aggregation
    as single-entry groups, so that both tables come from the same micro-batch and are committed atomically.
    """
    deduplicated = (
        null_invalid_alpha(clean_entries(entries))
        .withColumn(
            "rejected_id", when(is_valid("cdr3b"), None).otherwise(col("entry_id"))
        )
        .groupBy(*CATALOGUE.key, "rejected_id")
        .agg(
            expr(
                "min_by(struct(entry_id, cdr3a, antigen, pathogen, hla), entry_id) AS first"
            ),
            expr("count(*) AS times_listed"),
            expr("max(added_at) AS last_added_at"),
        )
    )

    def split_by_validity(batch: DataFrame) -> dict[StreamTable, DataFrame]:
        updates = output.hold(batch)
        return {
            CATALOGUE: updates.filter("rejected_id IS NULL").selectExpr(
                *CATALOGUE.key, "first.*", "times_listed", "last_added_at"
            ),
            REJECTED_ENTRIES: updates.filter("rejected_id IS NOT NULL").selectExpr(
                *CATALOGUE.key,
                "first.*",
                "last_added_at AS added_at",
                "if(cdr3b <> '', 'invalid_beta', 'missing_beta') AS reason",
            ),
        }

    output.run(deduplicated, split_by_validity, "update")
    return output.read(CATALOGUE)
