"""Streaming jobs that process AIRR chain rows as they arrive from the sequencer.

Late rows are always processed, so there is no watermark and state is never evicted. Each job
returns its output table, which is independent of arrival order, batch boundaries and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clonoseek.functions.text import MIN_SEARCH_LENGTH
from clonoseek.operators.catalogue import get_labelled_betas
from clonoseek.operators.ordering import union_all
from clonoseek.operators.pairing import CELL_KEYS, beta_chains, paired_cells
from clonoseek.operators.search import MatchRule, search, filter_searchable_entries
from clonoseek.operators.similarity import BlosumIndex
from clonoseek.operators.skew import BucketedTable, salted_join
from clonoseek.streaming.output import StreamOutput, StreamTable
from clonoseek.workspace import materialise

CHAIN_HITS = StreamTable(
    "hits",
    """row_id bigint, entry_id bigint, sample_id bigint, cell_id string, query_cdr3b string,
       cdr3b string, score double, epitope string, pathogen string, source_db string""",
)
PAIRED_CELLS = StreamTable(
    "paired_cells",
    "sample_id bigint, cell_id string, cdr3a string, cdr3b string, paired_at timestamp",
    CELL_KEYS,
)
DAILY_COUNTS = StreamTable(
    "daily_counts",
    "hit_date date, pathogen string, chains bigint, umis bigint",
    ("hit_date", "pathogen"),
)
SIGHTINGS = StreamTable(
    "sightings", "sample_id bigint, cdr3b string, first_seen_at timestamp"
)
ENTRIES = StreamTable(
    "entries",
    "entry_id bigint, cdr3b string, epitope string, source_db string, added_at timestamp",
)
ALERTS = StreamTable(
    "alerts",
    """sample_id bigint, entry_id bigint, cdr3b string, epitope string, source_db string,
       first_seen_at timestamp, added_at timestamp""",
    ("sample_id", "entry_id"),
)

# The UTC date of a row, regardless of the session time zone.
_UTC_DATE = "date_from_unix_date(int(floor(unix_seconds(sequenced_at) / 86400)))"


def _deduplicate_searchable_betas(chains: DataFrame, *columns: str) -> DataFrame:
    """Return the searchable beta rows, deduplicated by ``row_id`` to handle redelivery."""
    return (
        beta_chains(chains, MIN_SEARCH_LENGTH)
        .selectExpr("row_id", *columns)
        .dropDuplicates(["row_id"])
    )


def match_chains(
    chains: DataFrame, entries: DataFrame, output: StreamOutput, threshold: float = 0.97
) -> DataFrame:
    """Append the BLOSUM62 hits of each incoming beta row against static ``entries``, which are read once."""
    catalogue = filter_searchable_entries(
        entries.select("entry_id", "cdr3b", "epitope", "pathogen", "source_db")
    )
    index = BlosumIndex(catalogue, "cdr3b", threshold)
    rule = MatchRule("blosum", threshold)

    def match_batch(batch: DataFrame) -> dict[StreamTable, DataFrame]:
        betas = output.hold(batch)
        return {
            CHAIN_HITS: search(
                betas, materialise(index.candidates(betas, "query_cdr3b")), rule
            )
        }

    output.run(
        _deduplicate_searchable_betas(
            chains, "sample_id", "cell_id", "cdr3b AS query_cdr3b"
        ),
        match_batch,
    )
    return output.read(CHAIN_HITS)


def pair_cells(chains: DataFrame, output: StreamOutput) -> DataFrame:
    """Upsert each cell once it has both chains; a late row with a lower ``row_id`` replaces the stored chain."""
    cells = paired_cells(chains, "struct(junction_aa, sequenced_at)").selectExpr(
        *CELL_KEYS,
        "alpha.junction_aa AS cdr3a",
        "beta.junction_aa AS cdr3b",
        "greatest(alpha.sequenced_at, beta.sequenced_at) AS paired_at",
    )
    output.run(cells, lambda batch: {PAIRED_CELLS: batch}, "update")
    return output.read(PAIRED_CELLS)


def count_daily_hits(
    chains: DataFrame, entries: DataFrame, output: StreamOutput
) -> DataFrame:
    """Upsert chain and UMI counts per day and pathogen for beta rows that exactly match a known receptor."""
    known_betas = BucketedTable(
        get_labelled_betas(entries, "pathogen").select("cdr3b", "pathogen").distinct(),
        ["cdr3b"],
    )

    def sum_counts(df: DataFrame, *group_keys: str) -> DataFrame:
        return df.groupBy(*group_keys).agg(
            expr("sum(chains) AS chains"), expr("sum(umis) AS umis")
        )

    def update_counts(batch: DataFrame) -> dict[StreamTable, DataFrame]:
        # Pre-aggregate so that even a very large clone contributes only one row per day to the join.
        beta_counts = output.hold(sum_counts(batch, "hit_date", "cdr3b"))
        increments = sum_counts(known_betas.join(beta_counts), *DAILY_COUNTS.key)
        existing_counts = output.read(DAILY_COUNTS).join(
            increments, list(DAILY_COUNTS.key), "left_semi"
        )
        return {
            DAILY_COUNTS: sum_counts(
                increments.unionByName(existing_counts), *DAILY_COUNTS.key
            )
        }

    betas = _deduplicate_searchable_betas(
        chains,
        "cdr3b",
        f"{_UTC_DATE} hit_date",
        "1 chains",
        "coalesce(umi_count, 0) umis",
    )
    output.run(betas, update_counts)
    return output.read(DAILY_COUNTS)


def alert_on_new_entries(
    chains: DataFrame, entries: DataFrame, output: StreamOutput
) -> DataFrame:
    """Upsert an alert per sample and entry when the entry was added after its beta was first seen in the sample.

    Both inputs are streams. A stream-stream join would keep all rows of a public beta in one state
    partition. Instead, chains are aggregated to one sighting per sample and beta, and each side's new
    rows are joined to the other side's stored history. A late row can only move a sighting earlier,
    which adds or updates alerts but never retracts one.
    """
    sighting_keys = ["sample_id", "cdr3b"]
    betas = beta_chains(chains, MIN_SEARCH_LENGTH)
    sightings = betas.groupBy(*sighting_keys).agg(
        expr("min(sequenced_at) AS first_seen_at")
    )
    searchable_entries = filter_searchable_entries(
        entries.select("entry_id", "cdr3b", "epitope", "source_db", "added_at")
    )

    def read_matching_history(table: StreamTable, new_rows: DataFrame) -> DataFrame:
        """Read stored rows whose beta is in ``new_rows``. The join keys are materialised so Spark knows their size."""
        return materialise(
            output.read(table).join(
                materialise(new_rows.select("cdr3b").distinct()), "cdr3b", "left_semi"
            )
        )

    def build_alerts(batch: DataFrame) -> dict[StreamTable, DataFrame]:
        updates = output.hold(batch)
        new_sightings = updates.filter("entry_id IS NULL").select(*sightings.columns)
        new_entries = updates.filter("entry_id IS NOT NULL").select(
            *searchable_entries.columns
        )
        # Deduplicating stored sightings first prevents duplicate alerts, so the alerts need no shuffle.
        unchanged_sightings = (
            read_matching_history(SIGHTINGS, new_entries)
            .groupBy(*sighting_keys)
            .agg(expr("min(first_seen_at) AS first_seen_at"))
            .join(new_sightings, sighting_keys, "left_anti")
        )
        all_entries = read_matching_history(ENTRIES, new_sightings).unionByName(
            new_entries
        )
        alerts = union_all(
            [
                salted_join(sighting_rows, entry_rows, ["cdr3b"], many_to_many=True)
                for sighting_rows, entry_rows in (
                    (new_sightings, all_entries),
                    (unchanged_sightings, new_entries),
                )
            ]
        )
        return {
            SIGHTINGS: new_sightings,
            ENTRIES: new_entries,
            ALERTS: alerts.filter("added_at > first_seen_at"),
        }

    output.run(
        sightings.unionByName(searchable_entries, allowMissingColumns=True),
        build_alerts,
        "update",
    )
    return output.read(ALERTS)
