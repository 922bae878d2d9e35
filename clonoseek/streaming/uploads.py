"""A search service over a stream of uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clonoseek.functions.text import MIN_SEARCH_LENGTH, valid_or_null
from clonoseek.operators.columns import with_computed_columns
from clonoseek.operators.harmonise import ANNOTATIONS
from clonoseek.operators.skew import BucketedTable, salted_join
from clonoseek.sources.uploads import (
    read_queries,
    find_rejected_uploads,
    union_rejected_uploads,
)
from clonoseek.streaming.output import StreamOutput, StreamTable
from clonoseek.workspace import materialise

UPLOAD_HITS = StreamTable(
    "hits",
    """upload_id bigint, chain_mode string, query_name string, query_cdr3a string,
       query_cdr3b string, entry_id bigint, cdr3b string, cdr3a string, epitope string,
       antigen string, pathogen string, hla string, source_db string""",
)
SEARCHED_UPLOADS = StreamTable(
    "searched", "upload_id bigint, queries bigint, queries_hit bigint, hits bigint"
)
REJECTED_UPLOADS = StreamTable(
    "quarantine", "upload_id bigint, file_name string, chain_mode string, status string"
)


def _explode_by_lookup_key(entries: DataFrame) -> DataFrame:
    """Return one row per entry and supported chain mode, with a join key built from the mode and its chains."""
    validated_df = with_computed_columns(
        entries,
        alpha=valid_or_null("cdr3a", MIN_SEARCH_LENGTH),
        beta=valid_or_null("cdr3b", MIN_SEARCH_LENGTH),
    )
    keys_sql = (
        "array('alpha/' || alpha, 'beta/' || beta, 'paired/' || alpha || '/' || beta)"
    )
    return validated_df.selectExpr(
        "entry_id",
        "beta AS cdr3b",
        "alpha AS cdr3a",
        *ANNOTATIONS,
        "source_db",
        f"explode({keys_sql}) AS lookup",
    ).filter("lookup IS NOT NULL")


def search_uploads(
    uploads: DataFrame, entries: DataFrame, output: StreamOutput
) -> DataFrame:
    """Run an exact-match search for each upload in its chain mode, and return every upload's outcome.

    Hits are written to :data:`UPLOAD_HITS` with their query names, and uploads without queries to
    :data:`REJECTED_UPLOADS`. All chain modes share one join, with ``entries`` keyed and stored once.
    """
    catalogue = BucketedTable(_explode_by_lookup_key(entries), ["lookup"])

    def search_batch(batch_df: DataFrame) -> dict[StreamTable, DataFrame]:
        queries_df = output.hold(read_queries(batch_df)).selectExpr(
            "*", "concat_ws('/', chain_mode, query_cdr3a, query_cdr3b) AS lookup"
        )
        matches_df = materialise(catalogue.join(queries_df.select("lookup").distinct()))
        match_counts_df = matches_df.groupBy("lookup").agg(expr("count(*) AS entries"))
        summary_df = (
            salted_join(queries_df, match_counts_df, ["lookup"], "left")
            .groupBy("upload_id")
            .agg(
                expr("count(*) AS queries"),
                expr("count(entries) AS queries_hit"),
                expr("coalesce(sum(entries), 0) AS hits"),
            )
        )
        return {
            UPLOAD_HITS: salted_join(
                queries_df, matches_df, ["lookup"], many_to_many=True
            ).drop("lookup"),
            SEARCHED_UPLOADS: summary_df,
            REJECTED_UPLOADS: find_rejected_uploads(batch_df, queries_df),
        }

    output.run(uploads, search_batch)
    return union_rejected_uploads(
        output.read(SEARCHED_UPLOADS), output.read(REJECTED_UPLOADS)
    )
