"""Estimate the background probability of a beta chain, so hits on common chains can be down-weighted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from clonoseek.functions.text import AMINO_ACIDS
from clonoseek.learning.models import TableModel
from clonoseek.operators.columns import filter_valid_sequences
from clonoseek.operators.skew import salted_join

# A context can be followed by any amino acid or the end token.
_NUM_OUTCOMES = len(AMINO_ACIDS) + 1


def _extract_transitions(sequences: DataFrame) -> DataFrame:
    """Explode each distinct sequence into trigrams, with ``^`` and ``$`` as start and end tokens."""
    return (
        sequences.select("cdr3b")
        .distinct()
        .selectExpr("cdr3b", "'^^' || cdr3b || '$' AS marked")
        .selectExpr("*", "explode(sequence(1, length(cdr3b) + 1)) AS at")
        .selectExpr("cdr3b", "substr(marked, at, 3) AS transition")
    )


class BackgroundModel(TableModel):
    """A second-order Markov chain over residues, with add-one smoothing."""

    SCHEMA = "transition string, count bigint"

    @classmethod
    def fit(cls, beta_chains: DataFrame) -> BackgroundModel:
        """Count transitions in cleaned, valid ``cdr3b``, deduplicated so an expanded clone counts once."""
        return cls(_extract_transitions(beta_chains).groupBy("transition").count())

    def score(self, df: DataFrame) -> DataFrame:
        """Clean ``cdr3b``, drop rows where it is invalid and add its ``log_probability`` (natural log)."""
        valid_df = filter_valid_sequences(df, "cdr3b")
        context = expr("left(transition, 2) AS context")
        context_totals = self.parameters.groupBy(context).agg(
            expr("sum(count) AS total")
        )
        # Safe to broadcast: the model has at most 21 ** 3 rows.
        scores = (
            _extract_transitions(valid_df)
            .select("*", context)
            .join(broadcast(self.parameters), "transition", "left")
            .join(broadcast(context_totals), "context", "left")
            .groupBy("cdr3b")
            .agg(
                expr(
                    f"sum(ln((coalesce(count, 0) + 1) / (coalesce(total, 0) + {_NUM_OUTCOMES}))) log_probability"
                )
            )
        )
        return salted_join(valid_df, scores, ["cdr3b"]).select(
            *df.columns, "log_probability"
        )
