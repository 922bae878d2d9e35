"""Predict how much an epitope point mutation reduces the activity of a receptor with no scan data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from clonoseek.analytics.mutants import variant_ratios
from clonoseek.functions.blosum import BLOSUM62, letter_score
from clonoseek.learning.models import TableModel

# Positions are scaled to 0.._LAST_SITE so that the midpoints of different-length peptides align.
_LAST_SITE = 16

# Prior weight, in pseudo-observations, that shrinks small-sample means towards the parent mean.
_SHRINKAGE = 3


def select_single_mutants(scans: DataFrame) -> DataFrame:
    """Select single-substitution measurements with their ``site``, ``likeness`` and ``relative_activity``.

    ``likeness`` is the BLOSUM62 score between the native residue and its replacement.
    """
    residues = (
        expr(f"substr({column}, changed, 1)") for column in ("index_peptide", "peptide")
    )
    return (
        variant_ratios(scans)
        .filter(
            "length(peptide) = length(index_peptide) AND levenshtein(peptide, index_peptide, 1) = 1"
        )
        .selectExpr("*", "explode(sequence(1, length(peptide))) AS changed")
        .filter("substr(peptide, changed, 1) <> substr(index_peptide, changed, 1)")
        .withColumn("likeness", letter_score(*residues))
        .selectExpr(
            "row_id",
            "cdr3b",
            f"int({_LAST_SITE} * (changed - 1) / greatest(length(peptide) - 1, 1) + 0.5) AS site",
            "likeness",
            "least(greatest(ratio, 0), 1) AS relative_activity",
        )
    )


class MutationModel(TableModel):
    """Mean activity per ``(site, likeness)``, with hierarchical shrinkage to the site and global means."""

    SCHEMA = "site int, likeness int, predicted_activity double, training_mean double"

    @classmethod
    def fit(cls, examples: DataFrame) -> MutationModel:
        """Fit on :func:`select_single_mutants` output. Unseen combinations fall back to the parent mean."""
        feature_grid = examples.sparkSession.sql(
            f"SELECT explode(sequence(0, {_LAST_SITE})) AS site"
        ).selectExpr(
            "site",
            f"explode(sequence({min(BLOSUM62.values())}, {max(BLOSUM62.values())})) AS likeness",
        )

        def shrink_mean(total: str, count: str, prior_mean: str) -> str:
            return f"({total} + {_SHRINKAGE} * {prior_mean}) / ({count} + {_SHRINKAGE})"

        # The grouped result has a small, fixed row count, so the unpartitioned windows are safe.
        site_window = "OVER (PARTITION BY site)"
        return cls(
            examples.unionByName(feature_grid, allowMissingColumns=True)
            .groupBy("site", "likeness")
            .agg(
                expr("coalesce(sum(relative_activity), 0) AS total"),
                expr("count(relative_activity) AS n"),
            )
            .selectExpr(
                "*",
                "coalesce(try_divide(sum(total) OVER (), sum(n) OVER ()), 0.5) AS training_mean",
            )
            .selectExpr(
                "*",
                shrink_mean(
                    f"sum(total) {site_window}",
                    f"sum(n) {site_window}",
                    "training_mean",
                )
                + " site_mean",
            )
            .selectExpr(
                "site",
                "likeness",
                shrink_mean("total", "n", "site_mean") + " predicted_activity",
                "training_mean",
            )
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add ``predicted_activity`` and the ``training_mean`` baseline."""
        return examples.join(broadcast(self.parameters), ["site", "likeness"])


def compute_rmse(predictions: DataFrame) -> DataFrame:
    """Compute the root mean squared error of the predictions and of the training-mean baseline."""
    return predictions.selectExpr(
        "count(*) AS held_out",
        "sqrt(avg(pow(predicted_activity - relative_activity, 2))) AS rmse",
        "sqrt(avg(pow(training_mean - relative_activity, 2))) AS baseline_rmse",
    )
