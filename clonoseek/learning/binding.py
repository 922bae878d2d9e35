"""Score how likely a paired receptor is to bind each of the epitopes with the most training data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    concat,
    desc,
    explode,
    expr,
    substring_index,
    when,
)

from clonoseek.functions.literals import constant
from clonoseek.functions.motifs import core_motifs
from clonoseek.functions.text import clean_sequence, trim_whitespace
from clonoseek.learning.models import TableModel
from clonoseek.operators.columns import filter_valid_sequences
from clonoseek.operators.harmonise import MIXTCRPRED
from clonoseek.operators.skew import salted_join

RECEPTOR_COLUMNS = ("cdr3a", "cdr3b")
_GENE_COLUMNS = ("trav", "traj", "trbv", "trbj")

# Pseudocount added to both the observed and expected counts to down-weight rare features.
_SMOOTHING = 3


def build_binding_examples(pairs: DataFrame) -> DataFrame:
    """Return one row per valid human receptor and non-empty epitope, with the receptor's genes."""
    human_pairs = pairs.filter(MIXTCRPRED.evidence).withColumnsRenamed(
        {"cdr3_tra": "cdr3a", "cdr3_trb": "cdr3b"}
    )
    return (
        filter_valid_sequences(human_pairs, *RECEPTOR_COLUMNS)
        .groupBy(*RECEPTOR_COLUMNS, trim_whitespace("epitope").alias("epitope"))
        .agg(
            *(
                F.max(substring_index(clean_sequence(gene), "*", 1)).alias(gene)
                for gene in _GENE_COLUMNS
            )
        )
        .filter("epitope <> ''")
    )


def _extract_features(examples: DataFrame, *extra_aggs: str) -> DataFrame:
    """Return one row per receptor and ``feature``: both chains' motifs, genes and an empty bias feature."""
    receptors = examples.groupBy(*RECEPTOR_COLUMNS).agg(
        *(expr(x) for x in (*extra_aggs, *(f"max({g}) {g}" for g in _GENE_COLUMNS)))
    )
    # Lower-case the alpha motifs to distinguish them from beta motifs.
    features = concat(
        core_motifs("lower(cdr3a)"),
        core_motifs("cdr3b"),
        expr(
            f"array('', {', '.join(f"'{gene}:' || {gene}" for gene in _GENE_COLUMNS)})"
        ),
    )
    return (
        receptors.withColumn("feature", explode(features))
        .filter("feature IS NOT NULL")
        .drop(*_GENE_COLUMNS)
    )


class BindingModel(TableModel):
    """A one-vs-rest naive Bayes scorer for each target epitope."""

    SCHEMA = "feature string, epitope string, weight double"

    @classmethod
    def fit(cls, examples: DataFrame, num_targets: int = 10) -> BindingModel:
        """Fit on :func:`build_binding_examples` output for the top ``num_targets`` epitopes by receptor count."""
        top_epitopes = (
            examples.groupBy("epitope")
            .count()
            .orderBy(desc("count"), "epitope")
            .limit(num_targets)
        )
        target_epitopes = [row.epitope for row in top_epitopes.collect()]
        target_array = constant(target_epitopes, "array<string>")
        counts = (
            _extract_features(
                examples.withColumn(
                    "target",
                    when(array_contains(target_array, col("epitope")), col("epitope")),
                ),
                "collect_set(target) AS bound",
            )
            .groupBy("feature", "bound")
            .count()
            .withColumn("epitope", explode(target_array))
            .groupBy("feature", "epitope")
            .agg(
                expr("sum(if(array_contains(bound, epitope), count, 0)) binders"),
                expr("sum(count) receptors"),
            )
        )
        priors = counts.filter("feature = ''").selectExpr(
            "epitope", "(binders + 1) / (receptors + 2) AS prior"
        )
        lift = f"(binders + {_SMOOTHING}) / (receptors * prior + {_SMOOTHING})"
        # Safe to broadcast: there is only one prior per target.
        return cls(
            counts.join(broadcast(priors), "epitope").selectExpr(
                "feature",
                "epitope",
                f"ln(if(feature = '', prior / (1 - prior), {lift})) AS weight",
            )
        )

    def score(self, examples: DataFrame) -> DataFrame:
        """Return a ``binding_score`` in (0, 1) per receptor and target, with a ``binds`` label from the examples."""
        scores = (
            salted_join(_extract_features(examples), self.parameters, ["feature"])
            .groupBy(*RECEPTOR_COLUMNS, "epitope")
            .agg(expr("1 / (1 + exp(-sum(weight))) AS binding_score"))
        )
        positives = examples.selectExpr(*RECEPTOR_COLUMNS, "epitope", "true AS listed")
        return scores.join(
            positives, [*RECEPTOR_COLUMNS, "epitope"], "left"
        ).selectExpr(
            *RECEPTOR_COLUMNS, "epitope", "listed IS NOT NULL AS binds", "binding_score"
        )


def area_under_roc(scores: DataFrame) -> DataFrame:
    """Compute the ROC AUC per epitope; null unless both classes are present.

    Scores are first bucketed into 10,000 bins to bound the sort for the cumulative sum window.
    """
    return (
        scores.groupBy("epitope", expr("int(binding_score * 10000) AS step"))
        .agg(expr("count_if(binds) AS yes"), expr("count_if(NOT binds) AS no"))
        .selectExpr(
            "*",
            "sum(no) OVER (PARTITION BY epitope ORDER BY step) - no / 2 AS outranked",
        )
        .groupBy("epitope")
        .agg(
            expr("sum(yes) AS binders"),
            expr("sum(no) AS others"),
            expr("try_divide(sum(yes * outranked), double(sum(yes)) * sum(no)) AS auc"),
        )
    )
