"""Predict the epitope of a beta chain that has no close match in any database."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, explode, expr, greatest

from clonoseek.functions.motifs import core_motifs
from clonoseek.learning.models import TableModel
from clonoseek.operators.skew import salted_join

# Short motifs indicate binding specificity; long motifs identify families of related receptors.
_SHORT, _LONG = 3, 6

# Pseudocounts prevent overconfidence in rare motifs. Short motifs recur by chance, so they get more.
_SMOOTHING_SQL = f"if(length(motif) = {_LONG}, 1.5D, 6)"


def _explode_motifs(df: DataFrame, *columns: str) -> DataFrame:
    motifs = concat(*(core_motifs("cdr3b", width) for width in (_SHORT, _LONG)))
    return df.select(*columns, explode(motifs).alias("motif"))


class EpitopeClassifier(TableModel):
    """A decision list (Yarowsky, 1994) over the motifs of a beta chain.

    Each motif has one rule predicting its most frequent epitope, with that epitope's smoothed
    relative frequency as the confidence. The matching rule with the highest confidence is used.
    The empty motif is the default rule: it always matches and predicts the majority class.
    """

    SCHEMA = "motif string, epitope string, confidence double"

    @classmethod
    def fit(cls, examples: DataFrame) -> EpitopeClassifier:
        """Fit on distinct ``(cdr3b, epitope)`` examples."""
        return cls(
            _explode_motifs(examples, "epitope")
            .union(examples.selectExpr("epitope", "''"))
            .groupBy("motif", "epitope")
            .count()
            .groupBy("motif")
            .agg(
                expr("min(struct(-count, epitope)).epitope AS epitope"),
                expr(f"max(count) / (sum(count) + {_SMOOTHING_SQL}) AS confidence"),
            )
        )

    def _default(self) -> Column:
        return (
            self.parameters.filter("motif = ''")
            .selectExpr("max(struct(confidence, epitope))")
            .scalar()
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_epitope`` and ``confidence`` for cleaned ``cdr3b``; null if the model is empty."""
        best_rules = (
            salted_join(
                _explode_motifs(df.select("cdr3b").distinct(), "cdr3b"),
                self.parameters,
                ["motif"],
            )
            .groupBy("cdr3b")
            .agg(expr("max(struct(confidence, epitope)) AS rule"))
        )
        return (
            salted_join(df, best_rules, ["cdr3b"], "left")
            .withColumn("rule", greatest("rule", self._default()))
            .selectExpr(
                *df.columns,
                "rule.epitope AS predicted_epitope",
                "rule.confidence AS confidence",
            )
        )

    def evaluate(self, predictions: DataFrame) -> DataFrame:
        """Compute the accuracy of the predictions and of the training majority-class baseline."""
        return predictions.withColumn("commonest", self._default()).selectExpr(
            "count(*) AS held_out",
            "avg(int(epitope = predicted_epitope)) AS accuracy",
            "avg(int(epitope = commonest.epitope)) AS baseline_accuracy",
        )
