"""Normalised BLOSUM62 similarity between two equal-length amino-acid sequences.

``S(x, y)`` is the sum of substitution scores over an ungapped alignment. The similarity is
``S(q, r) / sqrt(S(q, q) * S(r, r))``: 1 for identical sequences, negative for very dissimilar ones.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, arrow_udf, expr, get, lit, substr, when

from clonoseek.functions.literals import constant
from clonoseek.functions.motifs import GERMLINE_LETTERS
from clonoseek.functions.text import AMINO_ACIDS

# BLOSUM62 (Henikoff and Henikoff, 1992) in its published residue order. The matrix is symmetric,
# so only the lower triangle is stored.
_LOWER_TRIANGLE = """
A  4
R -1  5
N -2  0  6
D -2 -2  1  6
C  0 -3 -3 -3  9
Q -1  1  0  0 -3  5
E -1  0  0  2 -4  2  5
G  0 -2  0 -1 -3 -2 -2  6
H -2  0  1 -1 -3  0  0 -2  8
I -1 -3 -3 -3 -1 -3 -3 -4 -3  4
L -1 -2 -3 -4 -1 -2 -3 -4 -3  2  4
K -1  2  0 -1 -3  1  1 -2 -1 -3 -2  5
M -1 -1 -2 -3 -1  0 -2 -3 -2  1  2 -1  5
F -2 -3 -3 -3 -2 -3 -3 -3 -1  0  0 -3  0  6
P -1 -2 -2 -1 -3 -1 -1 -2 -2 -3 -3 -1 -2 -4  7
S  1 -1  1  0 -1  0  0  0 -1 -2 -2  0 -1 -2 -1  4
T  0 -1  0 -1 -1 -1 -1 -2 -2 -1 -1 -1 -1 -2 -1  1  5
W -3 -3 -4 -4 -2 -2 -3 -2 -2 -3 -2 -3 -1  1 -4 -3 -2 11
Y -2 -2 -2 -3 -2 -1 -2 -3  2 -1 -1 -2 -1  3 -3 -2 -2  2  7
V  0 -3 -3 -3 -1 -2 -2 -3 -3  3  1 -2  1 -1 -2 -2  0 -3 -1  4
"""


def _parse_symmetric_matrix(triangle: str) -> dict[tuple[str, str], int]:
    rows = [line.split() for line in triangle.strip().splitlines()]
    residues = [row[0] for row in rows]
    matrix = {}
    for residue, *scores in rows:
        for other, score in zip(residues, scores):
            matrix[residue, other] = matrix[other, residue] = int(score)
    return matrix


BLOSUM62 = _parse_symmetric_matrix(_LOWER_TRIANGLE)

# Twelve base-32 digits, one per residue, fit in a 64-bit integer.
_PACKED_LETTERS = 12
_DIGITS = "0123456789ABCDEFGHIJ"


def substitution_loss(residue: str, replacement: str) -> int:
    """Return the drop from a sequence's self-score caused by substituting one residue."""
    return BLOSUM62[residue, residue] - BLOSUM62[residue, replacement]


def _lookup_letter_pair(
    values: dict[tuple[str, str], int], first: Column, second: Column
) -> Column:
    """Look up a pair of upper-case letters in a flattened table indexed by alphabet position."""
    alphabet = [chr(code) for code in range(ord("A"), ord("Z") + 1)]
    table = constant(
        [values.get((a, b), 0) for a in alphabet for b in alphabet], "array<int>"
    )
    width = len(alphabet)
    return get(table, F.ascii(first) * width + F.ascii(second) - ord("A") * (width + 1))


def letter_score(first: Column, second: Column) -> Column:
    """Return the BLOSUM62 score for a pair of residues."""
    return _lookup_letter_pair(BLOSUM62, first, second)


def self_score(sequence: str) -> Column:
    """Compute ``S(x, x)`` for the valid sequence in the named column.

    Uses residue counts because, unlike a loop over positions, they support Spark code generation.
    """
    min_score = min(BLOSUM62[a, a] for a in AMINO_ACIDS)
    excess_scores = {
        a: BLOSUM62[a, a] - min_score for a in AMINO_ACIDS if BLOSUM62[a, a] > min_score
    }
    deductions = (
        f"{excess} * octet_length(replace({sequence}, '{a}'))"
        for a, excess in excess_scores.items()
    )
    upper_bound = (
        f"{min_score + sum(excess_scores.values())} * octet_length({sequence})"
    )
    return expr(" - ".join([upper_bound, *deductions]))


def similarity(
    query: str, target: str, query_self_score: str, target_self_score: str
) -> Column:
    """Compute the similarity of valid sequences given their self-scores; null if lengths differ.

    Uses only built-in functions and short-circuits on identical sequences. :func:`pair_scores`
    is faster when many pairs are not identical.
    """
    losses = {pair: substitution_loss(*pair) for pair in BLOSUM62}
    one = lit(1)

    def subtract_loss(acc: Column, position: Column) -> Column:
        a = substr(query, position, one)
        b = substr(target, position, one)
        return when(a == b, acc).otherwise(acc - _lookup_letter_pair(losses, a, b))

    pair_sum = aggregate(
        expr(f"sequence(1, length({query}))"), query_self_score, subtract_loss
    )
    return when(expr(f"{query} = {target}"), 1.0).when(
        expr(f"length({query}) = length({target})"),
        pair_sum / expr(f"sqrt(double({query_self_score}) * {target_self_score})"),
    )


def pack_middle_letters(sequence: str) -> Column:
    """Pack a valid sequence's most variable residues, five bits each, for :func:`may_reach_threshold`."""
    middle = f"substr({sequence}, {GERMLINE_LETTERS + 1}, {_PACKED_LETTERS})"
    return expr(
        f"coalesce(bigint(conv(translate({middle}, '{AMINO_ACIDS}', '{_DIGITS}'), 32, 10)), 0)"
    )


def may_reach_threshold(
    threshold: float, packed: tuple[str, str], self_scores: tuple[str, str]
) -> Column:
    """Build a cheap similarity prefilter on the output of :func:`pack_middle_letters`.

    There are no false negatives for equal-length pairs. Twice the pair score equals the sum of
    both self-scores minus the per-position substitution losses in both directions. Losses are
    non-negative, so counting only the middle positions gives an upper bound on the score.
    """
    residues = dict(enumerate(AMINO_ACIDS))
    pairs = [
        (residues.get(a, "A"), residues.get(b, "A"))
        for a in range(len(residues))
        for b in range(32)
    ]
    pair_losses = constant(
        [substitution_loss(a, b) + substitution_loss(b, a) for a, b in pairs],
        "array<int>",
    )

    def loss_at(position: int) -> Column:
        a, b = (f"(shiftright({column}, {5 * position}) & 31)" for column in packed)
        return get(pair_losses, expr(f"int(shiftleft({a}, 5) | {b})"))

    q, r = self_scores
    max_loss = expr(f"{q} + {r} - 2 * {threshold}D * sqrt(double({q}) * {r}) + 1e-6")
    return reduce(add, map(loss_at, range(_PACKED_LETTERS))) <= max_loss


def pair_scores(query: Column | str, target: Column | str) -> Column:
    """Compute ``struct(pair_sum, similarity)`` for two cleaned sequences with a vectorised UDF.

    Both fields are null if either sequence is null or invalid, or their lengths differ. Spark
    runs higher-order functions in interpreted mode, so this uses NumPy on Arrow buffers instead.
    """
    matrix = np.zeros((256, 256), dtype=np.int8)
    for (a, b), score in BLOSUM62.items():
        matrix[ord(a), ord(b)] = score
    diagonal = matrix.diagonal().copy()

    def to_numpy_buffers(sequences: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        _, offsets_buffer, data = sequences.cast(pa.large_binary()).buffers()
        offsets = np.frombuffer(
            offsets_buffer, dtype=np.int64, count=len(sequences) + 1
        )
        return np.frombuffer(data, dtype=np.uint8, count=offsets[-1]), offsets[:-1]

    @arrow_udf("pair_sum int, similarity double")
    def blosum_scores(queries: pa.Array, targets: pa.Array) -> pa.Array:
        lengths = [
            pc.binary_length(batch).fill_null(0).to_numpy()
            for batch in (queries, targets)
        ]
        valid_mask = (lengths[0] == lengths[1]) & (lengths[0] > 0)
        pair_sum = np.zeros(len(valid_mask), dtype=np.int32)
        norm = np.ones(len(valid_mask))
        indices = np.flatnonzero(valid_mask)
        if len(indices):
            (q, starts), (r, _) = to_numpy_buffers(
                queries.take(indices)
            ), to_numpy_buffers(targets.take(indices))
            self_q = diagonal.take(q)
            self_r = diagonal.take(r)
            cross_scores = matrix.take(q.astype(np.uint16) << 8 | r)
            s, qq, rr = (
                np.add.reduceat(x, starts, dtype=np.int64)
                for x in (cross_scores, self_q, self_r)
            )
            pair_sum[indices], norm[indices] = s, np.sqrt(np.maximum(qq * rr, 1))
            # Only bytes outside the amino-acid alphabet have a self-score of 0.
            valid_mask[indices] = (
                np.minimum.reduceat(np.minimum(self_q, self_r), starts) > 0
            )
        fields = [
            pa.array(pair_sum, mask=~valid_mask),
            pa.array(pair_sum / norm, mask=~valid_mask),
        ]
        return pa.StructArray.from_arrays(fields, names=["pair_sum", "similarity"])

    return blosum_scores(query, target)
