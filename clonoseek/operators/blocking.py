"""Blocking keys for similarity joins: sufficiently similar sequences are guaranteed to share a key.

All schemes use the pigeonhole principle: if a sequence is split into ``n + num_intact`` parts, ``n``
differences leave at least ``num_intact`` of them unchanged. Hashing each combination of ``num_intact``
parts to a join key turns a similarity search into an equi-join with no false negatives. Keys combine
several parts to stay selective, since most receptors have similar prefixes and suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations, product
from math import comb

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, get, inline, translate

from clonoseek.functions import blosum
from clonoseek.functions.literals import constant
from clonoseek.functions.motifs import GERMLINE_LETTERS
from clonoseek.functions.text import AMINO_ACIDS

BLOCKING_KEY = "_key"

# Amino acids are grouped so that any substitution across families lowers the score by at least this much.
FAMILY_LOSS = 4

_MAX_INTACT_LANES = 4
_KEYS_PER_BUDGET = 70


def letter_families() -> dict[str, str]:
    """Group amino acids by low-cost substitutions and map each to its family's alphabetically first member."""
    families = {residue: {residue} for residue in AMINO_ACIDS}
    for a, b in product(AMINO_ACIDS, repeat=2):
        if blosum.substitution_loss(a, b) < FAMILY_LOSS:
            merged = families[a] | families[b]
            families.update(dict.fromkeys(merged, merged))
    return {residue: min(members) for residue, members in families.items()}


def _lane_choices() -> list[list[tuple[int, ...]]]:
    """List intact-lane combinations for mismatch budgets 0, 1, ... until even lane pairs exceed the key limit."""
    lane_combos = [[(0,)]]
    for num_intact in range(_MAX_INTACT_LANES, 1, -1):
        while comb(len(lane_combos) + num_intact, num_intact) <= _KEYS_PER_BUDGET:
            lane_combos.append(
                list(combinations(range(len(lane_combos) + num_intact), num_intact))
            )
    return lane_combos


def _lane_hashes(sequence_col: str, lane_count: str) -> str:
    """Build SQL for an array of lane hashes; lane ``n`` is every ``lane_count``-th residue from position ``n``."""
    lane_sql = f"regexp_replace(substr({sequence_col}, n), '(.).{{0,' || ({lane_count} - 1) || '}}', '$1')"
    return f"transform(sequence(1, {lane_count}), n -> xxhash64(length({sequence_col}), {lane_count}, n, {lane_sql}))"


def with_blosum_keys(
    df: DataFrame,
    sequence_col: str,
    self_score_col: str,
    threshold: float,
    key_col: str = BLOCKING_KEY,
) -> DataFrame:
    """Explode each valid sequence into one row per blocking key; pairs that meet ``threshold`` share a key.

    ``self_score_col`` holds each sequence's score against itself.

    Suppose a pair differs by family at ``n`` positions, with self-scores Q and R and pair score S.
    Then ``S <= min(Q, R) - FAMILY_LOSS * n``, so meeting a threshold ``t > 0`` requires
    ``n <= (1 - t) * min(Q, R) / FAMILY_LOSS``, the pair's mismatch budget. No substitution costs one
    side three times as much as the other, so a match's self-score is at least ``t`` times the
    sequence's own. Each sequence therefore needs keys for only a small range of budgets.

    A budget of 0, which covers chains of typical length at a threshold of 0.97, needs a single key:
    the sequence translated to the family alphabet. Larger budgets split it into interleaved lanes.
    """
    families = letter_families()

    def build_budget_sql(score_ratio: float) -> str:
        if threshold <= 0:
            return f"length({sequence_col})"
        rate = score_ratio * max(1 - threshold, 0) / FAMILY_LOSS
        return f"least(int({self_score_col} * {rate}D + 1e-9), length({sequence_col}))"

    lane_combos = _lane_choices()
    intact_counts = ", ".join(str(len(combos[0])) for combos in lane_combos)
    lane_count = f"(_budget + coalesce(get(array({intact_counts}), _budget), 1))"
    lanes_sql = f"if(_budget = 0, array(xxhash64(_family)), {_lane_hashes('_family', lane_count)})"
    intact_lanes = coalesce(
        get(constant(lane_combos, "array<array<array<int>>>"), "_budget"),
        expr("transform(sequence(0, _budget), lane -> array(lane))"),
    )
    hashes_sql = ", ".join(
        f"get(_lanes, get(_intact, {i}))" for i in range(_MAX_INTACT_LANES)
    )
    return (
        df.withColumn(
            "_family",
            translate(sequence_col, "".join(families), "".join(families.values())),
        )
        .selectExpr(
            "*",
            f"explode(sequence({build_budget_sql(threshold)}, {build_budget_sql(1)})) AS _budget",
        )
        .withColumns({"_lanes": expr(lanes_sql), "_choices": intact_lanes})
        .selectExpr("*", "explode_outer(_choices) AS _intact")
        .selectExpr(*df.columns, f"xxhash64({hashes_sql}) AS {key_col}")
    )


def with_substitution_keys(
    df: DataFrame, sequence_col: str, max_substitutions: int
) -> DataFrame:
    """Return one row per blocking key; sequences within Hamming distance ``max_substitutions`` share a key."""
    lane_count = max_substitutions + 2
    keys_sql = ", ".join(
        f"xxhash64(_lanes[{a}], _lanes[{b}])"
        for a, b in combinations(range(lane_count), 2)
    )
    hashed = df.selectExpr(
        "*", f"{_lane_hashes(sequence_col, str(lane_count))} AS _lanes"
    )
    return hashed.selectExpr(
        *df.columns, f"explode(array({keys_sql})) AS {BLOCKING_KEY}"
    )


def _num_intact_segments(max_edits: int) -> int:
    return 3 if max_edits <= 2 else 2


def _iter_segment_placements(max_edits: int, allow_shifts: bool) -> Iterator[dict]:
    """Yield the possible placements of a sequence's intact segments in another within ``max_edits`` edits.

    The intact segments can always be chosen so that each gap of ``g`` segments between them
    contains at most ``g`` edits, and therefore changes length by at most ``g``.
    """
    num_intact = _num_intact_segments(max_edits)
    for intact in combinations(range(max_edits + num_intact), num_intact):
        gaps = [
            b - a - 1 for a, b in zip((-1, *intact), (*intact, max_edits + num_intact))
        ]
        for length_deltas in product(
            *(range(-gap, gap + 1) if allow_shifts else [0] for gap in gaps)
        ):
            *shifts, length_diff = accumulate(length_deltas)
            yield {"_intact": intact, "_shifts": shifts, "_longer_by": length_diff}


def _with_segment_keys(
    df: DataFrame, sequence_col: str, max_edits: int, placements: list[dict]
) -> DataFrame:
    num_intact = _num_intact_segments(max_edits)
    num_segments = max_edits + num_intact

    def build_boundary_sql(index: str) -> str:
        interior_sql = (
            f"_margin + int(({index}) * (_length - 2 * _margin) div {num_segments})"
        )
        return f"CASE {index} WHEN 0 THEN 0 WHEN {num_segments} THEN _length ELSE {interior_sql} END"

    def build_segment_sql(i: int) -> str:
        start = build_boundary_sql(f"_intact[{i}]")
        end = build_boundary_sql(f"_intact[{i}] + 1")
        return f"_intact[{i}], substr({sequence_col}, {start} + _shifts[{i}] + 1, {end} - {start})"

    placements_schema = (
        "array<struct<_intact: array<int>, _shifts: array<int>, _longer_by: int>>"
    )
    key_sql = (
        f"xxhash64(_length, {', '.join(map(build_segment_sql, range(num_intact)))})"
    )
    return (
        df.select("*", inline(constant(placements, placements_schema)))
        .selectExpr("*", f"length({sequence_col}) - _longer_by AS _length")
        .selectExpr("*", f"least({GERMLINE_LETTERS}, int(_length div 5)) AS _margin")
        .selectExpr(*df.columns, f"{key_sql} AS {BLOCKING_KEY}")
    )


def with_edit_keys(df: DataFrame, sequence_col: str, max_edits: int) -> DataFrame:
    """Explode each sequence into one keyed row per combination of intact segments: 4 for one edit, 10 for two.

    Segment boundaries divide the variable middle region evenly, so no key consists only of the
    germline ends. The number of keys is independent of sequence length.
    """
    return _with_segment_keys(
        df, sequence_col, max_edits, list(_iter_segment_placements(max_edits, False))
    )


def with_edit_probes(
    df: DataFrame, sequence_col: str, max_edits: int, length_diffs: range | None = None
) -> DataFrame:
    """Return one probe row per :func:`with_edit_keys` key that a sequence within ``max_edits`` could have.

    ``length_diffs`` restricts the allowed length differences (probe length minus candidate length).
    """
    placements = [
        placement
        for placement in _iter_segment_placements(max_edits, True)
        if length_diffs is None or placement["_longer_by"] in length_diffs
    ]
    return _with_segment_keys(df, sequence_col, max_edits, placements)
