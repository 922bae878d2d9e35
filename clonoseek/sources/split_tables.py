"""Parse CSV and TSV files of any size over many tasks, quoted line ends included.

Spark splits the files, and their lines are gathered into blocks. A block cannot know whether it
starts inside quotes, so it works out how it ends in either case. Chaining these small summaries
settles every block's state. A block that starts inside a record then hands that stretch back to the
block where the record began, and all blocks are parsed independently.

The text is stored once, as blocks, by the tasks that read it. All other tables have one short row per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    broadcast,
    coalesce,
    col,
    expr,
    isnull,
    last,
    lit,
    max_by,
    min_by,
    substr,
    transform,
    when,
    zeroifnull,
)

from clonoseek.functions import delimited
from clonoseek.operators.columns import with_computed_columns
from clonoseek.sources import listing
from clonoseek.workspace import materialise

LINES_PER_BLOCK = 1_024

_BLOCK_KEYS = ["location", "block"]
_QUOTE_PREFIXED_TEXT = """'"' || text"""


def _file_window() -> WindowSpec:
    return Window.partitionBy("location")


def _preceding_blocks_window() -> WindowSpec:
    return _file_window().orderBy("block").rowsBetween(Window.unboundedPreceding, -1)


def _concat_lines_sql(order: str, line_column: str) -> str:
    return rf"array_join(sort_array(collect_list(struct({order}, {line_column}))).{line_column}, '\n')"


def _group_lines_into_blocks(lines: DataFrame) -> DataFrame:
    """Group each split's consecutive lines into ``text`` blocks, avoiding the full shuffle of an aggregation."""
    block_size = LINES_PER_BLOCK

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line_offset = 0
        for batch in filter(len, batches):
            is_new_split = pc.or_(
                *(
                    pc.not_equal(batch[name][1:], batch[name][:-1])
                    for name in ("location", "split")
                )
            )
            split_bounds = [0, *(np.flatnonzero(is_new_split) + 1), len(batch)]
            block_starts = np.concatenate(
                [
                    np.arange(start, stop, block_size)
                    for start, stop in pairwise(split_bounds)
                ]
            )
            block_lines = pa.ListArray.from_arrays(
                pa.array([*block_starts, len(batch)], pa.int32()), batch["value"]
            )
            texts = pc.binary_join(block_lines, pa.scalar(b"\n", batch["value"].type))
            blocks = batch.drop_columns("value").take(block_starts)
            yield blocks.append_column(
                "number", pa.array(line_offset + block_starts)
            ).append_column("text", texts)
            line_offset += len(batch)

    return (
        lines.selectExpr("location", "split", "binary(value) AS value")
        .mapInArrow(
            build_blocks, "location string, split bigint, number bigint, text binary"
        )
        .selectExpr(
            "location", "struct(split, number) AS block", "string(text) AS text"
        )
    )


def _blocks(files: DataFrame) -> DataFrame:
    """Read each block's decoded ``text`` and flag whether it ends inside quotes for either starting state."""
    lines = listing.scan_files(
        files.sparkSession.read.format("text").option("lineSep", "\n"), files
    )
    separator = col("separator")
    blocks = _group_lines_into_blocks(lines).join(
        broadcast(files.select("location", "separator", "is_latin_1")), "location"
    )
    return with_computed_columns(
        blocks,
        text=expr(
            "if(is_latin_1, decode(binary(text), 'ISO-8859-1'), try_validate_utf8(text))"
        ),
        if_outside=delimited.has_unclosed_quote(col("text"), separator),
        if_inside=delimited.has_unclosed_quote(expr(_QUOTE_PREFIXED_TEXT), separator),
    )


def _compute_quote_states(blocks: DataFrame) -> DataFrame:
    """Flag whether each block ``starts_inside`` quotes, and set ``problem`` if its file cannot be split into records.

    A block either resets the quote state to a fixed value, preserves it or toggles it. A block's starting
    state is therefore the state after the last reset, inverted once for each toggle since.
    """
    preceding_window = _preceding_blocks_window()
    file_window = _file_window()
    toggle_count = zeroifnull(
        F.sum(expr("int(if_outside AND NOT if_inside)")).over(preceding_window)
    )
    last_reset = last(
        expr("if(if_outside = if_inside, int(if_inside) + flips, NULL)"), True
    ).over(preceding_window)
    is_undecodable = bool_or(isnull("if_inside")).over(file_window)
    ends_inside = max_by(
        expr("if(starts_inside, if_inside, if_outside)"), "block"
    ).over(file_window)
    return (
        blocks.withColumn("flips", toggle_count)
        .withColumn("starts_inside", (zeroifnull(last_reset) + col("flips")) % 2 == 1)
        .withColumn(
            "problem",
            when(is_undecodable, "undecodable").when(ends_inside, "unclosed_quote"),
        )
        .select(*_BLOCK_KEYS, "starts_inside", "problem")
    )


def _find_record_boundaries(blocks: DataFrame) -> DataFrame:
    """Compute the adjustments that align each block to record boundaries.

    ``handed_back`` is the number of leading characters that belong to an earlier block's record.
    ``ending`` is the text from later blocks that completes this block's last record.
    """
    states = materialise(_compute_quote_states(blocks))
    rest_of_record = substr(
        delimited.first_record(expr(_QUOTE_PREFIXED_TEXT), col("separator")), lit(2)
    )
    continuation_blocks = blocks.join(
        states.filter("starts_inside AND problem IS NULL"), _BLOCK_KEYS
    )
    fragments = with_computed_columns(
        continuation_blocks, lead=rest_of_record
    ).selectExpr(*_BLOCK_KEYS, "lead", "lead = text AS is_all_lead")
    boundaries = states.join(materialise(fragments), _BLOCK_KEYS, "left")
    record_start_block = F.max(expr("if(is_all_lead, NULL, block)")).over(
        _preceding_blocks_window()
    )
    endings = (
        boundaries.select(
            "location",
            record_start_block.alias("block"),
            col("block").alias("place"),
            "lead",
        )
        .filter("lead IS NOT NULL")
        .groupBy(_BLOCK_KEYS)
        .agg(expr(f"{_concat_lines_sql('place', 'lead')} AS ending"))
    )
    return boundaries.selectExpr(
        *_BLOCK_KEYS, "problem", "zeroifnull(length(lead)) AS handed_back"
    ).join(endings, _BLOCK_KEYS, "left")


def _parse_block_records() -> Column:
    """Parse the records that start in a block into fields. The block must be joined to its record boundaries."""
    separator = col("separator")
    aligned_text = expr(
        r"if(problem IS NULL, concat_ws('\n', substr(text, handed_back + 1), ending), '')"
    )
    return transform(
        delimited.split_records(aligned_text, separator),
        lambda record: delimited.split_fields(record, separator),
    )


def _compute_block_metadata(blocks: DataFrame) -> DataFrame:
    """Compute each block's boundaries, ``rows_before`` and file ``header``. Unreadable files keep only their first block."""
    boundaries = materialise(_find_record_boundaries(blocks))
    file_window = _file_window()
    block_stats = with_computed_columns(
        blocks.join(boundaries, _BLOCK_KEYS), grid=_parse_block_records()
    ).selectExpr(
        *boundaries.columns,
        "get(grid, 0) opening",
        "size(grid) rows",
        "array_max(transform(grid, row -> size(row))) width",
    )
    header = min_by("opening", expr("if(rows > 0, block, NULL)")).over(file_window)
    too_long_problem = when(
        F.max("width").over(file_window) > array_size(header), "record_too_long"
    )
    return block_stats.select(
        *_BLOCK_KEYS,
        "handed_back",
        "ending",
        "rows",
        header.alias("header"),
        zeroifnull(F.sum("rows").over(_preceding_blocks_window())).alias("rows_before"),
        coalesce("problem", too_long_problem).alias("problem"),
        (col("block") == F.min("block").over(file_window)).alias("is_first"),
    ).filter("is_first OR (problem IS NULL AND header IS NOT NULL)")


def parse_files(files: DataFrame) -> DataFrame:
    """Parse listed files using their ``separator`` and ``is_latin_1``, as :mod:`clonoseek.sources.parsing` does.

    Return one row per block of records for a readable file, and a single row for an unreadable one.
    """
    blocks = materialise(_blocks(files), compression="zstd")
    metadata = materialise(_compute_block_metadata(blocks))
    enriched_blocks = (
        blocks.drop("separator", "is_latin_1")
        .join(metadata, _BLOCK_KEYS)
        .join(broadcast(files), "location")
    )
    records = F.slice(
        _parse_block_records(), expr("if(rows_before = 0, 2, 1)"), col("rows")
    )
    return (
        enriched_blocks.unionByName(
            files.join(metadata, "location", "left_anti"), allowMissingColumns=True
        )
        .withColumn(
            "problem", expr("coalesce(problem, if(header IS NULL, 'no_header', NULL))")
        )
        .select(
            *files.drop("separator", "is_latin_1").columns,
            "problem",
            "header",
            when(isnull("problem"), records).alias("records"),
            expr("greatest(rows_before - 1, 0) AS records_before"),
        )
    )
