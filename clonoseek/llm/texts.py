"""Utilities for passing texts to NumPy kernels in bounded chunks and splitting them into hashed tokens.

A kernel takes a list of UTF-8 texts, with nulls replaced by empty strings. A chunk holds about
``CHUNK_BYTES`` and never splits a text, so task memory scales with the longest text, not the input size.
"""

from __future__ import annotations

import unicodedata
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, col, explode, lit

from clonoseek.functions.text import quoted

CHUNK_BYTES = 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def limit_arrow_batch_size() -> None:
    """Lower the Arrow batch size unless the session already sets it. The default is tuned for small rows."""
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, 4 * CHUNK_BYTES)


def to_utf8(text: Column | str = "text") -> Column:
    """Cast text to bytes, treating null as empty. Also calls ``limit_arrow_batch_size``, which affects no results."""
    limit_arrow_batch_size()
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("string"), lit("")).cast("binary").alias("text")


def chunk_ranges(
    sizes: np.ndarray, chunk_size: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Return ``(start, stop)`` ranges of consecutive rows whose ``sizes`` sum to about ``chunk_size``."""
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(sizes + 1, dtype=np.int64) // chunk_size)) + 1
    )
    return pairwise([0, *split_points.tolist(), len(sizes)] if len(sizes) else [])


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def text_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Split batches with a binary ``text`` column into chunks, yielding each chunk's other columns and texts."""
    for batch in batches:
        for start, stop in chunk_ranges(pc.binary_length(batch["text"]).to_numpy()):
            chunk = batch.slice(start, stop - start)
            yield chunk.drop_columns("text"), chunk["text"].to_pylist()
    release_memory()


def map_texts(
    kernel: Callable[[list[bytes]], dict], schema: str, text: Column | str = "text"
) -> Column:
    """Apply ``kernel`` as a struct-valued Arrow UDF. It must return an array per ``schema`` field, a value per text."""

    def apply_kernel(texts: pa.Array) -> pa.Array:
        ranges = chunk_ranges(pc.binary_length(texts).to_numpy())
        results = [
            pa.record_batch(kernel(texts[start:stop].to_pylist()))
            for start, stop in ranges
        ]
        release_memory()
        return pa.concat_arrays([result.to_struct_array() for result in results])

    return arrow_udf(apply_kernel, schema)(to_utf8(text))


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing existing columns with the same names."""
    temp_col = f"_{uuid.uuid4().hex}"
    # Wrapping the struct in explode stops a pushed-down filter on one field from evaluating it twice.
    with_struct = df.withColumn(temp_col, explode(array(struct)))
    fields = {
        field: col(temp_col)[field]
        for field in with_struct.schema[temp_col].dataType.names
    }
    return with_struct.withColumns(fields).drop(temp_col)


def carried(*names: str) -> Column:
    """Pack passthrough columns into one struct so that their names cannot collide with intermediate columns."""
    return F.struct(*map(quoted, dict.fromkeys(names))).alias("carried")


def with_passthrough_columns(df: DataFrame, *results: Column | str) -> DataFrame:
    """Select the passthrough columns in ``carried``, then ``results``, which take precedence on name collisions."""
    result_names = {name.lower() for name in df.select(*results).columns}
    names = [
        name
        for name in df.schema["carried"].dataType.names
        if name.lower() not in result_names
    ]
    return df.select(*(col("carried")[name].alias(name) for name in names), *results)


def offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the bounds of consecutive segments, where segment ``i`` is ``bounds[i]:bounds[i + 1]``."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    nonempty = np.diff(bounds) > 0
    sums = np.zeros(len(nonempty), values.dtype)
    sums[nonempty] = np.add.reduceat(values, bounds[:-1][nonempty])
    return sums


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 output function."""
    mixed = (values.astype(np.uint64) + np.uint64(1)) * _GOLDEN_RATIO
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return (mixed ^ (mixed >> np.uint64(31))).view(np.int64)


def gram_keys(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return a 64-bit key for each row of n-gram ``columns``. Leading zeros do not affect the key."""
    keys = columns[0].astype(np.int64)
    for column in columns[1:]:
        keys *= _GOLDEN_RATIO.view(np.int64)
        keys += column
    return keys


def ngram_columns(
    symbols: np.ndarray, bounds: np.ndarray, n: int, pad: int
) -> list[np.ndarray]:
    """Return the n-gram ending at each symbol as ``n`` columns, left-padding every text with ``pad``."""
    text_starts = bounds[:-1][np.diff(bounds) > 0]
    columns = [symbols]
    for _ in range(n - 1):
        columns.insert(0, np.roll(columns[0], 1))
        columns[0][text_starts] = pad
    return columns


class Characters:
    """The concatenated code points of a chunk of texts, with a newline appended to each text."""

    def __init__(self, texts: list[bytes]) -> None:
        decoded = [text.decode(errors="replace") + "\n" for text in texts]
        self.text = "".join(decoded)
        self.codes = np.frombuffer(self.text.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        self.bounds = offsets([len(text) for text in decoded])
        self._alphabet = np.flatnonzero(np.bincount(self.codes))

    def translate(
        self, func: Callable[[str], int], dtype: type = np.int32
    ) -> np.ndarray:
        """Map every character through ``func``, calling it once per distinct character."""
        lookup = np.zeros(self._alphabet[-1] + 1, dtype)
        lookup[self._alphabet] = [func(chr(code)) for code in self._alphabet.tolist()]
        return lookup.take(self.codes)


class Tokens:
    """Hashed tokens, each a run of one character class. Separators have class 0, and a chunk must end with one.

    ``starts`` and ``ends`` are token offsets within the chunk, and ``bounds`` delimits the tokens of each text.
    """

    def __init__(
        self, values: np.ndarray, char_classes: np.ndarray, text_bounds: np.ndarray
    ) -> None:
        transitions = np.flatnonzero(
            np.concatenate(
                [char_classes[:1] != 0, char_classes[1:] != char_classes[:-1]]
            )
        )
        token_runs = np.flatnonzero(char_classes[transitions])
        self.starts = transitions[token_runs]
        self.ends = transitions[token_runs + 1]
        self.bounds = np.searchsorted(self.starts, text_bounds)

        segment_starts = np.append(0, self.starts)
        segment_lengths = np.diff(segment_starts, append=len(values))
        positions = np.arange(len(values))
        positions -= np.repeat(segment_starts, segment_lengths)
        # A random multiplier per position avoids the systematic collisions of a polynomial hash.
        terms = (splitmix64(np.arange(segment_lengths.max())) | 1).take(positions)
        terms *= values
        self._running_sums = np.zeros(len(values) + 1, np.int64)
        np.cumsum(terms, out=self._running_sums[1:])
        self.hashes = self._hashes_up_to(self.ends)

    def _hashes_up_to(self, ends: np.ndarray) -> np.ndarray:
        return splitmix64(self._running_sums[ends] - self._running_sums[self.starts])

    def stem_hashes(self, length: int) -> np.ndarray:
        """Hash each token's first ``length`` values. Hashes differ from those of whole tokens and other lengths."""
        return self._hashes_up_to(np.minimum(self.starts + length, self.ends)) + length


def is_letter(character: str) -> bool:
    """Return whether the character is a Unicode letter or combining mark."""
    return unicodedata.category(character)[0] in "LM"


def _word_kind(character: str) -> int:
    if not (is_letter(character) or character.isdigit()):
        return 0
    # East Asian wide scripts are written without spaces, so each character is treated as a word.
    return ord(character) if unicodedata.east_asian_width(character) == "W" else 1


def tokenize_words(characters: Characters) -> Tokens:
    """Tokenize into case-insensitive runs of letters and digits."""
    values = characters.translate(
        lambda character: ord(character.lower()[0]) if _word_kind(character) else 0
    )
    return Tokens(values, characters.translate(_word_kind), characters.bounds)


def tokenize_with_punctuation(characters: Characters) -> Tokens:
    """Tokenize into alphanumeric runs and runs of other non-whitespace characters, preserving case."""
    values = characters.translate(
        lambda character: 0 if character.isspace() else ord(character) + 1
    )
    char_classes = characters.translate(
        lambda character: 0 if character.isspace() else _word_kind(character) or 2
    )
    return Tokens(values, char_classes, characters.bounds)


def tokenize_on_whitespace(texts: list[bytes]) -> Tokens:
    """Tokenize on ASCII whitespace, lowercasing ASCII letters only."""
    codes = np.frombuffer(b" ".join([*texts, b""]).lower(), np.uint8)
    in_word = (codes != 0x20) & ((codes < 0x09) | (codes > 0x0D))
    return Tokens(
        (codes + np.int16(1)) * in_word,
        in_word,
        offsets([len(text) + 1 for text in texts]),
    )
