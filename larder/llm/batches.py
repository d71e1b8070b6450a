"""Helpers shared by the operators: Arrow batches of text, word hashes and staged tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from larder.session import new_run_dir

#: Texts are handled in slices of about so many bytes, which bounds a Python worker's memory.
SLICE_BYTES = 1_000_000


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and return the table.

    Later steps read the written rows, so an expensive pass over the texts runs once and its
    lineage ends here.
    """
    path = new_run_dir(df.sparkSession, label) + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Split record batches so that the UTF-8 texts of a slice stay near ``limit`` bytes.

    Yields (slice, texts); a null text is given as empty bytes.  A text longer than ``limit``
    forms a slice of its own and is never cut.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(column).cast(pa.binary()).to_pylist()
        ends = np.cumsum([len(t or b"") for t in texts])
        start = 0
        while start < len(texts):
            done = int(ends[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(start, stop - start), [t or b"" for t in texts[start:stop]]
            start = stop


def word_table(separators: bytes) -> np.ndarray:
    """The value of every byte in a word: A-Z count as a-z, and separators are zero."""
    table = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64) + np.uint64(1)
    table[list(separators)] = 0
    return table


#: Words are runs without ASCII white space.
SPACED = word_table(b" \t\n\r\v\f")

_BASE = 0x5851F42D4C957F2D
_powers = {_BASE: np.ones(1, np.uint64), pow(_BASE, -1, 2**64): np.ones(1, np.uint64)}


def _power(base: int, count: int) -> np.ndarray:
    """base ** 0, 1, 2, ... modulo 2**64."""
    if len(_powers[base]) < count:
        steps = np.full(count, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:count]


def word_hashes(texts: list[bytes], table: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and where each text's words begin and end.

    A word's hash is the polynomial of its bytes, taken from one running sum over the slice.
    """
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    values = table[data]
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = values != 0
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return span_hashes(values, starts, ends), np.searchsorted(starts, offsets)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end) of ``values``; spans of equal values hash alike."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _power(pow(_BASE, -1, 2**64), len(values))[starts])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that their order is as good as random."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive words, by start position."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    if size == 1:
        return mixed(words)
    h = words[:count].copy()
    for i in range(1, size):
        h *= np.uint64(0xD6E8FEB86659FD93)
        h += words[i:i + count]
    return mixed(h)
