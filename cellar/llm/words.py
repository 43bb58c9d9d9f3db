"""Words as 64-bit hashes, so that Python tasks work on flat numeric arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Odd multiplier of the rolling hash that joins neighbouring words.
STEP = np.uint64(0x9E3779B97F4A7C15)

# Documents handled at once inside a task; bounds the size of temporary arrays.
SLICE_WORDS = 1_000_000


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-cased words between white space; NULL text has none."""
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")
    return F.coalesce(F.transform(words, lambda w: F.xxhash64(w)), F.array().cast("array<bigint>"))


def slices(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into parts of about SLICE_WORDS words.

    Yields the rows, their words in one flat array, and the row boundaries in
    that array.  A row is never divided.
    """
    ends = batch.column(column).offsets.to_numpy()
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(ends, ends[start] + SLICE_WORDS, side="right")) - 1
        stop = min(batch.num_rows, max(stop, start + 1))
        part = batch.slice(start, stop - start)
        values = batch.column(column).values.to_numpy()[ends[start] : ends[stop]].view(np.uint64)
        yield part, values, ends[start : stop + 1].astype(np.int64) - int(ends[start])
        start = stop


def ngrams(values: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words inside a row, and the row of each.

    A row with fewer words counts as one run of all its words; an empty row has none.
    """
    lengths = np.diff(bounds)
    hashed = np.zeros(len(values), np.uint64)
    for k in range(n):
        hashed[: len(values) - k] = hashed[: len(values) - k] * STEP + values[k:]
    rows = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(values)) - bounds[:-1][rows]
    whole = place + n <= lengths[rows]
    short = np.flatnonzero((lengths > 0) & (lengths < n))
    joined = np.zeros(len(short), np.uint64)
    for k in range(n - 1):
        longer = lengths[short] > k
        joined[longer] = joined[longer] * STEP + values[bounds[:-1][short[longer]] + k]
    return np.concatenate([hashed[whole], joined]), np.concatenate([rows[whole], short])


def mixed(values: np.ndarray, salt: int) -> np.ndarray:
    """Well-spread 64-bit hashes of ``values`` for one salt."""
    x = values + np.uint64(salt * int(STEP) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
