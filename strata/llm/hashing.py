"""Vectorised hashing of words and byte windows over Arrow text columns.

A column of texts is handled as one byte array with row offsets, so splitting
into words and hashing every window costs a few numpy passes instead of a
Python loop.  A window's hash is a difference of prefix sums of
``value * P**position`` (mod 2**64), shifted back to position 0 and mixed, so
equal windows hash alike wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

U64 = np.uint64
FACTORS = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)  # odd multipliers, one per independent hash
SLICE_BYTES = 1 << 17  # temporary arrays of this many values stay in the processor's cache

BATCH_ROWS = 500

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def powers(n: int, which: int) -> tuple[np.ndarray, np.ndarray]:
    """``P**i`` and ``P**-i`` for i < n; kept and grown per process."""
    have = _powers.get(which)
    if have is None or len(have[0]) < n:
        size = 1 << max(16, (n - 1).bit_length())
        both = []
        for factor in (FACTORS[which], pow(FACTORS[which], -1, 1 << 64)):
            steps = np.full(size, factor, U64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        have = _powers[which] = (both[0], both[1])
    return have[0][:n], have[1][:n]


class Rolling:
    """Hashes of arbitrary windows of one value sequence."""

    def __init__(self, values: np.ndarray, which: int = 0):
        up, self.down = powers(len(values) + 1, which)
        self.sums = np.zeros(len(values) + 1, U64)
        np.cumsum(values * up[:-1], out=self.sums[1:])

    def windows(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(U64))


class Texts:
    """The UTF-8 bytes of consecutive texts with the offsets of each; null reads as empty."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        data = column.buffers()[2]
        whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        self.bytes = whole[offsets[0]:offsets[-1]]
        self.offsets = offsets - offsets[0]

    def lower_ascii(self) -> None:
        """Lower-case A-Z and leave every other character as it is."""
        table = np.arange(256, dtype=np.uint8)
        table[65:91] += 32
        self.bytes = table[self.bytes]


class Words:
    """Word spans (runs without blanks, tabs and line ends) of consecutive texts."""

    def __init__(self, texts: Texts):
        self.texts = texts
        inside = np.zeros(len(texts.bytes) + 1, bool)
        inside[:-1] = ~_SPACE[texts.bytes]
        before = np.zeros(len(inside), bool)
        before[1:] = inside[:-1]
        cuts = texts.offsets[(texts.offsets > 0) & (texts.offsets < len(texts.bytes))]
        cuts = np.unique(cuts)
        cuts = cuts[inside[cuts] & before[cuts]]  # a word ends where its text ends
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(before & ~inside)
        if len(cuts):
            self.starts = np.sort(np.concatenate([self.starts, cuts]))
            self.ends = np.sort(np.concatenate([self.ends, cuts]))
        self.offsets = np.searchsorted(self.starts, texts.offsets)  # words before each text

    def hashes(self, which: int = 0) -> np.ndarray:
        letters = mix(np.arange(1, 257, dtype=U64) * U64(FACTORS[1 - which]))
        return Rolling(letters[self.texts.bytes], which).windows(self.starts, self.ends)


def signed(x: np.ndarray) -> np.ndarray:
    """The same bits as Spark's 64-bit integers."""
    return x.view(np.int64)


def text_batches(df: DataFrame) -> DataFrame:
    """``df``, with the session's Arrow batches bounded for rows that hold whole texts.

    The default of 10,000 rows a batch would hold tens of megabytes in every Python worker.
    """
    conf = df.sparkSession.conf
    if not 0 < int(conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) <= BATCH_ROWS:
        conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return df


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text, or one long text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, done + max_bytes, side="right")))
            yield batch.slice(start, end - start)
            start = end
