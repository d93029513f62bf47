"""Packing tokenized documents into training sequences with little padding.

A document longer than a sequence is cut into full sequences and a rest.  The
rests are packed by minimum bin slack: each sequence starts with the longest
piece left, then subset-sum over a bitset finds the set of remaining lengths
that fills it best, and walking back through the bitsets tells how many pieces
of each length were taken.

Pieces are dealt to groups by a hash, so every group packs thousands of them
in one task, whatever the size of the corpus, and the padding left at a
group's end is a few sequences' worth at most.  Null texts are packed as
their end id alone; repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.hashing import text_batches
from strata.llm.tokens import library_memory, read_definition, row_batches

PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                    ("doc_tokens", pa.int64())])
PIECE_COLUMNS = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def best_fill(counts: dict[int, int], lengths: list[int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best.

    ``lengths`` lists the lengths in stock from long to short.  Bit s of the
    bitset tells that some choice has sum s; the search ends once ``room`` is met.
    """
    reach, full, steps = 1, (1 << room + 1) - 1, []
    for length in lengths:
        if length > room:
            continue
        left, part = min(counts[length], room // length), 1
        while left and not reach >> room:
            taken = min(part, left)
            steps.append((length, taken, reach))
            reach |= reach << length * taken & full
            left, part = left - taken, part * 2
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, defaultdict(int)
    for length, taken, earlier in reversed(steps):
        if not earlier >> total & 1:
            chosen[length] += taken
            total -= length * taken
    return chosen


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece."""
    stock: dict[int, list[int]] = defaultdict(list)
    for i in np.argsort(-lengths, kind="stable")[::-1].tolist():
        stock[int(lengths[i])].append(i)
    counts = {length: len(members) for length, members in stock.items()}
    order = sorted(stock, reverse=True)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    number = 0
    while order:
        longest = order[0]
        counts[longest] -= 1
        chosen = best_fill(counts, order, capacity - longest)
        chosen[longest] += 1
        counts[longest] += 1
        at = 0
        for length, taken in chosen.items():
            for _ in range(taken):
                i = stock[length].pop()
                sequence[i], offset[i], at = number, at, at + length
            counts[length] -= taken
        order = [length for length in order if counts[length]]
        number += 1
    return sequence, offset


def tokenized_pieces(docs: DataFrame, capacity: int, end_id: int, tokenizer_dir: str | None, name: str) -> DataFrame:
    """Every document's ids with the end id, cut into pieces of at most ``capacity``."""
    definition = read_definition(tokenizer_dir, name).decode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = library_memory(definition, "<u4")
        end = np.asarray([end_id], "<u4")

        def rows():
            for doc_id, ids in memory.encoded(batches):
                ids = np.concatenate([ids, end])
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity]
                    yield doc_id, start, len(piece), zlib.crc32(piece), len(ids)

        return row_batches(rows(), PIECES)

    return text_batches(docs).select("doc_id", "text").mapInArrow(run, PIECE_COLUMNS)


def pack_documents(docs: DataFrame, *, capacity: int = 2048, end_id: int = 1, docs_per_group: int = 8192,
                   tokenizer_dir: str | None = None, name: str = "word_bpe_49k.json") -> DataFrame:
    """One row per piece with the sequence that holds it and its offset there."""
    groups = max(1, -(-docs.count() // docs_per_group))
    pieces = tokenized_pieces(docs, capacity, end_id, tokenizer_dir, name)

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop(columns="packed_with").sort_values(["length", "doc_id", "start", "ids_crc32"],
                                                             ignore_index=True)
        sequence, offset = pack_lengths(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=sequence + (int(key[0]) << 32), offset=offset)

    dealt = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups))
    return (pieces.withColumn("packed_with", dealt).groupBy("packed_with")
            .applyInPandas(pack, f"{PIECE_COLUMNS}, sequence_id long, offset long"))
