"""Exact removal of repeated byte strings with suffix arrays.

A string of ``length`` bytes is repeated when it also starts earlier: in a
document with a smaller doc_id, or further ahead in the same one.  One suffix
array over a corpus would pass through one machine, so the text is first cut
where its content says so: every string has one anchor, the short string in it
with the smallest hash, and equal strings have equal anchors.  Stretches whose
anchor occurs once hold nothing repeated and are dropped; the others meet by
anchor, equal stretches as one.

Each task then sorts the strings it holds in two stages: only those smaller
than their successor are sorted directly, the others follow from scanning the
finished buckets in order.  Neighbours with a common prefix of ``length`` bytes
are repeats, and all but the earliest go.

Whole copies of an earlier text are known by a digest.  Null texts are empty.
Rows without a doc_id neither lose bytes nor cost others theirs.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.graphs import stored
from strata.llm.hashing import FACTORS, U64, Rolling, Texts, mix, signed, slices, text_batches
from strata.llm.substrings import row_key

ANCHOR = 32
TASK_BYTES = 1 << 20


def two_stage_order(data: np.ndarray, starts: np.ndarray, heads: np.ndarray, length: int) -> np.ndarray:
    """``starts`` in the order of the ``length`` bytes that follow each.

    ``starts`` ascend and come in runs of consecutive positions; ``heads``
    marks the first of each run.  The position after a run counts as its end
    and is sorted with one byte less, which is all its predecessor needs.
    """
    tails = starts[np.append(heads[1:], True)] + 1
    every = np.zeros(len(data) + 1, np.int8)
    every[starts], every[starts[heads]] = 1, 2
    text = data.tobytes()
    falling = tails[data[tails] > data[tails + 1]]  # ends that belong among the induced ones
    direct = np.concatenate([starts[data[starts] <= data[starts + 1]], tails[data[tails] <= data[tails + 1]]])
    direct = np.asarray(sorted(direct.tolist(), key=lambda i: text[i:i + length]), np.int64)
    by_byte = np.argsort(data[direct], kind="stable")
    direct = direct[by_byte]
    edges = np.searchsorted(data[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    ordered, none = [], np.zeros(0, np.int64)
    is_tail = np.zeros(len(data) + 1, bool)
    is_tail[tails] = True
    for byte in range(256):
        bucket = np.concatenate([none, *induced[byte]])
        if len(ends := sorted(falling[data[falling] == byte].tolist(), key=lambda i: text[i:i + length - 1])):
            places = [bisect_left(bucket, text[i:i + length - 1], key=lambda j: text[j:j + length - 1]) for i in ends]
            bucket = np.insert(bucket, places, ends)
        bucket = np.concatenate([bucket, direct[edges[byte]:edges[byte + 1]]])
        if not len(bucket):
            continue
        ordered.append(bucket[~is_tail[bucket]])
        before = bucket[(every[bucket] == 1) | is_tail[bucket]] - 1
        before = before[data[before] > byte]
        before = before[np.argsort(data[before], kind="stable")]
        found, at = np.unique(data[before], return_index=True)
        for value, part in zip(found.tolist(), np.split(before, at[1:])):
            induced[value].append(part)
    return np.concatenate(ordered).astype(np.int64)


def same_prefix(data: np.ndarray, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes at each pair of positions are equal."""
    equal = np.arange(len(left))
    for offset in range(length):
        equal = equal[data[left[equal] + offset] == data[right[equal] + offset]]
    same = np.zeros(len(left), bool)
    same[equal] = True
    return same


def repeated_starts(stretches: list[bytes], doc_id: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(stretch, offset) of the strings in ``stretches`` that start earlier elsewhere.

    Stretch i begins at byte ``at[i]`` of document ``doc_id[i]``.
    """
    data = np.frombuffer(b"".join(stretches) + b"\0\0", np.uint8)
    sizes = np.array([len(x) for x in stretches])
    begin, number = np.cumsum(sizes) - sizes, sizes - length + 1
    owner = np.repeat(np.arange(len(stretches)), number)
    offset = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
    order = two_stage_order(data, begin[owner] + offset, offset == 0, length)
    group = np.cumsum(np.append(False, ~same_prefix(data, order[:-1], order[1:], length)))
    owner = np.searchsorted(begin, order, side="right") - 1
    offset = order - begin[owner]
    rank = np.lexsort((at[owner] + offset, doc_id[owner], group))
    later = np.append(False, group[rank][1:] == group[rank][:-1])
    return owner[rank][later], offset[rank][later]


def _stretches(column: pa.Array, length: int) -> tuple[Texts, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Texts, and for every stretch: text, first and last string start, hash of the anchor."""
    texts = Texts(column)
    letters = mix(np.arange(1, 257, dtype=U64) * U64(FACTORS[1]))
    n = len(texts.bytes)
    none = np.zeros(0, np.int64)
    if n < length:
        return texts, none, none, none, none.view(U64)
    start = np.arange(n - ANCHOR + 1)
    hashes = Rolling(letters[texts.bytes]).windows(start, start + ANCHOR)
    least = (hashes & ~U64(0xFFFFFFFF)) | start.astype(U64)  # the leftmost of equal hashes
    width, span = 1, length - ANCHOR + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n - length + 1], least[span - width:span - width + n - length + 1])
    anchor = (least & U64(0xFFFFFFFF)).astype(np.int64)
    owner = np.searchsorted(texts.offsets, np.arange(len(anchor)), side="right") - 1
    fits = np.arange(len(anchor)) + length <= texts.offsets[owner + 1]
    change = np.ones(len(anchor), bool)
    change[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1]) | (fits[1:] != fits[:-1])
    first = np.flatnonzero(change)
    last = np.append(first[1:], len(anchor)) - 1
    keep = fits[first]
    first, last = first[keep], last[keep]
    return texts, owner[first], first, last, hashes[anchor[first]]


def _anchor_rows(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, text, first, _, anchor = _stretches(batch.column("text"), length)
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(anchor)), batch.column("row").take(pa.array(text)),
                 pa.array(first - texts.offsets[text], pa.int32())], ["anchor", "row", "at"])

    return text_batches(docs).select("text", "row").mapInArrow(run, "anchor long, row long, at int")


def _stretch_rows(marked: DataFrame, length: int) -> DataFrame:
    """The stretches at ``marks``: anchor, digest, place and bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, text, first, last, anchor = _stretches(batch.column("text"), length)
            marks = batch.column("marks")
            wanted = marks.flatten().to_numpy() + np.repeat(texts.offsets[:-1], np.diff(marks.offsets.to_numpy()))
            keep = np.isin(first, wanted)
            text, first, last, anchor = text[keep], first[keep], last[keep], anchor[keep]
            owner = pa.array(text)
            content = [texts.bytes[a:b].tobytes() for a, b in zip(first.tolist(), (last + length).tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(anchor)), batch.column("doc_id").take(owner), batch.column("row").take(owner),
                 pa.array(first - texts.offsets[text], pa.int32()), pa.array(content, pa.binary())],
                ["anchor", "doc_id", "row", "at", "content"])

    return (text_batches(marked).select("doc_id", "row", "text", "marks")
            .mapInArrow(run, "anchor long, doc_id long, row long, at int, content binary"))


def _compare(length: int):
    """Repeats among the stretches of whole anchors, in tasks sorted by anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0

        def repeats(table: pa.Table) -> pa.RecordBatch:
            table = table.combine_chunks()
            doc_id, at = table.column("doc_id").to_numpy(), table.column("at").to_numpy().astype(np.int64)
            stretch, offset = repeated_starts(table.column("content").to_pylist(), doc_id, at, length)
            row = table.column("row").to_numpy()[stretch]
            start = at[stretch] + offset
            order = np.lexsort((start, row))
            row, start = row[order], start[order]
            new = np.ones(len(row), bool)
            new[1:] = (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(row)) - 1 if len(first) else first
            return pa.RecordBatch.from_arrays([pa.array(row[first]), pa.array(start[first], pa.int32()),
                                               pa.array(start[last] + length, pa.int32())], ["row", "start", "stop"])

        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size < TASK_BYTES:
                continue
            table = pa.Table.from_batches(held)
            anchor = table.column("anchor").to_numpy()
            whole = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on
            if whole:
                yield repeats(table.slice(0, whole))
                held = table.slice(whole).combine_chunks().to_batches()
                size = sum(x.nbytes for x in held)
        if held:
            yield repeats(pa.Table.from_batches(held))

    return run


def remove_repeated_bytes(docs: DataFrame, length: int = 100) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) of every row."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row", row_key())
    known = docs.where("doc_id is not null")
    anchors = _anchor_rows(known, length)
    shared = anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    marks = (anchors.join(shared, "anchor").select("row", "at").distinct()
             .groupBy("row").agg(F.collect_list("at").alias("marks")))
    texts = known.select("doc_id", "row", F.xxhash64("text").alias("digest"), F.hash("text").alias("check"))
    earliest = texts.groupBy("digest", "check").agg(F.min("doc_id").alias("first_doc"))
    copies = (texts.join(earliest, ["digest", "check"]).where("doc_id > first_doc").select("row").distinct()
              .withColumn("copy", F.lit(True)))
    marks = stored(marks.join(copies, "row", "full"), "shared-stretches")

    marked = docs.join(marks.where("copy is null"), "row").dropDuplicates(["row"])
    rows = stored(_stretch_rows(marked, length), "stretches")
    place = F.struct("doc_id", "at", "row")
    firsts = rows.groupBy("anchor", "content").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    firsts = stored(firsts.select("anchor", "content", "first.*", "n"), "first-stretches")
    among = (firsts.repartition("anchor").sortWithinPartitions("anchor")
             .select("anchor", "doc_id", "row", "at", "content")
             .mapInArrow(_compare(length), "row long, start int, stop int"))
    again = (rows.join(firsts.where("n > 1").select("anchor", "content", F.struct("doc_id", "at", "row").alias("first")),
                       ["anchor", "content"]).where(place > F.col("first"))
             .select("row", F.col("at").alias("start"), (F.col("at") + F.length("content")).cast("int").alias("stop")))
    spans = among.union(again).groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    spans = stored(spans.join(marks.where("copy").select("row", "copy"), "row", "full"), "repeated-bytes")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, copy, found in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "copy", "spans"))):
                data, kept, at, gone, runs = text.encode(), [], 0, 0, 0
                stop = -1
                whole = [{"start": 0, "stop": len(data)}] if copy and len(data) >= length else []
                for span in whole or sorted(found or [], key=lambda x: x["start"]):
                    runs += span["start"] > stop
                    stop = max(stop, span["stop"])
                    kept.append(data[at:span["start"]])
                    gone += max(0, span["stop"] - max(at, span["start"]))
                    at = max(at, span["stop"])
                kept.append(data[at:])
                out.append((doc_id, len(data), gone, runs, hashlib.sha256(b"".join(kept)).hexdigest()))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, f) for x, f in zip(zip(*out), [pa.int64()] * 4 + [pa.string()])],
                                                 ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return (text_batches(docs).join(spans, "row", "left").select("doc_id", "text", "copy", "spans")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"))
