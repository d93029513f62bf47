"""Removal of long word passages that an earlier document already has.

A passage counts when a window of ``length`` consecutive words also starts in a
document with a smaller doc_id.  Hashing every window of a corpus would move
more data than the corpus itself, so shorter anchors stand in first: they start
only where the word position modulo a period lies in a difference cover.  Any
two positions share a shift that brings both onto the cover, so two equal
windows always hold an equal, equally aligned anchor.  Only windows around
anchors that occur in several documents are hashed as wholes and compared.

Whole copies of an earlier text are known by a digest and skip the comparison.
Null texts have no words.  Rows without a doc_id neither lose words nor cost
others theirs; rows that share a doc_id do not compare with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.graphs import stored
from strata.llm.hashing import Rolling, Texts, Words, signed, slices, text_batches
from strata.operators.joins import fits_broadcast

#: Perfect difference sets: every shift modulo the period is the difference of two members.
COVERS = {7: (1, 2, 4), 13: (0, 1, 3, 9), 21: (3, 6, 7, 12, 14), 31: (1, 5, 11, 24, 25, 27)}


def period_for(length: int) -> int:
    """The longest period that leaves anchors of at least a third of the window."""
    fitting = [period for period in COVERS if 3 * (length - period + 1) >= length]
    if not fitting:
        raise ValueError("windows must have at least 9 words")
    return max(fitting)


def row_key() -> Column:
    """A key that only rows with equal doc_id and text share."""
    return F.xxhash64("doc_id", "text")


def _anchors(docs: DataFrame, length: int) -> DataFrame:
    """(anchor, doc_id, row, at) at the cover positions of every text."""
    period = period_for(length)
    size, cover = length - period + 1, np.isin(np.arange(period), COVERS[period])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(Texts(batch.column("text")))
            text = np.repeat(np.arange(batch.num_rows), np.diff(words.offsets))
            at = np.arange(len(text)) - words.offsets[text]
            start = np.flatnonzero(cover[at % period] & (np.arange(len(text)) + size <= words.offsets[text + 1]))
            owner = pa.array(text[start])
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(Rolling(words.hashes()).windows(start, start + size))),
                 batch.column("doc_id").take(owner), batch.column("row").take(owner), pa.array(at[start], pa.int32())],
                ["anchor", "doc_id", "row", "at"])

    return (text_batches(docs).where("doc_id is not null").select("doc_id", "text", row_key().alias("row"))
            .mapInArrow(run, "anchor long, doc_id long, row long, at int"))


def _shared(rows: DataFrame, *keys: str) -> DataFrame:
    """The keys that several documents hold, with the smallest of those.

    They are stored, so that a join with them shuffles both sides afresh and
    Spark can split the rows of a very common key over several tasks.
    """
    return stored(rows.groupBy(*keys).agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
                  .where("first_doc < last_doc").drop("last_doc"), "shared-keys")


def _whole_windows(marked: DataFrame, length: int) -> DataFrame:
    """(key, check, doc_id, row, at) of the windows around shared anchors."""
    period = period_for(length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(Texts(batch.column("text")))
            marks = batch.column("marks")
            counts = np.diff(marks.offsets.to_numpy())
            anchor = marks.flatten().to_numpy() + np.repeat(words.offsets[:-1], counts)
            first = np.repeat(words.offsets[:-1], counts)
            change = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(change, np.maximum(anchor - period + 1, first), 1)
            np.add.at(change, anchor + 1, -1)
            start = np.flatnonzero(np.cumsum(change[:-1]) > 0)
            text = np.searchsorted(words.offsets, start, side="right") - 1
            fits = start + length <= words.offsets[text + 1]
            start, text = start[fits], text[fits]
            owner = pa.array(text)
            keys = [Rolling(words.hashes(i), i).windows(start, start + length) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(keys[0])), pa.array(signed(keys[1]).astype(np.int32)),
                 batch.column("doc_id").take(owner), batch.column("row").take(owner),
                 pa.array(start - words.offsets[text], pa.int32())], ["key", "check", "doc_id", "row", "at"])

    return (marked.select("doc_id", "row", "text", "marks")
            .mapInArrow(run, "key long, check int, doc_id long, row long, at int"))


def _cut(length: int, text: Column, windows: Column, whole: Column) -> Column:
    """The text left after removal, and its word counts."""
    @F.arrow_udf("text string, n_words long, n_removed long")
    def cut(texts: pa.Array, starts: pa.Array, copies: pa.Array) -> pa.Array:
        kept, n_words, n_removed = [], [], []
        batch = pa.RecordBatch.from_arrays([texts, starts, copies], ["text", "starts", "copy"])
        for part in slices(iter([batch])):
            words = Words(Texts(part.column("text")))
            for i, (begin, end, found, copy) in enumerate(zip(
                    words.offsets[:-1].tolist(), words.offsets[1:].tolist(), part.column("starts"), part.column("copy"))):
                number = end - begin
                copy = copy.as_py() and number >= length
                n_words.append(number)
                if not copy and not found.is_valid:
                    n_removed.append(0)
                    kept.append(part.column("text")[i].as_py())
                    continue
                change = np.zeros(number + 1, np.int64)
                if copy:
                    change[0] = 1
                else:
                    at = found.values.to_numpy()
                    np.add.at(change, at, 1)
                    np.add.at(change, at + length, -1)
                gone = np.cumsum(change[:-1]) > 0
                n_removed.append(int(gone.sum()))
                kept.append(_without(words, begin, end, gone, words.texts.offsets[i + 1]))
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(n_words, pa.int64()),
                                           pa.array(n_removed, pa.int64())], ["text", "n_words", "n_removed"])

    return cut.asNondeterministic()(text, windows, whole)  # keeps filters on the result from running it twice


def _without(words: Words, begin: int, end: int, gone: np.ndarray, text_end: int) -> str:
    """The text without its ``gone`` words and the white space after each run of them."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], ~gone, [False]])))
    starts = np.append(words.starts[begin:end], text_end)
    data = words.texts.bytes
    return b"".join(data[starts[a]:starts[b]].tobytes() for a, b in edges.reshape(-1, 2)).decode()


def _joined(texts: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """``texts`` with the columns of ``found``, which has a row per key; null where it has none.

    Most texts have none, so while a list of the keys can be broadcast, only the others are shuffled.
    """
    keys = found.select(key)
    if not fits_broadcast(keys):
        return texts.join(found, key, "left")
    listed = texts.join(F.broadcast(keys), key, "left_semi").join(found, key)
    return listed.unionByName(texts.join(F.broadcast(keys), key, "left_anti"), allowMissingColumns=True)


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` with earlier documents' passages cut from ``text``, plus ``n_words`` and ``n_removed``.

    Windows are judged on the input, not on what is left after other removals.
    """
    anchors = _anchors(docs, length)
    marks = (anchors.join(_shared(anchors, "anchor"), "anchor").select("row", "at").distinct()
             .groupBy("row").agg(F.collect_list("at").alias("marks")))
    digest = (F.xxhash64("text"), F.hash("text"))
    texts = docs.select("doc_id", row_key().alias("row"), digest[0].alias("digest"), digest[1].alias("check"))
    copies = (texts.join(_shared(texts, "digest", "check"), ["digest", "check"]).where("doc_id > first_doc")
              .select("row").distinct().withColumn("copy", F.lit(True)))
    known = stored(marks.join(copies, "row", "full"), "shared-anchors")

    marked = known.where("copy is null and marks is not null")
    keyed = _joined(docs.select("doc_id", "text", row_key().alias("row")), marked, "row")
    windows = _whole_windows(keyed.where("marks is not null"), length)
    removed = (windows.join(_shared(windows, "key", "check"), ["key", "check"]).where("doc_id > first_doc")
               .select("row", "at").distinct().groupBy("row").agg(F.collect_list("at").alias("windows")))
    found = stored(removed.join(known.where("copy").select("row", "copy"), "row", "full")
                   .select(F.col("row").alias("_row"), F.col("windows").alias("_windows"), F.col("copy").alias("_copy")),
                   "repeated-windows")
    cut = _cut(length, F.col("text"), F.col("_windows"), F.coalesce("_copy", F.lit(False)))
    others = [F.col(c) for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    return _joined(docs.withColumn("_row", row_key()), found, "_row").withColumn("_cut", cut).select(*others, "_cut.*")
