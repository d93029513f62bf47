"""How document filters interact: what each one removes, in every order in which they could run.

Each document is reduced to a mask of the filters it fails, and equal masks
are counted per part (language).  A walk over all subsets of filters in Gray
code order then toggles one filter at a time: every mask cell keeps a counter
of the active filters it fails, and the running survivors change only where a
counter leaves or reaches zero.  The stored survivors of the 2^5 subsets give
every step of every order as a difference.

Null texts read as empty and null languages as the empty string.  A copy fails
where its exact text has a smaller ``doc_id`` anywhere in the table; documents
without an id neither fail nor cause that, and rows that repeat an id are no
copies of each other.  A document with several label rows counts as good or
toxic if any of them says so.  An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.hashing import Texts, Words, slices, text_batches
from strata.operators.joins import lookup_join

#: Filters by letter: each tells from the measures of whole texts which of them fail.
FILTERS = {
    "A": lambda m: m["words"] < 100,
    "B": lambda m: 100 * m["distinct_words"] < 80 * m["words"],
    "C": lambda m: 100 * m["capitals"] > 10 * m["code_points"],
    "D": lambda m: m["symbols"] > 0,
}
#: The last filter: the same text under a smaller id, found across the table.
COPIES = "E"
LETTERS = "".join(FILTERS) + COPIES
SYMBOLS = b"#$%&*|"
STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


def text_measures(column: pa.Array) -> dict[str, np.ndarray]:
    """Number of words, distinct words, A-Z, code points and symbols of every text."""
    texts = Texts(column)
    words = Words(texts)

    def number(marked: np.ndarray) -> np.ndarray:
        total = np.zeros(len(marked) + 1, np.int64)
        np.cumsum(marked, out=total[1:])
        return np.diff(total[texts.offsets])

    sizes = np.diff(words.offsets)
    of_text, hashes = np.repeat(np.arange(len(sizes)), sizes), words.hashes()
    order = np.lexsort((hashes, of_text))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(hashes[order]) != 0) | (np.diff(of_text[order]) != 0)
    capital = np.zeros(256, bool)
    capital[ord("A"):ord("Z") + 1] = True
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    return {"words": sizes, "distinct_words": np.bincount(of_text[order][new], minlength=len(sizes)),
            "capitals": number(capital[texts.bytes]), "symbols": number(symbol[texts.bytes]),
            "code_points": number(texts.bytes & 0xC0 != 0x80)}


def failed_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, part, mask, digest) per document: bit i of the mask is set where the i-th of ``FILTERS`` fails."""
    schema = pa.schema([("doc_id", pa.int64()), ("part", pa.string()), ("mask", pa.int32()), ("digest", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text = pc.fill_null(batch.column("text"), "")
            measures = text_measures(text)
            mask = sum(fails(measures).astype(np.int32) << i for i, fails in enumerate(FILTERS.values()))
            digests = [hashlib.sha256(x.as_buffer()).digest() for x in text]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pc.fill_null(batch.column("lang"), ""),
                                              pa.array(mask, pa.int32()), pa.array(digests, pa.binary())], schema=schema)

    return (text_batches(docs).select("doc_id", "lang", "text")
            .mapInArrow(run, "doc_id long, part string, mask int, digest binary"))


def mask_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, documents, good, toxic) for every mask that occurs in a part.

    Texts are replaced by digests first.  Equal texts are then counted per part
    and label, so that a group of copies of any size is a few rows when its
    smallest id is looked up.
    """
    marks = labels.groupBy(F.col("doc_id").alias("__labelled")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    marked = lookup_join(failed_filters(docs), marks, "doc_id", "__labelled").fillna(0, ["good", "toxic"])
    same = ["digest", "part", "mask", "good", "toxic"]
    per_id = marked.groupBy("doc_id", *same).agg(F.count(F.lit(1)).alias("rows"))
    copies = per_id.groupBy(*same).agg(
        F.sum("rows").alias("rows"), F.min("doc_id").alias("first"),
        F.coalesce(F.min_by("rows", "doc_id"), F.lit(0)).alias("first_rows"),
        F.coalesce(F.sum(F.when(F.col("doc_id").isNull(), F.col("rows"))), F.lit(0)).alias("unnamed"))
    leads = F.col("first") == F.min("first").over(Window.partitionBy("digest"))
    counted = copies.withColumn("originals", F.col("unnamed") + F.when(leads, F.col("first_rows")).otherwise(0))
    split = counted.select("part", "good", "toxic", F.explode(F.array(
        F.struct("mask", F.col("originals").alias("n")),
        F.struct((F.col("mask") + (1 << LETTERS.index(COPIES))).alias("mask"),
                 (F.col("rows") - F.col("originals")).alias("n")))).alias("cell"))
    return (split.groupBy("part", F.col("cell.mask").alias("mask"))
            .agg(F.sum("cell.n").alias("documents"), F.sum(F.col("cell.n") * F.col("good")).alias("good"),
                 F.sum(F.col("cell.n") * F.col("toxic")).alias("toxic")))


def survivors(cells: dict[int, tuple[int, ...]], filters: int = len(LETTERS)) -> list[tuple[int, ...]]:
    """For every subset of active filters (a bit mask), the sums of the cells that fail none of them."""
    failing = dict.fromkeys(cells, 0)
    running = [sum(column) for column in zip(*cells.values())]
    states = [()] * (1 << filters)
    active = 0
    states[0] = tuple(running)
    for step in range(1, 1 << filters):
        toggled = step & -step  # the bit in which neighbours of a Gray code differ
        active ^= toggled
        change = 1 if active & toggled else -1
        for mask, sums in cells.items():
            if mask & toggled:
                passed = failing[mask] == 0
                failing[mask] += change
                if passed != (failing[mask] == 0):
                    running = [total - change * n for total, n in zip(running, sums)]
        states[active] = tuple(running)
    return states


def order_steps(states: list[tuple[int, ...]]) -> list[tuple]:
    """(filter_order, step, kept, removed, ...) of every order of the filters, from the stored states."""
    n, everything = len(LETTERS), len(states) - 1
    fails, unique, shapley = [], [], []
    for i in range(n):
        bit = 1 << i
        fails.append(states[0][0] - states[bit][0])
        unique.append(states[everything ^ bit][0] - states[everything][0])
        shapley.append(sum(factorial(s.bit_count()) * factorial(n - 1 - s.bit_count()) * (states[s][0] - states[s | bit][0])
                           for s in range(len(states)) if not s & bit))
    rows = []
    for order in permutations(range(n)):
        name, active = "".join(LETTERS[i] for i in order), 0
        for step, i in enumerate(order, 1):
            before, after = states[active], states[active | 1 << i]
            removed, good, toxic = (x - y for x, y in zip(before, after))
            rows.append((name, step, after[0], removed, fails[i] - removed, unique[i], good, toxic, shapley[i]))
            active |= 1 << i
    return rows


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step: what the step keeps, removes and costs.

    A part has at most 32 cells, so each part is one small group.
    """
    def walk(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        sums = {int(row.mask): (int(row.documents), int(row.good), int(row.toxic)) for row in cells.itertuples()}
        steps = pd.DataFrame(order_steps(survivors(sums)), columns=[c.split()[0] for c in STEPS.split(", ")[1:]])
        steps.insert(0, "part", key[0])
        return steps

    return mask_cells(docs, labels).groupBy("part").applyInPandas(walk, STEPS)
