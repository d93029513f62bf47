"""Near-duplicate texts by an exact Jaccard join over word n-grams (PartEnum signatures).

A text is the set of its distinct word n-grams.  Two sets of similar size that
reach the wanted similarity differ in at most k elements.  The element domain
is split into more than k parts by hash, so such sets agree on whole parts:
each part has a signature (the sum of the set's hashed elements there) and
linked sets share at least one.  Sizes are grouped into overlapping bands
with one k each.  A part without elements says nothing; a set with too few
filled parts repeats the scheme with another split, as does every set it could
only meet there.

There are more parts than differences, so linked sets agree on many, and each
set may leave out as many signatures as it has to spare.  It emits the k + 1
whose elements are rarest in all texts, and of equally rare ones those with the
most elements: passages that texts share fill parts of their own, mostly of a
single element, which would tie unrelated texts together.

Sets that share signatures form candidate groups.  Their members are compared
exactly, in tasks of bounded size, and only links that join two clusters leave
a task, never all pairs of a group.  Equal sets are one node throughout, so
copies cost nothing.  Texts with fewer words than the n-gram have the whole
word sequence as one element; texts without words, null ones included, have an
empty set and link with nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.graphs import connected_components, stored
from strata.llm.hashing import U64, Rolling, Texts, Words, mix, signed, slices, text_batches

#: Sets on one side of a comparison, which bound its time, and their elements, which bound its memory.
BLOCK = 2000
BLOCK_ELEMENTS = 2_000_000
BAND_GROWTH = 1.5
SPLITS = 6
#: Counters that tell frequent elements from rare ones. They order signatures only; links do not depend on them.
COUNTERS = 1 << 18


class ShingleSets:
    """Distinct n-gram hashes of consecutive texts, sorted within each text."""

    def __init__(self, column: pa.Array, n: int):
        texts = Texts(column)
        texts.lower_ascii()
        words = Words(texts)
        per_text = np.diff(words.offsets)
        number = np.where(per_text >= n, per_text - n + 1, np.minimum(per_text, 1))
        text = np.repeat(np.arange(len(column)), number)
        inner = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
        first = words.offsets[text] + inner
        last = np.minimum(first + n, words.offsets[text + 1])
        hashes = Rolling(words.hashes()).windows(first, last)
        order = np.lexsort((hashes, text))
        hashes, text = hashes[order], text[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        self.hashes, self.text = hashes[new], text[new]
        self.offsets = np.searchsorted(self.text, np.arange(len(column) + 1))
        self.sizes = np.diff(self.offsets)
        self.nodes = Rolling(self.hashes, 1).windows(self.offsets[:-1], self.offsets[1:])


def grouped_sets(group: pa.Table, n: int) -> ShingleSets:
    """The sets of a whole table, built from small slices to bound the memory."""
    parts = []
    for part in slices(iter(group.select(["text"]).to_batches())):
        parts.append(ShingleSets(part.column("text"), n))
        parts[-1].text = None
    sets = parts[0]
    sets.hashes, sets.sizes, sets.nodes = (np.concatenate([getattr(part, name) for part in parts])
                                           for name in ("hashes", "sizes", "nodes"))
    sets.offsets = np.concatenate([[0], np.cumsum(sets.sizes)])
    return sets


def band_limits(band: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest difference k of linked sets whose smaller one is in a band, and the number of parts."""
    largest = np.floor(BAND_GROWTH ** (band + 1))
    k = np.floor((100 - percent) / percent * largest + 1e-9).astype(np.int64)
    return k, k + 3 + k // 4


def counter_of(hashes: np.ndarray) -> np.ndarray:
    """The counter that an element shares with others."""
    return (mix(hashes) % U64(COUNTERS)).astype(np.int64)


def signatures(sets: ShingleSets, percent: int, holders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(signature, index of the text) of all sets with elements; ``holders`` has the value of every counter."""
    filled = np.flatnonzero(sets.sizes)
    if not len(filled):
        return np.zeros(0, U64), filled
    own = np.floor(np.log(sets.sizes[filled]) / math.log(BAND_GROWTH) + 1e-9).astype(np.int64)
    # A pair meets in the band of its smaller set, so a set shows up in every band down to that of its smallest partner.
    lower = np.floor(np.log(np.maximum(1, np.ceil(sets.sizes[filled] * percent / 100 - 1e-9)))
                     / math.log(BAND_GROWTH) + 1e-9).astype(np.int64)
    down = [own - step >= lower for step in range(int((own - lower).max()) + 1)]
    text = np.concatenate([filled[reaches] for reaches in down])
    band = np.concatenate([own[reaches] - step for step, reaches in enumerate(down)])
    frequency = holders[counter_of(sets.hashes)]
    found, owner = [], []
    for split in range(SPLITS):
        k, parts = band_limits(band, percent)
        sizes = sets.sizes[text]
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(sets.offsets[text], sizes)
        element, common = mix(sets.hashes[place] + U64(split * 0x9E3779B9 + 1)), frequency[place]
        base = np.cumsum(parts) - parts
        part = (element >> U64(40)).astype(np.int64) % np.repeat(parts, sizes) + np.repeat(base, sizes)
        order = np.argsort(part, kind="stable")
        part, element = part[order], mix(element[order])
        at = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        held, total, rarest = part[at], np.add.reduceat(element, at), np.minimum.reduceat(common[order], at)
        entry = np.searchsorted(base, held, side="right") - 1
        tag = mix((band[entry] * SPLITS + split).astype(U64) * U64(1 << 32) + (held - base[entry]).astype(U64))
        signature = mix(total ^ tag)
        # A linked set differs in at most this many parts, so of the others' common order the first ones suffice.
        differing = np.minimum(k, (100 - percent) * sizes // percent)
        filled = np.bincount(entry, minlength=len(text))
        elements = np.diff(np.append(at, len(part)))
        ranked = np.lexsort((signature, -elements, rarest, entry))
        rank = np.arange(len(entry)) - np.repeat(np.cumsum(filled) - filled, filled)
        emitted = ranked[rank <= differing[entry]]
        found.append(signature[emitted])
        owner.append(text[entry[emitted]])
        again = filled <= differing  # linked sets might agree on empty parts alone
        text, band = text[again], band[again]
        if not len(text):
            break
    if len(text):  # tiny sets that leave most parts empty in every split: one signature per element
        sizes = sets.sizes[text]
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(sets.offsets[text], sizes)
        found.append(mix(sets.hashes[place] ^ mix(np.repeat(band, sizes).astype(U64) + U64(77))))
        owner.append(np.repeat(text, sizes))
    return np.concatenate(found), np.concatenate(owner)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``starts``, one range after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - starts, sizes)


def _cluster(sets: ShingleSets, percent: int, side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links (i, j) that join the sets into their exact clusters.

    Linked sets share one of their rarest elements, so an index of those names
    the sets to compare.  A search spreads from set to set and never looks at a
    set again once it is reached.  With ``side`` (a mask), only links between
    marked and unmarked sets are looked for.
    """
    sizes, offsets = sets.sizes, sets.offsets
    # elements are numbered by how many sets hold them, in 32 bits: these arrays are the memory of a task
    order = np.argsort(sets.hashes)
    new = np.append(True, np.diff(sets.hashes[order]) != 0)
    number, sets.hashes = np.cumsum(new, dtype=np.int32) - 1, sets.hashes[:0]
    holders = np.bincount(number).astype(np.int32)
    by_holders = np.empty(len(holders), np.int32)
    by_holders[np.argsort(holders, kind="stable")] = np.arange(len(holders), dtype=np.int32)
    element = np.empty(len(order), np.int32)
    element[order] = by_holders[number]
    del order, new, number
    # each set's elements, rarest first
    keys = np.repeat(np.arange(len(sizes), dtype=np.int64) << 32, sizes)
    keys |= element
    keys.sort()
    element = keys.astype(np.int32)  # the lower half
    del keys
    prefix = sizes - -(-percent * sizes // 100) + 1
    indexed, owner = element[_ranges(offsets[:-1], prefix)], np.repeat(np.arange(len(sizes), dtype=np.int32), prefix)
    order = np.argsort(indexed, kind="stable")
    posted, begin = owner[order], np.searchsorted(indexed[order], np.arange(len(holders) + 1))
    first = np.cumsum(prefix) - prefix
    waiting, mark, links = np.ones(len(sizes), bool), np.zeros(len(holders), bool), []

    def near(i: int) -> np.ndarray:
        keys = indexed[first[i]:first[i] + prefix[i]]
        others = posted[_ranges(begin[keys], begin[keys + 1] - begin[keys])]
        others = np.unique(others[waiting[others]])
        if side is not None:
            others = others[side[others] != side[i]]
        low, high = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
        others = others[100 * low >= percent * high]
        if not len(others):
            return others
        mine, held = element[offsets[i]:offsets[i + 1]], sizes[others]
        mark[mine] = True
        common = np.add.reduceat(mark[element[_ranges(offsets[others], held)]].astype(np.int64), np.cumsum(held) - held)
        mark[mine] = False
        return others[100 * common >= percent * (len(mine) + held - common)]

    for seed in range(len(sizes)):
        if not waiting[seed]:
            continue
        waiting[seed], queue = False, [seed]
        while queue:
            i = queue.pop()
            reached = near(i)
            waiting[reached] = False
            links += [(i, int(j)) for j in reached]
            queue += reached.tolist()
    return links


def shingle_classes(docs: DataFrame, n: int) -> DataFrame:
    """(doc_id, node, n_shingles) of every row; equal sets have equal nodes, empty sets none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = ShingleSets(batch.column("text"), n)
            node = pa.array(signed(sets.nodes), pa.int64(), mask=sets.sizes == 0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), node, pa.array(sets.sizes, pa.int64())],
                                             ["doc_id", "node", "n_shingles"])

    return text_batches(docs).select("doc_id", "text").mapInArrow(run, "doc_id long, node long, n_shingles long")


def element_counters(docs: DataFrame, n: int) -> np.ndarray:
    """How many texts hold the elements of each counter, over all texts.

    A task reports only counters well above twice its mean, which small tasks
    hardly reach by chance, so what is shuffled stays small; the driver receives
    one number per counter.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in slices(batches):
            counts += np.bincount(counter_of(ShingleSets(batch.column("text"), n).hashes), minlength=COUNTERS)
        high = np.flatnonzero(counts > 2 * counts.mean() + 3)
        yield pa.RecordBatch.from_arrays([pa.array(high), pa.array(counts[high])], ["counter", "texts"])

    rows = text_batches(docs).select("text").mapInArrow(run, "counter long, texts long")
    total = rows.groupBy("counter").agg(F.sum("texts").alias("texts")).toArrow()
    holders = np.zeros(COUNTERS, np.int64)
    holders[total.column("counter").to_numpy()] = total.column("texts").to_numpy()
    return holders


def candidate_edges(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Edges (a, b) between nodes that share a signature.

    The signatures are sorted once over all partitions, so a signature that
    many texts share is spread over several tasks.  Each task links a
    signature's nodes to the first one it sees; the first and last signature of
    every task are then joined across tasks.
    """
    holders = element_counters(docs, n)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = ShingleSets(batch.column("text"), n)
            found, text = signatures(sets, percent, holders)
            yield pa.RecordBatch.from_arrays([pa.array(signed(found)), pa.array(signed(sets.nodes[text]))],
                                             ["signature", "node"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = head = None
        for batch in batches:
            if not batch.num_rows:
                continue
            signature, node = (column.to_numpy() for column in batch.columns)
            new = np.append(signature[0] != last if last is not None else True, signature[1:] != signature[:-1])
            heads = node[np.maximum.accumulate(np.where(new, np.arange(len(node)), 0))]
            if not new[0]:
                heads[:np.argmax(new) if new.any() else len(new)] = head
            pairs = np.unique(np.stack([node, heads], axis=1)[node != heads], axis=0)
            border = [] if last is not None else [(int(signature[0]), int(heads[0]))]
            last, head = signature[-1], heads[-1]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[1] for x in border] + pairs[:, 0].tolist(), pa.int64()),
                 pa.array([None] * len(border) + pairs[:, 1].tolist(), pa.int64()),
                 pa.array([x[0] for x in border] + [None] * len(pairs), pa.int64())], ["a", "b", "border"])
        if last is not None:
            yield pa.RecordBatch.from_pydict({"a": pa.array([int(head)], pa.int64()), "b": pa.array([None], pa.int64()),
                                              "border": pa.array([int(last)], pa.int64())})

    # stored first: finding the ranges reads all rows once more
    emitted = stored(text_batches(docs).select("text").mapInArrow(emit, "signature long, node long"), "signatures")
    rows = emitted.repartitionByRange("signature", "node").sortWithinPartitions("signature", "node")
    found = stored(rows.mapInArrow(link, "a long, b long, border long"), "signature-links")
    borders = found.where("border is not null")
    across = borders.join(borders.groupBy("border").agg(F.min("a").alias("first")), "border")
    return found.where("border is null").select("a", "b").union(across.select("a", "first"))


def verified_links(docs: DataFrame, members: DataFrame, n: int, percent: int) -> DataFrame:
    """Links (a, b) that join the nodes of every candidate group into exact clusters.

    ``members`` has one (doc_id, node, n_shingles, component) per node.  Linked
    sets lie in one band of sizes or in neighbouring ones, so a group is split
    by size first; what still has too many sets or elements for one block is cut into
    blocks, and every pair of blocks is one task.
    """
    step = math.log(100 / percent)
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / step + 1e-9)
    placed = members.withColumn("band", F.explode(F.array(band, band - 1)))
    sizes = placed.groupBy("component", "band").agg(F.count("*").alias("nodes"), F.sum("n_shingles").alias("elements"))
    placed = (placed.join(sizes.where("nodes > 1"), ["component", "band"])
              .withColumn("blocks", F.ceil(F.greatest(F.col("nodes") / BLOCK, F.col("elements") / BLOCK_ELEMENTS)).cast("int"))
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    tasks = (text_batches(docs).select("doc_id", "text").join(placed, "doc_id")
             .select("component", "band", "text", "block", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high")))

    def run(key: tuple, group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        sets = grouped_sets(group, n)
        side = None if key[2] == key[3] else group.column("block").to_numpy() == key[2].as_py()
        del group
        node = signed(sets.nodes)
        links = np.asarray(_cluster(sets, percent, side), np.int64).reshape(-1, 2)
        return pa.table({"a": pa.array(node[links[:, 0]]), "b": pa.array(node[links[:, 1]])})

    return tasks.groupBy("component", "band", "low", "high").applyInArrow(run, "a long, b long")


def near_duplicate_groups(docs: DataFrame, *, n: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row.

    ``component_id`` is the smallest doc_id reachable over links of at least
    ``percent`` similarity, the row's own for texts without partners.  Rows without a
    doc_id link with nothing and have none.
    """
    named_docs = docs.where("doc_id is not null")
    classes = stored(shingle_classes(docs, n), "shingle-classes")
    groups = stored(connected_components(candidate_edges(named_docs, n, percent)), "candidate-groups")
    first = (classes.where("node is not null and doc_id is not null").groupBy("node")
             .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles")))
    links = verified_links(docs, first.join(groups, "node"), n, percent)
    clusters = connected_components(links)
    named = (first.join(clusters, "node", "left")
             .select("node", "doc_id", F.coalesce("component", "node").alias("component")))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_node = named.join(smallest, "component").select("node", "component_id")
    return (classes.join(of_node, "node", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def keep_first_of_group(docs: DataFrame, *, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest doc_id.

    Rows without a doc_id and repeated rows of the kept document stay.
    """
    groups = near_duplicate_groups(docs, n=n, percent=percent)
    leaving = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(leaving, "doc_id", "left_anti")
