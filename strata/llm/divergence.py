"""How the word use of text sources differs, from exact term counts in a frequent-pattern tree.

Within a language, every source (and the language as a whole) gives each kept
term a smoothed probability ``p`` in billionths.  The divergence of a source from another
one, ``q``, is the sum of ``floor((p - q)**2 / q)`` over all kept terms.

Most terms occur in few sources, so the sum is taken apart.  Every pair starts
as if no term occurred in either source, and terms that occur in one of them
are corrected through a histogram of counts.  Terms that occur in both need a
correction per pair: each term is a row of its nonzero counts in source order,
equal rows are counted once, and sorted rows form a tree whose nodes stand for
all rows with that beginning.  A correction is then worked out once for a node
and each of its ancestors, however many terms run through them.

Null texts, languages and sources read as empty; repeated rows count each, and
the id is not read.  Sums fit 64 bits: the probabilities of a source add up to
at most a billion plus the number of terms, which bounds every partial sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.graphs import stored
from strata.llm.hashing import slices, text_batches
from strata.operators.joins import MAX_BROADCAST_ROWS, fits_broadcast, lookup_join

NO_LETTERS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
SLICE_BYTES = 1 << 22
#: Counts that a task adds up in memory before it passes them on, and rows of one batch then.
HELD_COUNTS = 2_000_000
BATCH_COUNTS = 20_000
#: Rows times their longest length that form one tree in memory.
TREE_CELLS = 1 << 19


def source_terms(docs: DataFrame) -> DataFrame:
    """(lang, at, term, n, documents) from (lang, at, text): occurrences of every term, with A-Z lower-cased.

    Tasks add up their own counts, so rows go straight to the task that needs all counts of a term.
    """
    schema = pa.schema([("lang", pa.string()), ("at", pa.int32()), ("term", pa.string()), ("n", pa.int64()),
                        ("documents", pa.int64())])

    def count(batch: pa.RecordBatch) -> pa.Table:
        found = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(batch.column("text"), "")), NO_LETTERS)
        words = pa.table({"row": pc.list_parent_indices(found), "term": pc.list_flatten(found)})
        words = words.filter(pc.not_equal(words["term"], ""))
        of_row = words.group_by(["row", "term"], use_threads=False).aggregate([([], "count_all")])
        return pa.table([batch.column("lang").take(of_row["row"]), batch.column("at").take(of_row["row"]), of_row["term"],
                         of_row["count_all"], pa.repeat(1, len(of_row))], schema=schema)

    def add_up(tables: list[pa.Table]) -> pa.Table:
        total = pa.concat_tables(tables).group_by(schema.names[:3], use_threads=False)
        return total.aggregate([("n", "sum"), ("documents", "sum")]).rename_columns(schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in slices(batches, max_bytes=SLICE_BYTES):
            held.append(count(batch))
            rows += len(held[-1])
            if rows >= HELD_COUNTS:
                held = [add_up(held)]
                if len(held[0]) >= HELD_COUNTS // 2:
                    yield from held.pop().to_batches(BATCH_COUNTS)
                rows = sum(map(len, held))
        if held:
            yield from add_up(held).to_batches(BATCH_COUNTS)

    counts = (text_batches(docs).select("lang", "at", "text")
              .mapInArrow(run, "lang string, at int, term string, n long, documents long"))
    return (counts.repartition("lang", "term").groupBy("lang", "at", "term")
            .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))


def quotient(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def share(n: Column, size: Column, terms: Column) -> Column:
    """Smoothed probability in billionths of a term with ``n`` of ``size`` occurrences among ``terms`` terms.

    Three digits are divided at a time, which keeps the product within 64 bits.
    """
    whole, rest, part = size + terms, n + 1, F.lit(0)
    for _ in range(3):
        part, rest = part * 1000 + quotient(rest * 1000, whole), rest * 1000 % whole
    return F.when(terms > 0, part + 1)


def deviation(p: Column, q: Column) -> Column:
    return quotient((p - q) * (p - q), q)


def shared_corrections(at: np.ndarray, p: np.ndarray, zero: np.ndarray, weight: np.ndarray) -> dict[tuple[int, int], int]:
    """Corrections per pair of sources over sorted rows of a tree.

    A row's sources are in ``at`` (-1 after its end) with their probabilities
    in ``p`` and those of an absent term in ``zero``; ``weight`` terms have it.
    """
    def f(p, q):
        return (p - q) ** 2 // q

    shared = np.zeros(at.shape, bool)
    shared[1:] = np.logical_and.accumulate((at[1:] == at[:-1]) & (p[1:] == p[:-1]) & (at[1:] >= 0), axis=1)
    sums: dict[tuple[int, int], int] = {}
    width = int(at.max(initial=0)) + 1
    for depth in range(1, at.shape[1]):
        nodes = np.flatnonzero(~shared[:, depth] & (at[:, depth] >= 0))
        if not len(nodes):
            break
        through = np.add.reduceat(np.where(at[:, depth] >= 0, weight, 0), nodes)[:, None]
        a, pa_, za = at[nodes, :depth], p[nodes, :depth], zero[nodes, :depth]
        b, pb, zb = (x[nodes, depth][:, None] for x in (at, p, zero))
        for key, value in ((a * width + b, f(pa_, pb) - f(pa_, zb) - f(za, pb) + f(za, zb)),
                           (b * width + a, f(pb, pa_) - f(pb, za) - f(zb, pa_) + f(zb, za))):
            pairs, places = np.unique(key, return_inverse=True)
            totals = np.zeros(len(pairs), np.int64)
            np.add.at(totals, places.ravel(), (value * through).ravel())
            for pair, total in zip(pairs.tolist(), totals.tolist()):
                sums[divmod(pair, width)] = sums.get(divmod(pair, width), 0) + total
    return sums


def tree_corrections(rows: DataFrame) -> DataFrame:
    """(lang, a, b, value) from sorted rows (lang, at, p, zero, weight), one tree at a time."""
    schema = pa.schema([("lang", pa.string()), ("a", pa.int32()), ("b", pa.int32()), ("value", pa.int64())])

    def matrix(column: pa.Array, size: np.ndarray, fill: int) -> np.ndarray:
        out = np.full((len(size), max(1, int(size.max(initial=0)))), fill, np.int64)
        out[np.arange(out.shape[1]) < size[:, None]] = column.flatten().to_numpy()
        return out

    def grow(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        found = []
        for lang in pc.unique(table["lang"]).to_pylist():
            part = table.filter(pc.equal(table["lang"], lang)).combine_chunks()
            at, p, zero = (part[name].chunk(0) for name in ("at", "p", "zero"))
            size = pc.list_value_length(at).to_numpy()
            sums = shared_corrections(matrix(at, size, -1), matrix(p, size, 1), matrix(zero, size, 1),
                                      part["weight"].to_numpy())
            found += [(lang, a, b, value) for (a, b), value in sums.items()]
        columns = list(zip(*found)) or [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, longest, n = [], 1, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            n += batch.num_rows
            longest = max(longest, pc.max(pc.list_value_length(batch.column("at"))).as_py())
            if n * longest >= TREE_CELLS:
                yield grow(held)
                held, longest, n = [], 1, 0
        if held:
            yield grow(held)

    return rows.mapInArrow(run, "lang string, a int, b int, value long")


class TermTable:
    """The kept terms of every language with their counts per source, stored for several passes.

    ``terms`` has (lang, term, total, path): a path holds (at, n) for each
    source in which the term occurs, ``at`` being the source's place in the
    language.  ``languages`` has (lang, terms, size, sources), the last with
    the (at, source, size) of every source, also of those without terms.
    """

    def __init__(self, docs: DataFrame, least_documents: int = LEAST_DOCUMENTS):
        named = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), "text")
        places = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
        self.groups = stored(named.select("lang", "source").distinct().withColumn("at", places), "sources")
        known = self.groups.select(F.struct("lang", "source").alias("__known"), "at")
        placed = lookup_join(named.withColumn("__group", F.struct("lang", "source")), known, "__group", "__known", "inner")
        self.terms = stored(
            source_terms(placed).groupBy("lang", "term")
            .agg(F.sum("documents").alias("documents"), F.sum("n").alias("total"),
                 F.array_sort(F.collect_list(F.struct("at", "n"))).alias("path"))
            .where(F.col("documents") >= least_documents).drop("documents"), "terms")
        sizes = (self.terms.select("lang", F.explode("path").alias("x"))
                 .groupBy("lang", F.col("x.at").alias("at")).agg(F.sum("x.n").alias("size")))
        totals = self.terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("total").alias("size"))
        sources = (self.groups.join(sizes, ["lang", "at"], "left").fillna(0, ["size"]).groupBy("lang")
                   .agg(F.array_sort(F.collect_list(F.struct("at", "source", "size"))).alias("sources")))
        self.languages = stored(sources.join(totals, "lang", "left").fillna(0, ["terms", "size"]), "languages")
        self.broadcast_rows = MAX_BROADCAST_ROWS if fits_broadcast(self.groups) else 0

    def with_language(self, df: DataFrame) -> DataFrame:
        """``df`` with the columns of ``languages``; their arrays hold one entry per source."""
        known = self.languages.withColumnRenamed("lang", "__lang")
        return lookup_join(df, known, "lang", "__lang", "inner", max_broadcast_rows=self.broadcast_rows).drop("__lang")


def source_share(at: Column, n: Column) -> Column:
    return share(n, F.get("sources", at)["size"], F.col("terms"))


def pair_values(table: TermTable) -> DataFrame:
    """(lang, a, b, value): divergence of every source from every other one of its language."""
    zero = F.lit(0).cast("long")
    others = F.explode(F.transform("sources", lambda s: F.struct(s["at"].alias("at"), source_share(s["at"], zero).alias("zero"))))
    absent = table.languages.select("*", others.alias("a")).select("*", others.alias("b")).where("a.at <> b.at")
    start = absent.select("lang", F.col("a.at").alias("a"), F.col("b.at").alias("b"),
                          F.coalesce(F.col("terms") * deviation(F.col("a.zero"), F.col("b.zero")), zero).alias("value"))

    counts = (table.terms.select("lang", F.explode("path").alias("x")).groupBy("lang", "x.at", "x.n")
              .agg(F.count(F.lit(1)).alias("weight")))
    one = (table.with_language(counts)
           .select("*", source_share(F.col("at"), F.col("n")).alias("p"), source_share(F.col("at"), zero).alias("zero"),
                   others.alias("o")).where("at <> o.at"))
    p, absent_p, other = F.col("p"), F.col("zero"), F.col("o.zero")
    own = one.select("lang", F.col("at").alias("a"), F.col("o.at").alias("b"),
                     (F.col("weight") * (deviation(p, other) - deviation(absent_p, other))).alias("value"))
    of_other = one.select("lang", F.col("o.at").alias("a"), F.col("at").alias("b"),
                          (F.col("weight") * (deviation(other, p) - deviation(other, absent_p))).alias("value"))

    rows = stored(table.terms.where(F.size("path") > 1).groupBy("lang", "path").agg(F.count(F.lit(1)).alias("weight")), "rows")
    both = tree_corrections(
        table.with_language(rows.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path"))
        .select("lang", F.col("path.at").alias("at"),
                F.transform("path", lambda x: source_share(x["at"], x["n"])).alias("p"),
                F.transform("path", lambda x: source_share(x["at"], zero)).alias("zero"), "weight"))
    return (start.unionByName(own).unionByName(of_other).unionByName(both)
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))


def term_values(table: TermTable) -> DataFrame:
    """(lang, at, item, value) of the terms that a source uses more than its language as a whole."""
    used = table.with_language(table.terms.select("lang", "term", "total", F.explode("path").alias("x")))
    p, q = source_share(F.col("x.at"), F.col("x.n")), share(F.col("total"), F.col("size"), F.col("terms"))
    return (used.select("lang", "sources", F.col("x.at").alias("at"), F.col("term").alias("item"), p.alias("p"), q.alias("q"))
            .where("p > q").select("lang", "at", "item", deviation(F.col("p"), F.col("q")).alias("value")))


def source_divergence(docs: DataFrame, top_terms: int = TOP_TERMS) -> DataFrame:
    """Ranked divergences (lang, source, part, item, value, rank) of every source.

    Part ``pair`` ranks the other sources of the language, part ``term`` the
    ``top_terms`` terms that set the source apart from its language.
    """
    table = TermTable(docs)

    def ranked(df: DataFrame, part: str) -> DataFrame:
        order = Window.partitionBy("lang", "at").orderBy(F.desc("value"), "item")
        return df.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit(part))

    pairs = (table.with_language(pair_values(table))
             .select("lang", F.col("a").alias("at"), F.get("sources", F.col("b"))["source"].alias("item"), "value"))
    both = ranked(pairs, "pair").unionByName(ranked(term_values(table), "term").where(F.col("rank") <= top_terms))
    return (table.with_language(both)
            .select("lang", F.get("sources", F.col("at"))["source"].alias("source"), "part", "item", "value", "rank"))
