"""Near-duplicate embeddings by cover trees: exact threshold pairs within a label.

Each task holds one or two blocks of a label's vectors and builds a tree over
each: nested levels whose radii halve, every node knowing how far its farthest
member lies.  Two trees are walked together; a pair of nodes is dropped once
the distance of their centres less both radii exceeds the linking distance, and
the vectors of leaf pairs that remain are compared exactly, in double precision.
Where finer balls rule out too few comparisons to pay for visiting them, a pair
of balls is compared whole, in one matrix product.

Equal vectors are one node with a count.  A task returns link counts and the
links that join clusters, never all pairs.  Vectors that are null, zero or hold
null or non-finite components, and vectors without a label, link with nothing.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.graphs import connected_components, stored

BLOCK = 2000
LEAF = 48
HEADS = 64  # possible centres that are measured together
VISIT = 2000  # comparisons in a matrix product that take as long as a visit to one pair of balls


def distance(cosine: np.ndarray) -> np.ndarray:
    """Distance of unit vectors with this cosine."""
    return np.sqrt(np.maximum(0, 2 - 2 * cosine))


class CoverNode:
    """Members of a ball of unit vectors, and the finer balls that cover them, built when first asked for."""

    def __init__(self, points: np.ndarray, members: np.ndarray, center: int, radius: float, spread: float):
        self.points, self.members, self.center, self.radius, self.spread = points, members, center, radius, spread
        self.nodes: dict[int, CoverNode] = {}

    @cached_property
    def parts(self) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Centres, radii and members of the finer balls; a small ball is its own only part."""
        if len(self.members) <= LEAF or self.radius == 0:
            return np.array([self.center]), np.array([self.radius]), [self.members]
        while self.spread >= self.radius:
            self.spread /= 2
        left, centers, radii, parts = self.members, [], [], []
        while len(left):
            heads = left[:HEADS]
            cosine = self.points[heads] @ self.points[left].T
            np.fill_diagonal(cosine, 1)
            near = cosine >= 1 - self.spread ** 2 / 2
            chosen: list[int] = []
            covered = np.zeros(len(heads), bool)
            for head in range(len(heads)):  # the first uncovered member is the next centre
                if not covered[head]:
                    chosen.append(head)
                    covered |= near[head, :len(heads)]
            near = near[chosen]
            found = near.any(axis=0)
            inside = np.flatnonzero(found)
            owner = near[:, inside].argmax(axis=0)
            order = np.argsort(owner, kind="stable")
            inside, owner = inside[order], owner[order]
            starts = np.searchsorted(owner, np.arange(len(chosen)))
            centers.append(heads[chosen])
            radii.append(np.maximum.reduceat(distance(cosine[np.array(chosen)[owner], inside]), starts))
            parts += np.split(left[inside], starts[1:])
            left = left[~found]
        return np.concatenate(centers), np.concatenate(radii), parts

    def child(self, part: int) -> CoverNode:
        centers, radii, parts = self.parts
        if len(parts) == 1:
            return self
        if part not in self.nodes:
            self.nodes[part] = CoverNode(self.points, parts[part], centers[part], radii[part], self.spread / 2)
        return self.nodes[part]


def cover_tree(points: np.ndarray) -> CoverNode:
    """Root over all of ``points``, which are unit vectors."""
    return CoverNode(points, np.arange(len(points)), 0, float(distance(points @ points[0]).max()), 2.0)


def linked_pairs(left: np.ndarray, right: np.ndarray | None, least: float):
    """Index arrays (i, j) of pairs with a cosine of ``least`` or more, each once; one block without ``right``."""
    def unit(x: np.ndarray) -> np.ndarray:
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    a = unit(left)
    b = a if right is None else unit(right)
    reach = np.sqrt(max(0.0, 2 - 2 * least)) + 1e-6
    first = cover_tree(a)
    waiting = [(first, first if right is None else cover_tree(b))]
    while waiting:
        x, y = waiting.pop()
        whole = len(x.members) * len(y.members)
        if whole > VISIT:
            (x_centers, x_radii, x_parts), (y_centers, y_radii, y_parts) = x.parts, y.parts
            far = np.add.outer(x_radii + reach, y_radii)  # balls whose centres are farther apart hold no link
            near = a[x_centers] @ b[y_centers].T >= 1 - far * far / 2
            x_sizes, y_sizes = np.array([len(part) for part in x_parts]), np.array([len(part) for part in y_parts])
            if x is y:
                near = np.triu(near)
                single = np.flatnonzero(x_sizes == 1)
                near[single, single] = False  # one vector has no pairs of its own
            i, j = np.nonzero(near)
            if (x_sizes[i] * y_sizes[j] + VISIT).sum() < whole:
                waiting += [(x.child(m), y.child(n)) for m, n in zip(i.tolist(), j.tolist())]
                continue
        i, j = np.nonzero(a[x.members] @ b[y.members].T >= least)
        i, j = x.members[i], y.members[j]
        if x is y:
            i, j = i[i < j], j[i < j]
        if len(i):
            yield i, j


def join_roots(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``root`` (each vector's cluster, named by its first member) once the links (i, j) join clusters."""
    one, two = root[i], root[j]
    while len(apart := np.flatnonzero(one != two)):
        one, two = one[apart], two[apart]
        parent = np.arange(len(root))
        np.minimum.at(parent, np.maximum(one, two), np.minimum(one, two))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        root, one, two = parent[root], parent[one], parent[two]
    return root


def embedding_groups(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``vectors`` (vec_id, embedding, label)."""
    vectors = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    sound = vectors.where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    classes = stored(sound.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
                     .withColumn("size", F.size("embedding")), "vector-classes")
    blocks = classes.groupBy("label", "size").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = (classes.join(blocks, ["label", "size"])
              .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    tasks = placed.select("label", "size", "node", "copies", "embedding", "block",
                          F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def run(key: tuple, group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by("node")
        size, low, high = (key[i].as_py() for i in (1, 2, 3))
        node, copies, block = (group.column(name).to_numpy() for name in ("node", "copies", "block"))
        points = group.column("embedding").combine_chunks().flatten().to_numpy().reshape(-1, size)
        sides = [np.arange(len(node))] if low == high else [np.flatnonzero(block == x) for x in (low, high)]
        links, root = np.zeros(len(node), np.int64), np.arange(len(node))
        if all(len(side) for side in sides):
            for i, j in linked_pairs(points[sides[0]], None if low == high else points[sides[1]], least):
                i, j = sides[0][i], sides[-1][j]
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                root = join_roots(root, i, j)
        found = np.flatnonzero(links)
        return pa.table({"a": node[found], "b": node[root[found]], "n": links[found]})

    links = stored(tasks.groupBy("label", "size", "low", "high").applyInArrow(run, "a long, b long, n long"),
                   "vector-links")
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    components = connected_components(links)
    named = (classes.join(counts, "node", "left").join(components, "node", "left")
             .select("label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    return (vectors.join(named, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
