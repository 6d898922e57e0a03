"""Near-duplicate vectors through an inverted multi-index.

Vectors are split in halves and each half has its own codebook; the pairs of
codewords form a grid of cells. Every vector lives in the cell of its nearest
pair and looks for neighbours in the nearest cells, in the order of the summed
distances of both halves, up to as many cells as the target recall needs. What
shares a cell is compared by cosine in double precision.

The codebooks and the number of cells to visit come from a sample of at most
``SAMPLE`` vectors; the visits are measured on neighbours made at exactly the
threshold, the hardest to find. All vectors are indexed and all of them search.

Equal vectors are one entry with a weight. Crowded cells are dealt into blocks
that are compared in separate tasks, and from each task come counts and a tree of
links, not pairs. Vectors that are null, zero, or hold null or non-finite values,
and rows without a label, link with nothing. Vectors of different length never
link. Rows without an id are counted as neighbours but form no component.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.components import connected_components
from tradewind.llm.storage import stored

SAMPLE = 10_000
CELL = 200           # vectors of one label that a cell should hold on average
CODEWORDS = (1, 64)  # least and most per half
RECALL = 0.999
TRIALS = 5000        # neighbours to measure the recall on, at least
BLOCK = 4000


@dataclass
class MultiIndex:
    left: np.ndarray   # codewords of the first half
    right: np.ndarray
    visits: int = 1

    def distances(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half, width = self.left.shape[1], self.left.shape[1] + self.right.shape[1]
        fitted = np.zeros((len(unit), width))
        fitted[:, :min(width, unit.shape[1])] = unit[:, :width]
        return tuple(((part ** 2).sum(1)[:, None] - 2 * part @ book.T + (book ** 2).sum(1))
                     for part, book in ((fitted[:, :half], self.left), (fitted[:, half:], self.right)))

    def nearest_cells(self, unit: np.ndarray, visits: int) -> np.ndarray:
        """The cells in ascending order of summed distance, one row per vector.

        The pair at ranks (a, b) of the halves comes after all (a + 1)(b + 1) pairs of no greater ranks, so only
        those with a product of up to ``visits`` can be among the first.
        """
        k = len(self.left)
        a, b = np.divmod(np.arange(k * k), k)
        frontier = (a + 1) * (b + 1) <= visits
        a, b = a[frontier], b[frontier]
        near_left, near_right = self.distances(unit)
        by_left, by_right = near_left.argsort(1, kind="stable"), near_right.argsort(1, kind="stable")
        total = np.take_along_axis(near_left, by_left, 1)[:, a] + np.take_along_axis(near_right, by_right, 1)[:, b]
        first = total.argsort(1, kind="stable")[:, :visits]
        return np.take_along_axis(by_left[:, a] * k + by_right[:, b], first, 1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.sqrt((vectors ** 2).sum(1, keepdims=True))


def _codebook(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """k-means; a codeword that loses all its points stays where it was."""
    book = points[rng.choice(len(points), k, replace=len(points) < k)].copy()
    for _ in range(rounds):
        nearest = ((book ** 2).sum(1) - 2 * points @ book.T).argmin(1)
        sizes = np.bincount(nearest, minlength=k)
        sums = np.stack([np.bincount(nearest, points[:, d], k) for d in range(points.shape[1])], 1)
        book[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return book


def fit_index(vectors: np.ndarray, codewords: int, cosine: float, recall: float = RECALL, seed: int = 3) -> MultiIndex:
    """Codebooks for both halves, and the number of cells within which ``recall`` of borderline neighbours are found."""
    rng, unit = np.random.default_rng(seed), _unit(vectors)
    half = max(1, unit.shape[1] // 2)
    index = MultiIndex(_codebook(unit[:, :half], codewords, rng), _codebook(unit[:, half:], codewords, rng))
    unit = np.tile(unit, (max(1, TRIALS // len(unit)), 1))
    off = rng.normal(size=unit.shape)
    off -= (off * unit).sum(1, keepdims=True) * unit
    length = np.sqrt((off ** 2).sum(1, keepdims=True))
    near = cosine * unit + np.sqrt(max(0, 1 - cosine ** 2)) * off / np.where(length > 0, length, 1)
    home = index.nearest_cells(near, 1)
    left, right = index.distances(unit)
    own = np.take_along_axis(left, home // codewords, 1) + np.take_along_axis(right, home % codewords, 1)
    rank = (left[:, :, None] + right[:, None, :] < own[:, :, None]).sum((1, 2)) if len(unit) <= 2000 else np.concatenate(
        [(l[:, :, None] + r[:, None, :] < o[:, :, None]).sum((1, 2)) for l, r, o in zip(
            *[np.array_split(x, len(unit) // 500) for x in (left, right, own)])])
    index.visits = int(np.quantile(rank, recall, method="higher")) + 1
    return index


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    data = b"".join(column.to_pylist())
    return np.frombuffer(data, np.float32).reshape(len(column), -1)


def _valid(vector: str) -> Column:
    squares = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    return squares.isNotNull() & ~F.isnan(squares) & (squares > 0) & (squares < float("inf"))


def near_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                 cosine: float = 0.93) -> DataFrame:
    """One row per vector: id, n_links (other vectors with the same label at ``cosine`` or more), component_id and kept."""
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(label).alias("label"),
                          F.col(vector).cast("array<float>").alias("vector"))

    @F.arrow_udf("binary")
    def packed(lists: pa.Array) -> pa.Array:
        return pa.array([np.array(v, np.float32).tobytes() for v in lists.to_pylist()], pa.binary())

    keyed = stored(rows.withColumn("vector", F.when(F.col("label").isNotNull() & _valid("vector"), F.col("vector")))
                   .withColumn("packed", F.when(F.col("vector").isNotNull(), packed(F.coalesce("vector", F.array())))), "near-vectors")
    entries = keyed.where("packed is not null").groupBy("label", "packed").agg(
        F.min("id").alias("id"), F.count("*").alias("weight")).withColumn("entry", F.monotonically_increasing_id())
    entries = stored(entries, "near-vectors")
    size = entries.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    alone = lambda df: df.select(F.col("id").alias(vec_id), F.lit(0).cast("long").alias("n_links"),
                                 F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    if not size:
        return alone(keyed)
    sample = entries.orderBy(F.xxhash64("packed")).limit(SAMPLE).select("packed").toArrow().column(0).to_pylist()
    width = np.bincount([len(p) for p in sample]).argmax()  # the usual length
    codewords = int(np.clip(np.sqrt(size / CELL), *CODEWORDS))
    index = fit_index(np.stack([np.frombuffer(p, np.float32) for p in sample if len(p) == width]), codewords, cosine)

    @F.arrow_udf("array<int>")
    def cells(data: pa.Array) -> pa.Array:
        lengths, out = np.array([len(d) for d in data.to_pylist()]), [None] * len(data)
        for length in np.unique(lengths):
            which = np.flatnonzero(lengths == length)
            for part in np.array_split(which, max(1, len(which) // 1000)):
                for i, row in zip(part, index.nearest_cells(_unit(_matrix(data.take(pa.array(part)))), index.visits)):
                    out[i] = row.astype(np.int32)
        return pa.array(out, pa.list_(pa.int32()))

    placed = stored(entries.withColumn("cells", cells("packed")), "near-vectors")
    group = ["label", "length", "cell"]
    homes = placed.select("label", F.length("packed").alias("length"), F.col("cells")[0].alias("cell"), "entry", "weight",
                          "packed", "cells", F.lit(None).cast("int").alias("home"))
    guests = placed.select("label", F.length("packed").alias("length"), F.explode("cells").alias("cell"), "entry", "weight",
                           "packed", F.lit(None).cast("array<int>").alias("cells"), F.col("cells")[0].alias("home"))
    blocks = lambda df, name: df.groupBy(*group).agg(F.ceil(F.count("*") / BLOCK).alias(name))
    grid = blocks(homes, "home_blocks").join(blocks(guests, "guest_blocks"), group)
    # Both sides of a cell are dealt into blocks, and every block of homes meets every block of guests.
    deal = lambda n: F.pmod(F.xxhash64("entry"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    columns = [*group, "entry", "weight", "packed", "cells", "home"]
    meeting = (homes.join(grid, group).select(*columns, deal("home_blocks").alias("i"), every("guest_blocks").alias("j"))
               .unionByName(guests.join(grid, group).select(
                   *columns, deal("guest_blocks").alias("j"), every("home_blocks").alias("i"))))

    def compare(table: pa.Table) -> pa.Table:
        is_guest = np.array(table.column("home").is_valid())
        homes, guests = table.filter(pa.array(~is_guest)), table.filter(pa.array(is_guest))
        if not (homes.num_rows and guests.num_rows):
            return pa.table({"entry": pa.array([], pa.int64()), "near": pa.array([], pa.int64()), "links": pa.array([], pa.int64())})
        cell = table.column("cell")[0].as_py()
        (home_id, home_weight), (guest_id, guest_weight) = [
            [t.column(c).to_numpy() for c in ("entry", "weight")] for t in (homes, guests)]
        visited, guest_home = np.array(homes.column("cells").to_pylist()), guests.column("home").to_numpy()
        here, there = _unit(_matrix(homes.column("packed"))), _unit(_matrix(guests.column("packed")))
        found, counts = _Forest(), {}
        for start in range(0, len(there), 500):
            h, g = np.nonzero(here @ there[start:start + 500].T >= cosine)
            g += start
            other = home_id[h] != guest_id[g]
            h, g = h[other], g[other]
            # The home finds the guest by itself if it visits the guest's own cell.
            missed = (guest_home[g] != cell) & ~(visited[h] == guest_home[g][:, None]).any(1)
            for ids, links in ((guest_id[g], home_weight[h]), (home_id[h[missed]], guest_weight[g[missed]])):
                for i, n in zip(*_summed(ids, links)):
                    counts[i] = counts.get(i, 0) + n
            found.link(home_id[h], guest_id[g])
        ids = sorted(counts.keys() | found.parent.keys())
        return pa.table({"entry": pa.array(ids, pa.int64()), "near": pa.array([found.root(i) for i in ids], pa.int64()),
                         "links": pa.array([counts.get(i, 0) for i in ids], pa.int64())})

    found = stored(meeting.groupBy(*group, "i", "j").applyInArrow(compare, "entry long, near long, links long"), "near-vectors")
    links = found.groupBy("entry").agg(F.sum("links").alias("links"))
    component = connected_components(found.select("entry", "near"))
    named = (placed.select("entry", "label", "packed", "id", "weight").join(links, "entry", "left")
             .join(component, F.col("entry") == F.col("node"), "left").withColumn("root", F.coalesce("component", "entry")))
    least = named.groupBy("root").agg(F.min("id").alias("component_id"))
    classes = named.join(least, "root").select(
        "label", "packed", "component_id", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    return (keyed.join(classes, ["label", "packed"], "left")
            .select(F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(vec_id) == F.col("component_id"), F.lit(True))))


def _summed(ids: np.ndarray, values: np.ndarray) -> tuple[list[int], list[int]]:
    distinct, which = np.unique(ids, return_inverse=True)
    return distinct.tolist(), np.bincount(which, values, len(distinct)).astype(np.int64).tolist()


class _Forest:
    """Joins linked ids; ``root`` names one id for all that are joined."""

    def __init__(self):
        self.parent: dict[int, int] = {}

    def root(self, i: int) -> int:
        while (up := self.parent.get(i, i)) != i:
            self.parent[i] = self.parent.get(up, up)
            i = up
        return i

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        for x, y in zip(a.tolist(), b.tolist()):
            x, y = self.root(x), self.root(y)
            if x != y:
                self.parent[max(x, y)] = min(x, y)


def near_vector_components(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate components of all embeddings with the same label."""
    return near_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
