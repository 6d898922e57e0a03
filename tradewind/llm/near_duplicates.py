"""Near-duplicate documents by circulant MinHash.

A document is its set of distinct runs of five words, A-Z in lower case; one with
fewer words is a single run, one without words has no set and no duplicates.
Two random permutations make the whole signature: the first spreads a run over a
ring of 2**20 places, the second gives every place a value, and coordinate k is
the least value found k places further on. Equal bands of coordinates bring
documents together; each such group is then compared on the full sets, exactly.

Documents with equal sets are one candidate, however many there are. Groups of
more than ``BLOCK`` candidates are compared block against block in separate tasks.
Of the links in a group only a tree is kept, which joins the same documents.

Rows without an id are scored but stand alone, unless an identified document has
their set. Repeated ids count as one document.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.components import connected_components
from tradewind.llm.hashing import mix, run_hashes, word_hashes
from tradewind.llm.storage import stored

RUN = 5
PLACES = 1 << 20
COORDINATES = 128
MISSED = 1e-5
BLOCK = 1000


def banding(percent: int) -> tuple[int, int]:
    """Bands and rows per band that miss a pair at the threshold with a chance of at most ``MISSED``."""
    for rows in range(10, 1, -1):
        bands = math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** rows)) if percent < 100 else 1
        if bands * rows <= COORDINATES:
            return bands, rows
    raise ValueError(f"a threshold of {percent} % needs more than {COORDINATES} coordinates")


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct runs of a text."""
    words = word_hashes((text or "").encode(), fold_case=True)
    runs = run_hashes(words, RUN if len(words) >= RUN else max(1, len(words)))
    return np.unique(runs)


def digest(runs: np.ndarray) -> bytes:
    return hashlib.blake2b(runs.tobytes(), digest_size=16).digest()


def _ring(coordinates: int) -> np.ndarray:
    """For every place, the values of the places that follow it round the ring."""
    values = np.random.default_rng(11).permutation(PLACES).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([values, values[:coordinates - 1]]), coordinates)


def _sketches(bands: int, rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ring, names = _ring(bands * rows), np.arange(1, bands + 1, dtype=np.uint64)
        for batch in batches:
            sizes, digests, keys = [], [], []
            for text in batch.column(1):
                runs = shingles(text.as_py())
                sizes.append(len(runs))
                digests.append(digest(runs) if len(runs) else None)
                if not len(runs):
                    keys.append([])
                    continue
                places = mix(runs + np.uint64(1)) % np.uint64(PLACES)
                least = np.min([ring[places[i:i + 2048]].min(0) for i in range(0, len(places), 2048)], axis=0)
                band = names.copy()
                for row in least.reshape(bands, rows).T:
                    band = mix(band * np.uint64(31) + row)
                keys.append(band.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], ["id", "n_shingles", "digest", "bands"])
    return sketch


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs that join the same sets as all links of at least ``percent`` do: each found set and the first of its kind.

    Each set is compared with all that no link has reached yet, so a group of near copies takes few rounds.
    """
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    mark = np.zeros(len(codes), bool)
    left, flat = np.arange(len(sets)), codes
    found = []
    while len(left) > 1:
        first, queue = left[0], [left[0]]
        left, flat = left[1:], flat[sizes[left[0]]:]
        while queue and len(left):
            at = queue.pop()
            own = codes[bounds[at]:bounds[at + 1]]
            mark[own] = True
            begins = np.cumsum(sizes[left]) - sizes[left]
            common = np.add.reduceat(mark[flat].astype(np.int64), begins)
            mark[own] = False
            near = 100 * common >= percent * (sizes[at] + sizes[left] - common)
            if near.any():
                found += [(first, i) for i in left[near]]
                queue += left[near].tolist()
                flat = flat[np.repeat(~near, sizes[left])]
                left = left[~near]
    return found


def _links(percent: int, set_of: Callable[[str | None], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _by_cell(batches):
            sets = {}
            for i, expected, text in rows:
                if i not in sets and digest(runs := set_of(text)) == expected:  # a repeated id can have other texts
                    sets[i] = runs
            ids = sorted(sets)
            if len(ids) > 1:
                pairs = linked([sets[i] for i in ids], percent)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[p[k]] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])
    return link


def _by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows (id, digest, text) of one cell after the other; the rows arrive sorted by cell."""
    cell, rows = None, []
    for batch in batches:
        for key, *row in ([value.as_py() for value in row] for row in zip(*batch.columns)):
            if key != cell and rows:
                yield rows
                rows = []
            cell = key
            rows.append(row)
    if rows:
        yield rows


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """One row per document: id, n_shingles, component_id and kept.

    Documents link where the sets' intersection is at least ``percent`` % of their union. ``component_id`` is the
    least id reachable by links, ``kept`` marks the document of that id.
    """
    bands, rows = banding(percent)
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = stored(texts.mapInArrow(
        _sketches(bands, rows), "id long, n_shingles long, digest binary, bands array<long>"), "near-duplicates")
    classes = (sketches.where("digest is not null and id is not null").groupBy("digest")
               .agg(F.min("id").alias("first"), F.any_value("bands").alias("bands")))
    entries = classes.select("first", "digest", F.explode("bands").alias("band"))
    return duplicate_groups(sketches.select("id", "digest", "n_shingles"), entries, texts, shingles, percent, doc_id)


def duplicate_groups(sets: DataFrame, entries: DataFrame, texts: DataFrame, set_of: Callable[[str | None], np.ndarray],
                     percent: int, doc_id: str) -> DataFrame:
    """Compares all sets that share a ``band`` and names each document's component.

    ``sets`` has a row for every document: id, digest of its set and one more column, which is returned. ``entries``
    has the least id (``first``) of each digest with its bands; ``set_of`` makes the set from the text.
    """
    groups = (entries.groupBy("band").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("first")).alias("x"),
                                          F.bit_xor(F.xxhash64("first", F.lit(1))).alias("y"))
              .where("n > 1").groupBy("n", "x", "y").agg(F.min("band").alias("band")))  # the same group in several bands
    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("first", F.lit(2)), blocks)
    members = entries.join(groups, "band").select("first", "digest", F.explode(F.transform(
        F.sequence(F.lit(0).cast("long"), blocks - 1),
        lambda other: F.xxhash64("band", F.least(own, other), F.greatest(own, other)))).alias("cell"))
    links = (members.join(texts, F.col("first") == F.col("id")).select("cell", "id", "digest", "text")
             .repartition("cell").sortWithinPartitions("cell").mapInArrow(_links(percent, set_of), "a long, b long"))
    found = connected_components(links)
    firsts = sets.where("id is not null").groupBy("digest").agg(F.min("id").alias("first"))
    return (sets.join(firsts, "digest", "left")
            .join(found, F.col("first") == F.col("node"), "left")
            .select(F.col("id").alias(doc_id), sets.columns[-1],
                    F.coalesce("component", "first", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(doc_id) == F.col("component_id"), F.col("component_id").isNull())))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate components of all documents at a similarity of 0.85."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), percent=85)
