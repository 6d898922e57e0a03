"""Document fingerprints from spot signatures.

Wherever a common word stands, the next ``CHAIN`` content words after it form a
signature together with it; punctuation around a common word does not hide it.
The start of the text counts as a spot too. Content words that no such chain
reaches, as in menus and lists, each start a chain of their own. So every word is
part of a signature, and an edit changes only the signatures around it.

A fingerprint is the sorted set of signatures, 8 hexadecimal digits each, of the
whole text. Its likeness to another is the Jaccard similarity of the sets. Sets
whose lengths alone rule out the least likeness asked for are not compared.
Texts without words have an empty fingerprint, like only to another empty one.

``near_copies`` finds all similar documents of a corpus. Sets are dealt by length so that only neighbouring lengths
meet, and each set is looked up by its rarest signatures alone: two sets that are similar enough share one of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.llm.hashing import WORD_FACTORS, bare_word_hashes, mix, word_hashes
from tradewind.llm.near_duplicates import digest, duplicate_groups
from tradewind.llm.storage import stored

CHAIN = 2
# Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in a is that it for on with as was by be this are or from an at not "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch "
    "le la les de et en un une du que qui dans pour par sur au est il pas "
    "el los las y se del por con para su al lo como más"
).split()
_ANCHORS = np.unique(word_hashes(" ".join(COMMON_WORDS).encode()))
_MAYBE = np.zeros(1 << 16, bool)  # by the lowest bits of a hash: whether a common word has them
_MAYBE[_ANCHORS & np.uint64(0xFFFF)] = True


def signatures(text: str | None) -> np.ndarray:
    """The distinct signatures of a text, ascending."""
    words, bare = bare_word_hashes((text or "").encode())
    if not len(words):
        return np.zeros(0, np.uint32)
    common = _MAYBE[bare & np.uint64(0xFFFF)]
    maybe = bare[common]
    common[common] = _ANCHORS[np.minimum(np.searchsorted(_ANCHORS, maybe), len(_ANCHORS) - 1)] == maybe
    content = np.concatenate([words[~common], np.zeros(CHAIN, np.uint64)])
    follows = np.concatenate(([0], np.cumsum(~common)[common]))
    spot = np.zeros(len(content), np.int64)
    spot[follows] = follows
    alone = np.flatnonzero(np.arange(len(content) - CHAIN) - np.maximum.accumulate(spot)[:-CHAIN] >= CHAIN)
    total = np.concatenate(([np.uint64(0)], words[common], np.zeros(len(alone), np.uint64))) * WORD_FACTORS[0]
    follows = np.concatenate([follows, alone])
    for k in range(CHAIN):
        total = total + content[follows + k] * WORD_FACTORS[k + 1]
    return np.unique((mix(total) >> np.uint64(32)).astype(np.uint32))


def _hex(found: np.ndarray) -> str:
    return found.astype(">u4").tobytes().hex()


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text column; null texts count as empty."""

    @F.arrow_udf("string")
    def spots(texts: pa.Array) -> pa.Array:
        return pa.array([_hex(signatures(t.as_py())) for t in texts], pa.string())

    return spots(text)


def jaccard(a: np.ndarray, b: np.ndarray, at_least: float = 0.0) -> float:
    """Similarity of two sets, or 0 where it is below ``at_least``; lengths decide first."""
    short, long = sorted((len(a), len(b)))
    if not long:
        return 1.0
    if short < at_least * long or not short:
        return 0.0
    common = len(np.intersect1d(a, b, assume_unique=True))
    found = common / (short + long - common)
    return found if found >= at_least else 0.0


def likeness(a: Column | str, b: Column | str, at_least: float = 0.0) -> Column:
    """Likeness of two fingerprint columns, between 0 and 1."""

    @F.arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        sets = [[np.frombuffer(bytes.fromhex(f or ""), ">u4") for f in side.to_pylist()] for side in (left, right)]
        return pa.array([jaccard(x, y, at_least) for x, y in zip(*sets)], pa.float64())

    return compare(a, b)


def compared(text: Column | str, *others: Column | str) -> Column:
    """Fingerprint of a text column, and those of other columns with their likeness to it, each text read once.

    A struct of ``fingerprint`` and, for each other column, ``fingerprint_1`` and ``likeness_1``, ``fingerprint_2`` ...
    """
    names = ["fingerprint"] + [f"{part}_{k}" for k in range(1, len(others) + 1) for part in ("fingerprint", "likeness")]
    types = [pa.string()] + [pa.string(), pa.float64()] * len(others)

    @F.arrow_udf(", ".join(f"{n} {'double' if t == pa.float64() else 'string'}" for n, t in zip(names, types)))
    def compare(*columns: pa.Array) -> pa.Array:
        rows = []
        for texts in zip(*columns):
            own, *sets = [signatures(t.as_py()) for t in texts]
            rows.append([_hex(own), *(v for s in sets for v in (_hex(s), jaccard(own, s)))])
        found = zip(*rows) if rows else [()] * len(names)
        return pa.StructArray.from_arrays([pa.array(v, t) for v, t in zip(found, types)], names)

    # Spark runs a function again for every use of its result unless that could change the result.
    return compare.asNondeterministic()(text, *others)


def _signature_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [signatures(t) for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([digest(s) if len(s) else None for s in sets], pa.binary()),
             pa.array([len(s) for s in sets], pa.int64()), pa.array([s.astype(np.int64) for s in sets], pa.list_(pa.int64()))],
            ["id", "digest", "n_signatures", "spots"])


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """One row per document: id, n_signatures, component_id and kept.

    Documents link where their signature sets are at least ``percent`` % alike; ``component_id`` is the least id
    reachable by links, ``kept`` marks the document of that id. Texts without words and rows without an id are
    treated as in ``near_duplicates``.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    sets = stored(texts.mapInArrow(_signature_sets, "id long, digest binary, n_signatures long, spots array<long>"),
                  "signatures")
    classes = (sets.where("digest is not null and id is not null").groupBy("digest")
               .agg(F.min("id").alias("first"), F.any_value("spots").alias("spots")))
    spots = classes.select("first", "digest", F.explode("spots").alias("spot"))
    rarity = spots.groupBy("spot").agg(F.count("*").alias("n"))
    ranked = spots.join(rarity, "spot").groupBy("first", "digest").agg(F.sort_array(F.collect_list(F.struct("n", "spot"))).alias("s"))
    size = F.size("s")
    rarest = F.slice("s", F.lit(1), size - F.ceil(size * percent / 100).cast("int") + 1)
    # Similar sets differ in length by less than one step, so each also goes one step up to meet the longer ones.
    step = F.floor(F.log(size) / F.lit(max(math.log(100 / percent), 1e-6) * (1 + 1e-9)))
    entries = (ranked.select("first", "digest", step.alias("step"), F.explode(rarest).alias("r"))
               .select("first", "digest", F.explode(F.array("step", F.col("step") + 1)).alias("step"), "r.spot")
               .select("first", "digest", F.xxhash64("step", "spot").alias("band")))
    return duplicate_groups(sets.select("id", "digest", "n_signatures"), entries, texts, signatures, percent, doc_id)
