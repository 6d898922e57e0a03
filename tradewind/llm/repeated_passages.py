"""Removal of passages that occur earlier in the corpus, word for word.

A passage of ``WINDOW`` words or more that also occurs in an earlier document, or
earlier in the same one, is cut; its first occurrence stays. Non-overlapping
blocks of half a window serve as anchors: any repeated window covers a whole
block of its other occurrence. Every run of that length in every document probes
the anchors, and hits are extended to all windows around them, which are then
compared over the corpus. What the repeated windows cover is the maximal repeats.

Documents are in the order of their ids, those without one first; rows with equal
ids in the order of their texts. Words are split at ASCII white space and compared
as they are, by 64-bit hashes. Null texts stay null and have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.chunks import bucket_bounds, in_chunks
from tradewind.llm.hashing import SPACE, run_hashes, word_hashes

WINDOW = 20
ANCHOR = WINDOW // 2
PROBE_BYTES = 5
ALIGNED, SEVERAL = 1, 2  # flags in a probe's low bits
PACKED = "_chunk int, _bucket int, keys binary"


class Corpus:
    """The word hashes of one chunk's texts, in document order."""

    def __init__(self, table: pa.Table, doc_id: str, text: str):
        order = pc.sort_indices(table.select([doc_id, text]).rename_columns(["id", "text"]),
                                        sort_keys=[("id", "ascending"), ("text", "ascending")], null_placement="at_start")
        self.table = table.take(order)
        self.texts = self.table.column(text)
        self.words = [word_hashes((t.as_py() or "").encode()) for t in self.texts]

    def runs(self, size: int) -> np.ndarray:
        """Hashes of all runs, document after document."""
        return np.concatenate([run_hashes(w, size) for w in self.words])

    def counts(self, size: int) -> np.ndarray:
        return np.array([max(0, len(w) - size + 1) for w in self.words])


def _places(counts: np.ndarray) -> np.ndarray:
    """Positions 0, 1, ... within each document."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _rows(chunks: list[int], buckets: range | list[int], keys: list[bytes]) -> pa.Table:
    return pa.table({"_chunk": pa.array(chunks, pa.int32()), "_bucket": pa.array(buckets, pa.int32()),
                     "keys": pa.array(keys, pa.binary())})


def _pack(chunk: int, hashes: np.ndarray, values: np.ndarray, width: int, buckets: int) -> pa.Table:
    """One row per bucket with the values of its sorted hashes, ``width`` bytes each."""
    data = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width])
    bounds = bucket_bounds(hashes, buckets)
    full = np.flatnonzero(np.diff(bounds))
    return _rows([chunk] * len(full), full, [data[bounds[b]:bounds[b + 1]].tobytes() for b in full])


def _unpack(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """All values of a bucket, and the row that each came in."""
    keys = [k.as_py() for k in table.column("keys")]
    data = np.frombuffer(b"".join(keys), np.uint8).reshape(-1, width)
    wide = np.zeros((len(data), 8), np.uint8)
    wide[:, :width] = data
    return wide.view("<u8").ravel(), np.repeat(np.arange(len(keys)), [len(k) // width for k in keys])


def _answer_anchors(table: pa.Table) -> pa.Table:
    """For each probe of each chunk, whether it matches an anchor and occurs more than once."""
    values, owner = _unpack(table, PROBE_BYTES)
    which = np.unique(values >> np.uint64(2), return_inverse=True)[1]
    aligned = np.bincount(which, (values & np.uint64(ALIGNED)) > 0) > 0
    several = np.bincount(which, 1 + ((values & np.uint64(SEVERAL)) > 0)) > 1
    hit = (aligned & several)[which]
    ends = np.searchsorted(owner, np.arange(table.num_rows + 1))
    return _rows(table.column("_chunk").to_pylist(), table.column("_bucket").to_pylist(),
                 [np.packbits(hit[a:b]).tobytes() for a, b in zip(ends, ends[1:])])


def _answer_windows(table: pa.Table) -> pa.Table:
    """For each chunk, those of its windows that an earlier chunk has too."""
    values, owner = _unpack(table, 8)
    chunks = np.array(table.column("_chunk").to_pylist())
    distinct, which = np.unique(values, return_inverse=True)
    first = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(first, which, chunks[owner])
    late = first[which] < chunks[owner]
    ends = np.searchsorted(owner, np.arange(table.num_rows + 1))
    return _rows(chunks.tolist(), table.column("_bucket").to_pylist(),
                 [values[a:b][late[a:b]].tobytes() for a, b in zip(ends, ends[1:])])


def _cut(text: str, dropped: np.ndarray) -> str:
    """The text without the dropped words and the white space after each."""
    data = text.encode()
    solid = np.zeros(len(data) + 1, bool)
    solid[1:] = ~SPACE[np.frombuffer(data, np.uint8)]
    starts = np.flatnonzero(solid[1:] & ~solid[:-1])
    # Neighbouring words with the same fate form one span.
    turns = np.flatnonzero(np.diff(np.concatenate(([not dropped[0]], dropped))))
    bounds = np.append(starts[turns], len(data))
    return (data[:starts[0]] + b"".join(
        data[a:b] for a, b, gone in zip(bounds, bounds[1:], dropped[turns]) if not gone)).decode()


def drop_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with repeated passages cut out of ``text``, and the word counts n_words and n_removed.

    White space between kept words stays. Input columns named n_words or n_removed are replaced.
    """
    docs = docs.drop(*[c for c in ("n_words", "n_removed") if c not in (doc_id, text)])
    chunked, buckets, _ = in_chunks(docs, doc_id, text)

    def probes(runs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct hashes without their low bits, where each run has its own, and their flags."""
        distinct, which, times = np.unique(runs >> np.uint64(2), return_inverse=True, return_counts=True)
        flags = np.where(times > 1, SEVERAL, 0).astype(np.uint64)
        flags[which[_places(counts) % ANCHOR == 0]] |= np.uint64(ALIGNED)
        return distinct, which, flags

    def ask_anchors(table: pa.Table) -> pa.Table:
        corpus = Corpus(table, doc_id, text)
        distinct, _, flags = probes(corpus.runs(ANCHOR), corpus.counts(ANCHOR))
        return _pack(table.column("_chunk")[0].as_py(), distinct << np.uint64(2), distinct << np.uint64(2) | flags,
                     PROBE_BYTES, buckets)

    def ask_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not (table.num_rows and answers.num_rows):
            return _rows([], [], [])
        corpus = Corpus(table, doc_id, text)
        counts = corpus.counts(ANCHOR)
        distinct, which, _ = probes(corpus.runs(ANCHOR), counts)
        bounds, hit = bucket_bounds(distinct << np.uint64(2), buckets), np.zeros(len(distinct), bool)
        for b, bits in zip(answers.column("_bucket").to_pylist(), answers.column("keys").to_pylist()):
            hit[bounds[b]:bounds[b + 1]] = np.unpackbits(
                np.frombuffer(bits, np.uint8), count=bounds[b + 1] - bounds[b])
        # A window is worth comparing if one of the probes inside it hit.
        before = np.concatenate(([0], np.cumsum(hit[which])))
        windows = corpus.counts(WINDOW)
        at = np.repeat(np.cumsum(counts) - counts, windows) + _places(windows)
        near = before[at + WINDOW - ANCHOR + 1] > before[at]
        found = np.unique(corpus.runs(WINDOW)[near])
        return _pack(table.column("_chunk")[0].as_py(), found, found, 8, buckets)

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return out_schema(table.schema).empty_table()
        corpus = Corpus(table, doc_id, text)
        runs = corpus.runs(WINDOW)
        late = np.sort(np.frombuffer(b"".join(answers.column("keys").to_pylist()), np.uint64))
        distinct, first, which = np.unique(runs, return_index=True, return_inverse=True)
        again = np.isin(distinct, late, assume_unique=True)[which] | (first[which] != np.arange(len(runs)))
        kept, words, removed, start = [], [], [], 0
        for value, hashes, n in zip(corpus.texts, corpus.words, corpus.counts(WINDOW)):
            edges = np.zeros(len(hashes) + 1, np.int64)
            begins = np.flatnonzero(again[start:start + n])
            edges[begins] += 1
            edges[begins + WINDOW] -= 1
            dropped, start = np.cumsum(edges)[:-1] > 0, start + n
            kept.append(_cut(value.as_py(), dropped) if dropped.any() else value.as_py())
            words.append(len(hashes))
            removed.append(int(dropped.sum()))
        out = corpus.table.drop_columns(["_chunk"])
        return (out.set_column(out.schema.get_field_index(text), text, pa.array(kept, pa.string()))
                .append_column("n_words", pa.array(words, pa.int64()))
                .append_column("n_removed", pa.array(removed, pa.int64())))

    def out_schema(schema: pa.Schema) -> pa.Schema:
        return (schema.remove(schema.get_field_index("_chunk"))
                .append(pa.field("n_words", pa.int64())).append(pa.field("n_removed", pa.int64())))

    def both(left: DataFrame, answers: DataFrame):
        return left.groupBy("_chunk").cogroup(answers.groupBy("_chunk"))

    anchors = chunked.groupBy("_chunk").applyInArrow(ask_anchors, PACKED)
    hits = anchors.groupBy("_bucket").applyInArrow(_answer_anchors, PACKED)
    windows = both(chunked, hits).applyInArrow(ask_windows, PACKED)
    late = windows.groupBy("_bucket").applyInArrow(_answer_windows, PACKED)
    schema = docs.schema.add("n_words", "long").add("n_removed", "long")
    return both(chunked, late).applyInArrow(remove, schema)


def repeated_passage_removal(spark: SparkSession, tables: str) -> DataFrame:
    """Words and removed words of every document, with a digest of the kept words joined by one space."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
