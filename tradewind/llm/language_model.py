"""Scores texts by a byte-level context-tree model of the corpus itself.

Training counts every run of bytes over all training documents; the counts stay a
distributed table that grows with the corpus. To score, each chunk of documents
asks for the distinct runs it holds, and the task that has the counts around them
answers with their probabilities. See ``context_tree`` for the model and
``chunks`` for how questions travel.

Texts are taken in lower case (A-Z), words joined by one space, with an end mark,
so that their probabilities compare with those of a model of single words, whose
score is given beside. Null texts count as empty: an end mark alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.chunks import in_chunks
from tradewind.llm.context_tree import NODES, Roots, log_probabilities, root_sums, text_runs
from tradewind.llm.hashing import mix, word_hashes
from tradewind.llm.storage import stored

RUNS, WORDS = 0, 1
ANSWERS = {RUNS: np.float16, WORDS: np.int64}  # a byte's log probability travels with three decimal digits; texts add them exactly
COUNTED = "kind int, _bucket int, keys binary, counts binary, n_keys long, total long"
PART_BYTES = 8 << 20  # of text, counted at once in training; a longer text stays whole
HELD = 10 << 20  # values gathered before repeats are merged
LOOKED_UP = 1 << 18  # values looked up at once; more than a processor's cache holds take longer each


@dataclass
class CorpusModel:
    """The counts as a table by kind and bucket, and what is small: the top of the tree and the word totals."""
    counts: DataFrame
    buckets: int
    roots: Roots
    texts: int
    words: int
    distinct_words: int


def _normal(text: str | None) -> bytes:
    return b" ".join((text or "").encode().lower().split())


def _text_words(texts: list[bytes]) -> list[np.ndarray]:
    """Hashes of the words of each normal text, worked out for all texts at once."""
    return np.split(word_hashes(b" ".join(texts)), np.cumsum([t.count(b" ") + bool(t) for t in texts])[:-1])


VALUES: dict[int, Callable[[list[bytes]], Iterable[np.ndarray]]] = {
    RUNS: lambda texts: map(text_runs, texts), WORDS: _text_words}


def _starts(values: np.ndarray) -> np.ndarray:
    """Where each distinct value begins in sorted ones."""
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))[:len(values)])


def _distinct(parts: list[np.ndarray]) -> np.ndarray:
    """The sorted distinct values of all parts. ``np.unique`` hashes them, which takes ten times as long."""
    every = np.concatenate(parts)
    every.sort()
    return every[_starts(every)]


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sums of their counts; each part holds sorted distinct keys."""
    every = _distinct(keys)
    total = np.zeros(len(every), np.int64)
    for part, times in zip(keys, counts):
        total[np.searchsorted(every, part)] += times
    return every, total


def _counted(values: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values and how often each occurs, with little more memory than the distinct ones need."""
    keys, counts, waiting, size = np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0

    def merge() -> tuple[np.ndarray, np.ndarray]:
        new = np.concatenate(waiting)
        waiting.clear()
        new.sort()
        at = _starts(new)
        new, times = new[at], np.diff(at, append=len(new))
        return _summed([keys, new], [counts, times]) if len(keys) else (new, times)

    for part in values:
        waiting.append(part)
        size += len(part)
        if size > max(HELD, 2 * len(keys)):
            (keys, counts), size = merge(), 0
    return merge() if waiting else (keys, counts)


def _looked_up(texts: Iterable[np.ndarray], keys: np.ndarray, found: np.ndarray) -> Iterator[np.ndarray]:
    """For each text what ``found`` holds for its values. ``keys`` are sorted and hold them all."""
    held, size = [], 0

    def answers() -> list[np.ndarray]:
        every = np.concatenate(held)
        order = np.argsort(every)
        every = every[order]
        at = _starts(every)
        out = np.empty(len(every), found.dtype)
        out[order] = np.repeat(found[np.searchsorted(keys, every[at])], np.diff(at, append=len(every)))
        return np.split(out, np.cumsum([len(t) for t in held])[:-1])

    for text in texts:
        held.append(text)
        size += len(text)
        if size > LOOKED_UP:
            yield from answers()
            held, size = [], 0
    if held:
        yield from answers()


def _packed(values: np.ndarray) -> bytes:
    """All highest bytes, then all second ones and so on, compressed: sorted values repeat theirs. Their number comes first."""
    planes = values.astype(values.dtype.newbyteorder(">")).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(values).to_bytes(8, "big") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(parts: pa.ChunkedArray | list[bytes], kind: type = np.uint64) -> list[np.ndarray]:
    """The values of each part, after an empty one."""
    size, found = np.dtype(kind).itemsize, [np.zeros(0, kind)]
    for part in parts.to_pylist() if isinstance(parts, pa.ChunkedArray) else parts:
        planes = pa.decompress(part[8:], int.from_bytes(part[:8], "big") * size, "zstd", asbytes=True)
        big = np.frombuffer(planes, np.uint8).reshape(size, -1).T.copy().view(np.dtype(kind).newbyteorder(">"))
        found.append(big.ravel().astype(kind))
    return found


def _by_bucket(kind: int, keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts the keys of each bucket together, and where each bucket begins in it.

    Runs share a bucket if their last two context bytes are the same.
    """
    bucket = mix((keys >> np.uint64(48)) + np.uint64(1) if kind == RUNS else keys) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))


def _parts(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in turn, in parts of about ``PART_BYTES``."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = [0, *np.flatnonzero(np.diff(ends // PART_BYTES)) + 1, len(texts)]
    return (texts.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))


def _count_rows(kind: int, keys: np.ndarray, counts: np.ndarray, buckets: int) -> pa.RecordBatch:
    order, bounds = _by_bucket(kind, keys, buckets)
    keys, counts = keys[order], counts[order]
    parts = [(b, slice(bounds[b], bounds[b + 1])) for b in np.flatnonzero(np.diff(bounds))]
    return pa.RecordBatch.from_arrays([
        pa.array([kind] * len(parts), pa.int32()), pa.array([b for b, _ in parts], pa.int32()),
        pa.array([_packed(keys[p]) for _, p in parts], pa.binary()),
        pa.array([_packed(counts[p]) for _, p in parts], pa.binary()),
        pa.array([p.stop - p.start for _, p in parts], pa.int64()),
        pa.array([counts[p].sum() for _, p in parts], pa.int64())],
        ["kind", "_bucket", "keys", "counts", "n_keys", "total"])


def _merge_counts(table: pa.Table) -> pa.Table:
    keys, counts = _summed(_unpacked(table.column("keys")), _unpacked(table.column("counts"), np.int64))
    return pa.table({"kind": table.column("kind")[:1], "_bucket": table.column("_bucket")[:1],
                     "keys": pa.array([_packed(keys)], pa.binary()), "counts": pa.array([_packed(counts)], pa.binary()),
                     "n_keys": pa.array([len(keys)], pa.int64()), "total": pa.array([counts.sum()], pa.int64())})


def _root_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for keys, counts in zip(batch.column("keys").to_pylist(), batch.column("counts").to_pylist()):
            sums = root_sums(_unpacked([keys])[1], _unpacked([counts], np.int64)[1])
            nodes = np.flatnonzero(sums.zeros + sums.ones)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes, pa.int64()), *[pa.array(x[nodes], pa.float64()) for x in (sums.zeros, sums.ones, sums.split)]],
                ["node", "zeros", "ones", "split"])


def train(docs: DataFrame, buckets: int, text: str = "text") -> CorpusModel:
    """Counts the byte runs and words of all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in _parts(batch.column(0)):
                normal = [_normal(t.as_py()) for t in texts]
                for kind, values in VALUES.items():
                    yield _count_rows(kind, *_counted(values(normal)), buckets)

    counts = stored(docs.select(text).mapInArrow(count, COUNTED).groupBy("kind", "_bucket")
                    .applyInArrow(_merge_counts, COUNTED), "language-model")
    top = (counts.where(F.col("kind") == RUNS).mapInArrow(_root_rows, "node long, zeros double, ones double, split double")
           .groupBy("node").agg(F.sum("zeros"), F.sum("ones"), F.sum("split")).collect())  # at most NODES rows
    roots = Roots(*[np.zeros(NODES) for _ in range(3)])
    for node, *sums in top:
        roots.zeros[node], roots.ones[node], roots.split[node] = sums
    words = counts.where(F.col("kind") == WORDS).agg(F.sum("n_keys"), F.sum("total")).first()
    return CorpusModel(counts, buckets, roots, docs.count(), words[1] or 0, words[0] or 0)


def score(chunked: DataFrame, model: CorpusModel, text: str = "text") -> DataFrame:
    """Adds n_tokens, n_known, train_tokens, base_score, score and bits_per_byte to documents in chunks; ``text`` is left out.

    ``score`` is the log10 probability of the text, ``base_score`` the one under counts of single words with 0.1 added.
    ``bits_per_byte`` is the code length under ``score`` for each byte, the end mark included.
    """
    buckets, roots = model.buckets, model.roots
    train_tokens, vocabulary = model.words + model.texts, model.distinct_words + (model.texts > 0)
    floor = np.log10(train_tokens + 0.1 * (vocabulary + 1))
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"]

    def ask(table: pa.Table) -> pa.Table:
        rows = {"_chunk": [], "kind": [], "_bucket": [], "keys": []}
        normal = [_normal(t.as_py()) for t in table.column(text)]
        for kind, values in VALUES.items():
            keys, _ = _counted(values(normal))
            order, bounds = _by_bucket(kind, keys, buckets)
            for b in np.flatnonzero(np.diff(bounds)):
                for name, value in zip(rows, (table.column("_chunk")[0].as_py(), kind, b,
                                              _packed(keys[order[bounds[b]:bounds[b + 1]]]))):
                    rows[name].append(value)
        return pa.table(rows, pa.schema([("_chunk", pa.int32()), ("kind", pa.int32()), ("_bucket", pa.int32()),
                                         ("keys", pa.binary())]))

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        names = ["_chunk", "kind", "_bucket", "keys"]
        if not asked.num_rows:
            return asked.select(names)
        parts = _unpacked(asked.column("keys"))[1:]
        keys, counts = (np.concatenate(_unpacked(known.column(c), t)) for c, t in (("keys", np.uint64), ("counts", np.int64)))
        every = _distinct([*parts, keys])
        values = np.zeros(len(every), np.int64)
        values[np.searchsorted(every, keys)] = counts
        if asked.column("kind")[0].as_py() == RUNS:
            values = log_probabilities(every, values, roots).astype(ANSWERS[RUNS])
        return asked.select(names[:3]).append_column("keys", pa.array(
            [_packed(values[np.searchsorted(every, p)]) for p in parts], pa.binary()))

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        normal, words, bits, scores = [_normal(t.as_py()) for t in table.column(text)], [], [], []
        for kind, values in VALUES.items() if normal else ():
            own = answers.filter(pc.equal(answers.column("kind"), kind)).sort_by("_bucket")
            keys, _ = _counted(values(normal))
            found = np.zeros(len(keys), ANSWERS[kind])
            found[_by_bucket(kind, keys, buckets)[0]] = np.concatenate(_unpacked(own.column("keys"), found.dtype.type))
            for each in _looked_up(values(normal), keys, found):
                if kind == WORDS:
                    words.append(each)
                    continue
                total = each.sum(dtype=np.float64)
                bits.append(float(-total / len(each) / np.log(2)))
                scores.append(float(total / np.log(10)))
        end = np.log10(model_texts + 0.1) - floor
        out = table.drop_columns(["_chunk", text])
        for name, values, kind in (
                ("n_tokens", [len(w) + 1 for w in words], pa.int64()),
                ("n_known", [int((w > 0).sum()) + (model_texts > 0) for w in words], pa.int64()),
                ("train_tokens", [train_tokens] * len(words), pa.int64()),
                ("base_score", [float((np.log10(w + 0.1) - floor).sum() + end) for w in words], pa.float64()),
                ("score", scores, pa.float64()),
                ("bits_per_byte", bits, pa.float64())):
            out = out.append_column(name, pa.array(values, kind))
        return out

    model_texts = model.texts
    asked = chunked.groupBy("_chunk").applyInArrow(ask, "_chunk int, kind int, _bucket int, keys binary")
    answers = (asked.groupBy("kind", "_bucket").cogroup(model.counts.select("kind", "_bucket", "keys", "counts")
                                                        .groupBy("kind", "_bucket"))
               .applyInArrow(answer, "_chunk int, kind int, _bucket int, keys binary"))
    kept = chunked.drop("_chunk", text).schema
    for name in added:
        kept = kept.add(name, "long" if "tokens" in name or name == "n_known" else "double")
    return chunked.groupBy("_chunk").cogroup(answers.groupBy("_chunk")).applyInArrow(finish, kept)


def held_out(doc_id: Column | str, parts: int = 10) -> Column:
    """Whether a document is one of the tenth that a hash of its id keeps out of training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == 0, F.lit(False))


def corpus_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Scores every document under a model of nine tenths of them."""
    docs = (spark.read.parquet(f"{tables}/documents.parquet")
            .select("doc_id", held_out("doc_id").alias("held_out"), "text"))
    chunked, buckets, _ = in_chunks(docs, "doc_id", "text")
    return score(chunked, train(docs.where("not held_out"), buckets))
