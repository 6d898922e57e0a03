"""Finds stretches of words that repeat themselves over and over, and cuts them to one round.

A run is a stretch with a period: words that many places apart are the same. It is at
least ``SHORTEST`` words and two periods long, and ends where the next word breaks the
period. Each run counts once, with its smallest period.

Runs grow out of squares, a stretch followed by itself. Every completed block of 1, 2,
4, ... words becomes a catcher: while words are appended, the suffix as long as the block
is compared with it, and where both agree, the block and the suffix lie one period
apart. Only two or so catchers of each size are within reach of a suffix, so a text of n
words takes some n log n comparisons, made for all its words at once. Each hit is
extended both ways as far as the period holds, and squares of one run merge into it.

Stretches are compared by exact names: equal names mean equal words. Names of twice as
many words are made of pairs of names, until no name repeats.

Words are split at ASCII white space. Null texts have no words and no runs, and stay null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SHORTEST = 12
SLICE_BYTES = 4 << 20
ADDED = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _named(words: np.ndarray) -> list[np.ndarray]:
    """Names of all stretches of 1, 2, 4, ... words, as far as some repeat."""
    levels = [words]
    while (size := 1 << len(levels)) < len(words):
        left, right = levels[-1][:-(size // 2)], levels[-1][size // 2:]
        pairs = left.astype(np.int64) << 32 | right
        distinct, names = np.unique(pairs, return_inverse=True)
        if len(distinct) == len(pairs):
            break
        levels.append(names.astype(np.int32))
    return levels


def _extended(levels: list[np.ndarray], block: np.ndarray, period: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the longest stretch around each block that keeps the period."""
    n, start, end = len(levels[0]), block.copy(), block + size
    for k in reversed(range(len(levels))):
        names, step = levels[k], 1 << k
        inside = np.flatnonzero(end + period + step <= n)
        same = inside[names[end[inside]] == names[end[inside] + period[inside]]]
        end[same] += step
        inside = np.flatnonzero(start >= step)
        same = inside[names[start[inside] - step] == names[start[inside] + period[inside] - step]]
        start[same] -= step
    return start, end + period


def _reach(found: list[np.ndarray], longest: int, n: int) -> np.ndarray:
    """For every word, how far the runs go that began there or before and whose period is at most ``longest``."""
    runs, ends = np.concatenate(found), np.zeros(n, np.int64)
    short = runs[runs[:, 2] <= longest]
    np.maximum.at(ends, short[:, 0], short[:, 0] + short[:, 1])
    return np.maximum.accumulate(ends)


def runs_of(words: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """All runs of a sequence of word numbers (int32) as rows of start, length and period, by start, then period."""
    levels, found = _named(words), [np.zeros((0, 3), np.int64)]
    for k in range(1, len(levels)):
        size, names = 1 << k, levels[k]
        caught = np.repeat(names[::size], size)
        # Blocks of two words also catch the periods too short for other blocks.
        for away in range(0 if k == 1 else 2 * size, min(4 * size, len(names)), size):
            at = np.flatnonzero(names[away:] == caught[:len(names) - away])
            block, period = at - at % size, at % size + away
            # Within a run of a shorter period there is nothing new.
            new = period > 0
            if len(found) > 1:
                new &= block + period + size > _reach(found, size, len(words))[block]
            if new.any():
                start, end = _extended(levels, block[new], period[new], size)
                runs = np.stack([start, end - start, period[new]], axis=1)
                runs = runs[runs[:, 1] >= np.maximum(shortest, 2 * runs[:, 2])]
                if len(runs):
                    found.append(np.unique(runs, axis=0))
    runs = np.unique(np.concatenate(found), axis=0)  # by start, length and period
    smallest = np.ones(len(runs), bool)
    smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(text: str | None) -> tuple[np.ndarray, str | None]:
    """The runs of a text, and the text with one round left of each."""
    words, numbers = (text or "").encode().split(), {}
    runs = runs_of(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int32))
    if not len(runs):
        return runs, None if text is None else b" ".join(words).decode()
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return runs, b" ".join([words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]).decode()


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``runs``, a list of start (in words from 0), length and period, and ``collapsed``, the text without repeats.

    Of every run the first period stays; the words kept are joined by one space. Input columns of these names are
    replaced.
    """
    docs = docs.drop(*[c for c in ("runs", "collapsed") if c != text])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            while done < batch.num_rows:
                runs, texts, size, start = [], [], 0, done
                while done < batch.num_rows and size < SLICE_BYTES:
                    value = batch.column(text)[done].as_py()
                    found, short = _collapsed(value)
                    runs.append(found)
                    texts.append(short)
                    size, done = size + len(value or ""), done + 1
                flat = np.concatenate(runs)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in flat.T], fields=list(RUN)))
                part = batch.slice(start, done - start)
                yield pa.RecordBatch.from_arrays([*part.columns, lists, pa.array(texts, pa.string())],
                                                 [*part.schema.names, "runs", "collapsed"])

    return docs.mapInArrow(collapse, StructType([*docs.schema.fields, *StructType.fromDDL(ADDED).fields]))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest one, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    with_longest = found.select("doc_id", "runs", "collapsed", F.explode(F.array(longest)).alias("top"), lines.alias("lines"))
    return with_longest.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.before")).alias("start"), "top.length",
        (-F.col("top.shorter")).alias("period"),
        F.expr("top.length * 1000 div -top.shorter").alias("exponent_milli"),
        F.sha2(F.array_join("lines", ""), 256).alias("runs_sha256"),
        F.sha2(F.coalesce("collapsed", F.lit("")), 256).alias("collapsed_sha256"))
