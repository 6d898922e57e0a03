"""Packs documents into training windows without padding.

A document is its token ids and an end mark. What it has beyond whole windows goes to
one of the ``TIERS``, the shortest window that holds it. From the longest tier down, each
document opens a window of its tier. What the window lacks is filled with documents of
shorter tiers, the longest that fit first; only where none fits, one is cut. So windows
are always full, and most documents stay in one piece.

Windows of all tiers are then dealt to training steps, the longest first, each to the
step with the fewest tokens, so that steps are equally large and mix short and long
windows alike.

Every task packs the documents it reads, some millions of tokens at a time; nothing is
shuffled, and a source of any size is spread like the others. What is left over at the
end of a task is cut into windows of 1024, 512, ... tokens down to 1, a dozen at most.

Null texts count as empty, which leaves the end mark. Rows with equal or null ids are packed
like any other. Window numbers hold the number of the task: store the result before using it
more than once, since a task that reads its documents in another order packs them otherwise.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradewind.llm.bpe import byte_of_char, tokenizer_text

WINDOW = 2048
TIERS = (256, 512, 1024, WINDOW)
END_ID = 1
POOL_TOKENS = 4 << 20
STEP_TOKENS = 32 * WINDOW
TASK_BITS = 32
# How byte-level vocabularies split text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint, "
          "sequence_length bigint, step_id bigint")


class Encoder:
    """Token ids of whole texts, equal to those of the ``tokenizers`` library for a byte-level vocabulary."""

    def __init__(self, spec: str):
        model, byte_of = json.loads(spec), byte_of_char()
        ranks = {bytes(byte_of[c] for c in token): i for token, i in model["model"]["vocab"].items()
                 if all(c in byte_of for c in token)}
        special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
        for token in special:
            ranks.pop(token.encode(), None)
        self.fast = tiktoken.Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
        self.whole = Tokenizer.from_str(spec)
        self.whole.no_truncation()
        self.whole.no_padding()

    def ids(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # white space of a million characters and more
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=1)
def _encoder(spec: str) -> Encoder:
    return Encoder(spec)


class Pool:
    """Documents waiting for a window, by their number of tokens, which is below a whole window."""

    def __init__(self):
        self.waiting: dict[int, list[tuple[int, int]]] = {}  # document and where its rest begins
        self.lengths = 0  # one bit for each length that some document has
        self.tokens = 0

    def add(self, doc: int, start: int, length: int) -> None:
        self.waiting.setdefault(length, []).append((doc, start))
        self.lengths |= 1 << length
        self.tokens += length

    def longest(self, limit: int = WINDOW) -> int:
        """The greatest length up to ``limit``, 0 if there is none."""
        return max(0, (self.lengths & ((2 << limit) - 1)).bit_length() - 1)

    def take(self, length: int) -> tuple[int, int]:
        docs = self.waiting[length]
        found = docs.pop()
        if not docs:
            self.lengths ^= 1 << length
        self.tokens -= length
        return found

    def fill(self, window: int) -> list[tuple[int, int, int]]:
        """Pieces (document, start, length) that fill a window to the last token."""
        pieces = []
        while window:
            length = self.longest(window)
            if length:
                pieces.append((*self.take(length), length))
            else:
                length = self.longest()
                doc, start = self.take(length)
                self.add(doc, start + window, length - window)
                pieces.append((doc, start, window))
            window -= pieces[-1][2]
        return pieces

    def windows(self, last: bool) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
        """Full windows of all tiers, while there is enough to fill them, and with ``last`` of everything."""
        while self.tokens:
            size = next(t for t in TIERS if t >= self.longest())
            if self.tokens < size:
                if not last:
                    return
                size = 1 << (self.tokens.bit_length() - 1)
            yield size, self.fill(size)


def balanced_steps(sizes: list[int]) -> list[int]:
    """A step for every window so that steps have nearly the same number of tokens, about ``STEP_TOKENS``."""
    steps = [(0, s) for s in range(max(1, round(sum(sizes) / STEP_TOKENS)))]
    chosen = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        tokens, step = steps[0]
        chosen[i] = step
        heapq.heapreplace(steps, (tokens + sizes[i], step))
    return chosen


def pack(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """One row per piece of a document: where it begins there and in its window, and its ids (32-bit, little-endian).

    Columns: doc_id, start, length, ids, doc_tokens (with the end mark), sequence_id, offset, sequence_length and
    step_id. ``tokenizer`` is the path of a byte-level tokenizer file.
    """
    spec = tokenizer_text(tokenizer)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pool, docs = _encoder(spec), Pool(), {}
        first, steps = TaskContext.get().partitionId() << TASK_BITS, 0
        whole, tokens, number = [], 0, 0

        def flush(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal first, steps
            windows = [(WINDOW, [piece]) for piece in whole] + list(pool.windows(last))
            if not windows:
                return
            chosen = balanced_steps([size for size, _ in windows])
            rows = []
            for i, (size, pieces) in enumerate(windows):
                offset = 0
                for doc, start, length in pieces:
                    name, ids = docs[doc]
                    rows.append((name, start, length, ids[start:start + length].tobytes(), len(ids), first + i, offset, size,
                                 first - first % (1 << TASK_BITS) + steps + chosen[i]))
                    offset += length
            first, steps = first + len(windows), steps + max(chosen) + 1
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if k == 3 else pa.int64())
                                              for k, c in enumerate(zip(*rows))], PIECES.replace(",", "").split()[::2])

        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoder.ids(value.as_py() or ""), np.uint32(END_ID))
                docs[number] = name, ids
                cut = len(ids) - len(ids) % WINDOW
                whole.extend((number, start, WINDOW) for start in range(0, cut, WINDOW))
                if cut < len(ids):
                    pool.add(number, cut, len(ids) - cut)
                tokens, number = tokens + len(ids), number + 1
                if tokens >= POOL_TOKENS:
                    yield from flush(last=False)
                    left = {doc for waiting in pool.waiting.values() for doc, _ in waiting}
                    docs = {doc: docs[doc] for doc in left}
                    whole, tokens = [], 0
        yield from flush(last=True)

    return docs.select(F.col(doc_id).cast("bigint"), F.col(text).cast("string")).mapInArrow(packed, PIECES)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The pieces of all documents in their windows, with a checksum of each piece's ids."""
    pieces = pack(spark.read.parquet(f"{tables}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
                         "sequence_length", "step_id")
