"""Byte-level BPE encoding and decoding with a public tokenizer file.

Encoding splits each word at forced boundaries: where two neighbouring bytes
never stand next to each other inside any vocabulary token, no merge can cross,
so the pieces between such cuts are merged independently and their ids joined.
The ids equal those of the ``tokenizers`` library for the same file.

Null texts encode to null; empty texts to an empty list. Ids that the
vocabulary lacks decode to nothing.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from array import array
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.memo import Memo

# How byte-level vocabularies split text into words before merging.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


def _latin_words() -> str:
    """The same split for texts without characters above U+00FF, spelled out so that the faster ``re`` can do it."""
    chars = [chr(i) for i in range(256)]
    letters, numbers, spaces = ("".join(re.escape(c) for c in chars if regex.match(kind, c))
                                for kind in (r"\p{L}", r"\p{N}", r"\p{White_Space}"))
    return (f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+"
            f"|[{spaces}]+(?![^{spaces}])|[{spaces}]+")


SHIFT = 20  # bits that hold a token id
NO_MERGE = 1 << 62
LONG_PIECE = 48


def byte_of_char() -> dict[str, int]:
    """Vocabulary files write each byte as one printable character; the others are moved above U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Codec:
    """The tables of one tokenizer file and the merging of single words."""

    def __init__(self, spec: str):
        model = json.loads(spec)
        byte_of = byte_of_char()
        as_bytes = lambda token: bytes(byte_of[c] for c in token)
        vocab = {as_bytes(t): i for t, i in model["model"]["vocab"].items() if all(c in byte_of for c in t)}
        self.added = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
        known = {i: t for t, i in vocab.items()} | {i: t.encode() for t, i in self.added.items()}
        self.bytes_of = [known.get(i, b"") for i in range(max(known) + 1)]
        self.first = [vocab[bytes([b])] for b in range(256)]
        self.merges = {}
        for rank, pair in enumerate(model["model"]["merges"]):
            left, right = map(as_bytes, pair.split(" ") if isinstance(pair, str) else pair)
            self.merges[vocab[left] << SHIFT | vocab[right]] = rank << SHIFT | vocab[left + right]
        inside = np.zeros((256, 256), bool)
        for token in vocab:
            inside[list(token[:-1]), list(token[1:])] = True
        self.joined = [set(np.flatnonzero(row).tolist()) for row in inside]
        self.pieces = Memo(self._merge_piece, 16 << 20)
        self.words = Memo(self._encode_word)
        self.split_any, self.split_latin = regex.compile(WORDS).findall, re.compile(_latin_words()).findall
        self.only_latin = re.compile("[\0-\xff]*").fullmatch
        self.added_pattern = (regex.compile("(" + "|".join(
            regex.escape(t) for t in sorted(self.added, key=len, reverse=True)) + ")") if self.added else None)

    def _encode_word(self, word: str) -> bytes:
        """The word's ids as packed 32-bit integers: pieces between forced boundaries, joined."""
        data = word.encode()
        cuts = [i for i in range(1, len(data)) if data[i] not in self.joined[data[i - 1]]]
        return b"".join(self.pieces[data[a:b]] for a, b in zip([0, *cuts], [*cuts, len(data)]))

    def _merge_piece(self, piece: bytes) -> bytes:
        ids = [self.first[b] for b in piece]
        return array("i", self._merge_long(ids) if len(ids) > LONG_PIECE else self._merge_short(ids)).tobytes()

    def _merge_short(self, ids: list[int]) -> list[int]:
        """Applies the earliest-learned merge until none is left, renewing only the pairs beside it."""
        find = self.merges.get
        found = [find(a << SHIFT | b, NO_MERGE) for a, b in zip(ids, ids[1:])]
        while found and (best := min(found)) != NO_MERGE:
            i = found.index(best)
            ids[i] = token = best & ((1 << SHIFT) - 1)
            del ids[i + 1], found[i]
            if i:
                found[i - 1] = find(ids[i - 1] << SHIFT | token, NO_MERGE)
            if i < len(found):
                found[i] = find(token << SHIFT | ids[i + 1], NO_MERGE)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same merges in n log n steps, for runs without any boundary."""
        find, n = self.merges.get, len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(m, i) for i in range(n - 1) if (m := find(ids[i] << SHIFT | ids[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            merge, i = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j >= n or find(ids[i] << SHIFT | ids[j]) != merge:
                continue
            ids[i], ids[j] = merge & ((1 << SHIFT) - 1), -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (m := find(ids[a] << SHIFT | ids[b])) is not None:
                    heapq.heappush(heap, (m, a))
        return [t for t in ids if t >= 0]

    def encode(self, text: str) -> bytes:
        parts = self.added_pattern.split(text) if self.added_pattern else [text]
        ids, split = self.words.__getitem__, self.split_latin if self.only_latin(text) else self.split_any
        return b"".join(array("i", [self.added[part]]).tobytes() if k % 2 else b"".join(map(ids, split(part)))
                        for k, part in enumerate(parts))

    def decode(self, ids: list[int]) -> str:
        known = self.bytes_of
        if ids and not 0 <= min(ids) <= max(ids) < len(known):
            ids = [i for i in ids if 0 <= i < len(known)]
        return b"".join(map(known.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _codec(spec: str) -> Codec:
    return Codec(spec)


def tokenizer_text(tokenizer: str | None) -> str:
    """The tokenizer file's text; tasks get it with the job, so only the driver needs the file."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def _lists(packed: list[bytes | None]) -> pa.ListArray:
    """Packed 32-bit ids of each text as lists."""
    ends = np.cumsum([0, *(len(p or b"") // 4 for p in packed)], dtype=np.int32)
    values = pa.array(np.frombuffer(b"".join(p or b"" for p in packed), np.int32))
    return pa.ListArray.from_arrays(pa.array(ends), values, mask=pa.array([p is None for p in packed], pa.bool_()))


def encode(text: Column | str, tokenizer: str | None = None) -> Column:
    """Token ids of a text column (``array<int>``)."""
    spec = tokenizer_text(tokenizer)

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        codec = _codec(spec)
        return _lists([codec.encode(t.as_py()) if t.is_valid else None for t in texts])

    # Spark runs a function again for every use of its result unless that could change the result.
    return token_ids.asNondeterministic()(text)


def round_trip(text: Column | str, tokenizer: str | None = None) -> Column:
    """Token ids of a text column (``token_ids``) and whether decoding them gives back the text (``lossless``).

    One function does both, so that a task needs one Python process, not two.
    """
    spec = tokenizer_text(tokenizer)

    @F.arrow_udf("token_ids array<int>, lossless boolean")
    def coded(texts: pa.Array) -> pa.Array:
        codec, packed, same = _codec(spec), [], []
        for value in texts:
            text = value.as_py()
            packed.append(None if text is None else codec.encode(text))
            same.append(text is None or codec.decode(array("i", packed[-1]).tolist()) == text)
        return pa.StructArray.from_arrays([_lists(packed), pa.array(same, pa.bool_())], ["token_ids", "lossless"])

    return coded.asNondeterministic()(text)


def decode(ids: Column | str, tokenizer: str | None = None) -> Column:
    """The text that a column of token ids stands for."""
    spec = tokenizer_text(tokenizer)

    @F.arrow_udf("string")
    def text_of(lists: pa.Array) -> pa.Array:
        codec = _codec(spec)
        flat, ends = lists.flatten().to_numpy(zero_copy_only=False), np.cumsum(
            [0, *lists.value_lengths().fill_null(0).to_pylist()])
        return pa.array([codec.decode(flat[a:b].tolist()) if known else None
                         for a, b, known in zip(ends, ends[1:], lists.is_valid().to_pylist())], pa.string())

    return text_of(ids)


def token_digests(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text they decode to.

    Equal digests of ``text`` and ``decoded_sha256`` prove a lossless round trip. Null texts count as empty.
    """
    spec = tokenizer_text(tokenizer)

    @F.arrow_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pa.Array) -> pa.Array:
        codec, rows = _codec(spec), []
        for text in texts:
            ids = array("i", codec.encode(text.as_py() or "")).tolist()
            rows.append((len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(),
                         sha256(codec.decode(ids).encode()).hexdigest()))
        counts, *hashes = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), *(pa.array(h, pa.string()) for h in hashes)],
                                          ["n_tokens", "ids_sha256", "decoded_sha256"])

    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return docs.select("doc_id", digests.asNondeterministic()("text").alias("d")).select("doc_id", "d.*")
