"""Spelling variants, periodic runs and packing, each against a plain statement of its rule."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradewind.llm import packing, periodic_runs, spelling_variants


def variants_by_hand(counts: dict[str, int], shortest: int, at_least: int) -> set[tuple]:
    """All pairs of words compared letter by letter."""
    words = {w: n for w, n in counts.items() if n >= at_least and len(w) >= shortest}

    def near(a: str, b: str) -> bool:
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    around = {w: [v for v in words if v != w and near(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in around.items() if vs}
    form = {w: v for w, v in best.items() if words[v] >= 2 * words[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(around[w]), words.get(form.get(w))) for w, n in words.items()}


@pytest.mark.parametrize("part_words, index_words", [(8192, 4096), (20, 64)])
def test_spelling_variants_equal_all_pairs(spark, monkeypatch, part_words, index_words):
    """Also with indexes so small that halves are worked through in blocks. The words are made up."""
    monkeypatch.setattr(spelling_variants, "PART_WORDS", part_words)
    monkeypatch.setattr(spelling_variants, "INDEX_WORDS", index_words)
    rng = random.Random(4)
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(3, 8))) for _ in range(400)]
    counts = {w: rng.choice([1, 2, 3, 4, 8, 16, 40]) for w in words} | {"x" * 3000: 3, "x" * 2999: 9, "ababa": 0}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("",)]
    found = spelling_variants.spelling_variants(spark.createDataFrame(rows, "word string"), shortest=4, at_least=2)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert set(map(tuple, found.collect())) == variants_by_hand(counts, 4, 2)


def test_words_of_a_text(spark):
    row = spark.range(1).select(spelling_variants.words_of(F.lit("Año ÀB-c1d\n")), spelling_variants.words_of(F.lit(None))).first()
    assert list(row) == [["año", "Àb", "c", "d"], None]


def runs_by_hand(words: list, shortest: int) -> list[tuple[int, int, int]]:
    """For every period all stretches that keep it, and of equal stretches the smallest period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, agrees in enumerate(same):
            if not agrees:
                if i - start + period >= max(shortest, 2 * period) and i > start:
                    found.setdefault((start, i - start + period), period)
                start = i + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_a_plain_search():
    rng = random.Random(2)
    for _ in range(3000):
        words = [rng.randrange(rng.choice([1, 2, 3, 40])) for _ in range(rng.randint(0, 60))]
        if words:
            start, period = rng.randrange(len(words)), rng.randint(1, 15)
            words[start:] = [words[start + i % min(period, len(words) - start)] for i in range(len(words) - start)]
        found = periodic_runs.runs_of(np.array(words, np.int32))
        assert list(map(tuple, found.tolist())) == runs_by_hand(words, periodic_runs.SHORTEST), words


def test_collapsed_texts(spark):
    """Null, empty and repeated rows, one of 200,000 equal words, and columns with the names of the results."""
    looped = "see " + "one two three " * 5 + "end"
    texts = [None, "", " \t ", looped, looped, "la " * 200_000, "no  repeats\there"]
    docs = spark.createDataFrame([(t, "x", i) for i, t in enumerate(texts)], "text string, runs string, n int")
    rows = periodic_runs.collapse_runs(docs).orderBy("n").collect()
    assert [[tuple(r) for r in row.runs] for row in rows] == [[], [], [], [(1, 15, 3)], [(1, 15, 3)], [(0, 200_000, 1)], []]
    assert [r.collapsed for r in rows] == [None, "", "", "see one two three end", "see one two three end", "la", "no repeats here"]
    assert [r.text for r in rows] == texts


def test_packed_pieces(spark, monkeypatch):
    """Every id is in one piece, windows have no gaps and no padding, and steps are equally large."""
    monkeypatch.setattr(packing, "POOL_TOKENS", 20_000)
    monkeypatch.setattr(packing, "STEP_TOKENS", 8192)
    rng = random.Random(6)
    texts = [None, "", "<|endoftext|> in a text", " " * 5000, "naïve 🙂\r\n\n"] + [
        " ".join(rng.choice(["river", "stone", "Äpfel", "42", "x"]) for _ in range(rng.choice([3, 40, 300, 900, 5000]))) for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit("unused")).repartition(3)
    pieces = packing.pack(docs).toPandas()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc, rows in pieces.sort_values("start").groupby("doc_id"):
        want = library.encode(texts[doc] or "", add_special_tokens=False).ids + [packing.END_ID]
        assert np.frombuffer(b"".join(rows.ids), "<u4").tolist() == want and set(rows.doc_tokens) == {len(want)}
        assert rows.start.tolist() == [0, *np.cumsum(rows.length)[:-1]]
    assert pieces.doc_id.nunique() == len(texts)
    windows = pieces.sort_values("offset").groupby("sequence_id")
    for _, rows in windows:
        assert rows.offset.tolist() == [0, *np.cumsum(rows.length)[:-1]] and set(rows.sequence_length) == {rows.length.sum()}
    sizes = windows.length.sum()
    assert all(n & (n - 1) == 0 and n <= packing.WINDOW for n in sizes) and (sizes < 256).sum() <= 3 * 8
    assert packing.pack(docs.limit(0)).count() == 0


def test_white_space_too_long_for_the_fast_encoder():
    encoder = packing.Encoder(packing.tokenizer_text(None))
    assert len(encoder.ids(" " * 1_000_000 + "a")) == 1_000_000


def test_steps_are_balanced():
    sizes = [256] * 40 + [2048] * 30 + [1024] * 7
    steps = packing.balanced_steps(sizes)
    tokens = np.bincount(steps, sizes)
    assert len(tokens) == round(sum(sizes) / packing.STEP_TOKENS) and tokens.max() - tokens.min() <= 256


def test_empty_table(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs.run_report(nothing).count() == 0
    words = nothing.select(F.explode(spelling_variants.words_of("text")).alias("word"))
    assert spelling_variants.spelling_variants(words).count() == 0
