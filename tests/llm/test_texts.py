"""Operators on document texts, against plain Python on small invented rows."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradewind.llm import bpe, context_tree, language_model, near_duplicates, repeated_passages, spot_signatures, toxicity
from tradewind.llm.chunks import in_chunks

SCHEMA = "doc_id long, text string, n_words string"  # n_words clashes with a result column


def invented_texts() -> list[str | None]:
    """Random words with copies, near copies and shared passages, besides empty, odd and long texts."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 4))) for _ in range(200)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    base, shared = prose(120), prose(25)
    texts = [None, "", " \n ", "One", "one  two", base, base, base.upper(), prose(5000)]
    for i in range(12):
        near = base.split()
        for _ in range(i):
            near[rng.randrange(len(near))] = "new"
        texts += [" ".join(near), prose(30) + "\n" + shared + "  " + prose(10), prose(rng.randint(1, 60))]
    return texts + [shared + " " + shared, "a " * 50]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, "x") for i, t in enumerate(invented_texts())]
    return spark.createDataFrame([*rows, rows[5], (None, rows[6][1], None)], SCHEMA).repartition(3)


@pytest.fixture
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def ordered(df):
    return sorted(((r.doc_id is not None, r.doc_id or 0, r.text or ""), r) for r in df.collect())


def test_bpe_equals_the_tokenizers_library(docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    more = docs.select("text").union(docs.sparkSession.createDataFrame(
        [("<|endoftext|>x<|endoftext|>",), ("x" * 300,), ("it's 日本　語 ½ \x85\t",)], "text string"))
    for row in more.withColumn("ids", bpe.encode("text")).withColumn("back", bpe.decode("ids")).collect():
        assert row.back == row.text
        assert row.ids == (None if row.text is None else library.encode(row.text, add_special_tokens=False).ids)


def test_near_duplicates_equal_all_pairs(docs):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for row in docs.where("doc_id is not null").collect():
        words = (row.text or "").translate(fold).split()
        sets[row.doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    least = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if 100 * len(x & y) >= 85 * len(x | y) > 0:
                    least[a] = min(least[a], least[b])
    found = near_duplicates.near_duplicates(docs, percent=85).collect()
    assert len(found) == docs.count()
    for row in found:
        if row.doc_id is not None:
            assert (row.n_shingles, row.component_id, row.kept) == (
                len(sets[row.doc_id]), least[row.doc_id], row.doc_id == least[row.doc_id])
        else:
            assert row.component_id == 15 and not row.kept


def test_large_groups_are_compared_in_blocks(docs, monkeypatch):
    whole = sorted(near_duplicates.near_duplicates(docs).collect(), key=str)
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    assert sorted(near_duplicates.near_duplicates(docs).collect(), key=str) == whole


def test_repeated_passages_equal_a_plain_scan(docs):
    seen, expected = set(), []
    for _, row in ordered(docs):
        words = (row.text or "").split()
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(window)
        expected.append((row.doc_id, len(words), sum(gone), [w for w, g in zip(words, gone) if not g]))
    found = repeated_passages.drop_repeated_passages(docs)
    assert found.columns == ["doc_id", "text", "n_words", "n_removed"]
    key = lambda r: (r[0] is not None, r[0] or 0, r[2])
    assert sorted([(r.doc_id, r.n_words, r.n_removed, (r.text or "").split()) for r in found.collect()], key=key) == sorted(
        expected, key=key)


def test_next_byte_chances_add_up_to_one():
    runs, counts = np.unique(np.concatenate([context_tree.text_runs(t) for t in (b"abracadabra", b"abba", b"")]), return_counts=True)
    contexts = np.append(np.unique(runs >> np.uint64(8)), np.uint64(0x7A7A7A7A7A))  # the last never occurred
    asked = (contexts[:, None] << np.uint64(8) | np.arange(256, dtype=np.uint64)).ravel()
    every = np.union1d(runs, asked)
    times = np.zeros(len(every))
    times[np.searchsorted(every, runs)] = counts
    chances = np.exp(context_tree.log_probabilities(every, times, context_tree.root_sums(runs, counts)))
    assert np.allclose(chances[np.searchsorted(every, asked)].reshape(-1, 256).sum(1), 1)


def test_language_model_prefers_what_it_was_trained_on(docs):
    texts = docs.select("doc_id", "text")
    chunked, buckets, _ = in_chunks(texts, "doc_id", "text")
    model = language_model.train(texts.where("doc_id > 30"), buckets)
    rows = language_model.score(chunked, model).collect()
    assert len(rows) == docs.count()
    by_id = {r.doc_id: r for r in rows}
    assert (by_id[3].n_tokens, by_id[3].n_known) == (1, 1)
    assert by_id[9].n_tokens == 2 and by_id[9].n_known == 1  # "One" was not seen
    assert all(r.score < 0 and r.base_score < 0 for r in rows)
    for i, size in ((3, 0), (9, 3), (12, 7)):  # bytes of the text without spare white space
        assert math.isclose(by_id[i].bits_per_byte, -by_id[i].score * math.log2(10) / (size + 1), rel_tol=1e-6)


def test_a_byte_is_foretold_by_seven_before_it():
    # Made-up text: what follows "bcdefg" depends on the byte before it.
    texts = [b"abcdefgx", b"hbcdefgy"]
    runs, counts = np.unique(np.concatenate([context_tree.text_runs(t) for t in texts * 50]), return_counts=True)
    chances = np.exp(context_tree.log_probabilities(runs, counts, context_tree.root_sums(runs, counts)))
    for text in texts:
        assert chances[np.searchsorted(runs, context_tree.text_runs(text)[7])] > 0.8


def test_values_are_counted_and_looked_up_in_parts(monkeypatch):
    """Small parts give what one pass over all values gives."""
    monkeypatch.setattr(language_model, "HELD", 50)
    monkeypatch.setattr(language_model, "LOOKED_UP", 30)
    texts = [language_model._normal(t) for t in invented_texts()]
    for values in language_model.VALUES.values():
        parts = [np.asarray(v) for v in values(texts)]
        assert len(parts) == len(texts)
        expected, times = np.unique(np.concatenate(parts), return_counts=True)
        keys, counts = language_model._counted(iter(parts))
        assert keys.tolist() == expected.tolist() and counts.tolist() == times.tolist()
        found = list(language_model._looked_up(iter(parts), keys, counts))
        assert [f.tolist() for f in found] == [times[np.searchsorted(expected, p)].tolist() for p in parts]


def test_language_model_without_training_text(docs):
    texts = docs.select("doc_id", "text").where("doc_id < 15")
    chunked, buckets, _ = in_chunks(texts, "doc_id", "text")
    rows = language_model.score(chunked, language_model.train(texts.where("false"), buckets)).collect()
    assert {r.n_known for r in rows} == {0} and {r.train_tokens for r in rows} == {0}


def test_fingerprints(docs):
    row = docs.select(F.lit("The cat sat on the old mat").alias("a"), F.lit("The cat sat on the new mat").alias("b")).limit(1)
    near = spot_signatures.likeness(spot_signatures.fingerprint("a"), spot_signatures.fingerprint("b"))
    assert 0 < row.select(near).first()[0] < 1
    prints = docs.select("text", spot_signatures.fingerprint("text").alias("f")).distinct().collect()
    assert {r.f for r in prints if not (r.text or "").split()} == {""}
    assert spot_signatures.jaccard(np.arange(2), np.arange(9), at_least=0.5) == 0


def test_every_word_counts_in_fingerprints():
    # Made-up lists: one without common words, one whose common words stand in signs.
    names = [f"name{i}" for i in range(200)]
    whole = spot_signatures.signatures(" ".join(names))
    for at in range(200):
        edited = spot_signatures.signatures(" ".join([*names[:at], "other", *names[at + 1:]]))
        assert 0.9 < spot_signatures.jaccard(whole, edited) < 1
    assert spot_signatures.jaccard(whole, spot_signatures.signatures(" ".join(["name0", "more", *names[1:]]))) > 0.9
    assert spot_signatures.jaccard(whole, spot_signatures.signatures(" ".join([*names[:2], *names[:1:-1]]))) < 0.1
    anchored = lambda mark: len(spot_signatures.signatures(" ".join(mark.format(w) + " cat sat" for w in ("to", "of", "the"))))
    assert {anchored(m) for m in ("{}", "{}%%%", "({},", "“{}—", "«{}»")} == {4}


def test_toxicity_knows_misspellings():
    # Invented texts; "grobnik" and "vilesse" stand for insults.
    rng = random.Random(1)
    plain = lambda: rng.choices("river stone house window garden street morning table paper water".split(), k=40)
    texts, labels = [], []
    for i in range(300):
        words = plain()
        if i % 3 == 0:
            words[rng.randrange(40)] = rng.choice(["grobnik", "vilesse"])
        texts.append(" ".join(words))
        labels.append(int(i % 3 == 0))
    model = toxicity.train(texts, labels)
    assert model.score(" ".join([*plain(), "grobnikk", *plain()])) > 0.5
    assert max(model.score(" ".join(plain())) for _ in range(50)) < 0.5
    assert 0 <= model.score(None) == model.score("") == model.score(" ") <= 1


def test_empty_tables(nothing):
    assert near_duplicates.near_duplicates(nothing).count() == 0
    assert repeated_passages.drop_repeated_passages(nothing).count() == 0
    assert nothing.select(bpe.encode("text")).count() == 0


def test_near_copies_by_signatures_equal_a_comparison_of_all_pairs(spark):
    """Made-up texts with edits of several sizes, repeats, and rows without text or id."""
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(300)] + ["the", "of", "and", "a"] * 40
    texts = []
    for _ in range(12):
        base = list(rng.choice(words, rng.integers(20, 200)))
        texts.append(" ".join(base))
        for edits in (1, 3, 8):
            for at in rng.integers(0, len(base), edits):
                base[at] = "new"
            texts.append(" ".join(base))
    rows = [*enumerate(texts), (100, texts[3]), (101, None), (102, ""), (103, "the"), (None, "alone")]
    got = {r.doc_id: r.component_id for r in spot_signatures.near_copies(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    sets = {i: spot_signatures.signatures(t) for i, t in rows if i is not None}
    want = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if len(a) and len(b) and spot_signatures.jaccard(a, b) >= 0.8:
                    want[i] = want[j] = min(want[i], want[j])
        if all(want[want[i]] == want[i] for i in want):
            break
    assert {i: c for i, c in got.items() if i is not None} == want
    assert len(set(want.values())) < len(want) - 5 and got[None] is None
