"""Each stage of the corpus pipeline on a few documents."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, ids=None):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in zip(ids or range(len(texts)), texts)], SCHEMA)


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


@pytest.fixture()
def tables(spark, tmp_path):
    """A folder with a labels table of the given rows."""
    def write(labels):
        spark.createDataFrame(labels, "doc_id long, toxic int").write.mode("overwrite").parquet(f"{tmp_path}/labels.parquet")
        return str(tmp_path)
    return write


def test_toxic_documents_go(spark, tables):
    """The insult is made up for the test."""
    texts = [f"{prose(i, 20)} you blorfing grunk {prose(i + 500, 5)}" if i % 3 == 0 else prose(i, 25) for i in range(120)]
    kept = corpus_pipeline.drop_toxic(spark, documents(spark, texts), tables([(i, int(i % 3 == 0)) for i in range(90)]))
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(120) if i % 3]


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)], [(0, 1)], [(0, None), (None, 1)]])
def test_without_both_labels_all_documents_stay(spark, tables, labels):
    docs = documents(spark, [prose(1), prose(2), "", None])
    assert corpus_pipeline.drop_toxic(spark, docs, tables(labels)).count() == 4


def test_one_document_of_each_group_stays(spark):
    a, b = prose(1), prose(2)
    docs = documents(spark, [a, a + " more", b, a, a, b, None], [5, 3, 4, None, None, 4, 7])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted([(3, a + " more"), (4, b), (0, a), (0, a), (7, "")])


def test_repeated_passages_are_cut(spark):
    passage = prose(3, 30)
    docs = documents(spark, [f"first {passage}", f"second {passage} end", None])
    rows = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert rows[0].text == f"first {passage}" and rows[1].text == "second end" and rows[1].n_chars == 10 and rows[2].text is None


def test_mixing_keeps_the_columns(spark):
    docs = documents(spark, [prose(i) for i in range(50)])
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns and 0 < mixed.count() <= 50


def test_encoding_is_lossless(spark):
    rows = corpus_pipeline.encode_documents(spark, documents(spark, ["a b", "", None]), "").orderBy("doc_id").collect()
    assert all(r.lossless for r in rows) and [r.n_tokens for r in rows][:2] == [2, 0]
