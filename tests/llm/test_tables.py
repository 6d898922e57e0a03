"""Operators on urls, sources, vectors and pages, on small invented rows."""

import math

from pyspark.sql import functions as F

from tradewind.llm import main_text, mixture, near_vectors, url_filter


def test_rules_fit_subdomains_and_the_longest_wins(spark):
    urls = {
        "http://a.example.com/en/1": "example.com/en/", "http://WWW.Example.com/en/1?x=/": "www.example.com/en/",
        "https://shop.com": None, "https://shop.com/": "com/", "http://notexample.com/en/": "com/",
        "ftp://x.net/es/1#a": "net/es/", "http://x.net/de/": None, "no url": None, None: None}
    rows = url_filter.judge_urls(spark.createDataFrame([(u, "kept") for u in urls] * 2, "url string, host string")).collect()
    assert len(rows) == 2 * len(urls)
    for row in rows:
        assert row.rule == urls[row.url] and row.verdict in ("allow", "block")
    assert {(r.host, r.path) for r in rows if r.url in (None, "no url")} == {("", "")}


def test_learned_templates_follow_the_labels(spark):
    rows = [(f"http://h.com/{part}/{i}",) for part in ("good", "bad") for i in range(60)] + [("http://h.org/bad/1",), ("http://h.org/good/1",)]
    rules = [("block", "h.com/bad/"), ("allow", "h.com/good/")]
    found = {r.url: r.verdict for r in url_filter.judge_urls(spark.createDataFrame(rows, "url string"), rules=rules).collect()}
    assert (found["http://h.org/bad/1"], found["http://h.org/good/1"]) == ("block", "allow")


def test_templates_grow_as_deep_as_the_labels_differ(spark):
    start = "2024/05/12/daily"
    rows = [(f"http://{host}/{start}/{part}/{i}",) for host in ("h.com", "www.h.com") for part in ("casino", "news") for i in range(60)]
    rows += [(f"http://{host}/{start}/{part}/last/x{i}y",) for host in ("h.com", "h.org") for part in ("casino", "news") for i in range(3)]
    rules = [("block", f"www.h.com/{start}/casino/"), ("allow", f"www.h.com/{start}/news/"),
             ("block", f"h.com/{start}/casino/1"), ("allow", f"h.com/{start}/news/1")]
    found = url_filter.judge_urls(spark.createDataFrame(rows, "url string"), rules=rules).collect()
    assert len(found) == len(rows) and any(r.rule is None and r.host == "h.com" for r in found)
    for row in found:
        assert row.verdict == ("block" if "casino" in row.url else "allow"), row


def test_shortages_go_to_siblings_first(spark):
    docs = spark.createDataFrame(
        [(i, a, b, "w " * 10) for a, b, n in (("x", "p", 1), ("x", "q", 100), ("y", "r", 100), (None, None, 5)) for i in range(n)],
        "doc_id long, a string, b string, text string")
    weights = {("x",): 2.0, ("y",): 2.0}
    mixed = mixture.mix(docs, ["a", "b"], weights, mixture.count_words("text"), F.lit(500), max_epochs=1)
    assert mixed.count() == docs.count()
    taken = {(r.a, r.b): r.n for r in mixed.groupBy("a", "b").agg(F.sum(F.col("epochs") * 10).alias("n")).collect()}
    # 500 tokens: the null branch can use 50 of its 100, x and y get 225 each; p has only 10, so q takes 215.
    assert taken[None, None] == 50 and taken["x", "p"] == 10
    assert abs(taken["x", "q"] - 215) <= 10 and abs(taken["y", "r"] - 225) <= 10


def test_vectors_equal_all_pairs(spark, monkeypatch):
    base = [math.sin(i * i + 1) for i in range(8)]
    rows = [(i, [x + 0.02 * i * math.cos(i * j) for j, x in enumerate(base)], 1) for i in range(20)]
    rows += [(20, base, 1), (21, base, 2), (22, base, None), (23, None, 1), (24, [0.0] * 8, 1), (25, [float("nan")] * 8, 1),
             (26, [None] + base[1:], 1), (27, base[:4], 1), (28, base, 1)]
    cosine = lambda a, b: sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))
    usable = {i: v for i, v, label in rows if label == 1 and i not in (23, 24, 25, 26, 27)}
    links = {i: [j for j in usable if j != i and i in usable and cosine(usable[i], usable[j]) >= 0.93] for i, _, _ in rows}
    least = {i: i for i in links}
    for _ in links:
        for i, near in links.items():
            least[i] = min([least[i], *(least[j] for j in near)])
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = near_vectors.near_vectors(vectors).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (len(links[i]), least[i]) for i in links}
    monkeypatch.setattr(near_vectors, "CELL", 2)  # several cells, of which searches visit the nearest
    total = sum(r.n_links for r in near_vectors.near_vectors(vectors).collect())
    assert 0.9 * sum(map(len, links.values())) <= total <= sum(map(len, links.values()))


def test_main_text_of_an_unseen_layout():
    page = ("<body><nav><a href=x>Start</a></nav><div class=ad>Buy this now.</div><article><h1>A &amp; B</h1><p>It  rained\n all day, "
            "and <b>nobody</b> came.<p>Later it stopped.</article><script>var a='<p>no</p>'</script><footer>&copy; us</footer>")
    model = main_text.train()
    assert model.extract(page) == "A & B\nIt rained all day, and nobody came.\nLater it stopped."
    assert model.extract(None) == model.extract("") == model.extract("<p") == ""
