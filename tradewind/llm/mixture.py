"""Mixing sources to target weights under one token budget.

Sources form a tree, for example domain, language, source. The budget flows
from the root to the leaves by weight. A node can use at most ``max_epochs``
passes over its documents; what it can't use goes to its siblings, and only what
all of them can't use goes up to their parent's siblings. Each leaf then takes
whole epochs in seeded order and, last, the part of one more that fits: the
prefix of documents whose running token count stays within the leaf's budget.

Documents are not moved for this. Leaves are summed over ranges of a seeded hash
of the document, the range in which the budget ends is looked at document by
document, and the resulting end is compared with each document's hash. A leaf
that holds a third of all rows is thus spread over all tasks. What is joined with
the documents has a row per leaf and is written first, so that Spark knows its size.

Null level values form a branch of their own. Documents without tokens cost
nothing and stay with their leaf's last full epoch. Rows that are alike in every
column share one place in the order and are taken or left together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.llm.storage import stored

RANGES = 1024
DOMAINS = {"src0": "crawl"}
LEVELS = ("domain", "lang", "source")
# Weights of the branches below each node; a branch without one has weight 1.
WEIGHTS = {("crawl",): 2.0, ("curated",): 3.0, ("crawl", "en"): 3.0, ("curated", "en"): 2.0}


def count_words(text: Column | str) -> Column:
    """Words of a text, null counted as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def domain_of(source: Column | str, domains: Mapping[str, str] = DOMAINS, other: str = "curated") -> Column:
    known = F.create_map(*[F.lit(v) for v in chain.from_iterable(domains.items())])
    return F.coalesce(F.get(F.array(F.element_at(known, F.coalesce(F.col(source), F.lit("")))), F.lit(0)), F.lit(other))


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[tuple, float], budget: Column,
                 max_epochs: float) -> DataFrame:
    """Adds ``budget``, the tokens that each leaf may give. ``leaves`` has one row of ``tokens`` per leaf."""
    tree = leaves.withColumn("_room", F.col("tokens") * float(max_epochs))
    total = leaves.agg(F.sum("tokens").alias("all_tokens")).select(budget.cast("double").alias("budget"))
    tree = tree.crossJoin(F.broadcast(total))  # one row
    for depth in range(1, len(levels) + 1):
        path, parent = list(levels[:depth]), list(levels[:depth - 1])
        weight = F.lit(1.0)
        for names, value in weights.items():
            if len(names) == depth:
                same = [F.col(level).eqNullSafe(F.lit(name)) for level, name in zip(path, names)]
                weight = F.when(_all(same), float(value)).otherwise(weight)
        nodes = (tree.groupBy(*path).agg(F.sum("_room").alias("room"), F.first("budget").alias("given"))
                 .withColumn("weight", weight).withColumn("fill", F.col("room") / F.col("weight")))
        # Siblings fill up in the order of room per weight. Each position says how much a unit of weight would get
        # if the siblings before it were full; the largest of these is what the ones with room left do get.
        siblings = Window.partitionBy(*parent or [F.lit(0)])
        order = siblings.orderBy("fill", *path)
        full = F.sum("room").over(order) - F.col("room")
        weight_left = F.sum("weight").over(siblings) - F.sum("weight").over(order) + F.col("weight")
        nodes = (nodes.withColumn("level", (F.col("given") - full) / weight_left)
                 .withColumn("share", F.least("room", F.col("weight") * F.greatest(F.lit(0.0), F.max("level").over(siblings)))))
        node = [F.col(f"_n.{level}").eqNullSafe(F.col(f"_t.{level}")) for level in path]
        tree = (tree.drop("budget").alias("_t")
                .join(nodes.select(*path, F.col("share").alias("budget")).alias("_n"), _all(node)).select("_t.*", "budget"))
    return tree.drop("_room")


def _all(conditions: Sequence[Column]) -> Column:
    out = F.lit(True)
    for condition in conditions:
        out = out & condition
    return out


def mix(docs: DataFrame, levels: Sequence[str | Column], weights: Mapping[tuple, float], tokens: Column,
        budget: Column, max_epochs: float = 4.0, seed: int = 0) -> DataFrame:
    """Adds ``epochs``, how often the mixture takes each row: 0 or more.

    ``levels`` are the tree's columns from the top; ``weights`` maps the names
    from the top down to a branch to its weight; ``budget`` is an expression
    over ``all_tokens``. An input column named ``epochs`` is replaced.
    """
    names = [f"_level{i}" for i in range(len(levels))]
    docs = docs.drop("epochs")
    keyed = docs.withColumns(
        {n: (F.col(v) if isinstance(v, str) else v).cast("string") for n, v in zip(names, levels)}
        | {"_tokens": tokens.cast("long"), "_place": F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in docs.columns])})
    slim = keyed.select(*names, "_tokens", "_place",
                        F.floor((F.col("_place") / 2.0 ** 64 + 0.5) * RANGES).cast("int").alias("_range"))
    ranges = stored(slim.groupBy(*names, "_range").agg(F.sum("_tokens").alias("range_tokens")), "mixture")
    leaves = ranges.groupBy(*names).agg(F.sum("range_tokens").alias("tokens"))
    budgets = stored(leaf_budgets(leaves, names, weights, budget, max_epochs).withColumns({
        "full": F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(1).cast("int"),
    }).withColumn("rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("full") * F.col("tokens"))), "mixture")
    same = lambda a, b: _all([F.col(f"{a}.{n}").eqNullSafe(F.col(f"{b}.{n}")) for n in names])
    order = Window.partitionBy(*names).orderBy("_range")
    started = ranges.withColumn("before", F.sum("range_tokens").over(order) - F.col("range_tokens"))
    last = stored(started.alias("r").join(budgets.alias("b"), same("r", "b"))
                  .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("range_tokens")))
                  .select("r.*", "full", "rest"), "mixture")
    within = Window.partitionBy(*names).orderBy("_place")
    ends = (slim.alias("s").join(last.alias("l"), same("s", "l") & (F.col("s._range") == F.col("l._range")))
            .select("s.*", "before", "rest")
            .groupBy(*names, "_place").agg(F.sum("_tokens").alias("t"), F.first("before").alias("before"),
                                           F.first("rest").alias("rest"))
            .withColumn("upto", F.col("before") + F.sum("t").over(within))
            .groupBy(*names).agg(F.max(F.when(F.col("upto") <= F.col("rest"), F.col("_place"))).alias("fits"),
                                 F.min("_place").alias("first")))
    # Without a document that fits, the prefix ends just before the first one of that range.
    plan = stored(budgets.alias("b").join(ends.alias("e"), same("b", "e"), "left")
                  .select("b.*", F.coalesce("fits", F.col("first") - 1).alias("end")), "mixture")
    taken = F.col("full") + F.coalesce((F.col("_place") <= F.col("end")).cast("int"), F.lit(0))
    return (keyed.alias("k").join(plan.alias("p"), same("k", "p"))
            .select(*[F.col(f"k.`{c}`") for c in docs.columns], taken.alias("epochs")))


def mix_documents(docs: DataFrame, share: float = 0.8, max_epochs: float = 4.0) -> DataFrame:
    """The standard mixture of a documents table: ``share`` of its tokens, weighted by domain, language and source."""
    return mix(docs, [domain_of("source"), "lang", "source"], WEIGHTS, count_words("text"),
               F.col("all_tokens") * share, max_epochs)


def mixture_plan(spark: SparkSession, tables: str) -> DataFrame:
    """How often the standard mixture takes each document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return mix_documents(docs.withColumn("n_tokens", count_words("text"))).select(
        "doc_id", domain_of("source").alias("domain"), "lang", "source", "n_tokens", "epochs")
