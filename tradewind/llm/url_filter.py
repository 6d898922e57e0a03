"""URL filtering by rules and, where none fits, by learned path templates.

Rules such as ``block example.com/en/`` fit a host, all its subdomains and every
path with the same start; the longest fitting rule decides. The urls that rules
decide serve as labels for the rest: each host's paths form a tree of segments.
Segments with digits are wildcards from the start. Level by level, a branch
whose share of blocked urls does not differ statistically from that of its
siblings is merged with them into a wildcard; the others keep their name. This
goes on below ``DEPTH`` segments wherever blocked and allowed urls are still
together. The resulting templates are rejected by their blocked share, smoothed by the same
template's share over all hosts and that by the share of all labelled urls.

All work is done on counts per host and path shape, so a host that holds a third
of the urls is a few rows. Null urls have an empty host and path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.storage import stored

# (verdict, host and start of the path)
DEFAULT_RULES = (
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
    ("block", "net/es/"), ("block", "net/fr/"),
)
DEPTH = 3          # segments that every template has; deeper ones only where the labels are mixed
SMOOTHING = 10.0   # labelled urls that the broader share counts as
MERGE_Z = 2.0      # standard errors within which sibling branches count as alike
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; null without one."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        site, _, start = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _share(blocked: Column, known: Column, broader: Column) -> Column:
    return (blocked + SMOOTHING * broader) / (known + SMOOTHING)


def _grown(tree: DataFrame, level: int) -> DataFrame:
    """Adds to every template the branch that its shape takes at this level of its host's tree."""
    tree = tree.withColumn("segment", F.coalesce(F.get("segments", F.lit(level - 1)), F.lit("")))
    branches = tree.groupBy("host", "template", "segment").agg(
        F.sum("known").alias("n"), F.sum("blocked").alias("b"))
    parents = branches.groupBy("host", "template").agg(F.sum("n").alias("all_n"), F.sum("b").alias("all_b"))
    # The siblings' share with one imagined url of either kind, so that no share is certain.
    rest_n, rest_b = F.col("all_n") - F.col("n") + 2, F.col("all_b") - F.col("b") + 1
    pooled = (F.col("all_b") + 1) / (F.col("all_n") + 2)
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.greatest("n", F.lit(1)) + 1 / rest_n))
    differs = (F.col("n") > 0) & (F.abs(F.col("b") / F.greatest("n", F.lit(1)) - rest_b / rest_n) > MERGE_Z * error)
    named = branches.join(parents, ["host", "template"]).select(
        "host", "template", "segment", F.when(differs, F.col("segment")).otherwise("*").alias("branch"))
    return (tree.join(named, ["host", "template", "segment"])
            .withColumn("template", F.concat_ws("/", "template", "branch")).drop("segment", "branch"))


def _deepened(tree: DataFrame) -> DataFrame:
    """Lets templates of ``DEPTH`` segments grow while urls with different labels share one and have further segments."""
    level, done = DEPTH + 1, tree.where("false")
    while True:
        mixed = (tree.groupBy("host", "template")
                 .agg(F.sum("blocked").alias("b"), F.sum("known").alias("n"), F.max(F.size("segments")).alias("deepest"))
                 .where((F.col("b") > 0) & (F.col("b") < F.col("n")) & (F.col("deepest") >= level))
                 .select("host", "template"))
        if mixed.isEmpty():
            return done.unionByName(tree)
        done = done.unionByName(tree.join(mixed, ["host", "template"], "left_anti"))
        tree = stored(_grown(tree.join(mixed, ["host", "template"], "left_semi"), level), "url-templates")
        level += 1


def _templates(shapes: DataFrame) -> DataFrame:
    """Adds each shape's template: the path of branches that it follows down its host's tree."""
    tree = shapes.withColumn("template", F.lit(""))
    for level in range(1, DEPTH + 1):
        tree = _grown(tree, level)
    return _deepened(stored(tree, "url-templates")).withColumn("template", F.regexp_replace("template", "/+$", ""))


def judge_urls(pages: DataFrame, url: str = "url", rules: Sequence[tuple[str, str]] = DEFAULT_RULES) -> DataFrame:
    """Adds host, path, rule, verdict, template and blocked_share to every row.

    Columns of those names in the input are replaced. ``template`` and
    ``blocked_share`` are those of the learned method, also where a rule decides.
    """
    added = ("host", "path", "rule", "verdict", "template", "blocked_share")
    judged = (pages.drop(*[c for c in added if c != url])
              .withColumns({"_host": host_of(F.col(url)), "_path": path_of(F.col(url))})
              .withColumn("_rule", rule_of(F.col("_host"), F.col("_path"), rules))
              .withColumn("_segments", F.transform(
                  F.split(F.regexp_replace("_path", "^/+|/+$", ""), "/+"),
                  lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s))))
    shapes = stored(judged.groupBy(F.col("_host").alias("host"), F.col("_segments").alias("segments")).agg(
        F.count("_rule").alias("known"), F.count_if(F.col("_rule.verdict") == "block").alias("blocked")), "url-shapes")
    tree = _templates(shapes)
    everywhere = shapes.agg((F.sum("blocked") + 1).alias("b"), (F.sum("known") + 2).alias("n"))
    prior = everywhere.select((F.col("b") / F.col("n")).alias("prior"))
    # A host without labels has one wildcard branch; there the path's own shape over all hosts speaks.
    paths = _deepened(stored(
        shapes.groupBy("segments").agg(F.sum("blocked").alias("blocked"), F.sum("known").alias("known"))
        .withColumns({"host": F.lit(""), "template": F.array_join(F.slice("segments", 1, DEPTH), "/")}), "url-paths"))
    by_start = (paths.groupBy("template").agg(F.sum("blocked").alias("b"), F.sum("known").alias("n"))
                .join(F.broadcast(prior)).select("template", _share(F.col("b"), F.col("n"), F.col("prior")).alias("broader")))
    by_path = paths.join(by_start, "template").select("segments", "broader")
    by_template = tree.groupBy("host", "template").agg(F.sum("blocked").alias("b"), F.sum("known").alias("n"))
    shares = (tree.join(by_path, "segments").join(by_template, ["host", "template"])
              .select(F.col("host").alias("_host"), F.col("segments").alias("_segments"), "template",
                      _share(F.col("b"), F.col("n"), F.col("broader")).alias("blocked_share")))
    learned = F.when(F.col("blocked_share") >= 0.5, "block").otherwise("allow")
    return judged.join(shares, ["_host", "_segments"], "left").select(
        *[F.col(f"`{c}`") for c in pages.columns if c == url or c not in added],
        F.col("_host").alias("host"), F.col("_path").alias("path"), F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", learned).alias("verdict"), "template", "blocked_share")


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allows or blocks the url of every page."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).drop("url")
