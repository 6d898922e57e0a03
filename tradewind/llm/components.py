"""Connected components of a graph held in a DataFrame.

Alternates two steps until every component is a star around its least node:
link each node's greater neighbours to the least node around it, then its lesser
neighbours. Each round shortens chains by about half; neither a neighbourhood nor
the graph is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.llm.storage import stored


def _is_star(links: DataFrame) -> bool:
    """Whether every linked node points to one node that itself points nowhere."""
    ends = links.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("to", F.lit(0), F.lit(1)))
    per_node = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return per_node.where("up > 1 or (up = 1 and down = 1)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it is linked with, for every node but those least ones.

    ``edges`` has two columns of ids; direction, repeats, self-links and nulls don't matter.
    """
    a, b = edges.columns
    links = stored(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
                   .where(f"`{a}` <> `{b}`").distinct(), "components")
    while not _is_star(links):
        around = links.union(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = around.groupBy("node").agg(F.least("node", F.min("to")).alias("least"))
        upper = (around.join(least, "node").where("to > node")
                 .select(F.col("to").alias("node"), F.col("least").alias("to")).distinct())
        least = upper.groupBy("node").agg(F.min("to").alias("least"))
        links = stored(upper.join(least, "node")
                       .select(F.explode(F.array(F.struct("node", F.col("least").alias("to")),
                                                 F.struct(F.col("to").alias("node"), F.col("least").alias("to")))).alias("e"))
                       .select("e.*").where("node <> to").distinct(), "components")
    return links.select("node", F.col("to").alias("component"))
