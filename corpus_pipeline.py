"""From raw documents to a token corpus, one stage after the other.

Toxic documents go, one document of each near-duplicate group stays, passages
that occur earlier are cut, the sources are mixed to target weights, and what is
left is encoded. Every stage's result is written before the next one starts, so
a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.bpe import round_trip
from tradewind.llm.mixture import mix_documents
from tradewind.llm.near_duplicates import near_duplicates
from tradewind.llm.repeated_passages import drop_repeated_passages
from tradewind.llm.storage import stored
from tradewind.llm.toxicity import toxicity, train_on

# Part of the tokens that the mixture may use; with less than all of them, overweight sources give way.
MIXTURE_SHARE = 0.9


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps documents that a classifier trained on the labelled ones scores below one half.

    Without documents of both labels nothing can be learnt, and all documents stay.
    """
    model = train_on(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return docs.where(toxicity("text", model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps the document with the least id of each group, and one of rows repeated with the same id.

    Rows without an id can't be named in a decision and stay.
    """
    dropped = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])
    return named.unionByName(docs.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cuts passages that occur earlier; documents stay, with their new length."""
    cut = drop_repeated_passages(docs)
    return cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long"))
                          .otherwise(F.col("n_chars"))).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Takes each source's share of the token budget. After deduplication nothing is repeated: one epoch at most."""
    return mix_documents(docs, share=MIXTURE_SHARE, max_epochs=1).where("epochs > 0").select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Adds token ids, their number, and whether decoding them gives back the text."""
    coded = docs.drop("token_ids", "lossless").select("*", round_trip("text").alias("_coded")).select("*", "_coded.*")
    return coded.drop("_coded").withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mixture", mix_sources),
    ("token_ids", encode_documents),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to the documents table of a folder."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), f"pipeline-{name}")
    return docs
