"""Questions that parts of a corpus ask about the whole corpus.

Some operators need, for each of billions of word runs, one answer from all
documents, such as whether the run also occurs elsewhere. One row per run would
cost far more than the text. Here the documents are dealt into chunks, each chunk
sends its distinct runs as packed integers, one row for every bucket of hashes,
and each bucket's task answers all chunks at once. A run in a third of all
documents is sent once by each chunk, so no task grows with how often it occurs.

Chunks are ranges of document ids with about the same number of bytes: a smaller chunk
number means earlier documents.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 6 << 20
RANGES = 8  # ranges of ids for each chunk
NO_ID = -(1 << 63)


def in_chunks(docs: DataFrame, doc_id: str, text: str) -> tuple[DataFrame, int, np.ndarray]:
    """Adds ``_chunk`` to every row; returns also the number of chunks and the first id of each but the first.

    Rows with the same id share a chunk; rows without an id come first.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    count = max(parts, math.ceil(size / CHUNK_BYTES))
    # Short ranges of ids, put together until a chunk has its share of the bytes.
    ids = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("id"),
                      F.coalesce(F.octet_length(text), F.lit(0)).alias("bytes"))
    ranges = (ids.repartitionByRange(count * RANGES, "id").groupBy(F.spark_partition_id().alias("part"))
              .agg(F.min("id").alias("id"), F.sum("bytes").alias("bytes")).select("id", "bytes").collect())
    cuts, held = [], 0
    for r in sorted(ranges):
        if held and held + r.bytes > 1.05 * size / count:
            cuts.append(r.id)
            held = 0
        held += r.bytes
    count, cuts = len(cuts) + 1, np.array(cuts, np.int64)

    @F.arrow_udf("int")
    def chunk_of(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, keys.to_numpy(zero_copy_only=False), side="right").astype(np.int32))

    return docs.withColumn("_chunk", chunk_of(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)))), count, cuts


def bucket_bounds(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket begins in sorted hashes, and their end."""
    limits = (np.arange(1, buckets, dtype=np.float64) * (2.0 ** 64 / buckets)).astype(np.uint64)
    return np.concatenate(([0], np.searchsorted(hashes, limits), [len(hashes)]))
