"""Pruning and splitting of oversized LSH buckets whose documents are not near duplicates.

Shared boilerplate, or two large groups whose similarity is just below the threshold, can fill a
bucket with documents that do not match. Comparing all pairs would be quadratic. However, documents
in different connected components can only overlap in shingles that occur in multiple components,
and those can be counted in linear time. A document with too few of them cannot gain an edge, so
pruning it does not change the result.

Short shingles recur by chance, so many documents pass that count filter. Prefix filtering handles
these: a matching pair's overlap consists of its rarest shared shingle plus more frequent ones, so
only a few shingles per document can be that rarest one. Re-bucketing on those shingles splits the
buckets, again without losing an edge (Xiao, Wang, Lin and Yu, WWW 2008).

Shingles are counted per bucket cluster (the ``crowd`` column): a set of buckets connected by
shared members.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialbook.llm.documents import KEY, KEY_SCHEMA, join_narrow_table, select_texts
from dialbook.llm.minhash import MinHash
from dialbook.llm.stars import star_components
from dialbook.llm.tasks import map_slices
from dialbook.scratch import materialize

_SHINGLE_SETS_SCHEMA = (
    f"{KEY_SCHEMA}, crowd bigint, component bigint, size bigint, shingles array<bigint>"
)


def thin_out(members: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Filter ``members`` to those that could match another component in their bucket.

    ``members`` has ``bucket``, ``leader``, ``doc_id`` and ``component`` columns; ``texts`` maps
    each id to its ``text``. Every bucket is assigned a new leader. It is chosen by hash, so it
    tends to come from the bucket's largest group regardless of id order.
    """
    shared_shingles = _find_shared_shingles(
        _assign_bucket_clusters(members), texts, minhash
    )
    overlaps = shared_shingles.groupBy(*KEY, "size").agg(F.count("*").alias("overlap"))
    size_bounds = (
        _with_max_partner_size(overlaps, minhash)
        .groupBy("doc_id")
        .agg(
            F.min("size").alias("size"),
            F.max("largest_partner").alias("largest_partner"),
        )
    )
    candidates = _filter_by_size_bounds(
        join_narrow_table(members, materialize(size_bounds), ["doc_id"], "inner")
    )
    candidates = candidates.select(members.drop("leader", "component").columns)
    return _assign_bucket_leaders(candidates, F.xxhash64("bucket", "doc_id"))


def split_crowds(
    members: DataFrame, texts: DataFrame, minhash: MinHash, tile_bytes: int
) -> DataFrame:
    """Re-bucket ``members`` by their rare shingles in each cluster where that is cheaper.

    ``members`` is as for :func:`thin_out`, plus ``weight`` (in bytes) and ``band``. Matching
    documents from different components that shared a bucket still share one. Each bucket's new
    leader is the member with the highest ``largest_partner``, which matches every document that
    can match on the shared boilerplate alone.
    """
    clusters = _assign_bucket_clusters(members)
    frequency_window = Window.partitionBy(*KEY).orderBy(F.desc("holders"), "shingle")
    overlaps = _find_shared_shingles(clusters, texts, minhash).select(
        F.col("shingle").alias("bucket"),
        "doc_id",
        "size",
        F.row_number().over(frequency_window).cast("bigint").alias("overlap"),
    )
    by_band = join_narrow_table(
        members.drop("leader", "component"), clusters, ["doc_id"], "inner"
    )
    docs = materialize(
        by_band.groupBy(clusters.columns).agg(F.max("weight").alias("weight"))
    )
    candidates = _filter_by_size_bounds(
        materialize(_with_max_partner_size(overlaps, minhash))
    )
    # Use band 0 so that no pair is skipped as already compared in an earlier band.
    by_shingle = join_narrow_table(candidates, docs, ["doc_id"], "inner").withColumn(
        "band", F.lit(0)
    )
    selected = _choose_cheaper_buckets(by_band, by_shingle, tile_bytes)
    with_leaders = _assign_bucket_leaders(
        selected, F.struct(-F.col("largest_partner"), F.xxhash64("doc_id"))
    )
    return with_leaders.select(members.drop("component").columns)


def _assign_bucket_clusters(members: DataFrame) -> DataFrame:
    """Return one row per document with its ``component`` and bucket cluster id (``crowd``)."""
    clusters = star_components(members.select("doc_id", "leader")).toDF(
        "doc_id", "crowd"
    )
    docs = join_narrow_table(
        members.select("doc_id", "component").distinct(), clusters, ["doc_id"], "left"
    )
    return materialize(docs.withColumn("crowd", F.coalesce("crowd", "doc_id")))


def _find_shared_shingles(
    clusters: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return each document's shingles that also occur in another component of its cluster.

    Each row has the ``shingle``, the ``size`` of the document's shingle set, and the shingle's
    document frequency within the cluster (``holders``).
    """

    def compute_shingles(batch: pa.RecordBatch) -> dict:
        hash_sets = [
            hashes.view(np.int64) for hashes in minhash.hashed_sets(batch["text"])
        ]
        id_columns = {name: batch[name] for name in (*KEY, "crowd", "component")}
        return {
            **id_columns,
            "size": [len(hashes) for hashes in hash_sets],
            "shingles": hash_sets,
        }

    clustered_texts = join_narrow_table(
        select_texts(texts), clusters, ["doc_id"], "inner"
    )
    shingle_sets = materialize(
        map_slices(clustered_texts, compute_shingles, _SHINGLE_SETS_SCHEMA)
    )
    doc_shingles = shingle_sets.select(
        "*", F.explode("shingles").alias("shingle")
    ).select(*KEY, "component", "size", F.xxhash64("crowd", "shingle").alias("shingle"))
    shingle_stats = doc_shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        (F.min("component") < F.max("component")).alias("shared"),
    )
    shared_shingles = materialize(shingle_stats.filter("shared").drop("shared"))
    return join_narrow_table(
        doc_shingles.drop("component"), shared_shingles, ["shingle"], "inner"
    )


def _with_max_partner_size(overlaps: DataFrame, minhash: MinHash) -> DataFrame:
    """Replace the ``overlap`` upper bound with ``largest_partner``, the largest matchable set size.

    Rows whose overlap is too small for their ``size`` to match any set are dropped.
    """
    overlap = F.col("overlap")
    size = F.col("size")
    percent = minhash.min_percent
    # The Jaccard threshold requires 100 * overlap >= percent * (size + partner size - overlap).
    max_partner_size = F.floor((100 + percent) * overlap / percent) - size
    eligible = overlaps.filter(100 * overlap >= percent * size)
    return eligible.withColumn("largest_partner", max_partner_size).drop("overlap")


def _filter_by_size_bounds(members: DataFrame) -> DataFrame:
    """Apply a length filter using each bucket's minimum set size and maximum partner size."""
    bucket_bounds = members.groupBy("bucket").agg(
        F.min("size").alias("smallest"),
        F.max("largest_partner").alias("largest_wanted"),
    )
    return (
        join_narrow_table(members, materialize(bucket_bounds), ["bucket"], "inner")
        .filter("smallest <= largest_partner AND size <= largest_wanted")
        .drop("smallest", "largest_wanted")
    )


def _choose_cheaper_buckets(
    by_band: DataFrame, by_shingle: DataFrame, tile_bytes: int
) -> DataFrame:
    """Select band or shingle buckets per cluster, whichever replicates less text across tiles."""
    combined = materialize(
        by_band.withColumn("split", F.lit(False)).unionByName(
            by_shingle.withColumn("split", F.lit(True)), allowMissingColumns=True
        )
    )
    probe_bytes = F.sum("weight") - F.max("weight")
    copied_bytes = F.when(
        probe_bytes > 0, F.sum("weight") * (1 + 2 * probe_bytes / tile_bytes)
    ).otherwise(0)
    split_decisions = (
        combined.groupBy("crowd", "split", "bucket", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("crowd", "split", "bucket")
        .agg(copied_bytes.alias("copied"))
        .groupBy("crowd")
        .agg(F.expr("sum(if(split, copied, -copied)) < 0").alias("split"))
    )
    return join_narrow_table(
        combined, materialize(split_decisions), ["crowd", "split"], "semi"
    )


def _assign_bucket_leaders(members: DataFrame, order_by: Column) -> DataFrame:
    members = materialize(members)
    leaders = members.groupBy("bucket").agg(
        F.min_by("doc_id", order_by).alias("leader")
    )
    return join_narrow_table(members, materialize(leaders), ["bucket"], "inner")
