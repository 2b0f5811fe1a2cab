"""Near-duplicate document clustering with MinHash LSH.

1. Documents with identical shingle sets are linked to the one with the smallest id, and only that
   one is processed further.
2. Signatures are split into bands, and documents that match in a band share a bucket.
3. Each member is compared with its bucket's leader (smallest id), which is linear in bucket size.
4. Buckets that are still oversized are pruned of members that provably cannot gain an edge, and the
   rest are compared with a new leader. This is also linear, and repeats while it halves the work.
5. Remaining oversized buckets are split by rare shingles and compared with new leaders once more.
6. If a bucket still spans several components, members outside the largest one are compared with all
   its members. No edge within a bucket is missed, and redundant comparisons are skipped.

Comparisons run in tiles of bounded size: first on signatures, then on the full shingle sets.
"""

import math
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialbook.llm.crowds import split_crowds, thin_out
from dialbook.llm.documents import (
    KEY,
    KEY_SCHEMA,
    join_narrow_table,
    get_key_arrays,
    select_texts,
    drop_flagged_docs,
)
from dialbook.llm.minhash import MinHash
from dialbook.llm.stars import star_components
from dialbook.llm.tasks import map_slices, slices
from dialbook.operators.dedup import keep_first
from dialbook.operators.sizing import get_shuffle_partitions
from dialbook.scratch import materialize, scratch_scope

# Approximate text size on each side of a tile. A fixed overhead is added per document, which also
# bounds the number of short documents in a tile.
TILE_BYTES = 2 << 20
_DOCUMENT_OVERHEAD_BYTES = 8 << 10

# Pruning a bucket costs about as much as replicating its texts to this many tiles on each side.
_LARGE_BUCKET_BLOCKS = 4

_LINKS_PER_BATCH = 10_000
_SIGNATURES_SCHEMA = f"{KEY_SCHEMA}, weight bigint, n_shingles bigint, fingerprint binary, signature binary"


def group_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash``.

    Texts are split on ASCII whitespace, and A to Z are lowercased. A text shorter than a shingle
    counts as one shingle. ``component_id`` is the smallest ``doc_id`` in the connected component,
    and that document is marked ``kept``. The similarity threshold is inclusive.

    A null or blank text has no shingles and matches nothing. A row with a null id also matches
    nothing, and is kept. Rows that share an id count as one document with several texts. Texts are
    never truncated, empty input returns no rows, and other columns are ignored.
    """

    def compute_signatures(batch: pa.RecordBatch) -> dict:
        weight = pc.add(pc.binary_length(batch["text"]), _DOCUMENT_OVERHEAD_BYTES)
        return {
            **get_key_arrays(batch),
            "weight": weight,
            **minhash.sign(batch["text"]),
        }

    with scratch_scope(docs.sparkSession) as materialize_result:
        signatures = materialize(
            map_slices(select_texts(docs), compute_signatures, _SIGNATURES_SCHEMA)
        )
        eligible = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        exact_duplicates = materialize(_find_exact_duplicates(eligible))
        deduplicated = join_narrow_table(
            eligible, exact_duplicates.select(*KEY), KEY, "anti"
        )
        members = materialize(_bucket_members(deduplicated, minhash))
        profiles = materialize(_build_profiles(docs, deduplicated, members))

        leader_edges = _verify_candidates(
            _assign_tiles_by_leader(members, tile_bytes), profiles, minhash
        )
        components = star_components(
            leader_edges.union(exact_duplicates.select("doc_id", "original"))
        )
        components = _complete_components(
            components, members, profiles, minhash, tile_bytes
        )

        grouped = _with_component(signatures.select(*KEY, "n_shingles"), components)
        output_exprs = "component AS component_id", "doc_id <=> component AS kept"
        return materialize_result(
            grouped.selectExpr("doc_id", "n_shingles", *output_exprs, "text_hash")
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the first document of each group, unchanged, keeping one row if its id is repeated."""
    groups = group_near_duplicates(docs, minhash)
    retained = drop_flagged_docs(docs, groups.filter("NOT kept"))
    id_counts = groups.filter("kept AND doc_id IS NOT NULL").groupBy("doc_id").count()
    duplicate_ids = materialize(id_counts.filter("count > 1").select("doc_id"))
    if duplicate_ids.isEmpty():
        return retained
    first_rows = keep_first(
        join_narrow_table(retained, duplicate_ids, ["doc_id"], "semi"),
        ["doc_id"],
        ["text"],
    )
    return (
        join_narrow_table(retained, duplicate_ids, ["doc_id"], "anti")
        .unionByName(first_rows)
        .to(retained.schema)
    )


def _find_exact_duplicates(signatures: DataFrame) -> DataFrame:
    """Return the documents with the same shingle set as an ``original`` that has a smaller id."""
    fingerprints = signatures.select("fingerprint", *KEY)
    duplicate_groups = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("original"), F.max("doc_id").alias("last")
    )
    duplicate_groups = materialize(
        duplicate_groups.filter("original < last").drop("last")
    )
    duplicates = join_narrow_table(
        fingerprints, duplicate_groups, ["fingerprint"], "inner"
    ).filter("doc_id <> original")
    return duplicates.drop("fingerprint")


def _bucket_members(signatures: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the members of each multi-document bucket, with its smallest id as ``leader``."""
    band_bytes = 4 * minhash.rows
    bucket_keys = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
        )
        for band in range(minhash.bands)
    ]
    bands = signatures.select(
        "doc_id", "weight", F.posexplode(F.array(*bucket_keys)).alias("band", "bucket")
    )
    id_ranges = bands.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    shared_buckets = materialize(id_ranges.filter("leader < last").drop("last"))
    return join_narrow_table(bands, shared_buckets, ["bucket"], "inner").distinct()


def _build_profiles(
    docs: DataFrame, signatures: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the text and signature of each document that shares a bucket with another."""
    member_ids = materialize(members.select("doc_id").distinct())
    member_signatures = join_narrow_table(
        signatures.select(*KEY, "signature"), member_ids, ["doc_id"], "semi"
    )
    texts = join_narrow_table(select_texts(docs), member_ids, ["doc_id"], "semi")
    profiles = texts.dropDuplicates(KEY).join(
        member_signatures.dropDuplicates(KEY), list(KEY)
    )
    return profiles.drop("text_hash")


def _complete_components(
    components: DataFrame,
    members: DataFrame,
    profiles: DataFrame,
    minhash: MinHash,
    tile_bytes: int,
) -> DataFrame:
    """Return the components after adding all edges between non-leader bucket members."""

    def merge_components(current: DataFrame, tile_assignments: DataFrame) -> DataFrame:
        edges = materialize(_verify_candidates(tile_assignments, profiles, minhash))
        return current if edges.isEmpty() else star_components(current.union(edges))

    num_tiles, was_split = math.inf, False
    while True:
        # Leaders have already been compared with every member of their bucket.
        non_leaders = materialize(
            _with_component(members.filter("doc_id <> leader"), components)
        )
        unresolved_buckets = materialize(
            _find_multi_component_buckets(non_leaders, tile_bytes)
        )
        large_buckets = unresolved_buckets.filter(
            F.col("probe_blocks") > _LARGE_BUCKET_BLOCKS
        )
        prev_num_tiles = num_tiles
        num_tiles = large_buckets.selectExpr(
            "sum(probe_blocks * target_blocks)"
        ).first()[0]
        if not num_tiles or was_split:
            return merge_components(
                components, _assign_tiles_by_bucket(non_leaders, unresolved_buckets)
            )
        large_buckets = materialize(large_buckets.select("bucket"))
        large_bucket_members = join_narrow_table(
            non_leaders, large_buckets, ["bucket"], "semi"
        )
        if num_tiles <= prev_num_tiles / 2:
            candidates = thin_out(large_bucket_members, profiles, minhash)
        else:
            candidates = split_crowds(
                large_bucket_members, profiles, minhash, tile_bytes
            )
            was_split = True
        components = merge_components(
            components, _assign_tiles_by_leader(candidates, tile_bytes)
        )
        other_members = join_narrow_table(members, large_buckets, ["bucket"], "anti")
        members = materialize(other_members.unionByName(candidates))


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = join_narrow_table(
        rows, components.toDF("doc_id", "component"), ["doc_id"], "left"
    )
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _assign_tiles_by_leader(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Assign tiles that each compare a leader with a block of its bucket members from any band."""
    pairs = members.filter("doc_id <> leader").select("leader", "doc_id", "weight")
    pairs = materialize(pairs.distinct())
    leaders = materialize(
        pairs.groupBy("leader").agg(_block_count(F.sum("weight"), tile_bytes, "blocks"))
    )
    targets = join_narrow_table(pairs, leaders, ["leader"], "inner").select(
        "leader",
        "doc_id",
        _assign_block("blocks").alias("block"),
        F.lit(False).alias("probes"),
    )
    probes = leaders.select("leader", "leader", _explode_blocks("blocks"), F.lit(True))
    return targets.union(probes).selectExpr(
        "xxhash64(leader, block) AS tile",
        "doc_id",
        "doc_id AS component",
        "0 AS band",
        "probes",
    )


def _find_multi_component_buckets(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Return multi-component buckets with their ``largest`` component and block counts per side."""
    component_weights = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    buckets = component_weights.groupBy("bucket").agg(
        F.max(F.struct("weight", "component"))["component"].alias("largest"),
        _block_count(F.sum("weight") - F.max("weight"), tile_bytes, "probe_blocks"),
        _block_count(F.sum("weight"), tile_bytes, "target_blocks"),
    )
    return buckets.filter("probe_blocks > 0")


def _assign_tiles_by_bucket(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Assign tiles comparing members outside a bucket's largest component with all its members."""
    members = join_narrow_table(members, buckets, ["bucket"], "inner")
    probes = (
        members.filter("component <> largest")
        .withColumns(
            {"probes": F.lit(True), "probe_block": _assign_block("probe_blocks")}
        )
        .withColumn("target_block", _explode_blocks("target_blocks"))
    )
    targets = members.withColumns(
        {"probes": F.lit(False), "target_block": _assign_block("target_blocks")}
    ).withColumn("probe_block", _explode_blocks("probe_blocks"))
    tile = F.xxhash64("bucket", "probe_block", "target_block").alias("tile")
    return probes.unionByName(targets).select(
        tile, "doc_id", "component", "band", "probes"
    )


def _block_count(weight: Column, tile_bytes: int, name: str) -> Column:
    return F.ceil(weight / tile_bytes).alias(name)


def _assign_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), block_count_col)


def _explode_blocks(block_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(block_count_col) - 1))


def _verify_candidates(
    tile_assignments: DataFrame, profiles: DataFrame, minhash: MinHash
) -> DataFrame:
    """Compare the candidate pairs in each tile and return the verified edges."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in slices(batches) for row in batch.to_pylist())
        tiles = (list(tile) for _, tile in groupby(rows, itemgetter("tile")))
        edges = (
            edge
            for tile in tiles
            for edge in minhash.links(
                [row for row in tile if row["probes"]],
                [row for row in tile if not row["probes"]],
            )
        )
        while chunk := list(islice(edges, _LINKS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), names=["a", "b"])

    num_partitions = get_shuffle_partitions(tile_assignments.sparkSession)
    # Size estimates ignore the rows added by explode, so hint a merge join to prevent a broadcast.
    tiled = (
        tile_assignments.hint("merge")
        .join(profiles, "doc_id")
        .repartition(num_partitions, "tile")
    )
    return tiled.sortWithinPartitions("tile").mapInArrow(
        compare_tiles, "a bigint, b bigint"
    )
