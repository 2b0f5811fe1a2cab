"""Set similarity search with MinHash and LSH banding (Broder 1997; Indyk and Motwani 1998)."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialbook.operators.joins import skew_safe_join, many_to_many_join
from dialbook.operators.sizing import (
    materialize_unless_broadcastable,
    get_shuffle_partitions,
    repartition_small_input,
)
from dialbook.scratch import materialize, scratch_scope

_BITS_PER_TOKEN = 6
_MEMBERS_PER_TASK = 1_000_000
_MEMBERS_PER_PART = 1_000
_SAMPLES_PER_SPLIT = 10


def find_similar_pairs(
    items: DataFrame, threshold: float, recall: float = 0.98, band_width: int = 6
) -> DataFrame:
    """Return item pairs ``a < b`` in the same block with Jaccard ``similarity >= threshold``.

    ``items`` must have ``id``, ``block`` and a non-empty array of distinct ``tokens``. Every
    returned pair is verified exactly. A pair at the threshold is found with probability
    ``recall``, more similar pairs with higher probability, and identical sets always. A larger
    ``band_width`` produces fewer false positive candidates but requires more bands.

    Identical sets are deduplicated before the search, so duplicates add no cost until their pairs
    are expanded in the output.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie strictly between 0 and 1")
    items = items.select("id", "block", F.sort_array("tokens").alias("tokens"))
    items = items.dropna(subset=["id", "block"])
    bands = math.ceil(math.log(1 - recall) / math.log1p(-(threshold**band_width)))
    sets = items.groupBy("block", "tokens").agg(
        F.min("id").alias("id"), F.count("*").alias("n")
    )
    with scratch_scope(items.sparkSession) as keep:
        sets = materialize(sets.withColumn("set", F.monotonically_increasing_id()))
        duplicate_sets = materialize_unless_broadcastable(
            sets.filter("n > 1").select("block", "tokens", "set")
        )
        matches = _verified(
            _candidates(sets, threshold, bands, band_width), sets, threshold
        )
        matches = keep(matches.union(duplicate_sets.select("set", "set", F.lit(1.0))))
        duplicate_items = skew_safe_join(
            items, duplicate_sets, ["block", "tokens"], "inner"
        )
        set_items = keep(
            duplicate_items.select("set", "id").union(
                sets.filter("n = 1").select("set", "id")
            )
        )
    for side in "ab":
        matches = many_to_many_join(
            matches, set_items.toDF(f"set_{side}", side), [f"set_{side}"]
        )
    return matches.filter("set_a <> set_b OR a < b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b", "similarity"
    )


def _candidates(
    sets: DataFrame, threshold: float, bands: int, band_width: int
) -> DataFrame:
    """Return the distinct pairs of sets that share an LSH bucket and may meet the threshold.

    Random collisions grow quadratically with block size, so they must be pruned within the join.
    Each set has a bitmap in which every token toggles one bit. The Hamming distance between two
    bitmaps is a lower bound on the number of differing tokens, which gives an upper bound on the
    similarity (Sandes et al. 2017).
    """
    num_sets, mean_size = sets.agg(F.count("*"), F.avg(F.size("tokens"))).first()
    word_names = [
        f"bits{n}" for n in range(math.ceil((mean_size or 1) * _BITS_PER_TOKEN / 64))
    ]
    hashes = F.transform("tokens", lambda token: F.xxhash64("block", token))
    band_keys = _band_keys(hashes, bands, band_width)
    bitmap = _build_bitmap(hashes, len(word_names))
    word_cols = (bitmap[n].alias(word) for n, word in enumerate(word_names))
    signatures = repartition_small_input(sets).select(
        "set", F.size("tokens").alias("size"), *word_cols, band_keys.alias("keys")
    )
    bucket_members = (
        materialize(signatures).withColumn("bucket", F.explode("keys")).drop("keys")
    )
    num_partitions = max(
        get_shuffle_partitions(sets.sparkSession), num_sets * bands // _MEMBERS_PER_TASK
    )
    tiles = _assign_tiles(bucket_members).repartition(num_partitions, "tile")
    left, right = (
        tiles.toDF(*(f"{name}_{side}" for name in tiles.columns)) for side in "ab"
    )

    total_size = F.col("size_a") + F.col("size_b")
    hamming_distance = sum(
        F.expr(f"bit_count({word}_a ^ {word}_b)") for word in word_names
    )
    # Size estimates ignore the explode over bands, so force a sort-merge join to avoid a broadcast.
    return (
        left.join(right.hint("merge"), F.col("tile_a") == F.col("tile_b"))
        .filter("set_a < set_b AND side_a + side_b = 0")
        .filter(
            (total_size - hamming_distance) / (total_size + hamming_distance)
            >= threshold
        )
        .filter(
            F.least("size_a", "size_b") / F.greatest("size_a", "size_b") >= threshold
        )
        .select("set_a", "set_b")
        .distinct()
    )


def _assign_tiles(bucket_members: DataFrame) -> DataFrame:
    """Split skewed buckets into parts, and assign a ``tile`` join key to each part and part pair.

    Any two members of a bucket share exactly one tile in which their ``side`` values sum to 0.
    Both sides of the self-join can therefore reuse one shuffle, and only rows in skewed buckets
    are replicated.
    """
    sample = bucket_members.select("bucket").sample(
        _SAMPLES_PER_SPLIT / _MEMBERS_PER_PART, seed=0
    )
    part_counts = sample.groupBy("bucket").agg(
        F.ceil(F.count("*") / _SAMPLES_PER_SPLIT).alias("parts")
    )
    num_parts = F.coalesce("parts", F.lit(1))
    tile = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    return (
        skew_safe_join(
            bucket_members, materialize(part_counts.filter("parts > 1")), ["bucket"]
        )
        .withColumn("own", F.pmod(F.xxhash64("set"), num_parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_parts - 1)))
        .withColumns({"tile": tile, "side": F.expr("int(sign(own - other))")})
        .drop("bucket", "parts", "own", "other")
    )


def _verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    pairs = materialize(pairs)
    candidate_ids = pairs.select(
        F.explode(F.array("set_a", "set_b")).alias("set")
    ).distinct()
    sets = materialize(
        skew_safe_join(
            sets.select("set", "tokens"),
            materialize_unless_broadcastable(candidate_ids),
            ["set"],
            "semi",
        )
    )
    for side in "ab":
        tokens = sets.selectExpr(f"set AS set_{side}", f"tokens AS tokens_{side}")
        pairs = skew_safe_join(pairs, tokens, [f"set_{side}"], "inner")
    intersection_size = F.size(F.array_intersect("tokens_a", "tokens_b"))
    similarity = intersection_size / (
        F.size("tokens_a") + F.size("tokens_b") - intersection_size
    )
    scored_pairs = pairs.select("set_a", "set_b", similarity.alias("similarity"))
    return scored_pairs.filter(F.col("similarity") >= threshold)


def _band_keys(hashes: Column, bands: int, band_width: int) -> Column:
    """Compute one LSH key per band. NumPy is much faster than Spark's interpreted array functions."""
    multipliers = (
        np.random.default_rng(0).integers(2**64, size=(bands, band_width), dtype="u8")
        | 1
    )

    @F.arrow_udf("array<bigint>")
    def compute_band_keys(sets: pa.Array) -> pa.Array:
        values, offsets = _flatten_hash_sets(sets)
        keys = np.zeros((len(sets), bands), "u8")
        for (band, _), multiplier in np.ndenumerate(multipliers):
            keys[:, band] += np.minimum.reduceat(values * multiplier, offsets)
        return pa.ListArray.from_arrays(
            np.arange(len(sets) + 1) * bands, keys.view("i8").ravel()
        )

    return compute_band_keys(hashes)


def _build_bitmap(hashes: Column, num_words: int) -> Column:
    """Build a bitmap of ``num_words`` 64-bit words in which each hash toggles one bit."""

    @F.arrow_udf("array<bigint>")
    def compute_bitmaps(sets: pa.Array) -> pa.Array:
        values, offsets = _flatten_hash_sets(sets)
        word_indices = values // 64 % num_words
        masks = np.uint64(1) << values % 64
        words = [
            np.bitwise_xor.reduceat(masks * (word_indices == n), offsets)
            for n in range(num_words)
        ]
        bitmaps = np.column_stack(words).view("i8")
        return pa.ListArray.from_arrays(
            np.arange(len(sets) + 1) * num_words, bitmaps.ravel()
        )

    return compute_bitmaps(hashes)


def _flatten_hash_sets(sets: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all hashes as a flat array, along with the start offset of each set."""
    offsets = sets.offsets.to_numpy()[:-1] - sets.offsets[0].as_py()
    return sets.flatten().to_numpy().view("u8"), offsets
