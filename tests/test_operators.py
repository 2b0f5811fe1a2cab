import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from dialbook.operators import linkage, mutations, reshape, similarity
from dialbook.operators.components import connected_components
from dialbook.operators.dedup import keep_first, keep_last
from dialbook.operators.filters import split_rejects
from dialbook.operators.joins import skew_safe_join, many_to_many_join, lookup
from dialbook.operators.ordering import SplitWindow, add_row_numbers
from dialbook.operators.similarity import find_similar_pairs
from dialbook.operators.sizing import ensure_parquet_backed, repartition_small_input
from dialbook.scratch import materialize
from tests.helpers import (
    to_multiset,
    create_df,
    get_largest_partition_share,
    get_physical_plan,
    records,
    session_settings,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with 50% key 0 and 25% null keys; ``id`` is unique and unordered."""
    return spark.range(0, 20_000, numPartitions=3).selectExpr(
        "xxhash64(id) AS id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN id % 997 END AS key",
        "nullif(id % 5, 0) AS value",
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_skew_safe_join_matches_native_join(spark, without_broadcasts, skewed, how):
    right_df = spark.range(600).selectExpr("int(id % 500) AS key", "id AS extra")
    joined_df = skew_safe_join(skewed, right_df, ["key"], how)
    assert to_multiset(joined_df) == to_multiset(
        skewed.join(right_df, "key", how).select(*joined_df.columns)
    )


def test_skew_safe_join_distributes_hot_keys_and_nulls(
    spark, without_broadcasts, skewed
):
    right_df = spark.range(1000).selectExpr("id AS key", "id AS extra")
    assert get_largest_partition_share(skewed.join(right_df, "key", "left")) > 0.5
    assert get_largest_partition_share(skew_safe_join(skewed, right_df, ["key"])) < 0.25


def test_many_to_many_join_matches_native_join_and_distributes_hot_key(
    spark, without_broadcasts
):
    left_df = spark.range(400).selectExpr(
        "if(id < 300, 0, nullif(id % 30, 7)) AS key", "id AS a"
    )
    right_df = spark.range(300).selectExpr(
        "if(id < 200, 0, nullif(id % 40, 7)) AS key", "id AS b"
    )
    joined_df = many_to_many_join(left_df, right_df, ["key"], tile_rows=25)
    assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "key"))
    assert get_largest_partition_share(joined_df) < 0.3


def test_many_to_many_join_detects_hot_key_when_right_covers_left(
    spark, without_broadcasts
):
    right_df = spark.range(400).selectExpr(
        "if(id < 300, 0, nullif(id % 30, 7)) AS key", "id AS b"
    )
    left_df = right_df.filter("b % 3 > 0").withColumnRenamed("b", "a")
    joined_df = many_to_many_join(
        left_df, right_df, ["key"], tile_rows=25, right_covers_left=True
    )
    assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "key"))
    assert get_largest_partition_share(joined_df) < 0.3


def test_lookup_matches_exactly_and_keeps_unmatched_rows(spark):
    df = create_df(spark, "name string", [("Perú",), ("Peru",), (None,), ("NA",)])
    lookup_df = create_df(
        spark, "id bigint, n string", [(2, "Perú"), (1, "Perú"), (3, None), (4, "NA")]
    )
    unmatched = [("Peru", None), (None, None), ("NA", None)]
    assert to_multiset(lookup(df, lookup_df, {"name": "n"}, "id")) == to_multiset(
        [("Perú", 1), *unmatched]
    )
    all_matches_df = lookup(df, lookup_df, {"name": "n"}, "id", all_matches=True)
    assert to_multiset(all_matches_df) == to_multiset(
        [("Perú", 1), ("Perú", 2), *unmatched]
    )


def test_add_row_numbers_is_ordered_across_partitions(without_broadcasts, skewed):
    numbered_df = add_row_numbers(skewed.fillna(-1), ["key", "id"], "n", start=2**40)
    sorted_rows = sorted(records(numbered_df), key=lambda row: (row["key"], row["id"]))
    assert [row["n"] for row in sorted_rows] == list(range(2**40, 2**40 + 20_000))
    assert get_largest_partition_share(numbered_df) < 0.3


def test_split_window_matches_native_window_and_distributes_hot_keys(
    without_broadcasts, skewed
):
    value = F.col("value")
    window = Window.partitionBy("key").orderBy("id")
    split_window = (
        SplitWindow.over(skewed, ["key"], "id").lag(value, "a").lead(value, "b")
    )
    split_window = (
        split_window.running_sum(F.col("a"), "c")
        .running_min(F.col("id"), "d")
        .row_number("e")
    )
    native_df = skewed.select(
        "*", F.lag(value).over(window).alias("a"), F.lead(value).over(window)
    )
    running_exprs = F.sum(F.zeroifnull("a")), F.min("id"), F.row_number()
    assert to_multiset(split_window.result()) == to_multiset(
        native_df.select("*", *(expr.over(window) for expr in running_exprs))
    )
    assert get_largest_partition_share(split_window.result().filter("e > 0")) < 0.35


def test_hot_key_detection_does_not_recompute_shuffle(spark, skewed):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    shuffled_df = skewed.mapInArrow(count_rows, skewed.schema).distinct()
    split_window = SplitWindow.over(shuffled_df, ["key"], "id").row_number("n")
    assert split_window.sliced is not None
    assert len(records(split_window.result())) == rows_read.value == 20_000


def test_deduplication_keeps_all_columns_from_same_row(spark):
    df = create_df(
        spark,
        "v string, k bigint, n bigint",
        [("x", 1, 2), (None, 1, 1), ("y", None, 3)],
    )
    assert to_multiset(keep_first(df, ["k"], ["n"])) == to_multiset(
        [(None, 1, 1), ("y", None, 3)]
    )
    assert to_multiset(keep_last(df, ["k"], ["n"])) == to_multiset(
        [("x", 1, 2), ("y", None, 3)]
    )


def test_split_rejects_uses_first_reason_and_treats_null_conditions_as_valid(spark):
    df = create_df(spark, "n bigint", [(1,), (5,), (50,), (None,)])
    valid_df, rejected_df = split_rejects(
        df, {"huge": F.col("n") > 9, "big": F.col("n") > 2}
    )
    assert (to_multiset(valid_df), to_multiset(rejected_df)) == (
        to_multiset([(1,), (None,)]),
        to_multiset([(5, "big"), (50, "huge")]),
    )


def test_unpivot_preserves_nulls_and_special_characters_in_column_names(spark):
    df = create_df(spark, "id bigint, a string, b bigint", [(1, None, 7)]).toDF(
        "id", "a.b c", "`"
    )
    id_cols, attribute_cols = reshape.split_columns(df, 1)

    def unpivot(columns):
        attribute_map = reshape.pack_attributes(
            {name: reshape.column(name) for name in columns}
        )
        return to_multiset(
            reshape.unpivot_attributes(
                df.withColumn("m", attribute_map), id_cols, "m", "n", "v"
            )
        )

    assert unpivot(attribute_cols) == to_multiset([(1, "a.b c", None), (1, "`", "7")])
    assert not unpivot([])


_VALUES_BY_KEY = st.dictionaries(st.integers(0, 5), st.sampled_from([None, "", "x"]))


@settings(max_examples=8, deadline=None, database=None)
@given(_VALUES_BY_KEY, _VALUES_BY_KEY)
def test_mutations_match_dict_semantics_and_are_idempotent(spark, existing, changes):
    target_df = create_df(spark, "k bigint, v string", existing.items()).withColumn(
        "kept", F.lit("old")
    )
    changes_df = create_df(spark, "k bigint, v string", changes.items())
    expected = [
        (k, v, "old" if k in existing else None)
        for k, v in (existing | changes).items()
    ]
    upserted_df = mutations.upsert(target_df, changes_df, ["k"])
    assert (
        to_multiset(upserted_df)
        == to_multiset(mutations.upsert(upserted_df, changes_df, ["k"]))
        == to_multiset(expected)
    )
    assert to_multiset(
        mutations.update_by_key(target_df, changes_df, ["k"])
    ) == to_multiset(r for r in expected if r[2])
    inserted_df = mutations.insert_if_absent(
        target_df, changes_df.union(changes_df), ["k"], ["v"]
    )
    assert to_multiset(inserted_df) == to_multiset(
        row[:2] for row in expected if not row[2]
    )


def test_upsert_and_join_with_small_input_do_not_shuffle_large_table(spark, capsys):
    large_df = materialize(
        spark.range(50_000).selectExpr("id AS k", "md5(string(id)) AS v", "1 AS w")
    )
    small_df = create_df(spark, "k bigint, v string", [(7, None), (-1, "new")])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        upserted_df = mutations.upsert(large_df, small_df, ["k"])
        joined_df = skew_safe_join(small_df, large_df.drop("v"), ["k"])
        upserted_df.explain()
        joined_df.explain()
        assert "Exchange hashpartitioning" not in capsys.readouterr().out
        assert to_multiset(upserted_df) == to_multiset(
            large_df.filter("k <> 7")
        ) + to_multiset([(7, None, 1), (-1, "new", None)])
        assert to_multiset(joined_df) == to_multiset([(7, None, 1), (-1, "new", None)])
        assert to_multiset(
            mutations.insert_if_absent(large_df, small_df, ["k"], ["v"])
        ) == to_multiset([(-1, "new")])


def test_surrogate_keys_start_at_one_for_empty_table(spark):
    df = create_df(spark, "n bigint", [(30,), (10,)])
    keyed_df = mutations.assign_surrogate_keys(
        create_df(spark, "id bigint", []), df, "id", ["n"]
    )
    assert to_multiset(keyed_df) == to_multiset([(10, 1), (30, 2)])


@pytest.mark.parametrize("megabytes_per_core", [10, 100])
def test_repartition_small_input_bounds_partition_size_as_input_grows(
    spark, megabytes_per_core
):
    megabytes = megabytes_per_core * spark.sparkContext.defaultParallelism
    eight_byte_rows_df = spark.range((megabytes << 20) // 8)
    df = repartition_small_input(
        spark.range(100_000, numPartitions=1), sized_like=eight_byte_rows_df
    )
    assert get_largest_partition_share(df) * megabytes <= 16


def test_repartition_small_input_shuffles_only_when_file_sizes_are_skewed(
    spark, tmp_path
):
    def append_files(num_files, rows_per_file):
        df = spark.range(num_files * rows_per_file, numPartitions=num_files).selectExpr(
            "xxhash64(id) n"
        )
        df.write.parquet(str(tmp_path), mode="append")
        return spark.read.parquet(str(tmp_path))

    cores = spark.sparkContext.defaultParallelism
    balanced_df = append_files(2 * cores, 20_000)
    assert "Exchange" not in get_physical_plan(
        repartition_small_input(balanced_df, keep_files=True)
    )
    skewed_df = append_files(1, 100_000 * cores)
    assert (
        get_largest_partition_share(repartition_small_input(skewed_df, keep_files=True))
        < 1.1 / cores
    )


def test_ensure_parquet_backed_materializes_all_but_direct_parquet_scans(
    spark, awkward, tmp_path
):
    parquet_df = spark.read.parquet(f"{awkward}/paises.parquet")
    assert ensure_parquet_backed(parquet_df) is parquet_df
    parquet_df.write.json(f"{tmp_path}/json")
    parquet_df.write.saveAsTable("countries_in_catalog", mode="overwrite")
    other_sources = (
        spark.read.json(f"{tmp_path}/json"),
        spark.table("countries_in_catalog"),
    )
    for df in (
        parquet_df.filter("id_pais > 1"),
        parquet_df.union(parquet_df),
        parquet_df.distinct(),
        *other_sources,
    ):
        materialized_df = ensure_parquet_backed(df)
        assert not set(materialized_df.inputFiles()) & set(df.inputFiles())
        assert to_multiset(materialized_df) == to_multiset(df)


def test_connected_components_resolves_long_chains_across_batches(
    spark, without_broadcasts
):
    rng = random.Random(0)
    nodes = rng.sample(range(10**6), 700)
    chain = nodes[:400]
    star = nodes[400:600]
    pairs = list(zip(nodes[600::2], nodes[601::2]))
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star), *pairs]
    components = {}
    for row in records(
        connected_components(create_df(spark, "a bigint, b bigint", edges))
    ):
        components.setdefault(row["component"], []).append(row["node"])
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, [chain, star, *pairs])
    )


def test_many_identical_sets_yield_each_pair_once(spark):
    tokens_expr = (
        "if(id < 600, array('a', 'b', 'c', 'd', 'e', 'f'), split('g f e d c b a', ' '))"
    )
    items_df = spark.range(604).selectExpr(
        "id", "int(id = 603) AS block", f"{tokens_expr} AS tokens"
    )
    expected = [
        (a, b, 6 / 7 if a < 600 <= b else 1.0) for a, b in combinations(range(603), 2)
    ]
    assert to_multiset(find_similar_pairs(items_df, 0.7)) == to_multiset(expected)


def test_lsh_false_positives_are_pruned_before_shuffle(spark, monkeypatch):
    candidate_counts = []
    original_verify = similarity._verified

    def count_and_verify(pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(similarity, "_verified", count_and_verify)
    # Sets share 10 of their 18 tokens, except that the last ten duplicate the first ten
    # with one extra token.
    suffix_expr = "sequence(id % 1000 * 10 + 10, id % 1000 * 10 + 17 + id div 1000)"
    tokens_expr = f"concat(sequence(0L, 9L), {suffix_expr}) AS tokens"
    similar_df = find_similar_pairs(
        spark.range(1010).selectExpr("id", "0 AS block", tokens_expr), 0.7
    )
    assert to_multiset(similar_df) == to_multiset(
        (n, n + 1000, 18 / 19) for n in range(10)
    )
    assert 10 <= sum(candidate_counts) < 100


def test_oversized_buckets_are_tiled_without_losing_pairs(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_MEMBERS_PER_PART", 20)
    tokens_expr = "array_append(sequence(-40L, -1L), id) AS tokens"
    items_df = spark.range(150).selectExpr("id", "0 AS block", tokens_expr)
    expected = [(a, b, 40 / 42) for a, b in combinations(range(150), 2)]
    assert to_multiset(find_similar_pairs(items_df, 0.7)) == to_multiset(expected)

    tiles_df = similarity._assign_tiles(
        items_df.selectExpr("id AS set", "0L AS bucket")
    )
    joined_df = (
        tiles_df.alias("a")
        .join(tiles_df.alias("b"), "tile")
        .filter("a.side + b.side = 0")
    )
    pairs_df = joined_df.filter("a.set < b.set").selectExpr("a.set AS a", "b.set AS b")
    assert to_multiset(pairs_df) == to_multiset(combinations(range(150), 2))
    assert max(to_multiset(tiles_df.select("tile")).values()) < 75


def test_linkage_agreement_pattern_counts_match_brute_force(spark):
    rng, fields = random.Random(0), ["a", "b", "c"]
    left_rows, right_rows = (
        [(n, *(rng.choice([None, 1, 1, 2, 3]) for _ in fields)) for n in range(size)]
        for size in (30, 50)
    )
    expected = Counter()
    for left in left_rows:
        for right in right_rows:
            pairs = [
                (1 << i, *pair)
                for i, pair in enumerate(zip(left[1:], right[1:]))
                if all(pair)
            ]
            expected[
                sum(p[0] for p in pairs), sum(bit for bit, x, y in pairs if x == y)
            ] += 1
    input_dfs = (
        create_df(spark, "id bigint, a bigint, b bigint, c bigint", rows)
        for rows in (left_rows, right_rows)
    )
    assert (
        +Counter(linkage.pattern_counts(linkage.agreement_groups(*input_dfs, fields)))
        == expected
    )


def test_linkage_warns_when_em_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(linkage, "MAX_EM_STEPS", 1)
    df = create_df(
        spark, "id bigint, a bigint, b bigint", [(n, n % 3, n % 4) for n in range(20)]
    )
    with pytest.warns(UserWarning, match="not converged"):
        assert not linkage.link_records(df, df, ["a", "b"])[1].converged
