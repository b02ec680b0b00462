"""Tests that the operators match their naive implementations and distribute hot keys across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwatch.operators import hot_keys
from shelfwatch.operators.components import with_connected_component
from shelfwatch.operators.groups import skew_safe_join
from shelfwatch.operators.ids import with_surrogate_ids
from shelfwatch.operators.look_back import with_lookback_stats
from shelfwatch.operators.ordered import (
    highest,
    last_known,
    total,
    with_running_aggregates,
    with_ntile_for_small_groups,
)
from shelfwatch.operators.similarity import (
    compute_long_set_signatures,
    find_signature_matches,
    find_similar_pairs,
    build_similarity_edges,
)
from tests import brute_force
from tests.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame of 6,000 rows, half with key 0, including duplicate and null values."""
    return spark.range(6_000).selectExpr(
        "id",
        "if(id % 2 = 0, 0, pmod(hash(id), 700)) AS key",
        "if(id % 7 = 0, NULL, hash(pmod(hash(id, 1), 90))) AS value",
    )


def max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_skew_safe_join_matches_regular_join(spark, skewed, how):
    lookup_df = spark.range(0, 900, 2).selectExpr("id AS key", "-id AS found")
    assert_same_rows(
        skew_safe_join(skewed, lookup_df, ["key"], ["id"], how),
        skewed.join(lookup_df, "key", how),
    )


def test_skew_safe_join_distributes_hot_key(spark, skewed):
    lookup_df = spark.range(700).selectExpr("id AS key")
    assert max_partition_size(skewed.join(lookup_df, "key")) > 3_000
    assert (
        max_partition_size(skew_safe_join(skewed, lookup_df, ["key"], ["id"], "inner"))
        < 1_500
    )


@pytest.mark.parametrize("find_hot", [hot_keys.is_hot, hot_keys.is_hot_counted_now])
def test_skew_safe_join_distributes_hundreds_of_hot_keys(spark, find_hot):
    df = spark.range(30_000).selectExpr("id", "id % 300 AS key")
    lookup_df = spark.range(300).selectExpr("id AS key")
    joined_df = skew_safe_join(
        df, lookup_df, ["key"], ["id"], "inner", find_hot(df, ["key"])
    )
    partitions_per_key = (
        joined_df.select("key", F.spark_partition_id())
        .distinct()
        .groupBy("key")
        .count()
    )
    assert partitions_per_key.filter("count > 3").count() == 300


@pytest.mark.parametrize("slicing", ["id DIV 500", None])
def test_running_aggregates_match_window_functions(skewed, slicing):
    value = F.col("value")
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.select(
        "id",
        F.zeroifnull(F.sum(value).over(preceding_window)),
        F.max(value).over(preceding_window),
        F.last(value, ignorenulls=True).over(preceding_window),
        F.sum(value).over(Window.partitionBy("key")),
    )
    aggregates = {"sum": total(value), "max": highest(value), "last": last_known(value)}
    actual_df = with_running_aggregates(
        skewed,
        ["key"],
        ["id"],
        slicing and F.expr(slicing),
        {"all": value},
        **aggregates,
    )
    assert_same_rows(actual_df.select("id", *aggregates, "all"), expected_df)


def test_hot_key_detection_has_no_false_negatives(skewed, monkeypatch):
    monkeypatch.setattr(hot_keys, "HOT_KEY_ROWS", 5)
    non_hot_df = skewed.filter(~hot_keys.may_be_hot_key(skewed, ["key"]))
    assert max(row["count"] for row in non_hot_df.groupBy("key").count().collect()) == 5

    monkeypatch.setattr(hot_keys, "KEYS_PER_PARTITION", 1)
    assert skewed.filter(~hot_keys.may_be_hot_key(skewed, ["key"])).isEmpty()


def test_hot_key_lookback_matches_sliding_window(skewed):
    series = skewed.dropna().withColumn(
        "time", F.expr("TIMESTAMP_NTZ '1969-12-20' + id * INTERVAL 10 MINUTES")
    )
    sliding_df, bucketed_df = (
        with_lookback_stats(series, "key", "time", "value", 2, F.lit(is_hot))
        for is_hot in (False, True)
    )
    assert_same_rows(bucketed_df, sliding_df)


def test_ntile_matches_builtin_with_duplicate_rows(skewed):
    df = skewed.selectExpr("key", "value % 2 AS value")
    expected_df = df.withColumn(
        "tile", F.ntile(4).over(Window.partitionBy("key").orderBy("value"))
    )
    assert_same_rows(
        with_ntile_for_small_groups(df, ["key"], ["value"], 4, "tile"), expected_df
    )


def test_surrogate_ids_are_unique_and_independent_of_partitioning(skewed):
    df = skewed.selectExpr("id AS code")
    rows_with_ids = with_surrogate_ids(df, ["code"], above=F.lit(50)).collect()
    assert (
        len({row.id for row in rows_with_ids}) == len(rows_with_ids)
        and min(rows_with_ids).id > 50
    )
    assert_same_rows(
        with_surrogate_ids(df.repartition(3), ["code"], above=F.lit(50)), rows_with_ids
    )


def test_results_are_deterministic_after_shuffle_output_loss(spark, skewed):
    ntile_df = with_ntile_for_small_groups(
        skewed.withColumnRenamed("id", "code"), ["key"], ["value"], 4, "tile"
    )
    result_df = with_surrogate_ids(ntile_df.filter("key = 0"), ["code"], above=F.lit(0))
    first_result = result_df.collect()
    # Simulate executor loss by unregistering its shuffle outputs, as Spark does.
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result_df, first_result)


def test_connected_components_handle_long_chains_and_large_stars(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(-100, 1_400), 1_500)
    chain = nodes[:600]
    star = nodes[600:1_000]
    other_nodes = nodes[1_000:]
    edges = [*zip(chain, chain[1:], strict=False), *((star[0], node) for node in star)]
    edges += [tuple(rng.choices(other_nodes, k=2)) for _ in range(250)]
    nodes_df = spark.createDataFrame([(node,) for node in nodes], "id bigint")
    actual_df = with_connected_component(
        nodes_df, spark.createDataFrame(edges, "a bigint, b bigint"), "root"
    )
    assert dict(actual_df.collect()) == brute_force.connected_components(nodes, edges)


def make_word_sets_df(spark, word_sets):
    return spark.createDataFrame(
        [(id_, sorted(words)) for id_, words in word_sets.items()],
        "id long, words array<string>",
    )


def test_similarity_join_matches_brute_force_across_set_sizes(spark):
    rng = random.Random(4)
    vocabulary = [f"w{n}" for n in range(70)]
    variants = []
    for size in [*range(26), 40, 47, 60, 100]:
        base_words = rng.sample(vocabulary, min(size, 60)) + [
            f"rare{n}" for n in range(size - 60)
        ]
        for _ in range(14):
            sampled_words = rng.sample(base_words, size - rng.randint(0, size // 5))
            variants.append(
                {*sampled_words, *rng.sample(vocabulary, rng.randint(0, 1 + size // 6))}
            )
    word_sets = dict(enumerate(rng.sample(variants, len(variants))))
    expected = brute_force.similar_pairs(word_sets)

    assert_same_rows(find_similar_pairs(make_word_sets_df(spark, word_sets)), expected)
    components = brute_force.connected_components(
        word_sets, build_similarity_edges(make_word_sets_df(spark, word_sets)).collect()
    )
    assert components == brute_force.connected_components(
        word_sets, [pair[:2] for pair in expected]
    )


def test_unrelated_long_names_produce_few_candidate_pairs(spark):
    words_expr = "sort_array(array_distinct(transform(sequence(1, 17), n -> string(pmod(xxhash64(id, n), 3000))))) AS words"
    signatures = compute_long_set_signatures(
        spark.range(20_000).selectExpr("id", words_expr)
    )
    assert find_signature_matches(signatures, signatures).count() < 20_000


@pytest.mark.parametrize("size", [9, 30])
def test_near_duplicates_are_connected_with_linear_edge_count(spark, size):
    word_sets = {
        id_: {f"own{id_}", *(f"w{n}" for n in range(size))} for id_ in range(1_000)
    }
    edges = (
        build_similarity_edges(make_word_sets_df(spark, word_sets))
        .filter("a != b")
        .collect()
    )
    assert set(brute_force.connected_components(word_sets, edges).values()) == {0}
    assert len(edges) < 5 * len(word_sets)
