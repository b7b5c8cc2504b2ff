"""Tests for cluster scalability: balanced partitions, minimal shuffles and safe storage handling."""

from contextlib import ExitStack
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, row_number, spark_partition_id, when

from linkloom.operators.graph import DEFAULT_PARTITION_EDGES, open_graph, partitions_for
from linkloom.operators.ordering import (
    top_n_per_group,
    with_group_position,
    with_position,
    with_previous,
    with_running_totals,
)
from linkloom.operators.skew import (
    HOT_ROWS_SETTING,
    find_hot_keys,
    skew_lookup_join,
    salted_join,
)
from linkloom.operators.walks import RankConfig, PageRankRunner
from linkloom.queries import inputs, structure
from linkloom.scratch import (
    checkpoint_with_metrics,
    scratch_root,
    materialize,
    temporary_tables,
)
from linkloom.session import session_settings
from linkloom.sources.folders import exists, list_names
from tests.brute_force import compute_ranks
from tests.helpers import collect_by_page, load_edges, get_executed_plan, collect_rows


@pytest.fixture
def skewed(spark, as_if_large):
    """Return 3,000 skewed rows, one third with key 0 and one third with a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id % 200)
    return spark.range(3000).select(
        key.alias("key"), (row_id * 7919 % 3001).alias("value")
    )


def count_matching_partitions(df, condition: str) -> int:
    with_partition_id = df.withColumn("partition", spark_partition_id())
    return with_partition_id.filter(condition).select("partition").distinct().count()


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, how):
    lookup = (
        spark.range(100).select(col("id").cast("int"), -col("id")).toDF("key", "found")
    )
    salted = skew_lookup_join(skewed, lookup, "key", how)
    plain = skewed.join(lookup, "key", how)
    assert sorted(collect_rows(salted), key=repr) == sorted(
        collect_rows(plain), key=repr
    )


def test_lookup_distributes_hot_key_across_all_partitions(spark, skewed):
    assert len(find_hot_keys(skewed, "key").salts) == 2
    joined = skew_lookup_join(skewed, spark.range(100).toDF("key"), "key")
    assert count_matching_partitions(joined, "key = 0") == 4


def test_lookup_preserves_rows_across_sessions_with_different_shuffle_partitions(
    spark, skewed
):
    single_partition_session = spark.newSession()
    single_partition_session.conf.set("spark.sql.shuffle.partitions", "1")
    assert (
        skew_lookup_join(
            skewed, single_partition_session.range(200).toDF("key"), "key"
        ).count()
        == 2000
    )


def test_lookup_replicates_only_hot_composite_keys(spark, skewed):
    df = skewed.withColumn("part", when(col("value") < 2000, 0).otherwise(col("value")))
    lookup = df.select("key", "part").distinct()
    joined = skew_lookup_join(df, lookup, ["key", "part"])
    assert (
        joined.count() == 2000
        and count_matching_partitions(joined, "key = 0 AND part = 0") == 4
    )
    hot_keys = find_hot_keys(df, "key", "part")
    assert hot_keys.replicate(lookup, "key", "part").count() < 1.1 * lookup.count()


def test_all_hot_keys_are_salted_in_proportion_to_row_count(spark):
    """Key 0 has 2,000 rows and 1,500 other keys have 20 each; the target is 16 rows per partition."""
    df = spark.range(32_000, numPartitions=4).selectExpr(
        "greatest(id div 20 - 99, 0) AS key"
    )
    with session_settings(
        spark, {HOT_ROWS_SETTING: "1", "spark.sql.shuffle.partitions": "2000"}
    ):
        hot_keys = find_hot_keys(df, "key")
    replica_counts = dict(
        collect_rows(hot_keys.replicate(spark.range(1600), "id").groupBy("id").count())
    )
    assert replica_counts == {
        key: 1024 if key == 0 else 16 if key <= 1500 else 1 for key in range(1600)
    }


def test_salted_join_splits_hot_keys_and_preserves_all_pairs(spark, skewed):
    right = spark.range(300).selectExpr("id % 3 AS key", "id AS other")
    joined = salted_join(skewed, right, "key")
    assert (
        joined.count() == joined.distinct().count() == skewed.join(right, "key").count()
    )
    assert count_matching_partitions(joined, "key = 0") == 4


def test_overlapping_graph_contexts_restore_session_config(spark):
    original_conf = spark.conf.getAll
    first, second = ExitStack(), ExitStack()
    for stack in (first, second):
        stack.enter_context(
            open_graph(spark.range(3).selectExpr("id AS src", "id + 1 AS dst"))
        )
    first.close()
    assert spark.conf.get("spark.sql.adaptive.enabled") == "false"
    second.close()
    assert spark.conf.getAll == original_conf


def test_job_leaves_only_its_result_in_scratch_storage(spark, odd_dir):
    def list_scratch_tables():
        return {
            name for name in list_names(spark, scratch_root(spark)) if "table" in name
        }

    tables_before = list_scratch_tables()
    mirrors = structure.approx_mirror_pages(spark, odd_dir)
    assert (
        len(list_scratch_tables() - tables_before) == 1
        and mirrors.collect() is not None
    )


def test_groups_split_across_partitions_match_window_functions(skewed):
    window = Window.partitionBy("key").orderBy("value")
    numbered = with_group_position(skewed, "key", ["value"])
    lagged = with_previous(skewed, "key", ["value"], col("value"), "previous")
    assert set(collect_rows(numbered)) == set(
        collect_rows(skewed.select("*", row_number().over(window)))
    )
    assert set(collect_rows(lagged)) == set(
        collect_rows(skewed.select("*", lag("value").over(window)))
    )
    assert count_matching_partitions(numbered, "key = 0") > 1


def test_global_ordering_avoids_single_partition(skewed):
    window = Window.orderBy("value")
    numbered = with_position(skewed, ["value"])
    running_totals = with_running_totals(skewed, ["value"], total=col("value"))
    assert "SinglePartition" not in get_executed_plan(numbered) + get_executed_plan(
        running_totals
    )
    assert set(collect_rows(numbered)) == set(
        collect_rows(skewed.select("*", row_number().over(window)))
    )
    assert set(collect_rows(running_totals)) == set(
        collect_rows(skewed.select("*", F.sum("value").over(window)))
    )


def test_top_n_per_group_applies_limit_before_shuffle(skewed):
    pre_shuffle_plan = get_executed_plan(
        top_n_per_group(skewed, "key", ["value"], 3)
    ).split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_rank_iteration_uses_one_shuffle_and_cached_edges(spark, small_dir):
    rank_configs = {"rank": RankConfig()}
    with open_graph(inputs.edges(spark, small_dir)) as graph:
        runner = PageRankRunner(graph)
        plan = (
            runner.advance(runner.start(rank_configs), rank_configs, 4)
            ._jdf.queryExecution()
            .executedPlan()
        )

        def get_node_names(node):
            children = [
                node.children().apply(index) for index in range(node.children().size())
            ]
            return [
                node.nodeName(),
                *(name for child in children for name in get_node_names(child)),
            ]

        node_names = get_node_names(plan)
    assert node_names.count("Exchange") == 4
    assert not [
        name
        for name in node_names
        if name.startswith(("Sort", "Broadcast", "Scan parquet"))
    ]


def test_hot_source_edges_are_balanced_across_partitions(spark, as_if_large):
    row_id = col("id")
    edges = spark.range(180_000).select(
        when(row_id % 3 == 0, 0).otherwise(row_id), row_id + 1
    )
    with open_graph(edges.toDF("src", "dst")) as graph:
        partition_sizes = dict(
            collect_rows(graph.shares().pairs.groupBy(spark_partition_id()).count())
        )
    assert max(partition_sizes.values()) < 1.6 * 180_000 / len(partition_sizes)


def test_partition_count_scales_with_edge_count(spark):
    assert partitions_for(spark, 0) == 2
    assert 10**12 / partitions_for(spark, 10**12) <= DEFAULT_PARTITION_EDGES


def test_graph_context_restores_session_after_error(spark, small_dir):
    original_conf = spark.conf.getAll
    with pytest.raises(InterruptedError), open_graph(
        inputs.edges(spark, small_dir)
    ) as graph:
        PageRankRunner(graph).run({"rank": RankConfig()}, 1)
        raise InterruptedError
    assert spark.conf.getAll == original_conf
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_rank_loop_recovers_from_cache_loss(spark, small_dir):
    rank_configs = {"rank": RankConfig()}
    with open_graph(inputs.edges(spark, small_dir)) as graph:
        runner = PageRankRunner(graph)
        intermediate_state = runner.run(rank_configs, 2)
        spark.catalog.clearCache()
        ranks = collect_by_page(
            graph.named(runner.advance(intermediate_state, rank_configs, 2))
        )
    assert ranks == pytest.approx(compute_ranks(load_edges(small_dir), 4))


def test_size_estimates_do_not_compound_across_iterations(spark):
    state = spark.range(100)
    for _ in range(4):
        state, _ = checkpoint_with_metrics(state.join(state, "id"), rows=count("*"))
    assert (
        int(str(state._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        < 100_000
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir):
    plan = get_executed_plan(structure.degree_distribution(spark, small_dir))
    assert "ReadSchema: struct<src:string,dst:string>" in plan
    assert "PushedFilters: [IsNotNull(src), IsNotNull(dst)]" in plan


def test_temporary_tables_removes_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with temporary_tables(spark):
        temp_df = materialize(outer_df)
        assert temp_df.count() == 3
    assert [exists(spark, df.inputFiles()[0]) for df in (outer_df, temp_df)] == [
        True,
        False,
    ]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(sparkContext=context, conf={}))
