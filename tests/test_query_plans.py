"""Test physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from laneledger import jobs
from laneledger.operators.joins import BROADCAST_LIMIT, broadcast_if_small, skew_join
from laneledger.plans.quality.sampling import draw_sample
from laneledger.sources.tables import read_shipments, read_table, read_terms
from laneledger.workspace import materialize
from tests.support.comparing import collect_sorted_rows


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan()


def streamed_side_operators(df):
    """Return the streamed side's operator names, from the plan root down to (but excluding) the scan."""
    node, names = physical_plan(df).executedPlan(), []
    while not node.children().isEmpty():
        names.append(node.nodeName())
        node = node.children().head()
    return names


@pytest.mark.parametrize(
    "job",
    [
        jobs.price_shipments,
        jobs.price_as_of_creation,
        jobs.round_weight,
        jobs.lookup_fanout_audit,
        jobs.billing_anomalies,
    ],
)
def test_plan_has_no_parcel_shuffle_or_python_udfs(spark, sample_dir, job):
    result = job(spark, sample_dir)
    assert set(streamed_side_operators(result)) <= {
        "Project",
        "Filter",
        "BroadcastHashJoin",
    }
    assert not re.search(
        "Python|Cartesian|NestedLoop", physical_plan(result).toString()
    )


@pytest.mark.parametrize("job", [jobs.billed_vs_repriced, jobs.new_workbook_impact])
def test_amounts_are_partially_aggregated_before_single_shuffle(spark, sample_dir, job):
    operators = streamed_side_operators(job(spark, sample_dir))
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") + 1] == "HashAggregate"


def test_sample_applies_window_group_limit_before_shuffle(spark, sample_dir):
    operators = streamed_side_operators(jobs.audit_sample(spark, sample_dir))
    assert operators[operators.index("Exchange") + 1] == "WindowGroupLimit"


def test_large_sample_is_prefiltered_before_ranking(spark, sample_dir):
    parcels = read_shipments(spark, sample_dir)
    terms = read_terms(spark, sample_dir)
    large_sample = draw_sample(parcels, terms, size=1_200)
    operators = streamed_side_operators(large_sample)
    assert operators[operators.index("Exchange") :].count("BroadcastHashJoin") == 2
    population = draw_sample(parcels, terms, size=10**9)
    assert collect_sorted_rows(large_sample) == collect_sorted_rows(
        population.filter("draw_no <= 1200")
    )
    assert large_sample.count() < population.count()


def test_count_by_region_prunes_unused_columns(spark, sample_dir):
    plan = physical_plan(jobs.count_by_region(spark, sample_dir)).toString()
    assert "ReadSchema: struct<tracking_id:string,dest:string>" in plan


def test_saved_query_predicates_are_pushed_down(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = physical_plan(jobs.parameterized_query(spark, sample_dir)).toString()
    for pushed_filter in (
        "LessThan(created_at",
        "EqualTo(status",
        "GreaterThanOrEqual(weight",
    ):
        assert pushed_filter in plan


@pytest.mark.parametrize(
    ("limit", "join"), [(20_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_broadcasts_only_when_size_bound_is_within_limit(
    spark, sample_dir, configure, limit, join
):
    configure({BROADCAST_LIMIT: str(limit)})
    parcels = read_shipments(spark, sample_dir)
    region_map = read_table(spark, sample_dir, "region_map")
    counts = parcels.join(region_map, "dest").groupBy("dest").count()
    summary = broadcast_if_small(counts, [region_map])
    assert join in streamed_side_operators(parcels.join(summary, "dest", "left"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_distributes_hot_key_when_right_side_is_not_broadcast(
    spark, no_broadcasts, how
):
    left_df = spark.range(4_000).selectExpr(
        "IF(id % 4 > 0, 7, nullif(id % 100, 0)) AS key", "id"
    )
    right_df = spark.range(100).selectExpr("id % 50 AS key", "id AS value")
    joined = skew_join(left_df, right_df, ["key"], how, spread_by="id")
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        left_df.join(right_df, "key", how)
    )
    partition_sizes = [
        count for _, count in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_does_not_broadcast_when_uncompressed_size_exceeds_limit(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    right_df = materialize(
        spark.range(3_000_000).selectExpr("pmod(xxhash64(id), 200) AS id")
    )
    assert "SortMergeJoin" in streamed_side_operators(
        spark.range(9).join(broadcast_if_small(right_df), "id")
    )
