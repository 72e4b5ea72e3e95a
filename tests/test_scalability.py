"""Test the physical plan properties that the jobs need to scale on a cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when, xxhash64

from cartlake.operators import metrics
from cartlake.operators.groups import LargeGroups, running_count
from cartlake.operators.joins import join_totals, skew_safe_join
from cartlake.reports import products
from cartlake.session import repartition_by_size, get_shared_dir
from cartlake.sources.snapshot import Snapshot
from tests.support import get_executed_plan, settings

# Disable broadcast joins and lower the AQE thresholds so a few thousand rows count as a skewed partition.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1000,
    "spark.sql.shuffle.partitions": 40,
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    return spark.range(60_000, numPartitions=8).select(
        key.alias("key"), xxhash64("id").alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_join_splits_hot_key_when_plain_join_does_not(spark, skewed, how):
    attributes = (
        spark.range(4000)
        .groupBy(col("id").alias("key"))
        .agg(F.min("id").alias("attribute"))
    )

    def get_aggregation_plan(joined):
        return get_executed_plan(joined.groupBy("key").agg(F.max(F.hash("*"))))

    with settings(spark, LARGE_DATA_SETTINGS):
        assert "skew=true" not in get_aggregation_plan(
            skewed.join(attributes, "key", how)
        )
        assert "skew=true" in get_aggregation_plan(
            skew_safe_join(skewed, attributes, "key", how)
        )


def test_global_running_total_is_distributed_across_partitions(spark, skewed):
    with settings(spark, LARGE_DATA_SETTINGS):
        ranked = LargeGroups([]).windows(skewed, ["value"], place=running_count(lit(1)))
        partition_stats = (
            ranked.groupBy(spark_partition_id())
            .agg(count("*"), F.sum("place"))
            .collect()
        )
    assert max(row_count for _, row_count, _ in partition_stats) < 60_000 / 5
    assert sum(rank_sum for _, _, rank_sum in partition_stats) == sum(range(60_001))


def test_metrics_prune_columns_and_aggregate_before_the_join(spark, awkward_snapshot):
    snapshot = Snapshot(spark, awkward_snapshot)
    plan = get_executed_plan(
        metrics.customer_metrics(snapshot.orders(), snapshot.customers())
    )
    assert (
        "ReadSchema: struct<customer_id:bigint,order_date:string,total_amount:string>"
        in plan
    )
    assert "ReadSchema: struct<customer_id:bigint,date_of_birth:string>" in plan
    assert plan.index("Join") < plan.index("partial_sum")
    assert "Python" not in plan


def test_metric_joins_shuffle_each_side_once(spark, awkward_snapshot):
    cleaned = Snapshot(spark, awkward_snapshot).all_cleaned()
    with settings(spark, LARGE_DATA_SETTINGS):
        plans = [
            get_executed_plan(metric)
            for metric in metrics.available_metrics(cleaned).values()
        ]
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [2, 2, 1]


def test_join_totals_splits_hot_key(spark, skewed):
    totals = spark.range(4000).groupBy((col("id") % 4000).alias("key")).count()
    with settings(spark, LARGE_DATA_SETTINGS):
        assert "skew=true" in get_executed_plan(
            join_totals(totals, skewed, "key", hot_key_rows=5000)
        )


def test_repartition_by_size_balances_skewed_sizes(spark):
    sizes = spark.range(2000, numPartitions=1).select(
        when(col("id") % 8 == 0, 1000).otherwise(1).alias("size")
    )
    totals = [
        total
        for _, total in repartition_by_size(sizes, "size")
        .groupBy(spark_partition_id())
        .sum("size")
        .collect()
    ]
    assert (
        len(totals) == spark.sparkContext.defaultParallelism
        and max(totals) - min(totals) <= 1000
    )


def test_filters_are_pushed_down_without_duplicate_parsing(spark, awkward_snapshot):
    sales = (
        Snapshot(spark, awkward_snapshot)
        .sales()
        .filter("customer_id = 1 AND total_amount BETWEEN 1 AND 9")
    )
    plan = get_executed_plan(sales)
    assert "EqualTo(customer_id,1)" in plan
    assert not re.search(r"Filter .*try_cast", plan)


@pytest.mark.parametrize("report", [products.top_products_by_category])
def test_top_n_reports_apply_partial_limit_before_shuffle(
    spark, awkward_snapshot, report
):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(report(spark, awkward_snapshot)),
    )


def test_shared_dir_uses_session_checkpoint_dir(spark):
    assert get_shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")


@pytest.mark.parametrize("master", ["yarn", "spark://cluster.example:7077"])
def test_shared_dir_has_no_local_fallback_on_cluster(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(fake_spark)
