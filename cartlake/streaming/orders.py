"""Streaming jobs that handle duplicate orders, late orders, and orders that arrive separately from their lines."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    date_add,
    date_sub,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from cartlake.datasets import ORDERS, ORDER_ITEMS
from cartlake.functions.dates import truncate_to_day
from cartlake.functions.money import finite_sum
from cartlake.operators.joins import skew_safe_join, union_all
from cartlake.session import run_concurrently
from cartlake.sources.swaps import replace_folder
from cartlake.streaming.feeds import ANY_FILE_AGE, Batch, Feeds, await_all

# An order is late if it lands more than this long after it was placed.
ALLOWED_LATENESS = timedelta(hours=24)
# Maximum difference in landing time, in either direction, for a line to match a row of its order.
MATCH_WINDOW = timedelta(hours=24)

_EXPORT_COLUMN_TYPES = {
    "order_id": "bigint",
    "customer_id": "bigint",
    "order_date": "timestamp_ntz",
    "total_amount": "double",
    "order_status": "string",
}


def deduplicate_orders(feeds: Feeds) -> list[StreamingQuery]:
    """Append each distinct order export to `distinct_orders` once. All rows with a null `order_id` are kept.

    One stream ingests the drop files. A second keeps state for every export, since duplicates can arrive at any
    time. It uses an aggregation, which unlike `dropDuplicates` combines duplicates before the shuffle, so a heavily
    repeated row cannot overload a task. The state retains the `spark.sql.shuffle.partitions` value of the first run.
    """
    ingest_query = feeds.on_drops(
        "order_exports",
        [ORDERS],
        lambda batch: batch.append(
            "order_exports", batch.cleaned(ORDERS).select(*_EXPORT_COLUMN_TYPES)
        ),
    )
    if feeds.refresh_seconds is None:
        await_all([ingest_query])

    reader = feeds.lake.spark.readStream.schema(
        ", ".join(map(" ".join, _EXPORT_COLUMN_TYPES.items()))
    ).options(**ANY_FILE_AGE)
    exports = reader.parquet(feeds.batch_path("order_exports", "*"))
    has_id = col("order_id").isNotNull()
    new_exports = (
        exports.filter(has_id)
        .withColumn("batch_time", current_timestamp())
        .groupBy(*_EXPORT_COLUMN_TYPES)
        .agg(
            F.min("batch_time").alias("first_seen"),
            F.max("batch_time").alias("last_seen"),
        )
        .filter(col("first_seen") == col("last_seen"))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A replayed batch must be recomputed, because executing it is what updates the state store.
        replace_folder(
            feeds.lake.spark,
            feeds.batch_path("distinct_orders", batch_id),
            batch_df.write.parquet,
        )

    distinct_exports = new_exports.select(*_EXPORT_COLUMN_TYPES).unionByName(
        exports.filter(~has_id)
    )
    return [
        feeds.start(
            "distinct_orders",
            distinct_exports.writeStream.outputMode("update").foreachBatch(write_batch),
        ),
        ingest_query,
    ]


def _aggregate_by_day(figures: DataFrame) -> DataFrame:
    return figures.groupBy("sales_day").agg(
        F.sum("on_time_rows").alias("on_time_rows"),
        finite_sum("on_time_revenue").alias("on_time_revenue"),
        F.sum("late_rows").alias("late_rows"),
        finite_sum("late_revenue").alias("late_revenue"),
        F.max("last_landed").alias("last_landed"),
    )


def track_daily_sales(feeds: Feeds) -> list[StreamingQuery]:
    """Update `daily_sales` incrementally, counting late orders separately and appending them to `late_orders`.

    Lateness depends only on a row's own timestamps, so late data is never dropped and batch boundaries do not
    affect the result. `on_time_final` marks the days for which any further order would be late.
    """

    def update_daily_sales(batch: Batch) -> None:
        orders = batch.cleaned(ORDERS).dropna(subset="order_date")
        is_late = col("landed_at") > col("order_date") + lit(ALLOWED_LATENESS)
        order_metrics = orders.select(
            truncate_to_day("order_date").alias("sales_day"),
            (~is_late).cast("int").alias("on_time_rows"),
            when(~is_late, col("total_amount")).alias("on_time_revenue"),
            is_late.cast("int").alias("late_rows"),
            when(is_late, col("total_amount")).alias("late_revenue"),
            col("landed_at").alias("last_landed"),
        )
        daily_totals = batch.accumulate(
            "days", _aggregate_by_day(order_metrics), _aggregate_by_day
        )
        batch.append("late_orders", orders.filter(is_late))
        deadline = date_add("sales_day", 1).cast("timestamp_ntz") + lit(
            ALLOWED_LATENESS
        )
        is_final = F.max("last_landed").over(Window.partitionBy()) >= deadline
        feeds.lake.store(
            "daily_sales",
            daily_totals.withColumn("on_time_final", is_final).drop("last_landed"),
        )

    return [feeds.on_drops("daily_sales", [ORDERS], update_daily_sales)]


def _join_within_window(lines: DataFrame, orders: DataFrame) -> DataFrame:
    time_diff = F.abs(col("line_landed_at") - col("order_landed_at"))
    return skew_safe_join(lines, orders, "order_id", "inner").filter(
        time_diff <= lit(MATCH_WINDOW)
    )


def _find_batches_in_window(batch: Batch, *landing_time_dfs: DataFrame) -> list[int]:
    """Return the IDs of earlier batches with rows that landed near the given times. There is one ID per refresh."""
    landing_days = (
        union_all(df.toDF("time") for df in landing_time_dfs)
        .select(truncate_to_day("time").alias("day"))
        .distinct()
    )
    day_index = batch.accumulate(
        "days",
        landing_days.withColumn("batch", lit(batch.number)),
        lambda df: df.distinct(),
    )
    window_days = math.ceil(MATCH_WINDOW / timedelta(days=1))
    day_in_window = explode(
        sequence(date_sub("day", window_days), date_add("day", window_days))
    ).alias("day")
    candidate_days = day_index.filter(col("batch") == batch.number).select(
        day_in_window
    )
    earlier_batches = day_index.filter(col("batch") < batch.number).join(
        candidate_days, "day", "left_semi"
    )
    return [
        batch_id for (batch_id,) in earlier_batches.select("batch").distinct().collect()
    ]


def match_order_lines(feeds: Feeds) -> list[StreamingQuery]:
    """Join each line to every row of its order that landed within a day of it; see `matched_order_lines`.

    Incoming rows are stored by batch and indexed by landing day. New rows are joined only to batches within their
    match window, so the cost per batch does not grow with history. Unlike a watermarked join, this never drops
    out-of-order rows, and Spark can split a skewed join key across tasks.
    """
    spark = feeds.lake.spark

    def match_batch(batch: Batch) -> None:
        line_id = struct(
            lit(batch.number).alias("batch"), monotonically_increasing_id().alias("row")
        )
        incoming_dfs = {
            "arrived_lines": batch.cleaned(ORDER_ITEMS)
            .select(
                "order_id",
                "product_id",
                "total_price",
                col("landed_at").alias("line_landed_at"),
            )
            .withColumn("line_id", line_id),
            "arrived_orders": batch.cleaned(ORDERS).select(
                "order_id",
                "customer_id",
                "order_date",
                col("landed_at").alias("order_landed_at"),
            ),
        }
        lines, orders = run_concurrently(
            spark, lambda name: batch.append(name, incoming_dfs[name]), incoming_dfs
        ).values()
        candidate_batch_ids = _find_batches_in_window(
            batch, lines.select("line_landed_at"), orders.select("order_landed_at")
        )
        earlier_lines, earlier_orders = (
            spark.read.schema(df.schema).parquet(
                *(feeds.batch_path(name, batch_id) for batch_id in candidate_batch_ids)
            )
            for name, df in incoming_dfs.items()
        )
        new_line_matches = _join_within_window(
            lines, orders.unionByName(earlier_orders)
        )
        unmatched_lines = lines.join(
            new_line_matches.select("line_id"), "line_id", "left_anti"
        )
        matches = new_line_matches.unionByName(
            _join_within_window(earlier_lines, orders)
        )
        batch.append(
            "matched_order_lines",
            matches.unionByName(unmatched_lines, allowMissingColumns=True),
        )

    return [feeds.on_drops("matched_order_lines", [ORDER_ITEMS, ORDERS], match_batch)]


def matched_order_lines(feeds: Feeds) -> DataFrame:
    """Return one row per match so far, plus one row with a null `order_landed_at` per unmatched line.

    Unmatched lines are stored immediately. If the order arrives later, the match supersedes the unmatched row.
    """
    stored_df = feeds.lake.stored("matched_order_lines")
    is_matched = col("order_landed_at").isNotNull()
    later_matched_ids = stored_df.filter(col("batch") > col("line_id.batch")).select(
        "line_id"
    )
    unmatched_lines = stored_df.filter(~is_matched).join(
        later_matched_ids, "line_id", "left_anti"
    )
    return (
        stored_df.filter(is_matched)
        .unionByName(unmatched_lines)
        .drop("line_id", "batch")
    )
