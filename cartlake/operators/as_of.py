"""As-of (point-in-time) joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from cartlake.operators.groups import (
    MAX_GROUP_ROWS,
    Groups,
    last_non_null,
    apply_per_group,
)
from cartlake.operators.joins import skew_safe_join
from cartlake.session import checkpoint


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_time_col: str,
    event_time_col: str,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Left join each row to the latest event with the same keys at or before the row's timestamp.

    Timestamp ties are broken by the greatest values in the remaining columns. Null keys and timestamps never match.
    To avoid a many-to-many join, rows and events are unioned into one timeline per key, and
    the latest event is forward-filled.
    """
    payload_cols = [
        event_time_col,
        *(name for name in events.columns if name not in (*keys, event_time_col)),
    ]
    lookups = df.select(*keys, row_time_col).dropna()
    candidate_events = skew_safe_join(
        events.dropna(subset=event_time_col),
        lookups.select(*keys).distinct(),
        keys,
        "left_semi",
    )
    timeline = checkpoint(
        candidate_events.select(
            *keys,
            col(event_time_col).alias(row_time_col),
            struct(*payload_cols).alias("_event"),
        )
        .unionByName(lookups.withColumn("_asked", lit(True)), allowMissingColumns=True)
        .groupBy(*keys, row_time_col)
        .agg(F.max("_event").alias("_event"), F.max("_asked").alias("_asked"))
    )

    def forward_fill(timeline_rows: DataFrame, groups: Groups) -> DataFrame:
        return groups.windows(
            timeline_rows, [row_time_col], _latest=last_non_null(col("_event"))
        )

    matches = apply_per_group(timeline, keys, forward_fill, max_group_rows).filter(
        "_asked"
    )
    return skew_safe_join(
        df, matches.select(*keys, row_time_col, "_latest.*"), [*keys, row_time_col]
    )
