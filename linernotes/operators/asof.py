"""As-of joins: match each row to the previous or next event for its key, without a per-key cross join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.operators.columns import union_all
from linernotes.operators.ordering import MAX, MIN, OrderedGroups


def with_latest_event(
    rows: DataFrame, events: DataFrame, key: str, until: Column, order: Sequence[str]
) -> DataFrame:
    """Add `event`: the key's last event by `order` at or before `until`. `order` must start with the event time."""
    timeline = _build_timeline(rows, events, key, until, order, rows_go_first=False)
    return (
        timeline.before("event", MAX, F.col("_event"))
        .rows.where("_event IS NULL")
        .select(*rows.columns, "event")
    )


def with_next_event(
    rows: DataFrame, events: DataFrame, key: str, since: Column, order: Sequence[str]
) -> DataFrame:
    """Add `event`: the key's first event by `order` at or after `since`. `order` must start with the event time."""
    timeline = _build_timeline(rows, events, key, since, order, rows_go_first=True)
    return (
        timeline.after("event", MIN, F.col("_event"))
        .rows.where("_event IS NULL")
        .select(*rows.columns, "event")
    )


def _build_timeline(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    as_of_time: Column,
    order: Sequence[str],
    rows_go_first: bool,
) -> OrderedGroups:
    """Union rows and events in time order per key. A hash tie-breaker lets a skewed timestamp span several slices."""
    payload_columns = [name for name in events.columns if name not in (key, *order)]
    query_rows = rows.withColumns(
        {
            "_at": as_of_time,
            "_second": F.lit(not rows_go_first),
            "_tie": F.hash(*rows.columns),
        }
    )
    event_rows = events.select(
        key,
        F.col(order[0]).alias("_at"),
        F.lit(rows_go_first).alias("_second"),
        F.hash(*order).alias("_tie"),
        F.struct(*order, *payload_columns).alias("_event"),
    )
    return OrderedGroups.of(
        union_all([query_rows, event_rows]), [key], ["_at", "_second", "_tie"]
    )
