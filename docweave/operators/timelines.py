"""Analyses along each object's time line, where one object may hold a large share of all events.

Windows over an object's events would put a busy object in one task.  So such objects are
found first, with a count, and cut into slices of time that hold about equally many events.
A slice is a group of its own; what it needs from the slices beside it is one small row each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docweave.operators.joins import HOT_SHARE, hot_keys
from docweave.session import materialize

SLICES = 200  # of each busy object


def in_slices(rows: DataFrame, share: float = HOT_SHARE) -> tuple[DataFrame, DataFrame]:
    """Add ``slice`` to rows with ``obj_id, timestamp_unix``; also returns the rows of busy objects.

    An object with more than ``share`` of the rows is busy, so there are at most ``1 / share``
    of them, and their borders are small enough to send to every task.
    """
    hot = hot_keys(rows.select("obj_id"), "obj_id", share)
    busy = F.col("obj_id").isin(hot) if hot else F.lit(False)
    borders = rows.filter(busy).groupBy("obj_id").agg(
        F.percentile_approx("timestamp_unix", [k / SLICES for k in range(1, SLICES)]).alias("borders")
    )
    later = F.size(F.filter("borders", lambda border: border < F.col("timestamp_unix")))
    cut = rows.join(F.broadcast(borders), "obj_id", "left").withColumn("slice", F.when(F.col("borders").isNull(), 0).otherwise(later))
    cut = cut.drop("borders")
    return cut, cut.filter(busy)


def state_at_event(linked: DataFrame, history: DataFrame, share: float = HOT_SHARE) -> DataFrame:
    """``event_id, obj_id, event_unix`` and the value that each attribute of the object had then.

    ``linked`` has ``event_id, obj_id, timestamp_unix``; ``history`` has ``obj_id, timestamp_unix``
    and the attributes, null where a change left them alone.  A change in the event's own second
    counts.  Attributes never set before the event are null.
    """
    attributes = [c for c in history.columns if c not in ("obj_id", "timestamp_unix")]
    changes = history.select("obj_id", "timestamp_unix", F.lit(None).cast("string").alias("event_id"), *attributes)
    events = linked.select("obj_id", "timestamp_unix", "event_id", *(F.lit(None).cast("string").alias(a) for a in attributes))
    rows, busy = in_slices(materialize(changes.unionByName(events)), share)

    # What a slice of a busy object takes over from all slices before it.
    latest = [F.max(F.when(F.col(a).isNotNull(), F.struct("timestamp_unix", F.col(a).alias("value"))))["value"].alias(a) for a in attributes]
    before = Window.partitionBy("obj_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = busy.groupBy("obj_id", "slice").agg(*latest).select(
        "obj_id", "slice", *(F.last(a, ignorenulls=True).over(before).alias(f"earlier_{a}") for a in attributes)
    )
    # Changes have no event, so they come before the events of their second.
    so_far = Window.partitionBy("obj_id", "slice").orderBy("timestamp_unix", F.col("event_id").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    known = rows.select("obj_id", "slice", "timestamp_unix", "event_id", *(F.last(a, ignorenulls=True).over(so_far).alias(a) for a in attributes))
    return known.filter("event_id IS NOT NULL").join(F.broadcast(handed_on), ["obj_id", "slice"], "left").select(
        "event_id", "obj_id", F.col("timestamp_unix").alias("event_unix"), *(F.coalesce(a, f"earlier_{a}").alias(a) for a in attributes)
    )


def directly_follows(linked: DataFrame, share: float = HOT_SHARE) -> DataFrame:
    """``obj_type, from_activity, to_activity, n_pairs, n_objects, mean_seconds`` over neighbouring events of an object.

    ``linked`` has ``event_id, obj_id, obj_type, activity, timestamp_unix``, one row for each event of
    an object.  Events of one second are in the order of their ids.
    """
    columns = ["event_id", "obj_id", "obj_type", "activity", "timestamp_unix"]
    rows, busy = in_slices(materialize(linked.select(*columns)), share)
    event = F.struct("timestamp_unix", "event_id", "activity")
    following = busy.groupBy("obj_id", "slice").agg(F.min(event).alias("first")).select(
        "obj_id", "slice", F.lead("first").over(Window.partitionBy("obj_id").orderBy("slice")).alias("beyond")
    )
    in_order = Window.partitionBy("obj_id", "slice").orderBy("timestamp_unix", "event_id")
    pairs = rows.withColumn("next", F.lead(event).over(in_order)).join(F.broadcast(following), ["obj_id", "slice"], "left")
    pairs = pairs.withColumn("next", F.coalesce("next", "beyond")).filter("next IS NOT NULL")
    # Counted per object first, so that objects need no second pass to be told apart.
    per_object = pairs.groupBy("obj_type", F.col("activity").alias("from_activity"), F.col("next.activity").alias("to_activity"), "obj_id").agg(
        F.count("*").alias("pairs"), F.sum(F.col("next.timestamp_unix") - F.col("timestamp_unix")).alias("seconds")
    )
    return per_object.groupBy("obj_type", "from_activity", "to_activity").agg(
        F.sum("pairs").alias("n_pairs"), F.count("*").alias("n_objects"), (F.sum("seconds") / F.sum("pairs")).alias("mean_seconds")
    )
