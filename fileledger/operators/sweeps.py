"""Running counts over time per key, split by time bucket.

Many account questions are "how many intervals of this key are open at time
t?": sessions covering a request, failures within the last ten minutes,
sessions valid at the same second. Written as a join of intervals with points
they would emit every pair of one key; written as one window per key they
would sort a hot key (a service account making a third of all logins) in one
task.

Instead each interval becomes a +1 event at its start and a -1 event at its
end, and each point a query event. The open count at a query is the running
sum of the events before it. The sum is computed in two levels:

1. per (key, bucket) the bucket's total, and over the buckets of a key (a
   short series: the time span divided by the bucket width) the sum of all
   earlier buckets;
2. within (key, bucket), a window ordered by time gives the running sum,
   offset by the earlier buckets' total.

So no task holds more than one key's events of one bucket, whatever the key's
share of the rows, and nothing is paired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 86400


def open_counts(events: DataFrame, key: str, time: str, delta: str, is_query: str,
                *, bucket_width: int = DEFAULT_BUCKET_WIDTH,
                last_of: tuple[str, str] | None = None) -> DataFrame:
    """Adds ``open_count`` to every event: the sum of ``delta`` over the events of
    the same key that come before it, where events at an equal ``time`` that are
    not queries come first. ``time`` is numeric (for example epoch seconds)
    and ``bucket_width`` is in the same unit.

    With ``last_of=(order_col, value_col)`` also adds ``last_value``: the
    ``value_col`` of the latest non-query event with a non-NULL value, by
    (``time``, ``order_col``), at or before each event.
    """
    bucket = F.floor(F.col(time) / F.lit(bucket_width))
    staged = events.withColumn("_bucket", bucket).withColumn(
        "_qorder", F.col(is_query).cast("int"))
    totals_aggs = [F.sum(delta).alias("_bucket_total")]
    if last_of is not None:
        order_col, value_col = last_of
        totals_aggs.append(F.max(F.when(~F.col(is_query) & F.col(value_col).isNotNull(),
                                        F.struct(F.col(time), F.col(order_col), F.col(value_col))))
                           .alias("_bucket_last"))
    totals = staged.groupBy(key, "_bucket").agg(*totals_aggs)
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.withColumn("_before", F.coalesce(F.sum("_bucket_total").over(earlier), F.lit(0)))
    if last_of is not None:
        prefix = prefix.withColumn("_last_before",
                                   F.last("_bucket_last", ignorenulls=True).over(earlier))
    prefix = prefix.drop("_bucket_total", "_bucket_last").withColumnRenamed(key, "_pkey") \
        .withColumnRenamed("_bucket", "_pbucket")
    # NULL keys form a group of their own, so the summary joins back null-safely.
    joined = staged.join(prefix, on=F.col(key).eqNullSafe(F.col("_pkey"))
                         & (F.col("_bucket") == F.col("_pbucket")), how="inner") \
        .drop("_pkey", "_pbucket")
    order = [F.col(time), F.col("_qorder")]
    if last_of is not None:
        order.append(F.col(last_of[0]))
    running = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = joined.withColumn("open_count", F.col("_before") + F.sum(delta).over(running))
    if last_of is not None:
        order_col, value_col = last_of
        inside = F.last(F.when(~F.col(is_query), F.col(value_col)), ignorenulls=True).over(running)
        out = out.withColumn("last_value", F.coalesce(inside, F.col(f"_last_before.{value_col}")))
    return out.drop("_bucket", "_qorder", "_before", "_last_before")


def interval_events(intervals: DataFrame, key: str, start: Column, end_exclusive: Column,
                    *payload: str) -> DataFrame:
    """+1 at ``start`` and -1 at ``end_exclusive`` for each interval row."""
    base = intervals.select(F.col(key), start.alias("_start"), end_exclusive.alias("_end"), *payload)
    starts = base.select(key, F.col("_start").alias("t"), F.lit(1).alias("delta"),
                         F.lit(False).alias("is_query"), *payload)
    ends = base.select(key, F.col("_end").alias("t"), F.lit(-1).alias("delta"),
                       F.lit(False).alias("is_query"),
                       *[F.lit(None).cast(intervals.schema[p].dataType).alias(p) for p in payload])
    return starts.unionByName(ends)


def count_since(events: DataFrame, key: str, order: list[str], resets: str, bucket: Column) -> DataFrame:
    """Adds ``n_since``: the events of the same ``key`` that came before, back to the
    latest one for which ``resets`` is true, which isn't counted.

    ``order`` names the columns that order a key's events, all different in at least
    one; ``bucket`` grows with them. Counted per (key, bucket); what a bucket leaves open
    is carried on to the next ones. A NULL key is a group of its own.
    """
    staged = events.withColumn("_bucket", bucket)
    place = F.struct(*order)
    last = staged.where(resets).groupBy(key, "_bucket").agg(F.max(place).alias("_last"))
    last = last.select(F.col(key).alias("_pkey"), F.col("_bucket").alias("_pbucket"), "_last")
    same = F.col(key).eqNullSafe(F.col("_pkey")) & (F.col("_bucket") == F.col("_pbucket"))
    # A bucket leaves the events after its last reset, or all if it has none.
    left = staged.join(last, same, "left").groupBy(key, "_bucket").agg(
        F.count(F.when(F.col("_last").isNull() | (place > F.col("_last")), 1)).alias("_left"),
        F.max(F.col("_last").isNotNull().cast("int")).alias("_reset"))
    buckets = Window.partitionBy(key).orderBy("_bucket")
    left = left.withColumn("_stretch", F.sum("_reset").over(buckets)).withColumn(
        "_open", F.sum("_left").over(Window.partitionBy(key, "_stretch").orderBy("_bucket")))
    carried = left.select(F.col(key).alias("_pkey"), F.col("_bucket").alias("_pbucket"),
                          F.coalesce(F.lag("_open").over(buckets), F.lit(0)).alias("_carried"))
    inside = Window.partitionBy(key, "_bucket").orderBy(*order)
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    number = F.row_number().over(inside)
    return staged.join(carried, same).withColumn("_number", number).withColumn(
        "_from", F.max(F.when(F.col(resets), F.col("_number"))).over(before)).withColumn(
        "n_since", F.col("_number") - 1 - F.coalesce("_from", -F.col("_carried"))).drop(
        "_bucket", "_pkey", "_pbucket", "_carried", "_number", "_from")


def running_totals(rows: DataFrame, key: str, time: str, bucket: Column, *,
                   sums: list[str], greatest: list[str]) -> DataFrame:
    """Replaces the columns ``sums`` and ``greatest`` by their running sums and maxima over
    the rows of the same ``key`` up to and with each row. A key has one row for each ``time``.

    Like the other sweeps, each bucket is summed on its own, on top of the totals of the earlier ones.
    """
    def added(name, carried, within):
        return F.coalesce(carried, F.lit(0)) + within if name in sums else F.greatest(carried, within)

    def total(name):
        return F.sum(name) if name in sums else F.max(name)

    names = [*sums, *greatest]
    staged = rows.withColumn("_bucket", bucket)
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = staged.groupBy(key, "_bucket").agg(*(total(name).alias(name) for name in names)).select(
        key, "_bucket", *(total(name).over(earlier).alias(f"_before_{name}") for name in names))
    inside = Window.partitionBy(key, "_bucket").orderBy(time)
    others = [name for name in rows.columns if name not in names]
    return staged.join(carried, [key, "_bucket"]).select(*others, *(
        added(name, F.col(f"_before_{name}"), total(name).over(inside)).alias(name) for name in names))


def previous_time(df: DataFrame, key: str, time: str, *, bucket_width: int,
                  time_value=None) -> DataFrame:
    """The distinct (``key``, ``time``) pairs of ``df`` with ``prev_time``: the
    latest time of the same key strictly earlier (NULL for the first).

    Computed per (key, bucket) with the latest time of all earlier buckets as
    the fallback, so a key with most of the rows is still spread over tasks.
    """
    as_number = time_value or (lambda c: c)
    distinct = df.select(key, time).distinct().withColumn(
        "_bucket", F.floor(as_number(F.col(time)) / F.lit(bucket_width)))
    latest = distinct.groupBy(key, "_bucket").agg(F.max(time).alias("_bucket_max"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    latest = latest.withColumn("_before", F.max("_bucket_max").over(earlier)).drop("_bucket_max")
    inside = Window.partitionBy(key, "_bucket").orderBy(time)
    latest = latest.withColumnRenamed(key, "_pkey").withColumnRenamed("_bucket", "_pbucket")
    prev = distinct.withColumn("_lag", F.lag(time).over(inside)).join(
        latest, on=F.col(key).eqNullSafe(F.col("_pkey")) & (F.col("_bucket") == F.col("_pbucket")),
        how="inner").select(
        key, time, F.coalesce(F.col("_lag"), F.col("_before")).alias("prev_time"))
    return prev
