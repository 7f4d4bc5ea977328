"""Ordered-series neighbours that stay parallel when one series is huge.

Telemetry, lap and weather operators need the rows just before and after each
row of a series (one car in one session, say). ``Window.partitionBy(series)``
would send a whole series to one task, and one car can hold a large share of
all samples. Instead each series is cut into buckets of its ordering key, so
the heavy lifting is a window over ``(series, bucket)``:

1. one shuffle on ``(series, bucket)``; within a bucket ``lag``/``lead`` give
   the neighbours of every row whose neighbours are in the same bucket;
2. a small per-bucket table holds each bucket's first and last few rows and
   its row count; windows over that table hand every bucket the rows just
   outside it and its offset in the series. They run in two levels: within
   groups of ``GROUP`` consecutive buckets, and across one summary row per
   group, so even a series holding a large share of all rows never puts more
   than a bounded slice of its summary in one task;
3. joining that table back on ``(series, bucket)`` fills the few rows at
   bucket edges. The big side is already partitioned on those keys, so it is
   not shuffled again.

The result equals a plain per-series window, row for row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POS = "series_pos"
LEN = "series_len"
# Buckets per group in the two-level stitching of bucket edges.
GROUP = 1024


def prev_name(column: str, i: int) -> str:
    return f"{column}__prev{i}"


def next_name(column: str, i: int) -> str:
    return f"{column}__next{i}"


def around_name(column: str) -> str:
    return f"{column}__around"


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[Column],
    values: Sequence[str],
    before: int = 0,
    after: int = 0,
    group: int = GROUP,
    keyed: bool = False,
    bucket_source: str | None = None,
    arrays: bool = False,
) -> DataFrame:
    """Add each row's neighbours within its series.

    ``keys`` name the series, ``bucket`` a column that is constant or
    non-decreasing along ``order`` within a series (so buckets are ordered
    slices of it), and ``order`` the total order of rows. For every column in
    ``values`` the result gains ``{c}__prev{i}`` (i = 1..before) and
    ``{c}__next{i}`` (i = 1..after), NULL where the series has no such row,
    plus ``series_pos`` (1-based position) and ``series_len``. Rows with a
    NULL key or bucket pass through with NULL neighbours; ``keyed=True`` leaves
    them out and so skips that extra read. ``bucket_source`` names the column
    that the bucket is computed from, NULL in the same rows: the filter of the
    extra read then reaches the files. With ``arrays`` the neighbours come as one array,
    ``{c}__around``, from the farthest before the row over its own value to the farthest
    after it; many neighbours then make shorter code.
    """
    keys = list(keys)
    part = [*keys, bucket]
    source = df
    df = df.filter(_known(part))
    w = Window.partitionBy(*part).orderBy(*order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    x = df.withColumn("_rn", F.row_number().over(w)).withColumn("_cnt", F.count(F.lit(1)).over(whole))
    for i in range(1, before + 1):
        for c in values:
            x = x.withColumn(f"_lag_{c}_{i}", F.lag(c, i).over(w))
    for i in range(1, after + 1):
        for c in values:
            x = x.withColumn(f"_lead_{c}_{i}", F.lead(c, i).over(w))

    # Per bucket: its row count and its first `after` and last `before` rows.
    # Edge rows carry every input column so that this branch reads the same
    # shuffle as the rows themselves (the shuffle then runs once).
    carried = [*values, *[c for c in df.columns if c not in values and c not in part]]
    row = F.struct(F.col("_rn").alias("rn"), *[F.col(c) for c in carried])
    rn, cnt = F.col("_rn"), F.col("_cnt")
    edge = x.filter((rn <= after) | (rn > cnt - before) | (rn == cnt))
    aggs = [F.max("_cnt").alias("_bcnt")]
    if before:
        aggs.append(F.sort_array(F.collect_list(F.when(rn > cnt - before, row))).alias("_tail"))
    if after:
        aggs.append(F.sort_array(F.collect_list(F.when(rn <= after, row))).alias("_head"))
    buckets = edge.groupBy(*part).agg(*aggs)

    stitched = _stitch(buckets, keys, bucket, before, after, group)

    # A plain equi-join keeps the rows' hash partitioning on (series, bucket),
    # so a shuffle join does not move them again.
    y = x.join(stitched, on=part, how="left")
    out = [F.col(c) for c in df.columns]
    if arrays:
        out += [_around(c, before, after).alias(around_name(c)) for c in values]
    for i in range(1, 0 if arrays else before + 1):
        for c in values:
            outside = F.get(F.col("_prev"), F.lit(i) - rn).getField(c)
            out.append(F.when(rn > i, F.col(f"_lag_{c}_{i}")).otherwise(outside).alias(prev_name(c, i)))
    for i in range(1, 0 if arrays else after + 1):
        for c in values:
            outside = F.get(F.col("_next"), rn + i - cnt - 1).getField(c)
            out.append(F.when(rn + i <= cnt, F.col(f"_lead_{c}_{i}")).otherwise(outside).alias(next_name(c, i)))
    out.append((F.col("_offset") + rn).alias(POS))
    out.append(F.col(LEN))
    result = y.select(*out)
    if keyed:
        return result
    return result.unionByName(_orphans(source, [*keys, bucket_source or bucket], result))


def _around(c: str, before: int, after: int) -> Column:
    """The values around a row; only rows at the edge of a bucket look outside it."""
    rn, cnt = F.col("_rn"), F.col("_cnt")
    inside = F.array(*[f"_lag_{c}_{i}" for i in range(before, 0, -1)], c, *[f"_lead_{c}_{i}" for i in range(1, after + 1)])

    def filled(value: Column, i: Column) -> Column:
        at = rn + i - before
        if before:
            value = F.when(at < 1, F.get(F.col("_prev"), -at).getField(c)).otherwise(value)
        if after:
            value = F.when(at > cnt, F.get(F.col("_next"), at - cnt - 1).getField(c)).otherwise(value)
        return value

    return F.when((rn > before) & (rn <= cnt - after), inside).otherwise(F.transform(inside, filled))


def _known(part: list[str]) -> Column:
    cond = None
    for c in part:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return cond


def _orphans(source: DataFrame, part: list[str], result: DataFrame) -> DataFrame:
    """Rows with a NULL series key or bucket belong to no series: they pass
    through with NULL neighbour and position columns. Filtering them out of
    both branches explicitly keeps the two branches' plans identical, so they
    share one shuffle."""
    extra = [f for f in result.schema.fields if f.name not in source.columns]
    rows = source.filter(~_known(part))
    return rows.select(*source.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in extra])


def _join_on_keys(rows: DataFrame, per_bucket: DataFrame, part: list[str]) -> DataFrame:
    """Left join of two small per-bucket tables on their keys. The keys
    compare null-safely, so the optimizer infers no filter that would reach
    back into the shared shuffle of the rows."""
    renamed = per_bucket.select(*[F.col(c).alias(f"_k_{c}") if c in part else F.col(c) for c in per_bucket.columns])
    cond = None
    for c in part:
        eq = rows[c].eqNullSafe(renamed[f"_k_{c}"])
        cond = eq if cond is None else cond & eq
    return rows.join(renamed, cond, "left").drop(*[f"_k_{c}" for c in part])


def _nearest_first(arrays: Column, k: int) -> Column:
    """The last ``k`` rows of consecutive row lists, nearest (last) first."""
    return F.slice(F.reverse(F.flatten(arrays)), 1, k)


def _ordered_rows(field: str) -> Column:
    """A group's bucket row lists in bucket order, concatenated."""
    listed = F.sort_array(F.collect_list(F.struct(F.col("_b").alias("b"), F.col(field).alias("rows"))))
    return F.flatten(F.transform(listed, lambda e: e["rows"]))


def _stitch(buckets: DataFrame, keys: list[str], bucket: str, before: int, after: int, group: int) -> DataFrame:
    """Per bucket: rows before it in the series (nearest first), rows after
    it, its offset in the series and the series length, from one summary row
    per bucket (``_bcnt``, ``_tail``, ``_head``)."""
    g = buckets.withColumn("_group", F.floor(F.col(bucket) / F.lit(group)).cast("bigint"))
    w1 = Window.partitionBy(*keys, "_group").orderBy(bucket)
    level1 = [
        *[F.col(k) for k in keys], F.col(bucket), F.col("_group"),
        F.coalesce(F.sum("_bcnt").over(w1.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off1"),
    ]
    if before:
        level1.append(_nearest_first(F.collect_list("_tail").over(w1.rowsBetween(-before, -1)), before).alias("_prev1"))
    if after:
        later = F.flatten(F.collect_list("_head").over(w1.rowsBetween(1, after)))
        level1.append(F.slice(later, 1, after).alias("_next1"))
    inner = g.select(*level1)

    aggs = [F.sum("_bcnt").alias("_gcnt")]
    if before:
        aggs.append(F.slice(F.reverse(_ordered_rows("_tail")), 1, before).alias("_gtail"))
    if after:
        aggs.append(F.slice(_ordered_rows("_head"), 1, after).alias("_ghead"))
    groups = g.withColumn("_b", F.col(bucket)).groupBy(*keys, "_group").agg(*aggs)
    w2 = Window.partitionBy(*keys).orderBy("_group")
    level2 = [
        *[F.col(k) for k in keys], F.col("_group"),
        F.coalesce(F.sum("_gcnt").over(w2.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off2"),
        F.sum("_gcnt").over(w2.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias(LEN),
    ]
    if before:
        # Each _gtail is nearest first; take the groups before, nearest group first.
        prior = F.reverse(F.collect_list("_gtail").over(w2.rowsBetween(-before, -1)))
        level2.append(F.slice(F.flatten(prior), 1, before).alias("_prev2"))
    if after:
        later = F.flatten(F.collect_list("_ghead").over(w2.rowsBetween(1, after)))
        level2.append(F.slice(later, 1, after).alias("_next2"))
    outer = groups.select(*level2)

    j = _join_on_keys(inner, outer, [*keys, "_group"])
    cols = [*[F.col(k) for k in keys], F.col(bucket), (F.col("_off1") + F.col("_off2")).alias("_offset"), F.col(LEN)]
    if before:
        cols.append(F.slice(F.concat(F.col("_prev1"), F.col("_prev2")), 1, before).alias("_prev"))
    if after:
        cols.append(F.slice(F.concat(F.col("_next1"), F.col("_next2")), 1, after).alias("_next"))
    return j.select(*cols)


def with_nearest(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    position: str,
    values: Sequence[str],
    group: int = GROUP,
    keyed: bool = False,
) -> DataFrame:
    """Add, for every column in ``values``, the nearest known value at or
    before the row and at or after it, with its position:
    ``{c}__before`` / ``{c}__before_at`` and ``{c}__after`` / ``{c}__after_at``.

    Rows are ordered by ``position`` (unique within a series). A known value
    may lie any distance away: within a bucket running windows find it, and
    windows over bucket and group summaries carry it across buckets, so no
    task holds a whole series. Rows with a NULL key or bucket pass through with
    NULLs; ``keyed=True`` leaves them out and so skips an extra read.
    """
    keys = list(keys)
    part = [*keys, bucket]
    source = df
    df = df.filter(_known(part))
    asc = Window.partitionBy(*part).orderBy(F.col(position).asc()).rowsBetween(Window.unboundedPreceding, 0)
    desc = Window.partitionBy(*part).orderBy(F.col(position).desc()).rowsBetween(Window.unboundedPreceding, 0)
    known = {c: F.struct(F.col(position).alias("at"), F.col(c).alias("v")) for c in values}
    x = df.withColumns({f"_k_{c}": F.when(F.col(c).isNotNull(), known[c]) for c in values})
    # All columns of one direction together: one sort and one window for each direction.
    x = x.withColumns({f"_lb_{c}": F.last(f"_k_{c}", ignorenulls=True).over(asc) for c in values})
    x = x.withColumns({f"_la_{c}": F.last(f"_k_{c}", ignorenulls=True).over(desc) for c in values})
    summary = x.groupBy(*part).agg(
        *[F.max(f"_k_{c}").alias(f"_bmax_{c}") for c in values],
        *[F.min(f"_k_{c}").alias(f"_bmin_{c}") for c in values],
    ).withColumn("_group", F.floor(F.col(bucket) / F.lit(group)).cast("bigint"))
    # Carry known values across buckets in two levels: within a group of
    # buckets, then across one summary row per group.
    up1 = Window.partitionBy(*keys, "_group").orderBy(F.col(bucket).asc()).rowsBetween(Window.unboundedPreceding, -1)
    down1 = Window.partitionBy(*keys, "_group").orderBy(F.col(bucket).desc()).rowsBetween(Window.unboundedPreceding, -1)
    inner = summary.select(
        *part, "_group",
        *[F.last(f"_bmax_{c}", ignorenulls=True).over(up1).alias(f"_cb1_{c}") for c in values],
        *[F.last(f"_bmin_{c}", ignorenulls=True).over(down1).alias(f"_ca1_{c}") for c in values],
    )
    groups = summary.groupBy(*keys, "_group").agg(
        *[F.max(f"_bmax_{c}").alias(f"_gmax_{c}") for c in values],
        *[F.min(f"_bmin_{c}").alias(f"_gmin_{c}") for c in values],
    )
    up2 = Window.partitionBy(*keys).orderBy(F.col("_group").asc()).rowsBetween(Window.unboundedPreceding, -1)
    down2 = Window.partitionBy(*keys).orderBy(F.col("_group").desc()).rowsBetween(Window.unboundedPreceding, -1)
    outer = groups.select(
        *keys, "_group",
        *[F.last(f"_gmax_{c}", ignorenulls=True).over(up2).alias(f"_cb2_{c}") for c in values],
        *[F.last(f"_gmin_{c}", ignorenulls=True).over(down2).alias(f"_ca2_{c}") for c in values],
    )
    j = _join_on_keys(inner, outer, [*keys, "_group"])
    carried = j.select(
        *part,
        *[F.coalesce(F.col(f"_cb1_{c}"), F.col(f"_cb2_{c}")).alias(f"_cb_{c}") for c in values],
        *[F.coalesce(F.col(f"_ca1_{c}"), F.col(f"_ca2_{c}")).alias(f"_ca_{c}") for c in values],
    )
    y = x.join(carried, on=part, how="left")
    out = [F.col(c) for c in df.columns]
    for c in values:
        before = F.coalesce(F.col(f"_lb_{c}"), F.col(f"_cb_{c}"))
        after = F.coalesce(F.col(f"_la_{c}"), F.col(f"_ca_{c}"))
        out += [before["v"].alias(f"{c}__before"), before["at"].alias(f"{c}__before_at"),
                after["v"].alias(f"{c}__after"), after["at"].alias(f"{c}__after_at")]
    result = y.select(*out)
    return result if keyed else result.unionByName(_orphans(source, part, result))
