"""Ordered fills that scale past a hot partition.

A forward fill "last non-null value on an earlier row of the session" is a
running window over the whole session.  A plain window partitioned by the
session puts a whole session into one task, which fails when one session
(say, a multi-day test) holds a large share of all rows.

These helpers split each partition into sub-groups that lead the ordering
(for example the driver, when rows are ordered by driver first, or a time
bucket when rows are ordered by time):

1. fill inside each (partition, sub-group) with a running window;
2. find each sub-group's last non-null value per column, from a table that
   has only what this takes, so the rows themselves are read once;
3. carry those values across sub-groups with a small window over the
   sub-group table, and patch the rows still null.

Only step 1 touches whole rows, and it is partitioned by the finer key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def forward_fill(
    df: DataFrame,
    narrow: DataFrame,
    cols: Sequence[str],
    partition_by: Sequence[str],
    sub_group: Sequence[str],
    order_by: Sequence[str],
    backfill: bool = False,
) -> DataFrame:
    """Replace nulls in ``cols`` by the last non-null value on an earlier row.

    Rows are ordered within ``partition_by`` by ``sub_group`` columns first,
    then ``order_by``, all ascending with nulls first (struct ordering).
    Leading nulls of a partition stay null, unless ``backfill`` is set: then
    they take the partition's first non-null value (a forward-then-backward
    fill).

    ``narrow`` has the columns named here for every sub-group and every row with
    a value in ``cols``.  Repeated rows in it change nothing, so it can come from
    a cheaper read than ``df``.
    """
    part = list(partition_by)
    grp = part + list(sub_group)
    within = (
        Window.partitionBy(*grp)
        .orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = df.select(
        "*", *[F.last(c, ignorenulls=True).over(within).alias(f"_ff_{c}") for c in cols]
    )
    key = _order_struct(order_by)
    valued = {c: F.when(F.col(c).isNotNull(), key) for c in cols}
    summary = [F.max_by(F.col(c), valued[c]).alias(f"_gl_{c}") for c in cols]
    if backfill:
        summary += [F.min_by(F.col(c), valued[c]).alias(f"_gf_{c}") for c in cols]
    per_group = narrow.groupBy(*grp).agg(*summary)
    order_groups = [F.col(c).asc_nulls_first() for c in sub_group]
    before = Window.partitionBy(*part).orderBy(*order_groups).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [F.last(f"_gl_{c}", ignorenulls=True).over(before).alias(f"_ci_{c}") for c in cols]
    if backfill:
        whole = Window.partitionBy(*part).orderBy(*order_groups).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        carry_cols += [F.first(f"_gf_{c}", ignorenulls=True).over(whole).alias(f"_bf_{c}") for c in cols]
    carry = per_group.select(*grp, *carry_cols)
    out = filled.join(carry, grp, "left")
    for c in cols:
        parts = [F.col(f"_ff_{c}"), F.col(f"_ci_{c}")]
        if backfill:
            parts.append(F.col(f"_bf_{c}"))
        out = out.withColumn(c, F.coalesce(*parts))
    helpers = [f"_{p}_{c}" for c in cols for p in (["ff", "ci", "bf"] if backfill else ["ff", "ci"])]
    return out.drop(*helpers)
