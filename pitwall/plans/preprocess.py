"""Feature preparation: median imputation (exact, approximate and per event),
feature-list alignment, categorical one-hot levels and the train/test split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from pitwall.session import reliable
from pitwall.sources.tables import DK, EK


def feature_columns(df: DataFrame, keys: Sequence[str] = (*DK, "first_seq"), label: str | None = "position") -> tuple[list[str], list[str]]:
    """Numeric and categorical features: every column but the keys and label whose type is
    a number or boolean, or a text."""
    fields = [f for f in df.schema.fields if f.name not in {*keys, label}]
    numeric = [f.name for f in fields if isinstance(f.dataType, (NumericType, BooleanType))]
    return numeric, [f.name for f in fields if isinstance(f.dataType, StringType)]


#: Values of one column that a single task may sort to find a median.
SORTED_VALUES = 500_000


def column_medians(df: DataFrame, cols: Sequence[str], approx_accuracy: int | None = None) -> dict[str, float | None]:
    """Median of the non-null values of each column.

    Exact by default (mean of the middle two for an even count); with
    ``approx_accuracy`` a mergeable ``percentile_approx`` summary is used.
    """
    if not cols:
        return {}
    if approx_accuracy is None:
        return _exact_medians(df.select(*(F.col(c).cast("double").alias(c) for c in cols)), cols)
    row = df.agg(*(F.percentile_approx(F.col(c).cast("double"), 0.5, approx_accuracy).alias(c) for c in cols)).first()
    return {c: (None if row[c] is None else float(row[c])) for c in cols}


def _exact_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Close in on the middle of each column with approximate quantiles, counting
    what lies below, until the values in between are few enough to sort."""
    counts = df.agg(*(F.count(c).alias(c) for c in cols)).first()
    found: dict[str, float | None] = {c: None for c in cols if not counts[c]}
    # Of each column: lowest and highest candidate, values below, values in between.
    spans = {c: (float("-inf"), float("inf"), 0, counts[c]) for c in cols if counts[c]}
    while wide := {c: x for c, x in spans.items() if x[3] > SORTED_VALUES and x[0] < x[1]}:
        inside = {c: F.when(F.col(c).between(lo, hi), F.col(c)) for c, (lo, hi, _, _) in wide.items()}
        middle = {c: ((counts[c] - 1) / 2 - below) / n for c, (_, _, below, n) in wide.items()}
        near = {c: [max(0.0, m - 0.005), min(1.0, m + 0.005)] for c, m in middle.items()}
        ends = df.agg(*(F.percentile_approx(inside[c], near[c], 10_000).alias(c) for c in wide)).first()
        tally = df.agg(*(F.array(F.count_if(F.col(c) < ends[c][0]), F.count_if(F.col(c).between(*ends[c]))).alias(c) for c in wide)).first()
        for c in wide:
            spans[c] = (*ends[c], *tally[c])
    found |= {c: lo for c, (lo, hi, _, _) in spans.items() if lo == hi}
    rest = {c: x for c, x in spans.items() if c not in found}
    if rest:
        held = df.agg(*(F.sort_array(F.collect_list(F.when(F.col(c).between(lo, hi), F.col(c)))).alias(c) for c, (lo, hi, _, _) in rest.items()))
        places = {c: [(counts[c] - 1) // 2 - below, counts[c] // 2 - below] for c, (_, _, below, _) in rest.items()}
        row = held.select(*(((F.get(c, F.lit(a)) + F.get(c, F.lit(b))) / 2).alias(c) for c, (a, b) in places.items())).first()
        found |= {c: float(row[c]) for c in rest}
    return {c: found[c] for c in cols}


def fill_with(df: DataFrame, values: dict[str, float | None], as_double: bool = True) -> DataFrame:
    """Replaces nulls of each column by its value; a None value leaves it null."""
    out = df
    for c, v in values.items():
        base = F.col(c).cast("double") if as_double else F.col(c)
        out = out.withColumn(c, F.coalesce(base, F.lit(v).cast("double")) if v is not None else base)
    return out


def impute_median(df: DataFrame, cols: Sequence[str], approx_accuracy: int | None = None) -> tuple[DataFrame, dict]:
    """Fills each column's nulls with its median over the whole table.

    Returns the filled frame and the medians used (to save beside a model).
    An all-null column stays null.  Columns become doubles.
    """
    med = column_medians(df, cols, approx_accuracy)
    return fill_with(df, med), med


def impute_event_median(
    df: DataFrame, cols: Sequence[str], fallback: dict[str, float | None] | None = None, keys: Sequence[str] = EK
) -> DataFrame:
    """Fills nulls with the median of the same event's rows, else ``fallback``.

    One grouped exact-median aggregate per event joined back on the event key.
    """
    fallback = fallback or {}
    meds = df.groupBy(*keys).agg(*[F.median(F.col(c).cast("double")).alias(f"_med_{c}") for c in cols])
    out = df.join(meds, list(keys), "left")
    for c in cols:
        parts = [F.col(c).cast("double"), F.col(f"_med_{c}")]
        if fallback.get(c) is not None:
            parts.append(F.lit(float(fallback[c])))
        out = out.withColumn(c, F.coalesce(*parts))
    return out.drop(*[f"_med_{c}" for c in cols])


def align_features(df: DataFrame, feature_names: Sequence[str], keys: Sequence[str] = DK) -> DataFrame:
    """Keys plus exactly ``feature_names`` in that order.

    Unknown columns are dropped, missing ones are added as 0.0, and all
    features become doubles.
    """
    present = set(df.columns)
    return df.select(
        *keys,
        *[
            (F.col(c).cast("double") if c in present else F.lit(0.0)).alias(c)
            for c in feature_names
        ],
    )


def category_levels(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-null values of a column with their 0-based index in code
    point order.  The level table has one row per category value."""
    levels = numbered(df.where(F.col(col).isNotNull()).select(col).distinct(), [F.col(col)])
    return levels.select(col, F.col("number").cast("int").alias("level_index"))


def encode_category(df: DataFrame, levels: DataFrame, col: str) -> DataFrame:
    """Adds ``level_index`` (null for a null or unseen value, which encodes as
    all zeros) and ``levels`` (the number of indicator columns)."""
    n = levels.count()
    return df.join(levels.select(col, "level_index"), col, "left").withColumn("levels", F.lit(n).cast("int"))


def split_train_test(df: DataFrame, keys: Sequence[str] = DK, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Adds ``is_test``: a fixed function of the seed and the key columns.

    A 64-bit xxHash of (seed, keys) mapped to [0, 1); keys below
    ``test_share`` are test.  The split does not depend on row order,
    partitioning or the other rows, and adding rows never moves a key.
    Passing only the event key keeps all drivers of an event together.
    """
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(1_000_000))
    return df.withColumn("is_test", (h.cast("double") / F.lit(1_000_000.0)) < F.lit(test_share))


def numbered(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Adds ``number``: 0, 1, 2... in a given order of all rows.

    Tasks sort and count their own ranges; only the sizes of the ranges meet in one place.
    """
    names = [f"_order_{i}" for i in range(len(order))]
    sorted_ = df.withColumns(dict(zip(names, order, strict=True))).repartitionByRange(*names).sortWithinPartitions(*names).drop(*names)
    placed = sorted_.withColumn("_place", F.monotonically_increasing_id()).withColumn("_range", F.shiftright("_place", 33)).transform(reliable)
    sizes = placed.groupBy("_range").agg(F.count("*").alias("_rows"))
    before = sizes.select("_range", (F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")).alias("_before"))
    return placed.join(before, "_range").withColumn("number", F.col("_before") + F.col("_place").bitwiseAND((1 << 33) - 1)).drop("_range", "_place", "_before")


def with_partners(df: DataFrame, keys: Sequence[str], seed: int = 42) -> DataFrame:
    """Each row (``own``) beside another one (``partner``), so that every row is the
    partner of exactly one.  The pairs follow from the seed and the keys alone."""
    shuffled = [[F.xxhash64(F.lit(seed + turn), *keys), *map(F.col, keys)] for turn in (0, 1)]
    own, partner = (numbered(df, order).select("number", F.struct(*df.columns).alias(name)) for order, name in zip(shuffled, ("own", "partner"), strict=True))
    return own.join(partner, "number").drop("number")
