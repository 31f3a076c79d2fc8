"""Calendar selection: training windows, completed and Grand Prix events,
event resolution, upcoming targets and revision audits.

All operators work on every series at once; the calendar is small, but
nothing here assumes so (no collect, no Python loop over events).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import is_grand_prix, is_testing, tidy_code
from pitwall.operators.current import latest_entry_rows
from pitwall.sources.tables import EK


def _as_date(as_of: dt.date | str) -> dt.date:
    return as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)


def season_window(as_of: dt.date | str, early_shift: bool = True) -> tuple[int, int]:
    """The two training seasons for a date.

    Seasons y-1 and y, where y is the year of ``as_of``; with ``early_shift``
    and a date in January or February the window moves back to y-2 and y-1,
    since the new season has not started yet.
    """
    d = _as_date(as_of)
    if early_shift and d.month <= 2:
        return d.year - 2, d.year - 1
    return d.year - 1, d.year


def training_seasons(schedule: DataFrame, as_of, early_shift: bool = True) -> DataFrame:
    """Distinct (series, season) of the calendar inside the training window."""
    lo, hi = season_window(as_of, early_shift)
    return schedule.where(F.col("season").between(lo, hi)).select("series", "season").distinct()


def completed_events(calendar: DataFrame, as_of) -> DataFrame:
    """Events already run: current-season events dated before ``as_of`` and
    every event of other seasons (no date check there)."""
    d = _as_date(as_of)
    future = (F.col("season") == d.year) & (F.col("event_date") >= F.lit(d))
    return calendar.where(~F.coalesce(future, F.lit(False))).select(
        *EK, "event_date", "event_format"
    )


def grand_prix_events(calendar: DataFrame) -> DataFrame:
    """Events whose name contains 'grand prix' in any letter case."""
    return calendar.where(is_grand_prix("event_name")).select(*EK, "event_name")


def distinct_events(schedule: DataFrame, as_of) -> DataFrame:
    """Event selection over raw (distinct) calendar rows, filter first.

    Testing events, non-Grand-Prix names and rows of season ``year(as_of)``
    dated on or after ``as_of`` are dropped; only surviving rows compete for
    their event key, and the earliest date then smallest name wins.
    """
    d = _as_date(as_of)
    future = (F.col("season") == d.year) & (F.col("event_date") >= F.lit(d))
    kept = schedule.where(
        ~is_testing("event_format") & is_grand_prix("event_name") & ~F.coalesce(future, F.lit(False))
    )
    pick = Window.partitionBy(*EK).orderBy(
        F.col("event_date").asc_nulls_last(), F.col("event_name").asc_nulls_last()
    )
    return (
        kept.withColumn("_rn", F.row_number().over(pick))
        .where("_rn = 1")
        .select(*EK, "event_name", "event_date")
    )


def in_training(as_of, early_shift: bool = True) -> Column:
    """Whether a row of the current calendar is a completed Grand Prix of the two
    training seasons.

    Only season ``year(as_of)`` is date-checked; the earlier season is taken whole.
    """
    d = _as_date(as_of)
    lo, hi = season_window(d, early_shift)
    future = (F.col("season") == d.year) & (F.col("event_date") >= F.lit(d))
    return (
        F.col("season").between(lo, hi)
        & ~is_testing("event_format")
        & is_grand_prix("event_name")
        & ~F.coalesce(future, F.lit(False))
    )


def training_events(calendar: DataFrame, as_of, early_shift: bool = True) -> DataFrame:
    """Completed Grand Prix events of the two training seasons, one per key.

    Works on the current calendar.
    """
    return calendar.where(in_training(as_of, early_shift)).select(*EK, "event_name", "event_date")


def event_requests(calendar: DataFrame, extra_identifier: str = "Atlantis Ring") -> DataFrame:
    """Identifiers to resolve, built from the calendar itself.

    Every row contributes its round as text, its event name as published and
    its lower-cased location; ``extra_identifier`` is added once per series
    season as a name that should not resolve.
    """
    from_rows = calendar.select(
        "series",
        "season",
        F.explode(
            F.array(
                F.col("round").cast("string"),
                F.col("event_name"),
                F.lower("location"),
            )
        ).alias("identifier"),
    )
    extra = calendar.select("series", "season", F.lit(extra_identifier).alias("identifier"))
    return from_rows.unionByName(extra).where(F.col("identifier").isNotNull()).distinct()


def resolve_event(requests: DataFrame, calendar: DataFrame) -> DataFrame:
    """Resolve (series, season, identifier) to a round of that series season.

    An integer numeral matches the round with that number.  Otherwise an
    exact event-name match wins; failing that, names containing a match of
    the identifier read as a case-insensitive (Unicode) regular expression.
    Among matches of the winning tier the smallest round, then earliest date,
    is taken.  Unmatched requests keep null round and date.

    The candidate join is an equi-join on (series, season), so each request
    meets only the events of its own season.
    """
    req = requests.select("series", "season", "identifier").distinct()
    cal = calendar.select(
        "series",
        "season",
        F.col("round").alias("_round"),
        F.col("event_name").alias("_name"),
        F.col("event_date").alias("_date"),
    )
    numeral = F.col("identifier").rlike(r"^[0-9]+$")
    tier = (
        F.when(numeral, F.when(F.col("_round") == F.col("identifier").try_cast("int"), F.lit(0)))
        .when(F.col("_name") == F.col("identifier"), F.lit(1))
        .when(F.expr("regexp_like(_name, concat('(?iu)', identifier))"), F.lit(2))
    )
    cand = (
        req.join(cal, ["series", "season"], "inner")
        .withColumn("_tier", tier)
        .where(F.col("_tier").isNotNull())
    )
    pick = Window.partitionBy("series", "season", "identifier").orderBy(
        "_tier", F.col("_round").asc_nulls_last(), F.col("_date").asc_nulls_last()
    )
    best = (
        cand.withColumn("_rn", F.row_number().over(pick))
        .where("_rn = 1")
        .select(
            "series",
            "season",
            "identifier",
            F.col("_round").alias("resolved_round"),
            F.col("_date").alias("event_date"),
        )
    )
    return req.join(best, ["series", "season", "identifier"], "left")


def upcoming_events(calendar: DataFrame, entries: DataFrame, as_of="2025-09-15") -> DataFrame:
    """Next non-testing event of each series on or after ``as_of``, with the
    number of distinct drivers on its latest published entry list."""
    d = _as_date(as_of)
    pick = Window.partitionBy("series").orderBy(
        F.col("event_date").asc_nulls_last(), F.col("round").asc_nulls_last()
    )
    nxt = (
        calendar.where(~is_testing("event_format") & (F.col("event_date") >= F.lit(d)))
        .withColumn("_rn", F.row_number().over(pick))
        .where("_rn = 1")
        .select(*EK, "event_name", "event_date")
    )
    entered = (
        latest_entry_rows(entries)
        .groupBy(*EK)
        .agg(F.countDistinct(tidy_code("driver")).alias("entered_drivers"))
    )
    return nxt.join(entered, EK, "left").select(
        *EK,
        "event_name",
        "event_date",
        F.coalesce("entered_drivers", F.lit(0)).cast("bigint").alias("entered_drivers"),
    )


def calendar_revisions(schedule: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rescheduled events: keys whose distinct rows carry two or more dates.

    ``first_event_date`` comes from the earliest-published row (ties: earliest
    date), ``current_event_date`` from the current calendar row.
    """
    first = F.min_by(
        "event_date", F.struct(F.col("published_at"), F.col("event_date"))
    ).alias("first_event_date")
    per_ek = (
        schedule.groupBy(*EK)
        .agg(
            F.countDistinct("event_date").alias("_dates"),
            F.count(F.lit(1)).alias("revisions"),
            first,
        )
        .where("_dates >= 2")
    )
    cur = calendar.select(*EK, F.col("event_date").alias("current_event_date"))
    return per_ek.join(cur, EK, "inner").select(
        *EK,
        "first_event_date",
        "current_event_date",
        F.datediff("current_event_date", "first_event_date").cast("int").alias("shift_days"),
        F.col("revisions").cast("bigint"),
    )
