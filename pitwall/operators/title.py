"""Chances of winning the championship, by playing out the rest of each season."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import is_testing
from pitwall.operators.ratings import SPREAD, START, driver_ratings
from pitwall.operators.results import driver_standings, race_results
from pitwall.sources.tables import DK, EK

#: Seasons played out after each race; a chance is then off by 0.005 on average at most.
SEASONS = 10_000


def title_chances(points: np.ndarray, wins: np.ndarray, ratings: np.ndarray, prizes: np.ndarray, left: int, draw: np.random.Generator) -> np.ndarray:
    """How often each driver ends up first.

    Drivers come in the order that breaks ties; those whose rating is NaN race no more.
    Sorting log strengths with Gumbel noise draws an order place by place, each in
    proportion to strength.
    """
    if not left:
        first = np.lexsort((np.arange(len(points)), -wins, -points))[0]
        return (np.arange(len(points)) == first).astype(float)
    racing = np.flatnonzero(~np.isnan(ratings))
    strength = ratings[racing] * np.log(10) / SPREAD
    total, won = np.tile(points, (SEASONS, 1)), np.tile(wins, (SEASONS, 1))
    every = np.arange(SEASONS)
    for _ in range(left if len(racing) else 0):
        order = racing[np.argsort(-strength - draw.gumbel(size=(SEASONS, len(racing))), axis=1)]
        total[every[:, None], order] += prizes[: len(racing)]
        won[every, order[:, 0]] += 1
    best = total == total.max(axis=1, keepdims=True)
    won = np.where(best, won, -1)
    return np.bincount((won == won.max(axis=1, keepdims=True)).argmax(axis=1), minlength=len(points)) / SEASONS


def _played_out(table: pd.DataFrame) -> pd.DataFrame:
    table = table.sort_values("driver", ignore_index=True)
    one = table.iloc[0]
    prizes = np.zeros(len(table))
    for place, points in zip(one["places"], one["prizes"], strict=True) if one["places"] is not None else ():
        if 1 <= place <= len(prizes):
            prizes[place - 1] = points
    # The race names the seed, so its chances never depend on other races.
    draw = np.random.default_rng(zlib.crc32(f"{one['series']}:{one['season']}:{one['round']}".encode()))
    columns = (table[c].to_numpy(float) for c in ("points_to_date", "wins_to_date", "rating"))
    return table[[*DK, "points_to_date"]].assign(title_chance=title_chances(*columns, prizes, int(one["races_left"]), draw))


def championship_odds(current: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every driver's chance of the title after each race.

    The season's later calendar events are played out among the drivers of the race just
    run, by their ratings at that time.  A place earns the most points that it has brought in
    the season so far.  The races are independent of each other and spread over tasks.
    """
    dated = calendar.select(*EK, "event_date", F.coalesce(is_testing("event_format"), F.lit(False)).alias("_testing"))
    run = race_results(current).select(*DK, "position", "points").join(dated, EK)
    career = Window.partitionBy("series", "driver").orderBy("event_date", "season", "round")
    rated = run.join(driver_ratings(current, calendar).select(*DK, "rating_after"), DK, "left")
    entrants = rated.select(*DK, F.coalesce(F.last("rating_after", ignorenulls=True).over(career), F.lit(START)).alias("rating"))

    when = F.struct("event_date", "round")
    races = run.select(*EK, when.alias("_when")).distinct()
    season = ["series", "season"]
    later = dated.where("not _testing").select(*season, when.alias("_then"))
    left = races.join(later, season, "left").groupBy(*EK).agg(F.count_if(F.col("_then") > F.col("_when")).alias("races_left"))
    # One row for each place and race of a season, joined to the season's later races.
    best = run.where("position is not null").groupBy(*season, when.alias("_then"), F.col("position").cast("int").alias("place")).agg(F.max("points").alias("points"))
    so_far = races.join(best, season).where(F.col("_then") <= F.col("_when")).groupBy(*EK, "place").agg(F.coalesce(F.max("points"), F.lit(0.0)).alias("points"))
    prizes = so_far.groupBy(*EK).agg(F.collect_list(F.struct("place", "points")).alias("_p")).select(*EK, F.col("_p.place").alias("places"), F.col("_p.points").alias("prizes"))

    table = driver_standings(current, calendar).drop("standing").join(entrants, DK, "left").join(left, EK).join(prizes, EK, "left")
    return table.groupBy(*EK).applyInPandas(_played_out, "series string, season int, round int, driver string, points_to_date double, title_chance double")
