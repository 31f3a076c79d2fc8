"""Race pace of the drivers, freed from tyres and fuel."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.sources.tables import SK

#: Share of a regressor's spread below which it counts as fixed by the others.
FIXED = 1e-10


def _driver_terms(cells: pd.DataFrame) -> pd.DataFrame:
    """Least squares for one session, from sums by driver and compound.

    Driver means are taken out first, which leaves one small system for compounds, tyre
    age and lap number whatever the number of laps.
    """
    drivers, driver = np.unique(cells["driver"], return_inverse=True)
    compounds, compound = np.unique(cells["compound"], return_inverse=True)
    n, age, lap = (cells[c].to_numpy(np.int64) for c in ("n", "age", "lap"))
    # Times count from the session's mean, so that little is lost in the sums.
    base = int(cells["ms"].sum() // n.sum())
    ms, age_ms, lap_ms = (cells[c].to_numpy(np.int64) - base * of for c, of in (("ms", n), ("age_ms", age), ("lap_ms", lap)))
    kinds = len(compounds)
    laps, times = np.zeros(len(drivers)), np.zeros(len(drivers))
    sums, squares, products = np.zeros((len(drivers), kinds + 2)), np.zeros((kinds + 2, kinds + 2)), np.zeros(kinds + 2)
    np.add.at(laps, driver, n)
    np.add.at(times, driver, ms)
    for column, values in ((compound, n), (kinds, age), (kinds + 1, lap)):
        np.add.at(sums, (driver, column), values)
    np.add.at(squares, (compound, compound), n)
    for column, values in ((kinds, age), (kinds + 1, lap)):
        np.add.at(squares, (compound, column), values)
        np.add.at(squares, (column, compound), values)
    squares[kinds, kinds], squares[-1, -1] = cells["age_age"].sum(), cells["lap_lap"].sum()
    squares[kinds, -1] = squares[-1, kinds] = cells["age_lap"].sum()
    np.add.at(products, compound, ms)
    products[kinds:] = age_ms.sum(), lap_ms.sum()
    means = sums / laps[:, None]
    squares -= sums.T @ means
    products -= means.T @ times
    spread = np.sqrt(np.where(np.diag(squares) > 1e-6, np.diag(squares), 1))
    share, axes = np.linalg.eigh(squares / np.outer(spread, spread))
    told = share > FIXED
    # The drivers' terms are settled if nothing left open would tell them apart.
    apart = (means - means[0]) / spread
    settled = bool(np.all(np.abs(apart @ axes[:, ~told]) < 1e-8))
    effects = axes[:, told] @ (axes[:, told].T @ (products / spread) / share[told])
    terms = times / laps - apart @ effects
    found = pd.DataFrame({c: cells[c].iloc[0] for c in SK}, index=range(len(drivers)))
    gap = np.round((terms - terms.min()) / 1000, 9)
    rank = np.empty(len(drivers), int)
    rank[np.argsort(gap, kind="stable")] = np.arange(1, len(drivers) + 1)
    return found.assign(
        driver=drivers, clean_laps=laps.astype(int), pace_gap_sec=gap if settled else None, pace_rank=pd.array(rank if settled else [None] * len(rank), "Int32")
    )


def race_pace(laps: DataFrame) -> DataFrame:
    """Each driver's pace in every race, with tyre compound, tyre age and fuel accounted for.

    Lap times are fitted as a term for the driver, one for the compound, and slopes over
    tyre age and lap number.  Rows of one lap number are merged, each column to its
    greatest value; only accurate, standing laps on a clear track with known tyres count.
    Where the laps cannot tell the drivers of a session apart from their tyres,
    none of them has a gap or rank.  Spark reduces the laps to a few sums for each driver and
    compound, and only these are gathered by session.
    """
    driver = [*SK, "driver"]
    columns = ("lap_ms", "is_accurate", "is_deleted", "track_status", "tyre_life")
    lap = laps.where(F.col("session").isin("R", "S")).groupBy(*driver, "lap_number").agg(
        *(F.max(c).alias(c) for c in columns), F.max(F.upper(F.trim("compound"))).alias("compound")
    )
    clean = lap.where("lap_ms is not null and is_accurate and not coalesce(is_deleted, false) and track_status = '1' and compound != 'UNKNOWN' and tyre_life is not null")
    age, number, ms = (F.col(c).cast("long") for c in ("tyre_life", "lap_number", "lap_ms"))
    sums = {"age": age, "lap": number, "ms": ms, "age_age": age * age, "lap_lap": number * number, "age_lap": age * number, "age_ms": age * ms, "lap_ms": number * ms}
    cells = clean.groupBy(*driver, "compound").agg(F.count("*").alias("n"), *(F.sum(x).alias(c) for c, x in sums.items()))
    return cells.groupBy(*SK).applyInPandas(
        _driver_terms, "series string, season int, round int, session string, driver string, clean_laps long, pace_gap_sec double, pace_rank int"
    )
