"""Declared schemas of the raw timing tables and their readers.

Each table lives under a root folder as ``<root>/<name>.parquet`` (a single
file or a folder of part files).  Reading always applies the declared schema,
so a file with drifted types fails fast instead of silently changing a job's
results.  Every job treats a table as its set of distinct rows: feeds
re-deliver rows, and an exact repeat must count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EK = ["series", "season", "round"]
SK = EK + ["session"]
DK = EK + ["driver"]

SCHEDULE = T.StructType(
    [
        T.StructField("series", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("official_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("event_format", T.StringType()),
        T.StructField("session_names", T.ArrayType(T.StringType())),
        T.StructField("published_at", T.TimestampType()),
    ]
)

LAPS = T.StructType(
    [
        T.StructField("series", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("session", T.StringType()),
        T.StructField("driver", T.StringType()),
        T.StructField("driver_number", T.IntegerType()),
        T.StructField("team", T.StringType()),
        T.StructField("lap_number", T.IntegerType()),
        T.StructField("time_ms", T.LongType()),
        T.StructField("lap_ms", T.LongType()),
        T.StructField("sector1_ms", T.LongType()),
        T.StructField("sector2_ms", T.LongType()),
        T.StructField("sector3_ms", T.LongType()),
        T.StructField("pit_out_ms", T.LongType()),
        T.StructField("pit_in_ms", T.LongType()),
        T.StructField("compound", T.StringType()),
        T.StructField("tyre_life", T.IntegerType()),
        T.StructField("track_status", T.StringType()),
        T.StructField("is_deleted", T.BooleanType()),
        T.StructField("deleted_reason", T.StringType()),
        T.StructField("is_accurate", T.BooleanType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

WEATHER = T.StructType(
    [
        T.StructField("series", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("session", T.StringType()),
        T.StructField("time_ms", T.LongType()),
        T.StructField("air_temp", T.DoubleType()),
        T.StructField("track_temp", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("pressure", T.DoubleType()),
        T.StructField("rainfall", T.BooleanType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("wind_direction", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

RESULTS = T.StructType(
    [
        T.StructField("series", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("session", T.StringType()),
        T.StructField("driver", T.StringType()),
        T.StructField("driver_number", T.IntegerType()),
        T.StructField("team", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("position_raw", T.StringType()),
        T.StructField("grid_position", T.IntegerType()),
        T.StructField("points", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("q1_ms", T.LongType()),
        T.StructField("q2_ms", T.LongType()),
        T.StructField("q3_ms", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

ENTRIES = T.StructType(
    [
        T.StructField("series", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("driver", T.StringType()),
        T.StructField("driver_number", T.IntegerType()),
        T.StructField("team", T.StringType()),
        T.StructField("given_name", T.StringType()),
        T.StructField("family_name", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "schedule": SCHEDULE,
    "laps": LAPS,
    "weather": WEATHER,
    "results": RESULTS,
    "entries": ENTRIES,
}

# Session codes a timing feed may carry: practice, sprint qualifying, sprint,
# qualifying, race, and test days T1 to T20.
SESSION_CODES = ["FP1", "FP2", "FP3", "SQ", "S", "Q", "R"] + [f"T{i}" for i in range(1, 21)]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored rows of one table, repeats included, under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table as its set of distinct rows."""
    return read_raw(spark, root, name).distinct()


def read_narrow(spark: SparkSession, root: str, name: str, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Some columns of one table's distinct rows, one row for each of them.

    The other columns take part as a 64-bit hash, so that repeats are found without
    moving or holding whole rows.  Rows that agree in ``columns`` and differ elsewhere stay
    apart.  ``by`` names the columns that the rows are dealt out by, for a join on them.
    """
    rows = read_raw(spark, root, name)
    # Hashes pass over nulls: the flags tell in which column one stands.
    others = [x for c in rows.columns if c not in columns for x in (F.col(c), F.col(c).isNull())]
    narrow = rows.select(*columns, F.xxhash64(*others).alias("_others"))
    return (narrow.repartition(*by) if by else narrow).distinct().drop("_others")


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def scan(
    spark: SparkSession,
    root: str,
    name: str,
    seasons=None,
    rounds=None,
    sessions=None,
    series=None,
    distinct: bool = True,
) -> DataFrame:
    """Rows of chosen series, seasons, rounds and sessions of one table.

    The predicates are plain column filters, so they reach the Parquet scan
    (and prune season partitions of stored tables).  ``sessions`` is ignored
    for the calendar, which has no session column.
    """
    df = read_raw(spark, root, name)
    for col, values in (("series", series), ("season", seasons), ("round", rounds), ("session", sessions)):
        if values is not None and col in df.columns:
            vals = [values] if isinstance(values, (str, int)) else list(values)
            df = df.where(df[col].isin(*vals))
    return df.distinct() if distinct else df


def scan_calendar(spark: SparkSession, root: str, seasons=None, include_testing: bool = True) -> DataFrame:
    """Distinct calendar rows of the chosen seasons, with or without testing events."""
    from pitwall.functions.columns import is_testing

    df = scan(spark, root, "schedule", seasons=seasons)
    return df if include_testing else df.where(~is_testing("event_format"))
