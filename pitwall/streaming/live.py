"""Live timing jobs on Structured Streaming.

Sources are folders of arriving Parquet files or folder tables, read with the
declared schemas (a file that does not match fails the stream).  Two patterns
keep every job exact across restarts without unbounded state:

- **Dedupe on ingest.**  ``ingest_stream`` appends each micro-batch's rows that
  are not already stored (``EXCEPT DISTINCT`` against the stored partitions of
  the batch's seasons), so the stored table is the state of "seen rows".  A
  replayed batch finds its rows stored and adds nothing.
- **Keyed stores.**  Each trigger's rows are merged into a table with one row
  per key (:func:`merge_rows`); the events it touches get a new version.

Stores are partitioned by season and round, so the work of a trigger depends on the
events it brings and not on what is stored.

Aggregations keep one state row per key (session and driver, or session),
in checkpointed state stores; nothing holds a whole session in one task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pitwall.functions.columns import lap_seconds, position_number
from pitwall.operators.weather import lap_weather_asof
from pitwall.sources.tables import SCHEMAS, SK


def file_stream(
    spark: SparkSession, folder: str, name: str, glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the table's files arriving in ``folder``, each a file or a
    folder of part files whose name starts with the table's."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{glob or f'{name}*.parquet'}")


def stored_stream(spark: SparkSession, store_path: str, name: str) -> DataFrame:
    """A stream of the files appended to a stored table."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(store_path)


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _read_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """A stored table, or None while nothing has been stored."""
    try:
        return (spark.read.schema(schema) if schema is not None else spark.read).parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


#: How stores are partitioned.
EVENT = ["season", "round"]
#: Rows that one task stores at most, about: it holds them to find repeats and to sort them by event.
TASK_ROWS = 200_000


def _events(batch: DataFrame) -> list[tuple]:
    """The events of a batch and their numbers of rows; a calendar bounds them."""
    return [tuple(r) for r in batch.groupBy(*EVENT).count().collect()]


def _any(terms: Sequence[Column]) -> Column:
    """Whether one of many conditions holds, as a shallow tree."""
    if len(terms) < 2:
        return terms[0] if terms else F.lit(False)
    half = len(terms) // 2
    return _any(terms[:half]) | _any(terms[half:])


def _of_events(events: Iterable[tuple], *more: str) -> Column:
    """A partition filter for events, given as (season, round, values of ``more``...)."""
    rounds = defaultdict(list)
    for season, round_, *rest in events:
        rounds[season, *rest[: len(more)]].append(round_)
    same = lambda names, values: reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(x)) for c, x in zip(names, values, strict=True)])
    of = lambda found: F.col("round").isin([r for r in found if r is not None]) | (F.col("round").isNull() if None in found else F.lit(False))
    return _any([same(["season", *more], key) & F.coalesce(of(found), F.lit(False)) for key, found in rounds.items()])


def _by_event(rows: DataFrame, events: list[tuple]) -> DataFrame:
    """Rows dealt out for storing, in equal shares: a few small events or a part of a large one.

    Each event gets as many places in a row as it has rows, and each row one of them by
    its hash, so equal rows meet.  Column ``_share`` numbers the runs of places.
    """
    events = events or [(None, None, 1)]
    total = sum(n for *_, n in events)
    shares = max(total // TASK_ROWS + 1, min(len(events), rows.sparkSession.sparkContext.defaultParallelism))
    event = lambda values: F.struct(*[x.cast("int").alias(c) for x, c in zip(values, EVENT, strict=True)])
    span = lambda first, n: F.struct(F.lit(first).cast("long").alias("first"), F.lit(n).cast("long").alias("rows"))
    firsts = accumulate((n for *_, n in events), initial=0)
    spans = [x for (*e, n), first in zip(events, firsts, strict=False) for x in (event(map(F.lit, e)), span(first, n))]
    own = F.create_map(*spans)[event(map(F.col, EVENT))]
    place = own["first"] + F.pmod(F.xxhash64(*rows.columns), own["rows"])
    return rows.withColumn("_share", F.floor(place / (total // shares + 1)).cast("int")).repartitionById(shares, "_share")


# ------------------------------------------------------- dedupe on ingest


def append_new_rows(store_path: str, name: str):
    """foreachBatch sink: append rows not yet stored, partitioned by event."""

    def process(batch: DataFrame, batch_id: int) -> None:
        events = _events(batch)
        new = batch
        stored = _read_or_none(batch.sparkSession, store_path, SCHEMAS[name])
        if stored is not None:
            new = new.subtract(stored.where(_of_events(events)).select(*new.columns))
        # Repeats are removed where rows are written, so they are moved once.
        _by_event(new, events).distinct().drop("_share").write.mode("append").partitionBy(*EVENT).parquet(store_path)

    return process


def ingest_stream(spark: SparkSession, source: str, name: str, store_path: str, checkpoint: str, glob: str | None = None) -> DataFrame:
    """Runs a table's ingest stream until the source is drained; returns the store."""
    stream = file_stream(spark, source, name, glob)
    _run(stream.writeStream.foreachBatch(append_new_rows(store_path, name)), checkpoint)
    return spark.read.schema(SCHEMAS[name]).parquet(store_path).select(*SCHEMAS[name].fieldNames())


# ------------------------------------------------------------ keyed stores


def stored_rows(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The rows of a keyed store: of every event the latest version, or the
    latest one that a batch before ``before`` wrote."""
    found = _read_or_none(spark, path)
    if found is None:
        return None
    older = found if before is None else found.where(F.col("_version") < before)
    versions = older.groupBy(*EVENT).agg(F.max("_version")).collect()  # one row an event
    return found.where(_of_events(versions, "_version")).drop("_version") if versions else None


def _matching(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    return left.join(right, reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys]), how)


def merge_rows(path: str, keys: Sequence[str], merge=None, finish=None):
    """foreachBatch sink that keeps one stored row per key.

    The events a batch touches are written anew as its version, from the
    version before it, so a replayed batch gives the same table and nothing has
    to be put together from old changes.  Arriving rows replace stored ones of
    the same ``keys``; ``merge`` (arriving, stored or None) may combine them
    first, and ``finish`` derives further columns from all rows of these events.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The batch is used several times; its stateful plan should run once.
        batch.write.mode("overwrite").parquet(f"{path}-arrived")
        batch = spark.read.schema(batch.schema).parquet(f"{path}-arrived")
        events = _events(batch)
        if not events:
            return
        stored = stored_rows(spark, path, batch_id)
        if stored is not None:
            stored = stored.where(_of_events(events))
        rows = merge(batch, stored) if merge else batch
        if stored is not None:
            kept = _matching(stored.select(*rows.columns), rows.select(*keys).distinct(), keys, "left_anti")
            rows = kept.unionByName(rows)
        rows = finish(rows) if finish else rows
        # Few files an event, and more for a large one.
        rows.hint("rebalance", *map(F.col, EVENT)).withColumn("_version", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy(*EVENT, "_version").parquet(path)

    return process


def _run_updates(agg: DataFrame, path: str, keys: Sequence[str], checkpoint: str, finish=None) -> None:
    _run(agg.writeStream.outputMode("update").foreachBatch(merge_rows(path, keys, finish=finish)), checkpoint)


# ------------------------------------------------------------------ jobs


SESSION_LAP_STATS_COLUMNS = [*SK, "driver", "avg_lap_sec", "std_lap_sec", "best_lap_sec", "timed_laps", "pit_out_laps"]


def session_lap_stats_stream(spark: SparkSession, store_path: str, out_path: str, checkpoint: str) -> DataFrame:
    """Running per-driver lap statistics over the deduplicated lap store.

    Reading the store (which only ever receives new distinct rows) means a
    repeat that arrives in a later batch is never counted twice, and a late
    row still lands in its key's state.  State holds integer sums, so the
    sample deviation is exact: var = (n*sum(x^2) - sum(x)^2) / (n(n-1)).
    """
    laps = stored_stream(spark, store_path, "laps").where(F.col("lap_ms").isNotNull())
    agg = laps.groupBy(*SK, "driver").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("lap_ms").alias("_s"),
        F.sum(F.col("lap_ms") * F.col("lap_ms")).alias("_ss"),
        F.min("lap_ms").alias("_min"),
        F.count("pit_out_ms").alias("pit_out_laps"),
    )
    _run_updates(agg, out_path, [*SK, "driver"], checkpoint)
    state = stored_rows(spark, out_path)
    n = F.col("_n").cast("decimal(38,0)")
    var_ms2 = (n * F.col("_ss").cast("decimal(38,0)") - F.col("_s").cast("decimal(38,0)") * F.col("_s").cast("decimal(38,0)")) / (n * (n - 1))
    return state.select(
        *SK,
        "driver",
        (F.col("_s").cast("double") / F.col("_n") / F.lit(1000.0)).alias("avg_lap_sec"),
        F.when(F.col("_n") == 1, F.lit(0.0)).otherwise(F.sqrt(var_ms2.cast("double")) / F.lit(1000.0)).alias("std_lap_sec"),
        lap_seconds("_min").alias("best_lap_sec"),
        F.col("_n").cast("bigint").alias("timed_laps"),
        F.col("pit_out_laps").cast("bigint"),
    )


def timing_board_stream(spark: SparkSession, source: str, out_path: str, checkpoint: str, glob: str | None = None) -> DataFrame:
    """Live timing board: laps completed and fastest valid lap per driver.

    Both are a max and a min, which repeats cannot change, so the raw lap
    stream is aggregated directly.  Each trigger stores rank and gap of the
    events it touched along with them.
    """
    laps = file_stream(spark, source, "laps", glob)
    valid = F.col("lap_ms").isNotNull() & ~F.coalesce(F.col("is_deleted"), F.lit(False))
    agg = laps.groupBy(*SK, "driver").agg(
        F.max("lap_number").alias("laps_completed"),
        F.min(F.when(valid, F.col("lap_ms"))).alias("_best_ms"),
    )
    _run_updates(agg, out_path, [*SK, "driver"], checkpoint, with_ranks)
    return stored_rows(spark, out_path).select(*SK, "driver", "laps_completed", "best_lap_sec", "session_rank", "gap_sec")


def with_ranks(board: DataFrame) -> DataFrame:
    """Every driver's best lap, rank and gap in whole sessions of the board."""
    by_session = Window.partitionBy(*SK)
    rank = F.row_number().over(by_session.orderBy(F.col("_best_ms").asc_nulls_last(), "driver"))
    return board.select(
        *SK,
        "driver",
        F.col("laps_completed").cast("int").alias("laps_completed"),
        "_best_ms",
        lap_seconds("_best_ms").alias("best_lap_sec"),
        F.when(F.col("_best_ms").isNotNull(), rank).cast("int").alias("session_rank"),
        (lap_seconds("_best_ms") - lap_seconds(F.min("_best_ms").over(by_session))).alias("gap_sec"),
    )


WEATHER_LATEST_COLUMNS = [
    *SK, "sample_time_ms", "air_temp", "track_temp", "humidity", "pressure", "rainfall", "wind_speed", "wind_direction",
]


def weather_latest_stream(spark: SparkSession, source: str, out_path: str, checkpoint: str, glob: str | None = None) -> DataFrame:
    """Most recent sample per session: greatest time, then later arrival, then
    larger track temperature (nulls first).  A late sample with an earlier
    time never replaces a newer one, since the pick is a max over the key."""
    wx = file_stream(spark, source, "weather", glob)
    sample = F.struct(
        F.col("time_ms").alias("sample_time_ms"),
        "air_temp", "track_temp", "humidity", "pressure", "rainfall", "wind_speed", "wind_direction",
    )
    order = F.struct("time_ms", "received_at", "track_temp")
    agg = wx.groupBy(*SK).agg(F.max_by(sample, order).alias("_s"))
    _run_updates(agg.select(*SK, "_s.*"), out_path, SK, checkpoint)
    return stored_rows(spark, out_path).select(*WEATHER_LATEST_COLUMNS)


RESULTS_UPSERT_COLUMNS = [
    *SK, "driver", "team", "position_raw", "position", "grid_position", "points", "status", "received_at",
]


def results_upsert_stream(spark: SparkSession, source: str, out_path: str, checkpoint: str, glob: str | None = None) -> DataFrame:
    """Upserts the classification feed into a current-results table.

    A row replaces the stored one when it is current against it: later
    arrival, or equal arrival with a smaller position number, then smaller
    ``position_raw`` (nulls last).  That "better of two" rule is associative,
    so it is a ``min_by`` aggregate per (session, driver) held in state;
    replaying a batch cannot change a minimum.
    """
    res = file_stream(spark, source, "results", glob).withColumn("position", position_number("position_raw"))
    row = F.struct(*[F.col(c) for c in ["team", "position_raw", "position", "grid_position", "points", "status", "received_at"]])
    rank_key = F.struct(
        (-F.unix_micros("received_at")).alias("k1"),
        F.coalesce(F.col("position"), F.lit(2**31 - 1)).alias("k2"),
        F.col("position_raw").isNull().alias("k3"),
        F.col("position_raw").alias("k4"),
        F.col("team").alias("k5"),
        F.col("points").alias("k6"),
        F.col("grid_position").alias("k7"),
        F.col("status").alias("k8"),
    )
    agg = res.groupBy(*SK, "driver").agg(F.min_by(row, rank_key).alias("_r"))
    _run_updates(agg.select(*SK, "driver", "_r.*"), out_path, [*SK, "driver"], checkpoint)
    return stored_rows(spark, out_path).select(*RESULTS_UPSERT_COLUMNS)


WINDOW_MS = 5 * 60 * 1000
LATEST_ARRIVAL_MS = 60 * 60 * 1000


def windowed_lap_counts_stream(spark: SparkSession, store_path: str, out_path: str, checkpoint: str) -> DataFrame:
    """Laps per session in five-minute session-time windows, from the
    deduplicated lap store.

    A lap is late, and left out, if it ended more than an hour before the latest
    lap that earlier batches had of the same session.
    """
    keys = [*SK, "window_start_ms"]

    def count(batch: DataFrame, stored: DataFrame | None) -> DataFrame:
        start = (F.floor(F.col("time_ms") / WINDOW_MS) * WINDOW_MS).cast("bigint")
        if stored is not None:
            latest = stored.groupBy(*SK).agg(F.max("latest_ms").alias("seen_ms"))
            joined = _matching(batch, latest, SK, "left")
            batch = joined.where(F.col("time_ms") >= F.coalesce("seen_ms", "time_ms") - LATEST_ARRIVAL_MS).select(batch["*"])
        found = batch.withColumn("window_start_ms", start).groupBy(*keys).agg(F.count(F.lit(1)).alias("laps"), F.max("time_ms").alias("latest_ms"))
        if stored is None:
            return found
        known = _matching(stored.select(*keys, "laps", "latest_ms"), found.select(*keys), keys, "left_semi")
        return known.unionByName(found).groupBy(*keys).agg(F.sum("laps").alias("laps"), F.max("latest_ms").alias("latest_ms"))

    laps = stored_stream(spark, store_path, "laps").where(F.col("time_ms").isNotNull()).select(*SK, "time_ms")
    _run(laps.writeStream.foreachBatch(merge_rows(out_path, keys, count)), checkpoint)
    counts = stored_rows(spark, out_path)
    return counts.select(*keys, (F.col("window_start_ms") + WINDOW_MS).alias("window_end_ms"), "laps")


def laps_with_weather_stream(spark: SparkSession, laps_store: str, weather_store: str, out_path: str, checkpoint: str) -> DataFrame:
    """The latest weather sample taken before the end of each stored lap.

    Both deduplicated stores are followed for the sessions that got new laps or
    samples; all laps of these are joined anew and replace what was stored, so
    a lap that came before its weather is put right.
    """

    def join(batch: DataFrame, stored: DataFrame | None) -> DataFrame:
        sessions, events = batch.distinct(), _of_events(_events(batch))
        laps, samples = (
            _matching(spark.read.schema(SCHEMAS[name]).parquet(path).where(events), sessions, SK, "left_semi")
            for name, path in (("laps", laps_store), ("weather", weather_store))
        )
        return lap_weather_asof(laps.select(*SCHEMAS["laps"].fieldNames()), samples.select(*SCHEMAS["weather"].fieldNames()))

    touched = stored_stream(spark, laps_store, "laps").select(*SK).union(stored_stream(spark, weather_store, "weather").select(*SK))
    _run(touched.writeStream.foreachBatch(merge_rows(out_path, SK, join)), checkpoint)
    return stored_rows(spark, out_path)
