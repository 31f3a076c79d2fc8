"""Streaming jobs: fed in several arrivals with a restart in between, with
repeats crossing batches, they end equal to the batch jobs."""

from pyspark.sql import functions as F

from builders import frame
from compare import _norm
from pitwall.plans import jobs
from pitwall.sources.tables import SCHEMAS, read_raw
from pitwall.streaming import jobs as stream_jobs
from pitwall.streaming import live


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def _land_in_parts(spark, root, name, folder, parts=3):
    """Write the table as several files, the last one repeating rows of the first."""
    raw = read_raw(spark, root, name).withColumn("_part", F.pmod(F.xxhash64(*SCHEMAS[name].fieldNames()), F.lit(parts)))
    for p in range(parts):
        raw.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/{name}-part{p}.parquet")
    raw.where(F.col("_part") == 0).drop("_part").limit(50).coalesce(1).write.parquet(f"{folder}/{name}-resent.parquet")


def _two_arrivals(spark, root, name, scratch):
    """First arrival holds part 0; the second (after a restart) the rest."""
    staged = f"{scratch}/staged"
    _land_in_parts(spark, root, name, staged)
    import shutil
    from pathlib import Path
    source = Path(f"{scratch}/source")
    source.mkdir()
    files = sorted(Path(staged).glob(f"{name}-*.parquet"))
    first, rest = [f for f in files if f.name.endswith("part0.parquet")], [f for f in files if not f.name.endswith("part0.parquet")]
    for f in first:
        _copy_flat(f, source)
    return str(source), rest


def _copy_flat(folder, target):
    """Land one written table folder as a single file named like the folder."""
    import shutil
    from pathlib import Path
    part = next(Path(folder).glob("part-*.parquet"))
    shutil.copyfile(part, Path(target) / Path(folder).name)


def _finish(source, rest):
    for f in rest:
        _copy_flat(f, source)


def test_ingest_stream_stores_each_distinct_row_once(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    source, rest = _two_arrivals(spark, root, "laps", scratch)
    work = f"{scratch}/work"
    stream_jobs.stream_ingest_laps(spark, source, work)
    _finish(source, rest)
    stored = stream_jobs.stream_ingest_laps(spark, source, work)   # restart from the checkpoint
    expected = read_raw(spark, root, "laps").distinct()
    assert stored.count() == expected.count()
    assert _rows(stored) == _rows(expected.select(*stored.columns))


def test_session_lap_stats_stream_equals_batch(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    source, rest = _two_arrivals(spark, root, "laps", scratch)
    work = f"{scratch}/work"
    stream_jobs.stream_session_lap_stats(spark, source, work)
    _finish(source, rest)
    got = stream_jobs.stream_session_lap_stats(spark, source, work)
    want = jobs.session_lap_stats(spark, root)
    g, w = _rows(got.select(*want.columns)), _rows(want)
    assert len(g) == len(w)
    for a, b in zip(g, w):
        assert a[:5] == b[:5] and a[7:] == b[7:]
        assert all(abs(x - y) < 1e-9 for x, y in zip(a[5:7], b[5:7]))


def test_timing_board_stream_agrees_with_fastest_laps(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    source, rest = _two_arrivals(spark, root, "laps", scratch)
    work = f"{scratch}/work"
    stream_jobs.stream_timing_board(spark, source, work)
    _finish(source, rest)
    board = stream_jobs.stream_timing_board(spark, source, work)
    fastest = jobs.fastest_laps(spark, root)
    keys = ["series", "season", "round", "session", "driver"]
    joined = board.where("best_lap_sec IS NOT NULL").join(fastest, keys, "full_outer")
    assert joined.where(
        (board.best_lap_sec != fastest.best_lap_sec) | (board.session_rank != fastest.session_rank)
        | board.best_lap_sec.isNull() | fastest.best_lap_sec.isNull()
    ).count() == 0
    laps_completed = read_raw(spark, root, "laps").groupBy(*keys).agg(F.max("lap_number").alias("m"))
    assert board.join(laps_completed, keys).where("laps_completed != m").count() == 0


def test_results_upsert_stream_equals_current_results(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    source, rest = _two_arrivals(spark, root, "results", scratch)
    work = f"{scratch}/work"
    stream_jobs.stream_results_upsert(spark, source, work)
    _finish(source, rest)
    got = stream_jobs.stream_results_upsert(spark, source, work)
    want = jobs.current_results(spark, root).drop("versions")
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_weather_latest_stream(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    source, rest = _two_arrivals(spark, root, "weather", scratch)
    work = f"{scratch}/work"
    stream_jobs.stream_weather_latest(spark, source, work)
    _finish(source, rest)
    got = stream_jobs.stream_weather_latest(spark, source, work)
    wx = read_raw(spark, root, "weather").distinct().collect()
    best = {}
    for r in wx:
        k = tuple(r[:4])
        key = (r.time_ms, r.received_at, (r.track_temp is not None, r.track_temp or 0.0))
        if k not in best or key > best[k][0]:
            best[k] = (key, r)
    assert got.count() == len(best)
    for r in got.collect():
        b = best[tuple(r[:4])][1]
        assert (r.sample_time_ms, r.track_temp) == (b.time_ms, b.track_temp)


def _arrive(spark, folder, name, number, rows):
    """Land rows as one more folder table of the feed."""
    frame(spark, name, rows).write.parquet(f"{folder}/{name}-{number}.parquet")


def test_every_stream_reads_folder_tables(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    for name in ("laps", "weather", "results"):
        read_raw(spark, root, name).repartition(3).write.parquet(f"{scratch}/feed/{name}.parquet")
    feed = f"{scratch}/feed"
    for job in (
        stream_jobs.stream_ingest_laps,
        stream_jobs.stream_session_lap_stats,
        stream_jobs.stream_timing_board,
        stream_jobs.stream_weather_latest,
        stream_jobs.stream_results_upsert,
        stream_jobs.stream_laps_with_weather,
        stream_jobs.stream_windowed_lap_counts,
    ):
        by_file, by_folder = job(spark, root), job(spark, feed)
        assert by_folder.count() == by_file.count() > 0, job.__name__


def test_windowed_counts_judge_lateness_by_session(spark, scratch):
    hour, work = 3_600_000, f"{scratch}/work"
    _arrive(spark, scratch, "laps", 1, [
        dict(session="T1", driver="AAA", lap_number=1, time_ms=9 * hour),
        dict(session="Q", driver="AAA", lap_number=1, time_ms=2 * hour),
    ])
    stream_jobs.stream_windowed_lap_counts(spark, scratch, work)
    _arrive(spark, scratch, "laps", 2, [
        dict(session="Q", driver="AAA", lap_number=1, time_ms=2 * hour),      # sent again
        dict(session="Q", driver="BBB", lap_number=1, time_ms=2 * hour + 1),  # same window
        dict(session="Q", driver="BBB", lap_number=2, time_ms=hour),          # just in time
        dict(session="Q", driver="BBB", lap_number=3, time_ms=hour - 1),      # late
        dict(session="R", driver="AAA", lap_number=1, time_ms=5),             # a new session
    ])
    got = stream_jobs.stream_windowed_lap_counts(spark, scratch, work)
    found = {(r.session, r.window_start_ms): r.laps for r in got.collect()}
    assert found == {("T1", 9 * hour): 1, ("Q", 2 * hour): 2, ("Q", hour): 1, ("R", 0): 1}


def test_laps_get_weather_that_arrives_later(spark, scratch):
    work = f"{scratch}/work"
    laps = [dict(driver="AAA", lap_number=1, time_ms=100), dict(driver="AAA", lap_number=2, time_ms=200)]
    _arrive(spark, scratch, "laps", 1, laps)
    _arrive(spark, scratch, "weather", 1, [dict(time_ms=50, track_temp=20.0)])
    stream_jobs.stream_laps_with_weather(spark, scratch, work)
    _arrive(spark, scratch, "laps", 2, laps[:1])
    _arrive(spark, scratch, "weather", 2, [dict(time_ms=150, track_temp=30.0)])
    got = stream_jobs.stream_laps_with_weather(spark, scratch, work)
    assert sorted((r.lap_number, r.track_temp) for r in got.collect()) == [(1, 20.0), (2, 30.0)]


def test_stores_keep_one_row_per_key(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    source, rest = _two_arrivals(spark, root, "results", scratch)
    stream_jobs.stream_results_upsert(spark, source, f"{scratch}/work")
    _finish(source, rest)
    stream_jobs.stream_results_upsert(spark, source, f"{scratch}/work")
    keys = ["series", "season", "round", "session", "driver"]
    versions = spark.read.parquet(f"{scratch}/work/current").groupBy(*keys, "_version").count()
    assert versions.where("count > 1").count() == 0


def test_a_trigger_writes_only_the_events_it_brings(spark, scratch):
    from pathlib import Path
    land = lambda name, rows: frame(spark, "laps", rows).coalesce(1).write.parquet(f"{scratch}/source/laps-{name}.parquet")
    lap = lambda round_, driver, ms: dict(round=round_, driver=driver, lap_ms=ms)
    land("a", [lap(1, "A", 90_000), lap(2, "A", 91_000), lap(2, "B", 92_000)])
    stream_jobs.stream_timing_board(spark, f"{scratch}/source", f"{scratch}/work")
    land("b", [lap(2, "B", 90_500), lap(3, "B", 93_000)])
    board = stream_jobs.stream_timing_board(spark, f"{scratch}/source", f"{scratch}/work")
    versions = {tuple(x.split("=")[1] for x in p.parts[-2:]) for p in Path(f"{scratch}/work/board").glob("season=*/round=*/_version=*")}
    assert versions == {("1", "0"), ("2", "0"), ("2", "1"), ("3", "1")}
    ranks = {(r["round"], r.driver): (r.best_lap_sec, r.session_rank) for r in board.collect()}
    assert ranks == {(1, "A"): (90.0, 1), (2, "A"): (91.0, 2), (2, "B"): (90.5, 1), (3, "B"): (93.0, 1)}


def test_an_empty_feed_gives_an_empty_store(spark, scratch):
    frame(spark, "laps", []).write.parquet(f"{scratch}/source/laps.parquet")
    assert stream_jobs.stream_ingest_laps(spark, f"{scratch}/source").count() == 0


def _stored_files(folder):
    """Numbers of rows of a store's files."""
    from pathlib import Path

    import pyarrow.parquet as pq
    return [pq.read_metadata(p).num_rows for p in Path(folder).rglob("*.parquet")]


def test_one_task_stores_a_part_of_a_large_event(spark, scratch, monkeypatch):
    monkeypatch.setattr(live, "TASK_ROWS", 100)
    laps = [dict(round=1, driver="A", lap_number=i) for i in range(2000)] + [dict(round=r, driver="A", lap_number=1) for r in range(2, 20)]
    _arrive(spark, scratch, "laps", 1, [*laps, *laps[:50]])
    assert stream_jobs.stream_ingest_laps(spark, scratch, f"{scratch}/work").count() == len(laps)
    files = _stored_files(f"{scratch}/work/laps")
    assert max(files) < 200 and len(files) < 60


def test_counts_are_right_when_laps_are_stored_in_many_parts(spark, scratch, monkeypatch):
    monkeypatch.setattr(live, "TASK_ROWS", 100)
    _arrive(spark, scratch, "laps", 1, [dict(driver="A", lap_number=i % 1000, time_ms=i % 1000 * 600) for i in range(1500)])
    counts = stream_jobs.stream_windowed_lap_counts(spark, scratch, f"{scratch}/work")
    assert [r.laps for r in counts.collect()] == [500, 500]
    assert max(_stored_files(f"{scratch}/work/laps")) < 200
