"""Runnable jobs: each reads the raw tables under ``root`` and returns one
result DataFrame.

Every job has the signature ``job(spark, root, **parameters)``; parameters
have the defaults a scheduled run uses.  Jobs that write (models, stored
tables) put their output in a fresh folder under the session's shared work
folder unless a path is given.
"""

from __future__ import annotations

import datetime as dt
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.columns import tidy_code
from pitwall.operators import calendar as cal_ops
from pitwall.operators import current as cur_ops
from pitwall.operators import diagnostics, history, laps as lap_ops, pace, race_story, ratings, results as res_ops, stints, title, weather as wx_ops
from pitwall.plans import datasets, model as model_ops, preprocess
from pitwall.session import fresh_dir, reliable
from pitwall.sources.tables import DK, EK, SCHEMAS, SK, read_narrow, read_raw, read_table

DEFAULT_AS_OF = dt.date(2025, 6, 1)
DEFAULT_UPCOMING_AS_OF = dt.date(2025, 9, 15)
# Walk-forward evaluation starts with this season.
BACKTEST_FIRST_SEASON = 2020
# Models that a backtest fits at the same time.
FITS_AT_A_TIME = 12


class Tables:
    """Distinct-row views of the raw tables under one root, read lazily."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def narrow(self, name: str, *columns: str, by=()) -> DataFrame:
        """Some columns of a table's distinct rows."""
        return read_narrow(self.spark, self.root, name, columns, by)

    @property
    def lap_times(self) -> DataFrame:
        """What lap statistics take from the distinct laps."""
        return self.narrow("laps", *SK, "driver", "lap_ms", "pit_out_ms")

    def raw(self, name: str) -> DataFrame:
        """A table with its repeated rows, for jobs that they don't change."""
        return read_raw(self.spark, self.root, name)

    @property
    def calendar(self) -> DataFrame:
        return cur_ops.current_calendar(self.schedule)

    @property
    def current(self) -> DataFrame:
        return cur_ops.current_results(self.results)


# ----------------------------------------------------------------- calendar


def current_calendar(spark: SparkSession, root: str) -> DataFrame:
    """One current row per event with its number of distinct revisions."""
    return Tables(spark, root).calendar


def training_seasons(spark, root, as_of=DEFAULT_AS_OF, early_shift: bool = True) -> DataFrame:
    """Series seasons inside the two-season training window for ``as_of``."""
    return cal_ops.training_seasons(Tables(spark, root).schedule, as_of, early_shift)


def completed_events(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Current-calendar events already run as of ``as_of``."""
    return cal_ops.completed_events(Tables(spark, root).calendar, as_of)


def grand_prix_events(spark, root) -> DataFrame:
    """Current-calendar events named as a Grand Prix."""
    return cal_ops.grand_prix_events(Tables(spark, root).calendar)


def distinct_events(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Event selection over raw calendar rows: filter first, then first row per key."""
    return cal_ops.distinct_events(Tables(spark, root).schedule, as_of)


def training_events(spark, root, as_of=DEFAULT_AS_OF, early_shift: bool = True) -> DataFrame:
    """Completed Grand Prix events of the two training seasons."""
    return cal_ops.training_events(Tables(spark, root).calendar, as_of, early_shift)


def resolve_event(spark, root) -> DataFrame:
    """Resolves round numbers, names and locations of the calendar (plus one
    unknown name per series season) back to rounds."""
    cal = Tables(spark, root).calendar
    return cal_ops.resolve_event(cal_ops.event_requests(cal), cal)


def upcoming_events(spark, root, as_of=DEFAULT_UPCOMING_AS_OF) -> DataFrame:
    """Next event of each series with the size of its latest entry list."""
    t = Tables(spark, root)
    return cal_ops.upcoming_events(t.calendar, t.entries, as_of)


def calendar_revisions(spark, root) -> DataFrame:
    """Events whose published revisions disagree on the date."""
    t = Tables(spark, root)
    return cal_ops.calendar_revisions(t.schedule, t.calendar)


def event_readiness(spark, root) -> DataFrame:
    """Per event and model mode: ready, or the first reason it is skipped."""
    t = Tables(spark, root)
    cur = t.current
    post = datasets.post_qualifying_dataset(t.lap_times, cur)
    pre = datasets.pre_qualifying_dataset(cur, t.calendar)
    return diagnostics.event_readiness(t.calendar, t.laps, t.results, post, pre)


# ---------------------------------------------------------- current views


def current_entry_lists(spark, root) -> DataFrame:
    """Current entry list of every event, driver codes tidied."""
    return cur_ops.current_entry_lists(Tables(spark, root).entries)


def current_results(spark, root) -> DataFrame:
    """Current classification row of every driver in every classified session."""
    return cur_ops.current_results_table(Tables(spark, root).results)


# ---------------------------------------------------------------- history


def _entry_roster(entries: DataFrame) -> DataFrame:
    return entries.select(*EK, tidy_code("driver").alias("driver")).distinct()


def prior_results(spark, root) -> DataFrame:
    """Earlier races feeding each entered driver's history features."""
    t = Tables(spark, root)
    return history.prior_results_table(_entry_roster(t.entries), t.current, t.calendar)


def pre_event_features(spark, root) -> DataFrame:
    """Point-in-time history features for every entered driver and event."""
    t = Tables(spark, root)
    return history.pre_event_features(_entry_roster(t.entries), t.current, t.calendar)


def pre_event_features_as_coded(spark, root) -> DataFrame:
    """History features in the literal variant: earliest races as "last five", no poles."""
    t = Tables(spark, root)
    return history.pre_event_features(_entry_roster(t.entries), t.current, t.calendar, as_coded=True)


def combined_features(spark, root) -> DataFrame:
    """Qualifying features with the history features of the same driver and event."""
    t = Tables(spark, root)
    return datasets.combined_features(t.lap_times, t.current, t.calendar)


# ------------------------------------------------------ results analytics


def driver_standings(spark, root) -> DataFrame:
    """Championship table after every race."""
    t = Tables(spark, root)
    return res_ops.driver_standings(t.current, t.calendar)


def pole_to_win_rate(spark, root) -> DataFrame:
    """How often the pole sitter wins, per series and season."""
    return res_ops.pole_to_win_rate(Tables(spark, root).current)


def positions_gained(spark, root) -> DataFrame:
    """Grid-to-finish places gained per driver and race."""
    return res_ops.positions_gained(Tables(spark, root).current)


def rain_effect(spark, root) -> DataFrame:
    """Grid-to-finish change in wet versus dry races."""
    t = Tables(spark, root)
    return res_ops.rain_effect(t.current, t.weather)


def classification_checks(spark, root) -> DataFrame:
    """Validation of every classified session's current results."""
    return res_ops.classification_checks(Tables(spark, root).current)


def driver_season_summary(spark, root) -> DataFrame:
    """Season record of every driver."""
    return res_ops.driver_season_summary(Tables(spark, root).current)


def qualifying_order_baseline(spark, root) -> DataFrame:
    """Forecast "finish in qualifying order", scored against the race."""
    t = Tables(spark, root)
    return res_ops.qualifying_order_baseline(datasets.qualifying_features(t.lap_times), t.current)


def qualifying_consistency_check(spark, root) -> DataFrame:
    """Qualifying classification against fastest-lap order."""
    t = Tables(spark, root)
    return res_ops.qualifying_consistency_check(lap_ops.fastest_laps(t.laps), t.current)


# ------------------------------------------------------------------- laps


def session_lap_stats(spark, root) -> DataFrame:
    """Per driver and session lap statistics over timed laps."""
    return lap_ops.session_lap_stats(Tables(spark, root).lap_times)


def qualifying_features(spark, root) -> DataFrame:
    """Five qualifying lap features per driver and event."""
    return datasets.qualifying_features(Tables(spark, root).laps)


def fastest_laps(spark, root) -> DataFrame:
    """Fastest valid lap leaderboard of every session."""
    return lap_ops.fastest_laps(read_raw(spark, root, "laps"))


def lap_time_quantiles_approx(spark, root) -> DataFrame:
    """Approximate lap-time percentiles of every session."""
    return lap_ops.lap_time_quantiles_approx(Tables(spark, root).narrow("laps", *SK, "lap_ms"))


def distinct_drivers_approx(spark, root) -> DataFrame:
    """Approximate distinct drivers per series and season."""
    return lap_ops.distinct_drivers_approx(Tables(spark, root).narrow("laps", "series", "season", "driver"))


# ---------------------------------------------------------------- weather


def _laps_by_time(t: Tables) -> DataFrame:
    """Laps dealt out by session and time, as they meet the weather: one shuffle finds
    their repeats and joins the samples."""
    columns = [*SK, "driver", "lap_number", "time_ms", "lap_ms", "pit_out_ms", "received_at"]
    return t.narrow("laps", *columns, by=[*SK, "time_ms"])


def session_laps(spark, root) -> DataFrame:
    """Laps with exact-time weather carried forward in feed order."""
    t = Tables(spark, root)
    return wx_ops.session_laps(_laps_by_time(t), t.weather, raw_laps=t.raw("laps"), raw_weather=t.raw("weather"))


def weather_fill_both_ways(spark, root) -> DataFrame:
    """Laps with exact-time weather filled forward then backward."""
    t = Tables(spark, root)
    return wx_ops.weather_fill_both_ways(_laps_by_time(t), t.weather, raw_laps=t.raw("laps"), raw_weather=t.raw("weather"))


def lap_weather_summary(spark, root) -> DataFrame:
    """Per-driver session summary of pace, pit exits and weather."""
    t = Tables(spark, root)
    return wx_ops.lap_weather_summary(_laps_by_time(t), t.weather, raw_laps=t.raw("laps"), raw_weather=t.raw("weather"))


def lap_weather_asof(spark, root) -> DataFrame:
    """Latest weather sample at or before every lap."""
    t = Tables(spark, root)
    laps = t.narrow("laps", *SK, "driver", "lap_number", "time_ms", "received_at")
    return wx_ops.lap_weather_asof(laps, t.weather, raw_laps=t.raw("laps"), raw_weather=t.raw("weather"))


def session_weather_summary(spark, root) -> DataFrame:
    """Weather conditions of every session."""
    return wx_ops.session_weather_summary(Tables(spark, root).weather)


def session_preview(spark, root, session_key: tuple | None = None, n: int = 5) -> DataFrame:
    """First ``n`` filled laps of one session.

    Without ``session_key`` (series, season, round, session) the smallest
    session key present in the laps is previewed.
    """
    t = Tables(spark, root)
    if session_key is None:
        first = read_raw(spark, root, "laps").select(
            F.min(F.struct("series", "season", "round", "session")).alias("k")
        ).first()["k"]
        if first is None:
            return spark.createDataFrame([], "seq int, driver string, lap_sec double, track_temp double, rainfall boolean")
        session_key = tuple(first)
    series, season, round_, session = session_key
    return wx_ops.session_preview(t.laps, t.weather, series, season, round_, session, n)


# ------------------------------------------------------------ diagnostics


def _raw_tables(spark, root) -> dict[str, DataFrame]:
    return {n: read_raw(spark, root, n) for n in ["schedule", "laps", "weather", "results", "entries"]}


def table_profile(spark, root) -> DataFrame:
    """Column profile of every raw table."""
    return diagnostics.table_profile(_raw_tables(spark, root))


def duplicate_report(spark, root) -> DataFrame:
    """Exact repeated rows per raw table."""
    return diagnostics.duplicate_report(_raw_tables(spark, root))


def late_arrivals(spark, root) -> DataFrame:
    """Share of each session's lap and weather rows that arrived late."""
    t = Tables(spark, root)
    return diagnostics.late_arrivals({name: t.narrow(name, *SK, "received_at") for name in ("laps", "weather")})


# --------------------------------------------------------------- datasets


def post_qualifying_dataset(spark, root) -> DataFrame:
    """The post-qualifying model's training set over all events. Flagship job."""
    t = Tables(spark, root)
    return datasets.post_qualifying_dataset(t.lap_times, t.current)


def pre_qualifying_dataset(spark, root) -> DataFrame:
    """The pre-qualifying model's training set over all races."""
    t = Tables(spark, root)
    return datasets.pre_qualifying_dataset(t.current, t.calendar)


def _training_rows(t: Tables, dataset: DataFrame, as_of) -> DataFrame:
    events = cal_ops.training_events(t.calendar, as_of).select(*EK)
    return dataset.join(events, EK, "left_semi")


def imputed_training_set(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Post-qualifying training rows with nulls filled by exact column medians."""
    t = Tables(spark, root)
    rows = _training_rows(t, datasets.post_qualifying_dataset(t.lap_times, t.current), as_of).transform(reliable)
    filled, _ = preprocess.impute_median(rows, datasets.POST_QUALIFYING_FEATURES)
    return filled.select(*DK, *datasets.POST_QUALIFYING_FEATURES, "position")


def impute_median_approx(spark, root, as_of=DEFAULT_AS_OF, accuracy: int = 10000) -> DataFrame:
    """As ``imputed_training_set`` with approximate medians."""
    t = Tables(spark, root)
    rows = _training_rows(t, datasets.post_qualifying_dataset(t.lap_times, t.current), as_of).transform(reliable)
    filled, _ = preprocess.impute_median(rows, datasets.POST_QUALIFYING_FEATURES, approx_accuracy=accuracy)
    return filled.select(*DK, *datasets.POST_QUALIFYING_FEATURES, "position")


# Stand-in model feature list used to show alignment: one feature the
# qualifying data lacks (grid_hint) and one it has that is left out.
STAND_IN_FEATURES = [
    "qualifying_position",
    "q_best_lap_time",
    "q_avg_lap_time",
    "q_std_lap_time",
    "q_lap_count",
    "grid_hint",
]


def prepare_for_scoring(spark, root, feature_names=tuple(STAND_IN_FEATURES)) -> DataFrame:
    """Qualifying features aligned to a model feature list, nulls filled by event medians."""
    t = Tables(spark, root)
    feats = datasets.post_qualifying_features(t.lap_times, t.current)
    return model_ops.prepare_for_scoring(feats, list(feature_names))


def encode_categorical_features(spark, root) -> DataFrame:
    """One-hot levels of the driver's team over the post-qualifying rows."""
    t = Tables(spark, root)
    cur = t.current
    rows = datasets.post_qualifying_dataset(t.lap_times, cur).select(*DK)
    team = cur.where(F.col("session") == "Q").select(*DK, "team")
    with_team = rows.join(team, DK, "left").transform(reliable)
    levels = preprocess.category_levels(with_team, "team")
    return preprocess.encode_category(with_team, levels, "team").select(*DK, "team", "level_index", "levels")


def split_train_test(spark, root, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Reproducible ~80/20 split of the post-qualifying rows by DK."""
    t = Tables(spark, root)
    rows = datasets.post_qualifying_dataset(t.lap_times, t.current).select(*DK)
    return preprocess.split_train_test(rows, DK, seed=seed, test_share=test_share)


# ----------------------------------------------------------------- models


def _train(t: Tables, dataset: DataFrame, features, as_of, model_path: str | None, max_depth: int):
    rows = _training_rows(t, dataset, as_of)
    trained = model_ops.train_forest(rows, features, max_depth=max_depth)
    if trained is not None and model_path:
        model_ops.save_model(trained, model_path)
    return trained


def train_post_qualifying_model(
    spark, root, as_of=DEFAULT_AS_OF, model_path: str | None = None, max_depth: int = model_ops.DEFAULT_MAX_DEPTH
) -> DataFrame:
    """Trains and saves the post-qualifying forest; returns the training report."""
    t = Tables(spark, root)
    path = model_path or fresh_dir(spark, "post-qualifying-model")
    ds = datasets.post_qualifying_dataset(t.lap_times, t.current)
    trained = _train(t, ds, datasets.POST_QUALIFYING_FEATURES, as_of, path, max_depth)
    return model_ops.summary_row(spark, trained, datasets.POST_QUALIFYING_FEATURES)


def train_pre_qualifying_model(
    spark, root, as_of=DEFAULT_AS_OF, model_path: str | None = None, max_depth: int = model_ops.DEFAULT_MAX_DEPTH
) -> DataFrame:
    """Trains and saves the pre-qualifying forest; returns the training report."""
    t = Tables(spark, root)
    path = model_path or fresh_dir(spark, "pre-qualifying-model")
    ds = datasets.pre_qualifying_dataset(t.current, t.calendar)
    trained = _train(t, ds, datasets.PRE_QUALIFYING_FEATURES, as_of, path, max_depth)
    return model_ops.summary_row(spark, trained, datasets.PRE_QUALIFYING_FEATURES)


def without_model(features: DataFrame, score: str) -> DataFrame:
    """The order by one feature, for dates with nothing to train on."""
    return res_ops.rank_by_score(features.select(*DK, F.col(score).cast("double").alias("predicted_raw_score")), "predicted_raw_score")


def _score(spark, model_path: str, features: DataFrame) -> DataFrame:
    model, names, medians = model_ops.load_model(spark, model_path)
    prepared = model_ops.prepare_for_scoring(features, names, medians)
    return model_ops.score_and_rank(model, prepared, names)


def predict_finishing_order(
    spark, root, model_path: str | None = None, targets: DataFrame | None = None, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Predicted finishing order from qualifying features and a saved model.

    Without ``model_path`` a model is first trained as of ``as_of`` and saved
    to a fresh folder; if there is nothing to train on, the qualifying position is
    the score.  ``targets`` is a frame of event keys (default: every
    event with qualifying laps).
    """
    t = Tables(spark, root)
    trained = True
    if model_path is None:
        model_path = fresh_dir(spark, "post-qualifying-model")
        trained = train_post_qualifying_model(spark, root, as_of=as_of, model_path=model_path).first()["train_rows"] > 0
    feats = datasets.post_qualifying_features(t.lap_times, t.current)
    if targets is not None:
        feats = feats.join(targets.select(*EK).distinct(), EK, "left_semi")
    return _score(spark, model_path, feats) if trained else without_model(feats, "qualifying_position")


def evaluate_predictions(spark, root, predictions: DataFrame | None = None) -> DataFrame:
    """Per-driver position error and per-event MAE of predicted orders."""
    t = Tables(spark, root)
    if predictions is None:
        predictions = predict_finishing_order(spark, root)
    return res_ops.finishing_order(res_ops.compare_with_actual(predictions, t.current))


def predict_pre_qualifying_order(
    spark, root, model_path: str | None = None, targets: DataFrame | None = None, as_of=DEFAULT_AS_OF,
    upcoming_as_of=DEFAULT_UPCOMING_AS_OF,
) -> DataFrame:
    """Predicted order of entered drivers from history features alone.

    Default targets are the upcoming events as of ``upcoming_as_of``.  If there is
    nothing to train on, the average of recent finishes is the score.
    """
    t = Tables(spark, root)
    trained = True
    if model_path is None:
        model_path = fresh_dir(spark, "pre-qualifying-model")
        trained = train_pre_qualifying_model(spark, root, as_of=as_of, model_path=model_path).first()["train_rows"] > 0
    if targets is None:
        targets = cal_ops.upcoming_events(t.calendar, t.entries, upcoming_as_of)
    roster = _entry_roster(t.entries).join(targets.select(*EK).distinct(), EK, "left_semi")
    feats = history.pre_event_features(roster, t.current, t.calendar)
    return _score(spark, model_path, feats) if trained else without_model(feats, "hist_avg_finish_last_5")


# -------------------------------------------------------------- backtests


def _backtest_targets(t: Tables, dataset: DataFrame) -> DataFrame:
    keys = dataset.where(F.col("season") >= BACKTEST_FIRST_SEASON).select(*EK).distinct()
    return keys.join(t.calendar.select(*EK, "event_date"), EK, "left")


def _forecasts(
    t: Tables, dataset: DataFrame, features: DataFrame, names, targets: DataFrame, max_depth: int
) -> tuple[DataFrame, DataFrame]:
    """Forecasts of all dated targets, each by a model trained up to its date.

    Returns the predicted order of their drivers, and per date the number of training
    rows.  One model per distinct date: the number of fits is bounded by the calendar, not
    by the data volume.  Each fit is a distributed MLlib job with many short steps, so
    several run at a time.
    """
    spark, folder = t.spark, fresh_dir(t.spark, "backtest")
    calendar = t.calendar.select(*EK, "event_name", "event_date", "event_format")
    known = dataset.join(calendar, EK).transform(reliable)
    prepared = model_ops.prepare_for_scoring(features, names).join(targets.where("event_date is not null"), EK).transform(reliable)
    dates = [r["event_date"] for r in targets.where("event_date is not null").select("event_date").distinct().collect()]

    def forecast(d: dt.date) -> tuple[dt.date, int, str | None]:
        rows = known.where(cal_ops.in_training(d))
        trained = model_ops.train_forest(rows, names, max_depth=max_depth)
        if trained is None:
            return d, rows.count(), None
        day = preprocess.fill_with(prepared.where(F.col("event_date") == F.lit(d)), trained.medians)
        ranked = model_ops.score_and_rank(trained.model, day, trained.feature_names)
        ranked.select(*DK, "predicted_position").write.parquet(f"{folder}/{d}")
        return d, trained.train_rows + trained.test_rows, f"{folder}/{d}"

    with ThreadPool(FITS_AT_A_TIME) as pool:
        done = pool.map(inheritable_thread_target(spark)(forecast), dates, chunksize=1)
    order = "series string, season int, round int, driver string, predicted_position int"
    paths = [path for *_, path in done if path]
    ranked = spark.read.schema(order).parquet(*paths) if paths else spark.createDataFrame([], order)
    return ranked, spark.createDataFrame([(d, n) for d, n, _ in done], "event_date date, training_rows bigint")


def walk_forward_backtest(spark, root, max_depth: int = model_ops.DEFAULT_MAX_DEPTH) -> DataFrame:
    """Retrain the post-qualifying model before every race and score it.

    A race missing from the calendar has no date to train up to, so it has 0 training
    rows and no model.
    """
    t = Tables(spark, root)
    cur = t.current
    qualifying = datasets.qualifying_features(t.lap_times).transform(reliable)
    feats = datasets.with_position(qualifying, cur).transform(reliable)
    ds = datasets.labelled(feats, cur).transform(reliable)
    targets = _backtest_targets(t, ds).transform(reliable)
    baseline = (
        res_ops.qualifying_order_baseline(qualifying, cur)
        .select(*EK, F.col("event_mae").alias("baseline_mae"))
        .distinct()
    )
    ranked, fits = _forecasts(t, ds, feats, datasets.POST_QUALIFYING_FEATURES, targets, max_depth)
    mae = res_ops.compare_with_actual(ranked, cur).select(*EK, F.col("event_mae").alias("model_mae")).distinct()
    return targets.join(fits, "event_date", "left").join(mae, EK, "left").join(baseline, EK, "left").select(
        *EK, F.coalesce("training_rows", F.lit(0).cast("bigint")).alias("training_rows"), "model_mae", "baseline_mae"
    )


def pre_qualifying_backtest(spark, root, max_depth: int = model_ops.DEFAULT_MAX_DEPTH) -> DataFrame:
    """Retrain the pre-qualifying model before every race and score it."""
    t = Tables(spark, root)
    ds = datasets.pre_qualifying_dataset(t.current, t.calendar).transform(reliable)
    targets = _backtest_targets(t, ds).where("event_date is not null").transform(reliable)
    ranked, fits = _forecasts(t, ds, ds.drop("position"), datasets.PRE_QUALIFYING_FEATURES, targets, max_depth)
    drivers = ds.groupBy(*EK).agg(F.count(F.lit(1)).alias("drivers"))
    err = ranked.join(ds.select(*DK, "position"), DK).groupBy(*EK).agg(
        F.avg(F.abs(F.col("predicted_position") - F.col("position")).cast("double")).alias("model_mae")
    )
    return targets.join(fits, "event_date").join(drivers, EK, "left").join(err, EK, "left").select(
        *EK, "training_rows", F.coalesce("drivers", F.lit(0).cast("bigint")).alias("drivers"), "model_mae"
    )


# -------------------------------------------------------------- ingestion


def ingest_session_files(spark, root, store: str | None = None) -> DataFrame:
    """Loads landed lap, weather and result files under ``root`` into a
    season-partitioned store (a fresh folder unless ``store`` is given) and
    reports stored and quarantined rows per table and session."""
    from pitwall.sources.ingest import ingest_session_files as ingest

    return ingest(spark, root, store or fresh_dir(spark, "session-store"))


def tyre_stint_summary(spark, root) -> DataFrame:
    """Tyre stints of every driver in every session."""
    return stints.tyre_stint_summary(Tables(spark, root).laps)


def sector_ideal_lap(spark, root) -> DataFrame:
    """Best sectors added up, against the best actual lap."""
    return stints.sector_ideal_lap(Tables(spark, root).laps)


def driver_ratings(spark, root) -> DataFrame:
    """Strength of every driver before and after each race, from who beat whom."""
    t = Tables(spark, root)
    return ratings.driver_ratings(t.current, t.calendar)


def race_lap_chart(spark, root) -> DataFrame:
    """Running order, gaps and places gained on every race lap."""
    return race_story.race_lap_chart(read_raw(spark, root, "laps"))


def pit_stop_report(spark, root) -> DataFrame:
    """Every pit stop with its time, tyre change and places lost."""
    return race_story.pit_stop_report(read_raw(spark, root, "laps"))


def teammate_comparison(spark, root) -> DataFrame:
    """Team-mates head to head, by season."""
    return race_story.teammate_comparison(read_raw(spark, root, "laps"), Tables(spark, root).current)


def race_pace(spark, root) -> DataFrame:
    """Who was really fastest in each race, tyres and fuel accounted for."""
    return pace.race_pace(read_raw(spark, root, "laps"))


def championship_odds(spark, root) -> DataFrame:
    """Each driver's chance of the title after every race."""
    t = Tables(spark, root)
    return title.championship_odds(t.current, t.calendar)
