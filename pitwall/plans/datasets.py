"""Training sets of the two finishing-order models, built for every event at
once.

- Post-qualifying: qualifying lap features plus qualifying position,
  labelled with the race finishing position.
- Pre-qualifying: point-in-time history features of every driver in a race's
  classification, labelled the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.history import HISTORY_FEATURES, pre_event_features
from pitwall.operators.laps import qualifying_lap_features
from pitwall.operators.results import race_positions, race_results, with_qualifying_position
from pitwall.sources.tables import DK

LAP_FEATURES = ["q_avg_lap_time", "q_std_lap_time", "q_best_lap_time", "q_lap_count", "q_pit_stop_count"]
POST_QUALIFYING_FEATURES = LAP_FEATURES + ["qualifying_position"]
PRE_QUALIFYING_FEATURES = list(HISTORY_FEATURES)
LABEL = "position"


def qualifying_features(laps: DataFrame) -> DataFrame:
    """Five qualifying lap features per DK (see ``qualifying_lap_features``)."""
    return qualifying_lap_features(laps, session="Q")


def post_qualifying_features(laps: DataFrame, current: DataFrame) -> DataFrame:
    """Qualifying features plus qualifying position (25.0 when unknown), unlabelled."""
    return with_position(qualifying_features(laps), current)


def with_position(qualifying: DataFrame, current: DataFrame) -> DataFrame:
    """Qualifying features with the qualifying position (25.0 when unknown)."""
    return with_qualifying_position(qualifying, current).select(*DK, *POST_QUALIFYING_FEATURES)


def with_label(features: DataFrame, current: DataFrame) -> DataFrame:
    """Inner join to the numbered race position: unlabelled rows drop out."""
    return features.join(race_positions(current), DK, "inner")


def post_qualifying_dataset(laps: DataFrame, current: DataFrame) -> DataFrame:
    """The post-qualifying model's training set, every event at once."""
    return labelled(post_qualifying_features(laps, current), current)


def labelled(features: DataFrame, current: DataFrame) -> DataFrame:
    """Post-qualifying features of the drivers with a numbered race position."""
    return with_label(features, current).select(*DK, *POST_QUALIFYING_FEATURES, F.col(LABEL).cast("int"))


def race_roster(current: DataFrame) -> DataFrame:
    """Every DK with a current race row, classified or not."""
    return race_results(current).select(*DK).distinct()


def pre_qualifying_dataset(current: DataFrame, calendar: DataFrame) -> DataFrame:
    """The pre-qualifying model's training set: history of each race's drivers."""
    feats = pre_event_features(race_roster(current), current, calendar)
    return with_label(feats, current).select(*DK, *PRE_QUALIFYING_FEATURES, F.col(LABEL).cast("int"))


def combined_features(laps: DataFrame, current: DataFrame, calendar: DataFrame) -> DataFrame:
    """Qualifying features and position with the six history features of the
    same DK (the qualifying DKs are the roster); no label, no rows dropped."""
    post = post_qualifying_features(laps, current)
    hist = pre_event_features(post.select(*DK), current, calendar)
    return post.join(hist, DK, "left").select(*DK, *POST_QUALIFYING_FEATURES, *PRE_QUALIFYING_FEATURES)
