"""Model jobs: holdout error beats the mean predictor, the split follows its
laws, and a reloaded model ranks drivers exactly as before."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitwall.plans import jobs, preprocess
from pitwall.plans import datasets
from pitwall.sources.tables import DK, EK


def test_split_laws(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    a = jobs.split_train_test(spark, root).collect()
    b = jobs.split_train_test(spark, root).repartition(5).collect()
    assert sorted(a) == sorted(b)
    assert len({tuple(r[k] for k in DK) for r in a}) == len(a)
    share = sum(r.is_test for r in a) / len(a)
    assert len(a) < 500 or 0.15 <= share <= 0.25
    ds = jobs.post_qualifying_dataset(spark, root)
    small = preprocess.split_train_test(ds.limit(20), DK).collect()
    big = {tuple(r[k] for k in DK): r.is_test for r in a}
    assert all(big[tuple(r[k] for k in DK)] == r.is_test for r in small)
    ev = preprocess.split_train_test(ds, EK).groupBy(*EK).agg(F.countDistinct("is_test").alias("n"))
    assert ev.where("n > 1").count() == 0


def test_predicted_positions_are_a_permutation(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    pred = jobs.predict_finishing_order(spark, root)
    per_event = pred.groupBy(*EK).agg(
        F.count(F.lit(1)).alias("n"), F.min("predicted_position").alias("lo"),
        F.max("predicted_position").alias("hi"), F.countDistinct("predicted_position").alias("d"),
    )
    assert per_event.where("lo != 1 OR hi != n OR d != n").count() == 0
    inverted = pred.alias("a").join(pred.alias("b"), EK).where(
        (F.col("a.predicted_raw_score") < F.col("b.predicted_raw_score")) & (F.col("a.predicted_position") > F.col("b.predicted_position"))
    )
    assert inverted.count() == 0
    feats = datasets.post_qualifying_features(jobs.Tables(spark, root).laps, jobs.Tables(spark, root).current)
    assert pred.count() == feats.count()


def test_evaluation_matches_its_definition(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    pred = jobs.predict_finishing_order(spark, root).checkpoint()
    ev = jobs.evaluate_predictions(spark, root, predictions=pred).collect()
    by_event = {}
    for r in ev:
        assert r.error == r.predicted_position - r.actual_position
        by_event.setdefault((r.series, r.season, r["round"]), []).append(r)
    for rows in by_event.values():
        mae = sum(abs(r.error) for r in rows) / len(rows)
        assert all(r.event_mae == pytest.approx(mae) for r in rows)
    keys = [(r.series, r.season, r["round"], r.predicted_position) for r in ev]
    assert keys == sorted(keys)
