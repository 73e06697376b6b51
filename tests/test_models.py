"""Model quality on held-out entities (a stable hash split)."""

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.sql import functions as F

from vitalake.plans import models


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _auc(df, label):
    ev = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol=label)
    return ev.evaluate(df.withColumn(label, F.col(label).cast("double")))


def test_response_model_beats_chance_on_held_out_customers(spark, tables):
    scored = models.response_model(spark, tables)
    assert scored.count() == scored.select("customer_id").distinct().count()
    assert _auc(scored.where("held_out"), "responded") > 0.6


def test_donor_lapse_model_beats_chance_on_held_out_donors(spark, tables):
    scored = models.donor_lapse(spark, tables)
    assert _auc(scored.where("held_out"), "returned") > 0.6


def test_coverage_model_beats_last_value_on_held_out_series(spark, tables):
    series = models.vaccine_series(spark.read.parquet(os.path.join(tables, "indicator_feed.parquet")))
    model, feats = models.train_coverage_model(series)
    test = feats.where((F.col("next_year") == F.col("year") + 1) & models._holdout(["country", "Immunization_Type"]))
    pred = model.transform(test)
    rmse = RegressionEvaluator(labelCol="next_value").evaluate(pred)
    naive = RegressionEvaluator(labelCol="next_value", predictionCol="mean_value").evaluate(pred)
    assert rmse < naive


def test_kmeans_assigns_every_customer_one_segment(spark, tables):
    seg = models.kmeans_segments(spark, tables, k=4)
    assert seg.count() == seg.select("customer_id").distinct().count()
    assert {r[0] for r in seg.select("segment").distinct().collect()} <= {0, 1, 2, 3}


def test_volume_forecast_covers_28_days_per_series(spark, tables):
    out = models.volume_forecast(spark, tables)
    per = out.groupBy("state", "blood_group").agg(F.count(F.lit(1)).alias("n"), F.min("forecast_volume_ml").alias("lo"))
    assert per.where(F.col("n") != models.FORECAST_DAYS).count() == 0
    assert per.where(F.col("lo") < 0).count() == 0
    donations = spark.read.parquet(os.path.join(tables, "donations.parquet"))
    last = donations.agg(F.max(F.to_date("donated_at"))).first()[0]
    spans = out.groupBy("state", "blood_group").agg(F.min("day"), F.max("day")).collect()
    assert {(r[2] - last).days for r in spans} == {1} and {(r[3] - last).days for r in spans} == {models.FORECAST_DAYS}


def test_a_deferred_visit_is_no_return(spark, tables):
    donations = spark.read.parquet(os.path.join(tables, "donations.parquet"))
    changes = spark.read.parquet(os.path.join(tables, "donor_changes.parquet"))
    turned_away = donations.withColumn("deferred", F.lit(True))
    assert models.donor_lapse_features(turned_away, changes).where("label = 1").count() == 0
    assert models.donor_lapse_features(donations, changes).where("label = 1").count() > 0
