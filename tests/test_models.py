"""The learned scores rank held-out outcomes well."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from shiftbook import jobs
from shiftbook.plans import models
from tests.conftest import data_dir


def _tables():
    return os.path.join(data_dir(), "sf0.01")


def test_flake_model_auc_on_next_month(spark):
    p = jobs._p(spark, _tables())
    as_of = datetime(2026, 9, 1)
    model = models.fit_flake_model(p, as_of)
    held_out = p.where(F.col("vanid").isNotNull() & F.col("date").between("2026-09-01", "2026-09-30")
                       & F.col("status").isin("Completed", "No Show", "Declined"))
    held_out = held_out.withColumn("label", (F.col("status") != "Completed").cast("double"))
    scored = models.score_flake_risk(model, p, held_out, as_of)
    auc = BinaryClassificationEvaluator(rawPredictionCol="flake_prob", labelCol="label").evaluate(scored)
    assert auc >= 0.57


def test_return_model_auc_on_next_month(spark):
    p = jobs._p(spark, _tables())
    scores = models.return_likelihood_model(p, datetime(2026, 8, 31))
    outcome = (p.where(F.col("vanid").isNotNull() & F.col("date").between("2026-09-01", "2026-09-30")
                       & (F.col("status") == "Completed")
                       & ~F.col("event").ilike("_Cancelled%") & ~F.col("event").ilike("%1:1%")
                       & (F.col("role") != "Textbanker"))
               .select("vanid").distinct().withColumn("label", F.lit(1.0)))
    labelled = scores.join(outcome, "vanid", "left").fillna({"label": 0.0})
    auc = BinaryClassificationEvaluator(rawPredictionCol="return_prob", labelCol="label").evaluate(labelled)
    assert auc >= 0.70
    assert scores.where((F.col("return_prob") < 0) | (F.col("return_prob") > 1)).count() == 0


def test_flake_scores_are_probabilities(spark, small_dir):
    out = jobs.flake_risk_model(spark, small_dir)
    assert out.where((F.col("flake_prob") < 0) | (F.col("flake_prob") > 1)).count() == 0
    assert out.count() == out.select("vanid", "event", "date", "time").distinct().count()


def test_training_rows_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def feature(i):
        computed.add(1)
        return float(i % 7)

    train = spark.range(200).select(feature("id").alias("x"), (F.col("id") % 2).cast("double").alias("label"))
    models._fit(train, ["x"], "label")
    assert computed.value == 200
