"""Learned scores: flake risk of upcoming shifts and the chance a volunteer returns.

Features are aggregates of the per-person-day table (map-side combined, so a
heavy id costs nothing extra), joined back in a form that adaptive execution can split.  The
models are Spark ML logistic regressions trained on the cluster.  Features
only use what was known before the moment being predicted.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftbook.functions import columns as C
from shiftbook.operators.skew import skew_safe_join
from shiftbook.rules import DEFAULT_RULES, Rules

_ROLES = ("Canvasser", "Phonebanker", "Textbanker", "Host", "Data Entry", "Driver")


def _person_days(p: DataFrame, rules: Rules) -> DataFrame:
    comp = C.truthy(F.col("status") == rules.completed_status)
    flake = C.truthy(F.col("status").isin(rules.no_show_status, rules.declined_status))
    return (p.where(F.col("vanid").isNotNull() & F.col("date").isNotNull())
            .groupBy("vanid", "date")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(comp).alias("n_comp"),
                 F.count_if(flake).alias("n_flake"),
                 F.count_if(C.truthy(C.completed(rules))).alias("n_elig_comp")))


def _shift_features(rows: DataFrame) -> DataFrame:
    """Features of a sign-up row known when it was entered."""
    lead = F.datediff("date", "signup_date")
    hour = F.substring("time", 1, 2).try_cast("int")
    role_cols = {f"role_{i}": C.truthy(F.col("role") == r).cast("double") for i, r in enumerate(_ROLES)}
    return rows.withColumns({
        "lead_days": F.coalesce(F.least(F.greatest(lead, F.lit(-30)), F.lit(120)), F.lit(0)).cast("double"),
        "lead_known": lead.isNotNull().cast("double"),
        "hour": F.coalesce(hour, F.lit(12)).cast("double"),
        "weekend": F.dayofweek("date").isin(1, 7).cast("double"),
        "one_to_one": C.truthy(F.col("event").ilike("%1:1%")).cast("double"),
        **role_cols,
    })


_SHIFT_FEATURES = ["lead_days", "lead_known", "hour", "weekend", "one_to_one"] + [f"role_{i}" for i in range(len(_ROLES))]
_HISTORY_FEATURES = ["prior_comp", "prior_flake", "prior_flake_rate", "prior_log_rows"]


def _history_columns(comp, flake, rows) -> dict:
    comp = F.coalesce(comp, F.lit(0)).cast("double")
    flake = F.coalesce(flake, F.lit(0)).cast("double")
    rows = F.coalesce(rows, F.lit(0)).cast("double")
    # The flake rate is shrunk toward a typical rate, so a short history does not
    # read as certainty.
    return {"prior_comp": F.log1p(comp), "prior_flake": F.log1p(flake),
            "prior_flake_rate": (flake + 3.4) / (comp + flake + 10), "prior_log_rows": F.log1p(rows)}


def _fit(train: DataFrame, features: list[str], label: str):
    """A model of ``label``.  Fitting reads the rows several times, so they are kept until it ends."""
    kept = train.select(*features, label).persist()
    try:
        assembled = VectorAssembler(inputCols=features, outputCol="features").transform(kept)
        return LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=0.01).fit(assembled)
    finally:
        kept.unpersist()


def _score(model, rows: DataFrame, features: list[str], out: str) -> DataFrame:
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(rows)
    return (model.transform(assembled)
            .withColumn(out, vector_to_array("probability")[1])
            .drop("features", "rawPrediction", "probability", "prediction"))


def flake_training_rows(p: DataFrame, as_of: datetime, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Past outcomes (completed 0, no-show or declined 1) with the person's
    completions and flakes on days before the shift."""
    t = C.today(as_of)
    days = _person_days(p.where(F.col("date") < t), rules)
    before = Window.partitionBy("vanid").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    history = days.select("vanid", "date", "n_rows",
                          F.sum("n_comp").over(before).alias("_c"), F.sum("n_flake").over(before).alias("_f"),
                          F.sum("n_rows").over(before).alias("_r"))
    outcomes = p.where(F.col("vanid").isNotNull() & (F.col("date") < t)
                       & F.col("status").isin(rules.completed_status, rules.no_show_status,
                                              rules.declined_status))
    outcomes = outcomes.withColumn("label", (F.col("status") != rules.completed_status).cast("double"))
    joined = skew_safe_join(outcomes, history.drop("n_rows"), ["vanid", "date"])
    return _shift_features(joined).withColumns(_history_columns(F.col("_c"), F.col("_f"), F.col("_r")))


def flake_scoring_features(p: DataFrame, rows: DataFrame, as_of: datetime, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Features of ``rows`` from the person's history before today."""
    t = C.today(as_of)
    totals = (_person_days(p.where(F.col("date") < t), rules).groupBy("vanid")
              .agg(F.sum("n_comp").alias("_c"), F.sum("n_flake").alias("_f"), F.sum("n_rows").alias("_r")))
    joined = skew_safe_join(rows, totals, ["vanid"], "left")
    return _shift_features(joined).withColumns(_history_columns(F.col("_c"), F.col("_f"), F.col("_r")))


def fit_flake_model(p: DataFrame, as_of: datetime, rules: Rules = DEFAULT_RULES):
    return _fit(flake_training_rows(p, as_of, rules), _SHIFT_FEATURES + _HISTORY_FEATURES, "label")


def score_flake_risk(model, p: DataFrame, rows: DataFrame, as_of: datetime, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return _score(model, flake_scoring_features(p, rows, as_of, rules), _SHIFT_FEATURES + _HISTORY_FEATURES,
                  "flake_prob")


def flake_risk_model(p: DataFrame, as_of: datetime, horizon_days: int = 14,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Probability that each standing shift in the next ``horizon_days`` days
    (today included) is flaked; one row per (vanid, event, date, time)."""
    t = C.today(as_of)
    upcoming = p.where(F.col("vanid").isNotNull() & C.standing(rules)
                       & F.col("date").between(t, F.date_add(t, horizon_days)))
    model = fit_flake_model(p, as_of, rules)
    scored = score_flake_risk(model, p, upcoming, as_of, rules)
    key = ["vanid", "event", "date", "time"]
    return (scored.groupBy(*[F.col(k) for k in key]).agg(F.max("flake_prob").alias("flake_prob"))
            .select(*key, "flake_prob"))


_RETURN_FEATURES = ["days_since_comp", "never_completed", "comp_14", "comp_30", "comp_90", "comp_total",
                    "flake_90", "rows_90", "days_since_first", "days_since_last_row"]


def return_features(p: DataFrame, cutoffs: list[datetime], horizon_days: int = 30,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per person and cutoff day: history features from rows dated on or before
    the cutoff, and the label "completed in the next ``horizon_days`` days"."""
    days = _person_days(p, rules)
    cut = days.withColumn("cutoff", F.explode(F.array(*[C.as_date(c) for c in cutoffs])))
    age = F.datediff("cutoff", "date")
    past = age >= 0
    ahead = (age < 0) & (age >= -horizon_days)

    def within(n):
        return past & (age < n)
    comp = F.col("n_elig_comp")
    feats = cut.groupBy("vanid", "cutoff").agg(
        F.min(F.when(past & (comp > 0), age)).alias("_since_comp"),
        F.sum(F.when(within(14), comp)).alias("comp_14"),
        F.sum(F.when(within(30), comp)).alias("comp_30"),
        F.sum(F.when(within(90), comp)).alias("comp_90"),
        F.sum(F.when(past, comp)).alias("comp_total"),
        F.sum(F.when(within(90), F.col("n_flake"))).alias("flake_90"),
        F.sum(F.when(within(90), F.col("n_rows"))).alias("rows_90"),
        F.max(F.when(past, age)).alias("days_since_first"),
        F.min(F.when(past, age)).alias("days_since_last_row"),
        F.max(F.when(ahead & (comp > 0), 1).otherwise(0)).cast("double").alias("label"))
    feats = feats.where(F.col("days_since_last_row").isNotNull())
    return feats.select(
        "vanid", "cutoff", "label",
        F.coalesce(F.col("_since_comp"), F.lit(999)).cast("double").alias("days_since_comp"),
        F.col("_since_comp").isNull().cast("double").alias("never_completed"),
        *[F.log1p(F.coalesce(F.col(c), F.lit(0)).cast("double")).alias(c)
          for c in ("comp_14", "comp_30", "comp_90", "comp_total", "flake_90", "rows_90")],
        F.col("days_since_first").cast("double").alias("days_since_first"),
        F.col("days_since_last_row").cast("double").alias("days_since_last_row"))


def return_likelihood_model(p: DataFrame, as_of: datetime, horizon_days: int = 30, training_cutoffs: int = 4,
                            rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Probability that each person with history completes a shift in the next
    ``horizon_days`` days, learned from earlier cutoffs whose outcomes are known
    by today.  Only rows dated on or before today are read."""
    today = (as_of if isinstance(as_of, datetime) else datetime.fromisoformat(as_of)).replace(
        hour=0, minute=0, second=0, microsecond=0)
    known = p.where(F.col("date") <= C.as_date(today))
    cutoffs = [today - timedelta(days=horizon_days * (i + 1)) for i in range(training_cutoffs)]
    train = return_features(known, cutoffs, horizon_days, rules)
    model = _fit(train, _RETURN_FEATURES, "label")
    current = return_features(known, [today], horizon_days, rules)
    return _score(model, current, _RETURN_FEATURES, "return_prob").select("vanid", "return_prob")
