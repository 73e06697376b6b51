"""Models trained with Spark MLlib on features derived from the feeds.

Feature tables are built with DataFrame aggregations and windows over
aggregated series; training and scoring run distributed in MLlib.  Feature
tables are persisted because training passes over them several times; a
lost cached block is recomputed from its lineage.  Each
model is trained on a deterministic split (by a hash of the entity key), so
held-out quality can be measured and reruns give the same split.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalake.functions import label_slug, to_int, trim_space
from vitalake.plans import donations as don
from vitalake.plans import indicator as ind
from vitalake.plans import marketing as mk
from vitalake.session import read_table

# Share of entities (by key hash) held out from training.
HOLDOUT_PERCENT = 20
# Days after the cutoff in which a donor counts as returning.
LAPSE_DAYS = 180
# Days forecast ahead for collected volume.
FORECAST_DAYS = 28
SEED = 7


def _holdout(key_cols: list[str]) -> F.Column:
    """True for the held-out share of keys; stable across runs."""
    return (F.abs(F.xxhash64(*key_cols)) % 100) < HOLDOUT_PERCENT


# ---------------------------------------------------------------------------
# Coverage forecast


def vaccine_series(feed: DataFrame) -> DataFrame:
    """Yearly mean coverage per (country, vaccine), every year with a value."""
    lines = ind.positive_index(feed).select(
        label_slug("indicator_display").alias("observation"),
        F.upper(trim_space("country_display")).alias("country"),
        to_int("year_display").alias("year"),
        to_int("numeric").alias("VALUE"),
    )
    lines = lines.where(
        F.col("observation").isin(list(ind.GOLD_SERIES))
        & F.col("country").isNotNull()
        & F.col("year").isNotNull()
        & F.col("VALUE").isNotNull()
    )
    lines = lines.withColumn("Immunization_Type", ind._series_label(F.col("observation"), ind.GOLD_SERIES))
    return lines.groupBy("country", "Immunization_Type", "year").agg(F.avg("VALUE").alias("mean_value"))


def _coverage_features(series: DataFrame) -> DataFrame:
    w = Window.partitionBy("country", "Immunization_Type").orderBy("year")
    out = series.select(
        "country",
        "Immunization_Type",
        "year",
        "mean_value",
        F.lag("mean_value", 1).over(w).alias("lag1"),
        F.lag("mean_value", 2).over(w).alias("lag2"),
        F.lag("year", 1).over(w).alias("prev_year"),
        F.lead("mean_value", 1).over(w).alias("next_value"),
        F.lead("year", 1).over(w).alias("next_year"),
    )
    out = out.withColumn("lag1", F.coalesce("lag1", "mean_value")).withColumn("lag2", F.coalesce("lag2", "lag1"))
    out = out.withColumn("gap", F.coalesce(F.col("year") - F.col("prev_year"), F.lit(1)).cast("double"))
    for label in ind.GOLD_SERIES.values():
        out = out.withColumn(f"is_{label}", (F.col("Immunization_Type") == label).cast("double"))
    return out


COVERAGE_FEATURES = ["mean_value", "lag1", "lag2", "gap", *[f"is_{v}" for v in ind.GOLD_SERIES.values()]]


def train_coverage_model(series: DataFrame):
    """Linear model of next-year coverage from the last two yearly means."""
    feats = _coverage_features(series).persist()
    train = feats.where((F.col("next_year") == F.col("year") + 1) & ~_holdout(["country", "Immunization_Type"]))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=COVERAGE_FEATURES, outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="next_value", regParam=0.01),
        ]
    )
    return pipeline.fit(train), feats


def coverage_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast next-year coverage for every country and vaccine series."""
    series = vaccine_series(read_table(spark, tables_dir, ind.FEED_TABLE))
    model, feats = train_coverage_model(series)
    last = feats.where(F.col("next_year").isNull())
    scored = model.transform(last)
    return scored.select(
        "country",
        "Immunization_Type",
        F.col("year").alias("last_year"),
        F.col("mean_value").alias("last_value"),
        (F.col("year") + 1).alias("forecast_year"),
        F.col("prediction").alias("forecast_value"),
    )


# ---------------------------------------------------------------------------
# Marketing models

CUSTOMER_FEATURES = [
    "income",
    "recency_days",
    "total_spend",
    "total_purchases",
    "web_visits_month",
    "children",
    "age",
    "offers_accepted",
    "complained_flag",
]


def customer_features(current: DataFrame) -> DataFrame:
    """Numeric features of current customers (NULL counts become 0)."""
    return current.select(
        "customer_id",
        "responded",
        F.col("income").cast("double").alias("income"),
        F.col("recency_days").cast("double").alias("recency_days"),
        mk._total(mk.SPEND_COLUMNS).cast("double").alias("total_spend"),
        mk._total(mk.PURCHASE_COLUMNS).cast("double").alias("total_purchases"),
        F.coalesce("web_visits_month", F.lit(0)).cast("double").alias("web_visits_month"),
        (F.coalesce("kids_home", F.lit(0)) + F.coalesce("teens_home", F.lit(0))).cast("double").alias("children"),
        (F.lit(mk.AGE_REFERENCE_YEAR) - F.col("birth_year")).cast("double").alias("age"),
        F.coalesce(F.size(F.array_distinct("accepted_offers")), F.lit(0)).cast("double").alias("offers_accepted"),
        F.coalesce(F.col("complained").cast("double"), F.lit(0.0)).alias("complained_flag"),
    )


def _customer_stages(prefix: str) -> list:
    imputed = [f"{c}_i" for c in CUSTOMER_FEATURES]
    return [
        Imputer(inputCols=CUSTOMER_FEATURES, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol=f"{prefix}_raw"),
        StandardScaler(inputCol=f"{prefix}_raw", outputCol="features", withMean=True, withStd=True),
    ]


def kmeans_segments(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Behavioural segments of current customers by k-means on scaled features."""
    feats = customer_features(mk._current(spark, tables_dir)).persist()
    pipeline = Pipeline(stages=[*_customer_stages("seg"), KMeans(k=k, seed=SEED, maxIter=30, featuresCol="features")])
    model = pipeline.fit(feats)
    return model.transform(feats).select("customer_id", F.col("prediction").cast("int").alias("segment"))


def train_response_model(feats: DataFrame):
    train = feats.where(~_holdout(["customer_id"]))
    pipeline = Pipeline(
        stages=[
            *_customer_stages("resp"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
        ]
    )
    return pipeline.fit(train.withColumn("label", F.col("responded").cast("double")))


def response_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each current customer accepts the last offer."""
    feats = customer_features(mk._current(spark, tables_dir)).persist()
    model = train_response_model(feats)
    scored = model.transform(feats.withColumn("label", F.col("responded").cast("double")))
    return scored.select(
        "customer_id",
        "responded",
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("int").alias("predicted"),
        _holdout(["customer_id"]).alias("held_out"),
    )


# ---------------------------------------------------------------------------
# Donation models

REGISTRY_FEATURES = ["registry_changes", "registered", "reminders"]
LAPSE_FEATURES = [
    "donations",
    "deferrals",
    "days_since_last",
    "tenure_days",
    "whole_blood_share",
    "mean_gap_days",
    *REGISTRY_FEATURES,
]


def donor_lapse_features(donations: DataFrame, changes: DataFrame) -> DataFrame:
    """Per donor: history up to a cutoff ``LAPSE_DAYS`` before the last donation, and the label.

    label = 1 when blood was collected from the donor within ``LAPSE_DAYS``
    after the cutoff; a visit on which the donor was turned away does not
    count.  The registry adds whether the donor was registered and had agreed
    to reminders by the cutoff, and how often the record had changed.  All
    features are aggregates per donor.
    """
    first = don.dedup_donations(donations).where(F.col("donor_id").isNotNull())
    last_day = first.agg(F.max(F.to_date("donated_at"))).first()[0]
    cutoff = F.date_sub(F.lit(last_day), LAPSE_DAYS)
    day = F.to_date("donated_at")
    before = day <= cutoff
    per = first.groupBy("donor_id").agg(
        F.count(F.when(before, 1)).alias("donations"),
        F.count(F.when(before & F.col("deferred"), 1)).alias("deferrals"),
        F.max(F.when(before, day)).alias("_last"),
        F.min(F.when(before, day)).alias("_first"),
        F.count(F.when(before & (F.col("donation_type") == "whole_blood"), 1)).alias("_whole"),
        F.count(F.when(~before & ~F.col("deferred"), 1)).alias("_after"),
    )
    known = (
        changes.where(F.to_date("updated_at") <= cutoff)
        .groupBy("donor_id")
        .agg(
            F.countDistinct("change_seq").cast("double").alias("registry_changes"),
            F.max_by("op", "change_seq").alias("_op"),
            F.max_by("sms_consent", "change_seq").alias("_sms"),
        )
        .select(
            "donor_id",
            "registry_changes",
            (F.col("_op") != "D").cast("double").alias("registered"),
            F.coalesce(F.col("_sms").cast("double"), F.lit(0.0)).alias("reminders"),
        )
    )
    per = per.where(F.col("donations") > 0).join(known, "donor_id", "left")
    return per.select(
        "donor_id",
        F.col("donations").cast("double").alias("donations"),
        F.col("deferrals").cast("double").alias("deferrals"),
        F.datediff(cutoff, "_last").cast("double").alias("days_since_last"),
        F.datediff(cutoff, "_first").cast("double").alias("tenure_days"),
        (F.col("_whole") / F.col("donations")).alias("whole_blood_share"),
        (F.datediff("_last", "_first") / F.greatest(F.col("donations") - 1, F.lit(1))).cast("double").alias(
            "mean_gap_days"
        ),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in REGISTRY_FEATURES],
        (F.col("_after") > 0).cast("double").alias("label"),
    )


def donor_lapse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each donor gives again within 180 days of the cutoff."""
    feats = donor_lapse_features(
        read_table(spark, tables_dir, "donations"), read_table(spark, tables_dir, "donor_changes")
    ).persist()
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=LAPSE_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
        ]
    )
    model = pipeline.fit(feats.where(~_holdout(["donor_id"])))
    return model.transform(feats).select(
        "donor_id",
        F.col("label").cast("int").alias("returned"),
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("int").alias("predicted"),
        _holdout(["donor_id"]).alias("held_out"),
    )


def daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected volume per state, blood group and day, missing days filled with 0.

    Every series runs to the last day of the whole table.
    """
    donations = read_table(spark, tables_dir, "donations")
    last_day = donations.agg(F.max(F.to_date("donated_at"))).first()[0]
    first = don.dedup_donations(donations).where(~F.col("deferred"))
    fac = read_table(spark, tables_dir, "facilities").select("facility_id", "state")
    rows = first.join(fac, "facility_id").select(
        "state", don.blood_group_norm("blood_group").alias("blood_group"), F.to_date("donated_at").alias("day"), "volume_ml"
    ).where(F.col("blood_group").isNotNull())
    daily = rows.groupBy("state", "blood_group", "day").agg(F.coalesce(F.sum("volume_ml"), F.lit(0)).alias("volume"))
    bounds = daily.groupBy("state", "blood_group").agg(F.min("day").alias("_a"))
    days = bounds.select("state", "blood_group", F.explode(F.sequence("_a", F.lit(last_day))).alias("day"))
    return days.join(daily, ["state", "blood_group", "day"], "left").withColumn(
        "volume", F.coalesce("volume", F.lit(0)).cast("double")
    )


VOLUME_FEATURES = ["horizon", "mean_7", "mean_28", *[f"target_dow_{d}" for d in range(1, 8)]]


def _volume_features(daily: DataFrame) -> DataFrame:
    day_num = F.datediff("day", F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("state", "blood_group").orderBy(day_num)
    base = daily.select(
        "state",
        "blood_group",
        "day",
        "volume",
        F.avg("volume").over(w.rangeBetween(-6, 0)).alias("mean_7"),
        F.avg("volume").over(w.rangeBetween(-27, 0)).alias("mean_28"),
    )
    horizons = base.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(FORECAST_DAYS))))
    target = F.date_add("day", F.col("horizon").cast("int"))
    tdow = F.dayofweek(target)
    return horizons.select(
        "state",
        "blood_group",
        "day",
        target.alias("target_day"),
        F.col("horizon").cast("double").alias("horizon"),
        "mean_7",
        "mean_28",
        *[(tdow == d).cast("double").alias(f"target_dow_{d}") for d in range(1, 8)],
    )


def volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast daily collected volume per state and blood group for the next 28 days.

    A linear model predicts the volume ``h`` days ahead (h = 1..28) from
    trailing 7- and 28-day means and the target weekday; it is trained on
    every past day whose target is known and applied at each series' last
    day.
    """
    daily = daily_volume(spark, tables_dir).persist()
    feats = _volume_features(daily).persist()
    actual = daily.select("state", "blood_group", F.col("day").alias("target_day"), F.col("volume").alias("label"))
    train = feats.join(actual, ["state", "blood_group", "target_day"])
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=VOLUME_FEATURES, outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="label", regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    last = daily.groupBy("state", "blood_group").agg(F.max("day").alias("day"))
    at_last = feats.join(last, ["state", "blood_group", "day"], "left_semi")
    return model.transform(at_last).select(
        "state",
        "blood_group",
        F.col("target_day").alias("day"),
        F.col("horizon").cast("int").alias("horizon"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_volume_ml"),
    )
