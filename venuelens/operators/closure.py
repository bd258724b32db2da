"""Closure risk: which staged listings are likely closed.

The label is the newest sighting's closed flag.  Features come only from the
listing's other raw values (never any closed flag): how recently and how
often it was seen relative to the newest load, review and rating movement,
and how complete its last record is.  A logistic regression is fitted with
k-fold cross-fitting, so each listing is scored by a model that never saw its
label.  Training uses Spark ML on the cluster; nothing is collected.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.sources.sinks import cut_lineage

FEATURES = [
    "days_since_seen", "days_seen_span", "log_sightings", "sightings_per_quarter", "last_rating", "rating_change",
    "log_last_reviews", "review_growth", "has_hours", "has_price", "missing_rating", "share_missing_stamp",
    "newest_quarter_gap",
]


def listing_features(raw: DataFrame) -> DataFrame:
    """One feature row per listing id from its sightings (rows sharing an
    ``ingest_seq`` count once); no closed flag is read."""
    rows = raw.where(F.col("id").isNotNull()).dropDuplicates(["ingest_seq"])
    latest = rows.agg(F.max("ingestion_timestamp")).first()[0]
    latest_us = F.lit(int(latest.timestamp() * 1_000_000) if latest else 0)
    ts_us = F.unix_micros("ingestion_timestamp")
    key = F.struct(F.col("ingestion_timestamp").isNotNull(), "ingestion_timestamp", "ingest_seq")
    day = 86_400_000_000.0
    agg = rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(ts_us).alias("first_us"),
        F.max(ts_us).alias("last_us"),
        F.count_if(F.col("ingestion_timestamp").isNull()).alias("null_stamps"),
        F.max_by(F.struct("rating", "review_count", "business_hours", "price"), key).alias("last"),
        F.min_by(F.struct("rating", "review_count"), key).alias("first"),
    )
    span_days = (F.col("last_us") - F.col("first_us")) / day
    return agg.select(
        "id",
        F.coalesce((latest_us - F.col("last_us")) / day, F.lit(9999.0)).alias("days_since_seen"),
        F.coalesce(span_days, F.lit(0.0)).alias("days_seen_span"),
        F.log1p("n").alias("log_sightings"),
        (F.col("n") / (F.coalesce(span_days, F.lit(0.0)) / 91.0 + 1.0)).alias("sightings_per_quarter"),
        F.coalesce(F.col("last.rating"), F.lit(0.0)).alias("last_rating"),
        F.coalesce(F.col("last.rating") - F.col("first.rating"), F.lit(0.0)).alias("rating_change"),
        F.log1p(F.greatest(F.coalesce(F.col("last.review_count"), F.lit(0)), F.lit(0))).alias("log_last_reviews"),
        F.coalesce(F.col("last.review_count") - F.col("first.review_count"), F.lit(0)).cast("double").alias("review_growth"),
        (F.coalesce(F.col("last.business_hours"), F.lit("[]")) != "[]").cast("double").alias("has_hours"),
        F.col("last.price").isNotNull().cast("double").alias("has_price"),
        F.col("last.rating").isNull().cast("double").alias("missing_rating"),
        (F.col("null_stamps") / F.col("n")).alias("share_missing_stamp"),
        F.floor(F.coalesce((latest_us - F.col("last_us")) / (day * 91.0), F.lit(99.0))).alias("newest_quarter_gap"),
    )


def _risk(scaler, regression) -> Column:
    """The fitted probability as a plain expression over the features."""
    odds = F.lit(float(regression.intercept))
    for name, weight, mean, deviation in zip(FEATURES, regression.coefficients, scaler.mean, scaler.std):
        if deviation:
            odds = odds + (F.col(name) - F.lit(float(mean))) * F.lit(float(weight / deviation))
    return 1 / (1 + F.exp(-odds))


def closure_risk(raw: DataFrame, staged: DataFrame, folds: int = 5, seed: int = 7) -> DataFrame:
    """Out-of-fold closure probability of every staged listing with a known
    closed flag: (id, risk)."""
    labels = staged.where(F.col("is_closed").isNotNull()).select("id", F.col("is_closed").cast("double").alias("label"))
    data = listing_features(raw).join(labels, "id")
    data = cut_lineage(data.withColumn("fold", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(folds))))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    pipeline = Pipeline(stages=[assembler, scaler, lr])
    scored = None
    for k in range(folds):
        _, scaled, fitted = pipeline.fit(data.where(F.col("fold") != k)).stages
        part = data.where(F.col("fold") == k).select("id", _risk(scaled, fitted).alias("risk"))
        scored = part if scored is None else scored.unionByName(part)
    return scored
