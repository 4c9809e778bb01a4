"""Predicting missing bot flags from user and page activity.

Each stored page gets features of its own title and of its user's activity:
how many pages, domains and hours the user covers, how their titles look, and
whether their name reads like a bot's.  The share of the user's other flagged
pages that are bots is included leave-one-out, so a page's own flag never
feeds its prediction.  A logistic regression is trained on pages that carry a
flag and applied to those that do not.  User statistics are aggregates joined
back on user_id: adaptive execution measures the per-user table once it is
aggregated and broadcasts it when small, else splits skewed join partitions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = [
    "log_user_pages", "user_domains", "user_hours", "pages_per_hour", "user_namespace_share",
    "user_mean_title_length", "name_has_bot", "name_ends_bot", "title_length", "title_has_namespace",
    "other_bot_share", "has_other_flags",
]
KEY = ["date_hour", "user_id", "created_at", "page_id"]


def page_features(stored: DataFrame) -> DataFrame:
    """Stored pages with the feature columns and a numeric label (null when unflagged)."""
    title = F.coalesce(F.col("page_title"), F.lit(""))
    pages = stored.select(
        *KEY, "user_name", "domain", "is_bot",
        F.length(title).cast("double").alias("title_length"),
        title.rlike(r"^[^:\s]+:").cast("double").alias("title_has_namespace"),
    )
    per_user = pages.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("user_pages"),
        F.approx_count_distinct("domain").alias("user_domains"),
        F.approx_count_distinct("date_hour").alias("user_hours"),
        F.avg("title_has_namespace").alias("user_namespace_share"),
        F.avg("title_length").alias("user_mean_title_length"),
        F.count("is_bot").alias("user_flagged"),
        F.count_if(F.col("is_bot")).alias("user_bots"),
    )
    joined = pages.join(per_user, "user_id")
    own_flag = F.when(F.col("is_bot").isNotNull(), 1).otherwise(0)
    own_bot = F.when(F.col("is_bot"), 1).otherwise(0)
    others = F.col("user_flagged") - own_flag
    name = F.lower(F.coalesce(F.col("user_name"), F.lit("")))
    return joined.select(
        *KEY, "user_name", "is_bot",
        F.log1p("user_pages").alias("log_user_pages"),
        F.col("user_domains").cast("double").alias("user_domains"),
        F.col("user_hours").cast("double").alias("user_hours"),
        (F.col("user_pages") / F.greatest(F.col("user_hours"), F.lit(1))).alias("pages_per_hour"),
        "user_namespace_share", "user_mean_title_length",
        name.contains("bot").cast("double").alias("name_has_bot"),
        name.endswith("bot").cast("double").alias("name_ends_bot"),
        "title_length", "title_has_namespace",
        F.when(others > 0, (F.col("user_bots") - own_bot) / others).otherwise(F.lit(0.0)).alias("other_bot_share"),
        (others > 0).cast("double").alias("has_other_flags"),
        F.col("is_bot").cast("double").alias("label"),
    )


def train(features: DataFrame) -> PipelineModel:
    """Fit the flag model on pages that carry a flag."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
    ])
    return pipeline.fit(features.where(F.col("label").isNotNull()))


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Predicted flag and bot probability for each page."""
    scored = model.transform(features)
    return scored.select(
        *KEY, "user_name", "is_bot",
        (F.col("prediction") == 1.0).alias("predicted_is_bot"),
        vector_to_array(F.col("probability"))[1].alias("bot_probability"),
    )


def impute_bot_flags(stored: DataFrame) -> DataFrame:
    """Pages without a flag, with the flag the model predicts for them.

    Features are cached only while the model iterates over them.
    """
    features = page_features(stored)
    labelled = features.where(F.col("label").isNotNull()).persist()
    try:
        model = train(labelled)
    finally:
        labelled.unpersist()
    return predict(model, features.where(F.col("label").isNull())).drop("is_bot")


def held_out_accuracy(stored: DataFrame, test_share: float = 0.2) -> tuple[float, float]:
    """(model accuracy, majority-class accuracy) on flagged pages held out by key hash."""
    features = page_features(stored).where(F.col("label").isNotNull())
    bucket = F.pmod(F.xxhash64(*KEY), F.lit(100))
    test_mask = bucket < F.lit(int(test_share * 100))
    model = train(features.where(~test_mask))
    scored = predict(model, features.where(test_mask))
    stats = scored.agg(
        F.avg((F.col("predicted_is_bot") == F.col("is_bot")).cast("double")).alias("accuracy"),
        F.avg(F.col("is_bot").cast("double")).alias("bot_share"),
    ).collect()[0]
    return float(stats["accuracy"]), float(max(stats["bot_share"], 1 - stats["bot_share"]))
