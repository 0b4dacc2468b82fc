"""Review feed quality jobs: late arrivals and a rating model learned from text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verbarium.functions.patterns import TOKEN
from verbarium.operators.tfidf import ordered_index
from verbarium.session import fresh_path, materialize
from verbarium.sources.tables import Tables

DAY = 86400
BLOCK = 1_000_000  # reviews in one running maximum
TRAIN_BEFORE = 1356998400  # 2013-01-01 00:00:00 UTC


def late_arrivals(reviews: DataFrame, order: str, min_days: float = 30.0) -> DataFrame:
    """Rows dated more than ``min_days`` before the newest review already delivered.

    ``order`` names a column that sorts rows by arrival.  Rows are numbered in that order and cut into
    blocks; each block keeps its running maximum of earlier review times, and
    a small table of block maxima carries the maximum of all earlier blocks.  Returns the late rows with
    ``arrival`` (ordinal), ``newest_seen_time`` and ``days_late``.
    """
    numbered = ordered_index(reviews, order, "arrival").withColumn("_part", F.floor(F.col("arrival") / BLOCK))
    part_max = numbered.groupBy("_part").agg(F.max("unix_review_time").alias("_pmax"))
    earlier = part_max.select(
        "_part",
        F.max("_pmax").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    in_part = Window.partitionBy("_part").orderBy("arrival").rowsBetween(Window.unboundedPreceding, -1)
    seen = numbered.withColumn("_within", F.max("unix_review_time").over(in_part)).join(earlier, "_part")
    newest = F.greatest(F.col("_within"), F.col("_before"))
    late = seen.withColumn("newest_seen_time", newest).withColumn(
        "days_late", (F.col("newest_seen_time") - F.col("unix_review_time")) / F.lit(DAY)
    )
    return late.where(F.col("days_late") > F.lit(min_days)).drop("_part", "_within", "_before")


def in_arrival_order(reviews: DataFrame) -> DataFrame:
    """Add ``delivered``: a file's modification time and name, and the row's place in it."""
    source = F.col("_metadata")
    return reviews.select("*", F.struct(source["file_modification_time"], source["file_path"], source["row_index"]).alias("delivered"))


def late_review_report(spark: SparkSession, folder: str, min_days: float = 30.0) -> DataFrame:
    """Reviews delivered more than ``min_days`` after a newer review had been seen."""
    late = late_arrivals(in_arrival_order(Tables(spark, folder).reviews()), "delivered", min_days)
    return late.select("arrival", "reviewer_id", "asin", "unix_review_time", "newest_seen_time", "days_late")


def rating_from_text_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Learn the star rating from review text; predict it for reviews from 2013 on.

    Training rows are labelled reviews (rating and non-empty text) dated
    before 2013-01-01 UTC; the rest of the labelled rows are scored.  The
    model is a term-indicator + ridge regression pipeline, saved to ``model_path``
    (a fresh folder under the shared folder by default) for later scoring.
    Features are binary term indicators; the ridge strength is chosen on a
    held-out quarter of the training rows.  Predictions are clipped to the
    1-5 star range.
    """
    from pyspark.ml import PipelineModel
    from pyspark.ml.evaluation import RegressionEvaluator
    from pyspark.ml.feature import HashingTF, RegexTokenizer
    from pyspark.ml.regression import LinearRegression
    from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

    reviews = Tables(spark, folder).reviews()
    labelled = reviews.where(
        F.col("overall").isNotNull() & F.col("review_text").isNotNull() & (F.col("review_text") != "")
    )
    train = labelled.where(F.col("unix_review_time") < TRAIN_BEFORE)
    test = labelled.where(F.col("unix_review_time") >= TRAIN_BEFORE)
    regression = LinearRegression(featuresCol="features", labelCol="overall", elasticNetParam=0.0, maxIter=50)
    words = RegexTokenizer(inputCol="review_text", outputCol="words", pattern=TOKEN, gaps=False)
    terms = HashingTF(inputCol="words", outputCol="features", numFeatures=1 << 18, binary=True)
    # Every fit reads the training rows several times, so their texts are cut into words once.
    features = materialize(terms.transform(words.transform(train)).select("overall", "features"), "rating-features")
    search = TrainValidationSplit(
        estimator=regression,
        estimatorParamMaps=ParamGridBuilder().addGrid(regression.regParam, [0.3, 1.0, 3.0]).build(),
        evaluator=RegressionEvaluator(labelCol="overall", metricName="rmse"),
        trainRatio=0.75,
        seed=11,
    )
    model = PipelineModel([words, terms, search.fit(features).bestModel])
    model.write().save(model_path or fresh_path(spark, "rating-model"))
    scored = model.transform(test)
    predicted = F.least(F.lit(5.0), F.greatest(F.lit(1.0), F.col("prediction")))
    return scored.select("reviewer_id", "asin", "unix_review_time", "overall", predicted.alias("predicted"))
