"""Late arrivals, the rating model's held-out accuracy and document clusters."""

import collections
import os

from pyspark.sql import functions as F

from verbarium.plans import reviews_quality
from verbarium.plans.reviews_quality import DAY, TRAIN_BEFORE, in_arrival_order, late_arrivals, rating_from_text_model


def test_late_arrivals_across_blocks(spark, monkeypatch):
    days = [10, 20, 5, 30, 29, 1, 31, 2]
    rows = [(f"r{i}", "P", float(d * DAY)) for i, d in enumerate(days)]
    monkeypatch.setattr(reviews_quality, "BLOCK", 3)
    df = spark.createDataFrame(rows, "reviewer_id string, asin string, unix_review_time double")
    df = df.withColumn("unix_review_time", F.col("unix_review_time").cast("bigint"))
    got = {r.reviewer_id: r.days_late for r in late_arrivals(df, "reviewer_id", 10.0).collect()}
    # Newest seen before each row: -, 10, 20, 20, 30, 30, 30, 31.
    assert got == {"r2": 15.0, "r5": 29.0, "r7": 29.0}


def test_rating_model_beats_the_mean(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.01")
    predicted = rating_from_text_model(spark, folder, str(tmp_path / "model")).collect()
    reviews = spark.read.parquet(f"{folder}/reviews.parquet").where(
        "overall IS NOT NULL AND review_text IS NOT NULL AND review_text <> ''"
    )
    mean = reviews.where(F.col("unix_review_time") < TRAIN_BEFORE).agg(F.avg("overall")).first()[0]
    assert len(predicted) == reviews.where(F.col("unix_review_time") >= TRAIN_BEFORE).count()
    assert all(1.0 <= r.predicted <= 5.0 for r in predicted)
    rmse = (sum((r.predicted - r.overall) ** 2 for r in predicted) / len(predicted)) ** 0.5
    base = (sum((mean - r.overall) ** 2 for r in predicted) / len(predicted)) ** 0.5
    assert rmse <= 0.9 * base
    assert os.path.isdir(tmp_path / "model")


def test_rating_model_fits_on_stored_features(spark, data_dir, tmp_path, monkeypatch):
    from pyspark.ml import PipelineModel
    from pyspark.ml.tuning import TrainValidationSplit

    fitted, fit = [], TrainValidationSplit.fit
    monkeypatch.setattr(TrainValidationSplit, "fit", lambda self, rows: fitted.append(rows.columns) or fit(self, rows))
    rating_from_text_model(spark, os.path.join(data_dir, "sf0.001"), str(tmp_path / "model"))
    assert fitted == [["overall", "features"]]  # no text, so no fit cuts it into words again
    # The saved model still starts from the text.
    review = spark.createDataFrame([("fine strings",)], "review_text string")
    assert PipelineModel.load(str(tmp_path / "model")).transform(review).first()["prediction"] is not None


def test_a_small_older_file_arrives_first(spark, scratch):
    rows = lambda n, day: spark.range(n).select(F.lit("r").alias("reviewer_id"), F.lit(day * DAY).cast("long").alias("unix_review_time")).coalesce(1)
    rows(3, 10).write.parquet(f"{scratch}/in")
    for file in os.listdir(f"{scratch}/in"):
        os.utime(f"{scratch}/in/{file}", (1, 1))
    rows(50_000, 500).write.mode("append").parquet(f"{scratch}/in")
    assert late_arrivals(in_arrival_order(spark.read.parquet(f"{scratch}/in")), "delivered").isEmpty()
