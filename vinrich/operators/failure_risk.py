"""Risk that a vehicle fails its inspection, learned from past inspections."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinrich.functions.keys import vin_pattern
from vinrich.operators.labeling import reduce_mapping
from vinrich.workspace import new_folder

FEATURES = ("displacement_l", "cylinders", "fuel_type", "model_year")
SPLIT = "2025-01-01T00:00:00Z"


def labeled_results(raw: DataFrame, mapping: DataFrame) -> DataFrame:
    """Passed and failed inspections with engine specifications, each once, with its first landing.

    Every feature is stored as text that also tells null from any value.
    """
    own = ["record_number", "vin", "model_year", "inspection_result"]
    once = raw.where(F.col("inspection_result").isin("PASS", "FAIL")).groupBy(*own).agg(F.min("landed_at").alias("landed_at"))
    known = once.withColumn("vin_pattern", vin_pattern("vin")).join(reduce_mapping(mapping), "vin_pattern")
    return known.select(
        "record_number", "vin", "model_year", (F.col("inspection_result") == "FAIL").alias("failed"), "landed_at",
        *[F.coalesce(F.concat(F.lit("="), f), F.lit("null")).alias(f"{f}_value") for f in FEATURES])


def fit_failure_model(train: DataFrame):
    """Logistic regression over one indicator for each value of a feature, or None unless both results occur.

    Minimises the summed log loss plus half the sum of squared weights, the intercept excluded. Inspections
    with the same features and result are counted first, so the size of the input doesn't bear on the fitting.
    """
    values = [f"{f}_value" for f in FEATURES]
    counted = train.groupBy(*values, F.col("failed").cast("double").alias("label")).agg(F.count("*").cast("double").alias("n")).cache()
    try:
        totals = counted.groupBy("label").agg(F.sum("n").alias("n")).collect()  # two rows at most
        if len(totals) < 2:
            return None
        indexes, indicators = [f"{f}_index" for f in FEATURES], [f"{f}_indicator" for f in FEATURES]
        return Pipeline(stages=[
            # A value not seen in training gets the last index, which has no indicator.
            StringIndexer(inputCols=values, outputCols=indexes, handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=indexes, outputCols=indicators, dropLast=True),
            VectorAssembler(inputCols=indicators, outputCol="features"),
            # The estimator averages the loss, so the penalty is divided by the number of inspections as well.
            LogisticRegression(weightCol="n", regParam=1 / sum(t["n"] for t in totals), standardization=False, maxIter=1000, tol=1e-12),
        ]).fit(counted)
    finally:
        counted.unpersist()


def failure_risk(raw: DataFrame, mapping: DataFrame, split: str = SPLIT) -> DataFrame:
    """Inspections landed from ``split`` on, with the probability of failing by those landed before.

    The risk is null unless the earlier inspections hold both results.
    """
    spark = raw.sparkSession
    stored = new_folder(spark, "labeled-results")
    labeled_results(raw, mapping).write.parquet(stored)
    results, at = spark.read.parquet(stored), F.lit(split).cast("timestamp")
    model = fit_failure_model(results.where(F.col("landed_at") < at))
    later = results.where(F.col("landed_at") >= at)
    scored = later.withColumn("risk", F.lit(None).cast("double")) if model is None else \
        model.transform(later).withColumn("risk", vector_to_array("probability")[1])
    return scored.select("record_number", "vin", "model_year", "failed", "risk")
