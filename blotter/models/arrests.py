"""Predict the probability that a case ends in an arrest, using logistic regression on report features."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.times import hour_or_unknown
from blotter.jobs import job
from blotter.plans.denormalize import with_crimes
from blotter.schema import ARREST_STATUSES, LINK, REPORT
from blotter.sources.parquet import read_tables
from blotter.sources.scratch import materialize

SCORE_FROM = date(2023, 1, 1)

_HASH_BUCKETS = 2**14

# Precision of the Gaussian prior on each weight (L2 regularization); it shrinks rare codes towards the base rate.
_PRIOR_PRECISION = 3.0


def _features() -> dict[str, Column]:
    """Return the feature expressions. All are categorical, so nulls and unseen codes need no special handling."""
    age = F.col("victim_age")
    occurred_at = F.col("date_occured")
    return {
        "area": F.col("area_id_fk"),
        "premises": F.col("premisis_id_fk"),
        "weapon": F.col("weapon_id_fk"),
        "armed": F.isnotnull("weapon_id_fk"),
        "age": F.when(age.between(1, 110), F.floor(age / 10)),
        "time": F.floor(hour_or_unknown(occurred_at) / 3),
        "delay": F.floor(
            F.log2(1 + F.datediff("date_reported", occurred_at.cast("date")))
        ),
    }


def build_case_features(reports: DataFrame, links: DataFrame) -> DataFrame:
    """Build the `arrested` label and hashed `features` vector, including crimes, for reports with a status and date."""
    labelled = reports.dropna(subset=["status_code", "date_reported"])
    report_tokens = F.array(
        *(F.hash(F.lit(name), value) for name, value in _features().items())
    )
    no_crime_tokens = F.array(F.hash(F.lit("crime")))
    tokenized = with_crimes(
        labelled, links, F.hash(F.lit("crime"), "crime_id_fk")
    ).select(
        REPORT.id,
        "date_reported",
        F.col("status_code").isin(*ARREST_STATUSES).alias("arrested"),
        F.concat(report_tokens, F.coalesce("crimes", no_crime_tokens)).alias("tokens"),
    )
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_HASH_BUCKETS
    )
    return hashing_tf.transform(tokenized).drop("tokens")


def fit_arrest_model(training: DataFrame, n_cases: int) -> LogisticRegressionModel:
    estimator = LogisticRegression(
        family="binomial",
        regParam=_PRIOR_PRECISION / n_cases,
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    return estimator.fit(training.withColumn("label", training.arrested.cast("double")))


def predict_arrest_probabilities(
    reports: DataFrame, links: DataFrame, score_from: date = SCORE_FROM
) -> DataFrame:
    """Train on cases reported before `score_from`, and predict `arrest_chance` for those reported on or after it."""
    cases = materialize(build_case_features(reports, links))
    training = cases.filter(cases.date_reported < score_from)
    holdout = cases.filter(cases.date_reported >= score_from)
    n_cases, n_arrests = training.agg(F.count("*"), F.count_if("arrested")).first()
    if 0 < n_arrests < n_cases:
        holdout = fit_arrest_model(training, n_cases).transform(holdout)
        probability = vector_to_array(F.col("probability"))[1]
    else:
        # A classifier needs both classes, so fall back to the Laplace-smoothed arrest rate.
        probability = F.lit((n_arrests + 1) / (n_cases + 2))
    # Round because the least significant digits depend on task completion order.
    return holdout.select(
        REPORT.id, "arrested", F.round(probability, 6).alias("arrest_chance")
    )


@job
def predict_arrest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an arrest classifier on reports before 2023 and score the later ones."""
    return predict_arrest_probabilities(*read_tables(spark, data_dir, REPORT, LINK))
