"""Predict each member's risk of a hospital admission or emergency visit in the next quarter, to prioritise outreach.

A regularised logistic regression is trained on the roster from one quarter earlier, whose outcomes are now known. Its
features are age, sex, the insurer's risk marks, and clinic and hospital utilisation over the last six months.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    greatest,
    least,
    lit,
    log1p,
    month,
    size,
    when,
)

from caremill.dates import DateRange, add_months, month_end, month_start, period_of
from caremill.functions.base import flag, or_default
from caremill.operators.caching import cached
from caremill.plans.forecasts import quality
from caremill.plans.population.snapshots import get_roster_snapshot
from caremill.runs import Monthly
from caremill.sources.inputs import Inputs
from caremill.sources.schemas import CONDITION_FLAGS
from caremill.storage import Table, Warehouse

HOSPITAL_RISK = Table(
    "hospital_risk",
    "period date, member_id string, had_event int, risk double",
    Monthly(),
    partition_by="period",
)
RISK_QUALITY = Table(
    "hospital_risk_quality",
    "period date, area_under_roc double",
    Monthly(),
    partition_by="period",
)

HORIZON_MONTHS = 3
HISTORY_MONTHS = 6
# The L2 penalty is this value divided by the row count, so it stabilises small rosters and is negligible on large ones.
REGULARIZATION_SCALE = 25

FEATURE_COLUMNS = (
    "age",
    "age_squared",
    "female",
    "visits",
    "hospital_months",
    *CONDITION_FLAGS,
)


def _get_hospital_event_times(hospital_events: DataFrame) -> DataFrame:
    return hospital_events.select(
        "member_id", coalesce("admitted_at", "authorized_at").alias("at")
    )


def build_labeled_examples(inputs: Inputs, period: date) -> DataFrame:
    """Return the period's members with features as of its last day and the ``had_event`` label for the next quarter."""
    history = DateRange.of(period).whole_months(months_before=HISTORY_MONTHS - 1)
    horizon = DateRange(
        add_months(month_start(period), 1),
        month_end(add_months(period, HORIZON_MONTHS)),
    )
    visit_counts = (
        inputs.encounters.filter(history.covers("ts"))
        .groupBy("member_id")
        .agg(count("*").alias("visits"))
    )
    # Count distinct months rather than events, because the insurer reports many duplicate events.
    events = _get_hospital_event_times(inputs.hospital_events).filter(
        history.covers("at") | horizon.covers("at")
    )
    hospital_stats = events.groupBy("member_id").agg(
        size(collect_set(when(history.covers("at"), month("at")))).alias(
            "hospital_months"
        ),
        F.max(flag(horizon.covers("at"))).alias("had_event"),
    )
    roster = get_roster_snapshot(
        inputs.members, period, ["age", "sex", *CONDITION_FLAGS]
    )
    scaled_age = least(greatest(col("age"), lit(0)), lit(100)) / 100
    return (
        roster.join(visit_counts, "member_id", "left")
        .join(hospital_stats, "member_id", "left")
        .select(
            "member_id",
            or_default("had_event", 0).alias("had_event"),
            scaled_age.alias("age"),
            (scaled_age * scaled_age).alias("age_squared"),
            flag(col("sex") == "F").alias("female"),
            log1p(or_default("visits", 0)).alias("visits"),
            or_default("hospital_months", 0).alias("hospital_months"),
            *(
                flag(col(condition) == 1).alias(condition)
                for condition in CONDITION_FLAGS
            ),
        )
    )


def _assemble_features(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "features",
        array_to_vector(array(*(col(name).cast("double") for name in FEATURE_COLUMNS))),
    )


def train_model(labeled_df: DataFrame) -> LogisticRegressionModel:
    # Add one synthetic row per class so the fit is defined even when the roster is empty or has a single class.
    synthetic_df = labeled_df.sparkSession.range(0, 2, numPartitions=1).toDF(
        "had_event"
    )
    smoothed_df = (
        labeled_df.drop("member_id")
        .unionByName(synthetic_df, allowMissingColumns=True)
        .fillna(0)
    )
    with cached(
        _assemble_features(smoothed_df).select("had_event", "features")
    ) as train_df:
        reg_param = REGULARIZATION_SCALE / train_df.count()
        return LogisticRegression(
            labelCol="had_event", family="binomial", regParam=reg_param, tol=1e-4
        ).fit(train_df)


def score(model: LogisticRegressionModel, members: DataFrame) -> DataFrame:
    risk = vector_to_array(col("probability"))[1].alias("risk")
    return model.transform(_assemble_features(members)).select(
        "member_id", "had_event", risk
    )


def area_under_roc(predictions: DataFrame) -> float | None:
    """Return the ROC AUC of the risk scores, or ``None`` if fewer than two classes are present."""
    if predictions.select("had_event").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol="risk", labelCol="had_event"
    ).evaluate(predictions)


def rank_members(inputs: Inputs, warehouse: Warehouse, period: date) -> int:
    """Train on the quarter that ends with the period, save the model, and write scores for the period's members."""
    period = period_of(period)
    model_path = f"{warehouse.root.uri}/models/hospital_risk/{period}"
    train_model(
        build_labeled_examples(inputs, add_months(period, -HORIZON_MONTHS))
    ).write().overwrite().save(model_path)
    predictions = score(
        LogisticRegressionModel.load(model_path), build_labeled_examples(inputs, period)
    )
    rows_written = warehouse.replace_period(HOSPITAL_RISK, predictions, period)
    holdout_df = warehouse.read(HOSPITAL_RISK).filter(col("period") == period)
    quality.report(
        warehouse, RISK_QUALITY, period, area_under_roc=area_under_roc(holdout_df)
    )
    return rows_written
