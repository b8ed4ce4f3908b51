"""Impute missing alert subtypes with a per-type naive Bayes model over time, votes and city."""

import datetime
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    isnull,
    lit,
    log2,
    when,
    zeroifnull,
)

from roadbeat.functions.clock import epoch_to_date, epoch_to_hour, is_weekend
from roadbeat.operators.cleaning import filter_has_type
from roadbeat.operators.relational import first_per_key, with_group_totals
from roadbeat.schemas import ALERT_KEY
from roadbeat.workspace import materialise

VOTE_CLASSES_PER_DOUBLING = 3

# Smoothing strength: the alert count at which a feature value gets half weight. City is a weak predictor, so needs more.
PRIOR_ALERTS = {"hour_of_week": 10, "votes": 10, "city": 1000}


def infer_missing_subtypes(
    alerts: DataFrame, held_out_from: datetime.date | None = None
) -> DataFrame:
    """Predict the subtype of every alert that has none, setting its `role` to 'missing'.

    Alerts on or after `held_out_from` are excluded from training and predicted with role 'held_out',
    so that accuracy can be measured. The prediction falls back to the type if it has no known subtype.
    """
    date = epoch_to_date("time_stamp")
    votes = col("numofthumbsup")
    role = when(coalesce("subtype", lit("")) == "", "missing").when(
        date >= lit(held_out_from), "held_out"
    )
    features = filter_has_type(alerts).withColumns(
        {
            "role": role,
            "hour_of_week": epoch_to_hour("time_stamp")
            + when(is_weekend(date), 24).otherwise(0),
            "votes": when(
                votes >= 0, floor(VOTE_CLASSES_PER_DOUBLING * log2(votes + 1.0))
            ).otherwise(-1),
        }
    )
    context_key = ["type", *PRIOR_ALERTS]
    needs_prediction = col("role").isNotNull()
    # A single pass counts the training alerts and collects the contexts to score, marked by a null subtype.
    counts = materialise(
        features.groupBy(
            *context_key, when(~needs_prediction, col("subtype")).alias("subtype")
        ).count()
    )
    predictions = _predict_subtypes(
        counts.filter(isnull("subtype")).select(*context_key),
        counts.dropna(subset="subtype"),
    )
    return (
        features.filter(needs_prediction)
        .join(materialise(predictions), context_key, "left")
        .select(
            *ALERT_KEY,
            "role",
            "subtype",
            coalesce("predicted", "type").alias("predicted"),
        )
    )


def _predict_subtypes(contexts: DataFrame, training_counts: DataFrame) -> DataFrame:
    """Return the `predicted` subtype for each context, a distinct combination of type and feature values.

    A subtype's score is its prior within the type, times one lift per feature. Subtypes are free text and mostly
    rare, so a context is joined only with those whose score upper bound reaches the most common subtype's score.
    """

    def sum_counts(alias: str, *group_columns: str) -> DataFrame:
        return training_counts.groupBy("type", *group_columns).agg(
            F.sum("count").alias(alias)
        )

    prior = col("prior")

    def compute_lift(joint_count: Column, value_count: Column, feature: str) -> Column:
        # Add-one smoothing: a single alert can at most double the odds of its subtype.
        pseudo_count = PRIOR_ALERTS[feature] * prior + 1
        return (joint_count + pseudo_count) / (value_count * prior + pseudo_count)

    def score_pairs(pairs: DataFrame) -> DataFrame:
        for feature in PRIOR_ALERTS:
            pairs = pairs.join(
                sum_counts(f"with_{feature}", "subtype", feature),
                ["type", "subtype", feature],
                "left",
            )
        lifts = (
            compute_lift(zeroifnull(f"with_{name}"), zeroifnull(f"of_{name}"), name)
            for name in PRIOR_ALERTS
        )
        return pairs.select(
            *context_counts.columns,
            "subtype",
            math.prod(lifts, start=prior).alias("score"),
        )

    context_counts = contexts
    for feature in PRIOR_ALERTS:
        context_counts = context_counts.join(
            sum_counts(f"of_{feature}", feature), ["type", feature], "left"
        )
    priors = with_group_totals(
        sum_counts("of_subtype", "subtype"), ["type"], of_type=F.sum("of_subtype")
    )
    priors = priors.withColumn("prior", col("of_subtype") / col("of_type"))
    most_common = first_per_key(priors, ["type"], [prior.desc(), "subtype"])
    baseline_scores = materialise(
        score_pairs(context_counts.join(most_common, "type")).drop("subtype")
    )

    upper_bound = math.prod(
        (compute_lift(col("of_subtype"), lit(0), name) for name in PRIOR_ALERTS),
        start=prior,
    )
    candidates = baseline_scores.join(priors, "type").filter(
        upper_bound >= col("score")
    )
    predictions = first_per_key(
        score_pairs(candidates), contexts.columns, [desc("score"), "subtype"]
    )
    return predictions.select(*contexts.columns, col("subtype").alias("predicted"))
