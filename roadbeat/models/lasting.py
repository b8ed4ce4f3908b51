"""Predict whether a new alert will last, from its type and subtype rate adjusted by its exact location's history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from roadbeat.functions.clock import LIVE_TTL_S
from roadbeat.operators.episodes import find_episodes
from roadbeat.schemas import ALERT_KEY
from roadbeat.workspace import materialise

# Pseudo-count, in episodes, for smoothing each rate towards the next coarser level.
PRIOR_EPISODES = 20

# Prior rate for alert types absent from the training data.
UNSEEN_TYPE_RATE = 0.1


def predict_lasting_alerts(
    observations: DataFrame,
    predict_from: int,
    min_duration_s: int = 600,
    gap_s: int = LIVE_TTL_S,
) -> DataFrame:
    """Predict the `probability` that each episode starting at or after `predict_from` lasts at least `min_duration_s`.

    Predictions use only the episode's first observation and data from before `predict_from`.
    The actual outcome is returned as `lasted`.
    """
    first_seen = col("first_seen")
    episodes = materialise(
        find_episodes(observations, gap_s).select(
            *ALERT_KEY,
            first_seen,
            coalesce("first_subtype", lit("")).alias("subtype"),
            (col("last_seen") - first_seen >= min_duration_s).alias("lasted"),
        )
    )
    # An episode's label is known at most `min_duration_s + gap_s` after it starts. Exclude episodes
    # that start too late for that to fall by `predict_from`, to avoid leaking future data into training.
    training = episodes.filter(first_seen + min_duration_s + gap_s <= predict_from)
    count_aggs = (count_if("lasted").alias("hits"), count("*").alias("trials"))

    by_type = Window.partitionBy("type")
    type_rate = _smoothed_rate(
        F.sum("hits").over(by_type),
        F.sum("trials").over(by_type),
        lit(UNSEEN_TYPE_RATE),
    )
    subtype_stats = (
        training.groupBy("type", "subtype")
        .agg(*count_aggs)
        .withColumn("type_rate", type_rate)
    )
    subtype_rate = _smoothed_rate(col("hits"), col("trials"), col("type_rate"))

    prior = coalesce("kind_rate", "type_rate", lit(UNSEEN_TYPE_RATE))
    probability = coalesce(_smoothed_rate(col("hits"), col("trials"), prior), prior)
    return (
        episodes.filter(first_seen >= predict_from)
        .join(subtype_stats.select("type", "type_rate").distinct(), "type", "left")
        .join(
            subtype_stats.select("type", "subtype", subtype_rate.alias("kind_rate")),
            ["type", "subtype"],
            "left",
        )
        .join(training.groupBy(*ALERT_KEY).agg(*count_aggs), list(ALERT_KEY), "left")
        .select(*ALERT_KEY, first_seen, "lasted", probability.alias("probability"))
    )


def _smoothed_rate(successes: Column, trials: Column, prior: Column) -> Column:
    return (successes + PRIOR_EPISODES * prior) / (trials + PRIOR_EPISODES)
