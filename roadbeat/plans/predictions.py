"""Plans that train models on historical data and return predictions alongside actual outcomes."""

import calendar
import datetime

from pyspark.sql import DataFrame, SparkSession

from roadbeat.models import centres, forecast, lasting, risk, subtypes
from roadbeat.operators.counts import count_by_type
from roadbeat.plans.defaults import PREDICT_FROM
from roadbeat.sources.dataset import read_table, read_tables


def forecast_daily_counts(
    spark: SparkSession, data_dir: str, start: datetime.date = PREDICT_FROM
) -> DataFrame:
    """Forecast a week of daily counts for each city and type from the previous four weeks."""
    return forecast.forecast_daily_counts(
        count_by_type(read_table(spark, data_dir, "stored_alerts")), start
    )


def infer_missing_subtypes(
    spark: SparkSession, data_dir: str, start: datetime.date = PREDICT_FROM
) -> DataFrame:
    """Impute missing alert subtypes, and predict on a holdout set to measure accuracy."""
    return subtypes.infer_missing_subtypes(
        read_table(spark, data_dir, "stored_alerts"), start
    )


def predict_lasting_alerts(
    spark: SparkSession, data_dir: str, start: datetime.date = PREDICT_FROM
) -> DataFrame:
    """Predict, when an alert first appears, whether it will still be active ten minutes later."""
    midnight_utc = calendar.timegm(start.timetuple())
    return lasting.predict_lasting_alerts(
        read_table(spark, data_dir, "observations"), midnight_utc
    )


def accident_risk_cells(
    spark: SparkSession, data_dir: str, start: datetime.date = PREDICT_FROM
) -> DataFrame:
    """Score each known grid cell by the probability of an accident in the next week."""
    return risk.accident_risk_cells(read_table(spark, data_dir, "stored_alerts"), start)


def accident_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit eight accident cluster centres per city, for use as map presets or response crew locations."""
    return centres.cluster_accidents(
        *read_tables(spark, data_dir, "stored_alerts", "cities")
    )
