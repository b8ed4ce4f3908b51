"""Next-week accident risk per grid cell: its expected activity rate times its accident rate."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, datediff, lit, when

from roadbeat.functions.clock import epoch_to_date
from roadbeat.operators.grid import CELL_KEY, assign_grid_cells
from roadbeat.operators.relational import with_group_totals
from roadbeat.workspace import materialise

# Weight of the prior, in days, when smoothing a cell's share of accident days towards its city's.
PRIOR_DAYS = 50


def accident_risk_cells(
    alerts: DataFrame, week_start: datetime.date, training_weeks: int = 4
) -> DataFrame:
    """Estimate the accident `risk` in the week from `week_start` for each cell with alerts in the training weeks.

    The model counts days rather than alerts, because one incident is often reported several times.
    """
    day, accidents = col("day"), col("accidents")
    cells = materialise(
        assign_grid_cells(alerts)
        .withColumn("day", datediff(epoch_to_date("time_stamp"), lit(week_start)))
        .filter(day.between(-7 * training_weeks, 6))
        .groupBy("city", *CELL_KEY, day)
        .agg(count_if(col("type") == "ACCIDENT").alias("accidents"))
        .groupBy("city", *CELL_KEY)
        .agg(
            count_if(day < 0).alias("busy_days"),
            count_if((day < 0) & (accidents > 0)).alias("accident_days"),
            F.sum(when(day < 0, accidents)).alias("past_accidents"),
            bool_or((day >= 0) & (accidents > 0)).alias("had_accident"),
        )
        .filter(col("busy_days") > 0)
    )
    # Only cells with an alert are observed, so selection bias inflates their activity. The bias is
    # estimated from the cells with one and two active days (absolute discounting, Ney et al., 1994).
    active_days = col("busy_days")
    singletons = count_if(active_days == 1)
    doubletons = count_if(active_days == 2)
    with_city_stats = with_group_totals(
        cells,
        ["city"],
        discount=singletons / (singletons + 2 * doubletons + 1),
        city_share=F.sum("accident_days") / F.sum(active_days),
    )
    accident_rate = (col("accident_days") + PRIOR_DAYS * col("city_share")) / (
        active_days + PRIOR_DAYS
    )
    daily_risk = accident_rate * (active_days - col("discount")) / (7 * training_weeks)
    return with_city_stats.select(
        "city",
        *CELL_KEY,
        "past_accidents",
        "had_accident",
        (1 - F.pow(1 - daily_risk, 7)).alias("risk")
    )
