"""A few sites per city that lie close to its accidents: k-means for all cities at once.

Start positions are fitted to a grid summary of bounded size. Lloyd's iteration then runs as Spark
jobs over all accidents, and from such a start usually has nothing left to improve.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    bool_or,
    col,
    collect_list,
    cos,
    count,
    desc,
    lit,
    radians,
    row_number,
    struct,
    transform,
    width_bucket,
)

from roadbeat.kernels.k_means import weighted_k_means
from roadbeat.operators.cities import attach_city_centre
from roadbeat.operators.relational import evaluate_once, top_per_group
from roadbeat.workspace import materialise

# The summary of a city has at most this many cells along each side.
GRID_SIDE = 128

# A city is done when moving every site to its accidents' mean would save no more than this share of the cost.
TOLERANCE = 0.005

# Costs below this, in squared degrees, are floating-point noise.
NEGLIGIBLE_COST = 1e-15


def cluster_accidents(
    alerts: DataFrame, cities: DataFrame, sites: int = 8, max_degrees: float = 1.0
) -> DataFrame:
    """Up to `sites` sites per city, each with the `accidents` nearest to it and their squared distances as `cost`.

    Accidents more than `max_degrees` from the centre are stray coordinates and are left out.
    """
    is_local = [
        F.abs(col(axis) - col(f"centre_{axis}")) <= max_degrees
        for axis in ("lat", "lng")
    ]
    accidents = materialise(
        attach_city_centre(alerts.where(col("type") == "ACCIDENT"), cities, "inner")
        .where(is_local[0] & is_local[1])
        .select("city", "lat", "lng", cos(radians("centre_lat")).alias("squeeze"))
    )
    positions = _initial_centroids(accidents, sites)
    done = None
    while True:
        clusters = materialise(
            _mark_converged(_assign_clusters(accidents, positions), sites)
        )
        settled = clusters.where("is_settled")
        unsettled = clusters.where(~col("is_settled"))
        done = settled if done is None else done.unionByName(settled)
        if unsettled.isEmpty():
            return done.select(
                "city", "site", "site_lat", "site_lng", "accidents", "cost"
            )
        positions = _update_centroids(unsettled, sites)


def _initial_centroids(accidents: DataFrame, sites: int) -> DataFrame:
    extents = accidents.groupBy("city").agg(
        *(
            end(axis).alias(f"{end.__name__}_{axis}")
            for axis in ("lat", "lng")
            for end in (F.min, F.max)
        )
    )
    cell = [
        width_bucket(axis, f"min_{axis}", f"max_{axis}", GRID_SIDE - 1)
        for axis in ("lat", "lng")
    ]
    summary = (
        accidents.join(extents, "city")
        .groupBy("city", "squeeze", cell[0].alias("row"), cell[1].alias("column"))
        .agg(
            avg("lat").alias("lat"), avg("lng").alias("lng"), count("*").alias("weight")
        )
    )

    def fit(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(["row", "column"])
        squeeze = cells["squeeze"].iloc[0]
        points = cells["lat"].to_numpy() + 1j * squeeze * cells["lng"].to_numpy()
        centres = weighted_k_means(points, cells["weight"].to_numpy(), sites)
        city = cells["city"].iloc[0]
        return pd.DataFrame(
            {"city": city, "site_lat": centres.real, "site_lng": centres.imag / squeeze}
        )

    return summary.groupBy("city").applyInPandas(
        fit, "city string, site_lat double, site_lng double"
    )


def _squared_distance(north: Column, east: Column) -> Column:
    return F.pow(north, 2) + F.pow(east * col("squeeze"), 2)


def _assign_clusters(accidents: DataFrame, positions: DataFrame) -> DataFrame:
    """Give every accident to its nearest site, and describe the sites that got any."""
    lists = positions.groupBy("city").agg(
        collect_list(struct("site_lat", "site_lng")).alias("sites")
    )

    def measure(site: Column) -> Column:
        squared = _squared_distance(
            col("lat") - site["site_lat"], col("lng") - site["site_lng"]
        )
        return struct(
            squared.alias("squared"),
            *(site[name].alias(name) for name in ("site_lat", "site_lng")),
        )

    assigned = evaluate_once(
        accidents.join(lists, "city"), nearest=array_min(transform("sites", measure))
    )
    return (
        assigned.select(*accidents.columns, "nearest.*")
        .groupBy("city", "squeeze", "site_lat", "site_lng")
        .agg(
            count("*").alias("accidents"),
            F.sum("squared").alias("cost"),
            avg(col("lat") - col("site_lat")).alias("north"),
            avg(col("lng") - col("site_lng")).alias("east"),
            F.max(struct("squared", "lat", "lng")).alias("farthest"),
            ((F.min("lat") < F.max("lat")) | (F.min("lng") < F.max("lng"))).alias(
                "can_split"
            ),
        )
    )


def _mark_converged(clusters: DataFrame, sites: int) -> DataFrame:
    """Number each city's sites, and say whether the city has all its sites and is close enough to a rest."""
    city = Window.partitionBy("city")
    saving = F.sum(
        col("accidents") * _squared_distance(col("north"), col("east"))
    ).over(city)
    is_at_rest = saving <= TOLERANCE * F.sum("cost").over(city) + NEGLIGIBLE_COST
    is_complete = (count("*").over(city) == sites) | ~bool_or(
        col("can_split") & (col("cost") > 0)
    ).over(city)
    number = row_number().over(city.orderBy("site_lat", "site_lng"))
    return clusters.withColumns(
        {"site": number, "is_settled": is_at_rest & is_complete}
    )


def _update_centroids(clusters: DataFrame, sites: int) -> DataFrame:
    """Move every site to its accidents' mean, and put missing sites on the accidents that are served worst."""
    moved = clusters.select(
        "city",
        (col("site_lat") + col("north")).alias("site_lat"),
        (col("site_lng") + col("east")).alias("site_lng"),
        lit(float("inf")).alias("need"),
    )
    spare = clusters.where("can_split").select(
        "city", "farthest.lat", "farthest.lng", "farthest.squared"
    )
    return top_per_group(
        moved.union(spare), ["city"], [desc("need"), "site_lat", "site_lng"], sites
    )
