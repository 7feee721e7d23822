"""Build compact patrol zones by running k-means on report coordinates."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.concurrency import run_concurrently
from blotter.functions.geo import is_known_point
from blotter.jobs import job
from blotter.operators.ordering import weighted_median
from blotter.schema import REPORT
from blotter.sources.parquet import read_table
from blotter.sources.scratch import materialize

N_ZONES = 20

# Points further than this from the median, in either coordinate, are treated as bad data outside the city.
CITY_EXTENT_DEGREES = 1

Centre = tuple[float, float]


def fit_centres(points: DataFrame, n_zones: int) -> list[Centre]:
    """Fit k-means on distinct points weighted by `count` and return up to `n_zones` cluster centres."""
    if points.isEmpty():
        return []
    features_df = points.withColumn(
        "features", array_to_vector(F.array("latitude", "longitude"))
    )
    model = KMeans(k=n_zones, weightCol="count", maxIter=100, tol=1e-5, seed=0).fit(
        features_df
    )
    return sorted(
        {
            (float(latitude), float(longitude))
            for latitude, longitude in model.clusterCenters()
        }
    )


def with_nearest_centre(points: DataFrame, centres: list[Centre]) -> DataFrame:
    """Add zone_no, centre_latitude and centre_longitude, treating degrees as planar coordinates."""
    latitudes, longitudes = (
        F.lit([centre[axis] for centre in centres]).cast("array<double>")
        for axis in (0, 1)
    )
    distances = F.array(
        *(
            (points.latitude - lat) ** 2 + (points.longitude - lon) ** 2
            for lat, lon in centres
        )
    )
    zone_no = F.col("zone_no")
    return (
        points.withColumn("_distances", distances.cast("array<double>"))
        .withColumn(
            "zone_no",
            F.array_position("_distances", F.array_min("_distances")).cast("int"),
        )
        .withColumn("centre_latitude", F.element_at(latitudes, zone_no))
        .withColumn("centre_longitude", F.element_at(longitudes, zone_no))
        .drop("_distances")
    )


def assign_zones(reports: DataFrame, n_zones: int = N_ZONES) -> DataFrame:
    """Assign a zone to each report in the city. Reports at the same point form one weighted training row."""
    geocoded_df = reports.filter(is_known_point())
    points = materialize(geocoded_df.groupBy("latitude", "longitude").count())
    median_latitude, median_longitude = run_concurrently(
        reports.sparkSession,
        lambda: weighted_median(points, "latitude", "count"),
        lambda: weighted_median(points, "longitude", "count"),
    )
    offsets = F.abs(F.col("latitude") - median_latitude), F.abs(
        F.col("longitude") - median_longitude
    )
    in_city = F.greatest(*offsets) <= CITY_EXTENT_DEGREES
    zoned_df = with_nearest_centre(
        geocoded_df.filter(in_city), fit_centres(points.filter(in_city), n_zones)
    )
    return zoned_df.select(REPORT.id, "zone_no", "centre_latitude", "centre_longitude")


@job
def patrol_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster report locations into twenty compact zones and assign each report to the nearest one."""
    return assign_zones(read_table(spark, data_dir, REPORT))
