"""Station usage types: k-means over 24-hour occupancy profiles.

A profile has one value per UTC hour of day: the station's exact mean
occupancy at that hour over all history, or its overall mean where the hour
has no value. Profiles are built by a group-by per (station, hour) and
checkpointed, one row per station. Each k-means round is one Spark job over
that table: the k centres travel as literals (k x 24 numbers), assignment is
a column expression, and the new centres come back as k aggregated rows.
The same job counts how many stations changed cluster, which is the stop
test, so rounds never collect stations to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.rounding import occupancy_units

HOURS = 24


def usage_profiles(snapshots: DataFrame) -> DataFrame:
    """station_code, profile array<double>[24] for stations with a known occupancy."""
    occ = occupancy_units(F.col("occupancy_rate"))
    per_hour = (snapshots.filter(F.col("occupancy_rate").isNotNull())
                .groupBy("station_code", F.hour("collected_at").alias("h"))
                .agg(F.sum(occ).alias("s"), F.count(occ).alias("n")))
    per_station = per_hour.groupBy("station_code").agg(
        F.map_from_entries(F.collect_list(F.struct("h", (F.col("s") / F.col("n") / 10000.0).alias("m"))))
        .alias("by_hour"),
        (F.sum("s") / F.sum("n") / 10000.0).alias("overall"))
    profile = F.transform(F.sequence(F.lit(0), F.lit(HOURS - 1)),
                          lambda h: F.coalesce(F.element_at(F.col("by_hour"), h), F.col("overall")))
    return per_station.select("station_code", profile.alias("profile"))


def _distance(profile: Column, centre: list[float]) -> Column:
    c = F.array(*[F.lit(float(x)) for x in centre])
    sq = F.zip_with(profile, c, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(sq, F.lit(0.0), lambda acc, x: acc + x))


def _assign(profile: Column, centres: list[list[float]]) -> Column:
    """Index of the nearest centre, ties to the lower index."""
    options = [F.struct(_distance(profile, c).alias("d"), F.lit(i).alias("i")) for i, c in enumerate(centres)]
    return F.array_min(F.array(*options))["i"]


def kmeans_profiles(profiles: DataFrame, k: int = 4, max_rounds: int = 50) -> DataFrame:
    """Cluster profile rows; initial centres are the k smallest station codes' profiles."""
    seeds = profiles.orderBy("station_code").limit(k).collect()
    centres = [list(r["profile"]) for r in seeds]
    if not centres:
        return profiles.select("station_code", F.lit(None).cast("int").alias("cluster"),
                               F.lit(None).cast("double").alias("distance")).limit(0)
    previous = None
    for _ in range(max_rounds):
        current = _assign(F.col("profile"), centres)
        changed = (current != _assign(F.col("profile"), previous)) if previous else F.lit(True)
        stats = (profiles.groupBy(current.alias("cluster"))
                 .agg(*[F.avg(F.col("profile")[h]).alias(f"m{h}") for h in range(HOURS)],
                      F.count_if(changed).alias("changed"))
                 .collect())
        new_centres = [list(c) for c in centres]
        for r in stats:
            new_centres[r["cluster"]] = [r[f"m{h}"] for h in range(HOURS)]
        moved = sum(r["changed"] for r in stats)
        previous, centres = centres, new_centres
        if previous is not None and moved == 0:
            break
    final = _assign(F.col("profile"), previous)
    labelled = profiles.withColumn("cluster", final.cast("int"))
    dist = F.lit(None).cast("double")
    for i, c in enumerate(centres):
        dist = F.when(F.col("cluster") == i, _distance(F.col("profile"), c)).otherwise(dist)
    return labelled.select("station_code", "cluster", dist.alias("distance"))


def station_usage_clusters(snapshots: DataFrame, k: int = 4, max_rounds: int = 50) -> DataFrame:
    profiles = usage_profiles(snapshots).checkpoint(eager=True)
    return kmeans_profiles(profiles, k, max_rounds)
