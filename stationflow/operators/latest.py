"""Latest state per station.

The newest row of a station is found in two steps. Its newest time is a
group-by of two small columns, which needs memory for one value per station
only. Just the rows of that time then go through ``max_by(row, order)``, which
has to sort what it reads. Both steps are partial on the map side, so a station
holding a third of all rows contributes one candidate per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.schemas import LATEST_COLUMNS


def rows_of_newest_time(df: DataFrame, key: list[str], time: Column) -> DataFrame:
    """The rows at the greatest `time` of their key, and those without a time.

    `df` is read twice, the first time for `key` and `time` only. One row per
    key is broadcast, so keys must be few, as stations are.
    """
    newest = df.groupBy(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(key)]).agg(F.max(time).alias("_newest"))
    same = F.isnull(time) | (time == F.col("_newest"))
    for i, k in enumerate(key):
        same = F.col(k).eqNullSafe(F.col(f"_key{i}")) & same
    return df.join(F.broadcast(newest), same, "left_semi")


def newest_per_key(df: DataFrame, key: list[str], order: list[Column | str],
                   columns: list[str]) -> DataFrame:
    """Per key, the row with the greatest `order` tuple, a time first; returns key + columns."""
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ordering = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)])
    row = F.struct(*[F.col(c) for c in columns])
    best = rows_of_newest_time(df, key, order_cols[0]).groupBy(*key).agg(F.max_by(row, ordering).alias("_row"))
    return best.select(*key, *[F.col("_row")[c].alias(c) for c in columns if c not in key])


def latest_station_state(snapshots: DataFrame) -> DataFrame:
    """One row per station_code: its row with the greatest collected_at."""
    cols = [c for c in LATEST_COLUMNS if c != "station_code"]
    order = [F.col("collected_at")]
    if "snapshot_id" in snapshots.columns:
        order.append(F.col("snapshot_id"))
    latest = newest_per_key(snapshots, ["station_code"], order, cols)
    return latest.select(*LATEST_COLUMNS)
