"""Derived station fields and the shared predicates of the reports."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationflow.schemas import (
    STATUS_CLOSED, STATUS_CLOSED_ACCENTED, STATUS_IN_SERVICE, STATUS_OUT_OF_SERVICE,
)


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def occupancy_rate(bikes: Column | str = "bikes_available",
                   capacity: Column | str = "capacity") -> Column:
    """bikes / capacity rounded half to even to 4 places, null when capacity <= 0.

    Not clamped: a station reporting more bikes than docks gets a rate above 1.
    The quotient of two decimals keeps 11 fraction digits here, far more than
    needed to decide a tie at the 4th place exactly. A rate of 10 or more does
    not fit decimal(5,4) and comes out null.
    """
    b, c = col(bikes).cast("decimal(10,0)"), col(capacity).cast("decimal(10,0)")
    rate = F.bround(b / c, 4)
    return F.when(col(capacity) > 0, rate.try_cast("decimal(5,4)"))


def station_status(installed: Column | str = "is_installed",
                   renting: Column | str = "is_renting",
                   returning: Column | str = "is_returning",
                   closed_label: str = STATUS_CLOSED) -> Column:
    """Not installed -> out of service; neither renting nor returning -> closed."""
    inst = F.coalesce(col(installed), F.lit(False))
    rent = F.coalesce(col(renting), F.lit(False))
    ret = F.coalesce(col(returning), F.lit(False))
    return (F.when(~inst, F.lit(STATUS_OUT_OF_SERVICE))
            .when(~rent & ~ret, F.lit(closed_label))
            .otherwise(F.lit(STATUS_IN_SERVICE)))


def unified_status(status: Column | str = "station_status") -> Column:
    """The stored status with the accented closed spelling read as the plain one."""
    s = col(status)
    # A word has exactly two canonical Unicode forms here: composed and decomposed.
    spellings = sorted({unicodedata.normalize(form, STATUS_CLOSED_ACCENTED) for form in ("NFC", "NFD")})
    return F.when(s.isin(*spellings), F.lit(STATUS_CLOSED)).otherwise(s)


def is_saturated(docks: Column | str = "docks_available") -> Column:
    return col(docks) == 0


def is_empty(bikes: Column | str = "bikes_available") -> Column:
    return col(bikes) == 0


def is_incoherent(bikes: Column | str = "bikes_available",
                  capacity: Column | str = "capacity") -> Column:
    return col(bikes) > col(capacity)


def is_electric_only(electric: Column | str = "electric_bikes",
                     mechanical: Column | str = "mechanical_bikes") -> Column:
    return (col(electric) > 0) & (col(mechanical) == 0)


def count_where(cond: Column) -> Column:
    """COUNT(*) FILTER (WHERE cond) as bigint."""
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("long")
