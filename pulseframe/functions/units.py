"""Unit conversion between a user's unit system and metric."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact factors from US customary units to metric.
POUND_KG = 0.45359237
MILE_KM = 1.609344
US_FLUID_OUNCE_ML = 29.5735295625

# Metric factor of a log resource's amount when the user's unit system is ``us``.
US_FACTOR_BY_RESOURCE = {
    "body_weight": POUND_KG,
    "foods_log_water": US_FLUID_OUNCE_ML,
}


def normalize_unit_system(text: Column) -> Column:
    """Unit system text trimmed and lower-cased (``' US'`` -> ``us``)."""
    return F.lower(F.trim(text))


def to_metric(amount: Column, unit_system: Column, factor: Column) -> Column:
    """Amount in metric units: ``us`` amounts times ``factor``, ``metric`` unchanged, else NULL."""
    return (
        F.when(unit_system == "us", amount * factor)
        .when(unit_system == "metric", amount)
    )
