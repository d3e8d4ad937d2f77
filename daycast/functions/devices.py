"""Normalize device model names to device families."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Device families supported by the classifier, in order of precedence.
DEVICE_FAMILIES = ("ipad", "iphone", "ipod")


def device_family(device: Column | str) -> Column:
    """Return the first family found in the device name (case-insensitive), or else the lowercased name."""
    name = F.lower(device)
    return F.coalesce(
        *(F.when(name.contains(family), family) for family in DEVICE_FAMILIES), name
    )
