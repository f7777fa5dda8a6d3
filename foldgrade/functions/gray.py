"""8-bit gray conversion of map values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The image conversion multiplies map values by this factor before narrowing.
GRAY_SCALE = 10.0


def gray_value(v: Column) -> Column:
    """v * 10 in double, narrowed to float32, clamped to 0..255, truncated; NaN -> 0."""
    scaled = (v * F.lit(GRAY_SCALE)).cast("float")
    clamped = F.least(F.lit(255.0).cast("float"), F.greatest(F.lit(0.0).cast("float"), scaled))
    return F.when(F.isnan(scaled), F.lit(0)).otherwise(F.floor(clamped).cast("int"))


def gray_pixels(values: Column) -> Column:
    return F.transform(values, gray_value)
