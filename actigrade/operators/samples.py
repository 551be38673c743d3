"""Sample-level transformations of a sensor series: tagging, timelines and filtering by subject."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from actigrade.functions import sensor
from actigrade.functions.columns import require_columns, replace_nan_with_null
from actigrade.functions.sensor import STUDY_BANDS, BandThresholds
from actigrade.study import KEY

TIMELINE_SIGNALS = ("enmo", "anglez", "light", "time_of_day", "non_wear_flag")


def clock_hour(samples: DataFrame) -> Column:
    """Return the corrected `hour` column if it exists, even where it is null; otherwise use the device time."""
    return (
        col("hour")
        if "hour" in samples.columns
        else sensor.hour_of_day(col("time_of_day"))
    )


def with_clock_hour(samples: DataFrame) -> DataFrame:
    """Resolve the `hour` column. This must be done before a union with a series that has a different schema."""
    return samples.withColumn("hour", clock_hour(samples))


def tag_samples(samples: DataFrame, bands: BandThresholds = STUDY_BANDS) -> DataFrame:
    """Add `hour_of_day`, `day_type`, `worn` and a flag per band. A missing reading makes its flags false."""
    time_column = "hour" if "hour" in samples.columns else "time_of_day"
    require_columns(
        samples, ("enmo", "light", "non_wear_flag", time_column), "the sensor series"
    )
    hour = clock_hour(samples)
    weekday = col("weekday") if "weekday" in samples.columns else lit(None)
    flags = {
        "worn": sensor.is_worn(col("non_wear_flag")),
        **sensor.band_flags(hour, col("light"), col("enmo"), bands),
    }
    return replace_nan_with_null(samples).withColumns(
        {
            "hour_of_day": hour,
            "day_type": sensor.day_type(weekday),
            **{name: flag.eqNullSafe(True) for name, flag in flags.items()},
        }
    )


def build_timeline(samples: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Return each sample's five signals with `real_time`, the time in fractional days since the assessment."""
    require_columns(
        samples, ("step", "relative_date_pciat", *TIMELINE_SIGNALS), "the sensor series"
    )
    real_time = sensor.fractional_day(col("relative_date_pciat"), col("time_of_day"))
    return replace_nan_with_null(samples).select(
        *keys, "step", real_time.alias("real_time"), *TIMELINE_SIGNALS
    )


def first_subjects_predicate(samples: DataFrame, limit: int) -> Column:
    """Build a predicate matching keys up to the largest of the first `limit` keys in `samples`; 0 matches all rows.

    It is a plain key comparison, so the scan can prune partitions and skip row groups.
    """
    if limit < 0:
        raise ValueError(f"The subject limit cannot be negative, got {limit}")
    if limit == 0:
        return lit(True)
    return (
        col(KEY)
        <= samples.select(KEY)
        .distinct()
        .orderBy(KEY)
        .limit(limit)
        .agg(F.max(KEY))
        .first()[0]
    )


def filter_first_subjects(samples: DataFrame, limit: int) -> DataFrame:
    """Keep all rows of the `limit` subjects with the smallest keys, for a trial run; 0 means no limit."""
    return samples.filter(first_subjects_predicate(samples, limit))
