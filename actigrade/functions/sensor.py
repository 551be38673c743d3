"""Per-sample sensor expressions: time of day, wear status, and light and movement bands."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import when

HOURS_PER_DAY = 24
NANOSECONDS_PER_HOUR = 3.6e12


@dataclass(frozen=True)
class BandThresholds:
    """Band thresholds for the study: light in lux, movement in g, and time of day in hours."""

    dark_lux: float = 5
    indoor_max_lux: float = 500
    outdoor_lux: float = 1000
    sleep_g: float = 0.01
    micro_g: float = 0.1
    sedentary_g: float = 0.2
    active_g: float = 0.5
    night_start: float = 22
    screen_night_end: float = 5
    night_end: float = 6
    sample_seconds: float = 5


STUDY_BANDS = BandThresholds()


def hour_of_day(time_of_day: Column) -> Column:
    """Convert nanoseconds since midnight to fractional hours, without wrapping at 24."""
    return time_of_day / NANOSECONDS_PER_HOUR


def hour_bucket(hour: Column) -> Column:
    """Truncate a fractional hour to an integer, returning null if the result is outside 0-23."""
    return when((hour > -1) & (hour < HOURS_PER_DAY), hour.cast("int"))


def fractional_day(relative_date: Column, time_of_day: Column) -> Column:
    """Return the offset in days from the assessment date, with the time of day as the fractional part."""
    return relative_date + time_of_day / 1e9 / 3600 / HOURS_PER_DAY


def day_type(weekday: Column) -> Column:
    """Return 'weekday' for Monday to Friday (1-5), 'weekend' for Saturday and Sunday (6-7), otherwise null."""
    return when(weekday.isin(1, 2, 3, 4, 5), "weekday").when(
        weekday.isin(6, 7), "weekend"
    )


def is_worn(non_wear_flag: Column) -> Column:
    """Return whether the device was worn. A fractional flag counts as not worn."""
    return non_wear_flag == 0


def band_flags(
    hour: Column, light: Column, enmo: Column, bands: BandThresholds = STUDY_BANDS
) -> dict[str, Column]:
    """Return a boolean column for each time, light and movement band. Inputs must not contain NaN."""
    is_late = hour >= bands.night_start
    is_awake = enmo > bands.sleep_g
    return {
        "night": is_late | (hour < bands.night_end),
        "screen_night": is_late | (hour < bands.screen_night_end),
        "indoor": (light >= bands.dark_lux) & (light < bands.indoor_max_lux),
        "outdoor": light >= bands.outdoor_lux,
        "lit": light > bands.dark_lux,
        "sedentary": is_awake & (enmo < bands.sedentary_g),
        "active": enmo >= bands.active_g,
        "awake": is_awake,
        "micro": is_awake & (enmo < bands.micro_g),
    }


def samples_to_minutes(
    sample_count: Column, bands: BandThresholds = STUDY_BANDS
) -> Column:
    """Convert a sample count to minutes using the nominal sampling interval, regardless of actual spacing."""
    return sample_count * bands.sample_seconds / 60
