"""Extract 14 circadian and behavioural features from each subject's sensor recording.

A recording is first reduced to a fixed-size summary of counts, sums and central moments. Spark computes it
with map-side partial aggregation, so raw samples are never shuffled and subjects with very large recordings
cause no skew. The same aggregation supports streaming, and summaries of separate deliveries can be merged
without rereading their samples. The features are a projection of the summary.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    count,
    expr,
    floor,
    isnan,
    lit,
    when,
)

from actigrade.functions.columns import quoted, require_columns
from actigrade.functions.sensor import (
    HOURS_PER_DAY,
    STUDY_BANDS,
    BandThresholds,
    samples_to_minutes,
    hour_bucket,
)
from actigrade.operators.samples import tag_samples
from actigrade.study import KEY, LABEL

RHYTHM_FEATURES = ("l5", "m10", "ra")
CIRCADIAN_FEATURES = (
    *RHYTHM_FEATURES,
    "night_anglez_std",
    "night_enmo_mean",
    "enmo_skewness",
    "enmo_kurtosis",
    "weekend_activity_diff",
)
BEHAVIOUR_FEATURES = (
    "indoor_sedentary_ratio",
    "indoor_sedentary_minutes",
    "outdoor_active_minutes",
    "night_screen_proxy_minutes",
    "gaming_micro_movement_ratio",
    "screen_obsession_index",
)
SENSOR_FEATURES = (*CIRCADIAN_FEATURES, *BEHAVIOUR_FEATURES)
DAILY_MINUTE_FEATURES = (
    "worn_minutes",
    "indoor_sedentary_minutes",
    "outdoor_active_minutes",
    "night_screen_proxy_minutes",
)

LEAST_ACTIVE_HOURS = 5
MOST_ACTIVE_HOURS = 10
ZERO_TOLERANCE = 1e-9

_HOURS = range(HOURS_PER_DAY)
_OPTIONAL_SIGNALS = {"light": BEHAVIOUR_FEATURES, "anglez": ("night_anglez_std",)}

# Each entry counts the worn samples whose tags match the SQL condition.
_COUNT_CONDITIONS = {
    "worn_rows": "true",
    "night_rows": "night",
    "indoor_rows": "indoor",
    "indoor_sedentary_rows": "indoor AND sedentary",
    "indoor_micro_rows": "indoor AND micro",
    "outdoor_active_rows": "outdoor AND active",
    "night_screen_rows": "screen_night AND lit AND awake",
}

# Movement is averaged over each of these periods.
_PERIOD_CONDITIONS = {
    "night": "night",
    "weekday": "day_type = 'weekday'",
    "weekend": "day_type = 'weekend'",
}

_ADDITIVE_AGGREGATES = {
    **{
        name: f"count_if(worn AND {condition})"
        for name, condition in _COUNT_CONDITIONS.items()
    },
    **{
        f"{name}_n": f"count(IF({condition}, movement, NULL))"
        for name, condition in _PERIOD_CONDITIONS.items()
    },
    **{
        f"{name}_sum": f"sum(IF({condition}, movement, NULL))"
        for name, condition in _PERIOD_CONDITIONS.items()
    },
    "movement_n": "count(movement)",
    "movement_sum": "sum(movement)",
    "night_angle_n": "count(night_angle)",
    "night_angle_sum": "sum(night_angle)",
}

_DISTRIBUTION_AGGREGATES = {
    "movement_min": "min(movement)",
    "movement_max": "max(movement)",
    "movement_m2": "var_pop(movement)",
    "movement_m3": "coalesce(skewness(movement), 0) * pow(var_pop(movement), 1.5D)",
    "movement_m4": "coalesce(kurtosis(movement) + 3, 0) * pow(var_pop(movement), 2)",
    "night_angle_m2": "var_pop(night_angle)",
}

_HOURLY_COLUMNS = [f"hour{hour}_{suffix}" for suffix in ("n", "sum") for hour in _HOURS]


def summarise(
    samples: DataFrame,
    keys: Sequence[str] = (KEY,),
    bands: BandThresholds = STUDY_BANDS,
) -> DataFrame:
    """Compute one summary row per key in a single aggregation. Supports streaming.

    Spark prunes any statistics that are unused downstream, along with their input columns.
    """
    hourly_aggregates = _build_hourly_aggregates(
        "int(movement IS NOT NULL)", "movement"
    )
    return _aggregate(
        _prepare_readings(samples, keys, bands),
        keys,
        _ADDITIVE_AGGREGATES | _DISTRIBUTION_AGGREGATES | hourly_aggregates,
    )


def summarise_by_hour(
    samples: DataFrame,
    keys: Sequence[str] = (KEY,),
    bands: BandThresholds = STUDY_BANDS,
    count_as: str | None = None,
) -> DataFrame:
    """Compute the same summaries as `summarise`, optimised for batch queries that need the hourly statistics.

    `count_as` names an optional sample count column. Pre-aggregating by hour avoids updating 48 hourly totals
    for every sample, which is 40% of the per-sample cost. The extra shuffle moves at most 25 rows per key.
    """
    hourly_df = _aggregate(
        _prepare_readings(samples, keys, bands),
        [*keys, "worn_hour"],
        _ADDITIVE_AGGREGATES | _DISTRIBUTION_AGGREGATES | {"n": "count(*)"},
    )
    count_aggregate = {count_as: "sum(n)"} if count_as else {}
    return _merge_partial_statistics(
        hourly_df,
        keys,
        _build_hourly_aggregates("movement_n", "movement_sum") | count_aggregate,
    )


def merge_summaries(
    summaries: DataFrame,
    keys: Sequence[str] = (KEY,),
    extra_aggregates: Mapping[str, str] | None = None,
) -> DataFrame:
    """Merge a few partial summaries per key into one. `extra_aggregates` maps output names to SQL aggregates."""
    hourly_aggregates = {name: f"sum({name})" for name in _HOURLY_COLUMNS} | {
        "hours_seen": "bit_or(hours_seen)"
    }
    return _merge_partial_statistics(
        summaries, keys, {**hourly_aggregates, **(extra_aggregates or {})}
    )


def build_feature_columns(
    feature_names: Sequence[str] = SENSOR_FEATURES, bands: BandThresholds = STUDY_BANDS
) -> list[Column]:
    """Build the requested feature expressions over a summary. All are null for a subject without worn samples.

    Besides the 14 features, `worn_minutes`, `weekday_mean` and `weekend_mean` are available. `ra` depends on
    `l5` and `m10`, which must be listed before it.
    """
    sedentary_minutes = samples_to_minutes(col("indoor_sedentary_rows"), bands)
    active_minutes = samples_to_minutes(col("outdoor_active_rows"), bands)
    has_valid_moments = "movement_n = worn_rows AND movement_min < movement_max"
    feature_exprs = {
        "l5": array_min(_circular_rolling_means(LEAST_ACTIVE_HOURS)),
        "m10": array_max(_circular_rolling_means(MOST_ACTIVE_HOURS)),
        "ra": _snap_to_zero("IF(m10 + l5 > 0, (m10 - l5) / (m10 + l5), 0)"),
        "night_anglez_std": _snap_to_zero(
            "sqrt(try_divide(night_angle_m2 * night_angle_n, night_angle_n - 1))"
        ),
        "night_enmo_mean": expr(_mean_sql("night")),
        "enmo_skewness": _snap_to_zero(
            f"IF({has_valid_moments}, try_divide(movement_m3, pow(movement_m2, 1.5D)), NULL)"
        ),
        "enmo_kurtosis": _snap_to_zero(
            f"IF({has_valid_moments}, try_divide(movement_m4, pow(movement_m2, 2)) - 3, NULL)"
        ),
        "weekday_mean": expr(_mean_sql("weekday")),
        "weekend_mean": expr(_mean_sql("weekend")),
        "weekend_activity_diff": _snap_to_zero(
            f"{_mean_sql('weekend')} - {_mean_sql('weekday')}"
        ),
        "worn_minutes": samples_to_minutes(col("worn_rows"), bands),
        "indoor_sedentary_ratio": expr("try_divide(indoor_sedentary_rows, worn_rows)"),
        "indoor_sedentary_minutes": sedentary_minutes,
        "outdoor_active_minutes": active_minutes,
        "night_screen_proxy_minutes": samples_to_minutes(
            col("night_screen_rows"), bands
        ),
        "gaming_micro_movement_ratio": expr(
            "coalesce(try_divide(indoor_micro_rows, indoor_rows), 0)"
        ),
        "screen_obsession_index": sedentary_minutes / (active_minutes + 1),
    }
    was_worn = col("worn_rows") > 0
    return [when(was_worn, feature_exprs[name]).alias(name) for name in feature_names]


def extract_sensor_features(
    samples: DataFrame,
    feature_names: Sequence[str] = SENSOR_FEATURES,
    keys: Sequence[str] = (KEY,),
    bands: BandThresholds = STUDY_BANDS,
) -> DataFrame:
    """Compute the requested features in a single scan, returning one row per key. Supports streaming.

    A series needs `light` only for the behavioural features, and `anglez` only for `night_anglez_std`.
    """
    for signal, dependent_features in _OPTIONAL_SIGNALS.items():
        if signal not in samples.columns and set(dependent_features).isdisjoint(
            feature_names
        ):
            samples = samples.withColumn(signal, lit(None).cast("double"))
    group_by_hour = not samples.isStreaming and any(
        name in RHYTHM_FEATURES for name in feature_names
    )
    summaries_df = (summarise_by_hour if group_by_hour else summarise)(
        samples, keys, bands
    )
    return summaries_df.select(*keys, *build_feature_columns(feature_names, bands))


def compute_hourly_profile(samples: DataFrame) -> DataFrame:
    """Return 24 rows of `hour_of_day, samples, enmo_mean` for each subject with worn samples.

    The mean is 0 for an hour without samples, and null for an hour whose readings are all missing.
    """
    return _fill_missing_hours(_collect_observed_hours(samples), KEY)


def compute_profile_by_label(samples: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the mean hourly profile of each class in an `id, sii` table, weighting subjects equally."""
    profiles_df = _collect_observed_hours(samples).join(
        labels.select(KEY, col(LABEL).cast("int")), KEY
    )
    grouped = _fill_missing_hours(profiles_df, LABEL).groupBy(LABEL, "hour_of_day")
    return grouped.agg(
        count("enmo_mean").alias("subjects"), avg("enmo_mean").alias("enmo_mean")
    )


def compute_daily_minutes(
    samples: DataFrame, bands: BandThresholds = STUDY_BANDS
) -> DataFrame:
    """Compute worn, sedentary, outdoor and night-screen minutes per subject and day. Non-wear days get 0."""
    relative_date = col("relative_date_pciat")
    dated_df = samples.filter(
        relative_date.isNotNull() & ~isnan(relative_date)
    ).withColumn("day_no", floor(relative_date).try_cast("int"))
    return extract_sensor_features(
        dated_df, DAILY_MINUTE_FEATURES, (KEY, "day_no"), bands
    ).fillna(0, DAILY_MINUTE_FEATURES)


def _prepare_readings(
    samples: DataFrame, keys: Sequence[str], bands: BandThresholds
) -> DataFrame:
    """Tag samples. Non-wear readings are nulled instead of filtered, so a never-worn device still gets a row."""
    require_columns(samples, (*keys, "anglez"), "the sensor series")
    worn = col("worn")
    return tag_samples(samples, bands).withColumns(
        {
            "movement": when(worn, col("enmo").cast("double")),
            "night_angle": when(worn & col("night"), col("anglez").cast("double")),
            "worn_hour": when(worn, hour_bucket(col("hour_of_day"))),
        }
    )


def _build_hourly_aggregates(count_sql: str, sum_sql: str) -> dict[str, str]:
    """Build SQL aggregates that pivot movement counts and sums by hour, plus a bitmask of the observed hours."""
    return {
        **{
            f"hour{hour}_n": f"sum(IF(worn_hour = {hour}, {count_sql}, 0))"
            for hour in _HOURS
        },
        **{
            f"hour{hour}_sum": f"sum(IF(worn_hour = {hour}, {sum_sql}, NULL))"
            for hour in _HOURS
        },
        "hours_seen": "bit_or(shiftleft(1, worn_hour))",
    }


def _merge_partial_statistics(
    partial_stats: DataFrame, keys: Sequence[str], extra_aggregates: dict[str, str]
) -> DataFrame:
    """Merge partial statistics into one row per key.

    Each partial's central moments are recentred on the pooled mean. This is numerically stable, whereas
    sums of raw powers would suffer from catastrophic cancellation.
    """

    def mean_delta_sql(signal: str) -> str:
        over_clause = f"OVER (PARTITION BY {', '.join(map(quoted, keys))})"
        return f"{_mean_sql(signal)} - try_divide(sum({signal}_sum) {over_clause}, sum({signal}_n) {over_clause})"

    def weighted_mean_sql(signal: str, term: str) -> str:
        return f"try_divide(sum({signal}_n * ({term})), sum({signal}_n))"

    distribution_aggregates = {
        "movement_min": "min(movement_min)",
        "movement_max": "max(movement_max)",
        "movement_m2": weighted_mean_sql("movement", "movement_m2 + d * d"),
        "movement_m3": weighted_mean_sql(
            "movement", "movement_m3 + d * (3 * movement_m2 + d * d)"
        ),
        "movement_m4": weighted_mean_sql(
            "movement",
            "movement_m4 + d * (4 * movement_m3 + d * (6 * movement_m2 + d * d))",
        ),
        "night_angle_m2": weighted_mean_sql(
            "night_angle", "night_angle_m2 + angle_d * angle_d"
        ),
    }
    deltas_df = partial_stats.selectExpr(
        "*",
        f"{mean_delta_sql('movement')} AS d",
        f"{mean_delta_sql('night_angle')} AS angle_d",
    )
    return _aggregate(
        deltas_df,
        keys,
        {name: f"sum({name})" for name in _ADDITIVE_AGGREGATES}
        | distribution_aggregates
        | extra_aggregates,
    )


def _collect_observed_hours(samples: DataFrame) -> DataFrame:
    """Aggregate each subject's worn samples into `hours`, a map from hour to sample count and mean movement."""
    hour = coalesce(hour_bucket(col("hour_of_day")), lit(-1)).alias("hour_no")
    grouped = tag_samples(samples).filter("worn").groupBy(KEY, hour)
    totals_df = grouped.agg(
        expr("struct(count(*) AS samples, avg(enmo) AS mean) AS totals")
    )
    return totals_df.groupBy(KEY).agg(
        expr("map_from_entries(collect_list(struct(hour_no, totals))) AS hours")
    )


def _fill_missing_hours(profiles: DataFrame, key: str) -> DataFrame:
    all_hours_sql = f"transform(sequence(0, {HOURS_PER_DAY - 1}), number -> try_element_at(hours, number))"
    return profiles.selectExpr(
        key, f"posexplode({all_hours_sql}) AS (hour_of_day, seen)"
    ).selectExpr(
        key,
        "hour_of_day",
        "coalesce(seen.samples, 0) AS samples",
        "IF(seen IS NULL, 0, seen.mean) AS enmo_mean",
    )


def _aggregate(
    df: DataFrame, keys: Sequence[str], aggregates: dict[str, str]
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(expr(f"{sql_expr} AS {name}") for name, sql_expr in aggregates.items())
    )


def _mean_sql(prefix: str) -> str:
    return f"try_divide({prefix}_sum, {prefix}_n)"


def _circular_rolling_means(window_hours: int) -> Column:
    """Return rolling means over `window_hours` hours, wrapping at midnight. A window with a null hour is null."""
    hourly_means_sql = ", ".join(
        f"IF(bit_get(hours_seen, {hour}) = 1, {_mean_sql(f'hour{hour}')}, 0)"
        for hour in _HOURS
    )
    window_sum_sql = f"aggregate(slice(two_days, start, {window_hours}), 0D, (total, hour) -> total + hour)"
    rolling_means_sql = f"transform(sequence(1, {HOURS_PER_DAY}), start -> {window_sum_sql} / {window_hours})"
    # The outer single-element transform binds the 48-hour array to `two_days`, so it is built once, not per window.
    return expr(
        f"transform(array(flatten(array_repeat(array({hourly_means_sql}), 2))), two_days -> {rolling_means_sql})[0]"
    )


def _snap_to_zero(sql_expr: str) -> Column:
    return expr(f"IF(abs({sql_expr}) <= {ZERO_TOLERANCE}, 0, {sql_expr})")
