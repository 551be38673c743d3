"""DuckDB SQL equivalents of the queries in `actigrade.queries.sensors`."""


def nan_to_null_sql(column: str) -> str:
    """Build a SQL expression that replaces NaN with null in a double column."""
    return f"(CASE WHEN NOT isnan({column}) THEN {column} END)"


def select_nan_to_null_sql(*columns: str) -> str:
    """Build a select list of all columns, replacing NaN with null in `columns`."""
    return f"* REPLACE ({', '.join(f'{nan_to_null_sql(name)} AS {name}' for name in columns)})"


_READING_COLUMNS = ("enmo", "anglez", "light", "non_wear_flag", "relative_date_pciat")

TRAIN_SAMPLES = f"SELECT {select_nan_to_null_sql(*_READING_COLUMNS)} FROM series_train"
TEST_SAMPLES = (
    f"SELECT {select_nan_to_null_sql(*_READING_COLUMNS, 'hour')} FROM series_test"
)
TIMED_SAMPLES = f"SELECT *, time_of_day / 3.6e12 AS h FROM ({TRAIN_SAMPLES})"


def _hourly_profile_ctes(samples_query: str) -> str:
    return f"""
        samples AS ({samples_query}),
        worn AS (SELECT * FROM samples WHERE non_wear_flag = 0),
        seen AS (SELECT id, trunc(h) AS hour_of_day, count(*) AS n, avg(enmo) AS mean FROM worn GROUP BY ALL),
        hours AS (SELECT id, unnest(range(24)) AS hour_of_day FROM (SELECT DISTINCT id FROM worn)),
        profile AS (
            SELECT id, hours.hour_of_day::INT AS hour_of_day, coalesce(n, 0) AS samples,
                   CASE WHEN n IS NULL THEN 0 ELSE mean END AS enmo_mean
            FROM hours LEFT JOIN seen USING (id, hour_of_day)
        )"""


def subject_features_sql(samples_query: str) -> str:
    """Build SQL for all per-subject features. `samples_query` must be NaN-free and include the fractional hour `h`."""
    return f"""
        WITH {_hourly_profile_ctes(samples_query)},
        two_days AS (
            SELECT id, hour_of_day, enmo_mean FROM profile
            UNION ALL SELECT id, hour_of_day + 24, enmo_mean FROM profile
        ),
        runs AS (
            SELECT id,
                   CASE WHEN count(enmo_mean) OVER five = 5 THEN avg(enmo_mean) OVER five END AS five_hours,
                   CASE WHEN count(enmo_mean) OVER ten = 10 THEN avg(enmo_mean) OVER ten END AS ten_hours
            FROM two_days
            WINDOW five AS (PARTITION BY id ORDER BY hour_of_day ROWS 4 PRECEDING),
                   ten AS (PARTITION BY id ORDER BY hour_of_day ROWS 9 PRECEDING)
        ),
        rhythm AS (SELECT id, min(five_hours) AS l5, max(ten_hours) AS m10 FROM runs GROUP BY id),
        centred AS (
            SELECT *, enmo - avg(enmo) OVER (PARTITION BY id) AS gap, h >= 22 OR h < 6 AS night,
                   light >= 5 AND light < 500 AS indoor
            FROM worn
        ),
        totals AS (
            SELECT id, count(*) AS worn_rows, count(*) FILTER (night) AS night_rows,
                   stddev_samp(anglez) FILTER (night) AS night_anglez_std,
                   avg(enmo) FILTER (night) AS night_enmo_mean,
                   CASE WHEN count(enmo) = count(*) AND min(enmo) < max(enmo) THEN avg(gap ** 2) END AS m2,
                   avg(gap ** 3) AS m3, avg(gap ** 4) AS m4,
                   avg(enmo) FILTER (weekday BETWEEN 1 AND 5) AS weekday_mean,
                   avg(enmo) FILTER (weekday BETWEEN 6 AND 7) AS weekend_mean,
                   count(*) FILTER (indoor) AS indoor_rows,
                   count(*) FILTER (indoor AND enmo > 0.01 AND enmo < 0.2) AS sitting,
                   count(*) FILTER (indoor AND enmo > 0.01 AND enmo < 0.1) AS fidgeting,
                   count(*) FILTER (light >= 1000 AND enmo >= 0.5) AS running,
                   count(*) FILTER ((h >= 22 OR h < 5) AND light > 5 AND enmo > 0.01) AS watching
            FROM centred GROUP BY id
        )
        SELECT id, coalesce(worn_rows, 0) AS worn_rows, coalesce(night_rows, 0) AS night_rows, l5, m10,
               CASE WHEN m10 + l5 > 0 THEN (m10 - l5) / (m10 + l5) WHEN totals.worn_rows > 0 THEN 0 END AS ra,
               night_anglez_std, night_enmo_mean,
               m3 / m2 ** 1.5 AS enmo_skewness, m4 / m2 ** 2 - 3 AS enmo_kurtosis,
               weekday_mean, weekend_mean, weekend_mean - weekday_mean AS weekend_activity_diff,
               sitting / totals.worn_rows AS indoor_sedentary_ratio,
               sitting * 5 / 60 AS indoor_sedentary_minutes,
               running * 5 / 60 AS outdoor_active_minutes,
               watching * 5 / 60 AS night_screen_proxy_minutes,
               CASE WHEN indoor_rows = 0 THEN 0 ELSE fidgeting / indoor_rows END AS gaming_micro_movement_ratio,
               (sitting * 5 / 60) / (running * 5 / 60 + 1) AS screen_obsession_index
        FROM (SELECT DISTINCT id FROM samples) LEFT JOIN totals USING (id) LEFT JOIN rhythm USING (id)"""


CIRCADIAN_COLUMNS = "l5, m10, ra, night_anglez_std, night_enmo_mean, enmo_skewness, enmo_kurtosis, weekend_activity_diff"
BEHAVIOUR_COLUMNS = (
    "indoor_sedentary_ratio, indoor_sedentary_minutes, outdoor_active_minutes, night_screen_proxy_minutes, "
    "gaming_micro_movement_ratio, screen_obsession_index"
)
FEATURE_COLUMNS = f"{CIRCADIAN_COLUMNS}, {BEHAVIOUR_COLUMNS}"

_SUBJECT_FEATURES = subject_features_sql(TIMED_SAMPLES)

SENSOR_FEATURES = f"SELECT id, {FEATURE_COLUMNS} FROM ({_SUBJECT_FEATURES})"
CIRCADIAN_FEATURES = f"SELECT id, {CIRCADIAN_COLUMNS} FROM ({_SUBJECT_FEATURES})"
BEHAVIOUR_FEATURES = f"SELECT id, {BEHAVIOUR_COLUMNS} FROM ({_SUBJECT_FEATURES})"
REST_ACTIVITY_RHYTHM = f"SELECT id, l5, m10, ra FROM ({_SUBJECT_FEATURES})"
NIGHT_STATS = f"SELECT id, night_rows, night_anglez_std, night_enmo_mean FROM ({_SUBJECT_FEATURES})"
ACTIVITY_MOMENTS = (
    f"SELECT id, worn_rows, enmo_skewness, enmo_kurtosis FROM ({_SUBJECT_FEATURES})"
)
WEEKEND_ACTIVITY = f"SELECT id, weekday_mean, weekend_mean, weekend_activity_diff FROM ({_SUBJECT_FEATURES})"

SENSOR_FEATURES_BOTH_ROOTS = f"""
    SELECT 'train' AS root, * FROM ({SENSOR_FEATURES})
    UNION ALL
    SELECT 'test', id, {FEATURE_COLUMNS}
    FROM ({subject_features_sql(f"SELECT *, hour AS h, NULL::INT AS weekday FROM ({TEST_SAMPLES})")})"""

HOURLY_PROFILE = f"WITH {_hourly_profile_ctes(TIMED_SAMPLES)} SELECT * FROM profile"

HOURLY_PROFILE_BY_LABEL = f"""
    SELECT sii::INT AS sii, hour_of_day, count(enmo_mean) AS subjects, avg(enmo_mean) AS enmo_mean
    FROM ({HOURLY_PROFILE}) JOIN subjects_train USING (id)
    WHERE NOT isnan(sii)
    GROUP BY ALL"""

TAG_SENSOR_ROWS = f"""
    SELECT id, step, h AS hour_of_day,
           CASE WHEN weekday BETWEEN 1 AND 5 THEN 'weekday' WHEN weekday IN (6, 7) THEN 'weekend' END AS day_type,
           (non_wear_flag = 0) IS TRUE AS worn,
           (h >= 22 OR h < 6) IS TRUE AS night,
           (h >= 22 OR h < 5) IS TRUE AS screen_night,
           (light >= 5 AND light < 500) IS TRUE AS indoor,
           (light >= 1000) IS TRUE AS outdoor,
           (light > 5) IS TRUE AS lit,
           (enmo > 0.01 AND enmo < 0.2) IS TRUE AS sedentary,
           (enmo >= 0.5) IS TRUE AS active,
           (enmo > 0.01) IS TRUE AS awake,
           (enmo > 0.01 AND enmo < 0.1) IS TRUE AS micro
    FROM ({TIMED_SAMPLES})"""

SENSOR_TIMELINE = f"""
    SELECT id, step, relative_date_pciat + time_of_day / 1e9 / 3600 / 24 AS real_time,
           enmo, anglez, light, time_of_day, non_wear_flag
    FROM ({TRAIN_SAMPLES})"""

LIMIT_SUBJECTS = f"{TRAIN_SAMPLES} WHERE id IN (SELECT DISTINCT id FROM series_train ORDER BY id LIMIT 10)"

SERIES_TABLE_MISSINGNESS = f"""
    WITH gaps AS (
        (UNPIVOT (SELECT COLUMNS(* EXCLUDE (id)) IS NULL FROM ({TRAIN_SAMPLES})) ON COLUMNS(*))
        UNION ALL
        (UNPIVOT (SELECT COLUMNS(* EXCLUDE (id)) IS NULL FROM ({TEST_SAMPLES})) ON COLUMNS(*))
    ),
    counts AS (
        SELECT name AS column_name, count(*) FILTER (value) AS missing_count, count(*) AS own_rows,
               (SELECT count(*) FROM series_train) + (SELECT count(*) FROM series_test) AS total_rows
        FROM gaps GROUP BY name
    )
    SELECT column_name, missing_count, total_rows - own_rows AS absent_count, total_rows,
           100 * missing_count / total_rows AS missing_pct,
           (row_number() OVER (ORDER BY missing_count DESC, column_name))::INT AS place
    FROM counts"""
