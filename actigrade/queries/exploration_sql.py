"""DuckDB reference SQL for the queries in `actigrade.queries.exploration`."""

from actigrade.queries.sensors_sql import (
    BEHAVIOUR_COLUMNS,
    BEHAVIOUR_FEATURES,
    nan_to_null_sql,
)
from actigrade.queries.subjects_sql import (
    FEATURES,
    LABELLED,
    NUMERIC_FEATURES,
    TEXT_FEATURES,
    clean_features_sql,
)


def _unpivot_sql(source_sql: str, features: list[str], sql_type: str) -> str:
    select_sql = f"SELECT sii, COLUMNS({features})::{sql_type} FROM ({source_sql})"
    return (
        f"UNPIVOT ({select_sql}) ON {', '.join(features)} INTO NAME feature VALUE value"
    )


def _buckets_sql(pairs_sql: str) -> str:
    return f"""
        WITH pairs AS ({pairs_sql}),
        ranges AS (
            SELECT feature, min(value) AS low, max(value) AS high, count(DISTINCT value) > 50 AS binned
            FROM pairs GROUP BY feature
        ),
        buckets AS (
            SELECT feature, binned,
                   CASE WHEN binned THEN len([k FOR k IN range(1, 50) IF low + k * ((high - low) / 50) < value])
                        ELSE value END AS slot,
                   count(*) AS n, avg(value) AS feature_mean, avg(sii) AS sii_mean
            FROM pairs JOIN ranges USING (feature) GROUP BY ALL
        )
        SELECT feature, binned, n, feature_mean, sii_mean,
               (CASE WHEN binned THEN slot ELSE rank() OVER (PARTITION BY feature ORDER BY slot) - 1 END)::INT AS bucket
        FROM buckets"""


def _trend_lines_sql(pairs_sql: str) -> str:
    return f"""
        SELECT feature, count(*) AS n, min(value) AS low, max(value) AS high,
               CASE WHEN low = high THEN 0 ELSE regr_slope(sii, value) END AS slope,
               CASE WHEN low = high THEN avg(sii) ELSE regr_intercept(sii, value) END AS intercept,
               CASE WHEN n = 1 THEN NULL WHEN min(sii) = max(sii) THEN 1 WHEN low = high THEN 0
                    ELSE regr_r2(sii, value) END AS r2
        FROM ({pairs_sql}) GROUP BY feature"""


_NUMERIC_PAIRS = _unpivot_sql(LABELLED, NUMERIC_FEATURES, "DOUBLE")
_CATEGORICAL_PAIRS = _unpivot_sql(LABELLED, TEXT_FEATURES, "VARCHAR")

_BEHAVIOUR_FEATURE_NAMES = BEHAVIOUR_COLUMNS.split(", ")
_BEHAVIOUR_PAIRS = _unpivot_sql(
    f"SELECT * FROM ({clean_features_sql(BEHAVIOUR_FEATURES, _BEHAVIOUR_FEATURE_NAMES)}) JOIN ({LABELLED}) USING (id)",
    _BEHAVIOUR_FEATURE_NAMES,
    "DOUBLE",
)

FEATURE_DISTINCT_COUNTS = f"""
    WITH counts AS (
        SELECT feature, count(*) AS total, count(DISTINCT value) AS different FROM ({_NUMERIC_PAIRS}) GROUP BY feature
        UNION ALL
        SELECT feature, count(*), count(DISTINCT value) FROM ({_CATEGORICAL_PAIRS}) GROUP BY feature
    )
    SELECT feature, coalesce(total, 0) AS n, coalesce(different, 0) AS distinct_values,
           CASE WHEN total IS NULL THEN 'none' WHEN feature IN {tuple(TEXT_FEATURES)} THEN 'category'
                WHEN different > 50 THEN 'bins' ELSE 'values' END AS chart
    FROM (SELECT unnest({FEATURES}) AS feature) LEFT JOIN counts USING (feature)"""

TARGET_BY_BIN = f"""
    SELECT feature, bucket AS bin_no, n, feature_mean, sii_mean FROM ({_buckets_sql(_NUMERIC_PAIRS)}) WHERE binned"""

TARGET_BY_VALUE = f"""
    SELECT feature, value AS feature_value, count(*) AS n, avg(sii) AS sii_mean
    FROM ({_NUMERIC_PAIRS}) GROUP BY feature, value QUALIFY count(*) OVER (PARTITION BY feature) <= 50"""

TARGET_BY_CATEGORY = f"""
    SELECT feature, value AS category, count(*) AS n, avg(sii) AS sii_mean FROM ({_CATEGORICAL_PAIRS}) GROUP BY ALL"""

FEATURE_TREND = f"""
    SELECT feature, point_no::INT AS point_no, low + point_no * (high - low) / 99 AS x,
           intercept + slope * x AS y, n, slope, intercept, r2
    FROM (SELECT *, unnest(range(100)) AS point_no FROM ({_trend_lines_sql(_NUMERIC_PAIRS)}))"""

FEATURE_TARGET_REPORT = f"""
    WITH behaviours AS ({_BEHAVIOUR_PAIRS})
    SELECT feature, bucket, binned, buckets.n, feature_mean, sii_mean, slope, intercept, r2
    FROM ({_buckets_sql("FROM behaviours")}) AS buckets JOIN ({_trend_lines_sql("FROM behaviours")}) USING (feature)"""


def _drift_sql(name: str) -> str:
    if name in TEXT_FEATURES:
        value_expr = name
        numeric_expr = "NULL::DOUBLE"
        distance_sql = "SELECT sum(abs(gap)) / 2 FROM gaps"
    else:
        value_expr = nan_to_null_sql(f"{name}::DOUBLE")
        numeric_expr = "value"
        distance_sql = "SELECT max(abs(running)) FROM (SELECT sum(gap) OVER (ORDER BY value) AS running FROM gaps)"
    return f"""(
        WITH cells AS (SELECT train, {value_expr} AS value FROM both_sides),
        counts AS (
            SELECT value, count(*) FILTER (train) AS ours, count(*) FILTER (NOT train) AS theirs
            FROM cells WHERE value IS NOT NULL GROUP BY value
        ),
        gaps AS (
            SELECT value, ours / nullif(sum(ours) OVER (), 0) - theirs / nullif(sum(theirs) OVER (), 0) AS gap
            FROM counts
        )
        SELECT '{name}' AS feature, '{name}' IN (SELECT column_name FROM (DESCRIBE subjects_test)) AS in_test,
               count(value) FILTER (train) AS train_n, count(value) FILTER (NOT train) AS test_n,
               100 * avg((value IS NULL)::INT) FILTER (train) AS train_missing_pct,
               100 * avg((value IS NULL)::INT) FILTER (NOT train) AS test_missing_pct,
               avg({numeric_expr}) FILTER (train) AS train_mean, avg({numeric_expr}) FILTER (NOT train) AS test_mean,
               ({distance_sql}) AS distance
        FROM cells)"""


TRAIN_TEST_DRIFT = f"""
    WITH both_sides AS (
        SELECT true AS train, * FROM ({LABELLED}) UNION ALL BY NAME SELECT false AS train, * FROM subjects_test
    )
    FROM ({" UNION ALL ".join(map(_drift_sql, FEATURES))})"""
