"""DuckDB SQL equivalents of the queries in `actigrade.queries.sensor_files`."""

from actigrade.queries.sensors_sql import FEATURE_COLUMNS, subject_features_sql

_FILES_AND_LINES_CTES = r"""
    split AS (
        SELECT file_path, file_text, split_part(file_path, '/', 1) AS root,
               nullif(regexp_extract(file_path, '^(train|test)/id=([^/]+)/data\.csv$', 2), '') AS id,
               [string_split(line, ',') FOR line IN regexp_split_to_array(file_text, '\r?\n')
                IF regexp_matches(line, '\S')] AS fields
        FROM series_files
    ),
    files AS (
        SELECT *, fields[1] AS header,
               CASE WHEN id IS NULL THEN 'ignored'
                    WHEN file_text IS NULL THEN 'unreadable'
                    WHEN len(fields) = 0 THEN 'empty'
                    WHEN list_max([len(line) FOR line IN fields]) > len(fields[1]) THEN 'malformed'
                    ELSE 'ok' END AS status
        FROM split
    ),
    lines AS (SELECT root, id, header, unnest(fields[2:]) AS cells FROM files WHERE status = 'ok')"""


def _finite_double_sql(expr: str) -> str:
    return f"CASE WHEN isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"


def _double_column_sql(column_name: str) -> str:
    return _finite_double_sql(f"cells[list_position(header, '{column_name}')]")


def _integer_column_sql(column_name: str, sql_type: str) -> str:
    return f"CASE WHEN {_double_column_sql(column_name)} % 1 = 0 THEN try_cast({_double_column_sql(column_name)} AS {sql_type}) END"


_SAMPLES = f"""
    WITH {_FILES_AND_LINES_CTES}
    SELECT root, id, {_integer_column_sql("step", "BIGINT")} AS step, {_double_column_sql("enmo")} AS enmo,
           {_double_column_sql("anglez")} AS anglez, {_double_column_sql("light")} AS light,
           {_double_column_sql("non-wear_flag")} AS non_wear_flag, {_integer_column_sql("time_of_day", "BIGINT")} AS time_of_day,
           {_integer_column_sql("weekday", "INT")} AS weekday, {_double_column_sql("relative_date_PCIAT")} AS relative_date_pciat,
           {_double_column_sql("hour")} AS hour, header, {_double_column_sql("time_of_day")} / 3.6e12 AS device_hour
    FROM lines"""

SCAN_SERIES_CSV = f"SELECT * EXCLUDE (header, device_hour) FROM ({_SAMPLES})"

SERIES_FILE_AUDIT = f"""
    WITH {_FILES_AND_LINES_CTES}
    SELECT file_path, id, status, CASE WHEN status = 'ok' THEN len(fields) - 1 END AS data_rows,
           CASE WHEN status = 'ok' THEN
               [name FOR name IN ['anglez', 'enmo', 'light', 'non-wear_flag', 'time_of_day', 'weekday']
                IF NOT list_contains(header, name)]
           END AS absent_columns
    FROM files"""

SERIES_MISSING_REPORT = f"""
    WITH {_FILES_AND_LINES_CTES},
    names AS (SELECT DISTINCT unnest(header) AS column_name FROM files WHERE status = 'ok'),
    gaps AS (
        SELECT column_name, count(*) AS gaps
        FROM (SELECT unnest(header) AS column_name, unnest(cells) AS cell FROM lines)
        WHERE {_finite_double_sql("cell")} IS NULL
        GROUP BY column_name
    )
    SELECT column_name, coalesce(gaps, 0) AS missing_count,
           100 * coalesce(gaps, 0) / nullif((SELECT count(*) FROM lines), 0) AS missing_pct,
           (SELECT count(*) FROM lines) AS total_rows,
           (SELECT count(*) FROM files WHERE status = 'ok') AS good_files,
           (SELECT count(*) FROM files WHERE status NOT IN ('ok', 'ignored')) AS bad_files
    FROM names LEFT JOIN gaps USING (column_name)"""

_USABLE_SAMPLES = f"""
    SELECT *, CASE WHEN list_contains(header, 'hour') THEN hour ELSE device_hour END AS h
    FROM ({_SAMPLES})
    WHERE root = 'train'
      AND list_has_all(header, ['enmo', 'anglez', 'light', 'non-wear_flag'])
      AND list_has_any(header, ['time_of_day', 'hour'])"""

SENSOR_FEATURES_FROM_CSV = (
    f"SELECT id, {FEATURE_COLUMNS} FROM ({subject_features_sql(_USABLE_SAMPLES)})"
)

SENSOR_TIMELINE_FROM_CSV = f"""
    SELECT root, id, step, relative_date_pciat + time_of_day / 1e9 / 3600 / 24 AS real_time,
           enmo, anglez, light, time_of_day, non_wear_flag
    FROM ({_SAMPLES})
    WHERE list_has_all(header, ['enmo', 'anglez', 'light', 'time_of_day', 'non-wear_flag', 'relative_date_PCIAT'])"""
