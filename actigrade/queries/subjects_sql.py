"""DuckDB SQL equivalents of the queries in `actigrade.queries.subjects`."""

from actigrade.operators.cleaning import BODY_COMPOSITION_COLUMNS
from actigrade.queries import sensors_sql
from actigrade.queries.sensors_sql import select_nan_to_null_sql, nan_to_null_sql
from actigrade.sources.tables import MISSING_MARKERS

FEATURES = (
    "age sex site handedness siblings commute_km height_cm weight_kg bmi waist_cm pulse systolic_bp "
    "endurance_stage grip_kg curl_ups reach_cm fitness_zone season_sports bia_bia_level bia_bia_frame "
    "activity_score sleep_score screen_hours"
).split()
TEXT_FEATURES = ["site", "handedness"]
NUMERIC_FEATURES = [name for name in FEATURES if name not in TEXT_FEATURES]

_DOUBLE_FEATURES = "commute_km height_cm weight_kg bmi waist_cm grip_kg reach_cm activity_score".split()
_TEST_COLUMNS = [
    *(name for name in FEATURES if name not in ("age", "reach_cm")),
    "age",
    "intake_wave",
]
_SEASONS = [
    f"{exam}_season"
    for exam in ("enroll", "physical", "fitness", "bia", "sleep", "pciat")
]
_EXTRAS = "steps_per_day sleep_hours rest_pulse daylight_share nap_minutes skin_temp activity_score".split()

_SUBJECTS = f"SELECT {select_nan_to_null_sql(*_DOUBLE_FEATURES, *BODY_COMPOSITION_COLUMNS, 'sii')} FROM subjects_train"
LABELLED = f"SELECT * FROM ({_SUBJECTS}) WHERE sii IS NOT NULL"

_FIELD_TYPES = """
    SELECT field_name, field_type, regexp_matches(lower(field_type), 'categorical|str') IS TRUE AS is_code
    FROM data_dictionary QUALIFY row_number() OVER (PARTITION BY field_name ORDER BY line_no DESC) = 1"""


def _impute_columns_sql(columns: list[str], fit_table: str) -> str:
    def impute_column(name: str) -> str:
        if name in TEXT_FEATURES:
            return f"coalesce({name}, 'Missing') AS {name}"
        value_expr = nan_to_null_sql(f"{name}::DOUBLE")
        categorical_fill_query = (
            f"SELECT -1 FROM types WHERE is_code AND field_name = '{name}'"
        )
        return f"coalesce({value_expr}, ({categorical_fill_query}), (SELECT avg({value_expr}) FROM {fit_table})) AS {name}"

    return ", ".join(map(impute_column, columns))


def _null_flags_sql(subjects_query: str) -> str:
    return f"UNPIVOT (SELECT id, COLUMNS(* EXCLUDE (id)) IS NULL FROM ({subjects_query})) ON COLUMNS(* EXCLUDE (id))"


def clean_features_sql(features_query: str, columns: list[str]) -> str:
    """Build SQL that mean-imputes `columns` of a NaN-free query and nulls out any that are over 30% missing."""
    column_exprs = (
        f"CASE WHEN avg(({name} IS NULL)::INT) OVER () <= 0.3 THEN coalesce({name}, avg({name}) OVER ()) END AS {name}"
        for name in columns
    )
    return f"SELECT * REPLACE ({', '.join(column_exprs)}) FROM ({features_query})"


_INPUT_CTES = f"WITH types AS ({_FIELD_TYPES}), labelled AS ({LABELLED})"

ROW_MISSINGNESS = f"""
    SELECT id, (count(*) FILTER (value))::INT AS missing_cells, 100 * count(*) FILTER (value) / count(*) AS missing_pct
    FROM ({_null_flags_sql(_SUBJECTS)}) GROUP BY id"""

SUBJECT_MISSING_REPORT = f"""
    WITH gaps AS ({_null_flags_sql(LABELLED)}),
    by_column AS (SELECT name AS item, 100 * count(*) FILTER (value) / count(*) AS amount FROM gaps GROUP BY name),
    by_subject AS (SELECT id AS item, 100 * count(*) FILTER (value) / count(*) AS amount FROM gaps GROUP BY id),
    summary AS (
        SELECT [count(*), avg(amount), stddev_samp(amount), min(amount), quantile_cont(amount, 0.25),
                quantile_cont(amount, 0.5), quantile_cont(amount, 0.75), max(amount)] AS amounts
        FROM by_subject
    )
    SELECT 'column' AS section, item, (row_number() OVER (ORDER BY amount DESC, item))::INT AS place, amount
    FROM by_column WHERE amount > 0
    UNION ALL
    SELECT 'subject', item, (row_number() OVER (ORDER BY amount DESC, item))::INT AS place, amount
    FROM by_subject QUALIFY place <= 50
    UNION ALL
    SELECT 'summary', unnest(['count', 'mean', 'std', 'min', '25%', '50%', '75%', 'max']),
           unnest(range(1, 9))::INT, unnest(amounts)
    FROM summary"""

PRUNE_TRAIN_SUBJECTS = f"SELECT id, {', '.join(FEATURES)}, sii FROM ({LABELLED})"

PREPARE_TRAIN_SUBJECTS = f"{_INPUT_CTES} SELECT id, {_impute_columns_sql(FEATURES, 'labelled')}, sii FROM labelled"

PREPARE_TEST_SUBJECTS = f"{_INPUT_CTES} SELECT id, {_impute_columns_sql(_TEST_COLUMNS, 'subjects_test')} FROM subjects_test"

ALIGN_TEST_FEATURES = f"""
    SELECT * REPLACE ({", ".join(f"{nan_to_null_sql(name)}::DOUBLE AS {name}" for name in NUMERIC_FEATURES)})
    FROM (SELECT id, {", ".join(FEATURES)} FROM (SELECT *, 0 AS reach_cm FROM subjects_test))"""

IMPUTE_TEST_FROM_TRAIN = f"{_INPUT_CTES} SELECT id, {_impute_columns_sql(FEATURES, 'labelled')} FROM ({ALIGN_TEST_FEATURES})"

CLEANING_AUDIT = f"""
    {_INPUT_CTES},
    gaps AS (SELECT name, count(*) FILTER (value) AS missing_before FROM ({_null_flags_sql(LABELLED)}) GROUP BY name),
    means AS (UNPIVOT (SELECT avg(COLUMNS({NUMERIC_FEATURES})) FROM labelled) ON COLUMNS(*)),
    treated AS (
        SELECT *,
               CASE WHEN name LIKE '%season' THEN 'drop_suffix'
                    WHEN name LIKE '%pciat%' THEN 'drop_substring'
                    WHEN name IN {BODY_COMPOSITION_COLUMNS} THEN 'drop_listed'
                    WHEN name IN {tuple(TEXT_FEATURES)} THEN 'fill_text'
                    WHEN is_code THEN 'fill_code'
                    ELSE 'fill_mean' END AS treatment
        FROM gaps LEFT JOIN means USING (name) LEFT JOIN types ON field_name = name
    )
    SELECT name AS column_name, treatment, field_type, missing_before,
           CASE treatment WHEN 'fill_code' THEN -1 WHEN 'fill_mean' THEN value END AS fill_number,
           CASE WHEN treatment = 'fill_mean' AND value IS NULL THEN missing_before
                WHEN treatment LIKE 'fill%' THEN 0 END AS missing_after,
           (SELECT count(*) FROM labelled) AS rows_kept,
           (SELECT count(*) FROM subjects_train) - (SELECT count(*) FROM labelled) AS rows_dropped
    FROM treated WHERE name <> 'sii'"""

_MARKERS_TO_NULL = ", ".join(
    f"CASE WHEN {name} NOT IN {MISSING_MARKERS} THEN {name} END AS {name}"
    for name in (*TEXT_FEATURES, *_SEASONS, "pciat_comment")
)

SUBJECTS_CSV_ROUNDTRIP = f"SELECT * REPLACE ({_MARKERS_TO_NULL}) FROM ({_SUBJECTS})"

DEDUP_FIRST = f"""
    SELECT {select_nan_to_null_sql(*_EXTRAS)}, count(*) OVER (PARTITION BY id) AS copies
    FROM extra_features QUALIFY row_no = min(row_no) OVER (PARTITION BY id)"""

SENSOR_FEATURE_MISSINGNESS = f"""
    SELECT name AS column_name, count(*) FILTER (value) AS missing_count, count(*) AS total_rows,
           100 * missing_count / total_rows AS missing_pct,
           (row_number() OVER (ORDER BY missing_count DESC, name))::INT AS place
    FROM ({_null_flags_sql(sensors_sql.SENSOR_FEATURES)}) GROUP BY name"""

CLEAN_FEATURE_TABLE = f"""
    UNPIVOT ({clean_features_sql(f"SELECT {select_nan_to_null_sql(*_EXTRAS)} FROM extra_features", _EXTRAS)})
    ON {", ".join(_EXTRAS)} INTO NAME feature VALUE feature_value"""

MERGE_FEATURES = f"""
    SELECT subjects.* RENAME (activity_score AS activity_score_x),
           firsts.* EXCLUDE (row_no, id, copies) RENAME (activity_score AS activity_score_y)
    FROM ({PREPARE_TRAIN_SUBJECTS}) AS subjects LEFT JOIN ({DEDUP_FIRST}) AS firsts ON subjects.id = firsts.id"""

MERGE_AUDIT = f"""
    WITH firsts AS ({DEDUP_FIRST}),
    totals AS (
        SELECT [{", ".join(f"count(*) - count({name})" for name in _EXTRAS)}] AS nulls,
               count(*) AS subjects, count(*) - count(copies) AS unmatched_subjects
        FROM (SELECT id FROM ({LABELLED})) LEFT JOIN firsts USING (id)
    )
    SELECT unnest({_EXTRAS}) AS feature, unnest(nulls) AS nulls_after, subjects, unmatched_subjects,
           (SELECT count(id) FROM firsts WHERE copies > 1) AS repeated_ids
    FROM totals"""

ENRICH_SUBJECTS = f"""
    SELECT * FROM ({PREPARE_TRAIN_SUBJECTS})
    LEFT JOIN ({clean_features_sql(sensors_sql.SENSOR_FEATURES, sensors_sql.FEATURE_COLUMNS.split(", "))}) USING (id)"""
