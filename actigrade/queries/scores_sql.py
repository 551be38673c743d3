"""DuckDB SQL equivalents of the queries in `actigrade.queries.scores`."""

from actigrade.queries.sensors_sql import nan_to_null_sql

_MODELS = ("model_a", "model_b", "model_c", "model_d", "model_e")

HOLDOUT_SCORES = f"""
    SELECT * FROM (UNPIVOT holdout_preds ON {", ".join(_MODELS)} INTO NAME model VALUE pred)
    WHERE NOT isnan(pred)"""

CLASSES_BY_CUTS = f"""
    SELECT *, (pred >= 0.5)::INT + (pred >= 1.5)::INT + (pred >= 2.5)::INT AS pred_class FROM ({HOLDOUT_SCORES})"""

_CLASSES_BY_ROUNDING = f"SELECT *, least(3, greatest(0, round_even(pred, 0))) AS pred_class FROM ({HOLDOUT_SCORES})"


def metrics_sql(predictions_query: str, group_keys: str) -> str:
    """Build SQL that computes `n, rmse, accuracy, qwk` per group from a query with `sii, pred, pred_class`."""
    return f"""
        WITH graded AS ({predictions_query}),
        seen AS (
            SELECT {group_keys}, list_sort(list_distinct(list(sii::INT) || list(pred_class::INT))) AS classes
            FROM graded GROUP BY ALL
        ),
        placed AS (
            SELECT *, list_position(classes, sii::INT) AS a, list_position(classes, pred_class::INT) AS p
            FROM graded JOIN seen USING ({group_keys})
        )
        SELECT {group_keys}, count(*) AS n, sqrt(avg((pred - sii) ** 2)) AS rmse, avg((a = p)::INT) AS accuracy,
               1 - avg((a - p) ** 2) / nullif(var_pop(a) + var_pop(p) + (avg(a) - avg(p)) ** 2, 0) AS qwk
        FROM placed GROUP BY ALL"""


EVALUATE_FOLDS = metrics_sql(CLASSES_BY_CUTS, "model, fold")

CV_SUMMARY = f"""
    SELECT model, count(*)::INT AS folds, avg(rmse) AS rmse_mean, stddev_pop(rmse) AS rmse_std,
           avg(accuracy) AS accuracy_mean, stddev_pop(accuracy) AS accuracy_std,
           CASE WHEN count(qwk) = count(*) THEN avg(qwk) END AS qwk_mean,
           CASE WHEN count(qwk) = count(*) THEN stddev_pop(qwk) END AS qwk_std
    FROM ({metrics_sql(_CLASSES_BY_ROUNDING, "model, fold")}) GROUP BY model"""

CONFUSION_MATRIX = f"""
    WITH cells AS (
        SELECT model, fold, sii::INT AS actual, pred_class AS predicted, count(*) AS n
        FROM ({CLASSES_BY_CUTS}) GROUP BY ALL
    ),
    seen AS (SELECT model, fold, actual FROM cells UNION SELECT model, fold, predicted FROM cells)
    SELECT model, fold, actual, predicted, coalesce(n, 0) AS n
    FROM seen JOIN (SELECT model, fold, actual AS predicted FROM seen) USING (model, fold)
    LEFT JOIN cells USING (model, fold, actual, predicted)"""

RESIDUALS = f"""
    SELECT id, model, fold, sii AS actual, pred AS predicted, pred - sii AS residual,
           least(min(sii) OVER chart, min(pred) OVER chart) AS axis_min,
           greatest(max(sii) OVER chart, max(pred) OVER chart) AS axis_max
    FROM ({HOLDOUT_SCORES}) WINDOW chart AS (PARTITION BY model, fold)"""

_MOST_PROBABLE_CLASS = "(list_position([chance > list_max(probs) - 1e-13 FOR chance IN probs], true) - 1)::INT"

SOFT_VOTE = f"""
    SELECT *, {_MOST_PROBABLE_CLASS} AS pred_class
    FROM (
        SELECT id, count(*)::INT AS models, [avg(probs[1]), avg(probs[2]), avg(probs[3]), avg(probs[4])] AS probs
        FROM class_probs WHERE probs IS NOT NULL GROUP BY id
    )"""

_CLASSIFIER_OUTPUTS = f"""
    SELECT model, fold, sii, {_MOST_PROBABLE_CLASS} AS pred_class, NULL::DOUBLE AS pred
    FROM (SELECT id, model, probs FROM class_probs UNION ALL SELECT id, 'vote', probs FROM ({SOFT_VOTE}))
    JOIN holdout_preds USING (id)
    WHERE probs IS NOT NULL"""

EVALUATE_CLASSIFIERS = (
    f"SELECT * EXCLUDE (rmse) FROM ({metrics_sql(_CLASSIFIER_OUTPUTS, 'model, fold')})"
)

FOLD_CLASS_WEIGHTS = """
    WITH sides AS (
        SELECT * FROM (SELECT unnest([1, 2, 3, 4, 5]) AS held_out_fold, id, fold, sii FROM holdout_preds)
        WHERE fold <> held_out_fold
    )
    SELECT held_out_fold, id, sii::INT AS sii,
           count(*) OVER side / (count(DISTINCT sii) OVER side * count(*) OVER own_class) AS balanced_weight,
           sqrt(balanced_weight) AS soft_weight
    FROM sides WINDOW side AS (PARTITION BY held_out_fold), own_class AS (PARTITION BY held_out_fold, sii)"""

META_FEATURES = f"""
    SELECT id, subjects.sii, avg(pred) AS pred_mean, stddev_pop(pred) AS pred_std,
           least(min(pred), stddev_pop(pred)) AS pred_min, greatest(max(pred), stddev_pop(pred)) AS pred_max
    FROM holdout_preds AS subjects LEFT JOIN ({HOLDOUT_SCORES}) USING (id) GROUP BY ALL"""

META_FEATURES_PLAIN = f"""
    SELECT id, subjects.sii, avg(pred) AS pred_mean, stddev_samp(pred) AS pred_std,
           min(pred) AS pred_min, max(pred) AS pred_max
    FROM holdout_preds AS subjects LEFT JOIN ({HOLDOUT_SCORES}) USING (id) GROUP BY ALL"""


def _model_lists_sql(file_stem: str) -> str:
    return f"""
        SELECT run_name, unnest(map_keys(lists)) AS model, unnest(map_values(lists)) AS numbers
        FROM (
            SELECT split_part(file_path, '/', 1) AS run_name,
                   try_cast(try_cast(file_text AS JSON) AS MAP(VARCHAR, DOUBLE[])) AS lists
            FROM model_files WHERE regexp_full_match(file_path, '[^/]+/{file_stem}[.]json')
        )"""


READ_FOLD_SCORES = f"""
    SELECT run_name, model, fold::INT AS fold, {nan_to_null_sql("number")} AS score, greatest(0, score) AS weight
    FROM (SELECT *, generate_subscripts(numbers, 1) AS fold, unnest(numbers) AS number
          FROM ({_model_lists_sql("cv_scores")}))"""

_FOLD_OUTPUTS = "SELECT DISTINCT * FROM fold_outputs WHERE NOT isnan(pred)"

BLEND_FOLDS_WITH_CUTS = f"""
    WITH means AS (
        SELECT id, model, count(*)::INT AS folds, sum(pred) / count(*) AS sii_raw, stddev_pop(pred) AS sii_std
        FROM ({_FOLD_OUTPUTS}) GROUP BY ALL
    ),
    saved AS (SELECT model, numbers FROM ({_model_lists_sql("cuts")}) WHERE run_name = 'current'),
    joined AS (SELECT *, coalesce(numbers, [0.5, 1.5, 2.5]) AS cuts FROM means LEFT JOIN saved USING (model))
    SELECT id, model, folds,
           CASE WHEN sii_raw < cuts[1] THEN 0 WHEN sii_raw < cuts[2] THEN 1 WHEN sii_raw < cuts[3] THEN 2
                ELSE 3 END AS sii,
           sii_raw, sii_std, list_min([abs(sii_raw - cut) FOR cut IN cuts]) AS sii_confidence
    FROM joined"""

BLEND_FOLDS_WEIGHTED = f"""
    WITH weighted AS (
        SELECT id, model, pred, coalesce(weight, 1) AS weight
        FROM ({_FOLD_OUTPUTS})
        LEFT JOIN (SELECT * FROM ({READ_FOLD_SCORES}) WHERE run_name = 'current') USING (model, fold)
    ),
    blends AS (
        SELECT id, model, coalesce(sum(pred * weight) / nullif(sum(weight), 0), avg(pred)) AS blend
        FROM weighted GROUP BY ALL
    )
    SELECT id, {", ".join(f"max(blend) FILTER (model = '{model}') AS {model}" for model in _MODELS)}
    FROM (SELECT DISTINCT id FROM fold_outputs) LEFT JOIN blends USING (id) GROUP BY id"""

_FOLD_PIVOT_COLUMNS = ", ".join(
    f"max(pred) FILTER (fold = {fold}) AS fold{fold}_pred, max(conf) FILTER (fold = {fold}) AS fold{fold}_conf"
    for fold in range(1, 6)
)

FOLD_CONFIDENCE_TABLE = f"""
    SELECT id, model, {_FOLD_PIVOT_COLUMNS}, sum(pred) / count(*) AS average_pred,
           round_even(sum(pred) / count(*), 0)::INT AS average_rounded
    FROM (SELECT *, 1 - 2 * abs(pred - round(pred)) AS conf FROM ({_FOLD_OUTPUTS})) GROUP BY id, model"""

ASSIGN_ROW_IDS = f"""
    SELECT row_no, row_number() OVER (ORDER BY row_no) - 1 AS fallback_id, {nan_to_null_sql("sii_raw")} AS sii_raw
    FROM submissions"""

RELABEL_EQUAL_FREQUENCY = f"""
    WITH scores AS (SELECT row_no, id, {nan_to_null_sql("sii_raw")} AS sii_raw FROM submissions),
    ranked AS (
        SELECT *, row_number() OVER (ORDER BY sii_raw NULLS LAST, row_no) AS r, count(sii_raw) OVER () AS n
        FROM scores
    )
    SELECT row_no, id, sii_raw,
           CASE WHEN r <= n THEN greatest(0, ceil(4 * (r - 1) / greatest(n - 1, 1)) - 1)::INT END AS sii_mapped
    FROM ranked"""

CLASS_COUNTS = f"""
    WITH scored AS (SELECT * FROM ({RELABEL_EQUAL_FREQUENCY}) WHERE sii_raw IS NOT NULL),
    labellings AS (
        SELECT 'equal_frequency' AS labelling, sii_mapped AS sii_class, sii_raw FROM scored
        UNION ALL
        SELECT 'cuts', (sii_raw >= 0.5)::INT + (sii_raw >= 1.5)::INT + (sii_raw >= 2.5)::INT, sii_raw FROM scored
    )
    SELECT labelling, sii_class, count(*) AS n, min(sii_raw) AS score_min, max(sii_raw) AS score_max,
           (row_number() OVER (PARTITION BY labelling ORDER BY count(*) DESC, sii_class))::INT AS place
    FROM labellings GROUP BY labelling, sii_class"""
