"""Streaming jobs that incrementally update results from samples, subjects or predictions.

Devices upload days late and out of order, so these streams use no watermark and never drop late rows.
State is one fixed-size row per subject, subject and day, or confusion matrix cell; it never holds raw samples.
It is updated from partial aggregates, which prevents a skewed subject from overloading its state partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from actigrade.functions.columns import replace_nan_with_null
from actigrade.functions.ordinal import class_by_cuts
from actigrade.functions.sensor import hour_of_day
from actigrade.learning.scoring import predict_with_folds
from actigrade.learning.store import ModelStore
from actigrade.operators.evaluation import (
    count_confusion_cells,
    unpivot_scores,
    metrics_from_cells,
)
from actigrade.operators.missingness import column_missingness
from actigrade.operators.sensor_features import (
    compute_daily_minutes,
    extract_sensor_features,
)
from actigrade.plans.subjects import apply_fill_values
from actigrade.streaming.sinks import append_rows, publish_report, upsert_changes
from actigrade.study import KEY

MONITORED_SIGNALS = (
    "enmo",
    "anglez",
    "light",
    "non_wear_flag",
    "time_of_day",
    "weekday",
    "relative_date_pciat",
)


def ingest_series(
    samples: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Ingest each sample exactly once, replacing NaN with null and adding `hour_of_day`."""
    enriched_df = replace_nan_with_null(samples).withColumn(
        "hour_of_day", hour_of_day(col("time_of_day"))
    )
    return append_rows(enriched_df, folder, interval)


def track_sensor_features(
    samples: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the 14 sensor features for each subject."""
    return upsert_changes(extract_sensor_features(samples), [KEY], folder, interval)


def track_daily_minutes(
    samples: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the minutes per subject and day. Late samples update the day they were recorded on."""
    return upsert_changes(
        compute_daily_minutes(samples), [KEY, "day_no"], folder, interval
    )


def track_signal_gaps(
    samples: DataFrame,
    folder: str,
    interval: str | None = None,
    signals: Sequence[str] = MONITORED_SIGNALS,
) -> StreamingQuery:
    """Track missing values per subject and signal to detect failing devices."""
    return upsert_changes(
        column_missingness(samples, signals, [KEY]),
        [KEY, "column_name"],
        folder,
        interval,
    )


def track_model_metrics(
    out_of_fold: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Track each model's cumulative RMSE, accuracy and kappa over all labelled scores."""
    classified_df = unpivot_scores(out_of_fold).withColumn(
        "pred_class", class_by_cuts(col("pred"))
    )
    keys = ["model"]
    confusion_df = count_confusion_cells(classified_df, keys)
    return publish_report(
        confusion_df,
        lambda batch_df: metrics_from_cells(batch_df, keys),
        keys,
        folder,
        interval,
    )


def score_arrivals(
    subjects: DataFrame,
    folder: str,
    model_folder: str,
    fill_values_file: str,
    model: str = "random_forest",
    interval: str | None = None,
) -> StreamingQuery:
    """Append a prediction for each raw subject row, using the saved fold models and imputation values."""
    store = ModelStore(subjects.sparkSession, model_folder)
    fold_models = store.load_folds([model]).require([model])
    imputed_df = apply_fill_values(store.spark, subjects, fill_values_file)
    predictions_df = predict_with_folds(
        imputed_df, fold_models.loaded[model], store.cuts_for(model)
    )
    return append_rows(predictions_df, folder, interval)
