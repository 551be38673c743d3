"""DataFrame assertions and naive reference implementations of the library's computations."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pytest

NAN = float("nan")
HOUR = 3_600_000_000_000

SAMPLE_SCHEMA = (
    "id string, step bigint, enmo double, anglez double, light double, non_wear_flag double, "
    "time_of_day bigint, weekday int, relative_date_pciat double"
)


def make_sample(
    key="a", hour=12.0, enmo=0.05, light=100.0, anglez=0.0, flag=0.0, weekday=1, day=0.0
):
    """Build a row matching `SAMPLE_SCHEMA`."""
    return (
        key,
        0,
        enmo,
        anglez,
        light,
        flag,
        None if hour is None else int(hour * HOUR),
        weekday,
        day,
    )


def run_sql(sql, data_dir):
    """Run a DuckDB query against a study folder and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df, sql, data_dir):
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(df, rows)


def collect_rows(df):
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(df, expected):
    """Assert that the rows are equal as multisets, comparing doubles with a tolerance."""
    expected = expected if isinstance(expected, list) else collect_rows(expected)
    actual = collect_rows(df)
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(left, right), f"{left} != {right}"


def _sort_key(row):
    exact_values = [repr(value) for value in row if isinstance(value, (str, int))]
    return exact_values, [
        (value is None, round(value, 8) if isinstance(value, float) else 0)
        for value in row
    ]


def _is_close(left, right):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def collect_by_key(df, key="id"):
    return {row[key]: row for row in df.collect()}


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stopping_after(calls, module, name):
    """Patch a function to raise KeyboardInterrupt after `calls` calls, and assert that the block is interrupted."""
    original = getattr(module, name)
    remaining_calls = iter(range(calls))

    def call_or_interrupt(*args):
        if next(remaining_calls, None) is None:
            raise KeyboardInterrupt
        return original(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(module, name, call_or_interrupt)
        yield


def kappa(actual, predicted):
    """Compute quadratic weighted kappa from its definition, or return None if only one class is present."""
    classes, class_indices = np.unique(
        np.concatenate([actual, predicted]), return_inverse=True
    )
    if len(classes) < 2:
        return None
    y_true, y_pred = np.split(class_indices, 2)
    expected_disagreement = sum(
        np.mean(y_true == index) * np.mean((index - y_pred) ** 2)
        for index in range(len(classes))
    )
    return 1 - np.mean((y_true - y_pred) ** 2) / expected_disagreement


def apply_thresholds(scores, thresholds):
    return np.array(
        [
            next(
                (
                    index
                    for index, threshold in enumerate(thresholds)
                    if score < threshold
                ),
                3,
            )
            for score in scores
        ]
    )


def rmse(actual, predicted):
    return float(np.sqrt(np.mean((np.asarray(actual) - np.asarray(predicted)) ** 2)))
