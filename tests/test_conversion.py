"""Tests for conversion without Spark's file index and partitioned writer. All recordings are synthetic."""

import pyarrow as pa

from actigrade.plans.series import convert_series
from actigrade.sources import conversion


def test_task_retry_does_not_write_duplicate_rows(tmp_path):
    batch = pa.record_batch(
        {
            "source": ["id=1/a.parquet/0"] * 2 + ["id=1/b.parquet/0"],
            "line": ["1", "2", "3"],
        }
    )
    for batches in ([batch], [batch[:1], batch[1:]]):
        list(conversion._write_parts(tmp_path.as_uri(), "step", iter(batches)))
    assert sorted(part_file.read_text() for part_file in tmp_path.glob("id=1/*")) == [
        "step\n1\n2\n",
        "step\n3\n",
    ]
