"""Read the data dictionary, which defines the type of each subject column."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, max_by

from actigrade.sources.tables import Source, load_table, with_file_order

log = logging.getLogger(__name__)

# Maps the headers of a spreadsheet export to internal column names.
EXPORT_HEADERS = {"Field": "field_name", "Type": "field_type"}


def read_field_types(
    spark: SparkSession, source: Source, fields: Sequence[str]
) -> dict[str, str | None]:
    """Return the declared type of each of `fields`, keeping the last entry for duplicates.

    Return an empty dict if the data dictionary is unreadable.
    """
    try:
        dictionary_df = with_file_order(
            load_table(spark, source), "line_no"
        ).withColumnsRenamed(EXPORT_HEADERS)
        filtered_df = dictionary_df.filter(col("field_name").isin(*fields))
        return dict(
            filtered_df.groupBy("field_name")
            .agg(max_by("field_type", "line_no"))
            .collect()
        )
    except (FileNotFoundError, PySparkException, Py4JJavaError) as error:
        log.warning(
            "The data dictionary is unreadable, so all columns count as unlisted: %s",
            error,
        )
        return {}
