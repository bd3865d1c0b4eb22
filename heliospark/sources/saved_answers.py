"""Read catalogue responses saved as JSON files, such as a historical export."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliospark.sources.documents import read_documents
from heliospark.sources.feeds import to_feed_responses

_FILE_PATH_PATTERN = r"([^/]+)/(\d{4}-\d\d-\d\d)_(\d{4}-\d\d-\d\d)[^/]*\z"


def read_saved_responses(
    spark: SparkSession, folder: str, fetched_at: datetime
) -> DataFrame:
    """Files like `FLR/2024-03-01_2024-03-08.json` as responses, in the order of their names.

    The folder names the feed and the file the range of dates. Any other name is an error.
    """
    path = F.col("file_name")
    path_error = F.raise_error(
        F.concat(path, F.lit(" isn't named <feed>/<start>_<end>.json"))
    )

    def extract_group(group: int) -> Column:
        return F.when(
            path.rlike(_FILE_PATH_PATTERN),
            F.regexp_extract(path, _FILE_PATH_PATTERN, group),
        ).otherwise(path_error)

    responses = read_documents(spark, folder, "*.json").select(
        F.col("file_id").alias("request_no"),
        extract_group(1).alias("feed"),
        extract_group(2).cast("date").alias("start_date"),
        extract_group(3).cast("date").alias("end_date"),
        F.col("content").alias("body"),
    )
    return to_feed_responses(responses, fetched_at)
