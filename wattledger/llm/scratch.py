"""Jobs of several steps that leave nothing in the shared folder but their result."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

from wattledger.session import short_lived_shuffles, temporary_work, new_work_dir


def stored(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a function of a DataFrame run at once, and return its result as a table in the shared folder.

    The working tables that it writes go to a new folder, which is removed when the result stands.
    """

    @wraps(job)
    def run(frame: DataFrame, *args, **kwargs) -> DataFrame:
        spark = frame.sparkSession
        path = new_work_dir(spark, job.__name__.strip("_"))
        with short_lived_shuffles(spark), temporary_work(spark):
            result = job(frame, *args, **kwargs)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return run
