"""Reading the text tables and running Arrow functions over them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskloom.session import shared_dir, ship_library_with_tasks, table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder; also makes sure that ``checkpoint()`` has a folder."""
    shared_dir(spark)
    return spark.read.parquet(table_path(data_dir, name))


def map_batches(df: DataFrame, schema: str, make: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]) -> DataFrame:
    """Run ``make`` on every Arrow batch of ``df``."""
    ship_library_with_tasks()

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield from make(batch)

    return df.mapInArrow(run, schema)
