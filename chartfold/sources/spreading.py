"""Repartitioning for inputs that Spark would read with too little parallelism."""

from pyspark.sql import Column, DataFrame

# Cleaning costs far more per row than reading, so even this little input justifies a task.
_BYTES_PER_TASK = 128 * 1024

# Typical size of a Parquet row group or text split, the smallest unit Spark reads in parallel.
_SPLIT_BYTES = 128 * 1024 * 1024


def repartition_small_scan(
    df: DataFrame, *columns: Column, splittable: bool = True
) -> DataFrame:
    """Repartition a file scan across the available cores if it would leave most of them idle.

    Inputs with enough files or splits, including all large ones, are not shuffled. Partitioning by
    a row number avoids the sort Spark uses to make round-robin repartitioning deterministic.
    """
    spark = df.sparkSession
    # Reuse the reader's file listing, because listing files is slow on an object store.
    file_count = len(df._jdf.inputFiles())
    size_bytes = int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))
    num_splits = (
        max(file_count, size_bytes // _SPLIT_BYTES) if splittable else file_count
    )
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _BYTES_PER_TASK
    )
    return (
        df.repartition(num_partitions, *columns)
        if num_partitions >= 4 * num_splits > 0
        else df
    )
