"""A source-agnostic container for the four extracts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chartfold.layouts import EXTRACT_COLUMNS
from chartfold.workspace import run_concurrently

ExtractTransform = Callable[[str, DataFrame], DataFrame]


class Extracts:
    """Raw or cleaned DataFrames keyed by extract name, each loaded lazily on first access."""

    def __init__(self, load: Callable[[str], DataFrame]):
        self._load = cache(load)

    def __getitem__(self, name: str) -> DataFrame:
        return self._load(name)

    def items(self) -> Iterator[tuple[str, DataFrame]]:
        """Iterate over (extract name, DataFrame) pairs."""
        return ((name, self[name]) for name in EXTRACT_COLUMNS)

    def opened(self, spark: SparkSession) -> Extracts:
        """Eagerly load all four extracts concurrently. Useful when loading triggers a Spark job."""
        run_concurrently(spark, [partial(self._load, name) for name in EXTRACT_COLUMNS])
        return self

    def map(self, transform: ExtractTransform) -> Extracts:
        """Return new extracts that lazily apply `transform(name, df)` to each extract."""
        return Extracts(lambda name: transform(name, self[name]))

    def union_of(self, transform: ExtractTransform) -> DataFrame:
        """Transform each extract and union the results, filling missing columns with null."""
        dfs = (df for _, df in self.map(transform).items())
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)

    def stacked(self) -> DataFrame:
        """Union all extracts into one wide DataFrame, tagging each row with its `extract_name`."""
        return self.union_of(lambda name, df: df.withColumn("extract_name", lit(name)))

    @classmethod
    def unstacked(cls, df: DataFrame) -> Extracts:
        """Split the output of `stacked` back into extracts by `extract_name`."""
        return cls(lambda name: df.filter(col("extract_name") == name))
