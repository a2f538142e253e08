"""Read and write delivered CSV files in a landing folder with one subfolder per extract.

Spark's CSV reader applies the first file's header to all files. Columns and line endings vary
between delivered files, so each is read as a single string and parsed in the JVM using its own
header. A file must therefore fit in one value (2 GB); use `csv_extracts` for bulk extracts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    format_string,
    get,
    isnotnull,
    length,
    lit,
    nullif,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    substring,
    to_timestamp_ntz,
    transform,
    translate,
    when,
)
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from chartfold.layouts import EXTRACT_COLUMNS
from chartfold.operators.columns import with_columns_evaluated_once
from chartfold.sources.extracts import Extracts
from chartfold.workspace import Folder

# A quote opens a quoted section only at the start of a cell. An unclosed quote is literal text.
_QUOTED = r'"(?:[^"]++|"")*+"'
_CELL = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"\G(?:\A\uFEFF)?+(?:\r?\n)*+(?!\z)({_CELL}(?:,{_CELL})*+)"

# Files are named `<received_at>_<file_id>.csv`.
_FILENAME_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH-mm-ss"
_FILENAME_PATTERN = r"\A([0-9T-]+)_(-?[0-9]+)\.csv\z"


def filter_known_files(files: DataFrame) -> DataFrame:
    """Keep only the files whose `extract_name` is one of the four known extracts."""
    return files.filter(col("extract_name").isin(*EXTRACT_COLUMNS))


def _unquote(cell: Column) -> Column:
    unquoted = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    is_quoted = cell.startswith('"') & cell.endswith('"')
    return when(cell.isin("", '""'), None).when(is_quoted, unquoted).otherwise(cell)


def split_cells(record: Column | str) -> Column:
    """Split a CSV record into an array of unquoted values. Empty cells become null."""
    cells = regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_CELL}),"), 1)
    return transform(cells, _unquote)


def split_files(files: DataFrame) -> DataFrame:
    """Replace `csv_text` with two arrays: `header` (column names) and `records` (raw records).

    A byte-order mark and empty lines are skipped. Both arrays are empty for an empty file.
    """
    return (
        files.withColumn("records", regexp_extract_all("csv_text", lit(_RECORD), 1))
        .withColumns(
            {
                "header": coalesce(split_cells(get("records", 0)), array()),
                "records": F.slice("records", 2, size("records")),
            }
        )
        .drop("csv_text")
    )


def explode_records(files: DataFrame) -> DataFrame:
    """Explode `records` into one row per record, with `record_no`, `record` and `cells` columns.

    Records are rebalanced before their cells are parsed. This spreads the expensive parsing of a
    large file across tasks and keeps many small inputs from producing many small output files.
    """
    records = (
        files.select("*", posexplode_outer("records").alias("record_no", "record"))
        .drop("records")
        .filter(isnotnull("record"))
        .withColumn("record_no", col("record_no") + 1)
    )
    return with_columns_evaluated_once(
        records.hint("rebalance"), cells=split_cells("record")
    )


def parse_files(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse `csv_text` into one row per record, with the file's metadata followed by `columns`.

    Columns are matched by exact header name. Missing columns and cells become null. Unrequested
    CSV columns and extra cells are dropped.
    """
    metadata_columns = [name for name in files.columns if name != "csv_text"]
    positions = transform(
        lit(list(columns)), lambda name: array_position("header", name) - 1
    )
    indexed_files = split_files(files).select(
        *metadata_columns, positions.cast("array<int>").alias("places"), "records"
    )
    cell_exprs = (
        f"get(cells, places[{index}]) AS {name}" for index, name in enumerate(columns)
    )
    return explode_records(indexed_files).selectExpr(*metadata_columns, *cell_exprs)


def parse_delivered_rows(
    files: DataFrame,
    extracts: Sequence[str] = tuple(EXTRACT_COLUMNS),
    keep: Sequence[Column] = (),
) -> DataFrame:
    """Parse the files of the given `extracts` into one DataFrame, retaining the `keep` columns."""
    columns = dict.fromkeys(
        name for extract in extracts for name in EXTRACT_COLUMNS[extract]
    )
    extract_files = files.filter(col("extract_name").isin(*extracts))
    return parse_files(
        extract_files.select("extract_name", *keep, "csv_text"), list(columns)
    )


def read_landed_records(
    reader: DataFrameReader | DataStreamReader, landing_dir: str, extract: str
) -> DataFrame:
    """Read the records in an extract's landed files using `spark.read` or `spark.readStream`.

    `file_id` and `received_at` are parsed from the file name, and are null if it does not match
    the expected pattern.
    """
    file_name = col("_metadata.file_name")
    files = reader.text(f"{landing_dir}/{extract}", wholetext=True).select(
        regexp_extract(file_name, _FILENAME_PATTERN, 2)
        .try_cast("long")
        .alias("file_id"),
        to_timestamp_ntz(
            nullif(regexp_extract(file_name, _FILENAME_PATTERN, 1), lit("")),
            lit(_FILENAME_TIMESTAMP_FORMAT),
        ).alias("received_at"),
        col("value").alias("csv_text"),
    )
    return parse_files(files, EXTRACT_COLUMNS[extract])


def read_landed_extracts(spark: SparkSession, landing_dir: str) -> Extracts:
    """Read a landing folder as one DataFrame per extract."""
    return Extracts(
        lambda name: read_landed_records(spark.read, landing_dir, name).select(
            *EXTRACT_COLUMNS[name]
        )
    )


def prepare_landing(spark: SparkSession, landing_dir: str) -> Folder:
    """Create each extract's subfolder so that an extract without files reads as empty."""
    landing = Folder(spark, landing_dir)
    for extract in EXTRACT_COLUMNS:
        landing.make(extract)
    return landing


def land_files(files: DataFrame, landing_dir: str) -> None:
    """Write each `csv_text` value, byte for byte, to a file in its extract's subfolder.

    Executors write to a hidden temporary file and then move it to a deterministic path, so task
    retries create no duplicates and streaming readers never see a partial file.
    """
    landing = prepare_landing(files.sparkSession, landing_dir)
    uri = landing.uri.replace("s3a://", "s3://").removeprefix("file:")

    # Nested so that it is pickled by value and executors do not need this package installed.
    def write_files(batches):
        import uuid

        from pyarrow import fs

        filesystem, root = (
            fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)
        )
        for batch in batches:
            for file in batch.to_pylist():
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp_path) as output:
                    output.write(file["content"])
                filesystem.move(temp_path, f"{root}/{file['path']}")
            yield batch.select(["path"])

    timestamp = translate(
        substring(col("received_at").cast("string"), 1, 19), " :", "T-"
    )
    contents = filter_known_files(files).select(
        format_string("%s/%s_%d.csv", "extract_name", timestamp, "file_id").alias(
            "path"
        ),
        col("csv_text").cast("binary").alias("content"),
    )
    contents.mapInArrow(write_files, "path string").write.format("noop").mode(
        "append"
    ).save()
