"""Helpers for building small test tables and computing expected results without Spark."""

import contextlib
import csv
import io
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartfold import plain_sql
from chartfold.layouts import EXTRACT_COLUMNS, TABLE_SCHEMAS


def _to_arrow(rows, schema):
    """Convert tuples in column order to an Arrow table. Omitted trailing columns are null."""
    records = [dict(zip(schema.fieldNames(), row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows, schema):
    """Create a DataFrame. `schema` is either a DDL string or the name of an input table."""
    schema = TABLE_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow(rows, schema), schema)


def write_rows(path, table_name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow(rows, TABLE_SCHEMAS[table_name]), path)


def write_tables(directory, **tables):
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_rows(f"{directory}/{name}.parquet", name, tables.get(name, []))
    return str(directory)


def read_table_rows(directory, name):
    table = pq.read_table(
        f"{directory}/{name}.parquet", columns=TABLE_SCHEMAS[name].fieldNames()
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_tuples(df):
    return [tuple(row.values()) for row in collect_dicts(df)]


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(sorted((name, _to_hashable(item)) for name, item in value.items()))
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    return round(value, 9) if isinstance(value, float) else value


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order but counting duplicates."""
    actual = Counter(map(_to_hashable, actual))
    expected = Counter(map(_to_hashable, expected))
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert not (
        unexpected or missing
    ), f"surplus: {unexpected[:3]}\nmissing: {missing[:3]}"


def run_reference_sql(name, tables_dir):
    """Run the named reference SQL query in DuckDB and return its rows as dicts."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{tables_dir}/{table}.parquet").create_view(table)
        return (
            connection.sql(plain_sql.build_statement(name)).to_arrow_table().to_pylist()
        )


def read_parquet_rows(directory):
    """Read all rows from the Parquet part files in a directory."""
    files = sorted(Path(directory).glob("part-*"))
    return [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]


def read_parquet_rows_recursive(directory):
    """Read all rows from Parquet part files recursively, including hidden directories."""
    files = Path(directory).rglob("part-*.parquet")
    return [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]


def read_text_lines(directory):
    """Read all lines from the text part files in a directory."""
    files = sorted(Path(directory).glob("part-*"))
    return [line.decode() for file in files for line in file.read_bytes().splitlines()]


def get_final_plan(df):
    """Run a query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def split_csv(text):
    """Parse CSV text into a header and records using the standard library reader."""
    lines = io.StringIO(text.removeprefix("\ufeff"), newline="")
    header, *records = [record for record in csv.reader(lines) if record] or [[]]
    return header, records


def parse_delivered_records(files):
    """Yield (file ID, extract name, values) for each CSV record in `extract_files` rows."""
    for file_id, extract, _, text in files:
        header, records = split_csv(text)
        for record in records if extract in EXTRACT_COLUMNS else []:
            values = dict(reversed(list(zip(header, record))))
            yield file_id, extract, tuple(
                values.get(n) or None for n in EXTRACT_COLUMNS[extract]
            )


def with_deliveries(tables, files):
    """Return the four extracts with the records from the delivered files appended."""
    extracts = {name: list(tables.get(name, [])) for name in EXTRACT_COLUMNS}
    for _, extract, values in parse_delivered_records(files):
        extracts[extract].append(values)
    return extracts
