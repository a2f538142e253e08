"""Tests for reading CSV extracts and delivered files. All malformed files are synthetic."""

import csv
import io
import random
from datetime import datetime
from pathlib import Path

import pytest

from chartfold.layouts import EXTRACT_COLUMNS
from chartfold.sources.delivered_files import (
    land_files,
    parse_files,
    read_landed_records,
)
from chartfold.sources.tables import read_table
from tests.support import assert_same_rows, make_df, read_table_rows, collect_tuples

RECEIVED_AT = datetime(2026, 1, 2, 3, 4, 5)


def generate_edge_case_cell(rng):
    tokens = [
        "a",
        "é",
        " ",
        ",",
        '"',
        '""',
        "\\",
        "\n",
        "\r\n",
        "\t",
        "#",
        "\U0001f600",
    ]
    return "".join(rng.choices(tokens, k=rng.randrange(4)))


def test_single_file_table_is_partitioned_without_losing_rows(spark, data_dir):
    df = read_table(spark, str(data_dir / "sf0.1"), "opposition_recherche")
    assert df.rdd.getNumPartitions() > 1
    assert_same_rows(
        collect_tuples(df), read_table_rows(data_dir / "sf0.1", "opposition_recherche")
    )


def test_land_files_preserves_bytes_and_is_idempotent(spark, tables, tmp_path):
    files_df = make_df(spark, tables["extract_files"], "extract_files")
    for _ in range(2):
        land_files(files_df, str(tmp_path))
    landed_files = [
        (file.parent.name, file.read_bytes()) for file in tmp_path.rglob("*.*")
    ]
    source_files = [
        (name, text.encode()) for _, name, _, text in tables["extract_files"]
    ]
    assert_same_rows(
        landed_files, [file for file in source_files if file[0] in EXTRACT_COLUMNS]
    )


def test_id_and_timestamp_are_parsed_from_filename_when_present(spark, tmp_path):
    file_row = (7, "opposition_recherche", RECEIVED_AT, "ipp\n1\n")
    land_files(make_df(spark, [file_row], "extract_files"), str(tmp_path))
    Path(tmp_path, "opposition_recherche", "by hand.csv").write_text("ipp\n2\n")
    records_df = read_landed_records(spark.read, str(tmp_path), "opposition_recherche")
    expected = [(7, RECEIVED_AT, "1", None, None), (None, None, "2", None, None)]
    assert_same_rows(collect_tuples(records_df), expected)


def test_csv_writer_output_round_trips(spark):
    rng = random.Random(5)
    files, expected = [], []
    for file_id in range(150):
        header = rng.sample("xyz", 3)
        count = rng.randrange(5)
        records = [
            {name: generate_edge_case_cell(rng) for name in header}
            for _ in range(count)
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        line_end = rng.choice(["\n", "\r\n"])
        writer = csv.DictWriter(
            buffer, header, quoting=quoting, lineterminator=line_end
        )
        writer.writeheader()
        writer.writerows(records)
        files.append((file_id, buffer.getvalue()))
        expected += [
            (file_id, *(record[name] or None for name in "xyz")) for record in records
        ]
    parsed_df = parse_files(make_df(spark, files, "number int, csv_text string"), "xyz")
    assert_same_rows(collect_tuples(parsed_df), expected)


def test_parser_handles_long_cells_and_unclosed_quotes(spark):
    long_cell = 'a "b",\n' * 50_000
    csv_texts = [
        'x\n"' + long_cell.replace('"', '""') + '"',
        'x,y\n"open,1\n' + "2,3\n" * 50_000,
    ]
    files_df = make_df(spark, enumerate(csv_texts), "number int, csv_text string")
    records = collect_tuples(parse_files(files_df, ["x"]))
    assert [cell for file_id, cell in records if file_id == 0] == [long_cell]
    assert records.count((1, "2")) == 50_000
