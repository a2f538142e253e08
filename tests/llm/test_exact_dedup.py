"""Tests for exact deduplication against a SQL reference implementation."""

import duckdb
import pytest

from chartfold import plain_sql
from chartfold.llm.corpus import wrap_in_struct
from chartfold.llm.exact_dedup import (
    _partition_by_range,
    _assign_run_ids,
    drop_exact_duplicates,
    mark_duplicates,
)
from tests.llm.samples import (
    documents,
    edge_case_rows,
    generate_typical_rows,
    with_colliding_columns,
)
from tests.support import (
    assert_same_rows,
    collect_dicts,
    get_final_plan,
    make_df,
    collect_tuples,
)

LARGE_DUPLICATE_GROUP = [
    (5000 + n, "a crowd of" + " \n"[n % 2] + "copies") for n in range(600)
]
SHARED_PREFIX_ROWS = [
    (7000 + n, f"the very same opening words, then {n % 50}") for n in range(150)
]


@pytest.mark.parametrize("ranges", [1, 23])
def test_duplicate_groups_match_sql_for_any_range_boundaries(spark, ranges):
    docs = documents(
        spark,
        edge_case_rows()
        + generate_typical_rows(50)
        + LARGE_DUPLICATE_GROUP
        + SHARED_PREFIX_ROWS,
    )
    with duckdb.connect() as conn:
        conn.register("documents", docs.select("doc_id", "text").toArrow())
        expected = conn.sql(
            plain_sql.build_statement("exact_duplicates")
        ).to_arrow_table()
    assert_same_rows(collect_dicts(mark_duplicates(docs, ranges)), expected.to_pylist())


def test_keeps_smallest_id_with_its_original_text(spark):
    expected = [
        (1, "a\t\tb"),
        (3, " a b"),
        (4, "A b"),
        (5, "a b"),
        (6, None),
        (None, "c"),
    ]
    duplicates = [(2, "a b"), (None, "a b"), (4, "A b"), (7, "")]
    assert_same_rows(
        collect_tuples(drop_exact_duplicates(documents(spark, duplicates + expected))),
        with_colliding_columns(expected),
    )


def test_skewed_group_is_split_across_ranges_in_one_native_shuffle(spark):
    wrapped_df = wrap_in_struct(
        make_df(
            spark,
            LARGE_DUPLICATE_GROUP + SHARED_PREFIX_ROWS,
            "doc_id long, text string",
        )
    )
    runs_df = _assign_run_ids(_partition_by_range(wrapped_df, 10))
    assert (
        max(size for _, size in collect_tuples(runs_df.groupBy("range").count())) < 150
    )
    plan = get_final_plan(runs_df)
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(mark_duplicates(documents(spark, []))) == []
