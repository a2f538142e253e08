"""Compare the generic operators against brute-force results on random data with a hot key."""

import random
from datetime import date, timedelta
from itertools import groupby, pairwise, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chartfold.functions.ranking import greatest, latest, smallest
from chartfold.operators.graph import connected_components, follow_links
from chartfold.operators.grouping import collect_by_group, pick_first, with_totals
from chartfold.operators.intervals import find_best_covering_interval, merge_intervals
from chartfold.operators.joins import salted_join, lookup
from chartfold.operators.sequences import with_sequence_columns
from tests.support import assert_same_rows, make_df, collect_tuples

KEYS = ["hot"] * 5 + ["a", "b", "c", None]


@pytest.fixture
def chance():
    return random.Random(7)


def test_pick_first_and_collect_by_group_sort_nulls_last(spark):
    rows = [
        ("a", 1),
        ("a", None),
        ("a", 3),
        ("a", 3),
        (None, 2),
        (None, 5),
        ("b", None),
    ]
    df = make_df(spark, rows, "key string, value int")
    first_df = pick_first(df, ["key"], [greatest("value")])
    assert_same_rows(collect_tuples(first_df), [("a", 3), (None, 5), ("b", None)])
    grouped_df = collect_by_group(
        df, ["key"], [greatest("value")], col("value"), "values"
    )
    assert dict(collect_tuples(grouped_df)) == {
        "a": [3, 3, 1, None],
        None: [5, 2],
        "b": [None],
    }


def test_grand_total_is_included_even_for_empty_input(spark):
    df = make_df(
        spark, [("a", "x", 1), ("a", "y", 2)], "outer string, inner string, value int"
    )
    levels = [["outer", "inner"], ["outer"]]
    measures = [F.count("value")]
    expected = [("a", "x", 1), ("a", "y", 1), ("a", "all", 2), ("all", "all", 2)]
    assert_same_rows(collect_tuples(with_totals(df, levels, measures)), expected)
    assert collect_tuples(with_totals(df.limit(0), levels, measures)) == [
        ("all", "all", 0)
    ]


def test_lookup_distinguishes_null_from_empty_string(spark):
    df = make_df(spark, [(None,), ("",), ("a",)], "key string")
    lookup_df = make_df(spark, [(None, 1), ("a", 2)], "key string, value int")
    assert dict(collect_tuples(lookup(df, lookup_df, ["key"]))) == {
        None: 1,
        "": None,
        "a": 2,
    }


def test_salted_join_matches_inner_join(spark, chance):
    left, right = ([(chance.choice(KEYS), n) for n in range(40)] for _ in range(2))
    dfs = make_df(spark, left, "key string, a int"), make_df(
        spark, right, "key string, b int"
    )
    expected = [
        (key, a, b) for key, a in left for right_key, b in right if key == right_key
    ]
    assert_same_rows(collect_tuples(salted_join(*dfs, ["key"], ways=4)), expected)


@pytest.mark.parametrize("hot_rows", [30, 1000])
def test_sequence_columns_match_with_and_without_hot_key_splitting(
    spark, chance, configure, hot_rows
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(chance.choice(KEYS), n) for n in range(300)] + [("single", 300)]
    expected = []
    for key in {key for key, _ in rows}:
        group = sorted((n for row_key, n in rows if row_key == key), reverse=True)
        neighbours = zip(group, [None, *group], [*group[1:], None])
        expected += [
            (key, position, len(group), *row)
            for position, row in enumerate(neighbours, 1)
        ]
    df = make_df(spark, rows, "key string, n int")
    result_df = with_sequence_columns(
        df, ["key"], [greatest("n")], ["n"], hot_rows
    ).selectExpr(
        "key",
        "position",
        "group_size",
        "n",
        "previous.n AS before",
        "following.n AS after",
    )
    assert_same_rows(collect_tuples(result_df), expected)


def _day(offset):
    return date(1969, 10, 1) + timedelta(offset)


def test_merged_intervals_cover_the_same_days(spark, chance):
    starts = [(chance.choice(KEYS), chance.randrange(300)) for _ in range(150)]
    intervals = [
        (key, start, start + chance.choice([0, 1, 2, 9])) for key, start in starts
    ]
    expected = []
    for key in set(KEYS):
        key_intervals = [interval[1:] for interval in intervals if interval[0] == key]
        covered_days = sorted(
            {day for start, end in key_intervals for day in range(start, end + 1)}
        )
        last_end = None
        for _, island in groupby(
            enumerate(covered_days), lambda item: item[1] - item[0]
        ):
            days = [day for _, day in island]
            count = sum(start in days for start, _ in key_intervals)
            gap = None if last_end is None else days[0] - last_end - 1
            last_end = days[-1]
            expected.append((key, _day(days[0]), _day(last_end), count, gap))
    date_intervals = [(key, _day(start), _day(end)) for key, start, end in intervals]
    df = make_df(spark, date_intervals, "key string, since date, until date")
    assert_same_rows(
        collect_tuples(merge_intervals(df, ["key"], "since", "until")), expected
    )


def test_best_covering_interval(spark, chance):
    intervals = [("hot", None, None, -1), ("a", date.min, date.max, -2)]
    for label in range(150):
        start, length = chance.randrange(300), chance.choice(
            [0, 0, 1, 5, 5, 40, -3, None]
        )
        end = None if length is None else _day(start + length)
        intervals.append((chance.choice(KEYS), _day(start), end, label))
    points = list(product({*KEYS, "homeless"}, map(_day, range(-2, 305))))

    def find_best_label(key, day):
        candidates = [
            (start, -label)
            for interval_key, start, end, label in intervals
            if interval_key == key and start and start <= day <= (end or date.max)
        ]
        return -max(candidates)[1] if candidates else None

    result_df = find_best_covering_interval(
        make_df(spark, points * 2, "key string, day date"),
        make_df(spark, intervals, "key string, since date, until date, label int"),
        ["key"],
        day="day",
        start="since",
        end="until",
        ranking=[latest("since"), smallest("label")],
        take=["label"],
    )
    assert_same_rows(
        collect_tuples(result_df),
        [(*point, find_best_label(*point)) for point in points],
    )


def _follow_chain(links, node):
    path = [node]
    while path[-1] in links:
        next_node = links[path[-1]]
        if next_node in path:
            cycle = path[path.index(next_node) :]
            return node, min(cycle), None, node in cycle
        path.append(next_node)
    return node, path[-1], len(path) - 1, False


def test_follow_links_handles_long_chains_and_cycles(spark, chance):
    nodes = iter(chance.sample(range(1000), 1000))
    links = {}
    for length, cycle_start in [
        (70, None),
        (2, None),
        (2, 0),
        (3, 0),
        (16, 0),
        (60, 23),
        (40, 38),
    ]:
        path = [next(nodes) for _ in range(length)]
        links |= pairwise(path if cycle_start is None else [*path, path[cycle_start]])
    links |= {next(nodes): target for target in chance.choices(list(links), k=100)}
    result_df = follow_links(make_df(spark, links.items(), "node int, target int"))
    assert_same_rows(
        collect_tuples(result_df), [_follow_chain(links, node) for node in links]
    )


def test_connected_components(spark, chance):
    path_edges = list(pairwise(chance.sample(range(60), 60)))
    star_edges = [(leaf, 199) for leaf in range(100, 199)]
    random_edges = [
        (chance.randrange(200, 400), chance.randrange(200, 400)) for _ in range(100)
    ]
    edges = [*path_edges, *star_edges, *random_edges, *star_edges, (500, 500)]
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert_same_rows(
        collect_tuples(connected_components(make_df(spark, edges, "a int, b int"))),
        expected,
    )


def test_graph_operators_handle_empty_input(spark):
    empty_df = make_df(spark, [], "node int, target int")
    assert (
        collect_tuples(follow_links(empty_df))
        == collect_tuples(connected_components(empty_df))
        == []
    )
