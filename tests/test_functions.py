"""Unit tests for column expressions. All names and malformed strings are synthetic."""

from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import array, col, struct

from chartfold.functions import codes, dates, json_text, ranking, text
from tests.support import make_df, collect_tuples


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each key of `cases` to its value."""

    def assert_expression(expression, cases, data_type="string"):
        df = make_df(spark, [(value,) for value in cases], f"value {data_type}")
        assert (
            dict(
                collect_tuples(df.select("value", expression("value").alias("result")))
            )
            == cases
        )

    return assert_expression


def test_trimming_removes_only_plain_spaces(check):
    check(
        text.trimmed,
        {" a b ": "a b", "  ": None, "": None, None: None, "\ta\xa0": "\ta\xa0"},
    )


def test_only_french_accents_are_removed(check):
    check(text.without_accents, {"Éçà Ïôû": "Eca Iou", "œñÿí": "œñÿí", "é": "é"})


def test_folding_normalises_case_accents_and_whitespace(check):
    cases = {
        " Le  gué ": "LE GUE",
        "\ta\r\n\x0bb": " A B",
        "Weiß": "WEISS",
        "жук": "ЖУК",
    }
    check(text.folded, cases | {"a\xa0b": "A\xa0B", "\t": " ", " ": None, None: None})
    check(text.folded_lower, {" Le  GUÉ ": "le gue", "": None})


def test_title_case_splits_words_only_on_spaces(check):
    check(
        text.titled,
        {"ÉVAL-sur-Zé  bas": "Eval-sur-ze Bas", "l'ÎLE": "L'ile", " ": None},
    )
    check(text.capitalised, {" ÉLO-ZAN  ur": "Élo-zan  Ur", "a\tB": "A\tb", "": None})


def test_is_digits_accepts_only_ascii_digits(check):
    rejected = dict.fromkeys(["", "1 2", "1.0", "12\n", "-1", "١٢"], False)
    check(text.is_digits, {"007": True, None: None} | rejected)


def test_parses_all_four_date_formats(check):
    date_strings = ["2020-02-29", "29/02/2020", "29-02-2020", "2020/02/29"]
    check(dates.parsed_date, dict.fromkeys(date_strings, date(2020, 2, 29)))
    check(dates.date_layout, dict(zip(date_strings, dates.DATE_FORMATS)))
    check(dates.parsed_date, {"0001-01-01": date.min, "31/12/9999": date.max})


def test_invalid_dates_parse_to_null(check):
    out_of_range = [
        "2021-02-29",
        "31/04/2020",
        "2020-13-01",
        "2020-01-00",
        "0000-01-01",
    ]
    padded = [
        " 2020-01-01",
        "2020-01-01 ",
        "2020-01-01\n",
        "2020-01-01 10:00:00",
        "+2020-01-01",
    ]
    malformed = [
        "2020-1-01",
        "01/01/20",
        "2020-01/01",
        "01.01.2020",
        "2020",
        "٢٠٢٠-01-01",
        "",
    ]
    cases = dict.fromkeys([*out_of_range, *padded, *malformed, None])
    check(dates.parsed_date, cases)
    check(dates.date_layout, cases)


def test_date_formats_are_configurable(check):
    cases = {"12.31.2020": date(2020, 12, 31), "12x31x2020": None, "2020-12-31": None}
    check(lambda value: dates.parsed_date(value, ["MM.dd.yyyy"]), cases)
    with pytest.raises(ValueError, match="once each"):
        dates.parsed_date("value", ["dd/MM/yy"])


def test_dates_are_formatted_with_four_digit_years(check):
    check(dates.iso_text, {date(987, 6, 5): "0987-06-05", None: None}, "date")


def test_validity_end_date_is_inclusive(check):
    cases = {date(2025, 12, 31): False, date(2026, 1, 1): True, None: True}
    check(lambda end_date: dates.is_valid_on(end_date, date(2026, 1, 1)), cases, "date")


def test_age_increments_on_birthday(check):
    cases = {
        date(2000, 2, 28): 25,
        date(2000, 2, 29): 24,
        date(2025, 2, 28): 0,
        None: None,
    }
    check(
        lambda birth_date: dates.age_in_years(birth_date, date(2025, 2, 28)),
        cases,
        "date",
    )


def test_gender_codes(check):
    male = dict.fromkeys(["M", " h", "Homme", "male", "1"], "male")
    female = dict.fromkeys(["f", "FEMME ", "Female", "2"], "female")
    unknown = dict.fromkeys(["I", "9", "Masculin", "\tM", "", None], "unknown")
    check(codes.GENDER.decode, male | female | unknown)


def test_opposition_codes_decode_to_nullable_boolean(check):
    opposed = dict.fromkeys(["O", "oui", "True", "1", " Opposé", "opposée"], True)
    not_opposed = dict.fromkeys(["n", "NON", "false", "0"], False)
    check(
        codes.OPPOSITION.decode, opposed | not_opposed | dict.fromkeys(["?", "", None])
    )


def test_rule_evaluating_to_null_does_not_match(check):
    rules = {"large": col("value") > 9, "positive": col("value") > 0}
    first_matches = {10: "large", 1: "positive", None: "other"}
    check(lambda _: codes.first_matching_rule(rules, "other"), first_matches, "int")
    check(
        lambda _: codes.all_matching_rules(rules),
        {10: ["large", "positive"], None: []},
        "int",
    )


def test_parses_json_arrays(check):
    check(
        json_text.json_strings,
        {
            '["a","é b"]': ["a", "é b"],
            ' [ "a" , "b" ] ': ["a", "b"],
            '["a,b","\\"c\\u00e9"]': ["a,b", '"cé'],
            '[",",""]': [",", ""],
            '["",""]': ["", ""],
            '[1,true,null,["x"]]': ["1", "true", None, '["x"]'],
            "[]": [],
        },
    )


def test_invalid_json_arrays_parse_to_null(check):
    texts = [
        None,
        "",
        "a",
        '"a"',
        "1",
        "null",
        "{}",
        '["a"',
        '["a"] b',
        "['a']",
        '["a",]',
        "[NaN]",
    ]
    check(
        json_text.json_strings,
        dict.fromkeys([*texts, '["a"],"b":1', '["a"]]', '["a"]["b"]']),
    )


def test_json_omits_null_fields_but_keeps_null_elements(check):
    def serialise(column):
        inner = struct(column).alias("inner")
        return json_text.compact_json(
            struct(column, array(column).alias("list"), inner)
        )

    check(serialise, {None: '{"list":[null],"inner":{}}'})


def test_sort_key_matches_sort_order(spark):
    days = [None, date(1960, 1, 1), date(2020, 1, 1)]
    texts = [None, "", "1", "10", "9", "é", "\U0001f600"]
    rows = product([None, False, True], days, texts, [None, -1, 2], [None, "a", "B"])
    df = make_df(
        spark, rows, "flag boolean, day date, text string, number int, word string"
    )
    rules = [
        ranking.prefer("flag"),
        ranking.latest("day"),
        ranking.greatest_text("text"),
        ranking.greatest("number"),
        ranking.smallest("word"),
    ]
    sorted_rows = collect_tuples(df.orderBy(*ranking.sort_order(rules)))
    assert sorted_rows[0] == (True, date(2020, 1, 1), "\U0001f600", 2, "B")
    assert sorted_rows[-1] == (None,) * 5
    assert collect_tuples(df.orderBy(ranking.sort_key(rules))) == sorted_rows
