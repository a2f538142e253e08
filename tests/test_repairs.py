"""Tests for proposed data repairs and warnings. All malformed values are synthetic."""

from datetime import date

from chartfold.plans.quality.jobs import recover_lost_dates, repair_record_numbers
from chartfold.plans.research.jobs import objections_at_risk
from tests.support import assert_same_rows, collect_tuples, write_tables


def test_ipp_is_repaired_only_if_exactly_one_registered_ipp_matches(spark, tmp_path):
    registered_ipps = ["0012", "34", "056", "0056", "78", "9.0"]
    address_ipps = [
        "12",
        "12",
        " 12.0",
        "34.0",
        "3 4",
        "\t34",
        "34",
        "56",
        "078",
        "9",
        None,
    ]
    input_dir = write_tables(
        tmp_path, identifiants_ipp=zip(registered_ipps), adresses=zip(address_ipps)
    )
    assert_same_rows(
        collect_tuples(repair_record_numbers(spark, input_dir)),
        [
            ("12", "0012", "lost_zeros", 2),
            ("12.0", "0012", "lost_zeros", 1),
            ("34.0", "34", "decimal_point", 1),
            ("3 4", "34", "white_space", 1),
            ("\t34", "34", "white_space", 1),
        ],
    )


def test_date_recovery_uses_least_invasive_repair(spark, tmp_path):
    repairs = {
        "\t2020-03-14 ": "padding",
        "14/03/2020 10:30": "time_of_day",
        " 2020-3-14T00:00:00": "single_digit",
        "14.3.2020": "other_layout",
        "20200314": "other_layout",
        "03/14/2020": "month_first",
    }
    unrecoverable = ["14/03/20", "2020", "31/04/2020", "hier"]
    responses = [
        ("1", "O", text) for text in [*repairs, *unrecoverable, "2020-03-14", " ", None]
    ]
    result_df = recover_lost_dates(
        spark, write_tables(tmp_path, opposition_recherche=responses)
    )
    assert_same_rows(
        collect_tuples(result_df.select("raw_text", "recovered_date", "repair")),
        [(text, date(2020, 3, 14), repair) for text, repair in repairs.items()]
        + [(text, None, "none") for text in unrecoverable],
    )


def test_objection_on_two_hop_ipp_chain_is_at_risk_unless_withdrawn(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        patients=[("3",), ("6",)],
        identifiants_ipp=[
            (old, "DEPRECIE", new) for old, new in ("12", "23", "45", "56")
        ],
        opposition_recherche=[
            ("1", "O", "2020-01-01"),
            ("4", "O", "2020-01-01"),
            ("6", "N", "2021-01-01"),
        ],
    )
    assert collect_tuples(objections_at_risk(spark, input_dir)) == [
        ("3", "2", date(2020, 1, 1), 3, "chain")
    ]
