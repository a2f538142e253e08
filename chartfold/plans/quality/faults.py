"""Detect data that consolidation would silently drop, and issues in its output documents."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    exists,
    inline,
    isnull,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from chartfold.functions.codes import OPPOSITION, all_matching_rules
from chartfold.functions.dates import parsed_date
from chartfold.functions.json_text import json_strings
from chartfold.functions.ranking import first_by
from chartfold.functions.text import is_digits, trimmed
from chartfold.layouts import ADDRESSES, ANSWERS, PATIENTS, REGISTER, date_columns
from chartfold.plans.core.answers import answer_ranking
from chartfold.plans.core.consolidation import PERSON_KEY, Consolidation
from chartfold.plans.core.document import find_entry
from chartfold.plans.core.register import with_canonical
from chartfold.sources.extracts import Extracts


def _build_checks(table: str) -> list[tuple[str, str, Column]]:
    """Return the table's row-level checks as (column, reason, failure condition) tuples."""

    def check_missing(column: str, reason: str) -> tuple[str, str, Column]:
        return column, reason, trimmed(column).isNull()

    def check_invalid(
        column: str, reason: str, is_invalid: Column
    ) -> tuple[str, str, Column]:
        return column, reason, trimmed(column).isNotNull() & is_invalid

    checks = [check_missing("ipp", "no_number")]
    if table == PATIENTS:
        checks.append(
            check_invalid(
                "prenoms", "bad_given_names", json_strings("prenoms").isNull()
            )
        )
    if table == ADDRESSES:
        checks.append(
            check_invalid("ipp", "number_not_digits", ~is_digits(trimmed("ipp")))
        )
        checks.append(check_missing("ligne_adresse", "no_line"))
    if table == ANSWERS:
        is_unrecognised = OPPOSITION.decode("opposition").isNull()
        checks.append(check_invalid("opposition", "unclear_answer", is_unrecognised))
    date_cols = date_columns(table)
    return checks + [
        check_invalid(name, "bad_date", parsed_date(name).isNull())
        for name in date_cols
    ]


def with_faults(table: str, raw_df: DataFrame) -> DataFrame:
    """Add a `faults` array to a raw extract: each failed check's column, raw text and reason."""
    faults = [
        when(
            condition,
            struct(
                lit(column).alias("column_name"),
                col(column).alias("raw_text"),
                lit(reason).alias("reason"),
            ),
        )
        for column, reason, condition in _build_checks(table)
    ]
    return raw_df.withColumn("faults", array_compact(array(*faults)))


def listed_faults(table: str, checked: DataFrame) -> DataFrame:
    """Explode the output of `with_faults` to one row per failed check."""
    return checked.select(
        lit(table).alias("table_name"), trimmed("ipp").alias("ipp"), inline("faults")
    )


def find_orphans(raw: Extracts, run: Consolidation) -> DataFrame:
    """Return the canonical IPPs that have `raw` rows, valid or not, but no identity record."""

    def count_rows_per_person(table: str, count_col: str) -> DataFrame:
        ipps = with_canonical(
            raw[table].select(trimmed("ipp").alias("ipp")), run.redirects
        )
        return ipps.groupBy(*PERSON_KEY).agg(count("*").alias(count_col))

    answer_stats = run.answers.groupBy(*PERSON_KEY).agg(
        count("*").alias("answer_rows"),
        first_by("research_opposition", answer_ranking()).alias("lost_objection"),
    )
    return (
        count_rows_per_person(REGISTER, "register_rows")
        .unionByName(
            count_rows_per_person(ADDRESSES, "address_rows"), allowMissingColumns=True
        )
        .unionByName(answer_stats, allowMissingColumns=True)
        .dropna(subset=PERSON_KEY)
        .join(run.patient_numbers, PERSON_KEY, "anti")
        .groupBy(*PERSON_KEY)
        .agg(
            *(
                zeroifnull(F.sum(count_col)).alias(count_col)
                for count_col in ("register_rows", "address_rows", "answer_rows")
            ),
            F.max("lost_objection").eqNullSafe(True).alias("lost_objection"),
        )
    )


def with_issues(documents: DataFrame, run_date: date) -> DataFrame:
    """Add an array of the `issues` that should block each document from being published.

    Dates are compared as ISO strings, which sort chronologically.
    """
    official_name = find_entry("patient.name", "use", "official")
    given_names = official_name["given"]
    birth_date = col("patient.birthDate")
    periods = col("patient.address.period")
    issues = {
        "no_id": isnull("patient.id"),
        "no_family_name": official_name["family"].isNull(),
        "empty_given": (size(given_names) == 0) | exists(given_names, isnull),
        "future_birth": birth_date > run_date.isoformat(),
        "death_before_birth": col("patient.deceasedDateTime") < birth_date,
        "empty_period": exists(
            periods, lambda p: p["start"].isNull() & p["end"].isNull()
        ),
        "reversed_period": exists(periods, lambda p: p["end"] < p["start"]),
    }
    return documents.withColumn("issues", all_matching_rules(issues))
