"""Cleaning, survivorship ranking and match keys for patient identity records."""

from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, isnotnull, isnull, transform

from chartfold.functions.codes import GENDER
from chartfold.functions.dates import parsed_date
from chartfold.functions.json_text import compact_json, json_strings
from chartfold.functions.ranking import (
    Ranking,
    SortRule,
    greatest_text,
    prefer,
    smallest,
)
from chartfold.functions.text import capitalised, folded, trimmed

RECORD_FIELDS = (
    "family_name",
    "usual_name",
    "given_names",
    "birth_date",
    "gender",
    "deceased_date",
    "validity_end_date",
)

# Records that match on these three columns are treated as the same identity.
MATCH_KEY = ("family_name", "first_given", "birth_date")


@cache
def clean_fields() -> tuple[Column, ...]:
    """Return the `RECORD_FIELDS` expressions for a raw patient row."""
    return (
        folded("nom_naissance").alias("family_name"),
        folded("nom_usuel").alias("usual_name"),
        transform(json_strings("prenoms"), capitalised).alias("given_names"),
        parsed_date("date_naissance").alias("birth_date"),
        GENDER.decode("sexe").alias("gender"),
        parsed_date("date_deces").alias("deceased_date"),
        parsed_date("date_fin_validite").alias("validity_end_date"),
    )


def clean_records(rows: DataFrame, *keep: Column | str) -> DataFrame:
    """Clean raw patient rows, returning the trimmed `ipp`, the `keep` columns and `RECORD_FIELDS`."""
    return rows.select(trimmed("ipp").alias("ipp"), *keep, *clean_fields())


def survivorship_rules() -> dict[str, SortRule]:
    """Return the rules for choosing the best record, keyed by name, highest priority first."""
    return {
        "validity_end": prefer(isnull("validity_end_date")),
        "birth_date": prefer(isnotnull("birth_date")),
        "family_name": prefer(isnotnull("family_name")),
        "ipp": greatest_text("ipp"),
    }


@cache
def record_ranking() -> Ranking:
    """Rank by the survivorship rules, then by every field, so that only identical records tie."""
    tie_breakers = [smallest(name) for name in RECORD_FIELDS if name != "given_names"]
    return (
        *survivorship_rules().values(),
        *tie_breakers,
        smallest(compact_json("given_names")),
    )


def first_given() -> Column:
    """Return a cleaned record's first given name, with case and accents normalised."""
    return folded(get("given_names", 0))


def has_match_key(unknown_birth_date: date) -> Column:
    """Return whether all `MATCH_KEY` columns are non-null and the birth date is not the placeholder."""
    has_known_birth_date = col("birth_date") != unknown_birth_date
    return isnotnull("family_name") & has_known_birth_date & isnotnull("first_given")


def with_match_key(records: DataFrame, unknown_birth_date: date) -> DataFrame:
    """Add `first_given` to cleaned records and keep only those with a complete match key."""
    return records.withColumn("first_given", first_given()).filter(
        has_match_key(unknown_birth_date)
    )
