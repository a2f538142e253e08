"""Proposed repairs for malformed record numbers and dates that consolidation cannot use.

No documents are modified: the proposals are meant for the source systems.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    endswith,
    isnotnull,
    isnull,
    lit,
    ltrim,
    regexp_replace,
    when,
)

from chartfold.functions.codes import first_matching_rule
from chartfold.functions.dates import parsed_date
from chartfold.functions.text import trimmed
from chartfold.layouts import REGISTER
from chartfold.operators.joins import lookup
from chartfold.sources.extracts import Extracts

# Formats that the source systems should not use, but that are unambiguous for this data.
_FALLBACK_DATE_FORMATS = ("dd.MM.yyyy", "yyyy.MM.dd", "yyyyMMdd")


def _strip_stray_characters(column_name: str) -> Column:
    """Remove whitespace and any spreadsheet-added `.0` suffix from a record number."""
    return regexp_replace(column_name, r"[\s\xA0]|\.0\z", "")


def propose_number_repairs(extracts: Extracts) -> DataFrame:
    """Return each unregistered `ipp` that is a malformed version of exactly one registered number."""
    numbers_df = (
        extracts.stacked()
        .groupBy(trimmed("ipp").alias("ipp"))
        .agg(
            count("*").alias("row_count"),
            bool_or(col("extract_name") == REGISTER).alias("registered"),
        )
        .withColumn("tidied", _strip_stray_characters("ipp"))
        .withColumn("core", ltrim("tidied", lit("0")))
    )
    registered_df = (
        numbers_df.filter("registered AND ipp = tidied AND core <> ''")
        .groupBy("core")
        .agg(when(count("*") == 1, F.min("ipp")).alias("proposed_ipp"))
    )
    corruption_rules = {
        "lost_zeros": col("tidied") != col("proposed_ipp"),
        "decimal_point": col("ipp").endswith(".0"),
    }
    return (
        lookup(numbers_df.filter("NOT registered"), registered_df, ["core"], "inner")
        .filter(endswith("proposed_ipp", "tidied"))
        .withColumn(
            "damage", first_matching_rule(corruption_rules, default="white_space")
        )
        .select("ipp", "proposed_ipp", "damage", "row_count")
    )


def propose_date_repairs(date_profile_df: DataFrame) -> DataFrame:
    """Return each unparseable date string with the least invasive `repair` that works, or `none`.

    A missing century, month or day is never inferred.
    """
    unpadded = regexp_replace("raw_text", r"\A\s+|\s+\z", "")
    date_only = regexp_replace(unpadded, r"[ T][0-9]{2}(:[0-9]{2}){1,2}\z", "")
    zero_padded = regexp_replace(date_only, "(?<![0-9])[0-9](?![0-9])", "0$0")
    parse_attempts = {
        "padding": parsed_date(unpadded),
        "time_of_day": parsed_date(date_only),
        "single_digit": parsed_date(zero_padded),
        "other_layout": parsed_date(zero_padded, _FALLBACK_DATE_FORMATS),
        "month_first": parsed_date(zero_padded, ["MM/dd/yyyy"]),
    }
    unparsed_df = date_profile_df.filter(
        trimmed("raw_text").isNotNull() & isnull("parsed_date")
    )
    return unparsed_df.withColumns(parse_attempts).select(
        "column_name",
        "raw_text",
        coalesce(*parse_attempts).alias("recovered_date"),
        first_matching_rule(
            {name: isnotnull(name) for name in parse_attempts}, default="none"
        ).alias("repair"),
        "row_count",
    )
