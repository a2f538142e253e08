"""Survivorship across a patient's records: conflict detection, golden records and auditing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    exists,
    greatest,
    isnotnull,
    min_by,
    struct,
    when,
)

from chartfold.functions.codes import (
    GENDER,
    first_matching_rule,
    nullify_unknown_gender,
)
from chartfold.functions.ranking import first_by, sort_key
from chartfold.operators.joins import lookup, checkpoint_and_broadcast_if_small
from chartfold.operators.sequences import with_sequence_columns
from chartfold.plans.core.consolidation import PERSON_KEY
from chartfold.plans.core.records import record_ranking, survivorship_rules
from chartfold.workspace import checkpoint


def find_conflicts(records: DataFrame) -> DataFrame:
    """Return the patients whose records disagree on family name, birth date, gender or death date.

    Distinct aggregations multiply the rows, so they run only on the few patients with conflicts.
    Those patients are found first by checking whether a field's minimum and maximum differ.
    """
    attributes = {
        "family_names": col("family_name"),
        "birth_dates": col("birth_date"),
        "genders": nullify_unknown_gender("gender"),
        "death_dates": col("deceased_date"),
    }
    keyed_records = records.dropna(subset=PERSON_KEY)
    attribute_values = checkpoint(
        keyed_records.withColumns(attributes).select(*PERSON_KEY, "ipp", *attributes)
    )
    has_conflict = greatest(*(F.min(name) != F.max(name) for name in attributes))
    conflict_keys = (
        attribute_values.groupBy(*PERSON_KEY)
        .agg(has_conflict.alias("disagree"))
        .filter("disagree")
    )
    return (
        lookup(
            attribute_values,
            checkpoint_and_broadcast_if_small(conflict_keys),
            PERSON_KEY,
            "left_semi",
        )
        .groupBy(*PERSON_KEY)
        .agg(
            count("*").alias("record_count"),
            count_distinct("ipp").alias("number_count"),
            *(count_distinct(name).alias(name) for name in attributes),
        )
    )


def _mergeable_fields() -> dict[str, Column]:
    """Return the fields that can be filled from other records, with missing values as null."""
    return {
        "family_name": col("family_name"),
        "usual_name": col("usual_name"),
        "given_names": when(exists("given_names", isnotnull), col("given_names")),
        "birth_date": col("birth_date"),
        "gender": nullify_unknown_gender("gender"),
        "deceased_date": col("deceased_date"),
    }


def build_golden_records(records: DataFrame) -> DataFrame:
    """Build one row per patient, taking each field from the highest-ranked record that has it."""
    fields = _mergeable_fields()
    candidates = records.dropna(subset=PERSON_KEY).select(
        *PERSON_KEY,
        sort_key(record_ranking()).alias("place"),
        *(value.alias(name) for name, value in fields.items()),
    )
    non_null_count = sum(isnotnull(name).cast("int") for name in fields)
    return (
        candidates.groupBy(*PERSON_KEY)
        .agg(
            *(
                min_by(name, when(isnotnull(name), col("place"))).alias(name)
                for name in fields
            ),
            min_by(non_null_count, "place").alias("own_fields"),
        )
        .select(
            *PERSON_KEY,
            *fields,
            (non_null_count - col("own_fields")).alias("filled_fields"),
        )
        .fillna({"gender": GENDER.default})
    )


def explain_survivorship(records: DataFrame) -> DataFrame:
    """Rank the distinct records of each patient who has more than one.

    `lost_on` names the rule that eliminated each non-surviving record.
    """
    rules = survivorship_rules()
    rule_values = struct(*(rule.value.alias(name) for name, rule in rules.items()))
    candidates = checkpoint(
        records.dropna(subset=PERSON_KEY)
        .groupBy(*records.columns)
        .agg(count("*").alias("copies"))
    )
    survivors = (
        candidates.groupBy(*PERSON_KEY)
        .agg(
            count("*").alias("entrants"),
            first_by(rule_values, record_ranking()).alias("winner"),
        )
        .filter("entrants > 1")
    )
    ranked = with_sequence_columns(
        lookup(candidates, survivors, PERSON_KEY, "inner"), PERSON_KEY, record_ranking()
    )
    differences = {
        name: rule.value != col("winner")[name] for name, rule in rules.items()
    }
    return ranked.select(
        *PERSON_KEY,
        col("position").cast("int").alias("record_rank"),
        "ipp",
        "copies",
        when(col("position") > 1, first_matching_rule(differences, "tie_break")).alias(
            "lost_on"
        ),
    )
