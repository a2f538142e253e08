"""Incremental rebuild of documents for only the patients affected by new rows.

A batch mixes rows from all four extracts, so this module processes them stacked in one wide
table. This needs only one join and one shuffle for all extracts.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    any_value,
    bool_or,
    col,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
)

from chartfold.functions.ranking import Ranking, collect_sorted_list
from chartfold.functions.text import trimmed
from chartfold.layouts import ADDRESSES, ANSWERS, PATIENTS, REGISTER
from chartfold.operators.grouping import pick_first
from chartfold.operators.joins import SparseTable, checkpoint_and_broadcast_if_small
from chartfold.plans.core import answers, document, records, register, stays
from chartfold.plans.core.consolidation import PERSON_KEY
from chartfold.settings import Settings

CLEAN_ROW_SCHEMA = """
    ipp string, successor string, entered_on date,
    family_name string, usual_name string, given_names array<string>, birth_date date,
    gender string, deceased_date date, validity_end_date date,
    line string, postal_code string, city string, country string,
    period_start date, period_end date, address_use string,
    research_opposition boolean, collection_date date, extract_name string
"""


def _is_from_extract(extract: str) -> Column:
    return col("extract_name") == extract


def clean_stacked_rows(raw_rows: DataFrame) -> DataFrame:
    """Clean stacked rows in one pass, applying the rules of each row's extract."""
    modules = {
        REGISTER: register,
        PATIENTS: records,
        ADDRESSES: stays,
        ANSWERS: answers,
    }
    extract_structs = [
        when(_is_from_extract(extract), struct(*module.clean_fields())).alias(extract)
        for extract, module in modules.items()
    ]
    return (
        raw_rows.filter(~_is_from_extract(ADDRESSES) | stays.is_usable())
        .select(trimmed("ipp").alias("ipp"), *extract_structs, "extract_name")
        .select("ipp", *(f"{extract}.*" for extract in modules), "extract_name")
    )


@cache
def _combined_ranking() -> Ranking:
    """Combine the rankings of all extracts.

    Only the ranking of a row's own extract has an effect, as the other extracts' columns are null.
    """
    return (
        *register.deciding_entry(),
        *answers.answer_ranking(),
        *stays.entry_ranking(),
        *records.record_ranking(),
    )


def contenders(rows: DataFrame, owner: str = "ipp") -> DataFrame:
    """Deduplicate to the best record, answer, retirement and row per address for each `owner`.

    All rows of an IPP are reassigned between patients together, so a row outranked within its
    own IPP can never be selected later. This keeps even a catch-all IPP small.
    """
    candidates = rows.filter(~_is_from_extract(REGISTER) | isnotnull("successor"))
    return pick_first(
        candidates, [owner, "extract_name", *stays.LOCATION_FIELDS], _combined_ranking()
    )


def get_rebuild_scope(
    new_rows: DataFrame, lookup_retirements: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each `ipp` whose rows are needed to rebuild the documents affected by `new_rows`.

    An incoming IPP's rows belong, or previously belonged, to that IPP or one of its principals.
    Those are flagged `affected`; the rest of the scope is the IPPs ever retired into them.
    `lookup_retirements` must return all retirements, old and new, that match a DataFrame of
    `ipp` or `successor` keys.
    """
    incoming_ipps = checkpoint_and_broadcast_if_small(new_rows.select("ipp").distinct())
    affected_ipps = checkpoint_and_broadcast_if_small(
        lookup_retirements(incoming_ipps)
        .select("successor")
        .union(incoming_ipps)
        .distinct()
    )
    predecessors = lookup_retirements(affected_ipps)
    flagged_ipps = predecessors.select("ipp", lit(False).alias("affected")).union(
        affected_ipps.withColumn("affected", lit(True))
    )
    return checkpoint_and_broadcast_if_small(
        flagged_ipps.groupBy("ipp").agg(bool_or("affected").alias("affected"))
    )


@cache
def _person_aggregations() -> tuple[Column, ...]:
    single_value_cols = (*records.RECORD_FIELDS, "research_opposition", "affected")
    addresses = collect_sorted_list(
        document.address_element(), stays.newest_first(), _is_from_extract(ADDRESSES)
    )
    return (
        *(any_value(name, ignoreNulls=True).alias(name) for name in single_value_cols),
        when(count_if(_is_from_extract(ADDRESSES)) > 0, addresses).alias("address"),
        (count_if(_is_from_extract(PATIENTS)) > 0).alias("has_record"),
    )


def rebuild_documents(
    scope: DataFrame, rows: DataFrame, settings: Settings
) -> DataFrame:
    """Build the `patient` document of each affected `canonical_ipp`, or null if it has no record.

    `rows` must contain the full `contenders` output for every IPP in scope, and may also contain
    the full output for other IPPs. Duplicates are rare, so the rows are repartitioned by patient
    without deduplicating first.
    """
    redirects = SparseTable(
        register.redirects(rows.filter(_is_from_extract(REGISTER))), ["ipp"]
    )
    # Patient records with a null IPP still get a document, but answers with one match no patient.
    is_eligible = _is_from_extract(PATIENTS) | (
        ~_is_from_extract(REGISTER) & isnotnull("ipp")
    )
    resolved = register.with_canonical(rows.filter(is_eligible), redirects)
    affected_ipps = scope.filter("affected").withColumnRenamed("ipp", "canonical_ipp")
    marker_rows = affected_ipps.withColumn("extract_name", lit("scope"))
    partitioned = resolved.unionByName(
        marker_rows, allowMissingColumns=True
    ).repartition(*PERSON_KEY)
    return (
        contenders(partitioned, "canonical_ipp")
        .groupBy(*PERSON_KEY)
        .agg(*_person_aggregations())
        .filter("affected")
        .select(
            *PERSON_KEY,
            when(col("has_record"), document.patient(settings)).alias("patient"),
        )
    )
