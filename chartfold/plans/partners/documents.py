"""Parse partner documents and link them to our patients."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from chartfold.functions.codes import first_matching_rule
from chartfold.functions.dates import parsed_date
from chartfold.functions.json_text import parse_json_object
from chartfold.functions.text import folded, trimmed
from chartfold.layouts import DOCUMENT_SCHEMA
from chartfold.operators.columns import with_columns_evaluated_once
from chartfold.operators.joins import lookup
from chartfold.plans.core.consolidation import PERSON_KEY, Consolidation
from chartfold.plans.core.document import find_entry
from chartfold.plans.core.records import MATCH_KEY
from chartfold.plans.core.register import with_canonical


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each line's `status`, and its parsed `document` if the status is `ok`."""
    parsed = with_columns_evaluated_once(
        lines, document=parse_json_object("json_text", DOCUMENT_SCHEMA)
    )
    status = first_matching_rule(
        {
            "unreadable": isnull("document"),
            "not_patient": ~col("document.resourceType").eqNullSafe("Patient"),
            "no_id": isnull("document.id"),
        },
        default="ok",
    )
    return parsed.withColumns(
        {"document": when(status == "ok", col("document")), "status": status}
    )


def with_identity(parsed: DataFrame, identifier_system: str) -> DataFrame:
    """Add each document's patient identity fields as columns, without normalising them."""
    official_name = find_entry("document.name", "use", "official")
    return parsed.withColumns(
        {
            "doc_id": col("document.id"),
            "ipp": find_entry("document.identifier", "system", identifier_system)[
                "value"
            ],
            "family": official_name["family"],
            "first_given": get(official_name["given"], 0),
            "birth_text": col("document.birthDate"),
        }
    )


def link_documents(parsed: DataFrame, run: Consolidation, *fields: str) -> DataFrame:
    """Link the latest version of each valid document to a patient, keeping the given `fields`.

    An IPP that resolves to a patient takes precedence (`identifier`). Failing that, the match key
    must identify exactly one patient (`traits`); otherwise the link is `ambiguous` or `none`.
    """
    version = struct(
        "received_at",
        "line_id",
        trimmed("ipp").alias("ipp"),
        folded("family").alias("family_name"),
        folded("first_given").alias("first_given"),
        parsed_date("birth_text").alias("birth_date"),
        *(col("document")[field].alias(field) for field in fields),
    )
    latest_versions = (
        with_identity(parsed.filter("status = 'ok'"), run.settings.identifier_system)
        .groupBy("partner", "doc_id")
        .agg(F.max(version).alias("version"))
        .select("partner", "doc_id", "version.*")
    )
    ipp_lookup = run.patient_numbers.withColumn("by_number", col("canonical_ipp"))
    match_key_lookup = run.keyed_patients.groupBy(*MATCH_KEY).agg(
        count("*").alias("namesakes"), F.min("canonical_ipp").alias("by_traits")
    )
    resolved = with_canonical(latest_versions, run.redirects)
    matched = lookup(
        lookup(resolved, ipp_lookup, PERSON_KEY), match_key_lookup, MATCH_KEY
    )
    is_unique_match = col("namesakes") == 1
    link_rules = {
        "identifier": isnotnull("by_number"),
        "traits": is_unique_match,
        "ambiguous": col("namesakes") > 1,
    }
    return matched.select(
        "partner",
        "doc_id",
        "line_id",
        first_matching_rule(link_rules, default="none").alias("link_kind"),
        coalesce("by_number", when(is_unique_match, col("by_traits"))).alias(
            "canonical_ipp"
        ),
        *fields,
    )


def get_reported_addresses(parsed: DataFrame, run: Consolidation) -> DataFrame:
    """Return the addresses partners report for linked patients, flagging those already known."""
    address_key = [*PERSON_KEY, "line", "postal_code"]
    reported = (
        link_documents(parsed, run, "address")
        .select("partner", *PERSON_KEY, inline("address"))
        .select(
            "partner",
            *PERSON_KEY,
            folded(get("line", 0)).alias("line"),
            trimmed("postalCode").alias("postal_code"),
            parsed_date("period.start").alias("start"),
        )
        .dropna(subset=[*PERSON_KEY, "line"])
        .groupBy(*address_key)
        .agg(
            count_distinct("partner").alias("partner_count"),
            F.max("start").alias("latest_start"),
        )
    )
    known = run.stays.withColumn("line", folded("line")).select(*address_key).distinct()
    return lookup(
        reported, known.withColumn("already_known", lit(True)), address_key
    ).fillna({"already_known": False})
