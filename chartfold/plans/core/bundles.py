"""FHIR transaction bundles for submitting documents to an API in batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, format_string, lit

from chartfold.functions.ranking import collect_sorted_list, smallest
from chartfold.operators.sequences import with_sequence_columns
from chartfold.plans.core.consolidation import PERSON_KEY

_BUNDLE_TEMPLATE = '{"resourceType":"Bundle","type":"transaction","entry":[%s]}'
_ENTRY_TEMPLATE = '{"resource":%s,"request":{"method":"PUT","url":"Patient/%s"}}'


def has_fhir_id() -> Column:
    """Return whether `canonical_ipp` is a valid FHIR id for use in a URL. The result is never null."""
    return col("canonical_ipp").rlike(r"\A[A-Za-z0-9.-]{1,64}\z").eqNullSafe(True)


def build_bundles(
    documents: DataFrame, bundle_size: int, patient_ids: DataFrame | None = None
) -> DataFrame:
    """Batch documents into bundles of `bundle_size`, ordered by patient ID and numbered from 1.

    Only the IDs are ranked, using range partitioning. The documents are then joined to their
    bundle numbers. If `patient_ids` is given, the documents are read only once and need not be
    persisted.
    """
    ranking = [smallest("canonical_ipp")]
    patient_ids = documents if patient_ids is None else patient_ids
    single_group_ids = patient_ids.select(*PERSON_KEY, lit(True).alias("everyone"))
    bundle_assignments = with_sequence_columns(
        single_group_ids, ["everyone"], ranking
    ).selectExpr(*PERSON_KEY, f"(position - 1) DIV {bundle_size:d} + 1 AS bundle_no")
    entries = collect_sorted_list(
        format_string(_ENTRY_TEMPLATE, "patient_json", "canonical_ipp"), ranking
    )
    return (
        documents.join(bundle_assignments, PERSON_KEY)
        .repartition("bundle_no")
        .groupBy("bundle_no")
        .agg(
            count("*").cast("int").alias("entry_count"),
            F.min("canonical_ipp").alias("first_ipp"),
            F.max("canonical_ipp").alias("last_ipp"),
            format_string(_BUNDLE_TEMPLATE, array_join(entries, ",")).alias(
                "bundle_json"
            ),
        )
    )
