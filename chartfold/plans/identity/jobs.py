"""Identity resolution jobs that determine which IPPs belong to the same patient."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_contains, count_distinct

from chartfold.operators.joins import SparseTable
from chartfold.plans.core.consolidation import PERSON_KEY, Consolidation
from chartfold.plans.identity import (
    chains,
    duplicates,
    retention,
    survivorship,
    verdicts,
)
from chartfold.settings import SNAPSHOT_SETTINGS, Settings
from chartfold.sinks.publication import Publication
from chartfold.sinks.tables import store_table
from chartfold.sources.tables import read_table, read_extracts
from chartfold.workspace import checkpoint, new_folder_path


def identifier_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the registered IPPs whose entries are incomplete, contradictory or chained."""
    return chains.register_issues(
        Consolidation.of_tables(spark, tables_dir).register_entries
    )


def resolve_identifier_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve each registered IPP through its full retirement chain, and flag cycles."""
    return chains.all_chain_ends(Consolidation.of_tables(spark, tables_dir))


def consolidate_with_chains(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    settings: Settings = SNAPSHOT_SETTINGS,
) -> DataFrame:
    """Publish the documents with retirement chains fully resolved, and report any cycles.

    Returns each document with the count of distinct IPPs among its source records.
    """
    output_dir = output_dir or new_folder_path(spark, "published")
    single_hop = Consolidation.of_tables(spark, tables_dir, settings)
    chain_roots = chains.chain_ends(single_hop.redirects)
    cycles = chain_roots.filter("outcome = 'on_cycle'").select("ipp", "root_ipp")
    store_table(cycles, f"{output_dir}/cycles")

    consolidation = chains.following_chains(
        single_hop, chain_roots
    ).with_measured_redirects()
    publication = Publication(spark, output_dir, settings.sample_size)
    publication.publish(lambda: consolidation.documents)
    ipp_counts = consolidation.records.groupBy(*PERSON_KEY).agg(
        count_distinct("ipp").alias("number_count")
    )
    documents = publication.documents().drop("patient")
    non_default_counts = SparseTable(ipp_counts.filter("number_count <> 1"), PERSON_KEY)
    return non_default_counts.lookup(documents).fillna({"number_count": 1})


def patient_identifier_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each patient's retired IPPs, for systems that still use them as keys."""
    return chains.former_numbers(Consolidation.of_tables(spark, tables_dir))


def identity_clusters(
    spark: SparkSession, tables_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Cluster the IPPs linked by retirements or exact identity matches, for clerical review."""
    return duplicates.number_clusters(
        Consolidation.of_tables(spark, tables_dir, settings)
    )


def duplicate_patient_groups(
    spark: SparkSession, tables_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Find the patients who share family name, first given name and birth date."""
    patients = Consolidation.of_tables(spark, tables_dir, settings).keyed_patients
    return duplicates.equal_identities(patients)


def fuzzy_duplicate_pairs(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = SNAPSHOT_SETTINGS,
    max_edits: int = 2,
) -> DataFrame:
    """Find all patient pairs with the same birth date and names within `max_edits` edits."""
    patients = Consolidation.of_tables(spark, tables_dir, settings).keyed_patients
    return duplicates.close_names(patients, max_edits)


def approx_similar_patients(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = SNAPSHOT_SETTINGS,
    threshold: float = 0.8,
) -> DataFrame:
    """Find pairs of near-duplicate identities, including those with a typo in the birth date."""
    consolidation = Consolidation.of_tables(
        spark, tables_dir, settings
    ).with_measured_redirects()
    return duplicates.similar_identities(consolidation.keyed_patients, threshold)


def record_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag patients with conflicting records, which may indicate an incorrect merge."""
    return survivorship.find_conflicts(
        Consolidation.of_tables(spark, tables_dir).records
    )


def golden_record_by_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill the missing fields of each patient's best record from their other records."""
    return survivorship.build_golden_records(
        Consolidation.of_tables(spark, tables_dir).records
    )


def survivorship_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report which of a patient's records survived and the rule that eliminated each other one."""
    return survivorship.explain_survivorship(
        Consolidation.of_tables(spark, tables_dir).records
    )


def apply_review_verdicts(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    settings: Settings = SNAPSHOT_SETTINGS,
) -> DataFrame:
    """Convert clerical review verdicts on duplicates into retirements, unless they conflict.

    Stores the new register rows, and the verdicts of groups held for further review.
    Verdicts involving the catch-all IPP are ignored.
    """
    output_dir = output_dir or new_folder_path(spark, "verdicts")
    single_hop = Consolidation.of_tables(spark, tables_dir, settings)
    consolidation = chains.following_chains(
        single_hop, chains.chain_ends(single_hop.redirects)
    )
    reviewed_pairs = read_table(spark, tables_dir, "reviewed_pairs")
    resolved_pairs = verdicts.resolved_verdicts(reviewed_pairs, consolidation.redirects)
    has_catch_all_ipp = array_contains(
        array("root_a", "root_b"), settings.catch_all_number
    )
    valid_pairs = checkpoint(resolved_pairs.filter(~has_catch_all_ipp))
    decisions = checkpoint(verdicts.decisions(valid_pairs, consolidation))
    store_table(
        verdicts.new_entries(decisions, settings), f"{output_dir}/new_register_rows"
    )
    store_table(
        verdicts.held_verdicts(decisions, valid_pairs), f"{output_dir}/held_groups"
    )
    return decisions


def purge_expired_patients(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    settings: Settings = SNAPSHOT_SETTINGS,
    cutoff: date = date(2016, 1, 1),
) -> DataFrame:
    """Delete patients last active before the cutoff from the stored extracts and documents.

    The first run on an `output_dir` initializes the store. Returns the cumulative deletion log.
    """
    store_dir = output_dir or new_folder_path(spark, "retained")
    return retention.purge(
        spark, store_dir, read_extracts(spark, tables_dir), settings, cutoff
    )
