"""Jobs that enforce and report on patients' objections to research."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chartfold.layouts import ANSWERS
from chartfold.operators.joins import checkpoint_and_broadcast_if_small
from chartfold.plans.core.consolidation import PERSON_KEY, Consolidation
from chartfold.plans.identity.chains import chain_ends
from chartfold.plans.identity.duplicates import number_clusters
from chartfold.plans.research import anonymity, cohort, opposition
from chartfold.settings import SNAPSHOT_SETTINGS, Settings
from chartfold.sinks.tables import OverwriteTable, store_table
from chartfold.sources.delivered_files import parse_delivered_rows
from chartfold.sources.tables import read_table, read_extracts
from chartfold.workspace import checkpoint, new_folder_path, run_concurrently

log = logging.getLogger(__name__)


def opposition_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert each person's answers into validity periods giving their objection status by date."""
    return opposition.build_answer_periods(
        Consolidation.of_tables(spark, tables_dir).answers
    )


def monthly_opposition_counts(
    spark: SparkSession,
    tables_dir: str,
    first_month: date = date(2005, 1, 1),
    last_month: date = date(2025, 12, 1),
) -> DataFrame:
    """Count the patients who object and those who explicitly do not, as of each month end."""
    run = Consolidation.of_tables(spark, tables_dir)
    patient_periods_df = opposition.build_answer_periods(run.answers).join(
        run.patient_numbers, PERSON_KEY
    )
    return opposition.count_periods_by_month(
        patient_periods_df, first_month, last_month
    )


def objections_at_risk(
    spark: SparkSession, tables_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Find patients who would be exported even though they may have objected.

    The objection is filed under another record number, linked to theirs by a redirect chain or a
    matching identity, which single-hop resolution does not follow. Only the patient's own later
    answer clears a warning. A large `cluster_size` suggests a placeholder number, not one person.
    """
    run = Consolidation.of_tables(spark, tables_dir, settings).with_measured_redirects()
    link_dfs = run_concurrently(
        spark, [partial(chain_ends, run.redirects), partial(number_clusters, run)]
    )
    return opposition.find_missed_objections(run, *link_dfs)


def research_cohort_export(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    settings: Settings = SNAPSHOT_SETTINGS,
) -> DataFrame:
    """Write a pseudonymised table of all patients who have not objected to research."""
    path = f"{output_dir or new_folder_path(spark, 'research')}/cohort"
    return store_table(
        cohort.members(Consolidation.of_tables(spark, tables_dir, settings)), path
    )


def research_store_withdrawals(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    settings: Settings = SNAPSHOT_SETTINGS,
) -> DataFrame:
    """Apply the delivered answers to the stored cohort and return the withdrawals and admissions.

    The first run on an `output_dir` initialises the cohort from the four extracts. The `cohort`
    table is fully rewritten rather than overlaid, so withdrawn patients are physically deleted.
    All delivered answers are retained in `delivered_answers`, which contains record numbers and
    must not be shared with researchers. That table is written first, so neither an interrupted run
    nor a later delivery can lose an objection.
    """
    output_dir = output_dir or new_folder_path(spark, "research")
    extracts = read_extracts(spark, tables_dir)
    cohort_table = OverwriteTable(spark, output_dir, "cohort")
    run = Consolidation.of_extracts(extracts, settings)
    cohort_df = cohort_table.started_with(
        lambda: cohort.members(run.with_measured_redirects())
    )

    new_answers_df = parse_delivered_rows(
        read_table(spark, tables_dir, "extract_files"), [ANSWERS]
    )
    answers_table = OverwriteTable(spark, output_dir, "delivered_answers")
    existing_answers_df = answers_table.started_with(lambda: new_answers_df.limit(0))
    all_answers_df = answers_table.replace(
        existing_answers_df.unionByName(new_answers_df).distinct()
    )

    changes_df = checkpoint_and_broadcast_if_small(
        cohort.compute_cohort_changes(cohort_df, extracts, all_answers_df, settings)
    )
    cohort_table.replace(cohort.after_changes(cohort_df, changes_df))
    membership_changes_df = changes_df.filter(
        "change_kind IN ('withdrawn', 'admitted')"
    )
    return membership_changes_df.select("pseudonym", "change_kind", "collection_date")


def anonymise_research_cohort(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    settings: Settings = SNAPSHOT_SETTINGS,
    least_group: int = 5,
) -> DataFrame:
    """K-anonymise the cohort for external release, with a minimum group size of `least_group`.

    Writes the released rows without pseudonyms, sorted so that row order leaks no information, and
    the patient count per release level (a null level means suppressed). Returns all rows with
    their pseudonyms.
    """
    output_dir = output_dir or new_folder_path(spark, "release")
    cohort_df = checkpoint(
        cohort.members(Consolidation.of_tables(spark, tables_dir, settings))
    )
    anonymised_df = anonymity.anonymise_cohort(cohort_df, least_group)
    released_df = anonymised_df.dropna(subset="release_level").drop("pseudonym")
    store_table(
        released_df.sortWithinPartitions(*released_df.columns), f"{output_dir}/released"
    )
    report_df = store_table(
        anonymised_df.groupBy("release_level").count(), f"{output_dir}/report"
    )
    log.info("Patients by release level: %s", dict(report_df.collect()))
    return anonymised_df


def population_rollup(
    spark: SparkSession, tables_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Report living, active patient counts and objection rates by area, gender and age band."""
    return cohort.aggregate_population(
        Consolidation.of_tables(spark, tables_dir, settings)
    )
