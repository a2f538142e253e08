"""Jobs that profile the extracts, report data loss and validate output documents."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, size

from chartfold.plans.core.consolidation import Consolidation
from chartfold.plans.quality import conformance, faults, profiles, repairs, sketches
from chartfold.settings import SNAPSHOT_SETTINGS, Settings
from chartfold.sinks.publication import JSON_LINES, write_json_lines
from chartfold.sinks.tables import write_with_quarantine, store_table
from chartfold.sources.tables import read_table, read_extracts
from chartfold.workspace import checkpoint, new_folder_path, run_concurrently


def normalise_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the normalised forms of each family name, city and country spelling."""
    return profiles.profile_spellings(read_extracts(spark, tables_dir))


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the parsed date for each date string, including strings that fail to parse."""
    return profiles.profile_date_strings(read_extracts(spark, tables_dir))


def column_quality_report(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write null, blank, padded, distinct and unparseable value counts for every extract column."""
    path = f"{output_dir or new_folder_path(spark, 'quality')}/column_quality"
    return store_table(
        profiles.profile_columns(spark, read_extracts(spark, tables_dir)), path
    )


def code_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the mapped value of each code in use, to detect codes missing from the code lists."""
    return profiles.profile_code_usage(read_extracts(spark, tables_dir))


def repeated_keys_report(
    spark: SparkSession, tables_dir: str, top_n: int = 20
) -> DataFrame:
    """Report each extract's most repeated record numbers, to detect placeholders and duplicate loads."""
    return profiles.find_top_repeated_keys(read_extracts(spark, tables_dir), top_n)


def run_row_counts(
    spark: SparkSession, tables_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Count a run's input rows, the rows at each stage and the output documents."""
    extracts = read_extracts(spark, tables_dir)
    return profiles.count_rows_by_stage(
        extracts, Consolidation.of_extracts(extracts, settings)
    )


def quarantine_lost_values(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split each extract into valid rows and quarantined rows that would lose data.

    Returns one row per fault, with the invalid value and the reason.
    """
    output_dir = output_dir or new_folder_path(spark, "screened")

    def quarantine_invalid_rows(table: str, df: DataFrame) -> DataFrame:
        checked_df = faults.with_faults(table, df)
        _, quarantined_df = write_with_quarantine(
            checked_df, size("faults") > 0, f"{output_dir}/{table}"
        )
        return quarantined_df

    quarantined_extracts = (
        read_extracts(spark, tables_dir).map(quarantine_invalid_rows).opened(spark)
    )
    return quarantined_extracts.union_of(faults.listed_faults)


def orphan_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find record numbers whose data appears in no document, and the objections lost as a result."""
    extracts = read_extracts(spark, tables_dir)
    return faults.find_orphans(
        extracts, Consolidation.of_extracts(extracts, SNAPSHOT_SETTINGS)
    )


def repair_record_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Propose registered matches for record numbers with missing leading zeros or stray characters."""
    return repairs.propose_number_repairs(read_extracts(spark, tables_dir))


def recover_lost_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Propose a date for each string that fails to parse only because of padding or format."""
    return repairs.propose_date_repairs(
        profiles.profile_date_strings(read_extracts(spark, tables_dir))
    )


def validate_patient_documents(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    settings: Settings = SNAPSHOT_SETTINGS,
) -> DataFrame:
    """Publish valid documents and quarantine those with empty elements or impossible dates.

    Returns one row per issue in the quarantined documents.
    """
    output_dir = output_dir or new_folder_path(spark, "validated")
    documents_df = Consolidation.of_tables(spark, tables_dir, settings).documents
    checked_df = checkpoint(
        faults.with_issues(documents_df, settings.run_date).drop("patient")
    )
    is_valid = size("issues") == 0
    _, quarantined_df = run_concurrently(
        spark,
        [
            partial(
                write_json_lines,
                checked_df.filter(is_valid),
                f"{output_dir}/{JSON_LINES}",
            ),
            partial(
                store_table, checked_df.filter(~is_valid), f"{output_dir}/quarantine"
            ),
        ],
    )
    return quarantined_df.select("canonical_ipp", explode("issues").alias("issue"))


def validate_fhir_conformance(
    spark: SparkSession, tables_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Validate published and partner documents against FHIR R4, returning one row per violation.

    `origin` is `published` or the partner; `document` is the canonical record number or line ID.
    """
    published_df = Consolidation.of_tables(
        spark, tables_dir, settings
    ).documents.select(lit("published"), "canonical_ipp", "patient_json")
    partner_df = read_table(spark, tables_dir, "partner_documents").select(
        "partner", col("line_id").cast("string"), "json_text"
    )
    documents_df = published_df.union(partner_df).toDF(
        "origin", "document", "json_text"
    )
    return conformance.find_violations(conformance.prefilter_documents(documents_df))


def approx_distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each extract column's distinct count, for loads too large to profile exactly."""
    return sketches.estimate_distinct_counts(spark, read_extracts(spark, tables_dir))


def approx_frequent_values(
    spark: SparkSession, tables_dir: str, min_share: float = 0.004
) -> DataFrame:
    """Find record numbers, postal codes, names and birth dates frequent enough to be placeholders."""
    return sketches.estimate_frequent_values(
        read_extracts(spark, tables_dir), min_share
    )


def approx_patients_by_area(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    settings: Settings = SNAPSHOT_SETTINGS,
) -> DataFrame:
    """Estimate distinct persons by area and move-in year, with totals that count each person once.

    The sketches are stored so that other totals can be computed without rereading the addresses.
    """
    path = f"{output_dir or new_folder_path(spark, 'sketches')}/residents_by_area"
    stays_df = Consolidation.of_tables(spark, tables_dir).stays
    sketches_df = store_table(
        sketches.build_resident_sketches(stays_df, settings.home_country), path
    )
    return sketches.estimate_resident_totals(sketches_df)


def approx_feed_delay_quantiles(
    spark: SparkSession, tables_dir: str, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate message delay percentiles per site, to set how long a run waits for late data."""
    return sketches.estimate_delay_quantiles(
        read_table(spark, tables_dir, "patient_updates"), percentiles
    )
