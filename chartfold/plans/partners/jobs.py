"""Jobs that process the JSON Lines sent by partner hospitals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, when, zeroifnull

from chartfold.plans.core.consolidation import Consolidation
from chartfold.plans.partners.documents import (
    link_documents,
    parse_lines,
    get_reported_addresses,
    with_identity,
)
from chartfold.settings import SNAPSHOT_SETTINGS, Settings
from chartfold.sinks.tables import write_with_quarantine
from chartfold.sources.tables import read_table
from chartfold.workspace import new_folder_path


def _read_parsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_lines(read_table(spark, tables_dir, "partner_documents"))


def read_partner_documents(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    settings: Settings = SNAPSHOT_SETTINGS,
) -> DataFrame:
    """Load valid partner documents into a nested table and quarantine invalid lines.

    Returns each line's status and, for valid lines, the raw values of the main fields.
    """
    path = f"{output_dir or new_folder_path(spark, 'partners')}/partner_documents"
    is_invalid = col("status") != "ok"
    lines = _read_parsed_lines(spark, tables_dir).withColumn(
        "json_text", when(is_invalid, col("json_text"))
    )
    accepted, quarantined = write_with_quarantine(lines, is_invalid, path)
    address_count = when(~is_invalid, zeroifnull(array_size("document.address")))
    return with_identity(
        accepted.unionByName(quarantined), settings.identifier_system
    ).select(
        "line_id",
        "partner",
        "status",
        "doc_id",
        "ipp",
        "family",
        "first_given",
        "document.gender",
        "birth_text",
        "document.active",
        address_count.alias("address_count"),
    )


def link_partner_documents(
    spark: SparkSession, tables_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Link each partner document to a patient by IPP, falling back to name and birth date."""
    run = Consolidation.of_tables(spark, tables_dir, settings)
    return link_documents(_read_parsed_lines(spark, tables_dir), run)


def reconcile_partner_addresses(
    spark: SparkSession, tables_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """List the addresses partners report for our patients, flagging those already known."""
    run = Consolidation.of_tables(spark, tables_dir, settings)
    return get_reported_addresses(_read_parsed_lines(spark, tables_dir), run)
