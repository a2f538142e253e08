"""Job entry points for the consolidated addresses."""

from pyspark.sql import DataFrame, SparkSession

from chartfold.plans.addresses import history, homes, localities
from chartfold.plans.core.consolidation import PERSON_KEY, Consolidation
from chartfold.settings import SNAPSHOT_SETTINGS, Settings
from chartfold.sources.tables import read_table


def validate_addresses(
    spark: SparkSession, tables_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Validate each address against the postal directory and report the first failed check."""
    addresses = Consolidation.of_tables(spark, tables_dir).addresses
    postal_directory = read_table(spark, tables_dir, "postal_directory")
    return localities.with_validation_verdict(
        addresses, postal_directory, settings.home_country
    )


def repair_address_localities(
    spark: SparkSession, tables_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Suggest a valid postal code and city for each invalid pair with an unambiguous match."""
    postal_directory = read_table(spark, tables_dir, "postal_directory")
    return localities.suggest_locality_repairs(
        validate_addresses(spark, tables_dir, settings), postal_directory
    )


def current_address(
    spark: SparkSession, tables_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return each patient's current mailing address and area of residence."""
    patients_with_address = homes.get_patients_with_current_address(
        Consolidation.of_tables(spark, tables_dir, settings)
    )
    return patients_with_address.select(
        *PERSON_KEY, *homes.HOME_FIELDS, "area", "open_addresses"
    )


def shared_addresses(
    spark: SparkSession, tables_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Find current addresses shared by multiple patients: families, institutions and placeholders."""
    consolidation = Consolidation.of_tables(spark, tables_dir, settings)
    return homes.find_households(homes.get_patients_with_current_address(consolidation))


def merge_address_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate each person's addresses, ignoring case, accents, punctuation and abbreviations."""
    return homes.merge_spelling_variants(
        Consolidation.of_tables(spark, tables_dir).stays
    )


def address_coverage_periods(
    spark: SparkSession, tables_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return the periods in which each person has a known address, and the gaps between them."""
    stays = Consolidation.of_tables(spark, tables_dir).stays
    return history.compute_coverage_periods(stays, settings.run_date)


def residential_moves(
    spark: SparkSession, tables_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Count moves by year, origin area and destination area."""
    addresses = Consolidation.of_tables(spark, tables_dir).addresses
    return history.count_moves(addresses, settings.home_country)


def address_at_answer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each person's address as of the date of each research opt-out answer."""
    consolidation = Consolidation.of_tables(spark, tables_dir).with_measured_redirects()
    return history.get_address_as_of(
        consolidation.answers, "collection_date", consolidation.stays
    )
