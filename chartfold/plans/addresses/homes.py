"""Current addresses, shared households and address spelling variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, struct, zeroifnull

from chartfold.functions.places import area, street_key
from chartfold.functions.ranking import first_by, latest, smallest
from chartfold.plans.core.consolidation import PERSON_KEY, Consolidation
from chartfold.plans.core.stays import LOCATION_FIELDS, newest_first

HOME_FIELDS = (*LOCATION_FIELDS, "country", "period_start")


def get_patients_with_current_address(consolidation: Consolidation) -> DataFrame:
    """Return each patient's best record with `HOME_FIELDS`, `area` and an `open_addresses` count.

    The current address is the latest one that is not marked old and does not start after the run date.
    """
    has_started = isnull("period_start") | (
        col("period_start") <= consolidation.settings.run_date
    )
    current_addresses = (
        consolidation.addresses.filter((col("address_use") == "home") & has_started)
        .groupBy(*PERSON_KEY)
        .agg(
            first_by(struct(*HOME_FIELDS), newest_first()).alias("home"),
            count("*").alias("open_addresses"),
        )
        .select(*PERSON_KEY, "home.*", "open_addresses")
    )
    return consolidation.patients.join(
        current_addresses.hint("merge"), PERSON_KEY, "left"
    ).withColumns(
        {
            "area": area("postal_code", "country", consolidation.settings.home_country),
            "open_addresses": zeroifnull("open_addresses"),
        }
    )


def find_households(patients_with_address: DataFrame) -> DataFrame:
    """Return the street key and postal code pairs shared by at least two patients."""
    return (
        patients_with_address.dropna(subset=["line", "postal_code"])
        .groupBy(street_key("line").alias("street_key"), "postal_code")
        .agg(
            count("*").alias("patient_count"),
            count_distinct("family_name").alias("family_count"),
            F.min("canonical_ipp").alias("first_ipp"),
        )
        .filter("patient_count > 1")
    )


def merge_spelling_variants(stays: DataFrame) -> DataFrame:
    """Deduplicate addresses by person, street key and postal code, keeping the latest spelling."""
    spellings = stays.groupBy(*PERSON_KEY, "line", "postal_code").agg(
        count("*").alias("rows"),
        F.min("period_start").alias("earliest"),
        F.max("period_start").alias("newest"),
    )
    return spellings.groupBy(
        *PERSON_KEY, street_key("line").alias("street_key"), "postal_code"
    ).agg(
        first_by("line", [latest("newest"), smallest("line")]).alias("line"),
        count("*").alias("spelling_count"),
        F.sum("rows").alias("row_count"),
        F.min("earliest").alias("first_start"),
        F.max("newest").alias("last_start"),
    )
