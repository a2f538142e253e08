"""Cleaning, deduplication and per-patient ordering of address rows."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, isnull, trim, when

from chartfold.functions.codes import ADDRESS_TYPE
from chartfold.functions.dates import parsed_date
from chartfold.functions.ranking import Ranking, latest, prefer, smallest
from chartfold.functions.text import is_digits, titled, trimmed

LOCATION_FIELDS = ("line", "postal_code", "city")
ADDRESS_KEY = ("canonical_ipp", *LOCATION_FIELDS)
ADDRESS_DETAILS = ("country", "period_start", "period_end", "address_use")


def is_usable() -> Column:
    """Check whether a raw address row has a numeric IPP and a street line. Never null."""
    has_numeric_ipp = isnotnull("ipp") & is_digits(trim("ipp"))
    return has_numeric_ipp & trimmed("ligne_adresse").isNotNull()


@cache
def clean_fields() -> tuple[Column, ...]:
    """Return the cleaned `LOCATION_FIELDS` and `ADDRESS_DETAILS` columns.

    An address with an end date is marked as `old`.
    """
    end_date = parsed_date("date_fin")
    address_use = when(
        end_date.isNull(), ADDRESS_TYPE.decode("type_adresse")
    ).otherwise("old")
    return (
        trimmed("ligne_adresse").alias("line"),
        trimmed("code_postal").alias("postal_code"),
        titled("ville").alias("city"),
        titled("pays").alias("country"),
        parsed_date("date_debut").alias("period_start"),
        end_date.alias("period_end"),
        address_use.alias("address_use"),
    )


def clean_stays(rows: DataFrame) -> DataFrame:
    """Filter to usable raw address rows, clean them and trim their `ipp`."""
    return rows.filter(is_usable()).select(trimmed("ipp").alias("ipp"), *clean_fields())


def entry_ranking() -> Ranking:
    """Return the ranking used to deduplicate an address: latest start, then longest period."""
    return [
        latest("period_start"),
        prefer(isnull("period_end")),
        latest("period_end"),
        smallest("address_use"),
        smallest("country"),
    ]


def newest_first() -> Ranking:
    """Return the sort order of a patient's distinct addresses, latest start date first."""
    return [latest("period_start"), *map(smallest, LOCATION_FIELDS)]
