"""Validation and repair of postal codes and cities against the postal directory.

The directory is a national reference table, so it does not grow with the number of patients.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count,
    get,
    isnotnull,
    isnull,
    levenshtein,
    size,
    when,
)

from chartfold.functions.codes import first_matching_rule
from chartfold.functions.places import is_domestic, is_postal_code
from chartfold.functions.text import folded, titled
from chartfold.operators.joins import lookup
from chartfold.plans.core.stays import ADDRESS_KEY


def _distinct_localities(postal_directory: DataFrame) -> DataFrame:
    return postal_directory.select(
        col("code_postal").alias("postal_code"), titled("ville").alias("city")
    ).distinct()


def _with_cities_for_postal_code(
    df: DataFrame, postal_directory: DataFrame
) -> DataFrame:
    cities_by_code = (
        _distinct_localities(postal_directory)
        .groupBy("postal_code")
        .agg(collect_list("city").alias("towns"))
    )
    return lookup(df, cities_by_code, ["postal_code"])


def with_validation_verdict(
    addresses: DataFrame, postal_directory: DataFrame, home_country: str
) -> DataFrame:
    """Return each address key with a `verdict`: the first failed check, or `valid`."""
    failure_conditions = {
        "foreign": ~is_domestic("country", home_country),
        "incomplete": isnull("postal_code") | isnull("city"),
        "bad_format": ~is_postal_code("postal_code"),
        "unknown_code": isnull("towns"),
        "city_mismatch": ~array_contains("towns", col("city")),
    }
    return _with_cities_for_postal_code(addresses, postal_directory).select(
        *ADDRESS_KEY,
        first_matching_rule(failure_conditions, default="valid").alias("verdict"),
    )


def suggest_locality_repairs(
    validated_addresses: DataFrame, postal_directory: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Suggest a directory entry for each invalid domestic postal code and city with a unique match.

    Matches on the postal code first, with a city within a Levenshtein distance of `max_edits`.
    Falls back to an exact match on the city name.
    """
    invalid_localities = (
        validated_addresses.filter(~col("verdict").isin("valid", "foreign"))
        .groupBy("postal_code", "city")
        .agg(count("*").alias("address_count"))
    )
    single_code_cities = (
        _distinct_localities(postal_directory)
        .groupBy("city")
        .agg(when(count("*") == 1, F.min("postal_code")).alias("sole_code"))
        .dropna()
    )
    similar_cities = F.filter(
        "towns",
        lambda candidate: (
            isnull("city")
            | (levenshtein(folded(candidate), folded("city"), max_edits) >= 0)
        ),
    )
    repair_candidates = lookup(
        _with_cities_for_postal_code(invalid_localities, postal_directory),
        single_code_cities,
        ["city"],
    ).withColumn("towns", similar_cities)
    matches_by_code = size("towns") == 1
    matches_by_city = isnotnull("sole_code")
    new_code = when(matches_by_code, col("postal_code")).otherwise(col("sole_code"))
    new_city = when(matches_by_code, get("towns", 0)).when(matches_by_city, col("city"))
    return repair_candidates.select(
        *invalid_localities.columns,
        first_matching_rule(
            {"by_code": matches_by_code, "by_city": matches_by_city}, default="none"
        ).alias("repair"),
        new_code.alias("new_postal_code"),
        new_city.alias("new_city"),
    )
