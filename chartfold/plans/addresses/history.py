"""Address history: coverage periods, moves and point-in-time lookups."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    least,
    lit,
    year,
)

from chartfold.functions.places import UNKNOWN_AREA, area
from chartfold.functions.ranking import smallest
from chartfold.operators.columns import with_columns_evaluated_once
from chartfold.operators.intervals import find_best_covering_interval, merge_intervals
from chartfold.operators.sequences import with_sequence_columns
from chartfold.plans.core.consolidation import PERSON_KEY
from chartfold.plans.core.stays import LOCATION_FIELDS, newest_first


def compute_coverage_periods(stays: DataFrame, run_date: date) -> DataFrame:
    """Return each person's continuous periods of address coverage up to the run date."""
    capped_end = least("period_end", lit(run_date))
    capped_stays = with_columns_evaluated_once(
        stays, since=col("period_start"), until=capped_end
    )
    periods = merge_intervals(
        capped_stays.filter("since <= until"), PERSON_KEY, "since", "until"
    )
    return periods.withColumnsRenamed(
        {
            "first_day": "covered_from",
            "last_day": "covered_to",
            "interval_count": "stay_count",
        }
    )


def count_moves(addresses: DataFrame, home_country: str) -> DataFrame:
    """Count moves (postal code changes) and distinct movers by year, origin and destination area."""
    sort_columns = ("period_start", *LOCATION_FIELDS)
    addresses_with_area = (
        addresses.withColumn("area", area("postal_code", "country", home_country))
        .filter(isnotnull("period_start") & (col("area") != UNKNOWN_AREA))
        .select(*PERSON_KEY, *sort_columns, "area")
    )
    return (
        with_sequence_columns(
            addresses_with_area,
            PERSON_KEY,
            [*map(smallest, sort_columns)],
            carry=["postal_code", "area"],
        )
        .filter("postal_code <> previous.postal_code")
        .groupBy(
            year("period_start").alias("move_year"),
            col("previous.area").alias("from_area"),
            col("area").alias("to_area"),
        )
        .agg(
            count("*").alias("move_count"),
            count_distinct(*PERSON_KEY).alias("person_count"),
        )
    )


def get_address_as_of(
    events: DataFrame, date_column: str, stays: DataFrame
) -> DataFrame:
    """For each person and `date_column` value in `events`, return the latest stay covering that date."""
    return find_best_covering_interval(
        events.select(*PERSON_KEY, date_column).dropna(),
        stays,
        PERSON_KEY,
        day=date_column,
        start="period_start",
        end="period_end",
        ranking=newest_first(),
        take=[*LOCATION_FIELDS, "period_start"],
    )
