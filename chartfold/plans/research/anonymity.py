"""K-anonymisation of a cohort by generalising rare combinations of quasi-identifiers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, pmod, struct, when

from chartfold.operators.joins import lookup, checkpoint_and_broadcast_if_small

_QUASI_IDENTIFIERS = ["gender", "deceased", "birth_year", "area"]


def _generalisation_levels() -> list[Column]:
    """Return the quasi-identifiers per level: exact, by decade, without area, then without years."""
    year = col("birth_year")
    null_year = lit(None).cast("int")
    all_areas = lit("all")
    decade = year - pmod(year, lit(10))
    generalisations = [
        (year, year, col("area")),
        (decade, decade + 9, col("area")),
        (decade, decade + 9, all_areas),
        (null_year, null_year, all_areas),
    ]
    return [
        struct(
            lit(level).alias("release_level"),
            "gender",
            "deceased",
            birth_from.alias("birth_from"),
            birth_to.alias("birth_to"),
            area.alias("area"),
        )
        for level, (birth_from, birth_to, area) in enumerate(generalisations)
    ]


def anonymise_cohort(cohort_df: DataFrame, min_group_size: int) -> DataFrame:
    """Return each `pseudonym` with its generalised quasi-identifiers, or nulls if suppressed.

    Each patient gets the most specific level shared by at least `min_group_size` patients not
    assigned to an earlier level. Levels are computed from counts per quasi-identifier combination,
    whose cardinality is bounded by the number of birth years and areas.
    """
    groups_df = (
        cohort_df.groupBy(*_QUASI_IDENTIFIERS).count().withColumn("release", lit(None))
    )
    for generalised_key in _generalisation_levels():
        unassigned_count = F.sum(when(isnull("release"), col("count")))
        meets_min_size = (
            unassigned_count.over(Window.partitionBy(generalised_key)) >= min_group_size
        )
        groups_df = groups_df.withColumn(
            "release", coalesce("release", when(meets_min_size, generalised_key))
        )
    return lookup(
        cohort_df, checkpoint_and_broadcast_if_small(groups_df), _QUASI_IDENTIFIERS
    ).select("pseudonym", "release.*")
