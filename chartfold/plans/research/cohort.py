"""The pseudonymised research cohort and its source population."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_if,
    floor,
    isnotnull,
    isnull,
    lit,
    sha2,
    try_divide,
    when,
    year,
    zeroifnull,
)

from chartfold.functions.codes import first_matching_rule
from chartfold.functions.dates import age_in_years, is_valid_on
from chartfold.operators.grouping import pick_first, with_totals
from chartfold.operators.joins import BloomFilter, lookup
from chartfold.plans.addresses.homes import get_patients_with_current_address
from chartfold.plans.core.answers import answer_ranking, clean_answers
from chartfold.plans.core.consolidation import PERSON_KEY, Consolidation
from chartfold.plans.core.register import with_canonical
from chartfold.settings import Settings
from chartfold.sources.extracts import Extracts
from chartfold.workspace import checkpoint

COHORT_COLUMNS = ("pseudonym", "gender", "birth_year", "deceased", "area", "answered")


def _with_answers(run: Consolidation, latest_answers_df: DataFrame) -> DataFrame:
    return get_patients_with_current_address(run).join(
        latest_answers_df.hint("merge"), PERSON_KEY, "left"
    )


def _pseudonym(settings: Settings) -> Column:
    return sha2(concat(lit(settings.study_prefix), "canonical_ipp"), 256).alias(
        "pseudonym"
    )


def _build_candidates(run: Consolidation, latest_answers_df: DataFrame) -> DataFrame:
    """Return every patient's cohort columns, `objects` flag and latest answer date."""
    return _with_answers(run, latest_answers_df).select(
        _pseudonym(run.settings),
        "gender",
        year("birth_date").alias("birth_year"),
        isnotnull("deceased_date").alias("deceased"),
        "area",
        isnotnull("research_opposition").alias("answered"),
        col("research_opposition").eqNullSafe(True).alias("objects"),
        "collection_date",
    )


def members(run: Consolidation) -> DataFrame:
    """Return the patients who do not object, without names, record numbers or address lines."""
    return (
        _build_candidates(run, run.latest_answers)
        .filter("NOT objects")
        .select(*COHORT_COLUMNS)
    )


def compute_cohort_changes(
    cohort_df: DataFrame,
    extracts: Extracts,
    new_answers_df: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return the patients `withdrawn` from or `admitted` to the cohort by the new raw answers.

    An existing member whose first answer is not an objection is marked `confirmed`.
    Only persons who appear in `new_answers_df` are processed.
    """
    run = Consolidation.of_extracts(extracts, settings).with_measured_redirects()
    incoming_df = checkpoint(
        with_canonical(clean_answers(new_answers_df), run.redirects).drop("ipp")
    )
    incremental_run = run.narrowed_to(
        incoming_df.select(*PERSON_KEY).distinct(), extracts
    )
    latest_answers_df = pick_first(
        incremental_run.answers.unionByName(incoming_df), PERSON_KEY, answer_ranking()
    )
    existing_df = cohort_df.select("pseudonym", col("answered").alias("had_answered"))
    existing_df = BloomFilter(
        incoming_df.select(_pseudonym(settings)), ["pseudonym"]
    ).narrowed(existing_df)
    is_enrolled = isnotnull("had_answered")
    has_objection = col("objects")
    change_rules = {
        "withdrawn": is_enrolled & has_objection,
        "admitted": ~is_enrolled & ~has_objection,
        "confirmed": col("answered") != col("had_answered"),
    }
    return (
        lookup(
            _build_candidates(incremental_run, latest_answers_df),
            existing_df,
            ["pseudonym"],
        )
        .select(
            *COHORT_COLUMNS,
            first_matching_rule(change_rules).alias("change_kind"),
            "collection_date"
        )
        .dropna(subset="change_kind")
    )


def after_changes(cohort_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return the cohort with withdrawn patients removed and all other changes upserted."""
    upserts_df = changes_df.filter("change_kind <> 'withdrawn'").select(*COHORT_COLUMNS)
    changed_keys_filter = BloomFilter(
        changes_df.select("pseudonym").dropna(), ["pseudonym"]
    )
    return changed_keys_filter.lookup(cohort_df, "left_anti").unionByName(upserts_df)


def _age_band(settings: Settings) -> Column:
    birth_date = col("birth_date")
    decade = floor(age_in_years(birth_date, settings.run_date) / 10) * 10
    band = when(decade >= 90, "90+").otherwise(concat_ws("-", decade, decade + 9))
    is_plausible = (birth_date <= settings.run_date) & (
        birth_date != settings.unknown_birth_date
    )
    return when(is_plausible, band).otherwise("unknown")


def aggregate_population(run: Consolidation) -> DataFrame:
    """Count living, active patients and their answers by area, gender and age band, with subtotals."""
    is_alive_and_active = isnull("deceased_date") & is_valid_on(
        "validity_end_date", run.settings.run_date
    )
    count_exprs = {
        "patient_count": count("*"),
        "answered": count("research_opposition"),
        "opposed": count_if("research_opposition"),
    }
    group_counts_df = (
        _with_answers(run, run.latest_answers)
        .filter(is_alive_and_active)
        .groupBy("area", "gender", _age_band(run.settings).alias("age_band"))
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    grouping_sets = [["area", "gender", "age_band"], ["area", "gender"], ["area"]]
    sum_exprs = [zeroifnull(F.sum(name)).alias(name) for name in count_exprs]
    return with_totals(group_counts_df, grouping_sets, sum_exprs).withColumn(
        "opposed_share", try_divide("opposed", "answered")
    )
