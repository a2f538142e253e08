"""Unsupervised anomaly scoring for patients.

Implements Goldstein and Dengel's histogram-based outlier score (HBOS). Each feature gets a
histogram over all patients. A value scores the log ratio of the most frequent value's count to its
own count, and a patient's score is the sum over all features.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat_ws,
    count,
    datediff,
    floor,
    inline,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_like,
    signum,
    struct,
    when,
    year,
    zeroifnull,
)

from chartfold.functions import ColumnOrName
from chartfold.functions.codes import nullify_unknown_gender
from chartfold.functions.ranking import greatest, smallest
from chartfold.operators.joins import lookup, checkpoint_and_broadcast_if_small
from chartfold.operators.sequences import with_sequence_columns
from chartfold.plans.core.consolidation import PERSON_KEY, Consolidation
from chartfold.plans.core.records import first_given
from chartfold.workspace import checkpoint

_CHARACTER_CLASSES = {
    "latin": "[A-Za-z]",
    "other_letter": r"[\p{L}&&[^A-Za-z]]",
    "digit": "[0-9]",
    "separator": "[ '-]",
    "symbol": r"[^\p{L}0-9 '-]",
}


def _power_of_two_bucket(number: ColumnOrName) -> Column:
    """Round a number towards zero to the nearest power of two."""
    power = signum(number) * F.pow(2, floor(log2(F.greatest(F.abs(number), lit(1)))))
    return power.cast("long")


def _bucketed_years_between(start_col: str, end_col: str) -> Column:
    return _power_of_two_bucket(floor(datediff(end_col, start_col) / 365.25))


def _character_classes(text: ColumnOrName) -> Column:
    """Return the names of the character classes found in `text`, joined with `+`."""
    classes = (
        when(regexp_like(text, lit(p)), name) for name, p in _CHARACTER_CLASSES.items()
    )
    return concat_ws("+", *classes)


def _patient_features() -> dict[str, Column]:
    """Return patient features, bucketed coarsely enough that typical patients share values."""
    return {
        "number_length": length("canonical_ipp"),
        "number_characters": _character_classes("canonical_ipp"),
        "family_name_length": _power_of_two_bucket(length("family_name")),
        "family_name_characters": _character_classes("family_name"),
        "given_name_count": _power_of_two_bucket(array_size("given_names")),
        "given_name_characters": _character_classes("first_given"),
        "birth_decade": floor(year("birth_date") / 10) * 10,
        "age_at_death": _bucketed_years_between("birth_date", "deceased_date"),
        "age_at_first_address": _bucketed_years_between("birth_date", "first_move"),
        "age_at_first_answer": _bucketed_years_between("birth_date", "first_answer"),
        "years_from_last_move_to_death": _bucketed_years_between(
            "last_move", "deceased_date"
        ),
        "address_count": _power_of_two_bucket(zeroifnull("stay_count")),
        "longest_address_line": _power_of_two_bucket("longest_line"),
        "shortest_stay_days": _power_of_two_bucket("shortest_stay"),
        "answer_count": _power_of_two_bucket(zeroifnull("answer_count")),
    }


def _build_observations(run: Consolidation) -> DataFrame:
    """Return one row per patient with an array of (`trait`, `context`, `value`) structs.

    `trait` names the feature, and `context` is the group within which its value is scored.
    """
    address_stats = run.stays.groupBy(*PERSON_KEY).agg(
        count("*").alias("stay_count"),
        F.min("period_start").alias("first_move"),
        F.max("period_start").alias("last_move"),
        F.max(length("line")).alias("longest_line"),
        F.min(datediff("period_end", "period_start")).alias("shortest_stay"),
    )
    answer_stats = run.answers.groupBy(*PERSON_KEY).agg(
        count("*").alias("answer_count"), F.min("collection_date").alias("first_answer")
    )

    def build_observation(
        feature: str, value: Column, context: Column | None = None
    ) -> Column:
        return struct(
            lit(feature).alias("trait"),
            lit(context).cast("string").alias("context"),
            value.cast("string").alias("value"),
        )

    name_suffix = regexp_extract("first_given", "[A-Z]{2}$", 0)
    observations = [
        *(
            build_observation(feature, value)
            for feature, value in _patient_features().items()
        ),
        build_observation(
            "gender_for_given_name", nullify_unknown_gender("gender"), name_suffix
        ),
    ]
    return (
        run.patients.join(address_stats, PERSON_KEY, "left")
        .join(answer_stats, PERSON_KEY, "left")
        .withColumn("first_given", first_given())
        .select(*PERSON_KEY, array(*observations).alias("observations"))
    )


def rank_by_anomaly_score(run: Consolidation) -> DataFrame:
    """Rank patients by descending anomaly score and report each one's top contributing feature."""
    observations = checkpoint(_build_observations(run)).select(
        *PERSON_KEY, inline("observations")
    )
    bin_key = ["trait", "context", "value"]
    max_count = F.max("count").over(Window.partitionBy("trait", "context"))
    bin_scores = checkpoint_and_broadcast_if_small(
        observations.dropna(subset="value")
        .groupBy(*bin_key)
        .count()
        # Decimal sums are order-independent, so patients with identical features tie exactly.
        .select(
            *bin_key,
            log2(max_count / col("count")).cast("decimal(9,4)").alias("surprise"),
        )
    )
    scored = (
        lookup(observations, bin_scores, bin_key, "inner")
        .groupBy(*PERSON_KEY)
        .agg(
            F.sum("surprise").cast("double").alias("score"),
            F.max(struct("surprise", "trait", "value")).alias("oddest"),
        )
        .withColumn("everyone", lit(True))
    )
    ranked = with_sequence_columns(
        scored, ["everyone"], [greatest("score"), smallest("canonical_ipp")]
    )
    return ranked.select(
        *PERSON_KEY,
        col("position").alias("oddness_rank"),
        "score",
        col("oddest.trait").alias("oddest_trait"),
        col("oddest.value").alias("oddest_value"),
    )
