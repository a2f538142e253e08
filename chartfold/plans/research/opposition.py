"""Research opposition history and objections recorded under linked record numbers."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    inline,
    lag,
    last_day,
    lead,
    lit,
    struct,
    when,
)

from chartfold.functions.ranking import prefer, smallest, sort_key
from chartfold.operators.grouping import pick_first
from chartfold.operators.joins import lookup
from chartfold.plans.core.answers import ANSWER_FIELDS, answer_ranking
from chartfold.plans.core.consolidation import PERSON_KEY, Consolidation
from chartfold.workspace import checkpoint


def build_answer_periods(answers: DataFrame) -> DataFrame:
    """Collapse each person's consecutive identical non-null answers into validity periods.

    `valid_to` is exclusive: it is the first day of the next period. Answers are aggregated by day
    before windowing, so each window partition holds at most one row per calendar day.
    """
    daily_answers = (
        answers.dropna()
        .groupBy(*PERSON_KEY, col("collection_date").alias("valid_from"))
        .agg(bool_or("research_opposition").alias("research_opposition"))
    )
    person_window = Window.partitionBy(*PERSON_KEY).orderBy("valid_from")
    has_changed = col("research_opposition") != lag("research_opposition").over(
        person_window
    )
    return (
        daily_answers.withColumn("turned", has_changed)
        .withColumn("stretch", count_if("turned").over(person_window))
        .groupBy(*PERSON_KEY, "stretch", "research_opposition")
        .agg(F.min("valid_from").alias("valid_from"), count("*").alias("answer_days"))
        .select(
            *PERSON_KEY,
            "valid_from",
            lead("valid_from").over(person_window).alias("valid_to"),
            "research_opposition",
            "answer_days",
        )
    )


def count_periods_by_month(
    periods: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count active periods by opposition status at each month end, and new objections per month.

    Each period contributes +1 to its status in its start month and -1 in its end month. The deltas
    are aggregated first, so the running total's unpartitioned window sees only one row per month.
    """
    is_opposed = col("research_opposition")
    boundary_deltas = inline(
        array(
            struct(col("valid_from").alias("day"), lit(1).alias("step")),
            struct(col("valid_to").alias("day"), lit(-1).alias("step")),
        )
    )
    month_count = (
        12 * (last_month.year - first_month.year) + last_month.month - first_month.month
    )
    months = periods.sparkSession.range(month_count + 1, numPartitions=1).select(
        add_months(lit(first_month), col("id").cast("int")).alias("day"),
        lit(True).alias("reported"),
    )
    monthly_deltas = (
        periods.select(is_opposed, boundary_deltas)
        .dropna()
        .unionByName(months, allowMissingColumns=True)
        .groupBy(last_day("day").alias("month_end"))
        .agg(
            F.sum(when(is_opposed, col("step")).otherwise(0)).alias("opposed"),
            F.sum(when(~is_opposed, col("step")).otherwise(0)).alias("not_opposed"),
            count_if(is_opposed & (col("step") == 1)).alias("new_objections"),
            bool_or("reported").alias("reported"),
        )
    )
    cumulative_window = Window.orderBy("month_end")
    totals = {
        name: F.sum(name).over(cumulative_window) for name in ("opposed", "not_opposed")
    }
    return monthly_deltas.withColumns(totals).filter("reported").drop("reported")


def find_missed_objections(
    run: Consolidation, chain_roots: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Find patients not flagged as opposed who have an objection under a linked record number.

    Only the patient's own later answer overrides such an objection, because a catch-all number can
    link unrelated people. An objection in the patient's own retirement chain takes precedence
    (`tie` is `chain`). Otherwise the latest one in their cluster is reported (`tie` is `cluster`).
    """
    linked_numbers = clusters.filter("cluster_size > 1").join(
        chain_roots, "ipp", "left"
    )
    group_id_by_link_type = create_map(
        lit("chain"), coalesce("root_ipp", "ipp"), lit("cluster"), col("cluster_id")
    )
    members = checkpoint(
        linked_numbers.join(
            run.latest_answers, col("ipp") == col("canonical_ipp"), "left"
        ).select(
            col("ipp").alias("canonical_ipp"),
            "cluster_size",
            *ANSWER_FIELDS,
            sort_key(answer_ranking()).alias("standing"),
            explode(group_id_by_link_type).alias("tie", "circle"),
        )
    )
    latest_first = [*answer_ranking(), smallest("canonical_ipp")]
    objections = pick_first(
        members.filter("research_opposition"), ["tie", "circle"], latest_first
    )
    objection_lookup = objections.select(
        "tie", "circle", struct("*").alias("objection")
    )
    missed_objections = (
        lookup(
            members.filter("research_opposition IS NOT TRUE"),
            objection_lookup,
            ["tie", "circle"],
            "inner",
        )
        .filter("objection.standing < standing")
        .join(run.patient_numbers, PERSON_KEY, "semi")
    )
    return pick_first(
        missed_objections, PERSON_KEY, [prefer(col("tie") == "chain")]
    ).select(
        *PERSON_KEY,
        col("objection.canonical_ipp").alias("objecting_ipp"),
        "objection.collection_date",
        "cluster_size",
        "tie",
    )
