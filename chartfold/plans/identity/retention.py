"""Retention: purge inactive patients, across all their IPPs, from stored extracts and documents."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, count, lit

from chartfold.functions.dates import parsed_date
from chartfold.functions.text import trimmed
from chartfold.layouts import ADDRESSES, ANSWERS, EXTRACT_COLUMNS, PATIENTS, REGISTER
from chartfold.operators.joins import SparseTable, lookup
from chartfold.plans.core.consolidation import PERSON_KEY, Consolidation
from chartfold.plans.core.register import with_canonical
from chartfold.plans.identity.chains import chain_ends, following_chains
from chartfold.settings import Settings
from chartfold.sinks.tables import OverwriteTable
from chartfold.sources.extracts import Extracts
from chartfold.workspace import leaving_no_trace, run_concurrently

DOCUMENTS = "documents"
DELETION_LOG = "deletion_log"

# Maps each extract to its row count column in the deletion log and its activity date columns.
_ACTIVITY_COLUMNS = {
    PATIENTS: ("record_rows", ["date_naissance", "date_deces"]),
    REGISTER: ("register_rows", ["date_modification"]),
    ADDRESSES: ("address_rows", ["date_debut"]),
    ANSWERS: ("answer_rows", ["date_recueil"]),
}


def find_expired_roots(
    raw_extracts: Extracts, root_mapping: DataFrame | SparseTable, cutoff: date
) -> DataFrame:
    """Return each `root_ipp` with `last_activity` before the cutoff, and row counts per extract."""

    def select_activity(extract: str, df: DataFrame) -> DataFrame:
        count_col, date_cols = _ACTIVITY_COLUMNS[extract]
        activity_date = array_max(array(*map(parsed_date, date_cols)))
        return df.select(
            trimmed("ipp").alias("ipp"),
            activity_date.alias("day"),
            lit(1).alias(count_col),
        )

    row_counts = [
        count(count_col).alias(count_col) for count_col, _ in _ACTIVITY_COLUMNS.values()
    ]
    return (
        with_canonical(
            raw_extracts.union_of(select_activity).dropna(subset="ipp"), root_mapping
        )
        .groupBy(col("canonical_ipp").alias("root_ipp"))
        .agg(F.max("day").alias("last_activity"), *row_counts)
        .filter(col("last_activity") < cutoff)
    )


def purge(
    spark: SparkSession,
    store_dir: str,
    initial_extracts: Extracts,
    settings: Settings,
    cutoff: date,
) -> DataFrame:
    """Purge the store in `store_dir`, initializing it if needed, and return its deletion log.

    The log is written before anything is deleted, and the register, which maps IPPs to patients,
    is purged last. A restarted purge therefore deletes exactly the rows originally targeted.
    """
    table_names = (*EXTRACT_COLUMNS, DOCUMENTS, DELETION_LOG)
    tables = {name: OverwriteTable(spark, store_dir, name) for name in table_names}
    raw_extracts = Extracts(
        lambda name: tables[name].started_with(lambda: initial_extracts[name])
    ).opened(spark)
    consolidation = Consolidation.of_extracts(raw_extracts, settings)

    with leaving_no_trace(spark):
        consolidation = consolidation.with_measured_redirects()
        tables[DOCUMENTS].started_with(lambda: consolidation.documents.drop("patient"))
        root_mapping = SparseTable(
            following_chains(
                consolidation, chain_ends(consolidation.redirects)
            ).redirects,
            ["ipp"],
        )
        expired = find_expired_roots(raw_extracts, root_mapping, cutoff)
        existing_log = tables[DELETION_LOG].started_with(lambda: expired.limit(0))
        deletion_log = tables[DELETION_LOG].replace(
            existing_log.union(expired.join(existing_log, "root_ipp", "anti"))
        )
        roots_to_delete = deletion_log.select(col("root_ipp").alias("canonical_ipp"))
        retired_ipps = lookup(
            root_mapping.rows, roots_to_delete, PERSON_KEY, "left_semi"
        ).select("ipp")
        ipps_to_delete = SparseTable(
            retired_ipps.union(roots_to_delete).toDF("number"), ["number"]
        )

        def purge_table(name: str) -> None:
            join_key = trimmed("canonical_ipp" if name == DOCUMENTS else "ipp")
            df = tables[name].read().withColumn("number", join_key)
            tables[name].replace(ipps_to_delete.lookup(df, "left_anti").drop("number"))

        non_register_tables = (PATIENTS, ADDRESSES, ANSWERS, DOCUMENTS)
        run_concurrently(
            spark, [partial(purge_table, name) for name in non_register_tables]
        )
        purge_table(REGISTER)
    return deletion_log
