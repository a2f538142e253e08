"""The identifier register, which maps record numbers (`ipp`) to patients."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, isnotnull, when

from chartfold.functions.codes import NUMBER_STATUS
from chartfold.functions.dates import parsed_date
from chartfold.functions.ranking import Ranking, latest, prefer, smallest
from chartfold.functions.text import trimmed
from chartfold.operators.grouping import pick_first
from chartfold.operators.joins import SparseTable, lookup


@cache
def clean_fields() -> tuple[Column, ...]:
    """Return the cleaned register columns. `successor` is the principal of a retired entry."""
    is_retired = NUMBER_STATUS.decode("statut") == "retired"
    principal = trimmed("ipp_principal")
    return (
        is_retired.alias("retired"),
        principal.alias("principal"),
        when(principal.isNotNull() & is_retired, principal).alias("successor"),
        parsed_date("date_modification").alias("entered_on"),
    )


def clean_entries(register: DataFrame) -> DataFrame:
    """Clean every raw register entry and trim its `ipp`."""
    return register.select(trimmed("ipp").alias("ipp"), *clean_fields())


def filter_retirements(entries: DataFrame) -> DataFrame:
    """Return the entries that retire an IPP in favour of a principal IPP."""
    return entries.filter("ipp IS NOT NULL AND successor IS NOT NULL")


@cache
def deciding_entry() -> Ranking:
    """Return the ranking of an IPP's entries, with its latest retirement first if it has one."""
    return prefer(isnotnull("successor")), latest("entered_on"), smallest("successor")


def resolve_canonical_ipps(entries: DataFrame) -> DataFrame:
    """Map each `ipp` to its `canonical_ipp`: the principal of its latest retirement, or itself.

    Only one hop is resolved, and a later active entry does not undo a retirement.
    """
    return pick_first(entries, ["ipp"], deciding_entry()).select(
        "ipp", coalesce("successor", "ipp").alias("canonical_ipp")
    )


def redirects(entries: DataFrame) -> DataFrame:
    """Return the mappings where `canonical_ipp` differs from `ipp`, the small subset joins need."""
    return resolve_canonical_ipps(filter_retirements(entries)).filter(
        "ipp <> canonical_ipp"
    )


def with_canonical(df: DataFrame, ipp_mapping: DataFrame | SparseTable) -> DataFrame:
    """Add a `canonical_ipp` column, falling back to `ipp` when there is no redirect."""
    is_sparse = isinstance(ipp_mapping, SparseTable)
    joined = ipp_mapping.lookup(df) if is_sparse else lookup(df, ipp_mapping, ["ipp"])
    return joined.withColumn("canonical_ipp", coalesce("canonical_ipp", "ipp"))


def filter_by_ipp(ipps: SparseTable, df: DataFrame) -> DataFrame:
    """Return the raw or cleaned rows whose trimmed `ipp` is in `ipps`."""
    return ipps.lookup(df.withColumn("ipp", trimmed("ipp")), "left_semi")
