"""Exact profiles of the extracts. Rows are grouped by value first, so each is evaluated once."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    length,
    lit,
    when,
    zeroifnull,
)

from chartfold.functions.codes import ADDRESS_TYPE, GENDER, NUMBER_STATUS, OPPOSITION
from chartfold.functions.dates import date_layout, parsed_date, is_valid_on
from chartfold.functions.json_text import json_strings
from chartfold.functions.ranking import greatest, smallest
from chartfold.functions.text import folded, titled, trimmed
from chartfold.layouts import (
    ADDRESSES,
    ANSWERS,
    EXTRACT_COLUMNS,
    PATIENTS,
    REGISTER,
    date_columns,
)
from chartfold.operators.grouping import top_n_per_group
from chartfold.operators.joins import lookup, checkpoint_and_broadcast_if_small
from chartfold.plans.core.consolidation import PERSON_KEY, Consolidation
from chartfold.plans.core.stays import ADDRESS_KEY
from chartfold.sources.extracts import Extracts
from chartfold.sources.tables import create_constant_table

COLUMN_KEYS = ["table_name", "column_name"]

_CODED_COLUMNS = {
    PATIENTS: {"sexe": GENDER},
    REGISTER: {"statut": NUMBER_STATUS},
    ADDRESSES: {"type_adresse": ADDRESS_TYPE},
    ANSWERS: {"opposition": OPPOSITION},
}


def unpivot_extracts(
    extracts: Extracts, columns_by_table: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Unpivot the given columns to one (`table_name`, `column_name`, `raw_text`) row per value."""
    unpivoted_dfs = [
        extracts[table]
        .withColumn("table_name", lit(table))
        .unpivot("table_name", list(column_names), "column_name", "raw_text")
        for table, column_names in columns_by_table.items()
    ]
    return reduce(DataFrame.unionByName, unpivoted_dfs)


def list_extract_columns(spark: SparkSession) -> DataFrame:
    """List every extract's `table_name` and `column_name`, so reports include empty columns."""
    table_columns = [
        (table, name) for table, columns in EXTRACT_COLUMNS.items() for name in columns
    ]
    return create_constant_table(
        spark, table_columns, "table_name string, column_name string"
    )


def _value_counts(
    extracts: Extracts, columns_by_table: Mapping[str, Sequence[str]]
) -> DataFrame:
    grouped_by_value = unpivot_extracts(extracts, columns_by_table).groupBy(
        *COLUMN_KEYS, "raw_text"
    )
    return grouped_by_value.agg(count("*").alias("row_count"))


def _interpret_values(
    extracts: Extracts, columns_by_table: Mapping[str, Sequence[str]], **exprs: Column
) -> DataFrame:
    value_counts_df = _value_counts(extracts, columns_by_table).filter(
        isnotnull("raw_text")
    )
    derived_columns = (expr.alias(name) for name, expr in exprs.items())
    return value_counts_df.select(
        "column_name", "raw_text", *derived_columns, "row_count"
    )


def profile_spellings(extracts: Extracts) -> DataFrame:
    """Return each family name, city and country spelling with its three normalised forms."""
    return _interpret_values(
        extracts,
        {PATIENTS: ["nom_naissance", "nom_usuel"], ADDRESSES: ["ville", "pays"]},
        trimmed=trimmed("raw_text"),
        folded=folded("raw_text"),
        titled=titled("raw_text"),
    )


def profile_date_strings(extracts: Extracts) -> DataFrame:
    """Return each distinct string per date column with its parsed date and detected format."""
    return _interpret_values(
        extracts,
        {table: date_columns(table) for table in EXTRACT_COLUMNS},
        parsed_date=parsed_date("raw_text"),
        layout=date_layout("raw_text"),
    )


def profile_columns(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Count the null, blank, padded, distinct and unparseable values in each column."""
    raw_text = col("raw_text")
    value = col("value")
    column_name = col("column_name")
    count_exprs = {
        "row_count": count("*"),
        "null_count": count_if(raw_text.isNull()),
        "blank_count": count_if(raw_text.isNotNull() & value.isNull()),
        "padded_count": count_if(raw_text != value),
    }
    value_counts_df = (
        unpivot_extracts(extracts, EXTRACT_COLUMNS)
        .withColumn("value", trimmed(raw_text))
        .groupBy(*COLUMN_KEYS, "value")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.max(length(raw_text)).alias("length"),
        )
    )
    # Padding makes a date unparseable, but not a JSON array.
    is_date = column_name.startswith("date_")
    is_json_array = column_name == "prenoms"
    parse_failed = (is_date & parsed_date(value).isNull()) | (
        is_json_array & json_strings(value).isNull()
    )
    unparseable_count = when(value.isNotNull() & parse_failed, col("row_count")).when(
        is_date, col("padded_count")
    )
    return (
        value_counts_df.unionByName(
            list_extract_columns(spark), allowMissingColumns=True
        )
        .groupBy(*COLUMN_KEYS)
        .agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in count_exprs),
            count(value).alias("distinct_count"),
            F.max("length").alias("max_length"),
            when(is_date | is_json_array, zeroifnull(F.sum(unparseable_count))).alias(
                "unreadable_count"
            ),
        )
    )


def profile_code_usage(extracts: Extracts) -> DataFrame:
    """Return each normalised code in use, its mapped value and whether the default was applied."""
    code_lists = [
        item for columns in _CODED_COLUMNS.values() for item in columns.items()
    ]
    column_name = col("column_name")
    mapping_exprs = {
        name: codes.listed_meaning("code").cast("string") for name, codes in code_lists
    }
    mapped_value = coalesce(
        *(when(column_name == name, expr) for name, expr in mapping_exprs.items())
    )
    default_value = coalesce(
        *(when(column_name == name, codes.default) for name, codes in code_lists)
    )
    return (
        _value_counts(extracts, _CODED_COLUMNS)
        .groupBy("column_name", folded("raw_text").alias("code"))
        .agg(
            F.sum("row_count").alias("row_count"),
            count("raw_text").alias("spelling_count"),
        )
        .select(
            "column_name",
            "code",
            coalesce(mapped_value, default_value).alias("mapped_to"),
            mapped_value.isNull().alias("by_default"),
            "row_count",
            "spelling_count",
        )
    )


def find_top_repeated_keys(extracts: Extracts, top_n: int) -> DataFrame:
    """Return the `top_n` most repeated record numbers per extract, with their share of its rows.

    Ranking uses only the keys. Full rows are then compared only for the top-ranked keys.
    """
    key_columns = ["table_name", "number"]

    def to_keyed_rows(table: str, df: DataFrame) -> DataFrame:
        return df.select(
            lit(table).alias("table_name"),
            trimmed("ipp").alias("number"),
            array(*df.columns).alias("cells"),
        )

    keyed_df = extracts.union_of(to_keyed_rows)
    repeated_keys_df = (
        keyed_df.groupBy(*key_columns)
        .agg(count("*").alias("row_count"))
        .filter("row_count > 1")
    )
    ranking = [greatest("row_count"), smallest("number")]
    top_keys_df = checkpoint_and_broadcast_if_small(
        top_n_per_group(repeated_keys_df, ["table_name"], ranking, top_n, "key_rank")
    )
    table_counts_df = _count_table_rows(extracts).toDF("table_name", "table_rows")
    return (
        lookup(keyed_df, top_keys_df, key_columns, "inner")
        .groupBy(*top_keys_df.columns)
        .agg(count_distinct("cells").alias("distinct_rows"))
        .join(table_counts_df, "table_name")
        .select(
            "table_name",
            "key_rank",
            col("number").alias("ipp"),
            "row_count",
            "distinct_rows",
            (col("row_count") / col("table_rows")).alias("row_share"),
        )
    )


def _aggregate_counts(df: DataFrame, **count_exprs: Column) -> DataFrame:
    totals_df = df.agg(*(expr.alias(stage) for stage, expr in count_exprs.items()))
    return totals_df.unpivot([], list(count_exprs), "stage", "row_count")


def _count_table_rows(extracts: Extracts) -> DataFrame:
    return extracts.union_of(
        lambda table, df: _aggregate_counts(df, **{table: count("*")})
    )


def count_rows_by_stage(extracts: Extracts, run: Consolidation) -> DataFrame:
    """Count the rows in the raw `extracts` and at each stage of their consolidation run.

    Deduplication stages are counted by distinct key, which avoids ranking. All per-person metrics
    are computed in one aggregation, so each extract is cleaned only once.
    """
    is_active = is_valid_on("validity_end_date", run.settings.run_date)
    metric_dfs = [
        run.stays.groupBy(*ADDRESS_KEY)
        .count()
        .select(*PERSON_KEY, col("count").alias("entries")),
        run.answers.select(
            *PERSON_KEY, isnotnull("research_opposition").alias("answered")
        ),
        run.best_records.select(*PERSON_KEY, is_active.alias("active")),
    ]
    person_metrics_df = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs)
        .groupBy(*PERSON_KEY)
        .agg(
            F.sum("entries").alias("entries"),
            count("entries").alias("addresses"),
            bool_or("answered").alias("answered"),
            bool_or("active").alias("active"),
        )
    )
    is_patient = isnotnull("active") & isnotnull("canonical_ipp")
    stage_counts_df = _aggregate_counts(
        person_metrics_df,
        clean_addresses=zeroifnull(F.sum("entries")),
        distinct_addresses=zeroifnull(F.sum("addresses")),
        latest_opposition=count("answered"),
        patient_documents=count("active"),
        documents_with_address=count_if(is_patient & (col("addresses") > 0)),
        documents_with_answer=count_if(is_patient & col("answered")),
        active_documents=count_if("active"),
    )
    identity_count_df = _aggregate_counts(
        run.register_entries.select("ipp").distinct(), identity_map=count("*")
    )
    return (
        _count_table_rows(extracts)
        .unionByName(identity_count_df)
        .unionByName(stage_counts_df)
    )
