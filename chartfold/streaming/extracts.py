"""Live tables built from row and file streams of the four extracts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from chartfold.functions.ranking import Ranking, first_by
from chartfold.layouts import EXTRACT_COLUMNS
from chartfold.operators.joins import checkpoint_and_broadcast_if_small
from chartfold.plans.core import answers, stays
from chartfold.plans.core.consolidation import PERSON_KEY, clean_extracts
from chartfold.plans.core.register import with_canonical
from chartfold.plans.deliveries.incremental import DocumentStore
from chartfold.plans.deliveries.messages import has_record_number
from chartfold.settings import Settings
from chartfold.sinks.batches import KeyedTable, fixed_table
from chartfold.sources.delivered_files import prepare_landing, read_landed_records
from chartfold.sources.extracts import Extracts
from chartfold.streaming.live import (
    LiveTable,
    create_append_writer,
    create_foreach_batch_writer,
    create_stream_reader,
)


def _upsert_best_per_key(
    stream: DataFrame,
    redirects: DataFrame,
    keys: Sequence[str],
    ranking: Ranking,
    count: str,
    folder: str,
    name: str,
) -> LiveTable:
    """Upsert the top-ranked row and row count per key from a cleaned stream with an `ipp` column.

    `count` names the row count column. The target table is the only state, and each micro-batch
    reads only the redirects for its record numbers and the existing rows for its keys.
    """
    spark = stream.sparkSession
    value_columns = stream.drop("ipp", *keys).columns
    lookup_redirects = fixed_table(redirects, ["ipp"])
    schema = (
        f"canonical_ipp string, {stream.drop('ipp').schema.toDDL()}, {count} bigint"
    )
    table = KeyedTable(spark, f"{folder}/{name}", schema, keys)

    def aggregate_by_key(candidates: DataFrame) -> DataFrame:
        agg_exprs = first_by(struct(*value_columns), ranking).alias("best"), F.sum(
            count
        ).alias(count)
        return candidates.groupBy(*keys).agg(*agg_exprs).select(*keys, "best.*", count)

    def process_batch(batch_id: int, batch: DataFrame) -> None:
        resolved = with_canonical(batch, lookup_redirects(batch))
        updates = checkpoint_and_broadcast_if_small(
            aggregate_by_key(resolved.withColumn(count, lit(1)))
        )
        table.merge(
            batch_id,
            aggregate_by_key(
                table.matching(updates, before=batch_id).unionByName(updates)
            ),
        )

    return LiveTable(
        spark,
        [create_foreach_batch_writer(stream, folder, name, process_batch)],
        table.read,
    )


def build_opposition_register(
    stream: DataFrame, redirects: DataFrame, folder: str
) -> LiveTable:
    """Build a live table of each person's effective answer and answer count from raw answers."""
    cleaned = answers.clean_answers(stream.filter(has_record_number()))
    ranking = answers.answer_ranking()
    live_table = _upsert_best_per_key(
        cleaned, redirects, PERSON_KEY, ranking, "answer_count", folder, "register"
    )
    return live_table.with_quarantine(stream.filter(~has_record_number()), folder)


def build_address_table(
    stream: DataFrame, redirects: DataFrame, folder: str
) -> LiveTable:
    """Build a live table of deduplicated addresses and occurrence counts from raw address rows."""
    cleaned = stays.clean_stays(stream)
    keys = stays.ADDRESS_KEY
    ranking = stays.entry_ranking()
    live_table = _upsert_best_per_key(
        cleaned, redirects, keys, ranking, "seen_count", folder, "addresses"
    )
    return live_table.with_quarantine(stream.filter(~stays.is_usable()), folder)


def documents(
    spark: SparkSession, streams: Extracts, settings: Settings, folder: str
) -> LiveTable:
    """Build a live table of documents from all rows received so far on each extract's stream."""
    store = DocumentStore(spark, f"{folder}/store", settings)
    writer = create_foreach_batch_writer(
        clean_extracts(streams).stacked(), folder, "store", store.apply
    )
    return LiveTable(spark, [writer], store.documents)


def ingest_landed_files(
    spark: SparkSession, landing_dir: str, folder: str
) -> LiveTable:
    """Stream landed files into one table per extract. Reading the result returns their union."""
    prepare_landing(spark, landing_dir)
    streams = {
        name: read_landed_records(create_stream_reader(spark), landing_dir, name)
        for name in EXTRACT_COLUMNS
    }

    def read_extract(name: str) -> DataFrame:
        return spark.read.schema(streams[name].schema).parquet(f"{folder}/{name}")

    writers = [
        create_append_writer(records, folder, name) for name, records in streams.items()
    ]
    return LiveTable(spark, writers, lambda: Extracts(read_extract).stacked())
