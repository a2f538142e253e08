"""Join-based byte-level BPE that encodes each distinct word in the corpus exactly once.

Texts are exploded into pre-tokens (called words here) and deduplicated in one shuffle. Words are
heavily skewed as join keys, so their token ids are joined back in two ways: a bounded set of
frequent words is broadcast, and rare words are shuffled with their positions. In between, each
document is stored in the `outline` column as varint-encoded dictionary codes, one per word. Rare
words get a placeholder code, which is later replaced by the joined token ids.

Decoding explodes the ids and broadcast joins them to the token bytes, so it needs no shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    concat,
    floor,
    get,
    greatest,
    lit,
    log2,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from chartfold.llm.arrays import (
    WordBatch,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    from_binary_array,
)
from chartfold.llm.corpus import select_texts
from chartfold.llm.merges import Ranks, merge_word
from chartfold.llm.pretokens import split_pre_tokens
from chartfold.llm.runtime import Batches, map_batches, map_partitions, materialize
from chartfold.operators.columns import with_columns_evaluated_once
from chartfold.operators.joins import lookup

# The text hash distinguishes rows with the same `doc_id`.
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_RARE_WORD_CODE = 0
_ID_LIST_TYPE = pa.list_(pa.int32())

# Serializing a row to Python costs far more than a join, so each exploded row joins several ids.
_IDS_PER_ROW = 16


def encode(
    documents_df: DataFrame, ranks: Ranks, broadcast_words: int = 1 << 19
) -> DataFrame:
    """Tokenize documents into `doc_id` and `ids`, without special tokens. Empty text has no ids.

    `broadcast_words` caps the number of words broadcast. It affects the plan, not the result.
    """
    texts_df = select_texts(documents_df).withColumn("text_hash", xxhash64("text"))
    counts_df = map_batches(
        texts_df.select("text"), _count_words, "word binary, count long"
    )
    vocab_df = _encode_distinct_words(
        counts_df.groupBy("word").agg(F.sum("count").alias("count")), ranks
    )

    is_frequent = col("tier") >= _min_broadcast_tier(vocab_df, broadcast_words)
    frequent_table = (
        vocab_df.filter(is_frequent).toArrow().sort_by([("tier", "descending")])
    )
    frequent = documents_df.sparkSession.sparkContext.broadcast(
        frequent_table.combine_chunks()
    )

    key_ddl = "doc_id long, text_hash long"
    rare_df = (
        map_batches(
            texts_df,
            partial(_explode_rare_words, frequent),
            f"{key_ddl}, position long, word binary",
        )
        .join(vocab_df.filter(~is_frequent), "word")
        .select(*_DOCUMENT_KEY, struct("position", "ids").alias("placed"))
        .repartition(*_DOCUMENT_KEY)
        .groupBy(*_DOCUMENT_KEY)
        .agg(sort_array(collect_set("placed"))["ids"].alias("rare"))
    )
    schema = f"{key_ddl}, n_words long, outline binary"
    codes_df = map_batches(texts_df, partial(_varint_encode_texts, frequent), schema)
    # A broadcast join would pipeline the Python steps around it, each needing its own worker.
    joined_df = lookup(
        codes_df, materialize(rare_df, "rare-words").hint("merge"), _DOCUMENT_KEY
    )
    return map_batches(
        joined_df, partial(_reassemble, frequent), "doc_id long, ids array<int>"
    )


def _count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = split_pre_tokens(batch["text"])
    return pa.record_batch({"word": words.distinct, "count": np.bincount(words.codes)})


def _encode_distinct_words(counts_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Return each distinct `word` with its token `ids` and a `tier` that grows with frequency.

    Long words are assigned a tier that is never broadcast, which bounds the broadcast's byte size.
    """

    def apply_bpe(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = [merge_word(word, ranks) for word in batch["word"].to_pylist()]
        return batch.append_column("ids", pa.array(ids, _ID_LIST_TYPE))

    tier = when(octet_length("word") <= 32, floor(8 * log2("count"))).otherwise(-1)
    tiered_df = counts_df.select("word", tier.cast("int").alias("tier"))
    return materialize(
        map_batches(tiered_df, apply_bpe, "word binary, tier int, ids array<int>"),
        "words",
    )


def _min_broadcast_tier(vocab_df: DataFrame, word_budget: int) -> int:
    """Return the lowest tier with at most `word_budget` words at or above it."""
    for tier, word_count in sorted(
        vocab_df.groupBy("tier").count().collect(), reverse=True
    ):
        word_budget -= word_count
        if word_budget < 0:
            return tier + 1
    return 0


def _dictionary_encode_words(
    frequent: Broadcast, batch: pa.RecordBatch
) -> tuple[WordBatch, np.ndarray]:
    """Return a batch's words and their codes: the 1-based index in `frequent`, or 0 if rare."""
    words = split_pre_tokens(batch["text"])
    indices = (
        pc.index_in(frequent.value["word"], value_set=words.distinct)
        .fill_null(-1)
        .to_numpy()
    )
    codes = np.full(len(words.distinct), _RARE_WORD_CODE, np.int32)
    codes[indices[indices >= 0]] = np.flatnonzero(indices >= 0) + 1
    return words, codes[words.codes]


def _explode_rare_words(frequent: Broadcast, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Explode texts into one row per rare word occurrence, with its position in the document."""
    words, codes = _dictionary_encode_words(frequent, batch)
    rare_indices = np.flatnonzero(codes == _RARE_WORD_CODE)
    doc_indices = np.searchsorted(words.bounds, rare_indices, side="right") - 1
    rows = batch.select(_DOCUMENT_KEY).take(doc_indices)
    rows = rows.append_column(
        "position", pa.array(rare_indices - words.bounds[doc_indices])
    )
    return rows.append_column("word", words.distinct.take(words.codes[rare_indices]))


def _varint_encode_texts(frequent: Broadcast, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Encode each text's word codes as varints: seven data bits and a continuation bit per byte."""
    words, codes = _dictionary_encode_words(frequent, batch)
    offsets = lengths_to_offsets(
        sum((codes >> shift > 0 for shift in (7, 14, 21, 28)), np.uint8(1))
    )
    buffer = np.empty(offsets[-1], np.uint8)
    write_offsets = offsets[:-1]
    while len(codes):
        has_more = codes > 127
        buffer[write_offsets] = codes.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        codes, write_offsets = codes[has_more] >> 7, write_offsets[has_more] + 1
    rows = batch.select(_DOCUMENT_KEY).append_column(
        "n_words", pa.array(np.diff(words.bounds))
    )
    return rows.append_column("outline", to_binary_array(buffer, offsets[words.bounds]))


def _codes(varints: pa.Array) -> np.ndarray:
    buffer = from_binary_array(varints, np.uint8)
    ends = np.flatnonzero(buffer < 128)
    lengths = np.diff(ends, prepend=-1)
    codes = buffer[ends].astype(np.int64)
    for offset_from_end in range(1, lengths.max(initial=0)):
        pending = np.flatnonzero(lengths > offset_from_end)
        codes[pending] = (codes[pending] << 7) | (
            buffer[ends[pending] - offset_from_end] & 127
        )
    return codes


def _reassemble(frequent: Broadcast, batch: pa.RecordBatch) -> pa.RecordBatch:
    codes = _codes(batch["outline"])
    frequent_ids = frequent.value["ids"].combine_chunks()
    rare_ids = batch["rare"].flatten()
    indices = codes - 1
    indices[codes == _RARE_WORD_CODE] = len(frequent_ids) + np.arange(len(rare_ids))
    ids = pa.concat_arrays(
        [frequent_ids.cast(_ID_LIST_TYPE), rare_ids.cast(_ID_LIST_TYPE)]
    ).take(indices)
    offsets = ids.offsets.to_numpy()[lengths_to_offsets(batch["n_words"].to_numpy())]
    return pa.record_batch(
        {"doc_id": batch["doc_id"], "ids": to_list_array(ids.values, offsets)}
    )


def decode(encoded_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Replace `ids` with a `content` column of decoded bytes, keeping all other columns.

    A null or empty array gives empty content. Any null or unknown id makes the content null.
    """
    tokens = pa.table(
        {"id": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)}
    )
    tokens_df = broadcast(
        materialize(encoded_df.sparkSession.createDataFrame(tokens), "tokens")
    )
    passthrough_df = encoded_df.drop("ids", "content")
    row = struct(
        *(passthrough_df[index] for index in range(len(passthrough_df.columns)))
    )
    rows_df = with_columns_evaluated_once(
        encoded_df.select(row.alias("kept"), "ids"), row=col("kept")
    )

    last_idx = greatest(size("ids") - 1, lit(0))
    chunk_starts = posexplode(sequence(lit(0), last_idx, lit(_IDS_PER_ROW)))
    exploded_df = rows_df.select("*", chunk_starts.alias("position", "start"))
    token_bytes = []
    for i in range(_IDS_PER_ROW):
        token_idx = col("start") + i
        lookup_df = tokens_df.toDF(f"id_{i}", f"bytes_{i}")
        exploded_df = exploded_df.join(
            lookup_df, get("ids", token_idx) == lookup_df[0], "left"
        )
        token_bytes.append(
            when(token_idx < size("ids"), lookup_df[1]).otherwise(lit(b""))
        )
    chunks_df = exploded_df.select(
        when(col("position") == 0, col("row")).alias("row"),
        concat(*token_bytes).alias("bytes"),
        "position",
    )
    schema = StructType([chunks_df.schema["row"]]).add("content", "binary").toNullable()
    return map_partitions(chunks_df, _concat_document_batches, schema).select(
        "row.*", "content"
    )


def _concat_document_batches(batches: Batches) -> Batches:
    """Concatenate document chunks across batches. Relies on broadcast joins preserving order."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_doc_start = len(batch) - 1 - batch["position"][-1].as_py()
        if last_doc_start >= 0:
            yield _concat_chunks(pa.concat_batches([*pending, batch[:last_doc_start]]))
            pending = []
        pending.append(batch[max(last_doc_start, 0) :])
    if pending:
        yield _concat_chunks(pa.concat_batches(pending))


def _concat_chunks(chunks: pa.RecordBatch) -> pa.RecordBatch:
    positions = chunks["position"].to_numpy()
    if ((np.diff(positions, prepend=-1) != 1) & (positions != 0)).any():
        raise RuntimeError("The ids of a document arrived out of order.")
    starts = np.flatnonzero(positions == 0)
    doc_chunks = to_list_array(
        chunks["bytes"].cast(pa.binary()), np.append(starts, len(chunks))
    )
    content = pc.binary_join(doc_chunks, b"")
    return pa.record_batch({"row": chunks["row"].take(starts), "content": content})
