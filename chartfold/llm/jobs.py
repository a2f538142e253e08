"""Jobs that run the corpus operators on a folder of `documents`, `labels` and `embeddings` tables.

Each job applies one operator to a whole table. Large outputs, such as token ids, are returned as
digests for auditing a run; call the operators directly for the full output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, crc32, lit, replace, sha2, size, to_json

from chartfold.llm import byte_bpe
from chartfold.llm.corpus import in_fold, read_corpus_table
from chartfold.llm.exact_dedup import mark_duplicates
from chartfold.llm.language_model import score_language, train_language_model
from chartfold.llm.merges import read_ranks
from chartfold.llm.near_dedup import mark_near_duplicates
from chartfold.llm.neighbours import build_index, search
from chartfold.llm.packing import chunk_documents, pack
from chartfold.llm.quality import learn_quality_rules, score_quality
from chartfold.llm.sharding import assign_shards
from chartfold.llm.token_store import read_token_store, write_token_store
from chartfold.llm.tokenising import resolve_vocabulary_path
from chartfold.llm.toxicity import learn_lexicon, score_toxicity
from chartfold.workspace import new_folder_path

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the `documents` table from `tables_dir`."""
    return read_corpus_table(spark, tables_dir, "documents", "doc_id")


def read_training_labels(
    spark: SparkSession, tables_dir: str, label_column: str
) -> DataFrame:
    """Read `label_column` as `label`, excluding the 20% held out for evaluation."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return labels.select("doc_id", col(label_column).alias("label")).filter(
        ~in_fold(5, 0)
    )


def _to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", in_fold(5, 0).alias("held_out"), "score", predicted)


def toxicity_scores(
    spark: SparkSession, tables_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Score every document for toxicity, with a lexicon learned from the training labels."""
    documents = read_documents(spark, tables_dir)
    lexicon = learn_lexicon(documents, read_training_labels(spark, tables_dir, "toxic"))
    return _to_predictions(score_toxicity(documents, lexicon), threshold)


def quality_scores(
    spark: SparkSession, tables_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score every document for quality, with rules learned from the training labels."""
    documents = read_documents(spark, tables_dir)
    rules = learn_quality_rules(
        documents, read_training_labels(spark, tables_dir, "quality")
    )
    return _to_predictions(score_quality(documents, rules), threshold)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents by whitespace-normalised text and mark the row to keep in each group."""
    return mark_duplicates(read_documents(spark, tables_dir))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, using a five-word shingle similarity threshold of 0.8."""
    return mark_near_duplicates(read_documents(spark, tables_dir))


def byte_bpe_round_trip(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with byte-level BPE, returning digests of both results."""
    ranks = read_ranks(resolve_vocabulary_path(BYTE_RANKS, tokenizer_dir))
    ids_string = replace(btrim(to_json("ids"), lit("[]")), lit(","), lit(" "))
    encoded = byte_bpe.encode(read_documents(spark, tables_dir), ranks).withColumns(
        {"n_tokens": size("ids").cast("long"), "ids_sha256": sha2(ids_string, 256)}
    )
    decoded = byte_bpe.decode(encoded, ranks)
    return decoded.withColumn("decoded_sha256", sha2("content", 256)).drop("content")


def nearest_embeddings(
    spark: SparkSession, tables_dir: str, count: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the nearest neighbours of each embedding whose id is a multiple of `query_every`."""
    vectors = read_corpus_table(spark, tables_dir, "embeddings", "vec_id")
    return search(
        build_index(vectors), vectors.filter(col("vec_id") % query_every == 0), count
    )


def balanced_shards(
    spark: SparkSession, tables_dir: str, shards: int = 40
) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, co-locating identical texts.

    The balancing guarantee, `law`, is therefore `bytes`. Changing the shard count requires
    repacking, so `grown_shard` is always null.
    """
    return assign_shards(read_documents(spark, tables_dir), shards).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "tokens",
    )


def language_scores(spark: SparkSession, tables_dir: str, order: int = 3) -> DataFrame:
    """Train a Kneser-Ney model with one of seven folds held out, then score every document."""
    documents = read_documents(spark, tables_dir)
    held_out = in_fold(7, 2)
    model = train_language_model(documents.filter(~held_out), order=order)
    return score_language(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model[0].occurrences).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def stored_token_ids(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Write each document's token ids to a binary store, then read them back as checksums."""
    store_path = output_dir or new_folder_path(spark, "tokens")
    tokenizer_path = resolve_vocabulary_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_store(
        read_documents(spark, tables_dir), store_path, tokenizer_path, end_id
    )
    return (
        read_token_store(spark, store_path)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def build_sequence_layout(
    documents: DataFrame,
    tokenizer_dir: str | None = None,
    capacity: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Return each document chunk's position in the packed sequences and a checksum of its ids."""
    chunks = chunk_documents(
        documents,
        resolve_vocabulary_path(WORD_TOKENIZER, tokenizer_dir),
        end_id,
        capacity,
    )
    return pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity)


def packed_sequences(
    spark: SparkSession,
    tables_dir: str,
    tokenizer_dir: str | None = None,
    capacity: int = 2048,
) -> DataFrame:
    """Pack all documents into training sequences using best-fit bin packing."""
    return build_sequence_layout(
        read_documents(spark, tables_dir), tokenizer_dir, capacity
    )
