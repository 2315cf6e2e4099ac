"""Queries that apply the corpus operators to a directory of input tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, expr, length, lit, sha2, size

from ratehouse.llm.frames import Kernel, read_table, read_texts, text_bytes
from ratehouse.llm.grid_join import group_similar_embeddings
from ratehouse.llm.impact_search import build_index, search
from ratehouse.llm.language import (
    identify_languages,
    extract_language_signals,
    train_language_model,
)
from ratehouse.llm.markov import score_documents, train_markov_model
from ratehouse.llm.near_duplicates import find_near_duplicate_groups
from ratehouse.llm.packing import plan_batches
from ratehouse.llm.pieces import round_trip_pieces
from ratehouse.llm.repeats import remove_repeats
from ratehouse.llm.token_files import read_token_files, write_token_files
from ratehouse.llm.tokenizing import read_encoder, token_count, get_tokenizer_path
from ratehouse.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from ratehouse.sources.scratch import scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def markov_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a hidden Markov model trained without fold 1."""
    documents = read_texts(spark, data_dir)
    model = train_markov_model(documents.filter(~in_fold(1)))
    return score_documents(documents, model).select(
        "doc_id",
        in_fold(1).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    return find_near_duplicate_groups(
        read_texts(spark, data_dir), shingle_words=3, similarity=0.85
    )


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a length bucket, batch and slot to each sequence of the tokenized documents."""
    return plan_document_batches(read_texts(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize removals per document when only the first copy of each 100-byte string is kept."""
    n_bytes = length(text_bytes()).cast("bigint")
    return remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SHA-256 digests of each document's SentencePiece ids and their decoded text."""
    encoded = round_trip_pieces(
        read_texts(spark, data_dir), get_tokenizer_path(PIECE_MODEL)
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tokenized documents to token files, then read them back and summarize them."""
    output_dir = scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), _read_word_encoder(spark), output_dir
    )
    return read_token_files(spark, output_dir, as_bytes=True).select(
        "doc_id",
        "start",
        expr("length(ids) div 4").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors that have the same label and a cosine similarity of at least 0.93."""
    return group_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), cosine=0.93
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other vectors by inner product for each ``vec_id`` divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    query_embeddings = embeddings.filter(col("vec_id") % 100 == 0)
    queries = query_embeddings.select(col("vec_id").alias("query_id"), "embedding")
    return search(build_index(embeddings, scale=1_024), queries, k=10)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon trained without the labels of fold 0."""
    return score_toxicity(
        read_texts(spark, data_dir), learn_lexicon_from_labels(spark, data_dir)
    ).select(
        "doc_id",
        in_fold(0).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page using a text model trained on the documents."""
    model = train_language_model(read_texts(spark, data_dir))
    return identify_languages(
        extract_language_signals(read_texts(spark, data_dir, "pages")), model, "page_id"
    )


def learn_lexicon_from_labels(spark: SparkSession, data_dir: str) -> Lexicon:
    """Train a lexicon on the labels in ``data_dir``, holding out fold 0."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(0))
    return learn_lexicon(read_table(spark, data_dir, "documents"), labels)


def plan_document_batches(documents: DataFrame) -> DataFrame:
    """Plan batches from document token counts. Null or empty text counts as one end token."""
    n_tokens = token_count(_read_word_encoder(documents.sparkSession)).alias("n_tokens")
    return plan_batches(documents.select("doc_id", n_tokens))


def in_fold(fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold out of five. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def _read_word_encoder(spark: SparkSession) -> Callable[[], Kernel]:
    return read_encoder(spark, get_tokenizer_path(WORD_TOKENIZER), END_ID)
