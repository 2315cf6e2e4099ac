"""Pipeline that filters, deduplicates and packs raw documents into training batches.

Each stage takes a Spark session, the output of the previous stage, and the input table directory,
which provides training data for the two filters. All stages except the last preserve their input
columns, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from ratehouse.llm.frames import read_texts
from ratehouse.llm.language import filter_by_language, train_language_model
from ratehouse.llm.near_duplicates import drop_near_duplicates
from ratehouse.llm.queries import plan_document_batches, learn_lexicon_from_labels
from ratehouse.llm.repeats import drop_repeats
from ratehouse.llm.toxicity import drop_toxic
from ratehouse.sources.scratch import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Null and empty texts are kept."""
    return drop_toxic(docs, learn_lexicon_from_labels(spark, sf_dir))


def in_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or do not confidently match a corpus language.

    Uses ``lang`` as the declared language and ``source`` as the host.
    """
    model = train_language_model(read_texts(spark, sf_dir))
    return filter_by_language(docs, model, declared=col("lang"), host=col("source"))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen 100-byte substrings and drop documents left empty as a result."""
    return drop_repeats(docs, window=100).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def in_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into batches of similar-length sequences, returning one row per sequence."""
    return plan_document_batches(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("language", in_known_languages),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("packing", in_batches),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read_texts(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
