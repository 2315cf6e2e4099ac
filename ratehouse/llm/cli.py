"""Prepare a corpus step by step. Each command reads documents and writes a new folder."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ratehouse.llm.language import filter_by_language, train_language_model
from ratehouse.llm.markov import score_documents, train_markov_model
from ratehouse.llm.near_duplicates import drop_near_duplicates
from ratehouse.llm.packing import plan_batches
from ratehouse.llm.repeats import drop_repeats
from ratehouse.llm.token_files import write_token_files
from ratehouse.llm.tokenizing import read_encoder, token_count
from ratehouse.llm.toxicity import drop_toxic, learn_lexicon
from ratehouse.session import session_builder


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, then start Spark and run the command."""
    options = vars(_build_parser().parse_args(argv))
    spark = session_builder(f"ratehouse {options.pop('command')}").getOrCreate()
    job = options.pop("job")
    documents = spark.read.parquet(options.pop("documents"))
    job(documents, **options)


def _drop_toxic(
    documents: DataFrame, output: str, train: str, labels: str, **options
) -> None:
    """Drop toxic documents, by a lexicon learned from labelled ones."""
    read_parquet = documents.sparkSession.read.parquet
    drop_toxic(
        documents, learn_lexicon(read_parquet(train), read_parquet(labels)), **options
    ).write.parquet(output)


def _keep_languages(
    documents: DataFrame,
    output: str,
    train: str,
    declared: str = "",
    host: str = "",
    **options,
) -> None:
    """Keep the documents in wanted languages, by a model learned from texts with a lang column."""
    model = train_language_model(documents.sparkSession.read.parquet(train))
    hints = (col(name) if name else lit("") for name in [declared, host])
    filter_by_language(documents, model, *hints, **options).write.parquet(output)


def _drop_copies(documents: DataFrame, output: str, **options) -> None:
    """Keep one document of each group of near duplicates."""
    drop_near_duplicates(documents, **options).write.parquet(output)


def _cut_repeats(documents: DataFrame, output: str, **options) -> None:
    """Cut out the passages that also occur earlier in the corpus."""
    drop_repeats(documents, **options).write.parquet(output)


def _score(documents: DataFrame, output: str, train: str, **options) -> None:
    """Write each document's likelihood under a hidden Markov model of the training texts."""
    model = train_markov_model(documents.sparkSession.read.parquet(train), **options)
    score_documents(documents, model).write.parquet(output)


def _tokenize(
    documents: DataFrame, output: str, tokenizer: str, end_id: int, **options
) -> None:
    """Write the documents' token ids as compressed, indexed files."""
    encoder = read_encoder(documents.sparkSession, tokenizer, end_id)
    write_token_files(documents, encoder, output, **options)


def _pack(
    documents: DataFrame, output: str, tokenizer: str, end_id: int, **options
) -> None:
    """Write the length bucket, batch and slot of every sequence of tokens."""
    n_tokens = token_count(read_encoder(documents.sparkSession, tokenizer, end_id))
    plan_batches(documents.withColumn("n_tokens", n_tokens), **options).write.parquet(
        output
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ratehouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    train_parser = argparse.ArgumentParser(add_help=False)
    train_parser.add_argument(
        "--train", required=True, help="the documents to learn from"
    )
    tokenizer_parser = argparse.ArgumentParser(add_help=False)
    tokenizer_parser.add_argument(
        "--tokenizer", required=True, help="a file of the tokenizers library"
    )
    tokenizer_parser.add_argument(
        "--end-id", required=True, type=int, help="follows each document"
    )

    def add_command(
        name: str, job: Callable, *parents, **option_types: type
    ) -> argparse.ArgumentParser:
        """Register a subcommand. Omitted options fall back to the operator's defaults."""
        subparser = subparsers.add_parser(
            name, help=job.__doc__, parents=parents, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("documents", help="Parquet table with doc_id and text")
        subparser.add_argument("output", help="new folder for the result")
        for option, option_type in option_types.items():
            subparser.add_argument(f"--{option.replace('_', '-')}", type=option_type)
        return subparser

    toxicity_parser = add_command(
        "drop-toxic", _drop_toxic, train_parser, threshold=float
    )
    toxicity_parser.add_argument(
        "--labels", required=True, help="Parquet table with doc_id and toxic"
    )
    language_parser = add_command(
        "keep-languages", _keep_languages, train_parser, confidence=float
    )
    language_parser.add_argument(
        "--wanted", action="append", help="may be repeated; default: all known"
    )
    language_parser.add_argument(
        "--declared", help="column with the language that a document declares"
    )
    language_parser.add_argument(
        "--host", help="column with the host that it came from"
    )
    add_command("drop-copies", _drop_copies, shingle_words=int, similarity=float)
    add_command("cut-repeats", _cut_repeats, window=int, part_bytes=int)
    add_command("score", _score, train_parser, states=int, iterations=int)
    add_command("tokenize", _tokenize, tokenizer_parser, chunk_ids=int, plane_bits=int)
    add_command(
        "pack", _pack, tokenizer_parser, max_length=int, buckets=int, token_budget=int
    )
    return parser
