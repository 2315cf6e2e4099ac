"""End-to-end tests that chain the corpus CLI commands on synthetic texts."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from ratehouse.llm import cli, queries
from ratehouse.llm.token_files import read_token_files
from ratehouse.llm.tokenizing import get_tokenizer_path
from tests.llm.corpus import generate_text
from tests.support import collect_sorted_tuples

ORIGINAL, NEAR_COPY, QUOTING, FOREIGN = range(4)


def run_cli(*args):
    cli.main(list(map(str, args)))


def column(path, name):
    table = pq.read_table(path)
    return dict(zip(table["doc_id"].to_pylist(), table[name].to_pylist()))


@pytest.fixture
def raw(tmp_path):
    original = generate_text(1, 200, 30)
    texts = [
        original,
        f"{original} w1",
        f"{generate_text(2, 100, 30)}|{original[:150]}",
        "совсем другой язык " * 9,
    ]
    texts += [f"{generate_text(n, 20, 30)} dolt" for n in range(10, 20)]
    columns = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": ["en" if text.isascii() else "ru" for text in texts],
        "toxic": [int("dolt" in text) for text in texts],
    }
    pq.write_table(pa.table(columns), tmp_path / "raw")
    return tmp_path / "raw"


def test_converts_raw_documents_to_token_files(spark, tmp_path, raw):
    names = ["polite", "english", "distinct", "cut", "scores", "tokens", "batches"]
    non_toxic, english, deduplicated, trimmed, scores, tokens, batches = (
        tmp_path / name for name in names
    )
    run_cli("drop-toxic", raw, non_toxic, "--train", raw, "--labels", raw)
    assert set(column(non_toxic, "text")) == {ORIGINAL, NEAR_COPY, QUOTING, FOREIGN}
    run_cli(
        "keep-languages",
        non_toxic,
        english,
        "--train",
        raw,
        "--wanted",
        "en",
        "--declared",
        "lang",
    )
    run_cli("drop-copies", english, deduplicated)
    run_cli("cut-repeats", deduplicated, trimmed, "--window", 120)
    assert column(trimmed, "text") == {
        ORIGINAL: generate_text(1, 200, 30),
        QUOTING: f"{generate_text(2, 100, 30)}|",
    }

    run_cli("score", trimmed, scores, "--train", raw, "--iterations", 1)
    assert column(scores, "n_tokens") == {ORIGINAL: 201, QUOTING: 101}

    tokenizer_args = [
        "--tokenizer",
        get_tokenizer_path(queries.WORD_TOKENIZER),
        "--end-id",
        2,
    ]
    run_cli("tokenize", trimmed, tokens, *tokenizer_args, "--plane-bits", 1)
    run_cli("pack", trimmed, batches, *tokenizer_args)
    stored_tokens = collect_sorted_tuples(
        read_token_files(spark, str(tokens)), "doc_id", "ids"
    )
    assert {doc_id: len(ids) for doc_id, ids in stored_tokens} == column(
        batches, "n_tokens"
    )


def test_rejects_existing_output_path(spark, raw):
    original_bytes = raw.read_bytes()
    with pytest.raises(AnalysisException, match="already exists"):
        run_cli("cut-repeats", raw, raw)
    assert raw.read_bytes() == original_bytes
