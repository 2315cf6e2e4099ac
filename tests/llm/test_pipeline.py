"""Tests for the pipeline stages, using the sample documents plus injected synthetic ones."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ratehouse.llm.frames import read_table
from ratehouse.sources.scratch import materialize
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_tuples

ORIGINAL, TOXIC, FOREIGN, BLANK, MISSING, COPY, NEAR_COPY, QUOTING = range(
    10_000, 10_008
)


def generate_english_text(start, count):
    syllables = ["th", "er", "on", "an", "re", "he", "in", "ed", "nd", "ha"]
    numbers = range(start, start + count)
    return " the ".join(
        "".join(syllables[int(digit)] for digit in str(n)) for n in numbers
    )


@pytest.fixture(scope="module")
def planted():
    original = generate_english_text(10_000, 200)
    return {
        ORIGINAL: original,
        TOXIC: f"{generate_english_text(20_000, 30)} you stupid, pathetic idiot and m0ron",
        FOREIGN: "этот текст написан совсем на другом языке",
        BLANK: "",
        MISSING: None,
        COPY: original,
        NEAR_COPY: f"{original} and so on",
        QUOTING: f"{generate_english_text(30_000, 100)}|{original[:600]}|{generate_english_text(40_000, 100)}",
    }


def test_each_stage_removes_expected_content(spark, larger_sample_dir, planted):
    sample_df = read_table(spark, larger_sample_dir, "documents")
    rows = [(doc_id, text, None, None, None) for doc_id, text in planted.items()]
    docs_df = with_conflicting_columns(
        sample_df.union(spark.createDataFrame([*rows, rows[0]], sample_df.schema))
    )
    expected_drops_by_stage = [
        {TOXIC},
        {FOREIGN, BLANK, MISSING},
        {COPY, NEAR_COPY},
        set(),
    ]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_drops_by_stage):
        input_df, docs_df = docs_df, materialize(
            stage(spark, docs_df, larger_sample_dir)
        )
        dropped_ids = {
            doc_id
            for (doc_id,) in set(collect_sorted_tuples(input_df, "doc_id"))
            - set(collect_sorted_tuples(docs_df, "doc_id"))
        }
        assert docs_df.dtypes == input_df.dtypes
        assert dropped_ids & set(planted) == expected and len(dropped_ids) < 150

    trimmed_text = (
        f"{generate_english_text(30_000, 100)}||{generate_english_text(40_000, 100)}"
    )
    remaining_rows = collect_sorted_tuples(
        docs_df.filter(docs_df.doc_id >= ORIGINAL), "text", "n_chars"
    )
    assert remaining_rows == sorted(
        (text, len(text)) for text in [planted[ORIGINAL], trimmed_text]
    )
    batches_df = corpus_pipeline.in_batches(spark, docs_df, larger_sample_dir)
    assert set(collect_sorted_tuples(batches_df, "doc_id")) == set(
        collect_sorted_tuples(docs_df, "doc_id")
    )


def test_empty_tables_produce_no_batches(spark, sample_dir, tmp_path):
    for name in ["documents.parquet", "labels.parquet"]:
        schema = pq.read_schema(f"{sample_dir}/{name}")
        pq.write_table(pa.Table.from_pylist([], schema), tmp_path / name)
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).isEmpty()
