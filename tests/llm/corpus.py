"""Helpers for building small test corpora. All texts defined here are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  two\n",
    "one two",
    "ÄÖÜ İstanbul ΟΔΟΣ ß é ́x",
    "no break spaces here\x1c\x85",
    "nul\x00 byte \x00\x00 \x00",
    "😀 漢字 \U0010ffff ▁ ▁▁word �",
    "<s> </s> <unk> <0x41> <|endoftext|> <|ENDOFTEXT|> it's a.b, 3.14...",
]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = [
    "node",
    "part",
    "key",
    "row",
    "block",
    "bucket",
    "count",
    "start",
    "rank",
    "group",
]


def generate_text(seed, num_words, vocab_size=5_000):
    """Generate a text of random words from a fixed vocabulary."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size):x}" for _ in range(num_words))


def create_documents_df(spark, rows, num_partitions=3):
    """Create a DataFrame of (id, text) rows, plus columns operators must ignore and preserve."""
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return with_conflicting_columns(
        spark.createDataFrame(table).repartition(num_partitions)
    )


def vectors(spark, rows):
    """Create a DataFrame of (id, embedding, label) rows, plus the conflicting columns."""
    schema = "vec_id bigint, embedding array<double>, label int"
    return with_conflicting_columns(spark.createDataFrame(rows, schema).coalesce(3))


def with_conflicting_columns(df):
    """Add `CONFLICTING_COLUMNS` and a column whose name needs quoting."""
    return df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def load_sample_texts(data_dir):
    """Return the sample document texts, keyed by document id."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its component by propagating labels to convergence."""
    component_ids = {node: node for node in nodes}
    while pending_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in pending_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
