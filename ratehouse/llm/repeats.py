"""Exact substring deduplication using a distributed merge sort of a sparse suffix array.

The texts are shuffled once into partitions of a few megabytes, which then exchange packed messages:

1. Each partition samples its suffixes and emits fingerprints of their prefixes. A suffix whose
   prefix is unique in the corpus cannot be part of a duplicate, so its bytes need no shuffle.
2. Each partition sorts its remaining suffixes and emits them as front-coded runs. Suffixes with
   the same prefix go to the same partition, or are salted across several if there are too many.
3. Each partition merges its incoming runs with a loser tree and finds duplicates from the longest
   common prefixes. For salted suffixes, the local first occurrences are compared in a second merge.
4. The duplicate spans are sent back to the partitions that hold the texts.

Fingerprints are only used to route suffixes. Every removal is based on an exact byte comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, size, struct, xxhash64
from pyspark.sql.types import StructType

from ratehouse.llm.arrays import (
    sizes_to_offsets,
    to_struct_array,
    listed,
    packed,
    find_run_offsets,
    unpack_binary,
)
from ratehouse.llm.frames import estimate_num_partitions
from ratehouse.llm.suffix_runs import (
    ENTRY_DTYPE,
    Runs,
    Suffixes,
    compute_fingerprints,
    sample_suffixes,
)

# Number of suffixes that a partition buffers before sorting them.
_SORT_BATCH = 65_536

_SPAN = np.dtype([("start", "<u4"), ("end", "<u4")])

_COUNTS_SCHEMA = "part int, sender int, prints binary, counts binary"
_MESSAGES_SCHEMA = (
    "part int, entries binary, tails binary, contexts binary, spans binary"
)
_RESULTS_SCHEMA = "spans array<struct<start: bigint, end: bigint>>, kept_bytes binary, kept_text string"


def remove_repeats(
    documents: DataFrame,
    window: int = 100,
    part_bytes: int = 4 * 1024**2,
    crowd: int = 65_536,
) -> DataFrame:
    """Find every byte covered by a substring of ``window`` bytes that also occurs earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same one.
    Substrings never span documents. Adds or replaces three columns: ``spans``, the maximal ranges
    of duplicate bytes as ``start`` and exclusive ``end``; ``kept_bytes``, the remaining bytes; and
    ``kept_text``, the remaining text without any character that a span partially covers.

    Null text is treated as empty, but its ``kept_text`` is null. Null ids sort last. Rows with the
    same id are ordered by a hash of their text, and one of two identical rows is a duplicate.

    ``crowd`` is the skew threshold: the approximate maximum number of suffixes with the same
    prefix that are merged in one partition. Neither it nor ``part_bytes`` affects the result.
    """
    if not 8 <= window <= 1_024:
        raise ValueError("window must lie between 8 and 1,024 bytes")
    job = _RepeatRemovalJob(
        window, estimate_num_partitions(documents, part_bytes), crowd
    )
    result_schema = StructType.fromDDL(_RESULTS_SCHEMA)
    sort_key = coalesce(col("doc_id").cast("bigint"), lit(2**63 - 1))
    keyed_df = documents.drop(*result_schema.names).select(
        struct("*").withField("text", lit("")).alias("row"),
        col("text").cast("string"),
        sort_key.alias("age"),
        F.hash("text").alias("tie"),
    )
    partition_id = pmod(xxhash64("age", "tie"), lit(job.parts)).cast("int")
    # All three consumers of the texts are in one query plan, so they reuse a single shuffle.
    grouped_texts = keyed_df.withColumn("part", partition_id).groupBy("part")

    def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from job.merge(pa.Table.from_batches(list(batches)))

    counts_df = grouped_texts.applyInArrow(
        lambda rows: job.count_beginnings(rows), _COUNTS_SCHEMA
    )
    duplicates_df = counts_df.groupBy("part").applyInArrow(
        lambda counts: job.add_counts(counts), _COUNTS_SCHEMA
    )
    messages_df = grouped_texts.cogroup(duplicates_df.groupBy("part")).applyInArrow(
        lambda rows, duplicate_counts: job.sort(rows, duplicate_counts),
        _MESSAGES_SCHEMA,
    )
    for _ in range(2):
        messages_df = messages_df.groupBy("part").applyInArrow(
            merge_runs, _MESSAGES_SCHEMA
        )
    deduplicated_df = grouped_texts.cogroup(messages_df.groupBy("part")).applyInArrow(
        lambda rows, spans: job.cut(rows, spans),
        StructType([*keyed_df.schema[:2], *result_schema]),
    )
    return _with_text(deduplicated_df, "text").select("row.*", *result_schema.names)


def drop_repeats(documents: DataFrame, **options) -> DataFrame:
    """Replace ``text`` with the deduplicated text from `remove_repeats`, keeping other columns.

    Documents whose entire text is removed are dropped. Null and empty texts are left unchanged.
    """
    row = struct("*").withField("text", lit("")).alias("row")
    deduplicated_df = remove_repeats(documents.select("doc_id", "text", row), **options)
    retained_df = deduplicated_df.filter(
        (size("spans") == 0) | (col("kept_text") != "")
    )
    return _with_text(retained_df, "kept_text").select("row.*")


def _with_text(df: DataFrame, text_col: str) -> DataFrame:
    return df.withColumn("row", col("row").withField("text", col(text_col)))


@dataclass(frozen=True)
class _RepeatRemovalJob:
    """Per-partition logic for each stage of the deduplication."""

    window: int
    parts: int
    crowd: int

    def count_beginnings(self, rows: pa.Table) -> pa.Table:
        """Count prefix fingerprints locally and route each count to its fingerprint's partition."""
        batches = [
            fingerprints for _, fingerprints in self._sampled(*self._laid_out(rows)[1:])
        ]
        fingerprints, counts = np.unique(
            _concat_arrays(batches, np.uint64), return_counts=True
        )
        return _build_counts_table(
            self._owners(fingerprints), rows["part"][0].as_py(), fingerprints, counts
        )

    def add_counts(self, messages: pa.Table) -> pa.Table:
        """Sum the partial counts and return the totals of duplicate fingerprints to each sender."""
        fingerprints, offsets = unpack_binary(messages["prints"], np.uint64)
        group_ids = np.unique(fingerprints, return_inverse=True)[1]
        totals = np.bincount(group_ids, unpack_binary(messages["counts"], np.int64)[0])[
            group_ids
        ]
        senders = np.repeat(messages["sender"], np.diff(offsets))
        is_duplicate = totals > 1
        partition_id = messages["part"][0].as_py()
        return _build_counts_table(
            senders[is_duplicate],
            partition_id,
            fingerprints[is_duplicate],
            totals[is_duplicate],
        )

    def sort(self, rows: pa.Table, duplicate_counts: pa.Table) -> pa.Table:
        """Emit sorted runs of the suffixes whose prefix fingerprint occurs more than once."""
        messages = [_build_messages(np.zeros(0))]
        if len(duplicate_counts):
            rows, data, offsets = self._laid_out(rows)
            for entries, fingerprints in self._repeated(
                data, offsets, duplicate_counts
            ):
                row_idx = np.searchsorted(offsets, entries["place"], "right") - 1
                for name in ["age", "tie", "part"]:
                    entries[name] = np.asarray(rows[name])[row_idx]
                messages += self._dealt(Suffixes.cut_from(data, entries), fingerprints)
        return pa.Table.from_batches(messages)

    def merge(self, messages: pa.Table) -> Iterator[pa.RecordBatch]:
        """Merge runs and emit duplicate spans.

        Windows that may have an earlier occurrence in another partition are emitted as new runs.
        """
        spans = _merge_overlapping_spans(unpack_binary(messages["spans"], _SPAN)[0])
        yield _build_messages(
            np.asarray(messages["part"][:1]), spans=packed(spans, [0, len(spans)])
        )
        entries, offsets = unpack_binary(messages["entries"], ENTRY_DTYPE)
        if not len(entries):
            return
        tails, contexts = (
            unpack_binary(messages[name])[0] for name in ["tails", "contexts"]
        )
        runs = Runs(entries, np.unique(offsets), tails, contexts)
        is_salted = entries["ways"] > 1
        suffixes = runs.decoded() if is_salted.any() else None
        # All windows of a suffix overlap at its start, so the duplicate ones form a single span.
        span_entries = entries.copy()
        span_entries["length"] = 0
        for distance, first_idx, dup_idx in runs.judge_windows(self.window):
            span_entries["reach"][dup_idx] = distance
            span_entries["length"][dup_idx[span_entries["length"][dup_idx] == 0]] = (
                self.window - distance
            )
            if len(unresolved_idx := first_idx[is_salted[first_idx]]):
                windows = self._windows(suffixes[unresolved_idx], distance)
                yield from self._dealt(windows, compute_fingerprints(windows.right))
        yield _build_span_messages(span_entries[span_entries["length"] > 0])

    def cut(self, rows: pa.Table, messages: pa.Table) -> pa.Table:
        """Remove the duplicate spans from the partition's texts."""
        rows, data, offsets = self._laid_out(rows)
        spans = _merge_overlapping_spans(unpack_binary(messages["spans"], _SPAN)[0])
        starts = spans["start"].astype(np.int64)
        ends = spans["end"].astype(np.int64)
        # Merge adjacent spans unless they meet at a document boundary.
        is_span_start = (starts != np.roll(ends, 1)) | np.isin(starts, offsets)
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        span_offsets = np.searchsorted(starts, offsets)
        doc_starts = np.repeat(offsets[:-1], np.diff(span_offsets))

        buffer = data.tobytes()
        kept_bytes = []
        kept_text = []
        for start, end, first, last in zip(
            offsets, offsets[1:], span_offsets, span_offsets[1:]
        ):
            gaps = zip([start, *ends[first:last]], [*starts[first:last], end])
            segments = [buffer[low:high] for low, high in gaps]
            kept_bytes.append(b"".join(segments))
            kept_text.append(
                "".join(segment.decode(errors="ignore") for segment in segments)
            )
        result_columns = {
            "spans": listed(
                to_struct_array(start=starts - doc_starts, end=ends - doc_starts),
                span_offsets,
            ),
            "kept_bytes": pa.array(kept_bytes, pa.binary()),
            "kept_text": pa.array(
                kept_text, pa.string(), np.asarray(rows["text"].is_null())
            ),
        }
        return pa.table({"row": rows["row"], "text": rows["text"], **result_columns})

    def _laid_out(self, rows: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        """Sort the rows deterministically and return them with their text bytes and offsets."""
        rows = rows.sort_by([(name, "ascending") for name in ["age", "tie", "text"]])
        return rows, *unpack_binary(pc.fill_null(rows["text"], ""))

    def _sampled(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        prefix_length = max(8, self.window * 2 // 5)
        for entries in sample_suffixes(data, offsets, self.window, prefix_length):
            yield entries, compute_fingerprints(
                sliding_window_view(data, prefix_length)[entries["place"]]
            )

    def _repeated(
        self, data: np.ndarray, offsets: np.ndarray, duplicate_counts: pa.Table
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of sampled entries and fingerprints that match ``duplicate_counts``."""
        duplicates, order = np.unique(
            unpack_binary(duplicate_counts["prints"], np.uint64)[0], return_index=True
        )
        n_salts = np.ceil(
            unpack_binary(duplicate_counts["counts"], np.int64)[0][order] / self.crowd
        )
        buffer, n_buffered = [], 0
        for entries, fingerprints in self._sampled(data, offsets):
            match_idx = np.searchsorted(duplicates, fingerprints) % len(duplicates)
            entries["ways"], is_duplicate = (
                n_salts[match_idx],
                duplicates[match_idx] == fingerprints,
            )
            buffer.append((entries[is_duplicate], fingerprints[is_duplicate]))
            n_buffered += is_duplicate.sum()
            if n_buffered >= _SORT_BATCH:
                yield tuple(map(np.concatenate, zip(*buffer)))
                buffer, n_buffered = [], 0
        if n_buffered:
            yield tuple(map(np.concatenate, zip(*buffer)))

    def _dealt(
        self, suffixes: Suffixes, fingerprints: np.ndarray
    ) -> list[pa.RecordBatch]:
        """Build one sorted run per target partition, deduplicating before the shuffle.

        Exact duplicates must be ordered earliest first. All but the first are emitted as spans.
        """
        first_idx = suffixes.distinct_in_order()
        entries = suffixes.entries[first_idx]
        salts = (entries["part"] + np.arange(len(first_idx))) % entries["ways"]
        targets = (self._owners(fingerprints[first_idx]) + salts) % self.parts
        order = np.argsort(targets, kind="stable")
        offsets = find_run_offsets(targets[order])
        runs = suffixes[first_idx[order]].front_coded(offsets)
        run_messages = _build_messages(
            targets[order][offsets[:-1]],
            entries=packed(runs.entries, offsets),
            tails=packed(runs.tails, runs.tail_bounds[offsets]),
            contexts=packed(
                runs.contexts, sizes_to_offsets(runs.entries["reach"])[offsets]
            ),
        )
        return [
            run_messages,
            _build_span_messages(np.delete(suffixes.entries, first_idx)),
        ]

    def _windows(self, suffixes: Suffixes, distance: int) -> Suffixes:
        """Return the window starting ``distance`` bytes before each suffix as a new suffix."""
        entries = suffixes.entries.copy()
        left_context = suffixes.left[:, :distance][:, ::-1]
        entries["place"] -= distance
        entries["ways"], entries["reach"], entries["length"] = 1, 0, self.window
        right = np.hstack([left_context, suffixes.right[:, : self.window - distance]])
        return Suffixes(entries, right, suffixes.left[:, :0])

    def _owners(self, fingerprints: np.ndarray) -> np.ndarray:
        """Map fingerprints to partition ids using range partitioning."""
        return (fingerprints >> np.uint64(32)).astype(np.int64) * self.parts >> 32


def _concat_arrays(arrays: list[np.ndarray], dtype: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, dtype), *arrays])


def _build_counts_table(
    targets: np.ndarray, sender: int, fingerprints: np.ndarray, counts: np.ndarray
) -> pa.Table:
    offsets = find_run_offsets(targets)
    return pa.table(
        {
            "part": targets[offsets[:-1]].astype(np.int32),
            "sender": np.full(len(offsets) - 1, sender, np.int32),
            "prints": packed(fingerprints, offsets),
            "counts": packed(counts.astype(np.int64), offsets),
        }
    )


def _build_messages(targets: np.ndarray, **payloads: pa.Array) -> pa.RecordBatch:
    defaults = dict.fromkeys(
        ["entries", "tails", "contexts", "spans"], pa.repeat(b"", len(targets))
    )
    return pa.record_batch({"part": targets.astype(np.int32), **defaults, **payloads})


def _build_span_messages(entries: np.ndarray) -> pa.RecordBatch:
    """Report each entry's full byte range to its source partition as a duplicate span."""
    entries = entries[np.argsort(entries["part"])]
    spans = np.empty(len(entries), _SPAN)
    offsets = find_run_offsets(entries["part"])
    spans["start"] = entries["place"] - entries["reach"]
    spans["end"] = entries["place"] + entries["length"]
    return _build_messages(entries["part"][offsets[:-1]], spans=packed(spans, offsets))


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Sort spans by start offset and merge those that overlap."""
    spans = spans[np.argsort(spans["start"])]
    ends = np.maximum.accumulate(spans["end"])
    is_span_start = np.ones(len(spans), bool)
    is_span_start[1:] = spans["start"][1:] >= ends[:-1]
    merged = spans[is_span_start]
    merged["end"] = ends[np.roll(is_span_start, -1)]
    return merged
