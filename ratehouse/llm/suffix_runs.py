"""Build, merge and decode sorted, front-coded runs of sampled suffixes within a task.

The merge follows Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
Sampling follows Schleimer, Wilkerson and Aiken, "Winnowing" (2003): one position is selected from
each window based only on its content, so identical windows select the same relative position and
sorting only the sampled suffixes still finds every duplicate.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ratehouse.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    mix_hashes,
    find_run_offsets,
)

# A suffix starts at byte offset `place` in the texts of partition `part`. It represents the windows
# within `reach` bytes to the left and `length` bytes to the right. `shared` is the length of its
# longest common prefix (LCP) with the previous suffix in its run. Suffixes with the same prefix are
# salted across `ways` partitions for merging.
# Texts are sorted by `age` and then `tie`; texts equal on both keys are in the same partition.
ENTRY_DTYPE = np.dtype(
    [
        ("age", "<i8"),
        ("tie", "<i4"),
        ("part", "<i4"),
        ("place", "<u4"),
        ("ways", "<u4"),
        ("reach", "<u2"),
        ("length", "<u2"),
        ("shared", "<u2"),
    ]
)

# Positions are stored in the low 16 bits of a 32-bit key. The maximum value is a sentinel.
_NO_POSITION = 0xFFFF


@dataclass(frozen=True)
class Suffixes:
    """Entries with their suffix bytes (``right``) and reversed left context (``left``)."""

    entries: np.ndarray
    right: np.ndarray
    left: np.ndarray

    @classmethod
    def cut_from(cls, data: np.ndarray, entries: np.ndarray) -> "Suffixes":
        """Extract the entries' bytes as zero-padded rows. Entries must be sorted by position."""
        positions = entries["place"].astype(np.int64)
        left_width = int(entries["reach"].max())
        right_width = int(entries["length"].max())
        start = max(positions[0] - left_width, 0)
        padded = np.pad(
            data[start : positions[-1] + right_width], (left_width, right_width)
        )
        rows = sliding_window_view(padded, left_width + right_width)[positions - start]
        right = rows[:, left_width:] * _length_mask(entries["length"], right_width)
        return cls(
            entries,
            right,
            rows[:, :left_width][:, ::-1] * _length_mask(entries["reach"], left_width),
        )

    def __getitem__(self, indices: np.ndarray) -> "Suffixes":
        return Suffixes(self.entries[indices], self.right[indices], self.left[indices])

    def distinct_in_order(self) -> np.ndarray:
        """Return the first index of each distinct (suffix, left context) pair, in suffix order."""
        right_length, left_length = (
            _to_big_endian_bytes(self.entries[name]) for name in ["length", "reach"]
        )
        keys = _to_byte_strings(
            np.hstack([self.right, right_length, self.left, left_length])
        )
        return np.unique(keys, return_index=True)[1]

    def front_coded(self, run_offsets: np.ndarray) -> "Runs":
        """Front-code each sorted run, dropping the prefix a suffix shares with the previous one."""
        entries = self.entries.copy()
        lengths = self.entries["length"]
        max_lcps = np.minimum(lengths, np.roll(lengths, 1))
        entries["shared"] = np.minimum(_common_prefix_lengths(self.right), max_lcps)
        entries["shared"][run_offsets[:-1]] = 0
        width = self.right.shape[1]
        tails = self.right[
            _length_mask(lengths, width) & ~_length_mask(entries["shared"], width)
        ]
        return Runs(
            entries,
            run_offsets,
            tails,
            self.left[_length_mask(entries["reach"], self.left.shape[1])],
        )


@dataclass(frozen=True)
class Runs:
    """Concatenated front-coded runs. ``contexts`` holds the left context of each suffix."""

    entries: np.ndarray
    bounds: np.ndarray
    tails: np.ndarray
    contexts: np.ndarray

    @property
    def tail_bounds(self) -> np.ndarray:
        """Offsets of each entry's non-shared bytes in ``tails``."""
        return sizes_to_offsets(self.entries["length"] - self.entries["shared"])

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        """Merge the runs and return the sort order of the entries and their LCP array.

        Each node of the loser tree stores the LCP of its loser and the winner. The suffix with
        the longer LCP with the previous output wins without a byte comparison. On a tie, comparison
        starts after the known prefix, so the bytes dropped by front coding are never needed.
        """
        tails, ends, n_runs = (
            self.tails.tobytes(),
            self.tail_bounds[1:],
            len(self.bounds) - 1,
        )
        base_offsets, ends = (ends - self.entries["length"]).tolist(), ends.tolist()
        parents = np.repeat(
            (np.arange(n_runs) + n_runs) // 2, np.diff(self.bounds)
        ).tolist()
        next_lcps = np.roll(self.entries["shared"], -1).astype(int)
        # An exhausted run (-1) always loses; an empty node (inf) keeps the first suffix it sees.
        next_lcps[self.bounds[1:] - 1] = -1
        next_lcps = next_lcps.tolist()
        losers = [0] * n_runs
        node_lcps = [math.inf] * n_runs

        def sift_up(entry: int, lcp: int, node: int) -> tuple[int, int]:
            while node:
                if node_lcps[node] > lcp:
                    losers[node], entry = entry, losers[node]
                    node_lcps[node], lcp = lcp, node_lcps[node]
                elif node_lcps[node] == lcp and 0 <= lcp < math.inf:
                    node_entry = losers[node]
                    entry_tail = tails[base_offsets[entry] + lcp : ends[entry]]
                    node_tail = tails[base_offsets[node_entry] + lcp : ends[node_entry]]
                    tail_lcp = _common_prefix(entry_tail, node_tail)
                    node_lcps[node] = lcp + tail_lcp
                    if (
                        node_tail[tail_lcp : tail_lcp + 1]
                        < entry_tail[tail_lcp : tail_lcp + 1]
                    ):
                        losers[node], entry = entry, node_entry
                node >>= 1
            return entry, lcp

        winner, lcp, order, lcps = 0, -1, [], []
        for run_start in self.bounds[:-1].tolist():
            winner, lcp = sift_up(run_start, 0, parents[run_start])
        while lcp >= 0:
            order.append(winner)
            lcps.append(lcp)
            winner, lcp = sift_up(winner + 1, next_lcps[winner], parents[winner])
        return np.array(order, np.int64), np.array(lcps, np.int64)

    def left(self) -> np.ndarray:
        """Unpack the left contexts into zero-padded rows, as in `Suffixes.left`."""
        mask = _length_mask(
            self.entries["reach"], int(self.entries["reach"].max(initial=1))
        )
        rows = np.zeros(mask.shape, np.uint8)
        rows[mask] = self.contexts
        return rows

    def decoded(self) -> Suffixes:
        """Decode the front-coded runs into full suffixes."""
        lengths = self.entries["length"]
        indices = np.arange(len(self.entries))
        base_offsets = self.tail_bounds[1:] - lengths
        right = np.zeros((len(lengths), lengths.max(initial=0)), np.uint8)
        for column in range(right.shape[1]):
            source_idx = np.maximum.accumulate(
                indices * (self.entries["shared"] <= column)
            )
            in_bounds = lengths > column
            right[in_bounds, column] = self.tails[
                base_offsets[source_idx[in_bounds]] + column
            ]
        return Suffixes(self.entries, right, self.left())

    def judge_windows(
        self, window: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each distance with the entry indices of its first and duplicate windows.

        The distance is how many bytes before its suffix a window starts. Two windows at the same
        distance are equal if no LCP between their sorted suffixes, or between their sorted left
        contexts, is shorter than that side of the window. All but the earliest are duplicates.
        """
        entries, left = self.entries, self.left()
        right_order, right_lcps = self.merge()
        left_order = np.argsort(_to_byte_strings(left), kind="stable")
        left_lcps = _common_prefix_lengths(left[left_order])
        corpus_order = np.lexsort((entries["place"], entries["tie"], entries["age"]))
        right_rank = np.argsort(right_order)[corpus_order]
        left_rank = np.argsort(left_order)[corpus_order]
        min_distance = window - entries["length"][corpus_order]
        max_distance = entries["reach"][corpus_order]
        for distance in range(int(max_distance.max(initial=0)) + 1):
            candidates = np.flatnonzero(
                (min_distance <= distance) & (distance <= max_distance)
            )
            right_group = np.cumsum(right_lcps < window - distance)[
                right_rank[candidates]
            ]
            left_group = np.cumsum(left_lcps < distance)[left_rank[candidates]]
            group_ids = right_group * (len(entries) + 1) + left_group
            is_first = np.zeros(len(candidates), bool)
            is_first[np.unique(group_ids, return_index=True)[1]] = True
            yield distance, corpus_order[candidates[is_first]], corpus_order[
                candidates[~is_first]
            ]


def sample_suffixes(
    data: np.ndarray, offsets: np.ndarray, window: int, prefix_length: int
) -> Iterator[np.ndarray]:
    """Yield batches of entries that represent every window within a text exactly once.

    Each window selects its minimizer: the position with the smallest hash among those with at
    least ``prefix_length`` bytes remaining in the window.
    """
    sizes = np.diff(offsets)
    n_windows = np.maximum(sizes - window + 1, 0)
    is_valid_start = np.tile([True, False], len(sizes)).repeat(
        np.ravel([n_windows, sizes - n_windows], "F")
    )
    n_candidates = window - prefix_length + 1
    batch_size = _NO_POSITION - window
    for start in range(0, len(data) - window + 1, batch_size):
        count = min(batch_size, len(data) - window + 1 - start)
        ngrams = np.ndarray(count + n_candidates - 1, "<u8", data, start, (1,))
        keys = (ngrams * GOLDEN_RATIO_64 >> np.uint64(48)).astype(np.uint32) << 16
        keys |= np.arange(len(keys), dtype=np.uint32)
        n_covered = 1
        while n_covered < n_candidates:
            shift = min(n_covered, n_candidates - n_covered)
            keys = np.minimum(keys[:-shift], keys[shift:])
            n_covered = n_covered + shift
        minimizers = keys.astype(np.uint16)
        minimizers[~is_valid_start[start : start + count]] = _NO_POSITION

        run_offsets = find_run_offsets(minimizers)
        valid_runs = np.flatnonzero(minimizers[run_offsets[:-1]] != _NO_POSITION)
        positions = minimizers[run_offsets[valid_runs]].astype(np.int64)
        entries = np.zeros(len(valid_runs), ENTRY_DTYPE)
        entries["place"], entries["reach"] = (
            start + positions,
            positions - run_offsets[valid_runs],
        )
        entries["length"] = run_offsets[valid_runs + 1] - 1 + window - positions
        yield entries


def compute_fingerprints(rows: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row of bytes."""
    hashes = np.zeros(len(rows), np.uint64)
    padded = np.zeros((len(rows), math.ceil(rows.shape[1] / 8) * 8), np.uint8)
    padded[:, : rows.shape[1]] = rows
    for chunk in padded.view("<u8").T:
        hashes = mix_hashes(hashes, chunk)
    return hashes


def _common_prefix(own: bytes, other: bytes) -> int:
    if own[:1] != other[:1]:
        return 0
    size = min(len(own), len(other))
    diff_bits = int.from_bytes(own[:size], "big") ^ int.from_bytes(other[:size], "big")
    return size - (diff_bits.bit_length() + 7) // 8


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    is_mismatch = np.ones((len(rows), rows.shape[1] + 1), bool)
    is_mismatch[1:, :-1] = rows[1:] != rows[:-1]
    return is_mismatch.argmax(axis=1)


def _length_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    return np.arange(width, dtype=lengths.dtype) < lengths[:, None]


def _to_big_endian_bytes(values: np.ndarray) -> np.ndarray:
    return values.astype(">u2").view(np.uint8).reshape(-1, 2)


def _to_byte_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()
