"""A hidden Markov language model, trained with Baum-Welch and scored with the forward algorithm.

Based on Rabiner, "A Tutorial on Hidden Markov Models" (1989). Each text is tokenized into
lowercase words plus an end token. The emission alphabet has one symbol for the end token, a
dedicated symbol for each of the most frequent words, and shared symbols that group the remaining
words by last byte. P(word | shared symbol) is the word's relative frequency within that symbol,
with additive smoothing of 0.5 over the observed words and one out-of-vocabulary word.

The full vocabulary is kept in a DataFrame without pruning. Only the most frequent words are
broadcast to tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    count,
    explode,
    floor,
    length,
    log10,
    log2,
    monotonically_increasing_id,
    substring,
    zeroifnull,
)

from ratehouse.llm.arrays import (
    sizes_to_offsets,
    append_to_rows,
    to_struct_array,
    listed,
    packed,
    iter_slices,
    split_words,
    unpack_binary,
)
from ratehouse.llm.frames import apply_kernel, text_bytes, total
from ratehouse.operators.groups import Groups
from ratehouse.sources.scratch import materialize

# Lower symbol IDs encode a word's last byte; higher IDs are dedicated to frequent words.
END_SYMBOL = 256

# Average pseudocount per symbol in each state's emission prior, distributed by corpus frequency.
_PRIOR_TOKENS = 2.0

# Maximum length of a broadcast word, in bytes. This bounds the size of the broadcast.
_LISTED_BYTES = 64

# A task flushes its buffered word counts once they exceed this many bytes.
_COUNT_BYTES = 24 * 1024**2

# Budget for the number of forward-probability lattice cells a task holds in memory at once.
_LATTICE_CELLS = 8 * 1024**2

_SCORE_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double, rare array<binary>"


@dataclass(frozen=True)
class Vocabulary:
    """Token counts from the training corpus.

    ``words`` and ``counts`` list the most frequent words by descending count. The first ``own``
    have dedicated symbols. ``sharers`` is the number of distinct words per shared symbol.
    """

    words: pa.Array
    counts: np.ndarray
    own: int
    symbol_counts: np.ndarray
    sharers: np.ndarray
    distinct: int

    @property
    def tokens(self) -> int:
        """The number of training tokens."""
        return int(self.symbol_counts.sum())

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and count. The count is 0 for words not in ``self.words``."""
        ranks = np.asarray(pc.index_in(words, self.words).fill_null(len(self.words)))
        data, offsets = unpack_binary(words)
        symbols = np.where(
            ranks < self.own, END_SYMBOL + 1 + ranks, data[offsets[1:] - 1]
        )
        return symbols.astype(np.uint16), np.append(self.counts, 0)[ranks]


@dataclass(frozen=True)
class HmmParameters:
    """Initial, transition (row-normalized) and emission (column-normalized) probabilities."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each sequence's exact log10 likelihood, marginalized over all state paths."""
        positions, step_offsets = _order_by_time_step(offsets)
        observations = symbols[positions]
        scales = np.empty(len(symbols))
        state_probs = self.start[None]
        ones = np.ones(len(self.start))
        for start, end in zip(step_offsets, step_offsets[1:]):
            forward = state_probs[: end - start] * self.emission.take(
                observations[start:end], axis=0
            )
            scale = np.matmul(forward, ones, out=scales[start:end])
            state_probs = forward @ self.transition / scale[:, None]
        scales[positions] = np.log10(scales)
        return np.add.reduceat(scales, offsets[:-1])

    def add_expected_counts(
        self, totals: np.ndarray, symbols: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Add expected start, transition and emission counts to ``totals``, stacked in that order."""
        states = len(self.start)
        transition = self.transition.astype(np.float32)
        emission = self.emission.astype(np.float32)
        positions, step_offsets = _order_by_time_step(offsets)
        observations = symbols[positions].astype(np.intp)
        scales = np.empty((len(symbols), 1), np.float32)
        lattice = emission.take(observations, axis=0)
        ones = np.ones((states, 1), np.float32)
        state_probs = self.start[None].astype(np.float32)
        for start, end in zip(step_offsets, step_offsets[1:]):
            forward = lattice[start:end]
            forward *= state_probs[: end - start]
            forward /= np.matmul(forward, ones, out=scales[start:end])
            state_probs = forward @ transition

        transition_sums = np.zeros((states, states))
        next_message = np.zeros((0, states), np.float32)
        for start, end in reversed(list(zip(step_offsets, step_offsets[1:]))):
            active_forward = lattice[start : start + len(next_message)]
            backward = next_message @ transition.T
            transition_sums += active_forward.T @ next_message
            active_forward *= backward
            next_message = (
                emission.take(observations[start:end], axis=0) / scales[start:end]
            )
            next_message[: len(backward)] *= backward

        totals[0] += lattice[: step_offsets[1]].sum(axis=0, dtype=np.float64)
        totals[1 : 1 + states] += transition_sums * self.transition
        for state in range(states):
            totals[1 + states :, state] += np.bincount(
                observations, lattice[:, state], len(emission)
            )


@dataclass(frozen=True)
class MarkovModel:
    """A trained model. ``word_counts`` has every training ``word``, ``ending`` and ``count``."""

    word_counts: DataFrame
    vocabulary: Vocabulary
    chain: HmmParameters


def train_markov_model(
    documents: DataFrame,
    states: int = 16,
    iterations: int = 6,
    own_symbols: int = 8_192,
    max_broadcast_words: int = 262_144,
    segment_tokens: int = 1_024,
) -> MarkovModel:
    """Train an HMM on all tokens in the ``text`` column, treating null text as empty.

    Each iteration aggregates expected counts across all partitions. To bound memory use, training
    splits long texts into sequences of at most ``segment_tokens``; scoring does not.
    ``max_broadcast_words`` caps the broadcast vocabulary and does not affect scores. Empty input
    produces a uniform model.
    """
    if not 0 <= own_symbols <= min(max_broadcast_words, 2**16 - END_SYMBOL - 1):
        raise ValueError(
            "own_symbols must be listed words, and all symbols must fit in 16 bits"
        )
    texts = documents.select(text_bytes().alias("text"))
    word_counts = _count_words(texts)
    vocabulary = _build_vocabulary(
        word_counts, texts.count(), own_symbols, max_broadcast_words
    )

    def encode(batch: pa.Array) -> pa.Array:
        words, offsets = split_words(batch)
        return packed(
            *append_to_rows(vocabulary.look_up(words)[0], offsets, END_SYMBOL)
        )

    symbols = apply_kernel(col("text"), lambda: encode, "binary").alias("symbols")
    sequences = materialize(texts.select(symbols))
    frequencies = (vocabulary.symbol_counts + 0.01) / (
        vocabulary.symbol_counts + 0.01
    ).sum()
    chain = _initialize_chain(frequencies, states if vocabulary.tokens else 1)
    for _ in range(iterations):
        chain = _reestimate_chain(
            compute_expected_counts(sequences, chain, segment_tokens), frequencies
        )
    return MarkovModel(word_counts, vocabulary, chain)


def compute_expected_counts(
    sequences: DataFrame, chain: HmmParameters, segment_tokens: int
) -> np.ndarray:
    """Sum `HmmParameters.add_expected_counts` over all rows of uint16-packed ``symbols``."""
    symbol_count, states = chain.emission.shape

    def accumulate_batch(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        for rows in iter_slices(batch["symbols"], 2 * _LATTICE_CELLS // states):
            symbols, offsets = unpack_binary(rows, np.uint16)
            starts = [
                np.arange(*span, segment_tokens) for span in zip(offsets, offsets[1:])
            ]
            segments = packed(symbols, np.concatenate([*starts, offsets[-1:]]))
            for chunk in iter_slices(segments, 3 * _LATTICE_CELLS // states):
                chain.add_expected_counts(
                    totals.reshape(-1, states), *unpack_binary(chunk, np.uint16)
                )

    return total(
        sequences, (1 + states + symbol_count) * states, accumulate_batch
    ).reshape(-1, states)


def score_documents(documents: DataFrame, model: MarkovModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per input row.

    ``score`` is the log10 probability of the full text under the HMM. ``base_score`` is the same
    under a unigram model with additive smoothing of 0.5. ``n_known`` counts the tokens seen in
    training. Null or empty text is scored as just the end token. IDs may be duplicated or null.
    """
    vocabulary, chain = model.vocabulary, model.chain

    def score_batch(texts: pa.Array) -> pa.Array:
        return _score_with_listed_words(texts, vocabulary, chain)

    scores = apply_kernel(text_bytes(), lambda: score_batch, _SCORE_SCHEMA).alias(
        "scores"
    )
    row_id = monotonically_increasing_id().alias("row")
    scored = materialize(
        documents.select("doc_id", scores).select(row_id, "doc_id", "scores.*")
    )

    # Non-broadcast words were scored as unseen. Correct for those found in the full vocabulary.
    rare_words = scored.select("row", explode("rare").alias("word"))
    matches_by_row = (
        Groups(rare_words, ["word"])
        .join(rare_words, model.word_counts, "inner")
        .groupBy("row")
    )
    correction = F.sum(log10((col("count") + 0.5) / 0.5))
    corrections = matches_by_row.agg(
        count("*").alias("found"), correction.alias("gain")
    )
    return scored.join(corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull("found")).alias("n_known"),
        *(
            (col(name) + zeroifnull("gain")).alias(name)
            for name in ["base_score", "score"]
        ),
    )


def _count_words(texts: DataFrame) -> DataFrame:
    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(tables).group_by("values", use_threads=False)
        return groups.aggregate([("counts", "sum")]).rename_columns(
            {"counts_sum": "counts"}
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in (
            chunk for batch in batches for chunk in iter_slices(batch["text"])
        ):
            buffer.append(
                pa.Table.from_struct_array(pc.value_counts(split_words(chunk)[0]))
            )
            if sum(table.nbytes for table in buffer) > _COUNT_BYTES:
                yield from merge_counts(buffer).to_batches()
                buffer = []
        if buffer:
            yield from merge_counts(buffer).to_batches()

    partial_counts = texts.mapInArrow(
        count_partition, "values binary, counts bigint"
    ).toDF("word", "count")
    counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    last_byte = conv(F.hex(substring("word", -1, 1)), 16, 10).cast("int")
    return materialize(counts.withColumn("ending", last_byte))


def _build_vocabulary(
    word_counts: DataFrame, n_texts: int, own_symbols: int, max_broadcast_words: int
) -> Vocabulary:
    """Collect the most frequent words, using a histogram of word counts to choose the cutoff."""
    token_counts, distinct_counts = np.zeros((2, END_SYMBOL), np.int64)
    by_last_byte = word_counts.groupBy("ending").agg(F.sum("count"), count("*"))
    for last_byte, n_tokens, n_distinct in by_last_byte.collect():
        token_counts[last_byte], distinct_counts[last_byte] = n_tokens, n_distinct

    short_words = word_counts.filter(length("word") <= _LISTED_BYTES)
    frequency_bin = floor(8 * log2("count")).alias("level")
    histogram = sorted(
        short_words.groupBy(frequency_bin).count().collect(), reverse=True
    )
    cutoff_index = np.searchsorted(
        np.cumsum([size for _, size in histogram]), max_broadcast_words, "right"
    )
    cutoff_bin = (
        histogram[cutoff_index]["level"] if cutoff_index < len(histogram) else 0
    )
    top_words = short_words.filter(frequency_bin > cutoff_bin).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])

    n_dedicated = min(own_symbols, len(top_words))
    counts = np.asarray(top_words["count"])
    last_bytes = np.asarray(top_words["ending"])[:n_dedicated]
    np.subtract.at(token_counts, last_bytes, counts[:n_dedicated])
    return Vocabulary(
        words=top_words["word"].cast(pa.binary()).combine_chunks(),
        counts=counts,
        own=n_dedicated,
        symbol_counts=np.concatenate([token_counts, [n_texts], counts[:n_dedicated]]),
        sharers=distinct_counts - np.bincount(last_bytes, minlength=END_SYMBOL),
        distinct=int(distinct_counts.sum()) + (n_texts > 0),
    )


def _initialize_chain(frequencies: np.ndarray, states: int) -> HmmParameters:
    """Initialize the HMM with a seeded random perturbation of the symbol frequencies per state.

    Most states are sticky (high self-transition probability), so they learn languages and topics.
    The rest switch between words and get larger perturbations, which lets them learn word order.
    """
    rng = np.random.default_rng(0)
    is_switching = np.arange(states) >= 0.6 * states
    noise = rng.lognormal(
        sigma=np.where(is_switching, 4, 1), size=(len(frequencies), states)
    )
    is_same_type = is_switching[:, None] == is_switching
    emission = frequencies[:, None] * noise / (noise @ is_same_type)
    switch_weights = is_same_type * rng.gamma(4, size=(states, states))
    weights = np.where(is_switching[:, None], switch_weights, np.eye(states))
    transition = 0.95 * weights / weights.sum(axis=1, keepdims=True) + 0.05 / states
    return HmmParameters(
        np.full(states, 1 / states), transition, emission / emission.sum(axis=0)
    )


def _reestimate_chain(counts: np.ndarray, frequencies: np.ndarray) -> HmmParameters:
    transitions, emissions = np.split(counts, [1 + counts.shape[1]])
    transitions = (transitions + 0.1) / (transitions + 0.1).sum(axis=1, keepdims=True)
    emissions = emissions + _PRIOR_TOKENS * len(frequencies) * frequencies[:, None]
    return HmmParameters(
        transitions[0], transitions[1:], emissions / emissions.sum(axis=0)
    )


def _score_with_listed_words(
    texts: pa.Array, vocabulary: Vocabulary, chain: HmmParameters
) -> pa.Array:
    """Score texts, treating non-broadcast words as unseen and returning them in ``rare``."""
    words, offsets = split_words(texts)
    symbols, counts = vocabulary.look_up(words)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    n_tokens = np.diff(offsets) + 1

    shared_indices = np.flatnonzero(symbols < END_SYMBOL)
    smoothed_totals = vocabulary.symbol_counts[:END_SYMBOL] + 0.5 * (
        vocabulary.sharers + 1
    )
    word_log_probs = np.log10(
        (counts[shared_indices] + 0.5) / smoothed_totals[symbols[shared_indices]]
    )
    log_likelihoods = chain.log10_likelihoods(
        *append_to_rows(symbols, offsets, END_SYMBOL)
    )

    end_count = vocabulary.symbol_counts[END_SYMBOL]
    numerators = np.bincount(
        text_indices, np.log10(counts + 0.5), len(texts)
    ) + np.log10(end_count + 0.5)
    denominator = np.log10(vocabulary.tokens + 0.5 * (vocabulary.distinct + 1))
    rare_offsets = sizes_to_offsets(counts == 0)[offsets]
    return to_struct_array(
        n_tokens=n_tokens,
        n_known=n_tokens - np.diff(rare_offsets) - (end_count == 0),
        base_score=numerators - n_tokens * denominator,
        score=log_likelihoods
        + np.bincount(text_indices[shared_indices], word_log_probs, len(texts)),
        rare=listed(words.filter(counts == 0), rare_offsets),
    )


def _order_by_time_step(offsets: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return the token indices in time-major order and the offsets of each time step.

    Sequences are sorted by descending length, so those still active always form a prefix.
    """
    lengths = np.diff(offsets)
    starts = offsets[np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = sizes_to_offsets(active_counts)
    time_steps = np.repeat(np.arange(len(active_counts)), active_counts)
    return (
        starts[np.arange(step_offsets[-1]) - step_offsets[time_steps]] + time_steps,
        step_offsets.tolist(),
    )
