"""Score toxicity by matching a weighted lexicon against normalized text with Aho-Corasick.

Character folding reverses common obfuscations: case, accents, invisible characters, homoglyphs,
and digits or symbols substituted for letters. Lexicons can be handwritten or learned from labels.
"""

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, desc, sqrt, xxhash64

from ratehouse.llm.arrays import iter_slices, unlisted
from ratehouse.llm.frames import apply_kernel, valid_text_bytes
from ratehouse.sources.scratch import materialize

# Maps each Latin letter to the digits and Cyrillic, Greek and other letters that resemble it.
# "1" and "I" can represent either "l" or "i", so those two letters are folded together.
HOMOGLYPHS = {
    "a": "4аАαΑ",
    "b": "8вВΒ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "3еЕεΕ",
    "g": "9ɡ",
    "h": "нНһΗ",
    "i": "1lıіІιΙӏł",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "0оОοΟø",
    "p": "рРρΡ",
    "s": "5ѕЅ",
    "t": "7тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}

# Symbols that are treated as letters unless they end a word.
SYMBOL_SUBSTITUTIONS = {"@": "a", "$": "s"}

# Allowlist of common phrases in which an otherwise offensive word is harmless.
HARMLESS_PHRASES = (
    "circus clown",
    "clown fish",
    "idiot proof",
    "keep it simple stupid",
    "loser tree",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
)

# Candidate length normalization pivots evaluated during training.
_LENGTH_PIVOTS = [100, 400, 1_600, 6_400]

# L1 regularization strength, in log loss per unit of weight.
_L1_PENALTY = 0.25

# L2 regularization strength, applied to weight**2 / 2. Spreads weight across co-occurring terms.
_L2_PENALTY = 0.03

# Prefix lengths for candidate stems, and the maximum length of a candidate term.
_STEM_LENGTHS = range(4, 8)
_MAX_TERM_LENGTH = 64

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_SYMBOL_PATTERN = re.compile(r"[@$](?=[@$]?\w)")


@dataclass(frozen=True)
class Lexicon:
    """Entries weighted in log odds, plus a bias giving the log odds of a text with no matches.

    An entry is a word or phrase; a trailing ``*`` makes its last word a prefix match. Matches
    inside one of the ``exceptions`` are ignored. An entry that matches n times contributes its
    weight times sqrt(n), and each text's total is divided by sqrt(1 + words / ``pivot``).
    """

    weights: Mapping[str, float]
    bias: float = -4.0
    pivot: float = 1_000
    exceptions: Collection[str] = HARMLESS_PHRASES


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add or replace ``score``, the probability (0 to 1) that ``text`` as a whole is toxic.

    Null and empty texts are scored from the bias alone. No other column is used.
    """
    return documents.withColumn("score", _scores(lexicon))


def drop_toxic(
    documents: DataFrame, lexicon: Lexicon, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that `score_toxicity` scores below the threshold, unmodified."""
    return documents.filter(_scores(lexicon) < threshold)


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    max_entries: int = 4_000,
    exceptions: Collection[str] = HARMLESS_PHRASES,
) -> Lexicon:
    """Learn a lexicon of weighted words and stems that predict a ``labels.toxic`` value of 1.

    Training uses a deterministic sample of at most ``max_examples`` labels and the ``max_entries``
    most discriminative terms. Examples are deduplicated, and labels other than 0 and 1 are
    ignored. With no toxic examples, the lexicon is empty and classifies no text as toxic.
    """
    labels_by_doc = labels.filter(col("toxic").cast("int").isin(0, 1)).groupBy("doc_id")
    doc_labels_df = labels_by_doc.agg(F.max(col("toxic").cast("int")).alias("toxic"))
    sample_df = doc_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    labeled_df = documents.select("doc_id", "text").join(broadcast(sample_df), "doc_id")
    examples_df = materialize(
        labeled_df.select(valid_text_bytes().alias("text"), "toxic").distinct()
    )

    terms = _select_discriminative_terms(examples_df, max_entries)
    candidate_lexicon = Lexicon(dict.fromkeys(terms, 0.0), exceptions=exceptions)
    schema = "words bigint, entries array<bigint>, counts array<bigint>"
    matches = apply_kernel(
        col("text"), lambda: LexiconMatcher(candidate_lexicon).matches, schema
    ).alias("found")
    features_df = examples_df.select("toxic", xxhash64("text").alias("key"), matches)
    table = features_df.toArrow().sort_by("key")
    targets = np.asarray(table["toxic"], float)
    fits = {
        pivot: _fit_logistic_regression(
            targets, *_compute_match_strengths(table["found"], pivot), len(terms)
        )
        for pivot in _LENGTH_PIVOTS
    }
    best_pivot, (_, bias, weights) = min(fits.items(), key=lambda fit: fit[1][0])
    term_weights = {
        term: float(weight) for term, weight in zip(terms, weights) if weight
    }
    return Lexicon(term_weights, bias, best_pivot, exceptions)


class CharFoldingTable(dict):
    """Lazily populated character folding table for `str.translate`."""

    def words(self, text: str) -> list[str]:
        """Normalize a text and split it into words."""
        if "@" in text or "$" in text:
            text = _SYMBOL_PATTERN.sub(
                lambda match: SYMBOL_SUBSTITUTIONS[match[0]], text
            )
        return text.translate(self).split()

    def __missing__(self, code_point: int) -> str:
        folded = ""
        for char in unicodedata.normalize(
            "NFKD", _HOMOGLYPH_TO_LATIN.get(chr(code_point), chr(code_point))
        ):
            if unicodedata.category(char) not in ("Mn", "Cf"):
                for letter in _HOMOGLYPH_TO_LATIN.get(char) or char.casefold():
                    folded += (
                        _HOMOGLYPH_TO_LATIN.get(letter, letter)
                        if letter.isalnum()
                        else " "
                    )
        self[code_point] = folded
        return folded


class LexiconMatcher:
    """Per-task Aho-Corasick matcher for a lexicon's entries and exceptions."""

    def __init__(self, lexicon: Lexicon):
        self._lexicon = lexicon
        self._weights = np.fromiter(lexicon.weights.values(), float)
        self._folding = CharFoldingTable()
        self._automaton = ahocorasick.Automaton()
        exception_entries = [(None, phrase) for phrase in lexicon.exceptions]
        for entry_index, phrase in [*enumerate(lexicon.weights), *exception_entries]:
            if words := self._folding.words(phrase):
                pattern = " " + " ".join(words) + ("" if phrase.endswith("*") else " ")
                self._automaton.add_word(pattern, (entry_index, len(pattern)))
        self._automaton.make_automaton()

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        row_indices, entry_indices, strengths = _compute_match_strengths(
            self.matches(texts), self._lexicon.pivot
        )
        weighted_sums = np.bincount(
            row_indices, self._weights[entry_indices] * strengths, len(texts)
        )
        return pa.array(_sigmoid(self._lexicon.bias + weighted_sums))

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return each text's word count (``words``), matched ``entries`` and their ``counts``."""
        int_list_type, results = pa.list_(pa.int64()), []
        for text in texts.to_pylist():
            words = self._folding.words(text.decode())
            counts = self._count(f" {' '.join(words)} ")
            results.append((len(words), list(counts), list(counts.values())))
        result_type = pa.struct(
            {"words": pa.int64(), "entries": int_list_type, "counts": int_list_type}
        )
        return pa.array(results, result_type)

    def _count(self, normalized_text: str) -> Counter:
        matches = self._automaton.iter(normalized_text) if len(self._automaton) else []
        counts, exception_start = Counter(), math.inf
        # Scan right to left, longest first, so an exception precedes every match it contains.
        for end, (entry_index, length) in sorted(
            matches, key=lambda match: (-match[0], -match[1][1])
        ):
            if entry_index is None:
                exception_start = min(exception_start, end - length)
            elif end - length < exception_start:
                counts[entry_index] += 1
        return counts


def _scores(lexicon: Lexicon) -> Column:
    return apply_kernel(
        valid_text_bytes(), lambda: LexiconMatcher(lexicon).scores, "double"
    )


def _select_discriminative_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Return the terms most overrepresented in toxic texts, among those found in at least two."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folding_table = CharFoldingTable()
        for batch, label in ((batch, label) for batch in batches for label in [0, 1]):
            for texts in iter_slices(
                batch["text"].filter(pc.equal(batch["toxic"], label))
            ):
                counts = Counter()
                for text in texts.to_pylist():
                    words = set(folding_table.words(text.decode()))
                    counts.update(words)
                    for length in _STEM_LENGTHS:
                        counts.update(
                            {
                                word[:length] + "*"
                                for word in words
                                if len(word) >= length
                            }
                        )
                terms = pa.array(counts, pa.string())
                doc_counts = np.fromiter(counts.values(), np.int64)
                yield pa.record_batch(
                    {"term": terms, "texts": doc_counts, "toxic": doc_counts * label}
                )

    base_rate = examples.agg(avg("toxic")).first()[0] or 0.0
    partial_counts_df = examples.mapInArrow(
        count_terms, "term string, texts bigint, toxic bigint"
    )
    term_counts_df = (
        partial_counts_df.groupBy("term")
        .sum("texts", "toxic")
        .toDF("term", "texts", "toxic")
    )
    doc_count = col("texts")
    toxic_count = col("toxic")
    is_discriminative = (toxic_count >= 2) & (
        toxic_count > doc_count * (base_rate + (1 - base_rate) / 3)
    )
    candidates_df = term_counts_df.filter(
        is_discriminative & (F.length("term") <= _MAX_TERM_LENGTH)
    )
    association_score = (toxic_count - base_rate * doc_count) / sqrt(doc_count)
    top_terms = [
        tuple(row)
        for row in candidates_df.orderBy(desc(association_score), "term").take(
            max_terms
        )
    ]
    # Drop stems that match no more texts than a longer term; they would only add false positives.
    redundant_stems = {
        (term[:length] + "*", *counts)
        for term, *counts in top_terms
        for length in _STEM_LENGTHS
        if term[length:] != "*"
    }
    return [
        term for term, *counts in top_terms if (term, *counts) not in redundant_stems
    ]


def _compute_match_strengths(
    matches: pa.Array, pivot: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, entry index and length-normalized weight multiplier of each match."""
    entry_indices, offsets = unlisted(pc.struct_field(matches, "entries"))
    row_indices = np.repeat(np.arange(len(matches)), np.diff(offsets))
    length_norms = (
        1 + np.asarray(pc.struct_field(matches, "words"))[row_indices] / pivot
    )
    return (
        row_indices,
        entry_indices,
        np.sqrt(unlisted(pc.struct_field(matches, "counts"))[0] / length_norms),
    )


def _fit_logistic_regression(
    targets: np.ndarray,
    row_indices: np.ndarray,
    entry_indices: np.ndarray,
    strengths: np.ndarray,
    num_entries: int,
) -> tuple[float, float, np.ndarray]:
    """Fit a logistic regression by coordinate descent and return its loss, bias and weights.

    Weights are non-negative, and regularization drops terms that only co-occur with predictive ones.
    """
    order = np.argsort(entry_indices, kind="stable")
    split_indices = np.searchsorted(entry_indices[order], np.arange(1, num_entries))
    columns = list(
        zip(
            np.split(row_indices[order], split_indices),
            np.split(strengths[order], split_indices),
        )
    )

    bias = -2.0
    weights = np.zeros(num_entries)
    weighted_sums = np.zeros(len(targets))
    for iteration in range(60):
        # Zero weights rarely become nonzero again, so most iterations update only the active set.
        for entry_index in (
            np.flatnonzero(weights) if iteration % 10 else range(num_entries)
        ):
            rows, values = columns[entry_index]
            probs = _sigmoid(bias + weighted_sums[rows])
            gradient = (
                values @ (targets[rows] - probs)
                - _L1_PENALTY
                - _L2_PENALTY * weights[entry_index]
            )
            step = gradient / (values**2 @ (probs * (1 - probs)) + _L2_PENALTY)
            step = max(min(step, 1.0), -1.0, -weights[entry_index])
            weights[entry_index] += step
            weighted_sums[rows] += step * values
        probs = _sigmoid(bias + weighted_sums)
        step = (targets.sum() - probs.sum()) / (probs @ (1 - probs) + 1)
        # Cap the bias so that a text with no matches is never classified as toxic.
        bias = min(bias + float(np.clip(step, -1, 1)), -0.5)
    log_loss = np.logaddexp(0, (bias + weighted_sums) * (1 - 2 * targets)).sum()
    return log_loss + (_L1_PENALTY + _L2_PENALTY * weights / 2) @ weights, bias, weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
