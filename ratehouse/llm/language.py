"""Language identification that combines a page's text with signals from its markup and URL.

    P(language | page) ~ P(text | language) * P(declared | language) * P(language | host)

The first factor is a naive Bayes model of byte trigrams. The other two are estimated from the
pages themselves, using each page's text-only posterior as a soft vote. A declared language is
therefore weighted by its observed reliability, and each host's prior is smoothed hierarchically
towards those of its domain, its top-level domain (TLD) and the whole corpus.
"""

import uuid
from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    element_at,
    exp,
    greatest,
    isnotnull,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from ratehouse.llm.arrays import to_struct_array, listed, iter_slices, unpack_binary
from ratehouse.llm.frames import apply_kernel, text_bytes, total
from ratehouse.operators.groups import Groups
from ratehouse.sources.scratch import materialize

# Language code for text that matches none of the known languages.
UNDETERMINED = "und"

# Limits the model size.
MAX_LANGUAGES = 256

_FEATURE_BITS = 15

# Fraction of each language's probability mass that is spread uniformly over all trigrams.
_SMOOTHING = 0.05

# Prior probability that a declared language is correct.
_TRUST = 0.9

# Keep slices small, since trigrams use several times as much memory as their text.
_SLICE_BYTES = 1024**2

# Translation table that lowercases A-Z and maps non-letter ASCII bytes to spaces.
_LETTERS = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
).lower()

_BOILERPLATE_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|aside|footer)\b.*?(?:</\1\s*>|\z)"
)
_MAIN_CONTENT_PATTERN = r"(?is)<(main|article)\b(?:.*</\1\s*>|.*)"
_MARKUP_PATTERN = r"<[^<>]*>|&#?\w{1,32};"
_DECLARATION_PATTERNS = [
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]+)""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]+)""",
]
_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
# Matches the registered domain, allowing for two-label suffixes such as "co.uk".
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"
_TLD_PATTERN = r"\.([a-z]{2,3})$"


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of hashed trigrams, one row per language, with `UNDETERMINED` last."""

    languages: list[str]
    log_probabilities: np.ndarray

    def weigh(self, texts: pa.Array) -> pa.Array:
        """Return a ``has_letters`` flag and per-language log ``likelihoods`` for each text.

        Overlapping trigrams are highly correlated, so n trigrams count as sqrt(n) observations.
        """
        features, offsets = _hash_trigrams(texts)
        counts = np.diff(offsets)
        log_likelihoods = np.zeros((len(texts), len(self.languages)))
        non_empty = np.flatnonzero(counts)
        for language_index, log_probs in enumerate(self.log_probabilities):
            sums = np.add.reduceat(
                log_probs.take(features), offsets[non_empty], dtype=np.float64
            )
            log_likelihoods[non_empty, language_index] = sums / np.sqrt(
                counts[non_empty]
            )
        rows = listed(
            log_likelihoods.ravel(), np.arange(len(texts) + 1) * len(self.languages)
        )
        return to_struct_array(has_letters=counts > 0, likelihoods=rows)


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Train a model on the trigram counts of ``text`` per ``lang``, skipping unlabelled rows."""
    lang_code = nullif(language_code(col("lang")), lit(UNDETERMINED)).alias("lang")
    labelled_df = documents.select(lang_code, text_bytes().alias("text")).filter(
        isnotnull("lang")
    )
    languages = sorted(
        row[0] for row in labelled_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    num_features = 2**_FEATURE_BITS

    def add_counts(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        for language, counts in zip(languages, sums.reshape(-1, num_features)):
            language_texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for texts in iter_slices(language_texts, _SLICE_BYTES):
                counts += np.bincount(_hash_trigrams(texts)[0], minlength=num_features)

    counts = total(labelled_df, len(languages) * num_features, add_counts).reshape(
        -1, num_features
    )
    freqs = counts / counts.sum(axis=1, keepdims=True).clip(1)
    probs = np.vstack(
        [
            (1 - _SMOOTHING) * freqs + _SMOOTHING / num_features,
            np.full(num_features, 1 / num_features),
        ]
    )
    return LanguageModel([*languages, UNDETERMINED], np.log(probs).astype(np.float32))


def extract_language_signals(pages: DataFrame) -> DataFrame:
    """Add or replace ``text``, ``declared`` and ``host``, extracted from ``html`` and ``url``.

    Text comes from the main content element if present. Boilerplate such as scripts and
    navigation is always removed.
    """
    cleaned_html = regexp_replace("html", _BOILERPLATE_PATTERN, " ")
    content = transform(
        array(cleaned_html),
        lambda html: coalesce(
            _regexp_extract_or_null(html, _MAIN_CONTENT_PATTERN, 0), html
        ),
    )[0]
    return pages.withColumns(
        {
            "text": regexp_replace(content, _MARKUP_PATTERN, " "),
            "declared": coalesce(
                *(
                    _regexp_extract_or_null(col("html"), pattern)
                    for pattern in _DECLARATION_PATTERNS
                )
            ),
            "host": _regexp_extract_or_null(lower(trim("url")), _HOST_PATTERN),
        }
    )


def identify_languages(
    signals: DataFrame,
    model: LanguageModel,
    key: str = "doc_id",
    prior_weight: float = 10.0,
) -> DataFrame:
    """Return ``key``, ``language``, ``confidence`` and ``text_language`` for each input row.

    ``signals`` has nullable ``text``, ``declared`` and ``host`` columns. ``language`` is the most
    probable language, with ties broken alphabetically, and ``confidence`` is its posterior.
    ``text_language`` is the text-only prediction, or null if the text has no letters; such rows
    are classified from the other signals. ``prior_weight`` is each prior's pseudo-count in pages.
    """
    score_schema = "has_letters boolean, likelihoods array<double>"
    text_scores = apply_kernel(
        text_bytes(), lambda: model.weigh, score_schema, _SLICE_BYTES
    )
    position = array_position(lit(model.languages), language_code(col("declared")))
    # 1-based language index; 0 means no declaration, and unknown codes map to UNDETERMINED.
    declared = zeroifnull(when(position == 0, len(model.languages)).otherwise(position))
    scored_df = signals.select(
        col(key).alias("key"),
        coalesce(col("host").cast("string"), lit("")).alias("host"),
        declared.cast("int").alias("declared"),
        text_scores.alias("text"),
    ).select("key", "host", "declared", "text.*")
    votes = _scale_array(_softmax(col("likelihoods")), col("has_letters").cast("int"))
    pages = materialize(scored_df.withColumn("votes", votes))

    num_langs = len(model.languages)
    vote_counts = np.zeros((num_langs + 1, num_langs))
    for row in _sum_votes(pages, "declared", "votes", num_langs).collect():
        vote_counts[row["declared"]] = row["declared_votes"]
    host_priors = _estimate_host_priors(
        pages,
        (vote_counts.sum(axis=0) + 1) / (vote_counts.sum() + num_langs),
        prior_weight,
    )
    prior = _smooth_vote_shares(
        col("host_votes"), col("votes"), col("prior"), prior_weight
    )
    declared_lookup = lit(
        _declaration_log_likelihoods(vote_counts, prior_weight).ravel()
    )
    declared_scores = F.slice(
        declared_lookup, col("declared") * num_langs + 1, lit(num_langs)
    )
    log_likelihoods = zip_with("likelihoods", declared_scores, _add)
    log_joint = zip_with(log_likelihoods, prior, lambda score, prob: score + log(prob))

    def argmax_language(scores_col: str) -> Column:
        max_position = array_position(scores_col, array_max(scores_col)).cast("int")
        return element_at(lit(model.languages), max_position)

    joined_df = (
        Groups(pages, ["host"])
        .join(pages, host_priors, "inner")
        .withColumn("joint", log_joint)
    )
    return joined_df.select(
        col("key").alias(key),
        argmax_language("joint").alias("language"),
        array_max(_softmax(col("joint"))).alias("confidence"),
        when(col("has_letters"), argmax_language("likelihoods")).alias("text_language"),
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    declared: Column,
    host: Column,
    wanted: Collection[str] | None = None,
    confidence: float = 0.5,
) -> DataFrame:
    """Keep documents that have letters and match a ``wanted`` language with enough ``confidence``.

    Rows are returned unchanged. ``wanted`` defaults to all of the model's languages except
    `UNDETERMINED`. Null and duplicate ids do not affect the result.
    """
    signal_cols = [declared.alias("declared"), host.alias("host")]
    key = f"_{uuid.uuid4().hex}"
    join_key = struct("doc_id", xxhash64("text").alias("text"), *signal_cols)
    signals = documents.select(join_key.alias(key), "text", *signal_cols)
    is_wanted = col("language").isin(
        list(model.languages[:-1] if wanted is None else wanted)
    )
    is_accepted = (
        is_wanted & (col("confidence") >= confidence) & isnotnull("text_language")
    )
    rejected_keys = materialize(
        identify_languages(signals, model, key).filter(~is_accepted).select(key)
    )
    return documents.join(rejected_keys, join_key == col(key), "anti")


def language_code(tag: Column) -> Column:
    """Extract the lowercase language code from a tag such as ``en-GB``, or null if it has none."""
    return _regexp_extract_or_null(lower(tag.cast("string")), r"^\s*([a-z]+)")


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the trigram centred on each letter byte; return the hashes and per-text offsets."""
    data, offsets = unpack_binary(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )
    letters = np.frombuffer(b" " + data.tobytes().translate(_LETTERS) + b"  ", np.uint8)
    centres = np.flatnonzero(letters[1:-2] != ord(" "))
    trigrams = np.ndarray(len(data), "<u4", letters, 0, (1,)) << 8
    hashes = (trigrams ^ trigrams >> 15) * np.uint32(0x9E3779B1) >> 32 - _FEATURE_BITS
    return hashes.take(centres).astype(np.intp), np.searchsorted(centres, offsets)


def _estimate_host_priors(
    pages: DataFrame, corpus_prior: np.ndarray, prior_weight: float
) -> DataFrame:
    """Return each ``host`` with its ``host_votes`` and a ``prior`` from its domain, TLD and corpus.

    The domain and TLD levels use leave-one-out estimates to avoid double-counting pages.
    """
    num_langs = len(corpus_prior)
    domain = coalesce(_regexp_extract_or_null(col("host"), _DOMAIN_PATTERN), "host")
    hosts = materialize(
        _sum_votes(pages, "host", "votes", num_langs).withColumn("domain", domain)
    )
    tld = regexp_extract("domain", _TLD_PATTERN, 1)
    domains = _sum_votes(hosts, "domain", "host_votes", num_langs).withColumn(
        "suffix", tld
    )
    # Safe to broadcast: there are fewer than 20,000 possible TLDs of up to three letters.
    tlds = broadcast(_sum_votes(domains, "suffix", "domain_votes", num_langs))
    domain_prior = _smooth_vote_shares(
        col("suffix_votes"), col("domain_votes"), lit(corpus_prior), prior_weight
    )
    domains_with_prior = domains.join(tlds, "suffix").withColumn("prior", domain_prior)
    host_prior = _smooth_vote_shares(
        col("domain_votes"), col("host_votes"), col("prior"), prior_weight
    )
    joined_df = Groups(hosts, ["domain"]).join(hosts, domains_with_prior, "inner")
    return materialize(
        joined_df.select("host", "host_votes", host_prior.alias("prior"))
    )


def _declaration_log_likelihoods(
    vote_counts: np.ndarray, prior_weight: float
) -> np.ndarray:
    """Return log P(declared | language), one row per declaration. Row 0 (undeclared) is zero."""
    num_langs = vote_counts.shape[1]
    counts = vote_counts[1:] + prior_weight * (
        _TRUST * np.eye(num_langs) + (1 - _TRUST) / num_langs
    )
    return np.vstack([np.zeros(num_langs), np.log(counts / counts.sum(axis=0))])


def _sum_votes(df: DataFrame, key: str, votes_col: str, num_langs: int) -> DataFrame:
    sums = array(*(F.sum(col(votes_col)[i]) for i in range(num_langs)))
    return df.groupBy(key).agg(sums.alias(f"{key}_votes"))


def _smooth_vote_shares(
    votes: Column, own_votes: Column, prior: Column, prior_weight: float
) -> Column:
    """Return the vote distribution excluding ``own_votes``, smoothed with a Dirichlet prior."""
    other_votes = zip_with(votes, own_votes, lambda x, y: greatest(x - y, lit(0.0)))
    return _normalize(
        zip_with(other_votes, _scale_array(prior, lit(prior_weight)), _add)
    )


def _softmax(logits: Column) -> Column:
    return _normalize(transform(logits, lambda value: exp(value - array_max(logits))))


def _normalize(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        return aggregate(
            values, lit(0.0), _add, lambda acc: _scale_array(values, 1 / acc)
        )

    return transform(array(weights), divide_by_sum)[0]


def _scale_array(values: Column, factor: Column) -> Column:
    return transform(values, lambda value: value * factor)


def _add(left: Column, right: Column) -> Column:
    return left + right


def _regexp_extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    return nullif(regexp_extract(text, pattern, group), lit(""))
