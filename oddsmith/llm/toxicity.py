"""Score toxicity using fuzzy matches against a lexicon of abusive terms and their context.

Every word is matched with a ``LexiconAutomaton``. Each match contributes evidence: the term's
weight, decayed per edit and scaled by a context window that distinguishes quoted or reported terms
from those directed at the reader. A logistic model maps total evidence and evidence density to a
score, so the training labels determine whether a single insult makes a long text toxic.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    length,
)

from oddsmith.llm.frames import map_chunks, expand_struct
from oddsmith.llm.levenshtein import NO_TERM, LexiconAutomaton
from oddsmith.llm.minhash import MinHash
from oddsmith.llm.near_dedup import find_candidate_buckets
from oddsmith.llm.sampling import sample_labelled_documents
from oddsmith.llm.words import WordBatch, list_array, lengths_to_offsets
from oddsmith.runtime import materialize

_EDIT_DECAY = 0.65
_MIN_TERM_CHARS_FOR_EDITS = (5, 9)
_MAX_TERM_CHARS = 40
_MIN_TERM_DOCS = 3
# Priors: the expected number of abusive words, and how much rarer they are than other words in
# clean documents.
_EXPECTED_TERMS = 30
_TOXIC_TO_CLEAN_RATIO = 20
# A fuzzy match of a term may be one of its inflections, so it gets much higher prior odds.
_VARIANT_ODDS = 0.2
_VARIANT_STEPS = 2

# Prior intercept and weights for total evidence and evidence density. With these, one plain
# occurrence of a full-weight term makes a text of any length toxic.
_PRIOR_COEFFICIENTS = (-4.0, 8.0, 1.0)
_CALIBRATION_STEPS = 500

_PUNCTUATION = string.punctuation + "“”„‘’«»…¡¿"
_OPENING_QUOTE_PATTERN = re.compile(r"[(\[]?[\"'“„‘«]")
_CLOSING_QUOTE_PATTERN = re.compile(r"[\"'”“’»][.,;:!?)\]]*$")


def normalise_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip leading and trailing punctuation."""
    return pc.utf8_trim(pc.utf8_lower(words), _PUNCTUATION)


@dataclass(frozen=True)
class ContextWindow:
    """Multipliers for a match's evidence, based on ``width`` words of context on each side.

    The default cues are English; quotation marks work in any language.
    """

    width: int = 8
    cue_width: int = 3
    quoted: float = 0.15
    reported: float = 0.35
    aimed: float = 1.5
    reporting_cues: frozenset[str] = frozenset(
        "said says wrote writes called calls quoted quotes word term insult slur".split()
    )
    aiming_cues: frozenset[str] = frozenset("you your you're youre yourself".split())

    def factor(self, window: Sequence[str], match_idx: int) -> float:
        """Return the multiplier for the word at ``match_idx`` in a window of unnormalised words."""
        preceding = {
            word.lower().strip(_PUNCTUATION)
            for word in window[:match_idx][-self.cue_width :]
        }
        reported_factor = self.reported if preceding & self.reporting_cues else 1.0
        if _is_quoted(window, match_idx):
            return self.quoted * reported_factor
        return self.aimed if preceding & self.aiming_cues else reported_factor


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon of lowercase terms, weighted by the probability that a plain use is abusive.

    ``innocent`` is an allowlist that maps benign words to the term they fuzzy-match. These words
    never count as matches, and the more of them a term has, the less its other misspellings weigh.
    """

    lexicon: Mapping[str, float]
    innocent: Mapping[str, str] = field(default_factory=dict)
    context: ContextWindow = ContextWindow()
    curve: tuple[float, float, float] = _PRIOR_COEFFICIENTS

    @cached_property
    def automaton(self) -> LexiconAutomaton:
        """The matcher: allows 0 edits for terms of up to 4 characters, 1 for up to 8, else 2."""
        return LexiconAutomaton(
            {
                term: sum(len(term) >= n for n in _MIN_TERM_CHARS_FOR_EDITS)
                for term in self.lexicon
            }
        )

    @cached_property
    def _n_lookalikes(self) -> Counter:
        return Counter(self.innocent.values())

    def verdict(self, text: Column | str, threshold: float = 0.7) -> Column:
        """Return a struct of ``score``, ``predicted`` (0 or 1) and the sorted matched ``terms``."""

        def score_batch(texts: pa.Array) -> tuple:
            features, terms = self.measure(texts)
            score = _predict_probability(features, self.curve)
            return score, (score >= threshold).astype(np.int32), terms

        return map_chunks(
            text, score_batch, "score double, predicted int, terms array<string>"
        )

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, list[list[str]]]:
        """Return each text's log-scaled evidence (total and per 100 words) and matched terms."""
        words = WordBatch.of(texts)
        distinct_words, word_ids = words.distinct()
        matches = self._suspects(distinct_words)
        offsets = lengths_to_offsets(words.counts)
        evidence = np.zeros(len(texts))
        terms = [set() for _ in range(len(texts))]
        for match_idx in np.flatnonzero(
            np.isin(word_ids, np.array(list(matches), int))
        ):
            text_idx = words.owner[match_idx]
            start = max(offsets[text_idx], match_idx - self.context.width)
            end = min(offsets[text_idx + 1], match_idx + self.context.width + 1)
            term, weight = matches[word_ids[match_idx]]
            window = words.strings[start:end].to_pylist()
            evidence[text_idx] += weight * self.context.factor(
                window, match_idx - start
            )
            terms[text_idx].add(term)
        density = 100 * evidence / np.maximum(words.counts, 1)
        return np.log1p([evidence, density]).T, [
            sorted(text_terms) for text_terms in terms
        ]

    def _suspects(self, words: pa.Array) -> dict[int, tuple[str, float]]:
        """Map the index of each matching word to its lexicon term and weight."""
        normalised = normalise_words(words)
        terms = list(self.lexicon)
        matches = {}
        term_ids, edits = self.automaton.match(normalised)
        match_indices = np.flatnonzero(term_ids != NO_TERM)
        for idx, word in zip(
            match_indices.tolist(), normalised.take(match_indices).to_pylist()
        ):
            term = terms[term_ids[idx]]
            weight = self.lexicon[term]
            if edits[idx]:
                weight *= _EDIT_DECAY ** edits[idx] / (1 + self._n_lookalikes[term])
            if word not in self.innocent:
                matches[idx] = term, weight
        return matches


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    *,
    known_terms: Sequence[str] = (),
    max_docs: int = 30_000,
    max_terms: int = 2_000,
    max_allowlist_size: int = 100_000,
) -> ToxicityModel:
    """Fit the lexicon and calibration on the full text of at most ``max_docs`` labelled documents.

    A word is added to the lexicon when its toxic and clean document frequencies make it more likely
    abusive than not. Close variants of a term need less evidence, and ``known_terms`` are added at
    full weight. Near-duplicates count once. Rows with a null id or label are ignored, and duplicate
    ids count once, with their maximum label. No terms are learned unless both classes are present.
    """
    sample = _deduplicate_sample(
        sample_labelled_documents(
            docs.select(id_col, text_col), labels.select(id_col, label_col), max_docs
        )
    )
    doc_freqs = materialize(_count_document_frequencies(sample))
    seed_terms = {term.lower(): 1.0 for term in known_terms}
    model = ToxicityModel(_select_lexicon_terms(doc_freqs, seed_terms, max_terms))
    benign_matches = _find_fuzzy_matches(doc_freqs.filter(col("n_clean") > 0), model)
    allowlist = benign_matches.orderBy(desc("n_clean"), "word").limit(
        max_allowlist_size
    )
    terms = list(model.lexicon)
    model = replace(
        model, innocent={row.word: terms[row.term] for row in allowlist.collect()}
    )
    return replace(model, curve=_fit_calibration(sample, model))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.7,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score``, ``predicted`` (1 if the score is at least ``threshold``) and ``terms``.

    Texts are never truncated. A text that is null, empty or has no matches is scored by the
    intercept alone and has no terms. Duplicate rows get identical results. Other columns are
    preserved unless they share a name with an output column. Empty input returns an empty DataFrame.
    """
    return expand_struct(docs, model.verdict(text_col, threshold))


def _is_quoted(window: Sequence[str], match_idx: int) -> bool:
    in_quote = False
    for word in window[:match_idx]:
        in_quote = (
            in_quote or bool(_OPENING_QUOTE_PATTERN.match(word))
        ) and not _CLOSING_QUOTE_PATTERN.search(word)
    has_open_quote = in_quote or bool(_OPENING_QUOTE_PATTERN.match(window[match_idx]))
    return has_open_quote and any(
        _CLOSING_QUOTE_PATTERN.search(word) for word in window[match_idx:]
    )


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates so rare words in a widely copied toxic document do not look abusive."""
    buckets = MinHash(n_bands=8, band_rows=4).sketch("text")["buckets"]
    sketches = materialize(sample.select("doc_id", buckets.alias("buckets")))
    duplicate_ids = (
        find_candidate_buckets(sketches)
        .filter("doc_id != hub")
        .select("doc_id")
        .distinct()
    )
    return sample.join(broadcast(materialize(duplicate_ids)), "doc_id", "left_anti")


def _count_document_frequencies(sample: DataFrame) -> DataFrame:
    """Count the toxic and clean documents that contain each word."""

    def split_words(texts: pa.Array) -> list[pa.Array]:
        words = WordBatch.of(texts)
        return [
            list_array(lengths_to_offsets(words.counts), normalise_words(words.strings))
        ]

    is_toxic = col("label").cast("int") == 1
    words = map_chunks("text", split_words, "words array<string>")["words"]
    return (
        sample.select("label", words.alias("words"))
        .select("label", explode(array_distinct("words")).alias("word"))
        .filter(length("word").between(1, _MAX_TERM_CHARS))
        .groupBy("word")
        .agg(count_if(is_toxic).alias("n_toxic"), count_if(~is_toxic).alias("n_clean"))
    )


def _select_lexicon_terms(
    doc_freqs: DataFrame, seed_terms: dict[str, float], max_terms: int
) -> dict[str, float]:
    """Return weights for the seed terms, terms with sufficient support, and their variants."""
    n_words, n_toxic, n_clean = doc_freqs.agg(
        count("*"), F.sum("n_toxic"), F.sum("n_clean")
    ).first()
    if not n_toxic or not n_clean:
        return seed_terms
    clean_share = n_clean / (n_toxic + n_clean)
    toxic_log_ratio = math.log(
        (1 - clean_share / _TOXIC_TO_CLEAN_RATIO) / (1 - clean_share)
    )
    evidence = col("n_toxic") * toxic_log_ratio - col("n_clean") * math.log(
        _TOXIC_TO_CLEAN_RATIO
    )

    def extend_lexicon(
        lexicon: dict[str, float], candidates: DataFrame, prior_odds: float
    ) -> dict[str, float]:
        top_candidates = (
            candidates.select(
                "word", (evidence + math.log(prior_odds)).alias("log_odds")
            )
            .filter(col("log_odds") > 0)
            .orderBy(desc("log_odds"), "word")
            .limit(max_terms + len(seed_terms) - len(lexicon))
        )
        return {
            word: 1 / (1 + math.exp(-x)) for word, x in top_candidates.collect()
        } | lexicon

    frequent_words = doc_freqs.filter(col("n_toxic") >= _MIN_TERM_DOCS)
    lexicon = extend_lexicon(
        seed_terms, frequent_words, min(_EXPECTED_TERMS / n_words, 0.01)
    )
    for _ in range(_VARIANT_STEPS):
        variants = _find_fuzzy_matches(
            doc_freqs.filter(evidence > 0), ToxicityModel(lexicon)
        )
        lexicon = extend_lexicon(lexicon, variants, _VARIANT_ODDS)
    # Sort by descending weight, since ties in edit distance resolve to the first term.
    return dict(sorted(lexicon.items(), key=lambda entry: -entry[1]))


def _find_fuzzy_matches(doc_freqs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return non-lexicon words within a term's edit distance limit, with its index as ``term``."""
    nearest = map_chunks("word", model.automaton.match, "term int, edits int")
    return expand_struct(doc_freqs, nearest).filter(col("edits") > 0)


def _predict_probability(features: np.ndarray, coefs: Sequence[float]) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh((coefs[0] + (features * coefs[1:]).sum(axis=1)) / 2)


def _fit_calibration(
    sample: DataFrame, model: ToxicityModel
) -> tuple[float, float, float]:
    """Fit a logistic regression on two features per document, regularised towards the prior.

    Each step uses an upper bound on the Hessian, so it cannot overshoot.
    """
    features_col = map_chunks(
        "text", lambda x: model.measure(x)[0].T, "amount double, density double"
    )
    training_df = sample.select(
        col("label").cast("double"), features_col.alias("measured")
    )
    examples = np.array(
        sorted(training_df.select("label", "measured.*").collect())
    ).reshape(-1, 3)
    labels, features = examples[:, 0], examples[:, 1:]
    design_matrix = np.insert(features, 0, 1.0, axis=1)
    coefs = np.array(_PRIOR_COEFFICIENTS)
    hessian_bound = design_matrix.T @ design_matrix / 4 + np.eye(3)
    for _ in range(_CALIBRATION_STEPS):
        gradient = (
            (_predict_probability(features, coefs) - labels) @ design_matrix
            + coefs
            - _PRIOR_COEFFICIENTS
        )
        coefs -= np.linalg.solve(hessian_bound, gradient)
    return tuple(coefs.tolist())
