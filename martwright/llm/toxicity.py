"""Toxicity scoring with a weighted lexicon that can be extended and calibrated on labelled documents.

Each text is normalised (see ``folding``) and matched against all terms and exception phrases in one Aho-Corasick pass.
Its raw score (``evidence``) is the total weight of the matches outside any exception. Dividing that by a power of the
word count gives the density ``d``, and the final score is ``d / (d + midpoint)``. Scoring requires no shuffle.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.numbers import total
from martwright.llm.arrays import to_strings, get_lengths, iter_batch_slices
from martwright.llm.batches import MAX_CHUNK_BYTES, with_computed_columns
from martwright.llm.folding import extract_normalised_words
from martwright.session import get_shuffle_partitions
from martwright.storage.scratch import materialize_measuring

MAX_LABELLED = 30_000
MAX_TERMS = 20_000

_STEM_LENGTHS = range(4, 8)
_MAX_TERM_LENGTH = 64
_LENGTH_EXPONENTS = (0.25, 0.5, 1.0, 0.1)

# Common abusive English terms by weight: almost always toxic, usually toxic, and context-dependent.
_TOXIC_TERMS_BY_WEIGHT = {
    5.0: "asshole*, bastard*, bitch*, cunt*, dickhead*, dumbass*, fuck*, motherfuck*, scumbag*, shithead*, "
    "kill yourself, piece of shit",
    4.0: "cretin, cretins, idiot*, imbecile*, moron*, scum, shit, slut, sluts, twat, wanker*, whore, go to hell",
    1.5: "dumb, jerk, loser, losers, stupid, hate you, shut up",
}
# Harmless phrases that contain one of those terms.
_ALLOWED_PHRASES = (
    "dumb luck",
    "dumb terminal",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "soap scum",
)


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms. A term is one or more whole words; a trailing ``*`` makes the last word a prefix match."""

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()
    """Allowlisted phrases; matches inside them are ignored."""
    length_exponent: float = 0.25
    midpoint: float = 0.75
    """The density that maps to a score of 0.5."""

    def measure(self, text: str) -> tuple[float, int]:
        """Return the raw score and word count. Only the highest-weighted match starting at each word counts."""
        words = extract_normalised_words(text)
        matches = (
            self._automaton.iter(f" {' '.join(words)} ") if len(self._automaton) else ()
        )
        max_weight_by_start, exception_end = {}, -1
        for start, weight, end in sorted(
            (end - length, weight, end) for end, (length, weight) in matches
        ):
            if weight == -math.inf:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                max_weight_by_start[start] = weight
        return sum(max_weight_by_start.values()), len(words)

    def density(self, raw_scores: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Normalise raw scores by text length."""
        return raw_scores / np.maximum(word_counts, 1) ** self.length_exponent

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        terms = sorted(
            (weight, term) for term, weight in self.weights.items() if weight > 0
        )
        for weight, phrase in [
            *terms,
            *((-math.inf, phrase) for phrase in self.exceptions),
        ]:
            if normalised := _normalise_term(phrase):
                pattern = f" {normalised} ".removesuffix("* ")
                automaton.add_word(pattern, (len(pattern), weight))
        automaton.make_automaton()
        return automaton


ENGLISH_LEXICON = Lexicon(
    {
        term: weight
        for weight, terms in _TOXIC_TERMS_BY_WEIGHT.items()
        for term in terms.split(", ")
    },
    _ALLOWED_PHRASES,
)
"""A small default seed lexicon."""


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon = ENGLISH_LEXICON, text_column: str = "text"
) -> DataFrame:
    """Add a document-level toxicity ``score`` from 0 to 1, replacing any existing column of that name.

    Null and empty texts score 0. Rows are scored independently, so duplicates and empty input need no special handling.
    """
    return with_computed_columns(
        docs, text_column, lambda texts: [_score_texts(lexicon, texts)], "score double"
    )


def drop_toxic(
    docs: DataFrame,
    lexicon: Lexicon = ENGLISH_LEXICON,
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Keep the rows that score below ``threshold``, leaving their columns unchanged."""
    scored = score_toxicity(
        docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text")),
        lexicon,
    )
    return scored.filter(F.col("score") < threshold).select("row.*")


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    seed_lexicon: Lexicon = ENGLISH_LEXICON,
    max_labelled: int = MAX_LABELLED,
    max_terms: int = MAX_TERMS,
) -> Lexicon:
    """Extend ``seed_lexicon`` with learned toxic words and stems, then calibrate the length exponent and midpoint.

    Trains on at most ``max_labelled`` documents, sampled by id hash, and adds up to ``max_terms`` of the most
    significant terms. Label rows with a null are ignored; duplicate ids are reduced to their maximum label and text.
    Returns ``seed_lexicon`` unchanged unless there are both toxic and clean examples.
    """
    valid_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("boolean").alias("toxic")
    ).dropna()
    sample = (
        valid_labels.groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_labelled)
    )
    texts = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")
    )
    examples = (
        texts.join(F.broadcast(sample), "id")
        .groupBy("id", "toxic")
        .agg(F.max("text").alias("text"))
    )
    examples, counts = materialize_measuring(
        examples, "examples", toxic=F.count_if("toxic"), all=F.count("*")
    )
    if counts["toxic"] in (0, counts["all"]):
        return seed_lexicon
    return _calibrate_lexicon(
        replace(
            seed_lexicon, weights=_learn_term_weights(examples, seed_lexicon, max_terms)
        ),
        examples,
    )


def _normalise_term(term: str) -> str:
    words = " ".join(extract_normalised_words(term))
    return words + "*" if words and term.endswith("*") else words


def _measure_texts(lexicon: Lexicon, texts: pa.Array) -> np.ndarray:
    return np.array([lexicon.measure(text) for text in to_strings(texts)], np.float64).T


def _score_texts(lexicon: Lexicon, texts: pa.Array) -> np.ndarray:
    density = lexicon.density(*_measure_texts(lexicon, texts))
    return density / (density + lexicon.midpoint)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's ``clean`` document count and a hash of its adjacent words in each toxic document."""
    for batch in batches:
        for chunk in iter_batch_slices(get_lengths(batch["text"]), MAX_CHUNK_BYTES):
            clean_counts, contexts = Counter(), set()
            for text, is_toxic in zip(
                to_strings(batch["text"][chunk]), batch["toxic"][chunk].to_pylist()
            ):
                words = extract_normalised_words(text)
                if is_toxic:
                    contexts.update(
                        dict(zip(words, zip(["", *words], [*words[1:], ""]))).items()
                    )
                else:
                    clean_counts.update(set(words))
            hashes = [
                xxhash.xxh32_intdigest(" ".join(neighbours).encode())
                for _, neighbours in contexts
            ]
            yield pa.record_batch(
                {
                    "term": pa.array(
                        [*clean_counts, *(word for word, _ in contexts)], pa.string()
                    ),
                    "clean": pa.array(
                        [*clean_counts.values(), *[0] * len(hashes)], pa.int64()
                    ),
                    "context": pa.array(
                        [None] * len(clean_counts) + hashes, pa.int64()
                    ),
                }
            )


def _learn_term_weights(
    examples: DataFrame, seed_lexicon: Lexicon, max_terms: int
) -> dict[str, float]:
    """Return weights for terms significantly associated with toxicity, plus seed terms the examples do not contradict.

    Toxic occurrences are counted by distinct context. Otherwise every rare word in a heavily duplicated toxic document
    would look toxic. Words that are not significant on their own are aggregated by stem. A term's weight grows with
    the log-odds of a toxic occurrence.
    """
    repartitioned = examples.repartition(
        get_shuffle_partitions(examples.sparkSession), "id"
    )
    counts = repartitioned.mapInArrow(
        _count_words, "term string, clean long, context long"
    )
    word_stats = counts.groupBy("term").agg(
        F.count_distinct("context").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    totals = {
        "toxic": total(toxic),
        "all": total(toxic + clean),
        "tested": F.count_if(toxic > 1),
    }
    word_stats, totals = materialize_measuring(word_stats, "word-uses", **totals)

    base_rate = (totals["toxic"] + 1) / (totals["all"] + 2)
    toxic_rate = toxic / (toxic + clean)
    log_likelihood_ratio = toxic * F.log(toxic_rate / base_rate) + F.coalesce(
        clean * F.log((1 - toxic_rate) / (1 - base_rate)), F.lit(0.0)
    )
    is_significant = (toxic_rate > (1 + base_rate) / 2) & (
        log_likelihood_ratio > math.log(totals["tested"] + 1) + 2
    )
    stems = F.array_distinct(
        F.array(
            *(F.concat(F.left("term", F.lit(n)), F.lit("*")) for n in _STEM_LENGTHS)
        )
    )
    stem_stats = (
        word_stats.filter(~is_significant)
        .withColumn("term", F.explode(stems))
        .groupBy("term")
    )
    stem_stats = stem_stats.agg(
        F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")
    )
    learned = (
        word_stats.filter(F.length("term") <= _MAX_TERM_LENGTH)
        .union(stem_stats)
        .filter(is_significant)
    )
    weight = F.log1p(toxic / (clean + 0.5))
    learned = (
        learned.orderBy(log_likelihood_ratio.desc(), "term")
        .limit(max_terms)
        .select("term", weight)
    )

    seed_stats = word_stats.filter(
        F.col("term").isin([_normalise_term(term) for term in seed_lexicon.weights])
    )
    rejected_terms = {
        row.term for row in seed_stats.filter(clean > toxic + 2).collect()
    }
    seed_weights = {
        term: weight
        for term, weight in seed_lexicon.weights.items()
        if _normalise_term(term) not in rejected_terms
    }
    return seed_weights | dict(learned.collect())


def _calibrate_lexicon(lexicon: Lexicon, examples: DataFrame) -> Lexicon:
    """Choose the length exponent and midpoint that minimise misclassifications, counting duplicates once."""
    measured = with_computed_columns(
        examples,
        "text",
        lambda texts: _measure_texts(lexicon, texts),
        "evidence double, words double",
    )
    features = measured.select("evidence", "words", "toxic").distinct().toArrow()
    raw_scores, word_counts, is_toxic = (
        column.to_numpy()[features["evidence"].to_numpy() > 0]
        for column in features.columns
    )
    if not is_toxic.any():
        return lexicon

    def fit_midpoint(exponent: float) -> tuple[int, Lexicon]:
        candidate = replace(lexicon, length_exponent=exponent)
        densities, inverse = np.unique(
            candidate.density(raw_scores, word_counts), return_inverse=True
        )
        error_deltas = np.cumsum(
            np.concatenate(([0], np.bincount(inverse, np.where(is_toxic, 1, -1))[:-1]))
        )
        split_index = int(error_deltas.argmin())
        lower_density = densities[split_index - 1] if split_index else densities[0] / 4
        return error_deltas[split_index], replace(
            candidate, midpoint=math.sqrt(lower_density * densities[split_index])
        )

    return min(map(fit_midpoint, _LENGTH_EXPONENTS), key=lambda result: result[0])[1]
