"""Language of whole texts from the language of every word, so that mixed texts are seen as such.

A linear-chain conditional random field labels the words. A word speaks through
its affixes, its byte trigrams and, if it is in the lexicon learned from the
sample, itself; learned transitions say how rarely writers switch. The
forward-backward algorithm gives each word's probabilities, and their mean over
a text is the text's.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cashlane.llm.textbytes import SpanHasher, bounded, mix, utf8, word_spans

#: The sample to learn from: so many texts per language, of each at most so many characters.
SAMPLE_TEXTS, SAMPLE_CHARACTERS = 400, 2000
UNKNOWN = "und"

#: Words of a text that form one chain; longer texts are a row of chains.
CHAIN = 64
_WEIGHTS = 1 << 16
_LEXICON_COUNT = 5
_PREFIXES, _SUFFIXES, _GRAM = (1, 2, 3), (1, 2, 3, 4), 3
_TURNS, _RATE, _DECAY = 40, 0.5, 1e-4

# Words are runs of ASCII letters and of bytes that encode other characters.
_NO_LETTER = np.ones(256, bool)
_NO_LETTER[65:91] = _NO_LETTER[97:123] = _NO_LETTER[128:] = False


def _word_features(hasher: SpanHasher, starts: np.ndarray, ends: np.ndarray, lexicon: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weight rows of each word: affixes and the word itself (one column each), and its trigrams with where each word's begin."""
    slot = lambda hashes, kind: (mix(hashes + np.uint64(kind)) & np.uint64(_WEIGHTS - 1)).astype(np.int64)
    words = hasher.spans(starts, ends)
    known = lexicon[np.minimum(np.searchsorted(lexicon, words), len(lexicon) - 1)] == words if len(lexicon) else np.zeros(len(words), bool)
    fixed = [np.where(known, slot(words, 1), 0)]
    fixed += [slot(hasher.spans(starts, np.minimum(starts + n, ends)), 10 + n) for n in _PREFIXES]
    fixed += [slot(hasher.spans(np.maximum(ends - n, starts), ends), 20 + n) for n in _SUFFIXES]
    counts = np.maximum(ends - starts - _GRAM + 1, 1)  # a shorter word is its own only gram
    first = np.cumsum(counts) - counts
    at = np.arange(counts.sum()) - np.repeat(first - starts, counts)
    return np.stack(fixed, axis=1), slot(hasher.spans(at, np.minimum(at + _GRAM, np.repeat(ends, counts))), 30), first


def chain_probabilities(scores: np.ndarray, used: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains by words by labels: label probabilities, and expected counts of each transition.

    ``used`` marks the words of each chain; unused places stand at its end.
    """
    local, moves = np.exp(scores - scores.max(axis=2, keepdims=True)), np.exp(transitions)
    forward, backward = np.empty_like(local), np.ones_like(local)
    forward[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, local.shape[1]):
        step = (forward[:, t - 1] @ moves) * local[:, t]
        forward[:, t] = step / step.sum(axis=1, keepdims=True)
    expected = np.zeros_like(moves)
    for t in range(local.shape[1] - 2, -1, -1):
        ahead = local[:, t + 1] * backward[:, t + 1] * used[:, t + 1, None]
        step = np.where(used[:, t + 1, None], ahead @ moves.T, 1)
        backward[:, t] = step / step.sum(axis=1, keepdims=True)
        total = ((forward[:, t] @ moves) * ahead).sum(axis=1, keepdims=True)
        expected += (forward[:, t].T @ (ahead / np.where(total > 0, total, 1))) * moves
    both = forward * backward
    return both / both.sum(axis=2, keepdims=True), expected


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: np.ndarray

    def word_scores(self, hasher: SpanHasher, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        fixed, grams, first = _word_features(hasher, starts, ends, self.lexicon)
        return self.weights[fixed].sum(axis=1) + np.add.reduceat(self.weights[grams], first)

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Mean word probability of each language per text; zero for a text without words."""
        data, offsets = utf8(texts)
        starts, ends, owners = word_spans(data, offsets, _NO_LETTER)
        result = np.zeros((len(texts), len(self.languages)))
        if not len(starts) or not self.languages:
            return result
        hasher = SpanHasher(data, fold_case=True)
        _, sample, words = np.unique(hasher.spans(starts, ends), return_index=True, return_inverse=True)
        scores = self.word_scores(hasher, starts[sample], ends[sample])
        counts = np.bincount(owners, minlength=len(texts))
        place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
        chains = np.cumsum((place % CHAIN == 0)) - 1
        padded = np.zeros((chains[-1] + 1, CHAIN, len(self.languages)), np.float32)
        used = np.zeros(padded.shape[:2], bool)
        padded[chains, place % CHAIN] = scores[words]
        used[chains, place % CHAIN] = True
        found = chain_probabilities(padded, used, self.transitions)[0][chains, place % CHAIN]
        for label in range(len(self.languages)):
            result[:, label] = np.bincount(owners, found[:, label], len(texts)) / np.maximum(counts, 1)
        return result


def fit_model(texts: list[str], languages: list[str], seed: int = 1) -> LanguageModel:
    """Learn from texts of one language each; chains that join parts of two texts show how a switch looks."""
    names = tuple(sorted(set(languages)))
    data, offsets = utf8(pa.array(texts, pa.string()))
    starts, ends, owners = word_spans(data, offsets, _NO_LETTER)
    nothing = LanguageModel((), np.zeros((_WEIGHTS, 0), np.float32), np.zeros((0, 0), np.float32), np.zeros(0, np.uint64))
    if not len(starts):
        return nothing
    hasher = SpanHasher(data, fold_case=True)
    hashes, sample, words, seen = np.unique(hasher.spans(starts, ends), return_index=True, return_inverse=True, return_counts=True)
    lexicon = hashes[seen >= _LEXICON_COUNT]
    fixed, grams, first = _word_features(hasher, starts[sample], ends[sample], lexicon)
    repeats = np.diff(np.r_[first, len(grams)])
    labels = np.array([names.index(x) for x in languages])[owners]

    half = CHAIN // 4
    counts = np.bincount(owners, minlength=len(texts))
    place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    parts = np.flatnonzero(place % half == 0)
    lengths = np.diff(np.r_[parts, len(words)])
    order = np.random.default_rng(seed).permutation(len(parts))
    order[:len(order) // 2] = np.sort(order[:len(order) // 2])  # half of the chains go on in their own text
    rows = np.empty(len(parts), np.int64)
    rows[order] = np.arange(len(parts))
    left = np.zeros(len(parts) + 1, np.int64)
    left[rows] = lengths
    column = np.arange(len(words)) - np.repeat(parts, lengths) + np.repeat(np.where(rows % 2, left[rows - 1], 0), lengths)
    chain = np.repeat(rows // 2, lengths)
    used = np.zeros((chain.max() + 1, 2 * half), bool)
    used[chain, column] = True
    truth = np.zeros((*used.shape, len(names)), np.float32)
    truth[chain, column, labels] = 1
    moved = np.einsum("sti,stj->ij", truth[:, :-1], truth[:, 1:])

    weights, transitions = np.zeros((_WEIGHTS, len(names)), np.float32), np.zeros((len(names),) * 2, np.float32)
    squares, moved_squares = np.full_like(weights, 1e-6), np.full_like(transitions, 1e-6)
    for _ in range(_TURNS):
        scores = np.zeros_like(truth)
        scores[chain, column] = (weights[fixed].sum(axis=1) + np.add.reduceat(weights[grams], first))[words]
        found, expected = chain_probabilities(scores, used, transitions)
        error = (truth - found)[chain, column]
        gradient = np.empty_like(weights)
        for label in range(len(names)):
            per_word = np.bincount(words, error[:, label], len(sample))
            gradient[:, label] = (np.bincount(fixed.ravel(), np.repeat(per_word, fixed.shape[1]), _WEIGHTS)
                                  + np.bincount(grams, np.repeat(per_word, repeats), _WEIGHTS)) / len(words)
        gradient -= _DECAY * weights
        squares += gradient**2
        weights += _RATE * gradient / np.sqrt(squares)
        step = (moved - expected) / len(words) - _DECAY * transitions
        moved_squares += step**2
        transitions += _RATE * step / np.sqrt(moved_squares)
    return LanguageModel(names, weights, transitions, lexicon)


def labelled_sample(docs: DataFrame, texts: int = SAMPLE_TEXTS, characters: int = SAMPLE_CHARACTERS) -> tuple[list[str], list[str]]:
    """Up to ``texts`` texts of each language from ``docs`` (doc_id, text, lang), chosen by a hash of doc_id."""
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    rows = (docs.filter("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "lang", F.substring("text", 1, characters).alias("text"))
            .withColumn("place", F.row_number().over(first)).filter(F.col("place") <= texts).orderBy("lang", "place").collect())
    return [r.text for r in rows], [r.lang for r in rows]


def _judged(texts: pa.Array, model: LanguageModel) -> tuple[list[str], list[float], list[list[tuple[str, float]]]]:
    """Language, score and share of each language per text."""
    shares = model.shares(texts)
    best = shares.argmax(axis=1) if model.languages else None
    names, scores, maps = [], [], []
    for row, text in enumerate(texts.to_pylist()):
        known = shares[row].any() and any(map(str.isalpha, text))
        names.append(model.languages[best[row]] if known else UNKNOWN)
        scores.append(min(1.0, float(shares[row, best[row]])) if known else 0.0)
        maps.append(list(zip(model.languages, shares[row].tolist())) if known else [])
    return names, scores, maps


def language_of(text: Column, model: LanguageModel) -> Column:
    """The language of each text as a column expression, for filters that keep the row where it is."""

    @F.arrow_udf("string")
    def names(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            slices = bounded([pa.RecordBatch.from_arrays([texts], ["text"])], 0)
            yield pa.array([name for part in slices for name in _judged(part.column(0), model)[0]], pa.string())

    return names(text.cast("string"))


def detect(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: doc_id, lang_pred, score and shares (language to mean word probability, for mixed texts).

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text if the model learned no language. Whole texts count, however long;
    repeated rows are judged alike.
    """

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, 1):
            names, scores, maps = _judged(batch.column(1), model)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(maps, pa.map_(pa.string(), pa.float64()))],
                ["doc_id", "lang_pred", "score", "shares"])

    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(rows, f"doc_id {kind}, lang_pred string, score double, shares map<string, double>")


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, which no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """The language of every document, learned from the four fifths that are not held out."""
    docs = spark.read.parquet(f"{path}/documents.parquet")
    model = fit_model(*labelled_sample(docs.filter(~held_out(F.col("doc_id")))))
    return detect(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
