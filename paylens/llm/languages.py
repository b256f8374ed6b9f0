"""Language identification in two steps: the family first, then the language within it.

Linear support vector machines decide between two classes each, first between
language families and then one-versus-one between the languages of the family
found. They see the letter pairs and triples of the words. A text's margin is
the mean over its letters, so each distinct word of a batch is scored once and
whole texts of any length cost a look-up per word.

Some class wins every duel, also for a text in none of the languages. So each
language also knows how usual its letter pairs and triples are, and how far a
text of random letters lies from that. A text beyond half that way scores low.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from paylens.llm.arrays import SMALL_BYTES, pieces, split_words

FAMILIES = {
    "germanic": ("da", "de", "en", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "pl", "ru", "sk", "uk"),
}
UNDECIDED = "und"
FEATURES = 1 << 12
SAMPLE_PER_LANGUAGE = 300
SCALE = 10.0
RAREST = 1e-5
DOUBT = 3.0
MIX = np.uint64(0xD6E8FEB86659FD93)


def family_of(language: str) -> str:
    """The family of a language code; a code that is in no family is one of its own."""
    return next((family for family, codes in FAMILIES.items() if language in codes), language)


def letter_features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(word, pair, triple)`` of every letter of the words: its word's index and two feature numbers.

    Only letters count, in lower case; the two ends of a word count as a space.
    """
    text = np.frombuffer(("\n".join(["", *words, ""]).lower()).encode("utf-32-le", "replace"), np.uint32)
    known, at = np.unique(text, return_inverse=True)
    letter = np.array([chr(c).isalpha() for c in known])[at]
    kept = letter | (text == 10)
    text, letter = text[kept].astype(np.uint64), letter[kept]
    word = np.cumsum(~letter) - 1
    here = np.flatnonzero(letter)
    pair = text[here - 1] * np.uint64(0x9E3779B97F4A7C15) + text[here] * np.uint64(0xC2B2AE3D27D4EB4F)
    triple = (pair ^ (pair >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + text[here + 1] * np.uint64(0xC2B2AE3D27D4EB4F)
    bits = np.uint64(64 - FEATURES.bit_length() + 1)
    return word[here], (pair * MIX >> bits).astype(np.int64), (triple * MIX >> bits).astype(np.int64)


def fit_svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the squared hinge loss of labels ``y`` (-1 or 1), both classes weighing the same."""
    weigh = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    step = 1 / (2 * float(weigh @ (np.einsum("ij,ij->i", x, x) + 1)) + penalty)
    w = ahead = np.zeros(x.shape[1] + 1, np.float32)
    for k in range(steps):
        slack = 2 * weigh * y * np.maximum(0, 1 - y * (x @ ahead[:-1] + ahead[-1]))
        new = ahead - np.float32(step) * (np.float32(penalty) * ahead - np.append(slack @ x, slack.sum()))
        w, ahead = new, new + np.float32(k / (k + 3)) * (new - w)
    return w[:-1], float(w[-1])


@dataclass
class Habits:
    """How usual the letters of each language are; ``weights`` has a column for each."""

    weights: np.ndarray
    usual: np.ndarray
    spread: np.ndarray
    limit: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, languages: np.ndarray, names: list[str]) -> Habits:
        shares = np.array([features[languages == x].mean(0) for x in names]).reshape(-1, FEATURES) / (2 * SCALE)
        weights = np.log(shares + RAREST)
        mean = (shares * weights).sum(1)
        spread = 2 * np.sqrt(np.maximum((shares * weights**2).sum(1) - mean**2, 0))
        return cls(weights.T, 2 * mean, spread, mean - weights.mean(1))

    def sureness(self, found: np.ndarray, mean_weight: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """1 for a text as usual in the language found, 0.5 at the limit, 0 far beyond. Few letters leave room for doubt."""
        away = self.usual[found] - mean_weight - DOUBT * self.spread[found] / np.sqrt(np.maximum(letters, 1))
        return 1 / (1 + np.exp(np.clip(4 * (away - self.limit[found]), -50, 50)))


@dataclass
class LanguageModel:
    """Two-class machines by pair of class names; ``weights`` has a column for each."""

    languages: list[str]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    bias: np.ndarray
    habits: Habits

    @classmethod
    def fit(cls, features: np.ndarray, languages: list[str]) -> LanguageModel:
        """Learn from one row of mean features and one language per text."""
        names, labels = sorted(set(languages)), np.array(languages, object)
        families = np.array([family_of(x) for x in languages], object)
        machines = []
        for a, b in combinations(sorted(set(families)), 2):
            machines.append((("family " + a, "family " + b), families, (a, b)))
        for a, b in combinations(names, 2):
            if family_of(a) == family_of(b):
                machines.append(((a, b), labels, (a, b)))
        fitted = []
        for _, classes, (a, b) in machines:
            rows = (classes == a) | (classes == b)
            fitted.append(fit_svm(features[rows], np.where(classes[rows] == a, 1, -1).astype(np.float32)))
        weights = np.array([w for w, _ in fitted]).T if fitted else np.zeros((FEATURES, 0))
        return cls(names, [m[0] for m in machines], weights, np.array([b for _, b in fitted]), Habits.fit(features, labels, names))

    def choose(self, margins: np.ndarray, classes: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The class with most duels won (then the largest sum of margins) per row, and how sure its closest duel is."""
        votes = np.zeros((len(margins), len(classes)))
        surest = np.ones((len(margins), len(classes)))
        for k, (a, b) in enumerate(self.pairs):
            if a in classes and b in classes:
                for name, margin in ((a, margins[:, k]), (b, -margins[:, k])):
                    i = classes.index(name)
                    votes[:, i] += (margin > 0) + 1e-3 * np.tanh(margin)
                    surest[:, i] = np.minimum(surest[:, i], 1 / (1 + np.exp(-4 * np.clip(margin, -50, 50))))
        best = votes.argmax(1)
        return best, surest[np.arange(len(best)), best]

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score (0 to 1) of every whole text; a text in none of the languages scores below 0.5."""
        ends, codes, words = split_words(texts)
        word, pair, triple = letter_features(words)
        letters = np.bincount(word, minlength=len(words))

        def per_text(by_word: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0.0], np.cumsum(by_word[codes])])[ends])

        total = per_text(letters)
        margins = np.zeros((len(texts), len(self.pairs)))
        for k, bias in enumerate(self.bias):
            by_word = np.bincount(word, self.weights[pair, k] + self.weights[triple, k], len(words))
            margins[:, k] = SCALE * per_text(by_word) / np.maximum(total, 1) + bias
        families = sorted({family_of(x) for x in self.languages})
        found, score = np.full(len(texts), UNDECIDED, object), np.zeros(len(texts))
        if families:
            family, sure = self.choose(margins, ["family " + f for f in families])
            for i, name in enumerate(families):
                own = [x for x in self.languages if family_of(x) == name]
                rows = np.flatnonzero((family == i) & (total > 0))
                best, closest = self.choose(margins[rows], own)
                found[rows], score[rows] = np.array(own, object)[best], np.minimum(sure[rows], closest)
        for i, name in enumerate(self.languages):
            rows = np.flatnonzero(found == name)
            if len(rows):
                by_word = np.bincount(word, self.habits.weights[pair, i] + self.habits.weights[triple, i], len(words))
                known = self.habits.sureness(np.full(len(rows), i), per_text(by_word)[rows] / total[rows], total[rows])
                score[rows] = np.minimum(score[rows], known)
        return found.tolist(), score


def learn_languages(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on at most ``per_language`` whole texts of each language in ``documents(doc_id, text, lang)``.

    Which ones is decided by a hash of ``doc_id``, so reruns learn the same.
    Rows without a language are left out.
    """

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in pieces(batch, SMALL_BYTES):
                ends, codes, words = split_words(texts)
                word, pair, triple = letter_features(words)
                order = np.concatenate([[0], np.cumsum(np.bincount(word, minlength=len(words)))])
                out = []
                for start, end in zip(ends[:-1], ends[1:]):
                    times = np.bincount(codes[start:end], minlength=len(words))
                    weight = np.repeat(times, np.diff(order)).astype(float)
                    counts = np.bincount(pair, weight, FEATURES) + np.bincount(triple, weight, FEATURES)
                    out.append(SCALE * counts / max(1.0, weight.sum()))
                yield pa.RecordBatch.from_arrays([rows.column("lang"), pa.array(out, pa.list_(pa.float32()))], names=["lang", "x"])

    labelled = documents.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel.fit(np.zeros((0, FEATURES), np.float32), [])
    # Twice the rows wanted go to each language's task, however large the language is.
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, 2 * per_language / n)))[F.col("lang")]
    drawn = F.xxhash64("doc_id")
    first = Window.partitionBy("lang").orderBy("drawn", "doc_id")
    few = labelled.select("doc_id", "lang", "text", drawn.alias("drawn")).where(drawn / 2.0**64 + 0.5 <= share)
    sample = few.withColumn("k", F.row_number().over(first)).where(F.col("k") <= per_language)
    rows = sample.select("lang", "text").mapInArrow(features, "lang string, x array<float>").toArrow()
    x = rows.column("x").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, FEATURES)
    return LanguageModel.fit(x, rows.column("lang").to_pylist())


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row of ``documents``, from ``text`` alone.

    A text that is null or has no letter gets ``und`` and score 0, as does every
    text when the model has learned no language. Columns of these names are replaced.
    """
    rest = documents.drop("lang_pred", "score")

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in pieces(batch, SMALL_BYTES):
                found, score = model.predict(texts)
                columns = [*rows.columns, pa.array(found, pa.string()), pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, names=[*rows.schema.names, "lang_pred", "score"])

    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return rest.mapInArrow(predict, StructType([*rest.schema.fields, *added]))


def keep_recognised(documents: DataFrame, model: LanguageModel, least_score: float = 0.5) -> DataFrame:
    """The rows of ``documents`` whose ``text`` is in a language of the model, with their own columns alone."""

    def recognised(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in pieces(batch, SMALL_BYTES):
                found, score = model.predict(texts)
                yield rows.filter(pa.array((score >= least_score) & (np.array(found, object) != UNDECIDED)))

    return documents.mapInArrow(recognised, documents.schema)


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them; the rest is held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")
    model = learn_languages(documents.where(~held_out))
    return identify_languages(documents.select("doc_id", held_out, "text"), model).drop("text")
