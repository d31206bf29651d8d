"""Language identification by word frequencies, with a backoff to character n-grams.

A word that the training texts know is scored by its log frequency in each language. An unknown
word is scored by its character n-grams: the longest ones of which any is known, down to single
characters. A text gets the language with the highest sum over all of its words.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.llm.words import chunks

LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
#: The model is fitted on at most so many labelled documents.
SAMPLE_DOCUMENTS = 5_000
LONGEST_GRAM = 4
UNKNOWN = "und"
#: Characters of the pieces whose scores a worker remembers; the memory is emptied when it is full.
REMEMBERED_CHARACTERS = 4_000_000


@dataclass(frozen=True)
class Model:
    """Log frequencies by language; terms are words (length 0) and n-grams (their length)."""

    languages: tuple[str, ...]
    terms: tuple[dict[str, tuple[float, ...]], ...]


def fit(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> Model:
    """Count all words and n-grams by language in a bounded sample of (doc_id, text, lang).

    The sample has the `sample_documents` rows with the smallest hashes, which are chosen before their texts are
    fetched. Equal rows count once; rows without a text or language are left out. Grams have a space at the word's ends.
    """
    rows = labelled.where("text is not null and lang is not null").withColumn("key", F.xxhash64("doc_id", "text"))
    chosen = rows.select("key").distinct().orderBy("key").limit(sample_documents)
    sample = rows.join(F.broadcast(chosen), "key", "left_semi").dropDuplicates(["key"])
    words = sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}[\p{L}\p{M}]*"), F.lit(0))).alias("word"))
    counts = words.groupBy("lang", "word").agg(F.count("*").alias("n"))
    padded = F.concat(F.lit(" "), F.col("word"), F.lit(" "))
    terms = counts.select("lang", F.lit(0).alias("size"), F.col("word").alias("term"), "n")
    for size in range(1, LONGEST_GRAM + 1):
        at = F.explode(F.sequence(F.lit(1), F.length("word") + 3 - size)).alias("at")
        terms = terms.union(counts.select("lang", "n", "word", at).select("lang", F.lit(size), F.substring(padded, F.col("at"), F.lit(size)), "n"))
    found: list[dict[str, list[float]]] = [{} for _ in range(LONGEST_GRAM + 1)]
    kept = terms.groupBy("lang", "size", "term").agg(F.sum("n").alias("n")).collect()
    totals: Counter[tuple[str, int]] = Counter()
    for lang, size, _, n in kept:
        totals[lang, size] += n
    languages = tuple(sorted({lang for lang, _ in totals}))
    unseen = [[math.log(0.5 / (totals[lang, size] or 1)) for lang in languages] for size in range(LONGEST_GRAM + 1)]
    for lang, size, term, n in kept:
        found[size].setdefault(term, list(unseen[size]))[languages.index(lang)] = math.log(n / totals[lang, size])
    return Model(languages, tuple({term: tuple(x) for term, x in own.items()} for own in found))


class Scorer(dict):
    """Places of white-space delimited pieces in a matrix of their scores, worked out once each."""

    def __init__(self, model: Model):
        super().__init__()
        self.model = model
        self.scores = np.zeros((1024, len(model.languages) + 1))
        self.size = 0

    def word(self, word: str) -> np.ndarray:
        if (known := self.model.terms[0].get(word)) is not None:
            return np.array(known)
        padded = f" {word} "
        for size in range(LONGEST_GRAM, 0, -1):
            grams = self.model.terms[size]
            found = [grams[gram] for i in range(len(padded) - size + 1) if (gram := padded[i : i + size]) in grams]
            if found:
                return np.mean(found, 0)
        return np.zeros(len(self.model.languages))

    def __missing__(self, piece: str) -> int:
        place = len(self)
        if place == len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        words = LETTERS.findall(piece.lower())
        self.scores[place] = 0
        for word in words:
            self.scores[place, :-1] += self.word(word)
        self.scores[place, -1] = len(words)
        self[piece] = place
        self.size += len(piece)
        return place

    def predict(self, text: str) -> tuple[str, float]:
        if self.size > REMEMBERED_CHARACTERS:
            self.clear()
            self.size = 0
        places = np.fromiter(map(self.__getitem__, text.split()), np.int64)
        total = self.scores[places].sum(0)
        if not total[-1] or not self.model.languages:
            return UNKNOWN, 0.0
        share = np.exp(total[:-1] - total[:-1].max())
        best = int(share.argmax())
        return self.model.languages[best], float(share[best] / share.sum())


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of `docs`, from its whole text alone.

    The score is the language's share of the likelihood. A null text, or one without a letter, is
    "und" with a score of 0; so is every text if the model has seen no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            for part in chunks(batch, "text"):
                found = [scorer.predict(text or "") for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                    names=["doc_id", "lang_pred", "score"],
                )

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
