"""Toxicity by multiple-instance learning: labels of documents train a model of sentences.

A sentence is toxic with a probability that depends on its telling words, and a document is toxic
unless all of its sentences are harmless (noisy-or), apart from a small leak for labels that no
sentence explains. Fitting the labels of whole documents this way finds out which words matter,
and the fitted model then points to the offending sentences.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import written

TRAINING_ROWS = 20_000
#: Toxic training texts that a telling word or word beginning is found in at least.
LEAST_TEXTS = 4
#: Lengths of word beginnings, which catch inflected and compound forms.
STEMS = (4, 5, 6, 7)
SENTENCE, WORD = re.compile(r"[^.!?\n]+"), re.compile(r"[^\W\d_]+")
STEPS, RATE, PENALTY = 600, 0.1, 0.05


def softplus(x):
    return np.logaddexp(0, x)


def stems(word: str) -> list[str]:
    """The word and its beginnings, which are marked with a hyphen."""
    return [word, *[f"{word[:length]}-" for length in STEMS if len(word) > length]]


@dataclass(frozen=True)
class SentenceModel:
    """Weights of words and beginnings, the log-odds of a sentence without telling words, and the leak."""

    weights: dict[str, float]
    plain: float
    leak: float

    def judge(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """The text's score and its sentences with telling words, as (start, stop, score)."""
        lower, found = text.lower(), []
        if len(lower) != len(text):
            lower = "".join(char.lower() if len(char.lower()) == 1 else char for char in text)
        sentences = len(SENTENCE.findall(lower))
        telling = {word: known for word in set(WORD.findall(lower)) if (known := self.weights.keys() & stems(word))}
        if telling:
            for sentence in SENTENCE.finditer(lower):
                if words := {stem for word in WORD.findall(sentence[0]) if word in telling for stem in telling[word]}:
                    found.append((*sentence.span(), self.plain + sum(self.weights[word] for word in sorted(words))))
        harm = softplus(self.leak) + (sentences - len(found)) * softplus(self.plain) + sum(softplus(x) for *_, x in found)
        return float(1 - np.exp(-harm)), [(start, stop, float(1 / (1 + np.exp(-x)))) for start, stop, x in found]


def telling_words(training: DataFrame) -> list[str]:
    """All words and beginnings found mostly in texts with label 1, most significant first."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    totals = training.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("toxic")).head()
    share = totals["toxic"] / max(1, totals["n"])
    counts = (training.select("label", F.explode(words).alias("word")).filter("word != ''")
              .groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("toxic")))
    forms = F.array("word", *[F.when(F.length("word") > length, F.concat(F.substring("word", 1, length), F.lit("-"))) for length in STEMS])
    counts = (counts.select("n", "toxic", F.explode(forms).alias("word")).filter("word is not null")
              .groupBy("word").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")))
    surplus = (F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share) + 1)
    kept = counts.filter(F.col("toxic") >= LEAST_TEXTS).withColumn("surplus", surplus).filter("surplus > 4 and 2 * toxic >= n")
    return [row["word"] for row in kept.orderBy(F.desc("surplus"), "word").collect()]


def fit(training: DataFrame) -> SentenceModel:
    """Fit a model to ``training`` (text, label): a bounded table, whose copies count once.

    Without toxic texts or telling words every sentence is nearly harmless.
    """
    training = written(training.filter("text is not null").groupBy("text").agg(F.max("label").alias("label")), "toxicity-training")
    words = telling_words(training)
    place = {word: number for number, word in enumerate(words)}

    def bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, label in zip(batch["text"], batch["label"]):
                sentences = [sorted({place[stem] for word in WORD.findall(sentence) for stem in stems(word) if stem in place})
                             for sentence in SENTENCE.findall(text.lower())]
                telling = [sentence for sentence in sentences if sentence]
                rows.append((label, len(sentences) - len(telling), telling))
            yield pd.DataFrame(rows, columns=["label", "plain", "telling"])

    found = training.mapInPandas(bags, "label int, plain long, telling array<array<int>>").collect()
    if not words or not any(row["label"] for row in found):
        return SentenceModel({}, -12.0, -5.0)
    label = np.array([row["label"] for row in found], bool)
    plain_count = np.array([row["plain"] for row in found], float)
    owner = np.array([i for i, row in enumerate(found) for _ in row["telling"]])
    pairs = np.array([(s, word) for s, sentence in enumerate(s for row in found for s in row["telling"]) for word in sentence])
    # Adam on the likelihood; theta holds the word weights, the plain log-odds and the leak.
    theta = np.concatenate([np.zeros(len(words)), [-8.0, -4.0]])
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, STEPS + 1):
        weights, plain, leak = theta[:-2], theta[-2], theta[-1]
        odds = plain + np.bincount(pairs[:, 0], weights[pairs[:, 1]], len(owner))
        harm = softplus(leak) + plain_count * softplus(plain) + np.bincount(owner, softplus(odds), len(found))
        slope = np.where(label, -1 / np.expm1(np.maximum(harm, 1e-9)), 1.0)
        active = slope[owner] / (1 + np.exp(-odds))
        gradient = np.concatenate([np.bincount(pairs[:, 1], active[pairs[:, 0]], len(words)) + PENALTY * weights,
                                   [active.sum() + (slope * plain_count).sum() / (1 + np.exp(-plain)), slope.sum() / (1 + np.exp(-leak))]])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        theta -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return SentenceModel(dict(zip(words, theta[:-2].tolist())), float(theta[-2]), float(theta[-1]))


def score_toxicity(docs: DataFrame, training_labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, score, offending) for every row of ``docs``.

    ``score`` is the probability that the document's toxicity label is 1; ``offending`` lists the
    sentences with a score of 0.5 or more as (start, stop, score), in characters of the text.
    ``training_labels`` (doc_id, label) is a bounded table of labelled rows to learn from. Whole
    texts are judged; a null text counts as empty. Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    model = fit(rows.join(F.broadcast(training_labels), "doc_id").select("text", "label"))

    @F.pandas_udf("score double, offending array<struct<start: int, stop: int, score: double>>")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [model.judge(text or "") for text in batch]
            yield pd.DataFrame({"score": [score for score, _ in found],
                                "offending": [[dict(start=a, stop=b, score=x) for a, b, x in sentences if x >= 0.5] for _, sentences in found]})

    return rows.select("doc_id", judge("text").alias("found")).select("doc_id", "found.*")
