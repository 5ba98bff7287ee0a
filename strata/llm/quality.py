"""Text quality by a sparse ensemble of rules over text statistics.

Every path of a small random forest becomes a rule, a conjunction of bounds on statistics. A
logistic regression with an L1 penalty weighs the rules and drops most of them. The rest compile
into one Spark column expression, so scoring is a projection over the statistics.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from strata.llm.common import written

STATISTICS = ("length", "word_length", "upper", "digit", "mark", "symbol", "space", "distinct_words",
              "frequent_word", "repeated_lines", "line_length")
MARKS = b".,;:!?'\"()-"
TRAINING_ROWS = 20_000
TREES, DEPTH, PENALTY = 20, 3, 0.002


def byte_shares(text: bytes) -> tuple[float, ...]:
    """Shares of upper-case letters, digits, punctuation marks, other symbols and white space."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    ascii_symbols = counts[33:48].sum() + counts[58:65].sum() + counts[91:97].sum() + counts[123:127].sum()
    marks = counts[list(MARKS)].sum()
    found = counts[65:91].sum(), counts[48:58].sum(), marks, ascii_symbols - marks, counts[9:14].sum() + counts[32]
    return tuple(float(count) / max(1, len(text)) for count in found)


def text_statistics(text: str | None) -> tuple[float, ...]:
    """The values of STATISTICS; an empty or null text has zeros."""
    text = text or ""
    words, lines = text.split(), [line for line in text.split("\n") if line]
    n_words, n_lines = max(1, len(words)), max(1, len(lines))
    counts = Counter(words)
    return (float(np.log1p(len(text))), sum(map(len, words)) / n_words, *byte_shares(text.encode("utf-8", "surrogatepass")),
            len(counts) / n_words, max(counts.values(), default=0) / n_words, 1 - len(set(lines)) / n_lines if lines else 0.0,
            float(np.log1p(len(text) / n_lines)))


@F.pandas_udf(StructType([StructField(name, DoubleType()) for name in STATISTICS]))
def statistics(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame([text_statistics(text) for text in batch], columns=list(STATISTICS))


@dataclass(frozen=True)
class Rule:
    """Bounds on statistics, as (name, whether it must be above the bound, bound), and a weight."""

    bounds: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def holds(self) -> Column:
        return reduce(and_, [F.col(name) > bound if above else F.col(name) <= bound for name, above, bound in self.bounds])


@dataclass(frozen=True)
class RuleEnsemble:
    rules: tuple[Rule, ...]
    intercept: float

    def score(self) -> Column:
        """The probability of label 1 as an expression over the columns of STATISTICS."""
        total = reduce(lambda left, rule: left + F.when(rule.holds(), rule.weight).otherwise(0.0), self.rules, F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def tree_rules(node, path: tuple = ()) -> Iterator[Rule]:
    """A rule for every node below the root of a fitted tree."""
    if path:
        yield Rule(path)
    if node.subtreeDepth() > 0:
        name, bound = STATISTICS[node.split().featureIndex()], node.split().threshold()
        yield from tree_rules(node.leftChild(), (*path, (name, False, bound)))
        yield from tree_rules(node.rightChild(), (*path, (name, True, bound)))


def fit(training: DataFrame) -> RuleEnsemble:
    """Fit rules and weights to ``training``: the columns of STATISTICS and ``label`` (0 or 1).

    With labels of one kind only the ensemble has no rules and always gives that label's score;
    without any rows it gives 0.5.
    """
    counts = dict(training.groupBy("label").count().collect())
    if len(counts) < 2:
        return RuleEnsemble((), {0: -5.0, 1: 5.0}.get(next(iter(counts), None), 0.0))
    rows = VectorAssembler(inputCols=list(STATISTICS), outputCol="statistics").transform(training)
    forest = RandomForestClassifier(featuresCol="statistics", numTrees=TREES, maxDepth=DEPTH, seed=7).fit(rows)
    rules = list(dict.fromkeys(rule for tree in forest.trees for rule in tree_rules(tree._java_obj.rootNode())))
    names = [f"rule_{number}" for number in range(len(rules))]
    held = training.select("label", *[rule.holds().cast("double").alias(name) for rule, name in zip(rules, names)])
    held = VectorAssembler(inputCols=names, outputCol="rules").transform(held).select("label", "rules")
    lasso = LogisticRegression(featuresCol="rules", elasticNetParam=1.0, regParam=PENALTY, maxIter=100).fit(held)
    weights = lasso.coefficients.toArray().tolist()
    return RuleEnsemble(tuple(Rule(rule.bounds, weight) for rule, weight in zip(rules, weights) if weight), lasso.intercept)


def score_quality(docs: DataFrame, training_labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, score) for every row of ``docs``: the probability that its quality label is 1.

    ``training_labels`` (doc_id, label) is a bounded table of labelled rows to learn from. A score
    depends on the whole text and nothing else; a null text counts as empty. Other columns are
    ignored.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), statistics(F.col(text_column)).alias("found"))
    rows = written(rows.select("doc_id", "found.*"), "text-statistics")
    training = written(rows.join(F.broadcast(training_labels), "doc_id").drop("doc_id"), "quality-training")
    return rows.select("doc_id", fit(training.coalesce(4)).score().alias("score"))
