"""A quality classifier made of few readable rules.

A forest of shallow trees is grown on text statistics. Every path in a tree is
a conjunction of bounds, such as "few symbols per word and few repeated lines".
A logistic regression with a lasso penalty then picks the few conjunctions that
matter and weighs them. The result is one Spark column expression, so scoring
runs no Python and needs no model file.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pushrpm.llm.quality_rules import with_statistics
from pushrpm.llm.storage import materialize

MAX_TRAINING_ROWS = 20_000

#: Ratios and sizes that the trees may split on.
FEATURES = {
    "log_words": "ln(1 + n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols": "n_symbols / greatest(n_words, 1)",
    "exclamations": "n_exclamations / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "words_per_line": "ln(1 + n_words / greatest(n_lines, 1))",
}

#: One bound: the feature's position, whether it is an upper bound, the threshold.
Bound = tuple[int, bool, float]
Path = tuple[Bound, ...]


def with_features(docs: DataFrame, *keep: str) -> DataFrame:
    """The named columns with the features of ``text``; null and empty texts have features too."""
    return with_statistics(docs, *keep).select(
        *keep, *(F.expr(sql).cast("double").alias(name) for name, sql in FEATURES.items()))


def tree_paths(description: str) -> set[Path]:
    """All paths from the root of each tree down to any of its nodes, from the forest's printed form."""
    paths: set[Path] = set()
    stack: list[tuple[int, Bound]] = []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if not found:
            continue
        depth = len(found[1])
        stack = [entry for entry in stack if entry[0] < depth]
        stack.append((depth, (int(found[2]), found[3] == "<=", float(found[4]))))
        paths.add(tuple(sorted(bound for _, bound in stack)))
    return paths


def _holds(path: Path) -> Column:
    names = list(FEATURES)
    bounds = [F.col(names[k]) <= limit if upper else F.col(names[k]) > limit for k, upper, limit in path]
    return reduce(lambda a, b: a & b, bounds)


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted conjunctions over the features."""

    intercept: float
    rules: tuple[tuple[Path, float], ...]

    def score(self) -> Column:
        """The probability that the text is good, as an expression over the feature columns."""
        total = reduce(lambda a, b: a + b, (F.when(_holds(path), weight).otherwise(0.0)
                                            for path, weight in self.rules), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS, trees: int = 20,
        depth: int = 3, penalty: float = 0.002, seed: int = 7) -> RuleEnsemble:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1) on the texts of ``docs``.

    At most about ``max_rows`` labelled documents are used, picked by a hash of
    their id; null labels are left out. If all labels agree, the score is the
    share of good ones; without labels it is one half.
    """
    known = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality")
    share = min(1.0, max_rows / max(known.count(), 1))
    picked = known.filter(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(10 ** 6)) < share * 10 ** 6)
    # The sample's size is bounded by max_rows, so each task can hold it.
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    sample = materialize(with_features(texts, "quality"), "labelled-features").coalesce(8)
    counts = sample.agg(F.count("*").alias("rows"), F.sum("quality").alias("good")).first()
    if not counts["rows"] or counts["good"] in (0, counts["rows"]):
        good = (counts["good"] or 0) + 0.5
        return RuleEnsemble(math.log(good / (counts["rows"] + 1 - good)), ())
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(sample)
    forest = RandomForestClassifier(labelCol="quality", numTrees=trees, maxDepth=depth, seed=seed).fit(vectors)
    paths = sorted(tree_paths(forest.toDebugString))
    if not paths:
        return RuleEnsemble(math.log(counts["good"] / (counts["rows"] - counts["good"])), ())
    held = sample.select("quality", array_to_vector(
        F.array(*(_holds(path).cast("double") for path in paths))).alias("rules"))
    lasso = LogisticRegression(labelCol="quality", featuresCol="rules", elasticNetParam=1.0,
                               regParam=penalty, standardization=False, maxIter=100)
    model = lasso.fit(held)
    weighed = [(path, float(w)) for path, w in zip(paths, model.coefficients, strict=True) if w]
    return RuleEnsemble(float(model.intercept), tuple(weighed))
