"""Quality classifier: a sparse ensemble of readable rules over text statistics.

A small random forest proposes rules.  Each path from a root to a node is one:
a conjunction of thresholds, such as "few stop words per word and many marks
per word".  A lasso logistic regression then weighs the rules and drops most of
them.  What is left is compiled into one Spark column expression, so scoring is
a single pass over the texts and the model can be printed and reviewed.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warta.llm.common import checkpointed
from warta.llm.quality_rules import with_measures

#: Statistics that rules may test: a count per word or line, and the word count.
STATISTICS = {
    "chars_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "marks_per_word": ("n_marks", "n_words"),
    "upper_runs_per_word": ("n_upper_runs", "n_words"),
    "stop_words_per_word": ("n_stop_words", "n_words"),
    "distinct_words_per_word": ("n_distinct_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_lines_per_line": ("n_dup_lines", "n_lines"),
}

#: At most so many labelled texts are used to fit; the ones with the lowest id hash.
MAX_TRAINING_ROWS = 20_000

#: Partitions of those texts, so an iteration of a fit costs the same for any corpus.
TRAINING_PARTITIONS = 8

#: One threshold of a rule: statistic, whether it must lie above, threshold.
Test = tuple[str, bool, float]


def with_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """``df``, each row as the struct ``row``, with its statistics; a ratio to zero is 0."""
    return with_measures(df, text).select("row", *(
        F.coalesce(F.col(n) / F.nullif(F.col(per), F.lit(0)), F.lit(0.0)).alias(name)
        for name, (n, per) in STATISTICS.items()))


def tree_rules(description: str) -> set[tuple[Test, ...]]:
    """The rules of every node below the roots, read from a forest's description."""
    names, rules, path = list(STATISTICS), set(), []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if line.lstrip().startswith("Tree"):
            path = []
        elif found:
            depth = len(found[1])
            path = [(d, t) for d, t in path if d < depth]
            path.append((depth, (names[int(found[2])], found[3] == ">", float(found[4]))))
            rules.add(tuple(sorted({t for _, t in path})))
    return rules


def holds(rule: tuple[Test, ...]) -> Column:
    """1.0 where every threshold of the rule holds, else 0.0."""
    condition = F.lit(True)
    for name, above, threshold in rule:
        condition &= F.col(name) > threshold if above else F.col(name) <= threshold
    return condition.cast("double")


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    weights: dict[tuple[Test, ...], float]

    def probability(self) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total += holds(rule) * weight
        return 1 / (1 + F.exp(-total))

    def score(self, df: DataFrame, text: str = "text", score: str = "score") -> DataFrame:
        """Add ``score``, the probability of good quality; a null text counts as empty."""
        kept = [F.col("row")[c].alias(c) for c in df.columns if c != score]
        return with_statistics(df, text).select(*kept, self.probability().alias(score))


def training_rows(documents: DataFrame, labels: DataFrame, label: str, text: str,
                  max_rows: int) -> DataFrame:
    """(doc_id, text, label) of a bounded, repeatable sample of the labelled documents.

    Partitions and order depend on the ids alone, so a fit does too.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    # The broadcast holds max_rows pairs of numbers at most.
    return (documents.select("doc_id", F.col(text).alias("text"))
            .join(F.broadcast(chosen), "doc_id")
            .repartition(TRAINING_PARTITIONS, "doc_id").sortWithinPartitions("doc_id"))


def fit(documents: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text",
        max_rows: int = MAX_TRAINING_ROWS, n_trees: int = 12, depth: int = 3,
        penalty: float = 0.0005, seed: int = 7) -> RuleEnsemble:
    """Fit the ensemble to ``labels`` (doc_id, ``label`` 0 or 1; nulls are left out).

    With no label, or one class only, the ensemble has no rules and scores every
    text with the smoothed share of label 1.
    """
    rows = training_rows(documents, labels, label, text, max_rows)
    rows = checkpointed(with_statistics(rows).select(
        F.col("row.label").alias("label"), *STATISTICS))
    n, good = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, n):
        return RuleEnsemble(math.log((good + 1) / (n - good + 1)), {})
    forest = RandomForestClassifier(
        featuresCol="features", numTrees=n_trees, maxDepth=depth, seed=seed,
        featureSubsetStrategy="onethird").fit(
        rows.select("label", array_to_vector(F.array(*STATISTICS)).alias("features")))
    rules = sorted(tree_rules(forest.toDebugString))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False).fit(
        rows.select("label", array_to_vector(F.array(*map(holds, rules))).alias("features")))
    weights = {r: float(w) for r, w in zip(rules, lasso.coefficients) if w}
    return RuleEnsemble(float(lasso.intercept), weights)
