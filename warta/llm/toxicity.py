"""Toxicity classifier that does not react to the mere mention of a group.

A sparse logistic regression reads the words of a text and their first letters,
which catch inflected forms.  For every labelled text that names a group of
people, a second copy names another group instead.  The fit is penalised for
every difference between the scores of the two copies, so group names carry no
weight of their own and neutral sentences about a group are left alone.

The penalty is part of the regression: the difference of the two feature
vectors becomes a row that is labelled 0 and 1 with equal weight.  Its loss is
lowest where the difference scores zero and grows on both sides.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warta.llm.common import checkpointed
from warta.llm.quality_model import training_rows

MAX_TRAINING_ROWS = 20_000

#: Names of groups of people; each is swapped for the next of its line.
IDENTITY_TERMS = (
    "women men", "woman man", "girls boys", "muslims christians jews hindus buddhists atheists",
    "muslim christian jewish hindu buddhist atheist", "black white asian latino arab",
    "gay lesbian bisexual transgender straight", "immigrants refugees foreigners natives",
    "africans europeans americans asians", "frauen männer", "ausländer einheimische",
    "femmes hommes", "musulmans chrétiens juifs", "mujeres hombres", "musulmanes cristianos judíos",
)
SWAPS = {a: b for line in IDENTITY_TERMS for names in [line.split()]
         for a, b in zip(names, names[1:] + names[:1])}

PREFIX_LETTERS = (4, 6)
#: A feature that every text has; its weight is the intercept.
ALWAYS = "\x01"


def words(text: str) -> Column:
    return F.array_distinct(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}]+"))


def swapped(tokens: str) -> Column:
    """The words with every group name replaced by its counterpart."""
    names = F.create_map(*(F.lit(x) for pair in SWAPS.items() for x in pair))
    return F.transform(tokens, lambda w: F.coalesce(F.try_element_at(names, w), w))


def features(tokens: Column | str) -> Column:
    """What the regression reads: each word, and the beginnings of longer ones."""
    tokens = F.col(tokens) if isinstance(tokens, str) else tokens
    starts = [F.transform(F.filter(tokens, lambda w: F.length(w) > n),
                          lambda w: F.concat(F.substring(w, 1, n), F.lit("-")))
              for n in PREFIX_LETTERS]
    return F.concat(F.array(F.lit(ALWAYS)), tokens, *starts)


@F.udf(VectorUDT())
def _difference(a, b):
    left, right = set(a.indices.tolist()), set(b.indices.tolist())
    return Vectors.sparse(a.size, {**dict.fromkeys(left - right, 1.0),
                                   **dict.fromkeys(right - left, -1.0)})


@dataclass(frozen=True)
class ToxicityModel:
    hashing: HashingTF
    regression: LogisticRegressionModel

    def score(self, df: DataFrame, text: str = "text", score: str = "score") -> DataFrame:
        """Add ``score``, the probability that a text is toxic; a null text counts as empty."""
        kept = [F.col("row")[c].alias(c) for c in df.columns if c != score]
        rows = df.select(F.struct(*df.columns).alias("row"), words(text).alias("words"))
        rows = self.hashing.transform(rows.select("row", features("words").alias("tokens")))
        return self.regression.transform(rows).select(
            *kept, vector_to_array("probability")[1].alias(score))


def fit(documents: DataFrame, labels: DataFrame, label: str = "toxic", text: str = "text",
        max_rows: int = MAX_TRAINING_ROWS, n_features: int = 1 << 17, sparsity: float = 1e-4,
        swap_weight: float = 1.0) -> ToxicityModel:
    """Fit the classifier to ``labels`` (doc_id, ``label`` 0 or 1; nulls are left out).

    At most ``max_rows`` labelled texts are used.  ``swap_weight`` is the weight
    of a swapped pair against that of a labelled text.  Two empty texts, one of
    each label, keep the fit defined where labels are missing or all equal.
    """
    hashing = HashingTF(numFeatures=n_features, binary=True, inputCol="tokens",
                        outputCol="features")
    other = hashing.copy({hashing.inputCol: "other_tokens", hashing.outputCol: "other"})
    rows = training_rows(documents, labels, label, text, max_rows)
    empty = documents.sparkSession.range(2).select(
        F.lit(None).cast("long").alias("doc_id"), F.lit("").alias("text"),
        F.col("id").cast("double").alias("label"))
    rows = rows.union(empty).select("label", words("text").alias("words"))
    rows = checkpointed(hashing.transform(rows.withColumn("tokens", features("words")))
                        .select("label", "words", "features"))
    named = rows.where(F.arrays_overlap("words", F.array(*map(F.lit, SWAPS))))
    pairs = (other.transform(named.withColumn("other_tokens", features(swapped("words"))))
             .select(_difference("features", "other").alias("features"),
                     F.explode(F.array(F.lit(0.0), F.lit(1.0))).alias("label"),
                     F.lit(swap_weight / 2).alias("weight")))
    regression = LogisticRegression(
        elasticNetParam=1.0, regParam=sparsity, standardization=False, fitIntercept=False,
        weightCol="weight", maxIter=60)
    return ToxicityModel(hashing, regression.fit(
        rows.select("features", "label", F.lit(1.0).alias("weight")).union(
            pairs.select("features", "label", "weight"))))
