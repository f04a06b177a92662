"""Text quality from a sparse ensemble of readable rules.

Shallow trees over simple statistics of the texts are grown first.  Every path
from a root is a rule, a conjunction of comparisons; a lasso-penalised logistic
regression then weights the rules, most of them with zero.  What is left is
compiled into one Spark column expression, so that scoring needs no model code.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.common import saved

STATISTICS = ("characters", "word_length", "distinct_words", "repeated_neighbours", "line_words", "capitals", "digits", "marks", "lone_marks", "shouts")
TREES, DEPTH, PENALTY = 12, 3, 0.002


@dataclass(frozen=True)
class Rule:
    """All of ``tests`` (statistic, is it above the bound?, bound) must hold."""

    tests: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def column(self) -> Column:
        return reduce(Column.__and__, (F.col(name) > bound if above else F.col(name) <= bound for name, above, bound in self.tests))


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    rules: tuple[Rule, ...]

    def score(self) -> Column:
        """Probability of label 1 from the columns of ``statistics``."""
        total = reduce(Column.__add__, (F.when(r.column(), r.weight).otherwise(0.0) for r in self.rules), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with the columns in STATISTICS, each a double, in place of
    the text.  A null text counts as empty; an empty one has zeros."""
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.col("__words")
    n = F.greatest(F.size(words), F.lit(1))
    size = F.greatest(F.length("__whole"), F.lit(1))
    share = lambda pattern, of: F.regexp_count("__whole", F.lit(pattern)) / of
    found = {
        "characters": F.length("__whole"),
        "word_length": F.length("__whole") / n,
        "distinct_words": F.size(F.array_distinct(words)) / n,
        "repeated_neighbours": share(r"(?<!\S)(\S++) \1(?!\S)", n),
        "line_words": n / (1 + share("\n", F.lit(1))),
        "capitals": share("[A-Z]", size),
        "digits": share("[0-9]", size),
        "marks": share(r"[!-/:-@\[-`{-~]", size),
        "lone_marks": share(r" [!-/:-@\[-`{-~]++ ", n),
        "shouts": share(r"[!-/:-@\[-`{-~]{2,}+", n),
    }
    rest = [c for c in documents.columns if c != text and c not in STATISTICS]
    split = documents.select(*rest, whole.alias("__whole")).withColumn("__words", F.filter(F.split("__whole", r"\s+"), lambda w: w != ""))
    return split.select(*rest, *[v.cast("double").alias(k) for k, v in found.items()])


def paths(node, names: tuple[str, ...], above: tuple = ()) -> set[Rule]:
    """Rules of all nodes below the root of a fitted tree."""
    found = {Rule(above)} if above else set()
    if node.subtreeDepth() == 0:
        return found
    name, bound = names[node.split().featureIndex()], node.split().threshold()
    tighter = lambda high: (*(t for t in above if t[:2] != (name, high)), (name, high, bound))
    return found | paths(node.leftChild(), names, tighter(False)) | paths(node.rightChild(), names, tighter(True))


def fit(labelled: DataFrame, *, label: str = "label", most_rows: int = 200_000, seed: int = 0) -> RuleEnsemble:
    """Learn from rows with the columns of STATISTICS and a label of 0 or 1.

    At most about ``most_rows`` rows, drawn at random, are used.  With labels of
    one kind only, the ensemble has no rules and always answers that label.
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(F.col(label).cast("double").alias("label"), *STATISTICS)
    count, ones = rows.agg(F.count("*"), F.sum("label")).first()
    if not count or ones in (0, count):
        return RuleEnsemble(0.0 if not count else 5.0 if ones else -5.0, ())
    if count > most_rows:
        rows = rows.sample(most_rows / count, seed)
    rows = saved(rows.coalesce(8), "quality-training")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, maxBins=64, seed=seed, featureSubsetStrategy="onethird", minInstancesPerNode=5)
    trees = forest.fit(VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(rows)).trees
    rules = sorted(set().union(*(paths(t._call_java("rootNode"), STATISTICS) for t in trees)), key=lambda r: r.tests)
    if not rules:
        return RuleEnsemble(0.0, ())
    held = rows.select("label", *[r.column().cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=40, standardization=False)
    fitted = lasso.fit(VectorAssembler(inputCols=held.columns[1:], outputCol="features").transform(held))
    weights = fitted.coefficients.toArray().tolist()
    return RuleEnsemble(fitted.intercept, tuple(Rule(r.tests, w) for r, w in zip(rules, weights) if w))
