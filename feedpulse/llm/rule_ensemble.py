"""A quality classifier made of few readable rules.

Trees grown on text statistics give conjunctive rules, a lasso logistic regression keeps
and weighs the useful ones, and the result is a Spark column expression.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One comparison of a rule: statistic, whether it lies above the limit, and the limit.
Test = tuple[str, bool, float]


class Rule(NamedTuple):
    tests: tuple[Test, ...]
    weight: float = 0.0

    def fits(self) -> Column:
        return reduce(Column.__and__, [F.col(s) > limit if above else F.col(s) <= limit for s, above, limit in self.tests])


class RuleEnsemble(NamedTuple):
    rules: list[Rule]
    intercept: float

    def score(self) -> Column:
        """Probability of the label 1 from the columns of :func:`text_statistics`."""
        total = reduce(Column.__add__, [F.when(r.fits(), r.weight).otherwise(0.0) for r in self.rules], F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def text_statistics(docs: DataFrame, keys: tuple[str, ...] = ("doc_id",)) -> tuple[DataFrame, list[str]]:
    """Statistics of the whole texts of ``docs`` behind its columns ``keys``, and their names.

    Null texts count as empty; every statistic of an empty text is 0.
    """
    text = F.coalesce("text", F.lit(""))
    chars = F.length("text")

    def share(kept_out: str) -> Column:
        return 1 - F.length(F.regexp_replace("text", kept_out, "")) / chars

    statistics = {
        "chars": F.log1p(chars),
        "upper": share(r"\p{Lu}+"),
        "digits": share("[0-9]+"),
        "stops": share("[.,;:?]+"),
        "symbols": share(r"[^\p{L}\p{N}\s.,;:?]+"),
        "word_length": chars / F.size("words"),
        "distinct_words": F.size(F.array_distinct("words")) / F.size("words"),
        "distinct_lines": F.size(F.array_distinct("lines")) / F.size("lines"),
        "line_words": F.log1p(F.size("words") / F.size("lines")),
    }
    split = docs.select(*keys, text.alias("text")).select("*", F.split("text", r"\s+").alias("words"), F.split("text", "\n").alias("lines"))
    stats = [F.when(chars > 0, value).otherwise(0.0).cast("double").alias(name) for name, value in statistics.items()]
    return split.select(*keys, *stats), list(statistics)


def tree_rules(model, statistics: list[str]) -> list[Rule]:
    """The path to every node of the trees as a rule, each once."""
    found: dict[tuple[Test, ...], None] = {}

    def walk(node, tests: tuple[Test, ...]) -> None:
        if tests:
            found[tuple(sorted(tests))] = None
        if node.getClass().getSimpleName() == "InternalNode":
            name, limit = statistics[node.split().featureIndex()], float(node.split().threshold())
            walk(node.leftChild(), (*tests, (name, False, limit)))
            walk(node.rightChild(), (*tests, (name, True, limit)))

    for tree in model.trees:
        walk(tree._call_java("rootNode"), ())
    return [Rule(tests) for tests in found]


def fit_rule_ensemble(
    rows: DataFrame, statistics: list[str], fit_rows: int = 50_000, trees: int = 12, depth: int = 3, penalty: float = 0.0005
) -> RuleEnsemble:
    """Fit on ``rows`` (doc_id, label, and the statistics), a random ``fit_rows`` of them at most.

    Rows without a label are left out. If all labels agree, the score is their constant
    value; without any label it is one half.
    """
    rows = rows.dropna(subset=["label"])
    n, mean = rows.agg(F.count("label"), F.avg("label")).first()
    if not n or mean in (0, 1):
        return RuleEnsemble([], 0.0 if not n else 20.0 * (2 * mean - 1))
    part = int(min(1.0, fit_rows / n) * 1_000_000)
    rows = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < part)
    rows = rows.select(F.col("label").cast("double").alias("label"), *statistics, array_to_vector(F.array(*statistics)).alias("features")).cache()
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=64, featureSubsetStrategy="0.6", seed=7).fit(rows)
    rules = tree_rules(forest, statistics)
    if not rules:
        rows.unpersist()
        return RuleEnsemble([], 0.0)
    fitting = rows.select("label", array_to_vector(F.array(*[r.fits().cast("double") for r in rules])).alias("features"))
    model = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(fitting)
    rows.unpersist()
    weighed = [Rule(r.tests, float(w)) for r, w in zip(rules, model.coefficients) if w]
    return RuleEnsemble(weighed, float(model.intercept))


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all ids, never used for fitting."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_quality(statistics: DataFrame, names: list[str], labels: DataFrame) -> DataFrame:
    """Add ``score`` to every row of ``statistics``, learnt from ``labels`` (doc_id, quality) outside the held-out fifth.

    ``statistics`` should be a stored table, as it is read for fitting and for scoring.
    """
    known = labels.where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("quality").alias("label"))
    ensemble = fit_rule_ensemble(statistics.join(known, "doc_id"), names)
    return statistics.withColumn("score", ensemble.score())
