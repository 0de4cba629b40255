"""A quality classifier made of a few readable rules over statistics of a text, evaluated as Spark columns."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from operator import add, and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingestgate.llm.samples import labelled_ids
from ingestgate.llm.statistics import with_statistics

#: Statistics as shares, which do not depend on a text's length, and its length.
MEASURES = {
    "words": "n_words",
    "word_length": "try_divide(word_chars, n_words)",
    "symbol_share": "try_divide(n_symbols, word_chars)",
    "upper_share": "try_divide(n_upper, word_chars)",
    "digit_share": "try_divide(n_digits, word_chars)",
    "punctuation_share": "try_divide(n_punctuation, word_chars)",
    "exclamation_share": "try_divide(n_exclamations, word_chars)",
    "repeated_share": "try_divide(n_repeat_words, n_words)",
    "distinct_share": "try_divide(n_distinct_words, n_words)",
    "repeated_lines": "n_dup_lines",
}

Condition = tuple[str, str, float]


def measures() -> list[Column]:
    """All measures; without words they are zero."""
    return [F.coalesce(F.expr(sql).cast("double"), F.lit(0.0)).alias(name) for name, sql in MEASURES.items()]


def holds(rule: tuple[Condition, ...]) -> Column:
    """Whether all conditions of a rule are met."""
    return reduce(and_, (F.col(name) <= at if sign == "<=" else F.col(name) > at for name, sign, at in rule))


@dataclass
class RuleEnsemble:
    """The log odds of label 1 are ``intercept`` plus the weights of the rules that hold."""

    intercept: float
    weights: dict[tuple[Condition, ...], float] = field(default_factory=dict)

    def score(self) -> Column:
        """Probability of label 1, over columns named as the measures."""
        odds = reduce(add, (F.when(holds(rule), weight).otherwise(0.0) for rule, weight in self.weights.items()), F.lit(self.intercept))
        return 1 / (1 + F.exp(-odds))

    def __str__(self) -> str:
        lines = [f"{weight:+.3f} if " + " and ".join(f"{n} {s} {at:g}" for n, s, at in rule) for rule, weight in self.weights.items()]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def tree_rules(node, names: list[str], path: dict[tuple[str, str], float] | None = None) -> set[tuple[Condition, ...]]:
    """The path to each node of a tree below its root, as one condition per measure and side."""
    path = path or {}
    found = {tuple(sorted((name, sign, at) for (name, sign), at in path.items()))} if path else set()
    if node.getClass().getSimpleName() == "InternalNode":
        name, at = names[node.split().featureIndex()], node.split().threshold()
        found |= tree_rules(node.leftChild(), names, path | {(name, "<="): min(at, path.get((name, "<="), at))})
        found |= tree_rules(node.rightChild(), names, path | {(name, ">"): max(at, path.get((name, ">"), at))})
    return found


def fit_rules(sample: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.002) -> RuleEnsemble:
    """Fit rules to rows of the measures and a ``label`` of 0 or 1.

    A random forest proposes rules, and a logistic regression with a lasso penalty weighs them; most
    weights become zero and their rules go.  ``sample`` is read many times and should be small.
    With one label only, or no rows, there are no rules and the score is nearly that label, or one half.
    """
    labels = {row.label for row in sample.select("label").distinct().collect()}
    if len(labels) < 2:
        return RuleEnsemble(0.0 if not labels else 5.0 if labels == {1} else -5.0)
    names = list(MEASURES)
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(sample)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1, featureSubsetStrategy="sqrt").fit(vectors)
    rules = sorted(set().union(*(tree_rules(tree._java_obj.rootNode(), names) for tree in forest.trees)))
    if not rules:
        share = sample.agg(F.avg("label")).first()[0]
        return RuleEnsemble(float(sample.sparkSession.range(1).select(F.log(F.lit(share / (1 - share)))).first()[0]))
    columns = [holds(rule).cast("double").alias(f"rule_{i}") for i, rule in enumerate(rules)]
    held = VectorAssembler(inputCols=[f"rule_{i}" for i in range(len(rules))], outputCol="rules").transform(sample.select("label", *columns))
    weighed = LogisticRegression(featuresCol="rules", elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(held.select("label", "rules"))
    return RuleEnsemble(weighed.intercept, {rule: float(w) for rule, w in zip(rules, weighed.coefficients, strict=True) if w})


def score_quality(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", per_label: int = 1500, id_col: str = "doc_id", text_col: str = "text"
) -> tuple[DataFrame, RuleEnsemble]:
    """Each document's measures and ``score``, and the rules behind it.

    Rules are learned from at most ``per_label`` documents of each label.  Null and empty texts have a
    score like any other; rows with equal ids each have a row; other columns are ignored.
    """
    chosen = labelled_ids(labels, per_label, id_col, label_col)
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id").select(F.struct("id", "label").alias("id"), "text")
    rows = with_statistics(known, "id", "text").select(F.col("id.label").alias("label"), *measures()).toArrow()
    rules = fit_rules(docs.sparkSession.createDataFrame(rows).coalesce(1))
    return with_statistics(docs, id_col, text_col).select(id_col, *measures()).withColumn("score", rules.score()), rules
