"""A quality score from a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled documents. Every path from a root to a node
is a rule: a conjunction of comparisons. A lasso-penalised logistic regression
weighs the rules and drops most of them, and what is left becomes one Spark
column expression, so scoring a corpus needs no model at run time.
"""

from __future__ import annotations

import re
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attackscope.llm.storage import stored
from attackscope.llm.text_stats import text_statistics

#: Labelled documents that the rules are learnt from, at most.
TRAINING_ROWS = 20_000
TREES = 24
TREE_DEPTH = 3
PENALTY = 0.0005

#: What rules compare: (numerator, denominator or None).
FEATURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "mark_share": ("n_marks", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "echo_share": ("n_echo_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "line_words": ("n_words", "n_lines"),
}


class Condition(NamedTuple):
    feature: str
    above: bool
    limit: float

    def column(self) -> Column:
        value = feature(self.feature)
        return value > self.limit if self.above else value <= self.limit


Rule = tuple[Condition, ...]


class RuleModel(NamedTuple):
    """The logit is ``base`` plus the weights of all rules that hold."""

    base: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """The probability of good quality, over the columns of ``text_statistics``."""
        logit = reduce(lambda total, rule: total + F.when(holds(rule[0]), rule[1]).otherwise(0.0), self.weights.items(), F.lit(self.base))
        return 1 / (1 + F.exp(-logit))


def feature(name: str) -> Column:
    """A feature's value; 0 where a text has nothing to divide by."""
    above, below = FEATURES[name]
    value = F.col(f"_statistics.{above}").cast("double")
    return F.coalesce(F.try_divide(value, F.col(f"_statistics.{below}")), F.lit(0.0)) if below else value


def holds(rule: Rule) -> Column:
    return reduce(Column.__and__, (c.column() for c in rule))


def tree_rules(description: str) -> list[Rule]:
    """The path to every node below a root, from the printed form of a tree ensemble."""
    names, path, rules = list(FEATURES), [], {}
    for line in description.splitlines():
        if line.lstrip().startswith("Tree "):
            path, root = [], len(line) - len(line.lstrip())
        elif step := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(step[1]) - root - 2  # one space more a level
            path = [*path[: max(depth, 0)], Condition(names[int(step[2])], step[3] == ">", float(step[4]))]
            rules[tuple(path)] = None
    return list(rules)


def learn_rules(counted: DataFrame) -> RuleModel:
    """Fit a model to ``text_statistics`` rows with a 0/1 column ``quality``.

    Without rows of both classes there is nothing to tell apart: the model then
    has no rules and scores everything alike.
    """
    rows = stored(counted.select(F.col("quality").cast("double").alias("label"), "_statistics"), "labelled-statistics")
    n, good = rows.agg(F.count("*"), F.sum("label")).first()
    if not n or good in (0, n):
        return RuleModel(0.0 if not n else 4.0 if good else -4.0, {})
    features = rows.select("label", *(feature(f).alias(f) for f in FEATURES))
    features = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=TREE_DEPTH, seed=7, featureSubsetStrategy="sqrt").fit(features)
    rules = tree_rules(forest.toDebugString)
    columns = [f"r{i}" for i in range(len(rules))]
    applied = rows.select("label", *(holds(r).cast("double").alias(c) for r, c in zip(rules, columns, strict=True)))
    applied = stored(VectorAssembler(inputCols=columns, outputCol="features").transform(applied).select("label", "features"), "rule-matrix")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=60).fit(applied)
    weights = {r: float(w) for r, w in zip(rules, lasso.coefficients, strict=True) if w}
    return RuleModel(float(lasso.intercept), weights)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed fifth of all documents that no model learns from."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")), F.lit(5)) == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Texts and labels of at most ``rows`` documents outside the held-out fifth, picked by a hash of their id."""
    picked = labels.where(F.col("quality").isNotNull() & ~held_out()).select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "quality")


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score`` of every row of ``docs``.

    ``docs`` needs ``doc_id, text``, ``labels`` needs ``doc_id, quality``. Null
    and empty texts are scored by their statistics, all zero. Documents without
    an id are scored, but not learnt from. Labels of unknown documents and null
    labels are ignored.
    """
    model = learn_rules(text_statistics(labelled_sample(docs, labels)))
    return text_statistics(docs.select("doc_id", "text")).select("doc_id", held_out().alias("held_out"), model.score().alias("score"))
