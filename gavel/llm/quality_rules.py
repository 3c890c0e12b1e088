"""Text quality as a sparse ensemble of readable rules.

Shallow trees are grown on statistics of labelled texts; every path from a root is a rule, a
conjunction of bounds on statistics. A logistic regression with a lasso penalty keeps the few
rules that matter and weighs them. The result is compiled into Spark column expressions, so that
scoring a corpus is one pass without Python, a join or a shuffle.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.sources.tables import new_output_path, write_table


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text; an empty or null text has 0 in all."""
    text = F.coalesce(text, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    words, lines = F.split(text, r"\s+"), F.split(text, r"\n")

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / size

    return {
        "log_size": F.log1p(F.length(text).cast("double")),
        "word_length": F.length(text) / F.size(words),
        "symbols": share(r"[^\p{L}\p{N}\s.,;:!?'\"()-]"),
        "marks": share(r"[.,;:?]"),
        "shouts": share("!"),
        "capitals": share(r"\p{Lu}"),
        "digits": share("[0-9]"),
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "line_length": F.log1p(F.length(text) / F.size(lines)),
    }


STATISTICS = (
    "log_size", "word_length", "symbols", "marks", "shouts", "capitals", "digits", "distinct_words", "distinct_lines",
    "line_length",
)


class Rule(NamedTuple):
    """Holds where every (statistic, is an upper bound?, value) does."""

    bounds: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def column(self, statistics: Column) -> Column:
        out = F.lit(True)
        for name, upper, value in self.bounds:
            out = out & (statistics[name] <= value if upper else statistics[name] > value)
        return out


class RuleModel(NamedTuple):
    rules: tuple[Rule, ...]
    intercept: float

    def score(self, statistics: Column) -> Column:
        """Probability of good quality, from a struct of text_statistics."""
        total = F.lit(self.intercept)
        for rule in self.rules:
            total = total + F.when(rule.column(statistics), rule.weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def tree_rules(description: str, names: tuple[str, ...]) -> set[Rule]:
    """Every path of a tree, from Spark's text form of it, with the tightest bound per side."""
    path, rules = [], set()
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            path = [x for x in path if x[0] < len(found[1])]
            path.append((len(found[1]), (names[int(found[2])], found[3] == "<="), float(found[4])))
            bounds = {}
            for _, key, value in path:
                tighter = min if key[1] else max
                bounds[key] = tighter(value, bounds.get(key, value))
            rules.add(Rule(tuple(sorted((*key, value) for key, value in bounds.items()))))
    return rules


def with_statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """Adds the struct ``_statistics``. It passes through explode so that the optimizer computes
    it once a row instead of copying it into every rule and filter above."""
    values = F.struct(*(column.cast("double").alias(name) for name, column in text_statistics(F.col(text)).items()))
    return documents.select("*", F.explode(F.array(values)).alias("_statistics"))


def fit_rules(documents: DataFrame, labels: DataFrame, max_rows: int = 50_000, trees: int = 24, depth: int = 3,
              penalty: float = 5e-4, seed: int = 7) -> RuleModel:
    """Learns from labels (doc_id, quality 0 or 1) of documents (doc_id, text).

    Labels that are null are left out. At most ``max_rows`` labelled documents are used, those with
    the smallest hash of their id, so the sample and the tables made from it are bounded. With no
    labelled text of one kind, the score is the share of the other.
    """
    chosen = labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("_label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = with_statistics(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    values = array_to_vector(F.array(*(F.col("_statistics")[name] for name in STATISTICS)))
    spark = documents.sparkSession
    known = write_table(rows.select(F.col("_label").alias("label"), "_statistics"), new_output_path(spark, "quality_sample"))
    n, good = known.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < good < n:
        return RuleModel((), 30.0 if n and good else -30.0 if n else 0.0)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, minInstancesPerNode=max(2, min(20, n // 100)), seed=seed,
                                    featureSubsetStrategy="onethird").fit(known.select("label", values.alias("features")))
    rules = sorted(set().union(*(tree_rules(tree.toDebugString, STATISTICS) for tree in forest.trees)))
    held = array_to_vector(F.array(*(rule.column(F.col("_statistics")).cast("double") for rule in rules)))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(
        known.select("label", held.alias("features"))
    )
    kept = tuple(Rule(rule.bounds, float(w)) for rule, w in zip(rules, lasso.coefficients.toArray()) if abs(w) > 1e-6)
    return RuleModel(kept, float(lasso.intercept))


def score_documents(documents: DataFrame, model: RuleModel) -> DataFrame:
    """documents (doc_id, text, ...) -> its columns and ``quality_score`` from 0 to 1.

    A column of that name in the input is replaced. Null texts count as empty ones.
    """
    kept = [c for c in documents.columns if c not in ("quality_score", "_statistics")]
    scored = with_statistics(documents.select(*kept))
    return scored.select(*kept, model.score(F.col("_statistics")).alias("quality_score"))
