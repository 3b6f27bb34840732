"""An interpretable quality classifier based on a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008).

A random forest of shallow trees is trained on text statistics, and the path to each node becomes a candidate rule.
Lasso logistic regression then weights the rules and drops most of them. The rest compile into a column expression,
so scoring is a single projection that needs no model on the executors and no Python UDFs.
"""

from __future__ import annotations

import json
import math
import operator
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count_if,
    exp,
    lit,
    pmod,
    xxhash64,
)

from smeltery.functions.barriers import let
from smeltery.llm.lasso import fit_lasso
from smeltery.llm.statistics import MEASURES, text_statistics
from smeltery.operators.skew import broadcast_if_small
from smeltery.session import Stage, staging
from smeltery.sources.files import WriteResult

# Matches a branch in an MLlib tree's debug string; the indentation gives its depth.
_BRANCH = re.compile(
    r"^  ( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


class Condition(NamedTuple):
    """A split condition: ``measure > bound`` if ``above`` is true, otherwise ``measure <= bound``."""

    measure: str
    above: bool
    bound: float

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.bound:.4g}"


# A rule matches when all of its conditions are true.
Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log-odds of label 1 are ``intercept`` plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, text: Column) -> Column:
        """Return the probability of label 1, computed on the full text. Null text is scored as empty text."""

        def log_odds(statistics: Column) -> Column:
            terms = [
                _evaluate_rule(rule, statistics).cast("double") * weight
                for rule, weight in self.weights.items()
            ]
            return aggregate(
                array(*terms).cast("array<double>"),
                lit(self.intercept),
                lambda acc, x: acc + x,
            )

        return 1 / (1 + exp(-let(text_statistics(text), log_odds)))

    def describe(self) -> list[str]:
        """Format each rule with its weight, in descending order of absolute weight."""
        sorted_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        return [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in sorted_rules
        ]

    def to_json(self) -> str:
        """Serialize the model to a JSON string that ``from_json`` can load."""
        return json.dumps(
            {"intercept": self.intercept, "rules": list(self.weights.items())}
        )

    @classmethod
    def from_json(cls, json_str: str) -> RuleEnsemble:
        """Deserialize a model produced by ``to_json``."""
        data = json.loads(json_str)
        return cls(
            data["intercept"],
            {
                tuple(map(Condition._make, rule)): weight
                for rule, weight in data["rules"]
            },
        )


def fit_rule_ensemble(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 50_000,
    trees: int = 20,
    max_depth: int = 3,
    penalty: float = 0.001,
    seed: int = 0,
) -> RuleEnsemble:
    """Train a model to predict ``labels`` (``doc_id``, ``label`` 0 or 1) using only the text of ``documents``.

    Training uses at most ``max_training_rows`` labelled rows, sampled by a hash of the id so that the result does
    not depend on input partitioning. A higher lasso ``penalty`` yields fewer rules.

    Labels with a null id or a value other than 0 or 1 are ignored, duplicate labels count once, and conflicting
    labels are both used. Unless both classes are present, the model has no rules and predicts the smoothed positive
    rate, which is 0.5 when there are no examples.
    """
    with staging() as stage:
        examples = _sample_training_examples(
            documents, labels, max_training_rows, seed, stage
        )
        n_pos = examples.metrics["positives"]
        rules = (
            _generate_candidate_rules(examples.rows, trees, max_depth, seed)
            if 0 < n_pos < examples.count
            else []
        )
        if not rules:
            return RuleEnsemble(
                math.log((n_pos + 1) / (examples.count - n_pos + 1)), {}
            )
        return _fit_rule_weights(rules, examples.rows, penalty)


def score_quality(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add a ``score`` column between 0 and 1 and a ``predicted`` column that is 1 if ``score >= 0.5``, else 0."""
    scored = documents.withColumn("score", model.probability(col("text")))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_rows: int, seed: int, stage: Stage
) -> WriteResult:
    """Sample labelled rows and stage their ``label`` and ``statistics`` in a deterministic order."""
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col("label").isin(0, 1)
    ).select("doc_id", "label")
    sample_key = pmod(xxhash64("doc_id", lit(seed)), lit(max(valid_labels.count(), 1)))
    sampled = stage(valid_labels.filter(sample_key < max_rows).distinct(), "labels")
    labelled = documents.select("doc_id", "text").join(
        broadcast_if_small(sampled.rows, sampled.count), "doc_id"
    )
    examples = labelled.select(
        sample_key.alias("draw"),
        "label",
        text_statistics(col("text")).alias("statistics"),
    )
    sorted_examples = (
        stage(examples, "statistics")
        .rows.orderBy("draw", "label", "statistics")
        .limit(max_rows)
    )
    return stage(sorted_examples, "examples", positives=count_if(col("label") == 1))


def _generate_candidate_rules(
    examples: DataFrame, n_trees: int, max_depth: int, seed: int
) -> list[Rule]:
    features = array_to_vector(
        array(*(col("statistics")[measure].cast("double") for measure in MEASURES))
    )
    forest = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        maxBins=128,
        minInstancesPerNode=3,
        seed=seed,
    )
    model = forest.fit(examples.coalesce(1).select("label", features.alias("features")))
    rules = {
        rule for tree in model.trees for rule in _extract_tree_paths(tree.toDebugString)
    }
    return sorted(rules, key=lambda rule: (len(rule), rule))


def _extract_tree_paths(debug_string: str) -> Iterator[Rule]:
    """Yield the path to each non-root node, keeping only the last (tightest) bound per measure and direction."""
    path: list[Condition] = []
    for indentation, feature, comparison, bound in _BRANCH.findall(debug_string):
        path[len(indentation) :] = [
            Condition(MEASURES[int(feature)], comparison == ">", float(bound))
        ]
        yield tuple(
            sorted(
                {
                    (condition.measure, condition.above): condition
                    for condition in path
                }.values()
            )
        )


def _fit_rule_weights(
    rules: Sequence[Rule], examples: DataFrame, penalty: float
) -> RuleEnsemble:
    """Fit the lasso on examples grouped by label and matching rules, which leaves a few hundred weighted rows."""
    rule_matches = array(*(_evaluate_rule(rule, col("statistics")) for rule in rules))
    patterns = sorted(examples.groupBy("label", rule_matches).count().collect())
    labels, features, counts = (np.array(column, float) for column in zip(*patterns))
    # Deduplicate rules that match the same examples, keeping the first, which is also the shortest.
    unique_indices = np.sort(np.unique(features, axis=1, return_index=True)[1])
    intercept, weights = fit_lasso(features[:, unique_indices], labels, counts, penalty)
    return RuleEnsemble(
        intercept,
        {
            rules[i]: weight
            for i, weight in zip(unique_indices, weights.tolist())
            if weight
        },
    )


def _evaluate_rule(rule: Rule, stats: Column) -> Column:
    predicates = (
        stats[measure] > bound if above else stats[measure] <= bound
        for measure, above, bound in rule
    )
    return reduce(operator.and_, predicates)
