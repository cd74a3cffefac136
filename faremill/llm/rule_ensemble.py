"""An interpretable rule-based quality classifier, based on RuleFit (Friedman and Popescu, 2008).

A random forest of shallow trees is trained on statistics of labelled texts. The path to each node becomes a rule, a
conjunction of threshold conditions. Lasso logistic regression selects a sparse subset of the rules, which is compiled
into a single Spark expression, so scoring a corpus needs no Python UDF or shuffle.
"""

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremill.llm.corpus import stage_to_parquet, select_texts
from faremill.llm.expressions import select_text_metrics
from faremill.llm.labelled import MAX_TRAINING_ROWS, sample_labelled_docs
from faremill.llm.text_stats import base_counts, count_matching_chars

TREES = 16
TREE_DEPTH = 3
L1_PENALTY = 0.002
LASSO_STEPS = 40
# Features available to the rules, as SQL expressions over the counts from `_text_counts`.
STATISTICS = {
    "words": "n_words",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "words_per_line": "n_words / n_lines",
    "duplicate_line_share": "n_dup_lines / n_lines",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "doubled_word_share": "n_doubled_words / greatest(n_words, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "punctuation_share": "n_punctuation / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
}
_BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


@dataclass(frozen=True)
class RuleEnsemble:
    """Logistic model whose log odds of label 1 are the intercept plus the weights of matching rules (SQL predicates)."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = MAX_TRAINING_ROWS,
        l1_penalty: float = L1_PENALTY,
    ) -> "RuleEnsemble":
        """Train on at most `max_rows` documents selected by `sample_labelled_docs`.

        If either class is missing, or no feature separates the classes, the model has no rules and scores every
        text with the smoothed positive rate, which is 0.5 if there are no labels.
        """
        features_df = text_statistics(
            sample_labelled_docs(docs, labels, max_rows), ["doc_id", "label"]
        )
        # Sort for reproducibility: the forest's random sampling depends on row order.
        train_df = stage_to_parquet(
            features_df.repartition(1).sortWithinPartitions("doc_id"), "quality-sample"
        ).coalesce(1)
        ((num_positive, num_negative),) = train_df.selectExpr(
            "count_if(label = 1)", "count_if(label = 0)"
        ).collect()
        rules = _fit_forest_rules(train_df) if num_positive and num_negative else []
        if not rules:
            return cls(math.log((num_positive + 1) / (num_negative + 1)), {})
        lasso = LogisticRegression(
            regParam=l1_penalty, elasticNetParam=1.0, standardization=False
        )
        model = (
            lasso.setMaxIter(LASSO_STEPS)
            .setTol(1e-5)
            .fit(_assemble_features(train_df, rules))
        )
        weights = zip(rules, model.coefficients.toArray().tolist())
        return cls(
            model.intercept, {rule: weight for rule, weight in weights if weight}
        )

    def probability(self) -> Column:
        """Return the probability of label 1 as a single expression over the `text_statistics` columns."""
        terms = "".join(
            f" + IF({rule}, {weight!r}D, 0D)" for rule, weight in self.weights.items()
        )
        return F.expr(f"1 / (1 + exp(-({self.intercept!r}D{terms})))")

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `score`, the probability of label 1 based only on its text.

        Null or empty texts are scored normally, with all statistics zero. Null and duplicate ids are preserved.
        """
        return text_statistics(select_texts(docs), ["doc_id"]).select(
            "doc_id", self.probability().alias("score")
        )


def text_statistics(df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Return `passthrough_cols` and the `STATISTICS` of the `text` column, which must not be null."""
    counts_df = df.select(*passthrough_cols, select_text_metrics(_text_counts))
    return counts_df.selectExpr(
        *passthrough_cols,
        *(f"double({expr}) AS {name}" for name, expr in STATISTICS.items()),
    )


def parse_tree_rules(debug_string: str, feature_names: Sequence[str]) -> Iterator[str]:
    """Parse a Spark tree model's `toDebugString` and yield the SQL predicate for the path to each non-root node."""
    path = []
    for indent, feature, comparison, threshold in _BRANCH_PATTERN.findall(debug_string):
        path = [
            *(step for step in path if len(step[0]) < len(indent)),
            (indent, feature, comparison, threshold),
        ]
        # If a path splits on the same feature twice in the same direction, keep the deeper split, which is stricter.
        bounds = {
            f"{feature_names[int(feature)]} {comparison}": threshold
            for _, feature, comparison, threshold in path
        }
        yield " AND ".join(
            f"{condition} {float(threshold)!r}D"
            for condition, threshold in sorted(bounds.items())
        )


def _text_counts(text: Column, words: Column) -> dict[str, Column]:
    return {
        **base_counts(text, words),
        "n_lines": F.size(F.split(text, "\n")),
        "n_doubled_words": F.size(
            F.filter(words, lambda word, idx: word == F.get(words, idx - 1))
        ),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_punctuation": count_matching_chars(text, r"\p{Punct}"),
        "n_capitals": count_matching_chars(text, r"\p{Lu}"),
        "n_digits": count_matching_chars(text, r"\d"),
    }


def _fit_forest_rules(train_df: DataFrame) -> list[str]:
    forest = RandomForestClassifier(
        numTrees=TREES, maxDepth=TREE_DEPTH, maxBins=128, minInstancesPerNode=2, seed=0
    )
    model = forest.fit(_assemble_features(train_df, list(STATISTICS)))
    return sorted(set(parse_tree_rules(model.toDebugString, list(STATISTICS))))


def _assemble_features(train_df: DataFrame, feature_exprs: Sequence[str]) -> DataFrame:
    feature_array = F.expr(
        "array({})".format(", ".join(f"double({expr})" for expr in feature_exprs))
    )
    return train_df.select("label", array_to_vector(feature_array).alias("features"))
