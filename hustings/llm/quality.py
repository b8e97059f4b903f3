"""A RuleFit text quality classifier: a short list of weighted rules (Friedman and Popescu, 2008).

Shallow trees are trained on statistics of labelled texts. The path to each node becomes a rule, a
conjunction of threshold conditions. A lasso logistic regression weights the rules and drops most of
them. The rest compile into one column expression, so scoring is a scan that runs only in the JVM.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    broadcast,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    regexp_replace,
    replace,
    rtrim,
    size,
    struct,
    xxhash64,
)

from hustings.functions.columns import unique_column_name
from hustings.llm.documents import bounded_sample, sanitised_text
from hustings.llm.spans import let
from hustings.scratch import Workspace


@dataclass(frozen=True, order=True)
class Condition:
    statistic: str
    comparison: str
    bound: float


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log odds of good quality are ``intercept`` plus the matching rules' weights."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the text would be labelled good.

        Only the text is read, and all statistics are 0 for a null or empty text. Rows are processed
        independently with no shuffle; the package's rules for edge-case rows apply.
        """
        stats_col = unique_column_name("statistics", docs)
        terms = [
            f"IF({_rule_to_sql(rule, stats_col)}, {weight!r}D, 0D)"
            for rule, weight in self._ranked()
        ]
        log_odds = expr(_balanced_sum_sql([f"{self.intercept!r}D", *terms]))
        return (
            docs.withColumn(
                stats_col, explode(array(text_statistics(sanitised_text())))
            )
            .withColumn("score", 1 / (1 + exp(-log_odds)))
            .drop(stats_col)
        )

    def __str__(self) -> str:
        lines = [
            f"{weight:+.3f} if {_rule_to_sql(rule, 'text')}"
            for rule, weight in self._ranked()
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])

    def _ranked(self) -> list[tuple[Rule, float]]:
        return sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    trees: int = 24,
    depth: int = 4,
    penalty: float = 5e-4,
) -> RuleEnsemble:
    """Fit a rule ensemble on ``labels``, whose ``quality`` is 1 (good) or 0 (bad) per ``doc_id``.

    At most ``max_examples`` labelled documents are sampled by id hash. Labels that are null, are
    neither 0 nor 1, or match no document are ignored. Duplicate rows count once, and a document
    with both labels counts once per label. If no split separates the classes, as with one class or
    no labels, the model has no rules and scores every text with the smoothed positive rate.
    """
    with Workspace(docs.sparkSession, "quality") as workspace:
        examples = workspace.save(_sample_training_examples(docs, labels, max_examples))
        total, positives = examples.agg(count("*"), count_if(col("label") == 1)).first()
        rules = _fit_tree_rules(examples, trees, depth) if 0 < positives < total else []
        if not rules:
            return RuleEnsemble(math.log((positives + 1) / (total - positives + 1)), {})
        indicators_sql = ", ".join(
            f"double({_rule_to_sql(rule, 'statistics')})" for rule in rules
        )
        # Materialise the features so each iteration's tasks don't ship the code for every rule.
        train_df = workspace.save(
            examples.selectExpr("label", f"array({indicators_sql}) AS holding")
        )
        # Without standardisation, low-support rules need more evidence to get a non-zero weight.
        lasso = LogisticRegression(
            regParam=penalty,
            elasticNetParam=1.0,
            standardization=False,
            maxIter=60,
            tol=1e-5,
        )
        model = lasso.fit(
            train_df.select("label", array_to_vector("holding").alias("features"))
        )
    weights = zip(rules, model.coefficients.toArray().tolist())
    return RuleEnsemble(
        model.intercept, {rule: weight for rule, weight in weights if weight}
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of features separating prose from lists, all caps, markup and repetition."""

    def compute_statistics(parts: Column) -> Column:
        words = parts.words
        lines = parts.lines
        non_lowercase = parts.unusual
        num_chars = parts.chars

        def safe_ratio(numerator: Column, denominator: Column) -> Column:
            return numerator / greatest(denominator, lit(1))

        def char_ratio(char_class: str) -> Column:
            return safe_ratio(
                length(regexp_replace(non_lowercase, f"[^{char_class}]+", "")),
                num_chars,
            )

        def match_ratio(values: Column, predicate) -> Column:
            return safe_ratio(size(F.filter(values, predicate)), size(values))

        def duplicate_ratio(values: Column) -> Column:
            return safe_ratio(size(values) - size(array_distinct(values)), size(values))

        stats = {
            "words": size(words).cast("double"),
            "chars_per_word": safe_ratio(num_chars, size(words)),
            "words_per_line": safe_ratio(size(words), size(lines)),
            "capitals": char_ratio(r"\p{Lu}"),
            "digits": char_ratio(r"\p{N}"),
            "stops": char_ratio(".,;:"),
            "exclamations": char_ratio("!?"),
            "symbols": char_ratio(r"\p{S}#%&*@_/\\{}\[\]"),
            "short_words": match_ratio(words, lambda word: length(word).isin(2, 3)),
            "echoed_words": match_ratio(
                words, lambda word, i: word == get(words, i - 1)
            ),
            "repeated_words": duplicate_ratio(words),
            "repeated_lines": duplicate_ratio(lines),
            "finished_lines": match_ratio(
                lines, lambda line: rtrim(line).endswith(".")
            ),
        }
        return struct(*(stat.alias(name) for name, stat in stats.items()))

    def split_text(text: Column) -> Column:
        normalised = text
        for whitespace in "\n\r\t":
            normalised = replace(normalised, lit(whitespace), lit(" "))
        return struct(
            array_remove(F.split(normalised, " "), "").alias("words"),
            array_remove(F.split(replace(text, lit("\r")), "\n"), "").alias("lines"),
            # Lowercase letters and spaces make up most of a text; strip them to avoid rescanning.
            regexp_replace(text, r"[a-z \p{Ll}]+", "").alias("unusual"),
            length(text).alias("chars"),
        )

    return let(let(text, split_text), compute_statistics)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` rows of ``label`` and ``statistics`` in deterministic order."""
    valid_labels = labels.filter(isnotnull("doc_id") & col("quality").isin(0, 1))
    doc_labels = valid_labels.select(
        "doc_id", col("quality").cast("double").alias("label")
    ).distinct()
    doc_labels = doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = broadcast(
        bounded_sample(
            doc_labels, max_examples, ["doc_id", "label"], doc_labels.count()
        )
    )
    examples = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    examples = examples.select(
        "doc_id", "label", text_statistics(sanitised_text()).alias("statistics")
    )
    return (
        examples.distinct()
        .orderBy(xxhash64("doc_id"), *examples.columns)
        .limit(max_examples)
    )


def _fit_tree_rules(examples: DataFrame, trees: int, depth: int) -> list[Rule]:
    feature_names = examples.schema["statistics"].dataType.names
    features = array_to_vector(array("statistics.*")).alias("features")
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, maxBins=64, featureSubsetStrategy="0.5", seed=0
    )
    fitted_trees = forest.fit(examples.select("label", features)).trees
    return sorted(
        {
            rule
            for tree in fitted_trees
            for rule in _extract_path_rules(
                tree._java_obj.rootNode(), feature_names, {}
            )
        }
    )


def _extract_path_rules(
    node, feature_names: list[str], bounds: dict[tuple[str, str], float]
) -> Iterator[Rule]:
    """Yield a rule per descendant of an MLlib tree node. Tighter bounds replace earlier ones."""
    if node.numDescendants() == 0:
        return
    split = node.split()
    for comparison, child in (("<=", node.leftChild()), (">", node.rightChild())):
        child_bounds = bounds | {
            (feature_names[split.featureIndex()], comparison): split.threshold()
        }
        yield tuple(
            sorted(Condition(*key, bound) for key, bound in child_bounds.items())
        )
        yield from _extract_path_rules(child, feature_names, child_bounds)


def _rule_to_sql(rule: Rule, stats_col: str) -> str:
    return " AND ".join(
        f"{stats_col}.{condition.statistic} {condition.comparison} {condition.bound!r}D"
        for condition in rule
    )


def _balanced_sum_sql(terms: list[str]) -> str:
    """Build a balanced sum, as hundreds of chained additions would overflow Catalyst's stack."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum_sql(terms[:mid])} + {_balanced_sum_sql(terms[mid:])})"
        if mid
        else terms[0]
    )
