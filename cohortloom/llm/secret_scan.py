"""Scan texts for credentials and filter false positives with a random forest, using only DataFrame functions.

A high-recall regex finds candidates: long runs of key characters, and values assigned to names like ``password``. Most
are long words, numbers, checksums or placeholders. A forest trained on labelled findings classifies them by length,
character transitions, dictionary coverage, path and surrounding words. The forest is fitted with Spark ML and compiled
to a single SQL expression, which is all that is needed at scan time.

Null and empty texts have no candidates, a null path is treated as empty, and duplicate rows are reported once. Results
contain a secret's position and a short prefix, never its full value.
"""

import re
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.llm.documents import KEY, key_columns, text_or_empty
from cohortloom.storage.folders import materialize, scratch_scope

# Patterns for credential names, keywords that precede benign identifiers, and informative path components.
_SECRET_NAME_PATTERN = "key|token|secret|password|passwd|pwd|credential|auth|bearer"
_BENIGN_NAME_PATTERN = r"commit|checksum|sha\d|md5|hash|digest|revision|uuid|etag|example|sample|dummy|placeholder|order|isbn"
_NON_PRODUCTION_PATH_PATTERN = "test|spec|fixture|example|sample|mock|docs?/|readme"
_CONFIG_PATH_PATTERN = r"\.env|config|settings|secret|credential|deploy|prod"

_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
CONTEXT_CHARACTERS = 40
# Lookbehinds must be bounded, and the forest cannot see names beyond the context window anyway.
_PADDING = rf"\s{{0,{CONTEXT_CHARACTERS}}}"
_CANDIDATE_PATTERN = (
    # Cheap checks come first, so the name lookbehind only runs for values that follow '=' or ':'.
    rf"""(?<=["'=:\s])(?<=["'=:]|[=:\s]\s)(?=[^\s"']{{8}})(?<=[=:]{_PADDING}["']?)"""
    rf"""(?<=(?i:{_SECRET_NAME_PATTERN})["']?{_PADDING}[=:]{_PADDING}["']?)[^\s"']++"""
    rf"|(?<!{_KEY_CHARACTER}){_KEY_CHARACTER}{{16,}}+(?:\.{_KEY_CHARACTER}{{16,}}+){{0,2}}={{0,2}}"
)
_SHORTEST_WORD, _LONGEST_WORD = 3, 8
_PREVIEW_CHARACTERS = 4
# The forest generates random numbers per partition, so fix the partition count to keep training reproducible.
_TRAINING_PARTITIONS = 4


class SecretForest(NamedTuple):
    """A random forest compiled to SQL over the feature columns, and the dictionary it was trained with."""

    dictionary: list[str]
    sql: str

    def scored(self, findings: DataFrame) -> DataFrame:
        """Add a ``score`` column to rows with a ``value``, its ``before`` and ``after`` context, and a ``path``."""
        features = _build_feature_columns(self.dictionary)
        featurized = findings.select(
            F.struct("*").alias("row"),
            *[expr.alias(name) for name, expr in features.items()],
        )
        return featurized.select("row.*", F.expr(self.sql).alias("score"))


def get_common_words(documents: DataFrame, size: int = 5000) -> list[str]:
    """Return the ``size`` most frequent words in the corpus that consist of three to eight letters (a-z)."""
    pattern = rf"(?<![\p{{L}}\p{{N}}])[a-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}+(?![\p{{L}}\p{{N}}])"
    words = documents.select(
        F.explode(F.regexp_extract_all(text_or_empty(), F.lit(pattern), 0)).alias(
            "word"
        )
    )
    return [
        word
        for word, _ in words.groupBy("word")
        .count()
        .orderBy(F.desc("count"), "word")
        .limit(size)
        .collect()
    ]


def find_candidates(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Return each candidate's ``KEY``, ``doc_id``, ``path``, ``start``, ``value`` and ``before``/``after`` context.

    ``start`` is a zero-based character offset. The ``path`` argument names the column holding each document's path.
    """
    text, match_index = text_or_empty(), F.col("turn")
    gap_before = F.col("gaps")[match_index]
    gap_after = F.col("gaps")[match_index + 1]
    matches = F.regexp_extract_all(text, F.lit(_CANDIDATE_PATTERN), 0)
    candidates = (
        documents.select(
            *key_columns(),
            "doc_id",
            (F.col(path) if path else F.lit(None)).cast("string").alias("path"),
            text,
            # Use explode to drop rows with no candidates. A filter would be pushed down and run the regex twice.
            F.explode(F.array_remove(F.array(matches), F.array())).alias("all"),
        )
        .withColumn("gaps", F.split("text", _CANDIDATE_PATTERN))
        .select("*", F.posexplode("all").alias("turn", "value"))
        .select(
            *KEY,
            "doc_id",
            "path",
            "turn",
            "value",
            (F.length(gap_before) + F.length("value")).alias("advance"),
            F.right(gap_before, F.lit(CONTEXT_CHARACTERS)).alias("before"),
            F.left(gap_after, F.lit(CONTEXT_CHARACTERS)).alias("after"),
        )
        .distinct()
    )
    start = F.sum("advance").over(
        Window.partitionBy(*KEY, "path").orderBy("turn")
    ) - F.length("value")
    return candidates.select(
        *KEY, "doc_id", "path", start.alias("start"), "value", "before", "after"
    )


def train_forest(
    findings: DataFrame,
    dictionary: list[str],
    n_trees: int = 24,
    depth: int = 7,
    max_rows: int = 20_000,
) -> SecretForest:
    """Train a random forest to predict ``is_secret`` from at most ``max_rows`` distinct findings.

    Findings need ``value``, ``before``, ``after`` and ``path`` columns. Unlabelled findings are ignored. If none are
    labelled, the model scores every candidate 1.0 and filters nothing out.
    """
    features = _build_feature_columns(dictionary)
    input_columns = [
        F.coalesce(name, F.lit("")).alias(name)
        for name in ("value", "before", "after", "path")
    ]
    labelled = (
        findings.select(
            *input_columns, F.col("is_secret").cast("double").alias("label")
        )
        .dropna()
        .distinct()
    )
    with scratch_scope():
        sample = materialize(
            labelled.withColumn("draw", F.xxhash64("*"))
            .orderBy("draw")
            .limit(max_rows)
            .select(
                "draw", "label", *[expr.alias(name) for name, expr in features.items()]
            )
        )
        if sample.isEmpty():
            return SecretForest(dictionary, "1.0D")
        train_data = sample.repartitionById(
            _TRAINING_PARTITIONS, F.hash("draw")
        ).sortWithinPartitions("draw")
        # With 0/1 labels, variance is equivalent to Gini impurity, and a leaf's mean is its fraction of secrets.
        regressor = RandomForestRegressor(
            numTrees=n_trees, maxDepth=depth, minInstancesPerNode=2, seed=0
        )
        forest = regressor.fit(
            VectorAssembler(inputCols=list(features), outputCol="features").transform(
                train_data
            )
        )
    sum_sql = " + ".join(
        _tree_to_sql(tree.toDebugString, list(features)) for tree in forest.trees
    )
    return SecretForest(dictionary, f"({sum_sql}) / {n_trees}")


def scan_secrets(
    documents: DataFrame,
    forest: SecretForest,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``length``, ``beginning`` and ``score`` of candidates at or above ``threshold``."""
    scored = forest.scored(find_candidates(documents, path)).select(
        "doc_id",
        "start",
        F.length("value").alias("length"),
        F.left("value", F.lit(_PREVIEW_CHARACTERS)).alias("beginning"),
        "score",
    )
    # Materialize first to prevent predicate pushdown, which would recompute the features at every node of every tree.
    return materialize(scored).where(F.col("score") >= threshold)


def _tree_to_sql(debug_string: str, feature_names: list[str]) -> str:
    """Convert a Spark ML tree's debug string, which lists nodes depth-first, to nested SQL ``IF`` expressions."""
    nodes = re.finditer(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)", debug_string)

    def parse_node() -> str:
        feature, threshold, leaf = next(nodes).groups()
        return (
            f"{leaf}D"
            if leaf
            else f"IF({feature_names[int(feature)]} <= {threshold}D, {parse_node()}, {parse_node()})"
        )

    return parse_node()


def _count_dictionary_characters(dictionary: list[str]) -> Column:
    """Count the characters of ``value`` that are covered by at least one dictionary word."""
    word_literals = ", ".join(
        f"'{word}'"
        for word in ["-", *filter(re.compile("[a-z]+").fullmatch, dictionary)]
    )
    sizes = range(_LONGEST_WORD, _SHORTEST_WORD - 1, -1)
    prefixes = ", ".join(f"left(ahead, {size})" for size in sizes)
    # Build this as a SQL string, since passing thousands of literals from Python one at a time is slow.
    longest_match_lengths = F.expr(f"""transform(
            regexp_extract_all(lower(value), '(?=([a-z]{{0,{_LONGEST_WORD}}})).', 1),
            ahead -> length(get(filter(array({prefixes}), word -> word IN ({word_literals})), 0))
        )""")

    def update_coverage(acc: Column, match_length: Column) -> Column:
        remaining = F.greatest(acc["reach"] - 1, match_length)
        return F.struct(
            (acc["covered"] + (remaining > 0).cast("int")).alias("covered"),
            remaining.alias("reach"),
        )

    initial = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("reach"))
    return F.aggregate(
        longest_match_lengths, initial, update_coverage, lambda acc: acc["covered"]
    )


def _build_feature_columns(dictionary: list[str]) -> dict[str, Column]:
    length = F.greatest(F.length("value"), F.lit(1))

    def match_ratio(pattern: str) -> Column:
        return F.regexp_count("value", F.lit(pattern)) / length

    def has_match(column: str, pattern: str) -> Column:
        return F.col(column).rlike(f"(?i){pattern}")

    features = {
        "value_length": length,
        "digit_share": match_ratio(r"\d"),
        "upper_share": match_ratio("[A-Z]"),
        "mark_share": match_ratio("[^A-Za-z0-9]"),
        "digit_transitions": match_ratio(r"\d(?=[A-Za-z])|[A-Za-z](?=\d)"),
        "case_transitions": match_ratio("[a-z](?=[A-Z])"),
        "repeat_transitions": match_ratio(r"(.)(?=\1)"),
        "dictionary_coverage": _count_dictionary_characters(dictionary) / length,
        "trial_path": has_match("path", _NON_PRODUCTION_PATH_PATTERN),
        "settings_path": has_match("path", _CONFIG_PATH_PATTERN),
        "secret_name_before": has_match(
            "before", rf"(?:{_SECRET_NAME_PATTERN})\w*\W*$"
        ),
        "harmless_name_before": has_match(
            "before", rf"(?:{_BENIGN_NAME_PATTERN})\w*\W*$"
        ),
        "harmless_name_after": has_match("after", rf"\b(?:{_BENIGN_NAME_PATTERN})\b"),
        "is_assigned": has_match("before", r"""[=:]\s*["']?$"""),
    }
    return {
        name: F.zeroifnull(feature.cast("double")) for name, feature in features.items()
    }
