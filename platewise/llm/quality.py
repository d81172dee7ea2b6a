"""Document quality rules, stored as a table of metrics and failure bitmasks.

The texts are scanned once to compute metrics. Every rule is evaluated on those metrics, and the
failures are stored in a bitmask. A policy is a versioned set of rules, so applying a different
policy or running a rule ablation only reads the metrics table.
"""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from platewise.llm.arrays import to_struct_array, sizes_to_offsets, list_sums, mix64
from platewise.llm.documents import with_struct_fields
from platewise.llm.tasks import apply_text_udf
from platewise.llm.words import WHITESPACE, TokenizedTexts

SYMBOLS = "#*$%&|<>"
_REPEAT_WINDOW = 3
_BULLET_PATTERN = re.compile(r"\s*(?:[-*]\s|•|‣|◦)".encode())
_ELLIPSES = (b"...", "…".encode())

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_letters long, n_capitals long, n_lines long, n_bullet_lines long, n_ellipsis_lines long"
)

# Failure condition per rule. A rule's position is its persisted bit index, so only append rules.
RULES: Mapping[str, str] = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "too_many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "too_few_letters": "100 * n_letters < 60 * word_chars",
    "mostly_capitals": "100 * n_capitals > 50 * n_letters",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "many_ellipses": "100 * n_ellipsis_lines > 30 * n_lines",
}


def rules_to_bitmask(rules: Iterable[str]) -> int:
    """Return the bitmask for the given rule names."""
    return sum({1 << list(RULES).index(rule) for rule in rules})


@dataclass(frozen=True)
class QualityPolicy:
    """The ``rules`` a document must pass to be kept. Use a new version when changing a policy."""

    version: str
    rules: tuple[str, ...]

    def failures(self) -> Column:
        """Return ``failed_bits`` masked to this policy's rules."""
        return F.col("failed_bits").bitwiseAND(rules_to_bitmask(self.rules))


BASE_POLICY = QualityPolicy("base-1", ("too_few_words", "repeated_phrases"))
PROSE_POLICY = QualityPolicy(
    "prose-1",
    (
        *BASE_POLICY.rules,
        "too_many_symbols",
        "repeated_lines",
        "odd_word_length",
        "too_few_letters",
        "mostly_capitals",
        "mostly_bullets",
        "many_ellipses",
    ),
)

_CHARACTER_CLASSES = {
    "word_chars": lambda char: char not in WHITESPACE.decode(),
    "n_symbols": SYMBOLS.__contains__,
    "n_letters": str.isalpha,
    "n_capitals": lambda char: char.isalpha() and char.isupper(),
}


def _count_characters(texts: list[str]) -> dict[str, np.ndarray]:
    code_points = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), "<i4")
    starts = sizes_to_offsets(np.array([len(text) + 1 for text in texts]))[:-1]
    unique_points = np.flatnonzero(np.bincount(code_points))
    counts = {}
    for name, predicate in _CHARACTER_CLASSES.items():
        is_member = np.zeros(unique_points[-1] + 1, bool)
        is_member[unique_points] = [
            predicate(chr(code_point)) for code_point in unique_points
        ]
        counts[name] = np.add.reduceat(
            is_member.take(code_points), starts, dtype=np.int64
        )
    return counts


def _count_lines(text: str) -> tuple[int, int, int, int]:
    lines = [line for line in text.encode().split(b"\n") if line and not line.isspace()]
    n_bullets = sum(bool(_BULLET_PATTERN.match(line)) for line in lines)
    n_ellipses = sum(line.rstrip().endswith(_ELLIPSES) for line in lines)
    return len(lines), len(lines) - len(set(lines)), n_bullets, n_ellipses


def _count_repeat_words(words: TokenizedTexts) -> np.ndarray:
    starts = words.window_starts(_REPEAT_WINDOW)
    ngram_keys = words.run_hashes(starts, _REPEAT_WINDOW) ^ mix64(words.owners[starts])
    _, inverse, counts = np.unique(ngram_keys, return_inverse=True, return_counts=True)
    is_covered = np.zeros(len(words.starts), bool)
    is_covered[starts[counts[inverse] > 1, None] + np.arange(_REPEAT_WINDOW)] = True
    return list_sums(is_covered, words.bounds)


def _compute_metrics(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)
    strings = texts.to_pylist()
    char_counts = _count_characters(strings)
    n_lines, n_dup_lines, n_bullets, n_ellipses = np.array(
        list(map(_count_lines, strings))
    ).T
    return to_struct_array(
        n_words=words.counts,
        word_chars=char_counts["word_chars"],
        n_symbols=char_counts["n_symbols"],
        n_dup_lines=n_dup_lines,
        n_repeat_words=_count_repeat_words(words),
        n_letters=char_counts["n_letters"],
        n_capitals=char_counts["n_capitals"],
        n_lines=n_lines,
        n_bullet_lines=n_bullets,
        n_ellipsis_lines=n_ellipses,
    )


def write_quality_metrics(docs: DataFrame, path: str) -> DataFrame:
    """Write each row's ``doc_id``, metrics and ``failed_bits`` to a new directory and return them.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Blank lines
    are ignored; ``n_dup_lines`` counts lines that duplicate an earlier one. ``n_repeat_words``
    counts words covered by a trigram that occurs at least twice in the text. Null and empty texts
    get 0 for every metric, so they fail ``too_few_words``. Rows are evaluated independently.
    """
    texts = docs.select("doc_id", "text")
    metric_names = StructType.fromDDL(_METRICS_SCHEMA).names
    metrics_df = with_struct_fields(
        texts, apply_text_udf(texts, _compute_metrics, _METRICS_SCHEMA), *metric_names
    ).drop("text")
    rule_bits = (
        F.when(F.expr(condition), rules_to_bitmask([rule])).otherwise(0)
        for rule, condition in RULES.items()
    )
    result_df = metrics_df.withColumn(
        "failed_bits", sum(rule_bits, F.lit(0).cast("long"))
    )
    result_df.write.parquet(path)
    return docs.sparkSession.read.schema(result_df.schema).parquet(path)


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = PROSE_POLICY
) -> DataFrame:
    """Add the ``kept`` flag, the names of the policy's ``failed_rules`` and the ``policy`` version."""
    failed_rules = [
        F.when(policy.failures().bitwiseAND(rules_to_bitmask([rule])) != 0, rule)
        for rule in policy.rules
    ]
    result_columns = {
        "kept": policy.failures() == 0,
        "failed_rules": F.concat_ws(",", *failed_rules),
        "policy": F.lit(policy.version),
    }
    return metrics_df.withColumns(result_columns)


def compute_ablations(
    metrics_df: DataFrame, policy: QualityPolicy = PROSE_POLICY
) -> DataFrame:
    """Compute the impact of each ``rule``, ``in_policy`` or not, from one count per bitmask.

    ``n_failed`` counts the documents that fail the rule. ``docs_kept_with`` and
    ``docs_kept_without`` count those the policy keeps with and without it, and ``words_at_stake``
    counts the words in the difference. ``always_with`` is the bitmask of the other rules that fail
    whenever this one does, any of which makes it redundant.
    """
    bitmask_counts = metrics_df.groupBy("failed_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )

    def sum_if(column: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))

    def build_rule_stats(rule: str) -> Column:
        bit = rules_to_bitmask([rule])
        fails_rule = F.col("failed_bits").bitwiseAND(bit) != 0
        passes_others = policy.failures().bitwiseAND(~bit) == 0
        other_failed_bits = F.when(fails_rule, F.col("failed_bits").bitwiseAND(~bit))
        return F.struct(
            F.lit(rule).alias("rule"),
            F.lit(rule in policy.rules).alias("in_policy"),
            sum_if("docs", fails_rule).alias("n_failed"),
            sum_if("docs", passes_others & ~fails_rule).alias("docs_kept_with"),
            sum_if("docs", passes_others).alias("docs_kept_without"),
            sum_if("words", passes_others & fails_rule).alias("words_at_stake"),
            F.coalesce(F.bit_and(other_failed_bits), F.lit(0)).alias("always_with"),
        )

    return bitmask_counts.agg(
        F.array(*map(build_rule_stats, RULES)).alias("rules")
    ).select(F.inline("rules"))
