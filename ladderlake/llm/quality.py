"""Document-level and host-level quality filters, implemented with built-in Spark functions only.

A host that mostly serves low-quality content is blocked, including its pages that pass every rule.
Raw failure rates would block a small host over two bad pages, so each rate is shrunk towards the
corpus rate using a beta prior fitted across all hosts.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    broadcast,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from ladderlake.functions.binding import evaluate_once
from ladderlake.llm.columns import (
    null_to_empty,
    restore_input_columns,
    nest_input_columns,
)
from ladderlake.operators.frames import with_column_once
from ladderlake.operators.joins import lookup_join
from ladderlake.operators.scratch import materialize

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = "[#*$%&|<>]"

# Pseudo-rule name meaning "failed at least one rule".
ANY_RULE = "any"

# Minimum and maximum prior strength, as an equivalent number of documents.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityThresholds:
    """Quality thresholds for documents and hosts. Ratios are given as percentages."""

    min_words: int = 50
    max_repeated_words: int = 50
    max_symbols_per_word: int = 20
    max_duplicate_lines: int = 50
    mean_word_length: tuple[int, int] = (2, 12)
    max_host_failures: int = 70
    host_deviations: float = 2.0


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose key occurs more than once. Items must sort by their key first."""

    def is_duplicate(ordered: Column, item: Column, i: Column) -> Column:
        return (key(item) == key(get(ordered, i - 1))) | (
            key(item) == key(get(ordered, i + 1))
        )

    return evaluate_once(
        sort_array(items),
        lambda ordered: F.filter(
            ordered, lambda item, i: is_duplicate(ordered, item, i)
        ),
    )


def _repeated_word_count(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Candidates are found cheaply by sorting longs that pack a trigram's hash into the high bits and
    its position into the low bits. Only the candidates are then compared as text.
    """

    def trigram_at(pos: Column) -> list[Column]:
        return [get(words, pos), get(words, pos + 1), get(words, pos + 2)]

    def trigram_struct(pos: Column) -> Column:
        return struct(concat_ws(" ", *trigram_at(pos)).alias("text"), pos.alias("at"))

    hashed = transform(
        words, lambda _, pos: shiftleft(xxhash64(*trigram_at(pos)), 32).bitwiseOR(pos)
    )
    candidates = _items_with_duplicate_keys(hashed, lambda key: shiftright(key, 32))
    trigrams = transform(
        candidates, lambda key: trigram_struct(key.bitwiseAND(2**32 - 1).cast("int"))
    )
    repeated = _items_with_duplicate_keys(trigrams, lambda trigram: trigram["text"])
    covered = flatten(
        transform(repeated, lambda trigram: sequence(trigram["at"], trigram["at"] + 2))
    )
    return size(array_distinct(covered))


def text_metrics(text: Column) -> Column:
    """Return a struct of the counts used by the rules. Blank lines are ignored; null is treated as empty."""
    text = null_to_empty(text)

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _repeated_word_count(words),
            "n_lines": size(lines),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    all_words = regexp_extract_all(text, lit(_WORD), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))
    return evaluate_once(
        all_words,
        lambda words: evaluate_once(
            all_lines, lambda lines: build_metrics(words, lines)
        ),
    )


def failed_rules(metrics: Column, limits: QualityThresholds) -> Column:
    """Return the names of the rules that fail for the given text metrics."""
    n_words, (min_length, max_length) = metrics["n_words"], limits.mean_word_length
    rules = {
        "too_short": n_words < limits.min_words,
        "repeated_words": 100 * metrics["n_repeat_words"]
        > limits.max_repeated_words * n_words,
        "symbols": 100 * metrics["n_symbols"] > limits.max_symbols_per_word * n_words,
        "duplicate_lines": 100 * metrics["n_dup_lines"]
        > limits.max_duplicate_lines * metrics["n_lines"],
        "word_length": ~metrics["word_chars"].between(
            min_length * n_words, max_length * n_words
        ),
    }
    return array_compact(
        array(*[when(is_failure, name) for name, is_failure in rules.items()])
    )


def _estimate_beta_priors(host_counts: DataFrame) -> DataFrame:
    """Estimate a beta prior for each rule by the method of moments (Kleinman, 1973).

    The more overdispersed the host failure rates, the weaker the prior.
    """
    n_docs = col("n_documents").cast("double")
    n_failed = col("n_failed").cast("double")
    total, dof = F.sum(n_docs), F.count("*") - 1
    mean = F.sum(n_failed) / total
    variance = mean * (1 - mean)
    excess_variation = (
        F.sum(n_failed * n_failed / n_docs) - total * mean * mean - variance * dof
    )
    correlation = try_divide(
        excess_variation, variance * (total - F.sum(n_docs * n_docs) / total - dof)
    )
    min_strength, max_strength = map(lit, _PRIOR_STRENGTH_BOUNDS)
    strength = greatest(
        min_strength, least(max_strength, when(correlation > 0, 1 / correlation - 1))
    )
    return host_counts.groupBy("rule").agg(
        mean.alias("prior_rate"), strength.alias("prior_strength")
    )


def host_failure_rates(
    rule_results: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Compute each ``host``'s shrunk failure rate for ``any`` and for every rule that some document fails.

    ``rule_results`` has one row per document, with ``host`` and ``failed_rules``. ``is_excessive`` flags
    rates more than ``host_deviations`` posterior standard deviations above both the threshold and the
    corpus rate. Documents with a null host are excluded. Triggers a Spark job.
    """
    patterns = (
        rule_results.filter(col("host").isNotNull())
        .groupBy("host", "failed_rules")
        .count()
    )
    patterns = materialize(patterns, "failure-patterns")
    observed_rules = patterns.agg(
        array_distinct(flatten(collect_set("failed_rules")))
    ).scalar()
    rule = col("rule")
    failed = col("failed_rules")
    is_failure = when(rule == ANY_RULE, size(failed) > 0).otherwise(
        array_contains(failed, rule)
    )
    host_counts = (
        patterns.withColumn("rules", array_append(observed_rules, ANY_RULE))
        .withColumn("rule", explode("rules"))
        .groupBy("host", "rule")
        .agg(
            F.sum("count").alias("n_documents"),
            F.sum(col("count") * is_failure.cast("int")).alias("n_failed"),
        )
    )
    effective_size = col("n_documents") + col("prior_strength")
    rate = (
        col("n_failed") + col("prior_rate") * col("prior_strength")
    ) / effective_size
    lower_bound = rate - limits.host_deviations * sqrt(
        rate * (1 - rate) / (effective_size + 1)
    )
    threshold = greatest("prior_rate", lit(limits.max_host_failures / 100))
    # The priors have one row per rule, so they are safe to broadcast.
    return host_counts.join(
        broadcast(_estimate_beta_priors(host_counts)), "rule"
    ).withColumns({"shrunk_rate": rate, "is_excessive": lower_bound > threshold})


def _evaluate_quality_rules(df: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Apply document and host rules. Rows are materialized once so that host rates scan only narrow columns."""
    df = materialize(
        df.withColumn("failed_rules", failed_rules(col("measures"), limits)), "measured"
    )
    host_status = (
        host_failure_rates(df, limits)
        .groupBy("host")
        .agg(
            F.max(when(col("rule") == ANY_RULE, col("shrunk_rate"))).alias(
                "host_failure_rate"
            ),
            F.max("is_excessive").alias("host_blocked"),
        )
    )
    evaluated = lookup_join(df, host_status, ["host"]).fillna({"host_blocked": False})
    return evaluated.withColumn(
        "kept", (size("failed_rules") == 0) & ~col("host_blocked")
    )


def _with_text_metrics(documents: DataFrame, text: str, host: str) -> DataFrame:
    df = nest_input_columns(documents, host=col(host).cast("string"))
    return with_column_once(df, "measures", text_metrics(col("input")[text]))


def judge_documents(
    documents: DataFrame,
    text: str = "text",
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Replace the text column with its metrics, ``failed_rules``, the host's status and ``kept``.

    A document is kept if it passes every rule and its host isn't blocked. Null or empty text fails as
    too short. Documents with a null host skip the host check. Duplicate rows are counted separately
    and get the same result. Values exactly at a threshold pass. Triggers Spark jobs.
    """
    df = _with_text_metrics(documents, text, host)
    df = df.withColumn("input", col("input").dropFields(f"`{text}`"))
    return restore_input_columns(
        _evaluate_quality_rules(df, limits),
        "measures.*",
        "failed_rules",
        "host_failure_rate",
        "host_blocked",
        "kept",
    )


def drop_poor_documents(
    documents: DataFrame,
    text: str = "text",
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the input rows that ``judge_documents`` marks as kept, unchanged. Triggers Spark jobs."""
    return (
        _evaluate_quality_rules(_with_text_metrics(documents, text, host), limits)
        .filter("kept")
        .select("input.*")
    )
