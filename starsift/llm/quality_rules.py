"""Heuristic quality rules, evaluated as a short-circuit cascade of built-in Spark expressions.

A document is dropped as soon as one rule rejects it, so rule order affects cost but never the result.
Each rule is timed on a sample, and rules are ordered greedily by how many of the remaining sample rows they
reject per second.
"""

from __future__ import annotations

import operator
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.columns import passthrough_columns, let, named, to_valid_text
from starsift.llm.workspace import Workspace

Measure = Callable[[str], Column]

SAMPLE_ROWS = 1000

_WHITE_SPACE = r"\x20\x09-\x0D"
_PHRASE_WORDS = 3
_MIN_SECONDS = 0.005


@dataclass(frozen=True)
class Rule:
    """A quality rule. ``rejects`` builds the rejection predicate from metrics looked up by name in :data:`MEASURES`."""

    name: str
    rejects: Callable[[Measure], Column]


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITE_SPACE}]"))
    return let(lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr)))


def _repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Sorting integers is much cheaper than sorting strings, so each n-gram is first packed into a long with its
    32-bit hash in the high bits and its position in the low bits. Only n-grams that share a hash are sorted by text.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + i] for i in range(_PHRASE_WORDS)]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("wording"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - _PHRASE_WORDS)
    hashed = F.transform(
        starts,
        lambda start: F.shiftleft(F.hash(*ngram_at(start)).cast("long"), 32).bitwiseOR(
            start
        ),
    )
    candidates = _find_duplicates_by_key(
        hashed, lambda packed: F.shiftright(packed, 32)
    )
    duplicates = _find_duplicates_by_key(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["wording"]
    )
    positions = F.transform(
        duplicates,
        lambda ngram: F.array(*(ngram["start"] + i for i in range(_PHRASE_WORDS))),
    )
    return F.when(
        F.size(words) > _PHRASE_WORDS, F.size(F.array_distinct(F.flatten(positions)))
    ).otherwise(0)


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. The key must be the items' primary sort key."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            return key(item).isin(
                key(F.get(sorted_items, index - 1)), key(F.get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), filter_duplicates)


MEASURES: Mapping[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words),
    "word_chars": lambda text, words: F.length(F.concat_ws("", words)),
    "n_symbols": lambda text, words: F.regexp_count(text, F.lit("[#*$%&|<>]")),
    "n_dup_lines": lambda text, words: _count_duplicate_lines(text),
    "n_repeat_words": lambda text, words: _repeated_words(words),
    "n_lines": lambda text, words: F.regexp_count(
        text, F.lit(rf"[^{_WHITE_SPACE}][^\n]*")
    ),
    "n_capitals": lambda text, words: F.regexp_count(text, F.lit(r"\p{Lu}")),
    "n_non_letters": lambda text, words: F.regexp_count(
        text, F.lit(rf"[^\p{{L}}\p{{M}}{_WHITE_SPACE}]")
    ),
}
BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

BASE_RULES = (
    Rule("too_few_words", lambda m: m("n_words") < 50),
    Rule("repeated_phrases", lambda m: 100 * m("n_repeat_words") > 50 * m("n_words")),
)
RULES = (
    *BASE_RULES,
    Rule(
        "odd_word_length",
        lambda m: ~m("word_chars").between(2 * m("n_words"), 12 * m("n_words")),
    ),
    Rule("many_symbols", lambda m: 100 * m("n_symbols") > 10 * m("n_words")),
    Rule(
        "repeated_lines",
        lambda m: let(
            m("n_dup_lines"), lambda n: (n > 0) & (100 * n >= 50 * m("n_lines"))
        ),
    ),
    Rule("mostly_capitals", lambda m: 100 * m("n_capitals") > 50 * m("word_chars")),
    Rule("few_letters", lambda m: 100 * m("n_non_letters") > 50 * m("word_chars")),
)


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text"
) -> DataFrame:
    """Return the rows that pass every rule, unchanged. A metric is computed only for texts that reach its rule.

    Null and empty texts have no words. Each row is evaluated independently on its text alone, so duplicate rows
    get the same result. Empty input returns an empty DataFrame.
    """
    cascade = plan_cascade(docs, rules, text)
    content = to_valid_text(text)
    return docs.filter(
        let(
            _words(content),
            lambda words: ~_any_rule_rejects(
                cascade, _make_metric_resolver(content, words)
            ),
        )
    )


def add_quality_metrics(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the :data:`BASE_METRICS`, a ``base_failed`` flag for the :data:`BASE_RULES`, and an overall ``kept`` flag.

    Null and empty texts get 0 for every metric and fail. Returns one row per input row. ``keep`` lists the
    columns to pass through (default: all); added columns replace existing columns of the same name.
    """
    cascade = plan_cascade(docs, rules, text)
    content = to_valid_text(text)

    def build_report(words: Column) -> Column:
        compute_metric = _make_metric_resolver(content, words)

        def with_flags(base_metrics: Column) -> Column:
            def get_metric(name: str) -> Column:
                return (
                    base_metrics[name] if name in BASE_METRICS else compute_metric(name)
                )

            failed = _any_rule_rejects(BASE_RULES, get_metric)
            flags = failed.alias("base_failed"), (
                ~failed & ~_any_rule_rejects(cascade, get_metric)
            ).alias("kept")
            return F.struct(
                *(base_metrics[name].alias(name) for name in BASE_METRICS), *flags
            )

        return let(
            F.struct(*(compute_metric(name).alias(name) for name in BASE_METRICS)),
            with_flags,
        )

    passthrough_cols = passthrough_columns(
        docs, (*BASE_METRICS, "base_failed", "kept"), keep
    )
    return docs.select(
        *map(named, passthrough_cols),
        F.inline(F.transform(F.array(_words(content)), build_report)),
    )


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    text: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> list[Rule]:
    """Return the rules in evaluation order, based on their cost and rejections on about ``sample_rows`` rows."""
    if len(rules) < 2:
        return list(rules)
    workspace = Workspace(docs.sparkSession, "rule-sample")
    fraction = sample_rows / max(sample_rows, docs.count())
    # The sample is small, and a single partition gives more stable timings.
    sample = workspace.store(
        docs.sample(fraction, seed=0)
        .select(to_valid_text(text).alias("text"))
        .repartition(1)
    )

    def count_outcomes(selected_rules: Sequence[Rule]) -> dict[tuple[bool, ...], int]:
        def evaluate_rules(words: Column) -> Column:
            get_metric = _make_metric_resolver(F.col("text"), words)
            return F.array(*(rule.rejects(get_metric) for rule in selected_rules))

        counts = sample.groupBy(let(_words(F.col("text")), evaluate_rules)).count()
        return {tuple(flags): count for flags, count in counts.collect()}

    def time_rule(rule: Rule) -> float:
        start_time = time.perf_counter()
        count_outcomes([rule])
        return time.perf_counter() - start_time

    # Evaluate all rules together first, which also warms up the JVM for the timed runs.
    outcomes = count_outcomes(rules)
    overhead = time_rule(Rule("nothing", lambda m: m("n_words") < 0))
    costs = [max(time_rule(rule) - overhead, _MIN_SECONDS) for rule in rules]
    workspace.release(sample)
    return [rules[index] for index in order_rules_by_efficiency(outcomes, costs)]


def order_rules_by_efficiency(
    outcomes: Mapping[tuple[bool, ...], int], costs: Sequence[float]
) -> list[int]:
    """Return rule indices ordered by rejections per unit cost, counting only rows that pass all earlier rules.

    ``outcomes`` maps each combination of rejection flags to its sample row count. Ties go to the cheaper rule.
    """
    remaining, order = list(range(len(costs))), []
    while remaining:
        rejections = {
            index: sum(count for flags, count in outcomes.items() if flags[index])
            for index in remaining
        }
        best = max(
            remaining,
            key=lambda index: (rejections[index] / costs[index], -costs[index]),
        )
        outcomes = {
            flags: count for flags, count in outcomes.items() if not flags[best]
        }
        remaining.remove(best)
        order.append(best)
    return order


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{_WHITE_SPACE}]"), "")


def _make_metric_resolver(text: Column, words: Column) -> Measure:
    return lambda name: MEASURES[name](text, words).cast("long")


def _any_rule_rejects(rules: Sequence[Rule], get_metric: Measure) -> Column:
    """Combine the rejection predicates with OR, which Spark evaluates left to right and short-circuits."""
    return reduce(
        operator.or_, (rule.rejects(get_metric) for rule in rules), F.lit(False)
    )
