"""Text quality filters in a short-circuit cascade, ordered by rejection rate per unit cost.

A text is kept if it passes every rule, so rule order affects cost but never which texts are kept. Costs and
rejection rates are measured on a sample. All rules are row-level column expressions and need no shuffle.

Null text is treated as empty and fails the minimum word count. Words are delimited by ASCII whitespace.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    java_method,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from playgauge.llm.expressions import array_sum, let, null_to_empty

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 8


@dataclass(frozen=True)
class TextStats:
    """Input to a rule. Metrics such as ``text["n_symbols"]`` are computed on demand unless already in ``known``."""

    raw: Column
    words: Column
    known: Mapping[str, Column] = field(default_factory=dict)

    def __getitem__(self, metric: str) -> Column:
        return (
            self.known[metric]
            if metric in self.known
            else TEXT_METRICS[metric](self).cast("long")
        )

    def lines(self) -> Column:
        """Return the non-blank lines."""
        return F.filter(split(self.raw, "\n"), lambda line: line.rlike(_WORD_PATTERN))


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _window_hashes(words: Column) -> Column:
    """Compute a 64-bit hash of each eight-word window by combining two-word and then four-word hashes."""

    def hash_pairs(parts: Column, offset: int) -> Column:
        return let(
            parts,
            lambda items: transform(
                items, lambda part, i: xxhash64(part, get(items, i + offset))
            ),
        )

    hashes = hash_pairs(hash_pairs(hash_pairs(words, 1), 2), 4)
    return F.slice(hashes, 1, greatest(size(words) - (_WINDOW_WORDS - 1), lit(0)))


def _count_words_in_repeated_windows(text: TextStats) -> Column:
    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                get(sorted_windows, i - 1)["hash"], get(sorted_windows, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        # The last gap is null. least() skips nulls, so the final window counts in full.
        gaps = transform(starts, lambda start, i: get(starts, i + 1) - start)
        return array_sum(transform(gaps, lambda gap: least(gap, lit(_WINDOW_WORDS))))

    def count_repeated_words(hashes: Column) -> Column:
        sorted_windows = sort_array(
            transform(hashes, lambda h, i: struct(h.alias("hash"), i.alias("start")))
        )
        return when(_count_duplicates(hashes) == 0, 0).otherwise(
            let(let(sorted_windows, find_duplicate_starts), count_covered_words)
        )

    return let(_window_hashes(text.words), count_repeated_words)


def _count_repeated_line_chars(text: TextStats) -> Column:
    def count_duplicate_chars(lines: Column) -> Column:
        return length(concat_ws("", lines)) - length(
            concat_ws("", array_distinct(lines))
        )

    return let(text.lines(), count_duplicate_chars)


TEXT_METRICS: dict[str, Callable[[TextStats], Column]] = {
    "n_words": lambda text: size(text.words),
    "word_chars": lambda text: length(concat_ws("", text.words)),
    "n_symbols": lambda text: regexp_count(text.raw, lit(_SYMBOL_PATTERN)),
    "n_dup_lines": lambda text: let(text.lines(), _count_duplicates),
    "dup_line_chars": _count_repeated_line_chars,
    "n_repeat_words": _count_words_in_repeated_windows,
    "n_capital_runs": lambda text: regexp_count(text.raw, lit(r"\p{Lu}{2,}")),
}

# A rule evaluates to true when the text fails it.
Rule = Callable[[TextStats], Column]

BASE_RULES: dict[str, Rule] = {
    "too_few_words": lambda text: text["n_words"] < 20,
    "repeated_passages": lambda text: 100 * text["n_repeat_words"]
    > 30 * text["n_words"],
}
RULES: dict[str, Rule] = {
    **BASE_RULES,
    "many_symbols": lambda text: 100 * text["n_symbols"] > 10 * text["n_words"],
    "odd_word_length": lambda text: ~text["word_chars"].between(
        2 * text["n_words"], 15 * text["n_words"]
    ),
    "repeated_lines": lambda text: 100 * text["dup_line_chars"]
    > 30 * length(text.raw).cast("long"),
    "shouting": lambda text: 100 * text["n_capital_runs"] > 50 * text["n_words"],
}


def _with_text_stats(
    text: Column | str, reported: Sequence[str], body: Callable[[TextStats], Column]
) -> Column:
    """Evaluate ``body`` with the words and the ``reported`` metrics computed only once."""
    raw = null_to_empty(text)

    def with_words(words: Column) -> Column:
        def with_metrics(values: Column) -> Column:
            return body(
                TextStats(
                    raw, words, {name: values[i] for i, name in enumerate(reported)}
                )
            )

        return let(
            array(*[TextStats(raw, words)[name] for name in reported]), with_metrics
        )

    return let(regexp_extract_all(raw, lit(_WORD_PATTERN), 0), with_words)


@dataclass(frozen=True)
class CascadeStep:
    """One rule in a cascade, with its mean cost and its rejection rate among the texts that reach it."""

    name: str
    nanoseconds: float
    rejection: float


def order_rules(
    costs: Mapping[str, float], outcomes: Mapping[frozenset[str], int]
) -> list[CascadeStep]:
    """Greedily order rules by rejections per unit cost, counting only texts that pass all earlier rules.

    ``outcomes`` maps each set of failed rules to its text count. Ties are broken by lower cost, then by name.
    """
    steps, remaining_rules = [], set(costs)
    while remaining_rules:
        num_texts = max(sum(outcomes.values()), 1)
        rejections = {
            name: sum(count for failed, count in outcomes.items() if name in failed)
            for name in remaining_rules
        }
        best_rule = min(
            remaining_rules,
            key=lambda name: (-rejections[name] / costs[name], costs[name], name),
        )
        steps.append(
            CascadeStep(best_rule, costs[best_rule], rejections[best_rule] / num_texts)
        )
        remaining_rules.remove(best_rule)
        outcomes = {
            failed: count
            for failed, count in outcomes.items()
            if best_rule not in failed
        }
    return steps


@dataclass(frozen=True)
class RuleCascade:
    """Quality rules in evaluation order. A rule that evaluates to null counts as passed."""

    rules: Mapping[str, Rule]
    steps: Sequence[CascadeStep]
    reported: Sequence[str] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        rules: Mapping[str, Rule] = RULES,
        reported: Sequence[str] = (),
        sample_rows: int = 2000,
    ) -> RuleCascade:
        """Profile each rule on the executors using about ``sample_rows`` documents, then order the rules.

        ``reported`` lists metrics computed for every text, so rules based on them add almost no cost.
        If ``docs`` is empty, the rules are ordered by name.
        """
        nano_time = java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")

        def trace_rules(text: TextStats) -> Column:
            return array(
                nano_time,
                *[
                    part
                    for rule in rules.values()
                    for part in (rule(text).cast("long"), nano_time)
                ],
            )

        sample = docs.select("text").sample(
            min(1.0, sample_rows / max(docs.count(), 1)), seed=0
        )
        traced = sample.select(
            _with_text_stats("text", reported, trace_rules).alias("log")
        )
        log = col("log")
        failed_rules = array_compact(
            array(*[when(log[2 * i + 1] == 1, name) for i, name in enumerate(rules)])
        )
        elapsed_ns = array(
            *[F.sum(log[2 * i + 2] - log[2 * i]) for i in range(len(rules))]
        )
        profile = (
            traced.groupBy(failed_rules.alias("broken"))
            .agg(F.count("*").alias("texts"), elapsed_ns.alias("spent"))
            .collect()
        )
        num_texts = max(sum(row.texts for row in profile), 1)
        costs = {
            name: max(sum(row.spent[i] for row in profile) / num_texts, 1.0)
            for i, name in enumerate(rules)
        }
        return cls(
            rules,
            order_rules(costs, {frozenset(row.broken): row.texts for row in profile}),
            reported,
        )

    def judge(self, text: Column | str = "text") -> Column:
        """Return a struct of the reported metrics and ``broken_rule``: the first failed rule, or null if all pass."""

        def evaluate_rules(stats: TextStats) -> Column:
            checks = [
                when(self.rules[step.name](stats), step.name) for step in self.steps
            ]
            metrics = [stats[name].alias(name) for name in self.reported]
            return struct(*metrics, coalesce(*checks).alias("broken_rule"))

        return _with_text_stats(text, self.reported, evaluate_rules)

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter to documents that pass every rule, preserving all columns. Duplicate rows get the same result."""
        return docs.filter(self.judge()["broken_rule"].isNull())
