import random
from collections import Counter

from pyspark.sql.functions import lit, raise_error

from playgauge.llm.quality import RULES, RuleCascade, CascadeStep, order_rules
from playgauge.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split_on_whitespace,
    values,
)


def measures(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * num_repeated_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def test_report_matches_brute_force(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        "a ",
        "a ",
        "a ",
        "A\t",
        "😀\n",
        "\n",
        " \n",
        "#|> ",
        "one two three four five six seven eight\n",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        generate_text(0, 60_000),
        "again " * 60_000,
    ]
    documents(spark, texts).withColumn("n_words", lit(-1)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = sorted(quality_verdicts(spark, str(tmp_path)).collect())
    assert [row[1:7] for row in actual] == list(map(measures, texts))
    assert (
        not any(row["kept"] and row["base_failed"] for row in actual)
        and actual[-2]["kept"]
    )


def test_rules_reject_low_quality_texts_and_keep_prose(spark):
    words = generate_text(0, 100).split()
    failing_text_by_rule = {
        "too_few_words": " ".join(words[:19]),
        "repeated_passages": " ".join(words * 2),
        "many_symbols": "# ".join(words),
        "odd_word_length": " ".join(word * 9 for word in words),
        "repeated_lines": "\n".join(
            f"{word} {i}\nread more here" for i, word in enumerate(words)
        ),
        "shouting": " ".join(words).upper(),
    }
    docs = documents(spark, [*failing_text_by_rule.values(), " ".join(words)])
    cascade = RuleCascade.fit(docs)
    assert values(docs, cascade.judge()["broken_rule"]) == [*RULES, None]
    duplicated_df = docs.union(docs).withColumn("broken_rule", lit("mine"))
    assert (
        cascade.keep(duplicated_df).collect()
        == duplicated_df.filter("doc_id = 6").collect()
    )


def test_orders_rules_by_conditional_rejection_rate_per_cost():
    costs = {"cheap": 1, "echo": 2, "dear": 10, "idle": 1}
    outcomes = {
        frozenset({"cheap", "echo"}): 40,
        frozenset({"dear"}): 30,
        frozenset(): 30,
    }
    assert order_rules(costs, outcomes) == [
        CascadeStep("cheap", 1, 0.4),
        CascadeStep("dear", 10, 0.5),
        CascadeStep("idle", 1, 0),
        CascadeStep("echo", 2, 0),
    ]


def test_fit_orders_cheaper_rule_first_when_rejection_rates_tie(spark):
    rules = {
        "dear": lambda text: text["n_repeat_words"] > 0,
        "quick": lambda text: text["n_words"] > 0,
    }
    cheap_step, expensive_step = RuleCascade.fit(
        documents(spark, ["again " * 5000] * 60), rules
    ).steps
    assert (cheap_step.name, cheap_step.rejection) == (
        "quick",
        1,
    ) and expensive_step.nanoseconds > cheap_step.nanoseconds


def test_cascade_short_circuits_on_first_failed_rule(spark):
    rules = {
        "short": RULES["too_few_words"],
        "trap": lambda text: raise_error(text.raw).isNull(),
    }
    cascade = RuleCascade(rules, [CascadeStep(name, 1, 0) for name in rules])
    assert values(documents(spark, ["few words"]), cascade.judge()["broken_rule"]) == [
        "short"
    ]


def test_fit_on_empty_input_orders_rules_by_name(spark):
    cascade = RuleCascade.fit(documents(spark, []))
    assert [step.name for step in cascade.steps] == sorted(RULES) and cascade.keep(
        documents(spark, [])
    ).isEmpty()
