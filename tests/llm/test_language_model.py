import math
import random
import zlib
from collections import Counter
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from playgauge.llm.language_model import LanguageModel
from playgauge.llm.log_bilinear import LogBilinear
from playgauge.llm.queries import language_model_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    generate_text,
    split_on_whitespace,
)
from tests.support import assert_same_rows


@pytest.fixture
def network():
    frequencies = np.array([0.4, 0.3, 0.15, 0.1, 0.05])
    return replace(
        LogBilinear.initial(frequencies, 3, 0),
        weights=np.random.default_rng(0).normal(0, 0.7, (16, 3)),
    )


def score_above_unigram_baseline(weights, first, second, symbol):
    predicted = np.append(weights[first], weights[second]) @ weights[10:] + [1, 0, 0]
    return predicted @ weights[5 + symbol]


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    examples = rng.integers(5, size=(2, 4, 3))
    noise = rng.integers(5, size=(2, 3))

    def loss(weights):
        return sum(
            np.logaddexp(
                0,
                sign
                * (score_above_unigram_baseline(weights, *row[:2], symbol) - np.log(3)),
            )
            for group, negatives in zip(examples, noise, strict=True)
            for row in group
            for sign, symbol in [
                (-1, row[2]),
                *[(1, negative) for negative in negatives],
            ]
        )

    steps = 1e-6 * np.eye(48).reshape(48, 16, 3)
    expected = [
        (loss(network.weights + step) - loss(network.weights - step)) / 2e-6
        for step in steps
    ]
    np.testing.assert_allclose(
        network.gradient(examples, noise).ravel(), expected, atol=1e-5
    )


def test_log_probabilities_match_log_softmax_of_scores(network):
    trigrams = np.array(list(product(range(5), repeat=3)))
    unnormalized_probs = (
        np.exp(
            [score_above_unigram_baseline(network.weights, *row) for row in trigrams]
        ).reshape(25, 5)
        * network.frequencies
    )
    np.testing.assert_allclose(
        np.exp(network.log_chances(trigrams)).reshape(25, 5),
        unnormalized_probs / unnormalized_probs.sum(axis=1, keepdims=True),
    )


def generate_markov_text(seed):
    """Generate words from a Markov chain in which each word has two possible successors."""
    steps = np.cumsum(random.Random(seed).choices([1, 2], k=400))
    return [f"w{step % 30}" for step in steps]


def test_model_learns_word_order(spark):
    model = LanguageModel.fit(
        documents(spark, [" ".join(generate_markov_text(seed)) for seed in range(300)]),
        own_classes=40,
    )
    unseen = generate_markov_text(999)
    ordered, shuffled = sorted(
        model.score(
            documents(spark, [" ".join(unseen), " ".join(sorted(unseen))])
        ).collect()
    )
    assert ordered["unigram_score"] == pytest.approx(shuffled["unigram_score"])
    assert shuffled["score"] < ordered["unigram_score"] < 2.5 * ordered["score"]


def test_scores_are_independent_of_broadcast_limit(spark):
    docs = documents(
        spark,
        [generate_text(seed, 100) for seed in range(30)],
        [None, 1, 1, *range(27)],
    ).withColumn("row", lit(0))
    models = [
        LanguageModel.fit(
            docs.filter("doc_id < 20"), 20, rounds=1, max_broadcast_tokens=limit
        )
        for limit in (9, 9999)
    ]
    assert len(models[0].scorer.frequent.tokens) <= 9 < models[0].rare.count()
    assert_same_rows(*[model.score(docs) for model in models])


@pytest.mark.parametrize(
    "texts",
    [
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            generate_text(0, 100_000),
            *[generate_text(n, 50) for n in range(20)],
        ],
        [],
    ],
)
def test_report_matches_reference_unigram_model(spark, tmp_path, texts):
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    tokenized_docs = [[*split_on_whitespace(lower_ascii(text)), None] for text in texts]
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in range(len(texts))
    ]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_docs, held_out, strict=True)
        if not is_held_out
        for token in tokens
    )
    actual = sorted(language_model_scores(spark, str(tmp_path)).collect())
    for row, tokens, is_held_out in zip(actual, tokenized_docs, held_out, strict=True):
        unigram_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        assert row[1:6] == (
            is_held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            pytest.approx(unigram_score),
        )
        assert -math.inf < row["score"] < 0
