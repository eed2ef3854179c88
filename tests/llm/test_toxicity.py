import random

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from playgauge.llm.queries import toxicity_scores
from playgauge.llm.toxicity import ToxicityModel
from playgauge.operators.rows import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, values

# Nonsense words used as placeholders for toxic terms.
TOXIC_WORDS = ["blorp", "snivvet", "grubnak"]
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(seed, num_words=120):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(TOXIC_WORDS) if i % 25 == 7 else word
        for i, word in enumerate(generate_text(seed, num_words).split())
    )


def make_labelled_corpus(spark, num_docs=240):
    texts = [
        generate_toxic_text(seed) if seed % 4 == 0 else generate_text(seed, 120)
        for seed in range(num_docs)
    ]
    return documents(spark, texts), create_literal_df(
        spark, [(seed, int(seed % 4 == 0)) for seed in range(num_docs)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(spark):
    docs, labels = make_labelled_corpus(spark)
    edge_case_labels = create_literal_df(
        spark, [(None, 1), (1, None), (0, 0), (9999, 1), (500, 0)], LABELS_SCHEMA
    )
    return ToxicityModel.fit(
        docs.union(docs.limit(5)).union(documents(spark, [None], [500])),
        labels.union(edge_case_labels),
    )


def test_probabilities_of_both_models_sum_to_one_in_every_context(model):
    tokens = np.append(model.models.continuation.keys, 12345)
    for context in [*model.models.back_off.keys[:200], 54321]:
        np.testing.assert_allclose(
            model.models.chances(np.full(len(tokens), context), tokens).sum(axis=0), 1
        )


def test_scores_separate_unseen_toxic_and_clean_texts_of_any_length(spark, model):
    toxic = [
        *[generate_toxic_text(seed) for seed in range(1000, 1030)],
        generate_toxic_text(1, 100_000),
        generate_toxic_text(2).upper().replace(" ", "!! "),
    ]
    clean = [
        *[generate_text(seed, seed % 200 + 1) for seed in range(2000, 2100)],
        generate_text(1, 100_000),
        *EDGE_CASE_TEXTS,
    ]
    scores = values(documents(spark, [*toxic, *clean]), model.score())
    assert min(scores[: len(toxic)]) > 0.7 and max(scores[len(toxic) :]) < 0.5
    assert scores[-len(EDGE_CASE_TEXTS) :][:3] == [0, 0, 0]


def test_filter_preserves_duplicate_rows_and_conflicting_columns(spark, model):
    docs = documents(
        spark,
        [generate_toxic_text(5), generate_text(5, 50), generate_text(5, 50), None],
        [1, 2, 2, None],
    ).withColumn("score", lit(9))
    assert model.keep(docs).collect() == docs.collect()[1:]


def test_rejects_nothing_without_toxic_training_examples(spark):
    docs, labels = make_labelled_corpus(spark, 8)
    model = ToxicityModel.fit(docs, labels.filter("toxic = 0"), max_per_class=3)
    assert values(docs, model.score()) == pytest.approx([1 / 5] * 8)


def test_report_is_accurate_on_held_out_rows_without_label_leakage(spark, tmp_path):
    docs, labels = make_labelled_corpus(spark)
    flipped_labels = labels.withColumn(
        "toxic", expr("IF(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    predictions = toxicity_scores(spark, str(tmp_path)).filter("held_out").collect()
    assert len(predictions) > 60 and all(
        row["predicted"] == (row["doc_id"] % 4 == 0) for row in predictions
    )
