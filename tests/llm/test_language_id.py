import random
import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from playgauge.llm.documents import sample_per_class
from playgauge.llm.language_id import LanguageBloomFilters
from playgauge.llm.queries import language_predictions
from tests.llm.corpus import documents, generate_text, values


def generate_syllables(seed, letters):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=2)) for _ in range(14))


# Use more than eight languages so that one bit per language does not fit in a single byte.
LANGUAGES = {
    f"l{seed}": generate_syllables(seed, string.ascii_lowercase) for seed in range(9)
}
LANGUAGES |= {
    "greek": generate_syllables(0, "αβγδεζηθικλμ"),
    "kana": generate_syllables(0, "あいうえおかきくけこ"),
}


def corpus(spark, seeds, num_words):
    pairs = [
        (generate_text(seed, num_words, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for seed in seeds
    ]
    return documents(
        spark, [text for text, _ in pairs], langs=[lang for _, lang in pairs]
    )


@pytest.fixture(scope="module")
def filters(spark):
    edge_cases_df = documents(
        spark,
        [None, "123", "unlabelled", "123"],
        [None, 1, 2, 1],
        ["l0", "digits", None, "digits"],
    )
    return LanguageBloomFilters.fit(
        corpus(spark, range(6), 200).union(edge_cases_df).withColumn("place", lit(0))
    )


def test_predicts_language_of_unseen_short_texts(spark, filters):
    docs = corpus(spark, range(100, 110), 6)
    assert sorted(filters.languages) == sorted(LANGUAGES)
    assert values(docs, filters.predict()["lang"]) == values(docs, "lang")


def test_predict_handles_edge_case_texts(spark, filters):
    greek = generate_text(1, 100_000, LANGUAGES["greek"])
    texts = [
        None,
        "",
        "12 + 😀 = \n",
        "ЖЖЖ",
        greek.upper(),
        f"{generate_text(1, 300, LANGUAGES['l1'])} {greek}",
    ]
    actual = values(documents(spark, texts), filters.predict())
    assert actual[:4] == [("und", 0)] * 3 + [(filters.languages[0], 0)]
    assert all(lang == "greek" and 0.9 < score <= 1 for lang, score in actual[4:])


def test_corrected_hits_are_independent_of_batching(filters):
    texts = [generate_text(seed, 3, LANGUAGES["l2"]) for seed in range(5)]
    unbatched_hits = [filters.corrected_hits(pa.array([text]))[0][0] for text in texts]
    np.testing.assert_allclose(
        filters.corrected_hits(pa.array(texts))[0], unbatched_hits
    )


def test_correction_offsets_false_positives_in_saturated_filters(spark):
    saturated_filters = LanguageBloomFilters.fit(
        corpus(spark, range(6), 200), slot_bits=10
    )
    cyrillic_text = "".join(
        random.Random(0).choices("абвгдежзиклмнопрстуфхцчшщэюя ", k=30_000)
    )
    hits, ngram_counts = saturated_filters.corrected_hits(pa.array([cyrillic_text]))
    assert (
        saturated_filters.false_positive_rates.min() > 0.3
        and (hits / ngram_counts).max() < 0.1
    )


def test_predicts_undetermined_without_training_rows(spark):
    assert values(
        documents(spark, ["text"]),
        LanguageBloomFilters.fit(documents(spark, [])).predict(),
    ) == [("und", 0)]


def test_sample_per_class_is_capped_and_deterministic(spark):
    df = spark.range(5000).selectExpr(
        "id AS doc_id", "IF(id < 7, 'rare', 'common') AS lang"
    )
    sampled_df = sample_per_class(df, "lang", 100)
    assert dict(sampled_df.groupBy("lang").count().collect()) == {
        "rare": 7,
        "common": 100,
    }
    assert sorted(sampled_df.collect()) == sorted(
        sample_per_class(df.repartition(3), "lang", 100).collect()
    )


def test_report_is_accurate_on_held_out_documents(spark, sample):
    ground_truth_df = spark.read.parquet(f"{sample.folder}/documents.parquet")
    predictions = (
        language_predictions(spark, sample.folder)
        .where("held_out")
        .join(ground_truth_df, "doc_id")
        .toPandas()
    )
    assert (
        len(predictions) > 40
        and (predictions["lang_pred"] == predictions["lang"]).mean() > 0.9
    )
