import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, transform

from playgauge.llm.decontamination import find_benchmark_overlap, drop_contaminated
from playgauge.llm.positional_index import PositionalIndex, term_of, extract_words
from playgauge.llm.queries import BENCHMARK_CONTAMINATION_SQL, benchmark_contamination
from playgauge.operators.rows import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_reference_sql,
)
from tests.support import assert_same_rows

BENCHMARK_SCHEMA = "item_id long, text string"


def find_phrase_matches(words, phrase, slop):
    for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
        positions = [start]
        for pos in range(start + 1, min(start + len(phrase) + slop, len(words))):
            if len(positions) < len(phrase) and words[pos] == phrase[len(positions)]:
                positions.append(pos)
        if len(positions) == len(phrase):
            yield positions


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_search_match_brute_force(spark, slop):
    rng = random.Random(0)
    texts = [
        rng.choices("abcde", [9, 5, 3, 2, 1], k=rng.randrange(60)) for _ in range(30)
    ]
    phrases = [
        *[rng.choices("abcde", k=rng.randint(1, 5)) for _ in range(25)],
        ["a", "a", "a"],
        ["a", "absent"],
    ]
    index = PositionalIndex.build(
        documents(spark, [", ".join(words).upper() for words in texts])
    )
    phrases_df = create_literal_df(
        spark, enumerate(map(" ".join, phrases)), "phrase_id long, text string"
    )
    matches_df = index.search(
        phrases_df.withColumn("terms", transform(extract_words("text"), term_of)), slop
    )
    expected = [
        (phrase_id, doc_id, positions)
        for phrase_id, phrase in enumerate(phrases)
        for doc_id, words in enumerate(texts)
        for positions in find_phrase_matches(words, phrase, slop)
    ]
    assert (
        sorted(matches_df.select("phrase_id", "doc.doc_id", "positions").collect())
        == expected
    )


def test_contamination_report_matches_reference_sql_on_edge_cases(spark, tmp_path):
    item_words = generate_text(100, 30).split()
    excerpts = [
        " ".join(item_words[:9]),
        " ".join(item_words[5:15]),
        "-\n".join(item_words).upper(),
        " ".join(item_words[:12] + item_words[:12]),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *excerpts,
        f"{generate_text(1, 1000)} {' '.join(item_words[-10:])}",
        "la " * 300,
        "école",
    ]
    benchmark_rows = [
        (10, " ".join(item_words)),
        (9, " ".join(item_words[3:20])),
        (9, "two words"),
        (None, "ONE"),
        (3, None),
        (4, "?!"),
    ]
    benchmark_rows += [(5, "la " * 11), (6, "École"), (6, "École")]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    create_literal_df(spark, benchmark_rows, BENCHMARK_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    report_df = benchmark_contamination(spark, str(tmp_path))
    assert_same_rows(
        report_df, run_reference_sql(BENCHMARK_CONTAMINATION_SQL, tmp_path)
    )
    assert [
        row["n_hit"] for row in sorted(report_df.collect())[len(EDGE_CASE_TEXTS) :]
    ] == [0, 10, 30, 24, 10, 300, 0]


def test_contamination_report_matches_reference_sql_on_sample(spark, sample):
    assert_same_rows(
        benchmark_contamination(spark, sample.folder),
        run_reference_sql(BENCHMARK_CONTAMINATION_SQL, sample.folder),
    )


def test_rows_with_duplicate_or_null_ids_are_filtered_independently(spark):
    texts = [
        "red green",
        "red green",
        "red blue",
        "blue green",
        "red green",
        None,
        "fine",
        "fine",
    ]
    docs_df = documents(spark, texts, [1, 1, 2, 2, None, None, 1, 1]).withColumns(
        {"doc": lit(0), "term": lit(0)}
    )
    clean_df = drop_contaminated(
        docs_df, create_literal_df(spark, [(1, "Red, green.")], BENCHMARK_SCHEMA)
    )
    assert Counter(clean_df.collect()) == Counter(
        row for row in docs_df.collect() if row["text"] != "red green"
    )


def test_finds_overlap_at_end_of_long_document(spark):
    docs_df = documents(spark, [f"{generate_text(1, 200_000)} the very end"])
    (row,) = find_benchmark_overlap(
        docs_df, create_literal_df(spark, [(7, "very end")], BENCHMARK_SCHEMA)
    ).collect()
    assert row[1:] == (200_003, [200_001, 200_002], [7])


def test_empty_benchmark_has_no_overlap(spark):
    (row,) = find_benchmark_overlap(
        documents(spark, ["two words"]), create_literal_df(spark, [], BENCHMARK_SCHEMA)
    ).collect()
    assert row[1:] == (2, [], [])
