import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from playgauge.llm.components import connected_components
from playgauge.llm.divide_skip import InvertedLists, merge_skip
from playgauge.llm.jaccard import JaccardJoin, build_shingle_sets
from playgauge.llm.queries import JACCARD_GROUPS_SQL, jaccard_groups
from playgauge.operators.rows import create_literal_df
from playgauge.sources.folders import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    generate_text,
    split_on_whitespace,
    run_reference_sql,
)
from tests.support import assert_same_rows

SMALL_SETS = st.lists(st.sets(st.integers(0, 25), min_size=1), min_size=1, max_size=12)


def shingles(text, width):
    words = split_on_whitespace(lower_ascii(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_jaccard_clusters(ids, texts, width, threshold_percent):
    shingle_sets = [shingles(text, width) for text in texts]
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if a and 100 * len(a & b) >= threshold_percent * len(a | b)
        ]
        for a in shingle_sets
    ]
    cluster_ids = list(ids)
    for _ in texts:
        cluster_ids = [
            min(cluster_ids[j] for j in [i, *neighbors])
            for i, neighbors in enumerate(adjacency)
        ]
    return sorted(
        zip(
            ids,
            map(len, shingle_sets),
            cluster_ids,
            [max(len(neighbors) - 1, 0) for neighbors in adjacency],
            strict=True,
        )
    )


@settings(deadline=None, database=None)
@given(SMALL_SETS, st.integers(1, 6))
def test_merge_skip_matches_brute_force_counts(posting_lists, min_count):
    counts = Counter(element for ids in posting_lists for element in ids)
    assert list(merge_skip(list(map(sorted, posting_lists)), min_count)) == sorted(
        p for p in counts.items() if p[1] >= min_count
    )


@settings(deadline=None, database=None)
@given(
    SMALL_SETS,
    st.sets(st.integers(0, 30), min_size=1),
    st.integers(1, 8),
    st.integers(0, 12),
)
def test_inverted_index_search_returns_exact_overlaps(
    sets, query, min_overlap, id_limit
):
    index = InvertedLists([np.array(sorted(elements)) for elements in sets])
    actual = index.search(
        np.array(sorted(query)), min_overlap, min(id_limit, len(sets))
    )
    expected = [
        (set_id, len(elements & query))
        for set_id, elements in enumerate(sets[:id_limit])
        if len(elements & query) >= min_overlap
    ]
    assert list(zip(*actual, strict=True)) == expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aAbÉé\0 \n\u00a0", max_size=40), min_size=2, max_size=4),
    st.integers(1, 4),
)
def test_shingle_hashing_preserves_set_sizes_and_overlap(texts, width):
    hashed_sets = build_shingle_sets(pa.array(texts), width)
    raw_sets = [shingles(text, width) for text in texts]
    assert list(map(len, hashed_sets)) == list(map(len, raw_sets))
    assert len(np.intersect1d(hashed_sets[0], hashed_sets[-1])) == len(
        raw_sets[0] & raw_sets[-1]
    )


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(999, leaf) for leaf in range(100, 200)],
        (5000, 5000),
    ]
    components_df = connected_components(
        create_literal_df(spark, edges, "node long, other long"), materialize
    )
    assert dict(components_df.collect()) == dict.fromkeys(
        range(1, 40), 0
    ) | dict.fromkeys([*range(101, 200), 999], 100)


@pytest.mark.parametrize(("width", "percent", "block"), [(3, 90, 400), (5, 80, 50_000)])
def test_groups_match_brute_force_on_near_duplicates_and_edge_cases(
    spark, width, percent, block
):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    near_duplicates = [
        " ".join(
            word if rng.random() > 0.012 else "edit"
            for word in generate_text(0, 90).split()
        )
        for _ in range(80)
    ]
    chain = [" ".join(words[start : start + 100]) for start in range(0, 40, 4)]
    at_threshold = [
        " ".join(words[200 : 199 + width + size]) for size in (100, percent)
    ]
    below_threshold = [
        " ".join(reversed(words[200 : 199 + width + size]))
        for size in (100, percent - 1)
    ]
    long_text = generate_text(2, 30_000)
    shared_prefix_texts = [
        f"{generate_text(3, 60)} {generate_text(seed, 25)}" for seed in range(10, 30)
    ]
    texts = [
        *near_duplicates,
        *chain,
        *at_threshold,
        *below_threshold,
        long_text,
        f"{long_text} MORE",
        *shared_prefix_texts,
        *EDGE_CASE_TEXTS,
        "TWO\nwords",
    ]
    ids = rng.sample(range(-50, 900), len(texts))
    ids = [*ids, ids[0], ids[1]]
    texts = [*texts, texts[0], "another text under a used id"]
    groups_df = JaccardJoin(width, percent, block).groups(documents(spark, texts, ids))
    assert sorted(groups_df.collect()) == brute_force_jaccard_clusters(
        ids, texts, width, percent
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(0, 200)
    other_text = generate_text(1, 200)
    docs_df = documents(
        spark,
        [text, text, f"{text} end", other_text, other_text, None, "", "alone"],
        [3, 3, 9, None, 8, 4, 5, None],
    )
    docs_df = docs_df.withColumns(
        dict.fromkeys(["doc", "row", "size", "count"], lit("mine"))
    )
    deduplicated_df = JaccardJoin().keep_one_per_group(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [(3, text), (8, other_text), (4, None), (5, ""), (None, "alone")]
    )


def test_jaccard_groups_match_reference_sql(spark, sample):
    assert_same_rows(
        jaccard_groups(spark, sample.folder),
        run_reference_sql(JACCARD_GROUPS_SQL, sample.folder),
    )
