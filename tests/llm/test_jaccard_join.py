import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthline.llm import jaccard_join
from hearthline.llm.arrays import lengths_to_offsets
from hearthline.llm.divide_skip import InvertedIndex
from hearthline.llm.jaccard_join import (
    PROFILES_PER_BLOCK,
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_components,
)
from hearthline.session import BROADCAST_ROWS, LOCAL_FINISH_EDGES, SLICE_ROWS
from tests import support
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

TOKEN_SETS = st.sets(st.integers(0, 9))
LOW_THRESHOLD_CONF = {
    PROFILES_PER_BLOCK.key: 8,
    SLICE_ROWS.key: 40,
    BROADCAST_ROWS.key: 0,
    LOCAL_FINISH_EDGES.key: 20,
}


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(TOKEN_SETS, st.integers(0, 3)), min_size=1, max_size=20),
    TOKEN_SETS,
    st.lists(st.integers(1, 40), min_size=10, max_size=10),
    st.integers(1, 150),
)
def test_divide_skip_finds_records_with_minimum_overlap(
    records, query, weights, threshold
):
    tokens = np.array(
        [token for token_set, _ in records for token in token_set], np.int64
    )
    index = InvertedIndex(
        tokens, lengths_to_offsets([len(token_set) for token_set, _ in records])
    )
    query_tokens = np.array(list(query), np.int64)
    min_overlaps = np.array([threshold + delta for _, delta in records])
    overlaps = np.array(
        [sum(weights[token] for token in token_set & query) for token_set, _ in records]
    )
    actual = index.search(query_tokens, np.array(weights)[query_tokens], min_overlaps)
    assert actual.tolist() == np.flatnonzero(overlaps >= min_overlaps).tolist()


def reference_components(rows, similarity=SimilarityConfig()):
    """Compute connected components and link counts by brute-force pairwise Jaccard comparison."""

    def get_shingles(text):
        words = (text or "").encode().lower().split()
        n = similarity.words
        return {
            tuple(words[start : start + n])
            for start in range(max(len(words) - n + 1, bool(words)))
        }

    shingles, link_counts, labels = (
        [get_shingles(text) for _, text in rows],
        Counter(),
        list(range(len(rows))),
    )
    for a, b in combinations(range(len(rows)), 2):
        if shingles[a] and 100 * len(
            shingles[a] & shingles[b]
        ) >= similarity.percent * len(shingles[a] | shingles[b]):
            link_counts.update((a, b))
            if labels[a] != labels[b]:
                labels = [
                    labels[a] if label == labels[b] else label for label in labels
                ]
    results = []
    for i, (doc_id, _) in enumerate(rows):
        member_ids = [
            other_id
            for (other_id, _), label in zip(rows, labels)
            if label == labels[i] and other_id is not None
        ]
        record = {"doc_id": doc_id, "n_shingles": len(shingles[i])}
        results.append(
            record
            | {"component_id": min(member_ids, default=None), "n_links": link_counts[i]}
        )
    return results


@pytest.fixture(scope="module")
def corpus():
    """Build a corpus of near-threshold clusters, a similarity chain, duplicates, a shared passage and edge cases."""
    chain = generate_text("chain", 300).split()
    passage = generate_text("passage", 70)
    long_text = generate_text("long", 30_000)
    texts = [
        replace_random_words(generate_text("family", 130), seed, 1 + seed % 3)
        for seed in range(90)
    ]
    texts += [
        replace_random_words(
            generate_text(seed % 10, 60 + 10 * (seed % 10)), seed, seed % 3
        )
        for seed in range(40)
    ]
    texts += [" ".join(chain[start : start + 94]) for start in range(0, 200, 10)]
    texts += [
        f"{generate_text(seed, seed % 20)} {passage}" for seed in range(100, 160)
    ] + [generate_text("copy", 30)] * 50
    texts += [
        long_text,
        replace_random_words(long_text, 0, 300),
        long_text[: len(long_text) * 3 // 4],
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "one two",
        "ONE\ttwo",
        "one two three",
        "É",
        "é",
        "a a a a a a a",
        "a a a a a",
    ]
    random.Random(0).shuffle(texts)
    duplicate_id_rows = [(1_000, "a repeated row")] * 2 + [
        (1_000, "another text of that id")
    ]
    return [
        *enumerate(texts),
        *duplicate_id_rows,
        (None, "one two"),
        (None, "no id at all"),
        (None, "No id at all"),
    ]


@pytest.mark.parametrize("thresholds", [{}, LOW_THRESHOLD_CONF])
def test_components_and_link_counts_match_brute_force(spark, corpus, thresholds):
    with support.settings(spark, thresholds):
        actual = collect_rows(
            jaccard_components(
                with_conflicting_columns(create_documents_df(spark, corpus))
            )
        )
    assert_same_rows(actual, reference_components(corpus))


def test_components_with_custom_similarity_and_no_link_counts(spark, corpus):
    similarity = SimilarityConfig(words=3, percent=86)
    with support.settings(spark, {PROFILES_PER_BLOCK.key: 8}):
        actual = collect_rows(
            jaccard_components(
                create_documents_df(spark, corpus), similarity, count_links=False
            )
        )
    assert_same_rows(
        actual,
        [
            dict(list(row.items())[:3])
            for row in reference_components(corpus, similarity)
        ],
    )


def test_deduplication_keeps_one_row_per_component(spark, corpus):
    deduplicated = collect_rows(
        drop_near_duplicates(
            with_conflicting_columns(create_documents_df(spark, corpus))
        )
    )
    component_ids = {row["component_id"] for row in reference_components(corpus)}
    assert Counter(row["doc_id"] for row in deduplicated) == Counter(
        [*component_ids, 1_000]
    )
    assert {(row["doc_id"], row["text"]) for row in deduplicated} <= set(corpus)
    assert_conflicting_columns_preserved(deduplicated)


def test_deduplicates_large_cluster_with_bounded_tiles_and_linear_work(
    spark, monkeypatch
):
    tile_sizes = []
    original_search = jaccard_join._search

    def search_spy(tiles, *args):
        tile_sizes.extend(
            tiles.groupBy("cell", "low", "high")
            .count()
            .select("cell", "count")
            .collect()
        )
        return original_search(tiles, *args)

    monkeypatch.setattr(jaccard_join, "_search", search_spy)
    docs = create_documents_df(
        spark,
        [
            (seed, replace_random_words(generate_text(0, 400), seed, 3))
            for seed in range(400)
        ],
    )
    with support.settings(spark, {PROFILES_PER_BLOCK.key: 20}):
        assert [row["doc_id"] for row in collect_rows(drop_near_duplicates(docs))] == [
            0
        ]
    assert max(count for _, count in tile_sizes) < 50
    assert sum(count for _, count in tile_sizes) <= 2 * 400 * len(
        {cell for cell, _ in tile_sizes}
    )


@pytest.mark.parametrize("rows", [[], [(0, None), (1, "alone")]])
def test_handles_input_without_similar_pairs(spark, rows):
    assert_same_rows(
        collect_rows(jaccard_components(create_documents_df(spark, rows))),
        reference_components(rows),
    )
