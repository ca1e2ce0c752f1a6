import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthline.llm.alignment import GAP, MATCH, MISMATCH, align
from hearthline.llm.decontamination import drop_contaminated, find_contamination
from hearthline.session import BROADCAST_ROWS, SLICE_ROWS
from tests import support
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows

BOILERPLATE_PHRASE = "which of the following statements is"
QUESTION = f"{BOILERPLATE_PHRASE} {generate_text('q', 34)}"
LONG_ITEM = generate_text("long", 400)
SHORT_ITEM = generate_text("short", 5)
BENCHMARK_ITEMS = [
    (7, QUESTION),
    (3, QUESTION),
    (4, LONG_ITEM),
    (None, SHORT_ITEM),
    (5, None),
    (6, "too short"),
]


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, a in enumerate(item):
        for j, b in enumerate(passage):
            diagonal = scores[i, j] + (MATCH if a == b else MISMATCH)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
            )
    return scores.max()


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=15), st.lists(st.integers(0, 3), max_size=25)
)
def test_alignment_score_matches_full_matrix_reference(item, passage):
    result = align(np.array(item), np.array(passage))
    assert (
        result.score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[result.start : result.end])
    )


def within(passage, seed, words=50):
    return f"{generate_text(f'before {seed}', words)}\n{passage} {generate_text(f'after {seed}', words)}"


def perturb_text(text):
    """Replace every tenth word, and alternately delete or add a word between the replacements."""
    edits = {0: "other", 5: "", 10: "other", 15: "one more"}
    return " ".join(
        edits.get(index % 20, word) for index, word in enumerate(text.split())
    )


CONTAMINATED_DOCS = [
    (0, within(QUESTION, 0)),
    (1, within(QUESTION.upper().replace(" ", ", "), 1)),
    (2, within(perturb_text(QUESTION), 2)),
    (3, within(" ".join(LONG_ITEM.split()[100:130]), 3)),
    (
        4,
        within(
            f"{SHORT_ITEM} {generate_text(4, 200)} {replace_random_words(QUESTION, 4, 3)}",
            4,
            words=60_000,
        ),
    ),
    *[(5, QUESTION)] * 2,
    (None, SHORT_ITEM),
    *[
        (doc_id, within(replace_random_words(QUESTION, doc_id, 4), doc_id, words=3))
        for doc_id in range(1_000, 1_300)
    ],
]
CLEAN_DOCS = [
    (10, None),
    (11, ""),
    (12, "too short"),
    (13, " ".join(reversed(QUESTION.split()))),
    (14, within(" ".join(SHORT_ITEM.split()[:4]), 14)),
    *[(doc_id, within(BOILERPLATE_PHRASE, doc_id)) for doc_id in range(100, 200)],
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return with_conflicting_columns(
        create_documents_df(spark, BENCHMARK_ITEMS).withColumnRenamed(
            "doc_id", "item_id"
        )
    )


@pytest.fixture(scope="module")
def corpus(spark):
    return with_conflicting_columns(
        create_documents_df(spark, CONTAMINATED_DOCS + CLEAN_DOCS)
    )


@pytest.fixture(scope="module")
def found(corpus, benchmark):
    rows = collect_rows(find_contamination(corpus, benchmark))
    assert len(rows) == len(CONTAMINATED_DOCS + CLEAN_DOCS)
    return {row.pop("doc_id"): row for row in rows}


def test_detects_exact_edited_partial_and_frequent_copies(found):
    assert {doc_id for doc_id, row in found.items() if row["contaminated"]} == {
        doc_id for doc_id, _ in CONTAMINATED_DOCS
    }


def test_match_reports_item_id_and_word_offsets(found):
    full_match = {
        "contaminated": True,
        "n_items": 1,
        "item_id": 3,
        "score": 1.0,
        "start_word": 50,
        "end_word": 90,
    }
    assert found[0] == found[1] == full_match
    assert 0.5 < found[2]["score"] < 0.8
    assert found[4] == full_match | {
        "n_items": 2,
        "item_id": None,
        "start_word": 60_000,
        "end_word": 60_005,
    }
    assert found[10] == dict.fromkeys(full_match) | {
        "contaminated": False,
        "n_items": 0,
        "score": 0.0,
    }


def test_filter_keeps_exactly_the_clean_rows_with_broadcast_disabled(
    spark, corpus, benchmark
):
    with support.settings(spark, {BROADCAST_ROWS.key: 0, SLICE_ROWS.key: 1}):
        clean_rows = collect_rows(drop_contaminated(corpus, benchmark))
    assert sorted((row["doc_id"], row["text"]) for row in clean_rows) == CLEAN_DOCS
    assert_conflicting_columns_preserved(clean_rows)


def test_shared_prefix_matches_all_items_and_reports_best_match(spark):
    instructions = generate_text("instructions", 30)
    items = create_documents_df(
        spark,
        [
            (item_id, f"{instructions} no{item_id} {generate_text(item_id, 9)}")
            for item_id in range(50)
        ],
    )
    docs = create_documents_df(
        spark,
        [
            (0, within(instructions, 0)),
            (1, within(f"{instructions} no8 {generate_text(8, 9)}", 1)),
        ],
    )
    result_df = find_contamination(docs, items.withColumnRenamed("doc_id", "item_id"))
    assert sorted(result_df.select("doc_id", "n_items", "item_id").collect()) == [
        (0, 50, 0),
        (1, 50, 8),
    ]


def test_detects_passage_or_template_shared_by_many_items(spark):
    # The benchmark items and their copies are synthetic.
    passage = generate_text("passage", 200)
    template = f"{generate_text('head', 10)} {{}} {generate_text('tail', 10)}"
    texts = [f"{passage} {generate_text(n, 20)}" for n in range(40)] + [
        template.format(f"no{n}") for n in range(40)
    ]
    items = create_documents_df(spark, enumerate(texts)).withColumnRenamed(
        "doc_id", "item_id"
    )
    docs = create_documents_df(
        spark,
        enumerate(
            [within(passage, 0), within(template.format("other"), 1), within("", 2)]
        ),
    )
    assert dict(
        find_contamination(docs, items).select("doc_id", "n_items").collect()
    ) == {0: 40, 1: 40, 2: 0}
    assert [row["doc_id"] for row in collect_rows(drop_contaminated(docs, items))] == [
        2
    ]


def test_filter_detects_single_matching_item_among_many_with_shared_prefix(spark):
    prefix = generate_text("shared", 8)
    texts = [f"{prefix} no{n} {generate_text(n, 40)}" for n in range(200)] + [
        f"{prefix} last"
    ]
    items = create_documents_df(spark, enumerate(texts)).withColumnRenamed(
        "doc_id", "item_id"
    )
    docs = create_documents_df(
        spark, [(0, within(prefix, 0)), (1, within(" ".join(prefix.split()[:6]), 1))]
    )
    assert [row["doc_id"] for row in collect_rows(drop_contaminated(docs, items))] == [
        1
    ]


def test_detects_partial_contamination_in_thousands_of_edited_copies(spark, benchmark):
    # The copies and their corrupted words are synthetic.
    excerpt = QUESTION.split()[12:27]
    original = " ".join(
        [generate_text("before", 17), *excerpt, generate_text("after", 18)]
    )
    texts = [
        original,
        *(replace_random_words(original, seed, 1) for seed in range(3_000)),
    ]
    item = np.array(QUESTION.split())
    expected = {
        doc_id: align(item, np.array(text.split())).score >= 13 * MATCH
        for doc_id, text in enumerate(texts)
    }
    result_df = find_contamination(
        create_documents_df(spark, enumerate(texts)), benchmark
    )
    assert (
        expected[0]
        and dict(result_df.select("doc_id", "contaminated").collect()) == expected
    )


def test_detects_any_item_span_at_any_document_offset(spark, benchmark):
    words = LONG_ITEM.split()
    cases = [
        (start, offset)
        for start in (0, 150, 320, 387)
        for offset in range(0, 2_000, 50)
    ]
    texts = [
        " ".join(["filler"] * offset + words[start : start + 13] + ["filler"])
        for start, offset in cases
    ]
    result_df = find_contamination(
        create_documents_df(spark, enumerate(texts)), benchmark
    )
    expected = [
        (doc_id, offset, offset + 13) for doc_id, (_, offset) in enumerate(cases)
    ]
    assert (
        sorted(result_df.select("doc_id", "start_word", "end_word").collect())
        == expected
    )


def test_detects_copy_without_four_consecutive_unedited_words(spark, benchmark):
    def edit_every(n, template):
        return " ".join(
            template.format(word) if i % n == 0 else word
            for i, word in enumerate(QUESTION.split(), 1)
        )

    copies = (
        edit_every(3, "other"),
        edit_every(4, "other"),
        edit_every(3, ""),
        edit_every(4, ""),
        edit_every(2, "{} more"),
        edit_every(3, "{} more"),
    )
    below_threshold = edit_every(2, "other")
    docs = create_documents_df(
        spark,
        [
            (doc_id, within(text, doc_id))
            for doc_id, text in enumerate((below_threshold, *copies))
        ],
    )
    actual = dict(
        find_contamination(docs, benchmark).select("doc_id", "item_id").collect()
    )
    assert actual == {0: None} | dict.fromkeys(range(1, 7), 3)


def test_salted_join_finds_all_items_sharing_frequent_seeds(spark):
    items = create_documents_df(
        spark, [(item_id, f"{QUESTION} no{item_id}") for item_id in range(3)]
    )
    docs = create_documents_df(
        spark, [(doc_id, within(QUESTION, doc_id, words=5)) for doc_id in range(60)]
    )
    with support.settings(spark, {BROADCAST_ROWS.key: 0, SLICE_ROWS.key: 20}):
        actual = collect_rows(
            find_contamination(docs, items.withColumnRenamed("doc_id", "item_id"))
        )
    assert [row["n_items"] for row in actual] == [3] * 60


def test_empty_corpus_or_benchmark_yields_no_contamination(spark, benchmark):
    assert (
        collect_rows(find_contamination(create_documents_df(spark, []), benchmark))
        == []
    )
    assert (
        drop_contaminated(
            create_documents_df(spark, CONTAMINATED_DOCS[:2]), benchmark.limit(0)
        ).count()
        == 2
    )
