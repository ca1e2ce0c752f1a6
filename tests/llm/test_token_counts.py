import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hearthline.llm import token_counts
from hearthline.llm.queries import TOKENIZER_FILE, document_token_counts
from hearthline.llm.token_counts import SplitBoundaries, count_tokens
from tests.llm.support import create_documents_df, generate_text
from tests.support import assert_same_rows, collect_rows

BOUNDARIES_BY_TOKENIZER = {
    "byte_bpe_50k.json": SplitBoundaries(b" \n"),
    "word_bpe_49k.json": SplitBoundaries(b" \n"),
    "piece_bpe_32k.model": SplitBoundaries(b" ", dropped=True),
}
TEXT_FRAGMENTS = [
    *"   \n\n\t\r\0\x1c\x85\xa0 　▁́.'a7é漢🙂Σ",
    "the",
    "'s",
    "'ll",
    "<|endoftext|>",
    "<s>",
    "</s>",
]


def get_tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"]) / name


def reference_token_counts(path, texts):
    texts = [text or "" for text in texts]
    if path.suffix == ".model":
        return list(
            map(len, SentencePieceProcessor(model_file=str(path)).encode(texts))
        )
    tokenizer = Tokenizer.from_file(str(path))
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


def test_splits_only_at_single_separators_between_visible_characters():
    texts = pa.array(["a b  c\xa0 d é ", None, " x\ny"])
    for boundaries, expected in [
        (SplitBoundaries(b" \n"), [["a", " b  c\xa0 d", " é "], [""], [" x", "\ny"]]),
        (
            SplitBoundaries(b" ", dropped=True),
            [["a", "b  c\xa0 d", "é "], [""], [" x\ny"]],
        ),
    ]:
        segments, offsets = boundaries.split(texts)
        assert pa.LargeListArray.from_arrays(offsets, segments).to_pylist() == expected


def test_splits_japanese_lines_and_quoted_words():
    segments, _ = SplitBoundaries(b" \n").split(
        pa.array(["です。\nこれ “ở” \u3000 x \u309b y"])
    )
    assert segments.to_pylist() == ["です。", "\nこれ", " “ở” \u3000 x \u309b y"]


@pytest.mark.parametrize("name", BOUNDARIES_BY_TOKENIZER)
def test_counts_match_reference_for_characters_at_split_boundaries(name):
    path = get_tokenizer_path(name)
    code_points = [*range(0x3400), *range(0xFB00, 0x10000), *range(0x1F600, 0x1F610)]
    texts = [
        f"a {chr(code_point)} b\n{chr(code_point)}\nc" for code_point in code_points
    ]
    encoder = token_counts._ENCODERS[path.suffix](path.read_bytes())
    assert token_counts._count_batch_tokens(
        pa.array(texts), encoder, BOUNDARIES_BY_TOKENIZER[name]
    ).tolist() == reference_token_counts(path, texts)


@pytest.mark.parametrize("name", BOUNDARIES_BY_TOKENIZER)
def test_counts_match_full_text_encoding(spark, name):
    path = get_tokenizer_path(name)
    rng = random.Random(0)
    assert (
        token_counts._find_safe_boundaries(
            token_counts._ENCODERS[path.suffix](path.read_bytes())
        )
        == BOUNDARIES_BY_TOKENIZER[name]
    )
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 25))) for _ in range(4_000)
    ]
    texts += [None, "", "same", "same", generate_text(0, 60_000, "bb"), "x" * 50_000]
    docs_df = create_documents_df(spark, list(enumerate(texts))).withColumns(
        {"n_bytes": F.lit("mine"), "n_tokens": F.lit("mine")}
    )
    actual = collect_rows(count_tokens(docs_df, path).drop("text"))
    actual.sort(key=lambda row: row["doc_id"])
    assert [row["n_tokens"] for row in actual] == reference_token_counts(path, texts)
    assert [row["n_bytes"] for row in actual] == [
        len((text or "").encode()) for text in texts
    ]


def test_counts_handle_multiword_tokens_and_ignore_truncation_and_padding(
    spark, tmp_path
):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(TOKENIZER_FILE)))
    text = "from new york to new york and back"
    tokenizer.add_tokens(["new york"])
    expected = len(tokenizer.encode(text))
    tokenizer.enable_truncation(2)
    tokenizer.enable_padding(length=50)
    tokenizer.save(str(tmp_path / "phrases.json"))
    counts_df = count_tokens(
        create_documents_df(spark, [(None, text)] * 2), tmp_path / "phrases.json"
    )
    assert [row["n_tokens"] for row in collect_rows(counts_df)] == [expected] * 2


def test_sample_corpus_counts_match_reference(spark, sample_dir):
    documents = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    counts = reference_token_counts(
        get_tokenizer_path(TOKENIZER_FILE), documents["text"]
    )
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": len(text.encode()),
            "n_tokens": count,
            "over_limit": count > 1_024,
        }
        for doc_id, text, count in zip(documents["doc_id"], documents["text"], counts)
    ]
    assert_same_rows(collect_rows(document_token_counts(spark, sample_dir)), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            count_tokens(
                create_documents_df(spark, []), get_tokenizer_path(TOKENIZER_FILE)
            )
        )
        == []
    )
