"""Benchmark decontamination: detect exact or edited benchmark items in training text by seed-and-align matching.

Every word n-gram of an item is a seed, regardless of its frequency, so whether an item contaminates a text depends
only on that pair. A single scan selects the texts that contain a seed. Their passages are joined to items on the
seed, and each passage with enough word overlap to qualify is scored by Smith-Waterman alignment. The scan uses a
size-bounded Bloom filter, so only candidate texts are shuffled, once per distinct text, and the benchmark table can
be any size. Joins on skewed seeds and items are salted according to their occurrence counts.

On both sides, an n-gram may skip one word in the middle (a skip-gram). A seed therefore tolerates one substitution,
insertion or deletion, so even a copy with every third word edited is aligned, while seeds stay as selective as
contiguous n-grams with the same word count.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.llm.alignment import MATCH, align
from hearthline.llm.arrays import list_array, rebatch_by_text_bytes
from hearthline.llm.documents import document_key
from hearthline.llm.words import (
    WHITE_SPACE_AND_PUNCTUATION,
    Hashes,
    ngram_hashes,
    word_hashes,
)
from hearthline.operators.joins import join_groups, join_salted
from hearthline.session import limit_arrow_batch_size
from hearthline.sources.folders import materialize

# Each shift of an n-gram's hash selects one bit to set in its 64-bit Bloom filter word.
_BIT_SHIFTS = (40, 46, 52, 58)
_MAX_FILTER_WORDS = 1 << 22


class ContaminationRules(NamedTuple):
    """Seed length and thresholds for contamination detection.

    A passage is compared with every item it shares an n-gram of ``seed_words`` words with. The raw alignment score is
    the number of matched words minus half the number of edits. A passage is contaminated if that score reaches
    ``min_score`` times the item's word count, clamped between ``least_words`` and ``ample_words``. A long item can
    therefore match partially, even on text shared with other items, while an item shorter than ``least_words`` must
    match in full.
    """

    seed_words: int = 4
    min_score: float = 0.4
    least_words: int = 7
    ample_words: int = 13


class SeedBloomFilter(NamedTuple):
    """A blocked Bloom filter that stores all bits of an n-gram in a single 64-bit word."""

    words: np.ndarray

    def hits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the indices of the n-grams that may be in the filter."""
        filter_words = self.words[
            (ngrams & np.uint64(len(self.words) - 1)).view(np.int64)
        ]
        candidates = np.flatnonzero(filter_words)
        for shift in _BIT_SHIFTS:
            bits = (ngrams[candidates] >> np.uint64(shift)) & np.uint64(63)
            candidates = candidates[
                (filter_words[candidates] >> bits) & np.uint64(1) == 1
            ]
        return candidates


class NGrams(NamedTuple):
    """A batch's n-gram hashes in word order, with their text indices (``texts``) and start and end word offsets."""

    hashes: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _build_seed_filter(seeds: DataFrame, n_seeds: int) -> SeedBloomFilter:
    size = min(1 << (8 * n_seeds).bit_length(), _MAX_FILTER_WORDS)
    bits = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned(gram, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
    )
    bitmasks = (
        seeds.groupBy(F.pmod("gram", F.lit(size)).alias("word"))
        .agg(F.bit_or(bits).alias("bits"))
        .toArrow()
    )
    words = np.zeros(size, np.uint64)
    words[bitmasks["word"].to_numpy()] = bitmasks["bits"].to_numpy().view(np.uint64)
    return SeedBloomFilter(words)


def _find_ngrams(words: Hashes, n: int, seed_filter: SeedBloomFilter | None) -> NGrams:
    ngrams_by_gap = []
    for gap in (0, 1):
        ngrams = ngram_hashes(words, n, gap=gap)
        hits = (
            seed_filter.hits(ngrams.values)
            if seed_filter
            else np.arange(len(ngrams.values))
        )
        text_indices = np.searchsorted(ngrams.offsets, hits, side="right") - 1
        starts = hits - ngrams.offsets[text_indices] + words.offsets[text_indices]
        ngrams_by_gap.append(
            NGrams(
                ngrams.values[hits].view(np.int64),
                text_indices,
                starts,
                starts + n + gap,
            )
        )
    combined = NGrams(*map(np.concatenate, zip(*ngrams_by_gap)))
    order = np.argsort(combined.starts, kind="stable")
    return NGrams(*(column[order] for column in combined))


def _tokenise_batches(
    batches: Iterable[pa.RecordBatch], n: int, seed_filter: SeedBloomFilter | None
) -> Iterator[tuple[pa.RecordBatch, Hashes, NGrams]]:
    for batch in rebatch_by_text_bytes(batches, 1 << 18):
        words = word_hashes(batch["text"], WHITE_SPACE_AND_PUNCTUATION)
        yield batch.drop_columns("text"), words, _find_ngrams(words, n, seed_filter)


def _with_words_and_ngrams(
    texts: DataFrame, n: int, seed_filter: SeedBloomFilter | None = None
) -> DataFrame:
    """Replace ``text`` with ``words``, ``grams`` and the n-gram ``positions``, dropping texts with no n-grams.

    If ``seed_filter`` is given, only n-grams that pass it are included.
    """

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words, ngrams in _tokenise_batches(batches, n, seed_filter):
            offsets = np.searchsorted(ngrams.starts, words.offsets)
            positions = ngrams.starts - words.offsets[ngrams.texts]
            batch = batch.append_column(
                "words", list_array(words.values.view(np.int64), words.offsets)
            )
            batch = batch.append_column("grams", list_array(ngrams.hashes, offsets))
            yield batch.append_column(
                "positions", list_array(positions, offsets)
            ).filter(np.diff(offsets) > 0)

    added_fields = "words array<long>, grams array<long>, positions array<long>"
    return texts.mapInArrow(
        tokenise, f"{texts.drop('text').schema.toNullable().toDDL()}, {added_fields}"
    )


def _explode_ngrams(texts: DataFrame, *columns) -> DataFrame:
    return texts.select(
        *columns, F.inline(F.arrays_zip("grams", "positions"))
    ).withColumnRenamed("grams", "gram")


def _find_seed_matches(
    docs: DataFrame, benchmark: DataFrame, n: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the distinct items, the distinct candidate texts, and the matched seeds with their ``hits`` counts."""
    limit_arrow_batch_size(docs)
    items = (
        benchmark.groupBy("text")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", F.xxhash64("text"))
    )
    items = materialize(_with_words_and_ngrams(items, n))
    ngrams = _explode_ngrams(
        items, "item", F.size("words").alias("item_words")
    ).withColumnRenamed("positions", "offset")
    texts = docs.select(F.xxhash64("text").alias("text_key"), "text")
    candidates = _with_words_and_ngrams(
        texts, n, _build_seed_filter(ngrams, ngrams.count())
    )
    candidates = materialize(
        candidates.groupBy(*candidates.columns).agg(F.count("*").alias("rows"))
    )

    hit_counts = (
        _explode_ngrams(candidates).groupBy("gram").agg(F.count("*").alias("hits"))
    )
    seed_stats = ngrams.groupBy("gram").agg(
        F.count("*").alias("uses"), F.min("item").alias("representative")
    )
    seeds = join_groups(
        ngrams, seed_stats.join(hit_counts, "gram"), ["gram"], "uses", "item"
    ).drop("uses")
    return items.select("item", "item_id", "words"), candidates, materialize(seeds)


def _extract_candidate_passages(candidates: DataFrame, seeds: DataFrame) -> DataFrame:
    """Extract the passages to align with each item: windows of three times its length around each seed match."""
    hits = _explode_ngrams(candidates, "text_key")
    length = F.col("item_words")
    start = F.floor((F.col("positions") - F.col("offset")) / length) * length - F.floor(
        length / 2
    )
    span_columns = F.greatest(start, F.lit(0)).cast("int").alias("first_word"), (
        3 * length
    ).alias("length")
    spans = (
        join_groups(hits, seeds, ["gram"], "hits", "text_key")
        .select("text_key", "item", *span_columns)
        .distinct()
    )
    passage = F.slice("words", F.col("first_word") + 1, "length").alias("passage")
    return spans.join(candidates, "text_key").select(
        "text_key", "rows", "item", "first_word", passage
    )


def _align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch["words"], batch["passage"])
        alignments = np.array(
            [
                align(item.values.to_numpy(), passage.values.to_numpy())
                for item, passage in pairs
            ]
        )
        batch = batch.drop_columns(["words", "passage"])
        for name, values in zip(("points", "start", "end"), alignments.T):
            batch = batch.append_column(name, pa.array(values))
        yield batch


def _find_contamination_by_text(
    items: DataFrame, candidates: DataFrame, seeds: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return the best qualifying alignment per distinct text and item, with the text's row count in ``rows``."""
    raw_score = F.col("points") / MATCH
    length = F.col("item_words")
    threshold = F.least(
        F.greatest(rules.min_score * length, F.lit(rules.least_words)),
        F.lit(rules.ample_words),
        length,
    )
    matched_items = materialize(
        items.join(seeds.groupBy("item").agg(F.sum("hits").alias("hits")), "item")
    )
    pairs = join_salted(
        _extract_candidate_passages(candidates, seeds),
        matched_items,
        ["item"],
        "hits",
        "text_key",
    ).drop("hits")
    # Upper bound on the raw score: words missing from the passage cannot match.
    max_raw_score = length - F.size(F.array_except("words", "passage"))
    pairs = pairs.withColumn("item_words", F.size("words")).where(
        max_raw_score >= threshold
    )
    # Repartition so that a single task does not have to align all the passages of a long text.
    pairs = pairs.repartition("text_key", "item", "first_word")
    schema = f"{pairs.drop('words', 'passage').schema.toNullable().toDDL()}, points long, start long, end long"
    matches = pairs.mapInArrow(_align_batches, schema).where(raw_score >= threshold)
    start = F.col("first_word") + F.col("start")
    end = F.col("first_word") + F.col("end")
    best = F.min(
        F.struct(
            (-raw_score / length).alias("loss"),
            start.alias("start_word"),
            end.alias("end_word"),
        )
    )
    matches = matches.groupBy("text_key", "rows", "item", "item_id").agg(
        best.alias("best")
    )
    score = (-F.col("best.loss")).alias("score")
    return matches.select(
        "text_key", "rows", "item_id", score, "best.start_word", "best.end_word"
    )


def _select_with_keys(docs: DataFrame, *columns) -> DataFrame:
    return docs.select(
        *columns, F.xxhash64("text").alias("text_key"), document_key().alias("key")
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and the number of matched benchmark items, ``n_items``.

    The best match (ties broken by smallest id) is reported as ``item_id``, ``score`` (raw alignment score divided by
    the item's word count, 1 for an exact copy) and the zero-based word range from ``start_word`` up to ``end_word``.
    Clean documents get score 0 and nulls. ASCII case and punctuation are ignored. Null texts and texts shorter than
    a seed never match, on either side. Items are deduplicated by ``text``, keeping the smallest ``item_id``.
    """
    best = F.min(
        F.struct(
            -F.col("score"),
            F.isnull("item_id"),
            "item_id",
            "score",
            "start_word",
            "end_word",
        )
    )
    matches = _find_contamination_by_text(
        *_find_seed_matches(docs, benchmark, rules.seed_words), rules
    ).groupBy("text_key", "rows")
    summary = matches.agg(F.count("*").alias("n_items"), best.alias("best"))
    return join_groups(
        _select_with_keys(docs, "doc_id"), summary, ["text_key"], "rows", "key", "left"
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.item_id",
        F.coalesce("best.score", F.lit(0.0)).alias("score"),
        "best.start_word",
        "best.end_word",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag and return the rest unchanged.

    One match is enough to drop a text, so the first pass aligns only one representative item per seed. Only texts
    that are still clean are then compared with the remaining items.
    """
    items, candidates, seeds = _find_seed_matches(docs, benchmark, rules.seed_words)

    def find_contaminated_keys(texts: DataFrame, seed_subset: DataFrame) -> DataFrame:
        return (
            _find_contamination_by_text(items, texts, seed_subset, rules)
            .select("text_key", "rows")
            .distinct()
        )

    first_pass_keys = materialize(
        find_contaminated_keys(candidates, seeds.where("item = representative"))
    )
    remaining = candidates.join(
        first_pass_keys.select("text_key"), "text_key", "left_anti"
    )
    contaminated = first_pass_keys.union(
        find_contaminated_keys(remaining, seeds.where("item <> representative"))
    )
    joined = join_groups(
        _select_with_keys(docs, F.struct("*").alias("row")),
        contaminated,
        ["text_key"],
        "rows",
        "key",
        "left",
    )
    return joined.where(F.col("rows").isNull()).select("row.*")
