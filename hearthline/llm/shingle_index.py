"""Inverted index of a corpus's word shingles, pruned to those shared between documents.

Shingles unique to one document contribute to no overlap, so they are only counted. Shingles with the same posting
list, such as those of a copied passage, are merged into one token weighted by their count. The overlap of two documents
is then exactly the total weight of their shared tokens, and each has a few tokens instead of hundreds of shingles.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.llm.arrays import (
    concat_ranges,
    run_offsets,
    mix64,
    rebatch_by_text_bytes,
    utf8_bytes,
)
from hearthline.llm.documents import document_key
from hearthline.llm.words import Hashes, ngram_hashes, word_hashes
from hearthline.session import (
    SLICE_ROWS,
    get_shuffle_partitions,
    limit_arrow_batch_size,
)

_TOKEN_FIELDS = "frequency long, token long, weight int"

_TEXT_BYTES_PER_BUCKET = 12 << 20
_POSTINGS_PER_CHUNK = 1 << 18
# Expected count, in the hot shingle detection sample, of a shingle that occurs in SLICE_ROWS documents.
_SAMPLE_HITS = 16
_MAX_HOT_SHINGLES = 200_000


class HotShingles:
    """Shingles whose posting lists are too long for one task. Each is kept on its documents as a separate token.

    Overlaps do not depend on which shingles are marked as hot, so it is safe to detect them from a sample.
    """

    def __init__(self, shingles: np.ndarray, frequencies: np.ndarray) -> None:
        order = np.argsort(shingles)
        self.shingles = shingles[order]
        self.frequencies = frequencies[order]
        # A hash prefix lookup table rejects nearly all other shingles without a binary search.
        prefix_bits = len(shingles).bit_length() + 5
        self.shift = np.uint64(64 - prefix_bits)
        self.has_prefix = np.zeros(1 << prefix_bits, bool)
        self.has_prefix[shingles >> self.shift] = True

    def contain(self, values: np.ndarray) -> np.ndarray:
        is_hot = self.has_prefix[(values >> self.shift).view(np.int64)]
        candidates = values[is_hot]
        is_hot[is_hot] = np.searchsorted(self.shingles, candidates) < np.searchsorted(
            self.shingles, candidates, side="right"
        )
        return is_hot

    def tokens(self, shingle_sets: Hashes) -> pa.ListArray:
        hot = shingle_sets.where(self.contain(shingle_sets.values))
        frequencies = self.frequencies[np.searchsorted(self.shingles, hot.values)]
        fields = (
            frequencies,
            hot.values.view(np.int64),
            np.ones(len(frequencies), np.int32),
        )
        tokens = pa.StructArray.from_arrays(fields, ["frequency", "token", "weight"])
        return pa.ListArray.from_arrays(pa.array(hot.offsets, pa.int32()), tokens)


def _iter_shingle_sets(
    batches: Iterable[pa.RecordBatch], shingle_size: int
) -> Iterator[tuple[pa.RecordBatch, Hashes]]:
    for batch in rebatch_by_text_bytes(batches, 1 << 18):
        yield batch, ngram_hashes(
            word_hashes(batch["text"]), shingle_size, whole_if_short=True
        ).distinct()


def _find_hot_shingles(texts: DataFrame, shingle_size: int) -> HotShingles:
    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shingle_sets in _iter_shingle_sets(batches, shingle_size):
            yield pa.record_batch({"shingle": shingle_sets.values.view(np.int64)})

    fraction = min(1.0, _SAMPLE_HITS / SLICE_ROWS.get(texts.sparkSession))
    sampled = (
        texts.select("text")
        .sample(fraction, seed=0)
        .mapInArrow(explode_shingles, "shingle long")
    )
    frequent = (
        sampled.groupBy("shingle").count().where(F.col("count") >= _SAMPLE_HITS // 2)
    )
    hot = (
        frequent.orderBy(F.desc("count"), "shingle").limit(_MAX_HOT_SHINGLES).toArrow()
    )
    return HotShingles(
        hot["shingle"].to_numpy().view(np.uint64),
        (hot["count"].to_numpy() / fraction).astype(np.int64),
    )


def _pack_by_bucket(
    shingles: np.ndarray, keys: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Pack postings into one row per bucket, for a much smaller and faster shuffle than one row per posting."""
    buckets = (shingles % np.uint64(n_buckets)).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    offsets = run_offsets(buckets[order])

    def pack_values(values: np.ndarray) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer((8 * offsets).astype(np.int32)),
            pa.py_buffer(values[order]),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

    bucket_ids = buckets[order[offsets[:-1]]].astype(np.int32)
    return pa.record_batch(
        {
            "bucket": bucket_ids,
            "shingles": pack_values(shingles),
            "keys": pack_values(keys),
        }
    )


def _build_postings(
    texts: DataFrame, shingle_size: int, hot_shingles: HotShingles, n_buckets: int
) -> DataFrame:
    def pack_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, keys = [], []
        for batch, shingle_sets in _iter_shingle_sets(batches, shingle_size):
            shingle_sets = shingle_sets.where(
                ~hot_shingles.contain(shingle_sets.values)
            )
            shingles.append(shingle_sets.values)
            keys.append(np.repeat(batch["key"].to_numpy(), shingle_sets.lengths))
            if sum(map(len, keys)) >= _POSTINGS_PER_CHUNK:
                yield _pack_by_bucket(
                    np.concatenate(shingles), np.concatenate(keys), n_buckets
                )
                shingles, keys = [], []
        if keys:
            yield _pack_by_bucket(
                np.concatenate(shingles), np.concatenate(keys), n_buckets
            )

    return texts.select("key", "text").mapInArrow(
        pack_postings, "bucket int, shingles binary, keys binary"
    )


def _unpack_int64(packed: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([utf8_bytes(chunk)[0] for chunk in packed.chunks]).view(
        np.int64
    )


def _shared_tokens(bucket: pa.Table) -> pa.Table:
    """Return a bucket's token postings for shingles found in multiple rows. A token is the hash of a posting list."""
    shingles = _unpack_int64(bucket["shingles"])
    order = np.argsort(shingles)
    equals_next = np.diff(shingles[order]) == 0
    shared_idx = order[np.append(equals_next, False) | np.append(False, equals_next)]
    offsets = run_offsets(shingles[shared_idx])
    keys = _unpack_int64(bucket["keys"])[shared_idx]
    starts, lengths = offsets[:-1], np.diff(offsets)
    list_hashes = np.add.reduceat(mix64(keys.view(np.uint64)), starts).view(np.int64)
    tokens, first_idx, weights = np.unique(
        list_hashes, return_index=True, return_counts=True
    )
    lengths = lengths[first_idx]
    token_cols = {
        "frequency": lengths,
        "token": tokens,
        "weight": weights.astype(np.int32),
    }
    posting_cols = {
        name: np.repeat(values, lengths) for name, values in token_cols.items()
    }
    postings = pa.table(
        {"key": keys[concat_ranges(starts[first_idx], lengths)], **posting_cols}
    )
    # Duplicate rows share a key, so deduplicate to count each weight once per key.
    return postings.group_by(postings.column_names, use_threads=False).aggregate([])


def shared_token_sets(docs: DataFrame, shingle_size: int) -> DataFrame:
    """Return each row's ``doc_id``, ``key``, ``n_shingles`` and ``tokens`` (sorted by ascending frequency)."""
    limit_arrow_batch_size(docs)
    texts = docs.select("doc_id", document_key().alias("key"), "text")
    hot_shingles = _find_hot_shingles(texts, shingle_size)
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(text_bytes / _TEXT_BYTES_PER_BUCKET),
    )

    buckets = _build_postings(texts, shingle_size, hot_shingles, n_buckets).groupBy(
        "bucket"
    )
    postings = buckets.applyInArrow(
        _shared_tokens, f"key long, {_TOKEN_FIELDS}"
    ).repartition("key")
    weighted = postings.groupBy("key", "frequency", "token").agg(
        F.sum("weight").cast("int").alias("weight")
    )
    shared = weighted.groupBy("key").agg(
        F.collect_list(F.struct("frequency", "token", "weight")).alias("shared")
    )

    def add_shingle_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, shingle_sets in _iter_shingle_sets(batches, shingle_size):
            with_counts = batch.drop_columns("text").append_column(
                "n_shingles", pa.array(shingle_sets.lengths)
            )
            yield with_counts.append_column("hot", hot_shingles.tokens(shingle_sets))

    id_schema = texts.drop("text").schema.toNullable().toDDL()
    doc_stats = texts.mapInArrow(
        add_shingle_stats,
        f"{id_schema}, n_shingles long, hot array<struct<{_TOKEN_FIELDS}>>",
    )
    tokens = F.sort_array(F.coalesce(F.concat("shared", "hot"), "hot"))
    return doc_stats.join(shared, "key", "left").select(
        "doc_id", "key", "n_shingles", tokens.alias("tokens")
    )
