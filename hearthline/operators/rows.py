"""DataFrame utilities shared across operators."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.session import BROADCAST_ROWS


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as new columns, evaluating the struct once per row.

    Catalyst inlines a projected expression into every downstream filter that references it, which repeats JSON
    and regex parsing. Wrapping the struct in a single-row generator acts as an optimization barrier.
    Filters on the other columns are still pushed down to the scan.
    """
    return rows.withColumn("_record", struct_col).selectExpr(
        "* EXCEPT (_record)", "inline(array(_record))"
    )


def with_computed_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns, each evaluated once per row; see ``with_struct_fields``."""
    return with_struct_fields(
        rows, F.struct(*[column.alias(name) for name, column in columns.items()])
    )


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the entire latest row per key, so a later null overwrites an earlier value. Nulls sort first.

    Partial aggregation before the shuffle avoids skew: even a hot key shuffles only one row per task.
    """
    values = F.struct(*[name for name in rows.columns if name not in keys])
    latest_df = rows.groupBy(*keys).agg(
        F.max_by(values, F.struct(*order_by)).alias("_last")
    )
    return latest_df.select(
        *[name if name in keys else f"_last.{name}" for name in rows.columns]
    )


def upsert_changes(
    base_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Upsert changes into a base with unique keys, keeping the latest row per key without shuffling unchanged rows.

    Changed keys are hashed into a bitmap whose word count is capped at the broadcast row limit. Only base rows whose
    bit is set are merged with the changes. False positives increase as more keys change, but only affect performance.
    """
    key_hash = F.xxhash64(*keys)
    word_idx = F.pmod(
        F.shiftright(key_hash, 6),
        F.lit(max(BROADCAST_ROWS.get(base_df.sparkSession), 1)),
    )
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap_df = changes_df.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined_df = base_df.withColumn("_word", word_idx).join(
        F.broadcast(bitmap_df), "_word", "left"
    )
    is_unchanged = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) == 0
    candidates_df = (
        joined_df.where(~is_unchanged).select(*base_df.columns).unionByName(changes_df)
    )
    return (
        joined_df.where(is_unchanged)
        .select(*base_df.columns)
        .unionByName(get_latest_per_key(candidates_df, keys, order_by))
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame for the duration of a ``with`` block. Partitions lost with an executor are recomputed.

    A materialized cache also gives Spark accurate size statistics, so a join broadcasts it only if it is small.
    """
    rows.persist()
    try:
        rows.write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()
