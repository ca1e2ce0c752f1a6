"""DataFrame helpers shared by the operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_key() -> Column:
    """Return a 64-bit hash of ``doc_id`` and ``text``, used as the key for joining results back to documents.

    Unlike the id, it is never null, and it distinguishes different texts that share an id.
    """
    return F.xxhash64("doc_id", "text", F.col("text").isNull())


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a helper column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
