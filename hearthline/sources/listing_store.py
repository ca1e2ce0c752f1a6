"""The listing store: one row per link, backed by a dedicated table, an externally owned table or Cassandra."""

import hashlib
import json
import logging
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthline.operators.joins import prepare_lookup
from hearthline.operators.rows import get_latest_per_key, upsert_changes
from hearthline.schemas import (
    LISTING_COLUMNS,
    MESSAGE_ID,
    MESSAGE_ORDER,
    VALUE_COLUMNS,
    listing_ddl,
)
from hearthline.sources.folders import (
    FolderAllocator,
    children,
    make_folder,
    materialize,
    qualify_path,
    read_batches,
    get_shared_folder,
    unique_suffix,
    write_once,
)
from hearthline.sources.keyed_table import KeyedTable

log = logging.getLogger(__name__)

STORE_TABLE = "property_streams.properties"

_ORDER_TYPES = dict(zip(MESSAGE_ORDER, ("timestamp", "bigint", "bigint")))
_ORDER_DDL = ", ".join(f"{name} {dtype}" for name, dtype in _ORDER_TYPES.items())
_LOG_DDL = f"{listing_ddl()}, {_ORDER_DDL}"
_REVOKED_DDL = f"link string, {_ORDER_DDL}"
_LOG_FOLDER = "/properties/generation-"
_VERSIONS_FOLDER = "-versions/"


class ListingStore(Protocol):
    def ensure(self) -> None:
        """Create the namespace and table if they do not exist. Existing rows are preserved."""

    def upsert(self, listings: DataFrame, batch_name: str | None = None) -> None:
        """Upsert accepted listings with their ordering columns. A link's latest message replaces its whole row."""

    def revoke(self, revoked: DataFrame, remaining: DataFrame) -> None:
        """Roll back the ``revoked`` messages, given all ``remaining`` accepted messages for their links."""

    def read(self) -> DataFrame:
        """Return the listing columns, one row per link."""


class MessageLog(KeyedTable):
    """The latest accepted message per link, with its ordering columns. Revoked messages are treated as never sent."""

    @classmethod
    def below(cls, spark: SparkSession, path: str) -> "MessageLog":
        return cls(
            spark,
            f"{qualify_path(spark, path)}/properties",
            _LOG_DDL,
            ["link"],
            MESSAGE_ORDER,
        )

    @property
    def revoked_path(self) -> str:
        return f"{self.path}_revoked"

    def _standing(self, messages: DataFrame) -> DataFrame:
        if not children(self.spark, self.revoked_path):
            return messages
        revoked = read_batches(self.spark, self.revoked_path, _REVOKED_DDL)
        return messages.join(revoked, ["link", *MESSAGE_ID], "left_anti").select(
            *messages.columns
        )

    def log(self) -> DataFrame:
        return self._standing(super().log())

    def read(self) -> DataFrame:
        """Return the current rows. Links are unique in the base, so unchanged rows only need a scan."""
        location = self.location()
        parts = children(self.spark, location)
        if "base" not in parts:
            return super().read()
        base, changes = (
            self._standing(read_batches(self.spark, f"{location}/{part}", self.schema))
            for part in ("base", "changes")
        )
        return (
            upsert_changes(base, changes, self.keys, self.order)
            if "changes" in parts
            else base
        )

    def upsert(self, rows: DataFrame, batch_name: str | None = None) -> None:
        super().upsert(
            self._standing(rows.select(*LISTING_COLUMNS, *MESSAGE_ORDER)), batch_name
        )

    def revoke(self, revoked: DataFrame, remaining: DataFrame) -> None:
        self.upsert(remaining)
        write_once(
            revoked.select("link", *MESSAGE_ORDER),
            f"{self.revoked_path}/{unique_suffix()}",
        )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _describe(spark: SparkSession, table: str) -> dict:
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").first()[0])


def _find_store_path(spark: SparkSession, table: str) -> str | None:
    """Return the path of the ``CatalogStore`` registered as ``table``, or None if there is none."""
    if not spark.catalog.tableExists(f"{table}_log"):
        return None
    location = _describe(spark, f"{table}_log").get("location", "")
    return (
        qualify_path(spark, location.rpartition(_LOG_FOLDER)[0])
        if _LOG_FOLDER in location
        else None
    )


class CatalogStore:
    """A store backed by Parquet files under ``path`` and exposed to SQL as ``name`` (``namespace.table``).

    ``name`` is a view of the latest row per link in the table ``NAME_log``; see ``KeyedTable``. Filters on ``link``
    are pushed down through the view to the files; for full scans, ``read`` is cheaper. The files are the source of
    truth, so a session with a new catalog recovers all rows by calling ``ensure``.
    """

    def __init__(self, spark: SparkSession, path: str, name: str = STORE_TABLE):
        self.spark = spark
        self.name = name
        self.path = qualify_path(spark, path)
        self.rows = MessageLog.below(spark, path)

    def ensure(self) -> None:
        if self.spark.catalog.tableExists(self.name):
            old_path = _find_store_path(self.spark, self.name)
            if old_path != self.path and not _is_scratch_path(self.spark, old_path):
                raise ValueError(
                    f"{self.name} already names a table that is not the store in {self.path}."
                )
            if old_path != self.path:
                log.warning(
                    "%s now shows the store in %s instead of the trial run in %s",
                    self.name,
                    self.path,
                    old_path,
                )
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.name.rpartition('.')[0]}")
        from_clause = self._register("log", _LOG_DDL, self.rows.location())
        if children(self.spark, self.rows.revoked_path):
            revoked_table = self._register(
                "revoked", _REVOKED_DDL, self.rows.revoked_path
            )
            from_clause += (
                f" LEFT ANTI JOIN {revoked_table} USING (link, {', '.join(MESSAGE_ID)})"
            )
        columns = ", ".join(
            name if name == "link" else f"newest.{name}" for name in LISTING_COLUMNS
        )
        latest_expr = f"max_by(struct({', '.join(VALUE_COLUMNS)}), struct({', '.join(MESSAGE_ORDER)}))"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} AS "
            f"SELECT {columns} FROM (SELECT link, {latest_expr} AS newest FROM {from_clause} GROUP BY link)"
        )

    def _register(self, suffix: str, schema: str, location: str) -> str:
        make_folder(self.spark, location)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name}_{suffix} ({schema}) USING parquet "
            f"OPTIONS (recursiveFileLookup true) LOCATION {_quote_sql_string(location)}"
        )
        _set_table_location(self.spark, f"{self.name}_{suffix}", location)
        return f"{self.name}_{suffix}"

    def seed(self, listings: DataFrame) -> None:
        """Load an earlier store's rows, one per link. Their ordering columns are null, so any message replaces them."""
        null_order_columns = {
            name: F.lit(None).cast(dtype) for name, dtype in _ORDER_TYPES.items()
        }
        self.rows.seed(
            listings.select(*LISTING_COLUMNS).withColumns(null_order_columns)
        )

    def upsert(self, listings: DataFrame, batch_name: str | None = None) -> None:
        self.rows.upsert(listings, batch_name)
        _set_table_location(self.spark, f"{self.name}_log", self.rows.location())

    def revoke(self, revoked: DataFrame, remaining: DataFrame) -> None:
        self.rows.revoke(revoked, remaining)
        self.ensure()

    def remove(self, links: DataFrame) -> None:
        """Rewrite the store without these links."""
        self.rows.rewrite(self.rows.read().join(links, "link", "left_anti"))
        self.ensure()

    def compact(self) -> None:
        self.rows.compact()
        self.ensure()

    def read(self) -> DataFrame:
        return self.rows.read().select(*LISTING_COLUMNS)


class ExternalTableStore:
    """A store backed by an externally owned Parquet or ORC table. Preserves its name, rows, columns and column order.

    The table cannot be updated in place or hold the ordering columns, so message order is tracked in a log under
    ``path``. Each batch writes a full new version next to the table's original folder, then points the table at it.
    This costs two table scans and one full write per batch, but the table is not shuffled unless the batch is very
    large. Each run retains only the last two versions it wrote; the owner's original files are never modified.
    """

    def __init__(self, spark: SparkSession, path: str, name: str = STORE_TABLE):
        self.spark, self.name = spark, name
        self.rows = MessageLog.below(spark, path)
        self._displaced_path = f"{path}/displaced"
        self._versions = FolderAllocator(spark)

    def ensure(self) -> None:
        """Validate the table's schema, format and layout without modifying it. Raise ``ValueError`` if unsupported."""
        actual_types = dict(self.spark.table(self.name).dtypes)
        metadata = _describe(self.spark, self.name)
        expected_types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(listing_ddl())
        }
        if mismatches := [
            f"{name} {dtype}"
            for name, dtype in expected_types.items()
            if actual_types.get(name) != dtype
        ]:
            raise ValueError(
                f"{self.name} cannot hold listings; it lacks the columns {', '.join(mismatches)}."
            )
        has_flat_layout = not metadata.keys() & {"partition_columns", "bucket_columns"}
        if (
            metadata.get("provider", "").lower() not in ("parquet", "orc")
            or not has_flat_layout
        ):
            raise ValueError(
                f"{self.name} cannot be adopted; it is no unpartitioned, unbucketed Parquet or ORC table."
            )

    def upsert(self, listings: DataFrame, batch_name: str | None = None) -> None:
        links = prepare_lookup(listings.select("link").distinct())
        existing_rows = materialize(self._held(links))
        # Back up the owner's rows before a message first overwrites them, in case that message is revoked.
        logged_links = self.rows.log().select("link").join(links, "link", "left_semi")
        original_rows = existing_rows.join(logged_links, "link", "left_anti")
        write_once(
            original_rows.select(*LISTING_COLUMNS),
            f"{self._displaced_path}/{batch_name or unique_suffix()}",
        )
        self.rows.upsert(listings, batch_name)
        self._replace(links, self.rows.log(), existing_rows)

    def revoke(self, revoked: DataFrame, remaining: DataFrame) -> None:
        self.rows.revoke(revoked, remaining)
        original_rows = read_batches(self.spark, self._displaced_path, _LOG_DDL)
        links = prepare_lookup(revoked.select("link").distinct())
        self._replace(
            links, self.rows.log().unionByName(original_rows), self._held(links)
        )

    def _held(self, links: DataFrame) -> DataFrame:
        """Return the table's existing rows for the given links."""
        return self.spark.table(self.name).join(links, "link", "left_semi")

    def _replace(
        self, links: DataFrame, messages: DataFrame, existing_rows: DataFrame
    ) -> None:
        """Set each link's listing columns from its latest message, or delete its row if it has no messages.

        The owner's extra columns are carried over from ``existing_rows``, the rows being replaced.
        """
        table = self.spark.table(self.name)
        metadata = _describe(self.spark, self.name)
        latest = get_latest_per_key(
            messages.join(links, "link", "left_semi"), ["link"], MESSAGE_ORDER
        ).drop(*MESSAGE_ORDER)
        updated_rows = latest.join(existing_rows.drop(*VALUE_COLUMNS), "link", "left")
        rows = (
            table.join(links, "link", "left_anti")
            .unionByName(updated_rows)
            .to(table.schema)
        )
        version_path = self._versions.new_path(
            metadata["location"].rsplit(_VERSIONS_FOLDER, 1)[0] + _VERSIONS_FOLDER
        )
        rows.write.format(metadata["provider"]).save(version_path)
        _set_table_location(self.spark, self.name, version_path)
        self._versions.keep_last(2)

    def read(self) -> DataFrame:
        """Return the listing columns, followed by the owner's extra columns."""
        return self.spark.table(self.name).selectExpr(
            *LISTING_COLUMNS, f"* EXCEPT ({', '.join(LISTING_COLUMNS)})"
        )


def _set_table_location(spark: SparkSession, table: str, location: str) -> None:
    """Point the table at ``location`` so that SQL readers see the files currently there."""
    spark.sql(f"ALTER TABLE {table} SET LOCATION {_quote_sql_string(location)}")


def _is_scratch_path(spark: SparkSession, path: str | None) -> bool:
    return path is not None and path.startswith(
        f"{qualify_path(spark, get_shared_folder(spark))}/"
    )


def open_store(
    spark: SparkSession, path: str, table: str = STORE_TABLE
) -> CatalogStore | ExternalTableStore:
    """Open the store named ``table`` with its existing rows, or a new one under ``path``. Never uses another name.

    The exception is a scratch store, written to the shared folder by a trial run with no output folder: its files
    are kept, but its table name is reassigned to the next store that requests it.
    """
    if not spark.catalog.tableExists(table):
        return CatalogStore(spark, path, table)
    existing_path = _find_store_path(spark, table)
    if existing_path is None:
        return ExternalTableStore(spark, path, table)
    return CatalogStore(
        spark, path if _is_scratch_path(spark, existing_path) else existing_path, table
    )


def derive_table_name(spark: SparkSession, folder: str) -> str:
    """Derive a table name from the folder path, for a job that needs an isolated store."""
    return f"{STORE_TABLE}_{hashlib.sha256(qualify_path(spark, folder).encode()).hexdigest()[:12]}"


class CassandraStore:
    """A store backed by Cassandra, accessed through a Spark catalog configured with the Spark Cassandra Connector.

    Each batch is deduplicated by link and written by the executors. The message time is used as the write
    timestamp, so a replayed message cannot overwrite a newer one; Cassandra breaks ties between equal timestamps.
    """

    def __init__(
        self,
        spark: SparkSession,
        catalog: str,
        table: str = STORE_TABLE,
        replicas: int = 3,
    ):
        self.spark = spark
        self.name = f"{catalog}.{table}"
        self.replicas = replicas

    def ensure(self) -> None:
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.name.rpartition('.')[0]} "
            f"WITH DBPROPERTIES (class = 'SimpleStrategy', replication_factor = '{self.replicas}')"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({listing_ddl()}) USING cassandra PARTITIONED BY (link)"
        )

    def write(self, rows: DataFrame) -> None:
        rows.writeTo(self.name).option("writetime", "written_at").append()

    def upsert(self, listings: DataFrame, batch_name: str | None = None) -> None:
        latest = get_latest_per_key(
            listings.select(*LISTING_COLUMNS, *MESSAGE_ORDER), ["link"], MESSAGE_ORDER
        )
        self.write(
            latest.select(
                *LISTING_COLUMNS, F.unix_micros("msg_time").alias("written_at")
            )
        )

    def revoke(self, revoked: DataFrame, remaining: DataFrame) -> None:
        """Overwrite revoked messages using a slightly later write timestamp.

        The connector cannot delete rows, so a link with no remaining messages has its values set to null.
        """
        revocations = revoked.groupBy("link").agg(
            F.max("msg_time").alias("undone_at"), F.count("*").alias("undone")
        )
        latest = get_latest_per_key(
            remaining.select(*LISTING_COLUMNS, *MESSAGE_ORDER), ["link"], MESSAGE_ORDER
        )
        written_at = F.unix_micros(F.greatest("undone_at", "msg_time")) + F.col(
            "undone"
        )
        self.write(
            revocations.join(latest, "link", "left").select(
                *LISTING_COLUMNS, written_at.alias("written_at")
            )
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.name).select(*LISTING_COLUMNS)
