"""Versioned Parquet tables with atomic commits.

Plain Parquet supports neither merges nor safe overwrites. Here each write goes to its own folder
and is committed by creating an empty marker file, so a failed write has no effect and readers
never see partial data. An upsert writes only its batch, which is merged on read. Files are never
deleted. If two writers try to commit the same version, one fails.
"""

import uuid
from collections.abc import Callable, Sequence
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from defectlens.operators.joins import lookup_join, union_all
from defectlens.operators.latest import latest_per_key
from defectlens.schemas import LONG, columns
from defectlens.sinks import buckets
from defectlens.sinks.files import Folder

# Write operations. A compaction rewrites the whole table, and a merge consolidates the upserts
# since the last full write; neither changes the table's contents.
REPLACE = "replace"
COMPACT = "compact"
UPSERT = "upsert"
MERGE = "merge"
_FULL_WRITE_OPERATIONS = (REPLACE, COMPACT)

# Upserts are merged at this threshold to limit the number of folders a read has to list.
MAX_UNMERGED = 24

# Lookups of up to this many keys use an IN filter, which enables bucket pruning.
MAX_LISTED_KEYS = 200

_NEGLIGIBLE_BYTES = 64 * 1024**2

RowTransform = Callable[[DataFrame], DataFrame]

# Metadata columns in upsert files. A row with PRESENT set to false is a tombstone for its key.
VERSION, PRESENT = "_version", "_present"
_UPSERT_COLUMNS = columns(**{VERSION: LONG, PRESENT: BooleanType()})


class ConcurrentWriteError(RuntimeError):
    """Another writer committed while this write was in progress."""


class Commit(NamedTuple):
    """Metadata for one write. ``tag`` is caller-defined, e.g. the input versions processed.

    Related writes across several tables share a ``token``.
    """

    version: int
    kind: str
    token: str
    buckets: int
    tag: str

    @classmethod
    def parse(cls, name: str) -> "Commit":
        version, kind, token, bucket_count, tag = name.split("-", 4)
        return cls(int(version), kind, token, int(bucket_count), tag)

    @property
    def name(self) -> str:
        return f"{self.version:010d}-{self.kind}-{self.token}-{self.buckets}-{self.tag}"


class PartitionLayout(NamedTuple):
    """Partitioning by column ``name``, computed from ``value``, with files sorted by ``order``."""

    name: str
    value: Column
    order: Sequence[str]

    def write(self, df: DataFrame, folder: Folder) -> None:
        # Rebalance to write one file per partition, or several for a skewed partition.
        rebalanced_df = df.withColumn(self.name, self.value).hint(
            "rebalance", self.name
        )
        sorted_df = rebalanced_df.sortWithinPartitions(self.name, *self.order)
        sorted_df.write.parquet(folder.path, partitionBy=self.name)
        if folder.count_subfolders() == 0:
            # Empty input creates no partitions, but SQL readers need a file to infer the schema.
            df.limit(0).write.parquet(folder.path, mode="append")


def generate_token() -> str:
    return uuid.uuid4().hex[:12]


class Table:
    """A versioned table at ``path``. Upserts require a ``key``, matched with null-safe equality.

    Full writes are partitioned by ``layout``. If the table also has a key, they must contain one
    row per key, and the partition value must depend only on the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        schema: StructType | None = None,
        layout: PartitionLayout | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.schema = schema
        self.layout = layout
        self._written_schemas: dict[Commit, StructType] = {}
        self._known: list[Commit] = []
        self._markers = Folder(spark, f"{path}/_commits")
        # Data files are immutable, so the listings of a full write and its upserts can be cached.
        self._read_listed = lru_cache(maxsize=2)(self._read_files)

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        # The commit log is append-only, so only versions after the cached ones need checking.
        commits = list(self._known)
        while marker := self._markers.names("[0-9]*", subfolder=str(len(commits) + 1)):
            commits.append(Commit.parse(*marker))
        self._known = commits
        return commits

    def version(self) -> int:
        """Return the latest committed version, or 0 if the table doesn't exist yet."""
        commits = self.commits()
        return commits[-1].version if commits else 0

    def tag(self) -> str:
        """Return the latest commit's tag, or an empty string if there are no commits."""
        commits = self.commits()
        return commits[-1].tag if commits else ""

    def folder(self, commit: Commit) -> str:
        return f"{self.path}/{commit.name}"

    def live_commits(self, version: int | None = None) -> list[Commit]:
        """Return the latest full write as of ``version``, followed by the subsequent upserts."""
        commits = [c for c in self.commits() if version is None or c.version <= version]
        if not commits:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        base = max(
            commit for commit in commits if commit.kind in _FULL_WRITE_OPERATIONS
        )
        last_rewrite = max(commit for commit in commits if commit.kind != UPSERT)
        return [
            commit for commit in commits if commit == base or commit >= last_rewrite
        ]

    def read(
        self,
        version: int | None = None,
        narrow: RowTransform = lambda df: df,
        parts: Column | None = None,
    ) -> DataFrame:
        """Read a snapshot as of ``version`` (default: latest), isolated from later writes.

        ``narrow`` is a row-wise filter or projection that must preserve the key. It runs before the
        join with the upserts, so a semi-join there avoids a full-table shuffle for a few rows.
        ``parts`` is a predicate on the partition column, used for partition pruning.
        """
        base, *upserts = self.live_commits(version)
        base_df = self.read_commit(base, parts=parts)
        if not upserts:
            return narrow(base_df)
        changes_df = self.read_commit(*upserts, parts=parts)
        if self.layout and self._size(*upserts) > self._size(base):
            # The anti-join avoids shuffling the base data but reads the upserts twice, so union
            # and deduplicate instead once the upserts are larger than the base.
            versioned_df = base_df.withColumns(
                {VERSION: F.lit(base.version), PRESENT: F.lit(True)}
            )
            return narrow(
                _drop_tombstones(
                    self._last_changes(versioned_df.unionByName(changes_df))
                )
            )
        unchanged_df = self._join_keys(narrow(base_df), changes_df, "left_anti")
        return unchanged_df.unionByName(
            narrow(_drop_tombstones(self._last_changes(changes_df)))
        )

    def read_keys(self, keys_df: DataFrame, version: int | None = None) -> DataFrame:
        """Read the rows whose keys appear in ``keys_df``."""
        return self.read(version, self._having_keys(keys_df))

    def read_commit(self, *commits: Commit, parts: Column | None = None) -> DataFrame:
        """Read the rows written by one full write, or by any number of upserts."""
        if self.layout is None:
            return self._read_files(commits)
        df = self._read_listed(commits)
        name, value, _ = self.layout
        if parts is not None:
            df = (df if name in df.columns else df.withColumn(name, value)).where(parts)
        return df.drop(name)

    def sql_source(self, commit: Commit) -> str:
        """Return the SQL table reference for a commit's files."""
        return "parquet.`" + self.folder(commit).replace("`", "``") + "`"

    def needs_compaction(self) -> bool:
        """Return whether the upserts exceed both the base data size and a minimum threshold."""
        base, *upserts = self.live_commits()
        return self._size(*upserts) > max(self._size(base), _NEGLIGIBLE_BYTES)

    def changes(self, since: int, until: int) -> tuple[DataFrame, DataFrame] | None:
        """Return the before and after images of the rows upserted between two versions.

        Return None if the table was replaced in that range, since any row may have changed.
        """
        commits = [
            commit for commit in self.commits() if since < commit.version <= until
        ]
        if any(commit.kind == REPLACE for commit in commits):
            return None
        upserts = [commit for commit in commits if commit.kind == UPSERT]
        if not upserts:
            empty_df = self.read(until).limit(0)
            return empty_df, empty_df
        changes_df = self.read_commit(*upserts)
        return self.read_keys(changes_df, since), _drop_tombstones(
            self._last_changes(changes_df)
        )

    def replace(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Overwrite the table with ``df`` and return a DataFrame over the written files."""
        return self.read_commit(self.commit(self.prepare(df, tag=tag)))

    def upsert(self, df: DataFrame, tag: str = "") -> Commit:
        """Insert new keys and update existing ones. ``df`` must have one row per key.

        Rows with false in the optional boolean column :data:`PRESENT` are deletes; if a key has
        both a delete and an update, the update applies. The table is created if it doesn't exist.
        """
        if PRESENT not in df.columns:
            df = df.withColumn(PRESENT, F.lit(True))
        if not self.version():
            return self.commit(self.prepare(_drop_tombstones(df), tag=tag))
        _, *upserts = self.live_commits()
        if len(upserts) >= MAX_UNMERGED:
            merged_df = self._last_changes(self.read_commit(*upserts))
            self.commit(self.prepare(merged_df, MERGE, self.tag()))
        return self.commit(self.prepare(df, UPSERT, tag))

    def upsert_newer(self, df: DataFrame, order_by: Sequence[str]) -> Commit:
        """Upsert each key's latest row by ``order_by``, unless a stored row is at least as recent.

        This is idempotent and independent of how rows are batched. Only stored rows at or above
        the batch's minimum in the first ordering column can take precedence, so when batches
        arrive roughly in order, Parquet statistics let Spark skip nearly all of the table. ``df``
        is evaluated more than once.
        """
        candidates_df = df.withColumn("_stored", F.lit(False))
        if self.version():
            base, *upserts = self.live_commits()
            stored_df = union_all(
                self.read_commit(*group) for group in ([base], upserts) if group
            )
            recent_df = stored_df.where(
                F.col(order_by[0]) >= df.agg(F.min(order_by[0])).scalar()
            )
            matched_df = self._having_keys(df.select(*self.key).distinct())(recent_df)
            candidates_df = union_all(
                [
                    candidates_df,
                    matched_df.select(
                        *self.key, *order_by, F.lit(True).alias("_stored")
                    ),
                ]
            )
        latest_df = latest_per_key(candidates_df, self.key, [*order_by, "_stored"])
        return self.upsert(latest_df.where(~F.col("_stored")).drop("_stored"))

    def compact(self) -> Commit:
        """Rewrite the table with all upserts applied, so reads no longer need to merge them."""
        return self.commit(self.prepare(self.read(), COMPACT, self.tag()))

    def prepare(
        self,
        df: DataFrame,
        kind: str = REPLACE,
        tag: str = "",
        layout: PartitionLayout | None = None,
        token: str | None = None,
    ) -> Commit:
        """Stage the next version's files, which readers can't see until :meth:`commit`."""
        prepared = Commit(self.version() + 1, kind, token or generate_token(), 0, tag)
        if kind in _FULL_WRITE_OPERATIONS:
            prepared = self._write_in_full(df, prepared, layout or self.layout)
        else:
            df = df.withColumn(VERSION, F.lit(prepared.version).cast(LONG))
            df.write.parquet(self.folder(prepared))
        self._written_schemas[prepared] = df.schema
        return prepared

    def commit(self, prepared: Commit) -> Commit:
        """Commit a prepared write, making it visible to readers."""
        is_next_version = self.version() == prepared.version - 1
        if not (
            is_next_version
            and self._markers.claim(str(prepared.version), prepared.name)
        ):
            raise ConcurrentWriteError(
                f"{self.path} changed while it was being written"
            )
        return prepared

    def _write_in_full(
        self, df: DataFrame, commit: Commit, layout: PartitionLayout | None
    ) -> Commit:
        if layout:
            layout.write(df, Folder(self.spark, self.folder(commit)))
        else:
            df.write.parquet(self.folder(commit))
        return commit

    def _size(self, *commits: Commit) -> int:
        return sum(Folder(self.spark, self.folder(commit)).size() for commit in commits)

    def _read_files(self, commits: Sequence[Commit]) -> DataFrame:
        schema = self._written_schemas.get(commits[-1])
        if self.schema:
            extra_fields = (
                []
                if commits[-1].kind in _FULL_WRITE_OPERATIONS
                else _UPSERT_COLUMNS.fields
            )
            schema = StructType([*self.schema.fields, *extra_fields])
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*map(self.folder, commits))

    def _join_keys(self, df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        return lookup_join(df, keys_df.select(*self.key), self.key, how)

    def _having_keys(self, keys_df: DataFrame) -> RowTransform:
        return lambda df: self._join_keys(df, keys_df, "left_semi")

    def _last_changes(self, changes_df: DataFrame) -> DataFrame:
        return latest_per_key(changes_df, self.key, [VERSION, PRESENT]).drop(VERSION)


class BucketedTable(Table):
    """A table with an explicit schema, bucketed by a single non-null key column.

    Merge-on-read shuffles only the upserts, and small key lookups read only the matching
    buckets.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, schema: StructType):
        super().__init__(spark, Folder(spark, path).absolute_path(), [key], schema)
        self._declared: dict[Commit, str] = {}

    def sql_source(self, commit: Commit) -> str:
        if not commit.buckets:
            return super().sql_source(commit)
        if commit not in self._declared:
            folder = self.folder(commit)
            partition_dirs = Folder(self.spark, folder).names("*=*")
            partition_col = (
                partition_dirs[0].partition("=")[0] if partition_dirs else None
            )
            self._declared[commit] = buckets.register_bucketed_table(
                self.spark, folder, self.schema, self.key, commit.buckets, partition_col
            )
        return self._declared[commit]

    def _write_in_full(
        self, df: DataFrame, commit: Commit, layout: PartitionLayout | None
    ) -> Commit:
        df = df.select(*self.schema.names)
        if layout:
            bucket_count = buckets.estimate_bucket_count(df)
            bucket_id = F.pmod(F.hash(*self.key), F.lit(bucket_count))
            partitioned_df = df.withColumn(layout.name, layout.value).repartition(
                layout.name, bucket_id
            )
            writer = partitioned_df.write.partitionBy(layout.name).sortBy(*layout.order)
        else:
            # New rows have already been shuffled by key during deduplication.
            bucket_count = buckets.shuffle_bucket_count(self.spark)
            writer = (
                df.repartition(bucket_count, *self.key)
                if commit.kind == COMPACT
                else df
            ).write
        commit = commit._replace(buckets=bucket_count)
        buckets.write_bucketed(
            self.spark, writer, self.folder(commit), self.key, bucket_count
        )
        return commit

    def _read_files(self, commits: Sequence[Commit]) -> DataFrame:
        if not commits[0].buckets:
            return super()._read_files(commits)
        return self.spark.table(self.sql_source(commits[0])).select(*self.schema.names)

    def _join_keys(self, df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        return df.join(keys_df.select(*self.key), self.key, how).select(*df.columns)

    def _having_keys(self, keys_df: DataFrame) -> RowTransform:
        key_values = [
            key for (key,) in keys_df.select(*self.key).take(MAX_LISTED_KEYS + 1)
        ]
        if len(key_values) > MAX_LISTED_KEYS:
            return super()._having_keys(keys_df)
        return lambda df: df.where(F.col(*self.key).isin(key_values))


def _drop_tombstones(changes_df: DataFrame) -> DataFrame:
    return changes_df.where(PRESENT).drop(PRESENT)
