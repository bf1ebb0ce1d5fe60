"""A merge-on-read Parquet table with one row per key and atomic upserts and deletes."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by
from pyspark.sql.types import StructType

from shelfledger.functions.literals import create_literal_df
from shelfledger.operators.parts import spread
from shelfledger.sources.folders import is_write_complete, list_names, literally
from shelfledger.sources.parquet import write_parquet


@dataclass(frozen=True)
class KeyedTable:
    """A table keyed by ``keys`` and stored as numbered folders ``commit=0``, ``commit=1``, ...

    Overwriting Parquet in place loses rows if the job fails between deleting and writing. Instead,
    each commit writes a new folder, which becomes visible only once it is complete, and reads
    return the latest version of each key.

    A commit holds only the changed rows. Every ``compact_every``-th folder is a compaction: a full
    snapshot of each partition changed since the previous compaction. A partition with no further
    changes is therefore stored in one folder, is read without a shuffle and is not rewritten.

    The ``partition_by`` columns must be determined by the key. Concurrent writers are unsupported.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    partition_by: Sequence[str] = ()
    compact_every: int = 50

    def __post_init__(self) -> None:
        if self.compact_every < 2:
            raise ValueError("compact_every must be at least 2")

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()

    def version(self) -> int | None:
        """Return the version of the latest complete commit, or None if there is none."""
        versions_desc = reversed(self._commits_on_disk())
        return next(
            (
                v
                for v in versions_desc
                if is_write_complete(self.spark, self._folder(v))
            ),
            None,
        )

    def read(
        self,
        with_version: bool = False,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current snapshot, optionally with the ``version`` that last wrote each row.

        The result is not affected by later commits. Filters on key or partition columns are
        applied before deduplication, as is ``narrow``, which may filter out entire keys.
        """
        compacted, uncompacted = [], []
        for folders in self._live_folders().values():
            (compacted if len(folders) == 1 else uncompacted).extend(folders)
        if narrow:
            compacted_df = narrow(self._scan(compacted))
            versions_df = narrow(self._scan(uncompacted))
        else:
            compacted_df = self._scan(compacted)
            versions_df = self._scan_by_key(uncompacted)
        latest_df = compacted_df.unionByName(self._newest(versions_df))
        columns = [*self.columns, "version"] if with_version else self.columns
        return latest_df.filter("NOT deleted").select(columns)

    def read_versions(self) -> DataFrame:
        """Read current rows and uncompacted older versions, with ``version`` and ``deleted``.

        This avoids a shuffle when the caller groups by key anyway.
        """
        return self._scan(
            [f for folders in self._live_folders().values() for f in folders]
        )

    def written_in(self, version: int) -> DataFrame:
        """Return the rows upserted by the given commit."""
        df = self._scan(list(self._partitions_of(version).values()))
        return df.filter(f"version = {version} AND NOT deleted").select(self.columns)

    def commit(self, changes: DataFrame) -> int:
        """Atomically upsert ``changes``, at most one row per key, and return the new version.

        If ``changes`` has a ``deleted`` column, the keys for which it is true are deleted. Exact
        duplicate rows are harmless if the table is read only through `read_versions`.
        """
        latest = self.version()
        version = 0 if latest is None else latest + 1
        if version and version % self.compact_every == 0:
            self._compact(version)
            version += 1
        deleted = "deleted" if "deleted" in changes.columns else "false AS deleted"
        self._write(
            changes.selectExpr(*self.columns, deleted, f"{version} AS version"), version
        )
        return version

    def superseded_folders(self) -> list[str]:
        """List the folders that new reads no longer need; the owner may archive or expire them."""
        latest = self.version() or 0
        live = {
            folder for folders in self._live_folders().values() for folder in folders
        }
        superseded = []
        for version in (v for v in self._commits_on_disk() if v < latest):
            paths = set(self._partitions_of(version).values())
            superseded += (
                sorted(paths - live) if paths & live else [self._folder(version)]
            )
        return superseded

    def _compact(self, version: int) -> None:
        delta_versions = range(version - self.compact_every + 1, version)
        changed = {name for v in delta_versions for name in self._partitions_of(v)}
        live = self._live_folders()
        df = self._newest(
            self._scan_by_key([path for name in changed for path in live[name]])
        )
        # Keep tombstones in partitioned tables: an empty partition would get no folder, so its
        # previous compacted folder would become live again.
        self._write(df if self.partition_by else df.filter("NOT deleted"), version)

    def _live_folders(self) -> dict[str, list[str]]:
        """Map each partition to its latest compacted folder, followed by later delta folders."""
        latest, live = self.version(), {}
        for version in self._commits_on_disk():
            if latest is None or version > latest:
                break
            if version % self.compact_every == 0:
                live |= {
                    name: [folder]
                    for name, folder in self._partitions_of(version).items()
                }
            elif version // self.compact_every == latest // self.compact_every:
                for name, folder in self._partitions_of(version).items():
                    live.setdefault(name, []).append(folder)
        return live

    def _newest(self, df: DataFrame) -> DataFrame:
        key_cols = [
            name for name in df.columns if name in (*self.keys, *self.partition_by)
        ]
        value_cols = [name for name in df.columns if name not in key_cols]
        return df.groupBy(key_cols).agg(
            *[max_by(c, "version").alias(c) for c in value_cols]
        )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, deleted boolean, version int"
        if not folders:
            return create_literal_df(self.spark, [], schema).limit(0)
        reader = self.spark.read.schema(f"{schema}, commit int").option(
            "basePath", self.path
        )
        return reader.parquet(*map(literally, folders)).drop("commit")

    def _scan_by_key(self, folders: Sequence[str]) -> DataFrame:
        """Read ``folders`` and repartition by key into small tasks.

        There are no hot keys, since each key has at most one row per commit.
        """
        df = self._scan(folders)
        return spread(df, self.keys, df.count()) if folders else df

    def _write(self, df: DataFrame, version: int) -> None:
        write_parquet(df, self._folder(version), partition_by=self.partition_by)

    def _partitions_of(self, version: int) -> dict[str, str]:
        partitions = {"": self._folder(version)}
        for column in self.partition_by:
            partitions = {
                f"{parent}/{name}": f"{folder}/{name}"
                for parent, folder in partitions.items()
                for name in list_names(self.spark, folder)
                if name.startswith(f"{column}=")
            }
        return partitions

    def _commits_on_disk(self) -> list[int]:
        split_names = (
            name.partition("=") for name in list_names(self.spark, self.path)
        )
        return sorted(
            int(version) for prefix, _, version in split_names if prefix == "commit"
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/commit={version}"
