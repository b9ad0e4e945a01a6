"""Merge-on-read Parquet tables that support upserts by key without a table format.

Each upsert writes only its own rows to a versioned directory, and readers select the latest record per key.
A version becomes visible only once committed, so an interrupted write cannot cause data loss.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthloom.sources.folders import (
    list_committed_outputs,
    glob_paths,
    create_overwrite_writer,
)

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_RANGES = "ranges"


@dataclass(frozen=True)
class KeyedTable:
    """A table of aggregates that is small enough to rewrite in full periodically.

    After ``max_changes`` upserts, the next one compacts the table into a full snapshot. Older versions are
    then no longer read and can be expired.
    """

    path: str
    keys: Sequence[str]
    schema: str | None = None
    max_changes: int = 16

    def latest_version(self, spark: SparkSession) -> int | None:
        """Return the latest committed version, or None if the table has never been written."""
        folders = self._live_folders(spark)
        return _parse_version(folders[-1]) if folders else None

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest record for each key."""
        paths = [f"{self.path}/{folder}" for folder in self._live_folders(spark)]
        if not paths:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        reader = spark.read.schema(self.schema or spark.read.parquet(paths[0]).schema)
        return _get_latest_records([reader.parquet(path) for path in paths], self.keys)

    def upsert(self, df: DataFrame, version: int) -> bool:
        """Upsert ``df`` (one row per key). Return False without writing if ``version`` is not newer."""
        folders = self._live_folders(df.sparkSession)
        if not folders:
            self.write_snapshot(df, version)
        elif version <= _parse_version(folders[-1]):
            return False
        elif len(folders) > self.max_changes:
            self.write_snapshot(
                _get_latest_records([self.read(df.sparkSession), df], self.keys),
                version,
            )
        else:
            self._write(df, version, _CHANGES)
        return True

    def write_snapshot(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as a full snapshot of the table at a new version."""
        self._write(df, version, _SNAPSHOT)

    def _write(self, df: DataFrame, version: int, commit_type: str) -> None:
        create_overwrite_writer(df, self.path).parquet(
            f"{self.path}/{version}-{commit_type}"
        )

    def _live_folders(self, spark: SparkSession) -> list[str]:
        """Return the directory names of the latest snapshot and all subsequent changes."""
        folders = sorted(list_committed_outputs(spark, self.path), key=_parse_version)
        snapshot_indices = [
            index for index, folder in enumerate(folders) if folder.endswith(_SNAPSHOT)
        ]
        return folders[snapshot_indices[-1] :] if snapshot_indices else []


@dataclass(frozen=True)
class RangePartitionedTable:
    """A growing table, range-partitioned by a non-null, monotonically increasing integer ``key``.

    Each partition spans ``range_width`` keys. After ``max_changes`` upserts, the changes are compacted into the
    affected partitions. Other partitions are not rewritten, and reads merge pending changes only with the
    affected partitions.
    """

    path: str
    key: str
    range_width: int = 1_000_000
    max_changes: int = 16

    def latest_version(self, spark: SparkSession) -> int | None:
        """Return the latest committed version, or None if the table has never been written."""
        return max(
            map(_parse_version, list_committed_outputs(spark, self.path)), default=None
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest record for each key."""
        range_paths, change_paths = self._live(spark)
        if not range_paths and not change_paths:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        merged_df, unaffected_paths = self._merged(spark, range_paths, change_paths)
        return (
            merged_df.unionByName(spark.read.parquet(*unaffected_paths))
            if unaffected_paths
            else merged_df
        )

    def upsert(self, df: DataFrame, version: int) -> bool:
        """Upsert ``df`` (one row per key). Return False without writing if ``version`` is not newer."""
        spark = df.sparkSession
        latest_version = self.latest_version(df.sparkSession)
        if latest_version is not None and version <= latest_version:
            return False
        range_paths, change_paths = self._live(spark)
        if len(change_paths) >= self.max_changes:
            merged_df = self._merged(spark, range_paths, change_paths)[0].withColumn(
                "range", self._range()
            )
            writer = create_overwrite_writer(
                merged_df.hint("rebalance", "range"), self.path
            ).partitionBy("range")
            writer.parquet(f"{self.path}/{latest_version}-{_RANGES}")
        create_overwrite_writer(df, self.path).parquet(
            f"{self.path}/{version}-{_CHANGES}"
        )
        return True

    def live_paths(self, spark: SparkSession) -> list[str]:
        """Return the directories that reads still use. Data in any other directory can be expired."""
        range_paths, change_paths = self._live(spark)
        return [*range_paths.values(), *change_paths]

    def _live(self, spark: SparkSession) -> tuple[dict[int, str], list[str]]:
        """Return the latest path of each partition and the paths of changes since the last compaction."""
        range_paths, change_paths = {}, []
        for folder in sorted(
            list_committed_outputs(spark, self.path), key=_parse_version
        ):
            if folder.endswith(_CHANGES):
                change_paths.append(f"{self.path}/{folder}")
            else:
                paths = glob_paths(spark, f"{self.path}/{folder}/range=*")
                range_paths = range_paths | {
                    int(path.rpartition("=")[2]): path for path in paths
                }
                change_paths = []
        return range_paths, change_paths

    def _merged(
        self, spark: SparkSession, range_paths: dict[int, str], change_paths: list[str]
    ) -> tuple[DataFrame, list[str]]:
        """Return the latest records of the partitions with pending changes, and the paths of the other partitions."""
        reader = spark.read.schema(
            spark.read.parquet([*change_paths, *range_paths.values()][0]).schema
        )
        dfs, affected_ids = [reader.parquet(path) for path in change_paths], set()
        if range_paths:
            # The collect is bounded: at most one row per existing or pending partition directory.
            range_rows = (
                reader.parquet(*change_paths).select(self._range()).distinct().collect()
            )
            affected_ids = range_paths.keys() & {i for (i,) in range_rows}
            dfs.insert(0, reader.parquet(*(range_paths[i] for i in affected_ids)))
        return _get_latest_records(dfs, [self.key]), [
            range_paths[i] for i in range_paths.keys() - affected_ids
        ]

    def _range(self) -> Column:
        return F.call_function("div", F.col(self.key), F.lit(self.range_width))


def _get_latest_records(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    if len(dfs) == 1:
        return dfs[0]
    indexed_dfs = (
        df.withColumn("_layer", F.lit(index)) for index, df in enumerate(dfs)
    )
    recency_rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("_layer"))
    )
    ranked_df = reduce(DataFrame.unionByName, indexed_dfs).withColumn(
        "_recency", recency_rank
    )
    return ranked_df.filter("_recency = 1").drop("_layer", "_recency")


def _parse_version(folder: str) -> int:
    return int(folder.partition("-")[0])
