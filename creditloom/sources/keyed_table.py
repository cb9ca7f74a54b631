"""Upserts into plain Parquet, for jobs that keep one current row per key."""

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditloom.sources.storage import FolderTracker, exists, list_names, write_file

_COMMIT_MARKER = "_COMMITTED"
_COMMIT_FOLDER_PATTERN = re.compile(r"\d+-(snapshot|changes)")


def _parse_commit_id(folder: str) -> int:
    return int(folder.partition("-")[0])


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table updated through numbered commits.

    Each commit writes only its changed rows to its own folder and then adds a commit marker, so
    readers never see a partial commit and retrying after a crash is idempotent. After ``max_changes``
    incremental commits, the next is compacted into a full snapshot to keep reads cheap.

    New reads ignore folders older than the latest snapshot. These are retained for one more snapshot
    to protect in-flight readers, after which the writer deletes the ones it created. The table's owner
    must clean up anything left by a previous run (at most two snapshots and their changes).
    """

    spark: SparkSession
    path: str
    key: str
    max_changes: int = 16
    _written: FolderTracker = field(
        default_factory=FolderTracker, init=False, repr=False, compare=False
    )

    def last_commit(self) -> int | None:
        """Return the ID of the latest completed commit, or None for a new table."""
        folders = self._current_folders()
        return _parse_commit_id(folders[-1]) if folders else None

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        folders = self._current_folders()
        if not folders:
            raise FileNotFoundError(f"Nothing has been committed to {self.path}.")
        return self._merged(folders).drop("_commit")

    def upsert(self, df: DataFrame, commit_id: int) -> None:
        """Insert rows, replacing existing rows with the same key. ``df`` must have at most one row per key."""
        current_folders = self._current_folders()
        last_commit_id = (
            _parse_commit_id(current_folders[-1]) if current_folders else -1
        )
        if commit_id < last_commit_id:
            raise ValueError(
                f"Commit {commit_id} is older than commit {last_commit_id} of {self.path}."
            )
        previous_folders = (
            self._current_folders(before=commit_id)
            if commit_id == last_commit_id
            else current_folders
        )
        df = df.withColumn("_commit", F.lit(commit_id).cast("bigint"))
        is_snapshot = not previous_folders or len(previous_folders) > self.max_changes
        if is_snapshot and previous_folders:
            df = self._overlay(self._merged(previous_folders), df)
        commit_folder = (
            f"{self.path}/{commit_id:012d}-{'snapshot' if is_snapshot else 'changes'}"
        )
        self._written.make(self.spark, commit_folder)
        df.write.mode("overwrite").parquet(commit_folder)
        write_file(self.spark, f"{commit_folder}/{_COMMIT_MARKER}", b"")
        if is_snapshot and previous_folders:
            self._written.remove(
                self.spark, lambda folder: folder < f"{self.path}/{previous_folders[0]}"
            )

    def _current_folders(self, before: int | None = None) -> list[str]:
        """List the latest committed snapshot folder and subsequent committed change folders, oldest first."""
        folders: list[str] = []
        for name in reversed(list_names(self.spark, self.path)):
            is_candidate = _COMMIT_FOLDER_PATTERN.fullmatch(name) and (
                before is None or _parse_commit_id(name) < before
            )
            if is_candidate and exists(
                self.spark, f"{self.path}/{name}/{_COMMIT_MARKER}"
            ):
                folders.insert(0, name)
                if name.endswith("snapshot"):
                    break
        return folders

    def _merged(self, folders: list[str]) -> DataFrame:
        snapshot_path, *change_paths = (f"{self.path}/{name}" for name in folders)
        snapshot_df = self.spark.read.parquet(snapshot_path)
        if not change_paths:
            return snapshot_df
        version_rank = F.row_number().over(
            Window.partitionBy(self.key).orderBy(F.desc("_commit"))
        )
        changes_df = self.spark.read.schema(snapshot_df.schema).parquet(*change_paths)
        return self._overlay(
            snapshot_df,
            changes_df.withColumn("_age", version_rank)
            .filter(F.col("_age") == 1)
            .drop("_age"),
        )

    def _overlay(self, existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        changed_keys_df = changes_df.select(F.col(self.key).alias("_changed"))
        unchanged_df = existing_df.join(
            changed_keys_df, F.col(self.key).eqNullSafe(F.col("_changed")), "left_anti"
        )
        return unchanged_df.unionByName(changes_df)
