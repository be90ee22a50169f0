"""Upserts on plain Parquet, for results that are updated by later runs or micro-batches."""

import json
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from colsight.operators.ranking import top_k
from colsight.storage import resolve_filesystem

DEFAULT_NUM_BUCKETS = 16


class _CommitState(NamedTuple):
    """Latest commit metadata. `folders` maps each bucket to its data directories, oldest first."""

    version: int
    tag: str
    schema: dict
    buckets: int
    folders: dict[str, list[str]]


class KeyedTable:
    """A single-writer, merge-on-read table with one row per key.

    Rows are hashed into `buckets` by the first key column; the first write fixes the bucket count.
    Each write goes to a new directory under `data/` and is committed only once `state.json`
    references it, so an interrupted write leaves the table unchanged. An upsert writes only the
    changed rows, and a bucket is compacted once it exceeds `max_changes` writes. An optional `tag`
    lets callers check later whether a write was committed. Data files are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        max_changes: int = 16,
        buckets: int = DEFAULT_NUM_BUCKETS,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.max_changes = max_changes
        self._files, self._root = resolve_filesystem(spark, path)
        self.buckets = self._state().buckets if self.exists() else buckets

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._files.get_file_info(f"{self._root}/state.json").is_file

    def has(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        is_latest = self.exists() and self._state().tag == tag
        return is_latest or self._files.get_file_info(self._tag_marker(tag)).is_file

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the result."""
        state = self._state()
        return self._read(state, state.folders)

    def matching(self, lookup_df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return the current rows that match `lookup_df` on the `on` columns (null-safe).

        `on` must include the first key column. Only buckets that `lookup_df` hashes to are read.
        """
        if self.keys[0] not in on:
            raise ValueError(f"Rows are looked up by {self.keys[0]}.")
        bucket_ids = lookup_df.select(self._bucket()).distinct().collect()
        stored_df = self._read(
            self._state(), [f"bucket={bucket_id}" for (bucket_id,) in bucket_ids]
        )
        return _filter_by_key(stored_df, lookup_df, on, "semi")

    def replace(self, df: DataFrame, tag: str = "") -> None:
        """Overwrite the table with `df`."""
        self._commit(df, tag, kept={})

    def upsert(self, df: DataFrame, tag: str = "") -> None:
        """Insert or update rows by key. Keys in `df` must be unique."""
        state = self._commit(df, tag, self._state().folders if self.exists() else {})
        retained_dirs = {
            bucket: dirs
            for bucket, dirs in state.folders.items()
            if len(dirs) <= self.max_changes
        }
        if buckets_to_compact := state.folders.keys() - retained_dirs.keys():
            self._commit(self._read(state, buckets_to_compact), tag, retained_dirs)

    def superseded_folders(self) -> list[str]:
        """List the data directories that new readers no longer need, for retention cleanup."""
        state = self._state()
        return [
            f"{self.path}/data/{commit_dir}/{bucket}"
            for commit_dir in self._subfolders("data")
            if int(commit_dir.partition("-")[0]) <= state.version
            for bucket in self._subfolders(f"data/{commit_dir}")
            if commit_dir not in state.folders.get(bucket, ())
        ]

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.keys[0]), F.lit(self.buckets))

    def _state(self) -> _CommitState:
        if not self.exists():
            raise FileNotFoundError(f"No table has been committed at {self.path}")
        with self._files.open_input_file(f"{self._root}/state.json") as state_file:
            return _CommitState(**json.loads(state_file.read()))

    def _tag_marker(self, tag: str) -> str:
        return f"{self._root}/tags/{quote(tag, '')}.done"

    def _subfolders(self, parent_dir: str) -> list[str]:
        entries = self._files.get_file_info(
            fs.FileSelector(f"{self._root}/{parent_dir}")
        )
        return sorted(entry.base_name for entry in entries if not entry.is_file)

    def _read(self, state: _CommitState, buckets: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(state.schema)
        paths_by_layer = defaultdict(list)
        for bucket in buckets:
            for layer, commit_dir in enumerate(state.folders.get(bucket, ())):
                paths_by_layer[layer].append(f"{self.path}/data/{commit_dir}/{bucket}")
        layers = [
            self.spark.read.schema(schema).parquet(*paths)
            for paths in paths_by_layer.values()
        ]
        base_df, *deltas = layers or [self.spark.createDataFrame([], schema)]
        if not deltas:
            return base_df
        versioned_deltas = [
            df.withColumn("_version", F.lit(version))
            for version, df in enumerate(deltas)
        ]
        updates_df = reduce(DataFrame.unionByName, versioned_deltas)
        unchanged_df = _filter_by_key(base_df, updates_df, self.keys, "anti")
        if len(deltas) > 1:
            updates_df = top_k(updates_df, self.keys, [F.desc("_version")], 1)
        return unchanged_df.unionByName(updates_df.select(*base_df.columns))

    def _commit(
        self, df: DataFrame, tag: str, kept: dict[str, list[str]]
    ) -> _CommitState:
        previous_state = self._state() if self.exists() else None
        version = previous_state.version + 1 if previous_state else 0
        commit_dir = f"{version:010d}-{uuid.uuid4().hex}"
        if self.buckets == 1:
            df.write.parquet(f"{self.path}/data/{commit_dir}/bucket=0")
        else:
            # Rebalance so that a small bucket is written as one file and a large one is split.
            bucketed_df = df.withColumn("bucket", self._bucket()).hint(
                "rebalance", "bucket"
            )
            bucketed_df.write.parquet(
                f"{self.path}/data/{commit_dir}", partitionBy="bucket"
            )
        written_buckets = self._subfolders(f"data/{commit_dir}")
        dirs_by_bucket = kept | {
            bucket: [*kept.get(bucket, ()), commit_dir] for bucket in written_buckets
        }
        state = _CommitState(
            version, tag, df.schema.jsonValue(), self.buckets, dirs_by_bucket
        )

        # The state stores only the latest tag, so write a marker file for the previous tag first.
        if previous_state and previous_state.tag:
            self._files.create_dir(f"{self._root}/tags")
            self._files.open_output_stream(self._tag_marker(previous_state.tag)).close()
        temp_path = f"{self._root}/.{commit_dir}.draft"
        with self._files.open_output_stream(temp_path) as stream:
            stream.write(json.dumps(state._asdict()).encode())
        self._files.move(temp_path, f"{self._root}/state.json")
        return state


def _filter_by_key(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Apply a null-safe semi or anti join. A leading hash key makes the join's sort cheap."""
    join_keys = {"_hash": F.xxhash64(*on), "_key": F.struct(*on)}
    joined_df = left_df.withColumns(join_keys).join(
        right_df.withColumns(join_keys), list(join_keys), how
    )
    return joined_df.select(*left_df.columns)
