"""A Parquet warehouse with atomic, snapshot-based commits.

Plain Parquet has no transactions, and a job can't overwrite a table it is reading. Instead, a job
writes to new folders and then commits a small snapshot file listing the current folders of every
table. Readers see all of a job's writes or none, and an interrupted job leaves the tables unchanged.
"""

import json
import re
from collections.abc import Collection, Mapping
from copy import copy
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit, pmod, substring_index, xxhash64

from ladderlake.operators.frames import literal_dataframe, union_all
from ladderlake.operators.scratch import create_scratch_folder
from ladderlake.paths import SharedPath
from ladderlake.schemas import TABLES
from ladderlake.session import run_concurrently

# A subset of a table's shards (on-disk partitions), or None for the whole table.
Shards = Collection[str] | None

# Number of hash buckets for each month's formats. A table keeps its bucket count until fully overwritten.
BUCKETS_SETTING = "spark.ladderlake.formatBuckets"
_DEFAULT_BUCKETS = "4"

_MONTH_SHARD_PATTERN = re.compile(r"(.*)/run=[^/]*/shard=[0-9][^/]*")
_UNSHARDED = "all"
_MAX_PUBLISH_ATTEMPTS = 5
_PUBLISH_LOCK = Lock()


class MissingTableError(LookupError):
    """Raised when a table exists in neither the warehouse nor its seed."""


def _get_published_bucket_count(snapshot: Mapping, name: str) -> int:
    return snapshot.get("buckets", {}).get(name, 1)


def _build_shard_key(name: str, num_buckets: int) -> Column:
    table = TABLES[name]
    if table.bucket is None or num_buckets == 1:
        return table.shard()
    return concat_ws("_", table.shard(), pmod(xxhash64(table.bucket), lit(num_buckets)))


class Warehouse:
    """Reads and publishes the tables under ``root``.

    An unpublished table is read from ``root/NAME.parquet``, falling back to the ``seed`` folder.
    The seed is read-only, and its path is saved in the snapshot on publish.

    Each table supports a single writer at a time. Jobs on different tables may run concurrently within
    an application, and across applications on file systems where rename never overwrites, such as HDFS.
    """

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        self.spark = spark
        self.root = SharedPath(spark, root)
        self._snapshots = self.root / "_snapshots"
        self._seed = seed and SharedPath(spark, seed).qualified()
        self._pinned: dict | None = None

    @classmethod
    def temporary(cls, spark: SparkSession, seed: str | None = None) -> "Warehouse":
        """Create a warehouse in scratch space, for jobs whose tables don't need to be retained."""
        return cls(spark, create_scratch_folder(spark, "warehouse"), seed)

    def frozen(self) -> "Warehouse":
        """Return a view pinned to the current snapshot, for consistent reads across tables."""
        view = copy(self)
        view._pinned = self._latest()
        return view

    def read(
        self, name: str, shards: Shards = None, provenance: bool = False
    ) -> DataFrame:
        """Read the current version of a table. Later commits don't affect the returned DataFrame.

        The month column is derived from the shard name, so filters on it enable partition pruning.
        """
        folders = self._folders(name, shards)
        ddl = TABLES[name].ddl(provenance)
        monthly_folders = [
            folder
            for folder in folders
            if TABLES[name].is_monthly and _MONTH_SHARD_PATTERN.fullmatch(folder)
        ]
        dfs = []
        if monthly_folders:
            reader = self.spark.read.schema(f"{ddl}, run string, shard string")
            df = reader.option(
                "basePath", _MONTH_SHARD_PATTERN.fullmatch(monthly_folders[0])[1]
            ).parquet(*monthly_folders)
            dfs.append(
                df.withColumn("month_year", substring_index("shard", "_", 1)).drop(
                    "run", "shard"
                )
            )
        if other_folders := sorted({*folders} - {*monthly_folders}):
            dfs.append(self.spark.read.schema(ddl).parquet(*other_folders))
        return union_all(dfs) if dfs else literal_dataframe(self.spark, ddl)

    def read_or_empty(
        self, name: str, shards: Shards = None, provenance: bool = False
    ) -> DataFrame:
        """Like :meth:`read`, but treat a missing table as empty. An unreadable table still raises."""
        try:
            return self.read(name, shards, provenance)
        except MissingTableError:
            return literal_dataframe(self.spark, TABLES[name].ddl(provenance))

    def count(self, name: str) -> int:
        """Return the table's row count."""
        return self.read(name).count()

    def shards_touched(self, incoming: Mapping[str, DataFrame]) -> dict[str, Shards]:
        """Return the shards affected by each table's incoming rows, or None (all) if it is unpublished."""
        snapshot = self._latest()

        def get_affected_shards(name: str) -> Shards:
            if name not in snapshot["tables"]:
                return None
            shard_key = _build_shard_key(
                name, _get_published_bucket_count(snapshot, name)
            )
            return [
                row[0] for row in incoming[name].select(shard_key).distinct().collect()
            ]

        return dict(
            zip(incoming, run_concurrently(self.spark, get_affected_shards, incoming))
        )

    def mark(self, key: str) -> str | int | None:
        """Return the latest metadata value for ``key``. ``TABLE.*`` keys are cleared when that table changes."""
        return self._latest()["marks"].get(key)

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        shards: Mapping[str, Shards] | None = None,
        marks: Mapping[str, str | int] | None = None,
    ) -> None:
        """Atomically overwrite the tables, or only the given shards, and commit the ``marks`` metadata."""
        shards, snapshot = shards or {}, self._latest()
        configured_buckets = int(self.spark.conf.get(BUCKETS_SETTING, _DEFAULT_BUCKETS))
        bucket_counts = {
            name: (
                configured_buckets
                if shards.get(name) is None
                else _get_published_bucket_count(snapshot, name)
            )
            for name in tables
        }
        write_results = run_concurrently(
            self.spark,
            lambda name: self._write(name, tables[name], bucket_counts[name]),
            tables,
        )
        new_folders = dict(zip(tables, write_results))
        with _PUBLISH_LOCK:
            for _ in range(_MAX_PUBLISH_ATTEMPTS):
                if self._add_snapshot(new_folders, shards, bucket_counts, marks or {}):
                    return
        raise OSError(f"Could not add a snapshot to {self._snapshots}.")

    def retired_folders(self) -> list[str]:
        """List folders the latest snapshot doesn't reference: old versions and uncommitted job output.

        They are not deleted, because a running query may still read them or a running job may be
        about to publish them.
        """
        active_paths = {
            path
            for table in self._latest()["tables"].values()
            for path in table.values()
        }
        run_folders = [
            (name, f"{name}/{run}")
            for name in TABLES
            for run in (self.root / name).names()
        ]
        existing_paths = [
            path
            for name, run in run_folders
            for path in self._shards_in(name, run).values()
        ]
        return [
            f"{self.root}/{path}" for path in existing_paths if path not in active_paths
        ]

    def _latest(self) -> dict:
        latest_file = self._snapshots.last("*.json")
        if latest_file is None:
            return {"version": 0, "seed": None, "tables": {}, "marks": {}}
        return json.loads((self._snapshots / latest_file).read_text())

    def _add_snapshot(
        self,
        new_folders: Mapping,
        shards: Mapping,
        bucket_counts: Mapping,
        marks: Mapping,
    ) -> bool:
        """Commit the new folders on top of the latest snapshot. Return False if another job committed first."""
        snapshot = self._latest()
        snapshot["version"] += 1
        snapshot["seed"] = self._seed or snapshot["seed"]
        valid_marks = {
            k: v
            for k, v in snapshot["marks"].items()
            if k.split(".")[0] not in new_folders
        }
        snapshot["buckets"] = {**snapshot.get("buckets", {}), **bucket_counts}
        snapshot["marks"] = {**valid_marks, **marks}
        for name, folders in new_folders.items():
            replaced_shards = shards.get(name)
            current_folders = (
                {} if replaced_shards is None else snapshot["tables"][name]
            )
            retained_folders = {
                shard: path
                for shard, path in current_folders.items()
                if shard not in replaced_shards
            }
            snapshot["tables"][name] = retained_folders | folders
        snapshot_file = self._snapshots / f"{snapshot['version']:012d}.json"
        return snapshot_file.create_text(json.dumps(snapshot, indent=1))

    def _folders(self, name: str, shards: Shards) -> list[str]:
        snapshot = self._pinned or self._latest()
        shard_folders = snapshot["tables"].get(name)
        seed = self._seed or snapshot["seed"]
        if shard_folders is not None:
            selected_shards = (
                shard_folders.keys()
                if shards is None
                else shard_folders.keys() & set(shards)
            )
            return [
                f"{self.root}/{shard_folders[shard]}"
                for shard in sorted(selected_shards)
            ]
        parquet_path = self.root / f"{name}.parquet"
        if parquet_path.exists():
            return [str(parquet_path)]
        if seed and seed != self.root.qualified():
            seed_warehouse = Warehouse(self.spark, seed)
            # A mistyped seed path must not be treated as empty, or a load would drop the existing rows.
            if not seed_warehouse.root.exists():
                raise FileNotFoundError(f"There is no folder {seed}.")
            return seed_warehouse._folders(name, None)
        raise MissingTableError(f"There is no table {name} in {self.root}.")

    def _write(self, name: str, df: DataFrame, num_buckets: int) -> dict[str, str]:
        """Write the DataFrame to a new run folder and return the folder of each shard."""
        table = TABLES[name]
        folder = f"{name}/run={uuid4().hex}"
        df = table.conform(df)
        if table.shard is None:
            writer = df.write
        else:
            # Rebalancing splits a large shard over many tasks and keeps small ones to a file each.
            sharded_df = df.withColumn(
                "shard", _build_shard_key(name, num_buckets)
            ).hint("rebalance", "shard")
            writer = sharded_df.write.partitionBy("shard")
        writer.parquet(f"{self.root}/{folder}")
        return self._shards_in(name, folder)

    def _shards_in(self, name: str, folder: str) -> dict[str, str]:
        if TABLES[name].shard is None:
            return {_UNSHARDED: folder}
        partitions = [
            entry
            for entry in (self.root / folder).names()
            if entry.startswith("shard=")
        ]
        return {
            partition.removeprefix("shard="): f"{folder}/{partition}"
            for partition in partitions
        }
