"""A versioned Parquet table with atomic partition-level updates.

Spark's partition overwrite deletes before it renames, so a failure in between loses data. Here each
update writes to a new folder and then adds a small numbered commit file listing the folders of
every partition. Readers use the latest commit and never see a partial update.
"""

import json
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from bandledger import storage
from bandledger.errors import MissingInputError
from bandledger.workspace import create_empty_df

# Partition ID used by tables that are always overwritten in full.
UNPARTITIONED = 0

# A partition with this many folders is compacted into one on the next append.
PART_FOLDERS = 32

_PART_PREFIX = "part="


class VersionedTable:
    """A persisted table with integer partition IDs. Supports only one writer at a time.

    ``version`` is the latest commit number (-1 before the first commit), and ``changed_parts``
    holds the partitions written by that commit.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        """Open a table. ``schema`` is only needed to read a table with no commits yet."""
        self._spark = spark
        self._path = path
        self._schema = schema
        self._folders: dict[int, list[str]] = {}
        self._own_folders: list[storage.ManagedFolder] = []
        self.changed_parts: set[int] = set()
        names = storage.list_names(spark, storage.join(path, "_commits"))
        self.version = max((int(name) for name in names if name.isdigit()), default=-1)
        if self.version >= 0:
            commit = json.loads(
                storage.read_text(spark, self._commit_path(self.version))
            )
            self._schema = StructType.fromJson(commit["schema"])
            self._folders = {
                int(part): folders for part, folders in commit["folders"].items()
            }
            self.changed_parts = set(commit["changed"])

    @property
    def parts(self) -> set[int]:
        """The IDs of the committed partitions."""
        return set(self._folders)

    def read(self, parts: Iterable[int] | None = None) -> DataFrame:
        """Read the committed rows, optionally limited to the given partitions."""
        if self._schema is None:
            raise MissingInputError(f"Nothing is stored in {self._path} yet")
        selected = self.parts if parts is None else self.parts.intersection(parts)
        paths = [
            storage.join(self._path, f)
            for part in selected
            for f in self._folders[part]
        ]
        if not paths:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def unused_folders(self) -> list[str]:
        """List orphaned folders from earlier runs that the latest two commits do not reference.

        A run only cleans up its own folders. Orphans are safe to delete while no run is active.
        """
        referenced = set()
        commits = storage.list_names(self._spark, storage.join(self._path, "_commits"))
        for version in sorted(int(name) for name in commits if name.isdigit())[-2:]:
            commit = json.loads(
                storage.read_text(self._spark, self._commit_path(version))
            )
            referenced |= {
                f.split("/")[0] for paths in commit["folders"].values() for f in paths
            }
        names = set(storage.list_names(self._spark, self._path)) - referenced
        return [
            storage.join(self._path, n) for n in sorted(names) if re.match(r"v\d+-", n)
        ]

    def put(self, version: int, rows: DataFrame, part: int = UNPARTITIONED) -> None:
        """Overwrite a single partition with ``rows`` and commit."""
        folder = self._new_folder(version)
        rows.write.parquet(folder.path)
        self._commit(version, rows.schema, {part: folder.name}, dropped={part})

    def append(
        self,
        version: int,
        rows: DataFrame,
        part_expr: Column,
        superseding: Iterable[int] = (),
    ) -> None:
        """Append rows without a shuffle and commit; ``part_expr`` gives each row's partition.

        Existing rows in the ``superseding`` partitions are dropped from the new version.
        """
        dropped = set(superseding)
        if to_compact := {
            p for p in self.parts - dropped if len(self._folders[p]) >= PART_FOLDERS
        }:
            rows = rows.unionByName(self.read(to_compact))
        new_folders = self._write_parts(version, rows.withColumn("part", part_expr))
        self._commit(version, rows.schema, new_folders, dropped | to_compact)

    def replace(
        self, version: int, rows: DataFrame, part_expr: Column, parts: Iterable[int]
    ) -> None:
        """Overwrite the given partitions and commit; ``part_expr`` gives each row's partition."""
        partitioned_df = rows.withColumn("part", part_expr).hint("rebalance", "part")
        self._commit(
            version,
            rows.schema,
            self._write_parts(version, partitioned_df),
            dropped=set(parts),
        )

    def _write_parts(self, version: int, df: DataFrame) -> dict[int, str]:
        folder = self._new_folder(version)
        df.write.parquet(folder.path, partitionBy="part")
        return {
            int(name.removeprefix(_PART_PREFIX)): storage.join(folder.name, name)
            for name in storage.list_names(self._spark, folder.path)
            if name.startswith(_PART_PREFIX)
        }

    def _new_folder(self, version: int) -> storage.ManagedFolder:
        self._own_folders.append(
            storage.ManagedFolder(self._spark, self._path, f"v{version}")
        )
        return self._own_folders[-1]

    def _commit(
        self,
        version: int,
        schema: StructType,
        new_folders: dict[int, str],
        dropped: set[int],
    ) -> None:
        folders = {part: list(self._folders[part]) for part in self.parts - dropped}
        for part, folder in new_folders.items():
            folders.setdefault(part, []).append(folder)
        commit = {
            "schema": schema.jsonValue(),
            "folders": folders,
            "changed": sorted(new_folders),
        }
        storage.create_text(self._spark, self._commit_path(version), json.dumps(commit))

        # Keep the previous version readable; delete older folders only if this run wrote them.
        folder_lists = [*folders.values(), *self._folders.values()]
        referenced = {
            folder.split("/")[0] for paths in folder_lists for folder in paths
        }
        for own_folder in self._own_folders:
            if own_folder.name not in referenced:
                own_folder.remove()
        self._own_folders = [f for f in self._own_folders if f.name in referenced]
        self._schema, self._folders = schema, folders
        self.version, self.changed_parts = version, set(new_folders)

    def _commit_path(self, version: int) -> str:
        return storage.join(self._path, "_commits", str(version))
