"""A file-based table store with atomic multi-table commits.

A Spark job cannot overwrite the files it is reading, and a load updates a dozen tables that must stay consistent.
Every write therefore goes to a new folder, and a small versioned JSON manifest lists the folders of each table::

    <root>/versions/0000000007.json
    <root>/metric_snapshots/write=<id>/part=2026-05-24/*.parquet

Creating the next manifest commits a transaction. Until then readers see the previous version, and a failed job
leaves only unreferenced folders behind. Files are never overwritten or deleted.
"""

import copy
import threading
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from itertools import groupby
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from cliplake.sources.files import Folder
from cliplake.sources.tables import create_empty_table

PARTITION_COLUMN = "part"

# On some file systems a rename overwrites its target, so commits within a process are serialized.
_COMMIT_LOCK = threading.Lock()


class MissingTableError(KeyError):
    """Raised when a required table does not exist in the store."""


class ConcurrentChangeError(RuntimeError):
    """Raised when another job commits a conflicting change first. Nothing was committed; retry the job."""


@dataclass(frozen=True)
class FileFormat:
    name: str
    options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")
JSON_LINES = FileFormat(
    "json", {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}
)
# RFC 4180 with every field quoted, so that quotes, backslashes, padding and line breaks round-trip unchanged.
CSV = FileFormat(
    "csv",
    {
        "header": "true",
        "encoding": "UTF-8",
        "quoteAll": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
)


def _version_file(version: int) -> str:
    return f"versions/{version:010d}.json"


class StoreVersion:
    """A point-in-time snapshot of a store's tables and progress markers."""

    def __init__(
        self, spark: SparkSession, folder: Folder, version: int, state: dict[str, Any]
    ) -> None:
        self.spark = spark
        self.number = version
        self._folder = folder
        self._state = state

    def __contains__(self, name: str) -> bool:
        return name in self._state["tables"]

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def names(self) -> list[str]:
        return sorted(self._state["tables"])

    def require(self, *names: str) -> None:
        if missing := [name for name in names if name not in self]:
            raise MissingTableError(
                f"{self._folder.path} has no table {', '.join(missing)}"
            )

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a progress marker, such as the runs loaded, that was committed atomically with the tables."""
        return self._state["marks"].get(name, default)

    def partitions(self, name: str) -> list[str]:
        return sorted(
            {key for key in self._table(name)["folders"].values() if key is not None}
        )

    def folders(
        self, name: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return the data folders of a table or of the given partitions, oldest first. Any tool can read them."""
        folder_partitions = self._table(name)["folders"]
        return [
            path
            for path, key in folder_partitions.items()
            if partitions is None or key in partitions
        ]

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        return self.read_folders(name, self.folders(name, partitions))

    def partitioned(self, name: str) -> DataFrame:
        """Read a Parquet table with its ``part`` column for partition pruning. It is null for unpartitioned rows."""
        rows = self.read(name, [None]).withColumn(
            PARTITION_COLUMN, lit(None).cast("string")
        )
        schema = self._table(name)["schema"]
        for base_path, folders in groupby(
            self.folders(name, {*self.partitions(name)}),
            lambda path: path.rsplit("/", 2)[0],
        ):
            scan_df = self.spark.read.load(
                list(folders),
                "parquet",
                f"{schema}, {PARTITION_COLUMN} string",
                basePath=base_path,
            )
            rows = rows.unionByName(scan_df.drop("write"))
        return rows

    def read_folders(self, name: str, folders: list[str]) -> DataFrame:
        metadata = self._table(name)
        if not folders:
            return create_empty_table(self.spark, metadata["schema"])
        return self.spark.read.load(
            folders,
            metadata["format"]["name"],
            metadata["schema"],
            **metadata["format"]["options"],
        )

    def _table(self, name: str) -> dict[str, Any]:
        self.require(name)
        return self._state["tables"][name]


class Transaction(StoreVersion):
    """An uncommitted version. It reads its own writes, and different tables can be written concurrently.

    ``partition`` is a non-null expression whose value, cast to a string, names each row's partition folder.
    """

    def adopt(self, name: str, schema: str, *folders: str) -> None:
        """Register existing Parquet data as a table without copying it. The table is empty if no folder is given."""
        self._state["tables"][name] = {
            "schema": schema,
            "format": asdict(PARQUET),
            "folders": dict.fromkeys(folders),
        }

    def clone(self, source: StoreVersion) -> None:
        """Shallow-clone all tables and progress markers from a version of this or another store. No data is copied."""
        self._state.update(copy.deepcopy(source._state))

    def replace(
        self, name: str, rows: DataFrame, file_format: FileFormat = PARQUET
    ) -> None:
        self._list(name, rows, file_format, self._write(name, rows, None, file_format))

    def append(
        self, name: str, rows: DataFrame, partition: Column | None = None
    ) -> DataFrame:
        """Append rows without rewriting existing data, and return a scan of the appended rows.

        Existing columns keep their position and type. A column missing from either side is filled with nulls.
        """
        if name in self:
            schema_df = self.read_folders(name, [])
            cast_df = rows.withColumns(
                {
                    column: rows[column].cast(dtype)
                    for column, dtype in schema_df.dtypes
                    if column in rows.columns
                }
            )
            rows = schema_df.unionByName(cast_df, allowMissingColumns=True)
        new_folders = self._write(name, rows, partition, PARQUET)
        self._list(name, rows, PARQUET, self._without(name, ()) | new_folders)
        return self.read_folders(name, list(new_folders))

    def replace_partitions(
        self,
        name: str,
        rows: DataFrame,
        partition: Column,
        *,
        clear: Collection[str] = (),
        file_format: FileFormat = PARQUET,
    ) -> list[str]:
        """Overwrite the partitions present in ``rows``, and return their names.

        The partitions in ``clear`` are truncated even if ``rows`` has no data for them.
        """
        new_folders = self._write(name, rows, partition, file_format)
        self._list(
            name,
            rows,
            file_format,
            self._without(name, {*new_folders.values(), *clear}) | new_folders,
        )
        return list(new_folders.values())

    def drop_partitions(self, name: str, partitions: Collection[str]) -> None:
        self._table(name)["folders"] = self._without(name, partitions)

    def set_mark(self, name: str, value: Any) -> None:
        self._state["marks"][name] = value

    def _without(self, name: str, partitions: Collection[str]) -> dict[str, str | None]:
        folder_partitions = self._table(name)["folders"] if name in self else {}
        return {
            path: key
            for path, key in folder_partitions.items()
            if key not in partitions
        }

    def _write(
        self,
        name: str,
        rows: DataFrame,
        partition: Column | None,
        file_format: FileFormat,
    ) -> dict[str, str | None]:
        subfolder = f"{name}/write={self.number:010d}-{uuid.uuid4().hex}"
        path = f"{self._folder.path}/{subfolder}"
        if partition is None:
            rows.write.save(path, file_format.name, **file_format.options)
            return {path: None}
        keyed_df = rows.withColumn(PARTITION_COLUMN, partition.cast("string"))
        keyed_df.write.save(
            path, file_format.name, partitionBy=PARTITION_COLUMN, **file_format.options
        )
        return {
            f"{path}/{part_dir}": unquote(part_dir.partition("=")[2])
            for part_dir in self._folder.names(subfolder)
        }

    def _list(
        self,
        name: str,
        rows: DataFrame,
        file_format: FileFormat,
        folders: dict[str, str | None],
    ) -> None:
        schema = ", ".join(f"`{column}` {dtype}" for column, dtype in rows.dtypes)
        self._state["tables"][name] = {
            "schema": schema,
            "format": asdict(file_format),
            "folders": folders,
        }


class TableStore:
    """A folder of versioned tables. Supports concurrent readers, and concurrent writers to different tables."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, root)
        self._newest = max(
            (int(name.removesuffix(".json")) for name in self.folder.names("versions")),
            default=0,
        )

    def __contains__(self, name: str) -> bool:
        return name in self.current()

    def __getitem__(self, name: str) -> DataFrame:
        return self.current()[name]

    def current(self) -> StoreVersion:
        """Return the latest committed version, a consistent snapshot that is unaffected by later commits."""
        return StoreVersion(self.spark, self.folder, *self._load())

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction and commit its writes atomically if the block exits without an error."""
        version, base_state = self._load()
        txn_state = copy.deepcopy(base_state)
        yield Transaction(self.spark, self.folder, version + 1, txn_state)
        changed = [
            (kind, name)
            for kind in txn_state
            for name, value in txn_state[kind].items()
            if value != base_state[kind].get(name)
        ]
        if not changed:
            return
        with _COMMIT_LOCK:
            version, latest_state = self._load()
            for kind, name in changed:
                if latest_state[kind].get(name) != base_state[kind].get(name):
                    raise ConcurrentChangeError(
                        f"{name} of {self.folder.path} was changed meanwhile"
                    )
                latest_state[kind][name] = txn_state[kind][name]
            try:
                self.folder.write_json(_version_file(version + 1), latest_state)
            except FileExistsError as error:
                raise ConcurrentChangeError(
                    f"another process has just published {error}"
                ) from error

    def superseded_folders(self) -> list[str]:
        """Return the folders that the latest version does not reference, for external cleanup to delete.

        Writes from transactions that started at the latest version are excluded. Call this only when no older
        transaction is running.
        """
        current = self.current()
        superseded = []
        for name in current.names():
            referenced = set(current.folders(name))
            for write_dir in self.folder.names(name):
                path = f"{self.folder.path}/{name}/{write_dir}"
                if (
                    int(write_dir.removeprefix("write=").partition("-")[0])
                    > current.number
                    or path in referenced
                ):
                    continue
                part_paths = [
                    f"{path}/{entry}"
                    for entry in self.folder.names(f"{name}/{write_dir}")
                ]
                superseded += (
                    [path]
                    if referenced.isdisjoint(part_paths)
                    else [part for part in part_paths if part not in referenced]
                )
        return superseded

    def _load(self) -> tuple[int, dict[str, Any]]:
        version = self._newest
        while self.folder.has(_version_file(version + 1)):
            version += 1
        self._newest = version
        return version, (
            self.folder.read_json(_version_file(version))
            if version
            else {"tables": {}, "marks": {}}
        )
