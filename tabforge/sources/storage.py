"""Storage for tables and small JSON documents on any Hadoop-compatible file system.

Tables are replaced only through Spark's overwrite of the table folder. The only other deletes come
from :class:`TempFolders`, which removes only the folders it created.
"""

import json
import re
import uuid
from collections.abc import Collection
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import cached_property
from itertools import chain, count
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from tabforge.errors import MissingInputError, TabforgeError
from tabforge.frames import with_columns, project
from tabforge.functions.sql import quote

# Characters Spark percent-encodes in partition paths, and its placeholder for empty values.
_ESCAPED_CHARS = "\"#%'*/:=?\\{[]^\x7f" + "".join(map(chr, range(1, 32)))
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_TABLE_ENTRY_PATTERN = re.compile(r"part-\d|[._]|[^=]+=")


def now() -> str:
    """Return the current UTC timestamp in ISO format, for use in manifests."""
    return datetime.now(timezone.utc).isoformat(timespec="seconds")


def today() -> str:
    """Return the current UTC date, used as the default run id."""
    return datetime.now(timezone.utc).date().isoformat()


@dataclass(frozen=True)
class Folder:
    """A path or URI, resolved with the session's Hadoop configuration."""

    spark: SparkSession = field(repr=False, compare=False)
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def resolved(self) -> "Folder":
        """Return this folder as a fully qualified URI, independent of the working directory."""
        return Folder(
            self.spark, self._file_system.makeQualified(self._hadoop_path).toString()
        )

    @property
    def parent(self) -> "Folder":
        """The parent folder."""
        return Folder(self.spark, self.path.rstrip("/").rpartition("/")[0])

    def partition(self, column: str, value: object) -> "Folder":
        """Return the partition folder ``column=value``, escaped to prevent path traversal."""
        escaped = "".join(
            f"%{ord(c):02X}" if c in _ESCAPED_CHARS else c for c in str(value)
        )
        return self / f"{column}={escaped or _DEFAULT_PARTITION}"

    def partition_values(self, column: str) -> list[str]:
        """List the existing partition values for ``column`` in lexicographic order."""
        prefix = f"{column}="
        values = (
            name.removeprefix(prefix)
            for name in self.names()
            if name.startswith(prefix)
        )
        return sorted(
            "" if value == _DEFAULT_PARTITION else unquote(value) for value in values
        )

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def first_free(self) -> "Folder":
        """Return the first unused path among ``path``, ``path-2``, ``path-3``, etc."""
        suffixed = (
            Folder(self.spark, f"{self.path.rstrip('/')}-{n}") for n in count(2)
        )
        return next(folder for folder in chain([self], suffixed) if not folder.exists())

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def size_bytes(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def create(self) -> None:
        """Create the folder and any missing parents."""
        self._file_system.mkdirs(self._hadoop_path)

    def move_to(self, target: "Folder") -> None:
        """Rename this file or folder to ``target``, which must not already exist."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def write_table(
        self, df: DataFrame, *partition_by: str, row_group_bytes: int | None = None
    ) -> DataFrame:
        """Write a DataFrame to this folder as Parquet and return it read back from storage.

        Overwrites an existing table, but raises if the folder contains anything else.
        """
        unexpected = [
            name for name in self.names() if not _TABLE_ENTRY_PATTERN.match(name)
        ]
        if unexpected:
            raise TabforgeError(
                f"{self.path} holds {unexpected[0]}, which is not part of a table"
            )
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if row_group_bytes:
            writer = writer.option("parquet.block.size", row_group_bytes)
        writer.partitionBy(*partition_by).parquet(self.path)
        return self.read_table(df.schema, *partition_by)

    def read_table(
        self, schema: StructType | None = None, *partition_by: str
    ) -> DataFrame:
        """Read the Parquet table. Pass a schema to keep date-like partition values as strings."""
        if schema is None:
            return self.spark.read.parquet(self.path)
        df = self.spark.read.schema(schema).parquet(self.path)
        if not partition_by:
            return df
        str_cols = [
            name
            for name in partition_by
            if isinstance(schema[name].dataType, StringType)
        ]
        restored = with_columns(
            df, **{name: f"coalesce({quote(name)}, '')" for name in str_cols}
        )
        return project(restored, schema.names)

    def write_bytes(self, name: str, content: bytes, replace: bool = True) -> "Folder":
        """Write a small file atomically by renaming a temporary file, and return its path.

        If the file exists and ``replace`` is false, leave it unchanged and raise ``OSError``.
        """
        temp_file = self / f".{name}.{uuid.uuid4().hex}"
        stream = self._file_system.create(temp_file._hadoop_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        file = self / name
        if replace and file.exists():
            temp_file._replace(file)
        else:
            temp_file.move_to(file)
        return file

    def write_json(self, name: str, document: object, replace: bool = True) -> None:
        """Write ``<name>.json`` using :meth:`write_bytes`."""
        content = json.dumps(document, indent=2, ensure_ascii=False).encode()
        self.write_bytes(f"{name}.json", content, replace)

    def read_json(self, name: str) -> dict | None:
        """Read ``<name>.json``, or return None if it does not exist."""
        file = self / f"{name}.json"
        if not file.exists():
            return None
        stream = self._file_system.open(file._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def require_json(self, name: str) -> dict:
        """Read ``<name>.json``, or raise ``MissingInputError`` if it does not exist."""
        document = self.read_json(name)
        if document is None:
            raise MissingInputError(f"{self.path} has no {name}.json")
        return document

    def _replace(self, target: "Folder") -> None:
        """Atomically rename this file over ``target``, which only ``FileContext`` supports."""
        rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context_cls = self._java("org.apache.hadoop.fs.FileContext")
        context = context_cls.getFileContext(
            self._file_system.getUri(), self._file_system.getConf()
        )
        context.rename(self._hadoop_path, target._hadoop_path, options)

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class TempFolders:
    """Creates uniquely named folders and tracks them for later cleanup."""

    def __init__(self) -> None:
        self._made: dict[str, Folder] = {}

    def make(self, parent: Folder, prefix: str) -> str:
        """Create a uniquely named folder in ``parent`` and return its name."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._made[name] = parent / name
        self._made[name].create()
        return name

    def keep_only(self, names: Collection[str]) -> None:
        """Delete all folders created by this instance except those in ``names``."""
        for name in self._made.keys() - names:
            folder = self._made.pop(name)
            folder._file_system.delete(folder._hadoop_path, True)
