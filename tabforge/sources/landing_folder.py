"""Read a landing folder as one raw table per CSV or Parquet entry."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from tabforge.errors import MissingInputError, ValidationError
from tabforge.execution import map_in_parallel
from tabforge.frames import (
    ROW_ID,
    SOURCE,
    with_columns,
    project,
    union_by_name,
    summarize,
)
from tabforge.functions.sql import literal
from tabforge.operators.lookup import Lookup
from tabforge.operators.ordering import add_running_totals
from tabforge.sources.csv_files import infer_numbers, read_csv
from tabforge.sources.large_files import read_pieces
from tabforge.sources.storage import Folder

# Files up to this size are loaded as a single binary value, which must fit in task memory.
MAX_CELL_BYTES = 256 * 1024 * 1024

_GLOB_ESCAPES = str.maketrans({char: "\\" + char for char in "\\*?[]{}"})


def read_landing_folder(
    folder: Folder, include: Collection[str] = (), multi_line: bool | None = None
) -> dict[str, DataFrame]:
    """Read each ``.csv`` and ``.parquet`` entry, or those in ``include``, as a separate source.

    An entry may be a folder of part files. Row ids are consecutive from 1, ordered by entry name
    and then by file position, regardless of how Spark splits the input.
    """
    names = _list_entries(folder, include)
    scans = map_in_parallel(
        folder.spark, lambda name: _scan_entry(folder, name, multi_line), names
    )
    split_stats = union_by_name(
        summarize(scan, ["_split"], n="count(*)", first="min(_place)") for scan in scans
    )
    totals = add_running_totals(
        with_columns(split_stats, whole="0"), ["whole"], "_split", ["n"]
    )
    offsets = Lookup.of(
        project(totals, ["_split"], _offset="n_through - n - first + 1")
    )

    def add_row_ids(scan: DataFrame) -> DataFrame:
        joined = offsets.attach(scan, ["_split"], spread_by=["_place"])
        return with_columns(joined, **{ROW_ID: "_place + _offset"}).drop(
            "_split", "_place", "_offset"
        )

    return {name: add_row_ids(scan) for name, scan in zip(names, scans)}


def read_landing_bytes(folder: Folder, include: Collection[str] = ()) -> DataFrame:
    """Read landing files as binary, with file_name (the entry), path, size_bytes and file_bytes.

    Files above ``MAX_CELL_BYTES`` have metadata only; read them with :func:`read_landing_chunks`.
    """

    def read_entry_files(name: str) -> DataFrame:
        files = folder.spark.read.format("binaryFile").load(_escaped_path(folder, name))
        files = with_columns(files, path="_metadata.file_path")
        small_df, large_df = (
            files.filter(f"length {op} {MAX_CELL_BYTES}") for op in ("<=", ">")
        )
        return project(
            union_by_name([small_df, large_df.drop("content")]),
            ["path"],
            file_name=literal(name),
            arrived_at="modificationTime",
            size_bytes="length",
            file_bytes="content",
        )

    return union_by_name(map(read_entry_files, _list_entries(folder, include)))


def read_landing_chunks(
    folder: Folder, include: Collection[str] = ()
) -> DataFrame | None:
    """Read files above ``MAX_CELL_BYTES`` in chunks. Return None if no entry is that large."""
    large = [
        n
        for n in _list_entries(folder, include)
        if (folder / n).size_bytes() > MAX_CELL_BYTES
    ]
    if not large:
        return None
    return union_by_name(
        read_pieces(folder.spark, _escaped_path(folder, name), MAX_CELL_BYTES)
        for name in large
    )


def _list_entries(folder: Folder, include: Collection[str]) -> list[str]:
    names = [
        name
        for name in folder.names()
        if name.lower().endswith((".csv", ".parquet"))
        and not name.startswith((".", "_"))
    ]
    names = [name for name in names if name in include or not include]
    if not names:
        raise MissingInputError(
            f"{folder.path} holds no CSV or Parquet file to read", "no_files"
        )
    return names


def _escaped_path(folder: Folder, name: str) -> str:
    return (folder / name.translate(_GLOB_ESCAPES)).path


def _scan_entry(folder: Folder, name: str, multi_line: bool | None) -> DataFrame:
    """Read an entry, tagging each row with its file split and an id that increases within it."""
    path = _escaped_path(folder, name)
    if name.lower().endswith(".csv"):
        df = infer_numbers(read_csv(folder.spark, path, multi_line=multi_line))
    else:
        df = folder.spark.read.parquet(path)
    reserved = [column for column in df.columns if column.lower() in (ROW_ID, SOURCE)]
    if reserved:
        raise ValidationError(
            f"{name} uses reserved column names: {', '.join(reserved)}"
        )
    return project(
        df,
        df.columns,
        **{SOURCE: literal(name)},
        _split="struct(_metadata.file_path, _metadata.file_block_start)",
        _place="monotonically_increasing_id()",
    )
