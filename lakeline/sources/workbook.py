"""Workbook (.xlsx) ingest: the first sheet of every workbook, in parallel across tasks.

Input is any DataFrame with ``path`` and ``content`` (binary) columns, such as
``spark.read.format("binaryFile").load("/landing/hr/**/*.xlsx")`` or a table of uploaded files.
Each task parses its own workbooks with :mod:`lakeline.sources.xlsx` inside ``mapInPandas``, so no
file passes through the driver.  Row 1 is the header and is not output.

* With a schema, cells bind by position; a blank or absent cell is NULL, a date cell bound to
  STRING becomes ``yyyy-MM-dd HH:mm:ss``, a number bound to INT is truncated (1.5 gives 1), and
  text that is no number where one is needed, or a row wider than the schema, is an error.
* Without one, the columns are the cleaned headers (spaces and '%' removed) and every cell is
  text: stored number text, date cells as above.  The headers are compared first, so the output
  schema is known before the rows are read.

:class:`WorkbookDataSource` offers the same reader as ``spark.read.format("xlsx")``, for local paths
and object stores alike, with one input partition per workbook.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from decimal import Decimal, InvalidOperation

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from lakeline.operators.columns import clean_name
from lakeline.sources.xlsx import Cell, header_and_rows

# The employee workbook, bound by position.
EMPLOYEE_SCHEMA_DDL = (
    "EEID STRING, FullName STRING, JobTitle STRING, Department STRING, BusinessUnit STRING, "
    "Gender STRING, Ethnicity STRING, Age INT, HireDate STRING, AnnualSalary INT, Bonus FLOAT, "
    "Country STRING, City STRING, ExitDate STRING"
)

HEADER_SCHEMA = "path STRING, position INT, header STRING"


def _to_number(cell: Cell) -> Decimal:
    """The exact number in a cell; anything else is an error, 'nan' and infinity included."""
    try:
        number = Decimal(cell.text.strip()) if cell.kind in ("number", "text") else None
    except InvalidOperation:
        number = None
    if number is None or not number.is_finite() or number.adjusted() > 308:
        raise ValueError(f"{cell.text!r} is not a number")
    return number


def convert_cell(cell: Cell | None, dtype: T.DataType):
    """A cell's value for a Spark type; blank gives None, text that is no number is an error where
    one is needed."""
    if cell is None:
        return None
    if isinstance(dtype, T.StringType):
        return cell.text
    if not cell.text.strip():
        return None
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return int(cell.text == "1") if cell.kind == "bool" else int(_to_number(cell))
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return float(_to_number(cell))
    if isinstance(dtype, T.BooleanType):
        if cell.kind == "bool":
            return cell.text == "1"
        low = cell.text.strip().lower()
        return True if low == "true" else False if low == "false" else None
    if isinstance(dtype, T.TimestampType | T.TimestampNTZType):
        return cell.when if cell.kind == "date" else None
    if isinstance(dtype, T.DateType):
        return cell.when.date() if cell.kind == "date" and cell.when else None
    raise TypeError(f"workbook cells cannot bind to {dtype.simpleString()}")


def column_names(header: list[str]) -> list[str]:
    """Cleaned headers; a blank one is named by its position."""
    return [clean_name(h) or f"_c{i}" for i, h in enumerate(header)]


def rows_of_workbook(
    path: str, content: bytes, schema: T.StructType, check_header: bool = False
) -> Iterator[tuple]:
    """Data rows of one workbook bound by position to ``schema``.

    With ``check_header`` the workbook's cleaned headers must be the schema's names.
    """
    header, rows = header_and_rows(content)
    width = len(schema.fields)
    if check_header and column_names(header) != schema.names[: len(header)]:
        raise ValueError(f"{path}: headers {header} differ from the columns {schema.names}")
    for number, row in enumerate(rows, 1):
        if row and max(row) >= width:
            raise ValueError(f"{path}: a row has {max(row) + 1} cells, the schema {width}")
        values = []
        for i, field in enumerate(schema.fields):
            try:
                values.append(convert_cell(row.get(i), field.dataType))
            except ValueError as error:
                raise ValueError(f"{path}: data row {number}, column {i + 1} ({field.name}): {error}") from None
        yield tuple(values)


OUTPUT_CHUNK_ROWS = 10_000


def _parse_batches(schema: T.StructType):
    names = [f.name for f in schema.fields]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Input batches are capped in bytes by Spark; output is flushed in bounded chunks so a
        # task never holds more than one chunk of parsed rows.
        # Columns of Python objects keep long integers exact beside blanks.
        out: list[tuple] = []
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                for row in rows_of_workbook(path, bytes(content), schema):
                    out.append(row)
                    if len(out) >= OUTPUT_CHUNK_ROWS:
                        yield pd.DataFrame(out, columns=names, dtype=object)
                        out = []
        if out:
            yield pd.DataFrame(out, columns=names, dtype=object)

    return parse


def _headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path, content in zip(batch["path"], batch["content"]):
            header, _ = header_and_rows(bytes(content))
            out.extend((path, i + 1, h) for i, h in enumerate(header))
        yield pd.DataFrame.from_records(out, columns=["path", "position", "header"])


AUDIT_SCHEMA = "path STRING, header_cells INT, data_rows BIGINT, blank_cells BIGINT, header_only BOOLEAN"


def _audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path, content in zip(batch["path"], batch["content"]):
            header, rows = header_and_rows(bytes(content))
            width, n, blanks = len(header), 0, 0
            for row in rows:
                n += 1
                blanks += sum(1 for i in range(width) if i not in row)
            out.append((path, width, n, blanks, n == 0))
        yield pd.DataFrame.from_records(out, columns=["path", "header_cells", "data_rows", "blank_cells", "header_only"])


def workbook_audit(files: DataFrame) -> DataFrame:
    """One row per workbook: header width, data rows, blank cells within the header width, and
    whether the first sheet holds only a header."""
    return spread(files.select("path", "content")).mapInPandas(_audit, AUDIT_SCHEMA)


def spread(files: DataFrame) -> DataFrame:
    """Spread workbooks over the cluster's task slots when the input has too few partitions.

    Parsing costs far more than moving a file, so a shuffle that lets every core work pays off;
    inputs that already have enough partitions are left alone.
    """
    slots = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() >= slots:
        return files
    return files.repartition(slots, "path")


def workbook_headers(files: DataFrame) -> DataFrame:
    """``(path, position, header)`` for every header cell of every workbook's first sheet."""
    return spread(files.select("path", "content")).mapInPandas(_headers, HEADER_SCHEMA)


def _clean(header) -> "F.Column":
    return F.regexp_replace(header, "[ %]", "")


def check_header_clashes(headers: DataFrame) -> None:
    """Fail when two headers of one sheet clean to the same name; blank cells are no headers.

    One aggregate over the header cells; at most one offending sheet reaches the driver.
    """
    clash = (
        headers.groupBy("path", _clean(F.col("header")).alias("name"))
        .agg(F.count(F.lit(1)).alias("n"), F.collect_set("header").alias("headers"))
        .filter((F.col("n") > 1) & (F.col("name") != ""))
        .limit(1)
        .collect()
    )
    if clash:
        row = clash[0]
        raise ValueError(f"{row['path']}: headers {sorted(row['headers'])} clean to the same name")


def header_names(files: DataFrame, check: bool = True) -> DataFrame:
    """Distinct ``(position, header, clean_name)`` over all workbooks.

    With ``check`` (the default) two headers of one sheet that clean alike are an error.
    """
    headers = workbook_headers(files)
    if check:
        check_header_clashes(headers)
    pairs = headers.select("position", "header").distinct()
    return pairs.select("position", "header", _clean(F.col("header")).alias("clean_name"))


def untyped_schema(files: DataFrame) -> T.StructType:
    """All-STRING schema named by the cleaned headers.

    Every workbook must agree on the header at each position, and no two headers may clean to
    the same name.  One row per column reaches the driver, however many workbooks there are.
    """
    found = workbook_headers(files).groupBy("position").agg(
        F.min("header").alias("header"), F.max("header").alias("other")
    )
    by_position: dict[int, str] = {}
    for pos, header, other in found.collect():
        if header != other:
            raise ValueError(f"workbooks disagree on column {pos}: {header!r} vs {other!r}")
        by_position[pos] = header
    names, seen = [], {}
    for pos in sorted(by_position):
        name = clean_name(by_position[pos]) or f"_c{pos - 1}"
        if name.lower() in seen:
            raise ValueError(
                f"headers {seen[name.lower()]!r} and {by_position[pos]!r} both clean to {name!r}"
            )
        seen[name.lower()] = by_position[pos]
        names.append(name)
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def read_workbooks(files: DataFrame, schema: T.StructType | str | None = None) -> DataFrame:
    """Data rows of the first sheet of every workbook in ``files`` (union over workbooks)."""
    if schema is None:
        struct = untyped_schema(files)
    elif isinstance(schema, str):
        struct = T.StructType.fromDDL(schema)
    else:
        struct = schema
    return spread(files.select("path", "content")).mapInPandas(_parse_batches(struct), struct)


# --- spark.read.format("xlsx") -------------------------------------------------------------


OpenFileSystem = Callable[[str], tuple[fs.FileSystem, str]]


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that ``path`` names, and the path within it.

    Takes local paths and the URIs of S3, GCS, Azure, HDFS and ViewFS in the spelling that Spark
    uses for them.  Logins come from the environment of the driver and the executors.
    """
    scheme, colon, rest = path.partition("://")
    if colon:
        return fs.FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{rest}")
    return fs.LocalFileSystem(), path.removeprefix("file:")


_GLOB = re.compile(r"\*\*/|\*\*|\*|\?|\[!?[^]/]+\]|.", re.DOTALL)


def _matching(pattern: str) -> re.Pattern:
    """A glob as a regular expression; ``**`` spans folders."""
    known = {"**/": "(?:.*/)?", "**": ".*", "*": "[^/]*", "?": "[^/]"}

    def piece(token: str) -> str:
        if len(token) > 1 and token[0] == "[":
            return "[" + token[1:-1].replace("\\", "\\\\").replace("!", "^", token[1] == "!") + "]"
        return known.get(token) or re.escape(token)

    return re.compile("".join(map(piece, _GLOB.findall(pattern))), re.DOTALL)


def list_workbooks(store: fs.FileSystem, path: str) -> list[str]:
    """Workbooks at ``path``: one file, a folder with all its subfolders, or a glob.  Names that
    start with ``_`` or ``.`` are skipped."""
    path = path.rstrip("/") or "/"
    info = store.get_file_info(path)
    if info.type == fs.FileType.File:
        return [path]
    if info.type == fs.FileType.Directory:
        folder, wanted = path, _matching("**.xlsx")
    else:
        plain = re.split(r"[*?\[]", path, maxsplit=1)[0]
        folder, wanted = plain.rpartition("/")[0] or ("/" if path.startswith("/") else "."), _matching(path)
    found = store.get_file_info(fs.FileSelector(folder, allow_not_found=True, recursive=True))
    files = [f for f in found if f.type == fs.FileType.File and not f.base_name.startswith(("_", "."))]
    return sorted(f.path for f in files if wanted.fullmatch(f.path.removeprefix("./") if folder == "." else f.path))


class WorkbookPartition(InputPartition):
    def __init__(self, path: str):
        super().__init__(path)
        self.path = path


class WorkbookDataSource(DataSource):
    """``spark.read.format("xlsx").schema(ddl).option("path", p).load()``.

    ``path`` is a workbook, a folder (searched recursively) or a glob.  Without a schema the
    columns are the first workbook's cleaned headers, all STRING, and every other workbook's
    headers are checked against them when it is read.  The path may lie in any store that
    :func:`file_system` opens, or that the function given to :func:`register` does.
    """

    named_by_header = False
    open_file_system: OpenFileSystem = staticmethod(file_system)

    @classmethod
    def name(cls) -> str:
        return "xlsx"

    def _paths(self) -> list[str]:
        path = self.options.get("path")
        if not path:
            raise ValueError("the xlsx source needs a path option")
        return list_workbooks(*self.open_file_system(path))

    def _open(self) -> fs.FileSystem:
        return self.open_file_system(self.options["path"])[0]

    def schema(self) -> str:
        paths = self._paths()
        if not paths:
            raise ValueError(f"no workbooks under {self.options.get('path')!r}")
        header, _ = header_and_rows(_content(self._open(), paths[0]))
        names = column_names(header)
        self.named_by_header = True
        if len({n.lower() for n in names}) != len(names):
            raise ValueError("two headers clean to the same name")
        return ", ".join(f"`{n}` STRING" for n in names)

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return WorkbookReader(schema, self._paths(), self.named_by_header, self._open)


def _content(store: fs.FileSystem, path: str) -> bytes:
    with store.open_input_stream(path) as file:
        return file.read()


class WorkbookReader(DataSourceReader):
    def __init__(self, schema: T.StructType, paths: list[str], check_header: bool, open_store: Callable[[], fs.FileSystem]):
        self.schema = schema
        self.check_header = check_header
        self.paths = paths
        self.open_store = open_store

    def partitions(self) -> list[InputPartition]:
        return [WorkbookPartition(p) for p in self.paths]

    def read(self, partition: WorkbookPartition) -> Iterator[tuple]:
        content = _content(self.open_store(), partition.path)
        yield from rows_of_workbook(partition.path, content, self.schema, self.check_header)


def register(spark, open_file_system: OpenFileSystem = file_system) -> None:
    """Make ``format("xlsx")`` available in this session.

    ``open_file_system`` turns a path into an Arrow file system and the path within it, on the
    driver and on executors.  Give one for stores that need an own login or endpoint.
    """

    class Workbooks(WorkbookDataSource):
        pass

    Workbooks.open_file_system = staticmethod(open_file_system)
    spark.dataSource.register(Workbooks)


__all__ = [
    "EMPLOYEE_SCHEMA_DDL",
    "WorkbookDataSource",
    "header_names",
    "read_workbooks",
    "register",
    "untyped_schema",
    "workbook_audit",
    "workbook_headers",
]
