"""Spreadsheet workbooks (.xlsx) decoded into typed rows on the executors.

Workbook files are read with Spark's ``binaryFile`` source, which spreads
the files over tasks; ``mapInArrow`` then decodes each file where it was
read and emits Arrow batches of at most ``batch_rows`` rows, so no
workbook passes through the driver and no task holds more than one
decoded batch at a time.  An .xlsx file is a zip archive whose directory
sits at its end, so a single workbook cannot be split between tasks; a
sheet is at most 1,048,576 rows, which bounds what one task decodes.

As with the usual spreadsheet readers' defaults, only the first sheet is
read and its first row names the columns: names are lower-cased with
spaces made underscores, and a blank header cell at position ``i`` is
named ``unnamed_<i>``.  Blank rows between data rows become all-NULL
rows; blank rows after the last data row are dropped.  Cells are
converted to the declared type of their column: numbers in a timestamp
column are spreadsheet date serials (kept to the millisecond, the
spreadsheet's precision), fractions in a whole-number column are cut off,
and times of day in a text column become clock text.  Text is kept exactly
as typed, but for markers such as ``N/A``, which are NULL like empty cells.  Each row also gets ``source_file``, the workbook's file name.
"""

from __future__ import annotations

import datetime as dt
import io
import math
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
# Day zero of spreadsheet date serials (the 1900 date system).
SERIAL_EPOCH = dt.datetime(1899, 12, 30)
# Characters XML cannot hold are stored as _xHHHH_ escapes.
ESCAPED_CHAR = re.compile(r"_x([0-9A-Fa-f]{4})_")
# Text that stands for a missing value, as spreadsheet readers take it by default.
NULL_MARKERS = {"#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
                "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
# Built-in number formats that show a time of day.
CLOCK_FORMATS = {"18": "h:mm AM/PM", "19": "h:mm:ss AM/PM", "20": "h:mm", "21": "h:mm:ss"}
CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _q(tag: str) -> str:
    return f"{{{MAIN_NS}}}{tag}"


def _unescape(text: str) -> str:
    return ESCAPED_CHAR.sub(lambda m: chr(int(m.group(1), 16)), text) if "_x" in text else text


def _column_index(ref: str) -> int:
    letters = CELL_REF.match(ref).group(1)
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _first_sheet_path(archive: zipfile.ZipFile) -> str:
    book = ET.fromstring(archive.read("xl/workbook.xml"))
    first = book.find(f"{_q('sheets')}/{_q('sheet')}")
    rel_id = first.get(f"{{{REL_NS}}}id")
    rels = ET.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{{{PKG_REL_NS}}}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
    raise ValueError("workbook has no first sheet")


def _shared_strings(archive: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in archive.namelist():
        return []
    out = []
    with archive.open("xl/sharedStrings.xml") as fh:
        for _, elem in ET.iterparse(fh):
            if elem.tag == _q("si"):
                out.append(_unescape("".join(t.text or "" for t in elem.iter(_q("t")))))
                elem.clear()
    return out


def _clock_styles(archive: zipfile.ZipFile) -> dict[str, str]:
    """Cell styles that show a number as a time of day: 'am' for 12-hour clocks, 'h' for 24-hour ones."""
    if "xl/styles.xml" not in archive.namelist():
        return {}
    styles = ET.fromstring(archive.read("xl/styles.xml"))
    formats = CLOCK_FORMATS | {f.get("numFmtId"): f.get("formatCode", "") for f in styles.iter(_q("numFmt"))}
    out = {}
    for i, style in enumerate(styles.iterfind(f"{_q('cellXfs')}/{_q('xf')}")):
        shown = re.sub(r'"[^"]*"|\\.|\[[^]]*\]', "", formats.get(style.get("numFmtId"), "")).lower()
        if "h" in shown and not re.search("[dy]", shown):
            out[str(i)] = "am" if "am/pm" in shown else "h"
    return out


def _clock_text(number: float, kind: str) -> str:
    """'8:05:00 PM' or '20:05'; a 24-hour time with seconds is written the first way, which has them."""
    minutes, seconds = divmod(round(number % 1 * 86_400) % 86_400, 60)
    hour, minute = divmod(minutes, 60)
    if kind == "h" and not seconds:
        return f"{hour:02d}:{minute:02d}"
    return f"{(hour - 1) % 12 + 1}:{minute:02d}:{seconds:02d} {'PM' if hour >= 12 else 'AM'}"


def _cell_text(cell: ET.Element, shared: list[str], clocks: dict[str, str]) -> tuple[str, str] | None:
    """(kind, text) of a cell: kind 'n' for numbers, 'am' or 'h' for times of day, 'b' booleans, 's' text."""
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        node = cell.find(_q("is"))
        return ("s", _unescape("".join(t.text or "" for t in node.iter(_q("t"))))) if node is not None else None
    value = cell.find(_q("v"))
    if value is None or value.text is None:
        return None
    if kind == "s":
        return "s", shared[int(value.text)]
    if kind in ("str", "d"):
        return "s", _unescape(value.text)
    if kind == "e":
        return None
    return clocks.get(cell.get("s"), kind) if kind == "n" else kind, value.text


def sheet_rows(content: bytes) -> Iterator[dict[int, tuple[str, str]]]:
    """The first sheet's rows as {column index: (kind, text)}, row 1 first; gaps give {}."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    shared, clocks = _shared_strings(archive), _clock_styles(archive)
    expected = 1
    with archive.open(_first_sheet_path(archive)) as fh:
        for _, elem in ET.iterparse(fh):
            if elem.tag != _q("row"):
                continue
            number = int(elem.get("r", expected))
            while expected < number:
                yield {}
                expected += 1
            cells = {}
            for pos, cell in enumerate(elem.iter(_q("c"))):
                ref = cell.get("r")
                got = _cell_text(cell, shared, clocks)
                if got is not None:
                    cells[_column_index(ref) if ref else pos] = got
            yield cells
            expected = number + 1
            elem.clear()


def header_name(text: str | None, position: int) -> str:
    """A column name from a header cell: lower case, spaces as underscores."""
    if text is None or not text.strip():
        return f"unnamed_{position}"
    return text.strip().lower().replace(" ", "_")


def _convert(cell: tuple[str, str] | None, data_type):
    if cell is None:
        return None
    kind, text = cell
    if kind == "s" and text in NULL_MARKERS:
        return None
    if isinstance(data_type, StringType):
        if kind in ("am", "h"):
            return _clock_text(float(text), kind)
        if kind == "n":
            number = float(text)
            return str(int(number)) if number.is_integer() else repr(number)
        if kind == "b":
            return "TRUE" if text == "1" else "FALSE"
        return text
    if isinstance(data_type, TimestampNTZType):
        if kind in ("n", "am", "h"):
            return SERIAL_EPOCH + dt.timedelta(milliseconds=round(float(text) * 86_400_000))
        try:
            return dt.datetime.fromisoformat(text.strip())
        except ValueError:
            return None
    try:
        number = float(text)
    except ValueError:
        return None
    if isinstance(data_type, (LongType, IntegerType)):
        return int(number) if math.isfinite(number) else None
    if isinstance(data_type, DoubleType):
        return number
    return None


def _arrow_type(data_type):
    if isinstance(data_type, TimestampNTZType):
        return pa.timestamp("us")
    if isinstance(data_type, LongType):
        return pa.int64()
    if isinstance(data_type, IntegerType):
        return pa.int32()
    if isinstance(data_type, DoubleType):
        return pa.float64()
    return pa.large_string()


def output_schema(sheet_schema: StructType) -> StructType:
    """The declared sheet columns followed by ``source_file``."""
    fields = [f for f in sheet_schema.fields if f.name != "source_file"]
    return StructType(fields + [StructField("source_file", StringType(), True)])


def decode_workbook(content: bytes, source_file: str, schema: StructType,
                    batch_rows: int = 8192) -> Iterator[pa.RecordBatch]:
    """Arrow batches of one workbook's data rows, typed by ``schema``."""
    fields = schema.fields
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in fields])
    rows = sheet_rows(content)
    header = next(rows, {})
    width = max(header) + 1 if header else 0
    names = {}
    for pos in range(width):
        cell = header.get(pos)
        names[header_name(cell[1] if cell else None, pos)] = pos
    wanted = [(names.get(f.name), f.dataType) for f in fields[:-1]]
    columns: list[list] = [[] for _ in fields]

    def flush():
        batch = pa.RecordBatch.from_arrays(
            [pa.array(col, type=arrow_schema.field(i).type) for i, col in enumerate(columns)],
            schema=arrow_schema)
        for col in columns:
            col.clear()
        return batch

    blank_run = 0
    for cells in rows:
        if not cells:
            blank_run += 1
            continue
        for _ in range(blank_run):
            for col in columns[:-1]:
                col.append(None)
            columns[-1].append(source_file)
        blank_run = 0
        if max(cells) >= width:
            for pos in range(width, max(cells) + 1):
                names.setdefault(header_name(None, pos), pos)
            width = max(cells) + 1
            wanted = [(names.get(f.name), f.dataType) for f in fields[:-1]]
        for i, (pos, data_type) in enumerate(wanted):
            columns[i].append(None if pos is None else _convert(cells.get(pos), data_type))
        columns[-1].append(source_file)
        if len(columns[-1]) >= batch_rows:
            yield flush()
    if columns[-1]:
        yield flush()


def decode_workbooks(files: DataFrame, sheet_schema: StructType, batch_rows: int = 8192) -> DataFrame:
    """Rows of ``sheet_schema`` from workbooks held as (path, content); other columns are not read."""
    schema = output_schema(sheet_schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content")
            for i, file_path in enumerate(paths):
                name = posixpath.basename(file_path)
                yield from decode_workbook(contents[i].as_py(), name, schema, batch_rows)

    return files.select("path", "content").mapInArrow(decode, schema)


def read_workbooks(spark: SparkSession, path: str, sheet_schema: StructType,
                   batch_rows: int = 8192, recursive: bool = True) -> DataFrame:
    """Decode every ``.xlsx`` workbook under ``path`` into rows of ``sheet_schema``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", str(recursive).lower()).load(path))
    return decode_workbooks(files, sheet_schema, batch_rows)
