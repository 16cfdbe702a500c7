"""Reading exported sales workbooks (.xlsx) straight into the raw line layout.

Workbooks arrive as one row each: path, modification time and content.  The
executors turn each into the rows of all its sheets: text cells exactly as
stored, numbers as the shortest decimal that names them, date cells as
``yyyy-MM-dd HH:mm:ss``.  A workbook cannot be split, so parallelism is across
workbooks; sheets are read as streams, and rows leave a task in small batches.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from itertools import islice
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schemas import BUSINESS_COLUMNS, RAW_LINES
from tillroll.session import ship_package
from tillroll.sources.workbooks import HEADER_RENAMES

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_NS = {"m": _MAIN[1:-1]}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
# What a format code holds besides its own letters: quoted text, colours, escaped and padding characters.
_FORMAT_TEXT = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_EPOCHS = {False: dt.datetime(1899, 12, 30), True: dt.datetime(1904, 1, 1)}
# Sheet rows handed to Spark at once.
BATCH_ROWS = 10_000


def _text(node: ET.Element) -> str:
    """A string item: plain, or in formatted runs (reading aids for its characters don't belong to it)."""
    return "".join(t.text or "" for t in [*node.iterfind("m:t", _NS), *node.iterfind("m:r/m:t", _NS)])


def _column_index(ref: str) -> int:
    n = 0
    for letter in re.match(r"[A-Z]+", ref).group(0):
        n = n * 26 + ord(letter) - 64
    return n - 1


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """The cell styles that show a number as a date or time."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    root = ET.fromstring(zf.read("xl/styles.xml"))
    dates = set(_DATE_FORMAT_IDS)
    for fmt in root.iterfind("m:numFmts/m:numFmt", _NS):
        shows_date = re.search(r"[dmyhs]", _FORMAT_TEXT.sub("", fmt.get("formatCode", "")), re.I)
        (dates.add if shows_date else dates.discard)(int(fmt.get("numFmtId")))
    return {i for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", _NS)) if int(xf.get("numFmtId", "0")) in dates}


def _date_text(value: str, epoch: dt.datetime) -> str:
    return (epoch + dt.timedelta(seconds=round(float(value) * 86400))).strftime("%Y-%m-%d %H:%M:%S")


def _number_text(value: str) -> str:
    text = format(Decimal(repr(float(value))), "f")
    text = text.rstrip("0").rstrip(".") if "." in text else text
    return "0" if text == "-0" else text


def _sheet_rows(part, cell_text) -> Iterator[tuple[int, dict[int, str]]]:
    """(row number, {column: text}) of a sheet's rows that have a non-empty cell."""
    number, rows = 0, None
    for event, node in ET.iterparse(part, events=("start", "end")):
        if node.tag == f"{_MAIN}sheetData":
            rows = node
        if event == "start" or node.tag != f"{_MAIN}row":
            continue
        number, column, cells = int(node.get("r", number + 1)), -1, {}
        for cell in node.iterfind("m:c", _NS):
            column = _column_index(cell.get("r")) if cell.get("r") else column + 1
            if text := cell_text(cell):
                cells[column] = text
        rows.clear()
        if cells:
            yield number, cells


def workbook_rows(content: bytes) -> Iterator[tuple[str, int, dict[str, str]]]:
    """(sheet name, row number, {header: text}) for every row with data of every sheet."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in zf.namelist():
        shared = [_text(si) for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).iterfind("m:si", _NS)]
    dates = _date_styles(zf)
    targets = {r.get("Id"): r.get("Target") for r in ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))}
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    settings = book.find("m:workbookPr", _NS)
    epoch = _EPOCHS[settings is not None and settings.get("date1904") in ("1", "true")]

    def cell_text(cell: ET.Element) -> str | None:
        kind, value = cell.get("t", "n"), cell.findtext("m:v", None, _NS)
        if kind == "inlineStr":
            inline = cell.find("m:is", _NS)
            return None if inline is None else _text(inline)
        if not value or kind not in ("s", "n"):
            return value
        if kind == "s":
            return shared[int(value)]
        return _date_text(value, epoch) if int(cell.get("s", "0")) in dates else _number_text(value)

    for sheet in book.iterfind("m:sheets/m:sheet", _NS):
        name, header = sheet.get("name"), None
        with zf.open(posixpath.join("/xl", targets[sheet.get(_REL)])[1:]) as part:
            for number, cells in _sheet_rows(part, cell_text):
                if header is None:
                    header = {i: t.strip() for i, t in cells.items()} if number == 1 else {}
                    header = {i: HEADER_RENAMES.get(t, t) for i, t in header.items()}
                    missing = [c for c in BUSINESS_COLUMNS if c not in header.values()]
                    if missing:
                        raise ValueError(f"sheet {name!r} lacks columns: {', '.join(missing)}")
                else:
                    yield name, number, {header[i]: text for i, text in cells.items() if i in header}


def workbook_lines(files: DataFrame) -> DataFrame:
    """Every sheet of every workbook as raw lines; ``files`` has path, modificationTime and content.

    Sheets without cells give no lines.  A workbook that can't be read, or whose
    sheet lacks a business column, stops the job with an error that names it.
    """
    spark = files.sparkSession
    ship_package(spark)
    names = RAW_LINES.fieldNames()

    def lines(path: str, loaded_at: pd.Timestamp, content: bytes) -> Iterator[tuple]:
        try:
            for sheet, number, cells in workbook_rows(content):
                yield *(cells.get(c) for c in BUSINESS_COLUMNS), path, sheet, number, loaded_at
        except Exception as error:
            raise ValueError(f"workbook {path!r} can't be read: {error}") from error

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for book in batch.itertuples(index=False):
                rows = lines(*book)
                while some := list(islice(rows, BATCH_ROWS)):
                    yield pd.DataFrame(some, columns=[*BUSINESS_COLUMNS, "source_file", "sheet_name", "row_num", "loaded_at"])[names]

    # Reading takes far longer than moving: spread the workbooks, however few bytes they have.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    books = files.select("path", F.col("modificationTime").cast("timestamp_ntz"), "content").repartition(tasks, "path")
    return books.mapInPandas(parse, RAW_LINES)


def read_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Every sheet of every workbook in ``folder`` as raw lines, named by file."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return workbook_lines(files.withColumn("path", F.element_at(F.split("path", "/"), -1)))
