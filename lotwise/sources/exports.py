"""Decoding listing exports that landed as files (CSV, Excel workbooks, Parquet).

Input is a table of landed files, one row per file with its ``path`` and
``content`` bytes (what Spark's ``binaryFile`` source yields). A file cannot be
split, so each file is decoded whole inside one task by ``mapInPandas``; the
scan of the file table already bounds how many bytes one task holds. Each
decoder emits the file's listing rows plus one status row per file, so the
readers and the per-file audit share one pass.

Only the byte-level decoding runs in Python (the standard library's ``csv``,
``zipfile`` and XML parser, and pyarrow for Parquet); type conversion, filtering
and everything downstream are Spark expressions.
"""

from __future__ import annotations

import csv
import io
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions import listing as L

LISTING_FIELDS = L.RAW_COLUMNS
TEXT_FIELDS = [c for c in LISTING_FIELDS if c not in ("YOM", "Price")]
OUTPUT_COLUMNS = [*LISTING_FIELDS, "source_path"]
STATUS_OK = "ok"
STATUS_HEADER_ONLY = "header_only"
STATUS_UNREADABLE = "unreadable"

_DECODED_SCHEMA = (
    "Model STRING, Make STRING, YOM STRING, Color STRING, Used STRING, Transmission STRING, "
    "Mileage STRING, Price STRING, Location STRING, source_path STRING, "
    "file_status STRING, file_rows STRING"
)
_LONE_CR = re.compile(r"\r(?!\n)")
_WHOLE = re.compile(r"^[+-]?\d+$")


def _status_row(path: str, status: str, rows: int) -> dict:
    return {"source_path": path, "file_status": status, "file_rows": str(rows)}


def _frame(records: list[dict]) -> pd.DataFrame:
    cols = [*LISTING_FIELDS, "source_path", "file_status", "file_rows"]
    return pd.DataFrame.from_records(records, columns=cols).astype(object)


# -- CSV ---------------------------------------------------------------------

def csv_records(path: str, content: bytes) -> list[dict]:
    """Rows of one CSV export: header names the columns; empty fields are null."""
    text = bytes(content).decode("utf-8", errors="replace")
    if text.startswith("﻿"):
        text = text[1:]
    # Only LF and CRLF end a line; the parser would stop at a CR by itself, so another character stands for it.
    stand_in = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in text)
    text = _LONE_CR.sub(stand_in, text)
    csv.field_size_limit(max(csv.field_size_limit(), len(text) + 1))
    reader = ([f.replace(stand_in, "\r") for f in fields] for fields in csv.reader(io.StringIO(text, newline="\n")))
    header = next(reader, None)
    out = []
    if header is not None:
        positions = {name: i for i, name in reversed(list(enumerate(header)))}
        for fields in reader:
            if not fields:
                continue
            rec = {"source_path": path}
            for name in LISTING_FIELDS:
                i = positions.get(name)
                value = fields[i] if i is not None and i < len(fields) else None
                rec[name] = value if value != "" else None
            out.append(rec)
    status = STATUS_OK if out else STATUS_HEADER_ONLY
    out.append(_status_row(path, status, len(out)))
    return out


# -- Excel workbooks ------------------------------------------------------------

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}


def _column_index(ref: str) -> int:
    letters = "".join(ch for ch in ref if ch.isalpha())
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    first = workbook.find("m:sheets/m:sheet", _NS)
    rid = first.get(f"{{{_NS['r']}}}id")
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    raise KeyError(rid)


def _number_text(raw: str) -> str | None:
    """The shortest plain decimal text of a number cell; none if it holds no number."""
    try:
        value = float(raw) + 0.0  # no negative zero
    except ValueError:
        return None
    return format(Decimal(repr(value)), "f").removesuffix(".0")


def _whole_number(raw: str) -> str | None:
    if _WHOLE.match(raw.strip()):
        return raw.strip()
    try:
        value = float(raw)
    except ValueError:
        return None
    if value.is_integer():
        return str(int(value))
    return None


def workbook_records(path: str, content: bytes) -> list[dict]:
    """Rows of the first sheet of one .xlsx workbook; row 1 names the columns.

    A cell that is empty or refers to a text that the workbook lacks is null.
    """
    try:
        book = zipfile.ZipFile(io.BytesIO(bytes(content)))
        shared: dict[str, str] = {}
        if "xl/sharedStrings.xml" in book.namelist():
            sst = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
            shared = {str(i): _text_of(si) for i, si in enumerate(sst.findall("m:si", _NS))}
        sheet = ElementTree.fromstring(book.read(_first_sheet_path(book)))
    except Exception:
        return [_status_row(path, STATUS_UNREADABLE, 0)]
    rows = []
    for row in sheet.iterfind("m:sheetData/m:row", _NS):
        cells = {}
        for i, c in enumerate(row.findall("m:c", _NS)):
            ref = c.get("r")
            col = _column_index(ref) if ref else i
            kind = c.get("t", "n")
            if kind == "inlineStr":
                node = c.find("m:is", _NS)
                cells[col] = ("s", _text_of(node) if node is not None else "")
                continue
            v = c.find("m:v", _NS)
            if v is None or v.text is None:
                cells[col] = ("s", None)
            elif kind == "s":
                cells[col] = ("s", shared.get(v.text.strip()))
            elif kind in ("str", "e"):
                cells[col] = ("s", v.text)
            elif kind == "b":
                cells[col] = ("s", "TRUE" if v.text == "1" else "FALSE")
            else:
                cells[col] = ("n", v.text)
        rows.append(cells)
    if not rows:
        return [_status_row(path, STATUS_HEADER_ONLY, 0)]
    header = {}
    for col, (_, value) in sorted(rows[0].items()):
        header.setdefault(str(value), col)
    out = []
    for cells in rows[1:]:
        if not cells:
            continue
        rec = {"source_path": path}
        for name in LISTING_FIELDS:
            cell = cells.get(header.get(name))
            if cell is None:
                rec[name] = None
            elif name in ("YOM", "Price"):
                rec[name] = _whole_number(cell[1]) if cell[0] == "n" else None
            else:
                rec[name] = cell[1] if cell[0] == "s" else _number_text(cell[1])
        out.append(rec)
    out.append(_status_row(path, STATUS_OK if out else STATUS_HEADER_ONLY, len(out)))
    return out


# -- Parquet ------------------------------------------------------------------

def parquet_records(path: str, content: bytes) -> list[dict]:
    """Rows of one Parquet export, columns by name; fractional YOM values become null."""
    import pyarrow.parquet as pq

    try:
        table = pq.read_table(io.BytesIO(bytes(content)))
    except Exception:
        return [_status_row(path, STATUS_UNREADABLE, 0)]
    names = set(table.column_names)
    columns = {name: table.column(name).to_pylist() for name in LISTING_FIELDS if name in names}
    out = []
    for i in range(table.num_rows):
        row = {"source_path": path}
        for name in LISTING_FIELDS:
            value = columns[name][i] if name in columns else None
            if value is None or (isinstance(value, float) and value != value):
                row[name] = None
            elif name in ("YOM", "Price"):
                row[name] = _whole_number(repr(value) if isinstance(value, float) else str(value))
            else:
                row[name] = str(value)
        out.append(row)
    out.append(_status_row(path, STATUS_OK if out else STATUS_HEADER_ONLY, len(out)))
    return out


_DECODERS = {"csv": csv_records, "xlsx": workbook_records, "parquet": parquet_records}


def _decode_task(kind: str):
    decode = _DECODERS[kind]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                yield _frame(decode(path, content))
    return run


def file_format(path_col: str = "path"):
    ext = F.lower(F.regexp_extract(F.col(path_col), r"\.([^./]*)$", 1))
    return F.when(ext.isin("csv", "xlsx", "parquet"), ext).otherwise(F.lit("other"))


def _whole(name: str):
    return F.when(F.col(name).rlike(_WHOLE.pattern), F.col(name))


def decode_files(files: DataFrame, kind: str) -> DataFrame:
    """Listing rows and per-file status rows of every file of one format (csv, xlsx, parquet)."""
    chosen = files.where(file_format() == F.lit(kind)).select("path", "content")
    decoded = chosen.mapInPandas(_decode_task(kind), _DECODED_SCHEMA)
    return decoded.select(
        "Model", "Make",
        _whole("YOM").try_cast("int").alias("YOM"),
        "Color", "Used", "Transmission", "Mileage",
        _whole("Price").try_cast("bigint").alias("Price"),
        "Location", "source_path", "file_status", F.col("file_rows").cast("bigint").alias("file_rows"),
    )


def listing_rows(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("file_status").isNull()).select(*OUTPUT_COLUMNS)


def file_statuses(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("file_status").isNotNull()).select(
        F.col("source_path").alias("path"), "file_status", "file_rows"
    )


def decode_exports(files: DataFrame) -> DataFrame:
    """Listing rows and per-file status rows of every CSV, workbook and Parquet export; other files add nothing."""
    csv, xlsx, parquet = (decode_files(files, k) for k in ("csv", "xlsx", "parquet"))
    return csv.unionByName(xlsx).unionByName(parquet)


def read_exports(files: DataFrame) -> DataFrame:
    return listing_rows(decode_exports(files))
