"""Reading a folder of spreadsheet workbooks (``.xlsx``) as one table.

An ``.xlsx`` file is a zip archive of XML parts.  The files are listed and
loaded with Spark's ``binaryFile`` source and decoded on the executors with
``mapInPandas`` (standard-library ``zipfile`` and XML parsing per file), so
the work spreads across files and nothing but the decoded rows leaves the
tasks.  From each workbook the first sheet is read; its first row names the
columns, and a sheet without one of them fails the read.  Shared strings, inline
strings, booleans, numbers and blank cells are handled; a number in a date column is a serial day count from
1899-12-30 and becomes ``YYYY-MM-DD`` text, like a date typed as text.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import sys
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from campaignlens.schemas import CAMPAIGNS

# The functions run on executors inside mapInPandas; shipping this module's
# code with them means executors need no copy of the package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_EPOCH = dt.date(1899, 12, 30)
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")
_CHARACTER = re.compile("_x([0-9A-Fa-f]{4})_")


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    """Text of a string cell; characters that XML cannot carry are written as ``_x000D_``."""
    text = "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))
    return _CHARACTER.sub(lambda code: chr(int(code[1], 16)), text)


def first_sheet_rows(content: bytes) -> list[list[object]]:
    """Cell values of the first sheet of one workbook, row by row."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        book = ET.fromstring(z.read("xl/workbook.xml"))
        sheet = book.find("m:sheets/m:sheet", _NS)
        rel_id = sheet.get(f"{{{_NS['r']}}}id")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("p:Relationship", _NS) if r.get("Id") == rel_id)
        target = target.lstrip("/")
        part = target if target.startswith("xl/") else f"xl/{target}"
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS)]
        rows = []
        for row in ET.fromstring(z.read(part)).findall("m:sheetData/m:row", _NS):
            values: dict[int, object] = {}
            for i, c in enumerate(row.findall("m:c", _NS)):
                ref, kind = c.get("r"), c.get("t", "n")
                col = _column_index(ref) if ref else i
                v = c.find("m:v", _NS)
                if kind == "inlineStr":
                    values[col] = _text(c.find("m:is", _NS))
                elif v is None or v.text is None:
                    values[col] = None
                elif kind == "s":
                    values[col] = shared[int(v.text)]
                elif kind == "b":
                    values[col] = v.text == "1"
                elif kind in ("str", "e"):
                    values[col] = v.text
                else:
                    values[col] = float(v.text)
            width = max(values) + 1 if values else 0
            rows.append([values.get(k) for k in range(width)])
        return rows


def _typed(value: object, field: T.StructField, date_columns: Sequence[str]):
    if value is None:
        return None
    t = field.dataType
    if isinstance(t, T.StringType):
        if isinstance(value, float) and field.name in date_columns:
            return (_EPOCH + dt.timedelta(days=int(value))).isoformat()
        if isinstance(value, float) and value.is_integer():
            return str(int(value))
        return str(value)
    if isinstance(t, (T.LongType, T.IntegerType)):
        return int(float(value))
    if isinstance(t, T.DoubleType):
        return float(value)
    if isinstance(t, T.BooleanType):
        return bool(value) if not isinstance(value, str) else value.strip().lower() == "true"
    return value


def _decode(schema: T.StructType, date_columns: Sequence[str], source_column: str):
    names = schema.fieldNames()

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path, content in zip(batch["path"], batch["content"]):
                rows = first_sheet_rows(bytes(content))
                header = [str(h).strip() if h is not None else "" for h in rows[0]] if rows else []
                absent = [n for n in names if n not in header]
                if absent:
                    raise ValueError(f"workbook {path}: missing column {', '.join(absent)}")
                where = {n: header.index(n) for n in names}
                for r in rows[1:]:
                    if not any(v is not None for v in r):
                        continue
                    rec = {f.name: _typed(r[where[f.name]] if where[f.name] < len(r) else None, f, date_columns)
                           for f in schema.fields}
                    rec[source_column] = path
                    out.append(rec)
            yield pd.DataFrame(out, columns=names + [source_column])
    return decode


def read_workbooks(spark: SparkSession, folder: str, schema: T.StructType = CAMPAIGNS,
                   date_columns: Sequence[str] = ("start_date", "end_date"),
                   source_column: str = "source_file") -> DataFrame:
    """All ``*.xlsx`` files under ``folder`` (first sheet each) as one table."""
    files = (spark.read.format("binaryFile")
             .option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true")
             .load(folder).select("path", "content"))
    out_schema = T.StructType(schema.fields + [T.StructField(source_column, T.StringType(), True)])
    return files.mapInPandas(_decode(schema, date_columns, source_column), schema=out_schema)
