"""Strict readers for raw files.  All file contents are made up for the test."""

from __future__ import annotations

import io
import zipfile
from datetime import datetime

import pytest

from campaignlens.schemas import CAMPAIGNS
from campaignlens.sources.workbooks import read_workbooks

TEXTS = [None, "", " outer ", "a,b", 'say "x"', "l1\nl2\r\nl3\rl4", "back\\", '"', "\\\"", "é👩‍👧", "NA", "null", "\t", "#"]


def workbook(header, cells):
    """The smallest workbook: one sheet with a header row and one row of the given cells."""
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    link = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    names = "".join(f'<c t="inlineStr"><is><t>{h}</t></is></c>' for h in header)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as parts:
        parts.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{link}"><sheets><sheet name="Plan" '
                                          'sheetId="1" r:id="r1"/></sheets></workbook>')
        parts.writestr("xl/_rels/workbook.xml.rels",
                       '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                       '<Relationship Id="r1" Type="worksheet" Target="worksheets/plan.xml"/></Relationships>')
        parts.writestr("xl/worksheets/plan.xml", f'<worksheet xmlns="{main}"><sheetData><row>{names}</row><row>{cells}'
                                                 '</row></sheetData></worksheet>')
    return file.getvalue()


def test_workbooks_need_every_column(spark, tmp_path):
    cells = ('<c r="A2" t="inlineStr"><is><t>CMP-1</t></is></c><c r="B2" t="inlineStr"><is><t xml:space="preserve"> a_x000D_'
             '\nb</t></is></c><c r="C2" t="inlineStr"><is><t></t></is></c><c r="D2"><v>46023</v></c><c r="F2"><v>500</v></c>')
    (tmp_path / "plan.xlsx").write_bytes(workbook(CAMPAIGNS.fieldNames(), cells))
    found = read_workbooks(spark, str(tmp_path)).drop("source_file").collect()
    assert found == [("CMP-1", " a\r\nb", "", "2026-01-01", None, 500, None, None, None)]
    header = ["budgte" if name == "budget" else name for name in CAMPAIGNS.fieldNames()]
    (tmp_path / "misspelt.xlsx").write_bytes(workbook(header, cells))
    with pytest.raises(Exception, match="misspelt.xlsx: missing column budget"):
        read_workbooks(spark, str(tmp_path)).collect()
