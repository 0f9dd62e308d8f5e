"""The workbook decoder on small workbooks built in the test."""

from __future__ import annotations

import io
import zipfile

from salesflow.sources.workbook import decode_workbook, read_workbooks

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _workbook(sheet_rows: str, shared: list[str], styles: str | None = None) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{_MAIN}" xmlns:r="{_REL}"><sheets>'
            '<sheet name="Data" sheetId="1" r:id="rId7"/></sheets></workbook>',
        )
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="{_PKG}"><Relationship Id="rId7" Type="worksheet" '
            'Target="worksheets/data.xml"/></Relationships>',
        )
        zf.writestr("xl/worksheets/data.xml", f'<worksheet xmlns="{_MAIN}"><sheetData>{sheet_rows}</sheetData></worksheet>')
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{_MAIN}">{sst}</sst>')
        if styles:
            zf.writestr("xl/styles.xml", styles)
    return buf.getvalue()


STYLES = (
    f'<styleSheet xmlns="{_MAIN}"><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>'
)


def test_decodes_shared_inline_numbers_dates_and_gaps():
    rows = (
        '<row r="1"><c r="A1" t="inlineStr"><is><t>Weekly sales</t></is></c></row>'
        '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="B2" s="1"><v>42009</v></c></row>'
        '<row r="3"><c r="A3" t="s"><v>1</v></c><c r="C3"><v>12.5</v></c><c r="D3"><v>3</v></c></row>'
    )
    lines, numbers = decode_workbook(_workbook(rows, ["Measure", "Revenue"], STYLES))
    assert numbers == [0, 1, 2]
    assert lines[0] == ["Weekly sales"]
    assert lines[1] == ["Measure", "2015-01-05 00:00:00"]
    assert lines[2] == ["Revenue", None, "12.5", "3"]


def test_reads_a_folder_of_workbooks(spark, tmp_path):
    for i in range(3):
        rows = f'<row r="1"><c r="A1" t="s"><v>0</v></c></row><row r="4"><c r="B4"><v>{i}</v></c></row>'
        (tmp_path / f"book{i}.xlsx").write_bytes(_workbook(rows, [f"title {i}"]))
    (tmp_path / "notes.txt").write_text("not a workbook")
    got = sorted((r.path.rsplit("/", 1)[-1], r.line_no, tuple(r.cells)) for r in read_workbooks(spark, str(tmp_path)).collect())
    assert got == [
        ("book0.xlsx", 0, ("title 0",)), ("book0.xlsx", 3, (None, "0")),
        ("book1.xlsx", 0, ("title 1",)), ("book1.xlsx", 3, (None, "1")),
        ("book2.xlsx", 0, ("title 2",)), ("book2.xlsx", 3, (None, "2")),
    ]
