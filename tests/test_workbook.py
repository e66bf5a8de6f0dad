"""The workbook decoder on a hand-built .xlsx covering the cell kinds a sheet can hold."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from delaylens.sources.workbook import decode_workbook, output_schema, read_workbooks

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RNS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PNS = "http://schemas.openxmlformats.org/package/2006/relationships"


def _xlsx(sheet_data: str, shared: list[str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml",
                   f'<workbook xmlns="{NS}" xmlns:r="{RNS}"><sheets>'
                   f'<sheet name="First" sheetId="1" r:id="rId7"/><sheet name="Second" sheetId="2" r:id="rId8"/>'
                   f'</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="{PNS}">'
                   f'<Relationship Id="rId8" Target="worksheets/other.xml"/>'
                   f'<Relationship Id="rId7" Target="worksheets/data.xml"/></Relationships>')
        items = "".join(f"<si>{s}</si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{NS}">{items}</sst>')
        z.writestr("xl/worksheets/data.xml", f'<worksheet xmlns="{NS}"><sheetData>{sheet_data}</sheetData></worksheet>')
        z.writestr("xl/worksheets/other.xml", f'<worksheet xmlns="{NS}"><sheetData/></worksheet>')
    return buf.getvalue()


SHARED = ["<t>Date</t>", "<t>Min Delay</t>", "<r><t>KING </t></r><r><t>ST</t></r>", "<t>Route</t>",
          "<t>A_x0009_B</t>"]
# header: Date | Min Delay | (blank) | Route ; rows exercise every cell kind
SHEET = (
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="D1" t="s"><v>3</v></c></row>'
    '<row r="2"><c r="A2"><v>44927.5</v></c><c r="B2"><v>12</v></c><c r="C2" t="s"><v>2</v></c>'
    '<c r="D2" t="inlineStr"><is><t> 52</t></is></c></row>'
    '<row r="4"><c r="B4" t="e"><v>#N/A</v></c><c r="C4" t="b"><v>1</v></c><c r="D4"><v>35</v></c></row>'
    '<row r="5"><c r="A5" t="str"><v>2023-02-01T08:30:00</v></c><c r="C5" t="s"><v>4</v></c>'
    '<c r="D5" t="inlineStr"><is><t></t></is></c><c r="E5"><v>7.5</v></c></row>'
    '<row r="9"/>'
)

SCHEMA = StructType([StructField("date", TimestampNTZType()), StructField("min_delay", LongType()),
                     StructField("unnamed_2", StringType()), StructField("route", StringType()),
                     StructField("unnamed_4", StringType()), StructField("missing", StringType())])


def _rows(content: bytes) -> list[tuple]:
    out = []
    for batch in decode_workbook(content, "book.xlsx", output_schema(SCHEMA), batch_rows=2):
        out += [tuple(r.values()) for r in batch.to_pylist()]
    return out


def test_cells_headers_gaps_and_types():
    rows = _rows(_xlsx(SHEET, SHARED))
    assert rows == [
        (dt.datetime(2023, 1, 1, 12, 0), 12, "KING ST", " 52", None, None, "book.xlsx"),
        (None, None, None, None, None, None, "book.xlsx"),
        (None, None, "TRUE", "35", None, None, "book.xlsx"),
        (dt.datetime(2023, 2, 1, 8, 30), None, "A\tB", "", "7.5", None, "book.xlsx"),
    ]


def test_read_workbooks_on_executors(spark, scratch):
    content = _xlsx(SHEET, SHARED)
    for i in range(3):
        with open(f"{scratch}/book{i}.xlsx", "wb") as fh:
            fh.write(content)
    with open(f"{scratch}/notes.txt", "w") as fh:
        fh.write("not a workbook")
    df = read_workbooks(spark, scratch, SCHEMA)
    assert df.columns == [f.name for f in SCHEMA.fields] + ["source_file"]
    assert df.count() == 12
    assert sorted(r[0] for r in df.select("source_file").distinct().collect()) == [
        "book0.xlsx", "book1.xlsx", "book2.xlsx"]


def test_times_fractions_and_missing_value_markers():
    styles = (f'<styleSheet xmlns="{NS}"><numFmts><numFmt numFmtId="164" formatCode="h:mm:ss\\ AM/PM"/>'
              '<numFmt numFmtId="165" formatCode="d/m/yy h:mm"/></numFmts><cellXfs><xf numFmtId="0"/>'
              '<xf numFmtId="20"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>')
    sheet = ('<row r="1"><c t="inlineStr"><is><t>Route</t></is></c><c t="inlineStr"><is><t>Min Delay</t></is></c></row>'
             '<row r="2"><c s="1"><v>0.0826388888888889</v></c><c><v>7.5</v></c></row>'
             '<row r="3"><c s="2"><v>0.5</v></c><c t="inlineStr"><is><t>nan</t></is></c></row>'
             '<row r="4"><c s="3"><v>0.5</v></c><c><v>-7.5</v></c></row>'
             '<row r="5"><c t="inlineStr"><is><t>N/A</t></is></c><c t="inlineStr"><is><t>inf</t></is></c></row>'
             '<row r="6"><c t="inlineStr"><is><t>-</t></is></c></row>')
    buf = io.BytesIO(_xlsx(sheet, SHARED))
    with zipfile.ZipFile(buf, "a") as z:
        z.writestr("xl/styles.xml", styles)
    assert [(r[3], r[1]) for r in _rows(buf.getvalue())] == [
        ("01:59", 7), ("12:00:00 PM", None), ("0.5", -7), (None, None), ("-", None)]
