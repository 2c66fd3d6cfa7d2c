import datetime as dt
import io
import zipfile

from lakeline.sources.xlsx import Workbook, column_index, header_and_rows, serial_to_datetime
from tests.xlsx_builder import MAIN, PKG, REL


def test_column_index():
    assert [column_index(r) for r in ["A1", "Z9", "AA10", "AZ3", "BA1"]] == [0, 25, 26, 51, 52]


def test_date_systems():
    assert serial_to_datetime(43831) == dt.datetime(2020, 1, 1)
    assert serial_to_datetime(43831.5) == dt.datetime(2020, 1, 1, 12)
    assert serial_to_datetime(42369, date1904=True) == dt.datetime(2020, 1, 1)


def _book(sheet_xml: str, shared: str = "", styles: str = "", pr: str = "") -> bytes:
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{REL}">{pr}<sheets>'
        '<sheet name="A" sheetId="1" r:id="rId7"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{PKG}"><Relationship Id="rId7" '
        f'Type="{REL}/worksheet" Target="/xl/worksheets/data.xml"/></Relationships>',
        "xl/worksheets/data.xml": f'<worksheet xmlns="{MAIN}"><sheetData>{sheet_xml}</sheetData></worksheet>',
    }
    if shared:
        parts["xl/sharedStrings.xml"] = f'<sst xmlns="{MAIN}">{shared}</sst>'
    if styles:
        parts["xl/styles.xml"] = f'<styleSheet xmlns="{MAIN}">{styles}</styleSheet>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for k, v in parts.items():
            z.writestr(k, v)
    return buf.getvalue()


def test_rich_text_custom_date_format_1904_and_absolute_part_path():
    shared = "<si><r><t>Full </t></r><r><t>Name</t></r><rPh><t>x</t></rPh></si><si><t>Bonus %</t></si>"
    styles = (
        '<numFmts count="1"><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/></numFmts>'
        '<cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="10"/></cellXfs>'
    )
    sheet = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c></row>'
        '<row r="2"><c r="A2" s="1"><v>0</v></c><c r="B2" t="b"><v>1</v></c><c r="C2" s="2"><v>0.25</v></c></row>'
    )
    content = _book(sheet, shared, styles, '<workbookPr date1904="1"/>')
    header, rows = header_and_rows(content)
    assert header == ["Full Name", "", "Bonus %"]
    (row,) = list(rows)
    assert row[0].kind == "date" and row[0].text == "1904-01-01 00:00:00"
    assert (row[1].kind, row[1].text) == ("bool", "1")
    assert (row[2].kind, row[2].text) == ("number", "0.25")
    assert Workbook(content).sheet_part == "xl/worksheets/data.xml"
