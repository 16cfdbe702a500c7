"""Reading workbooks: every sheet, shared and inline strings, skipped cells, serial dates."""

import os
import tempfile
import zipfile

import pytest

from tillroll.plans.jobs import ingest_exported_workbooks
from tillroll.sources.xlsx import read_workbooks

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _cell(ref, value, kind=None, style=None):
    attrs = f' r="{ref}"' + (f' t="{kind}"' if kind else "") + (f' s="{style}"' if style else "")
    if kind == "inlineStr":
        return f"<c{attrs}><is><t>{value}</t></is></c>"
    return f"<c{attrs}><v>{value}</v></c>"


def _sheet(rows):
    body = "".join(f'<row r="{n}">{"".join(cells)}</row>' for n, cells in rows)
    return f"<worksheet {NS}><sheetData>{body}</sheetData></worksheet>"


def _workbook(path, sheets, shared):
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f"<workbook {NS} {RNS}><sheets>" + "".join(
            f'<sheet name="{name}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (name, _) in enumerate(sheets)
        ) + "</sheets></workbook>")
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">' + "".join(
                        f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{i + 1}.xml"/>'
                        for i in range(len(sheets))) + "</Relationships>")
        zf.writestr("xl/sharedStrings.xml", f"<sst {NS}>" + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        zf.writestr("xl/styles.xml", f'<styleSheet {NS}><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="22"/>'
                                      "</cellXfs></styleSheet>")
        for i, (_, xml) in enumerate(sheets):
            zf.writestr(f"xl/worksheets/sheet{i + 1}.xml", xml)


def test_reads_every_sheet_with_normalised_headers(spark):
    # Made-up sales rows for the test.
    shared = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "CustomerID", "Country",
              "PINK NOTEBOOK", "United Kingdom", " Customer_ID ", "UnitPrice"]
    header = [_cell(f"{c}1", i, "s") for i, c in enumerate("ABCDEFGH")]
    current = _sheet([
        (1, header),
        (2, [_cell("A2", "100", "inlineStr"), _cell("B2", "20101", "inlineStr"), _cell("C2", 8, "s"),
             _cell("D2", "6"), _cell("E2", "44564.5", style="1"), _cell("F2", "2.55"),
             _cell("G2", "12001", "inlineStr"), _cell("H2", 9, "s")]),
        (3, [_cell("A3", "C101", "inlineStr"), _cell("D3", "-1"), _cell("H3", 9, "s")]),
    ])
    legacy_header = [_cell("A1", 0, "s"), _cell("B1", 1, "s"), _cell("C1", 2, "s"), _cell("D1", 3, "s"),
                     _cell("E1", 4, "s"), _cell("F1", 11, "s"), _cell("G1", 10, "s"), _cell("H1", 7, "s")]
    legacy = _sheet([(1, legacy_header), (2, [_cell("A2", "99", "inlineStr"), _cell("F2", "1.25")])])
    folder = tempfile.mkdtemp(prefix="books-")
    _workbook(os.path.join(folder, "sales_2022_01.xlsx"), [("Year 2022", current), ("Archive", legacy)], shared)
    rows = sorted(read_workbooks(spark, folder).collect(), key=lambda r: (r.sheet_name, r.row_num))
    assert [(r.sheet_name, r.row_num) for r in rows] == [("Archive", 2), ("Year 2022", 2), ("Year 2022", 3)]
    first = rows[1]
    assert (first.Invoice, first.Description, first.Quantity, first.Price) == ("100", "PINK NOTEBOOK", "6", "2.55")
    assert first.InvoiceDate == "2022-01-03 12:00:00"
    assert rows[2].StockCode is None and rows[2].Country == "United Kingdom"
    assert rows[0].Price == "1.25" and rows[0].source_file == "sales_2022_01.xlsx"


def test_missing_columns_name_the_workbook(spark):
    folder = tempfile.mkdtemp(prefix="books-")
    _workbook(os.path.join(folder, "broken.xlsx"),
              [("Sheet1", _sheet([(1, [_cell("A1", "Invoice", "inlineStr")])]))], [])
    with pytest.raises(Exception, match="broken.xlsx"):
        read_workbooks(spark, folder).collect()


def test_numbers_are_plain_and_empty_rows_left_out(spark):
    header = [_cell(f"{c}1", name, "inlineStr") for c, name in zip(
        "ABCDEFGH", ["Country", " Invoice ", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "Customer ID"])]
    sheet = _sheet([
        (1, header),
        (2, [_cell("B2", "489434.0"), _cell("D2", " padded ", "inlineStr"), _cell("E2", "1E+17"),
             _cell("F2", "44564.999994", style="1"), _cell("G2", "2.5499999999999998"), _cell("H2", "", "inlineStr")]),
        (3, ['<c r="A3" s="1"/>', _cell("B3", "", "inlineStr")]),
        (7, [_cell("E7", "-0.00001")]),
    ])
    folder = tempfile.mkdtemp(prefix="books-")
    _workbook(os.path.join(folder, "a.xlsx"), [("Lines", sheet), ("Empty", _sheet([]))], [])
    first, last = sorted(read_workbooks(spark, folder).collect(), key=lambda r: r.row_num)
    assert first[:8] == ("489434", None, " padded ", "100000000000000000", "2022-01-03 23:59:59", "2.55", None, None)
    assert (last.row_num, last.Quantity) == (7, "-0.00001")


def test_exported_workbooks_are_written_as_one_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    lines = ingest_exported_workbooks(spark, folder)
    files = spark.read.parquet(os.path.join(folder, "workbook_files.parquet"))
    assert lines.inputFiles()
    assert lines.select("source_file", "loaded_at").distinct().count() == files.count()
    assert lines.select("source_file", "sheet_name", "row_num").distinct().count() == lines.count()
    assert lines.filter("InvoiceDate rlike '^[0-9.]+$' or trim(Invoice) = 'Invoice'").count() == 0
