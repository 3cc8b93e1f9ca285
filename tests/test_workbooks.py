"""Decoding workbook files into the cell table: a round trip and the odd cell kinds."""

import io
import os
import tempfile
import zipfile

from ledgerloom.sources.workbooks import decode_files, decode_folder, workbook_listing
from tests.xlsx import write_xlsx


def test_round_trip_and_cell_kinds(spark):
    folder = tempfile.mkdtemp(prefix="books-")
    os.makedirs(f"{folder}/sub")
    setup = [(1, 3, "Task 07 Mod 2: Site study"), (7, 2, 1), (7, 3, "Field work"),
             (8, 2, 2.5), (9, 3, "Olé & <co> 'x'")]
    rates = [(4, 2, "Company: Acme"), (10, 3, 150.12345)]
    # Made-up formula, error and boolean cells written as raw sheet XML.
    extra = {"Rates": '<row r="11"><c r="A11" t="str"><f>A1</f><v>from formula</v></c>'
                      '<c r="B11" t="e"><v>#N/A</v></c><c r="C11" t="b"><v>1</v></c>'
                      '<c r="D11" t="inlineStr"><is><t>inline</t></is></c></row>'}
    write_xlsx(f"{folder}/a.xlsm", {"Task Order Setup": setup})
    write_xlsx(f"{folder}/sub/b.xlsx", {"Rates": rates}, extra)
    with open(f"{folder}/notes.pdf", "wb") as fh:
        fh.write(b"%PDF-1.4 not a workbook")
    with open(f"{folder}/~$lock.xlsm", "wb") as fh:
        fh.write(b"not a zip")
    cells = decode_folder(spark, folder).cells
    got = sorted((os.path.basename(r.workbook_id), r.sheet, r.row_no, r.col_no, r.text, r.num)
                 for r in cells.collect())
    assert got == sorted([
        ("a.xlsm", "Task Order Setup", 1, 3, "Task 07 Mod 2: Site study", None),
        ("a.xlsm", "Task Order Setup", 7, 2, "1", 1.0),
        ("a.xlsm", "Task Order Setup", 7, 3, "Field work", None),
        ("a.xlsm", "Task Order Setup", 8, 2, "2.5", 2.5),
        ("a.xlsm", "Task Order Setup", 9, 3, "Olé & <co> 'x'", None),
        ("b.xlsx", "Rates", 4, 2, "Company: Acme", None),
        ("b.xlsx", "Rates", 10, 3, "150.12345", 150.12345),
        ("b.xlsx", "Rates", 11, 1, "from formula", None),
        ("b.xlsx", "Rates", 11, 3, "TRUE", None),
        ("b.xlsx", "Rates", 11, 4, "inline", None),
    ])
    listing = {os.path.basename(r.workbook_id) for r in workbook_listing(spark, folder).collect()}
    assert listing == {"a.xlsm", "b.xlsx", "notes.pdf", "~$lock.xlsm"}


def test_names_positions_and_damaged_files(spark, tmp_path):
    # Made-up rows and cells that name no position, and a string with a reading aid.
    raw = {"S": '<row><c><v>1</v></c><c r="D2" t="inlineStr"><is><t>tea</t><rPh><t>cha</t></rPh></is></c><c><v>2</v></c></row>'
                '<row><c><v>3</v></c></row>'}
    write_xlsx(str(tmp_path / "UPPER.XLSX"), {"S": [(1, 1, "x")]}, raw)
    whole = (tmp_path / "UPPER.XLSX").read_bytes()
    (tmp_path / "cut.xlsx").write_bytes(whole[:len(whole) // 2])
    (tmp_path / "lock.xlsm").write_bytes(b"someone")
    damaged = bytearray(whole)  # one sheet's content changed, so that its checksum no longer fits
    damaged[whole.index(b"sheet1.xml") + 30] ^= 1
    (tmp_path / "damaged.xlsx").write_bytes(damaged)
    decoded = decode_folder(spark, str(tmp_path))
    cells = decoded.cells.collect()
    assert sorted((r.row_no, r.col_no, r.text) for r in cells) == [
        (1, 1, "x"), (2, 1, "1"), (2, 4, "tea"), (2, 5, "2"), (3, 1, "3")]
    state = {r.workbook_id.rsplit("/", 1)[1]: r.problem for r in decoded.files.collect()}
    assert state.pop("UPPER.XLSX") is None
    assert set(state) == {"cut.xlsx", "damaged.xlsx", "lock.xlsm"} and all(state.values())


def test_strict_files_and_sheets_in_tasks_of_their_own(spark, tmp_path):
    sheets = {f"Sheet {i}": [(1, 1, f"text {i}"), (2, 1, i)] for i in range(12)}
    write_xlsx(str(tmp_path / "a.xlsx"), sheets)
    content = (tmp_path / "a.xlsx").read_bytes()
    strict = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as old, zipfile.ZipFile(strict, "w", zipfile.ZIP_STORED) as new:
        for name in old.namelist():
            new.writestr(name, old.read(name)
                         .replace(b"http://schemas.openxmlformats.org/spreadsheetml/2006/main",
                                  b"http://purl.oclc.org/ooxml/spreadsheetml/main")
                         .replace(b"http://schemas.openxmlformats.org/officeDocument/2006/relationships",
                                  b"http://purl.oclc.org/ooxml/officeDocument/relationships"))
    files = spark.createDataFrame([("a", bytearray(content)), ("strict", bytearray(strict.getvalue())), ("none", None)],
                                  "workbook_id string, content binary")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "6")
    try:
        cells, state = decode_files(files)
        assert len(cells.inputFiles()) > 3  # a task writes one file
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    want = sorted((book, name, row, 1, str(value), None if isinstance(value, str) else float(value))
                  for book in ("a", "strict") for name, own in sheets.items() for row, _, value in own)
    assert sorted(map(tuple, cells.collect())) == want
    assert {r.workbook_id for r in state.filter("problem IS NOT NULL").collect()} == {"none"}
