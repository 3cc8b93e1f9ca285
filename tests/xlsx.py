"""A minimal .xlsx writer for building test workbooks (shared strings, numbers, extras)."""

from __future__ import annotations

import zipfile
from xml.sax.saxutils import escape

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RNS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def letters(col: int) -> str:
    out = ""
    while col:
        col, rem = divmod(col - 1, 26)
        out = chr(65 + rem) + out
    return out


def write_xlsx(path: str, sheets: dict[str, list[tuple]], extra: dict[str, str] | None = None):
    """``sheets`` maps a sheet name to (row, col, value) cells; a str value becomes a shared
    string, a number a numeric cell. ``extra`` maps a sheet name to raw cell XML to add."""
    strings: list[str] = []
    index: dict[str, int] = {}
    parts = {}
    for n, (name, cells) in enumerate(sheets.items(), start=1):
        rows: dict[int, list[str]] = {}
        for row, col, value in sorted(cells):
            ref = f"{letters(col)}{row}"
            if isinstance(value, str):
                if value not in index:
                    index[value] = len(strings)
                    strings.append(value)
                xml = f'<c r="{ref}" t="s"><v>{index[value]}</v></c>'
            else:
                xml = f'<c r="{ref}"><v>{value!r}</v></c>'
            rows.setdefault(row, []).append(xml)
        body = "".join(f'<row r="{r}">{"".join(c)}</row>' for r, c in sorted(rows.items()))
        body += (extra or {}).get(name, "")
        parts[f"xl/worksheets/sheet{n}.xml"] = (
            f'<worksheet xmlns="{NS}"><sheetData>{body}</sheetData></worksheet>')
    names = list(sheets)
    book = "".join(f'<sheet name="{escape(s, {chr(34): "&quot;"})}" sheetId="{i}" r:id="rId{i}"/>'
                   for i, s in enumerate(names, start=1))
    parts["xl/workbook.xml"] = (f'<workbook xmlns="{NS}" xmlns:r="{RNS}"><sheets>{book}'
                                f'</sheets></workbook>')
    rels = "".join(
        f'<Relationship Id="rId{i}" Type="{RNS}/worksheet" Target="worksheets/sheet{i}.xml"/>'
        for i in range(1, len(names) + 1))
    parts["xl/_rels/workbook.xml.rels"] = (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        f'{rels}</Relationships>')
    sst = "".join(f"<si><t xml:space=\"preserve\">{escape(s)}</t></si>" for s in strings)
    parts["xl/sharedStrings.xml"] = f'<sst xmlns="{NS}">{sst}</sst>'
    parts["[Content_Types].xml"] = (
        '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in parts.items():
            zf.writestr(name, text)
