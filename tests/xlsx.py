"""A writer of small workbooks for the tests."""

from __future__ import annotations

import io
import re
import zipfile

from fleetlens.sources.workbooks import MAIN_NS, PKG_REL_NS, REL_NS

_NUMBER_TEXT = re.compile(r"^-?[0-9]+(\.[0-9]+)?$")


def column_letters(idx: int) -> str:
    """'A' for 0, 'Z' for 25, 'AA' for 26."""
    out = ""
    idx += 1
    while idx:
        idx, rem = divmod(idx - 1, 26)
        out = chr(65 + rem) + out
    return out


def _esc(text: str) -> str:
    return (text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")
            .replace('"', "&quot;"))


def encode_xlsx(sheets: list[tuple[str, list[tuple[int, list[str | None]]]]]) -> bytes:
    """A minimal ``.xlsx`` holding ``[(sheet name, [(row_idx, cells)])]``.

    Plain decimal texts are stored as numbers with their text unchanged,
    everything else as shared strings, and empty cells as value-less cells,
    so decoding gives back the same rows.
    """
    shared: dict[str, int] = {}
    sheet_xml = []
    for _, rows in sheets:
        parts = [f'<worksheet xmlns="{MAIN_NS}"><sheetData>']
        for row_idx, cells in rows:
            parts.append(f'<row r="{row_idx + 1}">')
            for col, text in enumerate(cells):
                ref = f"{column_letters(col)}{row_idx + 1}"
                if text is None:
                    parts.append(f'<c r="{ref}"/>')
                elif _NUMBER_TEXT.match(text):
                    parts.append(f'<c r="{ref}"><v>{text}</v></c>')
                else:
                    idx = shared.setdefault(text, len(shared))
                    parts.append(f'<c r="{ref}" t="s"><v>{idx}</v></c>')
            parts.append("</row>")
        parts.append("</sheetData></worksheet>")
        sheet_xml.append("".join(parts))
    strings = "".join(f'<si><t xml:space="preserve">{_esc(s)}</t></si>' for s in shared)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        overrides = "".join(
            f'<Override PartName="/xl/worksheets/sheet{i + 1}.xml" ContentType="application/'
            f'vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            for i in range(len(sheets)))
        zf.writestr("[Content_Types].xml", (
            '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.'
            'relationships+xml"/><Default Extension="xml" ContentType="application/xml"/>'
            '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-'
            'officedocument.spreadsheetml.sheet.main+xml"/>' + overrides +
            '<Override PartName="/xl/sharedStrings.xml" ContentType="application/vnd.'
            'openxmlformats-officedocument.spreadsheetml.sharedStrings+xml"/></Types>'))
        zf.writestr("_rels/.rels", (
            f'<Relationships xmlns="{PKG_REL_NS}"><Relationship Id="rId1" Type="http://schemas.'
            'openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
            'Target="xl/workbook.xml"/></Relationships>'))
        sheet_entries = "".join(
            f'<sheet name="{_esc(name)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
            for i, (name, _) in enumerate(sheets))
        zf.writestr("xl/workbook.xml", (
            f'<workbook xmlns="{MAIN_NS}" xmlns:r="{REL_NS}"><sheets>{sheet_entries}'
            '</sheets></workbook>'))
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Type="http://schemas.openxmlformats.org/'
            f'officeDocument/2006/relationships/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
            for i in range(len(sheets)))
        rels += (f'<Relationship Id="rId{len(sheets) + 1}" Type="http://schemas.openxmlformats.'
                 'org/officeDocument/2006/relationships/sharedStrings" '
                 'Target="sharedStrings.xml"/>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    f'<Relationships xmlns="{PKG_REL_NS}">{rels}</Relationships>')
        for i, xml in enumerate(sheet_xml):
            zf.writestr(f"xl/worksheets/sheet{i + 1}.xml", xml)
        zf.writestr("xl/sharedStrings.xml",
                    f'<sst xmlns="{MAIN_NS}" count="{len(shared)}" uniqueCount="{len(shared)}">'
                    f"{strings}</sst>")
    return buf.getvalue()
