"""The workbook reader against hand-written XML, and writer/reader round trips."""

import datetime as dt
import io
import os
import tempfile
import tracemalloc
import zipfile
from types import SimpleNamespace

from tablework import session

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def hand_written_workbook() -> bytes:
    """A workbook as another tool would store it: shared strings, sparse cells, a date style."""
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                           '<sheet name="Dati" sheetId="3" r:id="rId7"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels":
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="rId7" Type="{REL}/worksheet" Target="/xl/worksheets/dati.xml"/>'
            '</Relationships>',
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN}"><si><t>ID risposta</t></si>'
                                '<si><r><t>Data </t></r><r><t>invio</t></r></si><si><t>Città</t></si></sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{MAIN}"><cellXfs count="2"><xf numFmtId="0"/>'
                         '<xf numFmtId="14"/></cellXfs></styleSheet>',
        "xl/worksheets/dati.xml":
            f'<worksheet xmlns="{MAIN}"><sheetData>'
            '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
            '<c r="D1" t="s"><v>2</v></c></row>'
            '<row r="2"><c r="A2"><v>12</v></c><c r="B2" s="1"><v>44927</v></c>'
            '<c r="C2" t="b"><v>1</v></c><c r="D2" t="inlineStr"><is><t>Sào &amp; co</t></is></c></row>'
            '<row r="5"><c r="A5"><v>2.5</v></c><c r="D5" t="str"><f>A5*2</f><v>5</v></c></row>'
            '</sheetData></worksheet>',
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return buf.getvalue()


def test_every_application_gets_the_package(monkeypatch):
    sent = []
    context = SimpleNamespace(applicationId="first", addPyFile=sent.append)
    monkeypatch.setattr(session, "shared_root", lambda spark: tempfile.mkdtemp(prefix="ship-", dir="/tmp"))
    for application in ["first", "first", "second"]:
        # a new context may take the place of a stopped one in memory
        context.applicationId = application
        session.ship_package(SimpleNamespace(sparkContext=context))
    assert len(sent) == 2
