"""Statement file readers on small hand-written files, including broken ones."""

from __future__ import annotations

import os
import tempfile

from tallyspark.sources.statements import bundle_statement_files, read_statement_files

# Made-up statement files for the test.
FILES = {
    "a.qif": "!Type:Bank\nD03/05/2024\nT-12.50\nPCorner Cafe\nMlunch\n^\nD03/06/2024\nPNo amount\n^\nD3/7/24\nT1,000.00\nPSalary\n^\n",
    "b.QFX": "OFXHEADER:100\n<OFX><BANKTRANLIST>\n<STMTTRN><DTPOSTED>20240305120000[-5:EST]<TRNAMT>-3.45<NAME>Tom &amp; Co<FITID>F1\n"
             "<STMTTRN><DTPOSTED>20240306<TRNAMT>7<NAME>Shop<MEMO>note<FITID>F2\n</BANKTRANLIST></OFX>",
    "c.xml": "<Document><Ntry><Amt Ccy=\"EUR\">12.00</Amt><CdtDbtInd>DBIT</CdtDbtInd><BookgDt><Dt>2024-03-01</Dt></BookgDt>"
             "<ValDt><Dt>2024-03-02</Dt></ValDt><Cdtr><Nm>Landlord</Nm></Cdtr><Dbtr><Nm>Me</Nm></Dbtr></Ntry></Document>",
    "d.csv": 'Date,Description,Amount,Memo\n2024-03-05,"Shop, Inc",-1.00,x\n\n2024-03-06,Cafe,2.5,\n',
    "e.qif": "D03/05/2024\nT1\n^\n",
    "f.qif": "!Type:Bank\nD03/05/2024\nT1\nXweird\n^\n",
    "g.txt": "hello",
}


def test_readers(spark):
    folder = tempfile.mkdtemp(prefix="statements-")
    for name, text in FILES.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)
    lines, errors = read_statement_files(spark, folder)
    got = {(os.path.basename(r["file"]), r["position"]): (r["date_text"], r["amount_text"], r["payee_name"], r["notes"], r["imported_id"])
           for r in lines.collect()}
    assert got == {
        ("a.qif", 1): ("03/05/2024", "-12.50", "Corner Cafe", "lunch", None),
        ("a.qif", 3): ("3/7/24", "1,000.00", "Salary", None, None),
        ("b.QFX", 1): ("20240305", "-3.45", "Tom & Co", None, "F1"),
        ("b.QFX", 2): ("20240306", "7", "Shop", "note", "F2"),
        ("c.xml", 1): ("2024-03-02", "-12.00", "Landlord", None, None),
        ("d.csv", 1): ("2024-03-05", "-1.00", "Shop, Inc", "x", None),
        ("d.csv", 3): ("2024-03-06", "2.5", "Cafe", None, None),
    }
    errs = {(os.path.basename(r["file"]), r["error"]) for r in errors.collect()}
    assert errs == {("e.qif", "missing !Type header"), ("f.qif", "unknown field code"), ("g.txt", "unknown format")}


def test_bundles_hold_many_files_and_read_the_same(spark):
    formats = {"a.qif": "qif", "b.QFX": "ofx", "c.xml": "camt", "d.csv": "csv"}
    rows = [(fmt, f"{i}/{name}", FILES[name]) for i in range(50) for name, fmt in formats.items()]
    folder = os.path.join(tempfile.mkdtemp(prefix="bundles-"), "statements")
    bundle_statement_files(spark.createDataFrame(rows, "format string, statement string, value string").repartition(8), folder)
    assert sum(f.endswith(".json") for _, _, files in os.walk(folder) for f in files) <= 8
    lines, errors = read_statement_files(spark, folder, bundled=True)
    got = [(r["file"], r["position"], r["payee_name"]) for r in lines.collect()]
    per_file = [("a.qif", 1, "Corner Cafe"), ("a.qif", 3, "Salary"), ("b.QFX", 1, "Tom & Co"), ("b.QFX", 2, "Shop"),
                ("c.xml", 1, "Landlord"), ("d.csv", 1, "Shop, Inc"), ("d.csv", 3, "Cafe")]
    assert sorted(got) == sorted((f"{i}/{name}", pos, payee) for i in range(50) for name, pos, payee in per_file)
    assert errors.count() == 0
