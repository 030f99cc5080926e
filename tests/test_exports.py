"""Decoders of landed listing files, on small files built here (all values made up for the test)."""

import io
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lotwise.plans import ingest
from lotwise.sources import exports as X

HEADER = "Model,Make,YOM,Color,Used,Transmission,Mileage,Price,Location"


def files_frame(spark, files):
    return spark.createDataFrame(
        [(p, len(c), bytearray(c)) for p, c in files], "path STRING, length BIGINT, content BINARY"
    )


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_csv_quoting_bom_order_and_cut_lines(spark):
    text = (
        "﻿Location,Price,Model,Make,YOM,Color,Used,Transmission,Mileage\r\n"
        '"Nairobi, Kilimani",850000,Vitz,Toyota,2015,White,Foreign Used,Automatic,45000\r\n'
        '" Mombasa , Nyali ",x12,"Note ""quoted""",Mazda,20.5,,Brand New,Manual,Unavailable\r\n'
        "\r\n"
        "Nakuru,100,Fit,Honda\r\n"
        '"Eldoret, Open,5,Axio,Toyota\n'
    )
    df = files_frame(spark, [("/landing/a.CSV", text.encode("utf-8")), ("/landing/empty.csv", b""),
                             ("/landing/head.csv", (HEADER + "\n").encode())])
    got = rows(X.listing_rows(X.decode_files(df, "csv")))
    assert got == sorted([
        ("Vitz", "Toyota", 2015, "White", "Foreign Used", "Automatic", "45000", 850000, "Nairobi, Kilimani", "/landing/a.CSV"),
        ('Note "quoted"', "Mazda", None, None, "Brand New", "Manual", "Unavailable", None, " Mombasa , Nyali ", "/landing/a.CSV"),
        ("Fit", "Honda", None, None, None, None, None, 100, "Nakuru", "/landing/a.CSV"),
        (None, None, None, None, None, None, None, None, "Eldoret, Open,5,Axio,Toyota\n", "/landing/a.CSV"),
    ], key=repr)
    statuses = {r.path: (r.file_status, r.file_rows) for r in X.file_statuses(X.decode_files(df, "csv")).collect()}
    assert statuses["/landing/head.csv"] == ("header_only", 0)
    assert statuses["/landing/a.CSV"] == ("ok", 4)


def xlsx_bytes(sheets, shared):
    """A minimal workbook: ``sheets`` is a list of (name, rows) with rows of {ref: (type, value)}."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        sheet_xml = "".join(
            f'<sheet name="{name}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (name, _) in enumerate(sheets))
        z.writestr("xl/workbook.xml", f"<workbook {ns} {rns}><sheets>{sheet_xml}</sheets></workbook>")
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Type="worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
            for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sst}</sst>")
        for i, (_, sheet_rows) in enumerate(sheets):
            body = []
            for r, cells in enumerate(sheet_rows, start=1):
                cs = []
                for ref, (kind, value) in cells.items():
                    if kind == "s":
                        cs.append(f'<c r="{ref}{r}" t="s"><v>{value}</v></c>')
                    elif kind == "inline":
                        cs.append(f'<c r="{ref}{r}" t="inlineStr"><is><t>{value}</t></is></c>')
                    else:
                        cs.append(f'<c r="{ref}{r}"><v>{value}</v></c>')
                body.append(f'<row r="{r}">{"".join(cs)}</row>')
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", f"<worksheet {ns}><sheetData>{''.join(body)}</sheetData></worksheet>")
    return buf.getvalue()


def test_workbook_first_sheet_cells_and_broken_files(spark):
    names = HEADER.split(",")
    shared = names + ["Vitz", "Toyota"]
    header = {chr(65 + i): ("s", i) for i in range(len(names))}
    data = {
        "A": ("s", 9), "B": ("inline", "Toyota "), "C": ("n", "2015"), "D": ("inline", "White"),
        "G": ("n", "45000"), "H": ("n", "850000.5"), "I": ("inline", "Nairobi, Kilimani"),
    }
    mileage_text = {"A": ("s", 9), "C": ("n", "2015.0"), "G": ("n", "12.25"), "H": ("inline", "100")}
    book = xlsx_bytes([("Sheet1", [header, data, {}, mileage_text]), ("Other", [header, data])], shared)
    only_header = xlsx_bytes([("Sheet1", [header])], shared)
    df = files_frame(spark, [("/l/a.xlsx", book), ("/l/h.xlsx", only_header), ("/l/cut.xlsx", book[: len(book) // 2]),
                             ("/l/zero.xlsx", b"")])
    got = rows(X.listing_rows(X.decode_files(df, "xlsx")))
    assert got == sorted([
        ("Vitz", "Toyota ", 2015, "White", None, None, "45000", None, "Nairobi, Kilimani", "/l/a.xlsx"),
        ("Vitz", None, 2015, None, None, None, "12.25", None, None, "/l/a.xlsx"),
    ], key=repr)
    statuses = {r.path: r.file_status for r in X.file_statuses(X.decode_files(df, "xlsx")).collect()}
    assert statuses == {"/l/a.xlsx": "ok", "/l/h.xlsx": "header_only", "/l/cut.xlsx": "unreadable",
                        "/l/zero.xlsx": "unreadable"}


def parquet_bytes(table):
    buf = io.BytesIO()
    pq.write_table(table, buf)
    return buf.getvalue()


def test_parquet_exports_with_drifting_types(spark):
    ints = pa.table({"Model": ["Vitz"], "Make": ["Toyota"], "YOM": pa.array([2015], pa.int32()),
                     "Price": pa.array([850000], pa.int64()), "Mileage": ["45000"], "Location": ["N, K"]})
    floats = pa.table({"Location": ["M", None], "YOM": [2016.0, 2016.5], "Model": ["Fit", "Axio"],
                       "Price": pa.array([1, None], pa.int64())})
    good = parquet_bytes(ints)
    df = files_frame(spark, [("/l/a.parquet", good), ("/l/b.parquet", parquet_bytes(floats)),
                             ("/l/cut.parquet", good[:20])])
    got = rows(X.listing_rows(X.decode_files(df, "parquet")))
    assert got == sorted([
        ("Vitz", "Toyota", 2015, None, None, None, "45000", 850000, "N, K", "/l/a.parquet"),
        ("Fit", None, 2016, None, None, None, None, 1, "M", "/l/b.parquet"),
        ("Axio", None, None, None, None, None, None, None, None, "/l/b.parquet"),
    ], key=repr)


@pytest.mark.parametrize("sf", ["0.01", "0.1"])
def test_audit_and_ingest_agree_on_landed_files(spark, sf):
    from table_helpers import scale_dir

    root = scale_dir(sf)
    audit = {r.path: r for r in ingest.landed_file_audit(spark, root).collect()}
    files = ingest.landed_files(spark, root).collect()
    assert set(audit) == {f.path for f in files}
    for f in files:
        a = audit[f.path]
        if f.length == 0:
            assert a.status == "empty"
        same = sorted(g.path for g in files if g.content == f.content and g.path != f.path)
        assert a.duplicate_of == (same[0] if same else None)
    first = ingest.ingest_listing_files(spark, root).count()
    assert first == sum(a.rows for a in audit.values())
    assert ingest.ingest_listing_files(spark, root).count() == first
    archive = ingest.land_listing_files(spark, root)
    assert archive.count() == len(files)


def test_odd_workbook_cells_are_null_and_keep_their_row(spark):
    header = {"A": ("inline", "Model"), "B": ("inline", "Mileage"), "C": ("inline", "Price")}
    unknown_text, empty_cell = {"A": ("s", 99), "B": ("n", "0.00001"), "C": ("n", "7")}, {"B": ("n", "")}
    no_number = {"A": ("inline", "Fit"), "B": ("n", "1e20"), "C": ("n", "seven")}
    book = xlsx_bytes([("Sheet1", [header, unknown_text, empty_cell, no_number])], [])
    got = X.listing_rows(X.decode_files(files_frame(spark, [("/l/odd.xlsx", book)]), "xlsx")).select("Model", "Mileage", "Price")
    assert rows(got) == sorted([(None, "0.00001", 7), (None, None, None), ("Fit", "100000000000000000000", None)], key=repr)
