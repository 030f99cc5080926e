"""Path-based readers and sinks over a fresh folder of files made in the test (values are made up)."""

import os
import tempfile

from lotwise.sources import catalog, files
from lotwise.plans.ingest import bind_listing_table

ROWS = [("Vitz", "Toyota", 2015, "White", "Foreign Used", "Automatic", "45000", 850000, "Nairobi, Kilimani")]
SCHEMA = ("Model STRING, Make STRING, YOM INT, Color STRING, Used STRING, Transmission STRING, "
          "Mileage STRING, Price BIGINT, Location STRING")


def test_csv_parquet_round_trip_and_registration(spark):
    folder = tempfile.mkdtemp(prefix="lotwise-files-")
    df = spark.createDataFrame(ROWS, SCHEMA)
    df.write.option("header", "true").csv(os.path.join(folder, "csv"))
    assert [tuple(r) for r in files.scan_csv(spark, os.path.join(folder, "csv"), SCHEMA).collect()] == ROWS
    catalog.write_path(df, os.path.join(folder, "pq"))
    assert [tuple(r) for r in files.scan_parquet(spark, os.path.join(folder, "pq")).collect()] == ROWS
    first = bind_listing_table(spark, os.path.join(folder, "pq"), "files_check", "listings").count()
    second = bind_listing_table(spark, os.path.join(folder, "pq"), "files_check", "listings").count()
    assert first == second == 1
    assert os.listdir(os.path.join(folder, "pq"))


def test_folder_of_exports_nested(spark):
    folder = tempfile.mkdtemp(prefix="lotwise-exports-")
    nested = os.path.join(folder, "2026", "01", "02")
    os.makedirs(nested)
    with open(os.path.join(nested, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write("Model,Make,YOM,Color,Used,Transmission,Mileage,Price,Location\n")
        fh.write('Vitz,Toyota,2015,White,Foreign Used,Automatic,45000,850000,"Nairobi, Kilimani"\n')
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not data\n")
    got = files.scan_exports(spark, folder).collect()
    assert len(got) == 1 and got[0].Location == "Nairobi, Kilimani" and got[0].source_path.endswith("a.csv")
