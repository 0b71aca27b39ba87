"""Landed archive files: written gzipped to their folders, read back exactly as text."""

import csv
import io
from collections import Counter

import pytest

from smogcast import schemas
from smogcast.plans.archive import archive_csv_scan
from smogcast.sources.archive import land_files, read_archive_csv

HEADER = ",".join(schemas.ARCHIVE_CSV_TEXT.names)
PATH = "locationid={0}/year={1}/month={2:02}/location-{0}-{1}{2:02}05.csv.gz"


def lines_of(files):
    """Every line of the newest version of each file, read with the csv module."""
    newest = {path: content for _, path, content in sorted(files)}
    for path, content in newest.items():
        folder = dict(part.split("=") for part in path.split("/")[:3])
        for row in list(csv.reader(io.StringIO(content, newline="")))[1:]:
            yield (*[field or None for field in row], int(folder["year"]), folder["month"], path)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_scan_equals_reading_every_file(spark, data_root, tables):
    files = [tuple(r) for r in spark.read.parquet(f"{data_root}/{tables}/archive_files.parquet").collect()]
    got = archive_csv_scan(spark, f"{data_root}/{tables}")
    assert got.columns[-3:] == ["year", "month", "source_file"]
    assert Counter(map(tuple, got.collect())) == Counter(lines_of(files))


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    # made-up file contents with quotes, commas, white space, and both kinds of line ends
    odd = f'{HEADER}\r\n7,1,"a ""b"", c", 2025-02-05T00:00:00Z ,,"",pm25,µg/m³,NaN\r\n7,1,É,x,1,2,pm25,u,1e3'
    files = [(3, PATH.format(7, 2025, 2), odd), (1, PATH.format(7, 2025, 2), f"{HEADER}\nold,,,,,,,,\n"), (2, PATH.format(7, 2024, 11), HEADER),
             (4, PATH.format(8, 2025, 2), f"{HEADER}\n8,1,n,d,1,2,p,u,v\n8,1,n,d,1,2,p,u,v\n")]
    root = str(tmp_path_factory.mktemp("archive"))
    assert land_files(spark.createDataFrame(files, schemas.ARCHIVE_FILES), root) == 3
    return root, files


def test_odd_fields_survive(spark, landed):
    root, files = landed
    assert Counter(map(tuple, read_archive_csv(spark, root).collect())) == Counter(lines_of(files))


def test_only_matching_folders_are_opened(spark, landed, capsys):
    root, _ = landed
    one = read_archive_csv(spark, root, location_id=7, year=2025)
    assert {r.source_file for r in one.collect()} == {PATH.format(7, 2025, 2)}
    shown = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")  # the filters in full, however long
    read_archive_csv(spark, root, location_id=7, year=2025).explain()  # planned anew, as a plan keeps the length it was made with
    spark.conf.set("spark.sql.maxMetadataStringLength", shown)
    filters = next(line for line in capsys.readouterr().out.splitlines() if "PartitionFilters" in line)
    assert "locationid" in filters.split("PartitionFilters")[1] and "= 2025" in filters.split("PartitionFilters")[1]
    assert read_archive_csv(spark, root, location_id=99).count() == 0
