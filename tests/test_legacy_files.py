"""Tests for reading legacy Windows-1250 CSV files with multiline values across many splits, using synthetic data."""

import csv
import gzip
import random

import pytest
from lineloom.schemas import STYLED_NODE_COLUMNS
from lineloom.sources.legacy_archive import read_archive
from tests.support import assert_same_rows, day, to_tuples

CP1250_CHARACTERS = bytes(range(1, 256)).decode("cp1250", errors="ignore")
EDGE_CASE_VALUES = [
    "",
    "NA",
    "null",
    " padded ",
    "#",
    "\\",
    '\\"',
    '"',
    '""',
    "a,b",
    "\n",
    "\r",
    "\r\n",
    "\n\n\n",
    'Ł"\n"€',
]
# Multiline values whose embedded lines look like a data row or a header.
ROW_LIKE_VALUES = [
    "before\nr9,Name,reports,w,,,\nafter",
    "\n" + ",".join(STYLED_NODE_COLUMNS) + "\n",
    "long\n" * 400,
]


def write_snapshot(path, seed, columns, line_terminator):
    """Write 300 random rows to a CSV file and return the rows expected when reading it back."""
    rng = random.Random(seed)
    values = [*EDGE_CASE_VALUES * 12, *ROW_LIKE_VALUES, CP1250_CHARACTERS]
    rows = [{name: rng.choice(values) for name in columns} for _ in range(300)]
    with open(path, "w", encoding="cp1250", newline="") as file:
        writer = csv.DictWriter(file, columns, lineterminator=line_terminator)
        writer.writeheader()
        writer.writerows(row | {"id": f'"{row["id"]}"'} for row in rows)
    return [
        (row["id"], *(row.get(name) or None for name in STYLED_NODE_COLUMNS[1:]))
        for row in rows
    ]


def test_files_with_different_headers_are_read_in_one_pass(spark, tmp_path):
    headers = {
        1: STYLED_NODE_COLUMNS,
        2: ("", "relatives", "type", "id", "owner.name"),
        3: STYLED_NODE_COLUMNS[::-1],
    }
    paths = {n: tmp_path / f"2024-03-0{n} 06:00.csv" for n in headers}
    expected = [
        (day(n), *row)
        for n, columns in headers.items()
        for row in write_snapshot(paths[n], n, columns, "\n")
    ]
    assert_same_rows(read_archive(spark, list(map(str, paths.values()))), expected)


def test_reads_directory_with_compressed_parts_blank_lines_and_no_trailing_newline(
    spark, tmp_path
):
    snapshot_dir = tmp_path / "2024-03-01 06:00.csv"
    snapshot_dir.mkdir()
    (snapshot_dir / "part-0.csv.gz").write_bytes(
        gzip.compress(b'id,type\n"a\n\nb",reports\n\n')
    )
    (snapshot_dir / "part-1.csv").write_bytes(b'"type","id"\r\n\r\nusers,\xa3')
    (snapshot_dir / "part-2.csv").write_bytes(b"")
    assert_same_rows(
        read_archive(spark, [str(snapshot_dir)]).select("id", "type"),
        [("a\n\nb", "reports"), ("Ł", "users")],
    )


def test_truncated_or_malformed_file_raises(spark, tmp_path):
    path = tmp_path / "2024-03-01 06:00.csv"
    path.write_text('id,type\na,reports\n"cut off in a\nvalue')
    with pytest.raises(ValueError, match="2024-03-01 06:00.csv is cut off"):
        read_archive(spark, [str(path)])
    path.write_text("id,type\na,reports,one cell too many\n")
    with pytest.raises(Exception, match="MALFORMED"):
        read_archive(spark, [str(path)]).collect()
