"""The fixity audit reports exactly the corruption that the tests inject. All records are synthetic."""

import gzip
import random

import pytest

from curbtally.llm.warc_fixity import FixityTrees
from curbtally.llm.warc_records import read_records
from tests.llm.support import prose
from tests.support import collect_sorted_rows


def make_warc_record(number, body=None):
    body = prose(number, 40).encode() if body is None else body
    header = f"WARC/1.1\r\nWARC-Record-ID: <r{number}>\r\nWARC-Target-URI: http://example.com/{number}\r\n"
    return f"{header}Content-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"


def flipped(content, position):
    return content[:position] + bytes([content[position] ^ 1]) + content[position + 1 :]


def build(spark, root, **replicas):
    for name, files in replicas.items():
        (root / "with space" / name / "2020").mkdir(parents=True)
        for file, records in files.items():
            (root / "with space" / name / file).write_bytes(b"".join(records))
    return FixityTrees.build(
        spark,
        {name: str(root / "with space" / name) for name in replicas},
        range_bytes=1024,
    )


def offset(records, index):
    return sum(map(len, records[:index]))


UNCOMPRESSED_RECORDS = [make_warc_record(n) for n in range(300)]
GZIPPED_RECORDS = [gzip.compress(content, mtime=0) for content in UNCOMPRESSED_RECORDS]


@pytest.mark.parametrize(
    ("name", "store"), [("a.warc", bytes), ("a.warc.gz", gzip.compress)]
)
def test_reader_covers_every_byte_and_recovers_from_corruption(tmp_path, name, store):
    large_record = make_warc_record(1, random.Random(0).randbytes(5_000_000))
    parts = [
        b"junk",
        store(make_warc_record(0, b"")),
        store(large_record),
        store(UNCOMPRESSED_RECORDS[2])[:-9],
        store(make_warc_record(3, UNCOMPRESSED_RECORDS[3])),
        b"WARC/",
    ]
    (tmp_path / name).write_bytes(b"".join(parts))
    actual = [
        (record.offset, record.length, record.record_id)
        for record in read_records(f"file:{tmp_path / name}")
    ]
    record_ids = [None, "<r0>", "<r1>", None, "<r3>", None]
    assert actual == [
        (offset(parts, n), len(parts[n]), record_ids[n]) for n in range(len(parts))
    ]


def test_matching_replicas_share_root_hash_and_report_no_corruption(spark, tmp_path):
    files = {
        "a.warc": [*UNCOMPRESSED_RECORDS, UNCOMPRESSED_RECORDS[0]],
        "2020/b.warc.gz": GZIPPED_RECORDS,
    }
    trees = build(
        spark,
        tmp_path,
        east=files,
        west={**files, "empty.warc": [], "notes.txt": [b"ignored"]},
    )
    assert len({digest for _, digest in collect_sorted_rows(trees.roots())}) == 1
    assert trees.damage().collect() == []


def test_locates_each_corruption_type_by_traversing_only_mismatched_subtrees(
    spark, tmp_path, at_either_size
):
    files = {
        "a.warc": UNCOMPRESSED_RECORDS,
        "2020/b.warc.gz": GZIPPED_RECORDS,
        "c.warc": UNCOMPRESSED_RECORDS[:3],
        "d.warc": UNCOMPRESSED_RECORDS[:1],
    }
    altered = {
        "a.warc": [
            *UNCOMPRESSED_RECORDS[:70],
            flipped(UNCOMPRESSED_RECORDS[70], 150),
            *UNCOMPRESSED_RECORDS[71:],
            UNCOMPRESSED_RECORDS[299],
        ],
        "d.warc": [],
    }
    corrupted = {
        "2020/b.warc.gz": [
            *GZIPPED_RECORDS[:200],
            flipped(GZIPPED_RECORDS[200], 60),
            *GZIPPED_RECORDS[201:],
        ],
        "c.warc": UNCOMPRESSED_RECORDS[:3:2],
    }
    trees = build(
        spark, tmp_path, east=files, north=files | altered, west=files | corrupted
    )
    assert collect_sorted_rows(trees.damage().drop("target_uri")) == [
        (
            "north",
            "a.warc",
            offset(UNCOMPRESSED_RECORDS, 70),
            len(UNCOMPRESSED_RECORDS[70]),
            "altered",
            "<r70>",
            ["east", "west"],
        ),
        (
            "north",
            "a.warc",
            offset(UNCOMPRESSED_RECORDS, 300),
            len(UNCOMPRESSED_RECORDS[299]),
            "extra",
            "<r299>",
            [],
        ),
        (
            "north",
            "d.warc",
            0,
            len(UNCOMPRESSED_RECORDS[0]),
            "missing",
            "<r0>",
            ["east", "west"],
        ),
        (
            "west",
            "2020/b.warc.gz",
            offset(GZIPPED_RECORDS, 200),
            len(GZIPPED_RECORDS[200]),
            "unreadable",
            "<r200>",
            ["east", "north"],
        ),
        (
            "west",
            "c.warc",
            len(UNCOMPRESSED_RECORDS[0]),
            len(UNCOMPRESSED_RECORDS[1]),
            "missing",
            "<r1>",
            ["east", "north"],
        ),
    ]
    assert trees.disputed_records().count() < 60


def test_flags_both_replicas_in_two_way_conflict(spark, tmp_path):
    east = {"a.warc": UNCOMPRESSED_RECORDS[:1], "b.warc": UNCOMPRESSED_RECORDS[1:3]}
    west = {
        "a.warc": [flipped(UNCOMPRESSED_RECORDS[0], 150)],
        "b.warc": [UNCOMPRESSED_RECORDS[2], UNCOMPRESSED_RECORDS[1]],
    }
    assert collect_sorted_rows(
        build(spark, tmp_path, east=east, west=west).damage(),
        "replica",
        "finding",
        "record_id",
    ) == [
        ("east", "altered", "<r0>"),
        ("east", "moved", "<r2>"),
        ("west", "altered", "<r0>"),
        ("west", "moved", "<r1>"),
    ]


def test_empty_replicas_have_no_root_hashes_or_corruption(spark, tmp_path):
    trees = build(spark, tmp_path, east={}, west={})
    assert trees.roots().collect() == trees.damage().collect() == []
