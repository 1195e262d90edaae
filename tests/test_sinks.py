"""Test that part files sorted and written by multiple tasks are merged into a single file."""

import pytest

from curbtally.sources.filesystem import StoragePath
from curbtally.sources.sinks import write_csv_file


@pytest.mark.parametrize(("count", "least_parts"), [(1000, 2), (0, 0)])
def test_write_csv_file_merges_parts_in_sorted_order(
    spark, as_if_large, tmp_path, monkeypatch, count, least_parts
):
    part_files = []
    original_remove = StoragePath.remove

    def record_parts_and_remove(directory):
        part_files.extend(
            name for name in directory.names() if name.startswith("part-")
        )
        original_remove(directory)

    monkeypatch.setattr(StoragePath, "remove", record_parts_and_remove)
    write_csv_file(
        spark.range(count).selectExpr("id * 7 % 1000 AS n"),
        str(tmp_path / "report.csv"),
        ["n"],
    )
    assert (tmp_path / "report.csv").read_text() == "".join(
        f"{n}\n" for n in range(count)
    )
    assert len(part_files) >= least_parts and StoragePath(
        spark, str(tmp_path)
    ).names() == ["report.csv"]
