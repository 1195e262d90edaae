"""Tests that token IDs round-trip through ORC and that the files contain metadata for predicate pushdown."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from curbtally.llm import queries
from curbtally.llm.orc_tokens import read_tokens, build_token_manifest, write_tokens
from curbtally.llm.tables import read_table
from curbtally.llm.tokenizing import resolve_vocabulary_path
from tests.llm.support import EDGE_CASE_TEXTS, documents, reference_token_ids, prose
from tests.support import collect_sorted_rows, settings

VOCABULARY = queries.STORAGE_VOCABULARY


def store(df, folder, **options):
    write_tokens(df, str(folder), resolve_vocabulary_path(VOCABULARY), **options)
    return read_tokens(df.sparkSession, str(folder))


@pytest.fixture(scope="module")
def striped_file(spark, tmp_path_factory):
    """Write a single multi-stripe ORC file containing the even document IDs below 40,000."""
    folder = tmp_path_factory.mktemp("striped") / "tokens"
    docs = spark.range(20_000).selectExpr(
        "2 * id AS doc_id", "concat('word ', id) AS text"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        store(docs, folder, stripe_bytes=1 << 14)
    [file] = folder.glob("*.orc")
    return str(file)


def rows_scanned(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, as_if_large):
    texts = [*EDGE_CASE_TEXTS, prose(0, 30_000)]
    doc_ids = [20, None, 5, 5, -3, 17, 16, 15, 14, 9, 9, 2, 1, 0]
    stored_df = store(documents(spark, texts, doc_ids), tmp_path / "tokens")
    expected = sorted(
        zip(doc_ids, reference_token_ids(VOCABULARY, texts)),
        key=lambda row: (row[0] is not None, row),
    )
    assert collect_sorted_rows(stored_df, "doc_id", "ids") == expected
    file_doc_ids = [
        doc_id
        for file in sorted(tmp_path.glob("tokens/*.orc"))
        for doc_id in orc.read_table(file)["doc_id"].to_pylist()
    ]
    assert file_doc_ids == [doc_id for doc_id, _ in expected]
    offsets, token_counts, manifest_doc_ids = zip(
        *collect_sorted_rows(
            build_token_manifest(stored_df), "start", "n_tokens", "doc_id"
        )
    )
    assert (list(offsets), list(manifest_doc_ids)) == (
        [0, *accumulate(token_counts[:-1])],
        file_doc_ids,
    )


def test_empty_store_reads_as_empty_and_is_not_overwritten(spark, tmp_path):
    assert (
        build_token_manifest(store(documents(spark, []), tmp_path / "tokens")).collect()
        == []
    )
    with pytest.raises(AnalysisException, match="exists"):
        store(documents(spark, ["new"]), tmp_path / "tokens")


def test_ids_are_run_length_encoded_and_indexed(spark, striped_file):
    orc_file_class = spark._jvm.org.apache.orc.OrcFile
    path = spark._jvm.org.apache.hadoop.fs.Path(striped_file)
    reader = orc_file_class.createReader(
        path, orc_file_class.readerOptions(spark._jsc.hadoopConfiguration())
    )
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    assert [footer.getColumns(column).getKind().name() for column in range(1, 5)] == [
        "DIRECT_V2"
    ] * 4
    streams = {
        stream.getKind().name()
        for stream in footer.getStreamsList()
        if stream.getColumn() == 1
    }
    assert {"ROW_INDEX", "BLOOM_FILTER_UTF8"} <= streams


def test_lookups_skip_rows_with_predicate_pushdown(spark, striped_file):
    matched_df = read_tokens(spark, striped_file, [31_000])
    assert collect_sorted_rows(matched_df, "ids") == [
        (reference_token_ids(VOCABULARY, ["word 15500"])[0],)
    ]
    assert rows_scanned(matched_df) <= 1000
    assert rows_scanned(read_tokens(spark, striped_file, [31_001])) == 0


def test_stripes_of_single_file_are_read_by_multiple_tasks(spark, striped_file):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        partition_sizes = collect_sorted_rows(
            read_tokens(spark, striped_file).groupBy(F.spark_partition_id()).count(),
            "count",
        )
    assert (
        len(partition_sizes) > 3 and sum(size for (size,) in partition_sizes) == 20_000
    )


def test_sample_corpus_manifest_matches_reference(spark, sample_dir):
    doc_ids, texts = zip(
        *collect_sorted_rows(
            read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    token_ids = [
        np.array(tokens, "<u4") for tokens in reference_token_ids(VOCABULARY, texts)
    ]
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(zlib.crc32, token_ids),
    )
    assert collect_sorted_rows(queries.orc_token_store(spark, sample_dir)) == list(
        expected
    )
