"""Test exact deduplication against the reference SQL and under forced hash collisions."""

import duckdb
from pyspark.sql import functions as F

from castmart.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_copies,
    mark_exact_duplicates,
)
from castmart.sqlfiles import read_sql
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    docs_frame,
    sample_rows,
    with_colliding_columns,
    with_edge_case_rows,
    write_texts,
)
from tests.support import assert_rows


def test_exact_duplicates_match_reference_sql(
    spark, sample_data, tmp_path, any_table_size
):
    long_text = "word " * 300_000
    whitespace_cases = enumerate(
        [
            "a b",
            "a \t\n\x0b\x0c\r b",
            " a b",
            "a b",
            "A b",
            long_text,
            long_text + " ",
            long_text + ".",
        ],
        -9,
    )
    data_dir = write_texts(
        tmp_path, [*with_edge_case_rows(sample_rows(sample_data)), *whitespace_cases]
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_rows(
            exact_copies(spark, data_dir),
            "*",
            connection.sql(read_sql("exact_copies")).fetchall(),
        )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    docs = docs_frame(
        spark, enumerate(["ab", "cd", "ab", "ef", "cd", "xyz", "xyz", "q"])
    )
    marked = mark_exact_duplicates(
        with_colliding_columns(docs, "kept", "KEEP_ID"), content_hash=F.length
    )
    expected = [
        (0, 0, 2),
        (1, 1, 2),
        (2, 0, 2),
        (3, 3, 1),
        (4, 1, 2),
        (5, 5, 2),
        (6, 5, 2),
        (7, 7, 1),
    ]
    assert_rows(marked, "doc_id keep_id group_size", expected)
    assert_colliding_columns_preserved(marked)


def test_keeps_one_unmodified_row_per_duplicate_group(spark):
    docs = docs_frame(
        spark,
        [
            (2, "a b"),
            (1, "a  b"),
            (1, "a  b"),
            (1, "c"),
            (None, None),
            (None, None),
            (None, "c"),
        ],
    )
    deduplicated = drop_exact_duplicates(with_colliding_columns(docs, "kept"))
    assert_rows(
        deduplicated,
        "doc_id text kept",
        [(1, "a  b", "own"), (1, "c", "own"), (None, None, "own")],
    )
