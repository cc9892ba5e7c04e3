"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castmart.llm.tables import SCHEMAS
from tests.builders import arrow_table, frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "a",
    "A",
    "É é İ ß",
    "😀 中文\x00x y z\x1c",
    "it's  <|endoftext|> 12\r\n",
]
# Names the operators use for their temporary columns.
COLLIDING_COLUMN_NAMES = "id key _key __key hash _hash _class row count size text_key _fields _scans _blob _spans".split()

_SYLLABLES = "ka lo mi ne su ta ri po de an".split()
VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ["", *_SYLLABLES]
]
_ZIPF_WEIGHTS = [1 / rank for rank in range(1, len(VOCABULARY) + 1)]


def random_text(rng: Random, num_words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, _ZIPF_WEIGHTS, k=num_words))


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], [f"x{rng.randrange(30)}"], ["y", words[index]]]
        )
    return " ".join(words)


def tokenize_lowercase(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    return re.findall(
        pattern, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def docs_frame(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return frame(spark, "doc_id bigint, text string", rows)


def with_colliding_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add string columns that collide with temporary columns and `output_cols`, plus one with a dot in its name."""
    return df.withColumns(
        {
            name: F.lit("own")
            for name in (*COLLIDING_COLUMN_NAMES, "odd.name", *output_cols)
        }
    )


def assert_colliding_columns_preserved(result: DataFrame) -> None:
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    assert set(result.select(*COLLIDING_COLUMN_NAMES, "`odd.name`").first()) == {"own"}


def write_corpus(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all corpus tables to `data_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_texts(
    data_dir: Path, rows: Iterable[Sequence], **tables: Iterable[Sequence]
) -> str:
    return write_corpus(
        data_dir, documents=[(*row, "en", None, None) for row in rows], **tables
    )


def sample_rows(
    data_dir: str, table: str = "documents", columns: str = "doc_id text"
) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=columns.split())
            .to_pydict()
            .values()
        )
    )


def with_edge_case_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Append edge-case texts, a duplicate row, a duplicate id with different text, and rows with null ids."""
    rows = list(map(tuple, rows))
    edge_rows = [(1_000_000 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        *edge_rows,
        rows[0],
        (rows[1][0], "another text under one id"),
        (None, rows[2][1]),
        (None, "no id at all"),
    ]
