"""Convert raw documents to token ids: quality filtering, exact and near deduplication, decontamination, encoding.

Each stage's output is written as Parquet to the cluster's shared directory and read back by the next stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castmart import build_session
from castmart.llm import bpe
from castmart.llm.decontamination import drop_contaminated
from castmart.llm.exact_dedup import drop_exact_duplicates
from castmart.llm.frames import text_or_empty
from castmart.llm.jaccard_join import drop_near_duplicates
from castmart.llm.quality import drop_low_quality, read_trusted_ids
from castmart.llm.tables import read_table, get_tokenizer_path
from castmart.runtime import staged


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or do not resemble the positive examples in `labels`."""
    return drop_low_quality(docs, read_trusted_ids(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the lowest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where `benchmark` passages cover at least 5% of the words. Documents with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`. Null or empty text yields no tokens.

    `is_lossless` indicates whether decoding the token ids reproduces the original text.
    """
    vocab_path = get_tokenizer_path(bpe.VOCABULARY_FILE)
    metrics = {
        "n_tokens": F.size("token_ids").cast("long"),
        "is_lossless": F.col("decoded") == text_or_empty("text"),
    }
    return (
        bpe.encode_and_decode(docs, vocab_path)
        .withColumns(metrics)
        .drop("text", "decoded")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input yields an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new Parquet folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)
