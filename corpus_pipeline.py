"""Corpus preprocessing pipeline: quality filtering, exact and near deduplication, source mixing and tokenization.

Each stage consumes the full output of the previous one, and all but the last preserve the input schema. Null text
is treated as empty, duplicate rows are removed during exact deduplication, extra columns pass through regardless
of their names, and empty input produces empty output. See the operator docstrings for details.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from vanewatch import build_session
from vanewatch.llm.exact_dedup import ExactDedup
from vanewatch.llm.near_dedup import drop_near_duplicates
from vanewatch.llm.queries import (
    QUALITY_THRESHOLD,
    TRAINING_MIX,
    fit_corpus_quality_model,
    encode_documents,
)
from vanewatch.llm.steps import stored
from vanewatch.sources.archive import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the corpus's labelled documents and drop the documents it rejects."""
    return fit_corpus_quality_model(spark, sf_dir).keep_good(docs, QUALITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping the longest."""
    return ExactDedup().drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that the sources meet their target weights."""
    return TRAINING_MIX.documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids, with a round-trip decoding check."""
    return encode_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet in the cluster's shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline over a corpus folder and write the encoded mix as Parquet."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
