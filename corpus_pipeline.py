"""Convert raw documents to training tokens: language filtering, exact and near deduplication, mixing and encoding.

Each stage takes `(spark, docs, sf_dir)`, processes all of `docs` and no other documents, and accepts empty input.
All but the last return the columns of `documents`; extra input columns are ignored. Usage:

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from actigrade.llm.exact_dedup import drop_exact_duplicates
from actigrade.llm.frames import with_file_order_index
from actigrade.llm.language_id import filter_by_language
from actigrade.llm.queries import (
    PIECE_MODEL,
    train_corpus_language_model,
    resolve_tokenizer_path,
    plan_training_mix,
)
from actigrade.llm.sentence_pieces import encode_pieces
from actigrade.llm.simhash_dedup import drop_near_duplicates
from actigrade.queries.inputs import table
from actigrade.runtime import build_session, run_folder, spread

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as one of the corpus languages with a probability of at least 0.5.

    Null texts and texts without letters are dropped, and all rows are dropped if there are no training labels. A null
    `lang` only excludes a row from training. Duplicate rows are kept or dropped together, and `lang` is unchanged.
    Very long texts are scored on all of their windows.
    """
    return filter_by_language(spread(docs), train_corpus_language_model(docs)).select(
        COLUMNS
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping a single row with the largest id even if that row is itself duplicated.

    Null and empty texts are treated as equal. Very long texts are compared in full, chunk by chunk.
    """
    return drop_exact_duplicates(docs.select(COLUMNS))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per cluster of word-trigram SimHashes linked by Hamming distance <= 3.

    Null texts and texts without words share a cluster, as do duplicate rows. Very long texts use all their shingles.
    """
    return drop_near_duplicates(spread(docs.select(COLUMNS)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to the training mix, emitting each up to three times with its original id.

    Rows are in mix order across partitions, so every prefix has the target proportions. Null is treated as a separate
    source, and null texts and texts without words are never sampled. Very long texts are never truncated, and
    duplicate rows count as separate documents.
    """
    return plan_training_mix(docs).in_order(docs.select(COLUMNS)).select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its SentencePiece token `ids`, validated by decoding them.

    `position` is the row's zero-based index in the stored mix. Null and empty texts produce no ids, very long texts
    are encoded without truncation, and duplicate rows are preserved.
    """
    indexed_df = with_file_order_index(docs.select(COLUMNS), "position")
    return encode_pieces(spread(indexed_df), resolve_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", drop_copies),
    ("simhash_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("sentence_pieces", encode),
]


def run(
    spark: SparkSession, sf_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final output.

    Each stage's output is written as Parquet under a new `output_folder` (by default in the shared folder) and read back.
    """
    folder = output_folder or run_folder(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for stage_number, (stage_name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{stage_number}_{stage_name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("sf_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output_folder", help="a new folder for the result of every stage"
    )
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.sf_dir, arguments.output_folder)
