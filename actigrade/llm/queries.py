"""Queries that run the corpus operators with production settings on a directory of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    expr,
    format_string,
    lit,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from actigrade.llm.exact_dedup import find_exact_duplicates
from actigrade.llm.jaccard_join import find_similar_documents
from actigrade.llm.language_id import (
    ByteNetwork,
    identify_languages,
    train_language_model,
)
from actigrade.llm.mixing import (
    MixPlan,
    assign_cyclic_weights,
    compute_document_sizes,
    plan_mix,
)
from actigrade.llm.periodic_runs import RUN_FIELDS, collapse_runs, strongest_run
from actigrade.llm.quality_classifier import score_quality, train_quality_model
from actigrade.llm.repetition import evaluate_repetition
from actigrade.llm.sentence_pieces import encode_pieces
from actigrade.llm.simhash_dedup import find_near_duplicates
from actigrade.llm.substring_dedup import remove_duplicate_substrings
from actigrade.llm.texts import DOC_ID, TEXT
from actigrade.llm.token_store import TokenStore
from actigrade.llm.url_filter import (
    find_hosts_by_keyword,
    apply_url_rules,
    read_host_list,
)
from actigrade.llm.whitening import (
    EMBEDDING,
    deduplicate_vectors,
    fit_whitening,
    identity_error,
    whiten,
)
from actigrade.queries.inputs import table

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_ID = 2
SOURCE_WEIGHTS = (1, 2, 3)

# URL allow and block rules for the crawl.
URL_RULE_SCHEMA = "verdict string, host string, path string"
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# Hostname keywords that indicate gambling, adult, spam and tracking sites.
BLOCKED_WORDS = "ads adult bets betting casino escort gambling pills poker porn spam tracker xxx".split()


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    if not (directory := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(directory, filename)


def _in_fold(n_folds: int, fold: int) -> Column:
    return (crc32(col(DOC_ID).cast("string")) % n_folds).eqNullSafe(fold)


def train_corpus_language_model(docs: DataFrame) -> ByteNetwork:
    """Train the language identification model on a corpus, holding out one of five folds."""
    return train_language_model(docs.filter(~_in_fold(5, 0)))


def plan_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a corpus-sized mix with source weights cycling through 1, 2, 3 and at most three epochs per source."""
    sizes = compute_document_sizes(docs)
    return plan_mix(sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's size and target, and the words it contributes to the mix."""
    return plan_training_mix(table(spark, data_dir, "documents")).summary()


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the document with the largest id as the one to keep."""
    return find_exact_duplicates(table(spark, data_dir, "documents")).drop("n_chunks")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and the minimum id in its connected component (Jaccard >= 0.8)."""
    return find_similar_documents(table(spark, data_dir, "documents"))


def summarise_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, strongest run, and digests of all runs and of the collapsed text."""
    lines = transform(
        "runs",
        lambda run: format_string("%d,%d,%d\n", *(run[name] for name in RUN_FIELDS)),
    )
    runs_df = collapse_runs(docs.select(DOC_ID, TEXT)).withColumn(
        "best", strongest_run(col("runs"))
    )
    return runs_df.select(
        DOC_ID,
        size("runs").cast("long").alias("n_runs"),
        "best.*",
        expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def build_whitening_report(embeddings: DataFrame) -> DataFrame:
    """Whiten integer embeddings and return one row per `vec_id` and component, with fit metrics.

    `deviation` is n squared times the vector's squared distance from the mean. It is exact, or null on 64-bit overflow.
    """
    deduplicated_df = deduplicate_vectors(embeddings)
    model = fit_whitening(deduplicated_df)
    n = lit(model.n).cast("long")
    sums = lit(list(map(str, model.sums))).try_cast("array<long>")
    residuals = zip_with(
        EMBEDDING, sums, lambda x, total: try_subtract(try_multiply(n, x), total)
    )
    deviation = aggregate(
        residuals, lit(0).cast("long"), lambda acc, x: try_add(acc, try_multiply(x, x))
    )
    whitened_df = whiten(embeddings.select("vec_id", EMBEDDING), model).withColumn(
        "deviation", deviation
    )
    return whitened_df.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "value")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        col("value").alias("whitened"),
        lit(model.explained.tolist())
        .cast("array<double>")[col("place")]
        .alias("explained"),
        lit(identity_error(deduplicated_df, model)).alias("identity_error"),
    )
