"""Apply URL allow and block rules with a Bloom filter cascade lookup instead of a join.

Each rule is encoded as a key of verdict, host and path. Each URL is expanded into candidate keys that combine its host
suffixes with its path prefixes. The cascade is built to be exact over the universe of all pages' candidate keys. Pages
are scanned twice and never shuffled, so even a host with a third of all pages causes no data skew.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_overlap,
    arrow_udf,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from actigrade.llm.bloom import MAX_KEYS, BloomCascade
from actigrade.llm.frames import make_unique_column_name
from actigrade.llm.texts import Texts, list_array, lengths_to_offsets
from actigrade.runtime import materialize

ALLOW = "allow"
BLOCK = "block"
BLOCKED_HOST = "host"
MAX_KEY_SHAPES = 10_000

UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages_df: DataFrame,
    rules_df: DataFrame,
    blocked_hosts_df: DataFrame | None = None,
    keys_per_cascade: int = MAX_KEYS,
) -> DataFrame:
    """Add `host`, `path`, the matching `rule` (host and path, or null) and the `verdict` for each `url`.

    `rules_df` has `verdict` (allow or block), `host` and `path`. A rule matches its host and all subdomains if its
    path is a prefix of the URL's. The longest rule takes precedence; ties go to the longer host, then to block.
    If no rule matches, a page is allowed unless its host or a parent domain is a `host` in `blocked_hosts_df`.

    The host extends from the first `://` to `/`, `?`, `#` or the end, and is ASCII-lowercased. The path extends from
    there to `?`, `#` or the end. If a URL is null or lacks `://`, both are empty and it is allowed. Rules without a
    host are ignored, and a null path matches every path. An unknown verdict or a non-empty path that does not start
    with `/` raises ValueError.

    Rows are evaluated independently, so duplicates are preserved. The number of keys does not grow with URL length.
    Existing columns with the four output names are replaced and all others are kept. Empty input produces an empty
    result. More than `keys_per_cascade` keys are applied in multiple passes to bound the broadcast size.
    """
    entries_df = materialize(_entries(rules_df, blocked_hosts_df))
    candidate_keys = _build_candidate_keys(entries_df)
    matches_col = make_unique_column_name(pages_df, "hits")
    result_df = pages_df.withColumns(
        {**_extract_url_parts(), matches_col: array().cast("array<binary>")}
    )
    universe_df = result_df.select(explode(candidate_keys).alias("key"))
    rule_keys_df = entries_df.select(
        _build_lookup_key(*map(col, entries_df.columns)).alias("key")
    )
    n_passes = math.ceil(rule_keys_df.count() / keys_per_cascade)
    for pass_index in range(n_passes):
        cascade = BloomCascade.of(
            rule_keys_df.filter(pmod(F.hash("key"), lit(n_passes)) == pass_index),
            universe_df,
        )
        result_df = materialize(result_df) if pass_index else result_df
        result_df = result_df.withColumn(
            matches_col,
            concat(matches_col, _filter_listed_keys(candidate_keys, cascade)),
        )

    matches = transform(matches_col, _to_precedence_struct)
    best_match = array_max(F.filter(matches, lambda match: match.kind != BLOCKED_HOST))
    verdict = coalesce(
        best_match.kind, when(size(matches_col) > 0, BLOCK).otherwise(ALLOW)
    )
    return result_df.withColumns({"rule": best_match.rule, "verdict": verdict}).drop(
        matches_col
    )


def read_host_list(spark: SparkSession, path: str) -> DataFrame:
    """Read blocklist text files of any size into a DataFrame with a `host` column.

    Each line is either a host or an IP address followed by hosts (hosts file format). `#` starts a comment.
    """
    hostnames = regexp_replace("value", r"#.*|^\s*([\d.]+|\S*:\S*)\s+(?=[^\s#])", "")
    return spark.read.text(path).select(
        explode(regexp_extract_all(hostnames, lit(r"\S+"), 0)).alias("host")
    )


def find_hosts_by_keyword(pages_df: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return each distinct `host` that contains one of `keywords` as a token delimited by dots or hyphens."""
    hosts_df = pages_df.select(_extract_url_parts()["host"].alias("host"))
    return hosts_df.filter(
        arrays_overlap(split("host", r"[.-]"), lit(list(keywords)))
    ).distinct()


def _extract_url_parts() -> dict[str, Column]:
    host, path = (
        coalesce(regexp_extract("url", HOST_AND_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    return {"host": _ascii_lower(host), "path": path}


def _ascii_lower(text: Column) -> Column:
    return translate(text, UPPER_CASE, UPPER_CASE.lower())


def _build_lookup_key(kind: Column, host: Column, path: Column) -> Column:
    return concat(kind, lit(" "), host, path).cast("binary")


def _to_precedence_struct(key: Column) -> Column:
    """Parse a lookup key into a struct that sorts by rule precedence."""
    parts = split(key.cast("string"), " ", 2)
    kind, rule = parts[0].alias("kind"), parts[1]
    return struct(
        length(rule), length(substring_index(rule, "/", 1)), kind, rule.alias("rule")
    )


def _entries(rules_df: DataFrame, blocked_hosts_df: DataFrame | None) -> DataFrame:
    """Validate the rules and union them with the blocked hosts as distinct `kind, host, path` rows."""
    path = coalesce("path", lit(""))
    is_valid = col("verdict").isin(ALLOW, BLOCK) & ((path == "") | path.startswith("/"))
    if invalid := rules_df.filter(~is_valid.eqNullSafe(True)).first():
        raise ValueError(
            f"A rule needs the verdict allow or block, and a path that starts with '/': {invalid}"
        )
    entries_df = rules_df.select(
        col("verdict").alias("kind"), "host", path.alias("path")
    )
    if blocked_hosts_df is not None:
        entries_df = entries_df.union(
            blocked_hosts_df.select(lit(BLOCKED_HOST), "host", lit(""))
        )
    return (
        entries_df.filter(col("host") != "")
        .withColumn("host", _ascii_lower(col("host")))
        .distinct()
    )


def _build_candidate_keys(entries_df: DataFrame) -> Column:
    """Build a page's candidate keys, one per distinct entry shape (kind, host label count and path length)."""
    host_depth = size(split("host", r"\."))
    shapes = (
        entries_df.select("kind", host_depth, length("path"))
        .distinct()
        .limit(MAX_KEY_SHAPES + 1)
        .collect()
    )
    if len(shapes) > MAX_KEY_SHAPES:
        raise ValueError(
            f"The rules have over {MAX_KEY_SHAPES} combinations of host depth and path length"
        )
    kinds, host_depths, path_lengths = (
        lit([shape[field] for shape in shapes]) for field in range(3)
    )

    def build_key(kind: Column, index: Column) -> Column:
        host_suffix = call_function(
            "substring_index", col("host"), lit("."), -host_depths[index]
        )
        return _build_lookup_key(kind, host_suffix, left("path", path_lengths[index]))

    return transform(kinds, build_key)


def _filter_listed_keys(keys: Column, cascade: BloomCascade) -> Column:
    def filter_keys(key_lists):
        flat_keys = key_lists.flatten()
        is_listed = cascade.contains(list(Texts.of(flat_keys)))
        offsets = lengths_to_offsets(is_listed)[
            lengths_to_offsets(key_lists.value_lengths().to_numpy())
        ]
        return list_array(offsets, flat_keys.filter(pa.array(is_listed)))

    return arrow_udf(filter_keys, "array<binary>")(keys)
