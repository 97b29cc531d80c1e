"""URL filtering with allow and block rules, falling back to gradient-boosted trees when no rule matches."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vanewatch.llm.steps import stored

ALLOW, BLOCK = "allow", "block"
# Hostname keywords that indicate adult, advertising, gambling, pharmacy, piracy and spam sites.
UNWANTED_HOST_WORDS = (
    *("adult", "porn", "xxx"),
    *("ads", "adserver", "tracker"),
    *("bets", "betting", "casino", "poker"),
    *("pills", "viagra"),
    *("torrent", "warez"),
    *("phishing", "spam"),
)

_SUFFIX_COLUMNS = ("top_level", "domain", "extension")
_NUM_FOLDS = 4
# Pseudo-count used to smooth each suffix's block rate towards the overall rate.
_PRIOR_URLS = 10
# MLlib samples per partition, so a fixed partition count makes the model independent of the cluster.
_FIT_PARTITIONS = 4


class Rule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


def extract_host(url: str | Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: str | Column) -> Column:
    """Extract the path, up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def has_host_word(
    url: str | Column, words: Sequence[str] = UNWANTED_HOST_WORDS
) -> Column:
    """Check whether any alphabetic token of the host is in ``words``: a weak label when no curated list is available."""
    return F.arrays_overlap(F.split(extract_host(url), "[^a-z]+"), F.lit(list(words)))


@dataclass(frozen=True)
class UrlFilter:
    """Boosted trees with the suffix statistics they were fitted on. Without trees, every URL scores ``base_rate``."""

    trees: GBTClassificationModel | None
    suffixes: Mapping[str, DataFrame]
    base_rate: float

    def judge(
        self,
        pages: DataFrame,
        rules: Sequence[Rule] = (),
        threshold: float = 0.5,
        id_column: str = "page_id",
        url_column: str = "url",
    ) -> DataFrame:
        """Classify each row, returning its id, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

        The longest matching rule applies, with ties broken by rule order. If none matches, URLs scoring at least
        ``threshold`` are blocked. Null URLs are treated as empty, and URLs are not truncated. Null ids and duplicate
        rows are preserved, other columns are ignored, and empty input gives empty output.

        The statistics tables are materialised, so Spark broadcasts the small ones. For larger ones, the fold salts
        the join key and Spark's skew join optimisation splits the partitions of a dominant domain.
        """
        urls = _parse_url_parts(
            pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"))
        )
        if self.trees is None:
            scored = urls.withColumn("block_score", F.lit(self.base_rate))
        else:
            scored = self.trees.transform(
                _with_features(urls, self.suffixes, self.base_rate)
            )
            scored = scored.withColumn("block_score", vector_to_array("probability")[1])
        model_verdict = F.when(F.col("block_score") >= threshold, BLOCK).otherwise(
            ALLOW
        )
        return scored.withColumn("ruling", _match_rules(rules)).select(
            F.col("id").alias(id_column),
            "host",
            "path",
            "ruling.rule",
            F.coalesce("ruling.verdict", model_verdict).alias("verdict"),
            "block_score",
        )


def fit_url_filter(
    examples: DataFrame,
    url_column: str = "url",
    max_examples: int = 50_000,
    trees: int = 20,
    max_depth: int = 5,
) -> UrlFilter:
    """Fit a URL filter on rows with a ``label`` (1 = block).

    Suffix statistics use all labelled URLs, while the trees are fitted on a hash-based sample of up to
    ``max_examples``. Unlabelled rows are ignored. URLs are deduplicated and labelled as blocked if any duplicate is.
    If either class is missing, no trees are fitted.
    """
    labelled = examples.select(
        F.coalesce(url_column, F.lit("")).alias("url"), F.col("label").cast("int")
    )
    urls = stored(
        labelled.filter("label IN (0, 1)")
        .groupBy("url")
        .agg(F.max("label").alias("label"))
    )
    n_urls, base_rate = urls.agg(
        F.count("*"), F.coalesce(F.avg("label"), F.lit(0.0))
    ).first()
    suffix_stats = {
        column: stored(
            _suffix_statistics(_parse_url_parts(urls), column, n_urls, base_rate)
        )
        for column in _SUFFIX_COLUMNS
    }
    if base_rate in (0.0, 1.0):
        return UrlFilter(None, suffix_stats, base_rate)

    sample = _with_features(
        _parse_url_parts(urls.orderBy(F.xxhash64("url"), "url").limit(max_examples)),
        suffix_stats,
        base_rate,
    )
    repartitioned = sample.repartitionById(
        _FIT_PARTITIONS, F.hash("url")
    ).sortWithinPartitions("url")
    train_df = repartitioned.select("label", "features").checkpoint()
    classifier = GBTClassifier(
        maxIter=trees, maxDepth=max_depth, stepSize=0.2, minInstancesPerNode=2, seed=0
    )
    return UrlFilter(classifier.fit(train_df), suffix_stats, base_rate)


def _match_rules(rules: Sequence[Rule]) -> Column:
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    rule_matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _parse_url_parts(df: DataFrame) -> DataFrame:
    parsed = df.withColumns(
        {
            "url": F.coalesce("url", F.lit("")),
            "host": extract_host("url"),
            "path": extract_path("url"),
        }
    )
    return parsed.withColumns(
        {
            "top_level": F.substring_index("host", ".", -1),
            "domain": F.substring_index("host", ".", -2),
            "extension": F.regexp_extract("path", r"\.([A-Za-z0-9]{1,8})$", 1),
            "fold": F.pmod(F.xxhash64("url"), F.lit(_NUM_FOLDS)).cast("int"),
        }
    )


def _suffix_statistics(
    urls: DataFrame, column: str, n_urls: int, base_rate: float
) -> DataFrame:
    """Compute each suffix's frequency and smoothed block rate out of fold, to avoid target leakage."""
    other_folds = F.array_remove(F.lit(list(range(_NUM_FOLDS))), F.col("fold"))
    block_rate = (F.sum("label") + _PRIOR_URLS * base_rate) / (
        F.count("*") + _PRIOR_URLS
    )
    grouped = urls.withColumn("fold", F.explode(other_folds)).groupBy(column, "fold")
    return grouped.agg(
        (F.count("*") / n_urls).alias(f"{column}_share"),
        block_rate.alias(f"{column}_blocked"),
    )


def _with_features(
    urls: DataFrame, suffix_stats: Mapping[str, DataFrame], base_rate: float
) -> DataFrame:
    query = F.regexp_extract("url", r"^[^?#]*\?([^#]*)", 1)
    features = [
        *(F.length(part) for part in ("url", "host", "path", query)),
        *(
            _count_matches(part, "[0-9]") / F.greatest(F.length(part), F.lit(1))
            for part in ("url", "host", "path")
        ),
        *(_entropy(F.col(part)) for part in ("url", "host")),
        _count_matches("path", "[^/]+"),
        _count_matches("host", "[^.]+"),
        _count_matches("host", "-"),
        _count_matches("host", "[aeiou]") / F.greatest(F.length("host"), F.lit(1)),
        _count_matches("url", "[%@~_]"),
        _count_matches(query, "[^&;]+"),
        F.col("url").startswith("https:"),
    ]
    for column, stats_df in suffix_stats.items():
        urls = urls.join(stats_df, [column, "fold"], "left")
        features += [
            F.coalesce(f"{column}_share", F.lit(0.0)),
            F.coalesce(f"{column}_blocked", F.lit(base_rate)),
        ]
    return urls.withColumn(
        "features",
        array_to_vector(F.array(*[feature.cast("double") for feature in features])),
    )


def _count_matches(text: str | Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy of a text's characters, in bits."""
    characters = F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)."), 0))
    probabilities = F.transform(
        characters,
        lambda character: 1 - F.length(F.replace(text, character)) / F.length(text),
    )
    return F.aggregate(probabilities, F.lit(0.0), lambda acc, p: acc - p * F.log2(p))
