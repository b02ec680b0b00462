"""Rule-based URL filtering that falls back to link-graph host reputation when no rule matches.

Trust propagates from trusted hosts along outgoing links (Gyöngyi et al., "Combating Web Spam with TrustRank", 2004).
Distrust propagates backwards from blocked hosts to the hosts linking to them (Krishnan and Raj, "Web Spam Detection
with Anti-Trust Rank", 2006). Both are personalised PageRank and are computed together using only DataFrame operations.
"""

import string
import sys
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators.groups import skew_safe_join, with_group_aggregates
from shelfwatch.sources.scratch import materialize

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# HTML comments and scripts match without capturing, so links inside them are skipped.
_LINKED_HOST = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a(?=\s)[^<>]*?\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+))"""
)
_STEPS_PER_CHECKPOINT = 5


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for trust and distrust propagation, and the threshold for blocking a host.

    Each iteration propagates a ``damping`` fraction of a host's score. Propagation runs for at least ``steps``
    iterations, then continues until no new host is reached and no score's relative change exceeds ``tolerance``.
    A host is blocked if ``distrust / (trust + distrust)`` exceeds ``max_distrust_share``. Hosts with neither
    score are allowed.
    """

    damping: float = 0.85
    steps: int = 20
    max_distrust_share: float = 0.5
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError(
                "Scores settle only with a damping from 0 to below 1 and a tolerance above 0."
            )


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a small list of (verdict, host, path) tuples."""
    rule_structs = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.range(1).select(
        F.inline(
            rule_structs.cast(
                "array<struct<verdict: string, host: string, path: string>>"
            )
        )
    )


def extract_host(url: Column | str) -> Column:
    """Extract the host with ASCII letters lowercased, or an empty string if there is none.

    The host is the text after the first ``://``, up to the next ``/``, ``?`` or ``#``.
    """
    return _lower_ascii(_extract_url_part(url, 1))


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return an ``origin, target`` row for each page and each host its ``html`` links to. Null html yields no rows."""
    targets = F.array_remove(
        F.array_distinct(F.regexp_extract_all("html", F.lit(_LINKED_HOST))), ""
    )
    links = pages.select(
        extract_host("url").alias("origin"), F.explode(targets).alias("target")
    )
    return links.withColumn("target", _lower_ascii(F.col("target")))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    links: DataFrame,
    seeds: DataFrame | None = None,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Classify each ``url``, returning ``page_id, host, path, rule, verdict`` and the host's ``trust, distrust``.

    A rule (``verdict, host, path``) matches URLs on its host or any subdomain whose path starts with the rule's path.
    The longest match wins, and block rules win ties. If no rule matches, ``rule`` is null and the host's scores
    determine the verdict; see ``compute_host_scores`` for ``links`` and ``seeds``. By default, a host is a trusted
    seed if the rules allow more of its pages than they block, and a blocked seed if they block more.

    URLs that are null or lack ``://`` get an empty host and path and are allowed. Every row gets a verdict, including
    duplicates and rows with a null id. Rules containing nulls and extra columns are ignored. Any input may be empty.
    """
    urls = materialize(
        pages.select(
            "page_id",
            extract_host("url").alias("host"),
            _extract_url_part("url", 2).alias("path"),
        )
    )
    matching_rules = F.filter(
        "rules", lambda rule: F.col("path").startswith(rule["path"])
    )
    urls_with_rules = skew_safe_join(
        urls,
        materialize(_rules_by_host(urls, rules)),
        ["host"],
        spread_by=["page_id", "path"],
    )
    urls_with_rules = urls_with_rules.withColumn(
        "best", F.array_max(matching_rules)
    ).select(*urls.columns, "best.rule", "best.verdict")
    urls_with_rules = materialize(urls_with_rules)
    if seeds is None:
        net_allowed = F.expr(
            "count_if(verdict = 'allow') - count_if(verdict = 'block') AS balance"
        )
        seeds = (
            urls_with_rules.groupBy("host")
            .agg(net_allowed)
            .filter("balance != 0")
            .selectExpr("host", "balance > 0 AS trusted")
        )

    scores = materialize(compute_host_scores(links, seeds, propagation))
    scored_urls = skew_safe_join(
        urls_with_rules, scores, ["host"], spread_by=["page_id", "path"]
    ).fillna(0.0, ["trust", "distrust"])
    is_distrusted = (
        F.col("distrust")
        > (F.col("trust") + F.col("distrust")) * propagation.max_distrust_share
    )
    verdict = F.coalesce("verdict", F.when(is_distrusted, "block").otherwise("allow"))
    return scored_urls.select(
        *urls.columns, "rule", verdict.alias("verdict"), "trust", "distrust"
    )


def compute_host_scores(
    links: DataFrame,
    seeds: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Compute ``host, trust, distrust`` for every host reachable from ``seeds`` (``host, trusted``).

    ``links`` (``origin, target``) are deduplicated. Self-links and rows with a null or an empty host are ignored.
    Each score is normalised to sum to 1 over all hosts, which is equivalent to restarting the random walk from the
    seeds whenever it reaches a dangling node.
    """
    links = (
        links.select("origin", "target")
        .filter("origin != target AND origin != '' AND target != ''")
        .distinct()
    )
    bidirectional_edges = links.selectExpr(
        "stack(2, true, origin, target, false, target, origin) AS (trusted, host, next)"
    )
    node_keys = ["trusted", "host"]
    edges = materialize(
        with_group_aggregates(
            materialize(bidirectional_edges), node_keys, ["next"], degree=F.count("*")
        )
    )
    seeds = (
        seeds.select(*node_keys).filter("trusted IS NOT NULL AND host != ''").distinct()
    )
    scores = previous_scores = materialize(seeds.withColumn("score", F.lit(1.0)))
    # The restart mass equals the mass lost to damping, so no iterations are spent building up the total.
    restarts = scores.withColumn("score", F.lit(1.0 - propagation.damping))

    for step in count(1):
        contribution = F.col("score") * propagation.damping / F.col("degree")
        contributions = skew_safe_join(
            edges, scores, node_keys, ["next"], "inner"
        ).select("trusted", "next", contribution)
        scores = (
            restarts.union(contributions)
            .groupBy(*node_keys)
            .agg(F.sum("score").alias("score"))
        )
        if step % _STEPS_PER_CHECKPOINT == 0 or step == propagation.steps:
            scores = materialize(scores)
            if step >= propagation.steps and _has_converged(
                scores, previous_scores, propagation.tolerance
            ):
                break
            previous_scores = scores

    def normalize_score(trusted: bool) -> Column:
        score_sum = F.sum(
            F.when(F.col("trusted") == trusted, F.col("score")).otherwise(0.0)
        )
        return score_sum / (scores.agg(score_sum).first()[0] or 1.0)

    return scores.groupBy("host").agg(
        normalize_score(True).alias("trust"), normalize_score(False).alias("distrust")
    )


def _has_converged(
    scores: DataFrame, previous_scores: DataFrame, tolerance: float
) -> bool:
    """Return whether, since ``previous_scores``, no host was added and no relative change exceeds ``tolerance``.

    The tolerance is relative because verdicts depend on the ratio of two scores, however small they are.
    """
    joined = scores.join(
        previous_scores.withColumnRenamed("score", "earlier"),
        ["trusted", "host"],
        "left",
    )
    # Add an absolute tolerance, since rounding error alone could keep subnormal scores from ever converging.
    max_delta = F.col("score") * tolerance + sys.float_info.min
    return joined.filter(
        F.isnull("earlier") | (F.expr("abs(score - earlier)") > max_delta)
    ).isEmpty()


def _rules_by_host(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the rules for each host in ``urls`` and its parent domains, as structs that sort by precedence."""
    rules = (
        rules.select("verdict", _lower_ascii(F.col("host")).alias("domain"), "path")
        .dropna()
        .filter("domain != ''")
    )
    max_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domains = F.array_distinct(
        F.array(*(F.substring_index("host", ".", -n) for n in range(1, max_labels + 1)))
    )
    host_domains = (
        urls.select("host").distinct().withColumn("domain", F.explode(domains))
    )
    rule = F.expr(
        "struct(length(domain || path) AS length, verdict, domain || path AS rule, path)"
    )
    matched = skew_safe_join(
        host_domains, rules, ["domain"], spread_by=["host"], how="inner"
    )
    return matched.groupBy("host").agg(F.collect_set(rule).alias("rules"))


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, group), F.lit(""))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
