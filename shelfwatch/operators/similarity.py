"""An exact similarity join on word sets that avoids an all-pairs comparison.

Input rows have a unique ``id`` and ``words``, a sorted array without duplicates. Two sets are similar if their
Jaccard similarity is at least 0.8.

Short sets are joined on their *cores*, the subsets obtained by removing up to two words. Two sets are similar
if and only if they share a core with at least four words for each word removed from either set. This produces
no false positives, regardless of word frequency.

Long sets have too many cores to enumerate. Instead, similar sets must share a *signature*: three of their rarest
words that hash to the same class (Wang et al., "Local Similarity Search for Unstructured Text", 2016). Unrelated
sets rarely share one, and the resulting candidate pairs are then verified.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.groups import skew_safe_join, with_group_aggregates
from shelfwatch.sources.scratch import materialize

# A similar set can be missing up to 20% of a set's words, which is at most two words up to this size.
_MAX_SHORT_SET_SIZE = 14
# 80% of the minimum long set size.
_MIN_LONG_SET_MATCH_SIZE = 12
_WORDS_PER_PARTITION = 12


def find_similar_pairs(word_sets: DataFrame) -> DataFrame:
    """Return each pair of similar sets once, as ids ``a`` and ``b`` with their Jaccard ``similarity``."""
    cores = _generate_core_subsets(word_sets)
    core_index = cores.selectExpr("core", "removed AS partner_removed", "id AS b")
    probes = cores.selectExpr(
        "*", "explode(sequence(0, least(removed, spare))) AS partner_removed"
    )
    # A pair's largest shared core is its intersection, so the maximum ratio is the Jaccard similarity.
    pairs = (
        skew_safe_join(
            probes,
            core_index,
            ["core", "partner_removed"],
            spread_by=["id"],
            how="inner",
        )
        .filter("id != b")
        .groupBy(F.expr("least(id, b) AS a"), F.expr("greatest(id, b) AS b"))
        .agg(F.expr("max(kept / (kept + removed + partner_removed)) AS similarity"))
    )
    signatures = compute_long_set_signatures(word_sets)
    return (
        pairs
        if signatures.isEmpty()
        else pairs.union(
            _verify_candidates(
                find_signature_matches(signatures, signatures), word_sets
            )
        )
    )


def build_similarity_edges(word_sets: DataFrame) -> DataFrame:
    """Build edges ``(a, b)`` with the same connected components as ``find_similar_pairs``, without listing every pair.

    If a set has any match on a core, it also matches that core's hub, the set with the fewest words removed.
    One edge to the hub is therefore enough.
    """
    cores_with_hub = with_group_aggregates(
        _generate_core_subsets(word_sets),
        ["core"],
        spread_by=["id"],
        hub=F.expr("min(struct(removed, id))"),
    )
    edges = cores_with_hub.filter("hub.removed <= spare").selectExpr(
        "id AS a", "hub.id AS b"
    )
    signatures = compute_long_set_signatures(word_sets)
    return (
        edges
        if signatures.isEmpty()
        else edges.union(_build_long_set_edges(signatures, word_sets))
    )


def compute_long_set_signatures(word_sets: DataFrame) -> DataFrame:
    """Compute signatures for sets that are long or could match a long set, with an overlap upper bound in ``share``.

    Uses prefix filtering on words sorted by ascending frequency. A set is missing at most 20% of a similar set's
    words, so their first ``2 * classes + 1`` shared words lie within the first ``n DIV 5 + 2 * classes + 1`` words of
    each, and three of those must hash to the same class. The number of classes is a power of two that scales with
    the size of the larger set, which keeps the signature count close to the word count.
    """
    tokens = word_sets.filter(f"size(words) >= {_MIN_LONG_SET_MATCH_SIZE}").selectExpr(
        "id", "size(words) AS n", "explode(words) AS word"
    )
    class_counts = f"transform(array(n, n + n DIV 4), m -> shiftleft(1, length(bin(m DIV {_WORDS_PER_PARTITION})) - 1))"
    return materialize(
        with_group_aggregates(tokens, ["word"], spread_by=["id"], sets=F.count("*"))
        .withColumn(
            "place", F.expr("row_number() OVER (PARTITION BY id ORDER BY sets, word)")
        )
        .withColumn("classes", F.explode(F.array_distinct(F.expr(class_counts))))
        # Words unique to one set count toward the prefix length but can never match.
        .filter("place <= n DIV 5 + 2 * classes + 1 AND sets > 1")
        .groupBy("id", "n", "classes", F.expr("pmod(xxhash64(word), classes)"))
        .agg(F.expr("sort_array(collect_list(struct(place, word))) AS rare"))
        .filter("size(rare) >= 3")
        .selectExpr("*", "explode(sequence(2, size(rare) - 1)) AS k")
        .selectExpr("*", "explode(sequence(1, k - 1)) AS j")
        .selectExpr("*", "explode(sequence(0, j - 1)) AS i")
        .selectExpr(
            *("id", "n"),
            "xxhash64(classes, rare[i].word, rare[j].word, rare[k].word) AS signature",
            "2 * classes + 1 + n - rare[k].place AS share",
        )
    )


def find_signature_matches(probes: DataFrame, signatures: DataFrame) -> DataFrame:
    """Return candidate pairs ``(a, b)`` that include a long set, share a signature and can reach the required overlap."""
    is_long = f"n > {_MAX_SHORT_SET_SIZE}"
    signature_index = signatures.selectExpr(
        "signature", f"{is_long} AS long_partner", "struct(id, n, share) AS partner"
    )
    exploded_probes = probes.selectExpr(
        "*", f"explode(if({is_long}, array(true, false), array(true))) AS long_partner"
    )
    return (
        skew_safe_join(
            exploded_probes,
            signature_index,
            ["signature", "long_partner"],
            spread_by=["id"],
            how="inner",
        )
        .filter(
            "id != partner.id AND 9 * least(n, share, partner.n, partner.share) >= 4 * (n + partner.n)"
        )
        .selectExpr("least(id, partner.id) AS a", "greatest(id, partner.id) AS b")
    )


def _generate_core_subsets(word_sets: DataFrame) -> DataFrame:
    """Generate each short set's cores, with ``kept`` and ``removed`` word counts and the ``spare`` removal budget."""
    # Remove the words at indexes i and j > i; an index of -1 removes nothing.
    return (
        word_sets.filter(f"size(words) BETWEEN 1 AND {_MAX_SHORT_SET_SIZE}")
        .selectExpr("id", "words", "size(words) AS n")
        .selectExpr("*", "explode(sequence(-1, if(n >= 5, n - 1, -1))) AS j")
        .selectExpr("*", "explode(sequence(-1, if(n >= 10 AND j > 0, j - 1, -1))) AS i")
        .withColumn("removed", F.expr("int(i >= 0) + int(j >= 0)"))
        .selectExpr(
            "id",
            "array_join(filter(words, (word, place) -> place NOT IN (i, j)), ' ') AS core",
            "n - removed AS kept",
            "removed",
            "int((n - removed) DIV 4) - removed AS spare",
        )
    )


def _verify_candidates(candidates: DataFrame, word_sets: DataFrame) -> DataFrame:
    """Deduplicate ``candidates`` and return the pairs that meet the Jaccard threshold, with their ``similarity``."""
    pairs = materialize(candidates.distinct())
    for side, other_side in (("a", "b"), ("b", "a")):
        pairs = skew_safe_join(
            pairs,
            word_sets.selectExpr(f"id AS {side}", f"words AS words_{side}"),
            [side],
            [other_side],
        )
    return (
        pairs.withColumn("shared", F.expr("size(array_intersect(words_a, words_b))"))
        .withColumn("either", F.expr("size(words_a) + size(words_b) - shared"))
        .filter("5 * shared >= 4 * either")
        .selectExpr("a", "b", "shared / either AS similarity")
    )


def _build_long_set_edges(signatures: DataFrame, word_sets: DataFrame) -> DataFrame:
    """Build edges for long sets, skipping comparisons between sets that both match a signature's hub (lowest id)."""
    signatures_with_hub = with_group_aggregates(
        signatures, ["signature"], spread_by=["id"], hub=F.min("id")
    )
    hub_edges = materialize(
        _verify_candidates(
            signatures_with_hub.selectExpr("hub AS a", "id AS b"), word_sets
        )
    )
    unmatched = signatures_with_hub.join(
        hub_edges.selectExpr("a AS hub", "b AS id"), ["hub", "id"], "left_anti"
    )
    return hub_edges.union(
        _verify_candidates(find_signature_matches(unmatched, signatures), word_sets)
    ).select("a", "b")
