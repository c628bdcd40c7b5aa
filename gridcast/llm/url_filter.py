"""Allow or block web pages based on URL rules and link-based host reputation, using only built-in Spark functions.

Trust propagates along outbound links from trusted hosts (Gyöngyi, Garcia-Molina and Pedersen, 2004), and distrust
backwards along links to blocked hosts (Krishnan and Raj, 2006). Both are personalised PageRank over the host graph.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.operators.joins import null_safe_join
from gridcast.scratch import Succession, materialize, self_contained

ALLOW, BLOCK = "allow", "block"

# A host is a blocked seed if its name, split on dots and hyphens, contains one of these words.
BLOCKED_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "gambling",
    "pills",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'<>\s]+)"""
)
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def classify_pages(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    *,
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    min_distrust: float = 0.01,
    damping: float = 0.85,
    hops: int = 20,
) -> DataFrame:
    """Classify each page (``page_id``, ``url``, ``html``) as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, and the host's ``trust`` and ``distrust``. The
    longest matching rule applies, with ties resolved in favour of blocking. If no rule matches, a page is blocked
    when its host's distrust is at least ``min_distrust`` and exceeds its trust.

    A host is a blocked seed if its name has one of the ``blocked_words`` or rules block most of its pages. Otherwise
    it is a trusted seed if rules allow some of its pages and block none. ``seeds``, with the columns ``host`` and
    ``verdict``, adds curated lists of any size and takes precedence; a host on both lists is blocked.

    A URL that is null or has no ``://`` gets an empty host and path, is excluded from the graph and is allowed. Null
    HTML has no links. Duplicate rows and null ids are classified normally, empty input produces no rows, and
    other columns are ignored.
    """
    host = _lower_case(
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH, 1)
    )
    path = F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH, 2)
    parsed_df = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    labelled_df = parsed_df.withColumn("fit", _longest_matching_rule(rules)).select(
        "*", "fit.rule", "fit.verdict"
    )

    scores = propagate(
        extract_host_links(parsed_df),
        _seeds(labelled_df, seeds, blocked_words),
        damping,
        hops,
    )
    scored_df = null_safe_join(labelled_df, scores, ["host"]).fillna(
        0.0, ["trust", "distrust"]
    )
    is_distrusted = (F.col("distrust") >= min_distrust) & (
        F.col("distrust") > F.col("trust")
    )
    verdict = F.coalesce("verdict", F.when(is_distrusted, BLOCK).otherwise(ALLOW))
    return scored_df.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust"
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct (``host``, ``target``) edges for links to other hosts in each page's ``html``."""
    targets = F.array_distinct(F.regexp_extract_all("html", F.lit(_LINKED_HOST), 1))
    links = pages.select("host", F.explode(targets).alias("target")).withColumn(
        "target", _lower_case(F.col("target"))
    )
    return links.filter(
        (F.col("host") != "") & (F.col("host") != F.col("target"))
    ).distinct()


@self_contained
def propagate(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, hops: int = 20
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every ``host`` within ``hops`` links of a seed.

    Each seed (``host``, ``verdict``) starts with a score of 1, so scores do not shrink as the graph grows. A host
    retains ``1 - damping`` of its incoming score and splits the rest evenly across its edges; dangling nodes drop
    the rest. Both scores propagate in the same iterations. Sums are partially aggregated before each shuffle, so
    the cost of a hub is only proportional to its link count.
    """
    links = materialize(links, "links")
    forward_edges = links.select(F.lit(ALLOW).alias("verdict"), "host", "target")
    edges = forward_edges.union(links.select(F.lit(BLOCK), "target", "host"))
    keys = ["verdict", "host"]
    edge_weights = edges.groupBy(keys).agg((damping / F.count("*")).alias("part"))
    edges = materialize(null_safe_join(edges, edge_weights, keys), "steps")

    checkpointer = Succession("scores")
    scores = checkpointer.replace(
        seeds.select(*keys, F.lit(1.0).alias("received"), F.lit(1.0).alias("fresh"))
    )
    for _ in range(hops):
        active_edges = edges.join(scores.filter(F.col("fresh") > 0), keys)
        contributions = active_edges.select(
            "verdict", "target", *[F.col("fresh") * F.col("part")] * 2
        )
        grouped = (
            scores.withColumn("fresh", F.lit(0.0)).union(contributions).groupBy(keys)
        )
        scores = checkpointer.replace(
            grouped.agg(
                F.sum("received").alias("received"), F.sum("fresh").alias("fresh")
            )
        )
        if scores.filter(F.col("fresh") > 0).isEmpty():
            break

    def compute_score(verdict: str) -> Column:
        """Return the retained score, rounded so that summation order cannot change a verdict."""
        return F.round(
            (1 - damping)
            * F.sum(
                F.when(F.col("verdict") == verdict, F.col("received")).otherwise(0)
            ),
            12,
        )

    return scores.groupBy("host").agg(
        compute_score(ALLOW).alias("trust"), compute_score(BLOCK).alias("distrust")
    )


def _lower_case(host: Column) -> Column:
    return F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict must be {ALLOW} or {BLOCK}.")
    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), rule.verdict == BLOCK, rule),
        reverse=True,
    )
    entries = [
        (rule.host + rule.path, rule.verdict, f".{rule.host}", rule.path)
        for rule in sorted_rules
    ]
    rule_array = F.array(*(F.struct(*map(F.lit, entry)) for entry in entries))
    rule_array = rule_array.cast(
        "array<struct<rule:string,verdict:string,suffix:string,prefix:string>>"
    )
    dotted_host = F.concat(F.lit("."), "host")
    matches = F.filter(
        rule_array,
        lambda rule: dotted_host.endswith(rule["suffix"])
        & F.col("path").startswith(rule["prefix"]),
    )
    return F.get(matches, 0)


def _seeds(
    labelled_df: DataFrame, curated_df: DataFrame | None, blocked_words: Sequence[str]
) -> DataFrame:
    num_allowed = F.count_if(F.col("verdict") == ALLOW)
    num_blocked = F.count_if(F.col("verdict") == BLOCK)
    has_blocked_word = F.arrays_overlap(
        F.split("host", "[.-]"), F.lit(list(blocked_words)).cast("array<string>")
    )
    verdict = F.when(has_blocked_word | (2 * num_blocked > F.count("*")), BLOCK).when(
        (num_allowed > 0) & (num_blocked == 0), ALLOW
    )
    derived_seeds = (
        labelled_df.filter(F.col("host") != "")
        .groupBy("host")
        .agg(verdict.alias("verdict"))
        .dropna()
    )
    if curated_df is None:
        return derived_seeds
    curated_seeds = curated_df.filter(
        F.isnotnull("host") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    curated_seeds = curated_seeds.groupBy(_lower_case(F.col("host")).alias("host")).agg(
        F.max("verdict").alias("verdict")
    )
    return curated_seeds.union(derived_seeds.join(curated_seeds, "host", "left_anti"))
