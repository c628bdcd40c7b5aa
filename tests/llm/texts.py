"""Text data and helpers for tests. All texts, including the malformed and edited ones, are synthetic."""

import random
from collections import Counter

from gridcast.operators.reshape import from_records

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "north": "skjo vik heim dal bjor ny gar ulf øy".split(),
    "south": "ca la mi to ria zzo ne pe lla".split(),
    "east": "ско ва ни то ра ли пре де жу".split(),
    "west": "wyn dd llan gwy th aber cw rh oed".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "x",
    "It's  we'll\n\n'Re I'M  ",
    "12 345,6 \u0663\u00bd -- ?!",
    "a\u00a0 b\u2003\n c\u0085 d\u3000 \u1680 e \x1c f\x00g",
    "e\u0301 \u0301x ΟΔΟΣ İß 漢字かな 👩‍👩‍👧 \U0010ffff",
    "<|endoftext|> x<|startoftext|>",
    "a" * 1001 + " " * 300 + "ab" * 700,
]


def generate_words(num_words: int, seed: int, language: str = "south") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int, language: str = "south") -> str:
    return " ".join(generate_words(num_words, seed, language))


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_texts_df(spark, texts, extra_rows=()):
    """Build a multi-partition DataFrame of ``texts`` with IDs from 0, plus (doc_id, text) pairs from ``extra_rows``."""
    return from_records(
        spark, [*enumerate(texts), *extra_rows], "doc_id long, text string"
    ).repartition(3)


def shingle_counts(text: str | None, length: int = 5) -> Counter:
    words = (text or "").lower().split()
    starts = range(max(len(words) - length + 1, min(len(words), 1)))
    return Counter(tuple(words[start : start + length]) for start in starts)


def jaccard(left: Counter, right: Counter) -> float:
    return len(left.keys() & right.keys()) / max(len(left.keys() | right.keys()), 1)


def reference_component_labels(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component by propagating labels until convergence."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while mismatched_edges := [
        (left, right) for left, right in edges if labels[left] != labels[right]
    ]:
        for left, right in mismatched_edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return labels


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
