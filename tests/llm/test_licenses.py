"""Tests for license detection against a brute-force comparison of every segment with every template."""

import random
import re

import pytest
from pyspark.sql import functions as F

from gridcast.llm import licenses, queries
from gridcast.llm.license_templates import TEMPLATES, Template
from tests.compare import to_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_texts_df,
    get_executed_plan,
    generate_text,
)


def longest_template_text(license_id):
    return max(
        (template.text for template in TEMPLATES if template.license == license_id),
        key=len,
    )


def bigrams(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:]))


TEMPLATE_BIGRAMS = [
    (template.license, bigrams(template.text)) for template in TEMPLATES
]
KNOWN_BIGRAMS = set().union(
    *(template_bigrams for _, template_bigrams in TEMPLATE_BIGRAMS)
)


def find_nearest_template(segment_bigrams):
    """Return the nearest template's negated Dice score, license and cost (unmatched minus matched segment bigrams)."""
    overlaps = (
        (len(segment_bigrams & template_bigrams), len(template_bigrams), license_id)
        for license_id, template_bigrams in TEMPLATE_BIGRAMS
    )
    return min(
        (
            -2 * overlap / (len(segment_bigrams) + size),
            license_id,
            len(segment_bigrams) - 2 * overlap,
        )
        for overlap, size, license_id in overlaps
    )


def find_best_segments(text, threshold):
    lines = [line for line in text.split("\n") if re.search(r"[^\W_]", line)]
    candidates = []
    used_lines = set()
    if KNOWN_BIGRAMS.isdisjoint(bigrams(text)):
        return
    for first in range(len(lines)):
        segment_bigrams = set()
        for last in range(first, len(lines)):
            segment_bigrams |= bigrams(" ".join(lines[max(first, last - 1) : last + 1]))
            neg_dice, _, cost = find_nearest_template(segment_bigrams)
            if -neg_dice >= threshold:
                candidates.append((cost, neg_dice, last + 1 - first, first))
    for *_, length, first in sorted(candidates):
        if used_lines.isdisjoint(range(first, first + length)):
            used_lines.update(range(first, first + length))
            yield " ".join(lines[first : first + length])


def brute_force_matches(text, threshold):
    best_scores = {}
    paragraphs = re.split(r"\n[^\w\n]*\n", text)
    lines = text.split("\n")
    sentences = re.split(r"[.!?] |\n", text)
    for segment_bigrams in map(
        bigrams,
        {text, *paragraphs, *lines, *sentences, *find_best_segments(text, threshold)},
    ):
        neg_dice, license_id, _ = find_nearest_template(segment_bigrams)
        if -neg_dice >= threshold:
            best_scores[license_id] = max(best_scores.get(license_id, 0), -neg_dice)
    return sorted(best_scores.items(), key=lambda match: (-match[1], match[0]))


def extract_matches(row):
    return [(match.license, match.dice) for match in row.matches]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruning_preserves_all_matches(spark, threshold):
    rng = random.Random(2)
    template_texts = [template.text for template in TEMPLATES]
    noisy_texts = [
        replace_random_words(text, rng.randint(0, 1 + text.count(" ") // 6), seed)
        for seed, text in enumerate(template_texts)
    ]
    texts = [
        *noisy_texts,
        *(
            f"{generate_text(30, 1)}\n\n{first}\n\n{second}"
            for first, second in zip(noisy_texts[::5], noisy_texts[3::7])
        ),
    ]
    result = licenses.detect_licenses(
        make_texts_df(spark, texts), threshold=threshold
    ).collect()
    assert [extract_matches(row) for row in result] == [
        brute_force_matches(row.text, threshold) for row in result
    ]
    assert {len(row.matches) for row in result} >= {0, 1, 2}


def test_detects_realistic_notices_headers_and_full_texts(spark):
    # The copyright holder's name is fictitious.
    header = "".join(
        f" * {line}\n" for line in longest_template_text("Apache-2.0").splitlines()
    )
    cases = {
        f"MIT License\n\nCopyright (c) 2019 Some Body\n\n{longest_template_text('MIT')}": "MIT",
        f"/*\n{header} */\n{generate_text(400, 1)}": "Apache-2.0",
        longest_template_text("BSD-3-Clause").replace("\n", " "): "BSD-3-Clause",
        f"{generate_text(100_000, 2)}\nLICENCED UNDER CC-BY-NC 4.0!": "CC-BY-NC-4.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "Copyright 2020 Some Body. All rights reserved.": "LicenseRef-All-Rights-Reserved",
        f"{generate_text(40, 3)}. Released under the MIT License. {generate_text(40, 4)}": "MIT",
        "The pilot was licensed under the old rules and released from duty.": None,
    }
    assert (
        dict(
            to_tuples(
                licenses.detect_licenses(make_texts_df(spark, cases)).select(
                    "text", "license"
                )
            )
        )
        == cases
    )


def test_detects_multi_paragraph_license_in_long_text(spark):
    bsd2_text, bsd3_text = (
        re.sub(r"\n(?=\d\. )", "\n\n", longest_template_text(f"BSD-{n_clauses}-Clause"))
        for n_clauses in (2, 3)
    )
    cases = {
        f"\n{bsd2_text}\n": ["BSD-2-Clause"],
        f"\n{bsd3_text}\n": ["BSD-3-Clause"],
        "\n".join(f" * {line}" for line in bsd3_text.splitlines()): ["BSD-3-Clause"],
        bsd3_text.replace(" ", "\n"): ["BSD-3-Clause"],
        f"{bsd2_text}\n\n{bsd3_text}": ["BSD-2-Clause", "BSD-3-Clause"],
        "Released under\nthe MIT License": ["MIT"],
    }
    texts = [
        f"{generate_text(2000, 1)}\n{text}\n{generate_text(2000, 2)}" for text in cases
    ]
    result = sorted(licenses.detect_licenses(make_texts_df(spark, texts)).collect())
    assert [extract_matches(row) for row in result] == [
        [(license_id, 1.0) for license_id in license_ids]
        for license_ids in cases.values()
    ]


def test_handles_edge_cases_duplicates_ties_and_column_collisions(spark):
    tied_templates = [
        Template(license_id, "own", "use it as you like")
        for license_id in ("Second", "First")
    ]
    df = make_texts_df(spark, EDGE_CASE_TEXTS, [(None, "Use it as you like.")] * 2)
    result = licenses.detect_licenses(
        df.withColumns({"dice": F.lit("old"), "record": F.lit(1)}), tied_templates
    ).collect()
    assert [extract_matches(row) for row in result if row.doc_id is None] == [
        [("First", 1.0)]
    ] * 2
    unmatched_rows = [
        (row.license, row.dice, row.matches, row.record)
        for row in result
        if row.doc_id is not None
    ]
    assert unmatched_rows == [(None, None, [], 1)] * len(EDGE_CASE_TEXTS)
    assert licenses.detect_licenses(make_texts_df(spark, [])).isEmpty()


def test_query_matches_brute_force_without_python_udf_or_shuffle(spark, data_dir):
    result = queries.document_licenses(spark, data_dir)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result))
    documents = queries.read_table(spark, data_dir, "documents").collect()
    expected = {row.doc_id: brute_force_matches(row.text, 0.8) for row in documents}
    assert {
        row.doc_id: extract_matches(row) for row in result.collect()
    } == expected and any(expected.values())
