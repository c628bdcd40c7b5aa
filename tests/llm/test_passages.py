"""Test passage deduplication against brute-force window and paragraph comparisons."""

import random
from collections import defaultdict
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from gridcast.llm import passages, queries, verbatim
from tests.compare import assert_same_rows, to_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    jaccard,
    reference_component_labels,
    make_texts_df,
    generate_text,
    shingle_counts,
)


def words_in_repeated_windows(texts, window):
    """Return (doc_id, word index) pairs covered by a window that also occurs in an earlier document."""
    first_seen, repeated = {}, set()
    for doc_id, text in sorted(texts.items()):
        words = text.lower().split()
        for start in range(len(words) - window + 1):
            if (
                first_seen.setdefault(tuple(words[start : start + window]), doc_id)
                < doc_id
            ):
                repeated.update(
                    (doc_id, index) for index in range(start, start + window)
                )
    return repeated


def words_in_repeated_paragraphs(texts, min_words):
    paragraphs = {}
    for doc_id, text in texts.items():
        start = 0
        for line in text.split("\n"):
            end = start + len(line.split())
            if end > start:
                paragraphs[doc_id, start, end] = shingle_counts(line)
            start = end
    spans_by_shingle = defaultdict(list)
    for span, counts in paragraphs.items():
        for shingle in counts:
            spans_by_shingle[shingle].append(span)
    candidate_pairs = {
        pair for spans in spans_by_shingle.values() for pair in combinations(spans, 2)
    }
    edges = (
        pair for pair in candidate_pairs if jaccard(*map(paragraphs.get, pair)) >= 0.8
    )
    duplicates = [
        span
        for span, label in reference_component_labels(paragraphs, edges).items()
        if span[0] > label[0]
    ]
    repeated = {
        (doc_id, index)
        for doc_id, start, end in duplicates
        for index in range(start, end)
    }
    removed = set()
    for doc_id, text in texts.items():
        for is_repeated, run in groupby(
            ((doc_id, index) for index in range(len(text.split()))),
            repeated.__contains__,
        ):
            if is_repeated and len(passage := list(run)) >= min_words:
                removed.update(passage)
    return removed


@pytest.mark.parametrize("window", [1, 11])
def test_repeated_runs_match_brute_force_on_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(40)] + [
        "a " * 30
    ] * 2
    runs = verbatim.repeated_runs(
        make_texts_df(spark, texts).withColumn("text_hash", F.xxhash64("text")), window
    )
    covered = {
        (run.doc_id, index)
        for run in runs.collect()
        for index in range(run.start, run.end)
    }
    assert covered == words_in_repeated_windows(dict(enumerate(texts)), window)


def test_remove_duplicate_passages_handles_edge_cases(spark):
    passage = generate_text(90, 1)
    short = generate_text(49, 2)
    unshared = generate_text(70, 3)
    long = generate_text(150_000, 4)
    words = passage.split()
    reworded = " ".join([*words[:45], "changed", *words[46:]])
    rewrapped = "\n".join(
        " ".join(words[start : start + 9]).upper() for start in range(0, 90, 9)
    )
    cases = [
        (None, passage, passage),
        (20, f"{short}\n{passage}", f"{short}\n{passage}"),
        (21, f"Before é\n{reworded}\nafter", "Before é\nafter"),
        (22, f"😀 in the {rewrapped} middle", "😀 in the middle"),
        *[(23, f" {passage}\n", "")] * 2,
        # With one extra word, the last line is still a near-duplicate, linked to the line ending in "middle".
        (24, f"{rewrapped} first", ""),
        (24, f"{rewrapped} and own words", "and own words"),
        (24, f"last {rewrapped}", "last"),
        (25, f"{short}.", f"{short}."),
        *[(26, f"{unshared}\n{unshared}", f"{unshared}\n{unshared}")] * 2,
        (27, f"{long} {passage} end", f"{long} end"),
        *((doc_id, text, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    df = make_texts_df(spark, [], [case[:2] for case in cases]).withColumn(
        "before", F.col("text")
    )
    df = df.withColumns(
        {name: F.lit(7) for name in ("repeats", "text_hash", "removed_words")}
    )
    result = passages.remove_duplicate_passages(df).collect()
    assert_same_rows([(row.doc_id, row.before, row.text) for row in result], cases)
    counts = {
        (21, "Before é\nafter"): (90, 1),
        (22, "😀 in the middle"): (90, 0),
        (23, ""): (90, 1),
    }
    counts |= {
        (24, ""): (91, 9),
        (24, "and own words"): (90, 8),
        (24, "last"): (90, 9),
        (27, f"{long} end"): (90, 0),
    }
    for row in result:
        remaining = row.before or ""
        for span in reversed(row.removed_spans):
            remaining = remaining[: span.start] + remaining[span.end :]
        assert remaining == (row.text or "") and (row.repeats, row.text_hash) == (7, 7)
        assert (row.removed_words, row.removed_paragraphs) == counts.get(
            (row.doc_id, row.text), (0, 0)
        )


def test_removes_edited_run_of_short_paragraphs_but_keeps_isolated_duplicates(spark):
    # The passage and its edit are synthetic. The edit leaves no 50-word window intact.
    heading, first, second, third = (
        generate_text(count, seed) for seed, count in enumerate((1, 12, 25, 12))
    )
    reworded = " ".join([*second.split()[:-1], "changed"])
    separated = f"{heading}\n{first}\nbetween\n{reworded}\n{third}"
    too_short = f"{first}\n{reworded}\n{third}"
    cases = [
        (original := f"{heading}\n{first}\n{second}\n{third}", original, 0, 0),
        (
            f"before\n{heading}\n{first}\n\n{reworded}\n \n{third}\nafter\n{first}",
            f"before\nafter\n{first}",
            50,
            4,
        ),
        (separated, separated, 0, 0),
        (too_short, too_short, 0, 0),
    ]
    result = passages.remove_duplicate_passages(
        make_texts_df(spark, [case[0] for case in cases])
    ).orderBy("doc_id")
    assert to_tuples(result.select("text", "removed_words", "removed_paragraphs")) == [
        case[1:] for case in cases
    ]


def test_empty_input_returns_no_rows(spark):
    assert passages.remove_duplicate_passages(make_texts_df(spark, [])).isEmpty()


def test_repeated_passages_query_matches_brute_force(spark, data_dir):
    texts = dict(
        to_tuples(
            queries.read_table(spark, data_dir, "documents").select("doc_id", "text")
        )
    )
    window_words = words_in_repeated_windows(texts, 50)
    paragraph_words = words_in_repeated_paragraphs(texts, 50)
    assert window_words - paragraph_words and paragraph_words - window_words
    removed = window_words | paragraph_words
    expected = {
        doc_id: [
            word
            for index, word in enumerate(text.split())
            if (doc_id, index) not in removed
        ]
        for doc_id, text in texts.items()
    }
    assert {
        row.doc_id: row.text.split()
        for row in queries.repeated_passages(spark, data_dir).collect()
    } == expected
