"""License detection using the Dice coefficient of word bigrams, implemented with built-in Spark functions only.

A license may be a whole file, a header or a short notice, so each text is compared with the templates as a whole, by
paragraph, by line, by sentence and by every run of consecutive lines, which also covers runs of paragraphs. For a
segment ``S`` and a template ``T``, the coefficient is ``2 |S ∩ T| / (|S| + |T|)``. It can reach ``t`` only if the
intersection covers at least ``t / (2 - t)`` of each set. This allows three lossless pruning steps:

* overlap filter: templates that share too few bigrams with the whole text are skipped, and a run is dropped once it
  is too large to match any remaining template;
* size filter: a template is only intersected with a segment if their sizes are within that ratio;
* keyword prefilter: a match can miss only a limited number of a template's bigrams, so it must contain one of a few
  keywords. Texts and segments without any keyword are skipped.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.columns import let, with_struct_fields
from gridcast.llm.license_templates import TEMPLATES, Template
from gridcast.operators.reshape import from_records

# Copyright statements are stripped because the holder and year vary between copies of a license.
_COPYRIGHT_STATEMENT = r"copyright (?:\(c\)|©|\d{4})[^\n]*?(?=all rights|\. |\n|$)"
_WORD = r"[\p{L}\p{N}]+"
# Delimiters for paragraphs (a line without words, including inside a comment), lines and sentences.
_SEGMENT_DELIMITERS = (r"\n[^\p{L}\p{N}\n]*\n", r"\n", r"[.!?] |\n")

_MATCH_SCHEMA = "struct<license:string,category:string,dice:double>"
_OPEN_RUN_SCHEMA = "struct<first:int,bigrams:array<string>>"
_MATCHING_RUN_SCHEMA = "struct<first:int,last:int,match:struct<order:double,license:string,category:string,doubt:int>>"
_EPSILON = 1e-9


def detect_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = 0.8,
    text: str = "text",
) -> DataFrame:
    """Add columns for the licenses detected in each document's full text, without a shuffle.

    A segment matches its most similar template if the Dice coefficient reaches ``threshold``. ``matches`` lists every
    detected license with its ``category`` and best ``dice``, ordered by descending score and then by name.
    ``license``, ``category`` and ``dice`` hold the top match. Matching ignores case, punctuation, copyright statements
    and the "licence"/"license" spelling. Among overlapping runs of lines, only the one with the highest count of shared
    minus unshared bigrams is used, so that a few clauses of one license are not mistaken for another license.

    Null or empty texts, and texts with no detected license, get empty ``matches`` and nulls in the other new columns.
    Duplicate rows are preserved, and empty input gives empty output. Existing columns with the same names as the new
    ones are overwritten; all others pass through.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    ratio = threshold / (2 - threshold) - _EPSILON
    template_rows = _prepare_templates(documents.sparkSession, templates)
    template_array = _templates_to_literal(template_rows)
    keywords = _select_prefilter_keywords(template_rows, ratio)
    vocabulary = sorted(
        {bigram for template in template_rows for bigram in template.bigrams}
    )

    def has_keyword(words: Column) -> Column:
        return F.exists(words, lambda word: word.isin(keywords))

    def find_best_match(bigrams: Column, candidates: Column) -> Column:
        size = F.size(bigrams)

        def score_template(entry: Column) -> Column:
            def build_match(overlap: Column) -> Column:
                dice = 2 * overlap / (size + F.size(entry["bigrams"]))
                label_cols = (
                    entry[name].alias(name) for name in ("license", "category")
                )
                return F.struct(
                    (-dice).alias("order"),
                    *label_cols,
                    (size - 2 * overlap).alias("doubt"),
                )

            return let(
                F.size(F.array_intersect(bigrams, entry["bigrams"])), build_match
            )

        size_filtered = F.filter(
            candidates,
            lambda entry: F.size(entry["bigrams"]).between(size * ratio, size / ratio),
        )
        return F.array_min(F.transform(size_filtered, score_template))

    def meets_threshold(match: Column) -> Column:
        return -match["order"] >= threshold - _EPSILON

    def select_candidates(bigrams: Column) -> Column:
        def has_min_overlap(entry: Column) -> Column:
            return (
                F.size(F.array_intersect(entry["bigrams"], bigrams))
                >= F.size(entry["bigrams"]) * ratio
            )

        return F.filter(
            F.filter(
                template_array,
                lambda entry: F.size(entry["bigrams"]) * ratio <= F.size(bigrams),
            ),
            has_min_overlap,
        )

    def match_candidates(normal: Column, candidates: Column) -> Column:
        def match_segment(words: Column) -> Column:
            return F.when(
                has_keyword(words),
                let(
                    _bigrams(words),
                    lambda bigrams: find_best_match(bigrams, candidates),
                ),
            )

        def match_runs(max_size: Column) -> Column:
            return _find_matching_runs(
                normal,
                max_size,
                lambda bigrams: find_best_match(bigrams, candidates),
                meets_threshold,
            )

        segments = F.array_distinct(
            F.concat(
                F.array(normal),
                *(F.split(normal, pattern) for pattern in _SEGMENT_DELIMITERS),
            )
        )
        segment_matches = F.filter(
            F.transform(segments, lambda segment: let(_words(segment), match_segment)),
            meets_threshold,
        )
        runs = let(
            F.array_max(F.transform(candidates, lambda entry: F.size(entry["bigrams"])))
            / ratio,
            match_runs,
        )
        sorted_matches = F.sort_array(
            F.concat(segment_matches, _drop_overlapping_runs(runs)["match"])
        )
        return F.when(
            F.size(candidates) > 0, let(sorted_matches, _best_match_per_license)
        )

    def find_matches(normal: Column) -> Column:
        def prefilter_and_match(words: Column) -> Column:
            candidates_expr = let(
                F.filter(_bigrams(words), lambda bigram: bigram.isin(vocabulary)),
                select_candidates,
            )
            return F.when(
                has_keyword(words),
                let(
                    candidates_expr,
                    lambda candidates: match_candidates(normal, candidates),
                ),
            )

        return F.coalesce(
            let(_words(normal), prefilter_and_match),
            F.array().cast(f"array<{_MATCH_SCHEMA}>"),
        )

    def build_result(matches: Column) -> Column:
        top_match_cols = [
            F.get(matches, 0)[field].alias(field)
            for field in ("license", "category", "dice")
        ]
        return F.struct(*top_match_cols, matches.alias("matches"))

    return with_struct_fields(
        documents, let(let(_normalise_text(F.col(text)), find_matches), build_result)
    )


def _normalise_text(text: Column) -> Column:
    return F.replace(
        F.regexp_replace(F.lower(text), _COPYRIGHT_STATEMENT, " "),
        F.lit("licenc"),
        F.lit("licens"),
    )


def _words(normal: Column) -> Column:
    return F.regexp_extract_all(normal, F.lit(_WORD), 0)


def _bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    return F.array_distinct(
        F.transform(
            next_words, lambda word, index: F.concat(words[index], F.lit(" "), word)
        )
    )


def _find_matching_runs(
    normal: Column,
    max_size: Column,
    find_best_match: Callable[[Column], Column],
    meets_threshold: Callable[[Column], Column],
) -> Column:
    """Return the ``first`` line, ``last`` line and ``match`` of each run of lines that matches a template.

    Lines without words are ignored. A run is dropped once it exceeds ``max_size`` bigrams or has the same bigrams as
    the next shorter run. At most ``max_size`` runs are therefore open at any line, even in repetitive text.
    """

    def scan_lines(lines: Column) -> Column:
        def advance_runs(runs: Column, line: Column) -> Column:
            def extend_run(run: Column) -> Column:
                return run.withField(
                    "bigrams", F.array_union(run["bigrams"], line["added"])
                )

            new_run = F.struct(line["number"], line["bigrams"]).cast(_OPEN_RUN_SCHEMA)
            open_runs = F.filter(
                F.concat(F.transform(runs, extend_run), F.array(new_run)),
                is_within_limit,
            )
            return F.when(
                is_within_limit(line), let(open_runs, _deduplicate_runs)
            ).otherwise(initial_state["open"])

        def record_matches(matches: Column, runs: Column, line: Column) -> Column:
            scored_runs = F.transform(
                runs,
                lambda run: F.struct(
                    run["first"], line["number"], find_best_match(run["bigrams"])
                ),
            )
            new_matches = F.filter(
                scored_runs.cast(f"array<{_MATCHING_RUN_SCHEMA}>"),
                lambda run: meets_threshold(run["match"]),
            )
            return F.struct(
                runs.alias("open"), F.concat(matches, new_matches).alias("found")
            )

        def update_state(state: Column, line: Column) -> Column:
            return let(
                advance_runs(state["open"], line),
                lambda runs: record_matches(state["found"], runs, line),
            )

        def build_line_struct(words: Column, index: Column) -> Column:
            boundary_bigram = F.concat(
                F.try_element_at(F.get(lines, index - 1), F.lit(-1)),
                F.lit(" "),
                words[0],
            )
            schema = "struct<number:int,bigrams:array<string>,added:array<string>>"
            return let(
                _bigrams(words),
                lambda bigrams: F.struct(
                    index, bigrams, F.concat(bigrams, F.array(boundary_bigram))
                ).cast(schema),
            )

        return F.aggregate(
            F.transform(lines, build_line_struct), initial_state, update_state
        )["found"]

    def is_within_limit(run: Column) -> Column:
        return F.size(run["bigrams"]) <= max_size

    initial_state = F.struct(F.array(), F.array()).cast(
        f"struct<open:array<{_OPEN_RUN_SCHEMA}>,found:array<{_MATCHING_RUN_SCHEMA}>>"
    )
    return let(
        F.filter(
            F.transform(F.split(normal, r"\n"), _words), lambda words: F.size(words) > 0
        ),
        scan_lines,
    )


def _deduplicate_runs(runs: Column) -> Column:
    """Keep the shortest of any runs that end on the same line and have the same bigrams."""
    return F.filter(
        runs,
        lambda run, index: ~F.size(run["bigrams"]).eqNullSafe(
            F.size(F.get(runs, index + 1)["bigrams"])
        ),
    )


def _drop_overlapping_runs(runs: Column) -> Column:
    """Greedily select non-overlapping runs.

    Runs are ranked by lowest ``doubt`` (unshared minus shared bigrams), then highest score, fewest lines and
    earliest start.
    """

    def add_sort_key(run: Column) -> Column:
        length = run["last"] - run["first"]
        return F.struct(
            run["match"]["doubt"],
            run["match"]["order"],
            length.alias("length"),
            run.alias("run"),
        )

    def append_if_disjoint(selected: Column, run: Column) -> Column:
        overlaps = F.exists(
            selected,
            lambda other: (other["first"] <= run["last"])
            & (run["first"] <= other["last"]),
        )
        return F.when(overlaps, selected).otherwise(F.concat(selected, F.array(run)))

    return F.aggregate(
        F.sort_array(F.transform(runs, add_sort_key))["run"],
        F.array().cast(f"array<{_MATCHING_RUN_SCHEMA}>"),
        append_if_disjoint,
    )


def _best_match_per_license(ordered: Column) -> Column:
    best = F.filter(
        ordered,
        lambda match, index: F.array_position(ordered["license"], match["license"])
        == index + 1,
    )
    return F.transform(
        best,
        lambda match: F.struct(
            match["license"], match["category"], -match["order"]
        ).cast(_MATCH_SCHEMA),
    )


def _prepare_templates(spark: SparkSession, templates: Sequence[Template]) -> list[Row]:
    """Collect each template's bigrams, computed with the same expressions that are applied to documents."""
    templates_df = from_records(
        spark, templates, "license string, category string, text string"
    )
    bigrams = let(_words(_normalise_text(F.col("text"))), _bigrams)
    template_rows = templates_df.select(
        "license", "category", bigrams.alias("bigrams")
    ).collect()
    if not all(template.bigrams for template in template_rows):
        raise ValueError("Every template needs at least two words.")
    return template_rows


def _templates_to_literal(template_rows: Sequence[Row]) -> Column:
    entries = [
        F.struct(
            F.lit(license), F.lit(category), F.split(F.lit(",".join(bigrams)), ",")
        )
        for license, category, bigrams in template_rows
    ]
    return F.array(*entries).cast(
        "array<struct<license:string,category:string,bigrams:array<string>>>"
    )


def _select_prefilter_keywords(template_rows: Sequence[Row], ratio: float) -> list[str]:
    """Select keywords such that every match contains at least one. Long words are preferred because they are rare."""
    keywords = set()
    for template in template_rows:
        remaining = [bigram.split(" ") for bigram in template.bigrams]
        while len(remaining) >= ratio * len(template.bigrams):
            longest_word = max(
                (word for bigram in remaining for word in bigram), key=len
            )
            keywords.add(longest_word)
            remaining = [bigram for bigram in remaining if longest_word not in bigram]
    return sorted(keywords)
