"""Tests for source mixing against a sequential reference schedule and the per-source deviation bound."""

import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from gridcast.llm import fair_schedule, mixing, queries
from gridcast.operators.reshape import from_records
from tests.compare import assert_same_rows, to_tuples
from tests.llm.texts import get_executed_plan


def make_corpus_df(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return from_records(
        spark, list(enumerate(sources)), "doc_id long, source string"
    ).repartition(3)


def reference_schedule(weights, n_slots):
    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }
    block_counts = Counter()
    for slot in range(n_slots):
        eligible_sources = [
            source
            for source, share in shares.items()
            if math.floor(block_counts[source] / share) <= slot
        ]
        source = min(
            eligible_sources,
            key=lambda source: (
                math.ceil((block_counts[source] + 1) / shares[source]),
                source,
            ),
        )
        yield slot, source, block_counts[source]
        block_counts[source] += 1


@settings(deadline=None, database=None)
@given(strategies.lists(strategies.integers(1, 60), min_size=1, max_size=8))
def test_deviation_from_target_share_is_below_one_block(shares):
    period = sum(shares)
    slots_by_source = [[] for _ in shares]
    for source_index, *_, slot in fair_schedule.run(
        shares, range(period), [0] * len(shares)
    ):
        slots_by_source[source_index].append(slot)
    assert sorted(
        slot for source_slots in slots_by_source for slot in source_slots
    ) == list(range(period))
    for share, source_slots in zip(shares, slots_by_source):
        assert all(
            abs(sum(slot < elapsed for slot in source_slots) * period - elapsed * share)
            < period
            for elapsed in range(period + 1)
        )


@settings(deadline=None, database=None)
@given(
    strategies.lists(
        strategies.integers(1, 3) | strategies.integers(1, 60), min_size=1, max_size=8
    )
)
def test_schedule_can_resume_from_any_slot(shares):
    period = sum(shares)
    full_schedule = list(fair_schedule.run(shares, range(period), [0] * len(shares)))
    for start in range(period):
        min_slack = fair_schedule._min_slack_in_range(shares, range(start))
        assert (
            list(fair_schedule.run(shares, range(start, period), min_slack))
            == full_schedule[start:]
        )


def test_integer_shares_are_exact_and_never_round_to_zero():
    assert mixing.to_integer_shares([0.5, 0.3, 0.2]) == [5, 3, 2]
    assert mixing.to_integer_shares([math.pi, 1e-12]) == [3_141_592_653_589_793, 1000]


def test_mix_matches_reference_schedule_until_a_source_is_exhausted(spark):
    weights = {"books": 7, "code": 2, "web": 4}
    df = make_corpus_df(spark, {"books": 141, "code": 100, "web": 2000})
    result = mixing.mix_sources(df, weights, block_size=4).toPandas()
    schedule = list(reference_schedule(weights, 2000))
    end_slot = next(
        slot for slot, source, block in schedule if (source, block) == ("books", 36)
    )
    assert (
        sorted(
            set(
                zip(
                    *(
                        result[result.in_mix][column]
                        for column in ("slot", "source", "block")
                    )
                )
            )
        )
        == schedule[:end_slot]
    )
    assert set(zip(result.slot, result.source, result.block)) <= set(schedule)
    assert ((result.release <= result.slot) & (result.slot < result.deadline)).all()
    assert sorted(result.doc_id) == list(range(2241)) and result.position.is_unique
    assert Counter(result.groupby("slot").size()) == {4: 560, 1: 1}


def test_order_depends_on_seed_but_not_partitioning(spark, configure):
    df = make_corpus_df(spark, {"a": 90, "b": 30})
    weights = {"a": 1, "b": 1}
    baseline = to_tuples(mixing.mix_sources(df, weights))
    configure("spark.sql.shuffle.partitions", 37)
    assert_same_rows(
        to_tuples(mixing.mix_sources(df.repartition(5), weights)), baseline
    )
    assert sorted(to_tuples(mixing.mix_sources(df, weights, seed=1))) != sorted(
        baseline
    )


def test_balancing_downsamples_only_the_dominant_source(spark):
    sizes = {"a": 40, "b": 48, "c": 40, None: 1, "web": 824}
    result = mixing.balance_sources(make_corpus_df(spark, sizes))
    assert dict(
        to_tuples(result.where("in_mix").groupBy("source").count())
    ) == sizes | {"web": 384}
    assert "SinglePartition" not in get_executed_plan(result)


def test_large_mix_fully_retains_uncapped_sources_and_bounds_deviation(spark):
    sizes = {
        "a": 20_011,
        "b": 15_013,
        "c": 9_001,
        "d": 7,
        "e": 2,
        "f": 1,
        "web": 70_000,
    }
    weights = sizes | {"web": math.ceil(2 * sum(sizes.values()) / len(sizes))}
    total = sum(weights.values())
    result = (
        mixing.balance_sources(make_corpus_df(spark, sizes), block_size=1)
        .toPandas()
        .sort_values("slot")
    )
    mixed = result[result.in_mix]
    assert total > 65_536 and Counter(mixed.source) == weights
    assert len(result) == sum(sizes.values()) and result.position.is_unique
    assert list(zip(mixed.slot, mixed.source, mixed.block)) == list(
        reference_schedule(weights, total)
    )
    for source, weight in weights.items():
        source_mask = mixed.source == source
        assert (
            (source_mask.cumsum() * total - (mixed.slot + 1) * weight).abs() < total
        ).all()
        assert set(mixed.target_weight[source_mask]) == {weight / total}


def test_high_precision_weights_are_applied_exactly(spark):
    weights = {"a": math.pi * 1e4, "b": 1e4 / 7, "c": 0.1 + 0.2}
    df = make_corpus_df(spark, {"a": 300, "b": 40, "c": 1})
    result = mixing.mix_sources(df, weights, block_size=1).toPandas()
    exact_weights = {
        source: Fraction(str(weight)) for source, weight in weights.items()
    }
    schedule = list(reference_schedule(exact_weights, result.slot.max() + 1))
    assert len(result) == 341 and set(
        zip(result.slot, result.source, result.block)
    ) <= set(schedule)
    assert result.in_mix.sum() == next(
        slot for slot, *block in schedule if block == ["a", 300]
    )
    assert set(result.target_weight) == {
        float(weight / sum(exact_weights.values())) for weight in exact_weights.values()
    }
    with pytest.raises(ValueError, match="64 bits"):
        mixing.mix_sources(df, {"a": 1, "b": 1e-30})


def test_handles_nulls_duplicates_unweighted_sources_and_column_collisions(spark):
    records = [
        (1, "a", "z"),
        (1, "a", "y"),
        (1, "a", "y"),
        (None, None, None),
        (2, "unlisted", ""),
        (3, "zero", ""),
    ]
    df = from_records(spark, records, "doc_id long, source string, text string")
    df = df.withColumns(
        {column: F.lit(column) for column in ("slot", "row", "lane", "rank", "place")}
    )
    result = mixing.mix_sources(
        df, {"a": 3, None: 1, "zero": 0, "absent": 9}, block_size=1
    ).orderBy("position", "doc_id")
    assert to_tuples(result.select("text", "slot", "in_mix", "target_weight")) == [
        *[("", None, False, None)] * 2,
        *[(text, slot, True, 0.75) for slot, text in enumerate("yyz")],
        (None, 3, True, 0.25),
    ]
    assert set(to_tuples(result.select("row", "lane", "rank", "place"))) == {
        ("row", "lane", "rank", "place")
    }
    assert mixing.balance_sources(make_corpus_df(spark, {})).isEmpty()
    with pytest.raises(ValueError, match="not negative"):
        mixing.mix_sources(df, {"a": -1})


def test_query_assigns_unique_position_to_every_document(spark, data_dir):
    result = queries.source_mix(spark, data_dir).toPandas()
    assert (
        len(result)
        == queries.read_table(spark, data_dir, "documents").count()
        == result.position.nunique()
    )
