"""Tests comparing the skew-resistant operators with brute-force Python implementations."""

import hashlib
import math
import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from floodmark.operators.checks import ColumnCheck, run_checks
from floodmark.operators.components import connected_components
from floodmark.operators.keyed import (
    latest_per_key,
    join_dimension,
    filter_newer_records,
)
from floodmark.operators.ordered import (
    SLICE_ROWS_SETTING,
    OrderedGroups,
    as_of_join,
    next_row,
    last_non_null,
    previous_row,
    running_total,
)
from floodmark.operators.sampling import stratified_sample
from tests.support import final_plan, frame, records, tuples


def random_rows(seed, count):
    rng = random.Random(seed)
    groups = [None, "", "hot", "hot", "hot", *"abc"]
    values = [None] * 30 + [-3, 5, 8]
    return [
        (
            rng.choice([*groups, f"rare{n}"]),
            rng.choice([None, 1, 1, 2, 3]),
            n,
            rng.choice(values),
        )
        for n in range(count)
    ]


@pytest.mark.parametrize("slice_rows", [1, 7, 40, 100_000])
def test_window_results_are_independent_of_slice_size(spark, set_conf, slice_rows):
    set_conf(SLICE_ROWS_SETTING, slice_rows)
    rows = random_rows(seed=slice_rows, count=400)
    df = frame(spark, "g string, t int, n int, v int", *rows).repartition(3)
    groups = OrderedGroups.of(df, ["g"], ["t", "n"])
    windowed = groups.add(
        total=running_total(F.col("n")),
        known=last_non_null(F.col("v")),
        before=previous_row("v"),
        after=next_row("v"),
    )
    expected = {}
    sorted_rows = sorted(rows, key=lambda row: (repr(row[0]), row[1] or 0, row[2]))
    for _, group_rows in groupby(sorted_rows, key=lambda row: row[0]):
        _, _, row_ids, values = zip(*group_rows)
        forward_filled = accumulate(
            values, lambda last, value: last if value is None else value
        )
        neighbours = [None, *({"v": value} for value in values), None]
        expected |= dict(
            zip(
                row_ids,
                zip(accumulate(row_ids), forward_filled, neighbours, neighbours[2:]),
            )
        )
    assert groups.is_sliced == (slice_rows < 400)
    assert {
        row["n"]: (row["total"], row["known"], row["before"], row["after"])
        for row in records(windowed.frame())
    } == expected


def test_large_group_with_ties_is_split_into_balanced_slices(spark, set_conf):
    set_conf(SLICE_ROWS_SETTING, 1000)
    df = spark.range(60_000).selectExpr("if(id % 3 = 0, -1, id % 500) g", "6 t", "id")
    slice_sizes = dict(
        tuples(OrderedGroups.of(df, ["g"], ["t", "id"]).rows.groupBy("_slice").count())
    )
    assert slice_sizes.pop(None) == 40_000
    assert len(slice_sizes) > 10 and max(slice_sizes.values()) < 2500


def test_slice_count_is_bounded(spark, set_conf, monkeypatch):
    set_conf(SLICE_ROWS_SETTING, 20)
    monkeypatch.setattr("floodmark.operators.ordered.MAX_SLICES", 10)
    groups = OrderedGroups.of(
        spark.range(20_000).withColumn("g", F.lit(1)), ["g"], ["id"]
    )
    assert 5 < groups.rows.select("_slice").distinct().count() < 15
    assert groups.add(n=running_total(F.lit(1))).frame().where("n != id + 1").isEmpty()


@pytest.mark.parametrize("slice_rows", [5, 100_000])
def test_as_of_join_matches_latest_state(spark, set_conf, slice_rows):
    set_conf(SLICE_ROWS_SETTING, slice_rows)
    events = random_rows(seed=1, count=150)
    states = random_rows(seed=2, count=40)
    joined_df = as_of_join(
        frame(spark, "g string, t int, n int, own int", *events),
        frame(spark, "g string, t int, n int, v int", *states),
        on="g",
        time="t",
        tie_break="n",
        into="state",
    )

    def find_latest_state(group, time):
        candidates = [
            (t or 0, n)
            for g, t, n, _ in states
            if g == group and (t or 0) <= (time or 0)
        ]
        return max(candidates)[1] if candidates and group is not None else None

    assert tuples(joined_df, "n", F.col("state.n").alias("found")) == [
        (n, find_latest_state(group, time)) for group, time, n, _ in events
    ]


def test_connected_components_handles_long_chains_and_large_stars(spark):
    nodes = random.Random(5).sample(range(10_000), 600)
    chain = nodes[:150]
    star = nodes[150:550]
    ring = nodes[550:]
    edges = [
        *zip(chain, chain[1:]),
        *((node, star[0]) for node in star),
        *zip(ring, ring[1:] + ring),
    ]
    roots_df = connected_components(
        frame(spark, "node int, peer int", *edges, *edges[:9])
    )
    assert tuples(roots_df, "node", "root") == sorted(
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    )


def test_stratified_sample_selects_lowest_hashes_per_stratum(spark):
    rows = [
        (None if n % 3 else "rare" if n == 0 else "common", f"key{n}")
        for n in range(30_001)
    ]
    expected = []
    for stratum in (None, "common", "rare"):
        keys = [key for row_stratum, key in rows if row_stratum == stratum]
        keys.sort(key=lambda key: hashlib.sha256(key.encode()).hexdigest())
        expected += [
            (stratum, key, len(keys))
            for key in sorted(keys[: math.ceil(len(keys) / 100)])
        ]
    sample_df = stratified_sample(
        frame(spark, "s string, k string", *rows), ["s"], "k", one_in=100
    )
    assert tuples(sample_df) == expected


def test_checks_count_every_failing_row(spark):
    df = frame(
        spark,
        "k int, parent string",
        (1, "a"),
        (1, ""),
        (None, None),
        (None, "A"),
        (2, "a"),
    )
    checks = [
        ColumnCheck("key", "k", not_null=True, unique=True),
        ColumnCheck("repeated", "k", unique=True),
        ColumnCheck(
            "known",
            "parent",
            among=frame(spark, "p string", ["a"], ["a"], [None], ["z"]),
        ),
        ColumnCheck("anything", "parent"),
    ]
    assert tuples(run_checks(df, checks)) == [
        ("anything", 5, 0, True),
        ("key", 5, 4, False),
        ("known", 5, 2, False),
        ("repeated", 5, 2, False),
    ]


def test_filter_keeps_only_strictly_newer_records(spark):
    existing_df = frame(spark, "k int, t int", (1, 5), (2, 5), (3, 5), (4, None))
    incoming_df = frame(
        spark, "k int, t int", (1, 4), (2, 5), (3, 6), (3, 7), (4, 0), (5, None)
    )
    assert tuples(filter_newer_records(incoming_df, existing_df, ["k"], ["t"])) == [
        (3, 7),
        (4, 0),
        (5, None),
    ]


def test_latest_per_key_partially_deduplicates_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 k", "id")
    assert "row_number(), 1, Partial" in final_plan(latest_per_key(df, ["k"], ["id"]))


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_skew_join_applies_with_aggregated_dimension(spark, set_conf, how):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10KB")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10KB")
    skewed_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) k", "md5(string(id)) v"
    )
    dimension_df = spark.range(5000).groupBy((F.col("id") % 1000).alias("k")).count()
    assert "skew=true" in final_plan(
        join_dimension(skewed_df, dimension_df, "k", how=how)
    )
