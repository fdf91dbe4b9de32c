"""Tests comparing each operator with a brute-force implementation on data with ties, duplicates and key skew."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from hirelake.operators.baskets import (
    find_frequent_itemsets,
    count_item_pairs,
    build_weighted_baskets,
)
from hirelake.operators.components import connected_components
from hirelake.operators.lookups import filter_by_keys
from hirelake.operators.quantiles import exact_quantiles
from hirelake.operators.similarity import find_similar_sets
from hirelake.operators.sizing import limit_output_files
from hirelake.operators.timelines import asof_join, sessionize
from hirelake.sources.scratch import materialize
from tests.comparing import assert_same_rows, make_df, collect_tuples

KEYS = [1, 1, 1, 2, 3, None]
MEMBERS_SCHEMA = "owner BIGINT, item STRING"


@pytest.fixture
def dice() -> random.Random:
    return random.Random(7)


def group_by_key(rows: list[tuple]) -> dict:
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    return groups


def random_timestamp(rng: random.Random) -> datetime:
    return datetime(1969, 12, 20) + timedelta(
        hours=6 * rng.randrange(120), milliseconds=rng.choice([0, 0, 1])
    )


def test_exact_quantiles(spark, dice):
    values = [None, 0.0, -3.5, 50_000.0, 50_000.0, 50_000.1, 50_000.2, 1e-9, 1e300]
    rows = [
        (dice.choice(KEYS), dice.choice([*values, dice.gauss(0, 9)]))
        for _ in range(300)
    ] + [(9, 4.0), (8, None)]
    quantiles = {"least": 0, "low": 0.25, "middle": 0.5, "high": 0.7, "greatest": 1}
    groups = group_by_key([row for row in rows if row[1] is not None])
    expected = [
        (key, len(group), *np.quantile(group, list(quantiles.values())).tolist())
        for key, group in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(
            make_df(spark, rows, "key INT, value DOUBLE"), ["key"], "value", quantiles
        ),
        expected,
    )


def test_asof_join(spark, dice):
    rows = [
        (dice.choice([*KEYS, 4]), dice.choice([random_timestamp(dice)] * 9 + [None]))
        for _ in range(200)
    ]
    readings = [
        (
            dice.choice(KEYS),
            dice.choice([random_timestamp(dice)] * 9 + [None]),
            dice.randrange(5),
        )
        for _ in range(80)
    ]

    def get_reading_as_of(key: int | None, time: datetime | None) -> tuple:
        candidates = [
            row[1:]
            for row in readings
            if key and time and row[0] == key and row[1] and row[1] <= time
        ]
        return max(candidates, default=(None, None))

    joined_df = asof_join(
        make_df(spark, rows, "key INT, asked TIMESTAMP_NTZ"),
        make_df(spark, readings, "key INT, taken TIMESTAMP_NTZ, value INT"),
        *("key", "asked", "taken"),
    )
    assert_same_rows(joined_df, [(*row, *get_reading_as_of(*row)) for row in rows])


def test_sessionize(spark, dice):
    gap = timedelta(hours=18)
    events = [
        (dice.choice(KEYS), (random_timestamp(dice), event)) for event in range(150)
    ]
    expected = []
    for key, timeline in group_by_key(events).items():
        sessions = []
        for time, event in sorted(timeline):
            if not sessions or time - sessions[-1][-1][0] > gap:
                sessions.append([])
            sessions[-1].append((time, event))
        expected += [
            (key, session[0][0], session[-1][0], len(session), session[0][1])
            for session in sessions
        ]

    events_df = make_df(
        spark,
        [(key, *event) for key, event in events],
        "key INT, time TIMESTAMP_NTZ, event INT",
    )
    assert_same_rows(sessionize(events_df, ["key"], "time", "event", gap), expected)


def test_connected_components_on_chain_star_and_ring_graphs(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, leaf) for leaf in range(1001, 1200)]
    ring = [(-1, -2), (-2, -3), (-3, -1), (-1, -3), (-1, -1)]
    components_df = connected_components(
        make_df(spark, [*chain, *star, *ring, (7000, 7000)], "a BIGINT, b BIGINT")
    )
    groups = group_by_key(collect_tuples(components_df.select("component", "node")))
    assert sorted(map(sorted, groups.values())) == [
        [-3, -2, -1],
        list(range(301)),
        list(range(1000, 1200)),
    ]
    assert all(component in nodes for component, nodes in groups.items())


@pytest.mark.parametrize(
    "min_similarity, min_shared, largest_small",
    [(Fraction(1, 2), 3, 16), (Fraction(1, 3), 1, 5)],
)
def test_find_similar_sets(spark, dice, min_similarity, min_shared, largest_small):
    sets = []
    for size in [1, 2, 3, 3, 4, 5, 6, 8, 12, 15, 17, 30, 70]:
        items = dice.sample(range(max(12, 2 * size)), size) + ["common"]
        sets += [items, items, items[size // 3 :], items[size // 2 :] + [f"own {size}"]]
    sets = [set(map(str, items)) for items in sets]
    expected = [
        (owner_a, owner_b, len(a & b), len(a & b) / len(a | b))
        for (owner_a, a), (owner_b, b) in combinations(enumerate(sets), 2)
        if len(a & b) >= max(min_shared, min_similarity * len(a | b))
    ]
    members_df = make_df(
        spark,
        [(owner, item) for owner, items in enumerate(sets) for item in items],
        MEMBERS_SCHEMA,
    )
    assert_same_rows(
        find_similar_sets(
            members_df, "owner", "item", min_similarity, min_shared, largest_small
        ),
        expected,
    )


def test_count_item_pairs_with_basket_exceeding_block_size(spark, dice):
    rows = [(dice.randrange(40), dice.choice("abcdeÉ")) for _ in range(200)] + [
        (0, str(item)) for item in range(150)
    ]
    expected = Counter(
        pair
        for items in group_by_key(rows).values()
        for pair in combinations(sorted(set(items)), 2)
    )
    pairs_df = count_item_pairs(
        build_weighted_baskets(make_df(spark, rows, MEMBERS_SCHEMA), "owner", "item")
    )
    assert_same_rows(pairs_df, [(*pair, count) for pair, count in expected.items()])


def test_frequent_itemsets_min_support_is_inclusive(spark, dice):
    rows = [(owner, dice.choice("aabbcde")) for owner in range(90) for _ in range(3)]
    rows += [(owner, f"rare {owner}") for owner in range(80, 100)] + [
        (owner, "x") for owner in range(7)
    ]
    baskets = [sorted(set(items)) for items in group_by_key(rows).values()]
    counts = Counter(
        subset
        for items in baskets
        for size in range(1, 6)
        for subset in combinations(items, size)
    )
    expected = [
        (list(subset), count, count / 100)
        for subset, count in counts.items()
        if count >= 7
    ]
    assert_same_rows(
        find_frequent_itemsets(
            make_df(spark, rows, MEMBERS_SCHEMA), "owner", "item", Fraction(7, 100)
        ),
        expected,
    )


@pytest.mark.parametrize(
    "wanted",
    [[], [None], [7, 7, -(2**63), 2**63 - 1, None], list(range(0, 10**7, 2000))],
    ids=len,
)
def test_filter_by_keys_returns_exactly_the_matching_rows(spark, wanted):
    rows = [
        (key,) for key in (None, 7, 7, 8, -(2**63), 2**63 - 1, *range(0, 10**7, 5000))
    ]
    keys_df = make_df(spark, [(key,) for key in wanted], "key BIGINT")
    matched_df = filter_by_keys(make_df(spark, rows, "key BIGINT"), keys_df, "key")
    assert_same_rows(matched_df, [row for row in rows if row[0] in wanted])


def test_small_output_file_count_is_capped_regardless_of_shuffle_partitions(
    spark, set_conf
):
    cores = spark.sparkContext.defaultParallelism
    set_conf("spark.sql.shuffle.partitions", 5 * cores)
    set_conf("spark.sql.adaptive.enabled", "false")
    materialized_df = materialize(
        limit_output_files(materialize(spark.range(1000)).distinct())
    )
    assert (
        materialized_df.count() == 1000 and len(materialized_df.inputFiles()) <= cores
    )
