"""Test the similarity joins and frequent pair mining against brute-force implementations."""

import random
from collections import Counter
from itertools import combinations, product

import pytest

from nestlake.operators.similarity import (
    find_frequent_pairs,
    find_names_within_one_edit,
    find_similar_sets,
)
from tests.brute_force import edit_distance
from tests.helpers import row_multiset, make_df


def make_near_duplicate_sets():
    """Generate exact and near duplicates of a few template sets, with one item common to every set."""
    rng = random.Random(0)
    items = [f"p{i}" for i in range(60)]
    templates = [set(rng.sample(items, size)) for size in (0, 1, 3, 4, 8, 9, 20, 40)]
    return {
        i: rng.choice(templates) ^ set(rng.sample(items, rng.randrange(4)))
        | {"everywhere"}
        for i in range(150)
    }


SETS = make_near_duplicate_sets()


@pytest.fixture
def sets(spark):
    return make_df(
        spark,
        "id int, items array<string>",
        [(key, list(items)) for key, items in SETS.items()],
    )


def test_names_within_one_edit(spark):
    rng = random.Random(0)
    new_names, known_names = (
        {
            "".join(rng.choices("aAbéÉ\U0001f600", k=rng.randrange(6)))
            for _ in range(200)
        }
        for _ in range(2)
    )
    pairs = [
        (a, b, edit_distance(a.replace("A", "a"), b.replace("A", "a")))
        for a, b in product(new_names, known_names)
    ]

    matches_df = find_names_within_one_edit(
        make_df(spark, "new string", new_names),
        make_df(spark, "known string", known_names),
    )

    assert row_multiset(matches_df) == row_multiset(
        [pair for pair in pairs if pair[2] <= 1]
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_similar_sets(sets, threshold):
    overlaps = [
        (a, b, len(SETS[a] & SETS[b]), len(SETS[a] | SETS[b]))
        for a, b in combinations(SETS, 2)
    ]
    expected = [
        (a, b, intersection, intersection / union)
        for a, b, intersection, union in overlaps
        if intersection / union >= threshold
    ]
    assert row_multiset(find_similar_sets(sets, threshold)) == row_multiset(expected)


@pytest.mark.parametrize("min_share, needed", [(0.001, 2), (0.2, 30)])
def test_frequent_pairs(sets, min_share, needed):
    item_counts = Counter(item for items in SETS.values() for item in items)
    pair_counts = Counter(
        pair for items in SETS.values() for pair in combinations(sorted(items), 2)
    )
    expected = [
        (a, b, n, n * len(SETS) / (item_counts[a] * item_counts[b]))
        for (a, b), n in pair_counts.items()
        if n >= needed
    ]
    assert row_multiset(find_frequent_pairs(sets, min_share)) == row_multiset(expected)
