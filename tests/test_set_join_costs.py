"""Test that set join shuffle volume scales with the input sets, not with the pruned pairs."""

import itertools
import random
from fractions import Fraction

from colsight.operators import set_joins
from tests.costs import costs_of
from tests.support import frame, collect_rows, settings

HALF = Fraction(1, 2)


def family_of(spark, sets: list[list[int]]) -> set_joins.SetFamily:
    sets_df = frame(spark, enumerate(sets), "name int, members array<int>")
    return set_joins.build_set_family(
        sets_df.selectExpr("name", "explode(members) member"), ["name"], 1
    )


def collect_named_pairs(family: set_joins.SetFamily, pairs) -> list[tuple]:
    names = {set_id: name for name, set_id in collect_rows(family.owners)}
    rows = collect_rows(pairs.select("set_id", "other_set_id", "shared"))
    return sorted((*sorted((names[a], names[b])), overlap) for a, b, overlap in rows)


def brute_force_similar_pairs(sets: list[list[int]]) -> list[tuple]:
    pairs = itertools.combinations(enumerate(map(set, sets)), 2)
    return [
        (a, b, len(x & y))
        for (a, x), (b, y) in pairs
        if 3 * len(x & y) >= len(x) + len(y)
    ]


def test_prunes_dissimilar_hubs_before_verification(spark, monkeypatch):
    monkeypatch.setattr(set_joins, "CROWDED_BUCKET", 5)
    rng = random.Random(1)
    sets = [rng.sample(range(300), 30) for _ in range(200)]
    sets.append(sets[0][:25])
    candidate_counts = []
    original_verify = set_joins._verify

    def verify_spy(family, candidates, overlap):
        candidate_counts.append(candidates.count())
        return original_verify(family, candidates, overlap)

    monkeypatch.setattr(set_joins, "_verify", verify_spy)
    family = family_of(spark, sets)
    hubs = family.owners.selectExpr("set_id", "name AS preference")
    actual = collect_named_pairs(
        family, set_joins.find_similarity_edges(family, HALF, hubs)
    )
    assert (
        set(actual) == set(brute_force_similar_pairs(sets))
        and sum(candidate_counts) < 10
    )


def test_joins_sets_with_shared_vocabulary_without_shuffling_pairs(spark, monkeypatch):
    monkeypatch.setattr(set_joins, "CROWDED_BUCKET", 20)
    rng = random.Random(2)
    sets = [rng.sample(range(1500), 400) for _ in range(400)]
    # Add sets at and just below the similarity threshold, then sets of rare members,
    # one of which also has many common members.
    sets += [sets[0][:200], sets[1][:199], *(sets[n][n:] for n in range(2, 30))]
    rare_members = list(range(2000, 2100))
    sets += [rare_members, rare_members[:90], [*rare_members, *range(70)]]
    family = family_of(spark, sets)
    no_hubs = family.sets.selectExpr("set_id", "0 AS preference").filter("false")
    with costs_of(spark) as costs:
        actual = collect_named_pairs(
            family, set_joins.find_similarity_edges(family, HALF, no_hubs)
        )
    assert actual == brute_force_similar_pairs(sets)
    # Ranking members by frequency shuffles about one row per member.
    assert costs.shuffled_rows < 1.25 * sum(map(len, sets))


def test_set_signatures_are_not_recomputed_per_task(spark):
    rng = random.Random(3)
    sets = [rng.sample(range(5000), 40) for _ in range(1000)]
    sets.append(sets[0][:39])
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        family = family_of(spark, sets)
    with costs_of(spark) as costs:
        actual = collect_named_pairs(
            family, set_joins.approx_similar_sets(family, Fraction(7, 10))
        )
    assert actual == [(0, 1000, 39)]
    assert costs.shuffled_bytes < 100 * sum(map(len, sets))
