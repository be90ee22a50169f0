"""Test iterative operators against Python references: graphs, spelling, dictionary expansion."""

import itertools
import random
from collections import Counter
from fractions import Fraction

from colsight.operators.cells import BY_NAME
from colsight.operators.graph import connected_components, find_nearest_labels
from colsight.operators.growth import discover_new_terms
from colsight.operators.set_joins import build_set_family, find_similarity_edges
from colsight.operators.spelling import group_spelling_variants
from colsight.plans.matching import grow_dictionaries
from colsight.sources.portal import SCHEMAS
from tests.portal import build_portal
from tests.support import assert_rows, extracts_frame, frame, collect_rows

LINK_SCHEMA = "node bigint, neighbor bigint"


def reference_components(edges: list[tuple]) -> set[frozenset]:
    groups = set()
    for edge in edges:
        overlapping = {group for group in groups if group & set(edge)}
        groups = groups - overlapping | {frozenset(edge).union(*overlapping)}
    return groups


def one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:n] + b[n + 1 :] == a for n in range(len(b)))


def test_connected_components_of_chain_star_and_disjoint_pairs(spark):
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1001, 1200)]
    edges += [(-n, -n - 1) for n in range(1, 40, 2)] + [(7000, 7000), (0, 1)]
    edges_df = frame(spark, edges, LINK_SCHEMA).repartition(6)
    actual = {}
    for node, component in collect_rows(connected_components(edges_df, chunk_size=20)):
        actual.setdefault(component, []).append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, reference_components(edges))
    )


def test_connected_components_of_empty_graph(spark):
    assert connected_components(frame(spark, [], LINK_SCHEMA)).isEmpty()


def test_assigns_nearest_label_and_breaks_ties_by_smallest_label(spark):
    cycle = [(n, (n + 1) % 9) for n in range(9)]
    edges_df = frame(spark, [*cycle, (6, 20), (50, 51)], LINK_SCHEMA)
    seeds_df = frame(
        spark, [(0, "B"), (4, "C"), (4, "A"), (99, "Z")], "node bigint, label string"
    )
    expected = [
        (0, "B", 0),
        (1, "B", 1),
        (2, "A", 2),
        (3, "A", 1),
        (4, "A", 0),
        (5, "A", 1),
        (6, "A", 2),
        (7, "B", 2),
        (8, "B", 1),
        (20, "A", 3),
        (99, "Z", 0),
    ]
    assert_rows(find_nearest_labels(edges_df, seeds_df), expected)


def test_spelling_groups_match_brute_force_reference(spark):
    rng = random.Random(4)
    long_text = "LONG NOTE " * 200
    # Synthetic misspellings.
    edge_cases = [
        None,
        "",
        " abcab\xa0",
        "ABCAB",
        "ABCA1",
        long_text + "X",
        "A" + long_text + "X",
    ]
    columns = {}
    for name in ("first", "second"):
        words = ["".join(rng.choices("ABC🚧", k=rng.randint(4, 7))) for _ in range(250)]
        columns[name] = [(value, rng.randint(1, 3)) for value in edge_cases + words]
    expected = []
    for name, rows in columns.items():
        counts = Counter()
        for value, freq in rows:
            counts[(value or "").strip().upper()] += freq
        spellings = [text for text in counts if len(text) >= 5 and "1" not in text]
        edges = [
            pair
            for pair in itertools.combinations(spellings, 2)
            if one_edit_apart(*pair)
        ]
        for group in reference_components(edges):
            canonical = min(group, key=lambda text: (-counts[text], text))
            expected += [
                ("d", name, text, counts[text], canonical, len(group)) for text in group
            ]
    assert max(row[-1] for row in expected) > 5
    assert_rows(
        group_spelling_variants(extracts_frame(spark, columns), BY_NAME), expected
    )


def test_discovers_new_terms_iteratively(spark):
    def make_column_rows(dataset: str, name: str, term_ids: range) -> list[tuple]:
        return [(dataset, name, f" t{n}", 1) for n in term_ids] + [
            (dataset, name, None, 9)
        ]

    rows = []
    for dataset in "abc":
        rows += make_column_rows(dataset, "half known", range(10)) * 2
        rows += make_column_rows(dataset, "known after one pass", range(4, 14))
        rows += make_column_rows(dataset, "never half known", range(10, 20))
        rows += make_column_rows(dataset, "too small", range(-4, 5))
    for dataset, name in ["ax", "ay", "bx"]:
        rows += make_column_rows(dataset, name, range(-5, 5))
    values = frame(spark, rows, SCHEMAS["column_values"])
    terms = [("D", f"T{n}") for n in range(5)] + [("UNUSED", "T0")]
    new_terms_df = discover_new_terms(
        values, frame(spark, terms, "dict_name string, term string")
    )
    assert_rows(
        new_terms_df, [("D", f"T{n}", 1 if n < 10 else 2, 3) for n in range(5, 14)]
    )


def test_near_duplicates_connect_through_hub_instead_of_pairwise(spark, monkeypatch):
    monkeypatch.setattr("colsight.operators.set_joins.CROWDED_BUCKET", 10)
    shared = [f"core{n}" for n in range(20)]
    sets = {f"near{n}": [*shared, f"own{n}"] for n in range(60)}
    # Sets a and b share the near-duplicates' oversized buckets but are similar only to each other.
    sets |= {
        name: [*shared[:14], *(f"{name}{n}" for n in range(7)), "both"] for name in "ab"
    }
    sets["tail"] = [*shared[:13], "own0", *(f"tail{n}" for n in range(7))]
    rows = [(name, member) for name, members in sets.items() for member in members]
    family = build_set_family(
        frame(spark, rows, "name string, member string"), ["name"], 1
    )
    names = {set_id: name for name, set_id in collect_rows(family.owners)}
    hubs = family.owners.selectExpr("set_id", "name NOT LIKE 'near__' AS preference")

    edges_df = find_similarity_edges(family, Fraction(1, 2), hubs)

    edges = [
        (names[a], names[b])
        for a, b in collect_rows(edges_df.select("set_id", "other_set_id"))
    ]
    similar = [
        (a, b)
        for a, b in itertools.permutations(sets, 2)
        if 3 * len(set(sets[a]) & set(sets[b])) >= len(sets[a] + sets[b])
    ]
    assert set(edges) <= set(similar) and len(edges) < 2 * len(sets) < len(similar) / 20
    assert (
        reference_components(edges) == reference_components(similar)
        and len(reference_components(similar)) == 2
    )


def test_dictionary_expansion_matches_python_reference(spark, tmp_path):
    rng = random.Random(9)
    words = [f"Word {a}{b}" for a in "abcde" for b in "abcdefgh"]
    terms = [("MADE_UP", f"{word} ", None) for word in words[:8]]
    rows = [
        (f"d{n % 7}", f"c{n}", value, 1)
        for n in range(80)
        for value in [None, " ", *words[n % 30 :][: rng.randint(9, 14)]]
    ]
    columns = {}
    for dataset, name, value, _ in rows:
        columns.setdefault((dataset, name), set()).update(
            {(value or "").strip().upper()} - {""}
        )
    known_terms, expected = {word.upper() for word in words[:8]}, []
    for iteration in itertools.count(1):
        votes = {
            (value, dataset)
            for (dataset, _), values in columns.items()
            if 10 <= len(values) <= 2 * len(values & known_terms)
            for value in values - known_terms
        }
        added = {
            value: n
            for value, n in Counter(value for value, _ in votes).items()
            if n >= 3
        }
        if not added:
            break
        expected += [("MADE_UP", value, iteration, n) for value, n in added.items()]
        known_terms |= added.keys()

    portal_dir = build_portal(
        tmp_path, {"column_values": rows, "dictionary_terms": terms}
    )
    assert iteration > 3
    assert_rows(
        grow_dictionaries(spark, portal_dir).filter("dict_name = 'MADE_UP'"), expected
    )
