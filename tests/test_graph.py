"""Test graph algorithms and fuzzy name matching against brute-force implementations."""

import random
from itertools import combinations, pairwise, product

import pytest

from duesbook.models.communities import group_by_affinity
from duesbook.operators.graph import (
    find_ancestors,
    connected_components,
    get_reachable_links,
)
from duesbook.operators.matching import find_similar_pairs
from duesbook.sources.scratch import materialize
from tests.tables import collect_by_key, rows_of

PARTNERS = "id long, partner_up_id long, organisation_type_id int"


def table(spark, rows, schema):
    return materialize(spark.createDataFrame(list(rows), schema))


@pytest.mark.parametrize("kind", [1, None], ids=["organisations", "persons"])
def test_ancestors_of_deep_dangling_and_cyclic_chains(spark, kind):
    parents = {node: node + 1 for node in range(1, 130)} | {130: None}
    parents |= {200: 200, 210: 999, 211: 210, 220: 221, 221: 222, 222: 223, 223: 221}
    start_nodes = [1, 67, 127, 130, 200, 211, 220, 222]
    expected = []
    for start in start_nodes:
        chain = [start]
        while (parent := parents[chain[-1]]) in parents and parent not in chain:
            chain.append(parent)
        last_link_type = (
            "top" if parent is None else "cycle" if parent in chain else "dangling"
        )
        link_types = ["parent"] * (len(chain) - 1) + [last_link_type]
        expected += [
            (start, node, depth, link_types[depth]) for depth, node in enumerate(chain)
        ]
    result_df = find_ancestors(
        table(spark, zip(start_nodes), "org_id long"),
        table(spark, [(*link, kind) for link in parents.items()], PARTNERS),
    )
    assert sorted(rows_of(result_df)) == sorted(expected)


def test_excludes_unreachable_households(spark):
    partners = [(1, 2, 1), (2, 3, None), (3, None, None), (4, 5, None), (5, 1, None)]
    result_df = get_reachable_links(
        table(spark, [(1,)], "org_id long"), table(spark, partners, PARTNERS)
    )
    assert collect_by_key(result_df, "id", "parent") == {1: 2, 2: 3, 3: None}


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = list(pairwise(rng.sample(range(-100, 200), 300)))
    edges += [(1200, leaf) for leaf in range(1000, 1200)]
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(200)]
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    result_df = connected_components(
        table(spark, [*edges, *edges[:9], (5000, 5000)], "a long, b long")
    )
    assert collect_by_key(result_df, "node", "component") == {
        node: min(nodes) for node, nodes in components.items()
    }


def test_detects_planted_communities_despite_noise_edges(spark):
    blocks = [range(10, 16), range(20, 28), range(30, 33)]
    weights = {
        pair: 5 + sum(pair) % 7 for block in blocks for pair in combinations(block, 2)
    }
    weights |= {(10, 20): 3, (11, 31): 2, (27, 32): 1, (15, 40): 1}
    edges = [
        (*endpoints, weight)
        for pair, weight in weights.items()
        for endpoints in (pair, pair[::-1])
    ]
    result_df = group_by_affinity(
        table(spark, edges, "a long, b long, weight long"), 0.1, 2
    )
    expected = {
        node: (block[0], len(block)) for block in [*blocks, [40]] for node in block
    }
    assert collect_by_key(result_df, "node", "community", "community_size") == expected


def edit_distance(a, b):
    row = range(len(b) + 1)
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_finds_similar_pairs_for_any_edit_position_and_name_length(spark):
    # Synthetic names: all short strings over two characters, and every single edit of longer names.
    names = [
        "".join(chars)
        for length in range(1, 6)
        for chars in product("a\U0001f332", repeat=length)
    ]
    for base in ("ana lind", "zoë bergman", "abcdefghijklmnop"):
        names += [base, base]
        for pos, (inserted, num_deleted) in product(
            range(len(base) + 1), [("x", 0), ("x", 1), ("", 1)]
        ):
            names.append(base[:pos] + inserted + base[pos + num_deleted :])
    persons = [
        (member_id, "1" if member_id % 9 else "2", name)
        for member_id, name in enumerate(names)
    ]
    expected = [
        (a, b, distance)
        for (a, zip_a, name_a), (b, zip_b, name_b) in combinations(persons, 2)
        if zip_a == zip_b and (distance := edit_distance(name_a, name_b)) <= 1
    ]
    result_df = find_similar_pairs(
        table(spark, persons, "member_id long, zip string, name string")
    )
    assert sorted(rows_of(result_df)) == expected
