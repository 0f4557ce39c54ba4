import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from cohortflow.llm import queries
from cohortflow.llm.components import connected_components
from cohortflow.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_links,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORD,
    create_docs_df,
    generate_text,
    row,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def groups(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(simhashes, radius):
    return [
        (a, b)
        for a, b in combinations(set(simhashes), 2)
        if (a ^ b).bit_count() <= radius
    ]


def compute_expected_clusters(rows):
    doc_simhashes = [(doc_id, fingerprint(text)) for doc_id, text, *_ in rows]
    simhashes = [simhash for _, simhash in doc_simhashes]
    components = groups(simhashes, find_near_duplicate_pairs(simhashes, 2))
    for doc_id, simhash in doc_simhashes:
        member_ids = (
            i
            for i, other in doc_simhashes
            if other in components[simhash] and i is not None
        )
        yield doc_id, simhash, min(member_ids, default=None)


def test_groups_match_brute_force_on_edge_cases(spark):
    original = generate_text("edited", 3000)
    near_duplicates = [row(100 + i, original + " word" * i) for i in range(6)]
    rows = [
        *EDGE_CASE_ROWS,
        *near_duplicates,
        row(50, "two\twords"),
        row(51, "a b c d"),
    ]
    expected = list(compute_expected_clusters(rows))
    assert sum(component == 100 for *_, component in expected) > 1
    actual = find_near_duplicate_groups(
        with_conflicting_columns(create_docs_df(spark, rows), "fingerprint", "root")
    ).collect()
    actual_unsigned = [
        (doc_id, simhash % 2**64, component) for doc_id, simhash, component in actual
    ]
    assert sorted(actual_unsigned, key=repr) == sorted(expected, key=repr)


def test_query_matches_brute_force(spark, sample_dir):
    expected = [
        (i, f"{simhash:016x}", component)
        for i, simhash, component in compute_expected_clusters(
            read_table_rows(sample_dir)
        )
    ]
    assert_same_rows(queries.near_duplicate_components(spark, sample_dir), expected)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_hub_edges_yield_same_components_as_all_near_duplicate_pairs(spark, radius):
    rng = random.Random(radius)
    simhashes = [rng.getrandbits(63) for _ in range(8)]
    while len(simhashes) < 120:
        flip_mask = sum(1 << bit for bit in rng.sample(range(20), rng.randint(1, 4)))
        simhashes.append(rng.choice(simhashes) ^ flip_mask)
    simhashes_df = spark.createDataFrame(
        [(simhash,) for simhash in simhashes], "fingerprint long"
    )
    edges = find_near_duplicate_links(simhashes_df, radius).collect()
    assert all((a ^ b).bit_count() <= radius for a, b in edges)
    assert groups(simhashes, edges) == groups(
        simhashes, find_near_duplicate_pairs(simhashes, radius)
    )


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 1500)),
        *[(-1, -2), (-2, -3), (-3, -1), (-1, -2), (9000, 9000)],
    ]
    components = groups({node for edge in edges for node in edge}, edges)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "x long, y long")), expected
    )


def test_deduplication_keeps_one_row_per_group_on_skewed_input(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *EDGE_CASE_ROWS[3:4],
        *(row(1000 + i, generate_text("hot")) for i in range(500)),
    ]
    docs = with_conflicting_columns(
        create_docs_df(spark, rows, 5), "_copy", "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(doc_id, "mine") for doc_id in (1, 4, 5, 6, None, 7, 8, -9, 1000)]
    assert_same_rows(deduplicated_df.select("doc_id", "_copy"), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(create_docs_df(spark, [])).isEmpty()
