from collections import Counter
from itertools import combinations, cycle, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortflow.llm import queries
from cohortflow.llm.mixing import (
    assign_cyclic_weights,
    fit_budget,
    mix_sources,
    nearest_subset_sum,
    plan_mix,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORD,
    create_docs_df,
    row,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def compute_sizes_and_targets(rows):
    sizes = Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += len(WORD.findall(text or ""))
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    capped_targets = {}
    while True:
        words_per_weight = (sizes.total() - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            name
            for name, weight in weights.items()
            if words_per_weight * weight > 3 * sizes[name]
        ]
        if not over_cap:
            return sizes, capped_targets | {
                name: words_per_weight * weight for name, weight in weights.items()
            }
        for name in over_cap:
            capped_targets[name] = 3 * sizes[name]
            del weights[name]


def assert_mixing_plan(plan_rows, input_rows):
    """Validate sizes, targets and copy counts, and return each source's shortfall from its target."""
    sizes, targets = compute_sizes_and_targets(input_rows)
    doc_sizes = Counter(
        (doc_id, len(WORD.findall(text or ""))) for doc_id, text, *_ in input_rows
    )
    assert Counter((r.doc_id, r.size) for r in plan_rows) == doc_sizes
    shortfalls = dict(targets)
    for r in plan_rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source])
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 3
        shortfalls[r.source] -= r.taken
    return shortfalls


def test_query_meets_source_targets_to_nearest_word(spark, sample_dir):
    plan_rows = queries.source_mix(spark, sample_dir).collect()
    assert (
        max(
            map(
                abs, assert_mixing_plan(plan_rows, read_table_rows(sample_dir)).values()
            )
        )
        <= 0.5
    )


def test_plan_handles_edge_cases_and_caps_small_sources(spark):
    docs = with_conflicting_columns(
        create_docs_df(spark, EDGE_CASE_ROWS), "size", "_cell", "target", "weight"
    )
    plan_rows = plan_mix(docs, assign_cyclic_weights(docs, [5, 2, 1])).collect()
    shortfalls = assert_mixing_plan(plan_rows, EDGE_CASE_ROWS)
    assert {source for source, shortfall in shortfalls.items() if shortfall} == {"b"}
    assert {r["_cell"] for r in plan_rows} == {"mine"}


def test_sampling_of_identical_documents_depends_only_on_seed(spark):
    rows = [row(i, "five words in every copy", "hot") for i in range(3000)]

    def sample_doc_ids(num_partitions, seed):
        mixed_df = mix_sources(
            create_docs_df(spark, rows, num_partitions),
            {"hot": 1},
            budget=5000,
            seed=seed,
        )
        return sorted(r.doc_id for r in mixed_df.collect())

    baseline_ids = sample_doc_ids(1, seed=0)
    assert len(set(baseline_ids)) == len(baseline_ids) == 1000
    assert sample_doc_ids(7, seed=0) == baseline_ids != sample_doc_ids(1, seed=1)


def test_mix_upsamples_whole_rows_and_excludes_unweighted_sources(spark):
    rows = [row(1, "a b", None), row(2, "c d e", None), row(3, "f " * 100, "unlisted")]
    docs = with_conflicting_columns(create_docs_df(spark, rows), "copies")
    mixed_df = mix_sources(docs, {None: 1, "absent": 9})
    assert mixed_df.columns == docs.columns
    assert_same_rows(
        mixed_df.select("doc_id", "copies"), [(1, "mine"), (2, "mine")] * 3
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40), max_size=8), st.integers(0, 200))
def test_nearest_subset_sum_matches_brute_force(amounts, target):
    indices = nearest_subset_sum(amounts, target)
    sums = (
        sum(subset)
        for n in range(len(amounts) + 1)
        for subset in combinations(amounts, n)
    )
    assert len(set(indices)) == len(indices)
    assert sum(amounts[i] for i in indices) == min(
        sums, key=lambda total: (abs(total - target), total)
    )


def test_fit_budget_is_exact_for_few_long_documents_across_seeds():
    sizes = np.array([5000, 6000, 9000])
    counts = np.ones(3, int)
    quotas_by_seed = [
        fit_budget(sizes, counts, 14_000, 3, np.random.default_rng(s))
        for s in range(100)
    ]
    assert Counter(int(sizes @ quotas) for quotas in quotas_by_seed) == {14_000: 100}


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 20_000), st.integers(1, 4), min_size=1, max_size=4),
    st.floats(0, 0.99),
)
def test_fit_budget_matches_brute_force(counts_by_size, fraction):
    sizes, counts = np.array(sorted(counts_by_size.items())).T
    budget = int(fraction * (sizes @ counts))
    quotas = fit_budget(sizes, counts, budget, 3, np.random.default_rng(0))
    sums = np.array(list(product(*(range(3 * count + 1) for count in counts)))) @ sizes
    assert ((quotas >= 0) & (quotas <= 3 * counts)).all()
    assert abs(sizes @ quotas - budget) == np.abs(sums - budget).min()


@pytest.mark.parametrize(
    "sizes, counts, missed",
    [([19_999, 20_000], [10**6, 10**6], 0), ([7, 20_000], [1, 10**6], 7777 - 3 * 7)],
)
def test_fit_budget_is_optimal_for_millions_of_long_documents(sizes, counts, missed):
    budget = 10**10 + 7777
    quotas = fit_budget(
        np.array(sizes), np.array(counts), budget, 3, np.random.default_rng(0)
    )
    assert budget - quotas @ sizes == missed


def test_fit_budget_is_exact_without_length_bias_at_trillion_scale():
    sizes = np.arange(1, 20_001)
    counts = 10**9 // sizes
    budget = int(1.37 * (sizes @ counts))
    quotas = fit_budget(sizes, counts, budget, 3, np.random.default_rng(0))
    assert sizes @ quotas == budget
    assert quotas / counts == pytest.approx(1.37, abs=0.001)


def test_empty_input_returns_no_rows(spark):
    docs = create_docs_df(spark, [])
    assert plan_mix(docs, assign_cyclic_weights(docs, [1])).isEmpty()
