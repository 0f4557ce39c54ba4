import pytest

from cohortflow import evaluate, open_store
from cohortflow.functions.concepts import Concept, ConceptList
from cohortflow.measures import screening
from cohortflow.operators.terminology import Terminology, UndefinedValueSetError
from cohortflow.queries.screening import CLINICAL_ALIASES
from cohortflow.reports import coding
from tests.brute_force import EXPECTED
from tests.support import assert_same_rows, get_formatted_plan, collect_rows


@pytest.fixture(scope="module")
def store(spark, odd_dir):
    return open_store(spark, odd_dir)


def with_inline_limit(store, limit):
    return store.with_terminology(
        Terminology(store.terminology.entries, inline_limit=limit)
    )


@pytest.mark.parametrize("limit", [0, 20_000])
def test_undefined_value_set_raises_error(store, limit):
    with pytest.raises(UndefinedValueSetError, match="vs/no-such-set"):
        with_inline_limit(store, limit).retrieve("Observation", "ldl", "no-such-set")


def test_empty_value_set_matches_no_rows(spark, tiny_dir):
    assert open_store(spark, tiny_dir).retrieve("Observation", "draft").isEmpty()


def test_small_value_sets_are_inlined_when_terminology_is_too_large_to_collect(store):
    assert "Join" not in get_formatted_plan(
        with_inline_limit(store, 20).retrieve("Observation", "ldl")
    )
    assert "Join" in get_formatted_plan(
        with_inline_limit(store, 0).retrieve("Observation", "ldl")
    )


@pytest.mark.parametrize("aliases", [{}, CLINICAL_ALIASES])
@pytest.mark.parametrize(
    ("table", "concept", "sets"),
    [
        ("observations", Concept("code"), ("ldl", "pap-test")),
        ("encounters", ConceptList("encounter_type"), ("inpatient", "ed-visit")),
    ],
)
def test_joined_and_inlined_value_sets_return_same_rows(
    store, aliases, table, concept, sets
):
    inlined = store.terminology.with_aliases(aliases)
    joined = with_inline_limit(store, 0).terminology.with_aliases(aliases)
    for allow_duplicates in (False, True):
        expected_df, actual_df = (
            terminology.tag(
                store.table(table), concept, *sets, may_repeat=allow_duplicates
            )
            for terminology in (inlined, joined)
        )
        columns = ["subject_key", "resource_id", "set_name"]
        assert_same_rows(
            actual_df.select(columns), collect_rows(expected_df.select(columns))
        )


def test_measures_and_reports_support_value_sets_above_inline_limit(
    store, odd_dir, brute_force
):
    no_inline_store = with_inline_limit(store, 0)
    data = brute_force(odd_dir)
    assert_same_rows(
        evaluate(no_inline_store, screening.POPULATION),
        EXPECTED["screening_population"](data),
    )
    assert_same_rows(
        coding.unmapped_codes(no_inline_store), EXPECTED["unmapped_codes"](data)
    )


def test_aliases_cannot_be_chained(store):
    with pytest.raises(ValueError, match="alias"):
        store.terminology.with_aliases({"a": "b", "b": "c"})
