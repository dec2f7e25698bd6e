"""Tests for name matching, tax ID validation and connected components. All IDs are synthetic."""

import random

import pytest

from feewright.operators.audits import flag_near_misses
from feewright.operators.components import connected_components
from feewright.operators.names import find_fuzzy_matches, spelling_variants
from feewright.operators.registry import check_tax_ids
from feewright.queries.registry import payee_name_matches
from tests.support.compare import assert_rows_equal
from tests.support.tables import create_df, read_table_rows, make_visit


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_costs, costs = costs, [i]
        for j, y in enumerate(b, start=1):
            costs.append(
                min(prev_costs[j] + 1, costs[-1] + 1, prev_costs[j - 1] + (x != y))
            )
    return costs[-1]


@pytest.mark.parametrize("prefix", ["", "dr. central "])
def test_fuzzy_matching_finds_all_pairs_in_oversized_blocks(spark, prefix):
    rng = random.Random(5)
    queries, references = (
        {prefix + "".join(rng.choices("ab😀", k=rng.randrange(9))) for _ in range(90)}
        for _ in range(2)
    )
    input_dfs = (
        spark.createDataFrame([(text,) for text in texts], "text string")
        for texts in (queries, references)
    )
    expected = [
        (a, b, distance)
        for a in queries
        for b in references
        if (distance := edit_distance(a, b)) <= 2
    ]
    assert_rows_equal(find_fuzzy_matches(*input_dfs, block_side=3), expected)


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_name_matches_equal_brute_force_results(spark, request, data):
    data_dir = request.getfixturevalue(data)
    registered = {
        row["payee"] for row in read_table_rows(data_dir, "doctor_registry")
    } - {None}
    ledger = read_table_rows(data_dir, "visit_ledger")
    expected = []
    for payee in (
        {
            row["payee"]
            for row in ledger
            if (row["sent"], row["confirmed"]) == ("NAO", "SIM")
        }
        - registered
        - {None}
    ):
        matches = sorted(
            (distance, name)
            for name in registered
            if (distance := edit_distance(payee.lower(), name.lower())) <= 2
        )
        expected.append(
            (payee, *(matches[0][::-1] if matches else (None, None)), len(matches))
        )
    assert_rows_equal(payee_name_matches(spark, data_dir), expected)


def test_normalization_handles_unicode_compatibility_forms(spark):
    names = ["Soﬁa  Sá", "SOFIA SÁ\n", "sofia sa", "Sofia Sá."]
    flags = ["ＮＡＯ", " nÃo\t", "N AO", "N"]
    ledger = create_df(
        spark,
        "visit_ledger",
        [make_visit(n, payee=names[n], sent=flags[n]) for n in range(4)],
    )
    assert_rows_equal(
        spelling_variants(ledger).select("payee", "folded_name"),
        [(name, "sofia sa") for name in names[:3]],
    )
    assert_rows_equal(
        flag_near_misses(ledger).select("row_id", "misspelt"),
        [(0, "sent"), (1, "sent")],
    )


def test_validates_tax_id_check_digits(spark):
    tax_ids = [
        ("529.982.247-25", "11.222.333/0001-81"),
        ("191", "11222333000180"),
        ("000.000.000-00", None),
    ]
    rows = [
        {"registry_row": n, "person_tax_id": cpf, "company_tax_id": cnpj}
        for n, (cpf, cnpj) in enumerate(tax_ids)
    ]
    assert_rows_equal(
        check_tax_ids(create_df(spark, "doctor_registry", rows)).select(
            "clean_id", "expected_check", "status"
        ),
        [
            ("52998224725", "25", "valid"),
            ("11222333000181", "81", "valid"),
            ("00000000191", "91", "valid"),
            ("11222333000180", "81", "wrong_check"),
            (None, None, "malformed"),
            (None, None, "missing"),
        ],
    )


def test_connected_components_on_long_chain_star_and_pairs(spark):
    nodes = random.Random(2).sample(range(-(10**12), 10**12), 700)
    chain = nodes[:400]
    star = nodes[400:650]
    pairs = list(zip(nodes[650::2], nodes[651::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *pairs,
        *pairs,
    ]
    nodes_by_component = {}
    for node, component in connected_components(spark.createDataFrame(edges)).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, *pairs])
    )
