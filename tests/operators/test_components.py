import random

import pytest

from rollbook.operators.components import connected_components
from rollbook.session import GROUP_ROWS_SETTING
from rollbook.sources.literals import literal_rows
from tests.support.tables import collect_column_by_key


@pytest.mark.parametrize("group_rows", [1, 100, 100_000])
def test_labels_long_chain_star_and_small_components(spark, set_conf, group_rows):
    set_conf(GROUP_ROWS_SETTING, group_rows)
    nodes = random.Random(0).sample(range(-(10**6), 10**6), 1_100)
    chain = nodes[:600]
    star = nodes[600:1_000]
    rest = nodes[1_000:]
    pairs = list(zip(rest[::2], rest[1::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *pairs,
        *pairs,
    ]
    edges.append((10**7, 10**7))

    labels_df = connected_components(literal_rows(spark, "a bigint, b bigint", edges))
    expected = {
        node: min(component)
        for component in (chain, star, *pairs)
        for node in component
    }
    assert collect_column_by_key(labels_df, "node", "component") == expected


def test_no_edges(spark):
    assert connected_components(literal_rows(spark, "a string, b string", [])).isEmpty()
