"""Property-based tests comparing the Python kernels with reference logic on small inputs."""

from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.operators.kernels import grant_in_order, label_components

small_ints = st.integers(0, 7)


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(small_ints, small_ints)))
def test_labels_each_node_with_min_reachable_node(edges):
    expected = {node: node for edge in edges for node in edge}
    for _ in expected:
        for a, b in edges:
            expected[a] = expected[b] = min(expected[a], expected[b])
    labels = label_components({"a": a, "b": b} for a, b in edges)
    assert {row["node"]: row["component"] for row in labels} == expected


@settings(database=None, deadline=None)
@given(
    st.dictionaries(small_ints, small_ints),
    st.lists(st.tuples(small_ints, st.none() | small_ints)),
)
def test_grants_request_iff_key_has_no_other_holder(key_by_holder, requests):
    claims = [
        {"position": position, "holder": holder, "key": key}
        | {
            "held_key": key_by_holder.get(holder),
            "holders": list(key_by_holder.values()).count(key),
        }
        for position, (holder, key) in enumerate(requests)
    ]
    expected = []
    for position, (holder, key) in enumerate(requests):
        if key is None or all(
            held_key != key
            for other, held_key in key_by_holder.items()
            if other != holder
        ):
            key_by_holder[holder] = key
            expected.append(position)
    assert [granted["position"] for granted in grant_in_order(claims)] == expected
