"""Test claim and move conflicts with tasks small enough to exercise every resolution strategy."""

import random
from unittest.mock import Mock

import pytest

from rollbook.operators import kernels
from rollbook.operators.claims import find_rejected_inserts, find_rejected_updates
from rollbook.operators.moves import resolve_moves, with_origin
from rollbook.session import GROUP_ROWS_SETTING
from rollbook.sources.literals import literal_rows
from tests.support.tables import collect_column_by_key


@pytest.fixture(params=[40, 100_000], autouse=True)
def group_rows(request, set_conf):
    set_conf(GROUP_ROWS_SETTING, request.param)


def collect_positions(df) -> list[int]:
    return sorted(row.position for row in df.collect())


def interleave(rng: random.Random, *sequences: list) -> list:
    """Randomly interleave the sequences, preserving the order within each."""
    queues = [items for items in map(list, sequences) for _ in items]
    rng.shuffle(queues)
    return [items.pop(0) for items in queues]


def test_inserts_with_conflict_chain_hot_key_and_oversized_requests(spark):
    rng = random.Random(1)
    chain = [[f"link{n}", f"link{n + 1}"] for n in range(50)]
    hot_key = [["guest", f"any{rng.randrange(150)}"] for _ in range(100)]
    random_inserts = [
        [f"any{n}" for n in rng.sample(range(150), 2)] for _ in range(100)
    ]
    oversized = [
        ["wide0"],
        *([f"wide{n}" for n in range(start, 70)] for start in (0, 1, 2)),
    ]
    requests = interleave(rng, chain, hot_key, random_inserts, oversized)

    existing_keys, expected = set(), []
    for position, keys in enumerate(requests):
        if existing_keys.intersection(keys):
            expected.append(position)
        else:
            existing_keys.update(keys)

    claims = [(position, key) for position, keys in enumerate(requests) for key in keys]
    rejected_df = find_rejected_inserts(
        literal_rows(spark, "position bigint, key string", claims)
    )
    assert collect_positions(rejected_df) == expected


def test_updates_with_key_transfers_hot_holders_hot_keys_and_shared_keys(spark):
    rng = random.Random(2)
    key_by_holder = {f"h{n}": f"k{n}" for n in range(100)} | {
        f"twin{n}": "shared" for n in range(60)
    }

    def random_holder() -> str:
        return f"h{rng.randrange(50, 100)}"

    def random_key() -> str | None:
        return rng.choice(
            [f"k{rng.randrange(50, 130)}"] * 8 + [None, f"new{rng.random()}"]
        )

    transfers = [("h0", "fresh"), *((f"h{n + 1}", f"k{n}") for n in range(49))]
    hot_holder = [("h50", random_key()) for _ in range(60)]
    duplicates = [("h51", "k51")] * 60
    hot_key = [(random_holder(), "k60") for _ in range(60)]
    random_updates = [(random_holder(), random_key()) for _ in range(60)]
    releases = [
        step
        for n in range(60)
        for step in ((f"twin{n}", None), (random_holder(), "shared"))
    ]
    requests = interleave(
        rng, transfers, hot_holder, duplicates, hot_key, random_updates, releases
    )

    initial_keys_df = literal_rows(
        spark, "holder string, key string", list(key_by_holder.items())
    )
    expected = []
    for position, (holder, key) in enumerate(requests):
        if key and any(
            held_key == key
            for other, held_key in key_by_holder.items()
            if other != holder
        ):
            expected.append(position)
        else:
            key_by_holder[holder] = key

    claims = [(position, *request) for position, request in enumerate(requests)]
    claims = literal_rows(spark, "position bigint, holder string, key string", claims)
    assert collect_positions(find_rejected_updates(claims, initial_keys_df)) == expected


def test_moves_with_chains_swaps_reused_ids_and_hot_ids(spark):
    rng = random.Random(3)
    origin_by_id = {n: n for n in (*range(0, 120, 2), 500, 600, 601)}
    ids_df = literal_rows(spark, "id bigint, origin bigint", list(origin_by_id.items()))
    chain = [(n, n + 1) for n in range(500, 590)]
    swap = [
        (600, 700),
        (601, 600),
        (700, 601),
        (601, None),
        (601, None),
        (600, 601),
        (601, 601),
    ]
    hot_id_moves = [
        rng.choice([(2, 1000 + n), (rng.randrange(120), 4)]) for n in range(120)
    ]
    random_moves = [
        (rng.randrange(120), rng.choice([None, *range(120)])) for _ in range(150)
    ]
    moves = [
        (n, *move)
        for n, move in enumerate(
            interleave(rng, chain, swap, hot_id_moves, random_moves)
        )
    ]

    expected_applied, expected_origins = {}, {}
    for position, source, target in moves:
        expected_origins[position] = origin_by_id.get(source)
        if source in origin_by_id and target not in origin_by_id:
            expected_applied[position] = origin_by_id.pop(source)
            if target is not None:
                origin_by_id[target] = expected_applied[position]

    moves = literal_rows(spark, "position bigint, source bigint, target bigint", moves)
    applied_df = resolve_moves(moves, ids_df)
    assert collect_column_by_key(applied_df, "position", "origin") == expected_applied
    origins_df = with_origin(
        moves.selectExpr("position", "source AS id"), applied_df, ids_df
    )
    assert collect_column_by_key(origins_df, "position", "origin") == expected_origins


@pytest.fixture
def sweeps(monkeypatch) -> Mock:
    """Count replay passes. The 900 requests below would need 23 if slices ran sequentially."""
    replay_spy = Mock(wraps=kernels.run_per_group)
    monkeypatch.setattr(kernels, "run_per_group", replay_spy)
    return replay_spy


def test_swaps_through_one_temporary_id_are_resolved_in_parallel(spark, sweeps):
    swaps = [
        move for n in range(0, 600, 2) for move in ((n, -1), (n + 1, n), (-1, n + 1))
    ]
    moves = [(position, *move) for position, move in enumerate(swaps)]
    moves = literal_rows(spark, "position bigint, source bigint, target bigint", moves)
    applied_df = resolve_moves(moves, spark.range(600).selectExpr("id", "id AS origin"))
    final_ids = collect_column_by_key(
        applied_df.filter("target >= 0"), "origin", "target"
    )
    assert final_ids == {n: n ^ 1 for n in range(600)}
    assert sweeps.call_count <= 11


def test_frequently_reassigned_key_is_resolved_in_parallel(spark, sweeps):
    steps = [
        step
        for n in range(300)
        for step in ((f"h{n}", "spare"), (f"rival{n}", "spare"), (f"h{n}", f"own{n}"))
    ]
    claims = [(position, *step) for position, step in enumerate(steps)]
    claims = literal_rows(spark, "position bigint, holder string, key string", claims)
    rejected_df = find_rejected_updates(
        claims, literal_rows(spark, "holder string, key string", [])
    )
    assert collect_positions(rejected_df) == list(range(1, 900, 3))
    assert sweeps.call_count <= 11
