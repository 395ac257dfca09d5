"""Compare the graph operators with brute-force reference implementations."""

import random

import pytest

from fleetzones.operators import communities as merging
from fleetzones.operators import pagerank as ranking
from fleetzones.operators.communities import detect_communities
from fleetzones.operators.components import find_connected_components
from fleetzones.operators.pagerank import compute_pagerank
from fleetzones.operators.shortest_paths import find_shortest_paths
from fleetzones.plans import sql_parts as sql
from fleetzones.plans import travel as plans
from fleetzones.schemas import LONG, schema
from fleetzones.session import MAX_SINGLE_TASK_EDGES, configured
from tests import brute_force
from tests.builders import collect, frame
from tests.comparing import assert_same_rows, to_tuples, run_sql


@pytest.fixture(params=[10_000, 6], ids=["one task", "joins"])
def either_way(spark, request):
    with configured(spark, {MAX_SINGLE_TASK_EDGES.key: str(request.param)}):
        yield


def make_graph_df(spark, rows, *columns):
    return frame(
        spark,
        [dict(zip(columns, row)) for row in rows],
        schema(**dict.fromkeys(columns, LONG)),
    )


def record_calls(monkeypatch, module, name: str) -> list:
    calls, original_func = [], getattr(module, name)
    monkeypatch.setattr(
        module, name, lambda *args: calls.append(args) or original_func(*args)
    )
    return calls


def test_connected_components_handle_long_chains(spark, either_way):
    chain = random.Random(2).sample(range(100, 200), 40)
    edges = [*zip(chain, chain[1:]), (1, 2), (2, 1), (3, 3), (9, 4), (9, 5)]
    assert dict(
        collect(find_connected_components(make_graph_df(spark, edges, "a", "b")))
    ) == brute_force.components(edges)


def test_pagerank_converges_with_self_loops_and_dangling_nodes(spark, monkeypatch):
    edges = [
        (1, 2, 3),
        (1, 3, 1),
        (2, 1, 1),
        (2, 2, 5),
        (3, 4, 1),
        (5, 1, 2),
        (3, 1, 1),
    ]
    materialize_calls = record_calls(monkeypatch, ranking, "materialize")
    scores_df = compute_pagerank(
        make_graph_df(spark, edges, "source", "target", "weight")
    )
    assert dict(collect(scores_df)) == pytest.approx(
        brute_force.pagerank(edges, 0.85), abs=1e-9
    )
    assert len(materialize_calls) < 12


def test_shortest_paths_prefer_fewer_hops_at_equal_cost(spark):
    edges = [
        (1, 2, 5),
        (2, 3, 5),
        (1, 3, 10),
        (3, 4, 0),
        (4, 3, 0),
        (4, 5, 1),
        (1, 5, 50),
        (5, 1, 2),
        (8, 9, 1),
    ]
    paths_df = find_shortest_paths(
        make_graph_df(spark, edges, "source", "target", "cost")
    )
    assert_same_rows(collect(paths_df), brute_force.shortest_paths(edges))


def test_community_detection_recovers_planted_cliques(spark):
    cliques = [range(start, start + 4) for start in (0, 10, 20)]
    edges = [
        (a, b, 5) for clique in cliques for a in clique for b in clique if a < b
    ] + [(3, 10, 1), (13, 20, 1)]
    communities_df = detect_communities(make_graph_df(spark, edges, "a", "b", "weight"))
    assert dict(collect(communities_df)) == {
        node: clique[0] for clique in cliques for node in clique
    }


@pytest.mark.parametrize(
    "links, most_passes",
    [
        ([(0, leaf, 1) for leaf in range(1, 1_001)], 2),
        ([(n, n + 1, n + 1) for n in range(120)], 20),
    ],
    ids=["star", "chain of rising weights"],
)
def test_community_detection_merges_many_nodes_per_iteration(
    spark, monkeypatch, links, most_passes
):
    merge_calls = record_calls(monkeypatch, merging, "_merges")
    community_by_node = dict(
        collect(detect_communities(make_graph_df(spark, links, "a", "b", "weight")))
    )
    assert (
        len(merge_calls) <= most_passes
        and len(set(community_by_node.values())) <= len(links) ** 0.6
    )


@pytest.fixture(params=["odd_dir", "data_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_edges(folder: str, select_sql: str) -> list[tuple]:
    return to_tuples(
        run_sql(f"WITH {sql.MOVES_CTE} FROM moves SELECT {select_sql}", folder)
    )


def test_zone_pagerank_matches_brute_force(spark, folder):
    edges = query_edges(folder, "from_zone_id, to_zone_id, count(*) GROUP BY ALL")
    expected = [
        (
            zone,
            score,
            *[
                sum(edge[2] for edge in edges if edge[endpoint] == zone)
                for endpoint in (1, 0)
            ],
        )
        for zone, score in brute_force.pagerank(edges, 0.85).items()
    ]
    assert_same_rows(collect(plans.zone_rank(spark, folder)), expected)


def test_fastest_zone_paths_match_brute_force(spark, folder):
    edges = query_edges(
        folder,
        """from_zone_id, to_zone_id, quantile_disc(travel_time_seconds, 0.5)
        WHERE travel_time_seconds >= 0 GROUP BY ALL HAVING count(*) >= 3""",
    )
    assert_same_rows(
        collect(plans.fastest_zone_paths(spark, folder)),
        brute_force.shortest_paths(edges),
    )


def test_zone_communities_are_connected_and_close_to_greedy_modularity(spark, folder):
    endpoints_sql = (
        "least(from_zone_id, to_zone_id) AS a, greatest(from_zone_id, to_zone_id) AS b"
    )
    edges = query_edges(folder, f"{endpoints_sql}, count(*) WHERE a <> b GROUP BY ALL")
    actual = collect(plans.zone_communities(spark, folder))
    community_by_zone = {zone: community_id for zone, community_id, _ in actual}
    intra_community_edges = [
        (a, b) for a, b, _ in edges if community_by_zone[a] == community_by_zone[b]
    ]
    assert community_by_zone == brute_force.components(
        intra_community_edges + [(zone, zone) for zone in community_by_zone]
    )
    assert (
        brute_force.modularity(edges, community_by_zone)
        >= brute_force.greedy_modularity(edges) - 0.02
    )
    assert all(
        weight == sum(edge[2] for edge in edges if zone in edge[:2])
        for zone, _, weight in actual
    )
