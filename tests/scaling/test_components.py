from collections import defaultdict
from random import Random

from minutegauge.scaling.components import connected_components
from minutegauge.schemas import LONG
from tests.brute_force import find_connected_components
from tests.building import get_data_file_mtimes, table
from tests.comparing import collect_rows


def test_components_match_brute_force_for_chain_star_and_random_graphs(spark):
    rng = Random(3)
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, node) for node in range(1001, 1200)]
    random_edges = [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    edges = chain + star + random_edges + chain[:5] + [(9000, 9000)]

    members = defaultdict(list)
    for node, component in collect_rows(
        connected_components(table(spark, edges, a=LONG, b=LONG))
    ):
        members[component].append(node)

    expected = [
        sorted(nodes) for nodes in find_connected_components(edges) if len(nodes) > 1
    ]
    assert sorted(map(sorted, members.values())) == sorted(expected)


def test_empty_edge_list_returns_no_nodes(spark):
    assert collect_rows(connected_components(table(spark, [], a=LONG, b=LONG))) == []


def test_removes_intermediate_tables_except_final_result(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    before = get_data_file_mtimes(checkpoint_dir)
    result_df = connected_components(table(spark, [(1, 2), (2, 3)], a=LONG, b=LONG))
    assert (
        len(
            {
                file.parent
                for file in get_data_file_mtimes(checkpoint_dir).keys() - before.keys()
            }
        )
        == 1
    )
    assert result_df.count() == 3
