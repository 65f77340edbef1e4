import random

from chatshelf.llm.components import connected_components
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpora import min_connected_nodes

_rng = random.Random(1)
_chain = _rng.sample(range(-300, 300), 120)
EDGES = [
    *zip(_chain, _chain[1:], strict=False),
    *((2000, leaf) for leaf in range(1000, 1100)),
    *((_rng.randrange(3000, 3150), _rng.randrange(3000, 3150)) for _ in range(90)),
    (5000, 5000),
    (5001, 5002),
    (5002, 5001),
]
_nodes = {node for edge in EDGES for node in edge}
EXPECTED = [
    (node, min_node)
    for node, min_node in min_connected_nodes(_nodes, EDGES).items()
    if node != min_node
]


def test_finds_components_in_single_task(spark):
    edges_df = make_df(spark, [*EDGES, (None, 1)], "a bigint, b bigint").repartition(4)
    assert_same_rows(connected_components(edges_df), EXPECTED)


def test_finds_components_across_multiple_tasks(spark):
    edges_df = make_df(spark, EDGES, "a bigint, b bigint").repartition(8)
    assert_same_rows(connected_components(edges_df, links_per_task=40), EXPECTED)
