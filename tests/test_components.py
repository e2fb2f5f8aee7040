"""Connected components of an edge table."""

import random

from tonecast.operators import components


def test_components_of_a_long_chain(spark):
    order = list(range(300))
    random.Random(4).shuffle(order)
    edges = [*zip(order, order[1:]), (1000, 1001), (1001, 1000), (5, 5)]
    table = spark.createDataFrame(edges, "a bigint, b bigint")
    got = dict(components.connected_components(table).collect())
    assert got == {**{i: 0 for i in range(300)}, 1000: 1000, 1001: 1000}
