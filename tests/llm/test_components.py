"""Connected components against brute force; the graphs are made up for the tests."""

import random

import pytest

from expworks.llm.components import connected_components


def brute_force(links):
    top = {n: n for link in links for n in link}
    for _ in top:
        for a, b in links:
            top[a] = top[b] = min(top[a], top[b])
    return top


@pytest.mark.parametrize("shape", ["chain", "star", "random", "none"])
def test_equals_brute_force(spark, shape):
    rng = random.Random(5)
    links = {
        "chain": [(i + 1, i) for i in range(40)],
        "star": [(50, i) for i in range(100) if i != 50] + [(200, 201), (201, 200)],
        "random": [(a, b) for a, b in ((rng.randrange(80), rng.randrange(80)) for _ in range(60)) if a != b],
        "none": [],
    }[shape]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == brute_force(links)
