import random

from ratewise.llm.components import components


def test_chains_stars_and_loops(spark):
    rng = random.Random(4)
    chain = [(k, k + 1) for k in range(100, 160)]
    links = chain + [(200, k) for k in range(201, 230)] + [(300, 300), (5, 5), (7, 9), (9, 8), (8, 7), (7, 9)]
    links = [pair if rng.random() < 0.5 else pair[::-1] for pair in links]
    rng.shuffle(links)
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {**{k: 100 for k in range(100, 161)}, **{k: 200 for k in range(200, 230)}, 7: 7, 8: 7, 9: 7}
    assert components(spark.createDataFrame([], "x long, y long")).count() == 0
