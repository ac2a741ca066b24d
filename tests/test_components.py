"""Connected components on long paths, a star and separate rings."""

from geolens.operators.graph import connected_components


def test_long_path_star_and_rings(spark):
    # The order 1, n, 2, n-1, ... puts distant ids next to each other.
    path = [k // 2 + 1 if k % 2 == 0 else 400 - k // 2 for k in range(400)]
    edges = list(zip(path, path[1:]))
    edges += [(1000, k) for k in range(1001, 1100)]
    edges += [(2000 + k, 2000 + (k + 1) % 9) for k in range(9)] + [(3000 + k, 3000 + (k + 1) % 7) for k in range(7)]
    edges += [(5000, 5000)]
    rounds = []
    found = connected_components(spark.createDataFrame(edges, "src long, dst long"), on_round=rounds.append).collect()
    expected = {n: (1 if n <= 400 else n // 1000 * 1000) for e in edges for n in e}
    assert {r.node: r.component for r in found} == expected
    assert len(rounds) <= 14
