from stellate.operators.hierarchy import management_levels, subtree_sizes


def _brute(edges):
    parent = dict(edges)
    out = {}
    for node in parent:
        seen, cur, level = {node}, node, 0
        while True:
            p = parent[cur]
            if p is None:
                out[node] = (level, cur, False)
                break
            if p not in parent or p in seen:
                out[node] = (None, None, True)
                break
            seen.add(p)
            cur, level = p, level + 1
    return out


def test_levels_against_brute_force(spark):
    edges = [(1, None), (2, 1), (3, 2), (4, 3), (5, 4), (6, 1), (7, 99), (8, 7), (9, 9), (10, 9),
             (11, 12), (12, 11), (13, 12), (14, None), (15, 14)]
    df = spark.createDataFrame(edges, "node long, parent long")
    got = {r.node: (r.level, r.top, r.broken) for r in management_levels(df, "node", "parent").collect()}
    assert got == _brute(edges)
    sizes = {r.node: (r.direct, r.below) for r in subtree_sizes(management_levels(df, "node", "parent"), df).collect()}
    assert sizes[1] == (2, 5) and sizes[3] == (1, 2) and sizes[14] == (1, 1) and sizes[5] == (0, 0)
    assert 7 not in sizes and 11 not in sizes
