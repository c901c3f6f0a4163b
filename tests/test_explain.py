import itertools
import math

import numpy as np
from riskframe.operators.trees import Tree, TreeEnsemble


def small_tree():
    # split on a at 0.5: left splits on b at 0.5 (leaves 1 and -1), right is leaf -3; covers 20, 30, 50
    return TreeEnsemble(["a", "b"], [Tree(feature=[0, 1, -1, -1, -1], threshold=[0.5, 0.5, 0, 0, 0],
                                          left=[1, 3, -1, -1, -1], right=[2, 4, -1, -1, -1],
                                          value=[0, 0, -3.0, 1.0, -1.0], cover=[100, 50, 50, 20, 30])])


def brute_force_path(model, x):
    """Shapley values of v(S) = cover-weighted expectation of the tree knowing features S."""
    def v(S):
        def walk(t, j):
            if t.feature[j] < 0:
                return t.value[j]
            f = t.feature[j]
            if f in S:
                return walk(t, t.left[j] if x[f] <= t.threshold[j] else t.right[j])
            l, r = t.left[j], t.right[j]
            return (t.cover[l] * walk(t, l) + t.cover[r] * walk(t, r)) / t.cover[j]
        return model.base + model.scale * sum(walk(t, 0) for t in model.trees)
    n = len(model.features)
    phi = np.zeros(n)
    for i in range(n):
        others = [j for j in range(n) if j != i]
        for r in range(n):
            for S in itertools.combinations(others, r):
                w = math.factorial(r) * math.factorial(n - r - 1) / math.factorial(n)
                phi[i] += w * (v(set(S) | {i}) - v(set(S)))
    return v(set()), phi


def random_model(rng, features, trees, depth):
    def grow():
        t = Tree([], [], [], [], [], [])

        def node(levels):
            at = len(t.feature)
            leaf = levels == 0 or rng.random() < 0.2
            for column, x in ((t.feature, -1 if leaf else int(rng.integers(features))), (t.threshold, float(rng.random())),
                              (t.left, -1), (t.right, -1), (t.value, float(rng.normal())), (t.cover, 1.0)):
                column.append(x)
            if not leaf:
                t.left[at] = node(levels - 1)
                t.right[at] = node(levels - 1)
            return at

        node(depth)
        return t

    return TreeEnsemble([f"x{i}" for i in range(features)], [grow() for _ in range(trees)], 0.3, 2.0)


def brute_force_pairs(model, x, background):
    """Mean over background rows z of the Shapley values of margin(x where known, else z)."""
    n = len(model.features)
    phi = np.zeros(n)
    for z in background:
        v = {S: model.margin_numpy(np.array([[x[i] if i in S else z[i] for i in range(n)]]))[0]
             for r in range(n + 1) for S in itertools.combinations(range(n), r)}
        for S in v:
            for i in set(range(n)) - set(S):
                w = math.factorial(len(S)) * math.factorial(n - len(S) - 1) / math.factorial(n)
                phi[i] += w * (v[tuple(sorted((*S, i)))] - v[S]) / len(background)
    return phi


def test_covers_count_the_rows_of_each_branch(spark):
    rows = spark.createDataFrame([(0.2, 0.2), (0.2, 0.8), (0.5, 0.5), (0.9, 0.1)], "a double, b double")
    assert small_tree().with_covers(rows).trees[0].cover == [4, 3, 1, 2, 1]


def test_margin_expression_equals_numpy(spark):
    model = small_tree()
    rng = np.random.default_rng(1)
    pts = [(float(a), float(b)) for a, b in rng.random((50, 2))] + [(0.5, 0.5)]
    df = spark.createDataFrame(pts, "a double, b double")
    got = [r.m for r in df.select(model.margin_expr().alias("m")).collect()]
    assert np.allclose(got, model.margin_numpy(np.array(pts)))
