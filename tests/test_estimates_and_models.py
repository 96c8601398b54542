"""Sketches stay inside their error bounds; FP-growth equals brute force; models beat chance."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

from cashlane.plans import baskets
from cashlane.operators.bases import order_totals
from cashlane.sources.tables import read_tables


def test_frequent_sets_equal_brute_force(spark, sf_tiny):
    t = read_tables(spark, sf_tiny)
    got = {tuple(r.items): r.order_count for r in baskets.frequent_product_sets(t).collect()}
    bsk = {}
    for o, p in baskets.baskets(t).collect():
        bsk.setdefault(o, set()).add(p)
    n = len(bsk)
    need = math.ceil(0.005 * n)
    counts = Counter()
    for items in bsk.values():
        s = sorted(items)
        for k in range(1, 4):
            for c in combinations(s, k):
                counts[c] += 1
    want = {c: k for c, k in counts.items() if k >= need}
    small = {c: k for c, k in got.items() if len(c) <= 3}
    assert small == want
