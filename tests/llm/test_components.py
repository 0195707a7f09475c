"""Connected components equal a plain search, all at once and with links added later."""

import random

from tallyrow.llm.components import components, merged


def plain(links):
    root = {n: n for link in links for n in link if link[0] != link[1]}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root.get(a, a), root.get(b, b))
            for n in (a, b):
                if n in root and root[n] != low:
                    root[n], changed = low, True
    return root


def found(roots):
    rows = [(r["node"], r["root"]) for r in roots.collect()]
    assert len(rows) == len(set(rows)) == len(dict(rows))
    return dict(rows)


def test_components_and_later_links(spark):
    rng = random.Random(5)
    names = rng.sample(range(-10_000, 10_000), 400)
    chain = list(zip(names[:40], names[1:41], strict=True))
    star = [(names[50], n) for n in names[51:120]]
    loose = [(rng.choice(names[120:]), rng.choice(names[120:])) for _ in range(150)]
    first = chain + star + loose + star[:5] + [(7, 7)]
    later = [(names[40], names[60]), (names[130], 20_000), (20_001, 20_002), (names[3], names[9])]
    schema = "a long, b long"
    roots = components(spark.createDataFrame(first, schema))
    assert found(roots) == plain(first)
    assert found(merged(roots, spark.createDataFrame(later, schema))) == plain(first + later)
    assert found(merged(roots, spark.createDataFrame([], schema))) == plain(first)
    assert found(merged(components(spark.createDataFrame([], schema)), spark.createDataFrame(later, schema))) == plain(later)
