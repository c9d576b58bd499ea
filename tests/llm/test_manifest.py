import hashlib
from itertools import groupby

import pytest

from carestar.llm import manifest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def fold(nodes, place, digest):
    """Root over ``nodes`` with another digest in one place, and that place's siblings, level by level."""
    siblings = []
    while len(nodes) > 1:
        nodes = [*nodes[:place], digest, *nodes[place + 1:]]
        low = place - place % 8
        siblings += [n for i, n in enumerate(nodes[low : low + 8], low) if i != place]
        nodes = [h(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
        place //= 8
        digest = nodes[place]
    return digest, siblings


@pytest.mark.parametrize("height", [1, 4])
def test_equals_a_tree_built_in_one_place(spark, height):
    sizes = {None: 1, "": 9, "de": 700, "en": 64, "é": 8, **{f"x{k}": 1 for k in range(7)}}
    rows = [(part, k * 3 % size, h(str(part), str(k)), h(str(part), str(k), "!" if k % 3 == 0 else "")) for part, size in sizes.items() for k in range(size)]
    found = manifest.prove(spark.createDataFrame(rows, "part string, key long, leaf string, received string"), height).collect()

    rows.sort(key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1], r[2]))
    parts = [list(g) for _, g in groupby(rows, key=lambda r: r[0])]
    roots = [fold([r[2] for r in part], 0, part[0][2])[0] for part in parts]
    expected = []
    for place, part in enumerate(parts):
        for at, (name, key, leaf, received) in enumerate(part):
            top, siblings = fold([r[2] for r in part], at, received)
            folded, higher = fold(roots, place, top)
            root = fold(roots, 0, roots[0])[0]
            expected.append((name, key, leaf, roots[place], root, h(*siblings, *higher), folded, folded == root))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert {r.verified for r in found} == {True, False}


def test_leaf_digest(spark):
    row = spark.createDataFrame([(12, None, "é\n")], "a long, b string, c string").select(manifest.leaf("a", "b", "c")).first()[0]
    assert row == h("2:12-3:é\n")


def test_odd_rows(spark, odd):
    digest = manifest.leaf(*odd.columns)
    leaves = odd.select(odd["lang"].alias("part"), odd["doc_id"].alias("key"), digest.alias("leaf"), digest.alias("received"))
    found = manifest.prove(leaves).collect()
    assert len(found) == 9 and all(r.verified for r in found) and len({r.root for r in found}) == 1
    assert manifest.prove(leaves.limit(0)).count() == 0
    (single,) = manifest.prove(leaves.where("key = 7")).collect()
    assert single.leaf == single.subroot == single.root and single.proof_sha256 == h()
