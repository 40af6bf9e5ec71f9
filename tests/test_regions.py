"""Commuting regions on small made-up flows, held against every single change."""

import collections
import itertools
import random
import re

import pytest

from dwellkit.operators.regions import commuting_regions

PAIRS = "uid long, hloncol int, hlatcol int, htype string, wloncol int, wlatcol int, wtype string"


def regions_of(spark, flows):
    """Region by cell, and the table of regions, for (home, work) of each user."""
    rows = [(k, h, 5, "H_0", w, 5, "W_0") for k, (h, w) in enumerate(flows)]
    cells, described = commuting_regions(spark.createDataFrame([*rows, (0, 1, 1, "H_1", 2, 2, "W_0")], PAIRS))
    return {r.loncol: r.region for r in cells.collect()}, described.orderBy("region").collect()


def modularity(flows, region):
    """Times 4 m**2, so that it is a whole number."""
    inside = sum(region[h] == region[w] for h, w in flows)
    ends = collections.Counter(region[c] for flow in flows for c in flow)
    return 4 * len(flows) * inside - sum(n * n for n in ends.values())


def assert_no_change_helps(flows, region):
    now = modularity(flows, region)
    names = sorted(set(region.values()))
    for cell in region:
        assert all(modularity(flows, {**region, cell: other}) <= now for other in (*names, 0))
    for a, b in itertools.combinations(names, 2):
        assert modularity(flows, {c: a if r == b else r for c, r in region.items()}) <= now
    for name in names:
        members = {c for c, r in region.items() if r == name}
        reached = {min(members)}
        for _ in members:
            reached |= {c for h, w in flows if {h, w} <= members and reached & {h, w} for c in (h, w)}
        assert reached == members


@pytest.mark.parametrize("seed", [1, 2])
def test_no_single_change_raises_the_modularity(spark, seed):
    rng = random.Random(seed)
    flows = [(rng.randrange(18), min(17, int(rng.expovariate(0.2)))) for _ in range(60)]
    region, described = regions_of(spark, flows)
    assert set(region) == {c for flow in flows for c in flow}
    assert_no_change_helps(flows, region)
    sizes = collections.Counter(region.values())
    assert [r.cells for r in described] == [sizes[k + 1] for k in range(len(sizes))] == sorted(sizes.values(), reverse=True)
    for r in described:
        works = [region[w] == r.region for h, w in flows if region[h] == r.region]
        assert r.residents == len(works) and r.share_working_inside == (pytest.approx(sum(works) / len(works)) if works else None)


def test_two_centres_with_their_suburbs(spark):
    flows = [(c, 0) for c in range(40) for _ in range(3)] + [(100 + c, 100) for c in range(30) for _ in range(3)] + [(1, 100), (101, 0)]
    region, described = regions_of(spark, flows)
    assert region == {**{c: 1 for c in range(40)}, **{100 + c: 2 for c in range(30)}}
    assert [(r.cells, r.residents) for r in described] == [(40, 121), (30, 91)]


def test_no_commuters_give_no_regions(spark):
    assert regions_of(spark, []) == ({}, [])


def test_turns_do_not_inflate_the_size_that_spark_expects(spark, capsys):
    """A size that multiplies with every join of every turn ends up with millions of digits."""
    rng = random.Random(3)
    rows = [(k, rng.randrange(30), 5, "H_0", rng.randrange(30), 5, "W_0") for k in range(60)]
    cells, _ = commuting_regions(spark.createDataFrame(rows, PAIRS))
    cells.explain("cost")
    sizes = re.findall(r"sizeInBytes=([^,)]*)", capsys.readouterr().out)
    assert sizes and all(size.endswith((" B", "KiB")) and "E+" not in size for size in sizes)
