import numpy as np
import pytest

from dwellkit.llm.whitening import WhiteningConfig, whiten

SCHEMA = "vec_id long, embedding array<float>, index long, x string, component int"


def table(spark, vectors):
    return spark.createDataFrame([(k, v, 1, "", 2) for k, v in vectors], SCHEMA)


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors with different spread per entry; a third of the rows are one vector."""
    values = np.random.default_rng(2).normal(size=(300, 6)) * [4, 3, 2, 1, 0.5, 0.2] + 1
    values[::3] = values[0]
    return [(k, v.tolist()) for k, v in enumerate(values.astype(np.float32))]


def test_equals_a_local_decomposition(spark, vectors):
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, []), (905, [1.0])]
    config = WhiteningConfig(rows_per_block=32, blocks_together=2)
    found = whiten(table(spark, vectors + odd), config).collect()
    x = np.array([np.floor(256 * np.array(v, dtype=np.float64)) for _, v in vectors]).astype(int)
    fit = np.unique(x, axis=0)
    n, mean = len(fit), fit.mean(axis=0)
    e, u = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(found) == 4 * len(vectors)
    got = np.zeros((len(vectors), 4))
    for r in found:
        c = r["component"]
        got[r["vec_id"], c - 1] = r["whitened"]
        assert r["n"] == n and int(r["deviation"]) == ((n * x[r["vec_id"]] - fit.sum(axis=0)) ** 2).sum()
        assert r["explained"] == pytest.approx(e[-c] / e.sum(), rel=1e-9) and r["identity_error"] < 1e-9
    want = (x - mean) @ u[:, ::-1][:, :4] / np.sqrt(e[::-1][:4])
    signs = np.sign((got * want).sum(axis=0))
    assert np.abs(got - want * signs).max() < 1e-8


def test_no_variance_gives_no_rows(spark):
    assert whiten(table(spark, [])).count() == 0
    assert whiten(table(spark, [(1, [1.0, 2.0]), (1, [1.0, 2.0])])).count() == 0
    one_way = whiten(table(spark, [(1, [1.0, 2.0]), (2, [3.0, 2.0]), (2, [3.0, 2.0]), (None, [3.0, 2.0])])).collect()
    assert sorted(abs(r["whitened"]) for r in one_way) == pytest.approx([1, 1, 1, 1])
    assert {r["component"] for r in one_way} == {1}
