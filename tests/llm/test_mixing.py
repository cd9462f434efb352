import numpy as np
import pytest

from orderlake.llm import mixing
from orderlake.llm.queries import source_mix
from tests.llm.rows import documents, with_clashing_columns


def test_targets_share_by_weight_and_stop_at_the_limit():
    assert mixing.targets([("b", 100), ("a", 100)]) == pytest.approx({"a": 200, "b": 100})
    assert mixing.targets([("é", 1000), ("a", 10), ("z", 1000), (None, 10)]) == pytest.approx(
        {"a": 20, "z": 3030 * 2 / 8 * 0 + (3030 - 40) * 2 / 3, "é": (3030 - 40) / 3, None: 20}
    )
    assert mixing.targets([]) == {}
    assert mixing.targets([("a", 0)]) == {"a": 0}


def test_mix_meets_targets_and_repeats(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 50)
    rng = np.random.default_rng(2)
    rows = [(i, "w " * int(rng.integers(0, 60)), None, ["a", "b", None][i % 3], None) for i in range(3000)]
    docs = with_clashing_columns(spark.createDataFrame(rows, documents(spark, {}).schema), "size", "n", "chance", "block", "name")
    first, second = (sorted(mixing.mix(docs).collect(), key=lambda r: r["doc_id"]) for _ in range(2))
    assert first == second and [r["doc_id"] for r in first] == list(range(3000))
    assert all(r["size"] == len(rows[r["doc_id"]][1].split()) for r in first)
    for source in ("a", "b", None):
        own = [r for r in first if r["source"] == source]
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], abs=2)
        assert sum(r["taken"] % r["size"] != 0 for r in own if r["size"]) <= 2
    assert all(r["taken"] <= 2 * r["size"] for r in first)


def test_small_and_empty_tables(spark):
    assert mixing.mix(documents(spark, {})).count() == 0
    rows = mixing.mix(documents(spark, [(1, None), (1, None), (None, ""), (3, "a b")])).collect()
    assert len(rows) == 4 and sum(r["size"] for r in rows) == 2


def test_flight_keeps_both_totals_and_every_chance():
    sizes = [3, 50, 7, 7, 900, 12, 1, 0, 40, 33, 21, 5]
    drawn = np.array([mixing.flight(sizes, [0.3] * 12, np.random.default_rng(s)) for s in range(3000)])
    assert np.allclose(drawn.sum(1), 0.3 * 12) and np.allclose(drawn @ sizes, 0.3 * sum(sizes), atol=1e-4)
    assert ((drawn > 0) & (drawn < 1)).sum(1).max() <= 2
    assert np.allclose(drawn.mean(0), 0.3, atol=0.05)


def test_every_source_meets_its_target_in_words(spark, sf_small):
    rows = source_mix(spark, sf_small).collect()
    sources = {r["doc_id"]: r["source"] for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    taken, target = {}, {}
    for r in rows:
        source = sources[r["doc_id"]]
        taken[source], target[source] = taken.get(source, 0) + r["taken"], r["target"]
    assert all(abs(taken[s] - target[s]) <= 2 for s in taken)
