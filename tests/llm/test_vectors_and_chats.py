"""Vector links against brute force, and preference formatting; all rows are made up."""

import random

import numpy as np
import pytest

from storeledger.llm import embedding_dedup
from storeledger.llm.embedding_dedup import near_duplicate_vectors
from storeledger.llm.preferences import format_preferences


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((6, 16))
    rows = [centres[k % 6] + rng.standard_normal(16) * (0.05, 0.25)[k % 2] for k in range(600)] + list(rng.standard_normal((300, 16)))
    table = [(i, [float(np.float32(x)) for x in row], i % 2) for i, row in enumerate(rows)]
    table += [(900, table[0][1], 0), (901, None, 0), (902, [0.0] * 16, 0), (903, [float("nan")] * 16, 0), (904, table[0][1], None), (905, [1.0], 0)]
    got = {r["vec_id"]: r for r in near_duplicate_vectors(spark.createDataFrame(table, "vec_id long, embedding array<float>, label int")).collect()}
    assert len(got) == len(table)
    usable = [t for t in table if t[0] < 901]
    units = np.array([t[1] for t in usable])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([t[2] for t in usable])
    linked = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    group = np.arange(len(usable))
    for _ in usable:
        group = np.where(linked, group, len(usable)).min(axis=1)
    for i in range(len(usable)):
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (linked[i].sum() - 1, group[i], group[i] == i)
    assert all((got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True) for i in range(901, 906))


def test_a_large_group_does_not_hide_missed_links(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centre, pairs = rng.standard_normal(32), np.repeat(rng.standard_normal((20, 32)), 2, axis=0)
    rows = [*(centre + rng.standard_normal((1200, 32)) * 0.01), *(pairs + rng.standard_normal((40, 32)) * 0.01)]
    table = spark.createDataFrame([(i, [float(x) for x in row], 0) for i, row in enumerate(rows)], "vec_id long, embedding array<float>, label int")
    search = embedding_dedup.close_pairs
    monkeypatch.setattr(embedding_dedup, "close_pairs", lambda *args: search(*args).where("a < 1200 AND b < 1200"))
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_duplicate_vectors(table, rounds=0, audit=5000).collect()}
    assert got == {i: (1199, 0) if i < 1200 else (1, i - i % 2) for i in range(1240)}


def test_a_search_that_keeps_missing_links_fails(spark, monkeypatch):
    rows = np.repeat(np.random.default_rng(6).standard_normal((300, 32)), 2, axis=0) + np.tile([[0.0], [0.01]], (300, 1))
    table = spark.createDataFrame([(i, [float(x) for x in row], 0) for i, row in enumerate(rows)], "vec_id long, embedding array<float>, label int")
    search = embedding_dedup.close_pairs
    monkeypatch.setattr(embedding_dedup, "close_pairs", lambda *args: search(*args).where("similarity < 0.9"))
    with pytest.raises(RuntimeError, match="missed"):
        near_duplicate_vectors(table, rounds=0, audit=20, attempts=2)


def test_neighbours_of_neighbours_find_what_the_start_misses(spark):
    # Made-up vectors along a winding path: each is close to the few before and after it.
    rng = np.random.default_rng(7)
    steps = rng.standard_normal((6000, 12))
    rows = np.array([np.convolve(column, np.hanning(30), "valid") for column in steps.T]).T
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    table = spark.createDataFrame([(0, [float(np.float32(x)) for x in row], i, 1) for i, row in enumerate(rows)], "group long, embedding array<float>, node long, copies long").repartition(4)
    similar = np.float32(rows).astype(float) @ np.float32(rows).astype(float).T
    np.fill_diagonal(similar, 0)
    links = {(int(a), int(b)) for a, b in np.argwhere(similar >= 0.93)}
    recall = {}
    for rounds in (0, 8):
        graph, _ = embedding_dedup.improved_graph(table, None, 24, 0.93, 2, rounds, 0)
        found = {(r["a"], r["b"]) for r in graph.collect()}
        recall[rounds] = len(found & links) / len(links)
    assert recall[0] < 0.75 and recall[8] >= 0.999


def test_preferences_share_their_longest_prefix(spark):
    rng, rows, expected = random.Random(9), [], {}
    for pair in range(40):
        chosen = [(rng.choice(["user", "assistant"]), rng.choice("abé") * 3) for _ in range(rng.randint(0, 5))]
        rejected = chosen[: rng.randint(0, 5)] + [("assistant", "other")] * rng.randint(0, 2)
        if not chosen and not rejected:
            continue
        n = 0
        while n < min(len(chosen), len(rejected)) and chosen[n] == rejected[n]:
            n += 1
        expected[pair] = chosen[:n], chosen[n:], rejected[n:]
        for side, turns in (("chosen", chosen), ("rejected", rejected)):
            rows += [(pair, side, i, role, text, 0) for i, (role, text) in enumerate(turns)] * 2
    table = spark.createDataFrame(rows, "pair_id long, side string, turn int, role string, text string, prompt int")
    render = lambda turns: "".join(f"<|{role}|>\n{text}<|end|>\n" for role, text in turns)
    got = {r["pair_id"]: r for r in format_preferences(table).collect()}
    assert set(got) == set(expected)
    for pair, parts in expected.items():
        r = got[pair]
        assert (r["prompt"], r["chosen"], r["rejected"]) == tuple(map(render, parts))
        for side, turns in (("chosen", parts[1]), ("rejected", parts[2])):
            at, trained = 0, ""
            for run in r[f"{side}_mask"]:
                trained += r[side][at : at + run["length"]] if run["trained"] else ""
                at += run["length"]
            assert at == len(r[side])
            assert trained == "".join(f"{text}<|end|>\n" for role, text in turns if role == "assistant")
    nulls = spark.createDataFrame([(None, "chosen", None, None, None)], table.drop("prompt").schema)
    assert format_preferences(nulls).first()["chosen"] == "<||>\n<|end|>\n"
    assert format_preferences(table.limit(0)).count() == 0
