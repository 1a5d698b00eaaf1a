"""Components, near-duplicate vectors and the n-gram join against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from admitlens.operators.components import connected_components
from admitlens.llm.near_vectors import near_vectors
from admitlens.llm.ngram_join import NgramJoin
from admitlens.llm.tiles import spanning_forest


def brute_components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 199), (199, 200)]
    got = connected_components(spark.createDataFrame([*links, (None, 5)], "x long, y long"))
    found = {r["node"]: r["component"] for r in got.collect()}
    assert found == brute_components({n for link in links for n in link}, links)


def test_components_of_no_links(spark):
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


def test_spanning_forest_connects_what_links_connect():
    rng = np.random.default_rng(3)
    linked = rng.random((40, 30)) < 0.04
    i, j = spanning_forest(linked)
    assert linked[i, j].all() and len(i) <= 70
    every, forest = ([(int(a), 40 + int(b)) for a, b in zip(*ends)] for ends in (np.nonzero(linked), (i, j)))
    assert brute_components(range(70), forest) == brute_components(range(70), every)


def vector_rows():
    rng = np.random.default_rng(1)
    rows = []
    for centre in rng.normal(size=(12, 16)):
        rows += [centre + rng.normal(size=16) * spread for spread in (0, 0.05, 0.1, 0.15, 0.2)]
    rows += [rows[0] * 3, rows[0]]
    data = [(i, [float(x) for x in v], int(i % 2)) for i, v in enumerate(rows)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, data[0][1], None),
           (904, data[0][1][:5], 0), (905, [], 0), (906, [None] * 16, 1), (907, [float("inf")] * 16, 0)]
    return data, odd


@pytest.mark.parametrize("tile_rows", [2048, 5])
def test_near_vectors_equal_brute_force(spark, tile_rows):
    data, odd = vector_rows()
    table = spark.createDataFrame(data + odd, "vec_id long, embedding array<double>, label int")
    table = table.withColumn("member", F.lit("clash")).withColumn("cell", F.lit(1))
    got = {r["vec_id"]: r for r in near_vectors(table, "vec_id", "embedding", "label", 0.98, tile_rows).collect()}
    units = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in data}
    label = {i: g for i, _, g in data}
    links = [(i, j) for i in units for j in units if i < j and label[i] == label[j] and units[i] @ units[j] >= 0.98]
    assert len(links) > 10
    expected = brute_components([r[0] for r in data + odd], links)
    for i, component in expected.items():
        row = got[i]
        assert (row["n_links"], row["component_id"]) == (sum(i in link for link in links), component)
        assert row["kept"] == (component == i)


def test_near_vectors_of_an_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert near_vectors(table, "vec_id", "embedding", "label").count() == 0


def ngrams(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def near_copy_texts():
    """Made-up texts: originals, copies with a few words changed, exact copies and short ones."""
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = []
    for group in range(8):
        original = [rng.choice(vocabulary) for _ in range(120)]
        texts.append(" ".join(original))
        for _ in range(40 if group == 0 else 4):
            copy = list(original)
            for _ in range(rng.choice([0, 1, 2, 3, 6])):
                copy[rng.randrange(120)] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    return texts + ["one two", "one  two", "one", "", " \n ", None]


def test_ngram_join_equals_brute_force(spark):
    texts = near_copy_texts()
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, member string")
    join = NgramJoin(table)
    got = {r["doc_id"]: r for r in join.linked().collect()}
    sets = [ngrams(t or "") for t in texts]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets)
             if i < j and a and b and len(a & b) >= 0.8 * len(a | b)]
    classes = brute_components(range(len(texts)), links)
    assert {i: (got[i]["n_links"], got[i]["class_id"]) for i in got} == {
        i: (sum(i in link for link in links), classes[i]) for i in range(len(texts))}
    kept = join.representatives()
    assert kept.columns == table.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(classes.values()))


def test_ngram_join_keeps_one_of_repeated_rows(spark):
    row = (1, "the same seven words in each row")
    table = spark.createDataFrame([row, row, (None, row[1]), (None, None)], "doc_id long, text string")
    join = NgramJoin(table)
    assert sorted(r["n_links"] for r in join.linked().collect()) == [0, 2, 2, 2]
    assert sorted(join.representatives().collect(), key=repr) == [(1, row[1]), (None, None)]
    assert NgramJoin(table.limit(0)).linked().count() == 0
