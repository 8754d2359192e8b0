"""Vector links against all pairs compared one by one."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cohortscope.llm import components, vector_dedup

SCHEMA = "vec_id long, embedding array<float>, label int, cell string, links string"


def _rows(n: int, size: int = 8):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(12, size))
    rows = []
    for i in range(n):
        v = centres[i % 12] + rng.normal(size=size) * rng.choice([0.02, 0.1, 0.5])
        rows.append([float(np.float32(x)) for x in v * rng.choice([0.1, 1, 50])])
    rows += [rows[0]] * 30 + [rows[5]] * 3
    out = [(i, v, None if i % 41 == 0 else int(i % 5 == 0), "c", "l") for i, v in enumerate(rows)]
    odd = [None, [], [0.0] * size, [float("nan")] + [1.0] * (size - 1), [None] + [1.0] * (size - 1),
           [float("inf")] * size, rows[0][:4], [1e30] * size, [1e-30] * size]
    out += [(1000 + i, v, 0, "c", "l") for i, v in enumerate(odd)]
    random.Random(1).shuffle(out)
    return out


def _expected(rows, min_cosine=0.98):
    unit = {}
    for i, v, label, *_ in rows:
        if label is not None and v and None not in v and np.isfinite(v).all() and any(v):
            a = np.array(np.float32(v), np.float64)
            unit[i] = (label, a / np.sqrt((a * a).sum()))
    links = {i: set() for i, *_ in rows}
    for i, (a_label, a) in unit.items():
        for j, (b_label, b) in unit.items():
            if i != j and a_label == b_label and len(a) == len(b) and a @ b >= min_cosine:
                links[i].add(j)
    group = {i: i for i in links}
    changed = True
    while changed:
        changed = False
        for i, near in links.items():
            low = min([group[i], *(group[j] for j in near)])
            if low < group[i]:
                group[i], changed = low, True
    return {i: (len(links[i]), group[i], group[i] == i) for i in links}


@pytest.mark.parametrize(("cell", "block"), [(1000, 2048), (20, 2048), (40, 8)])
def test_links_equal_brute_force(spark, monkeypatch, cell, block):
    monkeypatch.setattr(vector_dedup, "CELL_ROWS", cell)
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", block)
    monkeypatch.setattr(components, "BLOCK_ROWS", block)
    rows = _rows(400)
    got = vector_dedup.vector_links(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in got} == _expected(rows)


@pytest.mark.parametrize("part", [100_000, 30])
def test_cells_divided_again_lose_no_link(spark, monkeypatch, part):
    monkeypatch.setattr(vector_dedup, "CELL_ROWS", 10)
    monkeypatch.setattr(vector_dedup, "MOST_PIVOTS", 6)
    monkeypatch.setattr(vector_dedup, "PART_ROWS", part)
    rows = _rows(400)
    got = vector_dedup.vector_links(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in got} == _expected(rows)


def test_cells_stay_small_as_vectors_multiply(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "CELL_ROWS", 50)
    monkeypatch.setattr(vector_dedup, "MOST_PIVOTS", 8)
    largest, split = [], vector_dedup.split_crowded

    def watched(cells, keys, order):
        largest.append(cells.where("home").groupBy(*keys).count().agg({"count": "max"}).first()[0])
        return split(cells, keys, order)

    monkeypatch.setattr(vector_dedup, "split_crowded", watched)
    vectors = np.random.default_rng(3).normal(size=(6400, 24))
    for n in (400, 6400):
        rows = [(i, v.tolist(), 0, "", "") for i, v in enumerate(vectors[:n])]
        vector_dedup.vector_links(spark.createDataFrame(rows, SCHEMA), min_cosine=0.9999)
    assert largest[1] < 4 * largest[0]


def test_pivots_of_one_dense_group_are_thinned():
    near = np.array([[1.0, 0.0], [0.999, 0.0447], [0.0, 1.0]])
    assert vector_dedup.separated(near, 0.2).tolist() == [[1.0, 0.0], [0.0, 1.0]]


def test_empty_table(spark):
    assert vector_dedup.vector_links(spark.createDataFrame([], SCHEMA)).count() == 0
