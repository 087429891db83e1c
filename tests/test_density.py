"""Hotspots of points against a comparison of every point with every other."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from tidewater.operators import density
from tidewater.operators.components import components
from tidewater.operators.density import dense_groups
from tidewater.operators.lineage import WrittenTables
from tidewater.plans.trips import jobs as trips

RADIUS_M = 6_371_008.8


def neighbours(points: np.ndarray, radius: float) -> list[np.ndarray]:
    lon, lat = np.radians(points).T
    found = []
    for x, y in zip(lon, lat):
        a = np.sin((lat - y) / 2) ** 2 + np.cos(lat) * np.cos(y) * np.sin((lon - x) / 2) ** 2
        found.append(np.flatnonzero(2 * RADIUS_M * np.arcsin(np.sqrt(a)) <= radius))
    return found


def brute_force(points: np.ndarray, radius: float, least: float) -> set[frozenset[int]]:
    """Groups of positions in ``points``."""
    near = neighbours(points, radius)
    busy = {i for i, others in enumerate(near) if len(others) >= least}
    groups, seen = set(), set()
    for start in busy:
        if start in seen:
            continue
        group, to_visit = {start}, [start]
        while to_visit:
            fresh = (set(near[to_visit.pop()].tolist()) & busy) - group
            group |= fresh
            to_visit += fresh
        seen |= group
        groups.add(frozenset(group))
    return groups


def pickups(name: str) -> np.ndarray:
    rows = pq.read_table(f"{sf_dir(name)}/taxi_trips.parquet").to_pylist()
    distinct = {tuple(row.items()) for row in rows}
    places = [(dict(row)["pickup_longitude"], dict(row)["pickup_latitude"]) for row in distinct]
    return np.array([(x, y) for x, y in places if x is not None and y is not None and -75 < x < -73 and 40 < y < 42])


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_pickup_hotspots(spark, name):
    points = pickups(name)
    expected = []
    for group in brute_force(points, 100, max(3, len(points) / 1500)):
        inside = points[list(group)]
        expected.append((*min(map(tuple, inside.tolist())), len(inside), *inside.mean(axis=0)))
    found = [tuple(row) for row in trips.pickup_hotspots_job(spark, sf_dir(name)).collect()]
    assert len(found) == len(expected) > 0
    for row, wanted in zip(sorted(found), sorted(expected)):
        assert row[:3] == wanted[:3]
        assert row[3:] == pytest.approx(wanted[3:], abs=1e-9)


@pytest.mark.parametrize("point_pairs", [10_000, 4])
def test_crowded_cells_are_cut(spark, point_pairs):
    draw = np.random.default_rng(5)
    metre = math.degrees(1 / RADIUS_M)
    crowd = draw.normal(0, 60, (700, 2))
    ring = np.array([(300 + 99.9 * k, 0.0) for k in range(12) for _ in range(3)])
    metres = np.concatenate([crowd, ring, draw.uniform(-900, 900, (300, 2))])
    points = np.round(np.array([-74.0, 40.7]) + metres * metre * np.array([1 / math.cos(math.radians(40.7)), 1]), 7)
    rows = [(x, y, n) for (x, y), n in Counter(map(tuple, points.tolist())).items()]
    for least in (3, 150, 400):
        with WrittenTables(spark, "crowd") as tables:
            found = dense_groups(
                spark.createDataFrame(rows, "lon double, lat double, n long"), (-75.0, 40.0, -73.0, 42.0), 100.0, least, tables, point_pairs
            ).collect()
        groups: dict[int, set] = {}
        for row in found:
            groups.setdefault(row["place"], set()).add((row["lon"], row["lat"]))
        expected = {frozenset(map(tuple, points[list(group)].tolist())) for group in brute_force(points, 100, least)}
        assert {frozenset(group) for group in groups.values()} == expected


def test_only_pairs_at_the_radius_need_the_great_circle_formula(spark, monkeypatch):
    draw = np.random.default_rng(8)
    points = np.round(np.array([-74.0, 40.7]) + draw.normal(0, 0.003, (400, 2)), 6)
    monkeypatch.setattr(density, "haversine_m", lambda *_: F.lit(math.inf))
    with WrittenTables(spark, "lines") as tables:
        rows = [(x, y, 1) for x, y in np.unique(points, axis=0).tolist()]
        found = density.dense_groups(spark.createDataFrame(rows, "lon double, lat double, n long"), (-75.0, 40.0, -73.0, 42.0), 100.0, 6, tables).collect()
    groups: dict[int, set] = {}
    for row in found:
        groups.setdefault(row["place"], set()).add((row["lon"], row["lat"]))
    distinct = np.unique(points, axis=0)
    expected = {frozenset(map(tuple, distinct[list(group)].tolist())) for group in brute_force(distinct, 100, 6)}
    assert expected and {frozenset(group) for group in groups.values()} == expected


def test_close_points_are_counted_where_they_are_compared(spark):
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with WrittenTables(spark, "counts") as tables:
            grid = density.Grid((-75.0, 40.0, -73.0, 42.0), 100.0)
            points = spark.createDataFrame([(-74.0 + k / 2000, 40.7, 1) for k in range(9)], "lon double, lat double, n long")
            plan = density.busy_points(tables.keep(grid.place(points)), grid, 3, tables)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert "SortMergeJoin" in plan and "hashpartitioning(alon" not in plan


def test_odd_pickups(spark):
    near = [(1, -74.0, 40.7), (2, -74.0, 40.7), (3, -74.0005, 40.7), (4, -73.9995, 40.7)]
    odd = [(4, -73.9995, 40.7), (5, None, 40.7), (6, -74.0, None), (7, None, None), (8, -74.0, 40.0), (9, 0.0, 0.0), (10, math.nan, 40.7)]
    table = spark.createDataFrame(near + odd, "ride int, pickup_longitude double, pickup_latitude double")
    with WrittenTables(spark, "odd") as tables:
        found = trips.pickup_hotspots(table, tables).collect()
    assert [tuple(row)[:3] for row in found] == [(-74.0005, 40.7, 4)]
    with WrittenTables(spark, "none") as tables:
        assert trips.pickup_hotspots(table.filter("ride > 4"), tables).collect() == []


def test_components(spark):
    links = [(k + 1, k) for k in range(40)] + [(100, 102), (102, 101), (100, 102), (7, 7), (500, 500)]
    with WrittenTables(spark, "links") as tables:
        found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long"), tables).collect()))
    assert found == {k: 0 for k in range(1, 41)} | {101: 100, 102: 100}
