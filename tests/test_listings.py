"""Positions, listings, similar vectors and the numbered link graph, on small tables made for the tests."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from strata.operators import frequency, graph
from strata.operators.ordered import with_positions
from strata.plans import graph_jobs
from tests.helpers import write_table


def test_positions_are_gapless_in_every_group(spark):
    rng = np.random.default_rng(3)
    rows = [(None if g == 0 else f"g{g}", int(x)) for g, n in enumerate([900, 5, 1, 300]) for x in rng.permutation(n)]
    table = spark.createDataFrame(rows, "g string, x long").repartition(7)
    for row in with_positions(table, ["x"], ["g"]).collect():
        assert row.position == row.x
    placed = with_positions(table, ["g", "x"]).collect()
    assert [(r.g, r.x) for r in sorted(placed, key=lambda r: r.position)] == sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1]))
    assert with_positions(table.limit(0), ["x"]).collect() == []


def test_listings_are_four_permutations_without_a_single_task_window(spark):
    counts = spark.createDataFrame([(t, len(t) % 3 + 1) for t in ["b", "a", "é", "B", "aaa", "zz", "ab", "Z"]], "term string, cnt long")
    listed = frequency.listing_places(counts, "term", "cnt")
    rows = [tuple(r) for r in listed.collect()]
    orders = [lambda r: r[0], None, lambda r: (r[1], r[0]), lambda r: (-r[1], r[0])]
    for column, order in enumerate(orders, 2):
        by_place = sorted(rows, key=lambda r: r[column])
        assert [r[column] for r in by_place] == list(range(1, len(rows) + 1))
        assert by_place == (sorted(rows, key=order) if order else sorted(rows, reverse=True))
    assert "Window" not in listed._jdf.queryExecution().toString()


def test_rank_jobs_run_on_the_numbered_link_graph(spark, workdir):
    lines = [(1, "b\ta\tb\ta"), (2, "v01\tv1\t"), (3, None), (4, "alone"), (5, "a\tv1")]
    write_table(spark, workdir, "link_lines", lines, "line_no long, line string")
    vertices = {r.name: (r.node, r.neighbors) for r in graph_jobs.convert_link_graph_job(spark, workdir, f"{workdir}/out").collect()}
    assert vertices == {"": (1, []), "a": (2, [5]), "b": (3, [2, 3]), "v01": (4, [1, 5]), "v1": (5, [])}
    assert sorted(r.value for r in spark.read.text(f"{workdir}/out/lines").collect()) == ["1", "2 5", "3 2 3", "4 1 5", "5"]
    write_table(spark, f"{workdir}/out", "rank_sources", [(1, "3", 2)], "run_id long, sources string, iterations long")
    ranks = graph_jobs.extract_top_ppr_job(spark, f"{workdir}/out").collect()
    assert ranks[0].node == 3


def test_a_hub_is_split_without_changing_suggestions(spark, monkeypatch):
    rng = np.random.default_rng(8)
    lists = {n: sorted({0, *rng.integers(0, 40, 4).tolist()}) for n in range(40)}
    lists[0] = [*range(30), 5, 5, 99]  # a hub with repeats, a self-loop and an undeclared target
    nodes = spark.createDataFrame(list(lists.items()), "node long, neighbors array<long>")
    links = {n: {m for m in found if m != n and m in lists} for n, found in lists.items()}
    expected = []
    for n, found in links.items():
        common = Counter(w for v in found for w in links[v] if w != n and w not in found)
        best = sorted(((c, w) for w, c in common.items() if c > 1), reverse=True)[:10]
        expected += [(n, i, w, c) for i, (c, w) in enumerate(best, 1)]
    for paths in (graph.PATHS_PER_PART, 50):
        monkeypatch.setattr(graph, "PATHS_PER_PART", paths)
        assert sorted(tuple(r) for r in graph.suggest_links(nodes).collect()) == sorted(expected)
