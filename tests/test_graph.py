"""Small graphs worked by hand: parsing, PageRank steps, top lists, components."""

import pytest
from pyspark.sql import functions as F

from strata.operators import pagerank
from strata.operators.graph import range_partition
from strata.plans import graph_jobs
from tests.helpers import write_table

RECORDS = ["1 2 3", "2 3", "3 1 4", "4", "5"]
RECORD_SCHEMA = "record_id long, line string"
RUN_SCHEMA = "run_id long, sources string, iterations long"


@pytest.fixture
def graph(spark, workdir):
    write_table(spark, workdir, "graph_records", list(enumerate(RECORDS)), RECORD_SCHEMA)
    write_table(spark, workdir, "rank_sources", [(1, "1", 3), (2, "4", 2), (3, "1, 99", 1)], RUN_SCHEMA)
    return workdir


def ranks_by_node(df, run_id):
    return {r.node: round(r.rank, 9) for r in df.where(F.col("run_id") == run_id).collect()}


def test_stats(spark, graph):
    row = graph_jobs.graph_stats(spark, graph).first()
    assert (row.n_nodes, row.n_edges, row.n_with_out_edges) == (5, 5, 3)


def test_ppr_steps_match_hand_calculation(spark, graph):
    assert ranks_by_node(graph_jobs.ppr_step(spark, graph), 1) == {1: 0.15, 2: 0.425, 3: 0.425}
    final = ranks_by_node(graph_jobs.run_ppr_job(spark, graph), 1)
    assert final == {1: 0.48415625, 2: 0.140515625, 3: 0.194703125, 4: 0.180625}
    assert ranks_by_node(graph_jobs.run_ppr_job(spark, graph), 2) == {4: 1.0}
    missing = {
        (r.run_id, r.step): round(r.missing, 9) for r in graph_jobs.ppr_missing_mass(spark, graph).collect()
    }
    assert missing[(1, 1)] == 0 and missing[(1, 2)] == 0 and missing[(1, 3)] == 0.180625
    assert missing[(2, 1)] == 1.0


def test_unknown_source_rejects_the_run(spark, graph):
    runs = {r.run_id for r in graph_jobs.build_ppr_records_job(spark, graph).collect()}
    assert runs == {1, 2}


def test_resume_equals_straight_run(spark, graph):
    straight = ranks_by_node(graph_jobs.run_ppr_job(spark, graph), 1)
    resumed = ranks_by_node(graph_jobs.ppr_resume(spark, graph, stored_step=2), 1)
    assert resumed == straight


def test_stored_steps_serve_only_the_same_inputs(spark, tmp_path):
    def run(neighbors, source, alpha=0.15, stop_after=None):
        nodes = spark.createDataFrame([(1, neighbors), (2, [1]), (3, [1])], "node long, neighbors array<long>")
        sources = spark.createDataFrame([(1, source, 3)], "run_id long, source long, iterations long")
        stored, _ = pagerank.run_personalized_pagerank(nodes, sources, alpha, str(tmp_path / "steps"), stop_after)
        fresh, _ = pagerank.run_personalized_pagerank(nodes, sources, alpha, stop_after=stop_after)
        assert ranks_by_node(stored, 1) == ranks_by_node(fresh, 1)

    run([2, 3], 1, stop_after=2)
    run([2, 3], 1)
    run([2, 2], 1)
    run([2, 3], 2)
    run([2, 3], 1, alpha=0.5)
    assert len(list((tmp_path / "steps").iterdir())) == 4


def test_top_list_ties_to_larger_id_and_fills_with_zeros(spark, workdir):
    write_table(spark, workdir, "graph_records", list(enumerate(RECORDS)), RECORD_SCHEMA)
    write_table(spark, workdir, "rank_sources", [(1, "1", 1)], RUN_SCHEMA)
    top = graph_jobs.extract_top_ppr_job(spark, workdir, k=5).orderBy("position")
    assert [r.node for r in top.collect()] == [3, 2, 1, 5, 4]


def test_components_and_integrity(spark, workdir):
    rows = list(enumerate(["1 2 3", "2 3 99", "3 1 4", "4", "5", "5 1", "# note", "x 1"]))
    write_table(spark, workdir, "graph_records", rows, RECORD_SCHEMA)
    problems = {(r.node, r.problem): r.n for r in graph_jobs.graph_integrity(spark, workdir).collect()}
    assert problems == {(99, "undeclared_target"): 1, (5, "duplicate_node"): 2}
    labels = {r.node: r.component for r in graph_jobs.graph_components(spark, workdir).collect()}
    assert labels == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5}


def test_neighbor_list_algebra(spark, workdir):
    write_table(spark, workdir, "graph_records", list(enumerate(["1 1 1 2", "2 1 2 3 4", "1 5 2"])), RECORD_SCHEMA)
    common = {(r.src, r.dst): list(r.common) for r in graph_jobs.common_neighbors(spark, workdir).collect()}
    assert common == {(1, 2): [1, 1, 2], (2, 1): [1, 1, 2]}
    merged = {r.node: (list(r.merged), list(r.merged_distinct)) for r in graph_jobs.merged_adjacency(spark, workdir).collect()}
    assert merged[1] == ([1, 1, 2, 2, 5], [1, 2, 5])
    appended = {r.node: list(r.neighbors) for r in graph_jobs.adjacency_append_unique(spark, workdir).collect()}
    assert appended[1] == [1, 2, 5]
    sliced = {r.node: (list(r.head), list(r.tail)) for r in graph_jobs.adjacency_slice(spark, workdir).collect()}
    assert sliced[2] == ([1, 2, 3, 4], [2, 3, 4])


def test_link_graph_ranks_sum_to_one(spark, workdir):
    lines = ["a\tb\tc", "b\tc", "c\ta", "d\te", "e", "f\t\tg "]
    write_table(spark, workdir, "link_lines", list(enumerate(lines)), "line_no long, line string")
    ranks = graph_jobs.sequential_pagerank(spark, workdir).collect()
    assert abs(sum(r.rank for r in ranks) - 1.0) < 1e-9
    assert {r.node for r in ranks} == {"a", "b", "c", "d", "e", "f", "", "g "}
    ppr = graph_jobs.sequential_ppr(spark, workdir, source="a").collect()
    assert abs(sum(r.rank for r in ppr) - 1.0) < 1e-9
    assert {r.node for r in ppr} == {"a", "b", "c"}
    count = graph_jobs.link_component_count(spark, workdir).first()
    assert (count.n_components, count.largest, count.n_vertices) == (3, 3, 8)
    with pytest.raises(ValueError):
        graph_jobs.sequential_ppr(spark, workdir, source="zz")
    graph_jobs.sequential_pagerank(spark, workdir, output=f"{workdir}/out")
    summary = spark.read.parquet(f"{workdir}/out/components").first()
    assert summary.n_components == 3
    assert spark.read.text(f"{workdir}/out/ranks").count() == 8


def test_fused_step_equals_decomposed_step(spark, sf001):
    from strata.operators import pagerank

    nodes, _, sources = graph_jobs._run_inputs(spark, sf001)
    vectors = sources.select("run_id", "source")
    start = pagerank.init_ranks(vectors)
    plain, plain_missing = pagerank.step(start, pagerank.weighted_edges(nodes), vectors)
    fused, fused_missing = pagerank.fused_step(start, pagerank.step_edges(nodes))
    key = lambda r: (r[0], r[1], r[2])
    a = {key(r): r.rank for r in plain.collect()}
    b = {key(r): r.rank for r in fused.collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-12 for k in a)
    ma = {(r.run_id, r.source): r.missing for r in plain_missing.collect()}
    mb = {(r.run_id, r.source): r.missing for r in fused_missing.collect()}
    assert ma.keys() == mb.keys() and all(abs(ma[k] - mb[k]) < 1e-12 for k in ma)


def test_link_pagerank_is_a_fixed_point(spark, sf001):
    import pandas as pd

    ranks = {r.node: r.rank for r in graph_jobs.sequential_pagerank(spark, sf001).collect()}
    links = set()
    for line in pd.read_parquet(f"{sf001}/link_lines.parquet").line:
        fields = (line or "").split("\t")
        links.update((fields[0], t) for t in fields[1:])
    out = {}
    for a, b in links:
        out.setdefault(a, []).append(b)
    n, alpha = len(ranks), 0.15
    dangling = sum(v for k, v in ranks.items() if k not in out)
    again = {k: alpha / n + (1 - alpha) * dangling / n for k in ranks}
    for a, targets in out.items():
        for b in targets:
            again[b] += (1 - alpha) * ranks[a] / len(targets)
    assert set(ranks) == {a for a, _ in links} | {b for _, b in links}
    assert sum(abs(again[k] - ranks[k]) for k in ranks) < 1e-10


def test_range_layout_of_very_large_ids(spark):
    nodes = [5, 2**60, 2**62 + 7]
    rows = range_partition(spark.createDataFrame([(n,) for n in nodes], "node long"), 7).collect()
    assert {r.node: r.partition for r in rows} == {n: n * 7 // len(nodes) % 7 for n in nodes}
