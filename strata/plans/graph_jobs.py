"""Graph jobs over ``graph_records(record_id, line)``, ``rank_sources(run_id, sources,
iterations)`` and ``link_lines(line_no, line)``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import components, graph, pagerank
from strata.operators.ranking import top_k, top_k_per_group
from strata.session import read_table, scratch_path
from strata.sources.sinks import write_records


def parsed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every adjacency record classified and parsed."""
    return graph.parse_records(read_table(spark, tables_dir, "graph_records"))


def node_records(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Kept node records ``(node, record_id, neighbors)`` and rejected records."""
    return graph.node_records(parsed_records(spark, tables_dir))


def accepted_runs(spark: SparkSession, tables_dir: str, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rank runs whose sources are all declared nodes, and the rejected ones."""
    return graph.parse_runs(read_table(spark, tables_dir, "rank_sources"), nodes)


def build_ppr_records_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Node records with out-neighbour lists and initial ranks for every accepted run.

    With ``output``: ``records`` holds the result for the rank job, ``rejected_records``
    the quarantined records with their reason and ``rejected_runs`` the refused runs.
    """
    nodes, rejected = node_records(spark, tables_dir)
    runs, rejected_runs = accepted_runs(spark, tables_dir, nodes)
    result = graph.run_node_records(nodes, runs)
    if output:
        write_records(result, os.path.join(output, "records"), ["run_id"])
        write_records(rejected, os.path.join(output, "rejected_records"))
        write_records(rejected_runs, os.path.join(output, "rejected_runs"))
    return result


def graph_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undeclared edge targets and nodes declared more than once."""
    return graph.graph_integrity(parsed_records(spark, tables_dir))


# Record parsing in SQL: strip, split on white space, all fields numeric.
RECORDS_SQL = r"""
f AS (
  SELECT record_id,
         string_split_regex(regexp_replace(coalesce(line, ''), '^[ \t\n\r\f]+|[ \t\n\r\f]+$', '', 'g'), '[ \t\n\r\f]+') AS fields
  FROM graph_records
),
ok AS (
  SELECT record_id, fields[1]::BIGINT AS node,
         list_transform(fields[2:], lambda x: x::BIGINT) AS neighbors
  FROM f
  WHERE fields[1] <> '' AND len(list_filter(fields, lambda x: NOT regexp_full_match(x, '[+-]?[0-9]+'))) = 0
),
kept AS (
  SELECT node, arg_min(neighbors, record_id) AS neighbors, min(record_id) AS record_id FROM ok GROUP BY node
)"""

GRAPH_INTEGRITY_SQL = f"""WITH {RECORDS_SQL},
t AS (SELECT unnest(neighbors) AS node FROM ok)
SELECT node, 'undeclared_target' AS problem, count(*) AS n FROM t
WHERE node NOT IN (SELECT node FROM ok) GROUP BY node
UNION ALL
SELECT node, 'duplicate_node', count(*) FROM ok GROUP BY node HAVING count(*) > 1"""


def graph_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared nodes, neighbour entries and nodes with out-edges."""
    nodes, _ = node_records(spark, tables_dir)
    return graph.graph_stats(nodes)


GRAPH_STATS_SQL = f"""WITH {RECORDS_SQL}
SELECT count(*) AS n_nodes, coalesce(sum(len(neighbors)), 0)::BIGINT AS n_edges,
       count(*) FILTER (WHERE len(neighbors) > 0) AS n_with_out_edges FROM kept"""


def partition_graph_job(
    spark: SparkSession, tables_dir: str, output: str | None = None, partitions: int = 16
) -> DataFrame:
    """Hash layout of node records: partition = node modulo P (non-negative).

    With ``output``, node records are stored in P folders, each holding its nodes.
    """
    nodes, _ = node_records(spark, tables_dir)
    laid = graph.hash_partition(nodes, partitions)
    if output:
        graph.write_partitioned(laid, output, partitions)
    return laid.select("node", "partition")


PARTITION_GRAPH_SQL = f"WITH {RECORDS_SQL} SELECT node, (((node % 16) + 16) % 16)::INT AS partition FROM kept"


def partition_graph_range(
    spark: SparkSession, tables_dir: str, output: str | None = None, partitions: int = 16
) -> DataFrame:
    """Range layout of node records: partition = floor(node * P / num_nodes) mod P."""
    nodes, _ = node_records(spark, tables_dir)
    laid = graph.range_partition(nodes, partitions)
    if output:
        graph.write_partitioned(laid, output, partitions)
    return laid.select("node", "partition")


PARTITION_GRAPH_RANGE_SQL = f"""WITH {RECORDS_SQL}, n AS (SELECT count(*) AS n FROM kept)
SELECT node, (((floor(node * 16 / (SELECT n FROM n))::BIGINT % 16) + 16) % 16)::INT AS partition FROM kept"""


def merged_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sorted neighbour list per node from all its records, with and without repeats."""
    return graph.merged_adjacency(graph.valid_records(parsed_records(spark, tables_dir)))


def adjacency_append_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A node's records combined in file order, appending only unseen neighbours."""
    return graph.append_unique(graph.valid_records(parsed_records(spark, tables_dir)))


def adjacency_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions 0..9 and the last 3 entries of each node's neighbour list."""
    nodes, _ = node_records(spark, tables_dir)
    return graph.adjacency_slice(nodes, 10, 3)


def common_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-neighbours the two ends of every edge have in common."""
    nodes, _ = node_records(spark, tables_dir)
    return graph.common_neighbors(nodes)


def suggest_links_job(spark: SparkSession, tables_dir: str, output: str | None = None, k: int = 10) -> DataFrame:
    """Up to ``k`` new links for every node, to where several of its neighbours link already.

    With ``output``, the suggestions are stored there as records.
    """
    nodes, _ = node_records(spark, tables_dir)
    suggested = graph.suggest_links(nodes, k)
    if output:
        write_records(suggested, output)
        return spark.read.parquet(output)
    return suggested


SUGGEST_LINKS_SQL = f"""WITH {RECORDS_SQL}, entries AS (SELECT node AS src, unnest(neighbors) AS dst FROM kept),
links AS (SELECT DISTINCT src, dst FROM entries WHERE src <> dst AND dst IN (SELECT node FROM kept)),
c AS (
  SELECT a.src AS node, b.dst AS suggested, count(*) AS n_common
  FROM links a JOIN links b ON a.dst = b.src AND a.src <> b.dst GROUP BY ALL HAVING count(*) >= 2
)
SELECT node, position::INT AS position, suggested, n_common FROM (
  SELECT *, row_number() OVER (PARTITION BY node ORDER BY n_common DESC, suggested DESC) AS position
  FROM c ANTI JOIN links ON src = node AND dst = suggested
) WHERE position <= 10"""


def graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weak components of the declared adjacency graph, isolated nodes included."""
    nodes, _ = node_records(spark, tables_dir)
    declared_edges = graph.edges(nodes).join(nodes.select(F.col("node").alias("dst")), "dst", "left_semi")
    return components.weak_components(nodes.select("node"), declared_edges)


def _run_inputs(spark: SparkSession, tables_dir: str):
    nodes, _ = node_records(spark, tables_dir)
    runs, _ = accepted_runs(spark, tables_dir, nodes)
    return nodes, runs, graph.run_sources(runs)


def run_ppr_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Multi-source personalized PageRank for every accepted run.

    Each run takes its own number of steps.  With ``output``, every step is stored
    under ``output/steps`` and a rerun resumes from the last complete step.
    Output ``(run_id, source, node, rank)`` for rank > 0.
    """
    nodes, _, sources = _run_inputs(spark, tables_dir)
    store = os.path.join(output, "steps") if output else None
    ranks, _ = pagerank.run_personalized_pagerank(nodes, sources, store=store)
    return ranks


def ppr_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One personalized PageRank step from rank 1 at every source."""
    nodes, _, sources = _run_inputs(spark, tables_dir)
    wedges = pagerank.weighted_edges(nodes)
    ranks, _ = pagerank.step(pagerank.init_ranks(sources), wedges, sources.select("run_id", "source"))
    return ranks


# Accepted runs and their distinct sources: every field numeric and declared, at least one field.
RUN_SOURCES_SQL = r"""
rf AS (SELECT run_id, trim(unnest(string_split(sources, ','))) AS field FROM rank_sources),
f2 AS (SELECT run_id, field, TRY_CAST(field AS BIGINT) AS id, regexp_full_match(field, '[+-]?[0-9]+') AS numeric FROM rf WHERE field <> ''),
bad AS (
  SELECT run_id FROM f2 WHERE NOT numeric OR id IS NULL
  UNION SELECT run_id FROM f2 WHERE numeric AND id IS NOT NULL AND id NOT IN (SELECT node FROM kept)
  UNION SELECT run_id FROM rank_sources WHERE run_id NOT IN (SELECT run_id FROM f2)
),
src AS (SELECT DISTINCT run_id, id AS source FROM f2 WHERE run_id NOT IN (SELECT run_id FROM bad))"""

PPR_STEP_SQL = f"""WITH {RECORDS_SQL}, {RUN_SOURCES_SQL},
ent AS (
  SELECT s.run_id, s.source, unnest(k.neighbors) AS dst, len(k.neighbors) AS outdeg
  FROM src s JOIN kept k ON k.node = s.source
),
m AS (
  SELECT run_id, source, dst AS node, count(*)::DOUBLE / any_value(outdeg) AS m
  FROM ent WHERE dst IN (SELECT node FROM kept) GROUP BY ALL
),
miss AS (
  SELECT s.run_id, s.source, greatest(0, 1 - coalesce(sum(m.m), 0)) AS missing
  FROM src s LEFT JOIN m ON m.run_id = s.run_id AND m.source = s.source GROUP BY ALL
),
r AS (
  SELECT run_id, source, node, 0.85 * m AS rank FROM m
  UNION ALL SELECT run_id, source, source AS node, 0.15 + 0.85 * missing FROM miss
)
SELECT run_id, source, node, sum(rank) AS rank FROM r GROUP BY ALL HAVING sum(rank) > 0"""


BUILD_PPR_RECORDS_SQL = f"""WITH {RECORDS_SQL}, {RUN_SOURCES_SQL},
srcs AS (SELECT run_id, list_sort(list(source)) AS sources FROM src GROUP BY run_id)
SELECT run_id, node, neighbors,
       list_transform(sources, lambda s: CASE WHEN s = node THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS source_ranks
FROM kept, srcs"""


# Every run's steps as a recursive query, from the step rule as written:
# m(v) summed over edges, missing = max(0, 1 - sum of m), jump and missing to the source.
PPR_STEPS_SQL = f"""WITH RECURSIVE {RECORDS_SQL}, {RUN_SOURCES_SQL},
runs AS (SELECT src.run_id, src.source, r.iterations FROM src JOIN rank_sources r USING (run_id)),
ent AS (SELECT k.node AS u, unnest(k.neighbors) AS v, len(k.neighbors) AS outdeg FROM kept k),
w AS (SELECT u, v, count(*)::DOUBLE / any_value(outdeg) AS w FROM ent WHERE v IN (SELECT node FROM kept) GROUP BY u, v),
st(run_id, source, iterations, step, node, rank) AS (
  SELECT run_id, source, iterations, 0, source, 1.0::DOUBLE FROM runs
  UNION ALL
  SELECT run_id, source, iterations, step + 1, node, sum(part) FROM (
    SELECT run_id, source, iterations, step, node, 0.85 * m AS part FROM (
      SELECT st.run_id, st.source, st.iterations, st.step, w.v AS node, sum(st.rank * w.w) AS m
      FROM st JOIN w ON w.u = st.node WHERE st.step < st.iterations GROUP BY ALL
    )
    UNION ALL
    SELECT run_id, source, iterations, step, source, 0.15 + 0.85 * greatest(0, 1 - coalesce(total, 0)) FROM (
      SELECT s.run_id, s.source, s.iterations, s.step, sum(s.rank * w.w) AS total
      FROM (SELECT DISTINCT run_id, source, iterations, step FROM st WHERE step < iterations) v0
      JOIN st s USING (run_id, source, iterations, step) LEFT JOIN w ON w.u = s.node GROUP BY ALL
    )
  ) GROUP BY ALL HAVING sum(part) > 0
)"""

RUN_PPR_SQL = f"{PPR_STEPS_SQL}\nSELECT run_id, source, node, rank FROM st WHERE step = iterations"

EXTRACT_TOP_PPR_SQL = f"""{PPR_STEPS_SQL},
final AS (SELECT run_id, source, node, rank FROM st WHERE step = iterations),
cand AS (
  SELECT r.run_id, r.source, k.node, coalesce(f.rank, 0.0) AS rank
  FROM runs r CROSS JOIN kept k
  LEFT JOIN final f ON f.run_id = r.run_id AND f.source = r.source AND f.node = k.node
)
SELECT run_id, source, position::INT AS position, node, rank FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, source ORDER BY rank DESC, node DESC) AS position FROM cand
) WHERE position <= 10"""


def ppr_missing_mass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mass lost per run, source and step of personalized PageRank."""
    nodes, _, sources = _run_inputs(spark, tables_dir)
    _, missing = pagerank.run_personalized_pagerank(nodes, sources)
    return missing


def ppr_resume(spark: SparkSession, tables_dir: str, output: str | None = None, stored_step: int = 2) -> DataFrame:
    """Continue every run from a stored intermediate step to its last step.

    Steps 1..``stored_step`` are stored first (under ``output`` or a fresh folder in
    the checkpoint directory); a second run reads the stored step and continues.
    """
    nodes, _, sources = _run_inputs(spark, tables_dir)
    store = os.path.join(output, "steps") if output else scratch_path(spark, "ppr-steps")
    pagerank.run_personalized_pagerank(nodes, sources, store=store, stop_after=stored_step)
    ranks, _ = pagerank.run_personalized_pagerank(nodes, sources, store=store)
    return ranks


def extract_top_ppr_job(spark: SparkSession, tables_dir: str, k: int = 10, output: str | None = None) -> DataFrame:
    """Top ``k`` nodes by rank for every source of every run, ties to the larger id.

    Nodes without rank count as rank 0: the ``k`` largest declared ids are offered
    as zero-rank candidates to every source, so a short list is filled the same
    way.  With ``output``, writes a text block per source headed by its id.
    """
    nodes, _, sources = _run_inputs(spark, tables_dir)
    ranks, _ = pagerank.run_personalized_pagerank(nodes, sources)
    result = top_ranked(ranks, nodes, sources, k)
    if output:
        write_top_blocks(result, output)
    return result


def top_ranked(ranks: DataFrame, nodes: DataFrame, sources: DataFrame, k: int) -> DataFrame:
    """``(run_id, source, position, node, rank)``: best k per source, zero ranks filling."""
    largest = top_k(nodes.select("node"), [F.col("node").desc()], k).select("node")
    fillers = sources.select("run_id", "source").crossJoin(F.broadcast(largest)).withColumn("rank", F.lit(0.0))
    candidates = ranks.unionByName(fillers).groupBy("run_id", "source", "node").agg(F.max("rank").alias("rank"))
    top = top_k_per_group(candidates, ["run_id", "source"], [F.col("rank").desc(), F.col("node").desc()], k)
    return top.select("run_id", "source", "position", "node", "rank")


def write_top_blocks(top: DataFrame, path: str) -> None:
    """Text blocks: a ``Source: <id>`` header line, then ``rank<TAB>node`` lines."""
    header = top.select("run_id", "source", F.lit(0).alias("position"),
                        F.concat(F.lit("Source: "), F.col("source").cast("string")).alias("value"))
    body = top.select("run_id", "source", "position",
                      F.concat_ws("\t", F.format_number("rank", 5), F.col("node").cast("string")).alias("value"))
    blocks = header.distinct().unionByName(body).repartition(1).sortWithinPartitions("run_id", "source", "position")
    blocks.select("value").write.mode("overwrite").text(path)


def dump_ppr_records_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Every node record of every run with its final ranks and first neighbours.

    With ``output``, writes one text line per node.
    """
    nodes, runs, sources = _run_inputs(spark, tables_dir)
    ranks, _ = pagerank.run_personalized_pagerank(nodes, sources)
    per_node = ranks.groupBy("run_id", "node").agg(
        F.map_from_entries(F.collect_list(F.struct("source", "rank"))).alias("by_source")
    )
    records = nodes.crossJoin(F.broadcast(runs.select("run_id", "sources")))
    joined = records.join(per_node, ["run_id", "node"], "left")
    result = joined.select(
        "run_id",
        "node",
        F.transform(
            "sources", lambda s: F.coalesce(F.element_at(F.col("by_source"), s), F.lit(0.0))
        ).alias("ranks"),
        F.slice("neighbors", 1, 10).alias("first_neighbors"),
        F.greatest(F.size("neighbors") - 10, F.lit(0)).cast("long").alias("n_more"),
    )
    if output:
        result.select(
            F.concat_ws(
                "\t",
                F.col("run_id").cast("string"),
                F.col("node").cast("string"),
                F.array_join(F.transform("ranks", lambda r: F.format_string("%.6f", r)), " "),
                F.array_join("first_neighbors", " "),
                F.concat(F.lit("+"), F.col("n_more").cast("string")),
            ).alias("value")
        ).write.mode("overwrite").text(output)
    return result


def link_graph(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Vertices and distinct edges of the tab-separated link graph."""
    links = graph.parse_links(read_table(spark, tables_dir, "link_lines"))
    return graph.link_vertices(links), links


def sequential_pagerank(spark: SparkSession, tables_dir: str, tol: float = 1e-12, output: str | None = None) -> DataFrame:
    """Global PageRank of the link graph: ``(node, rank, log_rank)``.

    With ``output``, the ranks are written as ``rank<TAB>node`` lines by descending
    log rank under ``output/ranks`` and the weak component summary (number of
    components, largest, vertices) under ``output/components``.
    """
    vertices, links = link_graph(spark, tables_dir)
    ranks = pagerank.global_pagerank(vertices, links, tol=tol).select("node", "rank", F.ln("rank").alias("log_rank"))
    if output:
        ranks.orderBy(F.desc("log_rank"), "node").select(
            F.concat_ws("\t", F.format_string("%.5f", "log_rank"), "node").alias("value")
        ).write.mode("overwrite").text(os.path.join(output, "ranks"))
        summary = components.component_summary(components.weak_components(vertices, links))
        write_records(summary, os.path.join(output, "components"))
    return ranks


def sequential_ppr(spark: SparkSession, tables_dir: str, source: str = "h1", tol: float = 1e-12) -> DataFrame:
    """Personalized PageRank of the link graph from one source, run to convergence."""
    vertices, links = link_graph(spark, tables_dir)
    return pagerank.converged_personalized_pagerank(vertices, links, source, tol=tol)


def link_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weak components of the link graph, labelled by their smallest vertex name."""
    vertices, links = link_graph(spark, tables_dir)
    return components.weak_components(vertices, links)


def link_component_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of weak components of the link graph, the largest one's size, vertices."""
    return components.component_summary(link_components(spark, tables_dir))


def keyed_list_algebra(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each node's links in both directions combined: mutual ones, all, the outgoing ones extended, and the first ten."""
    nodes, _ = node_records(spark, tables_dir)
    return graph.list_algebra(nodes)


KEYED_LIST_ALGEBRA_SQL = f"""WITH {RECORDS_SQL},
o AS (SELECT node, unnest(neighbors) AS member, generate_subscripts(neighbors, 1) - 1 AS pos FROM kept),
i AS (SELECT member AS node, node AS member FROM o WHERE member IN (SELECT node FROM kept)),
size AS (
  SELECT node, (SELECT count(*) FROM o WHERE o.node = kept.node) AS n_out, (SELECT count(*) FROM i WHERE i.node = kept.node) AS n_in
  FROM kept
),
common AS (
  SELECT node, member FROM o JOIN size USING (node) WHERE n_out < n_in AND (node, member) IN (SELECT (node, member) FROM i)
  UNION ALL
  SELECT node, member FROM i JOIN size USING (node) WHERE n_out >= n_in AND (node, member) IN (SELECT (node, member) FROM o)
),
merged AS (SELECT node, member FROM o UNION ALL SELECT node, member FROM i),
unseen AS (SELECT DISTINCT node, member FROM i WHERE (node, member) NOT IN (SELECT (node, member) FROM o)),
appended AS (
  SELECT node, pos, member FROM o
  UNION ALL
  SELECT node, n_out + row_number() OVER (PARTITION BY node ORDER BY member) - 1, member FROM unseen JOIN size USING (node)
)
SELECT node, 'common' AS list_name, row_number() OVER (PARTITION BY node ORDER BY member) - 1 AS position, member FROM common
UNION ALL SELECT node, 'merged', row_number() OVER (PARTITION BY node ORDER BY member) - 1, member FROM merged
UNION ALL SELECT node, 'appended', pos, member FROM appended
UNION ALL SELECT node, 'slice', pos, member FROM appended WHERE pos < 10"""


def convert_link_graph_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The string-named link graph with numbered vertices: ``(node, name, neighbors)``.

    With ``output``: ``lines`` has a text line per vertex, the node and its neighbours;
    ``names`` the table of numbers and names; and ``graph_records.parquet`` the lines as the
    table that the rank jobs read, so they run with ``output`` as their folder of tables.
    """
    names, edges = graph.numbered_links(graph.parse_links(read_table(spark, tables_dir, "link_lines")))
    targets = edges.groupBy(F.col("src").alias("node")).agg(F.array_sort(F.collect_list("dst")).alias("neighbors"))
    result = names.join(targets, "node", "left").select(
        "node", "name", F.coalesce("neighbors", F.array().cast("array<bigint>")).alias("neighbors")
    )
    if output:
        stored = os.path.join(output, "vertices")
        write_records(result, stored)
        result = spark.read.parquet(stored)
        lines = result.select("node", F.concat_ws(" ", F.col("node").cast("string"), F.col("neighbors").cast("array<string>")).alias("line"))
        lines.select("line").write.mode("overwrite").text(os.path.join(output, "lines"))
        write_records(lines.withColumnRenamed("node", "record_id"), os.path.join(output, "graph_records.parquet"))
        write_records(result.select("node", "name"), os.path.join(output, "names"))
    return result


CONVERT_LINK_GRAPH_SQL = r"""WITH f AS (SELECT string_split(coalesce(line, ''), chr(9)) AS f FROM link_lines),
e AS (SELECT DISTINCT f[1] AS src, unnest(f[2:]) AS dst FROM f WHERE len(f) > 1),
v AS (SELECT name, row_number() OVER (ORDER BY name) AS node FROM (SELECT src AS name FROM e UNION SELECT dst FROM e))
SELECT v.node, v.name, coalesce(list(t.node ORDER BY t.node) FILTER (t.node IS NOT NULL), []) AS neighbors
FROM v LEFT JOIN e ON e.src = v.name LEFT JOIN v t ON t.name = e.dst GROUP BY ALL"""
