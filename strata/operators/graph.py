"""Adjacency records: parsing, node records, integrity checks, layouts and
neighbour-list algebra.

An adjacency record is a line ``node n1 n2 ...`` of decimal ids separated by
white space.  Parsed records become ``(record_id, node, neighbors array<bigint>)``;
a node declared by several records keeps the one with the smallest record id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators import keyed
from strata.operators.ordered import with_positions
from strata.operators.ranking import top_k_per_group
from strata.session import materialize, scratch_path

# A field is a decimal integer, optionally signed.
DECIMAL_INTEGER = r"^[+-]?[0-9]+$"
# Leading or trailing white space of a record.
EDGE_SPACE = r"^[ \t\n\r\f]+|[ \t\n\r\f]+$"


def parse_records(records: DataFrame) -> DataFrame:
    """Classify every record: ``(record_id, line, node, neighbors, status)``.

    status is 'ok', 'blank' (declares nothing) or 'not_numeric' (some field is not
    a decimal integer that fits in 64 bits, which includes ``#`` comment lines).
    """
    stripped = F.regexp_replace(F.coalesce(F.col("line"), F.lit("")), EDGE_SPACE, "")
    fields = records.select(
        "record_id", "line", F.when(stripped == "", F.array().cast("array<string>")).otherwise(
            F.split(stripped, r"[ \t\n\r\f]+")
        ).alias("fields")
    )
    numbers = fields.select(
        "record_id",
        "line",
        "fields",
        F.transform("fields", lambda f: F.when(f.rlike(DECIMAL_INTEGER), f.try_cast("long"))).alias("ids"),
    )
    status = (
        F.when(F.size("fields") == 0, F.lit("blank"))
        .when(F.exists("ids", lambda x: x.isNull()), F.lit("not_numeric"))
        .otherwise(F.lit("ok"))
    )
    return numbers.select(
        "record_id",
        "line",
        F.when(status == "ok", F.get(F.col("ids"), 0)).alias("node"),
        F.when(status == "ok", F.slice("ids", 2, F.greatest(F.size("ids") - 1, F.lit(0)))).alias("neighbors"),
        status.alias("status"),
    )


def valid_records(parsed: DataFrame) -> DataFrame:
    """Numeric, non-blank records before duplicate declarations are resolved."""
    return parsed.where(F.col("status") == "ok").select("record_id", "node", "neighbors")


def node_records(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Resolve records to one per node; return ``(nodes, rejected)``.

    ``nodes`` is ``(node, record_id, neighbors)``, the record with the smallest id
    winning; ``rejected`` is ``(record_id, line, reason)`` for non-numeric records
    and for later declarations of an already declared node.
    """
    valid = valid_records(parsed)
    first = valid.groupBy("node").agg(F.min_by(F.struct("record_id", "neighbors"), F.col("record_id")).alias("r"))
    nodes = first.select("node", F.col("r.record_id").alias("record_id"), F.col("r.neighbors").alias("neighbors"))
    later = valid.join(nodes.select("node", F.col("record_id").alias("kept_id")), "node").where(
        F.col("record_id") != F.col("kept_id")
    )
    rejected = parsed.where(F.col("status") == "not_numeric").select(
        "record_id", "line", F.lit("not numeric").alias("reason")
    ).unionByName(
        later.join(parsed.select("record_id", "line"), "record_id").select(
            "record_id", "line", F.lit("node declared again").alias("reason")
        )
    )
    return nodes, rejected


def edges(nodes: DataFrame) -> DataFrame:
    """Every neighbour entry of the kept records: ``(src, dst)``, repeats kept."""
    return nodes.select(F.col("node").alias("src"), F.explode("neighbors").alias("dst"))


def graph_stats(nodes: DataFrame) -> DataFrame:
    """Counts of declared nodes, neighbour entries and nodes with out-edges."""
    return nodes.agg(
        F.count(F.lit(1)).alias("n_nodes"),
        F.sum(F.size("neighbors")).cast("long").alias("n_edges"),
        F.count_if(F.size("neighbors") > 0).alias("n_with_out_edges"),
    ).select(
        F.col("n_nodes").cast("long"),
        F.coalesce(F.col("n_edges"), F.lit(0)).cast("long").alias("n_edges"),
        F.col("n_with_out_edges").cast("long"),
    )


def graph_integrity(parsed: DataFrame) -> DataFrame:
    """Undeclared edge targets and nodes declared more than once: ``(node, problem, n)``."""
    valid = valid_records(parsed)
    declared = valid.select("node").distinct()
    targets = valid.select(F.explode("neighbors").alias("node"))
    # count per target first: hub targets collapse to one row each before the anti-join
    undeclared = (
        targets.groupBy("node")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(declared, "node", "left_anti")
        .select("node", F.lit("undeclared_target").alias("problem"), "n")
    )
    duplicated = (
        valid.groupBy("node")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("node", F.lit("duplicate_node").alias("problem"), "n")
    )
    return undeclared.unionByName(duplicated)


def hash_partition(nodes: DataFrame, partitions: int) -> DataFrame:
    """Partition of each node by id modulo ``partitions``, taken non-negative."""
    return nodes.withColumn("partition", F.pmod(F.col("node"), F.lit(partitions)).cast("int"))


def range_partition(nodes: DataFrame, partitions: int) -> DataFrame:
    """Partition ``floor(node * P / num_nodes) mod P`` in exact integer arithmetic."""
    n = nodes.agg(F.count(F.lit(1)).alias("_num_nodes"))
    # with node = q * n + r, the floor of node * P / n is q * P plus that of r * P / n, and q * P falls away modulo P;
    # r is below the number of nodes, so r * P stays in range for any id
    part = F.expr(f"pmod(node, _num_nodes) * {int(partitions)} div _num_nodes")
    return nodes.crossJoin(F.broadcast(n)).withColumn(
        "partition", F.pmod(part, F.lit(partitions)).cast("int")
    ).drop("_num_nodes")


def write_partitioned(nodes: DataFrame, path: str, partitions: int) -> None:
    """Store node records in ``partitions`` folders, each holding exactly its nodes."""
    nodes.repartition(partitions, "partition").sortWithinPartitions("node").write.mode("overwrite").partitionBy(
        "partition"
    ).parquet(path)


def merged_adjacency(valid: DataFrame) -> DataFrame:
    """One sorted neighbour list per node from all its records, with and without repeats."""
    merged = valid.groupBy("node").agg(F.array_sort(F.flatten(F.collect_list("neighbors"))).alias("merged"))
    return merged.select("node", "merged", F.array_distinct("merged").alias("merged_distinct"))


def append_unique(valid: DataFrame) -> DataFrame:
    """Neighbours of all a node's records in record order, first appearances only."""
    ordered = valid.groupBy("node").agg(F.array_sort(F.collect_list(F.struct("record_id", "neighbors"))).alias("rs"))
    return ordered.select(
        "node", F.array_distinct(F.flatten(F.transform("rs", lambda r: r["neighbors"]))).alias("neighbors")
    )


def adjacency_slice(nodes: DataFrame, head: int = 10, tail: int = 3) -> DataFrame:
    """Entries at positions 0 .. head-1 and the last ``tail`` entries of each list."""
    size = F.size("neighbors")
    return nodes.select(
        "node",
        F.slice("neighbors", 1, head).alias("head"),
        F.slice("neighbors", F.greatest(size - (tail - 1), F.lit(1)), tail).alias("tail"),
    )


def common_neighbors(nodes: DataFrame) -> DataFrame:
    """For each distinct edge u->v between different declared nodes, the members of
    the shorter list (v's on a tie) that the other list contains, repeats kept.

    Output ``(src, dst, common)`` for non-empty results, ``common`` ascending.  Every edge
    fetches the entries of its shorter list only, so a hub's list is copied to no edge
    but those between hubs.
    """
    entries = edges(nodes)
    sizes = nodes.select("node", F.size("neighbors").alias("n"))
    pairs = entries.where(F.col("src") != F.col("dst")).distinct()
    sized = pairs.join(sizes.select(F.col("node").alias("src"), F.col("n").alias("n_src")), "src").join(
        sizes.select(F.col("node").alias("dst"), F.col("n").alias("n_dst")), "dst"
    )
    first = F.col("n_src") < F.col("n_dst")
    chosen = sized.select(
        "src", "dst", F.when(first, F.col("src")).otherwise(F.col("dst")).alias("shorter"),
        F.when(first, F.col("dst")).otherwise(F.col("src")).alias("longer"),
    )
    members = chosen.join(entries.select(F.col("src").alias("shorter"), F.col("dst").alias("member")), "shorter")
    known = entries.select(F.col("src").alias("longer"), F.col("dst").alias("member"))
    return members.join(known, ["longer", "member"], "left_semi").groupBy("src", "dst").agg(
        F.array_sort(F.collect_list("member")).alias("common")
    )


#: Two-step paths through one node that a task may take on before the node is split.
PATHS_PER_PART = 5_000_000


def suggest_links(nodes: DataFrame, k: int = 10, least: int = 2) -> DataFrame:
    """Up to ``k`` nodes per node that at least ``least`` of its neighbours link to, but it does not.

    Output ``(node, position, suggested, n_common)``, most common neighbours first, ties to
    the larger id.  Self-loops, repeated edges and edges to undeclared nodes are ignored.
    A node that very many paths lead through is split: each part takes some of its incoming
    edges and all outgoing ones.
    """
    declared = nodes.select(F.col("node").alias("dst"))
    distinct = edges(nodes).where(F.col("src") != F.col("dst")).distinct().join(declared, "dst", "left_semi")
    links = materialize(distinct.select("src", "dst"), scratch_path(nodes.sparkSession, "links"))
    n_in = links.groupBy(F.col("dst").alias("via")).agg(F.count("*").alias("n_in"))
    n_out = links.groupBy(F.col("src").alias("via")).agg(F.count("*").alias("n_out"))
    parts = F.ceil(F.col("n_in").cast("double") * F.col("n_out") / PATHS_PER_PART)
    hubs = n_in.join(n_out, "via").select("via", parts.alias("parts")).where("parts > 1")
    to_via = links.select(F.col("src").alias("node"), F.col("dst").alias("via")).join(hubs, "via", "left").select(
        "node", "via", F.coalesce(F.pmod(F.xxhash64("node"), "parts"), F.lit(0)).alias("part")
    )
    from_via = links.select(F.col("src").alias("via"), F.col("dst").alias("suggested")).join(hubs, "via", "left").select(
        "via", "suggested", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1)).alias("part")
    )
    paths = to_via.join(from_via, ["via", "part"]).where(F.col("node") != F.col("suggested"))
    counted = paths.groupBy("node", "suggested").agg(F.count("*").alias("n_common")).where(F.col("n_common") >= least)
    new = counted.join(links.select(F.col("src").alias("node"), F.col("dst").alias("suggested")), ["node", "suggested"], "left_anti")
    top = top_k_per_group(new, ["node"], [F.col("n_common").desc(), F.col("suggested").desc()], k)
    return top.select("node", "position", "suggested", "n_common")


def parse_runs(runs: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Resolve rank runs to their sources; return ``(accepted, rejected)``.

    ``accepted`` is ``(run_id, iterations, sources array<bigint>)`` with distinct
    sources in ascending order; a run is rejected if a source is not a declared
    node or not a number.  ``rejected`` is ``(run_id, reason)``.
    """
    fields = runs.select(
        "run_id",
        "iterations",
        F.filter(F.transform(F.split("sources", ","), lambda s: F.trim(s)), lambda s: s != F.lit("")).alias("f"),
    )
    exploded = fields.select("run_id", F.explode_outer("f").alias("field"))
    parsed = exploded.select(
        "run_id", "field", F.when(F.col("field").rlike(DECIMAL_INTEGER), F.col("field").try_cast("long")).alias("source")
    )
    declared = nodes.select(F.col("node").alias("source"), F.lit(True).alias("declared"))
    checked = parsed.join(declared, "source", "left")
    problems = checked.groupBy("run_id").agg(
        F.count_if(F.col("field").isNull()).alias("n_empty"),
        F.count_if(F.col("field").isNotNull() & F.col("source").isNull()).alias("n_bad"),
        F.count_if(F.col("source").isNotNull() & F.col("declared").isNull()).alias("n_undeclared"),
        F.array_sort(F.collect_set("source")).alias("sources"),
    )
    reason = (
        F.when(F.col("n_empty") > 0, F.lit("no sources"))
        .when(F.col("n_bad") > 0, F.lit("source not a number"))
        .when(F.col("n_undeclared") > 0, F.lit("source not a declared node"))
    )
    judged = fields.select("run_id", "iterations").join(problems, "run_id").withColumn("reason", reason)
    accepted = judged.where(F.col("reason").isNull()).select("run_id", "iterations", "sources")
    rejected = judged.where(F.col("reason").isNotNull()).select("run_id", "reason")
    return accepted, rejected


def run_sources(accepted: DataFrame) -> DataFrame:
    """One row per (run, source): ``(run_id, source, iterations)``."""
    return accepted.select("run_id", "iterations", F.explode("sources").alias("source"))


def run_node_records(nodes: DataFrame, accepted: DataFrame) -> DataFrame:
    """Node records for every accepted run with initial ranks per source.

    Output ``(run_id, node, neighbors, source_ranks)``: one row per run and
    declared node, rank 1.0 at each of the run's sources in ascending order.  The
    run table is a small configuration table and is broadcast; every node row is
    copied once per run, which is the size of the result itself.
    """
    per_run = nodes.crossJoin(F.broadcast(accepted.select("run_id", "sources")))
    return per_run.select(
        "run_id",
        "node",
        "neighbors",
        F.transform("sources", lambda s: F.when(s == F.col("node"), F.lit(1.0)).otherwise(F.lit(0.0))).alias(
            "source_ranks"
        ),
    )


def parse_links(link_lines: DataFrame) -> DataFrame:
    """Tab-separated link lines as distinct edges ``(src, dst)`` of vertex names.

    Fields are split on single tabs and kept exactly as written (an empty field or
    a trailing space is part of a name); the first field links to every later one.
    A line without a tab gives no edge.
    """
    fields = link_lines.select(F.split(F.coalesce(F.col("line"), F.lit("")), "\t").alias("f"))
    pairs = fields.where(F.size("f") > 1).select(
        F.get(F.col("f"), 0).alias("src"), F.explode(F.slice("f", 2, F.size("f") - 1)).alias("dst")
    )
    return pairs.distinct()


def link_vertices(links: DataFrame) -> DataFrame:
    """Vertices of a link graph: every end of an edge, ``(node)``."""
    return links.select(F.col("src").alias("node")).unionByName(links.select(F.col("dst").alias("node"))).distinct()


def numbered_links(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Number the vertices of a link graph: ``(names, numbers)``.

    ``names`` is ``(node, name)``, numbered from 1 without gaps in the order of the names;
    ``numbers`` has the edges ``(src, dst)`` as numbers.
    """
    placed = with_positions(link_vertices(links).withColumnRenamed("node", "name"), ["name"])
    names = placed.select((F.col("position") + 1).alias("node"), "name")
    ends = links
    for end in ("src", "dst"):
        ends = keyed.lookup(ends, end, names, "name", "node").drop(end).withColumnRenamed("node", end)
    return names, ends.select("src", "dst")


def list_algebra(nodes: DataFrame, head: int = 10) -> DataFrame:
    """Combine the outgoing and incoming list of every declared node: ``(node, list_name, position, member)``.

    The outgoing list is in record order, the incoming one has an entry per naming,
    ascending.  ``common`` has the entries of the shorter list that the other holds,
    ``merged`` all entries of both, ``appended`` the outgoing list and then the unseen
    incoming nodes, and ``slice`` the first ``head`` entries of that.  Lists stay flat, so a
    node that all others name is no row of its own.
    """
    out = nodes.select("node", F.posexplode("neighbors").alias("pos", "member")).withColumn("pos", F.col("pos").cast("long"))
    named = out.select(F.col("member").alias("node"), F.col("node").alias("member"))
    incoming = named.join(nodes.select("node"), "node", "left_semi").withColumn("pos", F.col("member"))
    common = with_positions(keyed.keyed_intersection(out, incoming, "node"), ["member"], ["node"], "pos")
    appended = keyed.keyed_append_unique(out, incoming, "node")
    lists = {
        "common": common, "merged": keyed.keyed_merge(out, incoming, "node"), "appended": appended,
        "slice": keyed.keyed_slice(appended, "node", start=0, end=head - 1),
    }
    return reduce(DataFrame.unionByName, [
        rows.select("node", F.lit(name).alias("list_name"), F.col("pos").alias("position"), "member") for name, rows in lists.items()
    ])
