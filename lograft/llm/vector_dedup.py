"""Near-duplicate vectors within a label, found by small-world graphs per shard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lograft.llm.hnsw import BATCH, DEGREE, Graph
from lograft.llm.vectors import matrix, norms, usable
from lograft.operators.graph import connected_components
from lograft.session import stored

#: Nodes whose links are compared with the true ones, and the widest beam that costs less than comparing with a whole shard.
SAMPLE, WIDEST = 256, 256


def audited_width(graph: Graph, m: np.ndarray, least: float) -> int:
    """The beam with which searches return every link of a sample of nodes.

    The links of the sample are known from comparing it with the whole graph.
    Where a beam of ``WIDEST`` still misses one, the width is the graph's
    size, which stands for comparing with every node.
    """
    some = np.unique(np.linspace(0, len(m) - 1, SAMPLE).astype(int))
    linked = m[some] @ m.T >= least
    width = 32
    while width <= min(WIDEST, len(m) - 1):
        near, _ = graph.search(m[some], width)
        seen = np.zeros(linked.shape, dtype=bool)
        row, place = np.nonzero(near >= 0)
        seen[row, near[row, place]] = True
        full = (linked & seen).sum(axis=1) >= width  # such searches go on over the whole graph
        if not (linked & ~seen)[~full].any():
            return width
        width *= 2
    return len(m)


def linked_nodes(graph: Graph, m: np.ndarray, q: np.ndarray, least: float, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each query with links, its place and the nodes it links to.

    A query whose whole beam is linked may have more links outside it, so it
    is compared with every node.
    """
    for at in range(0, len(q), BATCH):
        todo = np.arange(at, min(at + BATCH, len(q)))
        if width < len(m):
            near, _ = graph.search(q[todo], width)
            hit = (near >= 0) & (np.einsum("ijk,ik->ij", m[near], q[todo]) >= least)
            full = hit.all(axis=1)
            for i in np.flatnonzero(hit.any(axis=1) & ~full):
                yield int(todo[i]), near[i][hit[i]]
            todo = todo[full]
        close = q[todo] @ m.T >= least
        for i in np.flatnonzero(close.any(axis=1)):
            yield int(todo[i]), np.flatnonzero(close[i])


def local_groups(n: int, links: Iterator[tuple[int, np.ndarray]]) -> np.ndarray:
    """The smallest node of each node's group."""
    root = np.arange(n)

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = int(root[i])
        return i

    for i, others in links:
        for j in np.unique(root[others]):  # few, once a large group has formed
            a, b = find(i), find(int(j))
            root[max(a, b)] = min(a, b)
    return np.array([find(i) for i in range(n)], dtype=np.int64)


def near_duplicate_vectors(
    vectors: DataFrame,
    least: float = 0.98,
    shard_rows: int = 8192,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least``, and group them.

    Equal vectors of a label are first merged into one with a count, so a
    vector that a third of the table repeats is one node.  Each label is dealt
    into shards of about ``shard_rows`` vectors with a graph each, and the beam
    that finds all links of a sample is kept with the graph.  Every vector
    searches its own shard's graph, then those of the label's other shards.  Links found join vectors into groups, and inside the groups all
    cosines are computed exactly.  Groups of different shards are joined last.

    Returns ``vec_id, n_links, component_id, kept``, one row per input row:
    the number of other rows linked directly, the smallest id reachable by
    links, and whether that is the row's own.  Rows with a NULL label, a NULL
    id or an unusable vector (NULL, zero, NULL or non-finite parts) link with
    nothing.  Rows that repeat an id count as rows of their own.
    """
    key = ["label", "embedding"]
    rows = stored(vectors.select(
        F.col(id_col).alias("vec_id"),
        F.when(usable(F.col(vector_col)) & F.col(id_col).isNotNull(), F.col(vector_col).cast("array<double>")).alias("embedding"),
        F.col(label_col).cast("string").alias("label"),
    ))
    nodes = rows.where(F.col("label").isNotNull() & F.col("embedding").isNotNull()).groupBy(*key).agg(
        F.min("vec_id").cast("long").alias("node"), F.count(F.lit(1)).alias("copies")
    )
    nodes = stored(nodes)
    shards = nodes.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / F.lit(shard_rows)).cast("int").alias("shards"))
    dealt = nodes.join(shards, "label").withColumn("shard", F.pmod(F.xxhash64("node"), F.col("shards")).cast("int"))

    def build(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("node", ignore_index=True)
        m = matrix(part["embedding"])
        m /= norms(m)[:, None]
        graph = Graph(m).build(32)
        width = audited_width(graph, m, least)
        group = local_groups(len(m), linked_nodes(graph, m, m, least, width))
        linked = np.zeros(len(m), dtype=np.int64)
        copies = part["copies"].to_numpy()
        for members in _groups(group):
            for at in range(0, len(members), BATCH):
                some = members[at : at + BATCH]
                close = m[some] @ m[members].T >= least
                close[np.arange(len(some)), np.arange(at, at + len(some))] = True
                linked[some] = close @ copies[members] - 1
        part["n_links"], part["root"] = linked, part["node"].to_numpy()[group]
        part["links"] = [graph.links[:, i].tobytes() for i in range(len(m))]
        part["width"] = width
        return part

    schema = "label string, embedding array<double>, node long, copies long, shards int, shard int, n_links long, root long, links binary, width int"
    built = stored(dealt.groupBy("label", "shard").applyInPandas(build, schema))

    others = F.explode(F.filter(F.sequence(F.lit(0), F.col("shards") - 1), lambda s: s != F.col("shard")))
    asking = built.select("label", "node", "embedding", "shards", others.alias("to"), F.pmod(F.xxhash64("node", F.lit(1)), F.col("shards")).cast("int").alias("block"))
    asked = built.where(F.col("shards") > 1).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))

    def across(shard: pd.DataFrame, ask: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(shard) and len(ask):
            shard = shard.sort_values("node", ignore_index=True)
            m, q = matrix(shard["embedding"]), matrix(ask["embedding"])
            m, q = m / norms(m)[:, None], q / norms(q)[:, None]
            links = np.array([np.frombuffer(b, dtype=np.int32).reshape(-1, 2 * DEGREE) for b in shard["links"]]).transpose(1, 0, 2)
            roots, copies, ids = shard["root"].to_numpy(), shard["copies"].to_numpy(), ask["node"].to_numpy()
            members = pd.Series(np.arange(len(m))).groupby(roots).indices
            for i, near in linked_nodes(Graph(m, links), m, q, least, int(shard["width"].iloc[0])):
                for root in np.unique(roots[near]):
                    some = members[root]
                    found.append((ids[i], root, int(copies[some][m[some] @ q[i] >= least].sum())))
        return pd.DataFrame(found, columns=["node", "root", "n_links"])

    crossing = (
        asked.groupBy("label", "shard", "block")
        .cogroup(asking.groupBy("label", "to", "block"))
        .applyInPandas(across, "node long, root long, n_links long")
    )
    edges = stored(built.select("node", "root", "n_links").unionByName(crossing))
    links = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(edges.where(F.col("node") != F.col("root")), "node", "root")
    result = nodes.select(*key, "node").join(links, "node").join(groups, "node", "left")
    own = F.col("vec_id").cast("long")
    component = F.coalesce("component", "node", own)
    return rows.join(result, key, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (own == component).alias("kept")
    )


def _groups(group: np.ndarray) -> Iterator[np.ndarray]:
    """The nodes of each group."""
    order = np.argsort(group, kind="stable")
    return iter(np.split(order, np.flatnonzero(np.diff(group[order])) + 1))
