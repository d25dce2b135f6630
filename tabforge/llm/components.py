"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020).

Each iteration labels every node with the minimum-hash node among itself and its neighbours, then
drops the resulting self-loops. With a new hash function, a constant fraction of the nodes is
eliminated regardless of graph topology. Each hash function is used for two iterations, which is
enough to contract a star. Neighbours are aggregated rather than collected into lists, and adaptive
query execution handles join skew from high-degree nodes.
"""

from pyspark.sql import DataFrame

from tabforge.execution import materialize, materialize_counted
from tabforge.frames import project, summarize
from tabforge.llm.documents import coalesce_for_write


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its component ``label``, given integer edges ``a``-``b``.

    The label is one of the component's nodes. Nodes with only self-loops are excluded.
    """
    edges, n_edges = materialize_counted(_deduplicate_edges(edges))
    labels = project(edges.limit(0), node="a", label="b")
    label_maps = []
    max_nodes = 2 * n_edges
    while n_edges:
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
        )
        label_expr = f"min_by(other, xxhash64({len(label_maps) // 2}, other))"
        label_map = materialize(
            coalesce_for_write(
                summarize(neighbours, ["node"], label=label_expr), 2 * n_edges
            )
        )
        contracted = _deduplicate_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", label_map), "b", label_map)
        )
        edges, n_edges = materialize_counted(coalesce_for_write(contracted, n_edges))
        label_maps.append(label_map)
    if label_maps:
        labels = label_maps.pop()
    while label_maps:
        labels = materialize(
            coalesce_for_write(
                _relabel_nodes(label_maps.pop(), "label", labels), max_nodes
            )
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return project(
        edges.filter("a != b"), a="least(a, b)", b="greatest(a, b)"
    ).distinct()


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its label, if it has one."""
    joined = df.join(
        project(labels, **{column: "node"}, new_name="label"), column, "left"
    )
    other_columns = [name for name in df.columns if name != column]
    return project(joined, other_columns, **{column: f"coalesce(new_name, {column})"})
