"""Resolve parent-child hierarchies of arbitrary depth."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from wattledger.session import checkpoint, checkpoint_with_metrics

_HOPS_PER_PASS = 3


def resolve_paths(nodes: DataFrame, scope_col: str) -> DataFrame:
    """Return each node's `root` and its `row_path`, the ids from the root down to the node.

    `nodes` has `row_id` and `parent_id` columns, whose ids are scoped to `scope_col`. A root is a
    node whose parent is null or missing; `root` is a struct of its `parent_id` and all its other
    columns. Raises `ValueError` if the parent links form a cycle.

    Uses pointer jumping: three times per pass, each node prepends the path resolved so far for its
    next ancestor. The depth covered grows fourfold per pass, and resolved nodes are not rewritten.
    """
    root_fields = ", ".join(
        name for name in nodes.columns if name not in (scope_col, "row_id")
    )
    unresolved = checkpoint(nodes).selectExpr(
        scope_col,
        "row_id",
        "array(row_id) AS row_path",
        f"struct({root_fields}) AS root",
        "parent_id AS next_id",
    )
    resolved: list[DataFrame] = []
    while True:
        extended, metrics = checkpoint_with_metrics(
            _extend_paths(
                unresolved, reduce(DataFrame.union, resolved, unresolved), scope_col
            ),
            unfinished="count(next_id)",
            circling="count_if(array_contains(row_path, next_id))",
        )
        if metrics["circling"]:
            raise ValueError("Parent links form a cycle")
        resolved.append(extended.filter("next_id IS NULL"))
        if not metrics["unfinished"]:
            return reduce(DataFrame.union, resolved).drop("next_id")
        unresolved = extended.filter("next_id IS NOT NULL")


def _extend_paths(
    nodes: DataFrame, known_paths: DataFrame, scope_col: str
) -> DataFrame:
    ancestors = known_paths.selectExpr(
        scope_col, "row_id AS sought_id", "struct(row_path, root, next_id) AS above"
    )
    for _ in range(_HOPS_PER_PASS):
        # Resolved nodes join on their own id to avoid skew on a null join key.
        nodes = (
            nodes.selectExpr("*", "coalesce(next_id, row_id) AS sought_id")
            .join(ancestors, [scope_col, "sought_id"], "left")
            .selectExpr("* EXCEPT (above)", "IF(next_id IS NULL, NULL, above) AS above")
            .selectExpr(
                scope_col,
                "row_id",
                "IF(above IS NULL, row_path, concat(above.row_path, row_path)) AS row_path",
                "coalesce(above.root, root) AS root",
                "above.next_id",
            )
        )
    return nodes
