"""Find connected components of rows linked, directly or transitively, by a shared key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
)

from gapmart.operators.joins import Measured, balanced_lookup, materialize_with_stats
from gapmart.operators.staging import checkpoint, stage


def assign_connected_components(
    df: DataFrame, row_id: str, keys: Sequence[str]
) -> DataFrame:
    """Label each row with its component's minimum `row_id` as `group_id`, and the `group_size`.

    Two rows are linked if they match on any of `keys`; nulls never match. No pairwise self-join is
    needed: each key value is represented by its minimum `row_id` (its anchor), and only rows whose
    keys map to different anchors contribute edges to the connected components search.
    """
    keys_df = anchored_df = checkpoint(df.select(row_id, *keys))
    for key in keys:
        anchors = (
            keys_df.dropna(subset=key)
            .groupBy(key)
            .agg(F.min(row_id).alias(f"{key}_anchor"))
        )
        anchored_df = balanced_lookup(anchored_df, anchors, [key], keys_from=keys_df)
    all_anchors = array(*[f"{key}_anchor" for key in keys])
    min_anchor = coalesce(array_min(all_anchors), col(row_id))
    anchored_df = checkpoint(
        anchored_df.select(
            row_id, all_anchors.alias("anchors"), min_anchor.alias("low")
        )
    )

    edges = anchored_df.select(explode("anchors").alias("high"), "low")
    roots = find_component_roots(edges.filter(col("high") > col("low")).distinct())
    anchor_counts = (
        anchored_df.groupBy("low").count().withColumn("group_id", col("low"))
    )
    anchor_counts = checkpoint(replace_with_parent(anchor_counts, roots, "group_id"))
    group_sizes = anchor_counts.groupBy("group_id").agg(
        F.sum("count").alias("group_size")
    )
    multi_row_groups = balanced_lookup(
        anchor_counts, group_sizes.filter(col("group_size") > 1), ["group_id"], "inner"
    )
    return balanced_lookup(anchored_df, multi_row_groups.drop("count"), ["low"]).select(
        row_id,
        coalesce("group_id", row_id).alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def find_component_roots(edges: DataFrame) -> Measured:
    """Map each `node` to its component's minimum as `parent`, given (`high`, `low`) integer edges.

    The minimum node of a component has no row. Each iteration attaches every node to its smallest
    neighbour and contracts each resulting tree to its root. Edges within a tree are dropped; the
    rest are remapped to the roots and deduplicated. The number of iterations is logarithmic in the
    size of the largest component, and every lookup salts the roots of very large components.
    """
    # Stage each step: a checkpoint keeps its size estimate, whose digits double with every join.
    remaining_edges = materialize_with_stats(edges, stage)
    forests = []
    while not forests or remaining_edges.totals["rows"]:
        parents = (
            remaining_edges.table.groupBy("high")
            .agg(F.min("low"))
            .toDF("node", "parent")
        )
        forests.append(_compress_paths(parents))
        contracted_edges = replace_with_parent(
            replace_with_parent(remaining_edges.table, forests[-1], "high"),
            forests[-1],
            "low",
        )
        remaining_edges = materialize_with_stats(
            normalize_edges(contracted_edges, "high", "low"), stage
        )
    roots = forests.pop()
    for forest in reversed(forests):
        roots = materialize_with_stats(
            replace_with_parent(forest.table, roots, "parent").unionByName(roots.table),
            stage,
        )
    return roots


def normalize_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Return the distinct undirected edges as (`high`, `low`), dropping self-loops."""
    endpoints = [greatest(src, dst).alias("high"), least(src, dst).alias("low")]
    return edges.filter(col(src) != col(dst)).select(*endpoints).distinct()


def replace_with_parent(df: DataFrame, parents: Measured, column: str) -> DataFrame:
    """Replace the node in `column` with its parent, if it has one."""
    joined_df = balanced_lookup(df, parents.renamed(column, "_parent"), [column])
    return joined_df.withColumn(column, coalesce("_parent", column)).drop("_parent")


def _compress_paths(forest: DataFrame) -> Measured:
    """Set each `node`'s `parent` to its root by pointer jumping, halving the depth at each step."""
    parents = materialize_with_stats(forest, stage)
    while True:
        grandparents = replace_with_parent(
            parents.table.withColumn("before", col("parent")), parents, "parent"
        )
        updated = materialize_with_stats(
            grandparents, stage, moved=count_if(col("parent") != col("before"))
        )
        if not updated.totals["moved"]:
            return parents
        parents = updated._replace(table=updated.table.drop("before"))
