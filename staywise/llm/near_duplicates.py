"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles, and keep one per class.

Documents with identical shingle sets collapse into a single node. A chosen-path search assigns nodes to candidate
buckets, and each bucket is compared pairwise on the full shingle sets, so every link is exact. Large buckets are
split into blocks, and each task compares one pair of blocks (a tile) at a time. It returns per-node link counts
and a spanning forest rather than the matching pairs. Members close to the centre of a large bucket are guaranteed
to form a clique, so their links are counted without pairwise comparison.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staywise.llm import arrays
from staywise.llm.chosen_path import ChosenPathConfig, build_leaf_buckets
from staywise.llm.cliques import find_cliques
from staywise.llm.columns import (
    join_as_struct,
    sanitize_text,
    document_key,
    with_computed_columns,
    append_columns,
)
from staywise.llm.components import find_component_roots
from staywise.llm.words import SHINGLE_WORDS, build_shingle_sets
from staywise.operators.execution import unique_column_name
from staywise.operators.joins import lookup_join
from staywise.sources.scratch import StagingWorkspace

_BLOCK_SHINGLES = 2**19
_COLUMNS_AT_ONCE = 4096
# For groups with at most this many blocks, pairwise comparison is cheaper than clique detection.
_FEW_BLOCKS = 2


def with_duplicate_classes(
    documents: DataFrame,
    config: ChosenPathConfig = ChosenPathConfig(),
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add ``class_id``, ``class_size``, ``n_links`` and ``is_duplicate`` columns.

    ``n_links`` counts the other rows that meet the similarity threshold, ignoring case. A class is a connected
    component, identified by its minimum ``doc_id``; all other documents in it are duplicates. Null ids sort last,
    rows sharing an id are distinguished by text, and identical rows are linked and get the same values.

    A text shorter than a shingle counts as one shingle, and long texts are not truncated. Texts that are null or
    have no words are never linked. Each input row yields one output row. Other columns are preserved, nulls
    included, unless an output column has the same name.
    """
    temp_col = unique_column_name(documents, "_class")
    with StagingWorkspace(documents.sparkSession) as workspace:
        joined = join_as_struct(
            documents,
            document_key(),
            _find_duplicate_classes(documents, config, shingle_words, workspace),
            temp_col,
        )
    class_info = F.col(temp_col)
    columns = {
        "class_id": F.coalesce(class_info["class_id"], F.col("doc_id").cast("long")),
        "class_size": F.coalesce(class_info["class_size"], F.lit(1)),
        "n_links": F.coalesce(class_info["n_links"], F.lit(0)),
        "is_duplicate": F.coalesce(class_info["is_duplicate"], F.lit(False)),
    }
    return append_columns(joined, columns).drop(temp_col)


def drop_near_duplicates(
    documents: DataFrame,
    config: ChosenPathConfig = ChosenPathConfig(),
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep one row per ``with_duplicate_classes`` class, even if it has exact duplicates. Columns are unchanged."""
    temp_col = unique_column_name(documents, "_class")
    with StagingWorkspace(documents.sparkSession) as workspace:
        classes = workspace.stage(
            _find_duplicate_classes(documents, config, shingle_words, workspace).filter(
                "is_duplicate OR rows > 1"
            )
        )
        joined = join_as_struct(
            documents, document_key(), classes.select("key", "is_duplicate"), temp_col
        )
        deduplicated = joined.filter(F.col(temp_col).isNull())
        if not classes.filter("NOT is_duplicate").isEmpty():
            representatives = (
                joined.filter(~F.col(temp_col)["is_duplicate"])
                .groupBy(temp_col)
                .agg(F.first(F.struct("*")).alias("row"))
            )
            deduplicated = deduplicated.union(
                representatives.select(F.inline(F.array("row")))
            )
    return deduplicated.drop(temp_col)


def _find_duplicate_classes(
    documents: DataFrame,
    config: ChosenPathConfig,
    shingle_words: int,
    workspace: StagingWorkspace,
) -> DataFrame:
    """Return the class, link count and input row count (``rows``) for each linked document ``key``."""

    def compute_sketches(batch: pa.Array) -> dict:
        shingle_sets = build_shingle_sets(batch, shingle_words)
        digests = [
            hashlib.blake2b(shingles, digest_size=16).digest()
            for shingles in shingle_sets
        ]
        return {
            "digest": digests,
            "shingles": list(map(len, shingle_sets)),
            "signature": config.signatures(shingle_sets),
        }

    texts = documents.select(document_key().alias("key"), "text")
    sketches = with_computed_columns(
        texts, compute_sketches, "digest binary, shingles long, signature binary"
    )
    sketches = workspace.stage(sketches.filter("shingles > 0").drop("text"))

    first_doc = F.min(F.struct(F.isnull("key.doc_id").alias("is_last"), "key")).alias(
        "first"
    )
    nodes = sketches.groupBy("digest", "shingles", "signature").agg(
        first_doc, F.count("*").alias("copies")
    )
    # Assign node ids in order of first document, so the minimum node of each class holds the document to keep.
    nodes = nodes.orderBy("first").withColumn("node", F.monotonically_increasing_id())
    # Weight is the block capacity a node uses. The lower bound limits nodes per block as well as shingles.
    weight = F.greatest(
        "shingles", F.lit(_BLOCK_SHINGLES // config.bucket_limit)
    ).alias("weight")
    nodes = workspace.stage(
        nodes.select("node", "first.key", "digest", "copies", "signature", weight)
    )

    groups = _merge_buckets(build_leaf_buckets(nodes, config, workspace), workspace)
    links = workspace.stage(
        _compare_groups(
            texts,
            groups.join(nodes, "node"),
            config.threshold,
            shingle_words,
            workspace,
        )
    )
    roots = find_component_roots(
        workspace.stage(links.filter("root < node").select("node", "root").distinct()),
        workspace,
    )

    link_counts = nodes.join(
        links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    linked = link_counts.join(roots, "node", "left").selectExpr(
        "digest",
        "key",
        "node",
        "copies",
        "coalesce(root, node) AS root",
        "copies - 1 + zeroifnull(links) AS n_links",
    )
    linked = workspace.stage(linked.filter("n_links > 0"))
    classes = linked.groupBy("root").agg(
        F.min_by("key", "node").alias("kept"), F.sum("copies").alias("class_size")
    )
    by_digest = workspace.stage(
        linked.join(workspace.stage(classes), "root").select(
            "digest", "n_links", "kept", "class_size"
        )
    )
    labeled = sketches.join(by_digest, "digest").selectExpr(
        "key",
        "kept.doc_id AS class_id",
        "class_size",
        "n_links",
        "key != kept AS is_duplicate",
    )
    return labeled.groupBy(labeled.columns).agg(F.count("*").alias("rows"))


def _block_count(size: str = "size", total_weight: str = "load") -> Column:
    """Return the number of blocks to split a group into, given SQL expressions for its size and total weight."""
    return F.least(F.expr(size), F.ceil(F.expr(total_weight) / _BLOCK_SHINGLES)).alias(
        "blocks"
    )


def _merge_buckets(leaves: DataFrame, workspace: StagingWorkspace) -> DataFrame:
    """Return the ``groups`` in which each ``node`` is compared with all other members.

    Near-duplicates co-occur in dozens of leaf buckets, so buckets associated with the same minimum node are merged
    into one group whenever that shuffles fewer shingles than comparing each bucket separately.
    """
    with_min_leader = leaves.withColumn(
        "home", F.min("leader").over(Window.partitionBy("node"))
    )
    pools = workspace.stage(
        with_min_leader.groupBy("path").agg(F.xxhash64(F.min("home")).alias("pool"))
    )
    memberships = leaves.join(pools, "path").groupBy("pool", "node", "weight")
    unmerged_groups = F.collect_list(
        F.struct(F.col("path").alias("id"), _block_count())
    ).alias("apart")
    memberships = workspace.stage(
        memberships.agg(
            unmerged_groups,
            F.sum(F.col("weight").cast("double") * _block_count()).alias("cost"),
        )
    )

    totals = [
        F.count("*").alias("size"),
        F.sum("weight").alias("load"),
        F.sum("cost").alias("cost"),
    ]
    pools_to_merge = (
        memberships.groupBy("pool")
        .agg(*totals)
        .filter(F.col("load").cast("double") * _block_count() <= F.col("cost"))
    )
    merged_group = F.array(F.struct(F.col("pool").alias("id"), _block_count())).alias(
        "together"
    )
    merged_pools = workspace.stage(pools_to_merge.select("pool", merged_group))
    groups = F.array_distinct(
        F.flatten(F.collect_list(F.coalesce("together", "apart")))
    )
    return (
        memberships.join(merged_pools, "pool", "left")
        .groupBy("node")
        .agg(groups.alias("groups"))
    )


def _compare_groups(
    texts: DataFrame,
    nodes: DataFrame,
    threshold: float,
    width: int,
    workspace: StagingWorkspace,
) -> DataFrame:
    """Return each linked node's link count (``links``) and minimum reachable node (``root``) per clique or tile."""
    node_columns = ["node", "copies", "weight", "groups"]
    members = join_as_struct(
        texts, F.col("key"), nodes.select("key", *node_columns), "set", "inner"
    )
    members = members.select(
        *[f"set.{name}" for name in node_columns], sanitize_text().alias("text")
    )
    members = workspace.stage(members.dropDuplicates(["node"]))

    largest_group = F.expr(
        "array_max(transform(groups, own -> named_struct('blocks', own.blocks, 'id', own.id)))"
    )
    clique_candidates = members.filter(
        largest_group["blocks"] > _FEW_BLOCKS
    ).withColumn("family", largest_group["id"])
    if clique_candidates.isEmpty():
        return _compare_blocks(
            members.withColumns(
                {"clique": F.col("node"), "seats": _default_block_assignments()}
            ),
            threshold,
            width,
        )

    cliques = workspace.stage(
        find_cliques(clique_candidates, threshold, width, workspace)
    )
    reassigned = join_as_struct(
        members,
        F.col("node"),
        _assign_clique_blocks(members.drop("text"), cliques, workspace),
        "moved",
    )
    assignment_columns = {
        "clique": F.coalesce("moved.clique", "node"),
        "seats": F.coalesce("moved.seats", _default_block_assignments()),
    }
    block_links = _compare_blocks(
        reassigned.withColumns(assignment_columns), threshold, width
    )
    return block_links.unionByName(cliques.withColumnRenamed("clique", "root"))


def _default_block_assignments() -> Column:
    """Hash a node to one ``block`` per group, with ``reach`` (the number of blocks to compare with) covering all."""
    assignment_sql = "named_struct('id', own.id, 'block', pmod(xxhash64(node), own.blocks), 'reach', own.blocks)"
    return F.expr(f"transform(groups, own -> {assignment_sql})")


def _assign_clique_blocks(
    members: DataFrame, cliques: DataFrame, workspace: StagingWorkspace
) -> DataFrame:
    """Return the ``clique`` and block assignments (``seats``) of each node (``key``) grouped with a clique member.

    Each group's highest-weight clique gets dedicated trailing blocks, which are compared only with earlier blocks.
    """
    memberships = members.join(cliques, "node", "left").selectExpr(
        "node", "weight", "clique", "inline(groups)"
    )
    memberships = workspace.stage(memberships)
    clique_totals = memberships.groupBy("id", "clique").agg(
        F.count("*").alias("size"), F.sum("weight").alias("load")
    )
    core_clique = F.max(
        F.when(F.isnotnull("clique"), F.struct("load", "size", "clique"))
    ).alias("core")
    group_totals = clique_totals.groupBy("id").agg(
        core_clique, F.sum("size").alias("size"), F.sum("load").alias("load")
    )
    layouts = group_totals.filter("core IS NOT NULL").select(
        "id",
        F.col("core.clique").alias("core"),
        _block_count("core.size", "core.load").alias("core_blocks"),
        _block_count("size - core.size", "load - core.load").alias("other_blocks"),
    )

    other_blocks = F.coalesce("other_blocks", "blocks")
    core_blocks = F.zeroifnull("core_blocks")
    in_core = F.col("clique") == F.col("core")
    node_hash = F.xxhash64("node")
    block = F.when(in_core, other_blocks + F.pmod(node_hash, core_blocks)).otherwise(
        F.pmod(node_hash, other_blocks)
    )
    assignment = F.struct(
        "id",
        block.alias("block"),
        F.when(in_core, other_blocks)
        .otherwise(other_blocks + core_blocks)
        .alias("reach"),
    )
    by_node = lookup_join(memberships, layouts, ["id"], "node", "left").groupBy(
        F.col("node").alias("key"), "clique"
    )
    assignments = by_node.agg(
        F.collect_list(assignment).alias("seats"), F.count("core").alias("cores")
    )
    return assignments.filter("cores > 0").drop("cores")


def _compare_blocks(members: DataFrame, threshold: float, width: int) -> DataFrame:
    """Replicate each member to one tile per block it must be compared with, then compare all pairs in each tile."""
    tiles = (
        members.selectExpr(
            "node", "clique", "copies", "text", "seats.id AS all_ids", "inline(seats)"
        )
        .filter("reach > 0")
        .selectExpr("*", "explode(sequence(0, reach - 1)) AS other")
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .withColumn("earlier", F.expr("filter(all_ids, own -> own < id)"))
        .select(
            "id", "low", "high", "block", "earlier", "node", "clique", "copies", "text"
        )
    )
    # Range partitioning balances rows across tasks; hash partitioning could put several large tiles in one task.
    grouped_tiles = tiles.repartitionByRange("id", "low", "high").groupBy(
        "id", "low", "high"
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(
            tile.sort_by("node").combine_chunks().to_batches()[0], threshold, width
        )

    return grouped_tiles.applyInArrow(compare, "node long, root long, links long")


def _compare_tile(tile: pa.RecordBatch, threshold: float, width: int) -> pa.Table:
    """Return the link count and component root of each linked node in a tile, skipping pairs in the same clique.

    To avoid double counting, a pair counts only in its lowest-id shared group, in the tile of its two blocks.
    """
    shingle_sets = build_shingle_sets(tile["text"], width)
    sizes = np.array(list(map(len, shingle_sets)))
    blocks = tile["block"].to_numpy()
    cliques = tile["clique"].to_numpy()
    intersections = _count_intersections(np.concatenate(shingle_sets), sizes)
    adjacency = intersections / (sizes[:, None] + sizes - intersections) >= threshold
    adjacency &= (
        _count_intersections(
            tile["earlier"].flatten().to_numpy(), arrays.list_lengths(tile["earlier"])
        )
        == 0
    )
    adjacency &= (
        blocks[:, None] + blocks == tile["low"][0].as_py() + tile["high"][0].as_py()
    )
    adjacency &= cliques[:, None] != cliques

    roots = np.arange(len(tile))
    while (
        (min_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)) < roots
    ).any():
        roots = min_roots[min_roots]
    link_counts = adjacency @ tile["copies"].to_numpy()
    return pa.table(
        {"node": tile["node"], "root": tile["node"].take(roots), "links": link_counts}
    ).filter(link_counts > 0)


def _count_intersections(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes from the incidence matrix of elements that occur in multiple sets."""
    sort_indices = np.argsort(elements)
    frequencies = np.diff(arrays.find_run_offsets(elements[sort_indices]))
    rows = arrays.lengths_to_segment_ids(sizes)[
        sort_indices[np.repeat(frequencies > 1, frequencies)]
    ]
    columns = arrays.lengths_to_segment_ids(frequencies[frequencies > 1])
    column_count = (frequencies > 1).sum()
    intersections = np.zeros((len(sizes), len(sizes)))
    for start in range(0, column_count, _COLUMNS_AT_ONCE):
        chunk = slice(*np.searchsorted(columns, [start, start + _COLUMNS_AT_ONCE]))
        incidence = np.zeros(
            (len(sizes), min(_COLUMNS_AT_ONCE, column_count - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersections += incidence @ incidence.T
    return intersections
