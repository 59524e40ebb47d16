"""Exact Jaccard similarity self-join on word shingles, using R-trees over count vectors.

1. Deduplicate identical texts and represent each as a point: a vector of its shingle counts in 128 hash buckets.
2. Block by prefix filtering, with one block per shingle found in multiple prefixes. Similar sets always share a block.
   A single tree over the whole corpus could not be distributed, and its bounding boxes would prune very little.
3. Split blocks into tiles of bounded size. Index each tile's points in an R-tree and query it with the tile's
   probes (:mod:`~lotlake.llm.count_rtree`).
4. Verify the remaining candidate pairs against their full shingle sets.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlake.llm.components import connected_components, contract_edges
from lotlake.llm.count_rtree import RTreeForest, Points
from lotlake.llm.shingles import GROUPS, Similarity, profile_distinct_texts, text_digest
from lotlake.llm.staging import StagedTable, stage, join_document_results
from lotlake.llm.workers import map_batches
from lotlake.operators.dedup import first_per_key
from lotlake.operators.joins import join_on, join_salted
from lotlake.operators.skew import plan_salting, get_shuffle_task_count

_PROBES_PER_TILE = 256
_POINTS_PER_TILE = 64
_POINTS_PER_FOREST = 20_000
_INITIAL_PROBES = 2
_PROBE_GROWTH = 64


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Find all similar pairs of distinct texts, identifying each text by its smallest ``doc_id``.

    A group of ``n`` near-duplicates yields about ``n * n / 2`` pairs; :func:`find_near_duplicate_groups` avoids
    enumerating them.

    Returns:
        ``left_id`` (the smaller id), ``right_id``, the intersection size ``n_shared`` and the union size ``n_union``.
    """
    join = _SimilarityJoin(docs, similarity)
    pairs = join.all_links()
    for side in ("probe", "point"):
        pairs = join_on(
            pairs,
            join.texts.select(
                F.col("node").alias(side), F.col("doc_id").alias(f"{side}_id")
            ),
            side,
        )
    ids = F.array_sort(F.array("probe_id", "point_id"))
    return pairs.select(
        ids[0].alias("left_id"), ids[1].alias("right_id"), "n_shared", "n_union"
    )


def count_similar_documents(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Count the other rows similar to each row, as ``n_links``.

    Also returns ``text_id``, the id of the row's text in :func:`find_similar_pairs`. Exact duplicates are counted
    without generating their pairs.
    """
    join = _SimilarityJoin(docs, similarity)
    edges = join.all_links().selectExpr(
        "stack(2, probe, point, point, probe) AS (node, other)"
    )
    copy_counts = join.texts.select(F.col("node").alias("other"), "n_copies")
    neighbor_counts = (
        join_salted(stage(edges).rows, copy_counts, "other")
        .groupBy("node")
        .agg(F.sum("n_copies").alias("n_near"))
    )
    link_counts = join_on(join.texts, neighbor_counts, "node", "left").selectExpr(
        "digest",
        "doc_id AS text_id",
        "if(size > 0, n_copies - 1 + coalesce(n_near, 0), 0) AS n_links",
    )
    return join_salted(
        docs.select("doc_id", text_digest()), link_counts, "digest"
    ).drop("digest")


def find_near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Assign each row to a near-duplicate group: its connected component in the similarity graph.

    Requires an integer ``doc_id`` and a ``text`` column; other columns are ignored. The similarity threshold is
    inclusive. A row whose text is null or has no words forms a singleton group. Rows with null or duplicate ids
    are grouped by text like any other row.

    Returns:
        ``doc_id``, ``n_shingles``, the group's smallest id as ``component_id``, and its row count as ``group_size``.
    """
    groups = _SimilarityJoin(docs, similarity).groups()
    assignments = join_salted(
        docs.select("doc_id", text_digest()), groups, "digest", ["doc_id"]
    )
    has_words = F.col("size") > 0
    return assignments.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(has_words, F.col("first.doc_id"))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
        F.when(has_words, F.col("group_size")).otherwise(1).alias("group_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`.

    All columns are preserved. Null ids sort last, and ties on id are broken deterministically.
    """
    groups = (
        _SimilarityJoin(docs, similarity).groups().filter("size > 0 AND group_size > 1")
    )
    key_cols = [F.col("doc_id").cast("bigint").alias("doc_id"), text_digest()]
    members = join_salted(docs.select(key_cols), groups, "digest", ["doc_id"])
    is_canonical = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (
        F.col("digest") == F.col("first.digest")
    )
    key_counts = members.groupBy(
        F.struct("doc_id", "digest").alias("key"), is_canonical.alias("stays")
    ).count()
    duplicates = stage(
        key_counts.filter("NOT stays OR count > 1"),
        F.lit(64),
        has_ties=F.bool_or("stays"),
    )

    def deduplicate(df: DataFrame, duplicate_info: Column) -> DataFrame:
        unique_rows = df.filter(duplicate_info.isNull())
        if not duplicates.measures["has_ties"]:
            return unique_rows
        return unique_rows.union(
            first_per_key(df.filter(duplicate_info["stays"]), ["doc_id", "text"])
        )

    return join_document_results(docs, duplicates, deduplicate, F.struct(*key_cols))


class _SimilarityJoin:
    """Runs the similarity join steps over the staged text profiles and blocks of one corpus."""

    def __init__(self, docs: DataFrame, similarity: Similarity):
        self.docs, self.similarity = docs, similarity
        self.texts = profile_distinct_texts(docs, similarity)
        self.members = _build_block_members(self.texts)
        self.hot_blocks = plan_salting(self.members, F.col("block"))

    def groups(self) -> DataFrame:
        """Return each ``digest`` with its shingle set ``size`` and its group's ``first`` text and ``group_size``."""
        texts = self.texts.select("node", "digest", "doc_id", "n_copies", "size")
        labelled = stage(_with_component(texts, self._components())).rows
        canonical = F.min(
            F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "digest")
        )
        groups = labelled.groupBy("component").agg(
            canonical.alias("first"), F.sum("n_copies").alias("group_size")
        )
        return join_salted(labelled, groups, "component", ["node"]).select(
            "digest", "size", "first", "group_size"
        )

    def all_links(self) -> DataFrame:
        """Return all verified pairs, using every block member as a probe."""
        sizes = self.members.groupBy("block").agg(
            F.count("*").alias("n_points"), F.count("*").alias("n_probes")
        )
        members = join_salted(
            _with_component(self.members, None),
            sizes,
            "block",
            ["node"],
            salting=self.hot_blocks,
        )
        search = _stage_search(
            members.withColumns({"is_probe": F.lit(True), "is_outsider": F.lit(True)})
        )
        return self.verify(self.candidates(search))

    def candidates(self, search: StagedTable) -> StagedTable:
        """Return the distinct (``probe``, ``point``) candidate pairs left after R-tree pruning.

        A block's tiles form a grid. Each probe is replicated across one grid row, and each point across one column.
        """

        def build_tile_entry(row: Column, column: Column, is_query: bool) -> Column:
            return F.struct(
                F.xxhash64("block", row, column).alias("tile"),
                F.lit(is_query).alias("asks"),
            )

        def index_range(count_col: str) -> Column:
            return F.sequence(F.lit(0).cast("bigint"), F.col(count_col) - 1)

        def search_tiles(tiles: pa.Table) -> pa.Table:
            return _search_tiles(similarity, tiles)

        similarity = self.similarity
        probe_row, point_column = (
            F.pmod(F.xxhash64("node"), F.col(count_col))
            for count_col in ("grid_rows", "grid_columns")
        )
        point_tiles = F.transform(
            index_range("grid_rows"),
            lambda row: build_tile_entry(row, point_column, False),
        )
        probe_tiles = F.transform(
            index_range("grid_columns"),
            lambda column: build_tile_entry(probe_row, column, True),
        )
        tile_entries = F.when(
            F.col("is_probe"), F.concat(point_tiles, probe_tiles)
        ).otherwise(point_tiles)
        points = join_on(search.rows, self.texts.select("node", "vector"), "node")
        tiled = points.select(
            "node",
            "component",
            "is_probe",
            "most_shared",
            "vector",
            F.inline(tile_entries),
        )

        n_entries = search.measures["n_placed"] or 0
        n_forests = max(
            math.ceil(n_entries / _POINTS_PER_FOREST),
            4 * get_shuffle_task_count(tiled.sparkSession),
        )
        forests = tiled.withColumn("forest", F.pmod("tile", F.lit(n_forests))).groupBy(
            "forest"
        )
        return stage(
            forests.applyInArrow(search_tiles, "probe bigint, point bigint").distinct()
        )

    def verify(self, candidates: StagedTable) -> DataFrame:
        """Return the candidate pairs that meet the similarity threshold, with ``n_shared`` and ``n_union``.

        Only texts that appear in a candidate pair are shuffled.
        """
        nodes = candidates.rows.select(
            F.explode(F.array("probe", "point")).alias("node")
        ).distinct()
        candidate_keys = stage(
            self.texts.select("node", "digest").join(nodes, "node"), F.lit(32)
        )
        candidate_docs = join_on(
            self.docs.select(text_digest(), "text"),
            candidate_keys.as_join_side(),
            "digest",
        )
        texts = stage(
            candidate_docs.groupBy("node").agg(F.any_value("text").alias("text"))
        ).rows
        pairs = join_on(candidates.rows, texts.toDF("point", "point_text"), "point")
        probe_salting = plan_salting(candidates.rows, F.col("probe"))
        pairs = join_salted(
            pairs,
            texts.toDF("probe", "probe_text"),
            "probe",
            ["point"],
            salting=probe_salting,
        )
        schema = "probe bigint, point bigint, n_shared bigint, n_union bigint"
        return map_batches(pairs, partial(_verify_pairs, self.similarity), schema)

    def _components(self) -> DataFrame | None:
        """Return the connected components of the similarity graph, or None if it has no edges.

        Texts that are already connected need no comparison, so each block starts with a few probes and uses more
        on each pass, until all its members have either been a probe or belong to one component. A cluster of
        near-duplicates then costs a few comparisons per member, and no edge between two components is missed.
        """
        members = self.members
        edges = None
        n_probes = _INITIAL_PROBES
        while True:
            # Texts with the same minimum neighbor are connected, so a pass does not need the full components.
            labels = (
                None
                if edges is None
                else edges.groupBy("node").agg(F.min("lower").alias("component"))
            )
            search = self._choose_probes(_with_component(members, labels), n_probes)
            if search.n_rows and (candidates := self.candidates(search)).n_rows:
                new_edges = stage(self.verify(candidates).select("probe", "point"))
                if new_edges.n_rows:
                    edges = contract_edges(
                        new_edges.rows if edges is None else new_edges.rows.union(edges)
                    )
            if not search.measures["has_more"]:
                return None if edges is None else connected_components(edges)
            members = search.rows.filter("NOT is_probe").select(members.columns)
            n_probes = n_probes * _PROBE_GROWTH

    def _choose_probes(self, members: DataFrame, n_probes: int) -> StagedTable:
        """Select each block's most typical member and about ``n_probes`` members outside its largest component."""
        component_stats = members.groupBy("block", "component").agg(
            F.count("*").alias("n"),
            F.max(F.struct("typicality", "node")).alias("leader"),
        )
        blocks = component_stats.groupBy("block").agg(
            F.sum("n").alias("n_points"),
            (F.sum("n") - F.max("n")).alias("n_outsiders"),
            F.max_by("component", F.struct("n", "leader")).alias("largest"),
            F.max("leader")["node"].alias("leader"),
        )
        unresolved = join_salted(
            members,
            blocks.filter("n_outsiders > 0"),
            "block",
            ["node"],
            salting=self.hot_blocks,
        )
        outside_largest = F.col("component") != F.col("largest")
        # Sample by a hash that depends only on the text, so that all blocks of a cluster select the same probes.
        sample_value = F.pmod(F.xxhash64("node", F.lit("lot")), F.lit(1 << 40)) / (
            1 << 40
        )
        is_probe = (F.col("node") == F.col("leader")) | (
            outside_largest & (sample_value * F.col("n_outsiders") < n_probes)
        )
        probe_cols = {
            "is_outsider": outside_largest,
            "is_probe": is_probe,
            "n_probes": F.least("n_outsiders", F.lit(n_probes)),
        }
        return _stage_search(unresolved.withColumns(probe_cols))


def _build_block_members(texts: DataFrame) -> DataFrame:
    """Return the members of every non-singleton ``block``, each with an upper bound on its shingle overlap there.

    A pair only has to be found in the block of its rarest common shingle, and shares none of the rarer ones.
    Blocks with identical members are therefore deduplicated, keeping the one for the rarest shingle.
    """
    entries = texts.select(
        "node", "size", "typicality", F.posexplode("prefix").alias("place", "block")
    )
    entries = entries.select(
        "block",
        "node",
        "typicality",
        (F.col("size") - F.col("place")).alias("most_shared"),
    )
    blocks = entries.groupBy("block").agg(
        F.count("*").alias("n_members"),
        F.min("node").alias("first_member"),
        F.bit_xor(F.xxhash64("node")).alias("members_hash"),
        F.sum("most_shared").alias("rarity"),
    )
    by_membership = blocks.filter("n_members > 1").groupBy(
        "n_members", "first_member", "members_hash"
    )
    distinct_blocks = stage(
        by_membership.agg(F.max_by("block", "rarity").alias("block")).select("block")
    )
    return stage(
        join_on(entries, distinct_blocks.as_join_side(), "block", "left_semi")
    ).rows


def _with_component(nodes: DataFrame, components: DataFrame | None) -> DataFrame:
    if components is None:
        return nodes.withColumn("component", F.col("node"))
    return join_on(nodes, components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _stage_search(members: DataFrame) -> StagedTable:
    grid = {
        "grid_rows": F.ceil(F.col("n_probes") / _PROBES_PER_TILE),
        "grid_columns": F.ceil(F.col("n_points") / _POINTS_PER_TILE),
    }
    return stage(
        members.withColumns(grid),
        n_placed=F.expr("sum(grid_rows + if(is_probe, grid_columns, 0))"),
        has_more=F.expr("bool_or(is_outsider AND NOT is_probe)"),
    )


def _search_tiles(similarity: Similarity, tiles: pa.Table) -> pa.Table:
    names = ("tile", "most_shared", "node", "component", "is_probe", "asks")
    tile, max_overlap, node, component, is_probe, is_query = (
        tiles[name].to_numpy() for name in names
    )
    vectors = np.frombuffer(b"".join(tiles["vector"].to_numpy()), np.int32).reshape(
        -1, GROUPS
    )
    points = Points(tile, vectors, max_overlap)
    query_rows = np.flatnonzero(is_query)
    indexed_rows = np.flatnonzero(~is_query)

    nodes, node_indices = np.unique(node, return_inverse=True)
    encoded_pairs = [np.empty(0, np.int64)]
    for probes, matches in RTreeForest(points.pick(indexed_rows)).search(
        points.pick(query_rows), similarity
    ):
        probes = query_rows[probes]
        matches = indexed_rows[matches]
        # A pair of probes matches in both directions, so emit it only once.
        is_new_pair = (component[probes] != component[matches]) & (
            ~is_probe[matches] | (node[probes] < node[matches])
        )
        encoded_pairs.append(
            np.unique(
                node_indices[probes[is_new_pair]] * len(nodes)
                + node_indices[matches[is_new_pair]]
            )
        )
    probes, matches = np.divmod(np.unique(np.concatenate(encoded_pairs)), len(nodes))
    return pa.table({"probe": nodes[probes], "point": nodes[matches]})


def _verify_pairs(
    similarity: Similarity, pairs: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    texts = pa.concat_arrays(
        [pairs["probe_text"], pairs["point_text"]]
    ).dictionary_encode()
    sets = list(similarity.shingle_sets(texts.dictionary))
    pair_indices = texts.indices.to_numpy().reshape(2, -1)
    n_shared = np.array(
        [
            len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            for a, b in pair_indices.T.tolist()
        ]
    )
    n_union = np.array(list(map(len, sets)))[pair_indices].sum(axis=0) - n_shared
    overlaps = pairs.select(["probe", "point"]).append_column(
        "n_shared", pa.array(n_shared)
    )
    yield overlaps.append_column("n_union", pa.array(n_union)).filter(
        similarity.is_reached(n_shared, n_union)
    )
