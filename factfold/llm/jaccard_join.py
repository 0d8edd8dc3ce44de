"""Near-duplicate detection using an exact Jaccard similarity join on parity sketches.

1. Documents with identical shingle sets are collapsed into one node.
2. Each node's sketch is split into blocks, per size band. Similar nodes must match on one of their
   rarest blocks (prefix filtering); most nodes have too many unique blocks and are pruned here.
3. Nodes that share a block go to the same bucket (the ``home`` column). Related blocks share a
   bucket, so a node is shuffled a few times instead of once per block. Buckets are verified in
   tiles of bounded size, first by Hamming distance and then on the shingle sets. Only edges that
   merge separate components are emitted.
4. If many nodes in a bucket remain unconnected, such as pages generated from one template, counting
   their unique shingles prunes most tile pairs without comparing them.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from factfold.functions.aggregates import total
from factfold.llm.execution import (
    Batches,
    Columns,
    Store,
    batch_to_columns,
    map_groups,
    map_texts,
    stored_steps,
)
from factfold.llm.parity_sketch import (
    compute_block_keys,
    build_shingle_sets,
    find_spanning_edges,
)
from factfold.llm.ragged import binary_array, get_bytes_and_offsets, list_array
from factfold.llm.rows import ROW_KEY_SCHEMA, select_keyed_texts
from factfold.llm.shared_keys import Entries, find_shared_keys
from factfold.operators.graph import connected_components
from factfold.operators.joins import broadcast_enrich
from factfold.operators.skew import HotKeys, salted_join
from factfold.runtime.workspace import materialize

# Fixed weight added to each node's shingle count, which bounds the number of nodes per tile.
_NODE_OVERHEAD = 1_000
# The first pass divides the tile weight by this factor to spread large buckets across more tasks.
_PREFILTER_DIVISOR = 8
# Node roles in a large bucket. Only _OPEN nodes can form a new edge with a node of the same role.
_OPEN, _LARGER_ONLY, _MAIN = range(3)
# A set is shuffled once per partition it is paired with. Screening costs about this many copies.
_MAX_UNSCREENED_PARTS = 4
_SKETCH_SCHEMA = (
    f"{ROW_KEY_SCHEMA}, n_shingles bigint, node string, "
    "sketches array<struct<owner: bigint, spare: int>>"
)


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    tile_shingles: int = 1_000_000,
) -> DataFrame:
    """Group near-duplicate documents into connected components by Jaccard similarity.

    A document's shingle set holds its distinct n-grams of ``shingle_words`` words, or its whole
    word sequence if that is shorter. Words are split on ASCII whitespace, and A-Z is lowercased.
    Two documents are connected if their Jaccard similarity is at least ``min_percent`` percent;
    there are no false negatives. Shingles are compared by 64-bit hash.

    Each output row has ``n_shingles`` and ``component_id``, the smallest id in its component. One
    id and text per component is flagged as ``kept``. A text without words matches nothing. Each
    task compares sets totalling about twice ``tile_shingles`` shingles at a time.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be positive and min_percent between 1 and 100"
        )
    texts = select_keyed_texts(documents)
    sketcher = _Sketcher(shingle_words, min_percent)
    with stored_steps(documents.sparkSession) as store:
        rows = store(map_texts(texts, sketcher.describe, _SKETCH_SCHEMA))
        candidates = store(
            _select_rarest_blocks(
                store(_find_shared_blocks(texts, rows, sketcher)), store
            )
        )
        candidate_texts = broadcast_enrich(
            texts, candidates.select("row_hash"), "row_hash", "left_semi"
        )
        shingle_sets = map_texts(
            candidate_texts, sketcher.sets, "node string, shingles binary"
        )
        payloads = candidates.select("owner", "node", "keys").join(
            shingle_sets.dropDuplicates(["node"]), "node"
        )
        verifier = _BucketVerifier(
            store(_visits(candidates)), store(payloads), sketcher, store
        )
        return materialize(
            _assign_group_ids(rows, verifier.components(tile_shingles), store)
        )


@dataclass(frozen=True)
class _Sketcher:
    """Executor-side functions that sketch batches of text and verify tiles."""

    width: int
    percent: int

    def describe(self, batch: pa.RecordBatch) -> Columns:
        shingle_sets = build_shingle_sets(batch["text"], self.width)
        blocks = compute_block_keys(shingle_sets, self.percent)
        sketches = pa.StructArray.from_arrays(
            [blocks.owners, blocks.spare], ["owner", "spare"]
        )
        return batch_to_columns(batch) | {
            "n_shingles": shingle_sets.sizes,
            "node": [fingerprint.hex() for fingerprint in shingle_sets.fingerprints()],
            "sketches": list_array(
                sketches, np.bincount(blocks.rows, minlength=len(batch))
            ),
        }

    def entries(self, batch: pa.RecordBatch) -> Entries:
        blocks = compute_block_keys(
            build_shingle_sets(batch["text"], self.width), self.percent
        )
        return blocks.keys, np.repeat(blocks.owners, blocks.counts)

    def sets(self, batch: pa.RecordBatch) -> Columns:
        shingle_sets = build_shingle_sets(batch["text"], self.width)
        return {
            "node": [fingerprint.hex() for fingerprint in shingle_sets.fingerprints()],
            "shingles": binary_array(shingle_sets.hashes, shingle_sets.sizes),
        }

    def link(self, batches: Batches) -> Iterator[Columns]:
        tile = pa.concat_batches(list(batches))
        shingle_sets = [
            np.frombuffer(shingles, np.uint64)
            for shingles in tile["shingles"].to_pylist()
        ]
        keys = [row_keys.values.to_numpy().tolist() for row_keys in tile["keys"]]
        if edges := list(
            find_spanning_edges(
                shingle_sets, keys, tile["label"].to_pylist(), self.percent
            )
        ):
            yield dict(zip(("node", "other"), zip(*edges)))


def _find_shared_blocks(
    texts: DataFrame, rows: DataFrame, sketcher: _Sketcher
) -> DataFrame:
    """Return sketches that share enough blocks to be candidates, with those blocks' ``keys``."""
    sketches = (
        rows.select("node", "n_shingles", "row_hash", inline("sketches"))
        .groupBy("owner", "node", "n_shingles", "spare")
        .agg(F.min("row_hash").alias("row_hash"))
    )
    shared_blocks = find_shared_keys(
        texts, sketcher.entries, rows.agg(total("n_shingles")).first()[0]
    )
    return shared_blocks.join(sketches, "owner").filter(size("keys") > col("spare"))


def _select_rarest_blocks(sketches: DataFrame, store: Store) -> DataFrame:
    """Apply the prefix filter by dropping each sketch's ``spare`` most frequent keys.

    A key's leader is the smallest sketch id (``owner``) that contains it. ``leaders`` lists the
    distinct leaders of the remaining keys.
    """
    postings = sketches.select("owner", explode("keys").alias("key"))
    key_counts = store(
        postings.groupBy("key").agg(
            count("*").alias("holders"), F.min("owner").alias("leader")
        )
    )
    hot_keys = HotKeys.from_counts(key_counts, "key", "holders")
    ranked = (
        salted_join(postings, key_counts, ["key"], "inner", hot_keys)
        .repartition("owner")
        .groupBy("owner")
        .agg(
            sort_array(collect_list(struct("holders", "key", "leader"))).alias("blocks")
        )
    )
    rarest_blocks = F.slice("blocks", 1, size("blocks") - col("spare"))
    return (
        ranked.join(sketches.drop("keys"), "owner")
        .withColumn(
            "blocks", F.filter(rarest_blocks, lambda block: block["holders"] > 1)
        )
        .filter(size("blocks") > 0)
        .withColumns(
            {"keys": col("blocks.key"), "leaders": array_distinct("blocks.leader")}
        )
        .drop("blocks", "spare")
    )


def _visits(candidates: DataFrame) -> DataFrame:
    """Assign sketches to buckets. A block's bucket (``home``) is its leader's smallest leader."""
    weight = (col("n_shingles") + _NODE_OVERHEAD).alias("weight")
    sketch_leaders = candidates.select(
        "owner", "node", weight, explode("leaders").alias("leader")
    )
    leader_buckets = candidates.select(
        col("owner").alias("leader"), array_min("leaders").alias("home")
    )
    return (
        salted_join(sketch_leaders, leader_buckets, ["leader"], "left")
        .select(coalesce("home", "leader").alias("home"), "owner", "node", "weight")
        .distinct()
    )


class _BucketVerifier:
    """Verifies the candidate pairs within each bucket, in tiles of bounded weight."""

    def __init__(
        self,
        assignments: DataFrame,
        payloads: DataFrame,
        sketcher: _Sketcher,
        store: Store,
    ):
        self._visits = assignments
        self._payloads = payloads
        self._sketcher, self._store = sketcher, store
        size_aggs = F.sum("weight").alias("load"), count("*").alias("visitors")
        self._loads = store(assignments.groupBy("home").agg(*size_aggs))
        self._hot = HotKeys.from_counts(self._loads, "home", "visitors")

    def components(self, tile_weight: int) -> DataFrame:
        """Return the connected component ``label`` of each ``node`` that has an edge."""
        first_pass_weight = tile_weight / _PREFILTER_DIVISOR
        labels = connected_components(self._first_look(first_pass_weight))
        split_buckets = self._loads.filter(col("load") > first_pass_weight).select(
            "home"
        )
        if split_buckets.isEmpty():
            return labels
        edges = self._second_look(split_buckets, labels, tile_weight)
        if edges.isEmpty():
            return labels
        return connected_components(edges.union(labels))

    def _first_look(self, tile_weight: float) -> DataFrame:
        """Find all edges in single-tile buckets, and enough to connect most of each larger bucket.

        A large bucket is randomly partitioned twice. Each tile of one partitioning overlaps many
        tiles of the other, so a large cluster of near duplicates is connected at linear cost.
        """
        num_partitions = ceil(col("load") / tile_weight)
        tile_ids = array(
            _hash_partition_id(num_partitions, seed=0),
            num_partitions + _hash_partition_id(num_partitions, seed=1),
        )
        assignments = self._with_homes(self._visits, self._loads).withColumn(
            "label", col("node")
        )
        return self._link(
            assignments, when(num_partitions > 1, tile_ids).otherwise(array(lit(0)))
        )

    def _second_look(
        self, split_buckets: DataFrame, labels: DataFrame, tile_weight: int
    ) -> DataFrame:
        """Find the remaining edges, which have an endpoint outside their bucket's main component.

        Every pair of partitions in a bucket is compared, unless both belong to the main component
        or both are ``larger_only``.
        """
        assignments = self._store(
            self._with_homes(self._visits, split_buckets)
            .join(labels, "node", "left")
            .withColumns(
                {"label": coalesce("label", "node"), "larger_only": lit(False)}
            )
        )
        partition_counts = self._store(
            _count_partitions_by_role(assignments, tile_weight)
        )
        oversized_buckets = partition_counts.filter(
            col("parts")[_OPEN] > _MAX_UNSCREENED_PARTS
        ).select("home")
        if not oversized_buckets.isEmpty():
            unscreened = salted_join(
                assignments, oversized_buckets, ["home"], "left_anti", self._hot
            )
            screened = self._screened(self._with_homes(assignments, oversized_buckets))
            assignments = self._store(unscreened.unionByName(screened))
            partition_counts = self._store(
                _count_partitions_by_role(assignments, tile_weight)
            )
        return self._link(
            self._with_homes(assignments, partition_counts), _assign_tiles()
        )

    def _screened(self, assignments: DataFrame) -> DataFrame:
        """Prune the assignments of nodes that have too many unique shingles to match.

        Unique shingles cannot be in any intersection, which bounds the size of a matching set. A
        set with many of them can only be the larger side of a pair and is flagged ``larger_only``.
        This covers all pages from one template that differ too much to match, so they need not be
        compared with each other.
        """
        set_size = col("weight") - _NODE_OVERHEAD
        min_percent = self._sketcher.percent
        num_shared = coalesce("n_common", lit(0))
        max_match_size = (
            floor(num_shared * (100 + min_percent) / min_percent) - set_size
        )
        with_bounds = self._store(
            assignments.join(
                self._common_shingles(assignments),
                xxhash64("node") == col("set"),
                "left",
            )
            .withColumn("largest_partner", max_match_size)
            .withColumn("larger_only", col("largest_partner") < set_size)
        )
        min_sizes = (
            with_bounds.filter(~col("larger_only")).groupBy("home").agg(F.min(set_size))
        )
        return (
            self._with_homes(with_bounds, min_sizes.toDF("home", "smallest"))
            .filter(col("largest_partner") >= col("smallest"))
            .select(*assignments.columns)
        )

    def _common_shingles(self, assignments: DataFrame) -> DataFrame:
        """Count the shingles each ``set`` (a node hash) shares with other sets, as ``n_common``."""
        nodes = assignments.groupBy("node", "weight").agg(F.min("owner").alias("owner"))
        shingle_sets = self._payloads.join(
            nodes, ["owner", "node"], "left_semi"
        ).select(xxhash64("node").alias("row_hash"), col("shingles").alias("text"))
        shared_shingles = find_shared_keys(
            shingle_sets, _shingle_entries, nodes.agg(total("weight")).first()[0]
        )
        return shared_shingles.select("owner", size("keys").cast("bigint")).toDF(
            "set", "n_common"
        )

    def _with_homes(self, assignments: DataFrame, buckets: DataFrame) -> DataFrame:
        return salted_join(assignments, buckets, ["home"], "inner", self._hot)

    def _link(self, assignments: DataFrame, tile_ids: Column) -> DataFrame:
        tile_rows = (
            assignments.join(self._payloads, ["owner", "node"])
            .withColumn("tile", explode(tile_ids))
            .select(xxhash64("home", "tile").alias("tile"), "label", "keys", "shingles")
        )
        edges = map_groups(
            tile_rows, "tile", self._sketcher.link, "node string, other string"
        )
        return self._store(edges)


def _hash_partition_id(num_partitions: Column, seed: int = 0) -> Column:
    return pmod(xxhash64(lit(seed), "node"), num_partitions)


def _shingle_entries(batch: pa.RecordBatch) -> Entries:
    data, offsets = get_bytes_and_offsets(batch["text"])
    shingles = data.view(np.uint64)
    return shingles, np.repeat(
        batch["row_hash"].to_numpy(), np.diff(offsets) // shingles.itemsize
    )


def _count_partitions_by_role(assignments: DataFrame, tile_weight: int) -> DataFrame:
    """Count the partitions per role (``parts``) for each bucket with more than one component.

    ``main`` is the label of the bucket's largest component by weight.
    """
    component_loads = assignments.groupBy("home", "label").agg(
        F.sum("weight").alias("load"),
        F.sum(col("weight") * col("larger_only").cast("int")).alias("larger_load"),
    )
    main_component = F.max(struct("load", "label", "larger_load"))
    larger_only_load = F.sum("larger_load") - main_component["larger_load"]
    role_loads = (
        F.sum("load") - main_component["load"] - larger_only_load,
        larger_only_load,
        main_component["load"],
    )
    partition_counts = array(*(ceil(load / tile_weight) for load in role_loads))
    return (
        component_loads.groupBy("home")
        .agg(
            main_component["label"].alias("main"),
            partition_counts.alias("parts"),
            count("*").alias("groups"),
        )
        .filter(col("groups") > 1)
    )


def _assign_tiles() -> Column:
    """Return a node's tile ids, one for each partition its own partition must be compared with.

    Partitions are numbered consecutively in role order.
    """
    role = when(col("label") == col("main"), _MAIN)
    role = role.when(col("larger_only"), _LARGER_ONLY).otherwise(_OPEN)
    partition_counts = col("parts")
    main_offset = partition_counts[_OPEN] + partition_counts[_LARGER_ONLY]
    role_offset = array(lit(0), partition_counts[_OPEN], main_offset)[role]
    partition_id = role_offset + _hash_partition_id(partition_counts[role])

    def should_compare(other_id: Column) -> Column:
        has_other_role = (other_id < role_offset) | (
            other_id >= role_offset + partition_counts[role]
        )
        return has_other_role | ((role == _OPEN) & (other_id != partition_id))

    return transform(
        F.filter(
            sequence(lit(0), main_offset + partition_counts[_MAIN] - 1), should_compare
        ),
        lambda other_id: shiftleft(least(partition_id, other_id), 32)
        + greatest(partition_id, other_id),
    )


def _assign_group_ids(rows: DataFrame, labels: DataFrame, store: Store) -> DataFrame:
    """Assign each group its smallest ``doc_id``. A row without shingles forms its own group."""
    singleton_label = concat_ws(":", "doc_id", "row_hash")
    label = when(col("n_shingles") > 0, coalesce("label", "node")).otherwise(
        singleton_label
    )
    sort_key = struct(isnull("doc_id").alias("unnumbered"), "doc_id", "row_hash")
    labelled = store(
        salted_join(rows.drop("sketches"), labels, ["node"], "left").select(
            label.alias("label"), sort_key.alias("name"), "n_shingles"
        )
    )
    groups = labelled.groupBy("label").agg(
        F.min("name").alias("first"), count("*").alias("size")
    )
    groups = store(groups)
    hot_keys = HotKeys.from_counts(groups, "label", "size")
    return salted_join(labelled, groups, ["label"], "inner", hot_keys).select(
        "name.doc_id",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        (col("name") == col("first")).alias("kept"),
        "name.row_hash",
    )
