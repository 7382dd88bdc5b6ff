"""An exact Jaccard self-join of shingle sets by set-relation skipping (Wang et al., 2017).

Identical sets are deduplicated. Each distinct set is indexed by its prefix (its rarest shingles).

*Index-level skipping.* A posting list is grouped into buckets by set size, ordered by the position
of the shingle in the set. The minimum position in each bucket is enough to bound where a match can
still occur, so whole buckets and all later positions are pruned. The remaining sets form a
candidate block (the ``circle`` column). Posting lists with the same minimum set id share a block.

*Answer-level skipping.* Within a block, similar sets are probed consecutively, and each set's
overlap counts are updated from the previous set's using only the shingles in which they differ.

Pairs are never materialized as rows. A large block is split into tiles of bounded size, and a tile
returns one row per matched set: its link count and a set in the same component. Sets near the
centre of a large block form a clique whose results are derived from that centre, so tiles do not
pair them with each other.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from rillwork.frames import aggregate, with_pushdown_barrier, union_by_name
from rillwork.llm.batches import (
    BroadcastModel,
    annotate_texts,
    compress_texts,
    spread,
    values,
)
from rillwork.llm.cliques import find_cliques
from rillwork.llm.components import connected_components
from rillwork.llm.corpus import filter_by_row_key, row_key, select_texts
from rillwork.llm.scratch import materialize
from rillwork.llm.shingles import (
    ShingleFrequencyOrder,
    JaccardThreshold,
    build_shingle_sets,
    unpack_shingle_sets,
)
from rillwork.plans.salting import lookup_join
from rillwork.session import release

# Target number of shingles per tile side. Each set also counts a fixed overhead towards it.
TILE_SHINGLES = 1 << 19
_SET_OVERHEAD = 512


def jaccard_join(
    documents: DataFrame,
    similarity: JaccardThreshold = JaccardThreshold(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id, n_links, is_first and row_key for each input row.

    component_id is the smallest doc_id in the connected component, and is_first flags that row.
    n_links is the number of other rows that match, including exact duplicates and repeated rows.
    Null texts and texts without words match nothing. A null doc_id is matched like any other, but
    becomes the component_id only if the component has no non-null id.
    """
    texts = select_texts(documents, row_key())
    summaries = _summarize_shingle_sets(texts, similarity)
    rows = materialize(summaries.drop("prefix"))
    first_row = F.min(struct(isnull("doc_id").alias("nameless"), "row_key", "row_no"))
    sets = materialize(
        rows.where("size > 0")
        .groupBy("digest", "size")
        .agg(first_row.alias("first"), count("*").alias("copies"))
        .withColumn("set_id", col("first.row_no"))
    )
    entries = _find_shared_postings(summaries, sets)
    release(summaries)
    blocks = _build_candidate_blocks(entries, similarity)
    release(entries)
    candidates = _select_candidates(blocks, sets, texts, tile_shingles)
    cliques = find_cliques(candidates.where("parts > 1"), similarity)
    tile_edges = _compare_candidates(
        _seats(blocks, cliques, tile_shingles), candidates, similarity
    )
    release(candidates)
    edges = union_by_name(tile_edges, cliques.withColumnRenamed("clique", "connected"))

    non_empty_rows = lookup_join(
        rows.where("size > 0"), _resolve_components(sets, edges), ["digest"], "inner"
    )
    empty_rows = rows.where("size = 0").withColumns(
        {"head": col("row_key"), "n_links": lit(0)}
    )
    return union_by_name(non_empty_rows, empty_rows).select(
        "doc_id",
        col("size").alias("n_shingles"),
        col("head.doc_id").alias("component_id"),
        "n_links",
        (col("head") == col("row_key")).alias("is_first"),
        "row_key",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: JaccardThreshold = JaccardThreshold()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, with all columns."""
    return filter_by_row_key(
        documents, jaccard_join(documents, similarity).where("is_first"), once=True
    )


class InvertedIndex:
    """An in-memory inverted index over sets of integers."""

    def __init__(self, sets: Sequence[np.ndarray]):
        items = np.concatenate(sets)
        order = np.argsort(items)
        self._items, self._count = items[order], len(sets)
        self._holders = np.repeat(
            np.arange(len(sets)), [len(item_set) for item_set in sets]
        )[order]

    def overlaps(self, items: np.ndarray) -> np.ndarray:
        """Return the size of each indexed set's intersection with ``items``."""
        starts = np.searchsorted(self._items, items)
        postings = spread(starts, np.searchsorted(self._items, items, "right") - starts)
        return np.bincount(self._holders[postings], minlength=self._count)

    def overlaps_in_turn(self, probes: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield each probe's overlap counts, updating the previous result when that is cheaper."""
        previous, overlaps = self._items[:0], None
        for probe in probes:
            added = np.setdiff1d(probe, previous, assume_unique=True)
            n_common = len(probe) - len(added)
            if len(added) + len(previous) - n_common < len(probe):
                removed = np.setdiff1d(previous, probe, assume_unique=True)
                overlaps = overlaps + self.overlaps(added) - self.overlaps(removed)
            else:
                overlaps = self.overlaps(probe)
            previous = probe
            yield overlaps


def _summarize_shingle_sets(
    texts: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Assign each row a unique number and compute its shingle set's digest, size and prefix."""
    frequency_order = BroadcastModel(
        texts.sparkSession, ShingleFrequencyOrder(texts, similarity.width)
    )

    def summarize_batch(batch: pa.Array) -> Sequence:
        sets = build_shingle_sets(batch, similarity.width)
        prefixes = [
            frequency_order.value.rarest(
                shingles, similarity.prefix_size(len(shingles))
            )
            for shingles in sets
        ]
        digests = [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
        return (
            digests,
            [len(shingles) for shingles in sets],
            [prefix.view(np.int64) for prefix in prefixes],
        )

    summaries = annotate_texts(
        texts, summarize_batch, "digest binary, size long, prefix array<long>"
    )
    return materialize(summaries.withColumn("row_no", monotonically_increasing_id()))


def _find_shared_postings(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Return postings (shingle, size, position, set_id) for prefix shingles in multiple rows."""
    posting = posexplode("prefix").alias("position", "shingle")
    postings = rows.select(col("row_no").alias("set_id"), "size", posting)
    # Materialize first: AQE can split a skewed key in a join of two tables, but not of an aggregate.
    shared_shingles = materialize(
        postings.groupBy("shingle").count().where("count > 1").drop("count")
    )
    entries = postings.join(shared_shingles, "shingle", "left_semi")
    return materialize(entries.join(sets, "set_id", "left_semi"))


def _build_candidate_blocks(
    entries: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Return (circle, set_id, size) rows such that any two matching sets share a block."""

    def can_match(position: Column, size: Column, other_size: Column) -> Column:
        return similarity.reached(size - position, size, other_size)

    def with_min_partner_size(bucket: Column) -> Column:
        """Add the smallest eligible set size in the posting list, the loosest position bound."""

        def is_eligible(other: Column) -> Column:
            has_other_set = (other["size"] != bucket["size"]) | (other["sets"] > 1)
            return has_other_set & can_match(
                other["head"], other["size"], bucket["size"]
            )

        return bucket.withField(
            "partner", array_min(F.filter("blocks", is_eligible)["size"])
        )

    bucket_aggs = {"head": F.min("position"), "sets": count("*"), "id": F.min("set_id")}
    viable_buckets = F.filter(
        transform("blocks", with_min_partner_size),
        lambda b: can_match(b["head"], b["size"], b["partner"]),
    )
    buckets = (
        aggregate(entries, ["shingle", "size"], bucket_aggs)
        .groupBy("shingle")
        .agg(collect_list(struct("size", "head", "sets", "id")).alias("blocks"))
        .withColumn("open", with_pushdown_barrier(viable_buckets))
        .select("shingle", array_min("open.id").alias("circle"), inline("open"))
    )
    return materialize(
        lookup_join(entries, buckets, ["shingle", "size"], "inner")
        .where(can_match(col("position"), col("size"), col("partner")))
        .select("circle", "set_id", "size")
        .distinct()
    )


def _select_candidates(
    circles: DataFrame, sets: DataFrame, texts: DataFrame, tile_shingles: int
) -> DataFrame:
    """Return each candidate set with its compressed text and its largest block (``crowd``)."""
    block_sizes = aggregate(
        circles, ["circle"], {"shingles": F.sum("size"), "sets": count("*")}
    )
    largest = F.max(struct("shingles", "sets", "circle"))
    n_partitions = _parts(largest["shingles"], largest["sets"], tile_shingles)
    members = lookup_join(circles, block_sizes, ["circle"], "inner")
    largest_blocks = aggregate(
        members, ["set_id"], {"crowd": largest["circle"], "parts": n_partitions}
    )
    keyed_sets = largest_blocks.join(
        sets.select("set_id", "first.row_key", "copies"), "set_id"
    )
    compressed_texts = compress_texts(texts.drop("doc_id")).dropDuplicates(["row_key"])
    return materialize(keyed_sets.join(compressed_texts, "row_key").drop("row_key"))


def _parts(shingles: Column, sets: Column, tile_shingles: int) -> Column:
    return least(ceil((shingles + sets * _SET_OVERHEAD) / tile_shingles), sets)


def _seats(circles: DataFrame, cliques: DataFrame, tile_shingles: int) -> DataFrame:
    """Return each set's clique and its partition assignment in each of its blocks.

    An assignment holds the block (``circle``), the partition (``part``) and the number of
    partitions it is compared with (``meets``).

    A block's largest clique is its ``core``. Non-core (``rim``) sets take the first partitions,
    which are compared with all partitions. Core partitions are compared only with non-core ones,
    so a block that has only core sets produces no tiles.
    """
    with_cliques = circles.join(cliques.drop("links"), "set_id", "left")
    members = materialize(
        with_cliques.withColumn("clique", coalesce("clique", "set_id"))
    )
    size_aggs = {"shingles": F.sum("size"), "sets": count("*")}
    core = F.max(when(col("sets") > 1, struct(*size_aggs, "clique")))
    core_sizes = [zeroifnull(core[name]) for name in size_aggs]
    rim_sizes = [
        F.sum(name) - core_size for name, core_size in zip(size_aggs, core_sizes)
    ]
    layout_aggs = {
        "core": core["clique"],
        "core_parts": _parts(*core_sizes, tile_shingles),
        "rim_parts": _parts(*rim_sizes, tile_shingles),
    }
    layouts = aggregate(
        aggregate(members, ["circle", "clique"], size_aggs), ["circle"], layout_aggs
    )

    in_core = col("clique") == col("core")
    rim_parts = col("rim_parts")
    partition = when(in_core, rim_parts + pmod(xxhash64("set_id"), "core_parts"))
    assignment = struct(
        "circle",
        partition.otherwise(pmod(xxhash64("set_id"), rim_parts)).alias("part"),
        when(in_core, rim_parts)
        .otherwise(rim_parts + col("core_parts"))
        .alias("meets"),
    )
    with_layouts = lookup_join(
        members, layouts.where(rim_parts > 0), ["circle"], "inner"
    )
    return aggregate(
        with_layouts, ["set_id", "clique"], {"seats": collect_list(assignment)}
    )


def _compare_candidates(
    seats: DataFrame, candidates: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Replicate each set's text to its tiles (partition pairs in a block) and find their edges."""
    members = (
        seats.join(candidates.select("set_id", "copies", "packed_text"), "set_id")
        .select("*", col("seats.circle").alias("circles"), inline("seats"))
        .withColumn("other", explode(sequence(lit(0), col("meets") - 1)))
        .withColumns({"low": least("part", "other"), "high": greatest("part", "other")})
        .drop("seats", "meets", "other")
    )
    tiles = members.groupBy("circle", "low", "high")
    schema = "set_id long, connected long, links long"
    return materialize(
        tiles.applyInArrow(lambda tile: _find_tile_edges(tile, similarity), schema)
    )


def _resolve_components(sets: DataFrame, edges: DataFrame) -> DataFrame:
    """Map each set digest to its component's first row key and the link count of each copy."""
    roots = connected_components(edges, "set_id", "connected").withColumnRenamed(
        "node", "set_id"
    )
    link_counts = aggregate(edges, ["set_id"], {"links": F.sum("links")})
    set_components = materialize(
        sets.join(roots, "set_id", "left")
        .join(link_counts, "set_id", "left")
        .withColumn("n_links", coalesce("links", lit(0)) + col("copies") - 1)
        .select("digest", "first", "n_links", coalesce("root", "set_id").alias("root"))
    )
    representatives = aggregate(
        set_components, ["root"], {"head": F.min("first")["row_key"]}
    )
    return lookup_join(set_components, representatives, ["root"], "inner").select(
        "digest", "head", "n_links"
    )


def _find_tile_edges(tile: pa.Table, similarity: JaccardThreshold) -> pa.Table:
    """Find matches between a tile's two partitions, excluding pairs in the same clique.

    A pair is counted only in the first block that contains both sets.
    """
    block_id, low, high = (tile[name][0].as_py() for name in ("circle", "low", "high"))
    set_ids, copies, partitions, cliques = (
        values(tile[c]) for c in ("set_id", "copies", "part", "clique")
    )
    probes, indexed = np.flatnonzero(partitions == low), np.flatnonzero(
        partitions == high
    )
    roots = set_ids.copy()
    link_counts = np.zeros_like(set_ids)
    if len(probes) and len(indexed):
        sets = unpack_shingle_sets(tile["packed_text"], similarity.width)
        sizes = np.array([len(shingles) for shingles in sets])
        earlier_blocks = [
            block_ids[block_ids < block_id] for block_ids in values(tile["circles"])
        ]
        earlier_block_index = InvertedIndex(
            [earlier_blocks[member] for member in indexed]
        )
        # Sort so similar sets are adjacent: those with the same leading shingles likely share most.
        probes = sorted(probes, key=lambda member: sets[member].tobytes())
        shingle_index = InvertedIndex([sets[member] for member in indexed])
        for probe, overlaps in zip(
            probes, shingle_index.overlaps_in_turn(sets[p] for p in probes)
        ):
            is_match = similarity.reached(overlaps, sizes[probe], sizes[indexed])
            is_match &= ((indexed > probe) | (low != high)) & (
                cliques[indexed] != cliques[probe]
            )
            matches = indexed[
                is_match & (earlier_block_index.overlaps(earlier_blocks[probe]) == 0)
            ]
            link_counts[probe] += copies[matches].sum()
            link_counts[matches] += copies[probe]
            if (roots[matches] != roots[probe]).any():
                roots_to_merge = np.append(roots[matches], roots[probe])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table(
        {"set_id": set_ids, "connected": roots, "links": link_counts}
    ).filter(link_counts > 0)
