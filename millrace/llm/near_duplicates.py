"""Near-duplicate detection using an inverted index on MinHash signature coordinates.

1. Deduplicate documents with identical shingle sets.
2. Index each document under every (coordinate, value) of its signature and count the length of
   each posting list.
3. Apply prefix filtering: two documents with enough collisions must share a posting list among the
   rarest few of each, their *prefix*. Joining only on those skips long lists caused by boilerplate.
4. Verify pairs with enough collisions against their full shingle sets, then compute connected
   components over the verified edges.

A posting list too long for one task is first split into overlapping tiles, which connects a large
cluster of near-duplicates in linear time. Members outside the list's largest component are then
compared with all other members, tile by tile, so that no connection is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from millrace.llm.columns import wrap_rows_with_key
from millrace.llm.components import EDGE_SCHEMA, connected_components
from millrace.llm.minhash import CANDIDATE_SCHEMA, SIGNATURE_SCHEMA, MinHash
from millrace.llm.salting import JoinSalter
from millrace.plans.skew import broadcast_if_small, join_lookup, join_skewed
from millrace.plans.workspace import Workspace, keep

# A document occupies one tile slot per this many shingles, rounded up.
_SHINGLES_PER_SLOT = 4_096
_POSTING_LIST_KEYS = ["value", "coordinate"]
_SHINGLE_SET_KEYS = ["digest", "check"]


def group_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_size: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Text is tokenized on ASCII whitespace, and only A to Z are lowercased. A text shorter than one
    shingle counts as a single shingle. Similar documents are grouped into connected components.
    The smallest id in a component is its ``component_id``, and that document is kept. A null or
    blank text has no shingles and forms a singleton component. A row with a null id is also a
    singleton, with a null ``component_id``. Each id must identify one text: rows that share an id
    are treated as duplicates and get the same result.

    Each task compares about ``tile_size`` documents at a time, or fewer if they are long.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    with Workspace(docs.sparkSession, "near-duplicates") as workspace:
        signatures = workspace.save(texts.mapInArrow(minhash.sign, SIGNATURE_SCHEMA))
        shingle_sets = signatures.filter("size > 0 AND doc_id IS NOT NULL").groupBy(
            *_SHINGLE_SET_KEYS, "size"
        )
        shingle_sets = shingle_sets.agg(
            F.min("doc_id").alias("doc_id"), first("signature").alias("signature")
        )
        shingle_sets = workspace.save(shingle_sets)
        components = _find_duplicate_components(
            workspace, texts, shingle_sets, minhash, tile_size
        )

        roots = shingle_sets.join(components.toDF("doc_id", "parent"), "doc_id", "left")
        roots = roots.select(
            *_SHINGLE_SET_KEYS, coalesce("parent", "doc_id").alias("root")
        )
        docs_with_roots = join_skewed(
            signatures.drop("signature"), roots, _SHINGLE_SET_KEYS, "left"
        )
        doc_id = col("doc_id")
        component_id = when(doc_id.isNotNull(), coalesce("root", doc_id))
        result = docs_with_roots.select(
            doc_id,
            col("size").alias("n_shingles"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(doc_id).alias("kept"),
        )
        return keep(result, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_size: int = 512
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row per component from :func:`group_near_duplicates`."""
    groups = group_near_duplicates(docs, minhash, tile_size).filter(
        "doc_id IS NOT NULL"
    )
    duplicate_ids = (
        groups.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    duplicate_ids = broadcast_if_small(duplicate_ids.select("doc_id", "kept"))
    rows = wrap_rows_with_key(docs, col("doc_id"))
    deduplicated = rows.join(
        duplicate_ids.filter("kept"), "doc_id", "semi"
    ).dropDuplicates(["doc_id"])
    return (
        rows.join(duplicate_ids, "doc_id", "anti").union(deduplicated).select("row.*")
    )


def _find_duplicate_components(
    workspace: Workspace,
    texts: DataFrame,
    shingle_sets: DataFrame,
    minhash: MinHash,
    tile_size: int,
) -> DataFrame:
    ranked, metrics = workspace.save_and_measure(
        _rank_posting_lists(workspace, shingle_sets, minhash, tile_size),
        tiles="max(array_max(prefix.tiles))",
    )

    def find_verified_edges(tiled_postings: DataFrame) -> DataFrame:
        columns = "tile", "doc_id", "size", "side", "component", "codes", "rank"
        tiles = (
            tiled_postings.select(*columns)
            .repartition("tile")
            .sortWithinPartitions("tile", "size")
        )
        candidates = workspace.save(
            tiles.mapInArrow(minhash.count_collisions, CANDIDATE_SCHEMA)
        )
        candidate_ids = broadcast_if_small(candidates.select("doc_id").distinct())
        candidate_texts = texts.join(candidate_ids, "doc_id", "semi").dropDuplicates(
            ["doc_id"]
        )
        tiles = (
            candidates.join(candidate_texts, "doc_id")
            .repartition("tile")
            .sortWithinPartitions("tile")
        )
        return tiles.mapInArrow(minhash.confirm, EDGE_SCHEMA)

    components = connected_components(
        find_verified_edges(_build_overlapping_tiles(_explode_prefix_postings(ranked))),
        workspace,
    )
    if metrics["tiles"] <= 1:
        return components
    long_list_postings = _explode_prefix_postings(
        ranked.filter("array_max(prefix.tiles) > 1")
    ).filter("tiles > 1")
    tiled_postings = _build_cross_component_tiles(
        workspace, long_list_postings, components, tile_size
    )
    new_edges, metrics = workspace.save_and_measure(
        find_verified_edges(tiled_postings), links="count(*)"
    )
    return (
        connected_components(components.union(new_edges), workspace)
        if metrics["links"]
        else components
    )


def _rank_posting_lists(
    workspace: Workspace, shingle_sets: DataFrame, minhash: MinHash, tile_size: int
) -> DataFrame:
    """Rank shared posting lists, rarest first, per document that can reach ``min_collisions``."""
    postings = shingle_sets.select(
        "doc_id", "size", posexplode("signature").alias("coordinate", "value")
    )
    list_stats = postings.groupBy(*_POSTING_LIST_KEYS).agg(
        count("*").alias("length"),
        ceil(F.sum(_slot_count()) / tile_size).alias("tiles"),
    )
    shared_lists, metrics = workspace.save_and_measure(
        list_stats.filter("length > 1"), postings="sum(length)"
    )
    salter = JoinSalter(shared_lists, _POSTING_LIST_KEYS, "length", metrics["postings"])
    # Skip partial aggregation before the shuffle: a task has only about one posting per document.
    ranked = (
        salter.join(postings, shared_lists, "doc_id")
        .repartition("doc_id")
        .groupBy("doc_id", "size")
        .agg(
            sort_array(
                collect_list(struct("length", *_POSTING_LIST_KEYS, "tiles"))
            ).alias("lists")
        )
        .withColumn("spare", array_size("lists") - minhash.min_collisions)
    )

    def encode_list_key(entry: Column) -> Column:
        """Hash a list key to 31 bits such that ``code % minhash.coordinates`` is its coordinate."""
        hashed = pmod(F.hash(entry["value"]), lit((1 << 31) // minhash.coordinates))
        return (hashed * minhash.coordinates + entry["coordinate"]).cast("int")

    return ranked.filter("spare >= 0").select(
        "doc_id",
        "size",
        transform("lists", encode_list_key).alias("codes"),
        F.slice("lists", 1, col("spare") + 1).alias("prefix"),
    )


def _explode_prefix_postings(ranked: DataFrame) -> DataFrame:
    """Explode each document's prefix into one row per posting list."""
    postings = ranked.select("*", posexplode("prefix").alias("rank", "list"))
    return postings.select("*", "list.*").drop("prefix", "list")


def _build_overlapping_tiles(postings: DataFrame) -> DataFrame:
    """Assign each short list to one tile, and split each long list twice with different salts."""
    salts = sequence(lit(1), least("tiles", lit(2)))
    tile_id = xxhash64(*_POSTING_LIST_KEYS, "way", _assign_tile("tiles", "way"))
    doc_id = col("doc_id")
    salted = postings.withColumn("way", explode(salts))
    return salted.withColumns({"tile": tile_id, "side": doc_id, "component": doc_id})


def _build_cross_component_tiles(
    workspace: Workspace, postings: DataFrame, components: DataFrame, tile_size: int
) -> DataFrame:
    """Build tiles pairing members outside a list's largest component with all list members."""
    members = postings.join(components.toDF("doc_id", "parent"), "doc_id", "left")
    members = workspace.save(
        members.withColumn("component", coalesce("parent", "doc_id"))
    )
    component_sizes = members.groupBy(*_POSTING_LIST_KEYS, "component").agg(
        F.sum(_slot_count()).alias("places")
    )
    list_stats = component_sizes.groupBy(*_POSTING_LIST_KEYS).agg(
        F.max(struct("places", "component"))["component"].alias("largest"),
        ceil((F.sum("places") - F.max("places")) / tile_size).alias("outer_tiles"),
    )
    members = join_lookup(
        members, list_stats.filter("outer_tiles > 0"), _POSTING_LIST_KEYS
    )

    def explode_tile_indices(tile_count_col: str) -> Column:
        return explode(sequence(lit(0), col(tile_count_col) - 1))

    outside_largest = members.filter("component != largest").withColumn(
        "inner", explode_tile_indices("tiles")
    )
    outside_largest = outside_largest.withColumns(
        {"outer": _assign_tile("outer_tiles"), "side": lit(0)}
    )
    all_members = members.withColumn("outer", explode_tile_indices("outer_tiles"))
    all_members = all_members.withColumns(
        {"inner": _assign_tile("tiles"), "side": lit(1)}
    )
    return outside_largest.unionByName(all_members).withColumn(
        "tile", xxhash64(*_POSTING_LIST_KEYS, "outer", "inner")
    )


def _slot_count() -> Column:
    return ceil(col("size") / _SHINGLES_PER_SLOT)


def _assign_tile(tile_count_col: str, *salt_cols: str) -> Column:
    return pmod(xxhash64("doc_id", *salt_cols), col(tile_count_col))
