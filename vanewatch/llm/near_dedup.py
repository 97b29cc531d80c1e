"""Near-duplicate detection by a multi-index Hamming join of b-bit MinHash signatures.

1. Compute all signatures in one scan, and deduplicate texts with identical shingle sets to one representative.
2. Assign representatives to candidate groups with the multi-index. Any two within its Hamming radius share a group.
3. Compare each document within one of its groups first, split into blocks of bounded size. Each task compares a
   block's signatures, verifies close pairs on their full shingle sets, and returns a spanning forest instead of pairs.
4. Clusters of duplicates are now single components and need no further internal comparisons. Prune members of large
   groups whose shared shingle counts rule out any new edge, then split the groups that are still large by prefix
   filtering on their rarest shingles (``overlap_bounds``).
5. In groups that still span multiple components, compare members of different components, two blocks at a time.

Buckets are never capped and no edge within the radius is lost. Only the last step can be superlinear, for documents
whose rarest shingles are still frequent in other components but that match none of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vanewatch.llm.batches import make_text_udf, sanitise_text
from vanewatch.llm.components import EDGE_SCHEMA, connected_components
from vanewatch.llm.hamming import build_candidate_groups
from vanewatch.llm.minhash import SKETCH_TYPE, MinHash
from vanewatch.llm.overlap_bounds import group_by_rare_shingles, filter_by_overlap_bound
from vanewatch.llm.steps import stored

BLOCK_DOCUMENTS = 256
# A text with more shingles than this occupies multiple document slots in a block.
_SHINGLES_PER_SLOT = 2_000
# Up to this many blocks outside the largest component, comparing tiles is cheaper than shuffling shingles to prune.
_SMALL_GROUP_BLOCKS = 4
# About half a million rows at most. With far more ids than bits the bitmap saturates, but has no false negatives.
_BITMAP_BITS = 1 << 25


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return each row's integer id, ``n_shingles``, ``component_id`` (the minimum id in its component) and ``kept``.

    Texts are split on ASCII whitespace, A to Z are lowercased, and nothing is truncated. A text shorter than a shingle
    yields one shingle. Null texts, texts without words and rows with a null id match nothing and are kept. Rows with
    the same id are treated as one document: all are returned, with the same component. Other columns are ignored,
    and empty input gives empty output. ``block_documents`` limits task size and does not affect the result.
    """
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"),
        sanitise_text(text_column).alias("text"),
    )
    sketch = make_text_udf(minhash.sketch, SKETCH_TYPE)("text")
    sketches = stored(
        texts.select("id", sketch.alias("sketch")).select("id", "sketch.*")
    )
    eligible = sketches.filter("n_shingles > 0 AND id IS NOT NULL")
    representatives = stored(
        eligible.groupBy("digest", "n_shingles", "signature").agg(
            F.min("id").alias("id")
        )
    )

    slots = F.least(
        F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT), F.lit(block_documents)
    )
    members = build_candidate_groups(
        representatives.select("id", slots.alias("places"), "signature"), minhash.index
    )
    in_first_pass = (
        F.col("pivot") == F.min("pivot").over(Window.partitionBy("id"))
    ) | (F.col("pivot") == F.col("id"))
    members = stored(members.withColumn("visits", in_first_pass))
    candidate_texts = stored(_semi_join_on_id(texts, members).distinct())
    edges = _find_duplicate_edges(members, candidate_texts, minhash, block_documents)

    exact_matches = eligible.join(
        representatives.select("digest", F.col("id").alias("component")), "digest"
    )
    components = connected_components(
        edges.union(exact_matches.filter("id != component").select("id", "component"))
    )
    return sketches.join(components, "id", "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        F.coalesce("component", "id").alias("component_id"),
        F.col("component").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as kept, with all their columns."""
    dropped = stored(
        find_near_duplicates(docs, minhash, id_column, text_column)
        .filter("NOT kept")
        .select(id_column)
    )
    return docs.join(dropped, docs[id_column] == dropped[id_column], "left_anti")


def _semi_join_on_id(df: DataFrame, wanted: DataFrame) -> DataFrame:
    """Semi join on ``id``, using a fixed-size bitmap to filter out most unmatched rows before the shuffle."""
    bit_index = f"pmod(xxhash64(id), {_BITMAP_BITS})"
    word_index = f"{bit_index} div 64"
    mask = f"shiftleft(1L, int({bit_index} % 64))"
    bitmap = wanted.groupBy(F.expr(f"{word_index} AS word")).agg(
        F.expr(f"bit_or({mask}) AS bits")
    )
    prefiltered = df.join(
        F.broadcast(bitmap),
        F.expr(f"word = {word_index} AND (bits & {mask}) != 0"),
        "left_semi",
    )
    return prefiltered.join(wanted, "id", "left_semi")


def _find_duplicate_edges(
    members: DataFrame, texts: DataFrame, minhash: MinHash, block: int
) -> DataFrame:
    """Return edges that connect every pair of near duplicates sharing a candidate group."""
    group_stats = members.groupBy("pivot").agg(
        F.ceil(F.sum(F.when(F.col("visits"), F.col("places"))) / block).alias("blocks"),
        F.count_if("visits").alias("visitors"),
        F.count("*").alias("members"),
    )
    group_stats = stored(group_stats)
    # If a group needs more than one block, assign each document to two half-size blocks. The overlap connects the
    # blocks of a cluster of duplicates, even if the pivot is only loosely similar to them.
    num_half_blocks = 4 * F.col("blocks")
    two_blocks = F.array_distinct(
        F.array(_block(num_half_blocks, draw=1), _block(num_half_blocks, draw=2))
    )
    block_ids = F.when(F.col("blocks") > 1, two_blocks).otherwise(F.lit([0]))
    first_pass = members.filter("visits").join(
        group_stats.filter("visitors > 1"), "pivot"
    )
    tiles = first_pass.select(
        "id",
        F.col("id").alias("component"),
        "pivot",
        F.explode(block_ids).alias("tile"),
    )
    components = connected_components(_find_edges_in_tiles(tiles, texts, minhash))

    pending = members.join(
        group_stats.filter("blocks > 1 OR visitors < members"), "pivot", "left_semi"
    )
    labelled = pending.join(components, "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )
    unresolved = _prune_candidate_groups(
        _find_unresolved_groups(labelled, block), texts, minhash, block
    )
    return components.union(
        stored(_find_edges_in_tiles(_tiles_across_blocks(unresolved), texts, minhash))
    )


def _find_unresolved_groups(members: DataFrame, block: int) -> DataFrame:
    """Return members of multi-component groups, with the ``largest`` component and block counts for it and the rest."""
    members = stored(members.select("pivot", "id", "places", "component"))
    component_sizes = members.groupBy("pivot", "component").agg(
        F.sum("places").alias("places")
    )
    group_stats = component_sizes.groupBy("pivot").agg(
        F.max(F.struct("places", "component"))["component"].alias("largest"),
        F.ceil(F.max("places") / block).alias("major_blocks"),
        F.ceil((F.sum("places") - F.max("places")) / block).alias("minor_blocks"),
    )
    return stored(members.join(stored(group_stats.filter("minor_blocks > 0")), "pivot"))


def _prune_candidate_groups(
    crowd: DataFrame, texts: DataFrame, minhash: MinHash, block: int
) -> DataFrame:
    """Shrink or split the large candidate groups in ``crowd`` without losing any edges."""
    is_large = F.col("minor_blocks") > _SMALL_GROUP_BLOCKS
    if crowd.filter(is_large).isEmpty():
        return crowd
    shingles = make_text_udf(minhash.shingle_lists, "array<long>")("text")
    large_group_texts = texts.join(
        crowd.filter(is_large).select("id", "component").distinct(), "id"
    )
    sets = stored(
        large_group_texts.select("id", "component", shingles.alias("shingles"))
    )
    candidates = filter_by_overlap_bound(crowd.filter(is_large), sets, minhash.percent)
    crowd = _find_unresolved_groups(
        candidates.unionByName(crowd.filter(~is_large)), block
    )
    if crowd.filter(is_large).isEmpty():
        return crowd

    remaining = stored(
        crowd.filter(is_large).groupBy("id").agg(F.max("places").alias("places"))
    )
    groups = group_by_rare_shingles(
        sets.join(remaining, "id", "left_semi"), minhash.percent
    ).join(remaining, "id")
    # The new groups also replace any small group whose members were all regrouped.
    other_groups = crowd.join(
        stored(crowd.join(remaining, "id", "left_anti").select("pivot").distinct()),
        "pivot",
    )
    regrouped = _find_unresolved_groups(
        groups.unionByName(other_groups, allowMissingColumns=True), block
    )
    # Both groupings find every edge. Grouping by rare shingles gives smaller groups unless the vocabulary is tiny.
    return min(crowd, regrouped, key=_count_shuffled_slots)


def _count_shuffled_slots(crowd: DataFrame) -> int:
    return crowd.agg(F.sum(F.col("places") * _partner_block_count())).first()[0] or 0


def _partner_block_count() -> Column:
    return F.expr("minor_blocks + if(component = largest, 0, major_blocks)")


def _tiles_across_blocks(crowd: DataFrame) -> DataFrame:
    """Split each group into tiles (block pairs) so that any two members of different components share a tile.

    The largest component gets its own blocks, which are numbered last and never paired with each other.
    """
    in_largest = F.col("component") == F.col("largest")
    minor = F.col("minor_blocks")
    major = F.col("major_blocks")
    own_block = F.when(in_largest, minor + _block(major)).otherwise(_block(minor))
    partner_blocks = F.sequence(F.lit(0), _partner_block_count() - 1)
    tile_id = F.least("own", "other") * (minor + major) + F.greatest("own", "other")
    return (
        crowd.select(
            "*", own_block.alias("own"), F.explode(partner_blocks).alias("other")
        )
        .filter("own != other")
        .select("id", "component", "pivot", tile_id.alias("tile"))
    )


def _find_edges_in_tiles(
    tiles: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    # Assign a group's tiles to consecutive partitions; hash partitioning would distribute them unevenly.
    num_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = F.pmod(F.hash("pivot") + F.col("tile"), F.lit(num_partitions)).cast(
        "int"
    )
    partitioned = (
        tiles.join(texts, "id")
        .withColumn("task", partition_id)
        .repartitionById(num_partitions, "task")
    )
    return partitioned.groupBy("task", "pivot", "tile").applyInArrow(
        lambda tile: minhash.link(tile), EDGE_SCHEMA
    )


def _block(count: Column, draw: int = 0) -> Column:
    return F.pmod(F.xxhash64("pivot", "id", F.lit(draw)), count)
