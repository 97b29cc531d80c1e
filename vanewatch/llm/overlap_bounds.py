"""Linear-time pruning of documents that share a large bucket but cannot be near duplicates.

Pages built from one template, two large clusters of duplicates, and heavily edited variants of one cluster all collide
in the index without reaching the similarity threshold. A shingle unique to one component counts towards the union but
never the intersection with another component. Counting these shingles bounds a document's similarity to a whole class
of candidates at once, without generating pairs or losing edges.

Pages that combine a template with passages found on a few other pages have no such shingles. They are separated by
prefix filtering (Chaudhuri, Ganti and Kaushik, 2006; Xiao et al., 2008): similar sets must share one of their rarest
shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vanewatch.llm.steps import stored

# Sizes within a class differ by about 2%. No set has 2^31 shingles, so a candidate group has under 2,000 classes.
_CLASSES_PER_DOUBLING = 32


def filter_by_overlap_bound(
    groups: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Keep the rows of ``groups`` that could be ``percent`` similar to a member of another component in their group.

    Both inputs must already be materialised. ``groups`` has ``pivot``, ``id``, ``component`` and the pivot's
    ``largest`` component; ``shingle_sets`` has ``id``, ``component`` and the distinct ``shingles`` of each text.
    """
    size = F.col("size")
    shared = F.col("shared")
    component = F.col("component")
    members = groups.join(_count_shared_shingles(shingle_sets), "id")
    # Best-case values for a size class, which give an upper bound on similarity to any of its members.
    bound = F.struct(
        F.when(F.min(component) == F.max(component), F.min(component)).alias(
            "only_component"
        ),
        F.min(size).alias("size"),
        F.max(shared).alias("shared"),
        F.min(size - shared).alias("private"),
    )
    classes = members.groupBy(
        "pivot",
        component == F.col("largest"),
        F.floor(_CLASSES_PER_DOUBLING * F.log2(size)),
    )
    bounds = stored(
        classes.agg(bound.alias("ideal"))
        .groupBy("pivot")
        .agg(F.collect_list("ideal").alias("partners"))
    )

    def could_match(class_bound: Column) -> Column:
        max_overlap = F.least(shared, class_bound["shared"])
        min_union = size + F.greatest(
            class_bound["size"] - max_overlap, class_bound["private"]
        )
        return ~class_bound["only_component"].eqNullSafe(component) & (
            100 * max_overlap >= percent * min_union
        )

    return (
        members.join(bounds, "pivot")
        .filter(F.exists("partners", could_match))
        .select(*groups.columns)
        .distinct()
    )


def group_by_rare_shingles(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Group shingle sets so that any two from different components that are ``percent`` similar share a group.

    Returns one row of ``id`` and ``component`` per group membership. ``pivot`` identifies the group by its minimum id.

    With shingles ordered rarest first, the first shingle of an intersection precedes the rest of it in both sets. Each
    set is therefore indexed only by its prefix: the shingles followed by enough others to reach the threshold. A bucket
    is kept only if some member also meets the stricter bound for the smaller set of a pair.
    """
    by_frequency = Window.partitionBy("id", "size").orderBy(
        F.desc("holders"), "shingle"
    )
    ranked = _find_shared_shingles(shingle_sets).withColumn(
        "most_common", F.dense_rank().over(by_frequency).cast("long")
    )
    size = F.col("size")
    max_overlap = F.col("most_common")
    as_larger, as_smaller = (
        100 * max_overlap >= percent * union for union in (size, 2 * size - max_overlap)
    )
    prefixes = stored(
        ranked.filter(as_larger).select(
            "shingle", "id", "component", as_smaller.alias("as_smaller")
        )
    )
    has_candidates = F.bool_or("as_smaller") & _has_multiple_components()
    buckets = prefixes.groupBy("shingle").agg(
        F.min("id").alias("pivot"), has_candidates.alias("useful")
    )
    return (
        prefixes.join(stored(buckets.filter("useful")), "shingle")
        .select("pivot", "id", "component")
        .distinct()
    )


def _count_shared_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Count the shingles ``shared`` with another component per ``id`` and ``size``, omitting sets with none."""
    shared_count = F.least(F.count("*"), F.col("size"))
    return stored(
        _find_shared_shingles(shingle_sets)
        .groupBy("id", "size")
        .agg(shared_count.alias("shared"))
    )


def _find_shared_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Return one row per set and ``shingle`` shared with another component, with its frequency in ``holders``.

    Sets are keyed by ``id`` and ``size``. Sets with the same key are merged, which keeps the bounds conservative.
    """
    with_size = shingle_sets.withColumn("size", F.size("shingles").cast("long"))
    exploded = with_size.select(
        "id", "component", "size", F.explode("shingles").alias("shingle")
    )
    counts = exploded.groupBy("shingle").agg(
        F.count("*").alias("holders"), _has_multiple_components().alias("several")
    )
    # Materialise the counts so Spark can broadcast them if small, or otherwise split skewed shingle partitions.
    return exploded.join(stored(counts.filter("several").drop("several")), "shingle")


def _has_multiple_components() -> Column:
    return F.min("component") < F.max("component")
