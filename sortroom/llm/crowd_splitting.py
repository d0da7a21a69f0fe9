"""Split large buckets of similar sets into small neighbourhoods without losing any linked pair.

This is prefix and positional filtering (Xiao et al., 2008), applied recursively to every bucket
that is still oversized. With items sorted rarest first, the overlap of two sets is limited to their
suffixes from the first common item. A set therefore joins an item's bucket only if that suffix is
long enough, and only the suffix is passed on. Items are re-ranked within the bucket, so those
common to all members sort last and no longer generate candidates. Templated documents, which have
no rare shingles, are thus separated by increasingly long combinations of their fields.

Items with nearly identical posting lists, such as the shingles covering one field, are merged into
a weighted *trait*, so that they produce a single bucket. Merging never causes false negatives,
since it can only overestimate the overlap of two sets.
"""

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sortroom.common.scaling import join_skewed
from sortroom.llm.staging import Staging

_NODE_COLUMNS = ["node", "n_shingles", "component"]
# Items are merged into one trait if their posting lists agree on this many MinHash values.
_N_POSTING_HASHES = 4
# A bucket is split only if at most this fraction of its comparisons remains afterwards.
_MAX_REMAINING_FRACTION = 0.8


@dataclass(frozen=True)
class _BucketLevel:
    """One level of buckets. Each is keyed by its `trait` and becomes a group at the next level.

    `held` lists each node's traits per group, with their `weight` and the suffix weight `left`
    starting at that trait. `members` is the subset of those rows that assign a node to a bucket.
    """

    held: DataFrame
    members: DataFrame
    buckets: DataFrame

    def neighbourhoods(self, buckets: DataFrame) -> DataFrame:
        """Return the buckets' members, merging buckets with the same group and minimum node."""
        leaders = buckets.select("trait", F.xxhash64("group", "lowest").alias("leader"))
        return self._members_of(leaders).select("leader", *_NODE_COLUMNS)

    def holdings(self, buckets: DataFrame) -> DataFrame:
        """Return postings with one group per bucket: each member's suffix from that trait on."""
        memberships = self._members_of(buckets.select("trait")).select(
            "group",
            "node",
            F.col("trait").alias("bucket"),
            F.col("left").alias("brought"),
        )
        suffixes = memberships.join(self.held, ["group", "node"]).filter(
            F.col("left") <= F.col("brought")
        )
        return suffixes.select(
            F.col("bucket").alias("group"),
            *_NODE_COLUMNS,
            F.xxhash64("bucket", "trait").alias("item"),
            "weight",
        )

    def _members_of(self, buckets: DataFrame) -> DataFrame:
        return join_skewed(self.members, buckets, "trait", "node", "inner")


def split_large_buckets(
    sets: DataFrame, threshold_pct: int, max_minority_nodes: int, staging: Staging
) -> DataFrame:
    """Return neighbourhoods, keyed by `leader`, that cover every linked cross-component pair.

    `sets` has `node`, `n_shingles`, `component` and `shingles`; the result keeps the first three.
    A bucket is split recursively while more than `max_minority_nodes` of its nodes are outside its
    largest component. If splitting saves too few comparisons, the bucket is returned unsplit.
    """
    shingles = F.explode("shingles").alias("item")
    postings = sets.select(
        F.lit(0).alias("group"), *_NODE_COLUMNS, shingles, F.lit(1).alias("weight")
    )
    level = _split_into_buckets(postings, threshold_pct, staging)
    neighbourhoods = []
    while not (
        oversized := level.buckets.filter(F.col("n_strays") > max_minority_nodes)
    ).isEmpty():
        next_level = _split_into_buckets(
            level.holdings(oversized), threshold_pct, staging
        )
        to_split = staging.write(
            _select_buckets_to_split(oversized, next_level.buckets)
        )
        neighbourhoods.append(
            level.neighbourhoods(level.buckets.join(to_split, "trait", "anti"))
        )
        sub_buckets = join_skewed(
            next_level.buckets, to_split.toDF("group"), "group", "trait", "inner"
        )
        level = replace(next_level, buckets=staging.write(sub_buckets))
    neighbourhoods.append(level.neighbourhoods(level.buckets))
    return reduce(lambda acc, df: acc.union(df), neighbourhoods).distinct()


def _split_into_buckets(
    postings: DataFrame, threshold_pct: int, staging: Staging
) -> _BucketLevel:
    """Build the buckets that may contain links between nodes of different components."""
    size = F.col("n_shingles")
    suffix_weight = F.col("left")
    most_frequent_first = Window.partitionBy("group", "node").orderBy(
        F.desc("n_holders"), "trait"
    )
    node_traits = staging.write(
        join_skewed(
            postings,
            staging.write(_group_shared_items(postings)),
            "item",
            "node",
            "inner",
        )
        .groupBy("group", *_NODE_COLUMNS, "n_holders", "trait")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("left", F.sum("weight").over(most_frequent_first))
        .drop("n_holders")
    )
    prefix_traits = node_traits.filter(100 * suffix_weight >= threshold_pct * size)
    is_mixed = (F.min("component") < F.max("component")).alias("is_mixed")
    min_sizes = staging.write(
        prefix_traits.groupBy("trait")
        .agg(F.min(size).alias("smallest"), is_mixed)
        .filter("is_mixed")
    )
    members = staging.write(
        join_skewed(prefix_traits, min_sizes, "trait", "node", "inner")
        .filter(
            (100 + threshold_pct) * suffix_weight
            >= threshold_pct * (size + F.col("smallest"))
        )
        .select("group", "trait", *_NODE_COLUMNS, "left")
    )
    return _BucketLevel(
        node_traits, members, staging.write(_compute_bucket_stats(members))
    )


def _group_shared_items(postings: DataFrame) -> DataFrame:
    """Return each shared item's `trait` and the length of the longest posting list in that trait.

    All items in a trait have a node in common, so a trait is never larger than a single set.
    """
    min_hashes = (
        F.min(F.xxhash64("node", F.lit(seed))) for seed in range(_N_POSTING_HASHES)
    )
    return (
        postings.groupBy("group", "item")
        .agg(F.count("*").alias("n"), F.xxhash64("group", *min_hashes).alias("trait"))
        .filter(F.col("n") > 1)
        .select(
            "item",
            "trait",
            F.max("n").over(Window.partitionBy("trait")).alias("n_holders"),
        )
    )


def _compute_bucket_stats(members: DataFrame) -> DataFrame:
    """Compute the `lowest` node, `n_strays` and comparison `cost` per multi-component bucket."""
    n_minority_nodes = F.sum("n") - F.max("n")
    return (
        members.groupBy("group", "trait", "component")
        .agg(F.count("*").alias("n"), F.min("node").alias("lowest"))
        .groupBy("group", "trait")
        .agg(
            F.min("lowest").alias("lowest"),
            n_minority_nodes.alias("n_strays"),
            (n_minority_nodes.cast("double") * F.sum("n")).alias("cost"),
        )
        .filter(F.col("n_strays") > 0)
    )


def _select_buckets_to_split(oversized: DataFrame, sub_buckets: DataFrame) -> DataFrame:
    costs = sub_buckets.groupBy(F.col("group").alias("trait")).agg(
        F.sum("cost").alias("cost_of_parts")
    )
    should_split = F.coalesce(
        "cost_of_parts", F.lit(0)
    ) <= _MAX_REMAINING_FRACTION * F.col("cost")
    return oversized.join(costs, "trait", "left").filter(should_split).select("trait")
