"""Exact Jaccard self-join and connected components using a grouped prefix join (Bouros, Ge and Mamoulis, 2012).

When all sets are sorted in the same order, rarest element first, any two similar sets share a prefix element.
Sets with the same prefix and size form a group. Size and positional filters are applied to group pairs,
which are only then expanded to member pairs and verified.

A large near-duplicate cluster has far more edges than are needed to connect it. Components therefore use two
passes: the first verifies each set against a few hubs, and the exhaustive second skips already connected pairs.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthloom.functions.columns import alias_columns
from growthloom.llm.components import connected_components, map_to_components
from growthloom.sources.workspace import checkpoint_df, stage_as_parquet

COMPONENTS_PER_SALT = 64
MEMBERS_PER_SALT = 64


def find_similar_components(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each ``node``'s ``component``, connecting sets with a Jaccard similarity of at least ``threshold``.

    ``sets`` is a materialized table with a unique ``node``, the set's ``size``, and ``shared``: the elements
    that may also occur in other sets, sorted rarest first.
    """
    members, groups = _group_by_prefix(sets, threshold)
    edges = _materialize_verified_pairs(
        _hub_pairs(members, groups, threshold), sets, threshold
    )
    members = members.withColumn("component", F.col("node"))
    members = checkpoint_df(
        map_to_components(members, "component", connected_components(edges))
    )

    edges = _materialize_verified_pairs(
        _unconnected_pairs(members, groups, threshold), sets, threshold
    )
    component_edges = edges.select(
        *alias_columns(a=F.col("a_component"), b=F.col("b_component"))
    )
    return map_to_components(
        members.select("node", "component"),
        "component",
        connected_components(component_edges),
    )


def find_similar_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each similar pair once as ``a``, ``b`` and ``jaccard``. See ``find_similar_components`` for ``sets``."""
    members, groups = _group_by_prefix(sets, threshold)
    cross_group_pairs = _unconnected_pairs(
        members.withColumn("component", F.col("group")), groups, threshold
    )
    pairs = cross_group_pairs.select("a", "b").unionByName(
        _within_group_pairs(members, groups, threshold)
    )
    return _filter_by_jaccard(stage_as_parquet(pairs, "pairs"), sets, threshold).select(
        "a", "b", "jaccard"
    )


def _group_by_prefix(
    sets: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return the node-to-``group`` mapping, and each group's prefix, sizes and ``leader`` (minimum node)."""
    min_overlap = (
        _div(F.col("size") * threshold.numerator - 1, threshold.denominator) + 1
    )
    prefix = F.slice(
        "shared",
        1,
        F.greatest(F.size("shared") - min_overlap + 1, F.lit(0)).cast("int"),
    )
    prefixes = sets.select(
        "node", "size", *alias_columns(n_shared=F.size("shared"), prefix=prefix)
    )
    members = stage_as_parquet(
        prefixes.withColumn("group", F.xxhash64("size", "prefix")), "prefixes"
    )
    groups = members.groupBy("group", "size", "n_shared", "prefix").agg(
        F.min("node").alias("leader")
    )
    return members.select("node", "group"), stage_as_parquet(groups, "prefix-groups")


def _filter_self_matching_groups(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep groups whose members have enough shared elements to potentially match each other."""
    return groups.filter(
        F.col("size") <= _max_match_size(F.col("n_shared"), F.col("size"), threshold)
    )


def _within_group_pairs(
    members: DataFrame, groups: DataFrame, threshold: Fraction
) -> DataFrame:
    """Generate candidate pairs within each self-matching group. Large groups are salted to limit skew."""
    members = members.join(
        _filter_self_matching_groups(groups, threshold), "group", "left_semi"
    )
    salt_counts = checkpoint_df(
        members.groupBy("group").agg(
            F.ceil(F.count("*") / MEMBERS_PER_SALT).alias("salts")
        )
    )
    members = members.join(salt_counts, "group")
    node_salt = F.pmod(F.xxhash64("node"), "salts")
    all_salts = F.sequence(F.lit(0), F.col("salts") - 1)
    left = members.select("group", *alias_columns(a=F.col("node"), salt=node_salt))
    right = members.select(
        "group", *alias_columns(b=F.col("node"), salt=F.explode(all_salts))
    )
    return left.join(right, ["group", "salt"]).filter("a < b").select("a", "b")


def _build_postings(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one posting per prefix ``element``, with the maximum size of a matching set as ``largest``.

    The bound assumes this is the pair's first common element. The smaller set in a matching pair has
    ``size <= largest`` at that element, so only those postings are indexed.
    """
    postings = groups.select("*", F.posexplode("prefix").alias("position", "element"))
    max_size = _max_match_size(
        F.col("n_shared") - F.col("position"), F.col("size"), threshold
    )
    return postings.withColumn("largest", max_size).drop(
        "prefix", "position", "n_shared"
    )


def _hub_pairs(members: DataFrame, groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate pairs between each member and its group leader, plus up to two hubs per prefix element.

    The hubs are the leaders of the group with the highest ``largest / size`` ratio and of a pseudorandom group.
    """
    leader_pairs = members.join(
        _filter_self_matching_groups(groups, threshold), "group"
    )
    leader_pairs = leader_pairs.select(
        *alias_columns(a=F.col("leader"), b=F.col("node"))
    )

    postings = _build_postings(groups, threshold)
    hub_struct = F.struct("leader", "size", "largest")
    leader_hash = F.xxhash64("leader")
    max_ratio_hub = F.max_by(
        hub_struct, F.struct(F.col("largest") / F.col("size"), leader_hash)
    )
    hubs = postings.filter("size <= largest").groupBy("element")
    hubs = hubs.agg(
        F.array_distinct(
            F.array(max_ratio_hub, F.max_by(hub_struct, leader_hash))
        ).alias("hubs")
    )
    group_hubs = (
        postings.join(stage_as_parquet(hubs, "hubs"), "element")
        .withColumn("hub", F.explode("hubs"))
        .filter("size <= hub.largest AND hub.size <= largest")
        .select("group", F.col("hub.leader").alias("a"))
        .distinct()
    )
    hub_pairs = members.join(group_hubs, "group").select("a", F.col("node").alias("b"))
    return leader_pairs.unionByName(hub_pairs).filter("a != b").distinct()


def _unconnected_pairs(
    members: DataFrame, groups: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return all cross-component pairs that pass the prefix, size and positional filters."""
    subgroups = checkpoint_df(members.select("group", "component").distinct()).join(
        groups.drop("leader"), "group"
    )
    postings = _build_postings(subgroups, threshold)
    is_candidate = (F.min("component") != F.max("component")) & F.bool_or(
        F.expr("size <= largest")
    )
    candidate_elements = (
        postings.groupBy("element")
        .agg(is_candidate.alias("contested"))
        .filter("contested")
    )
    postings = stage_as_parquet(
        postings.join(
            stage_as_parquet(candidate_elements.select("element"), "elements"),
            "element",
        ),
        "postings",
    )

    # Join to per-component summaries first, so postings in the same component are never paired.
    index = postings.filter("size <= largest").toDF(
        *(f"a_{name}" for name in postings.columns)
    )
    index = index.withColumnRenamed("a_element", "element")
    summaries = checkpoint_df(
        index.groupBy("element", "a_component").agg(
            *alias_columns(least=F.min("a_size"), most=F.max("a_largest"))
        )
    )
    n_salts = F.ceil(F.count("*") / COMPONENTS_PER_SALT)
    salt_counts = checkpoint_df(
        summaries.groupBy("element").agg(n_salts.alias("salts"))
    )
    salted = summaries.join(salt_counts, "element").withColumn(
        "salt", F.pmod(F.xxhash64("a_component"), "salts")
    )
    group_pairs = (
        postings.join(salt_counts, "element")
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1)))
        .join(salted.drop("salts"), ["element", "salt"])
        .filter(
            "component != a_component AND size BETWEEN least AND most AND least <= largest"
        )
        .join(index, ["element", "a_component"])
        .filter("size <= a_largest AND a_size <= largest")
        .filter("a_size < size OR a_size = size AND a_component < component")
        .select(
            "a_group",
            "a_component",
            *alias_columns(b_group=F.col("group"), b_component=F.col("component")),
        )
        .distinct()
    )
    pairs = stage_as_parquet(group_pairs, "group-pairs")
    for side in "ab":
        join_keys = [f"{side}_group", f"{side}_component"]
        pairs = pairs.join(
            members.select("node", "group", "component").toDF(side, *join_keys),
            join_keys,
        )
    return pairs.drop("a_group", "b_group")


def _materialize_verified_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Verify candidate pairs and stage those that meet the threshold as Parquet."""
    return stage_as_parquet(
        _filter_by_jaccard(stage_as_parquet(pairs, "pairs"), sets, threshold).select(
            pairs.columns
        ),
        "links",
    )


def _filter_by_jaccard(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep node pairs (``a``, ``b``) that meet the threshold and add their ``jaccard`` similarity."""
    for side in "ab":
        side_sets = sets.select("node", "size", "shared").toDF(
            side, f"{side}_size", f"{side}_shared"
        )
        pairs = pairs.join(side_sets, side)
    overlap = F.size(F.array_intersect("a_shared", "b_shared"))
    matches = pairs.filter(
        F.col("b_size") <= _max_match_size(overlap, F.col("a_size"), threshold)
    )
    return matches.withColumn(
        "jaccard", overlap / (F.col("a_size") + F.col("b_size") - overlap)
    )


def _max_match_size(overlap: Column, size: Column, threshold: Fraction) -> Column:
    """Return the maximum set size that meets the threshold, given its ``overlap`` with a set of ``size``."""
    return (
        overlap
        + _div(overlap.cast("bigint") * threshold.denominator, threshold.numerator)
        - size
    )


def _div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
