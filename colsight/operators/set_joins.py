"""Set similarity and containment joins that avoid an all-pairs comparison.

Sets stay in long format, one row per member, so no set has to fit in a single task. Identical
sets are deduplicated before pairing. Candidates come from prefix filtering (Chaudhuri et al., ICDE
2006), which has no false negatives, or from MinHash bands (Broder, 1997). A bitmap filter (Sandes
et al., 2017) prunes most small sets inside the join. Large sets use extended prefixes, in which a
pair must reach a minimum overlap (Wang et al., "Can we beat the prefix filtering?", SIGMOD 2012).
The remaining candidates are verified exactly or, for MinHash, estimated with theta sketches.
When only connectivity is needed, sets of mostly frequent members are compared in full, in tiles.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colsight.operators.joins import many_to_many_join, lookup_join
from colsight.operators.set_tiles import find_similar_sets_tiled
from colsight.workspace import (
    Measured,
    checkpoint,
    materialize_with_stats,
    repartition_small_scan,
)

# With these settings, a pair with similarity 0.7 shares a band with probability 0.9976.
MINHASH_BANDS = 22
MINHASH_ROWS = 4

# A theta sketch is exact up to 2 ** 12 members. Beyond that, the overlap estimate for similar sets
# has a standard error of about 2%, so allow a margin of three standard errors.
SKETCH_BITS = 12
_SKETCH_ERROR_MARGIN = 0.06

# When only connectivity is needed, members found in more sets than this are not used as join keys.
CROWDED_BUCKET = 1000
# Sets with more members than this are aggregated across multiple tasks.
MEMBERS_PER_CHUNK = 50_000

_BITMAP_COLUMNS = [f"bits{word}" for word in range(4)]
_SIGNATURE_COLUMNS = ["set_id", "size", "shareable", *_BITMAP_COLUMNS]
# A set has a prefix cutoff for each side of a pair: the highest `rarity` level in the prefix, and
# `rest`, the number of members after it.
_SUMMARY_COLUMNS = [*_SIGNATURE_COLUMNS, "first_cut", "second_cut"]
_PAIR_COLUMNS = ["set_id", "size", "other_set_id", "other_size"]


@dataclass(frozen=True)
class SetFamily:
    """A deduplicated collection of sets and their owners.

    `owners` maps each owner's keys to its `set_id`. `sets` has each set's `size` and number of
    `copies`. `shared` has the members that belong to more than one owner, since only those can
    contribute to an overlap, with their owner count in `holders`. In `shared`, `member` is a
    surrogate key and `digest` is the hash of the original value.
    """

    keys: Sequence[str]
    owners: DataFrame
    sets: DataFrame
    shared: Measured


@dataclass(frozen=True)
class _OverlapThreshold:
    """A join threshold, expressed as a minimum overlap and a pairing condition.

    `required` is SQL for the minimum overlap in terms of `size` and `other_size`. `of_first` and
    `of_second` are the fractions of its own size that each side must share with any match.
    `pairing` is a SQL predicate that selects which pairs to generate.
    """

    required: str
    of_first: Fraction
    of_second: Fraction
    pairing: str


def build_set_family(
    members: DataFrame, keys: Sequence[str], min_size: int
) -> SetFamily:
    """Build the set of `member` values per key, keeping sets with at least `min_size` members."""
    distinct_members = checkpoint(members.select(*keys, "member").distinct())
    content_hash = (
        "struct(bit_xor(xxhash64(member)), bit_xor(xxhash64(1, member))) AS content"
    )
    owners = distinct_members.groupBy(*keys).agg(
        F.expr("count(*) AS size"), F.expr(content_hash)
    )
    owners = checkpoint(owners.filter(f"size >= {min_size}"))
    distinct_sets = owners.groupBy("size", "content").agg(
        F.min(F.struct(*keys)).alias("owner"), F.expr("count(*) AS copies")
    )
    sets = materialize_with_stats(
        distinct_sets.withColumn("set_id", F.monotonically_increasing_id())
    )
    member_freqs = (
        distinct_members.groupBy("member")
        .agg(F.expr("count(*) AS holders"))
        .filter("holders > 1")
    )
    owner_members = distinct_members.select(F.struct(*keys).alias("owner"), "member")
    set_members = lookup_join(
        owner_members, sets.frame.select("owner", "set_id", "size"), ["owner"]
    )
    member_ids = member_freqs.withColumn("number", F.monotonically_increasing_id())
    shared_members = lookup_join(
        set_members.drop("owner"), member_ids, ["member"], keys_like=distinct_members
    ).selectExpr(
        "set_id", "size", "number AS member", "xxhash64(member) AS digest", "holders"
    )
    return SetFamily(
        keys,
        owners=lookup_join(owners, sets, ["size", "content"]).select(*keys, "set_id"),
        sets=sets.frame.select("set_id", "size", "copies"),
        shared=materialize_with_stats(shared_members),
    )


def similar_sets(family: SetFamily, threshold: Fraction) -> DataFrame:
    """Return all pairs of distinct sets with a Jaccard similarity of at least `threshold`."""
    overlap = _build_jaccard_threshold(threshold)
    return _find_overlapping_pairs(
        family, _build_prefix_postings(family, overlap), overlap
    )


def find_similarity_edges(
    family: SetFamily, threshold: Fraction, hubs: DataFrame
) -> DataFrame:
    """Return the `similar_sets` pairs, omitting most within large groups of near-duplicates.

    Each hot bucket is assigned a hub: its set with the lowest `preference` among those listed in
    `hubs` (set_id, preference). Sets similar to the hub are linked to it instead of to each other,
    so n near-duplicates produce n edges instead of n squared. All other pairs are returned.
    """
    overlap = _build_jaccard_threshold(threshold)
    postings = _build_prefix_postings(family, overlap)
    if postings.figures["most_holders"] <= CROWDED_BUCKET:
        return _find_overlapping_pairs(family, postings, overlap)

    # A set with a hot bucket in its prefix would join with a fraction of all other sets, so pairs
    # of such sets are compared in tiles. All other pairs are joined on cold buckets only.
    hot_level = _min_rarity_level_sql(CROWDED_BUCKET + 1)
    cold_postings = postings.view(
        "*", where=f"{_min_rarity_level_sql('holders')} < {hot_level}"
    )
    either_cold = f"least(second_cut.rarity, other_second_cut.rarity) < {hot_level}"
    pair_condition = f"({overlap.pairing}) AND {either_cold}"
    cold_edges = _find_overlapping_pairs(
        family, cold_postings, replace(overlap, pairing=pair_condition)
    )

    hub_edges = _match_sets_to_hubs(
        family, postings.frame.filter(f"holders > {CROWDED_BUCKET}"), hubs, overlap
    )
    hot_set_ids = (
        postings.frame.filter(f"second_cut.rarity >= {hot_level}")
        .select("set_id")
        .distinct()
    )
    group_candidates = hot_set_ids.selectExpr(
        "set_id", "set_id AS hub", "true AS alone"
    ).union(
        hub_edges.selectExpr(
            "explode(array(set_id, other_set_id))", "other_set_id", "false"
        )
    )
    group_id_agg = F.expr("min_by(hub, struct(alone, xxhash64(hub))) AS group_id")
    members = lookup_join(
        family.shared.frame,
        group_candidates.groupBy("set_id").agg(group_id_agg),
        ["set_id"],
    )
    members_agg = F.collect_list("member").alias("members")
    tiled_edges = find_similar_sets_tiled(
        members.groupBy("set_id", "size", "group_id").agg(members_agg), threshold
    )
    return cold_edges.unionByName(hub_edges).unionByName(tiled_edges)


def contained_sets(family: SetFamily, threshold: Fraction) -> DataFrame:
    """Return pairs of distinct sets where the second contains at least `threshold` of the first."""
    overlap = _OverlapThreshold(
        _ceil_fraction_sql("size", threshold),
        threshold,
        Fraction(0),
        "set_id != other_set_id",
    )
    return _find_overlapping_pairs(
        family, _build_prefix_postings(family, overlap), overlap
    )


def approx_similar_sets(family: SetFamily, threshold: Fraction) -> DataFrame:
    """Approximate `similar_sets` with high recall, at a bounded cost per set and per pair.

    For sets above the sketch capacity, `shared` is an estimate and may be slightly below the
    required overlap.
    """
    overlap = _build_jaccard_threshold(threshold)
    return _filter_by_estimated_overlap(
        family,
        _generate_candidate_pairs(_build_minhash_postings(family, overlap), overlap),
        overlap,
    )


def expand_owner_pairs(family: SetFamily, set_pairs: DataFrame) -> DataFrame:
    """Expand set pairs into owner pairs, adding owners of identical sets in both directions.

    The second owner's keys are prefixed with `other_`.
    """
    self_pairs = family.sets.filter("copies > 1").selectExpr(
        "set_id",
        "size",
        "set_id AS other_set_id",
        "size AS other_size",
        "size AS shared",
    )
    owners = materialize_with_stats(family.owners)
    with_left_owner = lookup_join(
        repartition_small_scan(owners.frame),
        set_pairs.unionByName(self_pairs),
        ["set_id"],
    )
    pairs = lookup_join(with_left_owner, _with_other_prefix(owners), ["other_set_id"])
    owners_differ = " OR ".join(f"{key} != other_{key}" for key in family.keys)
    jaccard = F.expr("shared / (size + other_size - shared)")
    return pairs.filter(owners_differ).withColumn("jaccard", jaccard)


def expand_unordered_owner_pairs(family: SetFamily, set_pairs: DataFrame) -> DataFrame:
    """Apply `expand_owner_pairs` for a symmetric measure: one row per pair, smaller keys first."""
    left_key = F.struct(*family.keys)
    right_key = F.struct(*(F.col(f"other_{key}").alias(key) for key in family.keys))
    unique_pairs = expand_owner_pairs(family, set_pairs).filter(
        F.expr("set_id != other_set_id") | (left_key < right_key)
    )
    return unique_pairs.select(
        *(F.least(left_key, right_key)[key].alias(key) for key in family.keys),
        *(
            F.greatest(left_key, right_key)[key].alias(f"other_{key}")
            for key in family.keys
        ),
        "shared",
        "jaccard",
    )


def _build_jaccard_threshold(threshold: Fraction) -> _OverlapThreshold:
    overlap_ratio = threshold / (1 + threshold)
    smaller_first = "size < other_size OR size = other_size AND set_id < other_set_id"
    return _OverlapThreshold(
        _ceil_fraction_sql("(size + other_size)", overlap_ratio),
        2 * overlap_ratio,
        threshold,
        smaller_first,
    )


def _ceil_fraction_sql(value_sql: str, share: Fraction) -> str:
    """Return SQL for `ceil(value_sql * share)` using exact integer arithmetic."""
    return f"(({value_sql} * {share.numerator} + {share.denominator - 1}) DIV {share.denominator})"


def _with_other_prefix(measured: Measured) -> Measured:
    return measured.view(
        *(f"{name} AS other_{name}" for name in measured.frame.columns)
    )


def _build_bitmap_aggs() -> list[Column]:
    """Build the aggregate expressions that hash each member to one bit of a 256-bit bitmap."""
    bit_index = f"pmod(digest, {64 * len(_BITMAP_COLUMNS)})"
    return [
        F.expr(
            f"bit_or(IF({bit_index} DIV 64 = {word}, shiftleft(1L, {bit_index} % 64), 0L)) AS {name}"
        )
        for word, name in enumerate(_BITMAP_COLUMNS)
    ]


def _min_rarity_level_sql(owner_count: str | int) -> str:
    """Return SQL for the lowest of the 64 `rarity` levels in the log-scale bin of `owner_count`."""
    return f"int(log2({owner_count}) * 4) * 64"


def _build_prefix_postings(family: SetFamily, overlap: _OverlapThreshold) -> Measured:
    """Build an inverted index on each set's prefix of rarest members.

    A set that must share a fraction t of its members could omit nearly that fraction from its
    prefix and still collide once with every match. Only t squared is omitted, so that matches
    collide many times. Members are ordered by a bounded `rarity` level, so a set's prefix cutoff
    comes from a histogram of its levels instead of a sort of its members.
    """
    rarity_sql = f"{_min_rarity_level_sql('holders')} + pmod(digest, 64)"
    members = family.shared.frame.selectExpr("*", f"{rarity_sql} AS rarity")
    histogram = members.groupBy("set_id", "size", "rarity").agg(
        F.expr("count(*) AS n"), *_build_bitmap_aggs()
    )
    frequent_first_window = Window.partitionBy("set_id", "size").orderBy(
        F.desc("rarity")
    )
    cumulative_counts = histogram.withColumn(
        "remaining", F.sum("n").over(frequent_first_window)
    )

    def build_prefix_cutoff(share: Fraction) -> Column:
        cutoff = "struct(rarity, remaining - n AS rest)"
        max_cutoff = f"max(IF(remaining >= {_ceil_fraction_sql('size', share**2)}, {cutoff}, NULL))"
        return F.expr(
            f"IF(sum(n) >= {_ceil_fraction_sql('size', share)}, {max_cutoff}, NULL)"
        )

    summaries = cumulative_counts.groupBy("set_id", "size").agg(
        F.expr("sum(n) AS shareable"),
        *(F.expr(f"bit_or({name}) AS {name}") for name in _BITMAP_COLUMNS),
        build_prefix_cutoff(overlap.of_first).alias("first_cut"),
        build_prefix_cutoff(overlap.of_second).alias("second_cut"),
    )
    members_with_summary = lookup_join(members, summaries, ["set_id", "size"])
    postings = members_with_summary.filter("rarity <= second_cut.rarity").selectExpr(
        *_SUMMARY_COLUMNS,
        "holders",
        "member AS bucket",
        "rarity <= first_cut.rarity AS seeks",
        "true AS offers",
    )
    return materialize_with_stats(
        postings, most_holders=F.expr("coalesce(max(IF(seeks, holders, 0)), 0)")
    )


def _build_minhash_postings(family: SetFamily, overlap: _OverlapThreshold) -> Measured:
    """Index each set by every band of its MinHash signature.

    Members unique to one owner are excluded, which can only overestimate similarity.
    """
    band_hashes = ", ".join(
        "xxhash64({})".format(
            ", ".join(
                f"min(xxhash64(digest, {band}, {row}))" for row in range(MINHASH_ROWS)
            )
        )
        for band in range(MINHASH_BANDS)
    )
    signatures = (
        _repartition_by_set(family.shared.frame)
        .groupBy("set_id", "size")
        .agg(
            F.expr("count(*) AS shareable"),
            *_build_bitmap_aggs(),
            F.expr(f"array({band_hashes}) AS bands"),
        )
    )
    eligible = signatures.filter(
        f"shareable >= {_ceil_fraction_sql('size', overlap.of_second)}"
    )
    join_side_flags = ["true AS seeks", "true AS offers"]
    # A band collision says nothing about individual members, so treat the prefix as empty.
    empty_prefix = F.expr("struct(0 AS rarity, shareable AS rest)")
    with_cutoffs = eligible.withColumns(
        {"first_cut": empty_prefix, "second_cut": empty_prefix}
    )
    return materialize_with_stats(
        with_cutoffs.selectExpr(
            *_SUMMARY_COLUMNS, "explode(bands) AS bucket", *join_side_flags
        )
    )


def _repartition_by_set(members: DataFrame) -> DataFrame:
    """Repartition members by set, salting very large sets across several partitions.

    Each task emits a partial aggregate per set, which costs more to shuffle than a few members.
    """
    salt = F.expr(f"pmod(digest, ceil(size / {MEMBERS_PER_CHUNK}))")
    return members.repartition("set_id", salt)


def _find_overlapping_pairs(
    family: SetFamily, postings: Measured, overlap: _OverlapThreshold
) -> DataFrame:
    return _verify(family, _generate_candidate_pairs(postings, overlap), overlap)


def _generate_candidate_pairs(
    postings: Measured, overlap: _OverlapThreshold
) -> DataFrame:
    """Join probe (`seeks`) and index (`offers`) postings on bucket, pruning by overlap bounds."""
    index_side = _with_other_prefix(postings.view("*", where="offers"))
    probe_side = postings.frame.filter("seeks").selectExpr(
        "bucket AS other_bucket", *_SUMMARY_COLUMNS
    )
    collisions = many_to_many_join(probe_side, index_side, "other_bucket")
    within_bounds = collisions.filter(
        f"({overlap.pairing}) AND {_within_bounds_sql(overlap)}"
    )
    # Any overlap beyond the prefix that ends first is bounded by that set's suffix size.
    suffix_size = F.expr("least(first_cut, other_second_cut).rest AS rest")
    collision_counts = within_bounds.groupBy(*_PAIR_COLUMNS, suffix_size).count()
    return collision_counts.filter(f"count + rest >= {overlap.required}").select(
        *_PAIR_COLUMNS
    )


def _match_sets_to_hubs(
    family: SetFamily,
    hot_postings: DataFrame,
    hubs: DataFrame,
    overlap: _OverlapThreshold,
) -> DataFrame:
    """Pair each set in `hot_postings` with the hubs of its buckets, keeping the similar pairs."""
    hub_agg = f"min_by(struct({', '.join(_SIGNATURE_COLUMNS)}), struct(preference, xxhash64(set_id))) AS hub"
    bucket_hubs = (
        lookup_join(hot_postings, hubs, ["set_id"])
        .groupBy("bucket")
        .agg(F.expr(hub_agg))
    )
    hub_signatures = bucket_hubs.selectExpr(
        "bucket", *(f"hub.{name} AS other_{name}" for name in _SIGNATURE_COLUMNS)
    )
    hub_pairs = lookup_join(hot_postings, hub_signatures, ["bucket"])
    candidates = hub_pairs.filter(
        f"set_id != other_set_id AND {_within_bounds_sql(overlap)}"
    )
    return checkpoint(
        _verify(family, candidates.select(*_PAIR_COLUMNS).distinct(), overlap)
    )


def _within_bounds_sql(overlap: _OverlapThreshold) -> str:
    """Return a SQL predicate for whether a pair's sizes and bitmaps allow the required overlap."""
    left_only_bits = " - ".join(
        f"bit_count({name} & ~other_{name})" for name in _BITMAP_COLUMNS
    )
    right_only_bits = " - ".join(
        f"bit_count(other_{name} & ~{name})" for name in _BITMAP_COLUMNS
    )
    upper_bound = (
        f"least(shareable - {left_only_bits}, other_shareable - {right_only_bits})"
    )
    return f"{upper_bound} >= {overlap.required}"


def _get_set_members(family: SetFamily, set_ids: DataFrame) -> DataFrame:
    return lookup_join(
        family.shared.frame, set_ids.toDF("set_id").distinct(), ["set_id"], "semi"
    )


def _verify(
    family: SetFamily, candidates: DataFrame, overlap: _OverlapThreshold
) -> DataFrame:
    pairs = materialize_with_stats(candidates)
    left_members = family.shared.frame.selectExpr("set_id", "member AS other_member")
    join_keys = ["other_set_id", "other_member"]
    right_members = _get_set_members(family, pairs.frame.select("other_set_id")).select(
        "set_id", "member"
    )
    shared_members = lookup_join(
        lookup_join(left_members, pairs, ["set_id"]),
        right_members.toDF(*join_keys),
        join_keys,
        "semi",
    )
    overlap_counts = shared_members.groupBy(*_PAIR_COLUMNS).agg(
        F.expr("count(*) AS shared")
    )
    return overlap_counts.filter(f"shared >= {overlap.required}")


def _filter_by_estimated_overlap(
    family: SetFamily, candidates: DataFrame, overlap: _OverlapThreshold
) -> DataFrame:
    sketch_agg = F.theta_sketch_agg("digest", SKETCH_BITS).alias("sketch")
    candidates = checkpoint(candidates)
    members = _get_set_members(
        family, candidates.selectExpr("explode(array(set_id, other_set_id))")
    )
    sketches = materialize_with_stats(
        _repartition_by_set(members).groupBy("set_id").agg(sketch_agg)
    )
    with_left_sketch = lookup_join(candidates, sketches, ["set_id"])
    pairs = lookup_join(
        with_left_sketch, _with_other_prefix(sketches), ["other_set_id"]
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch", "other_sketch")
    )
    estimates = pairs.select(
        *_PAIR_COLUMNS, F.least(intersection_size, "size", "other_size").alias("shared")
    )
    error_margin = (
        f"IF(greatest(size, other_size) > {2**SKETCH_BITS}, {_SKETCH_ERROR_MARGIN}, 0)"
    )
    return estimates.filter(f"shared * (1 + {error_margin}) >= {overlap.required}")
