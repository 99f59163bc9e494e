"""Near-duplicate detection using MinHash LSH with tensored banding.

Standard banding computes new hashes for every LSH table. Here each document has two small collections of
half keys, and each table combines one half key from each (Andoni and Indyk, SODA 2006). Twelve half keys of
three hashes per collection give 144 tables from 72 hashes instead of 864. The false negative rate is four
in ten thousand at Jaccard similarity 0.8, and less than one in a million at 0.9.

Buckets are never expanded into all pairs. Each member is compared with the bucket's leader, which
resolves a group of duplicates of any size in linear time. If the members of a bucket still fall into
different groups, an exact prefix filter generates the remaining candidate pairs among them.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    first,
    floor,
    isnotnull,
    posexplode,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from stallwatch.llm.components import find_connected_components
from stallwatch.llm.frames import get_unused_column_name
from stallwatch.llm.words import GOLDEN_GAMMA, TokenizedTexts, mix64, batched_text_udf
from stallwatch.operators.joins import SaltedRows, broadcast_if_small, salted_join
from stallwatch.operators.matrices import from_matrix, to_list_array
from stallwatch.sources.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters: two collections of `half_keys` half keys, each of `hashes_per_half` MinHash values."""

    half_keys: int = 12
    hashes_per_half: int = 3

    def recall(self, similarity: float) -> float:
        """Return the probability that two documents with this Jaccard similarity collide in at least one table."""
        return (1 - (1 - similarity**self.hashes_per_half) ** self.half_keys) ** 2


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    banding: Banding = Banding(),
) -> DataFrame:
    """Cluster near-duplicates and return (`doc_id`, `n_shingles`, `component_id`, `kept`) for every row.

    A document's shingle set holds its distinct n-grams of `shingle_words` words, after ASCII lowercasing; a
    shorter text is one shingle. Two documents match if their exact Jaccard similarity is at least `min_percent`
    percent. `component_id` is the smallest id in the connected component, and that document is marked `kept`.

    A text without words has an empty set and no matches. A row with a null id has no matches, a null
    component, and is kept. Rows that share an id count as one document, which can match on any of its texts.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be positive and min_percent between 1 and 100"
        )
    docs = docs.select(col("doc_id").cast("long"), "text")
    with scratch_scope(docs.sparkSession) as persist_result:
        signatures = docs.select(
            "doc_id", _minhash_signature(shingle_words, banding).alias("signature")
        )
        signatures = materialize(signatures.select("doc_id", "signature.*"))
        eligible_docs = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
        unique_docs = eligible_docs.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), first("halves").alias("halves")
        )
        unique_docs = materialize(unique_docs)
        canonical_ids = unique_docs.select("digest", col("doc_id").alias("b"))
        exact_matches = salted_join(
            eligible_docs.select("digest", col("doc_id").alias("a")),
            canonical_ids,
            ["digest"],
        )

        bucket_members = _assign_lsh_buckets(unique_docs, banding)
        leader_pairs = materialize(
            bucket_members.select(
                col("doc_id").alias("a"), col("leader").alias("b")
            ).distinct()
        )
        candidate_ids = materialize(
            leader_pairs.select(explode(array("a", "b")).alias("doc_id")).distinct()
        )
        candidates = docs.join(
            broadcast_if_small(candidate_ids), "doc_id", "semi"
        ).distinct()
        shingle_sets = materialize(
            candidates.select(
                "doc_id", _shingle_hashes(shingle_words).alias("shingles")
            )
        )
        edges = materialize(
            _verify_candidate_pairs(leader_pairs, shingle_sets, min_percent)
        )

        unresolved = materialize(
            shingle_sets.join(
                _find_unresolved_members(
                    bucket_members, find_connected_components(edges)
                ),
                "doc_id",
            )
        )
        extra_edges = _verify_candidate_pairs(
            _generate_candidate_pairs(unresolved, min_percent),
            unresolved.drop("group"),
            min_percent,
        )
        components = find_connected_components(
            materialize(
                edges.union(extra_edges).union(
                    exact_matches.filter("a <> b").select("a", "b")
                )
            )
        )

        clustered = signatures.join(
            components.toDF("doc_id", "component_id"), "doc_id", "left"
        )
        component_id = coalesce("component_id", "doc_id")
        is_canonical = component_id.eqNullSafe(col("doc_id"))
        return persist_result(
            clustered.select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                is_canonical.alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return the rows that `group_near_duplicates` marks as kept, with all their columns.

    Rows that share an id are deduplicated to the one whose text sorts first. All rows with a null id are kept.
    """
    groups = group_near_duplicates(docs, shingle_words, min_percent)
    duplicate_id_col = get_unused_column_name(docs, "dropped")
    rank_col = get_unused_column_name(docs, "rank")
    id_window = Window.partitionBy("doc_id").orderBy(asc_nulls_last("text"))
    first_per_id = (
        docs.filter(isnotnull("doc_id"))
        .withColumn(rank_col, row_number().over(id_window))
        .filter(col(rank_col) == 1)
    )
    duplicate_ids = groups.filter(~col("kept")).select(
        col("doc_id").alias(duplicate_id_col)
    )
    return (
        first_per_id.drop(rank_col)
        .join(duplicate_ids, col("doc_id") == col(duplicate_id_col), "anti")
        .union(docs.filter("doc_id IS NULL"))
    )


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    window_starts, shingles = words.windows(word_hashes, shingle_words)
    shingle_sets = []
    for text_idx, (start, end) in enumerate(
        pairwise(np.searchsorted(window_starts, words.bounds))
    ):
        if start == end:
            hashes = word_hashes[words.bounds[text_idx] : words.bounds[text_idx + 1]]
            shingle_sets.append(
                np.array(
                    [xxhash.xxh3_64_intdigest(hashes.tobytes())] if len(hashes) else [],
                    np.uint64,
                )
            )
        else:
            hashes = np.sort(shingles[start:end])
            shingle_sets.append(hashes[np.append(True, hashes[1:] != hashes[:-1])])
    return shingle_sets


def _shingle_hashes(shingle_words: int) -> Column:
    def hash_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = compute_shingle_sets(texts, shingle_words)
        return to_list_array(
            np.concatenate(shingle_sets).view(np.int64),
            np.array([len(hashes) for hashes in shingle_sets]),
        )

    return batched_text_udf(hash_shingles, "array<long>")("text")


def _minhash_signature(shingle_words: int, banding: Banding) -> Column:
    """Return a struct of the shingle set's size, its 128-bit digest, and both half-key collections concatenated."""
    hash_indices = np.arange(
        1, 2 * banding.half_keys * banding.hashes_per_half + 1, dtype=np.uint64
    )
    permutations = (mix64(hash_indices * GOLDEN_GAMMA) | 1).reshape(
        -1, banding.hashes_per_half
    )

    def compute_signatures(texts: pa.Array) -> pa.Array:
        shingle_sets = compute_shingle_sets(texts, shingle_words)
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        shingles = np.concatenate(shingle_sets)
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        half_keys = np.zeros((len(shingle_sets), len(permutations)), np.uint64)
        for slot, multipliers in enumerate(permutations):
            key = np.zeros(len(starts), np.uint64)
            for multiplier in multipliers:
                key = mix64(key + np.minimum.reduceat(shingles * multiplier, starts))
            half_keys[sizes > 0, slot] = key
        digests = pa.array(
            [xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets]
        )
        columns = [pa.array(sizes), digests, from_matrix(half_keys.view(np.int64))]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "digest", "halves"])

    return batched_text_udf(
        compute_signatures, "n_shingles long, digest binary, halves array<long>"
    )("text")


def _assign_lsh_buckets(unique_docs: DataFrame, banding: Banding) -> DataFrame:
    """Return (`bucket`, `doc_id`, `leader`) for every bucket member except the leader.

    Only half keys shared with another document are combined into bucket keys. The leader is the member
    whose half keys are most frequent, which in a cluster of edited copies is the unedited original.
    """
    half_keys = unique_docs.select("doc_id", posexplode("halves").alias("slot", "half"))
    shared_keys = materialize(half_keys.groupBy("half").count().filter("count > 1"))
    in_first_collection = col("slot") < banding.half_keys
    keys_by_doc = (
        salted_join(half_keys, shared_keys, ["half"])
        .groupBy("doc_id")
        .agg(
            collect_set(when(in_first_collection, col("half"))).alias("firsts"),
            collect_set(when(~in_first_collection, col("half"))).alias("seconds"),
            (-F.sum("count")).alias("rarity"),
        )
    )
    members = materialize(keys_by_doc).withColumn("first", explode("firsts"))
    members = members.withColumn("second", explode("seconds"))
    members = members.select(
        xxhash64("first", "second").alias("bucket"), "doc_id", "rarity"
    )
    leader = F.min(struct("rarity", "doc_id"))["doc_id"]
    leaders = (
        members.groupBy("bucket")
        .agg(leader.alias("leader"), count("*").alias("size"))
        .filter("size > 1")
    )
    joined = salted_join(
        members.drop("rarity"), materialize(leaders.drop("size")), ["bucket"]
    )
    return materialize(joined.filter("doc_id <> leader"))


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Filter materialized pairs (`a`, `b`) by exact Jaccard similarity. Either join key may be skewed."""
    with_right_set = salted_join(pairs, shingle_sets.toDF("b", "right"), ["b"])
    with_both_sets = SaltedRows(with_right_set, ["a"], same_keys=pairs).join(
        shingle_sets.toDF("a", "left")
    )
    intersection_size = size(array_intersect("left", "right")).cast("long")
    total_size = size("left").cast("long") + size("right")
    return with_both_sets.filter(
        (100 + min_percent) * intersection_size >= min_percent * total_size
    ).select("a", "b")


def _find_unresolved_members(
    bucket_members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return (`doc_id`, `group`) for the non-leader members of buckets where they still span multiple groups."""
    assignments = bucket_members.join(
        components.toDF("doc_id", "group"), "doc_id", "left"
    )
    assignments = materialize(
        assignments.select(
            "bucket", "doc_id", coalesce("group", "doc_id").alias("group")
        )
    )
    unresolved_buckets = (
        assignments.groupBy("bucket")
        .agg((F.min("group") < F.max("group")).alias("divided"))
        .filter("divided")
    )
    return (
        assignments.join(materialize(unresolved_buckets), "bucket", "semi")
        .select("doc_id", "group")
        .distinct()
    )


def _generate_candidate_pairs(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    """Return materialized candidate pairs (`a`, `b`) that include every match across different `group`s.

    The prefix filter orders shingles by ascending frequency, after those unique to one group. The overlap of two
    sets is bounded by the number of shingles from their first common one onward. This gives each shingle of a set
    a `reach`: the largest set size that could still match if it were the first in common (Xiao et al., WWW 2008).
    Documents that share only boilerplate have too low a `reach` on those shingles, and are never paired.
    """
    sized_sets = shingle_sets.withColumns(
        {"version": F.hash("shingles"), "size": size("shingles")}
    )
    shingles = sized_sets.withColumn("shingle", explode("shingles")).drop("shingles")
    in_multiple_groups = F.min("group") < F.max("group")
    counts = shingles.groupBy("shingle").agg(
        count("*").alias("count"), in_multiple_groups.alias("shared")
    )
    shared_shingles = salted_join(
        shingles, materialize(counts.filter("shared").drop("shared")), ["shingle"]
    )
    suffix_length = row_number().over(
        Window.partitionBy("doc_id", "version").orderBy(desc("count"), "shingle")
    )
    max_match_size = floor(
        suffix_length.cast("long") * (100 + min_percent) / min_percent
    ) - col("size")
    prefixes = shared_shingles.select(
        "shingle",
        "group",
        "doc_id",
        col("size").cast("long"),
        max_match_size.alias("reach"),
    )
    prefixes = materialize(
        prefixes.filter(100 * col("reach") >= min_percent * col("size"))
    )

    # The smaller set of a pair must have reach >= size. Join against per-group bounds before individual members
    # to avoid a self-join within a large group.
    prefix_index = prefixes.filter("reach >= size").toDF(
        "shingle", "other_group", "b", "other_size", "other_reach"
    )
    group_bounds = F.min("other_size").alias("other_size"), F.max("other_reach").alias(
        "other_reach"
    )
    size_filter = "other_size <= least(size, reach) AND size <= other_reach"
    probes = salted_join(
        prefixes,
        prefix_index.groupBy("shingle", "other_group").agg(*group_bounds),
        ["shingle"],
    )
    probes = materialize(
        probes.filter(f"group <> other_group AND {size_filter}").drop(
            "other_size", "other_reach"
        )
    )
    pairs = (
        probes.join(prefix_index, ["shingle", "other_group"])
        .filter(size_filter)
        .filter("other_size < size OR b < doc_id")
    )
    return materialize(pairs.select(col("doc_id").alias("a"), "b").distinct())
