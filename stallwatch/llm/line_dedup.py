"""Remove exact and near-duplicate lines using a deletion-neighbourhood join.

A variant of a line replaces one character with a gap, or inserts a gap between two characters. Two lines
are within one edit if and only if they share a variant, so all lines with the same variant match each other.
Each line therefore only needs to be compared with the earliest line for each of its variants.

A line has twice as many variants as characters, and very few are shared, so they are generated from
coarse to fine: first half the line is deleted, then a segment of that half, then one character. A coarse
variant that is unique to one line cannot produce a shared fine variant, so it is pruned.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    array_size,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    isnotnull,
    length,
    levenshtein,
    lit,
    map_from_arrays,
    map_from_entries,
    map_values,
    map_zip_with,
    posexplode,
    reverse,
    sequence,
    size,
    split,
    sqrt,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from stallwatch.llm.frames import row_key, with_lookup
from stallwatch.operators.joins import broadcast_if_small, salted_join
from stallwatch.sources.scratch import materialize, scratch_scope

GAP = "\n"
GAP_WIDTHS = (0, 1)


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_fuzzy_chars: int = 12,
    count_as: str = "n_lines_removed",
) -> DataFrame:
    """Remove lines within `max_edits` character edits of an earlier line from `text`, and add the removed count.

    Lines are split on "\\n" and ordered by `doc_id`, then by position. Matching runs against the input, so a
    removed line can still match later ones. Lines shorter than `min_fuzzy_chars` require an exact match, since
    one edit can turn them into a different word. Each edit beyond the first multiplies the cost by the line length.

    Blank lines and null texts are preserved, and a text with all its lines removed becomes empty. Rows
    with a null id are not compared. Identical rows get identical results; different texts with the same id
    are ordered by text hash.
    """
    removals = find_repeated_lines(docs, max_edits, min_fuzzy_chars)

    def remove_lines(positions: Column) -> Column:
        indexed_lines = transform(
            split("text", "\n"), lambda line, index: struct(index, line)
        )
        removal_flags = map_from_arrays(
            positions, array_repeat(lit(True), size(positions))
        )
        lines = map_zip_with(
            map_from_entries(indexed_lines),
            removal_flags,
            lambda _, line, flag: when(flag.isNull(), line),
        )
        text = when(positions.isNull(), col("text")).otherwise(
            array_join(map_values(lines), "\n")
        )
        return struct(
            text.alias("text"), coalesce(array_size(positions), lit(0)).alias(count_as)
        )

    return with_lookup(docs, row_key(), removals, remove_lines)


def find_repeated_lines(
    docs: DataFrame, max_edits: int, min_fuzzy_chars: int
) -> DataFrame:
    """Return the line positions that `dedup_lines` removes from each document, as (`key`, `numbers`)."""
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    docs = docs.filter(isnotnull("doc_id")).select(row_key().alias("key"), "text")
    with scratch_scope(docs.sparkSession) as keep:
        lines = docs.select(
            "key", posexplode(split("text", "\n")).alias("number", "line")
        )
        lines = lines.filter(col("line").rlike(r"\S")).select(
            struct("key", "number").alias("place"), "line"
        )
        digest = struct(
            xxhash64("line").alias("high"), xxhash64(lit(1), "line").alias("low")
        )
        half_keys = when(
            lit(max_edits > 0) & (length("line") >= min_fuzzy_chars),
            _half_variant_keys(),
        )
        fingerprints = materialize(
            _expand_gap_forms(lines, max_edits).select(
                "place", digest.alias("digest"), half_keys.alias("halves")
            )
        )
        first_occurrences = fingerprints.groupBy("digest", "halves").agg(
            F.min("place").alias("place"), count("*").alias("copies")
        )
        first_occurrences = materialize(first_occurrences)
        repeated_digests = first_occurrences.filter("copies > 1").select(
            "digest", col("place").alias("earliest")
        )
        exact_duplicates = salted_join(
            fingerprints.select("place", "digest"), repeated_digests, ["digest"]
        ).filter("place > earliest")
        near_duplicates = _find_near_duplicate_lines(
            docs,
            first_occurrences.select("place", explode("halves").alias("variant")),
            max_edits,
        )
        return keep(
            _group_positions_by_document(
                exact_duplicates.select("place").union(near_duplicates)
            )
        )


def _find_near_duplicate_lines(
    docs: DataFrame, half_variants: DataFrame, max_edits: int
) -> DataFrame:
    """Return the position (`place`) of each distinct line that is within `max_edits` of an earlier line."""
    shared_halves = _find_shared_variants(half_variants)
    candidate_positions = materialize(
        _group_positions_by_document(
            salted_join(half_variants, shared_halves, ["variant"], "semi")
        )
    )
    candidates = docs.join(broadcast_if_small(candidate_positions), "key").select(
        "key", "numbers", split("text", "\n").alias("lines")
    )
    candidates = candidates.select("key", "lines", explode("numbers").alias("number"))
    lines = materialize(
        candidates.select(
            struct("key", "number").alias("place"), expr("lines[number]").alias("line")
        )
    )

    root_variants = _expand_gap_forms(lines, max_edits).select(
        "place", col("form").alias("deleted"), lit(0).alias("variant")
    )
    root_variants = root_variants.withColumn("width", explode(lit([*GAP_WIDTHS])))
    num_gaps = _gap_count(col("deleted"), col("width"))
    coarse = _refine_variants(root_variants, num_gaps / 2).join(
        shared_halves, "variant", "semi"
    )
    medium = materialize(_refine_variants(coarse, sqrt(num_gaps)))
    fine = materialize(
        _refine_variants(
            medium.join(_find_shared_variants(medium), "variant", "semi"), lit(1)
        ).select("place", "variant")
    )

    first_occurrences = fine.groupBy("variant").agg(
        F.min("place").alias("earliest"), count("*").alias("lines")
    )
    pairs = salted_join(
        fine, first_occurrences.filter("lines > 1"), ["variant"]
    ).filter("place > earliest")
    pairs = pairs.select("place", "earliest").distinct().join(lines, "place")
    pairs = pairs.join(lines.toDF("earliest", "earlier_line"), "earliest")
    return pairs.filter(
        is_within_edit_distance(col("line"), col("earlier_line"), max_edits)
    ).select("place")


def is_within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Check whether the Levenshtein distance is at most `max_edits`.

    The comparison takes quadratic time, so the common prefix and suffix are stripped first. This does not
    change the distance.
    """

    def strip_prefix_and_reverse(pair: Column, _: Column) -> Column:
        def extend_prefix(prefix_length: Column, step: Column) -> Column:
            prefixes_match = F.left(pair[0], prefix_length + step) == F.left(
                pair[1], prefix_length + step
            )
            return when(prefixes_match, prefix_length + step).otherwise(prefix_length)

        prefix_length = aggregate(
            lit([2**bit for bit in reversed(range(30))]), lit(0), extend_prefix
        )
        return transform(pair, lambda line: reverse(substr(line, prefix_length + 1)))

    def is_within_threshold(pair: Column) -> Column:
        return levenshtein(pair[0], pair[1], max_edits) >= 0

    return aggregate(
        lit(["start", "end"]),
        array(left, right).cast("array<string>"),
        strip_prefix_and_reverse,
        is_within_threshold,
    )


def _expand_gap_forms(lines: DataFrame, max_edits: int) -> DataFrame:
    """Explode each line into one `form` per placement of its first `max_edits - 1` gaps."""
    forms = lines.withColumn("form", col("line"))
    for _ in range(max_edits - 1):
        forms = forms.withColumn("width", explode(lit([*GAP_WIDTHS])))
        forms = forms.withColumn(
            "at", explode(sequence(lit(0), length("form") - col("width")))
        )
        with_gap = concat(
            F.left("form", "at"), lit(GAP), substr("form", col("at") + col("width") + 1)
        )
        forms = forms.select("place", "line", with_gap.alias("form"))
    return forms


def _half_variant_keys() -> Column:
    """Return the keys that `_refine_variants` assigns to the halves of a `form`, as an array rather than rows."""
    keys = []
    for width in map(lit, GAP_WIDTHS):
        step = ceil(_gap_count(col("form"), width) / 2).cast("int")
        keys += [
            _variant_hash(lit(0), col("form"), width, offset, step)
            for offset in (lit(0), step)
        ]
    return array(*keys)


def _refine_variants(variants: DataFrame, gaps_per_segment: Column) -> DataFrame:
    """Split each variant into finer ones that delete one segment of its `deleted` text and restore the rest.

    A segment spans consecutive gap positions. Gaps of `width` 1 replace a character; gaps of width 0 fall
    between characters.
    """
    deleted, width, offset, step = map(col, ("deleted", "width", "at", "step"))
    segments = variants.withColumn("step", ceil(gaps_per_segment).cast("int"))
    segments = segments.withColumn(
        "at", explode(sequence(lit(0), _gap_count(deleted, width) - 1, step))
    )
    variant = _variant_hash(col("variant"), deleted, width, offset, step)
    segment = substr(deleted, offset + 1, step - 1 + width)
    return segments.select(
        "place", segment.alias("deleted"), variant.alias("variant"), "width"
    )


def _variant_hash(
    parent_hash: Column, deleted: Column, width: Column, offset: Column, step: Column
) -> Column:
    return xxhash64(
        parent_hash,
        _gap_count(deleted, width),
        F.left(deleted, offset),
        substr(deleted, offset + step + width),
    )


def _gap_count(text: Column, width: Column) -> Column:
    return length(text) - width + 1


def _find_shared_variants(variants: DataFrame) -> DataFrame:
    return materialize(
        variants.groupBy("variant").count().filter("count > 1").select("variant")
    )


def _group_positions_by_document(positions: DataFrame) -> DataFrame:
    return positions.groupBy(col("place.key").alias("key")).agg(
        collect_set("place.number").alias("numbers")
    )
