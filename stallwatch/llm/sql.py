"""Brute-force DuckDB reference SQL for testing the corpus queries that have exact results."""

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_ASCII_LOWER = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_CONNECTED_COMPONENTS = """
reachable(node, other) AS (
    SELECT a, b FROM links
    UNION
    SELECT node, b FROM reachable JOIN links ON a = other
),
components AS (SELECT node, min(other) AS smallest FROM reachable GROUP BY node)
"""

QUALITY_BASE_COUNTS = rf"""
WITH split AS (SELECT doc_id, coalesce(text, '') AS text, {_WORDS.format(text="text")} AS words FROM documents),
windows AS (
    SELECT doc_id, start, words[start:start + 2] AS phrase FROM split, unnest(range(1, len(words) - 1)) AS t(start)
),
repeated AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(3) AS t(step) GROUP BY doc_id),
counts AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
        coalesce(n, 0) AS n_repeat_words
    FROM split LEFT JOIN covered USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM counts
"""

REPEATED_SPAN_REMOVALS = f"""
WITH split AS (SELECT doc_id, {_WORDS.format(text="text")} AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 11)) AS start,
        unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, len(words) - 11)]) AS passage
    FROM split
),
repeated AS (SELECT doc_id, start FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
removed AS (SELECT DISTINCT doc_id, start + step AS position FROM repeated, range(13) AS t(step)),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM split),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY position) AS text
    FROM placed ANTI JOIN removed USING (doc_id, position) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

DOCUMENT_DUPLICATE_GROUPS = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS.format(text=_ASCII_LOWER)} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM split WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT x.doc_id AS a, y.doc_id AS b FROM sized x JOIN sized y USING (shingle)
    GROUP BY a, b, x.size, y.size HAVING 100 * count(*) >= 80 * (x.size + y.size - count(*))
),
{_CONNECTED_COMPONENTS}
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = split.doc_id) AS n_shingles,
    coalesce(smallest, doc_id) AS component_id, doc_id = component_id AS kept
FROM split LEFT JOIN components ON node = doc_id
"""

EMBEDDING_DUPLICATE_GROUPS = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x, usable y
    WHERE CASE WHEN len(x.vector) = len(y.vector) THEN list_cosine_similarity(x.vector, y.vector) >= 0.9 END
),
{_CONNECTED_COMPONENTS}
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id AND b <> vec_id) AS n_links,
    coalesce(smallest, vec_id) AS component_id, vec_id = component_id AS kept
FROM embeddings LEFT JOIN components ON node = vec_id
"""
