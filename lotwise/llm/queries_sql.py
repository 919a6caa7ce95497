"""DuckDB reference SQL for a subset of the queries. Expects views named after the input tables."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

_MIN_REACHABLE_SQL = """
reachable(id, other) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT reachable.id, links.b FROM reachable JOIN links ON links.a = reachable.other
),
components AS (SELECT id, min(other) AS component_id FROM reachable GROUP BY id)"""

BASE_QUALITY_STATISTICS = rf"""
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL} AS words FROM documents),
windows AS (
    SELECT doc_id, place, count(*) OVER (PARTITION BY doc_id, five) AS occurrences
    FROM (
        SELECT doc_id, unnest(range(1, len(words) - 3)) AS place,
               unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)])
                   AS five
        FROM texts
    )
),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n
    FROM (SELECT *, unnest(range(place, place + 5)) AS covered FROM windows)
    WHERE occurrences > 1
    GROUP BY doc_id
),
lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY doc_id
)
SELECT doc_id,
       len(words)::BIGINT AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g'))::BIGINT AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]'))::BIGINT AS n_symbols,
       coalesce(lines.n, 0) AS n_dup_lines,
       coalesce(repeats.n, 0) AS n_repeat_words,
       len(words) < 10 OR 100 * coalesce(repeats.n, 0) > 20 * len(words) AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN lines USING (doc_id)
"""

SHINGLE_COMPONENTS = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM lowered),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM texts WHERE len(words) > 0
),
nodes AS (
    SELECT doc_id AS id, count(shingle) AS size
    FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY x.doc_id, y.doc_id
),
links AS (
    SELECT a, b FROM common JOIN nodes x ON x.id = a JOIN nodes y ON y.id = b
    WHERE 100 * shared >= 85 * (x.size + y.size - shared)
),{_MIN_REACHABLE_SQL}
SELECT id AS doc_id, size AS n_shingles, component_id, id = component_id AS kept
FROM nodes JOIN components USING (id)
"""

COSINE_COMPONENTS = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings),
directions AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector)
      AND len([x FOR x IN vector IF x <> 0]) > 0
),
links AS (
    SELECT x.id AS a, y.id AS b FROM directions x JOIN directions y
    ON x.id <> y.id AND list_cosine_similarity(x.vector, y.vector) >= 0.95
),{_MIN_REACHABLE_SQL}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links,
       component_id, id = component_id AS kept
FROM components
"""
