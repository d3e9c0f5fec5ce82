"""Brute-force DuckDB SQL reference implementations of selected corpus queries."""

EMBEDDING_GROUPS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS MATERIALIZED (
    SELECT a.vec_id AS a, b.vec_id AS b
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.v) = len(b.v) AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.v, b.v) >= 0.93
),
reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT links.b, other FROM reached JOIN links ON links.a = reached.vec_id WHERE other < links.b
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
    min(other) AS component_id,
    min(other) = vec_id AS kept
FROM reached
GROUP BY vec_id
"""

QUALITY_RULE_VERDICTS = r"""
WITH docs AS MATERIALIZED (
    SELECT
        row_number() OVER () AS n, doc_id, source, coalesce(text, '') AS body, md5(text) AS page,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
windows AS (
    SELECT n, start, count(*) OVER (PARTITION BY n, shingle) AS occurrences
    FROM (
        SELECT n, unnest(range(1, len(words) - 1)) AS start,
            unnest(list_transform(range(1, len(words) - 1), lambda i: array_to_string(words[i:i + 2], ' '))) AS shingle
        FROM docs
    )
),
repeats AS (
    SELECT n, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT n, unnest([start, start + 1, start + 2]) AS place FROM windows WHERE occurrences > 1)
    GROUP BY n
),
lines AS (
    SELECT
        n, source, page, line, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS n_words,
        IF(
            regexp_matches(line, '\pL'),
            regexp_replace(regexp_replace(lower(line), '[\p{P}\p{Z}\x09-\x0D]+', '', 'g'), '[0-9]+', '0', 'g'),
            array_to_string(regexp_extract_all(line, '[^\x20\x09-\x0D]+'), ' ')
        ) AS bare
    FROM (SELECT n, source, page, unnest(string_split(body, chr(10))) AS line FROM docs)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') AND NOT regexp_matches(line, '-----(BEGIN|END) [A-Z ]{1,50}-----')
),
spread AS (
    SELECT
        *,
        count(DISTINCT page) OVER (PARTITION BY source, bare) AS pages,
        pages > 100 OR pages >= 5 AND pages > 0.01 * count(DISTINCT page) OVER (PARTITION BY source) AS removed
    FROM lines
),
line_counts AS (
    SELECT
        n,
        count(*) - count(DISTINCT line) AS n_dup_lines,
        count(*) FILTER (removed) AS n_lines_removed,
        sum(n_words) FILTER (removed) AS n_words_removed
    FROM spread
    GROUP BY n
),
counts AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        coalesce(n_dup_lines, 0) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words,
        coalesce(n_lines_removed, 0) AS n_lines_removed,
        coalesce(n_words_removed, 0)::BIGINT AS n_words_removed
    FROM docs LEFT JOIN repeats USING (n) LEFT JOIN line_counts USING (n)
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND (n_words_removed = 0 OR n_words - n_words_removed >= greatest(20, 0.3 * n_words)) AS kept,
    n_lines_removed, n_words_removed
FROM counts
"""

DEDUPLICATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS pos
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM lines
),
judged AS (SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""


def _nearest_centroids_sql(number: int) -> str:
    return f"""
nearest_{number} AS MATERIALIZED (
    SELECT vec_id, label, part, entry, point,
        list_sum(list_transform(point, lambda x, i: (x - centre[i]) * (x - centre[i]))) AS distance
    FROM parts JOIN codebooks_{number} USING (part)
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
)"""


def _lloyd_iteration_sql(number: int) -> str:
    return f"""{_nearest_centroids_sql(number)},
codebooks_{number + 1} AS MATERIALIZED (
    SELECT part, entry, coalesce(moved, centre) AS centre
    FROM codebooks_{number} LEFT JOIN (
        SELECT part, entry, list(mean ORDER BY place) AS moved
        FROM (
            SELECT part, entry, place, floor(sum(x) / count(*))::BIGINT AS mean
            FROM (SELECT part, entry, unnest(point) AS x, generate_subscripts(point, 1) AS place FROM nearest_{number})
            GROUP BY ALL
        )
        GROUP BY ALL
    ) USING (part, entry)
)"""


COMPRESSED_VECTORS = f"""
WITH parts AS MATERIALIZED (
    SELECT vec_id, label, part, v[part * len(v) // 4 + 1:(part + 1) * len(v) // 4] AS point
    FROM (
        SELECT vec_id, label, unnest(range(4)) AS part,
            list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)::BIGINT) AS v
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
    )
),
codebooks_0 AS MATERIALIZED (
    SELECT part, row_number() OVER (PARTITION BY part ORDER BY vec_id) - 1 AS entry, point AS centre
    FROM parts QUALIFY entry < 256
),{",".join(map(_lloyd_iteration_sql, range(4)))},{_nearest_centroids_sql(4)}
SELECT
    vec_id,
    string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
    sum(distance)::BIGINT AS error,
    (sum(sum(distance)) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(array_to_string(centre, ','), ',' ORDER BY part, entry)) FROM codebooks_4)
        AS codebooks_sha256
FROM nearest_4
GROUP BY vec_id, label
"""
