"""Brute-force DuckDB SQL reference implementations of selected queries in :mod:`tickmood.llm.queries`."""

from tickmood.llm.quality_rules import MENU_LABELS, BOILERPLATE_PHRASES

JACCARD_COMPONENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, shingle
    FROM (
        SELECT *, concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text)
            AS shingle
        FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place))
    WHERE place <= greatest(n_words - 4, 0)),
sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT x.doc_id AS one, y.doc_id AS other, count(*) AS common
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = one JOIN sizes y ON y.doc_id = other
    WHERE 100 * common >= 85 * (x.n_shingles + y.n_shingles - common)),
reach (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, n_shingles, min(reached) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL"""

EXACT_DUPLICATES = r"""
SELECT doc_id, first_value(doc_id) OVER (copies ORDER BY n_code_points DESC, doc_id) AS keep_id,
    count(*) OVER copies AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM (
    SELECT doc_id, length(coalesce(text, '')) AS n_code_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents)
WINDOW copies AS (PARTITION BY content)"""

HIGHEST_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding))
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM (
    SELECT query.vec_id AS query_id, candidate.vec_id, list_dot_product(query.vector, candidate.vector)::BIGINT AS score
    FROM vectors query, vectors candidate WHERE query.vec_id % 100 = 0 AND query.vec_id <> candidate.vec_id)
QUALIFY rank <= 10"""

ARCHIVED_PAGES = """
SELECT page_id, payload_bytes, sha1(payload) AS payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM (
    SELECT *, strlen(payload) AS payload_bytes,
        CASE WHEN payload_bytes >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))"""

TEXT_MEASURES = r"""
WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]'))
            AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text || ' '
        || lead(word, 3) OVER text || ' ' || lead(word, 4) OVER text AS five
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(five) OVER (PARTITION BY doc_id, five) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + ahead) AS n FROM repeated, range(5) steps (ahead) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM worded LEFT JOIN covered USING (doc_id)"""

_SENTENCE_END = r"""[.!?…:;。！？؟।][\s"''’”“»)\]」』]*"""

QUALITY_RULE_RESULTS = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
measured AS (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS words,
        length(regexp_replace(line, '[\x20\x09-\x0D]', '', 'g')) AS chars,
        len(regexp_extract_all(line, '[#*$%&|<>!]')) AS marks,
        len(regexp_extract_all(line, '\s[|>»›•·/]\s')) AS separators,
        place > min(place) OVER (PARTITION BY doc_id, line) AS is_copy
    FROM lines),
judged AS (
    SELECT *, CASE
        WHEN words = 0 THEN NULL
        WHEN is_copy OR words <= 30 AND regexp_matches(line, '{"|".join(BOILERPLATE_PHRASES)}', 'i') THEN 'boilerplate'
        WHEN separators >= 2 AND 5 * separators >= words THEN 'navigation'
        WHEN regexp_full_match(line, '[^\pL\pN]*(({"|".join(MENU_LABELS)})[^\pL\pN]*)+', 'i') THEN 'navigation'
        WHEN marks > words THEN 'punctuation'
        WHEN words > 30 AND regexp_matches(line, '{_SENTENCE_END}\S+\s*$') THEN NULL
        WHEN NOT regexp_matches(line, '{_SENTENCE_END}$') THEN 'punctuation' END AS rule
    FROM measured),
cleaned AS (
    SELECT doc_id, coalesce(sum(chars) FILTER (rule IS NOT NULL), 0)::BIGINT AS lost_chars,
        count(*) FILTER (rule = 'boilerplate') AS n_boilerplate_lines,
        count(*) FILTER (rule = 'navigation') AS n_navigation_lines,
        count(*) FILTER (rule = 'punctuation') AS n_punctuation_lines,
        sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (rule IS NULL), '')) AS clean_sha256
    FROM judged GROUP BY doc_id)
SELECT measures.*, NOT base_failed AND 2 * lost_chars <= word_chars AS kept, cleaned.* EXCLUDE (doc_id, clean_sha256),
    CASE WHEN n_words < 10 THEN 'short' WHEN base_failed THEN 'repetitive' WHEN NOT kept THEN 'lost' END AS reason,
    clean_sha256
FROM ({TEXT_MEASURES}) measures JOIN cleaned USING (doc_id)"""
