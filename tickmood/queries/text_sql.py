"""DuckDB reference SQL for the queries in :mod:`tickmood.queries.text`."""

from tickmood.queries.sql_parts import ARTICLES

_TOKEN_PATTERN = r"[\p{L}\p{N}_]+|[^\p{Z}\x09-\x0d\x85]"
_WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"

DESCRIPTIONS = f"(SELECT msg_id AS id, description AS text FROM {ARTICLES} WHERE description IS NOT NULL)"
LABELLED_TEXTS = (
    "(SELECT line_id AS id, text FROM labelled_news WHERE text IS NOT NULL)"
)


def lower(text: str) -> str:
    """Return SQL for Unicode lowercasing, including the dotted I and final sigma rules that DuckDB omits."""
    cased = r"\p{Lu}\p{Ll}\p{Lt}"
    return rf"lower(regexp_replace(replace({text}, 'İ', 'i' || chr(775)), '([{cased}])Σ($|[^{cased}])', '\1ς\2', 'g'))"


def seeded_random_sql(seed: int, id_col: str) -> str:
    """Return SQL that hashes a seed and an ID to a deterministic pseudorandom value in [0, 1)."""
    return f"('0x' || left(md5('{seed}:' || {id_col}), 8))::BIGINT / 4294967296"


def lemmatize_sql(documents: str, keep_punctuation: bool = True) -> str:
    """Return SQL that explodes documents into one row per lemmatized token, excluding stop words."""
    return f"""(
        SELECT id, pos, coalesce(lemma, token) AS token, lemma IS NOT NULL AS listed
        FROM (
            SELECT id, unnest(tokens) AS token, unnest(range(len(tokens))) AS pos
            FROM (SELECT id, regexp_extract_all(text, '{_TOKEN_PATTERN}') AS tokens FROM {documents}))
        LEFT JOIN lexicon ON word = token
        WHERE {lower("token")} NOT IN (SELECT word FROM lexicon WHERE is_stop)
            AND ({keep_punctuation} OR NOT regexp_full_match(token, '[[:punct:]]')))"""


def _clean_text_sql(documents: str, id_col: str, keep_punctuation: bool) -> str:
    return f"""
        SELECT id AS {id_col}, coalesce(string_agg(token, ' ' ORDER BY pos), '') AS clean_text,
            count(token)::INTEGER AS n_tokens, (count(*) FILTER (NOT listed))::INTEGER AS n_unlisted
        FROM {documents} LEFT JOIN {lemmatize_sql(documents, keep_punctuation)} USING (id) GROUP BY id"""


def explode_terms_sql(cleaned_documents: str) -> str:
    """Return SQL that explodes cleaned documents into one row per occurrence of a unigram or bigram ``term``."""
    return f"""(
        SELECT *, unnest(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS term
        FROM (SELECT *, regexp_extract_all({lower("clean_text")}, '{_WORD_PATTERN}') AS words FROM {cleaned_documents}))"""


ARTICLE_TOKENS = f"""
SELECT id AS msg_id, regexp_extract_all(text, '{_TOKEN_PATTERN}') AS tokens, len(tokens)::INTEGER AS n_tokens
FROM {DESCRIPTIONS}"""

CLEAN_CORPUS = f"SELECT * EXCLUDE (n_unlisted) FROM ({_clean_text_sql(LABELLED_TEXTS, 'line_id', False)})"

CLEAN_ARTICLES = _clean_text_sql(DESCRIPTIONS, "msg_id", True)

HOLDOUT_SPLIT = f"""
SELECT line_id, (list_position(['negative', 'neutral', 'positive'], sentiment) - 1)::INTEGER AS label,
    [label = 0, label = 1, label = 2]::INTEGER[] AS one_hot,
    CASE WHEN {seeded_random_sql(0, "line_id")} < 0.2 THEN 'test' ELSE 'train' END AS split
FROM labelled_news WHERE text IS NOT NULL AND sentiment IN ('negative', 'neutral', 'positive')"""

_SPLIT_CORPUS = f"(SELECT line_id, split, clean_text FROM ({HOLDOUT_SPLIT}) JOIN ({CLEAN_CORPUS}) USING (line_id))"

VOCABULARY = f"""
WITH training AS (SELECT * FROM {_SPLIT_CORPUS} WHERE split = 'train')
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_index, term_count, doc_count
FROM (
    SELECT term, count(*) AS term_count, count(DISTINCT line_id) AS doc_count FROM {explode_terms_sql("training")}
    GROUP BY term HAVING 10 * doc_count <= 9 * (SELECT count(*) FROM training)
    ORDER BY term_count DESC, term LIMIT 4000)"""

TERM_COUNTS = f"""
SELECT line_id, term_index, term, split, count(*)::INTEGER AS n
FROM {explode_terms_sql(_SPLIT_CORPUS)} JOIN ({VOCABULARY}) USING (term) GROUP BY ALL"""

_INDEXED_WORDS = f"regexp_extract_all({lower('clean_text')}, '(?:[^ [:punct:]]|'')+')"

WORD_INDEX = f"""
SELECT word, (row_number() OVER (ORDER BY count(*) DESC, word))::INTEGER AS word_id, count(*) AS word_count
FROM (SELECT unnest({_INDEXED_WORDS}) AS word FROM ({CLEAN_CORPUS}))
GROUP BY word QUALIFY word_id < 10000"""

WORD_SEQUENCES = f"""
WITH worded AS (SELECT msg_id, {_INDEXED_WORDS} AS words FROM ({CLEAN_ARTICLES})),
known AS (
    SELECT msg_id, list(word_id ORDER BY pos) AS ids
    FROM (SELECT msg_id, unnest(words) AS word, unnest(range(len(words))) AS pos FROM worded)
    JOIN ({WORD_INDEX}) USING (word) GROUP BY msg_id)
SELECT msg_id, coalesce(ids[greatest(len(ids) - 3999, 1):], []) AS word_ids,
    coalesce(len(ids), 0)::INTEGER AS n_known, (4000 - len(word_ids))::INTEGER AS n_padding
FROM worded LEFT JOIN known USING (msg_id)"""

SEQUENCE_LABELS = f"""
WITH sequences AS MATERIALIZED ({WORD_SEQUENCES}),
placed AS (
    SELECT msg_id, unnest(word_ids) AS word_id, 1 + unnest(range(n_padding + 1, 4001)) % 3 AS weight FROM sequences),
means AS (
    SELECT msg_id, [sum(weight * w_negative), sum(weight * w_neutral), sum(weight * w_positive)] AS sums,
        sum(weight) AS total
    FROM placed LEFT JOIN (FROM ({WORD_INDEX}) JOIN lexicon USING (word)) USING (word_id) GROUP BY msg_id)
SELECT msg_id, n_words, pooled, [exp(x) / list_sum([exp(y) FOR y IN pooled]) FOR x IN pooled] AS scores,
    ['Negative', 'Neutral', 'Positive'][list_position(pooled, list_max(pooled))] AS raw_sentiment
FROM (
    SELECT msg_id, len(word_ids)::INTEGER AS n_words, [coalesce(sums[i] / total, 0) FOR i IN [1, 2, 3]] AS pooled
    FROM sequences LEFT JOIN means USING (msg_id))"""
