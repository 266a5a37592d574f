"""DuckDB reference queries for some of the `jobs`, covering the output that SQL can express."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

TEXT_COUNTS = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS} AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
        unnest([words[s:s + 4] FOR s IN range(1, len(words) - 3)]) AS passage
    FROM split),
repeated AS (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(5) t(step) GROUP BY ALL)
SELECT doc_id, len(words) AS n_words, length(array_to_string(words, '')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)"""

SIMILAR_DOCUMENT_GROUPS = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([words[s:s + 3] FOR s IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM (SELECT doc_id, {_WORDS} AS words FROM lowered) WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS both_have
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * both_have >= 85 * (a.n + b.n - both_have)),
reached AS (
    SELECT doc_id, doc_id AS one FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links USING (one))
SELECT doc_id, n AS n_shingles, min(one) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""

SIMILAR_VECTOR_GROUPS = """
WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.vec_id AS one, b.vec_id AS other FROM embeddings a JOIN embeddings b
    ON a.vec_id <> b.vec_id
        AND list_cosine_similarity(a.embedding::DOUBLE[], b.embedding::DOUBLE[]) >= 0.9),
reached AS (
    SELECT vec_id, vec_id AS one FROM embeddings
    UNION SELECT vec_id, other FROM reached JOIN links USING (one))
SELECT vec_id, (SELECT count(*) FROM links WHERE links.one = vec_id) AS n_links,
    min(one) AS component_id, vec_id = min(one) AS kept
FROM reached GROUP BY vec_id"""

SOURCE_SIZES = f"""
SELECT doc_id, len({_WORDS}) AS size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM documents"""
