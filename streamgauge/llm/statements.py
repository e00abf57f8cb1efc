"""DuckDB reference SQL for the expected query results, written for clarity rather than speed."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

EXACT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents),
groups AS (
    SELECT doc_id, content, count(*) OVER (PARTITION BY content) AS group_size,
        first_value(doc_id) OVER (PARTITION BY content ORDER BY size DESC, doc_id) AS keep_id
    FROM texts)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM groups"""

SIMILAR_DOCUMENTS_SQL = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, {_WORDS_SQL} AS words
    FROM (SELECT doc_id, translate(text, '{_UPPER}', '{_LOWER}') AS text FROM documents)),
starts AS (
    SELECT doc_id, words, unnest(range(1, greatest(len(words) - 3, 1) + 1)) AS place
    FROM texts WHERE len(words) > 0),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place:place + 3], ' ') AS shingle FROM starts),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY a.doc_id, b.doc_id),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.size + b.size - common)),
reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = target)
SELECT doc_id, coalesce(min(size), 0) AS n_shingles, min(target) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id"""

REPEATED_PASSAGES_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
places AS (SELECT doc_id, words, unnest(range(1, len(words) - 18)) AS place FROM texts),
windows AS (
    SELECT doc_id, place, array_to_string(words[place:place + 19], ' ') AS content FROM places),
repeats AS (
    SELECT doc_id, place FROM windows
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1),
covered AS (SELECT doc_id, unnest(range(place, place + 20)) AS place FROM repeats),
numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM texts),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS content
    FROM numbered ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(content, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)"""
