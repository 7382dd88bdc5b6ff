"""DuckDB reference SQL for the corpus queries, assuming tables with unique ids.

The ``*_FIELDS`` statements cover the columns that don't depend on a fitted model.
"""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

LICENSE_SCAN_FIELDS = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
names (label, phrase) AS (VALUES
    ('gpl', ['gnu', 'general', 'public', 'license']), ('apache', ['apache', 'license']),
    ('cc-by', ['cc', 'by']), ('mit', ['mit', 'license'])),
numbered AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
places AS (
    SELECT doc_id, label, place
    FROM numbered JOIN names ON word = phrase[1] JOIN split USING (doc_id)
    WHERE words[place + 1 : place + len(phrase)] = phrase)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents),
numbered AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM split),
shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w)
            AS shingle
    FROM numbered WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 0 OR place + 4 <= n),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS partner FROM sized a JOIN sized b USING (shingle)
    WHERE a.doc_id != b.doc_id GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION SELECT r.doc_id, l.partner FROM reached r JOIN links l ON r.target = l.doc_id)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(target) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

EXACT_DUPLICATE_GROUPS = r"""
WITH compared AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents)
SELECT doc_id,
    first_value(doc_id) OVER (PARTITION BY content ORDER BY size DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept,
    sha256(content) AS text_sha256
FROM compared
"""

QUALITY_VERDICTS_FIELDS = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]'))
            AS lines
    FROM documents),
numbered AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
runs AS (
    SELECT doc_id, place, list(word) OVER w AS run FROM numbered
    WINDOW w AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)),
repeated AS (
    SELECT doc_id, place FROM runs WHERE len(run) = 8
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS word FROM repeated) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

DEDUPLICATED_LINES = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
numbered AS (SELECT doc_id, unnest(lines) AS text, unnest(range(len(lines))) AS place FROM split),
keyed AS (
    SELECT *, regexp_replace({_LOWERCASE_TEXT}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM numbered),
common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5),
judged AS (
    SELECT *, coalesce(keeper != doc_id, false) AS goes FROM keyed LEFT JOIN common USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(text, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
