"""DuckDB queries for the reports expressible in SQL, over views named after the corpus tables."""

_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"""regexp_extract_all(
        {_LOWER.format("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""
_LINE_KEY = _LOWER.format(r"regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g')")

BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 13) AS size FROM benchmark),
windows AS (
    SELECT item_id, size, unnest(list_transform(
        range(1, len(words) - size + 2), lambda i: array_to_string(words[i : i + size - 1], ' ')
    )) AS run
    FROM items
    WHERE size > 0
),
word_rows AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
),
onward AS (
    SELECT doc_id, word, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM word_rows
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS hit
    FROM onward JOIN windows
        ON word = split_part(run, ' ', 1) AND starts_with(ahead || ' ', run || ' ')
),
found AS (
    SELECT doc_id, count(DISTINCT hit) AS words_hit, count(DISTINCT item) AS items_hit,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit,
    coalesce(items_hit, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
"""

REPEATED_LINES_SQL = f"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
numbered AS (SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS place FROM split),
keyed AS (SELECT *, {_LINE_KEY} AS line_key FROM numbered),
shared AS (
    SELECT line_key, max(doc_id) AS keeper
    FROM keyed
    WHERE length(line_key) >= 40
    GROUP BY line_key
    HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (keeper <> doc_id) AS n_dropped,
    sha256(coalesce(
        string_agg(line, chr(10) ORDER BY place) FILTER (coalesce(keeper, doc_id) = doc_id), ''
    )) AS kept_sha256
FROM keyed LEFT JOIN shared USING (line_key)
GROUP BY doc_id
"""
