"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_DECONTAMINATION = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc_no, doc_id, {_WORDS} AS words FROM documents
), places AS (
    SELECT doc_no, place, list(word) OVER (PARTITION BY doc_no ORDER BY place ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING)
        AS ahead
    FROM (SELECT doc_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
), item_words AS (
    SELECT item_id::VARCHAR AS item, {_WORDS} AS words FROM benchmark
), windows AS (
    SELECT DISTINCT item, words[place : place + 9] AS wanted
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 8, 2))) AS place FROM item_words WHERE len(words) > 0)
), probes AS (
    SELECT doc_no, place, ahead[1 : width] AS wanted
    FROM (SELECT *, unnest((SELECT list(DISTINCT len(wanted)) FROM windows)) AS width FROM places)
), hits AS (
    SELECT doc_no, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM (SELECT doc_no, item, unnest(range(place, place + len(wanted))) AS hit FROM probes JOIN windows USING (wanted))
    GROUP BY doc_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_no)
"""
