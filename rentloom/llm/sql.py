"""DuckDB reference SQL for testing the exactly specified columns of this package's queries."""

_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WORD = r"'[^\x20\x09-\x0D]+'"
_TEXTS = "(SELECT doc_id, coalesce(text, '') AS text FROM documents)"

# DuckDB has no CRC-32, so this expects a held_out table of the ids excluded from training.
UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, doc_id IN (FROM held_out) AS held_out, unnest(list_append(regexp_extract_all(
        translate(text, '{_ASCII_UPPER}', '{_ASCII_UPPER.lower()}'), {_WORD}), '')) AS token
    FROM {_TEXTS}),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
    (SELECT sum(c)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (SELECT sum(c) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out"""

TEXT_STATISTICS = f"""
WITH split AS (SELECT *, regexp_extract_all(text, {_WORD}) AS words FROM {_TEXTS}),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along
        AS three
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split)
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n FROM (
        SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM (
            FROM windows WHERE three IS NOT NULL
            QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1))
    GROUP BY doc_id),
lined AS (
    SELECT *, [line FOR line IN split(text, chr(10)) IF regexp_matches(line, {_WORD})] AS lines
    FROM split)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[ \\x09-\\x0D]', '', 'g'))
        AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)"""


def _shingles_sql(table: str, key: str) -> str:
    return rf"""(
    SELECT DISTINCT {key}, unnest([array_to_string(words[i:i + 4], ' ')
        FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM (SELECT {key}, regexp_extract_all(lower(text), '[\pL\pN\pM]+') AS words FROM {table})
    WHERE len(words) > 0)"""


SHINGLE_CONTAINMENT = f"""
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS size
    FROM {_shingles_sql("benchmark", "item_id")}),
leaks AS (
    SELECT doc_id, count(*) / size AS share
    FROM {_shingles_sql("documents", "doc_id")} JOIN items USING (shingle)
    GROUP BY doc_id, item_id, size HAVING share >= 0.8)
SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items,
    coalesce(max(share), 0) AS containment
FROM documents LEFT JOIN leaks USING (doc_id)
GROUP BY doc_id"""
