"""Brute-force DuckDB SQL reference queries for the corpus reports with exactly defined results."""

_WORDS = r"regexp_extract_all({text}, '[^\x20\x09-\x0D]+')"
_LOWER_CASE = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

# Connected components. Requires nodes(id) and links(id, other), with each edge in both directions.
_COMPONENTS = """
reached(id, other) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)
"""

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE
worded AS (SELECT doc_id AS id, {_WORDS.format(text=_LOWER_CASE)} AS words FROM documents),
nodes AS MATERIALIZED (
    SELECT id, list_distinct([
        array_to_string(words[i : i + 4], ' ')
        FOR i IN generate_series(1, greatest(len(words) - 4, least(len(words), 1)))
    ]) AS shingles
    FROM worded
),
postings AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM nodes),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.id <> b.id
    GROUP BY a.id, b.id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
{_COMPONENTS}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, id = component_id AS kept
FROM nodes JOIN components USING (id)
"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE
nodes AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN vector])
        AND list_bool_or([x <> 0 FOR x IN vector])
),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector)
    WHERE a.id <> b.id AND list_cosine_similarity(a.vector, b.vector) >= 0.98
),
{_COMPONENTS}
SELECT id AS vec_id, count(other) AS n_links, component_id, id = component_id AS kept,
    1::DOUBLE AS audited_recall
FROM components LEFT JOIN links USING (id)
GROUP BY id, component_id
"""

# The quality report columns that do not depend on the fitted model.
TEXT_STATISTICS = rf"""
WITH
worded AS MATERIALIZED (
    SELECT
        doc_id,
        coalesce(text, '') AS body,
        {_WORDS.format(text="body")} AS words,
        [
            line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')
        ] AS lines
    FROM documents
),
windows AS (
    SELECT
        doc_id,
        unnest(generate_series(1, len(words) - 2)) AS place,
        unnest([words[i : i + 2] FOR i IN generate_series(1, len(words) - 2)]) AS phrase
    FROM worded
),
repeated AS (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place + shift) AS repeat_words
    FROM repeated, range(3) AS shifts(shift)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeat_words, 0) AS n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed
FROM worded LEFT JOIN covered USING (doc_id)
"""
