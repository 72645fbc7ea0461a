"""DuckDB reference SQL for the message queries with exactly defined results.

Tokens are represented as one row per word instead of arrays.
"""

from patronkit.plans.sql import COLUMN_PROFILE_TEMPLATE, WORD_COUNT_TEMPLATE

_WORD_COUNT = WORD_COUNT_TEMPLATE.format(text="tweet")
_BODY = r"""
    regexp_replace(regexp_replace(tweet, 'RT @[\pL\pN_]*', '', 'g'),
                   'https?://[A-Za-z0-9./]+', '', 'g')
"""


def _words(source: str, pattern: str = "[A-Za-z]{3,}") -> str:
    return f"""
        SELECT message_id, place, word, polarity, coalesce(is_stopword, false) AS is_stopword,
               coalesce(is_negator, false) AS is_negator
        FROM (SELECT message_id, generate_subscripts(runs, 1) AS place, lower(unnest(runs)) AS word
              FROM (SELECT message_id, regexp_extract_all({_BODY}, '{pattern}') AS runs
                    FROM {source}))
        LEFT JOIN lexicon USING (word)
    """


def _build_polarity_sql(source: str, condition: str) -> str:
    return f"""
        SELECT message_id, sum(score)::DOUBLE / count(score) AS polarity
        FROM (SELECT message_id, polarity * CASE
                         WHEN lag(is_negator) OVER (PARTITION BY message_id ORDER BY place)
                         THEN -0.5 ELSE 1 END AS score
              FROM ({_words(source)}) WHERE {condition})
        GROUP BY message_id
    """


_WORDS = _words("messages")

MESSAGE_EXPORT = "SELECT * FROM messages"

MESSAGE_COLUMN_PROFILE = COLUMN_PROFILE_TEMPLATE.format(table="messages")

MESSAGE_CLEAN_TEXT = f"""
    WITH joined AS (
        SELECT message_id, string_agg(kept, ' ' ORDER BY place) AS clean,
               string_agg(kept, ' ' ORDER BY place) FILTER (NOT is_stopword) AS filtered
        FROM (SELECT *, CASE WHEN length(word) > 2 THEN word ELSE '' END AS kept
              FROM ({_words("messages", "[A-Za-z]+")}))
        GROUP BY message_id
    )
    SELECT message_id, {_WORD_COUNT} AS word_count, length(tweet)::INT AS character_count,
           CASE WHEN tweet IS NOT NULL THEN coalesce(clean, '') END AS clean,
           CASE WHEN tweet IS NOT NULL THEN coalesce(filtered, '') END AS filtered
    FROM messages LEFT JOIN joined USING (message_id)
"""

MESSAGE_SENTIMENT_LABELS = f"""
    SELECT message_id, coalesce(whole.polarity, 0) AS polarity,
           sign(coalesce(whole.polarity, 0))::INT AS label,
           coalesce(filtered.polarity, 0) AS filtered_polarity,
           sign(coalesce(filtered.polarity, 0))::INT AS filtered_label
    FROM messages
    LEFT JOIN ({_build_polarity_sql("messages", "true")}) whole USING (message_id)
    LEFT JOIN ({_build_polarity_sql("messages", "NOT is_stopword")}) filtered USING (message_id)
"""

STOPWORD_LABEL_AGREEMENT = f"""
    WITH cells AS (
        SELECT label, unnest(['-1', '0', '1', 'All']) AS filtered_label
        FROM (SELECT unnest(['-1', '0', '1', 'All']) AS label)
    )
    SELECT c.label, c.filtered_label, count(message_id) AS message_count
    FROM cells c LEFT JOIN ({MESSAGE_SENTIMENT_LABELS}) m
      ON c.label IN (m.label::VARCHAR, 'All')
     AND c.filtered_label IN (m.filtered_label::VARCHAR, 'All')
    GROUP BY c.label, c.filtered_label
"""

SENTIMENT_LENGTH_BANDS = f"""
    SELECT low::INT AS words_above, (low + 5)::INT AS words_through,
           count(*) FILTER (label = -1) AS negative, count(*) FILTER (label = 0) AS neutral,
           count(*) FILTER (label = 1) AS positive
    FROM range(0, 35, 5) bands(low)
    LEFT JOIN (SELECT label, {_WORD_COUNT} AS words
               FROM messages JOIN ({MESSAGE_SENTIMENT_LABELS}) USING (message_id))
           ON words > low AND words <= low + 5
    GROUP BY low
"""

SENTIMENT_TOP_WORDS = f"""
    SELECT label,
           row_number() OVER (PARTITION BY label ORDER BY count(*) DESC, word)::INT AS rank_no,
           word, count(*) AS occurrences
    FROM ({_WORDS}) JOIN ({MESSAGE_SENTIMENT_LABELS}) USING (message_id)
    WHERE NOT is_stopword GROUP BY label, word QUALIFY rank_no <= 25
"""

MESSAGE_VOCABULARY = f"""
    SELECT word,
           row_number() OVER (ORDER BY count(*) DESC, min([message_id, place]))::INT AS word_id,
           count(*) AS occurrences
    FROM ({_WORDS}) GROUP BY word
"""

MESSAGE_PADDED_SEQUENCES = f"""
    WITH encoded AS (
        SELECT message_id, list(word_id ORDER BY place) AS ids
        FROM ({_WORDS}) JOIN ({MESSAGE_VOCABULARY}) USING (word) GROUP BY message_id
    )
    SELECT message_id, coalesce(len(ids), 0)::INT AS word_total,
           list_concat(list_resize([0], 26, 0), coalesce(ids[:26], []))[-26:] AS word_ids
    FROM messages LEFT JOIN encoded USING (message_id)
"""

MESSAGE_SPLIT_BATCHES = """
    WITH numbered AS (
        SELECT message_id, row_number() OVER (ORDER BY message_id) AS row_no,
               count(*) OVER () AS total, count(*) OVER () * 4 // 5 AS training
        FROM messages
    ), named AS (
        SELECT message_id, CASE WHEN row_no <= training THEN 'train'
                                WHEN row_no <= training + (total - training) // 2 THEN 'validation'
                                ELSE 'test' END AS split_name
        FROM numbered
    )
    SELECT *, row_number() OVER (PARTITION BY split_name ORDER BY message_id) - 1 AS split_pos,
           split_pos // 30 AS batch_no
    FROM named
"""

MESSAGE_HOLDOUT_TFIDF = f"""
    WITH splits AS (
        SELECT message_id, count(*) OVER () * 3 // 4 AS training,
               CASE WHEN row_number() OVER (ORDER BY message_id) <= training
                    THEN 'train' ELSE 'test' END AS split_name
        FROM messages
    ), counts AS (
        SELECT message_id, word AS term, split_name, training, count(*) AS term_count
        FROM ({_WORDS}) JOIN splits USING (message_id) WHERE NOT is_stopword GROUP BY ALL
    ), terms AS (
        SELECT term, ln((1 + training) / (1 + count(*))) + 1 AS idf
        FROM counts WHERE split_name = 'train'
        GROUP BY term, training HAVING count(*) >= 2 AND 2 * count(*) <= training
    )
    SELECT message_id, term, split_name,
           term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY message_id))
               AS weight
    FROM counts JOIN terms USING (term)
"""

_TRACKED_ARRIVALS = """
    SELECT arrival_id, received_at, body ->> '$.user.location' AS user_location,
           body ->> '$.user.screen_name' AS username, body ->> '$.text' AS tweet,
           CASE WHEN json_type(body, '$.created_ms') IN ('BIGINT', 'UBIGINT')
                THEN epoch_ms((body ->> '$.created_ms')::BIGINT) ELSE received_at END::DATE
               AS message_day
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM raw_messages)
    WHERE (body ->> '$.lang') = 'en' AND json_type(body, '$.text') = 'VARCHAR'
      AND json_exists(body, '$.user.location') AND json_exists(body, '$.user.screen_name')
      AND list_contains(list_transform(regexp_extract_all(body ->> '$.text', '[A-Za-z0-9]+'),
                                       lambda run: lower(run)), 'zorvane')
"""

STORED_MESSAGES = f"SELECT * EXCLUDE (message_day) FROM ({_TRACKED_ARRIVALS})"

DAILY_SENTIMENT = f"""
    WITH arrivals AS (SELECT arrival_id AS message_id, * FROM ({_TRACKED_ARRIVALS}))
    SELECT message_day, count(*) FILTER (polarity < 0) AS negative,
           count(*) FILTER (coalesce(polarity, 0) = 0) AS neutral,
           count(*) FILTER (polarity > 0) AS positive
    FROM arrivals LEFT JOIN ({_build_polarity_sql("arrivals", "true")}) USING (message_id)
    GROUP BY message_day
"""

FEED_DAILY_REPORT = f"""
    WITH arrivals AS (
        SELECT r.received_at::DATE AS feed_day, username,
               CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                    WHEN s.arrival_id IS NOT NULL THEN 'stored'
                    WHEN json_type(body, '$.text') = 'VARCHAR'
                         AND json_exists(body, '$.user.location')
                         AND json_exists(body, '$.user.screen_name') THEN 'untracked'
                    ELSE 'incomplete' END AS outcome
        FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM raw_messages) r
        LEFT JOIN ({_TRACKED_ARRIVALS}) s ON s.arrival_id = r.arrival_id
    ), days AS (
        SELECT unnest(generate_series(date_trunc('month', min(feed_day)), last_day(max(feed_day)),
                                      INTERVAL 1 DAY))::DATE AS feed_day
        FROM arrivals
    )
    SELECT feed_day, dayname(feed_day) AS weekday_name, count(outcome) AS arrivals,
           count(*) FILTER (outcome = 'malformed') AS malformed,
           count(*) FILTER (outcome = 'incomplete') AS incomplete,
           count(*) FILTER (outcome = 'stored') AS stored,
           count(*) FILTER (outcome = 'untracked') AS untracked,
           count(DISTINCT username) AS authors
    FROM days LEFT JOIN arrivals USING (feed_day)
    GROUP BY feed_day
"""
