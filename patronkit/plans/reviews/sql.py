"""DuckDB reference SQL for review queries with exact results, using token rows instead of arrays."""

from patronkit.plans.sql import (
    COLUMN_PROFILE_TEMPLATE,
    HISTOGRAMS_TEMPLATE,
    PAIRWISE_TRENDS_TEMPLATE,
    WORD_COUNT_TEMPLATE,
    build_unpivot_sql,
)

COMPLETE_REVIEWS = f"""
    SELECT *, {WORD_COUNT_TEMPLATE.format(text="review_text")} AS word_count,
           length(review_text)::INT AS character_count
    FROM reviews
    WHERE review_text IS NOT NULL AND division IS NOT NULL AND department IS NOT NULL
      AND class_name IS NOT NULL
"""

REVIEW_COLUMN_PROFILE = COLUMN_PROFILE_TEMPLATE.format(table="reviews")

REVIEW_CATEGORY_COUNTS = f"""
    SELECT column_name, category, count(*) AS review_count,
           count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS review_share,
           row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category)::INT
               AS rank_no
    FROM (SELECT division, department, class_name, rating::VARCHAR AS rating,
                 recommended::VARCHAR AS recommended FROM ({COMPLETE_REVIEWS}))
         UNPIVOT (category FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name, category
"""

REVIEW_AGE_BANDS = f"""
    SELECT low::INT AS age_above, (low + 10)::INT AS age_through,
           count(*) FILTER (r.recommended = 1) AS recommended,
           count(*) FILTER (r.recommended = 0) AS not_recommended
    FROM range(0, 90, 10) bands(low)
    LEFT JOIN ({COMPLETE_REVIEWS}) r ON age > low AND age <= low + 10
    GROUP BY low
"""

REVIEW_LENGTH_HISTOGRAMS = HISTOGRAMS_TEMPLATE.format(
    cells=build_unpivot_sql(
        f"({COMPLETE_REVIEWS})", "recommended", ["word_count", "character_count"]
    ),
    counts="count(*) FILTER (id = 1) AS recommended, count(*) FILTER (id = 0) AS not_recommended",
)

REVIEW_ITEM_STATS = f"""
    SELECT clothing_id, count(rating) AS rating_count, avg(rating) AS rating_mean,
           count(recommended) AS recommended_count, avg(recommended) AS recommended_mean,
           count(age) AS age_count, avg(age) AS age_mean
    FROM ({COMPLETE_REVIEWS}) WHERE clothing_id IS NOT NULL GROUP BY clothing_id
"""

REVIEW_ITEM_TRENDS = PAIRWISE_TRENDS_TEMPLATE.format(
    cells=build_unpivot_sql(
        f"({REVIEW_ITEM_STATS})",
        "clothing_id",
        ["rating_count", "rating_mean", "recommended_mean", "age_mean"],
    )
)

RATING_CLASSIFICATION_REPORT = """
    WITH judged AS (
        SELECT recommended AS truth, (rating >= 4)::INT AS guess, unnest([0, 1]) AS class
        FROM reviews WHERE rating IS NOT NULL AND recommended IN (0, 1)
    ), counts AS (
        SELECT class, count(*) FILTER (truth = class) AS support,
               count(*) FILTER (guess = class) AS predicted,
               count(*) FILTER (truth = class AND guess = class) AS correct,
               avg((truth = guess)::INT) AS accuracy
        FROM judged GROUP BY class
    ), classes AS (
        SELECT class::VARCHAR AS class_label, support,
               correct / greatest(predicted, 1) AS precision_score,
               correct / greatest(support, 1) AS recall_score,
               CASE WHEN correct = 0 THEN 0 ELSE 2 / (1 / precision_score + 1 / recall_score) END
                   AS f1_score,
               accuracy
        FROM counts
    )
    FROM classes
    UNION ALL
    SELECT 'macro', sum(support)::BIGINT, avg(precision_score), avg(recall_score), avg(f1_score),
           max(accuracy)
    FROM classes
    UNION ALL
    SELECT 'weighted', sum(support)::BIGINT, weighted_avg(precision_score, support),
           weighted_avg(recall_score, support), weighted_avg(f1_score, support), max(accuracy)
    FROM classes
"""

_WORDS = f"""
    SELECT row_id, place, word, coalesce(lemma, word) AS lemma
    FROM (SELECT row_id, generate_subscripts(words, 1) AS place, unnest(words) AS word
          FROM (SELECT row_id, string_split(regexp_replace(regexp_replace(
                           lower(replace(review_text, 'İ', 'i ')), '[^ -~]', ' ', 'g'),
                           '[^a-z_ ]', '', 'g'), ' ') AS words
                FROM ({COMPLETE_REVIEWS})))
    LEFT JOIN lexicon USING (word)
    WHERE word <> '' AND is_stopword IS NOT TRUE
"""

REVIEW_LEMMAS = f"""
    SELECT row_id, coalesce(string_agg(word, ' ' ORDER BY place), '') AS clean_text,
           coalesce(list(lemma ORDER BY place) FILTER (word IS NOT NULL), []) AS lemmas
    FROM ({COMPLETE_REVIEWS}) LEFT JOIN ({_WORDS}) USING (row_id) GROUP BY row_id
"""

_REVIEW_COUNT = f"(SELECT count(*) FROM ({COMPLETE_REVIEWS}))"
_TERM_COUNTS = f"""
    SELECT row_id, term, count(*)::INT AS term_count
    FROM (SELECT row_id, unnest([lemma, lemma || ' ' || next_lemma]) AS term
          FROM (SELECT *, lead(lemma) OVER (PARTITION BY row_id ORDER BY place) AS next_lemma
                FROM ({_WORDS})))
    WHERE term IS NOT NULL GROUP BY row_id, term
"""

REVIEW_NGRAM_VOCABULARY = f"""
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index,
           count(*) AS doc_count, sum(term_count)::BIGINT AS occurrences
    FROM ({_TERM_COUNTS}) GROUP BY term
    HAVING 200 * count(*) >= {_REVIEW_COUNT} AND 10 * count(*) <= 9 * {_REVIEW_COUNT}
"""

REVIEW_TFIDF = f"""
    SELECT row_id, term, term_count, raw / sqrt(sum(raw * raw) OVER (PARTITION BY row_id)) AS weight
    FROM (SELECT *, term_count * (ln((1 + {_REVIEW_COUNT}) / (1 + doc_count)) + 1) AS raw
          FROM ({_TERM_COUNTS}) JOIN ({REVIEW_NGRAM_VOCABULARY}) USING (term))
"""

REVIEW_KEYWORDS = f"""
    SELECT row_id, clothing_id, recommended, min(term) FILTER (weight >= top - 1e-12) AS keyword,
           coalesce(max(weight), 0) AS max_weight, coalesce(sum(weight), 0) AS weight_sum
    FROM ({COMPLETE_REVIEWS})
    LEFT JOIN (SELECT *, max(weight) OVER (PARTITION BY row_id) AS top FROM ({REVIEW_TFIDF}))
         USING (row_id)
    GROUP BY row_id, clothing_id, recommended
"""

REVIEW_TOP_TERMS = f"""
    WITH terms AS (
        SELECT term, sum(term_count)::BIGINT AS occurrences,
               sum(weight) / {_REVIEW_COUNT} AS mean_weight
        FROM ({REVIEW_TFIDF}) GROUP BY term
    )
    SELECT 'occurrences' AS ranked_by,
           row_number() OVER (ORDER BY occurrences DESC, term)::INT AS rank_no, *
    FROM terms QUALIFY rank_no <= 25
    UNION ALL
    SELECT 'weight',
           row_number() OVER (ORDER BY round(mean_weight, 12) DESC, term)::INT AS rank_no, *
    FROM terms QUALIFY rank_no <= 25
"""
