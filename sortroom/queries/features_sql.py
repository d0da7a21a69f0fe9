"""DuckDB reference SQL for the feature queries."""

from sortroom.queries.common_sql import LABELED_EMAILS, lowercase_sql

TERM_COUNTS = rf"""
WITH texts AS (
    SELECT thread_id, regexp_extract_all({lowercase_sql("full_text")}, '[\pL\pN_]{{2,}}') AS tokens
    FROM emails
), words AS (
    SELECT thread_id, word,
        word || ' ' || lead(word) OVER in_text AS pair,
        word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS triple
    FROM (SELECT thread_id, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS n FROM texts)
    WHERE word NOT IN (SELECT word FROM stop_words)
    WINDOW in_text AS (PARTITION BY thread_id ORDER BY n)
)
SELECT thread_id, term, n_words, count(*) AS n_times
FROM (
    SELECT thread_id, unnest([word, pair, triple]) AS term, unnest([1, 2, 3]) AS n_words FROM words
)
WHERE term IS NOT NULL
GROUP BY thread_id, term, n_words
"""

VOCABULARY = f"""
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, total_count, n_emails,
    ln((1 + (SELECT count(*) FROM {LABELED_EMAILS})) / (1 + n_emails)) + 1 AS idf
FROM (
    SELECT term, sum(n_times)::BIGINT AS total_count, count(*) AS n_emails
    FROM ({TERM_COUNTS}) JOIN {LABELED_EMAILS} USING (thread_id)
    GROUP BY term
    ORDER BY total_count DESC, term
    LIMIT 5000
)
"""

TERM_WEIGHTS = f"""
SELECT thread_id, term, term_index,
    n_times * idf / sqrt(sum(pow(n_times * idf, 2)) OVER (PARTITION BY thread_id)) AS weight
FROM ({TERM_COUNTS}) JOIN ({VOCABULARY}) USING (term)
"""

CLASS_WEIGHTS = f"""
SELECT category, (row_number() OVER (ORDER BY category) - 1)::INT AS class_index,
    count(*) AS n_emails, sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM {LABELED_EMAILS}
GROUP BY category
"""

CLASS_INDEXES = f"SELECT class_index, category FROM ({CLASS_WEIGHTS})"

WEIGHT_BINS = f"""
WITH sketch AS (
    SELECT term, term_index, min(entry.weight) AS lowest,
        sum(ceil(class.weight::FLOAT::DOUBLE * 65536)::BIGINT) AS mass
    FROM ({TERM_WEIGHTS}) entry
    JOIN {LABELED_EMAILS} USING (thread_id)
    JOIN ({CLASS_WEIGHTS}) class USING (category)
    GROUP BY term, term_index, floor(log2(entry.weight) * 32 + 0.5)
), quartiles AS (
    SELECT term, term_index, list(lowest ORDER BY lowest) AS weights, count(*) AS n_cells,
        greatest(2, 1 + count(*) FILTER (4 * up_to < total)) AS lower_cell,
        greatest(lower_cell + 1, 1 + count(*) FILTER (4 * up_to < 3 * total)) AS upper_cell
    FROM (
        SELECT *, sum(mass) OVER (PARTITION BY term ORDER BY lowest) AS up_to,
            sum(mass) OVER (PARTITION BY term) AS total
        FROM sketch
    )
    GROUP BY term, term_index
), grades AS (
    SELECT DISTINCT term, term_index, weights[cell] AS grade
    FROM quartiles, unnest([1, least(lower_cell, n_cells - 1), least(upper_cell, n_cells)]) t(cell)
    WHERE cell > 0
)
SELECT term, term_index, (row_number() OVER in_term)::INT AS bin_no,
    (lag(grade, 1, 0) OVER in_term + grade) / 2 AS lower_edge, grade
FROM grades
WINDOW in_term AS (PARTITION BY term ORDER BY grade)
"""
