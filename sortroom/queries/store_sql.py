"""DuckDB reference SQL for the store queries."""

from sortroom.queries.common_sql import LABELED_EMAILS, RUN_TIME, lowercase_sql

ALL_EMAILS = """
SELECT thread_id, id, sender, subject, sent_at, snippet, full_text, raw_body,
    ai_category, ai_confidence, manual_category, created_at, updated_at
FROM emails
"""

QUEUE_HEADS = """
SELECT queue, thread_id, (row_number() OVER (PARTITION BY queue ORDER BY thread_id))::INT AS place,
    sender, subject, snippet, full_text
FROM (
    SELECT 'new' AS queue, * FROM emails WHERE manual_category IS NULL AND ai_category IS NULL
    UNION ALL
    SELECT 'reclassify', * FROM emails WHERE manual_category IS NULL
)
QUALIFY place <= 200
"""

TRAINING_SET = f"""
SELECT thread_id, sender, full_text, category, manual_category IS NOT NULL AS is_manual
FROM {LABELED_EMAILS}
"""

SCORABLE_EMAILS = (
    "SELECT thread_id, sender, full_text FROM emails WHERE manual_category IS NULL"
)

SHORT_TEXT_EMAILS = """
SELECT thread_id, sender, subject, coalesce(strlen(full_text), 0)::INT AS n_bytes,
    regexp_full_match(thread_id, '[0-9a-fA-F]{16,}') AS refetchable
FROM emails
WHERE n_bytes < 100
"""

REFETCHABLE_IDS = f"SELECT thread_id FROM ({SHORT_TEXT_EMAILS}) WHERE refetchable"

SENDER_MATCHES = f"""
WITH found AS (
    SELECT needle, count(thread_id) AS n_matches, min(thread_id) AS thread_id
    FROM (VALUES ('PARCEL'), ('vaultimbo'), ('CAFÉ'), ('no_reply%')) AS needles(needle)
    LEFT JOIN emails ON contains({lowercase_sql("sender")}, lower(needle))
    GROUP BY needle
)
SELECT needle, n_matches, thread_id, sender, subject, full_text
FROM found LEFT JOIN emails USING (thread_id)
"""

MANUAL_LABEL_SAMPLE = """
SELECT thread_id, manual_category,
    (row_number() OVER (PARTITION BY manual_category ORDER BY thread_id))::INT AS place,
    sender, subject, snippet
FROM emails
WHERE manual_category IS NOT NULL
QUALIFY place <= 20
"""

CATEGORIES_IN_USE = f"""
SELECT category, count(*) AS n_emails, count(manual_category) AS n_manual,
    category IN (SELECT category FROM offered_categories) AS is_offered
FROM {LABELED_EMAILS}
GROUP BY category
"""

CONFUSION_MATRIX = """
SELECT manual_category, ai_category, count(*) AS n_emails,
    count(*) / sum(count(*)) OVER (PARTITION BY manual_category) AS share_of_manual,
    count(*) / sum(count(*)) OVER (PARTITION BY ai_category) AS share_of_machine,
    avg(ai_confidence) FILTER (ai_confidence BETWEEN 0 AND 1) AS mean_confidence
FROM emails
WHERE manual_category IS NOT NULL AND ai_category IS NOT NULL
GROUP BY manual_category, ai_category
"""

MERGED_PREDICTIONS = f"""
WITH latest AS (
    SELECT * FROM prediction_feed
    QUALIFY row_number() OVER (PARTITION BY thread_id ORDER BY prediction_id DESC) = 1
)
SELECT thread_id, prediction_id,
    if(prediction_id IS NULL, e.ai_category, category) AS ai_category,
    if(prediction_id IS NULL, e.ai_confidence, confidence) AS ai_confidence,
    manual_category,
    CASE WHEN prediction_id IS NOT NULL
        AND (category IS DISTINCT FROM e.ai_category OR confidence IS DISTINCT FROM e.ai_confidence)
        THEN {RUN_TIME} ELSE e.updated_at END AS updated_at
FROM emails AS e LEFT JOIN latest USING (thread_id)
"""

CORRECTED_LABELS = """
WITH latest AS (
    SELECT DISTINCT thread_id, prediction_id AS correction_id, category FROM prediction_feed
    QUALIFY prediction_id = max(prediction_id) OVER (PARTITION BY thread_id)
), paired AS (
    SELECT *, correction_id IS NOT NULL AND category IS DISTINCT FROM manual_category AS differs
    FROM emails LEFT JOIN latest USING (thread_id)
)
SELECT thread_id, correction_id,
    CASE WHEN NOT differs THEN 'unchanged' WHEN paired.manual_category IS NULL THEN 'set'
        WHEN category IS NULL THEN 'cleared' ELSE 'changed' END AS action,
    paired.manual_category AS old_category,
    if(differs, category, paired.manual_category) AS manual_category,
    ai_category, ai_confidence,
    if(differs, TIMESTAMPTZ '2026-01-01 00:00:00+00', updated_at) AS updated_at
FROM paired
"""

# Max-min formula for isotonic regression: over the intervals containing a bin, take the minimum
# mean across end points, then the maximum across start points.
CALIBRATED_CONFIDENCES = """
WITH steps AS (
    SELECT floor(ai_confidence * 200) / 200 AS min_confidence, count(*) AS n_emails,
        count(*) FILTER (ai_category = manual_category) AS n_correct
    FROM emails
    WHERE ai_confidence BETWEEN 0 AND 1 AND ai_category IS NOT NULL AND manual_category IS NOT NULL
    GROUP BY ALL
), runs AS (
    SELECT opening.min_confidence AS low, steps.min_confidence AS high,
        sum(steps.n_correct) OVER so_far / sum(steps.n_emails) OVER so_far AS rate
    FROM steps AS opening JOIN steps ON opening.min_confidence <= steps.min_confidence
    WINDOW so_far AS (PARTITION BY opening.min_confidence ORDER BY steps.min_confidence)
), chances AS (
    SELECT high AS min_confidence, max(least_rate) AS chance_correct
    FROM (SELECT high, min(rate) OVER (PARTITION BY low ORDER BY high DESC) AS least_rate FROM runs)
    GROUP BY high
)
SELECT min_confidence, n_emails, n_correct, chance_correct,
    sum(n_emails) OVER above / sum(n_emails) OVER () AS coverage,
    sum(n_correct) OVER above / sum(n_emails) OVER above AS "precision"
FROM steps JOIN chances USING (min_confidence)
WINDOW above AS (ORDER BY min_confidence DESC)
"""
