"""DuckDB reference SQL for the mailbox queries."""

from sortroom.operators.catalog import CATEGORY_PREFIXES
from sortroom.queries.common_sql import LABELED_EMAILS, WHITE_SPACE, is_not_blank

_MESSAGE_LABELS = """(
    SELECT DISTINCT *
    FROM (SELECT message_id, thread_id, unnest(label_ids) AS label_id FROM mailbox)
    WHERE label_id IS NOT NULL
)"""

_EXPECTED_LABELS = f"""(
    SELECT thread_id, ai_category AS label_name FROM emails WHERE {is_not_blank("ai_category")}
)"""

_CATEGORY_LABEL_IDS = f"""(
    SELECT label_id FROM label_catalog
    WHERE label_type = 'user' AND (
        label_name IN (
            SELECT regexp_replace(category, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')
            FROM {LABELED_EMAILS})
        OR list_bool_or([starts_with(label_name, prefix) FOR prefix IN {CATEGORY_PREFIXES}]))
)"""

UNREAD_INBOX_THREADS = """
SELECT thread_id, count(*) FILTER (is_match) AS n_matching, count(*) AS n_messages,
    max(received_at) FILTER (is_match) AS last_received_at
FROM (SELECT *, list_has_all(label_ids, ['INBOX', 'UNREAD']) AS is_match FROM mailbox)
GROUP BY thread_id
HAVING n_matching > 0
"""

BACKLOG_THREADS = f"""
SELECT thread_id, count(*) AS n_messages
FROM mailbox
WHERE thread_id NOT IN (
    SELECT thread_id FROM {_MESSAGE_LABELS} JOIN label_catalog USING (label_id)
    WHERE label_type = 'user')
GROUP BY thread_id
"""

UNREAD_INBOX_CATEGORIES = f"""
SELECT thread_id, ai_category
FROM emails JOIN ({UNREAD_INBOX_THREADS}) USING (thread_id)
WHERE ai_category <> ''
"""

LABELED_MESSAGES = f"""
WITH names AS (
    SELECT message_id, coalesce(label_name, label_id) AS name, label_name AS old, NULL AS wanted
    FROM {_MESSAGE_LABELS} LEFT JOIN label_catalog USING (label_id)
    UNION ALL
    SELECT message_id, label_name, NULL, label_name
    FROM mailbox JOIN {_EXPECTED_LABELS} USING (thread_id)
)
SELECT message_id, thread_id, list_sort(list_distinct(list(name))) AS label_names,
    coalesce(NOT list_contains(list_distinct(list(old)), max(wanted)), false) AS added
FROM mailbox LEFT JOIN names USING (message_id)
GROUP BY message_id, thread_id
"""

MESSAGES_MARKED_READ = """
SELECT message_id, thread_id,
    list_sort(list_distinct([id FOR id IN m.label_ids IF id <> 'UNREAD'])) AS label_ids,
    count(*) OVER (PARTITION BY thread_id) AS n_marked_in_thread
FROM mailbox AS m
WHERE list_contains(m.label_ids, 'UNREAD')
"""

CLEANED_MESSAGES = f"""
WITH carried AS (
    SELECT message_id, label_id, label_id IN {_CATEGORY_LABEL_IDS} AS is_deleted
    FROM {_MESSAGE_LABELS}
)
SELECT message_id, thread_id,
    coalesce(list_sort(list(label_id) FILTER (NOT is_deleted AND label_id <> 'UNREAD')), [])
        AS label_ids,
    (count(*) FILTER (is_deleted))::INT AS n_stripped,
    count(*) FILTER (label_id = 'UNREAD') > 0 AS was_unread
FROM mailbox LEFT JOIN carried USING (message_id)
GROUP BY message_id, thread_id
"""

LABEL_COVERAGE_BEFORE_AFTER_RELABELING = f"""
WITH given AS (
    SELECT label_id, label_name, label_id IN {_CATEGORY_LABEL_IDS} AS is_deleted
    FROM label_catalog WHERE label_type = 'user'
), wanted AS (
    SELECT DISTINCT label_name, true AS is_wanted FROM {_EXPECTED_LABELS}
    WHERE label_name NOT IN (SELECT label_name FROM label_catalog WHERE label_type <> 'user')
), carried AS (
    SELECT label_name, thread_id, message_id, true AS at_start, NOT is_deleted AS at_end
    FROM {_MESSAGE_LABELS} JOIN given USING (label_id)
    UNION ALL
    SELECT label_name, thread_id, message_id, false, true
    FROM mailbox JOIN {_EXPECTED_LABELS} USING (thread_id)
), fates AS (
    SELECT label_name,
        CASE WHEN is_deleted IS NULL THEN 'created' WHEN NOT is_deleted THEN 'kept'
            WHEN is_wanted THEN 'recreated' ELSE 'deleted' END AS status
    FROM given FULL JOIN wanted USING (label_name)
)
SELECT label_name, status,
    count(DISTINCT thread_id) FILTER (at_start) AS n_threads_before,
    count(DISTINCT thread_id) FILTER (at_end) AS n_threads_after,
    count(DISTINCT message_id) FILTER (at_end) AS n_messages_after
FROM fates LEFT JOIN carried USING (label_name)
GROUP BY label_name, status
"""

DRIFTED_THREADS = f"""
WITH names AS (
    SELECT DISTINCT thread_id, label_name AS name
    FROM {_MESSAGE_LABELS} JOIN label_catalog USING (label_id)
    WHERE label_type = 'user' AND label_name IN (SELECT ai_category FROM emails)
)
SELECT thread_id, label_name AS ai_category,
    count(*) FILTER (name = label_name) = 0 AS is_missing,
    coalesce(list_sort(list(name) FILTER (name <> label_name)), []) AS stale_labels
FROM {_EXPECTED_LABELS} LEFT JOIN names USING (thread_id)
WHERE thread_id IN (SELECT thread_id FROM mailbox)
GROUP BY thread_id, label_name
HAVING is_missing OR len(stale_labels) > 0
"""

UNREAD_BY_MONTH = """
SELECT
    CASE WHEN e.thread_id IS NULL THEN 'unstored'
        WHEN coalesce(manual_category, ai_category) IS NULL THEN 'unlabeled'
        ELSE 'labeled' END AS status,
    coalesce(manual_category, ai_category, '') AS category,
    date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS month_start,
    count(*) AS n_messages,
    count(DISTINCT m.thread_id) AS n_threads,
    count(*) FILTER (list_contains(label_ids, 'UNREAD')) AS n_unread,
    n_unread / n_messages AS unread_share
FROM mailbox AS m LEFT JOIN emails AS e ON e.thread_id = m.thread_id
GROUP BY 1, 2, 3
"""
