"""DuckDB reference SQL for the rule queries."""

from sortroom.queries.common_sql import HOLDOUT_START, LABELED_EMAILS, lowercase_sql


def _build_sender_counts_sql(labeled_relation: str) -> str:
    return f"""
SELECT category, sender, count(*) AS n_emails
FROM {labeled_relation}
WHERE sender IS NOT NULL
GROUP BY category, sender
"""


def _build_pure_senders_sql(labeled_relation: str) -> str:
    return f"""
SELECT sender, category, n_emails,
    (sum(n_emails) OVER (PARTITION BY sender))::BIGINT AS n_total, n_emails / n_total AS share
FROM ({_build_sender_counts_sql(labeled_relation)})
QUALIFY n_emails >= 3 AND 5 * n_emails > 4 * n_total
"""


def _build_top_senders_sql(labeled_relation: str) -> str:
    return f"""
SELECT category, sender,
    (row_number() OVER (PARTITION BY category ORDER BY n_emails DESC, sender))::INT AS place,
    n_emails, n_total
FROM ({_build_pure_senders_sql(labeled_relation)})
QUALIFY place <= 20
"""


def _build_rule_matches_sql(rules_relation: str) -> str:
    return f"""
SELECT thread_id, actual, r.*, r.priority = min(r.priority) OVER (PARTITION BY thread_id) AS wins
FROM (
    SELECT thread_id, coalesce(manual_category, ai_category) AS actual,
        {lowercase_sql("sender")} AS sender,
        {lowercase_sql("if(starts_with(thread_id, '<'), full_text, raw_body)")} AS body
    FROM emails
)
JOIN {rules_relation} AS r
    ON contains(CASE match_on WHEN 'sender' THEN sender WHEN 'body' THEN body END, pattern)
"""


def _build_deciding_rules_sql(rules_relation: str) -> str:
    return f"""
SELECT thread_id, priority, match_on, category
FROM emails LEFT JOIN (SELECT * FROM ({_build_rule_matches_sql(rules_relation)}) WHERE wins) USING (thread_id)
"""


OVERRIDE_PER_EMAIL = f"""
SELECT thread_id, min(o.priority) AS priority, arg_min(o.category, o.priority) AS category
FROM emails LEFT JOIN sender_overrides AS o ON contains({lowercase_sql("sender")}, pattern)
GROUP BY thread_id
"""

RESOLVED_PREDICTIONS = f"""
WITH judged AS (
    SELECT DISTINCT p.*, o.category AS rule_category,
        CASE WHEN o.category IS NOT NULL THEN 'rule'
            WHEN p.category IN (SELECT category FROM sender_overrides WHERE reserved) THEN 'guard'
            ELSE 'model' END AS decided_by
    FROM prediction_feed AS p JOIN ({OVERRIDE_PER_EMAIL}) AS o USING (thread_id)
)
SELECT prediction_id, thread_id,
    CASE decided_by WHEN 'rule' THEN rule_category WHEN 'guard' THEN 'Other/Review'
        ELSE category END AS category,
    if(decided_by = 'rule', 1.0, confidence) AS confidence, decided_by
FROM judged
"""

SENDER_COUNTS = _build_sender_counts_sql(LABELED_EMAILS)
PURE_SENDERS = _build_pure_senders_sql(LABELED_EMAILS)
TOP_SENDERS = _build_top_senders_sql(LABELED_EMAILS)

KEYWORD_COUNTS = f"""
SELECT term, category, count(*) AS n_emails
FROM (SELECT category, {lowercase_sql("full_text")} AS text FROM {LABELED_EMAILS})
JOIN candidate_terms ON contains(text, term)
GROUP BY term, category
"""

CONTRASTING_KEYWORDS = f"""
SELECT term, category, n_emails AS n_inside,
    (sum(n_emails) OVER (PARTITION BY term) - n_emails)::BIGINT AS n_outside
FROM ({KEYWORD_COUNTS})
QUALIFY n_inside > 5 AND n_inside > 3 * n_outside
"""

TOP_KEYWORDS = f"""
SELECT category, term, (row_number() OVER (PARTITION BY category ORDER BY term_rank))::INT AS place,
    term_rank, n_inside, n_outside
FROM ({CONTRASTING_KEYWORDS}) JOIN candidate_terms USING (term)
QUALIFY place <= 30
"""

MINED_RULES = rf"""
SELECT row_number() OVER (ORDER BY match_on DESC, category, place) AS priority, match_on,
    regexp_replace(found, '[\r\n]', ' ', 'g') AS pattern, category
FROM (
    SELECT 'sender' AS match_on, {lowercase_sql("sender")} AS found, category, place
    FROM ({TOP_SENDERS}) WHERE sender <> ''
    UNION ALL
    SELECT 'body', term, category, place FROM ({TOP_KEYWORDS}) WHERE length(term) > 3
)
"""

DECIDING_RULE_PER_EMAIL = _build_deciding_rules_sql("triage_rules")

RULE_AUDIT = f"""
SELECT priority, r.match_on, r.pattern, r.category,
    count(thread_id) AS n_matches,
    count(*) FILTER (wins) AS n_wins,
    count(actual) FILTER (wins) AS n_judged,
    count(*) FILTER (wins AND actual = r.category) AS n_correct,
    n_correct / nullif(n_judged, 0) AS hit_rate,
    CASE WHEN n_matches = 0 THEN 'dead' WHEN n_wins = 0 THEN 'shadowed' ELSE 'active' END AS status
FROM triage_rules AS r LEFT JOIN ({_build_rule_matches_sql("triage_rules")}) USING (priority)
GROUP BY priority, r.match_on, r.pattern, r.category
"""

_PRE_HOLDOUT_EMAILS = (
    f"(SELECT * FROM {LABELED_EMAILS} WHERE created_at < {HOLDOUT_START})"
)

SENDER_RULE_BACKTEST = rf"""
WITH mined AS (
    SELECT category AS given, regexp_replace({lowercase_sql("sender")}, '[\r\n]', ' ', 'g') AS pattern
    FROM ({_build_top_senders_sql(_PRE_HOLDOUT_EMAILS)}) WHERE sender <> ''
), tested AS (
    SELECT thread_id, category, min(given) AS given
    FROM {LABELED_EMAILS} LEFT JOIN mined ON contains({lowercase_sql("sender")}, pattern)
    WHERE created_at >= {HOLDOUT_START}
    GROUP BY thread_id, category
)
SELECT category, count(*) AS n_emails, count(given) AS n_matched,
    count(*) FILTER (given = category) AS n_correct,
    n_matched / n_emails AS coverage, n_correct / nullif(n_matched, 0) AS hit_rate
FROM tested
GROUP BY category
"""

CHANGES_UNDER_MINED_RULES = f"""
SELECT thread_id, was.priority AS old_priority, was.category AS old_category,
    now.priority AS new_priority, now.category AS new_category,
    CASE WHEN was.category IS NULL THEN 'gained' WHEN now.category IS NULL THEN 'lost'
        ELSE 'moved' END AS effect,
    coalesce(manual_category, ai_category) AS stored_category
FROM emails
JOIN ({DECIDING_RULE_PER_EMAIL}) AS was USING (thread_id)
JOIN ({_build_deciding_rules_sql(f"({MINED_RULES})")}) AS now USING (thread_id)
WHERE was.category IS DISTINCT FROM now.category
"""
