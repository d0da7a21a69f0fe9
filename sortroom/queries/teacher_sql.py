"""DuckDB reference SQL for the expected results of the teacher queries."""

BUDGETS = """
WITH counts AS (
    SELECT count(ai_category) AS n_machine_only, count(*) - count(ai_category) AS n_unlabeled
    FROM emails WHERE manual_category IS NULL
)
SELECT *, greatest(target - n_machine_only, 0) AS n_needed,
    least(n_needed, n_unlabeled) AS n_to_ask, (n_to_ask + 9) // 10 AS n_batches
FROM (SELECT unnest([2000, 20000, 200000, 20000000])::BIGINT AS target, * FROM counts)
"""

_USABLE_REPLIES = r"""(
    WITH candidates AS (
        SELECT call_id,
            regexp_extract(reply, '(?s)```(?i:json)?(.*?)```', 1) AS fenced,
            regexp_extract(reply, '(?s)\{.*\}|\[.*\]') AS span,
            replace(replace(span, 'json', ''), '`', '') AS scrubbed
        FROM teacher_calls WHERE error_text IS NULL
    ), answers AS MATERIALIZED (
        SELECT call_id,
            CASE WHEN json_valid(fenced) THEN fenced WHEN json_valid(span) THEN span
                WHEN json_valid(scrubbed) THEN scrubbed END AS answer
        FROM candidates
    )
    SELECT call_id, json_extract(answer, '$.results[*]') AS results
    FROM answers WHERE json_type(answer, '$.results') = 'ARRAY'
)"""


def _build_json_field_sql(field_name: str, *json_types: str) -> str:
    allowed_types = ", ".join(f"'{json_type}'" for json_type in json_types)
    value_sql = f"json_extract_string(item, '$.{field_name}')"
    return f"CASE WHEN json_type(item, '$.{field_name}') IN ({allowed_types}) THEN {value_sql} END"


PARSED_RESULTS = f"""
SELECT call_id, result_no::INT AS result_no,
    {_build_json_field_sql("threadId", "VARCHAR")} AS thread_id,
    {_build_json_field_sql("category", "VARCHAR")} AS category,
    ({_build_json_field_sql("confidence", "DOUBLE", "BIGINT", "UBIGINT")})::DOUBLE AS confidence,
    {_build_json_field_sql("reason", "VARCHAR")} AS reason
FROM (
    SELECT call_id, unnest(results) AS item, generate_subscripts(results, 1) AS result_no
    FROM {_USABLE_REPLIES}
)
"""

VALIDATED_RESULTS = f"""
SELECT call_id, result_no, thread_id, category, confidence,
    CASE WHEN list_contains(asked_ids, thread_id) IS NOT TRUE THEN 'not_asked'
        WHEN (category IN (SELECT category FROM offered_categories)) IS NOT TRUE THEN 'not_offered'
        WHEN (confidence BETWEEN 0 AND 1) IS NOT TRUE THEN 'bad_confidence'
        ELSE 'accepted' END AS verdict
FROM ({PARSED_RESULTS}) JOIN teacher_calls USING (call_id)
"""

BATCH_OUTCOMES = f"""
WITH attempts AS (
    SELECT batch_id, call_id, contains(error_text, '503') AS busy,
        row_number() OVER (PARTITION BY batch_id ORDER BY call_id) AS number,
        CASE WHEN call_id IN (SELECT call_id FROM {_USABLE_REPLIES}) THEN 'answered'
            WHEN NOT contains(error_text, '503') THEN 'failed' END AS verdict
    FROM teacher_calls
), batches AS (
    SELECT batch_id, count(*) AS n_calls,
        least(count(*), 4, min(number) FILTER (verdict IS NOT NULL)) AS n_attempts
    FROM attempts GROUP BY batch_id
)
SELECT batch_id, coalesce(max(verdict), if(n_calls >= 4, 'exhausted', 'open')) AS outcome,
    n_calls, n_attempts::INT AS n_attempts,
    max(call_id) FILTER (verdict IS NOT NULL) AS deciding_call_id,
    coalesce(sum(5 * number) FILTER (busy AND number < 4), 0)::INT AS wait_seconds
FROM batches JOIN attempts USING (batch_id)
WHERE number <= n_attempts
GROUP BY batch_id, n_calls, n_attempts
"""

TAUGHT_EMAILS = f"""
SELECT thread_id, call_id, e.ai_category AS old_category, category AS ai_category,
    confidence AS ai_confidence, manual_category
FROM ({VALIDATED_RESULTS}) JOIN emails AS e USING (thread_id)
WHERE verdict = 'accepted'
QUALIFY row_number() OVER (PARTITION BY thread_id ORDER BY call_id DESC, result_no DESC) = 1
"""
