"""Queries over the teacher model's labeling requests and responses."""

from pyspark.sql import DataFrame, SparkSession

from sortroom.operators import teacher_calls, teacher_replies, teacher_requests
from sortroom.operators.selection import pending_emails
from sortroom.plans.teaching import merge_replies
from sortroom.queries.trial import create_trial_run, create_trial_workspace
from sortroom.sources.tables import read_emails, read_table

BUDGET_TARGETS = (teacher_requests.DEFAULT_TARGET, 20_000, 200_000, 20_000_000)

_RESULT_COLUMNS = ("call_id", "result_no", "thread_id", "category", "confidence")


def teaching_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of emails and requests needed to reach each labeling target."""
    return teacher_requests.compute_labeling_budgets(
        read_emails(spark, data_dir), BUDGET_TARGETS
    )


def teacher_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON payload sent to the teacher for each unlabeled email."""
    return teacher_requests.build_payloads(pending_emails(read_emails(spark, data_dir)))


def teacher_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all unlabeled emails into batches of ten and build a prompt for each batch."""
    pending_df = pending_emails(read_emails(spark, data_dir))
    return teacher_requests.build_prompt_batches(
        pending_df, _read_offered_categories(spark, data_dir)
    )


def teacher_replies_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the teacher's free-text responses into result rows."""
    results_df = teacher_replies.parse_replies(
        read_table(spark, data_dir, "teacher_calls")
    )
    return results_df.select(*_RESULT_COLUMNS, "reason")


def teacher_results_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each result against its request and the offered categories."""
    calls_df = read_table(spark, data_dir, "teacher_calls")
    validated_df = teacher_replies.validate_replies(
        calls_df, _read_offered_categories(spark, data_dir)
    )
    return validated_df.dropna(subset="result_no").select(*_RESULT_COLUMNS, "verdict")


def teacher_batch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each logged batch: answered, failed, abandoned or pending."""
    return teacher_calls.batch_outcomes(read_table(spark, data_dir, "teacher_calls"))


def teacher_replies_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge valid responses from the call log into the store and return the emails they label."""
    calls_df = read_table(spark, data_dir, "teacher_calls")
    return merge_replies(
        create_trial_workspace(spark, data_dir), calls_df, create_trial_run()
    ).rows.select(
        "thread_id",
        "call_id",
        "old_category",
        "ai_category",
        "ai_confidence",
        "manual_category",
    )


def _read_offered_categories(spark: SparkSession, data_dir: str) -> list[str]:
    return teacher_requests.category_list(
        read_table(spark, data_dir, "offered_categories")
    )
