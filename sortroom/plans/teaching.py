"""Jobs that bootstrap labels from a caller-supplied language model (the teacher).

`teach`, `reclassify` and `reclassify_uncertain` each have one open *job* at a time, which owns the
replies it received and closes once their answers are stored. Until then, any run of the same kind
resumes it, regardless of run id. Runs of other kinds never use its replies.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortroom import schemas
from sortroom.common.frames import create_local_dataframe
from sortroom.common.ranking import add_row_numbers
from sortroom.common.scratch import materialize, staged
from sortroom.operators import doubts, merging, teacher_replies, teacher_requests
from sortroom.operators.overrides import SenderOverrides
from sortroom.operators.selection import pending_emails
from sortroom.operators.teacher_calls import Teacher
from sortroom.plans.report import JobReport, count_where, report
from sortroom.plans.teacher_waves import (
    CallSettings,
    call_teacher_in_waves,
    get_job_calls,
    recover_interrupted_waves,
)
from sortroom.run import Run
from sortroom.workspace import Workspace

_MERGE_STEP = "merge-replies"
_UNCERTAIN_JOB_KIND = "doubts"


def teach(
    workspace: Workspace,
    teacher: Teacher,
    run: Run,
    target: int = teacher_requests.DEFAULT_TARGET,
    settings: CallSettings = CallSettings(),
) -> JobReport:
    """Request labels for unlabeled emails until `target` emails have only a machine label.

    Each reply is persisted in the workspace as it arrives. After an interruption, the next run
    reuses saved answers for emails that are still unlabeled and requests only the rest. Answers in
    excess of its target are retained for a later run. Reports the labels assigned by the teacher.
    """
    run = run.step("teach")
    emails = workspace.emails.read()
    n_to_request = (
        teacher_requests.compute_labeling_budgets(emails, [target]).first().n_to_ask
    )
    job = _TeacherJob(workspace, "teach", pending_emails(emails), run)
    job.ask(teacher, settings, n_to_request)
    return _build_taught_report(job.store(only="is_written"), run)


def reclassify(
    workspace: Workspace,
    teacher: Teacher,
    run: Run,
    settings: CallSettings = CallSettings(),
) -> JobReport:
    """Like `teach`, but replace the machine labels of all emails without a manual label.

    Reports those emails with their `old_category` and an `outcome`: labeled, confirmed, changed,
    or kept if no answer was accepted.
    """
    run = run.step("reclassify")
    queue = pending_emails(workspace.emails.read(), reclassify=True)
    job = _TeacherJob(workspace, "reclassify", queue, run)
    job.ask(teacher, settings)
    return _build_outcome_report(job.store(), run)


def reclassify_uncertain(
    workspace: Workspace,
    teacher: Teacher,
    run: Run,
    budget: doubts.SamplingBudget = doubts.SamplingBudget(),
    settings: CallSettings = CallSettings(),
) -> JobReport:
    """Like `reclassify`, but only for the emails where the saved model is most uncertain.

    Texts already answered in a previous job of this kind are skipped, so each job samples new
    ones. Retrain before the next scoring run, which overwrites all machine labels.
    """
    run = run.step("settle-doubts")
    emails = workspace.emails.read()
    overrides = SenderOverrides.from_table(workspace.sender_overrides.read())
    scored = doubts.compute_margins(emails, workspace.models.load(), overrides)
    job_col = F.col("job")
    open_job = _format_job_name(*_get_open_job(workspace, _UNCERTAIN_JOB_KIND))
    prior_calls = workspace.teacher_log.read().filter(
        job_col.startswith(_UNCERTAIN_JOB_KIND) & (job_col != open_job)
    )
    uncertain = materialize(
        doubts.select_most_uncertain(scored, budget, _get_answered_keys(prior_calls))
    )
    job = _TeacherJob(
        workspace, _UNCERTAIN_JOB_KIND, workspace.emails.look_up(uncertain), run
    )
    job.ask(teacher, settings)
    return _build_outcome_report(job.store(), run)


def merge_replies(
    workspace: Workspace, calls: DataFrame, run: Run, only_changes: bool = False
) -> JobReport:
    """Merge valid answers from a call log without calling the teacher. Reports the merged labels.

    With `only_changes`, emails that already have the answer's values are excluded.
    """
    run = run.step(_MERGE_STEP)
    only = "is_changed" if only_changes else "is_written"
    categories = teacher_requests.category_list(workspace.offered_categories.read())
    emails = workspace.emails.read()
    return _build_taught_report(
        _store_replies(workspace, emails, calls, categories, only, run), run
    )


def get_taught_keys(workspace: Workspace, run: Run) -> DataFrame:
    """Return the `thread_id` of each email labeled by `merge_replies` in this run, if it ran."""
    written = workspace.emails.rows_written_by(run.step(_MERGE_STEP))
    if written is None:
        return create_local_dataframe(workspace.spark, [], "thread_id string")
    return written.filter("is_written").select("thread_id")


class _TeacherJob:
    """A single run of the open job of a given kind. Only emails in `queue` are modified."""

    def __init__(self, workspace: Workspace, kind: str, queue: DataFrame, run: Run):
        self._categories = teacher_requests.category_list(
            workspace.offered_categories.read()
        )
        if not self._categories:
            raise ValueError("The teacher needs offered_categories to choose from")
        self._entry = _get_open_job(workspace, kind)
        self._name = _format_job_name(*self._entry)
        self._workspace = workspace
        self._queue = queue
        self._run = run
        self._has_spare_answers = False

    def ask(
        self, teacher: Teacher, settings: CallSettings, limit: int | None = None
    ) -> None:
        """Request labels for `limit` queued emails (or all), counting the job's earlier replies."""
        workspace = self._workspace
        unanswered = self._queue
        colocate = workspace.emails.rows.brought_near
        recover_interrupted_waves(workspace)
        calls = get_job_calls(workspace, self._name)
        if not calls.isEmpty():
            answered = materialize(
                self._queue.select("thread_id").intersect(_get_answered_keys(calls))
            )
            unanswered = self._queue.join(colocate(answered), "thread_id", "left_anti")
            n_answered = answered.count()
            if limit is not None and n_answered > limit:
                selected = add_row_numbers(answered, ["thread_id"], "no").filter(
                    F.col("no") <= limit
                )
                self._queue = self._queue.join(
                    colocate(selected), "thread_id", "left_semi"
                )
                self._has_spare_answers = True
                return
            limit = None if limit is None else limit - n_answered
        if limit != 0 and not workspace.emails.is_written_by(self._run):
            batches = teacher_requests.build_prompt_batches(
                unanswered, self._categories, limit
            )
            call_teacher_in_waves(workspace, self._name, batches, teacher, settings)

    def store(self, only: str | None = None) -> DataFrame:
        """Store the job's answers and close it, unless surplus answers remain.

        Returns the queued emails' labels, optionally filtered by the `only` condition.
        """
        workspace, run = self._workspace, self._run
        calls = get_job_calls(workspace, self._name)
        written = _store_replies(
            workspace, self._queue, calls, self._categories, only, run
        )
        entries = [] if self._has_spare_answers else [self._entry]
        finished_jobs = create_local_dataframe(
            workspace.spark, entries, schemas.TEACHER_JOBS
        )
        workspace.teacher_jobs.upsert(finished_jobs, run)
        return written


def _get_open_job(workspace: Workspace, kind: str) -> tuple[str, int]:
    finished = workspace.teacher_jobs.read().filter(F.col("kind") == kind).first()
    return kind, finished.n_finished + 1 if finished else 1


def _format_job_name(kind: str, number: int) -> str:
    return f"{kind}-{number}"


def _get_answered_keys(calls: DataFrame) -> DataFrame:
    answered = calls.filter(teacher_replies.is_answered())
    return answered.select(F.explode("asked_ids").alias("thread_id"))


def _store_replies(
    workspace: Workspace,
    emails: DataFrame,
    calls: DataFrame,
    categories: list[str],
    only: str | None,
    run: Run,
) -> DataFrame:
    with staged(teacher_replies.validate_replies(calls, categories)) as validated:
        workspace.quarantine.upsert(teacher_replies.rejected_answers(validated), run)
        merged = merging.store_answers(
            emails, teacher_replies.accepted_answers(validated), run
        )
        return workspace.emails.update_labels(
            merged.filter(only) if only else merged, run
        )


def _build_outcome_report(written: DataFrame, run: Run) -> JobReport:
    outcome = (
        F.when(~F.col("is_written"), "kept")
        .when(F.isnull("old_category"), "labeled")
        .when(F.col("old_category") == F.col("ai_category"), "confirmed")
        .otherwise("changed")
    )
    results = written.withColumn("outcome", outcome)
    by_outcome = {
        name: outcome == name for name in ("labeled", "confirmed", "changed", "kept")
    }
    return report(run, results, **count_where(results, **by_outcome))


def _build_taught_report(written: DataFrame, run: Run) -> JobReport:
    labeled = written.filter("is_written")
    return report(run, labeled, taught=labeled.count())
