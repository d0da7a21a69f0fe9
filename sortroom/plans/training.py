"""Jobs that train the classifier and write predictions to the store."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortroom import schemas
from sortroom.common.frames import create_local_dataframe
from sortroom.common.scaling import broadcast_if_small, repartition_if_small
from sortroom.operators import merging, scoring
from sortroom.operators.classifier import (
    ForestSettings,
    NotEnoughLabelsError,
    TextClassifier,
)
from sortroom.operators.features import english_stop_words, stop_word_list
from sortroom.operators.overrides import SenderOverrides
from sortroom.operators.selection import effective_category, is_manual
from sortroom.plans.ingest import import_archives
from sortroom.plans.report import JobReport, count_where, log_counters, report
from sortroom.plans.teaching import get_taught_keys, merge_replies
from sortroom.run import Run
from sortroom.workspace import Workspace

LEARNING_STAGES = ("teach", "train", "predict")
MAX_RETRAININGS = 3
CONVERGENCE_THRESHOLD_PERCENT = 1


def train(
    workspace: Workspace, run: Run, settings: ForestSettings = ForestSettings()
) -> TextClassifier:
    """Train on all labeled emails and replace the saved model.

    Falls back to Spark's English stop words if the workspace has no stop word table. Raises
    `NotEnoughLabelsError` without saving if there are too few labeled emails.
    """
    run = run.step("train")
    if workspace.models.is_written_by(run):
        return workspace.models.load()
    stop_word_table = workspace.stop_words
    stop_words = (
        stop_word_list(stop_word_table.read())
        if stop_word_table.exists()
        else english_stop_words()
    )
    model = TextClassifier.fit(workspace.emails.read(), stop_words, settings)
    workspace.models.save(model, run)
    log_counters(run, trained=model.n_training_emails, classes=len(model.classes))
    return model


def predict(workspace: Workspace, run: Run) -> JobReport:
    """Use the saved model to rescore every email without a manual label. Reports those emails."""
    run = run.step("predict")
    scored = rescore_store(workspace, run).filter("is_written")
    counters = count_where(
        scored,
        scored="is_written",
        by_rule=F.col("decided_by") == "rule",
        changed=~F.col("ai_category").eqNullSafe(F.col("old_category")),
    )
    return report(run, scored, **counters)


def merge_predictions(workspace: Workspace, feed: DataFrame, run: Run) -> JobReport:
    """Merge each email's latest prediction from a feed, without validation.

    Reports the merged labels. No email text is read or written.
    """
    run = run.step("merge-predictions")
    store = workspace.emails
    joined = merging.attach_predictions(store.read(), merging.latest_predictions(feed))
    written = store.update_labels(
        merging.store_predictions(joined, run).filter("is_written"), run
    )
    return report(
        run, written, **count_where(written, merged="is_written", changed="is_changed")
    )


def correct_labels(workspace: Workspace, corrections: DataFrame, run: Run) -> JobReport:
    """Set, change or clear manual labels by key, writing only the matched emails.

    `corrections` follows `schemas.CORRECTIONS`, and the highest id per key takes precedence.
    Corrections with unmatched keys are quarantined. Reports each matched email with its `action`.
    """
    run = run.step("correct")
    matched = workspace.emails.look_up(corrections)
    workspace.quarantine.upsert(merging.rejected_corrections(matched, corrections), run)
    corrected = merging.store_corrections(matched, corrections, run).filter(
        "is_written"
    )
    written = workspace.emails.update_labels(corrected, run)
    actions = ("set", "changed", "cleared", "unchanged")
    counters = count_where(
        written, **{name: F.col("action") == name for name in actions}
    )
    return report(run, written, **counters)


def learn(
    workspace: Workspace,
    calls: DataFrame,
    run: Run,
    stages: Collection[str] = LEARNING_STAGES,
    settings: ForestSettings = ForestSettings(),
) -> JobReport:
    """Merge the teacher's logged answers, train on the result, then rescore the store.

    Scoring runs last because it overwrites the teacher's labels. A restart resumes after the last
    completed stage. If `stages` includes scoring, every email is reported with its training label
    (`trained_as`), that label's `label_source` and its `final_category`.
    """
    if unknown := set(stages) - set(LEARNING_STAGES):
        raise ValueError(
            f"Unknown stages {sorted(unknown)}; choose from {LEARNING_STAGES}"
        )
    run, counters = run.step("learn"), {}
    if "teach" in stages:
        counters |= merge_replies(workspace, calls, run).counters
    if "train" in stages:
        counters["trained"] = train(workspace, run, settings).n_training_emails
    if "predict" not in stages:
        return report(run, workspace.emails.read(), **counters)
    label_source = (
        F.when(is_manual(), "manual")
        .when(F.col("is_taught"), "teacher")
        .when(F.col("old_category").isNotNull(), "stored")
        .otherwise("none")
    )
    teacher_labeled = broadcast_if_small(
        get_taught_keys(workspace, run).withColumn("is_taught", F.lit(True))
    )
    rescored = rescore_store(workspace, run.step("predict"))
    final = rescored.join(teacher_labeled, "thread_id", "left").withColumns(
        {
            "label_source": label_source,
            "trained_as": F.coalesce("manual_category", "old_category"),
            "final_category": effective_category(),
        }
    )
    return report(run, final, **counters, **count_where(final, scored="is_written"))


def bootstrap(
    workspace: Workspace,
    archive_path: str,
    calls: DataFrame,
    run: Run,
    settings: ForestSettings = ForestSettings(),
) -> JobReport:
    """Initialize a workspace: import mbox files, then `learn` from the teacher's logged answers.

    Reports every email with its training label (`trained_as`) and `decided_by` (rule or model).
    If there are too few labels to train on, they are preserved and `decided_by` is `no_model`.
    """
    run = run.step("bootstrap")
    import_counters = import_archives(workspace, archive_path, run).counters
    try:
        learn_report = learn(workspace, calls, run, settings=settings)
        training_labels = workspace.emails.rows.brought_near(
            learn_report.rows.select("thread_id", "trained_as")
        )
        emails = workspace.emails.read().join(training_labels, "thread_id")
        decided_by = scoring.decision_source()
    except NotEnoughLabelsError:
        learn_report, decided_by = learn(workspace, calls, run, ["teach"]), F.lit(
            "no_model"
        )
        emails = learn_report.rows.withColumn("trained_as", effective_category())
    return report(
        run,
        emails.withColumn("decided_by", decided_by),
        **import_counters,
        **learn_report.counters,
    )


def retrain_until_converged(
    workspace: Workspace,
    run: Run,
    max_retrainings: int = MAX_RETRAININGS,
    settings: ForestSettings = ForestSettings(),
) -> JobReport:
    """Self-train on the model's predictions and rescore until convergence or `max_retrainings`.

    Reports one row per iteration and saves those rows as the training history.
    """
    run, history = run.step("retrain"), []
    for iteration in range(1, max_retrainings + 1):
        step = run.step(str(iteration))
        saved_history = workspace.training_history.rows_written_by(step)
        if saved_history is None:
            n_trained = train(workspace, step, settings).n_training_emails
            counters = predict(workspace, step).counters
            converged = (
                counters["changed"] * 100
                <= counters["scored"] * CONVERGENCE_THRESHOLD_PERCENT
            )
            rows = [
                *history,
                (
                    iteration,
                    n_trained,
                    counters["scored"],
                    counters["by_rule"],
                    counters["changed"],
                    converged,
                ),
            ]
            history_df = create_local_dataframe(
                workspace.spark, rows, schemas.TRAINING_HISTORY
            )
            saved_history = workspace.training_history.replace(history_df, step)
        history = sorted(saved_history.collect())
        if history[-1].settled:
            break
    return report(run, workspace.training_history.read(), trainings=len(history))


def rescore_store(workspace: Workspace, run: Run) -> DataFrame:
    """Rescore the entire store, then write and return the labels. Email text is not rewritten."""
    model = workspace.models.load()
    overrides = SenderOverrides.from_table(workspace.sender_overrides.read())
    rescored = scoring.rescore(
        repartition_if_small(workspace.emails.read()), model, overrides, run
    )
    return workspace.emails.replace_labels(rescored, run)
