"""CLI with one command per batch job, `watch` for streaming services and `query` for reports."""

import argparse
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sortroom import schemas
from sortroom.operators.classifier import ForestSettings, NotEnoughLabelsError
from sortroom.operators.doubts import SamplingBudget
from sortroom.operators.teacher_calls import Teacher
from sortroom.operators.teacher_requests import DEFAULT_TARGET
from sortroom.plans import (
    change_log,
    ingest,
    labeling,
    rules,
    sync,
    teaching,
    training,
    upkeep,
)
from sortroom.plans.report import JobReport
from sortroom.plans.teacher_waves import CallSettings
from sortroom.queries.listing import all_queries
from sortroom.run import Run
from sortroom.session import build_session
from sortroom.sources.layout import BucketSizing
from sortroom.sources.thread_export import read_thread_export
from sortroom.streaming import arrivals, full_sync, inbox, monitoring, store
from sortroom.streaming.cycles import Schedule
from sortroom.workspace import Workspace

OPTIONS = {
    "--workspace": {"required": True, "help": "folder of the tables and the model"},
    "--seed": {
        "help": "folder with a NAME.parquet for each table that no job has written yet"
    },
    "--min-buckets": {
        "type": int,
        "default": 1,
        "help": "for tables that will soon be large",
    },
    "--run-id": {"help": "give the id of a stopped run to resume it"},
    "--threads": {"required": True, "help": "path of thread documents"},
    "--format": {
        "choices": ("json", "parquet"),
        "default": "json",
        "help": "of thread documents",
    },
    "--archives": {"required": True, "help": "path of mbox files"},
    "--feed": {"required": True, "help": "path of predictions, as Parquet"},
    "--calls": {
        "help": "path of teacher calls, as Parquet; by default the workspace's own log"
    },
    "--emails": {"required": True, "help": "folder in which emails arrive, as Parquet"},
    "--teacher": {
        "required": True,
        "help": "module:function that turns a prompt into a reply",
    },
    "--target": {
        "type": int,
        "default": DEFAULT_TARGET,
        "help": "machine labels to aim for",
    },
    "--budget": {
        "type": int,
        "default": SamplingBudget.n_emails,
        "help": "emails to ask about",
    },
    "--per-sender": {
        "type": int,
        "default": SamplingBudget.per_sender,
        "help": "of those, at most",
    },
    "--concurrency": {"type": int, "default": CallSettings.concurrency},
    "--batches-per-wave": {"type": int, "default": CallSettings.batches_per_wave},
    "--trees": {"type": int, "default": ForestSettings.n_trees},
    "--max-depth": {"type": int, "default": ForestSettings.max_depth},
    "--weight-bins": {"type": int, "default": ForestSettings.n_weight_bins},
    "--max-training-rows": {
        "type": int,
        "help": "sample the largest categories down to fit",
    },
    "--corrections": {
        "required": True,
        "help": "path of manual labels by key, as Parquet",
    },
    "--stage": {"choices": training.LEARNING_STAGES, "help": "run only this stage"},
    "--threads-per-batch": {"type": int, "default": sync.THREADS_PER_BATCH},
    "--mined": {
        "action": "store_true",
        "help": "use the last mined rules, not the hand-kept ones",
    },
    "--interval": {
        "help": "such as '5 minutes'; without it, stop once the input is drained"
    },
    "--files-per-cycle": {"type": int, "help": "take at most this many files at once"},
    "--table": {"required": True, "help": "name of a table in the workspace"},
    "--rows": {"required": True, "help": "path of its new rows, as Parquet"},
    "--into": {"required": True, "help": "new folder for a NAME.parquet of each table"},
    "--data": {"required": True, "help": "folder with a NAME.parquet for each table"},
    "--output": {
        "help": "new folder for the result; without it, the first rows are shown"
    },
}
THREAD_OPTIONS = ("--threads", "--format")
TEACHER_OPTIONS = ("--teacher", "--concurrency", "--batches-per-wave")
FOREST_OPTIONS = ("--trees", "--max-depth", "--weight-bins", "--max-training-rows")


@dataclass
class CommandContext:
    """Builds job inputs and settings from the parsed command-line options."""

    spark: SparkSession
    options: argparse.Namespace

    @cached_property
    def workspace(self) -> Workspace:
        sizing = BucketSizing(min_buckets=self.options.min_buckets)
        return Workspace(
            self.spark, self.options.workspace, self.options.seed, sizing=sizing
        )

    @cached_property
    def run(self) -> Run:
        run = Run(self.options.run_id) if self.options.run_id else Run()
        logging.getLogger(__name__).info("To resume this run, pass --run-id %s", run.id)
        return run

    @property
    def forest(self) -> ForestSettings:
        return ForestSettings(
            n_trees=self.options.trees,
            max_depth=self.options.max_depth,
            n_weight_bins=self.options.weight_bins,
            max_training_rows=self.options.max_training_rows,
        )

    @property
    def teacher(self) -> Teacher:
        return pkgutil.resolve_name(self.options.teacher)

    @property
    def pressure(self) -> CallSettings:
        batches_per_wave = self.options.batches_per_wave
        return CallSettings(self.options.concurrency, batches_per_wave=batches_per_wave)

    @property
    def schedule(self) -> Schedule:
        return Schedule(self.options.interval)

    def table(self, name: str, path: str) -> DataFrame:
        return self.spark.read.schema(schemas.INPUT_TABLES[name]).parquet(path)

    def fetches(self) -> DataFrame:
        if self.options.format == "parquet":
            return self.table("thread_fetches", self.options.threads)
        return read_thread_export(self.spark, self.options.threads)

    def calls(self) -> DataFrame:
        path = self.options.calls
        return (
            self.table("teacher_calls", path)
            if path
            else self.workspace.teacher_log.read()
        )

    def arriving(self, name: str, folder: str) -> DataFrame:
        return arrivals.read_table_stream(
            self.spark, folder, name, self.options.files_per_cycle
        )

    def arriving_fetches(self) -> DataFrame:
        folder = self.options.threads
        if self.options.format == "parquet":
            return self.arriving("thread_fetches", folder)
        return arrivals.read_thread_export_stream(
            self.spark, folder, self.options.files_per_cycle
        )


Handler = Callable[[CommandContext], JobReport | StreamingQuery | None]
JOBS: dict[str, tuple[Handler, Sequence[str]]] = {}
SERVICES: dict[str, tuple[Handler, Sequence[str]]] = {}


def _register_command(
    registry: dict, name: str, *options: str
) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        registry[name] = (handler, options)
        return handler

    return register


@_register_command(JOBS, "import-archives", "--archives")
def _import_archives(call: CommandContext) -> JobReport:
    """Import messages from mbox files, skipping keys that are already stored."""
    return ingest.import_archives(call.workspace, call.options.archives, call.run)


@_register_command(JOBS, "upsert-threads", *THREAD_OPTIONS)
def _upsert_threads(call: CommandContext) -> JobReport:
    """Upsert the latest document for each thread, preserving existing labels."""
    return ingest.upsert_threads(call.workspace, call.fetches(), call.run)


@_register_command(JOBS, "backfill", *THREAD_OPTIONS)
def _backfill(call: CommandContext) -> JobReport:
    """Backfill missing or short email text from thread documents."""
    return ingest.backfill_text(call.workspace, call.fetches(), call.run)


@_register_command(JOBS, "refresh", "--archives", *THREAD_OPTIONS)
def _refresh(call: CommandContext) -> JobReport:
    """Import archives, upsert unread inbox threads and backfill text in a single run."""
    return ingest.refresh_store(
        call.workspace, call.options.archives, call.fetches(), call.run
    )


@_register_command(JOBS, "update", "--archives", *THREAD_OPTIONS, "--calls")
def _update(call: CommandContext) -> JobReport:
    """Import, backfill, upsert and store teacher responses, logging each job's changes."""
    sources = (call.options.archives, call.fetches(), call.calls())
    return change_log.update_and_publish(call.workspace, *sources, call.run)


@_register_command(JOBS, "teach", *TEACHER_OPTIONS, "--target")
def _label_with_llm(call: CommandContext) -> JobReport:
    """Label emails with an LLM, up to a target label count."""
    target = call.options.target
    return teaching.teach(call.workspace, call.teacher, call.run, target, call.pressure)


@_register_command(JOBS, "reclassify", *TEACHER_OPTIONS)
def _reclassify(call: CommandContext) -> JobReport:
    """Use an LLM to reclassify every email that has no manual label."""
    return teaching.reclassify(call.workspace, call.teacher, call.run, call.pressure)


@_register_command(JOBS, "settle-doubts", *TEACHER_OPTIONS, "--budget", "--per-sender")
def _label_uncertain(call: CommandContext) -> JobReport:
    """Use an LLM to reclassify the emails that the saved model is least confident about."""
    budget = SamplingBudget(call.options.budget, call.options.per_sender)
    return teaching.reclassify_uncertain(
        call.workspace, call.teacher, call.run, budget, call.pressure
    )


@_register_command(JOBS, "correct", "--corrections")
def _correct(call: CommandContext) -> JobReport:
    """Add, update or remove manual labels by key."""
    corrections = call.spark.read.schema(schemas.CORRECTIONS).parquet(
        call.options.corrections
    )
    return training.correct_labels(call.workspace, corrections, call.run)


@_register_command(JOBS, "train", *FOREST_OPTIONS)
def _train(call: CommandContext) -> None:
    """Train the classifier on all labeled emails and save it."""
    training.train(call.workspace, call.run, call.forest)


@_register_command(JOBS, "predict")
def _predict(call: CommandContext) -> JobReport:
    """Score every email that has no manual label."""
    return training.predict(call.workspace, call.run)


@_register_command(JOBS, "learn", "--calls", "--stage", *FOREST_OPTIONS)
def _learn(call: CommandContext) -> JobReport:
    """Store logged teacher responses, train and score, or run just one of these stages."""
    stages = [call.options.stage] if call.options.stage else training.LEARNING_STAGES
    return training.learn(call.workspace, call.calls(), call.run, stages, call.forest)


@_register_command(JOBS, "bootstrap", "--archives", "--calls", *FOREST_OPTIONS)
def _bootstrap(call: CommandContext) -> JobReport:
    """Import archives into an empty workspace, then train on logged teacher responses and score."""
    archives = call.options.archives
    return training.bootstrap(
        call.workspace, archives, call.calls(), call.run, call.forest
    )


@_register_command(JOBS, "retrain", *FOREST_OPTIONS)
def _retrain(call: CommandContext) -> JobReport:
    """Train and score repeatedly until the labels converge."""
    return training.retrain_until_converged(
        call.workspace, call.run, settings=call.forest
    )


@_register_command(JOBS, "merge-predictions", "--feed")
def _merge_predictions(call: CommandContext) -> JobReport:
    """Merge predictions from an external classifier into the store."""
    feed = call.table("prediction_feed", call.options.feed)
    return training.merge_predictions(call.workspace, feed, call.run)


@_register_command(JOBS, "export-rules")
def _export_rules(call: CommandContext) -> JobReport:
    """Mine a rule list from labeled emails and candidate terms."""
    return rules.export_rules(call.workspace, call.run)


@_register_command(JOBS, "distill")
def _distill(call: CommandContext) -> JobReport:
    """Mine a rule list from labeled emails and the saved model."""
    return rules.distill_rules(call.workspace, call.run)


@_register_command(JOBS, "sync", *THREAD_OPTIONS)
def _sync(call: CommandContext) -> JobReport:
    """Store the unread inbox threads, rescore the store and label those threads."""
    return sync.sync_once(call.workspace, call.fetches(), call.run)


@_register_command(JOBS, "drain-backlog", *THREAD_OPTIONS, "--threads-per-batch")
def _drain_backlog(call: CommandContext) -> JobReport:
    """Store, score and label all threads that have no user label."""
    batch_size = call.options.threads_per_batch
    return sync.process_backlog(call.workspace, call.fetches(), call.run, batch_size)


@_register_command(JOBS, "apply-labels")
def _apply_labels(call: CommandContext) -> JobReport:
    """Apply each email's machine-assigned category to its thread as a label."""
    return labeling.apply_labels(call.workspace, call.run)


@_register_command(JOBS, "mark-read")
def _mark_read(call: CommandContext) -> JobReport:
    """Mark the entire mailbox as read."""
    return labeling.mark_all_read(call.workspace, call.run)


@_register_command(JOBS, "cleanup")
def _cleanup(call: CommandContext) -> JobReport:
    """Delete all category labels and mark everything as read."""
    return labeling.clean_up_labels(call.workspace, call.run)


@_register_command(JOBS, "relabel")
def _relabel(call: CommandContext) -> JobReport:
    """Run cleanup, then relabel the mailbox from the store."""
    return labeling.relabel(call.workspace, call.run)


@_register_command(JOBS, "compact")
def _compact(call: CommandContext) -> None:
    """Compact the change sets written by jobs and services into full table snapshots."""
    print(*upkeep.compact_tables(call.workspace, call.run), sep="\n")


@_register_command(JOBS, "list-superseded")
def _list_superseded(call: CommandContext) -> None:
    """List the old versions of tables and models that are safe to delete."""
    print(*upkeep.list_superseded_folders(call.workspace), sep="\n")


@_register_command(JOBS, "load-table", "--table", "--rows")
def _load_table(call: CommandContext) -> None:
    """Replace one table, for instance after editing the sender overrides."""
    upkeep.load_table(call.workspace, call.options.table, call.options.rows, call.run)


@_register_command(JOBS, "export-tables", "--into")
def _export_tables(call: CommandContext) -> None:
    """Export the current tables to a new data folder for queries and other tools."""
    upkeep.export_tables(call.workspace, call.options.into)


@_register_command(SERVICES, "sync", *THREAD_OPTIONS)
def _watch_sync(call: CommandContext) -> StreamingQuery:
    """Store, score and label incoming unread inbox threads."""
    return inbox.start_sync(call.workspace, call.arriving_fetches(), call.schedule)


@_register_command(SERVICES, "full-sync", *THREAD_OPTIONS)
def _watch_full_sync(call: CommandContext) -> StreamingQuery:
    """Run sync, keep the entire store scored with the latest model, and log each micro-batch."""
    return full_sync.start_full_sync(
        call.workspace, call.arriving_fetches(), call.schedule
    )


@_register_command(SERVICES, "triage", *THREAD_OPTIONS, "--mined")
def _watch_triage(call: CommandContext) -> StreamingQuery:
    """Label incoming unread inbox threads using only rules and mark them as read."""
    table = (
        call.workspace.mined_rules
        if call.options.mined
        else call.workspace.triage_rules
    )
    return inbox.start_triage(
        call.workspace, call.arriving_fetches(), table.read(), call.schedule
    )


@_register_command(SERVICES, "threads", *THREAD_OPTIONS)
def _watch_threads(call: CommandContext) -> StreamingQuery:
    """Upsert all incoming thread documents."""
    return store.start_thread_upserts(
        call.workspace, call.arriving_fetches(), call.schedule
    )


@_register_command(SERVICES, "archives", "--archives")
def _watch_archives(call: CommandContext) -> StreamingQuery:
    """Import each incoming mbox file once."""
    folder = call.options.archives
    files_per_cycle = call.options.files_per_cycle
    return store.start_archive_imports(
        call.workspace, folder, call.schedule, files_per_cycle
    )


@_register_command(SERVICES, "predictions", "--feed")
def _watch_predictions(call: CommandContext) -> StreamingQuery:
    """Correct incoming predictions and merge them into the store."""
    feed = call.arriving("prediction_feed", call.options.feed)
    return store.start_prediction_merges(call.workspace, feed, call.schedule)


@_register_command(SERVICES, "sender-rules", "--emails")
def _watch_sender_rules(call: CommandContext) -> StreamingQuery:
    """Update the sender rules as labeled emails arrive."""
    emails = call.arriving("emails", call.options.emails)
    return monitoring.start_sender_rules(call.workspace, emails, call.schedule)


@_register_command(SERVICES, "counters", *THREAD_OPTIONS)
def _watch_counters(call: CommandContext) -> StreamingQuery:
    """Maintain daily counters for incoming thread documents."""
    return monitoring.start_sync_counters(
        call.workspace, call.arriving_fetches(), call.schedule
    )


def _query(call: CommandContext) -> None:
    """Run a predefined query on a data folder without modifying it."""
    result = call.options.query(call.spark, call.options.data)
    if call.options.output:
        result.write.parquet(call.options.output)
    else:
        result.show()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using the first line of each command's docstring as its help."""
    parser = argparse.ArgumentParser(
        "sortroom", description="Sort a mail store into categories."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        group, name: str, func: Callable, options: Sequence[str], **defaults
    ) -> None:
        summary = inspect.getdoc(func).partition("\n")[0]
        command = group.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        for option in options:
            command.add_argument(option, **OPTIONS[option])
        command.set_defaults(**defaults)

    common_options = ("--workspace", "--seed", "--min-buckets")
    for name, (handler, options) in JOBS.items():
        add_command(
            commands,
            name,
            handler,
            (*common_options, *options, "--run-id"),
            handler=handler,
        )

    watch = commands.add_parser(
        "watch", help="Run a service on the files that arrive in a folder."
    )
    services = watch.add_subparsers(required=True, metavar="SERVICE")
    for name, (handler, options) in SERVICES.items():
        trigger_options = ("--interval", "--files-per-cycle")
        add_command(
            services,
            name,
            handler,
            (*common_options, *options, *trigger_options),
            handler=handler,
        )

    query = commands.add_parser("query", help=_query.__doc__)
    queries = query.add_subparsers(required=True, metavar="QUERY")
    for name, query_fn in all_queries().items():
        add_command(
            queries,
            name,
            query_fn,
            ("--data", "--output"),
            handler=_query,
            query=query_fn,
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code. Job counters are printed as JSON."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sortroom").setLevel(logging.INFO)
    try:
        result = options.handler(CommandContext(spark or build_session(), options))
    except (FileNotFoundError, NotEnoughLabelsError) as error:
        print(error, file=sys.stderr)
        return 1
    if isinstance(result, JobReport):
        print(json.dumps(result.counters))
    elif result is not None:
        result.awaitTermination()
    return 0
