"""Tests for teacher prompts, reply parsing and retries, using fake teachers and replies."""

import json
import time
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pytest

from sortroom import schemas
from sortroom.common.frames import create_local_dataframe
from sortroom.functions.expressions import register_pickle_by_value
from sortroom.functions.reply_text import results_in
from sortroom.operators import teacher_calls, teacher_replies, teacher_requests
from sortroom.plans import training, upkeep
from sortroom.plans.teacher_waves import CallSettings
from sortroom.plans.teaching import reclassify, teach
from sortroom.queries.teacher import teacher_batches, teacher_payload
from tests.helpers import (
    index_by_key,
    make_email,
    load,
    new_run,
    collect_rows,
    seed,
    stopping_at,
    table,
)

register_pickle_by_value(__name__)

OFFERED_CATEGORIES = [{"category": "A", "list_order": 1}]


class ScriptedTeacher:
    """Fake teacher that runs the next action listed in a batch's subject. Counts calls in files."""

    def __init__(self, folder):
        self.folder = str(folder)

    def __call__(self, prompt):
        payloads = json.loads(prompt.rpartition("\n")[2])
        script = payloads[0]["subject"]
        with Path(self.folder, script).open("a") as counter_file:
            action = script.split()[min(counter_file.tell(), len(script.split()) - 1)]
            counter_file.write("|")
        if action == "crash":
            raise SystemExit("the machine went down")
        if action.isdigit():
            raise ConnectionError(f"status {action}")
        answer = {
            "category": "Unheard of" if action == "stray" else "A",
            "confidence": 1,
        }
        results = [answer | {"threadId": payload["threadId"]} for payload in payloads]
        return "Hmm." if action == "babble" else json.dumps({"results": results})

    def n_calls(self, script):
        return len(Path(self.folder, script).read_text())


def seed_batches(folder, scripts, **labels):
    thread_scripts = [
        (f"{i}.{j}", script) for i, script in enumerate(scripts) for j in range(10)
    ]
    emails = [
        make_email(thread_id, subject=script, **labels)
        for thread_id, script in thread_scripts
    ]
    seed(folder, emails=emails, offered_categories=OFFERED_CATEGORIES)


def count_stored_categories(workspace):
    return Counter(
        index_by_key(workspace.emails.read(), "thread_id", "ai_category").values()
    )


def test_batches_contain_all_unlabeled_emails_in_order(spark, data_dir):
    expected_payloads = [
        {
            "threadId": row["thread_id"],
            "from": row["sender"],
            "subject": row["subject"],
            "snippet": row["snippet"],
            "full_text": (row["full_text"] or "")[:2000],
        }
        for row in sorted(load(data_dir, "emails"), key=lambda row: row["thread_id"])
        if row["manual_category"] is None and row["ai_category"] is None
    ]
    payloads = index_by_key(teacher_payload(spark, data_dir), "thread_id", "payload")
    sorted_payloads = [
        json.loads(payloads[key], object_pairs_hook=list) for key in sorted(payloads)
    ]
    assert sorted_payloads == [list(payload.items()) for payload in expected_payloads]

    batches = index_by_key(teacher_batches(spark, data_dir), "batch_no")
    expected_batches = [
        expected_payloads[start : start + 10]
        for start in range(0, len(expected_payloads), 10)
    ]
    assert sorted(batches) == list(range(1, len(expected_batches) + 1))
    for batch_no, batch_payloads in enumerate(expected_batches, 1):
        assert batches[batch_no]["thread_ids"] == [
            payload["threadId"] for payload in batch_payloads
        ]
        assert (
            json.loads(batches[batch_no]["prompt"].rpartition("\n")[2])
            == batch_payloads
        )
    categories = sorted(
        load(data_dir, "offered_categories"), key=lambda row: row["list_order"]
    )
    positions = [batches[1]["prompt"].index(row["category"]) for row in categories]
    assert positions == sorted(positions)


def test_payload_preserves_nulls_and_unicode_and_empty_input_yields_no_batches(spark):
    emails_df = table(spark, "emails", [make_email("a", full_text="é😀" * 1500)])
    (row,) = collect_rows(teacher_requests.build_payloads(emails_df))
    truncated_text = "é😀" * 1000
    assert (
        f'"from":null,"subject":null,"snippet":null,"full_text":"{truncated_text}"'
        in row["payload"]
    )
    assert teacher_requests.build_prompt_batches(emails_df.limit(0), ["A"]).count() == 0


def test_extracts_results_from_code_fences_and_prose(spark):
    answer = '{"results": [{"reason": "a json file"}]}'
    reasons_by_reply = {
        f"Sure:\n```JSON\n{answer}\n``` Anything {{else}}?": ["a json file"],
        f"Format: ```one per mail``` {answer} Bye.": ["a json file"],
        f"[ unclosed {answer.replace(']', '] ')}": [],
        answer.replace("[", "`["): ["a  file"],
        f"```3``` {answer}": [],
        f"See [1]. {answer}": [],
        f"{answer} and {{more}}": [],
        answer.replace('"', "'"): [],
        '{"results": {"reason": "x"}}': [],
        '{"results": "[{}]"}': [],
        '{"results": [3, null, {"reason": 4}, "{\\"reason\\": \\"x\\"}"]}': [None] * 4,
        '{"results": [{"reason": "one", "reason": "two"}, {"reason": "x"}]}': [
            "two",
            "x",
        ],
        '{"results": [{"reason": "\\ud800", "confidence": 1e999}]}': ["?"],
        None: [],
    }
    calls = [
        {"call_id": call_id, "reply": reply}
        for call_id, reply in enumerate(reasons_by_reply)
    ]
    calls.append({"call_id": 99, "reply": answer, "error_text": ""})
    results = collect_rows(
        teacher_replies.parse_replies(table(spark, "teacher_calls", calls))
    )
    assert Counter((row["call_id"], row["reason"]) for row in results) == Counter(
        (call_id, reason)
        for call_id, reasons in enumerate(reasons_by_reply.values())
        for reason in reasons
    )


def test_validates_each_result_independently(spark):
    valid_result = {"threadId": "a", "category": "A", "confidence": 0}
    cases = [
        ({}, "accepted"),
        ({"threadId": "A", "category": None}, "not_asked"),
        ({"threadId": 7}, "not_asked"),
        ({"category": "A ", "confidence": 2}, "not_offered"),
        ({"confidence": "0.5"}, "bad_confidence"),
        ({"confidence": True}, "bad_confidence"),
        ({"confidence": 1.01}, "bad_confidence"),
        ({"confidence": 1e-7}, "accepted"),
    ]
    reply = json.dumps(
        {"results": [valid_result | overrides for overrides, _ in cases]}
    )
    call = {"call_id": 1, "asked_ids": ["a", "7", None], "reply": reply}
    validated_df = teacher_replies.validate_replies(
        table(spark, "teacher_calls", [call]), ["A"]
    )
    assert index_by_key(validated_df, "result_no", "verdict") == {
        i: verdict for i, (_, verdict) in enumerate(cases, 1)
    }
    answers_df = teacher_replies.accepted_answers(validated_df)
    assert index_by_key(answers_df, "thread_id", "confidence") == {"a": 1e-7}


def test_retries_follow_policy_and_batch_failures_are_isolated(workspace, tmp_path):
    expected_by_script = {
        "answer": ("answered", 1, 0),
        "503 503 answer": ("answered", 3, 15),
        "babble answer": ("answered", 2, 0),
        "babble 400": ("failed", 2, 0),
        "503": ("exhausted", 4, 30),
        "stray": ("answered", 1, 0),
    }
    seed_batches(tmp_path, expected_by_script)
    teacher = ScriptedTeacher(tmp_path)
    job = teach(workspace, teacher, new_run())

    assert job.counters == {"taught": 30}
    log = sorted(
        collect_rows(workspace.teacher_log.read()), key=lambda call: call["call_id"]
    )
    malformed_call_times, unavailable_call_times = (
        [call["called_at"] for call in log if call["batch_id"] == batch_id]
        for batch_id in (3, 5)
    )
    delays = [
        (later - earlier).total_seconds()
        for earlier, later in pairwise(unavailable_call_times)
    ]
    assert all(
        delay >= backoff for delay, backoff in zip(delays, (5, 10, 15), strict=True)
    )
    assert malformed_call_times[1] < unavailable_call_times[1]
    assert [teacher.n_calls(script) for script in expected_by_script] == [
        n_calls for _, n_calls, _ in expected_by_script.values()
    ]
    outcomes_df = teacher_calls.batch_outcomes(workspace.teacher_log.read())
    outcomes_by_batch = index_by_key(
        outcomes_df, "batch_id", "outcome", "n_calls", "wait_seconds"
    )
    assert outcomes_by_batch == dict(enumerate(expected_by_script.values(), 1))
    reason_counts = Counter(
        row["reason"] for row in collect_rows(workspace.quarantine.read())
    )
    assert reason_counts == {"unusable_reply": 2, "not_offered": 10}


def test_restart_skips_answered_batches_and_respects_target(workspace, tmp_path):
    scripts = ["answer first", "answer second", "answer third", "beyond the target"]
    seed_batches(tmp_path, scripts)
    teacher = ScriptedTeacher(tmp_path)
    settings = CallSettings()
    with stopping_at(workspace.emails):
        teach(workspace, teacher, new_run(), target=25, settings=settings)
    assert teach(workspace, teacher, new_run(), 25, settings).counters == {"taught": 25}
    assert teach(workspace, teacher, new_run(), 25, settings).counters == {"taught": 0}
    assert [teacher.n_calls(script) for script in scripts[:3]] == [1, 1, 1]
    assert workspace.teacher_log.read().count() == 3


def test_saved_replies_are_reused_after_crash_and_queue_change(workspace, tmp_path):
    scripts = ["babble answer", "answer", "crash answer", "answer last"]
    seed_batches(tmp_path, scripts)
    teacher = ScriptedTeacher(tmp_path)
    serial_settings = CallSettings(concurrency=1)
    with pytest.raises(Exception, match="went down"):
        teach(workspace, teacher, new_run(), settings=serial_settings)
    seed(
        tmp_path,
        emails=[*load(tmp_path, "emails"), make_email("!", subject="crash answer")],
    )
    assert teach(workspace, teacher, new_run(), 40, serial_settings).counters == {
        "taught": 40
    }

    log = sorted(
        collect_rows(workspace.teacher_log.read()), key=lambda call: call["called_at"]
    )
    assert [call["asked_ids"][0] for call in log] == ["0.0", "0.0", "1.0", "!", "2.9"]
    assert [teacher.n_calls(script) for script in scripts[:2]] == [2, 1]


def test_teacher_calls_are_idempotent_on_task_rerun(spark, tmp_path):
    emails_df = table(spark, "emails", [make_email("a", subject="babble answer")])
    requests_df = teacher_requests.build_prompt_batches(emails_df, ["A"]).selectExpr(
        "batch_no AS batch_id",
        "1 AS first_call_id",
        "thread_ids AS asked_ids",
        "prompt",
    )
    teacher = ScriptedTeacher(tmp_path)
    replies_dir = str(tmp_path / "replies")
    for _ in range(2):
        teacher_calls.call_teacher(requests_df, teacher, replies_dir, 1)
    assert (
        teacher.n_calls("babble answer")
        == teacher_calls.read_saved_calls(spark, replies_dir).count()
        == 2
    )


def test_reclassify_preserves_manual_labels_and_failed_batch_labels(
    workspace, tmp_path
):
    old_labels = [None, "A", "B", *"AAAAAAA"]
    emails = [
        make_email(f"0.{i}", subject="answer", ai_category=old_label)
        for i, old_label in enumerate(old_labels)
    ]
    emails += [
        make_email("1", subject="400", ai_category="B"),
        make_email("2", manual_category=""),
    ]
    seed(tmp_path, emails=emails, offered_categories=OFFERED_CATEGORIES)
    job = reclassify(workspace, ScriptedTeacher(tmp_path), new_run())
    assert job.counters == {"labeled": 1, "confirmed": 8, "changed": 1, "kept": 1}
    stored = index_by_key(workspace.emails.read(), "thread_id", "ai_category")
    assert stored == {f"0.{i}": "A" for i in range(10)} | {"1": "B", "2": None}


def test_interrupted_job_replies_are_retained_and_applied_only_to_its_queue(
    spark, workspace, tmp_path
):
    scripts = ["answer first", "answer second", "crash answer"]
    seed_batches(tmp_path, scripts, ai_category="Old")
    seed(
        tmp_path,
        emails=[*load(tmp_path, "emails"), make_email("9", subject="answer unlabeled")],
    )
    teacher = ScriptedTeacher(tmp_path)
    serial_settings = CallSettings(concurrency=1)
    with pytest.raises(Exception, match="went down"):
        reclassify(workspace, teacher, new_run(), serial_settings)

    assert teach(workspace, teacher, new_run(), target=0).counters == {"taught": 0}
    assert teach(workspace, teacher, new_run(), target=31).counters == {"taught": 1}
    assert count_stored_categories(workspace) == {"Old": 30, "A": 1}

    corrections_df = create_local_dataframe(
        spark, [(1, "0.0", "Mine")], schemas.CORRECTIONS
    )
    training.correct_labels(workspace, corrections_df, new_run())
    job = reclassify(workspace, teacher, new_run(), serial_settings)
    assert job.counters == {"labeled": 0, "confirmed": 1, "changed": 29, "kept": 0}
    labels = index_by_key(
        workspace.emails.read(), "thread_id", "manual_category", "ai_category"
    )
    assert labels["0.0"] == ("Mine", "Old")
    assert [teacher.n_calls(script) for script in scripts] == [1, 1, 2]
    calls_per_job = Counter(
        index_by_key(workspace.teacher_log.read(), "call_id", "job").values()
    )
    assert calls_per_job == {"reclassify-1": 4, "teach-2": 1}
    (stale_dir,) = Path(workspace.replies_path).iterdir()
    assert f"file:{stale_dir}" in upkeep.list_superseded_folders(workspace)

    reclassify(workspace, teacher, new_run())
    assert teacher.n_calls("answer first") == 2


def test_answers_exceeding_lowered_target_are_reused_in_later_runs(workspace, tmp_path):
    seed_batches(tmp_path, ["answer", "answer"])
    teacher = ScriptedTeacher(tmp_path)
    serial_settings = CallSettings(concurrency=1)
    with stopping_at(workspace.emails):
        teach(workspace, teacher, new_run(), 20, serial_settings)
    labeled_df = teach(workspace, teacher, new_run(), target=3).rows
    assert set(index_by_key(labeled_df, "thread_id")) == {"0.0", "0.1", "0.2"}
    assert teach(workspace, teacher, new_run(), target=20).counters == {"taught": 17}
    assert teacher.n_calls("answer") == 2


def test_staged_reply_files_never_exceed_wave_size(workspace, tmp_path):
    seed_batches(tmp_path, ["answer"] * 7)
    teacher = ScriptedTeacher(tmp_path)
    replies_dir = Path(workspace.replies_path)

    def counting_teacher(prompt):
        with (tmp_path / "loose").open("a") as counts_file:
            counts_file.write(str(len(list(replies_dir.rglob("*.json")))))
        return teacher(prompt)

    wave_settings = CallSettings(concurrency=1, batches_per_wave=3)
    job = teach(workspace, counting_teacher, new_run(), settings=wave_settings)
    assert job.counters == {"taught": 70}
    assert (tmp_path / "loose").read_text() == "0120120" and not list(
        replies_dir.iterdir()
    )
    assert len(workspace.teacher_log.versions.current()) == 3
    assert workspace.emails.rows.versions.committed() == []


def test_long_reply_of_unclosed_brackets_is_rejected_quickly():
    start_time = time.perf_counter()
    assert results_in("{" * 400_000) is results_in("[" * 400_000 + "]") is None
    assert time.perf_counter() - start_time < 2
