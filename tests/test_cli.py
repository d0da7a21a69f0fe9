"""End-to-end CLI tests on the small sample mailbox."""

import json

import pytest

from sortroom import cli
from sortroom.queries import rules_sql
from sortroom.workspace import Workspace
from tests import brute_force
from tests.helpers import (
    write_archive,
    assert_matches_sql,
    index_by_key,
    make_thread_document,
    make_fetch,
    load,
    seed,
)


@pytest.mark.parametrize(
    "words",
    [
        [],
        ["query"],
        *([job] for job in cli.JOBS),
        *(["watch", s] for s in cli.SERVICES),
    ],
)
def test_every_command_prints_help(words, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*words, "--help"])
    assert capsys.readouterr().out.startswith("usage: sortroom")


def test_end_to_end_from_import_to_triage(spark, small_data_dir, tmp_path, capsys):
    root = str(tmp_path / "workspace")

    def run_cli(*args):
        exit_code = cli.main(
            [*args, "--workspace", root, "--seed", small_data_dir], spark
        )
        return exit_code, json.loads(capsys.readouterr().out or "{}")

    write_archive(
        tmp_path / "archives" / "one.mbox",
        ("<made-up@example.com>", "A made-up message"),
    )
    assert (
        run_cli("import-archives", "--archives", str(tmp_path / "archives"))[1]["new"]
        == 1
    )
    assert run_cli("predict") == (1, {})
    assert run_cli("train", "--trees", "10", "--max-depth", "3")[0] == 0
    assert run_cli("predict")[1]["scored"] > 0
    assert run_cli("distill")[1]["sender_rules"] > 0

    workspace = Workspace(spark, root)
    assert (
        workspace.emails.read()
        .filter("coalesce(manual_category, ai_category) IS NULL")
        .isEmpty()
    )
    rule = workspace.mined_rules.read().orderBy("priority").first()
    unread_thread_id = min(
        brute_force.get_unread_inbox_thread_ids(load(small_data_dir, "mailbox"))
    )
    seed(
        tmp_path,
        thread_fetches=[
            make_fetch(1, unread_thread_id, make_thread_document({}, From=rule.pattern))
        ],
    )
    thread_args = ("--threads", f"{tmp_path}/thread_fetches*", "--format", "parquet")
    assert run_cli("watch", "triage", "--mined", *thread_args)[0] == 0
    triage_labels = index_by_key(
        workspace.triage_ledger.read(), "thread_id", "label_name"
    )
    assert triage_labels == {unread_thread_id: f"AI/{rule.category}"}


def test_query_command_writes_output(spark, small_data_dir, tmp_path):
    output_path = str(tmp_path / "result")
    args = ["query", "sender_rules", "--data", small_data_dir, "--output", output_path]
    assert cli.main(args, spark) == 0
    assert_matches_sql(
        spark.read.parquet(output_path), small_data_dir, rules_sql.TOP_SENDERS
    )
