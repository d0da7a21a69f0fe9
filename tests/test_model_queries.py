"""Test the full-size model's accuracy and model-independent invariants on the sample mailbox."""

from collections import Counter, defaultdict
from statistics import mean

import pytest

from sortroom.queries import (
    features_sql,
    mailbox_sql,
    model,
    rules_sql,
    store_sql,
    teacher_sql,
)
from sortroom.queries.trial import HOLDOUT_START
from tests import brute_force
from tests.helpers import (
    TOPICS,
    assert_same_rows,
    index_by_key,
    make_email,
    load,
    collect_rows,
    run_sql,
    seed,
    make_topical_emails,
)


@pytest.fixture(scope="module")
def sql(data_dir):
    return lambda statement: run_sql(data_dir, statement).to_pylist()


@pytest.fixture(scope="module")
def emails(data_dir):
    return index_by_key(load(data_dir, "emails"), "thread_id")


@pytest.fixture(scope="module")
def resolve(data_dir):
    overrides = sorted(
        load(data_dir, "sender_overrides"), key=lambda rule: rule["priority"]
    )
    reserved = {rule["category"] for rule in overrides if rule["reserved"]}

    def apply_overrides(sender, category, confidence):
        for rule in overrides:
            if rule["pattern"] in (sender or "").lower():
                return "rule", rule["category"], 1.0
        return "model", "Other/Review" if category in reserved else category, confidence

    return apply_overrides


@pytest.fixture(scope="module")
def predictions(spark, data_dir):
    return index_by_key(model.predict_all(spark, data_dir), "thread_id")


@pytest.fixture(scope="module")
def likeliest(spark, data_dir):
    top_classes = defaultdict(list)
    for row in sorted(
        collect_rows(model.top_classes(spark, data_dir)), key=lambda row: row["place"]
    ):
        top_classes[row["thread_id"]].append((row["category"], row["probability"]))
    return top_classes


@pytest.fixture(scope="module")
def distilled(spark, data_dir):
    return sorted(
        collect_rows(model.distill_rules(spark, data_dir)),
        key=lambda row: row["priority"],
    )


def test_model_fits_training_set(spark, data_dir, sql):
    report = collect_rows(model.forest_train(spark, data_dir))
    assert_same_rows(sql(features_sql.CLASS_WEIGHTS), report)
    assert {(row["n_terms"], row["n_trees"]) for row in report} == {(5000, 300)}
    assert sum(row["n_correct"] for row in report) > 0.65 * sum(
        row["n_emails"] for row in report
    )


def test_holdout_accuracy_exceeds_threshold(spark, data_dir, sql, emails):
    holdout_rows = collect_rows(model.classifier_holdout(spark, data_dir))
    assert index_by_key(holdout_rows, "thread_id", "actual") == {
        row["thread_id"]: row["category"]
        for row in sql(store_sql.TRAINING_SET)
        if emails[row["thread_id"]]["created_at"] >= HOLDOUT_START
    }
    assert mean(row["correct"] for row in holdout_rows) > 0.55


def test_predictions_apply_overrides_and_scores_depend_only_on_text(
    emails, predictions, resolve
):
    assert set(predictions) == {
        k for k, row in emails.items() if row["manual_category"] is None
    }
    scores_by_text, agreements = {}, []
    for key, row in predictions.items():
        email = emails[key]
        score = (row["model_category"], row["model_confidence"])
        decided_by = "rule" if row["by_rule"] else "model"
        expected = resolve(email["sender"], *score)
        assert (decided_by, row["ai_category"], row["ai_confidence"]) == expected
        assert (
            scores_by_text.setdefault((email["full_text"] or "").lower(), score)
            == score
        )
        if email["ai_category"] is not None:
            agreements.append(email["ai_category"] == row["model_category"])
    assert mean(agreements) > 0.6


def test_top_classes_are_sorted_by_descending_probability(data_dir, likeliest):
    assert set(likeliest) == set(
        brute_force.get_latest_threads(load(data_dir, "thread_fetches"))
    )
    for top_classes in likeliest.values():
        assert len(dict(top_classes)) == 3
        assert top_classes == sorted(top_classes, key=lambda pair: (-pair[1], pair[0]))
        assert 0 < sum(dict(top_classes).values()) <= 1 + 1e-9


def test_sync_stores_and_scores_the_unread_inbox(
    spark, data_dir, emails, likeliest, resolve
):
    latest = brute_force.get_latest_threads(load(data_dir, "thread_fetches"))
    expected = {}
    for key in brute_force.get_unread_inbox_thread_ids(load(data_dir, "mailbox")) & set(
        latest
    ):
        stored = emails.get(key, brute_force.NO_LABELS)
        decision = ("kept", stored["ai_category"], stored["ai_confidence"])
        if stored["manual_category"] is None:
            decision = resolve(latest[key]["sender"], *likeliest[key][0])
        label_name = decision[1] if (decision[1] or "").strip() else None
        content = (latest[key]["sender"], latest[key]["full_text"])
        expected[key] = (key not in emails, *content, *decision, label_name)
    assert (
        index_by_key(model.sync_once(spark, data_dir), "thread_id", *model.SYNC_COLUMNS)
        == expected
    )


def test_backlog_drain_attempts_each_thread_once(
    spark, data_dir, sql, emails, likeliest, resolve
):
    latest = brute_force.get_latest_threads(load(data_dir, "thread_fetches"))
    expected = {}
    for key in index_by_key(sql(mailbox_sql.BACKLOG_THREADS), "thread_id"):
        decision = ("skipped", None, None)
        if key in latest:
            decision = resolve(latest[key]["sender"], *likeliest[key][0])
        manual_category = emails.get(key, brute_force.NO_LABELS)["manual_category"]
        is_new = key in latest and key not in emails
        expected[key] = (
            *decision,
            bool((decision[1] or "").strip()),
            is_new,
            manual_category,
        )
    columns = (
        "decided_by",
        "category",
        "confidence",
        "labeled",
        "is_new",
        "manual_category",
    )
    assert (
        index_by_key(model.backlog_drain(spark, data_dir), "thread_id", *columns)
        == expected
    )


def test_distilled_keywords_are_discriminative_top_features(
    spark, data_dir, sql, distilled
):
    top_features = sorted(
        collect_rows(model.top_features(spark, data_dir)),
        key=lambda row: row["term_rank"],
    )
    assert [row["term_rank"] for row in top_features] == list(range(1, 501))
    assert top_features == sorted(
        top_features, key=lambda row: (-row["importance"], row["term"])
    )
    assert 0 < sum(row["importance"] for row in top_features) <= 1 + 1e-9
    vocabulary = index_by_key(sql(features_sql.VOCABULARY), "term", "term_index")
    assert (
        index_by_key(top_features, "term", "term_index").items() <= vocabulary.items()
    )

    texts = [
        (r["category"], (r["full_text"] or "").lower())
        for r in sql(store_sql.TRAINING_SET)
    ]
    candidates = defaultdict(list)
    for row in top_features:
        counts = Counter(category for category, text in texts if row["term"] in text)
        for category, n_inside in counts.items():
            if n_inside > 5 and n_inside > 3 * (counts.total() - n_inside):
                candidates[category].append((row["term"], category))
    keywords = [
        rule
        for c in sorted(candidates)
        for rule in candidates[c][:30]
        if len(rule[0]) > 3
    ]
    exported = sql(
        f"FROM ({rules_sql.MINED_RULES}) WHERE match_on = 'sender' ORDER BY priority"
    )
    senders = [(row["pattern"], row["category"]) for row in exported]
    actual = index_by_key(distilled, "priority", "pattern", "category")
    assert actual == dict(enumerate(senders + keywords, 1))


def test_rules_model_agreement(spark, data_dir, emails, predictions, distilled):
    expected = {}
    for key, predicted in predictions.items():
        row = emails[key]
        texts = {
            "sender": row["sender"],
            "body": row["full_text" if key[0] == "<" else "raw_body"],
        }
        matching = (
            r for r in distilled if r["pattern"] in (texts[r["match_on"]] or "").lower()
        )
        rule = next(matching, {})
        categories = (rule.get("category"), predicted["ai_category"])
        agree = categories[0] == categories[1] if rule else None
        expected[key] = (
            rule.get("match_on") == "sender",
            predicted["by_rule"],
            *categories,
            agree,
        )
    agreement_df = model.rules_model_agreement(spark, data_dir)
    assert index_by_key(agreement_df, *agreement_df.columns) == expected


def test_spot_check_counts_all_emails_from_matching_senders(spark, data_dir, sql):
    totals = Counter()
    for row in collect_rows(model.sender_spot_check(spark, data_dir)):
        totals[row["needle"]] += row["n_emails"]
    assert totals == Counter(
        index_by_key(sql(store_sql.SENDER_MATCHES), "needle", "n_matches")
    )


@pytest.mark.parametrize("query", [model.forest_train, model.classifier_holdout])
def test_returns_no_rows_with_too_few_labels(spark, tmp_path, query):
    seed(tmp_path, emails=make_topical_emails()[:4], stop_words=[])
    assert query(spark, str(tmp_path)).collect() == []


def test_reloaded_model_scores_every_email_identically(spark, small_data_dir):
    n_classes = len(run_sql(small_data_dir, features_sql.CLASS_WEIGHTS))
    comparison_df = model.model_roundtrip(spark, small_data_dir)
    assert index_by_key(comparison_df, "thread_id", "n_classes", "identical") == {
        row["thread_id"]: (n_classes, True) for row in load(small_data_dir, "emails")
    }


def test_pipeline_trains_on_teacher_labels_and_labels_every_email(
    spark, small_data_dir, resolve
):
    teacher_rows = run_sql(small_data_dir, teacher_sql.TAUGHT_EMAILS).to_pylist()
    teacher_labels = index_by_key(teacher_rows, "thread_id", "ai_category")
    results = index_by_key(
        model.teach_train_predict(spark, small_data_dir), "thread_id"
    )
    stored = index_by_key(load(small_data_dir, "emails"), "thread_id")
    assert set(results) == set(stored)
    allowed = {resolve("", row["trained_as"], 0)[1] for row in results.values()} - {
        None
    }
    for key, row in results.items():
        labels = {
            "manual": stored[key]["manual_category"],
            "teacher": teacher_labels.get(key),
            "stored": stored[key]["ai_category"],
        }
        source = next(
            (name for name, label in labels.items() if label is not None), "none"
        )
        assert (row["label_source"], row["trained_as"]) == (source, labels.get(source))
        decision = resolve(stored[key]["sender"], row["final_category"], 0)[:2]
        expected = ("manual", labels["manual"]) if source == "manual" else decision
        assert (row["decided_by"], row["final_category"]) == expected
        assert row["decided_by"] != "model" or row["final_category"] in allowed


def test_self_training_starts_with_labeled_emails_then_uses_all(spark, tmp_path):
    manual = make_email("manual", manual_category="Bank", full_text=TOPICS["Bank"])
    seed(
        tmp_path,
        emails=[
            *make_topical_emails(),
            manual,
            make_email("new", full_text=TOPICS["Trips"]),
        ],
    )
    history = sorted(model.self_training_rounds(spark, str(tmp_path)).collect())
    assert history == [(1, 25, 25, 0, 1, False), (2, 26, 25, 0, 0, True)]
