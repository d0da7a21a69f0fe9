"""Test edge cases for overrides, thresholds and rule matching. All addresses are synthetic."""

import pytest

from sortroom.operators import rule_mining, rule_review
from sortroom.operators.overrides import SenderOverrides, resolve_feed
from sortroom.operators.rule_matching import Rule, RuleList, apply_rules
from tests.helpers import OVERRIDES, index_by_key, make_email, table


def make_emails_df(spark, groups):
    """Build an emails DataFrame from (count, category, other column values) tuples."""
    rows = [(category, columns) for n, category, columns in groups for _ in range(n)]
    emails = [
        make_email(str(n), ai_category=category, **columns)
        for n, (category, columns) in enumerate(rows)
    ]
    return table(spark, "emails", emails)


def make_candidate_terms_df(spark, terms):
    ranked_terms = [
        {"term": term, "term_rank": rank} for rank, term in enumerate(terms, 1)
    ]
    return table(spark, "candidate_terms", ranked_terms)


def test_overrides_take_precedence_and_reserved_predictions_go_to_review(spark):
    cases = [
        ("Owner <OWNER@example.com>", "Some Category", ("Me", 1.0, "rule")),
        ("partner@example.com", "Me", ("Partner", 1.0, "rule")),
        ("Auctions via CodeHost <x@y.example>", None, ("Work", 1.0, "rule")),
        ("deals@auctions.example", "Partner", ("Shopping", 1.0, "rule")),
        ("stranger@example.com", "Me", ("Other/Review", 0.25, "guard")),
        (None, "Partner", ("Other/Review", 0.25, "guard")),
        ("stranger@example.com", "Work", ("Work", 0.25, "model")),
        ("stranger@example.com", "me", ("me", 0.25, "model")),
        ("", None, (None, 0.25, "model")),
    ]
    emails = [
        make_email(str(n), sender=sender) for n, (sender, _, _) in enumerate(cases)
    ]
    feed = [
        {
            "prediction_id": n,
            "thread_id": str(n),
            "category": predicted,
            "confidence": 0.25,
        }
        for n, (_, predicted, _) in enumerate(cases)
    ]
    unmatched = [
        {"prediction_id": 98, "thread_id": None},
        {"prediction_id": 99, "thread_id": "?"},
    ]
    resolved_df = resolve_feed(
        table(spark, "prediction_feed", feed + feed + unmatched),
        table(spark, "emails", emails),
        SenderOverrides.from_table(table(spark, "sender_overrides", OVERRIDES)),
    )
    assert index_by_key(
        resolved_df, "prediction_id", "category", "confidence", "decided_by"
    ) == {n: expected for n, (_, _, expected) in enumerate(cases)}


def test_sender_requires_three_emails_and_purity_above_80_percent(spark):
    splits = {
        "3 of 3": (3, 0),
        "5 of 6": (5, 1),
        "2 of 2": (2, 0),
        "4 of 5": (4, 1),
        None: (9, 0),
    }
    groups = [
        (n, category, {"sender": sender})
        for sender, (n_inside, n_outside) in splits.items()
        for n, category in ((n_inside, "A"), (n_outside, "B"), (5, None))
    ]
    senders_df = rule_mining.pure_senders(
        rule_mining.count_senders(make_emails_df(spark, groups))
    )
    assert index_by_key(senders_df, "sender", "n_total") == {"3 of 3": 3, "5 of 6": 6}


def test_keyword_requires_six_emails_and_in_category_ratio_above_three(spark):
    splits = {"6:1": (6, 1), "7:2": (7, 2), "5:0": (5, 0), "6:2": (6, 2)}
    groups = [
        (n, category, {"full_text": f"x{term} {term}"})
        for term, sizes in splits.items()
        for n, category in zip(sizes, "AB")
    ]
    counts_df = rule_mining.count_keywords(
        make_emails_df(spark, groups), make_candidate_terms_df(spark, splits)
    )
    keywords_df = rule_mining.select_discriminative_keywords(counts_df)
    assert index_by_key(keywords_df, "term", "n_inside", "n_outside") == {
        "6:1": (6, 1),
        "7:2": (7, 2),
    }


def test_short_terms_and_empty_sender_count_toward_limits_before_filtering(spark):
    terms = ["abc", *(f"term{n:02}" for n in range(31))]
    senders = ["", "A\r\nB", *(f"s{n:02}" for n in range(20))]
    groups = [
        (3, "A", {"sender": sender, "full_text": " ".join(terms)}) for sender in senders
    ]
    emails_df = make_emails_df(
        spark, [*groups, (3, "Unknown to the model", {"sender": "z"})]
    )
    rules_df = rule_mining.mine_rules(
        emails_df, make_candidate_terms_df(spark, terms), categories=["A"]
    )
    expected = ["a  b", *senders[2:20], *terms[1:30]]
    assert index_by_key(rules_df, "priority", "pattern") == dict(enumerate(expected, 1))


@pytest.fixture
def rule_list():
    return RuleList(
        [
            Rule(30, "body", "sale", "Offers"),
            Rule(20, "sender", "news.+@", "News"),
            Rule(10, "subject", "", "Never"),
            Rule(40, "body", "big sale", "Hidden"),
            Rule(50, "body", "SALE", "Never"),
        ]
    )


@pytest.fixture
def mail(spark):
    rows = [
        make_email(
            "1", sender="NEWS.+@x.example", raw_body="Big Sale", ai_category="News"
        ),
        make_email(
            "2", sender="newsletter@x.example", raw_body=" " * 90_000 + "WHOLESALE"
        ),
        make_email("3", full_text="sale"),
        make_email("<4>", full_text="sale", raw_body="", manual_category="News"),
    ]
    return table(spark, "emails", rows)


def test_applies_matching_rule_with_lowest_priority_number(mail, rule_list):
    result_df = apply_rules(mail, rule_list).select("thread_id", "rule.priority")
    assert index_by_key(result_df, "thread_id", "priority") == {
        "1": 20,
        "2": 30,
        "3": None,
        "<4>": 30,
    }
    assert apply_rules(mail, RuleList([])).filter("rule is not null").count() == 0


def test_audit_distinguishes_dead_from_shadowed_rules(mail, rule_list):
    audit_df = rule_review.audit_rules(mail, rule_list)
    assert index_by_key(
        audit_df, "priority", "n_matches", "n_wins", "n_judged", "hit_rate", "status"
    ) == {
        10: (0, 0, 0, None, "dead"),
        20: (1, 1, 1, 1.0, "active"),
        30: (3, 2, 1, 0.0, "active"),
        40: (1, 0, 0, None, "shadowed"),
        50: (0, 0, 0, None, "dead"),
    }
