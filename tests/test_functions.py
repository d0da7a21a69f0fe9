"""Edge-case tests for column expressions. All text, including malformed input, is synthetic."""

import base64
import html
import html.entities
import random
import sys
from collections import Counter
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from sortroom.common.frames import create_local_dataframe
from sortroom.functions import (
    dates,
    encoding,
    markup,
    raw_message,
    substrings,
    terms,
    text,
)
from sortroom.functions.json_text import parse_strict_json_object
from sortroom.functions.reply_text import results_in
from sortroom.schemas import THREAD_DOCUMENT
from tests import brute_force


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(column_fn, values, data_type="string"):
        df = create_local_dataframe(
            spark, list(enumerate(values)), f"n int, value {data_type}"
        )
        return [
            row[1]
            for row in sorted(df.select("n", column_fn(F.col("value"))).collect())
        ]

    return evaluate_expression


@pytest.fixture
def check(evaluate):
    def assert_evaluates_to(column_fn, expected, data_type="string"):
        assert (
            dict(zip(expected, evaluate(column_fn, expected, data_type), strict=True))
            == expected
        )

    return assert_evaluates_to


def generate_random_texts(fragments, n_texts=1500):
    rng = random.Random(1)
    empty = fragments[0][:0]
    return [
        empty.join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(n_texts)
    ]


def test_whitespace_functions_handle_unicode_whitespace(check):
    spaces = "".join(filter(str.isspace, map(chr, range(sys.maxunicode))))
    check(
        text.collapse_white_space, {f"{spaces}a{spaces}​b{spaces}": "a ​b", None: None}
    )
    check(text.trim_white_space, {f"{spaces}a  b{spaces}": "a  b"})
    check(
        text.is_blank, {None: True, "": True, spaces: True, "​": False, "\na\n": False}
    )


def test_wall_clock_drops_time_zone(check):
    ten_am = datetime(2024, 1, 2, 10)
    valid_dates = {
        "Tue, 02 Jan 2024 10:00:00 +0200": ten_am,
        "2 jan 24 10:00 EST": ten_am,
        " FRI,2  JAN\r\n 2024\t10:00:00 -0800 (local time) ": ten_am,
        "7 Jun 69 17:52:48 GMT": datetime(1969, 6, 7, 17, 52, 48),
        "29 Feb 68 0:05": datetime(2068, 2, 29, 0, 5),
        "29 Sep 2024 02:30:00": datetime(2024, 9, 29, 2, 30),
        "9 Jan 0001 00:00": datetime(1, 1, 9),
        "1 Jan 0099 00:00": datetime(99, 1, 1),
    }
    invalid_dates = [
        None,
        "",
        "2024-01-02T10:00:00Z",
        "2 Jan 2024",
        "30 Feb 2024 10:00",
        "2 Foo 2024 10:00",
        "2 Jan 202 10:00",
        "2 Jan 0000 10:00",
        "2 Jan 2024 24:00",
        "2 Jan 2024 10:60",
        "2 Jan 2024 23:59:60",
    ]
    check(dates.wall_clock, valid_dates | dict.fromkeys(invalid_dates))


def test_utc_day_ignores_session_time_zone(check):
    cases = {
        datetime(2024, 1, 31, 23, 59, 59, 999999, UTC): date(2024, 1, 31),
        datetime(1969, 12, 31, 23, 59, 59, 500000, UTC): date(1969, 12, 31),
    }
    check(dates.utc_day, cases, "timestamp")


def test_base64url_requires_padding(check):
    cases = {
        "Pz8_Pj4-": "???>>>",
        "YQ==": "a",
        "YQ": None,
        "YQ=": None,
        "Y": None,
        "!!!!": None,
    }
    check(encoding.base64url_text, cases)


def test_decoding_drops_invalid_utf8_and_preserves_replacement_characters(check):
    fragments = [
        b"a",
        b"%",
        b"r",
        b"p",
        b"\xff",
        b"\xe2\x82",
        b"\xac",
        b"\xed\xa0\x80",
        b"\xf0\x9f",
    ]
    contents = generate_random_texts(
        [*fragments, b"\xef\xbf", "�".encode(), "é😀".encode()]
    )
    expected = {
        base64.urlsafe_b64encode(c).decode(): c.decode(errors="ignore")
        for c in contents
    }
    check(encoding.base64url_text, expected)


def test_decode_entities_matches_html_unescape(check):
    named_entities = [f"x&{name}y" for name in html.entities.html5]
    code_points = [
        *range(300),
        0xD800,
        0xFDD0,
        0xFEFF,
        0xFFFE,
        0x1F600,
        0x1FFFF,
        0x110000,
        10**30,
    ]
    numeric_entities = [
        fmt.format(n)
        for n in code_points
        for fmt in ("&#{};", "&#x{:x}z", "&#X00{:X};")
    ]
    fragments = [*"&#x;0 é\n$", "amp", "not", "in", "lt", "65", "madeup"]
    texts = [*named_entities, *numeric_entities, *generate_random_texts(fragments)]
    check(markup.decode_entities, {value: html.unescape(value) for value in texts})


def test_thread_and_archive_html_cleaning_differ(check):
    page = "<p>a&amp;b</p>\n&lt;b&gt;&nbsp;1 < 2 <i\n>c</i>"
    check(markup.thread_text, {page: "a&b <b> 1 < 2 c"})
    check(markup.archive_text, {page: "a&amp;b &lt;b&gt;&nbsp;1 c"})


def test_tag_stripping_matches_python_reference(check):
    texts = generate_random_texts([*"<<>> é\n/", "&lt;", "b"])
    check(
        markup.thread_text, {value: brute_force.thread_text(value) for value in texts}
    )
    check(
        markup.archive_text, {value: brute_force.archive_text(value) for value in texts}
    )
    unclosed_tags = "<" * 2_000_000
    check(markup.archive_text, {f"<b>{unclosed_tags}": unclosed_tags})


def test_json_parsing_rejects_incomplete_or_malformed_input(check):
    malformed = [
        None,
        "",
        "{",
        '{"a":1} x',
        '{"a":1}{}',
        '{"a":1},{}',
        '{"a":1}]}',
        "{'a':1}",
    ]
    malformed += [
        '{"a":1,}',
        '{"a":NaN}',
        '{"a":01}',
        '{"a":"\n"}',
        '{"a":"\\x"}',
        "{},null",
    ]
    objects = ["{}", ' {"a": [1, {"b": null}]}\n']
    non_objects = ["null", "3", '"a"', "[{}]"]
    malformed.append('{}],"closed":true} junk')
    for value in malformed + objects + non_objects:
        is_valid = results_in(f'```{{"results": [], "value": {value}}}```') == []
        assert is_valid == (value not in malformed)
    check(
        lambda value: parse_strict_json_object(value, THREAD_DOCUMENT).isNotNull(),
        dict.fromkeys(malformed + non_objects, False) | dict.fromkeys(objects, True),
    )


def test_get_first_header_preserves_folding_and_ignores_body(check):
    messages = {
        b"subject:\t one \nSubject: two\n\n": "one ",
        b"X: y\r\nSUBJECT: a\r\n\tb\r\n\r\nSubject: body\r\n": "a\r\n\tb",
        b"Subject:\nX: y\n\n": "",
        b"Subject:\n late\n": "\n late",
        b"Subject: caf\xc3\xa9\x85!\n": "caf���!",
        b"X-Subject: no\n Subject: folded\n\nSubject: body\n": None,
        b"not a header\nSubject: body\n": None,
        b"\nSubject: body\n": None,
        b"X: y\n" * 20_000 + b"Subject: last": "last",
    }
    check(
        lambda raw: raw_message.get_first_header(
            raw_message.extract_header_block(raw), "Subject"
        ),
        messages,
        "binary",
    )


def test_encoded_word_decoding_is_all_or_nothing(check):
    valid_headers = {
        "=?utf-8?b?w6l0w6k=?=": "été",
        '"=?ISO-8859-1?Q?D=E9j=E0_vu?="\n <a@b.example>': '"Déjà vu" <a@b.example>',
        "a\r\n\t b\n =?utf-8?Q?c?= \n d": "a bc  d",
        "no words\n =? here": "no words\n =? here",
        "=?utf-8?Q?a?=\r\n =?koi8-r?B?xMHewQ==?= b =?utf-8?q?c?=": "aдача b c",
        "=?utf-8?Q?=C3?= =?UTF-8?Q?=A9=FF?=": "é",
    }
    invalid_headers = [
        None,
        "",
        "=?x-madeup?Q?a?= =?utf-8?Q?b?=",
        "=?utf-8?B?Y?=",
        "� =?utf-8?Q?a?=",
    ]
    check(
        raw_message.decode_encoded_words,
        valid_headers | {value: value for value in invalid_headers},
    )


def test_message_bodies_skips_attachments_and_handles_malformed_mime(check):
    header = b"Content-Type: multipart/mixed; boundary=b\n\n"
    nested_message = b"".join(
        b"Content-Type: multipart/mixed; boundary=%d\n\n--%d\n" % (n, n)
        for n in range(3000)
    )
    messages = {
        b"\n": ("", ""),
        b"Content-Disposition: attachment\n\ncaf\xe9\r\n": ("caf\r\n", ""),
        b"Content-Type: text/calendar\nContent-Transfer-Encoding: base64\n\nYQ==\n": (
            "",
            "a",
        ),
        header
        + b"--b\n\none\n--b\nContent-Type: TEXT/HTML\n\n<b>\n--b\n\ntwo\n": (
            "onetwo",
            "<b>",
        ),
        header + b"--b\nContent-Disposition: attachment\n\nno\n--b--\n": ("", ""),
        header + b"--b\nContent-Disposition: ATTACHMENT\n\nyes\n--b--\n": ("yes", ""),
        header
        + b"--b\nContent-Type: message/rfc822\nContent-Disposition: attachment\n\n"
        b"Subject: inner\n\ninside\n--b--\n": ("inside", ""),
        nested_message: ("", ""),
    }
    check(raw_message.message_bodies, messages, "binary")


@pytest.mark.parametrize("n_fillers", [0, substrings.MAX_PATTERNS_FOR_CONTAINS])
def test_substring_search_matches_python_reference(check, n_fillers):
    patterns = [
        "a",
        "ab",
        "ab",
        "bab",
        "",
        "A",
        ".+",
        "%",
        "é😀",
        *map(str, range(n_fillers)),
    ]
    texts = [
        None,
        *generate_random_texts(["a", "B", ".", "+", "%", "É", "😀", "1"], 300),
    ]
    patterns_by_id = dict(enumerate(patterns))
    check(
        lambda value: F.sort_array(
            substrings.find_matching_patterns(value, patterns_by_id)
        ),
        {
            t: [
                n
                for n, pattern in patterns_by_id.items()
                if pattern in (t or "").lower()
            ]
            for t in texts
        },
    )


def test_ngrams_span_stop_words_and_punctuation(evaluate):
    texts = ["The CAT, the cat; x_1 a\nשלום", "go go go", "cafés", "the a", None]
    term_counts = evaluate(
        lambda value: terms.count_term_frequencies(terms.terms(value, ["the"])), texts
    )
    first_text_terms = ["cat", "cat", "x_1", "שלום", "cat cat", "cat x_1", "x_1 שלום"]
    assert [dict(counts) for counts in term_counts] == [
        Counter([*first_text_terms, "cat cat x_1", "cat x_1 שלום"]),
        {"go": 3, "go go": 2, "go go go": 1},
        {"cafe": 1},
        {},
        {},
    ]
