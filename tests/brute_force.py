"""Row-by-row reference implementation of ingestion using the standard library."""

import base64
import email
import email.header
import email.utils
import html
import json
import re
from collections import Counter

from sortroom.schemas import CONTENT_COLUMNS
from tests.helpers import NOW

NO_LABELS = {"ai_category": None, "ai_confidence": None, "manual_category": None}


def wall_clock(date_text):
    try:
        return email.utils.parsedate_to_datetime(date_text).replace(tzinfo=None)
    except ValueError:
        return None


def thread_text(markup):
    return " ".join(html.unescape(re.sub("<[^<]+?>", " ", markup)).split())


def archive_text(markup):
    return " ".join(re.sub("<[^>]+>", " ", markup).split())


def build_full_text(subject, sender, body):
    return f"Subject: {subject or ''}\nSender: {sender or ''}\n\n{body}"


def walk_mime_parts(node, path=(), has_text_ancestor=False):
    """Yield (path, part, has_text_ancestor) for each descendant of a MIME node."""
    for index, child in enumerate(node.get("parts") or []):
        child = child or {}
        yield (*path, index), child, has_text_ancestor
        is_text = child.get("mimeType") in ("text/plain", "text/html")
        yield from walk_mime_parts(child, (*path, index), has_text_ancestor or is_text)


def extract_body(payload):
    parts = [
        part for _, part, inside_text in walk_mime_parts(payload) if not inside_text
    ]
    texts = {"text/plain": [], "text/html": []}
    for part in [payload] if payload.get("parts") is None else parts:
        data = (part.get("body") or {}).get("data")
        if data and part.get("mimeType") in texts:
            try:
                content = base64.b64decode(data, b"-_", validate=True)
            except ValueError:
                return "bad_data", None
            texts[part["mimeType"]].append(content.decode(errors="ignore"))
    plain, markup = ("\n".join(chunks) if chunks else None for chunks in texts.values())
    if plain is not None:
        return "plain", plain
    return ("none", "") if markup is None else ("html", thread_text(markup))


def parse_fetch(fetch):
    """Parse a fetch as far as possible. `reason` is the first rejection reason, or None."""
    try:
        thread = json.loads(fetch["thread_json"] or "")
    except ValueError:
        thread = None
    if not isinstance(thread, dict):
        return fetch | {"reason": "bad_json"}
    if not thread.get("messages"):
        return fetch | {"reason": "no_messages"}
    first_message = thread["messages"][0] or {}
    if (payload := first_message.get("payload")) is None:
        return fetch | {"reason": "no_payload"}
    source, body = extract_body(payload)
    row = fetch | {
        "payload": payload,
        "body_source": source,
        "body": body,
        "raw_body": body,
    }
    row["snippet"] = first_message.get("snippet") or ""
    pairs = [
        ((h or {}).get("name"), (h or {}).get("value"))
        for h in payload.get("headers") or []
    ]
    if payload.get("headers") is None or any(None in pair for pair in pairs):
        return row | {"reason": "bad_headers"}
    headers = {"subject": "No Subject", "from": "Unknown Sender", "date": ""}
    headers.update((name.lower(), value) for name, value in pairs)
    sent_at = wall_clock(headers["date"])
    return row | {
        "subject": headers["subject"],
        "sender": headers["from"],
        "date_text": headers["date"],
        "readable": sent_at is not None,
        "sent_at": sent_at or NOW.replace(tzinfo=None),
        "full_text": build_full_text(headers["subject"], headers["from"], body),
        "reason": "bad_data" if body is None else None,
    }


def parse_fetches(fetches):
    """Deduplicate fetches by `fetch_id` and parse them in ID order."""
    fetches_by_id = {fetch["fetch_id"]: fetch for fetch in fetches}
    return [parse_fetch(fetches_by_id[fetch_id]) for fetch_id in sorted(fetches_by_id)]


def get_latest_threads(fetches):
    return {
        row["thread_id"]: row for row in parse_fetches(fetches) if not row["reason"]
    }


def _get_header(message, name, decode=False):
    value = next(
        (text for key, text in message.raw_items() if key.lower() == name), None
    )
    if value is None or not value.isascii():
        return value and re.sub(r"[^\x00-\x7f]", "�", value)
    if not decode or "=?" not in value:
        return value
    try:
        chunks = email.header.decode_header(value)
        return "".join(
            str(chunk, charset or "ascii", "ignore") for chunk, charset in chunks
        )
    except LookupError:
        return value


def parse_entry(entry):
    message = email.message_from_bytes(entry["raw_message"])
    bodies = {"text/plain": "", "text/html": ""}
    for part in message.walk():
        mime_type = part.get_content_type()
        if not message.is_multipart():
            mime_type = mime_type if mime_type == "text/plain" else "text/html"
        elif mime_type not in bodies or "attachment" in part.get(
            "Content-Disposition", ""
        ):
            continue
        bodies[mime_type] += str(part.get_payload(decode=True), errors="ignore")
    clean_text = archive_text(bodies["text/html"] or bodies["text/plain"])
    key = _get_header(message, "message-id")
    date_text = _get_header(message, "date")
    sent_at = wall_clock(date_text or "")
    return entry | {
        "message_id": key,
        "thread_id": key,
        "date_text": date_text,
        "sent_at": sent_at,
        "subject": _get_header(message, "subject", decode=True),
        "sender": _get_header(message, "from", decode=True),
        "text_body": bodies["text/plain"],
        "html_body": bodies["text/html"],
        "snippet": clean_text[:250],
        "full_text": clean_text[:30_000],
        "raw_body": bodies["text/html"][:50_000],
        "reason": (
            "no_message_id"
            if not key
            else "bad_date" if date_text and not sent_at else None
        ),
    }


class InMemoryEmailStore:
    """Dict-backed model of the email table, updated one row at a time."""

    def __init__(self, emails):
        initial = {
            "action": "unchanged",
            "last_stage": "none",
            "is_new": False,
            "fetch_id": None,
        }
        self.rows = {row["thread_id"]: row | initial for row in emails}

    def import_archives(self, entries):
        """Import archive entries and return the ledger of outcome counts per archive."""
        ledger = {}
        for entry in sorted(entries, key=lambda e: (e["archive_name"], e["entry_id"])):
            row = parse_entry(entry)
            archive = entry["archive_name"]
            existing_row = self.rows.get(row["thread_id"])
            if row["reason"]:
                outcome = "n_rejected"
            elif existing_row and existing_row.get("archive_name") != archive:
                outcome = "n_known"
            else:
                outcome = "n_superseded" if existing_row else "n_inserted"
                self._write(row, "import", archive_name=archive)
            ledger.setdefault(archive, Counter()).update([outcome, "n_entries"])
        metrics = ("n_entries", "n_rejected", "n_known", "n_inserted", "n_superseded")
        return [
            {"archive_name": name} | {m: n[m] for m in metrics}
            for name, n in ledger.items()
        ]

    def upsert(self, fetches, thread_ids=None):
        for thread_id, row in get_latest_threads(fetches).items():
            if thread_ids is None or thread_id in thread_ids:
                self._write(row, "upsert", fetch_id=row["fetch_id"])

    def backfill(self, fetches):
        """Backfill rows with under 100 bytes of `full_text` and return each with its status."""
        latest = {
            r["thread_id"]: r
            for r in parse_fetches(fetches)
            if r.get("body") is not None
        }
        candidates = [
            r for r in self.rows.values() if len((r["full_text"] or "").encode()) < 100
        ]
        for row in candidates:
            if not re.fullmatch("[0-9a-fA-F]{16,}", row["thread_id"]):
                row["status"] = "skipped"
            elif source := latest.get(row["thread_id"]):
                row.update(
                    status="enriched", last_stage="backfill", snippet=source["snippet"]
                )
                row["raw_body"] = source["body"]
                row["full_text"] = build_full_text(
                    row["subject"], row["sender"], source["body"]
                )
            else:
                row["status"] = "no_document"
        return candidates

    def _write(self, source, stage, **metadata):
        key = source["thread_id"]
        content = {name: source[name] for name in CONTENT_COLUMNS}
        if key not in self.rows:
            audit = {
                "created_at": NOW,
                "updated_at": NOW,
                "action": "inserted",
                "is_new": True,
            }
            self.rows[key] = {"thread_id": key} | NO_LABELS | audit | content
        row = self.rows[key]
        if not row["is_new"] and any(
            row[name] != value for name, value in content.items()
        ):
            row.update(action="updated", updated_at=NOW)
        row.update(content, last_stage=stage, **metadata)


def get_unread_inbox_thread_ids(mailbox):
    required = {"INBOX", "UNREAD"}
    return {
        row["thread_id"] for row in mailbox if required.issubset(row["label_ids"] or [])
    }
