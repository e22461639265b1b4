"""Brute-force reference implementations, over lists of dicts, of jobs that SQL cannot express."""

import csv
import io
import json
import math
import re
import string
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from html.parser import HTMLParser
from xml.dom import minidom
from xml.parsers.expat import ExpatError

LABELS = ("negative", "neutral", "positive")
COMMENT_COLUMNS = (
    "id",
    "article_title",
    "article_url",
    "user_comment",
    "topic",
    "score",
    "created_at",
)
SNAPSHOT_COLUMNS = (
    "id",
    "user_comment",
    "topic",
    "article_title",
    "article_url",
    "score",
    "sentiment",
)
MESSAGE_KEY_COLUMNS = ("broker_topic", "msg_partition", "msg_offset")


def select_columns(rows, *columns):
    return [{name: row[name] for name in columns} for row in rows]


def latest_by_id(rows, *order_by) -> dict:
    return {
        row["id"]: row
        for row in sorted(rows, key=lambda row: [row[name] for name in order_by])
    }


def tokenize(text):
    delimiters = string.punctuation.replace("'", "") + "\t\n"
    normalized = (
        (text or "").lower().translate(str.maketrans(delimiters, " " * len(delimiters)))
    )
    return [word for word in normalized.split(" ") if word]


def build_encoder(data):
    token_ids = {row["word"]: row["token_id"] for row in data.rows("tokenizer_words")}
    return lambda text: (
        [0] * 100 + [token_ids[w] for w in tokenize(text) if w in token_ids]
    )[-100:]


def build_labeller(data):
    encode = build_encoder(data)
    weights = {row["token_id"]: row for row in data.rows("token_weights")}

    def predict_label(text):
        rows = [weights[token_id] for token_id in encode(text) if token_id in weights]
        return max(LABELS, key=lambda label: sum(row[f"w_{label}"] for row in rows))

    return predict_label


def train_naive_bayes(examples):
    """Return a predictor trained on (text, label) pairs; ties go to the label that sorts first."""
    class_counts = Counter()
    word_counts = defaultdict(Counter)
    for text, label in examples:
        class_counts[label] += 1
        word_counts[label].update(tokenize(text))
    vocabulary = set().union(*word_counts.values())
    smoothed_totals = {
        label: word_counts[label].total() + len(vocabulary) for label in class_counts
    }

    def predict(text):
        known_words = [word for word in tokenize(text) if word in vocabulary]

        def score(label):
            log_likelihoods = [
                math.log((word_counts[label][word] + 1) / smoothed_totals[label])
                for word in known_words
            ]
            return round(
                math.fsum([math.log(class_counts[label]), *log_likelihoods]), 9
            )

        return max(sorted(class_counts), key=score)

    return predict


def feed_entries(polls):
    def get_child_text(item, tag):
        matches = [node for node in item.childNodes if node.nodeName == tag]
        return "".join(node.data for node in matches[0].childNodes) if matches else ""

    entries = []
    for poll in polls:
        try:
            items = minidom.parseString(poll["feed_xml"] or "").getElementsByTagName(
                "item"
            )
        except ExpatError:
            continue
        for item_no, item in enumerate(items, start=1):
            entries.append(
                {
                    "poll_id": poll["poll_id"],
                    "item_no": item_no,
                    "polled_at": poll["polled_at"],
                    "article_url": get_child_text(item, "link").strip() or None,
                    "article_title": get_child_text(item, "title")
                    .replace('"', "")
                    .strip(),
                }
            )
    return entries


class Element:
    def __init__(self, tag=None, attributes=(), parent=None):
        self.tag = tag
        self.attributes = dict(attributes)
        self.parent = parent
        self.children = []

    def select(self, tag, css_class=None):
        matches = []
        for child in self.children:
            if isinstance(child, Element):
                classes = (child.attributes.get("class") or "").split()
                matches += [child] * (
                    child.tag == tag and css_class in [None, *classes]
                )
                matches += child.select(tag, css_class)
        return matches

    def text(self):
        if self.tag in ("script", "style"):
            return ""
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )

    def first_text(self, tag, css_class):
        return next(
            (element.text().strip() for element in self.select(tag, css_class)), None
        )

    def ancestors(self):
        return [self.parent, *self.parent.ancestors()] if self.parent else []


class _TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = self.here = Element()
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        element = Element(tag, attrs, self.here)
        self.here.children.append(element)
        if tag not in ("br", "hr", "img", "meta"):
            self.here = element

    def handle_endtag(self, tag):
        for element in [self.here, *self.here.ancestors()]:
            if element.tag == tag:
                self.here = element.parent
                break

    def handle_data(self, data):
        self.here.children.append(data)


def _parse_long(text):
    try:
        return int(text) if -(2**63) <= int(text) < 2**63 else None
    except (TypeError, ValueError):
        return None


def parse_page(html):
    """Return the topic and all numbered comments, or (topic, None) if there is no comment list."""
    root = _TreeBuilder(html).root
    breadcrumbs = [
        li for ol in root.select("ol", "breadcrumb")[:1] for li in ol.select("li")
    ]
    topic = breadcrumbs[1].text().strip() if len(breadcrumbs) > 1 else "unknown"
    comment_lists = root.select("ul", "comment-list")
    if not comment_lists:
        return topic, None
    elements = comment_lists[0].select("li", "comment")
    valid_elements = [
        element for element in elements if element.select("div", "comment-text")
    ]
    comments = []
    for comment_no, element in enumerate(elements, start=1):
        ancestor_nos = [
            elements.index(ancestor) + 1
            for ancestor in element.ancestors()
            if ancestor in valid_elements
        ]
        score_text = element.first_text("span", "comment-recat-number")
        comments.append(
            {
                "comment_no": comment_no,
                "id": (element.attributes.get("id") or "").replace("comment-", ""),
                "comment_text": element.first_text("div", "comment-text"),
                "score": _parse_long(score_text) or 0,
                "has_score": score_text is not None,
                "has_bad_score": score_text is not None
                and _parse_long(score_text) is None,
                "parent_no": ancestor_nos[0] if ancestor_nos else None,
                "root_no": ancestor_nos[-1] if ancestor_nos else comment_no,
                "depth": len(ancestor_nos),
                "replies": sum(
                    reply in valid_elements for reply in element.select("li", "comment")
                ),
            }
        )
    return topic, comments


def page_comments(pages):
    rows = []
    for page in pages:
        topic, comments = parse_page(page["html"])
        valid_comments = [
            comment for comment in comments or [] if comment["comment_text"] is not None
        ]
        rows += [page | comment | {"topic": topic} for comment in valid_comments]
    return rows


def extract_observations(data):
    entries = feed_entries(data.rows("feed_polls"))
    return [
        entry
        | comment
        | {"created_at": comment["fetched_at"], "user_comment": comment["comment_text"]}
        for comment in page_comments(data.rows("article_pages"))
        for entry in entries
        if (entry["poll_id"], entry["article_url"])
        == (comment["poll_id"], comment["url"])
    ]


def find_entry_pages(entry, pages):
    join_key = entry["poll_id"], entry["article_url"]
    return [page for page in pages if (page["poll_id"], page["url"]) == join_key]


def fetch_outcomes(data):
    pages, outcomes = data.rows("article_pages"), []
    for entry in feed_entries(data.rows("feed_polls")):
        delays = [
            (
                (page["fetched_at"] - entry["polled_at"]) // timedelta.resolution,
                page["fetch_id"],
            )
            for page in find_entry_pages(entry, pages)
            if page["http_status"] == 200
        ]
        delay, fetch_id = min(
            (d for d in delays if 0 <= d[0] <= 600 * 10**6), default=(None, None)
        )
        if entry["article_url"] is not None:
            outcome = {
                "fetch_id": fetch_id,
                "delay_micros": delay,
                "overdue": delay is None,
            }
            outcomes.append(
                select_columns([entry], "poll_id", "item_no", "article_url")[0]
                | outcome
            )
    return outcomes


def label_comments(data, comments):
    predict_label = build_labeller(data)
    return [
        row | {"sentiment": predict_label(row["user_comment"])}
        for row in select_columns(comments, *COMMENT_COLUMNS)
    ]


def collected_master(data):
    return label_comments(
        data,
        latest_by_id(
            extract_observations(data), "fetch_id", "item_no", "comment_no"
        ).values(),
    )


def _reject_json_constant(constant):
    raise ValueError(constant)


def decode_message(payload):
    """Return the decoded comment fields, or only a rejection ``reason`` for an invalid payload."""
    if not payload:
        return {"reason": "no_value"}
    try:
        body = json.loads(payload.decode(), parse_constant=_reject_json_constant)
    except UnicodeDecodeError:
        return {"reason": "bad_encoding"}
    except ValueError:
        body = None
    if not isinstance(body, dict):
        return {"reason": "bad_json"}
    score = body.get("score")
    created_at = body.get("created_at")
    if score is not None and (type(score) is not int or not -(2**31) <= score < 2**31):
        return {"reason": "bad_score"}
    if created_at is not None:
        try:
            match = re.fullmatch(
                r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?", created_at
            )
            created_at = datetime.fromisoformat(match[0][:23]).replace(tzinfo=UTC)
        except (TypeError, ValueError):
            return {"reason": "bad_time"}
    text_fields = {name: body.get(name) for name in COMMENT_COLUMNS[:5]}
    for name, text in text_fields.items():
        if text is not None and not isinstance(text, str):
            text_fields[name] = json.dumps(
                text, separators=(",", ":"), ensure_ascii=False
            )
    return text_fields | {"score": score, "created_at": created_at, "reason": None}


def messages(data, prefix="news.comments"):
    """Deduplicate and decode the messages whose broker topic starts with ``prefix``."""
    deduplicated = {
        tuple(row[name] for name in MESSAGE_KEY_COLUMNS): row
        for row in data.rows("comment_messages")
    }
    subscribed = [
        row for row in deduplicated.values() if row["broker_topic"].startswith(prefix)
    ]
    return [row | decode_message(row["msg_value"]) for row in subscribed]


def latest_messages(data, prefix="news.comments") -> dict:
    valid = [message for message in messages(data, prefix) if message["reason"] is None]
    return latest_by_id(valid, "msg_time", *MESSAGE_KEY_COLUMNS)


def snapshot_records(files):
    records = []
    for file in files:
        buffer = io.StringIO(
            (file["csv_text"] or "").removeprefix("\ufeff"), newline=""
        )
        lines = [line for line in csv.reader(buffer) if line]
        for record_no, line in enumerate(lines[1:], start=1):
            fields = {name: value for name, value in zip(lines[0], line) if value}
            score_match = re.fullmatch(r"([+-]?[0-9]+)(\.0)?", fields.get("score", ""))
            records.append(
                {"file_no": file["file_no"], "record_no": record_no}
                | {name: fields.get(name) for name in SNAPSHOT_COLUMNS}
                | {"user_comment": fields.get("comment") or fields.get("user_comment")}
                | {"score": score_match and _parse_long(score_match[1])}
            )
    return records


def merged_snapshot(data) -> dict:
    snapshot = latest_by_id(
        snapshot_records(data.rows("snapshot_files")), "file_no", "record_no"
    )
    merged = {key: row | {"origin": "snapshot"} for key, row in snapshot.items()}
    for key, row in latest_by_id(data.rows("master_log"), "seq").items():
        merged[key] = row | {"origin": "master"}
    return merged


def dashboard_entries(comments):
    comments = list(comments)
    labels = ("positive", "negative", "neutral")
    count_columns = [f"{label}_count" for label in labels]
    null_defaults = dict.fromkeys(
        ["percentage", "score_sum", "mean_score", *count_columns]
    )
    trending = []
    for topic in {row["topic"] for row in comments} - {None}:
        rows = [row for row in comments if row["topic"] == topic]
        scores = [row["score"] for row in rows if row["score"] is not None]
        trending.append(
            {
                "section": "trending",
                "entry_name": topic,
                "score_sum": float(sum(scores)),
            }
            | {"total": sum(row["id"] is not None for row in rows)}
            | {"mean_score": sum(scores) / len(scores) if scores else None}
            | {f"{x}_count": sum(row["sentiment"] == x for row in rows) for x in labels}
        )
    trending.sort(key=lambda entry: (-entry["total"], entry["entry_name"]))
    totals = Counter(row["sentiment"] for row in comments)
    insights = [
        {"section": "insights", "entry_name": label, "total": totals[label]}
        | {"percentage": round(totals[label] / len(comments) * 100 * 100) / 100}
        for label in labels
        if comments
    ]
    return [
        null_defaults | entry | {"entry_no": entry_no}
        for section in (trending, insights)
        for entry_no, entry in enumerate(section, start=1)
    ]
