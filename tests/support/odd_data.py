"""Generate small input tables with nulls, duplicates, ties, hot keys and malformed documents.

All data is synthetic, and the corruption is deliberate.
"""

import csv
import io
import json
from datetime import UTC, datetime, timedelta
from html import escape
from random import Random

# The date range spans the start of daylight saving time in the test session's time zone.
START_TIME = datetime(2025, 3, 3, tzinfo=UTC)

KNOWN_WORDS = [
    "good",
    "bad",
    "so",
    "l'été",
    "جيد",
    "سيء",
    "لا،",
    "👍",
    "a\u00a0b",
    "null",
    "na",
]
WORDS = [*KNOWN_WORDS, "GOOD", "L'ÉTÉ", "rare", "e\u0301", "x\ry", "\uffee", "𝔘"]
SEPARATORS = [" ", " ", " ", "  ", "\t", "\n", "\r\n", ", ", '"', "\\", "<", "&", "_"]
TOPICS = ["رياضة"] * 6 + [
    "رياضة ",
    "sport",
    "Sport",
    "",
    "unknown",
    'a, "b"',
    "NA",
    "𝔘",
    "\uffee",
]
TOPICS += ["é", "e\u0301", "unscored", None]
LABELS = (
    ["negative"] * 5
    + ["neutral"] * 2
    + ["positive"] * 3
    + ["Positive", "mixed", "", None]
)
SCORE_TEXTS = ["7", " -3\u00a0", "+4", "١٢", "۴_۵", "1_000"]
SCORE_TEXTS += ["_1", "1__0", "1.5", "", "- 2", "9" * 19]

MALFORMED_MESSAGES = [
    None,
    b"",
    b" ",
    b'{"id": "\xff"}',
    b'{"id": "\xed\xa0\x80"}',
    b'\xef\xbb\xbf{"id": "1"}',
    b"{bad",
    b"{'id': '1'}",
    b'{"id": "1",}',
    b'{"id": "1"} x',
    b'{"id": "1"}{"id": "2"}',
    b'{"id": "1"}, 2',
    b'{"id": "1"}]',
    b'{"id": "1"}, 1]}',
    b'[{"id": "1"}]',
    b"null",
    b"42",
    b'{"id": "a\tb"}',
    b'{"id": tru, "topic": "x"}',
    b'{"extra": NaN}',
    b'{"extra": [1, {"a": }]}',
    b'{"extra": "\\q"}',
    b'{"score": 007}',
    b'{"score": "12"}',
    b'{"score": 1.0}',
    b'{"score": 1e2}',
    b'{"score": true}',
    b'{"score": [1]}',
    b'{"score": {"a": 1, "a": 2}}',
    b'{"score": 2147483648}',
    b'{"score": 123456789012345678901234567890123456789012345}',
    b'{"score": "x", "created_at": "soon"}',
    b'{"created_at": ""}',
    b'{"created_at": 1740787200}',
    b'{"created_at": "2025-02-30T10:00:00"}',
    b'{"created_at": "2025-03-01T24:00:00"}',
    b'{"created_at": "2025-03-01T23:59:60"}',
    b'{"created_at": "2025-03-01T10:00:00Z"}',
    b'{"created_at": "2025-03-01T10:00:00."}',
    b'{"created_at": "2025-03-01T10:00:00\\n"}',
]
EDGE_CASE_MESSAGES = [
    b"{}",
    b' \r\n{"id": "007", "score": -2147483648}\n',
    b'{"id": 7, "topic": [1, {"a": null}], "article_title": false, "comment": "ignored"}',
    b'{"id": "a", "id": "b", "score": "x", "score": -0}',
    b'{"id": "c", "topic": "t", "topic": null, "score": 1, "score": null}',
    b'{"id": "d", "ID": "e", "_unparsed": "x", "meta": {"id": "f", "score": "x"}}',
    b'{"\\u0069d": "g", "user_comment": "\\ud83d\\ude42\\u0000"}',
    b'{"id": "h", "created_at": "2025-03-09 02:30:00.123999999999"}',
]


class _DataGenerator(Random):
    def maybe(self, value, null_probability=0.1):
        return None if self.random() < null_probability else value

    def text(self):
        length = self.choice([0, 1, 2, 3, 5, 8, 8, 8] * 6 + [99, 170, 300])
        return "".join(
            self.choice(WORDS) + self.choice(SEPARATORS) for _ in range(length)
        )

    def time(self):
        micros = self.choice([0, 0, 0, 1, 999, 1000])
        return START_TIME + timedelta(
            hours=self.randrange(10 * 24), microseconds=micros
        )

    def comment_id(self):
        if self.random() < 0.45:
            return self.choice(["hot"] * 6 + [None, None, "", "7", "007"])
        return str(self.randrange(300))

    def url(self):
        return f"https://news.test/{'live' if self.random() < 0.35 else self.randrange(25)}"

    def comment(self):
        topic = self.choice(TOPICS)
        return {
            "id": self.comment_id(),
            "article_title": self.choice(["Title", ' "Quoted" ', "", None]),
            "article_url": self.choice([self.url()] * 12 + ["", None]),
            "user_comment": self.maybe(self.choice(["same", self.text()])),
            "topic": topic,
            "score": None if topic == "unscored" else self.maybe(self.randint(-2, 3)),
            "created_at": self.maybe(self.time()),
        }

    def history(self, num_rows):
        """Generate a change log in ascending ``seq`` order, with many small updates to known ids."""
        rows, latest_by_id = [], {}
        for seq in sorted(self.sample(range(-50, 10**5), num_rows - 1)) + [2**62]:
            row = self.comment() | {"seq": seq, "sentiment": self.choice(LABELS)}
            if row["id"] in latest_by_id and self.random() < 0.6:
                changed_column = self.choice(
                    ["seq", "score", "topic", "user_comment", "sentiment"]
                )
                row = latest_by_id[row["id"]] | {
                    name: row[name] for name in ("seq", "created_at", changed_column)
                }
            latest_by_id[row["id"]] = row
            rows.append(row)
        return rows

    def with_copies(self, rows):
        return (
            rows
            + self.choices(rows, k=len(rows) // 10)
            + [self.choice(rows)] * (len(rows) // 3)
        )

    def sightings(self):
        rows = self.history(900)
        # Add a chain of renamed articles, each sharing one comment with the next.
        urls = [f"https://news.test/renamed/{i}" for i in self.sample(range(99), 20)]
        for i, url in enumerate(urls):
            for step in (0, 1):
                rows.append(
                    {
                        "seq": -100 - 2 * i - step,
                        "id": f"r{i + step}",
                        "article_url": url,
                    }
                )
        rows.append(
            {"seq": -999, "id": "", "article_url": "https://news.test/without-ids"}
        )
        return [
            row
            | {
                "run_id": self.choice([1, 1, 2, 3, 4]),
                "comment_text": row.get("user_comment"),
            }
            for row in rows
        ]

    def processed(self, master_log):
        rows = {
            row["id"]: row
            for row in self.sample(master_log, len(master_log) // 2)
            + [{"id": "only here"}]
        }
        rows.pop(None, None)
        return [
            row
            | {
                "created_at": row.get("created_at")
                and row["created_at"].replace(microsecond=0),
                "stored_at": self.maybe(START_TIME),
            }
            for row in rows.values()
        ]

    def messages(self):
        payloads = MALFORMED_MESSAGES + EDGE_CASE_MESSAGES
        for _ in range(400):
            body = self.comment()
            if body["created_at"]:
                naive_timestamp = body["created_at"].replace(tzinfo=None)
                body["created_at"] = naive_timestamp.isoformat(self.choice("T "))
            payloads.append(json.dumps(body, ensure_ascii=self.random() < 0.5).encode())
        topics = ["news.comments"] * 4 + ["news.comments.live", "news.commentsX"]
        unsubscribed_topics = ["News.Comments", "newsXcomments", "old.news.comments"]
        offsets = self.sample([*range(-70, 600), 2**40], len(payloads))
        return [
            {
                "broker_topic": self.choice(topics + unsubscribed_topics * (i > 300)),
                "msg_partition": self.choice([0, 0, 0, 1]),
                "msg_offset": offsets[i],
                "msg_time": START_TIME + timedelta(seconds=self.randrange(4)),
                "msg_key": self.maybe(b"key"),
                "msg_value": payload,
            }
            for i, payload in enumerate(payloads)
        ]

    def comment_element(self, depth=0):
        comment_id = self.comment_id()
        tag = self.choice(["li", "li", "LI"])
        non_matching_classes = ['"Comment"', '"comment-ad"']
        css_class = self.choice(
            ['"comment"'] * 4 + ["comment", "'odd  comment'", *non_matching_classes]
        )
        id_attribute = "" if comment_id is None else f' ID="comment-{comment_id}"'
        text_template = self.choice(
            ["<p>{}", "<p>{}</p>", " {}&nbsp;<br>", "<b>{}</b><script>a<b</script>!"]
        )
        text = text_template.format(escape(self.text()))
        score = self.choice(SCORE_TEXTS)
        parts = [
            self.maybe(f'<div class="x comment-text">{text}</div>', 0.2),
            self.maybe(f'<span class="comment-recat-number">{score}</span>', 0.2),
            self.maybe('<!-- <li class="comment"> --></i>', 0.8),
        ]
        if depth < 4 and self.random() < 0.35:
            replies = (
                self.comment_element(depth + 1) for _ in range(self.randint(1, 3))
            )
            parts.insert(
                self.choice([0, 3, 3]), f'<ul class="children">{"".join(replies)}</ul>'
            )
        closing_tag = self.choice(["</li>"] * 9 + [""])
        return f"<{tag} class={css_class}{id_attribute}>{''.join(filter(None, parts))}{closing_tag}"

    def page(self):
        breadcrumbs = [
            "<li>Home</li>",
            f"<li>&nbsp;<a>{escape(self.choice(TOPICS) or '')}</a> </li>",
        ]
        comments = "".join(self.comment_element() for _ in range(self.randrange(5)))
        breadcrumb_html = "".join(breadcrumbs[: self.choice([1, 2, 2, 2])])
        sections = [
            self.maybe(f'<ol class="nav breadcrumb">{breadcrumb_html}</ol>'),
            self.maybe(f'<ul class="comment-list">{comments}</ul>'),
        ]
        self.shuffle(sections)
        html = (
            '<html><script>"<ul class=comment-list>"</script>'
            '<ol class="breadcrumb-ads"><li><li></ol>'
            + "".join(filter(None, sections))
            + self.choice(
                ["", "", f'<ul class="comment-list">{self.comment_element()}</ul>']
            )
        )
        truncated_html = html[: html.rfind(">", 0, self.randrange(len(html))) + 1]
        return self.choice([html] * 8 + [truncated_html, "", None])

    def feed(self, urls):
        items = []
        for url in urls:
            title = self.choice(
                ["<![CDATA[ a &amp; ]]>b", ' "c" “d”\u00a0', "&lt;e&#233;", ""]
            )
            link = self.choice([url] * 6 + [f"\n {url}\u00a0", " "])
            children = [
                self.maybe(f'<title type="text">{title}</title><title>second</title>'),
                self.maybe(f"<link>{link}</link>"),
            ]
            items.append(f"<item>{''.join(filter(None, children))}</item>")
        xml = f"<rss><channel><title>Site</title><link>x</link>{''.join(items)}</channel></rss>"
        return self.choice(
            [xml] * 12 + [xml[:-9], xml + "<", "<html><p></html>", "", None]
        )

    def crawl(self):
        polls, pages = [], []
        for poll_id in range(25):
            polled_at = START_TIME + timedelta(minutes=5 * self.randrange(40))
            urls = [self.url() for _ in range(self.randrange(6))]
            polls.append(
                {
                    "poll_id": poll_id,
                    "polled_at": polled_at,
                    "feed_xml": self.feed(urls),
                }
            )
            for url in self.choices([*urls, self.url()], k=7):
                delay_seconds = self.choice([-1, 0, 30, 30, 30, 600, 600.000001, 7200])
                pages.append(
                    {
                        "poll_id": self.choice([poll_id] * 20 + [999]),
                        "url": url,
                        "fetched_at": polled_at + timedelta(seconds=delay_seconds),
                        "http_status": self.choice([200, 200, 200, 503, None]),
                        "html": self.page(),
                    }
                )
        self.shuffle(pages)
        return polls, [page | {"fetch_id": 3 * i - 20} for i, page in enumerate(pages)]

    def snapshot_file(self):
        default_header = [
            "id",
            "comment",
            "topic",
            "article_title",
            "article_url",
            "score",
            "sentiment",
        ]
        header = self.choice(
            [
                default_header,
                default_header,
                ["user_comment", "extra", *default_header[::-1]],
                ["id", "Topic"],
            ]
        )
        line_ending = self.choice(["\n", "\r\n"])
        buffer = io.StringIO(self.choice(["", "\ufeff"]), newline="")
        buffer.read()
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
        writer.writerow(header)
        for _ in range(self.choice([0, 20, 30])):
            row = self.comment() | {
                "id": self.choice([self.comment_id(), f"s{self.randrange(40)}"]),
                "comment": self.maybe(self.text(), 0.4),
                "score": self.choice(
                    ["3", "-3.0", "+1", "3.5", "#ERR", " 2", "", "9" * 19, "٣"]
                ),
                "sentiment": self.choice(LABELS),
            }
            fields = [row.get(name) for name in header] + ["surplus"]
            writer.writerow(fields[: self.choice([1, 3, -1, -1, -1, -1, None])])
            buffer.write(
                self.choice([""] * 9 + [line_ending, f'a"b,"c"d,  {line_ending}'])
            )
        return self.choice(
            [buffer.getvalue()] * 6
            + [buffer.getvalue().removesuffix(line_ending), "", None]
        )

    def floats(self, size):
        return [self.uniform(-0.5, 0.5) for _ in range(size)]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables, with rows in random order."""
    generator = _DataGenerator(seed)
    master_log = generator.history(800)
    polls, pages = generator.crawl()
    weights = [
        {"token_id": token_id, "embedding": generator.floats(8)}
        | {
            f"w_{label}": generator.choice([-40, 0, 40])
            for label in ("negative", "neutral", "positive")
        }
        for token_id in range(len(KNOWN_WORDS))
    ]
    weights[0] |= {"w_negative": 1, "w_neutral": 1, "w_positive": 0}
    tables = {
        "feed_polls": polls,
        "article_pages": pages,
        "raw_comments": generator.sightings(),
        "comment_messages": generator.with_copies(generator.messages()),
        "master_log": generator.with_copies(master_log),
        "processed_comments": generator.processed(master_log),
        "snapshot_files": [
            {"file_no": file_no, "csv_text": generator.snapshot_file()}
            for file_no in range(-3, 20)
        ],
        "labelled_comments": [
            {
                "example_id": example_id,
                "comment_text": generator.maybe(
                    f"{generator.text()} once{generator.randrange(200)}"
                ),
                "sentiment": generator.choice(LABELS),
                "fold_no": generator.choice([0, 1, 2, 7, None]),
            }
            for example_id in range(200)
        ],
        "tokenizer_words": [
            {"word": word, "token_id": i} for i, word in enumerate(KNOWN_WORDS, start=1)
        ],
        "token_weights": weights,
        "network_layers": [
            {"layer": layer, "weights": generator.floats(size)}
            for layer, size in (("recurrent", 64), ("dense", 24), ("bias", 3))
        ],
    }
    for rows in tables.values():
        generator.shuffle(rows)
    return tables
