"""Edge-case data for the standard tables: nulls, duplicates, ties, skewed keys and malformed input.

All data is synthetic, including the chat turns and the corrupted files.
"""

import csv
import io
import json
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from corpusmill import schemas
from tests.support import make_arrow_table, at

WORDS = [
    *"the The THE and cat cats dog slowly running ly a b c loop é Éclair straße null".split(),
    *"i'll I’ll x_y 12 1,234.50 1..2 a1b ٣٤٥ ½ x² $5 🙂 a🙂b ｆｕｌｌ ﬁne İstanbul ΟΔΟΣ 𐐀𐐨".split(),
    *"<pad> <unk> <bos> <eos> <EOS> <eos>. кот かな 한글 \\ \" , '".split(),
    "e\N{COMBINING ACUTE ACCENT}",
    "zero\N{ZERO WIDTH SPACE}width",
]
MARKUP = [
    *"<p> </P> <br/> <!-- --> <script> </script> <STYLE> <scripted> < > <a <?x?> <!x>".split(),
    *"&amp; &lt; &gt; &amp;lt;b&amp;gt; &lt;i&gt; &nbsp; &#39; &eacute; &#x20AC; &zzq; &".split(),
    "</style\n>",
    '<a title="x>y">',
]
WHITESPACE = [
    " ",
    " ",
    " ",
    "  ",
    "\t",
    "\n",
    "\r\n",
    "\r",
    "\x85",
    "\xa0",
    "\u2028",
    "\u3000",
]
LANGS = ["en", "en", "en", "fr", "EN", "", None]
LABELS = ["a", "a", "a", "b", "B", "", "é", "ｚ", "𐐀", None]
BUCKETS = [
    "main",
    "main",
    "main",
    "a.b-c",
    "tiny",
    "ab",
    "Bad",
    "..",
    "main\n",
    "",
    None,
]
OBJECT_NAMES = [
    *"x.bin X.bin d/x.bin d/e/f/y.bin _u .h t/12:30 p/100%25+ w/*?[a]{b} ü/é.gz".split(),
    *"../x /x d//x d/ . d/..".split(),
    # Valid object names that are invalid or conflict with each other as file system paths.
    *("a", "a/b", "nul\0/x", "/".join(["y" * 250] * 20)),
    "sp ace/ x ",
    "line\nbreak",
    "é" * 127 + "x",
    "é" * 128,
    "",
    None,
]
JSON_LINES = [
    '{"text_id": 1} trailing',
    '{"text_id": 2}{"text_id": 3}',
    '{"text_id": 2},{"text_id": 3}',
    '{"text_id": 4}]}',
    '[{"text_id": 5}]',
    "{'text_id': 6}",
    '{"text_id": "7"}',
    '{"text_id": 8.0}',
    '{"text_id": 1e2}',
    '{"text_id": 09}',
    '{"text_id": true}',
    '{"TEXT_ID": 10}',
    '{"meta": {"text_id": 11}}',
    '{"text_id": 9223372036854775807, "class_label": 123456789012345678901234567890}',
    '{"text_id": 9223372036854775808}',
    ' {"text_id": -12, "LANG": "en", "raw_text": "", "_seal": "x", "_damage": 1}\t',
    '{"text_id": 13, "raw_text": "bad \\q escape"}',
    '{"text_id": 14, "extra": NaN}',
    '{"text_id": 15, "raw_text": "raw\ttab"}',
    '{"text_id": 16,}',
    '{"text_id": 17, "raw_text": "cut',
    '{"text_id": 18,\r"lang": "%s"}',
    *["null", "42", "", "   ", "\t"],
]
METRIC_LINES = [
    *[
        "# note",
        "",
        "up 1",
        "up +1.5e-3 1741390000000",
        'q{a="x} 1",b="}"} -2',
        "q{} NaN",
    ],
    *[
        "a:b +Inf",
        "a -Inf 1",
        "a Inf",
        "a 1 12345678901234",
        "9a 1",
        "a  1",
        "a 1\r",
        " # x",
    ],
    *[f"server_request_counter{suffix}" for suffix in ("_created 5", " -1", " 3 4")],
]


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Write all standard tables as Parquet, adding duplicate rows to those that allow them."""
    rng = Random(seed)
    tables = (
        _generate_text_tables(rng)
        | _generate_store_tables(rng)
        | _generate_server_tables(rng)
    )
    for name, rows in tables.items():
        if name not in ("documents", "pages", "labels", "search_patterns"):
            rows += rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 2)
        rng.shuffle(rows)
        pq.write_table(make_arrow_table(rows, name), output_dir / f"{name}.parquet")
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    """Write all standard tables as Parquet, without any rows."""
    for name in schemas.TABLES:
        pq.write_table(make_arrow_table([], name), output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_edge_case_text(
    rng: Random, tokens: list[str] = WORDS + MARKUP
) -> str | None:
    """Generate text from random tokens and whitespace; may be null, blank or of boundary length."""
    if rng.random() < 0.1:
        return rng.choice([None, "", " \n", "?!"])
    length = rng.choice([1, 2, 3, 5, 8, 13, 13, 48, 49, 148, 149])
    text = "".join(rng.choice(tokens) + rng.choice(WHITESPACE) for _ in range(length))
    return text if rng.random() < 0.5 else text.rstrip()


def _generate_text_tables(rng: Random) -> dict[str, list[tuple]]:
    pick = rng.choice

    def make_text() -> str | None:
        return generate_edge_case_text(rng)

    def make_plain_text() -> str | None:
        return generate_edge_case_text(rng, WORDS)

    def pick_site() -> str | None:
        return pick(["big", "big", "big", "small", "", None])

    def make_update(update_id: int) -> tuple:
        operation = pick(["put", "put", "put", "delete", "PUT"])
        content = (pick_site(), pick(LANGS), pick([*LABELS, "new"]), make_text())
        timestamps = (at(pick(range(5))), at(pick(range(9))))
        return update_id, pick([0, pick(range(260))]), operation, *content, *timestamps

    def make_pair(pair_id: int) -> tuple:
        source = make_plain_text()
        target = pick([make_plain_text(), source and source[:: pick([1, 2, 7])]])
        output = pick(
            [None, rng.choices([None, -1, 0, 1, 2, 3, 4, 9, 10**6], k=pick(range(6)))]
        )
        return pair_id, pick([2, pick(range(40))]), pick(LANGS), source, target, output

    tags = ["NOUN", "VERB", "ADJ", "ADV", "DET", ".", "X", "other", None]
    turns = [0, 1, 2, 3, None]
    roles = ["user", "assistant", "user", "assistant", "Assistant", None]
    chained_forms = [(f"w{'x' * n}", "en", f"w{'x' * (n + 1)}") for n in range(20)]
    cyclic_forms = [
        ("loop", "fr", "pool"),
        ("pool", "fr", "Loop"),
        ("into", "fr", "loop"),
    ]
    patterns = [
        None,
        "",
        "t",
        "t",
        "tcs",
        "🙂🙂",
        ".*",
        "\\",
        "\r\n",
        "^]",
        "é",
        "the " * 120,
    ]
    return {
        "raw_texts": [
            (
                n,
                pick_site(),
                pick(LANGS),
                pick(LABELS),
                make_text(),
                pick([at(0.000001), None]),
            )
            for n in [*range(-5, 220), 2**63 - 1]
        ],
        "text_updates": [make_update(n) for n in range(120)],
        "text_pairs": [make_pair(3 * n - 7) for n in range(110)],
        "stop_words": [
            (word, pick(["en", "fr"])) for word in ["The", "I'll", "and", "", None] * 3
        ],
        "lexicon": [
            (pick(WORDS), pick(["en", "fr", "xx"]), pick(tags)) for _ in range(70)
        ],
        "suffix_rules": [
            (suffix, pick(["en", "fr"]), pick(tags))
            for suffix in ["y", "LY", "s", "ing", ""] * 3
        ],
        "word_forms": [
            *[
                (pick(WORDS), "en", pick([*WORDS, "two  words", " ", "", None]))
                for _ in range(40)
            ],
            *chained_forms,
            *cyclic_forms,
        ],
        "search_patterns": list(enumerate(patterns)),
        "documents": [
            (n, make_plain_text(), pick(LANGS), "web", None) for n in range(80)
        ],
        "pages": [(n, None, make_text()) for n in range(60)],
        "labels": [(n, pick([0, 1, 1, 7, None]), 0) for n in range(20, 100)],
        "conversations": [
            (pick(range(25)), pick(turns), pick(roles), make_plain_text())
            for _ in range(400)
        ],
        "reply_pairs": [make_pair(n)[:-1] for n in range(60)],
        "sentences": [(n, pick(LANGS), make_plain_text()) for n in range(60)],
    }


def _generate_store_tables(rng: Random) -> dict[str, list[tuple]]:
    pick = rng.choice

    def make_record() -> list:
        return [
            pick(range(60)),
            pick(LANGS),
            pick(LABELS),
            generate_edge_case_text(rng),
        ]

    def make_jsonl_payload() -> bytes:
        fields = ("text_id", "lang", "class_label", "raw_text")
        valid_lines = [
            json.dumps(dict(zip(fields, make_record())), ensure_ascii=n < 4)
            for n in range(8)
        ]
        text = pick(["\n", "\r\n"]).join(valid_lines + JSON_LINES + valid_lines[:1])
        invalid_utf8 = b'\n{"text_id": 19, "raw_text": "\xff \xe2\x82"}'
        return text.encode() + invalid_utf8 + pick([b"", b"\n"])

    def make_csv_payload() -> bytes:
        ids = [" 1", "1.0", "+2", "-3", "", "١", 2**63, "1\n"]
        edge_case_rows = [
            [],
            [""],
            [1, "en"],
            [*make_record(), ""],
            [4, "\ufeff", "\\", "\0\uffff"],
        ]
        rows = (
            [make_record() for _ in range(8)]
            + edge_case_rows
            + [[n, "en", "a", "b"] for n in ids]
        )
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=pick(["\n", "\r\n"]),
            quoting=pick([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        )
        writer.writerows([["text_id", "lang", "class_label", "raw_text"], *rows])
        return buffer.getvalue().encode() + pick([b"", b"5,,,"])

    documents = [
        b"",
        b"a\r\nb",
        b"\xef\xbb\xbf" * 2,
        b"\xff",
        b"\xed\xa0\x80",
        b"\xc0\x80",
        None,
    ]
    vocabularies = [b'a\r\nA\n"\n#\nnull', b"a\rb\n \n\r", b"a\n\n", b"\n", b"a\na\r\n"]
    files = [
        *[
            (pick(BUCKETS), pick(OBJECT_NAMES), pick([b"", b"a", b"b", b"abc", None]))
            for _ in range(160)
        ],
        *[
            (pick(["main", "Bad"]), f"in/{n % 5}.jsonl", make_jsonl_payload())
            for n in range(8)
        ],
        *[("main", f"in/{n}.csv", make_csv_payload()) for n in range(6)],
        *[("main", f"{n}.txt", payload) for n, payload in enumerate(documents)],
        *[
            ("main", f"v{n}/vocab.txt", data)
            for n, data in enumerate(vocabularies + documents)
        ],
        *[
            ("main", f"none.{extension}", data)
            for extension in ("csv", "jsonl")
            for data in (b"", None)
        ],
        *[("main", name, make_jsonl_payload()) for name in ("a/c.jsonl", "_\0*.jsonl")],
        ("main", "vocab.txt", b"<pad>\n<unk>\n<bos>\n<eos>\nthe\n"),
        ("emptied", "only/one", b"1"),
    ]
    operations = ["exists", "exists", "download", "download", "delete"]
    calls = [
        (pick(operations), pick(BUCKETS), pick([*OBJECT_NAMES, "d", "x.bin/y", "*"]))
        for _ in range(200)
    ]
    calls += [(pick(operations), "main", "x.bin") for _ in range(100)] + [
        ("delete", *files[-1][:2])
    ]
    return {
        "uploads": [
            (n, bucket, name, None, payload, at(600 * pick(range(12))))
            for n, (bucket, name, payload) in enumerate(files)
        ],
        "object_calls": [
            (n, *call, at(100 * pick(range(72)))) for n, call in enumerate(calls)
        ],
    }


def _generate_server_tables(rng: Random) -> dict[str, list[tuple]]:
    pick = rng.choice

    def pick_time_offset() -> float:
        return (
            15 * pick(range(60))
            + pick([0, 0, 0.000001, 14.999])
            + pick([0, 3300, 90_000])
        )

    def make_request(request_id: int) -> tuple:
        offset = pick_time_offset()
        path = pick(["/", "/", "/metrics", "/metrics/", "/Metrics", None])
        requested_at = pick([at(offset)] * 9 + [None])
        logged_at = at(offset + pick([-1, 0, 30, 30.000001, 4000]))
        return (
            request_id,
            pick("aaab"),
            pick(["GET", "get", None]),
            path,
            requested_at,
            logged_at,
        )

    def make_scrape(scrape_id: int) -> tuple:
        counters = [
            f"server_request_counter {pick([0, 1, 2, 3, 2.5, '1e+03'])}"
            for _ in range(3)
        ]
        body = "\n".join(rng.sample(METRIC_LINES + counters, 12))
        duration_and_status = (
            pick([5, 5, 5, 10_000, 10_001]),
            pick([200] * 6 + [500, None]),
        )
        return (
            scrape_id,
            pick("aaab"),
            at(pick_time_offset()),
            *duration_and_status,
            pick([body] * 9 + ["", None]),
        )

    return {
        "http_requests": [
            *map(make_request, range(400)),
            (400, "c", "GET", "/metrics", at(0), at(0)),
        ],
        "metric_scrapes": [
            *map(make_scrape, range(300)),
            (300, "down", at(0), 1, None, None),
        ],
    }
