"""Small source tables for tests. All rows are synthetic, including the intentionally malformed ones."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
# A character beyond U+FFFF, and one that sorts before it by code point but after it in UTF-16.
ASTRAL, HIGH = chr(0x20BB7), chr(0xFF5E)
DAY = datetime(2018, 7, 15)

LETTERS = "天地人山水火木金土日月星风云雨雪"
NAMES = ["赵钱孙", "周吴", "郑王冯陈", "褚卫"]
LONG_WORD = "春夏秋冬" * 5

_LINES_SCHEMA = pa.schema([("line_id", pa.int64()), ("line", pa.string())])
_FILE_LINES_SCHEMA = _LINES_SCHEMA.insert(1, pa.field("file_name", pa.string()))
_TERMS_TYPE = pa.list_(pa.struct([("word", pa.string()), ("tag", pa.string())]))
ARROW_SCHEMAS = {
    "news_topics": pa.schema(
        {"id": pa.int64(), "create_time": pa.timestamp("us"), "name": pa.string()}
    ),
    "news_articles": pa.schema(
        {
            "id": pa.int64(),
            "title": pa.string(),
            "content": pa.string(),
            "create_time": pa.timestamp("us"),
        }
    ),
    "word_vectors": pa.schema({"word": pa.string(), "vector": pa.list_(pa.float32())}),
    "topic_requests": pa.schema(
        {
            "request_id": pa.int64(),
            "input_topic": pa.string(),
            "first_layer": pa.string(),
            "second_layer": pa.string(),
        }
    ),
    "dictionary_lines": _FILE_LINES_SCHEMA,
    "dictionary_additions": _FILE_LINES_SCHEMA,
    "user_word_lines": _LINES_SCHEMA,
    "ambiguity_rule_lines": _LINES_SCHEMA,
    "crawl_files": pa.schema({"file_path": pa.string(), "body": pa.string()}),
    "corpus_lines": _LINES_SCHEMA,
    "tagged_sentences": pa.schema({"sentence_id": pa.int64(), "terms": _TERMS_TYPE}),
}


def write_tables(data_dir: Path, **rows: list[tuple]) -> str:
    """Write all source tables to ``data_dir``. Tables omitted from ``rows`` are written empty."""
    for table_name in ARROW_SCHEMAS:
        add_file(data_dir, table_name, rows.get(table_name, []))
    return str(data_dir)


def add_file(data_dir: Path | str, table_name: str, rows: list[tuple]) -> None:
    """Append ``rows`` to a table as a new Parquet part file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    schema = ARROW_SCHEMAS[table_name]
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    """Read a source table as a list of tuples without using Spark."""
    return [
        tuple(row.values())
        for row in pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()
    ]


def make_dictionary_rows(lines: list[str]) -> list[tuple]:
    """Convert raw ``lines`` to dictionary table rows."""
    return [
        (line_id, f"{line_id % 2}.dic", line) for line_id, line in enumerate(lines, 1)
    ]


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Generate source table rows covering the edge cases and malformed input the jobs must handle."""
    rng = random.Random(7)
    words = sorted(
        {
            "".join(rng.choices(LETTERS, k=rng.choice([1, 2, 2, 2, 3, 4])))
            for _ in range(90)
        }
    )

    def generate_tokens(length: int) -> list[str]:
        return rng.choices([*words, *NAMES, "，", "。", "a", "12", "c++"], k=length)

    def generate_text(length: int) -> str:
        return "".join(generate_tokens(length))

    model_words = [*words[::3], *NAMES[:3], *_EDGE_CASE_MODEL_WORDS]
    entries = [
        f"{word}\t{rng.choice('nva')}\t{rng.choice([0, 3, 10, 500])}" for word in words
    ]
    updates = [f"{words[0]}\tx\t7", f"{words[1]}\tv\t9", words[5]]
    return {
        "dictionary_lines": make_dictionary_rows(
            [*entries, *_make_edge_case_lines(words)]
        ),
        "dictionary_additions": make_dictionary_rows(
            ["周吴\tnr\t5", "周吴\tnr\t50", *updates, "\tn\t1", "褚卫\tnr\tmany"]
        ),
        "user_word_lines": list(
            enumerate(
                [
                    "周吴\tnw\t3",
                    " 周吴 \t",
                    "褚卫",
                    "\tnw",
                    "",
                    f"{WIDE_SPACE}山\tx",
                    "无\tx",
                ]
            )
        ),
        "news_articles": _make_articles(rng, generate_text),
        "news_topics": _make_mentions(rng, model_words, words),
        "word_vectors": _make_vectors(rng, model_words),
        "topic_requests": _make_requests(model_words),
        "crawl_files": [
            (
                path,
                (
                    generate_text(9)
                    if i % 3
                    else f"天{generate_text(20)}\r\n{generate_text(4)}"
                ),
            )
            for i, path in enumerate(_FILE_PATHS)
        ]
        + [
            ("a/empty", ""),
            ("a/short", "天地人山水"),
            ("a/marked", f"{BYTE_ORDER_MARK}天地人山水火{ASTRAL}"),
        ],
        "corpus_lines": list(
            enumerate(
                [
                    *(generate_text(rng.choice([1, 1, 8])) for _ in range(40)),
                    "",
                    " 天地",
                    "天地人山水",
                    *["天地 "] * 5,
                ]
            )
        ),
        "tagged_sentences": _make_sentences(rng, generate_tokens),
    }


_EDGE_CASE_MODEL_WORDS = [
    ",",
    '"',
    "1,700",
    "a,1,b",
    "",
    " padded ",
    "line\r\nbreak",
    "back\\",
    "A",
    "a",
    ASTRAL,
    HIGH,
]
_FILE_PATHS = [
    "a/1.txt",
    "a/.2",
    "root.txt",
    "a b/天.txt",
    ".hidden",
    ".git/x",
    "a/_3",
    "_tmp/4",
    "a/b/deep",
    "a/5\n",
]


def _make_edge_case_lines(words: list[str]) -> list[str]:
    return [
        "",
        " \tn\t4",
        f"{words[0]}\tv",
        f" {words[1]} \t v \t 9 \textra",
        f"{words[2]}\t\t12",
        f"{words[3]}\tn\t1234567890",
        f"{words[4]}\tn\t-5",
        f"{words[6]}\tn\t１２",
        f"{words[7]}\tn\t999999999",
        "天 n 5",
        "c++\ten\t40",
        "[a|b]*\\$\ten\t1",
        f"{ASTRAL}山\tn\t8",
        f"{LONG_WORD}\ti\t2",
        f"{LONG_WORD[:-1]}雪\ti\t2",
        f"{WIDE_SPACE}云\tn\t3",
        "雪雪\tn\t20",
    ]


def _make_articles(rng: random.Random, generate_text) -> list[tuple]:
    duplicate_content = generate_text(30)
    contents = [
        *(generate_text(rng.choice([3, 40, 90])) for _ in range(36)),
        *[duplicate_content] * 3,
        None,
        "",
        f" \t\n{WIDE_SPACE}",
        "天地人山水",
        "天地人山水火",
        "天     ",
        f"天地人山{ASTRAL}",
        f"{WIDE_SPACE}{generate_text(9)}",
        f"{BYTE_ORDER_MARK}{generate_text(9)}",
        f"山{ASTRAL}山{ASTRAL}周吴{HIGH}{ASTRAL}周吴{NO_BREAK_SPACE}\x01\x00e\N{COMBINING ACUTE ACCENT}\x85[a|b]*\\$1,700",
        " ".join(generate_text(12)),
        f"天{LONG_WORD}{LONG_WORD[:-1]}地",
        "雪" * 61,
        "，。！",
    ]
    boundaries = [DAY - timedelta(days=10), DAY + timedelta(days=1), DAY]
    timestamps = [
        None,
        *boundaries,
        *(boundary - timedelta(microseconds=1) for boundary in boundaries),
        DAY,
        DAY + timedelta(days=5),
    ]
    titles = [
        None,
        "",
        " ",
        "周 吴",
        *["赵钱孙" + generate_text(2)] * 3,
        *(generate_text(4) for _ in range(4)),
    ]
    ids = [
        4_119_999,
        4_120_000,
        4_128_693,
        4_128_694,
        1 << 40,
        *range(4_121_000, 4_122_000),
    ]
    return [
        (ids[i], titles[i % len(titles)], content, timestamps[i % len(timestamps)])
        for i, content in enumerate(contents)
    ] + [(1, "天地", " ", DAY + timedelta(days=30))]


def _make_mentions(
    rng: random.Random, model_words: list[str], words: list[str]
) -> list[tuple]:
    phrases = [
        f"{model_words[1]}{model_words[2]}{model_words[1]}",
        f"{model_words[3]} ?{NAMES[0]}",
        "???",
        "周 吴",
    ]
    topics = [
        *model_words[:9],
        *_EDGE_CASE_MODEL_WORDS,
        *words[:6],
        *NAMES,
        *phrases,
        "周吴＃雨",
    ]
    rows = [(DAY + timedelta(hours=3), topic) for topic in topics]
    for _ in range(300):
        name = rng.choice([*topics, *[model_words[0]] * 20]) + rng.choice(
            ["", "", "#", "#雨", "#雨#雪", "#云"]
        )
        day = DAY + timedelta(days=rng.choice([-11, -10, -4, -1, -1, 0, 0, 1]))
        rows.append((day + timedelta(minutes=10 * rng.randrange(20)), name))
    start = DAY - timedelta(hours=1)
    rows += [
        (start + timedelta(minutes=30 * step), "every half hour") for step in range(5)
    ]
    rows += [
        (start + timedelta(minutes=30 * step, microseconds=step), "slightly slower")
        for step in range(6)
    ]
    rows += [
        (None, model_words[0]),
        (DAY, None),
        (None, None),
        (DAY + timedelta(days=9), "alone"),
    ]
    rows_with_ids = [
        (2_719_900 + 20 * i, timestamp, name)
        for i, (timestamp, name) in enumerate(rows)
    ]
    rows_with_ids += rows_with_ids[::9]
    rng.shuffle(rows_with_ids)
    return rows_with_ids


def _make_vectors(rng: random.Random, words: list[str]) -> list[tuple]:
    centroids = [[rng.gauss(0, 1) for _ in range(100)] for _ in range(3)]
    vectors = [
        [value + rng.gauss(0, 0.5) for value in centroids[i % 3]]
        for i in range(len(words))
    ]
    vectors[4], vectors[7] = vectors[1], [2 * value for value in vectors[1]]
    vectors[5] = vectors[12] = [0.0] * 100
    vectors[-1] = vectors[-2]
    return list(zip(words, vectors))


def _make_requests(words: list[str]) -> list[tuple]:
    requests = [
        (f"{words[0]},{words[1]}", "10", "5"),
        (f" {words[0]},{words[0]},,unknown, {words[2]},\t", " 03 ", "\t2"),
        (words[5], "999999999", "1"),
        (f"{words[3]}，{words[4]}", "1", "1"),
        ("", "2", "60"),
        (None, "10", "5"),
        *(
            (words[0], invalid_value, "5")
            for invalid_value in (None, "", "0", "-3", "5.0", "ten", "9999999999", "１")
        ),
        (words[0], "10", "0"),
    ]
    return [(request_id, *request) for request_id, request in enumerate(requests)]


def _make_sentences(rng: random.Random, generate_tokens) -> list[tuple]:
    sentences = [
        [(word, rng.choice("nv")) for word in generate_tokens(12)] for _ in range(30)
    ]
    sentences += [sentences[0], None, [], [(None, "n"), ("", "n")], [(" ", "w")]]
    sentences += [[None, ("天 地", None), ("", "w"), (ASTRAL, "n")]]
    return list(enumerate(sentences))
