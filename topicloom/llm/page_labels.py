"""Generate labelled training pages for the extractor when no hand-labelled data is available.

Pages that wrap their content in ``<article>`` are labelled from that tag. Those examples alone would not generalize
to other sites, so each page's words are also used to fill synthetic layouts, with and without semantic markup, whose
main text is known by construction.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from html import escape

import pyarrow as pa
from pyspark.sql import DataFrame

from topicloom.llm.extraction import BLOCK_SEPARATOR, sample_pages
from topicloom.llm.kernels.page_blocks import CUE_WORDS, MAIN_CUES, extract_leaf_blocks
from topicloom.llm.kernels.words import decode_texts

SOURCE_PAGES = 200

_LAYOUTS_PER_PAGE = 3
# Minimum number of layouts needed for the training set to cover every type of page section.
_MIN_LAYOUTS = 600
_TAGS = {
    "footer": "footer",
    "form": "form",
    "header": "header",
    "menu": "nav",
    "sidebar": "aside",
}
_ARTICLE_WRAPPERS = [
    "<article>{}</article>",
    "<main>{}</main>",
    "<main><article>{}</article></main>",
    '<div class="content">{}</div>',
    '<div id="main"><div class="article-body">{}</div></div>',
    '<section class="post">{}</section>',
]
_PLAIN_WRAPPERS = [
    "<div>{}</div>",
    "<div><div>{}</div></div>",
    "<table><tr><td>{}</td></tr></table>",
]
_BLOCK_WRAPPERS = [
    "<h2>{}</h2>",
    "<h3>{}</h3>",
    "<ul><li>{}</li></ul>",
    "<ol><li>{}</li></ol>",
    "<blockquote>{}</blockquote>",
    "<blockquote><p>{}</p></blockquote>",
    "<pre>{}</pre>",
    "<section><p>{}</p></section>",
    "<table><tr><td>{}</td></tr></table>",
    "<figure><figcaption>{}</figcaption></figure>",
]


def label_pages(pages: DataFrame, source_pages: int = SOURCE_PAGES) -> DataFrame:
    """Generate training examples (``html``, ``main_text``) from a sample of at most ``source_pages`` pages."""
    sample = sample_pages(pages.select("html"), source_pages)
    n_layouts = max(_LAYOUTS_PER_PAGE, _MIN_LAYOUTS // max(sample.count(), 1))

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for html in decode_texts(batch["html"]):
                if examples := generate_labelled_variants(html, n_layouts):
                    yield pa.record_batch(
                        list(map(list, zip(*examples))), ["html", "main_text"]
                    )

    return sample.mapInArrow(label_batches, "html string, main_text string")


def generate_labelled_variants(html: str, n_layouts: int) -> list[tuple[str, str]]:
    """Return (HTML, main text) for ``n_layouts`` synthetic pages, plus the original if it has ``<article>`` content."""
    blocks = extract_leaf_blocks(html)
    words = [word for block in blocks for word in block.text.split() if word != "©"]
    generator = _PageGenerator(words, random.Random(html))
    variants = [generator.page() for _ in range(n_layouts if words else 0)]
    article_texts = [
        text
        for text, _, element in blocks
        if "article" in element.tags and element.cues <= MAIN_CUES
    ]
    return (
        [*variants, (html, BLOCK_SEPARATOR.join(article_texts))]
        if article_texts
        else variants
    )


class _PageGenerator:
    """Generates synthetic pages by filling common page sections with random samples of ``words``."""

    def __init__(self, words: list[str], rng: random.Random):
        self._words = words
        self._chance = rng
        self._marked_share = 1.0

    def page(self) -> tuple[str, str]:
        rng = self._chance
        # Sites without semantic markup on the article rarely use it for other sections.
        wrappers, self._marked_share = (
            (_ARTICLE_WRAPPERS, 0.8) if rng.random() < 0.7 else (_PLAIN_WRAPPERS, 0.3)
        )
        article_wrapper = rng.choice(wrappers)
        title = self._text(3, 12)
        texts = [
            self._text(1, max_words)
            for max_words in rng.choices(
                [2, 8, 40, 80, 120], k=rng.choice([1, 2, 4, 8, 14])
            )
        ]
        default_wrapper = rng.choice(["<p>{}</p>"] * 4 + ["<div>{}</div>"])
        wrappers = [
            default_wrapper if rng.random() < 0.8 else rng.choice(_BLOCK_WRAPPERS)
            for _ in texts
        ]
        body = [
            wrapper.format(self._inline(text)) for wrapper, text in zip(wrappers, texts)
        ]
        for boilerplate in self._parts(
            ["advert", "form", "menu", "notice", "sidebar"], 0.25, always_marked=True
        ):
            body.insert(rng.randint(0, len(body)), boilerplate)
        heading = rng.choice(
            ["<h1>{}</h1>"] * 4 + ["<h2>{}</h2>", "<header><h1>{}</h1></header>", ""]
        )
        article = [
            heading.format(escape(title)),
            rng.choice(
                ["{}", "{}", "<div>{}</div>", '<div class="entry-content">{}</div>']
            ).format("".join(body)),
            *self._parts(["footer", "comment"], 0.2, always_marked=True),
        ]
        content = article_wrapper.format("".join(article)) + "".join(
            self._parts(["comment", "sidebar"])
        )
        parts = [
            *self._parts(["notice", "header", "menu", "advert", "sidebar"]),
            rng.choice(
                ["{}", "{}", "<div>{}</div>", '<div id="content">{}</div>']
            ).format(content),
            *self._parts(["advert", "form", "footer", "notice"]),
        ]
        return f"<html><body>{''.join(parts)}</body></html>", BLOCK_SEPARATOR.join(
            [title] * bool(heading) + texts
        )

    def _parts(
        self, kinds: list[str], probability: float = 0.5, always_marked: bool = False
    ) -> list[str]:
        return [
            self._part(kind, always_marked)
            for kind in kinds
            if self._chance.random() < probability
        ]

    def _part(self, kind: str, always_marked: bool) -> str:
        rng = self._chance
        count = self._chance.randint(1, 4)
        links = "".join(
            f'<li><a href="/">{escape(self._text(1, 6))}</a></li>'
            for _ in range(count + 1)
        )
        line = rng.choice(["<p>{}</p>", "{}"]).format(
            escape(self._text(3, rng.choice([10, 30, 60])))
        )
        heading = rng.choice(["<h2>{}</h2>", "<h3>{}</h3>", ""]).format(
            escape(self._text(1, 3))
        )
        if kind == "comment":
            wrapper = rng.choice(
                ["<div>{}</div>", "<article>{}</article>", "<ol><li>{}</li></ol>", "{}"]
            )
            inner_html = heading + "".join(
                wrapper.format(f"<p>{escape(self._text(3, 80))}</p>")
                for _ in range(count)
            )
        elif kind == "form":
            inner_html = f"{line}<label>{escape(self._text(1, 3))}</label><input><button>{escape(self._text(1, 2))}</button>"
        elif kind == "menu":
            inner_html = rng.choice(
                [f"<ul>{links}</ul>", links.replace("<li>", "").replace("</li>", " | ")]
            )
        elif kind == "header":
            inner_html = rng.choice([f"<h1>{escape(self._text(1, 3))}</h1>", ""]) + line
        elif kind == "footer":
            inner_html = rng.choice([f"<ul>{links}</ul>", line, ""]) + rng.choice(
                ["&copy; ", "Copyright ", ""]
            )
            inner_html += escape(self._text(1, 8))
        else:
            inner_html = heading + line + f"<ul>{links}</ul>" * (kind == "sidebar")
        wrappers = [
            f'<{tag} class="{rng.choice(CUE_WORDS[kind].split())}">{{}}</{tag}>'
            for tag in ("div", "section")
        ]
        wrappers += (
            [f"<{_TAGS[kind]}>{{}}</{_TAGS[kind]}>"] * 2
            if kind in _TAGS
            else wrappers[:1]
        )
        use_semantic_markup = always_marked or rng.random() < (
            0.95 if kind == "comment" else self._marked_share
        )
        return rng.choice(wrappers if use_semantic_markup else _PLAIN_WRAPPERS).format(
            inner_html
        )

    def _text(self, min_words: int, max_words: int) -> str:
        words = self._chance.choices(
            self._words, k=self._chance.randint(min_words, max_words)
        )
        return " ".join(words)[: 12 * max_words].strip() + "." * (max_words > 12)

    def _inline(self, text: str) -> str:
        head, space, tail = escape(text).partition(" ")
        return (
            self._chance.choice(
                [head, head, f"<b>{head}</b>", f'<a href="/">{head}</a>']
            )
            + space
            + tail
        )
