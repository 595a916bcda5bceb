"""Generate training examples for the block classifier from an unlabelled crawl.

Pages that wrap their main content in `<article>` are weakly labelled from their own markup. To
cover the many pages that do not, text from the crawl is also rendered into random synthetic
layouts where every block's label is known. Layouts use semantic tags, descriptive class names, or
neither.
"""

import html
import random
from collections.abc import Sequence

from gapmart.llm.html_blocks import (
    BOILERPLATE_MASK,
    HINT_KEYWORDS,
    TextBlock,
    extract_text_blocks,
    build_flag_mask,
)
from gapmart.llm.lstm import UNLABELLED

Example = tuple[list[TextBlock], list[int]]

_SEMANTIC_TAGS = {
    "content": "article",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}

# Common boilerplate phrases, keyed by page region.
_BOILERPLATE_PHRASES = {
    "footer": ("© All rights reserved.", "Privacy policy | Terms of use | Contact"),
    "notice": (
        "We use cookies to improve your experience.",
        "Please enable JavaScript.",
    ),
    "advert": ("Advertisement", "Sponsored: buy now and save!"),
    "form": ("Subscribe to our newsletter", "Share this page", "Sign in"),
    "sidebar": ("Related articles", "Most read", "About us"),
    "comments": ("Comments", "3 replies", "Leave a comment"),
}

# Private-use character that marks article blocks so they can be identified after parsing.
_ARTICLE_MARKER = "\ue000"


def self_labelled(page: list[TextBlock]) -> Example | None:
    """Label the blocks whose markup is unambiguous, or return None if no article is detected."""

    def label_block(block: TextBlock) -> int:
        if not block.path & build_flag_mask("article"):
            return UNLABELLED if block.path & build_flag_mask("h1") else 0
        if block.path & BOILERPLATE_MASK:
            return (
                UNLABELLED
                if block.path & build_flag_mask("nearest_content header .header")
                else 0
            )
        return (
            1
            if block.path & build_flag_mask("p h1 h2 h3") and block.link_share < 0.5
            else UNLABELLED
        )

    labels = [label_block(block) for block in page]
    # Teasers and comments are often marked as articles too, but have no headline and little text.
    article_blocks = [block for block, label in zip(page, labels) if label == 1]
    is_mostly_article = 2 * sum(len(block.text) for block in article_blocks) > sum(
        len(block.text) for block in page
    )
    return (
        (page, labels)
        if is_mostly_article
        or any(block.path & build_flag_mask("h1") for block in article_blocks)
        else None
    )


def generate_synthetic_pages(texts: Sequence[str], count: int) -> list[Example]:
    """Generate `count` labelled pages with random layouts, populated from `texts`."""
    texts = [
        *texts,
        *[text for phrases in _BOILERPLATE_PHRASES.values() for text in phrases],
    ]
    examples = []
    for seed in range(count):
        blocks = extract_text_blocks(_PageGenerator(texts, seed).page())
        labels = [int(_ARTICLE_MARKER in block.text) for block in blocks]
        unmarked_blocks = [
            block._replace(text=block.text.replace(_ARTICLE_MARKER, ""))
            for block in blocks
        ]
        examples.append((unmarked_blocks, labels))
    return examples


class _PageGenerator:
    """Seeded random generator for a single synthetic HTML page."""

    def __init__(self, texts: Sequence[str], seed: int):
        self._texts = texts
        self._random = random.Random(seed)
        self._pick = self._random.choice
        self._tag_rate, self._hint_rate = self._pick(
            [(1, 0.9), (0.6, 0.7), (0, 1), (0, 0.7), (1, 0), (0, 0), (0, 0)]
        )

    def page(self) -> str:
        main = self._some(0.12, "menu", "advert") + self._article()
        main += self._some(0.2, "form", "sidebar", "advert") + self._some(
            0.5, "comments"
        )
        if self._chance(0.4):
            tag = "main" if self._chance(self._tag_rate) else "div"
            main = self._element(tag, main, "content")
        main = self._some(0.25, "sidebar") + main + self._some(0.4, "sidebar")
        if self._chance(0.4):
            # Layout wrappers sometimes have a sidebar class even though they contain the article.
            main = self._element("div", main, "sidebar" * self._chance(0.1))
        elif self._chance(0.1):
            main = f"<table><tr><td>{self._furniture('menu')}<td>{main}</table>"
        header = self._some(0.25, "notice") + self._some(0.7, "header", "menu")
        footer = self._some(0.9, "footer") + self._some(0.15, "notice", "form")
        body = header + self._some(0.4, "advert") + main + footer
        return self._element(self._pick(["body"] * 20 + ["div"] * 9 + ["form"]), body)

    def _article(self) -> str:
        title = (
            self._element("h1", _ARTICLE_MARKER + self._phrase(12))
            if self._chance(0.85)
            else ""
        )
        if self._chance(0.2):
            title = self._region("header", title)
        parts = [self._passage() for _ in range(self._pick([1, 1, 2, 3, 5, 8, 14]))]
        for _ in range(self._pick([0, 0, 0, 1, 2])):
            kind = self._pick(
                [kind for kind in HINT_KEYWORDS if kind not in ("content", "header")]
            )
            parts.insert(self._random.randint(1, len(parts)), self._furniture(kind))
        body = "".join(parts)
        if self._chance(0.3):
            body = self._element(self._pick(["div", "section"]), body, "content")
        return self._region("content", title + body)

    def _passage(self) -> str:
        kind = self._pick(
            ["p"] * 14 + ["div", "heading", "heading", "list", "quote", "table"]
        )
        text = _ARTICLE_MARKER + self._paragraph()
        if self._chance(0.15):
            text += f" {self._link(4)} {self._paragraph()}"
        items = [
            _ARTICLE_MARKER + self._phrase(14)
            for _ in range(self._random.randint(2, 5))
        ]
        if kind == "heading":
            section = (
                self._element(self._pick(["h2", "h3"]), items[0]) + f"<p>{text}</p>"
            )
            return self._element("section", section) if self._chance(0.3) else section
        if kind == "list":
            return self._element(self._pick(["ul", "ol"]), "<li>" + "<li>".join(items))
        if kind == "table":
            return self._element(
                "table", "".join(f"<tr><td>{item}<td>{item}" for item in items)
            )
        if kind == "quote":
            return self._pick(
                [
                    "<blockquote>{}</blockquote>",
                    "<blockquote><p>{}</blockquote>",
                    "<pre>{}</pre>",
                ]
            ).format(text)
        if self._chance(0.08):
            text += f"<br>{_ARTICLE_MARKER}{self._paragraph()}"
        return self._element(kind, text)

    def _furniture(self, kind: str) -> str:
        """Generate a boilerplate region of the given kind."""
        pick = self._pick
        links = [self._link(pick([1, 3, 9])) for _ in range(self._random.randint(2, 6))]
        menu = pick(
            ["<ul><li>" + "<li>".join(links) + "</ul>"] * 2 + [" | ".join(links)]
        )
        title = (
            pick(_BOILERPLATE_PHRASES[kind])
            if kind in _BOILERPLATE_PHRASES and self._chance(0.4)
            else self._phrase(4)
        )
        heading = pick([f"<h2>{title}</h2>", f"<h3>{title}</h3>", ""])
        text = self._phrase(25)
        text_with_link = f"{text} {links[0]}"
        snippet = pick(
            [
                text,
                f"<p>{text}</p>",
                f"{title} {text_with_link}",
                f"<p>{text_with_link}</p>",
            ]
        )
        if kind == "menu":
            body = menu
        elif kind == "header":
            body = self._element(pick(["div", "p", "h1"]), pick([title, links[0]]))
            body += pick(["", menu])
        elif kind == "sidebar":
            teaser = self._region("content", f"<h3>{links[0]}</h3>{snippet}")
            about = f"<p>{self._paragraph()}</p>"
            body = heading + pick(
                [menu, menu, teaser * 2, about + menu, about, snippet]
            )
        elif kind == "comments":
            body = heading + "".join(
                self._comment() for _ in range(self._random.randint(1, 6))
            )
        elif kind == "footer":
            body = pick(["", menu]) + pick(["© ", ""]) + snippet
        else:
            body = snippet + pick(["", f"<button>{self._phrase(2)}</button>"])
        return self._region(kind, body)

    def _comment(self) -> str:
        author = self._element("div", self._pick([self._link(2), self._phrase(3)]))
        body = self._element("p", self._paragraph())
        if self._chance(0.3):
            body = self._element("div", body, "content")
        tag = (
            "article" if self._chance(0.3 * self._tag_rate * self._hint_rate) else "div"
        )
        return self._element(
            tag, author * self._chance(0.8) + body, "comments" * self._chance(0.7)
        )

    def _region(self, kind: str, body: str) -> str:
        tag = _SEMANTIC_TAGS.get(kind, "div") if self._chance(self._tag_rate) else "div"
        if tag == "article" and self._chance(0.2):
            tag = "main"
        elif tag == "div" and self._chance(0.15):
            tag = "section"
        return self._element(
            tag, body, kind * (tag in ("div", "section") or self._chance(0.3))
        )

    def _element(self, tag: str, body: str, hint: str = "") -> str:
        class_name = (
            self._pick(HINT_KEYWORDS[hint].split())
            if hint and self._chance(self._hint_rate)
            else ""
        )
        return f'<{tag} class="{class_name}">{body}</{tag}>'

    def _some(self, probability: float, *kinds: str) -> str:
        """Generate each kind of boilerplate region independently with the given probability."""
        return "".join(
            self._furniture(kind) for kind in kinds if self._chance(probability)
        )

    def _paragraph(self) -> str:
        return html.escape(self._pick(self._texts))

    def _phrase(self, max_words: int) -> str:
        num_words = self._random.randint(1, max_words)
        return html.escape(
            " ".join(self._pick(self._texts).split(" ", num_words)[:num_words])
        )

    def _link(self, max_words: int) -> str:
        return f"<a>{self._phrase(max_words)}</a>"

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
