"""Generate labelled synthetic training pages by placing articles in randomized common web layouts.

The features ignore text content, so placeholder text of the right length is enough. Each page uses semantic
tags, descriptive class names, both, or neither, so that the model cannot rely on any single signal.
"""

from __future__ import annotations

from random import Random

from blotter.llm.page_features import NAME_WORDS

# Training labels: text inside a KEEP element is main content, unless it is also inside a DROP element.
KEEP, DROP = "data-keep", "data-drop"

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
}


class PageComposer:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.semantic = self.chance(0.55)
        self.named = self.random.choice([0.0, 0.7, 1.0, 1.0, 1.0])

    def page(self) -> str:
        content = (
            self.maybe(0.2, "menu")
            + self.article()
            + self.maybe(0.2, "sidebar")
            + self.maybe(0.4, "comments")
        )
        if self.chance(0.5):
            content = self.element(
                "main" if self.semantic else "div", content, "content"
            )
        columns = [self.maybe(0.25, "sidebar"), content, self.maybe(0.35, "sidebar")]
        if not self.semantic and self.chance(0.2):
            content = f"<table><tr><td>{'<td>'.join(columns)}</table>"
        else:
            content = self.wrapped("".join(columns))
        top = (
            self.maybe(0.3, "notice")
            + self.maybe(0.6, "header")
            + self.maybe(0.7, "menu")
            + self.maybe(0.4, "advert")
        )
        bottom = (
            self.maybe(0.2, "advert")
            + self.maybe(0.2, "form")
            + self.maybe(0.9, "footer")
            + self.maybe(0.15, "notice")
        )
        body = (
            self.article()
            if self.chance(0.12)
            else self.wrapped(top + content + bottom)
        )
        return f"<form>{body}</form>" if self.chance(0.03) else body

    def article(self) -> str:
        median_chars = self.random.choice([15, 80, 200, 300, 500])
        blocks = [self.paragraph(median_chars)] + [
            self.block(median_chars)
            for _ in range(self.random.choice([0, 0, 1, 2, 4, 6, 10, 20]))
        ]
        body = "".join(blocks)
        if self.chance(0.15):
            open_tag, close_tag = self.random.choice(
                [("<div>", "</div>"), ("", "<br><br>")]
            )
            body = body.replace("<p>", open_tag).replace("</p>", close_tag)
        elif self.chance(0.2):
            body = "".join(
                f"<section>{''.join(blocks[i : i + 3])}</section>"
                for i in range(0, len(blocks), 3)
            )
        if self.chance(0.3):
            body = self.element("div", body, "content")
        title = self.element(
            self.random.choice(["h1", "h1", "h1", "h2"]), self.text(45)
        ) * self.chance(0.85)
        if title and self.chance(0.2):
            title = self.element(
                "header" if self.semantic else "div",
                title + self.maybe(0.5 * self.named, "sharing"),
                "content",
                "header",
            )
        footer = (
            self.maybe(0.25, "sharing")
            + self.maybe(0.15 * self.named, "comments")
            + self.maybe(0.1 * self.semantic, "footer")
        )
        tag = (
            self.random.choice(["article", "article", "article", "main", "div"])
            if self.semantic
            else "div"
        )
        return self.element(
            tag,
            title + body + footer,
            *["content"] * (tag == "div" or self.chance(0.3)),
            mark=KEEP,
        )

    def block(self, median_chars: int) -> str:
        """Generate an article block. Embedded boilerplate always gets identifying markup, its only distinguishing signal."""
        if self.chance(0.5):
            return self.paragraph(median_chars)
        if self.named == 1 and self.chance(0.25):
            return self.maybe(
                1,
                self.random.choice(
                    ["advert", "advert", "form", "notice", "sidebar", "hidden"]
                ),
            )
        depth = self.random.choice([1, 1, 2, 8])
        has_links = self.chance(0.4)
        list_items = "".join(
            f"<li>{self.text(30)}{self.link(15) * has_links}" for _ in self.some(2, 8)
        )
        table_rows = "".join(
            f"<tr><td>{self.text(10)}<td>{self.text(10)}" for _ in self.some(1, 3)
        )
        return self.random.choice(
            [
                f"<h2>{self.text(30)}</h2>",
                f"<ul>{list_items}</ul>",
                f"<table>{table_rows}</table>",
                f"<blockquote>{self.remark(100)}</blockquote>",
                f"<figure><figcaption>{self.text(50)}</figcaption></figure>",
                f"<section><h2>{self.text(20)}</h2>{self.paragraph(median_chars // 2)}</section>",
                f"<p>{self.link(40)}</p>",
                "<div>" * depth + self.remark(median_chars) + "</div>" * depth,
                self.text(median_chars),
            ]
        )

    def paragraph(self, median_chars: int) -> str:
        inline = self.random.choice([self.link(15), f"<span>{self.text(15)}</span>"])
        return f"<p>{self.text(median_chars)}{(inline + self.text(median_chars // 2)) * self.random.choice([0, 0, 0, 0, 1, 2])}</p>"

    def maybe(self, probability: float, kind: str) -> str:
        """Return a boilerplate element with the given probability, otherwise an empty string."""
        if not self.chance(probability):
            return ""
        if kind == "hidden":
            return f"<div hidden {DROP}>{self.remark(100)}</div>"
        tag = (
            _SEMANTIC_TAGS.get(kind, "div")
            if self.semantic and self.chance(0.9)
            else "div"
        )
        if kind in ("advert", "notice", "sharing") and self.named and self.chance(0.2):
            return self.element(
                self.random.choice(["p", "span"]), self.text(60), kind, mark=DROP
            )
        if kind == "form" and self.chance(0.7):
            tag = "form"
        return self.element(
            tag,
            self.wrapped(self.furniture(kind)),
            *[kind] * (tag == "div" or self.chance(0.4)),
            mark=DROP,
        )

    def furniture(self, kind: str) -> str:
        heading = f"<h3>{self.text(15)}</h3>" * self.chance(0.6)
        if kind in ("menu", "sharing"):
            return self.links(8)
        if kind == "header":
            site_name = self.element(
                self.random.choice(["div", "div", "h1"]),
                self.random.choice([self.link(15), self.text(15)]),
            )
            return (
                site_name + self.remark(40) * self.chance(0.4) + self.maybe(0.5, "menu")
            )
        if kind == "sidebar":
            teasers = "".join(
                f"<div>{self.link(40)}{self.remark(90)}</div>" for _ in self.some(1, 3)
            )
            return heading + self.random.choice(
                [
                    self.links(35),
                    teasers,
                    self.remark(200),
                    self.remark(150) + self.links(20),
                ]
            )
        if kind == "comments":
            tag = self.random.choice(
                ["div", "li", "article" if self.semantic else "div"]
            )
            median_chars = self.random.choice([60, 200, 400])
            author = self.random.choice(
                [
                    "",
                    self.link(10),
                    f"<span>{self.text(10)}</span>",
                    f"<div>{self.text(25)}</div>",
                ]
            )
            class_kinds = [kind] * self.chance(0.7)
            return heading + "".join(
                self.element(tag, author + self.paragraph(median_chars), *class_kinds)
                for _ in self.some(1, 6)
            )
        if kind == "form":
            return (
                heading
                + self.remark(70) * self.chance(0.6)
                + f"<label>{self.text(10)}</label><button>{self.text(8)}</button>"
            )
        actions = (
            self.links(12)
            if kind == "footer"
            else self.random.choice([self.link(15), f"<button>{self.text(8)}</button>"])
        )
        return self.remark(self.random.choice([30, 80, 160])) + actions * self.chance(
            0.5
        )

    def element(
        self, tag: str, inner_html: str, *class_kinds: str, mark: str = ""
    ) -> str:
        class_name = "-".join(
            self.random.choice(NAME_WORDS[kind].split()) for kind in class_kinds
        ) * self.chance(self.named)
        return f'<{tag} class="{class_name}" {mark}>{inner_html}</{tag}>'

    def links(self, median_chars: int) -> str:
        links = [self.link(median_chars) for _ in self.some(2, 6)]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self.chance(0.6)
            else self.random.choice([" ", " | "]).join(links)
        )

    def wrapped(self, inner_html: str) -> str:
        depth = self.random.choice([0, 0, 0, 1, 1, 3])
        return "<div>" * depth + inner_html + "</div>" * depth

    def remark(self, median_chars: int) -> str:
        return (
            self.paragraph(median_chars)
            if self.chance(0.5)
            else self.text(median_chars)
        )

    def link(self, median_chars: int) -> str:
        return f"<a>{self.text(median_chars)}</a>"

    def text(self, median_chars: int) -> str:
        return "x" * (1 + int(median_chars * self.random.lognormvariate(0, 0.8)))

    def some(self, min_count: int, max_count: int) -> range:
        return range(self.random.randint(min_count, max_count))

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability
