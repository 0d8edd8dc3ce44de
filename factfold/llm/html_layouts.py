"""Synthetic training pages for the default content model, based on common web layouts.

The text is random filler because the model only uses structure, attributes and text length.
Each page uses one of three markup styles: semantic tags, descriptive class names, or neither.
"""

import random
from string import ascii_lowercase

from factfold.llm.html_tree import CUES

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "extras": "aside",
    "content": "article",
}
_WRAPPERS = (
    '<div class="row">',
    '<div id="page">',
    '<div class="main-content">',
    '<div class="layout has-sidebar">',
    "<section>",
)


def generate_labelled_layouts(count: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate ``count`` synthetic ``(html, main_text)`` pairs."""
    rng = random.Random(seed)
    return [_PageGenerator(rng).compose() for _ in range(count)]


class _PageGenerator:
    def __init__(self, rng: random.Random):
        self._rng = rng
        self._style = rng.choice(["semantic", "semantic", "named", "named", "bare"])
        self._article: list[str] = []

    def compose(self) -> tuple[str, str]:
        """Generate a page and return its HTML and main text."""
        main_column = self._story() if self._chance(0.95) else ""
        main_column = (
            self._some(self._advert)
            + main_column
            + self._some(self._extras, self._comments)
        )
        columns = [self._wrapped(main_column), self._some(self._sidebar)]
        self._rng.shuffle(columns)
        if self._style == "bare" and self._chance(0.3):
            columns = [
                "<table><tr>",
                *(f"<td>{cell}</td>" for cell in columns),
                "</tr></table>",
            ]
        body = (
            self._some(self._notice, self._header, self._menu)
            + self._wrapped("".join(columns))
            + self._some(self._form, self._footer, self._notice)
        )
        if self._chance(0.04):
            body = f"<form>{body}</form>"
        return f"<html><body>{self._wrapped(body)}</body></html>", "\n".join(
            self._article
        )

    def _chance(self, probability: float) -> bool:
        return self._rng.random() < probability

    def _some(self, *builders, probability: float = 0.55) -> str:
        return "".join(builder() for builder in builders if self._chance(probability))

    def _several(self, builder, min_count: int, max_count: int) -> str:
        return "".join(
            builder() for _ in range(self._rng.randint(min_count, max_count))
        )

    def _words(self, min_words: int, max_words: int) -> str:
        lengths = self._rng.choices(
            range(3, 9), k=self._rng.randint(min_words, max_words)
        )
        return " ".join(
            "".join(self._rng.choices(ascii_lowercase, k=n)) for n in lengths
        )

    def _wrapped(self, inner_html: str) -> str:
        if self._chance(0.55):
            return inner_html
        start_tag = self._rng.choice(_WRAPPERS) if self._style != "bare" else "<div>"
        if self._style == "semantic" and self._chance(0.4):
            start_tag = "<main>"
        return f"{start_tag}{inner_html}</{start_tag[1:-1].split()[0]}>"

    def _region(self, role: str, inner_html: str) -> str:
        if self._style == "semantic" and role in _SEMANTIC_TAGS and self._chance(0.85):
            return f"<{_SEMANTIC_TAGS[role]}>{inner_html}</{_SEMANTIC_TAGS[role]}>"
        if self._style == "bare":
            return f"<div>{inner_html}</div>"
        class_name = self._rng.choice(CUES[role].split()) + self._rng.choice(
            ["", "", "", "-content"]
        )
        tag = self._rng.choice(["div", "div", "section" if "<" in inner_html else "p"])
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _main(self, min_words: int, max_words: int) -> str:
        """Generate and record a block of article text, occasionally with an inline link."""
        self._article.append(text := self._words(min_words, max_words))
        if not self._chance(0.2):
            return text
        link_start = int(len(text) * self._rng.uniform(0.5, 1))
        return f'{text[:link_start]}<a href="/">{text[link_start:]}</a>'

    def _story(self) -> str:
        tag = self._rng.choice(["h1", "h1", "h1", "h1", "h2", None])
        headline = f"<{tag}>{self._main(1, 12)}</{tag}>" if tag else ""
        if tag == "h1" and self._style != "bare" and self._chance(0.25):
            byline = f'<p class="byline">{self._words(2, 6)}</p>' * self._chance(0.5)
            headline = self._region("header", headline + byline)
        if self._style != "bare" and self._chance(0.2):
            body = self._several(lambda: f"<p>{self._main(1, 10)}</p>", 1, 3)
        else:
            paragraph_template = self._rng.choice(
                ["<p>{}</p>"] * 5 + ["<div>{}</div>", "{}<br><br>"]
            )
            body = self._several(lambda: self._section(paragraph_template), 1, 3)
        if self._chance(0.3):
            body = f'<div class="{"x" if self._style == "bare" else "entry-text"}">{body}</div>'
        if self._style != "bare":
            body += self._some(
                self._extras, self._footer, self._comments, probability=0.15
            )
        if self._style == "semantic" and self._chance(0.15):
            wrapper_template = self._rng.choice(
                ["<main>{}</main>", "<div>{}</div>", "{}"]
            )
            return wrapper_template.format(headline + body)
        return self._region("content", headline + body)

    def _section(self, template: str) -> str:
        def build_paragraph() -> str:
            return template.format(
                self._main(*self._rng.choice([(1, 8), (8, 40), (30, 120)]))
            )

        def build_items(tag: str) -> str:
            return self._several(lambda: f"<{tag}>{self._main(1, 14)}</{tag}>", 2, 4)

        section = self._some(lambda: f"<h2>{self._main(1, 8)}</h2>", probability=0.3)
        section += template.format(self._main(20, 250)) + self._several(
            build_paragraph, 0, 4
        )
        section += self._some(
            lambda: f"<ul>{build_items('li')}</ul>",
            lambda: f"<blockquote>{build_paragraph()}</blockquote>",
            lambda: f"<pre>{self._main(3, 30)}</pre>",
            lambda: f"<table><tr>{build_items('td')}</tr><tr>{build_items('td')}</tr></table>",
            self._form,
            self._menu,
            *(
                [self._advert, self._sidebar, self._notice]
                if self._style != "bare"
                else []
            ),
            probability=0.08,
        )
        return f"<section>{section}</section>" if self._chance(0.15) else section

    def _links(self, max_words: int) -> str:
        def build_link() -> str:
            return f'<a href="/">{self._words(1, max_words)}</a>'

        if self._chance(0.7):
            return f"<ul>{self._several(lambda: f'<li>{build_link()}</li>', 1, 6)}</ul>"
        return self._several(lambda: f"{build_link()} | ", 2, 6)

    def _remark(self, max_words: int) -> str:
        """Generate prose-like boilerplate.

        It is kept short on bare pages, as long boilerplate is only detectable by tag or class name.
        """
        words = self._words(
            1, min(max_words, 20) if self._style == "bare" else max_words
        )
        return self._rng.choice(["{}", "<p>{}</p>"]).format(words)

    def _caption(self) -> str:
        return f"<h3>{self._words(1, 4)}</h3>"

    def _menu(self) -> str:
        return self._region("menu", self._links(2))

    def _header(self) -> str:
        title_template = self._rng.choice(
            ['<h1><a href="/">{}</a></h1>', "<h1>{}</h1>", *["<p>{}</p>"] * 4]
        )
        extra_html = self._some(self._menu, lambda: self._remark(12))
        return self._region(
            "header", title_template.format(self._words(1, 3)) + extra_html
        )

    def _footer(self) -> str:
        return self._region(
            "footer", self._remark(50) + self._some(lambda: self._links(2))
        )

    def _advert(self) -> str:
        return self._region("advert", self._remark(45))

    def _notice(self) -> str:
        button = self._some(lambda: f"<button>{self._words(1, 2)}</button>")
        return self._region("notice", self._remark(60) + button)

    def _form(self) -> str:
        fields = f"<label>{self._words(1, 6)}</label><input><button>{self._words(1, 2)}</button>"
        form = f"<form>{self._some(lambda: self._remark(30))}{fields}</form>"
        return (
            self._region("form", self._remark(20) + form) if self._chance(0.3) else form
        )

    def _extras(self) -> str:
        return self._region("extras", self._some(self._caption) + self._links(10))

    def _sidebar(self) -> str:
        inner_html = self._some(
            self._caption, lambda: self._links(8), lambda: self._remark(90)
        )
        return self._region("sidebar", inner_html)

    def _comments(self) -> str:
        tag = self._rng.choice(
            ["div", "li", "article" if self._style == "semantic" else "div"]
        )
        class_attr = (
            ' class="comment"' if self._style != "bare" and self._chance(0.7) else ""
        )
        has_author = self._style == "bare" or self._chance(0.6)

        def build_comment() -> str:
            author = f'<div><a href="/">{self._words(1, 2)}</a></div>' * has_author
            return f"<{tag}{class_attr}>{author}{self._remark(120)}</{tag}>"

        return self._region(
            "comments", self._some(self._caption) + self._several(build_comment, 1, 6)
        )
