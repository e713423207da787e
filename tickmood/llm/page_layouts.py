"""Generate labelled training pages for an unlabelled crawl, using synthetic words in common HTML layouts.

Each region is rendered with a semantic tag, a descriptive class name, or neither. The classifier therefore learns to
use names where available, and block structure and order otherwise. Some articles and their wrappers also get another
region's class name, as in "post author-kim", so that no single name rules out main content.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from tickmood.llm.html_blocks import AD_NAMES, LABEL_ATTRIBUTE

# Common HTML tags and class names for each region type.
_REGIONS = {
    "menu": (
        "nav menu",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination pager tabs toolbar links",
    ),
    "header": (
        "header",
        "header masthead banner topbar top brand logo site-header page-header",
    ),
    "footer": (
        "footer address",
        "footer foot copyright legal contentinfo colophon bottom site-footer page-footer",
    ),
    "sidebar": (
        "aside",
        "sidebar side aside widget related recommended popular trending complementary rail more",
    ),
    "notice": (
        "dialog aside",
        "cookie cookies consent notice alert popup modal overlay gdpr disclaimer cookie-banner",
    ),
    "advert": (
        "aside",
        "ad ads advert advertisement sponsor sponsored promo ad-slot ad-box adsbygoogle adsense",
    ),
    "form": ("form", "form search login signup newsletter subscribe respond"),
    "comments": (
        "section",
        "comments comment-list discussion replies responses feedback thread reader-comments",
    ),
    "comment": ("article li", "comment reply response comment-body"),
    "details": ("footer aside", "share social tags byline meta author date"),
    "article": (
        "article main",
        "article content main post story entry text body entry-content post-body",
    ),
    "title": (
        "header hgroup",
        "entry-header article-header post-header page-header title headline heading",
    ),
    "teasers": ("section", "teasers cards related-posts more-stories latest next"),
    "teaser": ("article", "teaser card post-card preview excerpt"),
    "wrapper": (
        "div section",
        "wrapper wrap container page row col layout inner site grid box content main",
    ),
}
# Common boilerplate phrases found around articles.
_PHRASES = (
    "© 2024 All rights reserved.|We use cookies to improve your experience.|Accept|Advertisement|Sign in|Search|"
    "Subscribe to our newsletter|Share this|Read more|Related articles|Leave a comment|Reply|Privacy policy|Home"
).split("|")
# Paragraph templates and their sampling weights.
_PARAGRAPHS = {
    "<p>{}</p>": 12,
    "<div>{}</div>": 2,
    "{}<br><br>": 2,
    "<div><p>{}</p></div>": 1,
    "<div><div><p>{}</p></div></div>": 1,
    "<section><p>{}</p></section>": 1,
}
_MISLEADING_KINDS = ["header", "footer", "sidebar", "comments", "details"]
# Boilerplate region names that are also plausible section titles within an article.
_SECTION_TITLES = "discussion discussion related-work responses feedback legal social more search latest".split()
_SYLLABLES = "a an be ci de do el en er ga he in ka le ma ne o pa qui re sch st te tion u ver wi ó ü é".split()
_MAIN = f' {LABEL_ATTRIBUTE}="1"'
_NOT_MAIN = f' {LABEL_ATTRIBUTE}="0"'


def generate_labelled_pages(count: int, seed: int = 0) -> list[str]:
    """Generate HTML pages whose main content is marked with the label attribute."""
    rng = random.Random(seed)
    vocabulary = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(5000)
    ]
    return [_PageGenerator(vocabulary, rng).markup() for _ in range(count)]


class _PageGenerator:
    """Generates one page with randomised word frequencies, markup style and amount of boilerplate."""

    def __init__(self, vocabulary: list[str], rng: random.Random) -> None:
        self._words = rng.choices(vocabulary + 250 * rng.sample(vocabulary, 10), k=700)
        self._chance = rng
        self._style_weights = rng.choice(
            [(6, 4, 0), (6, 4, 0), (5, 4, 1), (0, 9, 1), (0, 0, 1)]
        )
        self._clutter = rng.choice([0.1, 0.6, 1.0, 1.0, 1.4])

    def markup(self) -> str:
        top = self._some(
            (self._notice, 0.3),
            (self._header, 0.6),
            (self._menu, 0.7),
            (self._advert, 0.4),
        )
        bottom = self._some(
            (self._advert, 0.2),
            (self._form, 0.2),
            (self._footer, 0.9),
            (self._notice, 0.2),
        )
        below_article = self._some(
            (self._details, 0.2),
            (self._sidebar, 0.2),
            (self._comments, 0.5),
            (self._form, 0.2),
        )
        below_article = "".join(
            self._chance.sample([below_article, self._some((self._teasers, 0.2))], 2)
        )
        article = self._maybe(
            lambda: self._region("article", self._article(), _MAIN, misleading=0.15),
            0.96,
        )
        main_column = (
            self._some((self._menu, 0.15), (self._advert, 0.1))
            + article
            + below_article
        )
        columns = [
            self._some((self._sidebar, 0.25)),
            self._wrapped(main_column, 0.25),
            self._some((self._sidebar, 0.4)),
        ]
        if self._happens(0.12):
            main_cell = (
                f"<td{_MAIN}>{self._article()}"
                if self._happens(0.5)
                else f"<td>{columns[1]}"
            )
            side_text, footer_text = (
                self._maybe(lambda: self._text(25), 0.5) for _ in range(2)
            )
            cells = f"<td>{columns[0] or self._links()}{main_cell}<td>{columns[2] or side_text}"
            centre = f"<table><tr>{cells}<tr><td>{footer_text}</table>"
        else:
            centre = self._chance.choice(["{}", "{}", "<main>{}</main>"]).format(
                self._wrapped("".join(columns), 0.25)
            )
        return f"<html><body>{self._wrapped(top + centre + bottom)}</body></html>"

    def _happens(self, probability: float) -> bool:
        return self._chance.random() < probability

    def _maybe(self, render: Callable[[], str], probability: float) -> str:
        return render() if self._happens(probability) else ""

    def _some(self, *options: tuple[Callable[[], str], float]) -> str:
        parts = [
            self._maybe(render, probability * self._clutter)
            for render, probability in options
        ]
        return "".join(
            self._chance.sample(parts, len(parts)) if self._happens(0.3) else parts
        )

    def _several(
        self, render: Callable[[], str], max_count: int, min_count: int = 1
    ) -> str:
        return "".join(
            render() for _ in range(self._chance.randint(min_count, max_count))
        )

    def _text(self, max_words: int, min_words: int = 1) -> str:
        start = self._chance.randrange(len(self._words) - max_words)
        return " ".join(
            self._words[start : start + self._chance.randint(min_words, max_words)]
        )

    def _line(self, tags: str, max_words: int) -> str:
        tag = self._chance.choice(tags.split())
        return f"<{tag}>{self._chance.choice(_PHRASES) if self._happens(0.25) else self._text(max_words)}</{tag}> "

    def _name(self, kind: str) -> str:
        return self._chance.choice(_REGIONS[kind][1].split())

    def _region(
        self, kind: str, content: str, label: str = "", misleading: float = 0
    ) -> str:
        tag = self._chance.choice(_REGIONS[kind][0].split())
        class_name = self._name(kind)
        class_name += self._maybe(
            lambda: f" {self._name(self._chance.choice(_MISLEADING_KINDS))}", misleading
        )
        class_name += self._maybe(lambda: f"-{self._name('wrapper')}", 0.1)
        style = self._chance.choices(
            ["semantic", "named", "bare"], self._style_weights
        )[0]
        has_class = (
            style == "named"
            or style == "semantic"
            and (tag == "section" or " " in class_name or self._happens(0.3))
        )
        tag = (
            tag
            if style == "semantic"
            else self._chance.choice(["div", "div", "div", "section"])
        )
        return (
            f'<{tag} class="{class_name if has_class else ""}"{label}>{content}</{tag}>'
        )

    def _wrapped(self, content: str, misleading: float = 0) -> str:
        while self._happens(0.3):
            content = self._region("wrapper", content, misleading=misleading)
        return content

    def _links(self, max_words: int = 2) -> str:
        if self._happens(0.3):
            return self._several(lambda: self._line("a", max_words), 8, 2)
        return f"<ul>{self._several(lambda: '<li>' + self._line('a', max_words), 7, 2)}</ul>"

    def _menu(self) -> str:
        return self._region("menu", self._links(), _NOT_MAIN)

    def _header(self) -> str:
        extras = self._some(
            (lambda: self._line("p div", 14), 0.4),
            (self._menu, 0.4),
            (self._form, 0.15),
        )
        return self._region(
            "header", self._line("h1 div a span", 4) + extras, _NOT_MAIN
        )

    def _footer(self) -> str:
        lines = self._several(lambda: self._line("p span div", 35), 2)
        return self._region("footer", self._maybe(self._links, 0.4) + lines, _NOT_MAIN)

    def _sidebar(self) -> str:
        def render_widget() -> str:
            max_lines, max_words = self._chance.choice([(2, 50), (2, 50), (5, 150)])
            lines = self._several(lambda: self._line("p", max_words), max_lines)
            body = self._links(9) if self._happens(0.55) else lines
            return self._wrapped(
                self._maybe(lambda: self._line("h2 h3 h4", 3), 0.7) + body
            )

        return self._region("sidebar", self._several(render_widget, 2), _NOT_MAIN)

    def _teasers(self) -> str:
        heading_tag = self._chance.choice(["h2", "h3", "h4"])

        def render_teaser() -> str:
            return self._region(
                "teaser",
                f"<{heading_tag}><a>{self._text(9)}</a></{heading_tag}>{self._line('p', 45)}",
            )

        title = self._maybe(lambda: self._line("h2 h3", 3), 0.7)
        return self._region(
            "teasers", title + self._several(render_teaser, 4, 2), _NOT_MAIN
        )

    def _notice(self) -> str:
        content = self._line("p span", 40) + self._maybe(
            lambda: self._line("button a", 2), 0.6
        )
        hidden_div = f"<div hidden{_NOT_MAIN}>{content}</div>"
        return (
            hidden_div
            if self._happens(0.1)
            else self._region("notice", content, _NOT_MAIN)
        )

    def _advert(self) -> str:
        return self._region(
            "advert",
            self._line("span span p a", self._chance.choice([12, 40])),
            _NOT_MAIN,
        )

    def _inline_inset(self) -> str:
        attribute = (
            "hidden"
            if self._happens(0.4)
            else f'class="{self._chance.choice(AD_NAMES)}"'
        )
        return f"<span {attribute}{_NOT_MAIN}>{self._text(15)}</span>"

    def _form(self) -> str:
        fields = self._several(
            lambda: self._line("label button span option legend", 4), 3
        )
        content = self._maybe(lambda: self._line("p h3", 25), 0.5) + fields
        return (
            f"<form{_NOT_MAIN}>{content}</form>"
            if self._happens(0.6)
            else self._region("form", content, _NOT_MAIN)
        )

    def _details(self) -> str:
        return self._region(
            "details",
            self._links() if self._happens(0.5) else self._line("span p", 6),
            _NOT_MAIN,
        )

    def _comments(self) -> str:
        author_prob = self._chance.choice([0, 1, 1])
        max_words = self._chance.choice([25, 90])
        author_tag, body_tag = map(
            self._chance.choice, (["b", "a", "div", "h4"], ["p", "p", "div", "span"])
        )

        def render_comment() -> str:
            return self._maybe(
                lambda: self._line(author_tag, 3), author_prob
            ) + self._wrapped(self._line(body_tag, max_words))

        if self._happens(0.2):
            tag = self._chance.choice(["ol", "ul"])
            items = self._several(lambda: f"<li>{render_comment()}", 6)
            return f'<{tag} class="{self._name("comments")}"{_NOT_MAIN}>{items}</{tag}>'
        title = self._maybe(lambda: self._line("h2 h3 h4", 3), 0.6)
        return self._region(
            "comments",
            title + self._several(lambda: self._region("comment", render_comment()), 6),
            _NOT_MAIN,
        )

    def _article(self) -> str:
        template = self._chance.choices(list(_PARAGRAPHS), list(_PARAGRAPHS.values()))[
            0
        ]
        max_words = self._chance.choice([8, 40, 90, 90, 200, 600])
        link_prob = self._chance.choice([0, 0, 0, 0, 0.25])

        def render_paragraph() -> str:
            suffix = self._maybe(
                lambda: f" <a>{self._text(4)}</a> {self._text(20)}", 0.15
            )
            suffix += self._maybe(
                lambda: f" {self._inline_inset()} {self._text(30)}", 0.03
            )
            text = self._text(self._chance.choice([3, max_words, max_words, max_words]))
            return template.format(
                f"<a>{text}</a>" if self._happens(link_prob) else text + suffix
            )

        def render_block() -> str:
            boilerplate = self._some(
                (self._advert, 0.05),
                (self._sidebar, 0.015),
                (self._form, 0.01),
                (self._notice, 0.01),
            )
            return (
                self._maybe(self._structured_text, 0.2)
                + render_paragraph()
                + boilerplate
            )

        def render_section() -> str:
            if self._happens(0.5):
                return self._region("wrapper", self._several(render_block, 4))
            tag = self._chance.choice(["section", "section", "div"])
            title = self._chance.choice(_SECTION_TITLES)
            heading = self._maybe(lambda: f"<h2>{self._text(3)}</h2>", 0.7)
            return (
                self._several(render_block, 2, 0)
                + f'<{tag} id="{title}">{heading}{self._several(render_paragraph, 4)}</{tag}>'
            )

        max_blocks = self._chance.choice([2, 8, 20])
        body = (
            self._several(render_section, 3)
            if self._happens(0.22)
            else self._several(render_block, max_blocks)
        )
        body += self._maybe(lambda: self._several(self._structured_text, 3), 0.15)
        footer = self._some((self._details, 0.15), (self._comments, 0.1))
        body = (
            self._region("article", body)
            if self._happens(0.15)
            else self._wrapped(body)
        )
        return (
            self._maybe(self._title, 0.9)
            + self._some((self._details, 0.15))
            + body
            + footer
        )

    def _title(self) -> str:
        heading_tag = self._chance.choices(["h1", "h2", "h3"], [15, 4, 1])[0]
        text = f"<a>{self._text(14)}</a>" if self._happens(0.1) else self._text(14)
        class_name = self._maybe(
            lambda: self._chance.choice(
                ["title", "headline", "entry-title", "post-title"]
            ),
            0.2,
        )
        title = f'<{heading_tag} class="{class_name}">{text}</{heading_tag}>'
        return self._region("title", title) if self._happens(0.25) else title

    def _table(self) -> str:
        n_cols = self._chance.randint(1, 4)
        max_words = self._chance.choice([2, 6])

        def render_row(cell_tag: str) -> str:
            return f"<tr>{self._several(lambda: f'<{cell_tag}>{self._text(max_words)}', n_cols, n_cols)}</tr>"

        head = self._maybe(lambda: render_row("th"), 0.6)
        body = self._several(lambda: render_row("td"), 3)
        rows = (
            f"<thead>{head}</thead><tbody>{body}</tbody>"
            if self._happens(0.5)
            else head + body
        )
        return f"<table>{self._maybe(lambda: f'<caption>{self._text(8)}</caption>', 0.2)}{rows}</table>"

    def _structured_text(self) -> str:
        if self._happens(0.12):
            return self._table()
        outer_tag, inner_tag, max_items, max_words = self._chance.choice(
            [
                ("h2", "span", 1, 8),
                ("h2", "span", 1, 8),
                ("h3", "span", 1, 8),
                ("h4", "span", 1, 8),
                ("ul", "li", 5, 20),
                ("ol", "li", 5, 20),
                ("dl", "dd", 3, 20),
                ("blockquote", "p", 2, 50),
                ("blockquote", "span", 1, 50),
                ("pre", "code", 1, 40),
                ("figure", "figcaption", 1, 15),
            ]
        )
        items = self._several(
            lambda: f"<{inner_tag}>{self._text(max_words)}</{inner_tag}>", max_items
        )
        return f"<{outer_tag}>{items}</{outer_tag}>"
