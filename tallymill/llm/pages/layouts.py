"""Synthetic labelled training pages, generated by placing words from the corpus in random HTML layouts.

Crawled pages only provide labels when they mark up their article explicitly. These layouts cover the remaining cases:
sections identified by a CSS class or not at all, comments below an article, inline adverts and misleading wrappers.
"""

from __future__ import annotations

from collections.abc import Sequence
from html import escape
from random import Random

from tallymill.llm.pages.blocks import ROLE_WORDS, Block, parse_blocks

# A private-use character that marks the article's blocks until they are labelled.
_MAIN_TEXT_MARKER = "\ue000"
_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}


class LayoutGenerator:
    """Generates labelled pages, each with its own random mix of semantic tags, class names and unmarked sections."""

    def __init__(self, words: Sequence[str], seed: int):
        self._random = Random(seed)
        self._words = [
            escape(word.replace(_MAIN_TEXT_MARKER, "?")) for word in words
        ] or [f"w{i}" for i in range(500)]
        self._marked = self._semantic = 1.0

    def page(self) -> tuple[list[Block], list[bool]]:
        """Generate a page and return its blocks and their labels (``True`` for main text)."""
        self._marked, self._semantic = self._pick(0, 0.5, 1, 1, 1), self._pick(
            0, 0.7, 1
        )
        above = self._some(0.5, self._header, self._menu, self._notice, self._advert)
        below = self._some(0.3, self._comments, self._sidebar, self._form, self._advert)
        below = self._some(0.1, self._further_reading) + below
        columns = (
            self._some(0.15, self._menu, self._sidebar, self._advert),
            self._some(0.97, self._article),
            below,
        )
        middle = "".join(columns)
        table = f"<table><tr><td>{'<td>'.join(columns)}</table>"
        middle = self._pick(
            middle,
            middle,
            table,
            *[self._part("content", middle, "main"), f"<div>{middle}</div>"] * 2,
        )
        body = (
            above
            + middle
            + self._some(0.25, self._sidebar, self._comments)
            + self._some(0.9, self._footer)
        )
        body += self._some(0.2, self._notice)
        if self._marked == 1 and self._random.random() < 0.06:
            body = self._pick(
                f"<form>{body}</form>", f'<div class="with-sidebar">{body}</div>'
            )
        blocks = parse_blocks(
            self._pick(
                *[body, f"<div>{body}</div>"] * 6, f"<table><tr><td>{body}</table>"
            )
        )
        labels = [_MAIN_TEXT_MARKER in block.text for block in blocks]
        return [
            block._replace(text=block.text.replace(_MAIN_TEXT_MARKER, ""))
            for block in blocks
        ], labels

    def _pick(self, *options):
        return self._random.choice(options)

    def _some(self, probability: float, *builders) -> str:
        return "".join(
            build()
            for build in self._random.sample(builders, len(builders))
            if self._random.random() < probability
        )

    def _several(self, min_count: int, max_count: int, build) -> str:
        return "".join(
            build() for _ in range(self._random.randint(min_count, max_count))
        )

    def _phrase(self, max_words: int) -> str:
        start = self._random.randrange(len(self._words))
        return " ".join(self._words[start : start + self._random.randint(1, max_words)])

    def _prose(self, max_words: int) -> str:
        return self._phrase(max_words) + self._pick(".", ".", ".", "")

    def _link(self, max_words: int = 3) -> str:
        return f"<a>{self._phrase(max_words)}</a> "

    def _part(
        self,
        role: str,
        inner_html: str,
        tag: str | None = None,
        always_marked: bool = False,
    ) -> str:
        if not always_marked and self._random.random() >= self._marked:
            return f"<div>{inner_html}</div>"
        tag = tag or _SEMANTIC_TAGS.get(role)
        class_name = self._pick(*ROLE_WORDS[role])
        if tag and self._random.random() < self._semantic:
            return (
                f'<{tag} class="{self._pick(class_name, "", "")}">{inner_html}</{tag}>'
            )
        tag = self._pick("div", "div", "div", "section")
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _links(self, max_words: int) -> str:
        items = self._several(2, 7, lambda: f"<li>{self._link(max_words)}</li>")
        inline_links = items.replace("<li>", "").replace("</li>", self._pick("", "| "))
        return self._pick(
            f"<ul>{items}</ul>",
            f"<ul>{items}</ul>",
            items.replace("li>", "div>"),
            inline_links,
        )

    def _loose(self, text: str) -> str:
        return self._pick(text, f"<p>{text}</p>")

    def _heading(self) -> str:
        level = self._pick(2, 3, 4)
        return f"<h{level}>{self._phrase(4)}</h{level}>"

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _header(self) -> str:
        plain_h1 = f"<h1>{self._phrase(6)}</h1>"
        site_name = self._pick(
            plain_h1,
            f"<h1>{self._link()}</h1>",
            f"<div>{self._link()}</div>",
            self._phrase(3),
        )
        extras = self._some(0.5, self._menu, lambda: f"<p>{self._prose(25)}</p>")
        return self._part(
            "header", site_name + extras, always_marked=site_name == plain_h1
        )

    def _footer(self) -> str:
        copyright_notice = self._loose(self._pick("© ", "© ", "") + self._prose(25))
        intro = self._some(
            0.4, lambda: self._links(2), lambda: f"<p>{self._prose(40)}</p>"
        )
        return self._part("footer", intro + copyright_notice)

    def _notice(self, in_article: bool = False) -> str:
        button = self._pick(
            "", f" <button>{self._phrase(2)}</button>", " " + self._link()
        )
        return self._part(
            "notice", self._loose(self._prose(50)) + button, always_marked=in_article
        )

    def _advert(self, in_article: bool = False) -> str:
        ad_content = self._pick(self._prose(40), self._link(12))
        inline_ad = f'<div><span class="{self._pick(*ROLE_WORDS["advert"])}">{ad_content}</span></div>'
        return self._pick(
            inline_ad,
            *[self._part("advert", self._loose(ad_content), always_marked=in_article)]
            * 5,
        )

    def _form(self, in_article: bool = False) -> str:
        fields = f"<label>{self._phrase(3)}</label> <input> <button>{self._phrase(2)}</button>"
        intro = self._some(0.5, self._heading, lambda: f"<p>{self._prose(30)}</p>")
        return self._part("form", intro + self._loose(fields), always_marked=in_article)

    def _teasers(self) -> str:
        tag = self._pick("div", "li", "article")
        return self._several(
            1,
            4,
            lambda: f"<{tag}><h3>{self._link(14)}</h3><p>{self._prose(80)}</p></{tag}>",
        )

    def _further_reading(self) -> str:
        return f"<section>{self._some(0.7, self._heading)}{self._teasers()}</section>"

    def _sidebar(self, in_article: bool = False) -> str:
        inner_html = self._pick(
            self._links(8), self._links(8), self._teasers(), f"<p>{self._prose(70)}</p>"
        )
        return self._part(
            "sidebar",
            self._some(0.7, self._heading) + inner_html,
            always_marked=in_article,
        )

    def _comments(self, in_article: bool = False) -> str:
        is_marked = in_article or self._random.random() < self._marked
        tag = self._pick("div", "li", "article" if is_marked else "div")
        item_class = self._pick("", "comment") * is_marked
        body_class = self._pick("", "", "comment-content", "content") * is_marked
        has_author = self._pick(True, not is_marked)
        has_reply = self._pick(True, False)

        def build_comment() -> str:
            text = self._several(1, 2, lambda: f"<p>{self._prose(80)}</p>")
            text = f'<div class="{body_class}">{text}</div>' if body_class else text
            author = f"<div>{self._pick(self._link(), self._phrase(4))}</div>"
            reply = self._link(1)
            return f'<{tag} class="{item_class}">{author * has_author}{text}{reply * has_reply}</{tag}>'

        inner_html = self._some(0.6, self._heading) + self._several(1, 6, build_comment)
        unmarked = self._pick(
            f"<div>{inner_html}</div>",
            f"<div>{inner_html}</div>",
            f"<section>{inner_html}</section>",
        )
        return (
            self._part("comments", inner_html, always_marked=True)
            if is_marked
            else unmarked
        )

    def _tools(self, in_article: bool = True) -> str:
        return self._part(
            "tools",
            self._pick(self._links(1), self._phrase(6)),
            always_marked=in_article,
        )

    def _article(self) -> str:
        tag = self._pick("p", "p", "p", "div")
        max_words = self._pick(12, 60, 100, 100)
        wrapper = self._pick(*["{}"] * 6, "<div>{}</div>")

        def build_paragraph() -> str:
            prefix = self._pick(
                *[""] * 9,
                "© ",
                self._link(5) + self._phrase(9),
                f"{self._phrase(9)} {self._link(5)}",
            )
            return wrapper.format(
                f"<{tag}>{_MAIN_TEXT_MARKER}{prefix}{self._prose(self._pick(3, *[max_words] * 3))}</{tag}>"
            )

        def build_rich_content() -> str:
            marked_text = _MAIN_TEXT_MARKER + self._prose(10)
            return self._pick(
                f"<h2>{marked_text}</h2>",
                f"<h3>{marked_text}</h3>",
                f"<h4>{marked_text}</h4>",
                f"<pre>{marked_text}</pre>",
                f"<figure><figcaption>{marked_text}</figcaption></figure>",
                f"<blockquote>{self._pick(marked_text, build_paragraph())}</blockquote>",
                f"<section><h2>{marked_text}</h2>{self._several(1, 4, build_paragraph)}</section>",
                "<ul>"
                + self._several(
                    2, 6, lambda: f"<li>{_MAIN_TEXT_MARKER}{self._prose(15)}"
                )
                + "</ul>",
                "<table>"
                + self._several(
                    1,
                    3,
                    lambda: f"<tr><td>{_MAIN_TEXT_MARKER}{self._phrase(3)}<td>{marked_text}",
                )
                + "</table>",
            )

        def build_boilerplate() -> str:
            return self._pick(
                self._advert,
                self._advert,
                self._sidebar,
                self._form,
                self._notice,
                self._tools,
            )(True)

        builders = (
            [build_paragraph] * 10
            + [build_rich_content] * self._pick(0, 3)
            + [build_boilerplate] * self._pick(0, 2)
        )
        text = build_paragraph() + self._several(
            0, self._pick(2, 8, 20), lambda: self._pick(*builders)()
        )
        text = self._pick(text, text, self._part("content", text))
        level = self._pick(1, 1, 1, 1, 2)
        headline = (
            f"<h{level}>{_MAIN_TEXT_MARKER}{self._prose(10)}</h{level}>"
            + self._some(0.2, self._tools)
        )
        title = self._pick(
            headline,
            headline,
            headline,
            headline,
            "",
            self._part("header", headline) if self._marked == 1 else headline,
        )
        footer_builders = [
            lambda: self._comments(True),
            self._tools,
            lambda: f"<footer>{self._prose(20)}</footer>",
        ]
        footer_builders += [
            lambda: f"<div>{self._link(9)}</div>",
            lambda: f"<div>© {self._prose(20)}</div>" * (tag == "p"),
        ]
        footer = self._some(0.12, *footer_builders)
        article_html = title + text + footer
        misleading_class = self._pick(
            "comments-open", "no-sidebar", "with-ads", "tag-social"
        )
        standard_layout = self._part(
            "content", article_html, self._pick("article", "article", "main")
        )
        extra_sections = self._several(
            1, 3, lambda: f"<section>{self._several(1, 4, build_paragraph)}</section>"
        )
        sections = f"<section>{title}{text}</section>{extra_sections}"
        sectioned_layout = self._part(
            "content", sections, self._pick("article", "main"), always_marked=True
        )
        misleading_layout = (
            f'<article class="post {misleading_class}">{article_html}</article>'
        )
        # Without a wrapper element, the article's header would be indistinguishable from the site header.
        unwrapped_layout = article_html if title == headline else standard_layout
        return self._pick(
            *[standard_layout] * 11,
            sectioned_layout,
            unwrapped_layout,
            misleading_layout if title else standard_layout,
        )
