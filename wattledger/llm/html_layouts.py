"""Generate synthetic labelled training pages from placeholder text and common site layouts.

Crawls are unlabelled, and training only on pages with article markup does not generalise to pages
without it. Generated pages use semantic tags, descriptive class names or neither, and some have no
article at all. The classifier uses no lexical features, so placeholder text is sufficient.
"""

from __future__ import annotations

import random

from wattledger.llm.html_tree import HINT_KEYWORDS, NEUTRAL_WORDS

# Semantic HTML tags for the roles that have them.
_SEMANTIC_TAGS = {
    "content": ("article", "article", "main"),
    "menu": ("nav",),
    "header": ("header",),
    "footer": ("footer",),
    "sidebar": ("aside",),
    "form": ("form",),
}
# Class names for layout-only wrappers, some deliberately misleading.
_WRAPPER_NAMES = (
    "",
    "",
    "page",
    "container",
    "row",
    "content",
    "main",
    "sidebar-layout",
)
_MISLEADING_NAMES = ("comments-open", "ad-supported", "author-admin", "sidebar-right")
# Class names for the article title's container, as distinct from the page header.
_TITLE_BOX_NAMES = ("entry-header", "post-header", "article-header", "story__header")
_FILLER_WORDS = "lorem ipsum dolor sit amet elit sed do eiusmod tempor ut labore et magna aliqua".split()


def labelled_page(seed: int) -> tuple[str, str]:
    """Return the HTML and main text of the synthetic page generated from `seed`."""
    page = _SyntheticPage(seed)
    return page.html(), "\n".join(page.main_blocks)


class _SyntheticPage:
    def __init__(self, seed: int) -> None:
        self.main_blocks: list[str] = []
        self._random = random.Random(seed)
        self._wordiness = self._random.choice([1, 1, 1, 1, 15])
        self._semantic_share, self._named_share = self._random.choice(
            [(1, 1), (1, 1), (0, 1), (0, 1), (0.5, 0.7), (1, 0), (0, 0)]
        )

    def html(self) -> str:
        if self._chance(0.04):
            return self._some(self._title, share=0.4) + self._body()
        if self._semantic_share == 1 and self._chance(0.3):
            top = self._some(
                self._menu, self._advert if self._named_share else self._header
            )
            return (
                top
                + self._part("content", self._title() + self._body())
                + self._footer()
            )
        # Omit the article only on pages with class names; otherwise boilerplate prose would look like one.
        omit_article = self._named_share == 1 and self._chance(0.15)
        share = self._random.choice(
            [0.2, 0.7] if omit_article else [0.2, 0.7, 0.7, 0.7]
        )
        top = self._some(
            self._notice, self._header, self._menu, self._advert, share=share
        )
        article = "" if omit_article else self._article()
        after_article = self._some(
            self._advert, self._related, self._comments, self._form, share=share / 2
        )
        columns = [self._wrap(article + after_article)]
        for _ in range(self._random.choice([0, 1, 1, 2]) * self._chance(share)):
            columns.insert(self._random.choice([0, len(columns)]), self._sidebar())
        if self._chance(0.1):
            columns = [
                "<table><tr>",
                *(f"<td>{cell}</td>" for cell in columns),
                "</tr></table>",
            ]
        bottom = self._some(self._advert, self._notice, share=0.2) + self._some(
            self._footer
        )
        page = self._wrap(top + self._wrap("".join(columns)) + bottom)
        return f"<form>{page}</form>" if self._chance(0.03) else page

    def _article(self) -> str:
        title = self._title() if self._chance(0.85) else ""
        body = (
            ""
            if title and self._named_share == 1 and self._chance(0.05)
            else self._body()
        )
        if body and self._chance(0.2):
            body += self._repeat(self._section, 1, 5)
        if self._chance(0.25):
            body = self._part("content", body, plain=True)
        elif self._chance(0.05):
            body = f'<div class="entry {self._random.choice(_MISLEADING_NAMES)}">{body}</div>'
        body += self._some(
            self._meta, self._related, self._form, self._comments, share=0.12
        )
        if self._chance(0.15):
            return title + self._part("content", body)
        if self._chance(0.15):
            return f"<div>{title}{body}</div>"
        return self._part("content", title + body)

    def _title(self) -> str:
        title = self._main(
            self._random.choice(["h1"] * 4 + ["h2"]), self._words(1, 12, stop=0.4)
        )
        if self._chance(0.2):
            return f"<header>{title}{self._some(self._meta)}</header>"
        if self._chance(0.2 * self._named_share):
            tag = "header" if self._chance(self._semantic_share) else "div"
            class_name = self._random.choice(_TITLE_BOX_NAMES)
            if self._chance(0.5):
                title = title.replace(
                    ">", f' class="{class_name.replace("header", "title")}">', 1
                )
            return (
                f'<{tag} class="{class_name}">{title}{self._some(self._meta)}</{tag}>'
            )
        return title + self._some(self._meta, share=0.15)

    def _body(self) -> str:
        style = self._random.choice(["p"] * 7 + ["div", "div", "br", "li"])
        is_rich = self._chance(0.5)
        blocks = []
        for _ in range(self._random.choice([1, 1, 2, 3, 4, 6, 8, 12, 20, 40])):
            blocks.append(self._paragraph(style))
            if is_rich and self._chance(0.3):
                blocks.append(self._rich_block())
            if self._chance(0.07):
                boilerplate_builders = [
                    self._advert,
                    self._advert,
                    self._related,
                    self._form,
                    self._notice,
                ]
                blocks.append(self._random.choice(boilerplate_builders)())
        if style == "li" or self._chance(0.2):
            tag = "ul" if style == "li" else self._random.choice(["section", "div"])
            group_size = self._random.choice([1, 2, 3, 5, 20])
            groups = (
                "".join(blocks[i : i + group_size])
                for i in range(0, len(blocks), group_size)
            )
            blocks = [f"<{tag}>{group}</{tag}>" for group in groups]
        return "".join(blocks)

    def _section(self) -> str:
        heading = self._main("h2", self._words(1, 4))
        return f"<section>{heading}{self._repeat(lambda: self._paragraph('p'), 1, 3)}</section>"

    def _paragraph(self, style: str) -> str:
        max_words = self._random.choice([4, 15, 60, 60, 150, 300])
        text = self._words(1, max_words * self._wordiness, stop=0.9)
        self.main_blocks.append(text)
        words = text.split()
        if len(words) > 6 and self._chance(0.25):
            link_end = self._random.randint(1, min(len(words) // 2, 12))
            text = f'<a href="/">{" ".join(words[:link_end])}</a> {" ".join(words[link_end:])}'
        elif style == "p" and self._chance(0.03):
            text = f'<a href="/">{text}</a>'
        return f"{text}<br>" if style == "br" else f"<{style}>{text}</{style}>"

    def _rich_block(self) -> str:
        def build_items(tag: str, max_words: int) -> str:
            return self._repeat(
                lambda: self._main(tag, self._words(1, max_words, 0.3)), 2, 5
            )

        match self._random.choice(
            ["h2", "h2", "h3", "ul", "ul", "table", "blockquote", "pre"]
        ):
            case "ul":
                return f"<ul>{build_items('li', self._random.choice([4, 20, 60]))}</ul>"
            case "table":
                rows = self._repeat(lambda: f"<tr>{build_items('td', 5)}</tr>", 1, 4)
                return f"<table>{rows}</table>"
            case "blockquote":
                return f"<blockquote>{self._main('p', self._words(3, 60, 0.9))}</blockquote>"
            case tag:
                return self._main(
                    tag, self._words(1, 50 if tag == "pre" else 9, stop=0.3)
                )

    def _header(self) -> str:
        tag = self._random.choice(["div", "div", "p", "h1", "h1", "h2"])
        site_name = self._link(3) if self._chance(0.6) else self._words(1, 3)
        extras = self._some(self._short_prose, self._menu, self._form, share=0.4)
        return self._part("header", f"<{tag}>{site_name}</{tag}>{extras}")

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _notice(self) -> str:
        return self._part(
            "notice", self._short_prose(45) + self._some(lambda: self._link(2))
        )

    def _advert(self) -> str:
        return self._part(
            "advert", self._link(12) if self._chance(0.3) else self._short_prose(30)
        )

    def _form(self) -> str:
        fields = f"<label>{self._words(1, 3)}</label><input><button>{self._words(1, 2)}</button>"
        form = f"<form>{self._some(self._heading, self._short_prose, share=0.5)}{fields}</form>"
        return self._part("form", form, plain=True) if self._chance(0.4) else form

    def _meta(self) -> str:
        byline = f"{self._words(1, 5)} {self._link(2)}"
        return self._part("meta", byline if self._chance(0.5) else self._links(1))

    def _related(self) -> str:
        def build_teaser() -> str:
            return f"<{tag}><h3>{self._link(9)}</h3>{self._short_prose(35)}</{tag}>"

        tag = "article" if self._chance(self._semantic_share / 2) else "div"
        entries = (
            self._links(10) if self._chance(0.7) else self._repeat(build_teaser, 2, 5)
        )
        return self._part("sidebar", self._some(self._heading) + entries)

    def _sidebar(self) -> str:
        def build_widget() -> str:
            body = self._links(6) if self._chance(0.55) else self._short_prose(90)
            return self._wrap(self._some(self._heading) + body)

        widgets = self._repeat(build_widget, 1, 3)
        return self._part("sidebar", widgets + self._some(self._advert, share=0.3))

    def _comments(self) -> str:
        def build_comment_body() -> str:
            return f"<p>{self._words(2, max_words, stop=0.8)}</p>"

        def build_comment() -> str:
            author = self._link(2) if has_links else f"<b>{self._words(1, 3)}</b>"
            body = (
                self._part("content", build_comment_body(), plain=True)
                if has_wrapper
                else build_comment_body()
            )
            byline = self._part("meta", author) if has_authors else ""
            return f"<{tag}{class_attr}>{byline}{body}{self._link(1) if has_links else ''}</{tag}>"

        has_authors, has_links, has_wrapper = (
            self._chance(share) for share in (0.8, 0.5, 0.3)
        )
        tag = self._random.choice(["div", "div", "li", "article"])
        class_attr = ' class="comment"' if self._chance(0.7 * self._named_share) else ""
        max_words = self._random.choice([20, 60, 200])
        entries = self._repeat(
            build_comment_body if self._chance(0.2) else build_comment, 1, 7
        )
        return self._part("comment", self._some(self._heading) + entries)

    def _footer(self) -> str:
        links = self._links(2) if self._chance(0.5) else ""
        return self._part("footer", links + self._short_prose())

    def _part(self, role: str, inner_html: str, plain: bool = False) -> str:
        """Wrap `inner_html` in a semantic tag, named element or bare div, per the page's markup style."""
        if role in _SEMANTIC_TAGS and not plain and self._chance(self._semantic_share):
            tag = self._random.choice(_SEMANTIC_TAGS[role])
            return f"<{tag}>{inner_html}</{tag}>"
        if not self._chance(self._named_share):
            return f"<div>{inner_html}</div>"
        class_name = self._random.choice(HINT_KEYWORDS[role].split())
        if self._chance(0.4):
            suffixes = self._random.choice(
                [["content"], NEUTRAL_WORDS, _FILLER_WORDS, _FILLER_WORDS]
            )
            class_name += f"-{self._random.choice(suffixes)}"
        tag = "section" if self._chance(0.3 * self._semantic_share) else "div"
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _wrap(self, inner_html: str) -> str:
        while self._chance(0.4):
            class_name = (
                self._random.choice(_WRAPPER_NAMES) if self._named_share else ""
            )
            inner_html = f'<div class="{class_name}">{inner_html}</div>'
        return inner_html

    def _main(self, tag: str, text: str) -> str:
        self.main_blocks.append(text)
        return f"<{tag}>{text}</{tag}>"

    def _heading(self) -> str:
        tag = self._random.choice(["h1", "h2", "h2", *["h3"] * 9])
        return f"<{tag}>{self._words(1, 4)}</{tag}>"

    def _short_prose(self, max_words: int = 25) -> str:
        text = self._words(2, max_words, stop=0.8)
        return f"<p>{text}</p>" if self._chance(0.6) else f"{text} "

    def _links(self, max_words: int) -> str:
        if self._chance(0.3):
            return self._repeat(lambda: f"{self._link(max_words)} | ", 2, 8)
        return f"<ul>{self._repeat(lambda: f'<li>{self._link(max_words)}</li>', 2, 7)}</ul>"

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _words(self, min_words: int, max_words: int, stop: float = 0.0) -> str:
        """Generate placeholder text with a random hex prefix to make duplicate blocks unlikely."""
        words = self._random.choices(
            _FILLER_WORDS, k=self._random.randint(min_words, max_words) - 1
        )
        return " ".join(
            [f"{self._random.getrandbits(16):x}", *words]
        ) + "." * self._chance(stop)

    def _some(self, *builders, share: float = 0.7) -> str:
        return "".join(builder() for builder in builders if self._chance(share))

    def _repeat(self, builder, min_count: int, max_count: int) -> str:
        return "".join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )

    def _chance(self, share: float) -> bool:
        return self._random.random() < share
