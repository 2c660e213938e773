"""Generate synthetic labelled pages by placing text from an unlabelled crawl in random layouts.

Articles and boilerplate are sampled from the same texts, so a model must learn from page structure
rather than topic. Layouts use semantic tags, descriptive class names, or plain ``div`` elements
that can only be classified from their context.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from html import escape
from random import Random

from maltlake.llm.html_blocks import HINTS, Block, split_blocks

# A private-use character that marks article text so it can be labelled after HTML parsing.
_ARTICLE_MARKER = "\ue000"
_SEMANTIC_TAGS = {
    "content": ("article", "article", "main"),
    "menu": ("nav",),
    "header": ("header",),
    "footer": ("footer",),
    "sidebar": ("aside",),
    "form": ("form",),
}
# Some sites wrap the whole page in a form, or name a wrapper after the boilerplate it contains.
_MISLEADING_WRAPPERS = (
    "form",
    "div class=has-sidebar",
    "div class=with-nav",
    "div class=no-ads",
)
# Unlike the site header, an article's header contains the article title.
_TITLE_WRAPPERS = (
    "header",
    "header",
    "header class=entry-header",
    "div class=post-header",
    "div",
)


def generate_page(texts: Sequence[str], rng: Random) -> tuple[list[Block], list[bool]]:
    """Generate a page and return its blocks and their labels (``True`` for article content)."""
    blocks = split_blocks(_Layout(texts, rng).page())
    labels = [_ARTICLE_MARKER in block.text for block in blocks]
    for block in blocks:
        block.text = block.text.replace(_ARTICLE_MARKER, "")
    return blocks, labels


class _Layout:
    """Random HTML page generator that simulates one site's markup conventions."""

    def __init__(self, texts: Sequence[str], rng: Random) -> None:
        self._texts, self._random = texts, rng
        self._semantic_share = rng.choice([0, 0, 0.5, 1, 1])
        self._named_share = rng.choice([0, 0, 0.7, 1, 1, 1])
        self._uses_table = not self._semantic_share and self._chance(0.3)

    def page(self) -> str:
        top = self._some(
            self._notice, self._header, self._menu, self._menu, self._advert
        )
        after_article = self._some(
            self._comments, self._sidebar, self._form, self._advert
        )
        middle = self._some(self._sidebar, share=0.2) + self._article() + after_article
        if self._uses_table:
            return f"<table><tr>{top}<tr>{middle}<tr>{self._some(self._footer, share=0.9)}</table>"
        while self._chance(0.4):
            middle = self._wrap(middle, "main", "div id=content", "div")
        if self._chance(0.08):
            middle = self._wrap(middle, *_MISLEADING_WRAPPERS)
        bottom = self._some(self._footer, share=0.9) + self._some(
            self._notice, share=0.1
        )
        page = self._wrap(top + middle + bottom, "", "", "div", "div class=page")
        return self._wrap(page, *_MISLEADING_WRAPPERS) if self._chance(0.08) else page

    def _article(self) -> str:
        title = self._wrap(self._main(10), "h1", "h1", "h1 class=entry-title", "h2")
        if self._chance(0.35):
            title = self._wrap(title, *_TITLE_WRAPPERS)
        parts = [title if self._chance(0.65) else ""]
        other_templates = (
            "<div>{}</div>",
            "{}<br>",
            "<div><p>{}</p></div>",
            "<section><p>{}</p></section>",
        )
        default_template = (
            self._pick("<p>{}</p>", "{}<br>") if self._uses_table else "<p>{}</p>"
        )
        template = self._pick(*[default_template] * 5, *other_templates)
        special_probability = self._pick(0, 0.1, 0.4)
        for _ in range(min(int(self._random.lognormvariate(1.7, 1.0)) + 1, 50)):
            is_special = self._chance(special_probability)
            parts.append(
                self._special_part() if is_special else template.format(self._prose())
            )
        if self._chance(0.1):
            items = "".join(
                f"<li>{self._prose()}</li>" for _ in range(self._random.randint(2, 20))
            )
            parts.insert(
                self._random.randint(2, len(parts)), self._wrap(items, "ul", "ol")
            )
        if self._chance(0.12):
            links = self._wrap(self._links(self._pick(2, 8)), "div")
            parts.insert(self._random.randint(1, len(parts)), links)
        if self._chance(0.25):
            parts[1:] = [
                self._wrap("".join(parts[1:]), "section", "div", "div class=text")
            ]
        if self._named_share == 1 and not self._uses_table:
            boilerplate_builders = (
                self._advert,
                self._advert,
                self._sidebar,
                self._form,
                self._notice,
            )
            parts.insert(
                self._random.randint(0, len(parts)),
                self._some(*boilerplate_builders, share=0.12),
            )
            parts.append(
                self._some(self._form, self._footer, self._comments, share=0.2)
            )
        return self._region("content", "".join(parts))

    def _special_part(self) -> str:
        outer, inner, max_words = self._pick(
            ("{}", "<h2>{}</h2>", 8),
            ("{}", "<h3>{}</h3>", 8),
            ("{}", "<h4>{}</h4>", 8),
            ("{}", "<pre>{}</pre>", 60),
            ("{}", "<blockquote>{}</blockquote>", 60),
            ("<blockquote>{}</blockquote>", "<p>{}</p>", 60),
            ("<section>{}</section>", "<p>{}</p>", 200),
            ("<figure>{}</figure>", "<figcaption>{}</figcaption>", 20),
            ("<ul>{}</ul>", "<li>{}</li>", 40),
            ("<ol>{}</ol>", "<li>{}</li>", 40),
            ("<dl>{}</dl>", "<dd>{}</dd>", 40),
            ("<table><tr>{}</tr></table>", "<td>{}</td>", 30),
            ("<table><tr>{}</tr></table>", "<th>{}</th>", 3),
        )
        n_items = 1 if outer == "{}" else self._random.randint(1, 4)
        return outer.format(
            "".join(inner.format(self._main(max_words)) for _ in range(n_items))
        )

    def _prose(self) -> str:
        text = _ARTICLE_MARKER + self._text()
        return (
            f'{text} <a href="#">{self._words(4)}</a>.' if self._chance(0.1) else text
        )

    def _header(self) -> str:
        site_name = self._wrap(self._words(3), "h1", "a", "div", "")
        return self._region(
            "header", site_name + self._some(self._remark, self._menu, self._form)
        )

    def _menu(self) -> str:
        return self._region("menu", self._links(2))

    def _sidebar(self) -> str:
        tag = self._pick("article", "div")
        heading_tag = self._pick("h2", "h3")
        teasers = "".join(
            self._wrap(
                self._wrap(f"<a>{self._words(8)}</a>", heading_tag) + self._remark(),
                tag,
            )
            for _ in range(self._random.randint(1, 3))
        )
        quote = self._wrap(self._text(), "p", "p", "blockquote", "")
        body = self._pick(self._links(self._pick(3, 8)), quote, teasers)
        return self._region(
            "sidebar", self._heading() + body + self._some(self._remark)
        )

    def _comments(self) -> str:
        tag = self._pick("div", "div", "li", "article", "blockquote")
        byline = self._pick("", "<b>{}</b>", '<a href="#">{}</a>', "<h4>{}</h4>")
        class_attr = ' class="comment"' if self._chance(self._named_share / 2) else ""
        body_tag = self._pick("p", "p", "p", "blockquote", "div")
        comments = "".join(
            self._wrap(
                byline.format(self._words(2)) + self._wrap(self._text(), body_tag),
                tag + class_attr,
            )
            for _ in range(self._random.randint(1, 6))
        )
        return self._region("comments", self._heading() + comments)

    def _advert(self) -> str:
        return self._region("advert", self._wrap(self._words(30), "", "", "p", "a"))

    def _notice(self) -> str:
        body = self._pick(self._remark(), self._words(30)) + self._some(self._button)
        if self._chance(0.3):
            return self._wrap(body, "div hidden", "dialog")
        return self._region("notice", body)

    def _form(self) -> str:
        field = self._pick("<label>{}</label><input>", "<select><option>{}</select>")
        body = (
            self._some(self._remark)
            + field.format(self._words(4))
            + self._some(self._button)
        )
        return self._region("form", body)

    def _footer(self) -> str:
        line = self._wrap(
            self._pick("", "&copy; ") + self._words(30), "", "", "p", "address"
        )
        return self._region(
            "footer", self._some(lambda: self._links(2), self._remark) + line
        )

    def _heading(self) -> str:
        return self._wrap(self._words(3), "h2", "h3", "h4") if self._chance(0.7) else ""

    def _button(self) -> str:
        return f"<button>{self._words(2)}</button>"

    def _remark(self) -> str:
        return f"<p>{self._words(40)}</p>"

    def _links(self, max_words: int) -> str:
        links = [
            f'<a href="#">{self._words(max_words)}</a>'
            for _ in range(self._random.randint(2, 7))
        ]
        if self._chance(0.35):
            return self._pick(" ", " | ", "<br>").join(links)
        return "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"

    def _region(self, kind: str, inner_html: str) -> str:
        is_semantic = kind in _SEMANTIC_TAGS and self._chance(self._semantic_share)
        tags = _SEMANTIC_TAGS[kind] if is_semantic else ("div", "div", "div", "section")
        tag = "td" if self._uses_table else self._pick(*tags)
        has_class = self._chance(0.2 if is_semantic else self._named_share)
        class_attr = f' class="{self._pick(*HINTS[kind])}"' if has_class else ""
        while self._chance(0.2):
            inner_html = self._wrap(inner_html, "div", "div", "div class=body")
        return self._wrap(inner_html, tag + class_attr)

    def _wrap(self, inner_html: str, *start_tags: str) -> str:
        """Wrap HTML in a tag chosen at random. An empty tag leaves it unwrapped."""
        start_tag = self._pick(*start_tags)
        return (
            f"<{start_tag}>{inner_html}</{start_tag.split()[0]}>"
            if start_tag
            else inner_html
        )

    def _some(self, *builders: Callable[[], str], share: float = 0.4) -> str:
        fragments = [builder() for builder in builders if self._chance(share)]
        self._random.shuffle(fragments)
        return "".join(fragments)

    def _main(self, max_words: int) -> str:
        return _ARTICLE_MARKER + self._words(max_words)

    def _words(self, max_words: int) -> str:
        n_words = self._random.randint(1, max_words)
        return " ".join(self._text().split(maxsplit=n_words)[:n_words])

    def _text(self) -> str:
        return escape(self._random.choice(self._texts).replace(_ARTICLE_MARKER, "?"))

    def _pick(self, *options):
        return self._random.choice(options)

    def _chance(self, share: float) -> bool:
        return self._random.random() < share
