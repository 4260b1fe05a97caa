"""Generate labelled training pages by inserting real text into random page layouts.

Because the layout is generated, the main content is known. A page marks its sections with semantic tags, class
names or neither, so a model learns to use these hints without depending on them. Some names are out of vocabulary,
and some article elements carry boilerplate keywords, so the model cannot overfit to any single keyword.
"""

import random
from html import escape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.dom import LABEL_ATTRIBUTE, WORD_FLAGS, NodeFlag, DomTrees
from forecourt.llm.frames import sanitize_text, make_text_udf

_FILLER_WORDS = (
    "Some plain words stand in, where a page has too few of its own.".split()
)
_UNLISTED = "unlisted"  # the model treats all out-of-vocabulary words the same
_MAIN = f' {LABEL_ATTRIBUTE}="1"'
_NOT_MAIN = f' {LABEL_ATTRIBUTE}="0"'


class _Layout:
    """Builder for one random HTML page filled with the given words."""

    def __init__(self, words: list[str], seed: int):
        self.words = words if len(words) >= len(_FILLER_WORDS) else _FILLER_WORDS
        self.random = random.Random(seed)
        self.uses_tags, self.uses_names = self.random.choices(
            [(1, 1), (1, 0), (0, 1), (0, 0)], [4, 1, 3, 2]
        )[0]
        self.in_article, self.is_styled = False, self.chance(0.3)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def several(self, builder, min_count: int, max_count: int) -> str:
        return "".join(
            builder() for _ in range(self.random.randint(min_count, max_count))
        )

    def some(self, *builders, probability: float = 0.5) -> str:
        return "".join(
            builder()
            for builder in self.random.sample(builders, len(builders))
            if self.chance(probability)
        )

    def text(self, min_words: int, max_words: int) -> str:
        start = self.random.randrange(len(self.words))
        n_words = round(min_words * (max_words / min_words) ** self.random.random())
        return escape(
            " ".join(
                self.words[(start + n) % len(self.words)][:40] for n in range(n_words)
            )
        )

    def word(self, *flags: NodeFlag) -> str:
        return self.random.choice(WORD_FLAGS[self.random.choice(flags)].split())

    def misleading(self) -> str:
        """Return a class or id name that incidentally contains a boilerplate keyword."""
        return f"{_UNLISTED}-{self.word(NodeFlag.CHROME_WORD, NodeFlag.CHROME_WORD, NodeFlag.COMMENT_WORD, NodeFlag.HEADER_WORD)}"

    def anchor(self) -> str:
        """Return an optional id attribute that mimics a heading slug and so may contain any word."""
        return (
            self.random.choice(
                ["", "", f' id="{_UNLISTED}"', f' id="{self.misleading()}"']
            )
            * self.in_article
        )

    def box(
        self,
        inner: str,
        flag: NodeFlag | None = None,
        tag: str | None = None,
        label: str = "",
    ) -> str:
        """Wrap `inner` in an element that signals its role using this page's tag and naming conventions."""
        tag_name = (
            tag
            if tag and self.uses_tags and self.chance(0.9)
            else self.random.choice(["div"] * 4 + ["section"])
        )
        is_named = flag and self.uses_names and (tag_name != tag or self.chance(0.4))
        words = (
            [self.word(flag) if self.in_article or self.chance(0.85) else _UNLISTED]
            if is_named
            else []
        )
        if words and self.chance(0.35):
            words.append(self.random.choice([self.word(NodeFlag.MAIN_WORD), _UNLISTED]))
        names = ["-".join(words), _UNLISTED * (self.is_styled and self.chance(0.7))]
        if flag == NodeFlag.MAIN_WORD and words and self.chance(0.25):
            names.append(self.misleading())
        attr = (
            "id"
            if not any(names[1:]) and not self.in_article and self.chance(0.25)
            else "class"
        )
        return f'<{tag_name} {attr}="{" ".join(names).strip()}"{label}>{inner}</{tag_name}>'

    def chrome(self, inner: str, tag: str | None = None) -> str:
        return self.box(inner, NodeFlag.CHROME_WORD, tag, _NOT_MAIN)

    def link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self.text(1, max_words)}</a> '

    def links(self, max_words: int = 3) -> str:
        if self.chance(0.3):
            return self.several(
                lambda: self.link(max_words) + self.random.choice(["", "| "]), 1, 8
            )
        return (
            "<ul>"
            + self.several(lambda: f"<li>{self.link(max_words)}</li>", 1, 8)
            + "</ul>"
        )

    def remark(self) -> str:
        inner = self.text(2, 60) + self.some(self.link, probability=0.3)
        return f"<p>{inner}</p>" if self.chance(0.5) else inner

    def heading(self) -> str:
        return f"<h3{self.anchor()}>{self.text(1, 8)}</h3>"

    def menu(self) -> str:
        return self.chrome(self.links(), "nav")

    def notice(self) -> str:
        return self.chrome(self.remark())

    def advert(self) -> str:
        """Return an advert that is identifiable only by its class name."""
        tag = self.random.choice(["p", "span"])
        return f'<{tag} class="{self.word(NodeFlag.CHROME_WORD)}"{_NOT_MAIN}>{self.text(2, 40)}</{tag}>'

    def stray_box(self) -> str:
        """Return a boilerplate block that differs from the surrounding paragraphs only in its structure."""
        inner = self.random.choice([self.text(2, 40), self.link(20)])
        attr = self.random.choice(["class", "class", "id"])
        return f'<div {attr}="{_UNLISTED}"{_NOT_MAIN}>{inner}</div>'

    def masthead(self) -> str:
        template = self.random.choice(
            ["<h1>{}</h1>", "<div>{}</div>", "<p>{}</p>", '<a href="/">{}</a>', "{}"]
        )
        return self.box(
            template.format(self.text(1, 6)) + self.some(self.menu, self.remark),
            NodeFlag.HEADER_WORD,
            "header",
        )

    def sidebar(self) -> str:
        return self.chrome(
            self.some(self.heading)
            + (self.some(lambda: self.links(10)) or self.remark()),
            "aside",
        )

    def form(self) -> str:
        return f"<form{_NOT_MAIN}>{self.some(self.heading, self.remark)}<label>{self.text(1, 4)}</label></form>"

    def comment(self) -> str:
        inner = self.some(lambda: self.box(self.text(1, 4)), self.link) + self.several(
            self.remark, 1, 2
        )
        return self.box(
            inner,
            self.random.choice([NodeFlag.COMMENT_WORD, None]),
            self.random.choice(["article", None]),
        )

    def comments(self) -> str:
        return self.box(
            self.some(self.heading) + self.several(self.comment, 1, 5),
            NodeFlag.COMMENT_WORD,
            None,
            _NOT_MAIN,
        )

    def footer(self) -> str:
        return self.chrome(
            self.remark() + self.some(self.links, probability=0.4), "footer"
        )

    def paragraph(self) -> str:
        inner = self.text(1, 30) if self.chance(0.3) else self.text(15, 200)
        return inner + self.some(
            lambda: f" {self.link(6)}{self.text(1, 30)}", probability=0.2
        )

    def inset(self) -> str:
        """Return an article element other than a plain paragraph, such as a heading, list or table."""
        build_cell = self.random.choice(
            [lambda: self.text(1, 25)] * 5 + [lambda: self.link(6) + self.text(1, 8)]
        )
        builders = [
            self.heading,
            self.heading,
            lambda: "<ul>"
            + self.several(lambda: f"<li>{build_cell()}</li>", 2, 5)
            + "</ul>",
            lambda: "<table>"
            + self.several(lambda: f"<tr><td>{self.text(1, 3)}<td>{build_cell()}", 1, 4)
            + "</table>",
            lambda: f"<blockquote>{self.remark()}</blockquote>",
            lambda: f"<figure><figcaption>{self.text(2, 15)}</figcaption></figure>",
            lambda: f"<p>{self.link(20)}</p>",
            lambda: f'<div class="{_UNLISTED}"><p>{self.paragraph()}</p></div>',
        ]
        return self.random.choice(builders)()

    def story(self, n_in_paragraphs: int = 10) -> str:
        """Return a headline and body. Plain paragraphs are chosen over other markup at odds of `n_in_paragraphs`:3."""
        self.in_article = True
        class_attr = f' class="{_UNLISTED}"' * self.is_styled
        other_templates = [
            f"<div{class_attr}>{{}}</div>",
            f"<div{class_attr}><p{class_attr}>{{}}</p></div>",
            "{}<br><br>",
        ]
        template = self.random.choice(
            [f"<p{class_attr}>{{}}</p>"] * n_in_paragraphs + other_templates
        )
        boilerplate = (
            [self.notice, self.sidebar, self.form, self.advert]
            if self.uses_names
            else [self.form, self.menu]
        )
        boilerplate += [] if template in other_templates else [self.stray_box] * 4

        def build_block() -> str:
            extras = self.some(self.inset, probability=0.2) + self.some(
                *boilerplate, probability=0.03
            )
            return template.format(self.paragraph()) + extras

        def build_section() -> str:
            return f"<section{self.anchor()}>{self.heading()}{self.several(build_block, 1, 3)}</section>"

        body = (
            self.several(build_block, 1, 2)
            if self.uses_names and self.chance(0.3)
            else self.several(build_block, 3, 10)
        )
        if self.chance(0.06):
            body += self.several(lambda: template.format(self.paragraph()), 20, 120)
        if self.chance(0.3):
            body = (
                self.random.choice([body, self.box(body)])
                + self.several(build_section, 1, 3)
                + self.several(build_block, 0, 2)
            )
        if self.chance(0.3):
            body = self.box(body, NodeFlag.MAIN_WORD)
        title = self.random.choice(["<h1>{}</h1>"] * 6 + ["<h2>{}</h2>", ""]).format(
            self.text(2, 14)
        )
        if self.chance(0.15):
            title = self.box(title, NodeFlag.HEADER_WORD, "header")
        closing = self.some(
            self.menu, self.footer, self.comments, probability=0.15 * self.uses_names
        )
        self.in_article = False
        return title + body + closing

    def article(self) -> str:
        if self.chance(
            0.06
        ):  # plain inline elements create no node, so these blocks are siblings of the boilerplate
            return f"<span{_MAIN}>{self.story()}</span>"
        return self.box(self.story(), NodeFlag.MAIN_WORD, "article", _MAIN)

    def grid(self) -> str:
        """Return a page with a legacy table-based layout."""
        header, footer = (
            self.some(lambda: f"<tr><td>{self.text(1, 15)}", probability=0.7)
            for _ in range(2)
        )
        sidebar = self.some(lambda: f"<td>{self.links(10)}", probability=0.3)
        return f"<table>{header}<tr><td>{self.links()}<td{_MAIN}>{self.story(n_in_paragraphs=2)}{sidebar}{footer}</table>"

    def fragment(self) -> str:
        """Return a page with only main content or only boilerplate."""
        template = self.random.choice(["<p>{}</p>", "<div>{}</div>", "{} "])
        text = f"<span{_MAIN}>{self.several(lambda: template.format(self.paragraph()), 1, 2)}</span>"
        return self.random.choice(
            [
                text,
                f"<body>{text}</body>",
                self.article(),
                self.menu() + self.some(self.form),
            ]
        )

    def page(self) -> str:
        if self.chance(0.1):
            return self.fragment()
        if self.chance(0.05):
            return self.grid()
        content = self.some(self.menu, self.sidebar, probability=0.15) + self.article()
        content += self.some(
            self.comments, self.sidebar, self.form, self.notice, probability=0.25
        )
        if self.chance(0.4):
            content = self.box(content, NodeFlag.MAIN_WORD, "main") + self.some(
                self.sidebar
            )
        header = self.some(self.masthead, self.menu, self.notice, probability=0.6)
        body = (
            header
            + content
            + self.some(self.footer, probability=0.85)
            + self.some(self.notice, probability=0.15)
        )
        wrappers = (
            ["{}"] * 14
            + ["<div>{}</div>"] * 4
            + ["<form>{}</form>", '<div class="has-sidebar">{}</div>']
        )
        wrapped = self.random.choice(
            [*wrappers, "<table><tr><td>{}</td></tr></table>"]
        ).format(body)
        return f"<body>{wrapped}</body>" if self.chance(0.9) else wrapped


def generate_synthetic_page(html: str, seed: int) -> str:
    """Generate a labelled page with a random layout, using text from the given page."""
    return _Layout(
        "".join(text for _, text, _, _ in DomTrees([html]).pieces).split(), seed
    ).page()


def generate_synthetic_pages(
    pages: DataFrame, *, key: str = "page_id", html: str = "html", n_pages: int = 1000
) -> DataFrame:
    """Generate exactly `n_pages` labelled pages as `html`, from up to `n_pages` source pages sampled by hash of `key`.

    Generated pages that are not assigned a source page use filler text.
    """
    sampled_keys = (
        pages.select(key).dropna().orderBy(F.xxhash64(key), key).limit(n_pages)
    )
    sampled_pages = pages.select(key, html).join(
        F.broadcast(sampled_keys), key, "left_semi"
    )
    seeded = sampled_pages.select(
        F.pmod(F.hash(key), F.lit(n_pages)).alias("seed"),
        sanitize_text(html).alias("html"),
    )
    placeholders = pages.sparkSession.range(n_pages).select("id", F.lit(""))
    html_by_seed = (
        seeded.union(placeholders).groupBy("seed").agg(F.max("html").alias("html"))
    )
    generate_udf = make_text_udf(
        lambda: lambda row: generate_synthetic_page(**row), "string"
    )
    return html_by_seed.select(generate_udf(F.struct("html", "seed")).alias("html"))
