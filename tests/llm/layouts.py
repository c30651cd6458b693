"""Random HTML pages built from common site components. All text is synthetic."""

import random
from typing import NamedTuple

from tests.llm.corpora import generate_text

# How a page identifies its sections: by semantic tags, by class names, or not at all.
MARKUP_STYLES = ("tags", "names", "opaque names", "bare", "table")
ARTICLE_STRUCTURES = (
    "flat",
    "headline apart",
    "sections",
    "wrapped paragraphs",
    "interrupted",
    "line breaks",
    "mixed blocks",
)

_TAGS = {
    "menu": "nav",
    "masthead": "header",
    "sidebar": "aside",
    "footer": "footer",
    "post": "article",
}


class Page(NamedTuple):
    html: str
    article: str


def generate_page(rng: random.Random, style: str, structure: str) -> Page:
    """Generate an article page with a menu, notice, sidebar, comments and footer. Return its HTML and article text."""

    def generate_sentence() -> str:
        return (
            ", ".join(
                generate_text(rng, rng.randint(4, 9)) for _ in range(rng.randint(1, 3))
            ).capitalize()
            + "."
        )

    def generate_paragraph(max_sentences: int = 5) -> str:
        return " ".join(
            generate_sentence() for _ in range(rng.randint(2, max_sentences))
        )

    def generate_links(count: int) -> str:
        return "".join(
            f'<li><a href="/{index}">{generate_text(rng, rng.randint(1, 6))}</a></li>'
            for index in range(count)
        )

    def render_section(name: str, content: str) -> str:
        if style == "tags" and name in _TAGS:
            return f"<{_TAGS[name]}>{content}</{_TAGS[name]}>"
        if style in ("bare", "table"):
            return f"<div>{content}</div>"
        css_class = f"c{sum(name.encode())}" if style == "opaque names" else name
        return f'<div class="{css_class}">{content}</div>'

    def render_paragraphs(texts: list[str]) -> str:
        return "".join(f"<p>{text}</p>" for text in texts)

    title, texts = generate_text(rng, 6), [
        generate_paragraph() for _ in range(rng.randint(2, 9))
    ]
    midpoint = len(texts) // 2
    subtitle = generate_text(rng, 3)
    if structure == "flat":
        body = render_paragraphs(texts)
    elif structure == "headline apart":
        body = render_section("entry", render_paragraphs(texts))
    elif structure == "sections":
        body = render_section(
            "chapter", render_paragraphs(texts[:midpoint])
        ) + render_section(
            "chapter", f"<h2>{subtitle}</h2>{render_paragraphs(texts[midpoint:])}"
        )
        texts.insert(midpoint, subtitle)
    elif structure == "wrapped paragraphs":
        body = "".join(
            render_section("row", render_section("cell", render_paragraphs([text])))
            for text in texts
        )
    elif structure == "interrupted":
        related_links = render_section("related", f"<ul>{generate_links(4)}</ul>")
        body = (
            render_section("top", render_paragraphs(texts[:midpoint]))
            + related_links
            + render_section("end", render_paragraphs(texts[midpoint:]))
        )
    elif structure == "line breaks":
        body = "<br><br>".join(texts)
    else:
        extra_texts = [generate_text(rng, 3) for _ in range(5)]
        body = render_paragraphs(
            texts
        ) + "<ul><li>{}<li>{}</ul><table><tr><td>{}<td>{}</table><pre>{}</pre>".format(
            *extra_texts
        )
        texts += extra_texts

    def generate_comment() -> str:
        author = rng.choice(
            ('<a href="/user">{}</a>', "<b>{}</b>", "<div>{} wrote:</div>")
        ).format(generate_text(rng, 2))
        return render_section(
            "comment", author + render_paragraphs([generate_paragraph(3)])
        )

    post = render_section("post", f"<h1>{title}</h1>{body}")
    comments = render_section(
        "comments",
        "<h3>Comments</h3>"
        + "".join(generate_comment() for _ in range(rng.choice((1, 3, 8, 30)))),
    )
    sidebar = render_section(
        "sidebar",
        f"<h3>More</h3>{render_paragraphs([generate_sentence()])}<ul>{generate_links(8)}</ul>",
    )
    header = render_section(
        "masthead", f'<a href="/">{generate_text(rng, 2)}</a>'
    ) + render_section("menu", f"<ul>{generate_links(6)}</ul>")
    cookie_notice = render_section(
        "cookie", f"{render_paragraphs([generate_sentence()])}<button>Agree</button>"
    )
    footer = render_section(
        "footer",
        f"{render_paragraphs([generate_sentence()])}<ul>{generate_links(3)}</ul>",
    )
    if style == "table":
        content_area = (
            f"<table><tr><td>{sidebar}</td><td>{post}{comments}</td></tr></table>"
        )
    else:
        content_area = rng.choice(
            (
                post + comments + sidebar,
                render_section(
                    "grid", render_section("column", post + comments) + sidebar
                ),
            )
        )
    return Page(
        f"<html><body>{header}{cookie_notice}{content_area}{footer}</body></html>",
        " ".join([title, *texts]),
    )
