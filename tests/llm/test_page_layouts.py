"""Test extraction of articles with varied structure across page layouts. All pages are synthetic."""

import random
from itertools import batched

import pytest

from fareloom.llm.html_blocks import parse_page
from fareloom.llm.main_text import extract_main_text
from tests.llm.support import generate_random_words, generate_random_text, build_wrapper

LAYOUTS = {
    "named boxes": "<div id=header><h1>Site</h1><p>{aside}</div><div id=content><h2>{title}</h2>{body}</div>"
    "<div id=side><p>{aside}</div><div class=talk>{replies}</div><div id=foot>{foot}</div>",
    "bare boxes": "<div>{links}</div><div><div><h1>{title}</h1>{body}</div><div><p>{aside}</div></div><div>{replies}",
    "table": "<table><tr><td>{links}<p>{aside}<td><h1>{title}</h1>{body}<tr><td>{foot}</table>",
    "has a sidebar": "<h1>{title}</h1><div class='page has-sidebar'><div>{body}</div><div class=sidebar><p>{aside}",
    "sidebar frame": "<div class=sidebar-right><article><h2>{title}</h2>{body}</article><div class=sidebar><p>{aside}",
    "form frame": "<form><div class=a>{links}</div><div class=b><h2>{title}</h2>{body}</div><div class=c>{foot}",
    "replies in the article": "<article><h1>{title}</h1><div class=k>{body}</div><div class=m><h3>Talk</h3>{replies}",
    "replies after the text": "<div class=b><h1>{title}</h1>{body}<div class=m><h3>Talk</h3>{replies}</div></div>",
    "further reading": "<div class=b><h1>{title}</h1>{body}<div class=r><h3>Read next</h3>{links}</div></div>",
    "no box": "{links}<h1>{title}</h1>{body}<hr><div class=q>{replies}</div><div class=c>{foot}</div>",
    "boxes for paragraphs": "<div class=b><div class=t>{title}</div>{boxes}</div><div class=s>{aside}</div>",
    "headline in a header": "<title>{title} - Site</title><div class=b><header><h1>{title}</h1></header>{body}</div>",
    "site name in a header": "<title>Site: {title}</title><header><h1>Site</h1></header><div><h2>{title}</h2>{body}",
    "lesser headline": "<div class=b><h2>{title}</h2><div class=k>{body}</div></div><div class=c>{foot}</div>",
    "teasers": "<article><h1>{title}</h1>{body}</article><article><h3>{foot}</h3><p>{aside}</article>",
    "replies under a heading": "<div class=b><h1>{title}</h1>{body}<h3>Talk</h3><div class=m>{links}{replies}",
    "sections": "<div class=a>{links}</div><div class=b><h1>{title}</h1>{sections}</div><div class=c>{foot}</div>",
}
# The HTML template for each block type, and the word count for each of its placeholders.
BLOCKS = [
    ("<p>{}</p>", [40]),
    ("<h2>{}</h2><p>{}</p>", [4, 30]),
    ("<blockquote>{}</blockquote>", [20]),
    ("<ul><li>{}<li>{}<li>{}</ul>", [6, 6, 6]),
]


def render_page(layout: str, seed: int) -> tuple[str, str]:
    """Fill the layout with random content and return the HTML and its expected article text."""
    rng = random.Random(seed)

    def generate_text(num_words: int) -> str:
        return " ".join(generate_random_words(rng, num_words))

    block_specs = [
        BLOCKS[0],
        *rng.choices(BLOCKS, [6, 1, 1, 1], k=rng.choice([0, 1, 2, 4, 7, 13])),
    ]
    block_contents = [
        (template, [generate_text(count) for count in word_counts])
        for template, word_counts in block_specs
    ]
    blocks = [template.format(*texts) for template, texts in block_contents]
    title = generate_text(6)
    lines = [text for _, texts in block_contents for text in texts]
    source = layout.format(
        title=title,
        body="".join(blocks),
        boxes="".join(f"<div class=p>{line}</div>" for line in lines),
        sections="".join(
            f"<section>{''.join(batch)}</section>" for batch in batched(blocks, 2)
        ),
        links=f"<ul><li><a href=/a>{generate_text(4)}</a><li><a href=/b>{generate_text(4)}</a></ul>",
        replies="".join(
            f"<div class=i><b>{generate_text(1)}</b><p>{generate_text(30)}</p></div>"
            for _ in range(seed % 6)
        ),
        aside=generate_text(20),
        foot=f"© {generate_text(6)}",
    )
    return source, "\n".join([title, *lines])


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_exact_article_text_for_each_layout(name):
    articles = dict(render_page(LAYOUTS[name], seed) for seed in range(30))
    wrapper = build_wrapper(*articles)
    assert {
        source: extract_main_text(parse_page(source), wrapper) for source in articles
    } == articles


def test_duplicate_page_text_is_not_treated_as_boilerplate():
    lines = [
        generate_random_text(1, 4),
        generate_random_text(2, 40),
        generate_random_text(3, 40),
        generate_random_text(4, 10),
    ]
    source = "<h1>{}</h1><p>{}<p>{}<blockquote>{}</blockquote>".format(*lines)
    duplicate_pages = [
        f"<div class=ad>{generate_random_text(seed, 90)}</div>{source}"
        for seed in range(5)
    ]
    distinct_pages = [
        f"<h1>{generate_random_text(seed, 4)}</h1><p>{generate_random_text(-seed, 40)}"
        for seed in range(10, 15)
    ]
    for site_pages in (duplicate_pages, duplicate_pages + distinct_pages):
        assert extract_main_text(
            parse_page(source), build_wrapper(*site_pages)
        ) == "\n".join(lines)


@pytest.mark.parametrize(
    "source",
    ["<form><p>Log in</p></form>", "<div class=sidebar><h3>More</h3><p>to read</div>"],
)
def test_boilerplate_only_page_returns_empty_text(source):
    assert extract_main_text(parse_page(source), build_wrapper(source)) == ""
