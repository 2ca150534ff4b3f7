"""The sites and pages in these tests are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fareloom.llm import queries, runtime
from fareloom.llm.extraction import extract_text, infer_wrappers
from fareloom.llm.html_blocks import parse_page
from fareloom.llm.main_text import extract_main_text
from fareloom.llm.wrappers import Wrapper
from tests.llm.support import create_corpus_df, generate_random_text, build_wrapper

PAGES_SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <h2> <td> <br> <b> {}".split()


def make_non_semantic_page(page_id: int) -> tuple[str, str]:
    """Return HTML with no semantic layout tags or class names, and its expected article text."""
    title = generate_random_text(page_id, 5)
    paragraphs = [
        generate_random_text(100 * page_id + i, 40) for i in range(1 + page_id % 4)
    ]
    reply_template = '<div class="r"><h5>{}</h5><p>{}</p></div>'
    replies = "".join(
        reply_template.format(
            generate_random_text(-i, 1), generate_random_text(-page_id * i, 15)
        )
        for i in range(page_id % 7)
    )
    source = (
        '<div class="a"><a href="/">Home</a> <a href="/x">More</a></div><div class="b">We store small files.</div>'
        f'<div class="c"><h1>{title}</h1><div class="d">{"".join(f"<p>{text}" for text in paragraphs)}'
        f'<div class="e">Thanks for reading!</div><ul><li><a href="/n">{generate_random_text(-page_id, 4)}</a></ul></div>'
        f'<div class="f">{replies}</div></div><div class="g">{generate_random_text(page_id % 3, 8)}</div><div class="h">Imprint</div>'
    )
    return source, "\n".join([title, *paragraphs])


def test_wrapper_generalises_mismatches_to_slots_repeats_and_optionals():
    wrapper = build_wrapper(
        "<h1>A</h1><p>x</p><div>End</div>",
        "<h1>B</h1><h2>by</h2><p>y<p>z<div>End</div>",
    )
    assert (
        str(wrapper)
        == "<page><h1>#slot</>(<h2>#fixed</>)?(<p>#slot</>)+<div>#fixed</></>"
    )
    assert (
        str(build_wrapper("<dt>a<dd>1<dt>b<dd>2<dd>3"))
        == "<page>(<dt>#slot</>(<dd>#slot</>)+)+</>"
    )
    assert Wrapper.from_json(wrapper.to_json()) == wrapper


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("plain &amp; <i>sim</i>ple&#33;", "plain & simple!"),
        ("<p> a \n\t b&nbsp;c <br>d<p>1 < 2 &lt;p&gt;", "a b c\nd\n1 < 2 <p>"),
        (
            '<title>t</title><script>x="</p>"</script><p title="a>b">k<!-- <p>no -->ept<style>p{}',
            "kept",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1></header><p>x<aside>y</aside></article>",
            "T\nx",
        ),
        (
            '<form class="with-sidebar"><h1>T</h1><p>x <span class="ad">buy</span>y<div id="comments"><p>z',
            "T\nx y",
        ),
        (
            "<article><h2>a</h2><p>b<h2>c</h2><p>d<ul><li>e<li>f</ul><form>g</form></article><p>h",
            "a\nb\nc\nd\ne\nf",
        ),
        pytest.param("<div>" * 5000 + "deep", "deep", id="deep"),
    ],
)
def test_extracts_main_text_from_single_page(source, expected):
    assert extract_main_text(parse_page(source), build_wrapper(source)) == expected


@pytest.mark.parametrize(
    "layout",
    [
        "<table><tr><td><h2>Site</h2><tr><td>{links}<td>{title}<br><br>{lines}<tr><td>Imprint</table>",
        "<div class=c1>{links}</div><div class=c2><h1>{title}</h1>{paragraphs}</div><div class=c3>{replies}</div>",
        "<div><div><ul><li>{links}</ul></div><div><h1>{title}</h1>{paragraphs}</div><div><p>{aside}</div></div>",
        "<div class=x><p>{aside}</div><div class='post-{number}'><h2>{title}</h2>{paragraphs}<p class=z>Sign up</div>",
        "<main><h1>{title}</h1><section class=f3ad9b>{paragraphs}</section><section>{replies}</section></main>",
    ],
)
def test_extracts_main_text_from_common_layouts(layout):
    articles = {}
    for page_id in range(1000, 1008):
        title, texts = generate_random_text(page_id, 4), [
            generate_random_text(10 * page_id + i, 30) for i in range(1 + page_id % 4)
        ]
        source = layout.format(
            number=page_id,
            title=title,
            links='<a href="/">Home</a> | <a href="/more">Archive</a>',
            lines="<br><br>".join(texts),
            paragraphs="".join(f"<p>{text}</p>" for text in texts),
            replies="".join(
                f"<div><p>{generate_random_text(77 * page_id + i, 35)}</p></div>"
                for i in range(page_id % 5)
            ),
            aside=generate_random_text(page_id % 3, 12),
        )
        articles[source] = "\n".join([title, *texts])
    wrapper = build_wrapper(*articles)
    assert {
        source: extract_main_text(parse_page(source), wrapper) for source in articles
    } == articles


def test_preserves_text_with_duplicate_pages_or_non_matching_wrapper():
    source = "<h1>T</h1><p>only<blockquote><p>rare</blockquote>"
    wrapper = build_wrapper(*[source] * 4)
    assert extract_main_text(parse_page(source), wrapper) == "T\nonly\nrare"
    wrapper.children.clear()
    assert extract_main_text(parse_page(source), wrapper) == "T\nonly\nrare"


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.sampled_from(HTML_FRAGMENTS)), min_size=1, max_size=4))
def test_malformed_article_html_preserves_words_in_order(page_fragments):
    sources = [
        "<article>"
        + "".join(
            fragment.format(f" w{page_id}x{i} ") for i, fragment in enumerate(fragments)
        )
        for page_id, fragments in enumerate(page_fragments)
    ]
    for source in sources:
        assert extract_main_text(
            parse_page(source), build_wrapper(*sources)
        ).split() == re.findall(r"w\d+x\d+", source)


def test_infers_site_template_without_semantic_markup(spark, monkeypatch):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", -1)
    site_pages = {page_id: make_non_semantic_page(page_id) for page_id in range(1, 40)}
    long_text = "\n".join(generate_random_text(seed, 20) for seed in range(20_000))
    rows = [
        (page_id, f"https://User@News.example:80/{page_id}", source)
        for page_id, (source, _) in site_pages.items()
    ]
    rows += [
        (50, None, "<p>no url"),
        (51, "http://a.example", None),
        (52, "http://a.example", ""),
    ]
    rows += [
        rows[0],
        (None, "?", "no id"),
        (53, "http://long.example/", "<p>" + long_text.replace("\n", "<p>")),
    ]
    expected = {page_id: text for page_id, (_, text) in site_pages.items()}
    expected |= {50: "no url", 51: "", 52: "", 53: long_text, None: "no id"}

    pages_df = create_corpus_df(spark, rows, PAGES_SCHEMA)
    actual = extract_text(pages_df).collect()
    assert len(actual) == len(rows)
    assert {row.page_id: row.text for row in actual} == expected
    page_counts = {
        row.host: Wrapper.from_json(row.wrapper).occurrences
        for row in infer_wrappers(pages_df).collect()
    }
    assert page_counts == {"news.example": 40, "a.example": 1, "long.example": 1}


def node_count(wrapper: Wrapper) -> int:
    return 1 + sum(map(node_count, wrapper.children))


def test_extracts_text_from_host_with_hundreds_of_layouts(spark):
    rows, expected = [], {}
    for page_id in range(1600):
        title = generate_random_text(page_id, 4)
        body = generate_random_text(-page_id - 5000, 40)
        layout_id = page_id // 4
        source = (
            f"<div class=s{layout_id}>{generate_random_text(page_id + 9000, 5)}</div>"
            f"<div class=t{layout_id}><h1>{title}</h1><p>{body}<p class=z>Thanks for reading!</div>"
        )
        rows.append((page_id, f"http://large.example/{page_id}", source))
        expected[page_id] = f"{title}\n{body}"
    host_wrapper = build_wrapper(*(source for *_, source in rows))
    assert node_count(host_wrapper) > 3000
    assert {
        page_id: extract_main_text(parse_page(source), host_wrapper)
        for page_id, _, source in rows
    } == expected

    rows += [
        rows[0],
        (-1, "http://large.example/", None),
        (-2, "http://small.example/", "<p>small"),
        (-3, None, "x"),
    ]
    expected |= {-1: "", -2: "small", -3: "x"}
    actual = extract_text(create_corpus_df(spark, rows, PAGES_SCHEMA)).collect()
    assert sorted(row.page_id for row in actual) == sorted(
        page_id for page_id, *_ in rows
    )
    assert sum(row.text != expected[row.page_id] for row in actual) == 0


def test_merging_reordered_layouts_does_not_duplicate_nodes():
    sources = [
        f"<div class=t{layout_id}><p>{generate_random_text(layout_id, 9)}"
        for layout_id in range(20)
    ]
    wrapper = build_wrapper(*sources)
    wrapper.generalise(build_wrapper(*reversed(sources)))
    assert [child.occurrences for child in wrapper.children] == [2] * 20


def test_page_specific_ids_do_not_grow_wrapper():
    template = "<div id=box-7f{0:x}><h1 id={1}>{1}</h1><p id=x8{0:x}>{2}<p id=x9{0:x}>{1}<p id=end>Bye</div><div id=col2>Us"
    wrapper = build_wrapper(
        *(
            template.format(
                page_id,
                generate_random_text(page_id, 1),
                generate_random_text(page_id, 30),
            )
            for page_id in range(300)
        )
    )
    assert node_count(wrapper) == 10
    assert (
        str(wrapper)
        == "<page><div.box/h1><h1>#slot</>(<p>#slot</>)+<p.end>#fixed</></><div.col2>#fixed</></>"
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_text(create_corpus_df(spark, [], PAGES_SCHEMA)).collect() == []


def test_page_texts_query_returns_article_blocks(spark, large_dir):
    expected = []
    for page in pq.read_table(f"{large_dir}/pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("<article>.*</article>", page["html"], re.DOTALL)[0]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(queries.page_texts(spark, large_dir).collect()) == sorted(expected)
