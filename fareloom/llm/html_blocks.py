"""Parse an HTML page into a tree of block elements and text nodes.

Missing end tags are inferred, unmatched ones are ignored, and inline markup is flattened into the surrounding text.
"""

import heapq
import html
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

TEXT_TAG = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("center div form section table tbody td tr".split())

# Block tags start a new block, break tags only split the text, and void tags never have content.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_BREAK_TAGS = frozenset(("br", "hr"))
_VOID_TAGS = frozenset(
    "area base body col embed head html img input link meta source track wbr".split()
)

# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer label menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies share sharing sidebar social sponsor sponsored subscribe widget".split()
)
# Patterns for state or topic modifiers (e.g. 'has-sidebar'), site headers and article containers.
_MODIFIER = re.compile(r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*")
_HEADER = re.compile(
    r"header\b|.*\.(?:(?:site[-_]?)?header|top[-_]?bar)(?:\.|\Z)", re.IGNORECASE
)
_ARTICLE = re.compile(r"(?:.*\.)?(?:article|entry|main|post|story)\b", re.IGNORECASE)

# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

_MAX_DEPTH = 60
_SIGNATURE_CHARS = 24

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | svg\b[^>]*/>
           | (iframe|noscript|script|select|style|svg|template|textarea|title)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
           | (/?) ([a-z][^\s/>]*+) ((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+) (?:>|\Z)
           | [!?][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_TITLE = re.compile(r"<title\b[^<>]*>([^<]*)", re.IGNORECASE)
_SERIAL_NUMBER = re.compile(r"[-_]\d{3,}")
_NUMBERED_WORD = re.compile(r"[-_]?(?<![^\W_])[^\W\d_]*+\d[^\W_]*")
_GENERATED = re.compile(r"\d[A-Za-z]|\d{3}")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


@dataclass(slots=True)
class Block:
    """An element with its children, or a text node. Blocks with the same label have the same role in a layout.

    ``is_furniture`` flags boilerplate, and ``is_doubtful`` means that classification is a heuristic guess.
    On text nodes, ``page`` holds the page signature, which is shared by duplicates of the page.
    """

    label: str
    tag: str = ""
    children: list["Block"] = field(default_factory=list)
    text: str = ""
    linked_chars: int = 0
    is_furniture: bool = False
    is_doubtful: bool = False
    page: int = 0


def _normalize_element_id(tag: str, element_id: str) -> str:
    """Drop heading anchors and generated tokens like 'x8f3' from an id, but keep container names like 'col2'."""
    if tag in HEADING_TAGS:
        return ""
    if tag in CONTAINER_TAGS and not _GENERATED.search(
        name := _SERIAL_NUMBER.sub("", element_id)
    ):
        return name
    return _NUMBERED_WORD.sub("", element_id)


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """Return an element's label, whether it is boilerplate, and whether that classification is uncertain."""
    attr_values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = attr_values.get("class") or _normalize_element_id(
        tag, attr_values.get("id", "")
    )
    hints = _MODIFIER.sub(
        "", " ".join(attr_values.get(name, "") for name in ("class", "id", "role"))
    )
    words = [
        word.lower()
        for word in re.findall(r"(?<!\d)(?:[A-Z]?[a-z]++|[A-Z]++)(?!\d+[a-z])", hints)
    ]
    is_hidden = "hidden" in attr_values or "display:none" in attr_values.get(
        "style", ""
    ).replace(" ", "")
    is_certain = is_hidden or tag in _BOILERPLATE_TAGS
    is_boilerplate = (
        is_certain or tag == "form" or not _BOILERPLATE_WORDS.isdisjoint(words)
    )
    return (
        ".".join([tag, *_SERIAL_NUMBER.sub("", names).split()[:2]]),
        is_boilerplate,
        not is_certain,
    )


class _BlockParser:
    def __init__(self) -> None:
        self.open = [Block("page")]
        self.pieces: list[str] = []
        self.linked_chars = 0
        self.in_link = False
        self.muted: list[str] = []

    def text(self, text: str) -> None:
        if not self.muted:
            self.pieces.append(html.unescape(text))
            self.linked_chars += len(self.pieces[-1].strip()) if self.in_link else 0

    def end_run(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.open[-1].children.append(
                    Block(
                        TEXT_TAG,
                        text=text,
                        linked_chars=min(self.linked_chars, len(text)),
                    )
                )
            self.pieces, self.linked_chars = [], 0

    def inline(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag == "a":
            self.in_link = not is_end_tag and "href" in attributes.lower()
        if self.muted:
            if tag == self.muted[-1]:
                self.muted = self.muted[:-1] if is_end_tag else [*self.muted, tag]
        elif (
            not is_end_tag
            and not attributes.endswith("/")
            and _classify_element(tag, attributes)[1]
        ):
            self.muted = [tag]

    def start(self, tag: str, attributes: str) -> None:
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (
            (current_tag := self.open[-1].tag) == "p"
            or current_tag in HEADING_TAGS
            or current_tag in tags_to_close
        ):
            self.open.pop()
        label, is_boilerplate, is_uncertain = _classify_element(tag, attributes)
        if (
            tag not in HEADING_TAGS
            and _HEADER.match(label)
            and not any(_ARTICLE.match(ancestor.label) for ancestor in self.open)
        ):
            is_boilerplate, is_uncertain = True, False
        if tag in ("h1", "main"):
            # Ancestors of <h1> or <main> are layout containers, even if they are forms or named like 'sidebar-left'.
            for block in self.open:
                block.is_furniture &= not block.is_doubtful
        if len(self.open) > _MAX_DEPTH:
            is_boilerplate |= self.open.pop().is_furniture
        block = Block(label, tag, is_furniture=is_boilerplate, is_doubtful=is_uncertain)
        self.open[-1].children.append(block)
        self.open.append(block)

    def end(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag or (
                tag in HEADING_TAGS and self.open[depth].tag in HEADING_TAGS
            ):
                del self.open[depth:]
                self.in_link = False
                return


def iter_content_blocks(block: Block) -> Iterator[Block]:
    """Yield the descendants of a block in document order, skipping boilerplate subtrees."""
    stack = block.children[::-1]
    while stack:
        if not (child := stack.pop()).is_furniture:
            yield child
            stack += child.children[::-1]


def _unmark_content_containers(page: Block) -> None:
    """Clear the boilerplate flag on a form or 'sidebar' that wraps an article, if the page has no other content."""
    content_blocks = [page, *iter_content_blocks(page)]
    if any(block.tag in ("article", "h1", "main", "p") for block in content_blocks):
        return
    for container in (
        child
        for block in content_blocks
        for child in block.children
        if child.is_furniture and child.is_doubtful
    ):
        if container.tag == "form" or "sidebar" in container.label:
            container.is_furniture = not any(
                block.tag in ("article", "h2")
                for block in iter_content_blocks(container)
            )


def _unmark_article_header(page: Block, source: str) -> None:
    """Treat a header as article content rather than boilerplate if its heading makes up most of the page title."""
    boilerplate = [
        child
        for block in [page, *iter_content_blocks(page)]
        for child in block.children
        if child.is_furniture
    ]
    headers = [block for block in boilerplate if _HEADER.match(block.label)]
    if headers and (title_match := _TITLE.search(source)):
        title = " ".join(html.unescape(title_match[1]).split())
        for header in headers:
            lines = (
                line.text
                for block in iter_content_blocks(header)
                if block.tag in HEADING_TAGS
                for line in block.children
            )
            header.is_furniture = not any(
                line in title and 2 * len(line) > len(title) for line in lines
            )


def _assign_page_signature(page: Block) -> None:
    """Set the page signature on every content text node.

    The signature hashes the prefixes of the two longest texts, so different ads or minor edits rarely change it.
    """
    text_blocks = [
        block for block in iter_content_blocks(page) if block.label == TEXT_TAG
    ]
    longest_texts = heapq.nlargest(2, (block.text for block in text_blocks), key=len)
    signature = sum(
        zlib.crc32(text[:_SIGNATURE_CHARS].encode()) for text in longest_texts
    )
    for block in text_blocks:
        block.page = signature


def _label_containers(block: Block) -> None:
    """Suffix container labels with their first content child, to distinguish layout rows and columns from repeats."""
    content = [child for child in block.children if not child.is_furniture]
    for child in content:
        if child.children:
            _label_containers(child)
    if block.tag in CONTAINER_TAGS and content:
        if content[0].label != TEXT_TAG:
            block.label += f"/{content[0].label}"
        elif 2 * content[0].linked_chars > len(content[0].text):
            block.label += "/a"


def parse_page(source: str) -> Block:
    """Parse HTML into a block tree. Strip scripts, styles and comments, decode entities and collapse whitespace."""
    parser = _BlockParser()
    leading_text, *tokens = _MARKUP.split(source)
    parser.text(leading_text)
    for slash, name, attributes, text in zip(
        tokens[1::5], tokens[2::5], tokens[3::5], tokens[4::5], strict=True
    ):
        tag = name.lower() if name else None
        if tag in _BLOCK_TAGS:
            parser.end_run()
            parser.muted = []
            if slash:
                parser.end(tag)
            else:
                parser.start(tag, attributes)
        elif tag in _BREAK_TAGS:
            parser.end_run()
        elif tag and tag not in _VOID_TAGS:
            parser.inline(tag, bool(slash), attributes)
        if text:
            parser.text(text)
    parser.end_run()
    page = parser.open[0]
    _unmark_content_containers(page)
    if not any(block.tag == "h1" for block in iter_content_blocks(page)):
        _unmark_article_header(page, source)
    _assign_page_signature(page)
    _label_containers(page)
    return page
