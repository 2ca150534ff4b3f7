"""Extract a page's main article using the per-slot statistics in its site's wrapper (the learned page template)."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

from fareloom.llm.html_blocks import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    TEXT_TAG,
    Block,
    iter_content_blocks,
)
from fareloom.llm.wrappers import Run, Wrapper, align_labels, group_child_runs

MAX_LINK_DENSITY = 0.7
MAX_BYLINE_CHARS = 60
MAX_NOTE_CHARS = 120

_DECLARED_ARTICLE_BONUS = 4
_LAYOUT_TAGS = CONTAINER_TAGS | {"article", "main"}


def _is_menu(slot: Wrapper) -> bool:
    return slot.linked_chars > MAX_LINK_DENSITY * slot.chars


def _slot_chars(wrapper: Wrapper) -> int:
    """Count the non-link, non-template characters under a wrapper node across all pages."""
    if wrapper.label == TEXT_TAG:
        return 0 if wrapper.is_template_text else wrapper.chars - wrapper.linked_chars
    return sum(map(_slot_chars, wrapper.children))


def _contains_tag(block: Block, *tags: str) -> bool:
    return not block.is_furniture and (
        block.tag in tags
        or any(_contains_tag(child, *tags) for child in block.children)
    )


def _has_byline(record: Block) -> bool:
    """Check whether a record starts with a short line (e.g. name and date) marked up differently from the next."""
    descendants = list(iter_content_blocks(record))
    texts = [block.text for block in descendants if block.label == TEXT_TAG]
    if (
        len(texts) < 2
        or len(texts[0]) > MAX_BYLINE_CHARS
        or any(block.tag in ("h1", "h2", "h3") for block in descendants)
    ):
        return False
    first, second, *_ = (
        parent
        for parent in [record, *descendants]
        for child in parent.children
        if child.label == TEXT_TAG
    )
    return first.label != second.label


@dataclass
class _Part:
    """A run of page blocks paired with its matching wrapper node."""

    run: Run
    wrapper: Wrapper

    @cached_property
    def parts(self) -> list["_Part"]:
        parts = []
        for block in self.run:
            runs = group_child_runs(block)
            for wrapper_idx, run_idx in align_labels(
                self.wrapper.child_labels(), tuple(run[0].label for run in runs)
            ):
                if run_idx is not None:
                    wrapper = (
                        Wrapper.of(runs[run_idx])
                        if wrapper_idx is None
                        else self.wrapper.children[wrapper_idx]
                    )
                    parts.append(_Part(runs[run_idx], wrapper))
        return parts

    @property
    def tag(self) -> str:
        return self.run[0].tag

    @property
    def is_layout(self) -> bool:
        """Whether this part is a container of other blocks or of multiple lines."""
        return self.tag in _LAYOUT_TAGS and any(
            len(block.children) > 1
            or any(child.label != TEXT_TAG for child in block.children)
            for block in self.run
        )

    @property
    def name(self) -> str:
        """The tag and class from the label, without the first-child suffix."""
        return self.run[0].label.partition("/")[0]

    @property
    def is_comments(self) -> bool:
        """Whether this part is a group of repeated records that each have a byline."""
        return (
            self.tag in ("article", "div", "li")
            and self.wrapper.is_repeated
            and all(map(_has_byline, self.run))
        )

    @cached_property
    def has_prose(self) -> bool:
        """Whether this part contains text other than headings, links, comments and template text."""
        if self.wrapper.label == TEXT_TAG:
            return not _is_menu(self.wrapper) and not self.wrapper.is_template_text
        return (
            self.tag not in HEADING_TAGS
            and not self.is_comments
            and any(part.has_prose for part in self.parts)
        )

    @property
    def has_own_prose(self) -> bool:
        """Whether this part contains prose directly, rather than only in nested containers."""
        return any(
            part.has_prose and not part.is_layout if self.tag else part.has_own_prose
            for part in self.parts
        )

    @property
    def is_appendix(self) -> bool:
        """Whether this part is a container with at most a short note, identified by a class, id or fixed heading."""
        is_note = self.tag == "div" and not (
            self.is_layout or self.wrapper.is_repeated or self.weight > MAX_NOTE_CHARS
        )
        if (self.has_prose and not is_note) or not (
            self.tag in _LAYOUT_TAGS or self.tag in ("ol", "ul")
        ):
            return False
        is_marked = "." in self.name or _contains_tag(self.run[0], "article")
        return is_marked or any(slot.is_template_text for _, slot, _ in self.texts())

    @cached_property
    def weight(self) -> float:
        """The average amount of variable text in this part. Repeated records, such as comments, count once."""
        if self.is_layout or self.tag in ("ol", "ul"):
            return sum(part.weight for part in self.parts) / len(self.run)
        is_record = self.tag == "li" and len(self.wrapper.children) > 1
        return (
            _slot_chars(self.wrapper)
            / self.wrapper.occurrences
            * (1 if is_record else len(self.run))
        )

    def claim(self, previous: "_Part | None") -> float:
        """Score this part by weight, boosting containers that hold <article>, <main> or <h1>, or follow an <h1>."""
        follows_headline = previous is not None and previous.tag == "h1"
        has_article_hint = follows_headline or any(
            _contains_tag(block, "article", "main", "h1") for block in self.run
        )
        return self.weight * (
            _DECLARED_ARTICLE_BONUS if has_article_hint and self.is_layout else 1
        )

    def texts(self, in_heading: bool = False) -> Iterator[tuple[str, Wrapper, bool]]:
        """Yield (text, slot, is_heading) for each text node in document order."""
        if self.wrapper.label == TEXT_TAG:
            yield from ((block.text, self.wrapper, in_heading) for block in self.run)
        else:
            for part in self.parts:
                yield from part.texts(in_heading or self.tag in HEADING_TAGS)

    def headlines(self) -> list["_Part"]:
        if self.tag == "h1" and self.weight:
            return [self]
        return [headline for part in self.parts for headline in part.headlines()]

    def continues(self, body: "_Part") -> bool:
        """Check whether this part is another section of ``body``, based on a matching name or comparable weight."""
        is_similar = self.name == body.name != "div" or 2 * self.weight >= body.weight
        return is_similar and self.has_own_prose and body.has_own_prose

    def without_appendices(self) -> list["_Part"]:
        """Return the child parts, dropping comments, links and notes (and their headings) after the last paragraph."""
        prose_indices = [i for i, part in enumerate(self.parts) if part.has_prose]
        if not prose_indices or len(self.run) > 1:
            return [self]
        last_idx = next(
            (
                i
                for i in reversed(prose_indices)
                if _contains_tag(self.parts[i].run[0], "p")
            ),
            prose_indices[-1],
        )
        body = self.parts[: last_idx + 1]
        trailing = self.parts[last_idx + 1 :]
        body_labels = {part.run[0].label for part in body}
        drop_mask = [
            part.run[0].label not in body_labels and part.is_appendix
            for part in trailing
        ] + [False]
        return body + [
            part
            for i, part in enumerate(trailing)
            if not drop_mask[i + 1 if part.tag in HEADING_TAGS else i]
        ]

    def article(self) -> list["_Part"]:
        """Find the article by descending into the dominant container until paragraphs are reached.

        Preceding headlines are included in the result.
        """
        if self.tag == "article":
            # If an <article> contains the headline, its siblings without one are teasers.
            headline_blocks = [
                block for block in self.run if _contains_tag(block, "h1")
            ]
            return (
                _Part(headline_blocks, self.wrapper)
                if 0 < len(headline_blocks) < len(self.run)
                else self
            ).without_appendices()
        if len(self.run) > 1 or not self.parts:
            return [self]
        scores = [
            part.claim(previous) for previous, part in pairwise([None, *self.parts])
        ]
        if any(
            part.has_prose and _contains_tag(part.run[0], "p") for part in self.parts
        ):
            scores = [
                score * part.has_prose
                for score, part in zip(scores, self.parts, strict=True)
            ]
        best_idx = scores.index(max(scores))
        is_prose = any(
            part.tag == "p" and part.wrapper.is_repeated and part.weight
            for part in self.parts
        )
        if (
            is_prose
            or not self.parts[best_idx].is_layout
            or 2 * scores[best_idx] <= sum(scores)
        ):
            return self.without_appendices()
        return self._around(best_idx)

    def _around(self, best_idx: int) -> list["_Part"]:
        """Return the article in the part at ``best_idx``, plus its preceding headline and other sections under it."""
        body = self.parts[best_idx]
        headline_indices = [
            i for i, part in enumerate(self.parts[:best_idx]) if part.headlines()
        ]
        headlines = [
            headline for i in headline_indices for headline in self.parts[i].headlines()
        ]
        if _contains_tag(body.run[0], "article", "h1"):
            return headlines + body.article()
        if not headline_indices:
            return [
                part
                for part in self.parts[:best_idx][-1:]
                if part.tag in HEADING_TAGS and part.weight
            ] + body.article()
        section_indices = [
            i
            for i in range(headline_indices[-1] + 1, len(self.parts))
            if i == best_idx or self.parts[i].continues(body)
        ]
        return headlines + (
            self.parts[section_indices[0] : section_indices[-1] + 1]
            if len(section_indices) > 1
            else body.article()
        )


def extract_main_text(page: Block, wrapper: Wrapper) -> str:
    """Return the article text, one block per line, excluding comments, link lists and template text.

    If none of the body text varies across pages, the site has only one article, so template text is kept.
    """
    texts = [
        (text, is_heading, slot.is_template_text)
        for part in _Part([page], wrapper).article()
        for text, slot, is_heading in part.texts()
        if is_heading or not _is_menu(slot)
    ]
    has_variable_text = any(
        not is_heading and not is_template for _, is_heading, is_template in texts
    )
    return "\n".join(
        text
        for text, is_heading, is_template in texts
        if is_heading or not (is_template and has_variable_text)
    )
