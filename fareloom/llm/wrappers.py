"""Wrapper induction: union-free regular expressions over the tags of a site's pages (Crescenzi et al., 2001).

Each page starts as a wrapper that matches only itself. Aligning two wrappers generalises one of them: mismatched
text becomes a slot, a sequence repeated on either side becomes a repeated group, and nodes present on only one
side become optional. Wrappers induced from separate subsets of a site therefore merge just like single pages.
"""

import json
import zlib
from collections import defaultdict
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from functools import lru_cache
from itertools import groupby

from fareloom.llm.html_blocks import TEXT_TAG, Block

MAX_PERIOD = 4
# Minimum number of distinct pages on which a text must be identical to count as part of the template.
MIN_SUPPORT = 3

_CACHED_LABELS = 256

Run = list[Block]
Alignment = tuple[tuple[int | None, int | None], ...]


def group_child_runs(block: Block) -> list[Run]:
    """Group a block's non-boilerplate children into runs of consecutive repeats.

    A repeated sequence of siblings, such as a heading and its paragraphs, becomes a run of untagged blocks.
    """
    content = (child for child in block.children if not child.is_furniture)
    runs = [list(run) for _, run in groupby(content, lambda child: child.label)]
    labels = [run[0].label for run in runs]
    if len(set(labels)) == len(labels):
        return runs
    grouped_runs, start = [], 0
    while start < len(runs):
        period, end = _find_tandem_repeat(labels, start)
        if period:
            label = " ".join(labels[start : start + period])
            units = (runs[i : i + period] for i in range(start, end, period))
            grouped_runs.append(
                [
                    Block(label, children=[child for run in unit for child in run])
                    for unit in units
                ]
            )
        else:
            grouped_runs.append(runs[start])
        start = end
    return grouped_runs


def _find_tandem_repeat(labels: list[str], start: int) -> tuple[int, int]:
    """Return (period, end) for the shortest-period tandem repeat at ``start``, or (0, start + 1) if there is none."""
    for period in range(2, MAX_PERIOD + 1):
        end = start + period
        while labels[end : end + period] == labels[start : start + period]:
            end += period
        if end > start + period:
            return period, end
    return 0, start + 1


def align_labels(known: tuple[str, ...], seen: tuple[str, ...]) -> Alignment:
    """Return index pairs of matching labels in ``seen`` order, pairing unmatched indices with None.

    Named labels (such as ``p.note``) can also match out of order, because wrappers for different subsets of a
    site list its layouts in the order they were encountered.
    """
    # Caching the alignments of a wide node would take far more memory than the wrapper itself.
    return (
        _cached_alignment
        if len(known) + len(seen) <= _CACHED_LABELS
        else _compute_alignment
    )(known, seen)


def _compute_alignment(known: tuple[str, ...], seen: tuple[str, ...]) -> Alignment:
    pairs: list[tuple[int | None, int | None]] = []
    for opcode, start, end, seen_start, seen_end in SequenceMatcher(
        None, known, seen
    ).get_opcodes():
        if opcode == "equal":
            pairs += zip(range(start, end), range(seen_start, seen_end), strict=True)
        else:
            pairs += [(i, None) for i in range(start, end)] + [
                (None, i) for i in range(seen_start, seen_end)
            ]
    unmatched = defaultdict(list)
    for i, j in reversed(pairs):
        if j is None and "." in known[i]:
            unmatched[known[i]].append(i)
    moved = {
        j: unmatched[seen[j]].pop()
        for i, j in pairs
        if i is None and unmatched[seen[j]]
    }
    moved_indices = set(moved.values())
    return tuple((moved.get(j, i), j) for i, j in pairs if i not in moved_indices)


_cached_alignment = lru_cache(maxsize=1024)(_compute_alignment)


@dataclass(slots=True)
class Wrapper:
    """A node in the wrapper expression, with counts aggregated over all of its occurrences.

    A text node keeps its ``checksum`` while its text is constant; this is None once it becomes a slot. ``witnesses``
    holds the signatures of the first few pages containing the text, so duplicate pages do not add support.
    """

    label: str
    occurrences: int = 1
    is_optional: bool = False
    is_repeated: bool = False
    chars: int = 0
    linked_chars: int = 0
    checksum: int | None = None
    witnesses: list[int] = field(default_factory=list)
    children: list["Wrapper"] = field(default_factory=list)

    @classmethod
    def of(cls, run: Run) -> "Wrapper":
        """Build the most specific wrapper that matches every block in a run."""
        wrapper = cls._of_block(run[0])
        for block in run[1:]:
            wrapper.generalise(cls._of_block(block))
            wrapper.is_repeated = True
        return wrapper

    @classmethod
    def _of_block(cls, block: Block) -> "Wrapper":
        if block.label == TEXT_TAG:
            char_counts = {"chars": len(block.text), "linked_chars": block.linked_chars}
            return cls(
                TEXT_TAG,
                **char_counts,
                checksum=zlib.crc32(block.text.encode()),
                witnesses=[block.page],
            )
        return cls(
            block.label, children=[cls.of(run) for run in group_child_runs(block)]
        )

    @property
    def is_template_text(self) -> bool:
        return len(self.witnesses) >= MIN_SUPPORT

    def child_labels(self) -> tuple[str, ...]:
        return tuple(child.label for child in self.children)

    def generalise(self, other: "Wrapper") -> None:
        """Extend this wrapper in place to match everything ``other`` matches. Takes ownership of ``other``'s nodes."""
        self.occurrences += other.occurrences
        self.is_optional |= other.is_optional
        self.is_repeated |= other.is_repeated
        if self.label == TEXT_TAG:
            self.chars += other.chars
            self.linked_chars += other.linked_chars
            if self.checksum != other.checksum:
                self.checksum, self.witnesses = None, []
            elif not self.is_template_text:
                self.witnesses = sorted({*self.witnesses, *other.witnesses})
            return
        children = []
        for self_idx, other_idx in align_labels(
            self.child_labels(), other.child_labels()
        ):
            children.append(
                other.children[other_idx]
                if self_idx is None
                else self.children[self_idx]
            )
            if self_idx is None or other_idx is None:
                children[-1].is_optional = True
            else:
                children[-1].generalise(other.children[other_idx])
        self.children = children

    def to_json(self) -> str:
        return json.dumps(
            self, default=lambda node: [getattr(node, name) for name in node.__slots__]
        )

    @classmethod
    def from_json(cls, text: str) -> "Wrapper":
        def build(fields: list) -> Wrapper:
            return cls(*fields[:-1], [build(child) for child in fields[-1]])

        return build(json.loads(text))

    def __str__(self) -> str:
        """Render the expression, e.g. ``<page><h1>#slot</>(<p>#slot</>)+(<p.note>#fixed</>)?</>``."""
        body = "".join(map(str, self.children))
        if self.label == TEXT_TAG:
            body = "#slot" if self.checksum is None else "#fixed"
        elif " " not in self.label:
            body = f"<{self.label}>{body}</>"
        quantifier = ("", "?", "+", "*")[self.is_optional + 2 * self.is_repeated]
        return f"({body}){quantifier}" if quantifier else body
