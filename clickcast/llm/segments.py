"""Encode texts segment by segment, asking the tokenizer only for segments not met before.

A text is cut only where the tokenizer can never join what stands on both
sides, so the codes of the segments in order are the codes of the text. Most
running text repeats its words, which makes a look-up per word several times
faster than encoding, and a very long text never reaches the library whole.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

SPACE_AFTER_SPACE = re.compile(r"\s ")
ENTRY = 100  # characters that a segment's place among the codes counts for
SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")


def cut_at_spaces(text: str) -> list[str]:
    """Segments of ``text`` for byte-level vocabularies that start words with their space.

    The one space between two segments is left out; it belongs to the later
    one. Runs of white space are never cut, because such vocabularies join
    all but their last character.
    """
    return SAFE_CUT.split(text) if SPACE_AFTER_SPACE.search(text) else text.split(" ")


def batches_by_bytes(items: Iterable[str], limit: int = 1 << 20) -> Iterator[list[str]]:
    """Lists of items of about ``limit`` characters each; a longer item is alone."""
    batch: list[str] = []
    size = 0
    for item in items:
        if batch and size + len(item) > limit:
            yield batch
            batch, size = [], 0
        batch.append(item)
        size += len(item)
    if batch:
        yield batch


class SegmentCodes:
    """Codes by segment, filled by ``encode`` (a list of strings to a list of codes).

    ``capacity`` bounds the memory: once the segments held have more
    characters, each with ``ENTRY`` added, they are dropped before the next
    batch of texts.
    """

    def __init__(self, encode: Callable[[list[str]], list], capacity: int = 50_000_000):
        self.encode = encode
        self.capacity = capacity
        self.codes: dict[str, object] = {}
        self.held = 0

    def of(self, texts: list[list[str]]) -> Callable[[str], object]:
        """A look-up that holds every segment of ``texts``."""
        if self.held > self.capacity:
            self.codes, self.held = {}, 0
        missing = set().union(*texts).difference(self.codes)
        for batch in batches_by_bytes(missing):
            self.codes.update(zip(batch, self.encode(batch), strict=True))
            self.held += sum(map(len, batch)) + ENTRY * len(batch)
        return self.codes.__getitem__
