"""Main-text extraction from web pages using two-pass, rule-based block classification.

The first pass classifies each block independently by length, stop-word density and link density. The second
assigns each ambiguous block the label of its nearest good or bad neighbours. The approach follows
Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011).

Blocks are pre-filtered by markup. Those in menus, adverts, comments and similar boilerplate are dropped
first, since they can resemble prose. If a page marks up its article, only that region is classified, and
its boundaries count as good neighbours.
"""

import re
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from nextpick.llm.html_blocks import HEADING_TAGS, Block, Region, extract_blocks
from nextpick.llm.stop_words import STOP_WORDS
from nextpick.llm.texts import map_text

_WORD = re.compile(r"\w+")


class Label(Enum):
    GOOD = "good"
    BAD = "bad"
    # Resembles prose, but is too short to classify with confidence.
    LIKELY = "likely"
    UNCLEAR = "unclear"


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the first pass. Densities are fractions of a block's words or characters."""

    short_chars: int = 70
    long_chars: int = 200
    min_stop_density: float = 0.1
    max_link_density: float = 0.5
    stop_words: frozenset[str] = STOP_WORDS

    def label(self, block: Block) -> Label:
        """Classify a block independently of its neighbours."""
        if (
            block.link_chars > self.max_link_density * len(block.text)
            and block.tag != "h1"
        ):
            return Label.BAD
        if (
            block.region == Region.UNMARKED
            and "©" in block.text
            and len(block.text) < self.long_chars
        ):
            return Label.BAD
        if len(block.text) < self.short_chars:
            return Label.UNCLEAR
        words = _WORD.findall(block.text.lower())
        if sum(map(self.stop_words.__contains__, words)) < max(
            1.0, self.min_stop_density * len(words)
        ):
            return Label.UNCLEAR
        return Label.GOOD if len(block.text) >= self.long_chars else Label.LIKELY


def extract_main_text(
    pages_df: DataFrame, rules: BlockRules = BlockRules()
) -> DataFrame:
    """Add ``text`` (the main-text blocks of ``html``, one per line) and ``n_chars`` (its length in code points).

    Returns one row per input row and never truncates a page. Null or empty html, or a page with no main
    text, produces ''. Existing ``text`` and ``n_chars`` columns are overwritten; others pass through.
    """
    text = map_text(
        col("html"), lambda: lambda html: extract_page_text(html, rules), "string"
    )
    return pages_df.withColumn("text", text).withColumn(
        "n_chars", length("text").cast("long")
    )


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text of a single page."""
    blocks, has_main_region = _select_candidate_blocks(extract_blocks(html))
    labels = [rules.label(block) for block in blocks]
    if has_main_region or Label.GOOD not in labels:
        labels = [Label.GOOD if label is Label.LIKELY else label for label in labels]
    prev_good = _find_preceding_good_blocks(blocks, labels, has_main_region)
    next_good = _find_preceding_good_blocks(
        blocks[::-1], labels[::-1], has_main_region
    )[::-1]
    return "\n".join(
        block.text
        for block, *context in zip(blocks, labels, prev_good, next_good)
        if _should_keep_block(block, *context)
    )


def _select_candidate_blocks(blocks: list[Block]) -> tuple[list[Block], bool]:
    """Return the blocks to classify and whether they come from a marked-up main region.

    Uses the highest-confidence region that is more than a short teaser, falling back to all non-boilerplate blocks.
    """
    blocks = [block for block in blocks if block.region != Region.FURNITURE]
    n_non_link_chars = sum(len(block.text) - block.link_chars for block in blocks)
    for region in (Region.ARTICLE, Region.CONTENT):
        region_blocks = [block for block in blocks if block.region >= region]
        if any(block.tag == "h1" for block in region_blocks):
            return region_blocks, True
        if (
            region_blocks
            and 3 * sum(len(block.text) - block.link_chars for block in region_blocks)
            >= n_non_link_chars
        ):
            title_blocks = [
                block
                for block in blocks[: blocks.index(region_blocks[0])][-1:]
                if block.tag == "h1"
            ]
            return title_blocks + region_blocks, True
    return blocks, False


def _find_preceding_good_blocks(
    blocks: list[Block], labels: list[Label], has_main_region: bool
) -> list[Block | None]:
    """For each block, find the nearest preceding GOOD or BAD block and return it if GOOD, otherwise None.

    A sibling with the same tag takes precedence over closer blocks, so an embedded link list does not split the text.
    """
    last_good = blocks[0] if has_main_region else None
    last_good_sibling = {}
    preceding = []
    for block, label in zip(blocks, labels):
        preceding.append(last_good_sibling.get((block.container, block.tag), last_good))
        if label in (Label.GOOD, Label.BAD):
            last_good = last_good_sibling[block.container, block.tag] = (
                block if label is Label.GOOD else None
            )
    return preceding


def _should_keep_block(
    block: Block, label: Label, prev_good: Block | None, next_good: Block | None
) -> bool:
    if label in (Label.GOOD, Label.BAD):
        return label is Label.GOOD
    if bool(prev_good) == bool(next_good):
        return bool(prev_good)
    # With one good and one bad neighbour, require additional evidence that the block belongs with the good one.
    return (
        label is Label.LIKELY
        or block.region > Region.UNMARKED
        or block.container == (prev_good or next_good).container
        or (block.tag in HEADING_TAGS and next_good is not None)
    )
