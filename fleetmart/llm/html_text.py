"""Extract the main text of web pages using the line-block distribution function.

Based on Chen, "General web page text extraction based on the line-block distribution function" (2010).
After stripping markup, text lengths are summed over a sliding window of lines. The sum rises sharply within
an article and drops to zero at its end, while menus and notices produce only small, isolated peaks.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import dropwhile, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from fleetmart.llm.frames import prepare_for_python_workers
from fleetmart.llm.html_lines import Line, extract_lines

# Score multiplier for a segment that contains the title.
_TITLE_BOOST = 4

# Score multiplier for a segment inside `article` or `main` versus one outside. Applies even without a title.
_CONTENT_MARKUP_BOOST = 3

# Minimum lead paragraph length. Shorter lines next to a detached title are treated as bylines or dates.
_LEAD_CHARS = 60


@dataclass(frozen=True)
class _Segment:
    """A contiguous run of lines with a nonzero window sum. `peak` is the run's maximum window sum."""

    lines: list[Line]
    peak: int

    @cached_property
    def weight(self) -> int:
        return _total_weight(self.lines)

    @property
    def strength(self) -> int:
        """The segment's main-content score. An article header scores zero, as it only introduces the body."""
        if "header" in self.frame.lower():
            return 0
        return self.weight * (
            _TITLE_BOOST if len(_drop_lines_before_title(self.lines)) > 1 else 1
        )

    @property
    def is_marked(self) -> bool:
        return self.lines[0].in_content

    @cached_property
    def frame(self) -> str:
        return max(self.lines, key=lambda line: line.weight).frame


def extract_main_text(
    pages: DataFrame,
    window_lines: int = 3,
    peak_threshold: int = 400,
    separator: str = "\n",
) -> DataFrame:
    """Add or replace the `text` column with the article extracted from the full `html`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with
    `separator` in document order. Null, empty and boilerplate-only pages produce empty text. Malformed
    markup is parsed on a best-effort basis. Each row is processed independently, including duplicates.
    """

    @arrow_udf("string")
    def extract(documents: pa.Array) -> pa.Array:
        blocks = (
            extract_main_blocks(html.as_py() or "", window_lines, peak_threshold)
            for html in documents
        )
        return pa.array(map(separator.join, blocks), pa.string())

    return prepare_for_python_workers(pages).withColumn(
        "text", extract(make_valid_utf8("html"))
    )


def extract_main_blocks(
    html: str, window_lines: int = 3, peak_threshold: int = 400
) -> list[str]:
    """Return the text blocks of the highest-scoring segment, regardless of length, and its continuations.

    A continuation has the same container tag and classes, and a peak of at least `peak_threshold` or half the
    best segment's peak. With unnamed containers, it must reach `peak_threshold` and have at least half as much
    text. The article starts at its title, which is prepended if the layout separates it from the body.
    Segments inside `article` or `main` get a score boost and are never merged with segments outside them.
    """
    segments = _find_segments(extract_lines(html, window_lines), window_lines)
    if not segments:
        return []
    best = _select_best_segment(segments, peak_threshold)

    def is_continuation(segment: _Segment) -> bool:
        if segment.is_marked != best.is_marked:
            return False
        if best.frame:
            return segment.frame == best.frame and segment.peak >= min(
                peak_threshold, best.peak / 2
            )
        return (
            not segment.frame
            and segment.peak >= peak_threshold
            and 2 * segment.weight >= best.weight
        )

    selected_indices = [
        i
        for i, segment in enumerate(segments)
        if segment is best or is_continuation(segment)
    ]
    lines = [line for i in selected_indices for line in segments[i].lines]
    if selected_indices[0] and not _drop_lines_before_title(lines):
        heading = _drop_lines_before_title(segments[selected_indices[0] - 1].lines)
        # A title inside an `article` belongs to that article, not to the plain text that follows it.
        if heading and (lines[0].in_article or not heading[0].in_article):
            lines[:0] = [
                line for line in heading if line.is_title or line.weight >= _LEAD_CHARS
            ]
    if (
        2 * _total_weight(_drop_lines_before_title(lines)) > _total_weight(lines)
        and not lines[0].in_article
    ):
        lines = _drop_lines_before_title(lines)
    return [line.text for line in lines]


def _select_best_segment(segments: list[_Segment], peak_threshold: int) -> _Segment:
    """Choose between the best segment inside `article` or `main` and the best one outside.

    An inside segment with a title scores at least `peak_threshold`, regardless of length.
    """

    def score_segment(segment: _Segment) -> int:
        if not segment.is_marked:
            return segment.strength
        return max(
            segment.strength,
            _CONTENT_MARKUP_BOOST * segment.weight,
            peak_threshold if _drop_lines_before_title(segment.lines) else 0,
        )

    groups = (
        [segment for segment in segments if segment.is_marked == is_marked]
        for is_marked in (True, False)
    )
    return max(
        (max(group, key=lambda segment: segment.strength) for group in groups if group),
        key=score_segment,
    )


def _find_segments(lines: list[Line], window_lines: int) -> list[_Segment]:
    weights = [line.weight for line in lines]
    window_sums = [sum(weights[i : i + window_lines]) for i in range(len(lines))]
    segments = []
    for has_text, run in groupby(range(len(lines)), key=lambda i: window_sums[i] > 0):
        if has_text:
            indices = [i for i in run if weights[i]]
            start, end = indices[0], indices[-1] + 1
            segments.append(
                _Segment(
                    [line for line in lines[start:end] if line.text],
                    max(window_sums[start:end]),
                )
            )
    return segments


def _drop_lines_before_title(lines: list[Line]) -> list[Line]:
    return list(dropwhile(lambda line: not line.is_title, lines))


def _total_weight(lines: list[Line]) -> int:
    return sum(line.weight for line in lines)
