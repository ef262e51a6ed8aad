"""Main text extraction from HTML pages based on line-level text density.

Stripping the markup leaves lines of text, with blank lines at container boundaries. Line lengths are
summed over a sliding window. The sum rises above a threshold where an article starts and drops to
zero where it ends. The text between those points is kept.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegate.llm.frames import configure_workers
from pulsegate.llm.html_lines import Line, strip_markup

WINDOW_LINES = 2

# A window is dense at this many characters, or at the page's maximum window sum if that is lower.
DENSITY_THRESHOLD_CHARS = 80

# Another region is included in the article if it has at least this fraction of the main region's text.
MIN_REGION_RATIO = 0.5

# An article element without a headline is trusted if it has at least this fraction of the page's text.
MIN_DECLARED_CONTENT_RATIO = 0.2


class _DenseRegion(NamedTuple):
    """A dense line range from `surge` (inclusive) to `dive` (exclusive), with character counts per container."""

    surge: int
    dive: int
    chars: Counter[int]
    has_headline: bool


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add or replace the `text` column by applying `main_text` to each row's full `html`.

    Null, empty and textless pages yield an empty string. Rows are processed independently, so duplicate
    rows get the same result. All other columns pass through.
    """

    def extract_text(column: pa.Array) -> pa.Array:
        decoded_pages = (
            (page.as_py() or b"").decode("utf-8-sig", "replace")
            for page in column.cast(pa.large_binary())
        )
        return pa.array([main_text(html) for html in decoded_pages], pa.string())

    configure_workers(pages.sparkSession)
    return pages.withColumn(
        "text", F.arrow_udf(extract_text, "string")(F.col("html").cast("string"))
    )


def main_text(html: str) -> str:
    """Return the article's text blocks in page order, separated by blank lines.

    Character references are decoded, and whitespace within a block is collapsed to a single space.
    """
    layout = _insert_container_gaps(_select_candidate_lines(strip_markup(html)))
    lengths = [_count_prose_chars(line) if line else 0 for line in layout]
    regions = []
    for region_start, region_end in _find_dense_regions(lengths):
        lines, char_counts = (
            list(filter(None, layout[region_start:region_end])),
            Counter(),
        )
        for line in lines:
            char_counts[line.scope.container] += _count_prose_chars(line)
        regions.append(
            _DenseRegion(
                region_start,
                region_end,
                char_counts,
                len(lines) > 1 and any(line.is_headline for line in lines),
            )
        )
    if not regions:
        return ""
    start, end = _find_article_bounds(regions)
    article_lines = [
        line
        for line, length in zip(layout[start:end], lengths[start:end], strict=True)
        if length
    ]
    if not any(line.is_headline for line in article_lines):
        # A headline in its own container is too short to reach the density threshold.
        preceding_lines = [line for line in layout[:start] if line][-WINDOW_LINES:]
        article_lines = [
            line for line in preceding_lines if line.is_headline
        ] + article_lines
    return "\n\n".join(line.text for line in article_lines)


def _find_dense_regions(lengths: Sequence[int]) -> Iterator[tuple[int, int]]:
    """Yield (first text line, exclusive end) for each run of non-zero window sums that reaches the threshold."""
    prefix_sums = [0, *accumulate(lengths)]
    window_sums = [
        prefix_sums[min(line + WINDOW_LINES, len(lengths))] - prefix_sums[line]
        for line in range(len(lengths))
    ]
    threshold, start = (
        max(1, min(DENSITY_THRESHOLD_CHARS, max(window_sums, default=0))),
        0,
    )
    for _, run in groupby(window_sums, bool):
        run_sums = list(run)
        if max(run_sums) >= threshold:
            yield next(
                line for line in range(start, len(lengths)) if lengths[line]
            ), start + len(run_sums)
        start += len(run_sums)


def _find_article_bounds(regions: Sequence[_DenseRegion]) -> tuple[int, int]:
    """Return the line range covering the main region and regions that share a container with it or are large enough.

    If a region has a headline, the article starts there. Other regions are measured by their largest
    container, which excludes long runs of short comments.
    """
    main_region = max(
        regions, key=lambda region: (region.has_headline, region.chars.total())
    )
    min_chars = MIN_REGION_RATIO * main_region.chars.total()
    selected = [
        region
        for region in regions
        if region.chars.keys() & main_region.chars.keys()
        or max(region.chars.values()) >= min_chars
    ]
    return (
        main_region.surge if main_region.has_headline else selected[0].surge
    ), selected[-1].dive


def _select_candidate_lines(lines: list[Line]) -> list[Line]:
    """Return the lines that the markup declares as content if they are plausible, otherwise all lines."""
    if {line.scope.is_enclosed for line in lines if line.is_headline} != {True}:
        lines = [line for line in lines if not line.scope.is_enclosed] or lines
    headline_articles = {
        line.scope.article for line in lines if line.is_headline and line.scope.article
    }
    article_lines = [
        line
        for line in lines
        if (
            line.scope.article in headline_articles
            if headline_articles
            else line.scope.article
        )
    ]
    min_chars = MIN_DECLARED_CONTENT_RATIO * sum(map(_count_prose_chars, lines))
    for candidates in (
        article_lines,
        [line for line in lines if line.scope.is_declared],
    ):
        if candidates and (
            any(line.is_headline for line in candidates)
            or sum(map(_count_prose_chars, candidates)) >= min_chars
        ):
            return candidates
    return lines


def _insert_container_gaps(lines: list[Line]) -> list[Line | None]:
    """Insert blank lines (`None`) between containers.

    No gaps are left inside an article element, even for its menus, or between parts of the same text:
    containers with the same `make` that share a name or contain one line each.
    """
    lines = [
        line for line in lines if _count_prose_chars(line) or not line.scope.article
    ]
    line_counts = Counter(line.scope.container for line in lines)
    layout = lines[:1]
    for prev_line, line in pairwise(lines):
        prev_scope, scope = prev_line.scope, line.scope
        both_single_line = (
            line_counts[prev_scope.container] == line_counts[scope.container] == 1
        )
        is_continuation = prev_scope.make == scope.make and (
            scope.is_named or both_single_line
        )
        if not is_continuation and not (
            scope.article and scope.article == prev_scope.article
        ):
            layout += [None] * min(line.distance, WINDOW_LINES)
        layout.append(line)
    return layout


def _count_prose_chars(line: Line) -> int:
    """Count non-link characters. A line of mostly links is navigation and counts as 0, unless marked as prose."""
    prose_chars = len(line.text) - line.link_chars
    if line.is_marked_as_prose:
        return max(prose_chars, 1)
    return prose_chars if prose_chars >= line.link_chars else 0
