"""Main text extraction by diffing each web page against its nearest neighbour on the same host.

Pages with neighbouring paths usually share a template, so lines that appear in both, in the same
order, are treated as boilerplate. Pages are paired using a distributed sort of paths and line
hashes, which scales to hosts of any size.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.batches import make_elementwise_udf
from lanewise.llm.documents import sanitize_text
from lanewise.llm.html_lines import Line, extract_content_lines
from lanewise.operators.joins import join_summary
from lanewise.operators.timeline import Timeline
from lanewise.sources.staging import Staging, materialize

# Captures the host and path of a URL, excluding the user info, port, query and fragment.
_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)[^/?#]*([^?#]*)"

_RESULT_TYPE = pa.struct(
    [("text", pa.string()), ("paired_path", pa.string()), ("shared_lines", pa.int32())]
)

# A neighbour is treated as a duplicate of the article if diffing against it leaves at most this
# fraction of the text left by the other neighbour.
_DUPLICATE_THRESHOLD = 0.5


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url`, the main `text`, `paired_path` and `shared_lines` for each row.

    The text is the page's remaining blocks, joined by blank lines. Diffing alone would keep
    rotating ads and drop a paragraph quoted by both articles, so explicit markup takes precedence:
    marked boilerplate is always removed, and marked article prose is always kept.

    Null or empty `html` produces empty text. Only markup is used for a page that has no host, is
    the only page on its host, or is identical to its neighbours. Pages with the same path are never
    paired with each other; the one with the lowest id represents them. Duplicate rows are preserved.
    """
    parsed_pages = pages.select(
        "page_id",
        "url",
        sanitize_text("html").alias("html"),
        F.lower(F.regexp_extract("url", _URL_PATTERN, 1)).alias("host"),
        F.rtrim(
            F.regexp_extract(sanitize_text("url"), _URL_PATTERN, 2), F.lit("/")
        ).alias("path"),
    )
    paired = join_summary(
        parsed_pages, _find_neighbours(parsed_pages), "host", "path", how="left"
    )
    extract_udf = make_elementwise_udf(
        lambda page: _remove_shared_lines(**page), _RESULT_TYPE
    )
    page = F.struct("html", "path", "neighbours")
    return paired.select("page_id", "url", extract_udf(page).alias("result")).select(
        "page_id", "url", "result.*"
    )


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in `left` of an LCS with `right`, in linear space (Hirschberg, 1975)."""
    common = set(left) & set(right)
    indices = [i for i, item in enumerate(left) if item in common]
    left, right = [left[i] for i in indices], [item for item in right if item in common]
    min_length = min(len(left), len(right))
    if left[:min_length] == right[:min_length]:
        return indices[:min_length]
    head = right[: len(right) // 2]
    tail = right[len(right) // 2 :]
    split = np.argmax(
        _lcs_lengths(left, head) + _lcs_lengths(left[::-1], tail[::-1])[::-1]
    )
    return [indices[i] for i in longest_common_subsequence(left[:split], head)] + [
        indices[split + i] for i in longest_common_subsequence(left[split:], tail)
    ]


def _lcs_lengths(left: Sequence[int], right: Sequence[int]) -> np.ndarray:
    """Return the longest common subsequence length of `right` and each prefix of `left`."""
    items = np.array(left)
    lengths = np.zeros(len(left) + 1, np.int32)
    for item in right:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (items == item))
        )
    return lengths


def _find_neighbours(pages: DataFrame) -> DataFrame:
    """Return the previous and next `neighbours` (path and line hashes) per `host` and `path`."""
    hash_udf = make_elementwise_udf(
        lambda html: _hash_lines(extract_content_lines(html)), pa.list_(pa.int32())
    )
    outlines = (
        pages.where(F.col("host") != "")
        .select("host", "path", "page_id", hash_udf(F.col("html")).alias("lines"))
        .where(F.size("lines") > 0)
        .groupBy("host", "path")
        .agg(F.min(F.struct("page_id", "lines"))["lines"].alias("lines"))
        .select("host", "path", F.struct("path", "lines").alias("outline"))
    )
    with Staging(pages.sparkSession) as staging:
        by_path = Timeline.of(
            staging.store(outlines), ["host"], ["path"], staging.store
        )
        with_neighbours = (
            by_path.with_previous("before", "outline")
            .with_next("after", "outline")
            .rows
        )
        neighbours = F.array_compact(F.array("before", "after")).alias("neighbours")
        return materialize(with_neighbours.select("host", "path", neighbours))


def _hash_lines(lines: Sequence[Line]) -> list[int]:
    return [zlib.crc32(line.text.encode()) - 2**31 for line in lines]


def _remove_shared_lines(
    html: str, path: str, neighbours: list[dict] | None
) -> tuple[str, str | None, int]:
    """Remove lines shared with the nearest non-duplicate neighbour, except for article prose."""
    lines = extract_content_lines(html)
    hashes = _hash_lines(lines)
    total_length = sum(len(line.text) for line in lines)
    nearest_first = sorted(
        neighbours or [], key=lambda n: -len(commonprefix([path, n["path"]]))
    )
    alignments = []
    for neighbour in nearest_first:
        shared_indices = set(longest_common_subsequence(hashes, neighbour["lines"]))
        remaining = total_length - sum(len(lines[i].text) for i in shared_indices)
        alignments.append((remaining, neighbour["path"], shared_indices))

    min_remaining = _DUPLICATE_THRESHOLD * max(
        (remaining for remaining, _, _ in alignments), default=0
    )
    candidates = (
        alignment for remaining, *alignment in alignments if remaining > min_remaining
    )
    paired_path, shared_indices = next(candidates, (None, set()))
    main_lines = (
        line
        for i, line in enumerate(lines)
        if i not in shared_indices or line.is_article_prose
    )
    return (
        "\n\n".join(line.text for line in main_lines),
        paired_path,
        len(shared_indices),
    )
