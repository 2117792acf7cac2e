"""Extract the main text of web pages using per-host consensus.

Every page votes for the generalised tag-and-class path of its highest-scoring container, and Spark
counts the votes per host. A second pass extracts each page using its host's top paths, which
corrects pages where a teaser or a long comment thread outscores the article.

Only votes are shuffled, and they are aggregated map-side, so a huge host costs no more than many
small ones. The top paths are staged, and Spark broadcasts them only if their actual size is small.
"""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.outline import Element, Outline
from tillbook.llm.rows import deduplicate_by_key, text_or_empty
from tillbook.workspace import stage

# A host may use several templates. Keep up to PATHS_PER_HOST of its most-voted paths, each with at
# least MIN_VOTES votes and MIN_SHARE of the top path's vote count.
PATHS_PER_HOST = 4
MIN_VOTES = 2
MIN_SHARE = 0.25

# Fraction of a container's score that propagates to its parent.
_PARENT_SCORE_WEIGHT = 0.5

# Score multiplier for the headline's container, just enough to outscore the body nested in it.
_HEADLINE_FACTOR = 2.1

# Matches the names of containers that may repeat within one article.
_CONTENT_NAME_PATTERN = re.compile(
    r"article|body|chapter|content|entry|para|part|post|story|text"
)

# Tags that structure part of an article but never contain all of it.
_TEXT_STRUCTURE_TAGS = frozenset("blockquote dl figure ol ul".split())
_WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]{2,}|[^\S\x1c-\x20]")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract each page's article as newline-separated text blocks, without boilerplate.

    A block ends at a block-level tag or a ``br``, and whitespace inside it collapses to one space.
    Takes ``page_id``, ``url`` and ``html``. Returns ``page_id``, ``url``, ``text``, the ``path``
    that the text came from, and whether that path was chosen ``by_consensus``. A page that has no
    host, or none of its host's paths, falls back to its highest-scoring container, with ties broken
    by document order. Null HTML and pages without an article produce empty text. Rows with a null
    id are dropped, and the rest are deduplicated by id.
    """
    html = text_or_empty("html").alias("html")
    pages = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), html
    )
    pages = deduplicate_by_key(pages, "page_id", "html", "url").withColumn(
        "host", _parse_host(F.col("url"))
    )

    def extract_articles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        result_type = pa.struct(
            {"text": pa.string(), "path": pa.string(), "by_consensus": pa.bool_()}
        )
        for batch in batches:
            articles = map(
                main_text, batch["html"].to_pylist(), batch["paths"].to_pylist()
            )
            columns = [
                batch["page_id"],
                batch["url"],
                *pa.array(articles, result_type).flatten(),
            ]
            yield pa.record_batch(columns, ["page_id", "url", *result_type.names])

    pages_with_paths = pages.join(stage(select_top_paths(pages)), "host", "left")
    return pages_with_paths.mapInArrow(
        extract_articles,
        "page_id long, url string, text string, path string, by_consensus boolean",
    )


def _parse_host(url: Column) -> Column:
    host = F.regexp_extract(
        url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]+)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))


def select_top_paths(pages: DataFrame) -> DataFrame:
    """Return each host's top ``paths``, most voted first, from ``host`` and non-null ``html``."""

    def emit_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [
                _find_best_path(_score_containers(Outline(html)))
                for html in batch["html"].to_pylist()
            ]
            yield pa.record_batch(
                {"host": batch["host"], "path": pa.array(paths, pa.string())}
            )

    pages_with_host = pages.filter(F.col("host").isNotNull()).select("host", "html")
    votes = pages_with_host.mapInArrow(emit_votes, "host string, path string").dropna()
    vote_counts = votes.groupBy("host", "path").agg(F.count("*").alias("votes"))
    rank = F.row_number().over(
        Window.partitionBy("host").orderBy(F.desc("votes"), "path")
    )
    top_paths = (
        vote_counts.filter(F.col("votes") >= MIN_VOTES)
        .withColumn("place", rank)
        .filter(F.col("place") <= PATHS_PER_HOST)
        .groupBy("host")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "votes", "path"))).alias(
                "leading"
            ),
            F.max("votes").alias("most"),
        )
    )
    selected_paths = F.filter(
        "leading", lambda path: path.votes >= MIN_SHARE * F.col("most")
    )
    return top_paths.select("host", selected_paths["path"].alias("paths"))


def main_text(
    html: str, host_paths: Sequence[str] | None = None
) -> tuple[str, str | None, bool]:
    """Return a page's article text, its path, and whether that path came from ``host_paths``."""
    outline = Outline(html)
    scores = _score_containers(outline)
    page_paths = {container.path for container in scores}
    consensus_path = next(
        (path for path in host_paths or () if path in page_paths), None
    )
    path = _find_best_path(scores) if consensus_path is None else consensus_path

    article_elements = _find_containers_by_path(path, scores, outline)
    for element in outline.content:
        if element.parent in article_elements:
            article_elements.add(element)
    blocks = (
        "".join(text for owner, text in block if owner in article_elements)
        for block in outline.blocks
    )
    lines = (_WHITE_SPACE.sub(" ", block).strip(" ") for block in blocks)
    return "\n".join(filter(None, lines)), path, consensus_path is not None


def _score_containers(outline: Outline) -> dict[Element, float]:
    """Score candidate article containers by non-link text length, preserving document order."""
    scores = {
        node: node.characters - node.linked_characters for node in outline.content
    }
    for element in reversed(scores):
        if element.parent:
            weight = _PARENT_SCORE_WEIGHT if _is_candidate(element) else 1
            scores[element.parent] += weight * scores[element]
    headline_parents = {
        node.parent for node in scores if node.tag == "h1" and node.depth > 1
    }
    return {
        element: score * (_HEADLINE_FACTOR if element in headline_parents else 1)
        for element, score in scores.items()
        if _is_candidate(element)
    }


def _find_containers_by_path(
    path: str | None, scores: dict[Element, float], outline: Outline
) -> set[Element]:
    """Return the best container at ``path``, plus other matches that are sections or paragraphs.

    A path alone cannot distinguish unnamed siblings, such as the cells of a layout table.
    """
    matches = [container for container in scores if container.path == path]
    if len(matches) < 2:
        return set(matches)
    best = max(matches, key=scores.get)
    if _CONTENT_NAME_PATTERN.search(path.rpartition("/")[2].partition(".")[2]):
        return set(matches)
    block_parents = {node.parent for node in outline.content if node.block is node}
    paragraphs = {
        node
        for node in matches
        if node.parent is best.parent and node not in block_parents
    }
    return paragraphs if best in paragraphs and best.tag == "div" else {best}


def _is_candidate(element: Element) -> bool:
    return element.is_container and element.tag not in _TEXT_STRUCTURE_TAGS


def _find_best_path(scores: dict[Element, float]) -> str | None:
    """Return the path of the best container or its enclosing article; None if there is no text."""
    best = max(scores, key=scores.get)
    return (best.article or best).path if scores[best] > 0 else None
