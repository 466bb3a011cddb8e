"""Extract the visible text of web pages in a single pass, without a shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmart.llm.html_layout import render_lines
from hearthmart.llm.html_tree import build_tree
from hearthmart.llm.tasks import (
    Batches,
    Columns,
    rebatch_by_size,
    map_batches,
    get_utf8_texts,
)


def extract_visible_text(html: str) -> str:
    return "\n".join(render_lines(build_tree(html)))


def extract_text(pages: DataFrame) -> DataFrame:
    """Extract the text of each page's ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    The text covers everything a browser would display, including navigation. Blocks get their own lines,
    paragraphs are separated by a blank line, list items are marked and indented, and table columns are aligned.
    Scripts, comments, the title, and elements hidden by an attribute or an inline style are excluded;
    style sheets are not applied.

    Null or empty HTML yields an empty string, and malformed HTML is parsed on a best-effort basis. Duplicate
    rows are preserved. Other columns are not read.
    """

    def extract_partition(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_size(batches):
            texts = pa.array(
                [
                    extract_visible_text(html.decode(errors="replace"))
                    for html in get_utf8_texts(batch)
                ],
                pa.string(),
            )
            yield {"page_id": batch["page_id"], "url": batch["url"], "text": texts}

    html_df = pages.selectExpr("bigint(page_id) AS page_id", "url", "html AS text")
    text_df = map_batches(
        html_df, extract_partition, "page_id long, url string, text string"
    )
    return text_df.withColumn("n_chars", F.length("text").cast("long"))
