"""The main text of HTML pages, chosen by boosted trees over their elements.

Trees rate every block element by its text density, its share of links, the
words in its attributes, its depth and its siblings.  The ratings are then
decoded from the top down, so that nothing is kept inside an element that is
dropped.
"""

from __future__ import annotations

import random
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.llm.boosting import fit, predict
from shoppulse.llm.dom import Page, consistent, describe
from shoppulse.llm.layouts import training_page
from shoppulse.llm.tables import read_table

#: Laid-out pages that the trees are trained on.
TRAINING_PAGES = 2500


def _with_main_text(page: Page) -> np.ndarray:
    """Which elements of a training page hold marked text."""
    holds = np.zeros(len(page.tags), bool)
    for element, text, _ in page.texts:
        holds[element] |= text.startswith("@")
    for k in range(len(holds) - 1, 0, -1):
        holds[page.parent[k]] |= holds[k]
    return holds


@lru_cache(maxsize=1)
def train(pages: int = TRAINING_PAGES, seed: int = 7) -> tuple[dict, dict]:
    """The scores of names and the trees, fitted to laid-out pages."""
    draw = random.Random(seed)
    laid_out = [Page(training_page(draw)) for _ in range(pages)]
    labels = [_with_main_text(page) for page in laid_out]
    seen = (Counter(), Counter())
    for page, holds in zip(laid_out, labels):
        for tag, words, held in zip(page.tags, page.names, holds):
            seen[int(held)].update({f"<{tag}>", *words})
    # Rare names stay near 0, so that the trees cannot learn pages by heart.
    scores = {w: float(np.log((seen[1][w] + 2) / (seen[0][w] + 2)))
              for w in {*seen[0], *seen[1]} if seen[0][w] + seen[1][w] >= 20}
    x = np.concatenate([describe(page, scores) for page in laid_out])
    return scores, fit(x, np.concatenate(labels).astype(float))


def main_texts(sources: list[str | None], scores: dict, trees: dict) -> list[str]:
    """The main text of each page, blocks joined by line feeds; empty if there is none."""
    pages = [Page(source or "") for source in sources]
    found, start = [], 0
    p = predict(trees, np.concatenate([describe(page, scores) for page in pages])) if pages else ()
    for page in pages:
        chosen = consistent(page, p[start:start + len(page.tags)])
        start += len(page.tags)
        found.append("\n".join(text for element, text, _ in page.texts if chosen[element]))
    return found


def with_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text, in place of their HTML.

    A null or empty page has an empty text.
    """
    scores_and_trees = pages.sparkSession.sparkContext.broadcast(train())
    rows = pages.select(*[c for c in pages.columns if c not in (html_col, "text")],
                        F.col(html_col).cast("string").alias("text"))

    def extract(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(main_texts(part.column("text").to_pylist(), *scores_and_trees.value),
                                                  pa.string())], part.schema.names)

    return rows.mapInArrow(extract, rows.schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text``, ``n_chars``."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return with_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
