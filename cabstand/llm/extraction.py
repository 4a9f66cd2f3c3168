"""Main text extraction from web pages, using a conditional random field to classify blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.llm.block_features import (
    shares_previous_container,
    extract_block_features,
)
from cabstand.llm.crf import LinearChainCRF, fit_crf
from cabstand.llm.dom import parse_blocks
from cabstand.llm.texts import map_texts
from cabstand.session import materialize


def _featurize_page(html: bytes) -> tuple[list[str], list[list[str]], list[bool]]:
    blocks, elements = parse_blocks(html.decode("utf-8-sig", errors="replace"))
    texts = [block.text for block in blocks]
    return (
        texts,
        extract_block_features(blocks, elements),
        shares_previous_container(blocks),
    )


def train_extractor(
    labelled_df: DataFrame, max_pages: int = 2_000, max_blocks: int = 200_000
) -> LinearChainCRF:
    """Train a CRF on ``html`` pages labelled with their main content texts in ``main_blocks``.

    Training uses a hash-based sample of at most ``max_pages`` whole pages and ``max_blocks``
    blocks in total. Rows with a null in either column are dropped, and the rest are
    deduplicated. Raises ``ValueError`` if the sample contains no blocks.
    """
    pages = labelled_df.select("html", "main_blocks").dropna()
    pages = pages.withColumn("lot", F.xxhash64(*pages.columns))
    sampled_hashes = pages.select("lot").distinct().orderBy("lot").limit(max_pages)
    sample = pages.join(F.broadcast(sampled_hashes), "lot").dropDuplicates(["lot"])
    featurized_pages = materialize(
        map_texts(
            sample.withColumnRenamed("html", "text"),
            _featurize_page,
            "texts array<string>, features array<array<string>>, bond array<boolean>",
        )
    )
    cumulative_blocks = F.sum(F.size("bond")).over(Window.orderBy("lot"))
    pages_within_limit = featurized_pages.select(
        "lot", cumulative_blocks.alias("blocks")
    ).filter(F.col("blocks") <= max_blocks)
    blocks = F.posexplode(F.arrays_zip("texts", "features", "bond")).alias(
        "place", "block"
    )
    is_main = F.array_contains("main_blocks", F.col("block.texts")).eqNullSafe(True)
    training_table = (
        featurized_pages.join(F.broadcast(pages_within_limit), "lot")
        .select("lot", "main_blocks", blocks)
        .select("lot", "place", "block.features", "block.bond", is_main.alias("label"))
        .toArrow()
    )
    if not len(training_table):
        raise ValueError("the labelled pages have no text to learn from")
    return fit_crf(
        training_table.sort_by([("lot", "ascending"), ("place", "ascending")])
    )


def extract_main_text(pages: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Extract the main text from ``html``; return ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, whitespace is collapsed, and blocks classified as main
    content are joined with single spaces. No shuffle is required.

    Null pages, empty pages and pages without main content produce an empty string. Long, deeply
    nested and malformed pages are parsed in full. Blocks with tied scores are excluded. Null ids
    and URLs pass through, and duplicate rows are preserved. Other columns are not read. Empty
    input returns an empty DataFrame.
    """

    def extract_page_text(html: bytes) -> tuple[str]:
        texts, features, same_container = _featurize_page(html)
        labels = model.decode(features, same_container)
        return (
            " ".join(
                text for text, is_main in zip(texts, labels, strict=True) if is_main
            ),
        )

    html_df = pages.select("page_id", "url", F.col("html").alias("text"))
    extracted = map_texts(html_df, extract_page_text, "text string")
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))
