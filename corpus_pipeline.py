"""From raw documents to packed training sequences, in five stages.

Each stage takes the previous stage's output and the corpus folder, which contains ``labels`` and
``benchmark``. All but the last return the columns of ``documents``; extra columns are dropped
regardless of name. Every stage returns empty output for empty input and processes texts of any
length without truncation.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from cabstand.llm.corpus import DOCUMENT_COLUMNS, read_table
from cabstand.llm.decontamination import drop_contaminated
from cabstand.llm.packing import pack_documents
from cabstand.llm.quality import drop_low_quality
from cabstand.llm.sanitisation import sanitise
from cabstand.llm.simhash import drop_near_duplicates
from cabstand.llm.tokens import tokenize
from cabstand.session import build_session, create_scratch_folder, spill
from cabstand.sources.paths import StorePath


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, with thresholds calibrated on ``docs`` labels.

    Null and empty texts are dropped. A null language forms its own stratum, and nulls in other
    columns have no effect. Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "labels")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each near-duplicate group.

    Null and empty texts form one group. Exact duplicates and ties are also reduced to one row.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages.

    Null and empty texts are kept. Each row, including duplicates, is evaluated on its text alone.
    """
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact identifiers and terms that reveal them, updating ``n_chars`` for modified texts.

    All rows are kept, including duplicates. Rows with nothing to redact, such as those with null
    or empty text, are unchanged in every column.
    """
    return sanitise(docs.select(*DOCUMENT_COLUMNS), length_column="n_chars")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into 2048-token sequences and return one row per document chunk.

    Each chunk includes its token ``ids``, so the sequences can be assembled from the result alone.
    A null or empty text yields only its EOS token. Rows with null or duplicate IDs are all packed.
    """
    return pack_documents(tokenize(docs), capacity=2048)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage.

    If ``output_dir`` is set, the results are retained there in subfolders named after the stages.
    """
    folder = (
        StorePath.at(spark, output_dir)
        if output_dir
        else create_scratch_folder(spark, "corpus")
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = spill(stage(spark, docs, sf_dir), folder / name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "sf_dir", metavar="corpus", help="the folder with the Parquet tables"
    )
    parser.add_argument("output", help="a new folder for the results of the stages")
    options = parser.parse_args()
    run(build_session(), options.sf_dir, options.output)
