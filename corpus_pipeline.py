"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py DATASET OUTPUT [--stages FOLDER]

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns, regardless of their names. Null text is treated as empty, a
null id is treated as a regular id, and empty input produces empty output.
"""

import argparse
import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from skyledger.llm import line_dedup, mixing, quality, recipe, simhash
from skyledger.llm.stages import StageTables
from skyledger.llm.text import WORD_PATTERN
from skyledger.scratch import materialize, workspace
from skyledger.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null or empty text. Duplicate rows get the same result."""
    return quality.keep_passing(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, drop documents with no words left, and recompute ``n_chars``.

    Duplicate rows tie in the ordering, so they keep the same lines.
    """
    cleaned_df = line_dedup.remove_similar_lines(docs).filter(
        col("text").rlike(WORD_PATTERN)
    )
    return (
        cleaned_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate to exactly one row per SimHash group, keeping the document with the smallest id."""
    return simhash.deduplicate_by_group(docs, simhash.near_duplicate_groups(docs))


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample the domains that exceed their target weight.

    Documents are never upsampled, as that would reintroduce duplicates. Existing duplicate rows are
    kept or dropped together. If no document is labelled, all rows are kept.
    """
    labels_df = recipe.read_corpus_table(spark, data_dir, "labels")
    return mixing.apply_mixture(
        docs, recipe.plan_language_mixture(docs, labels_df, max_rate=1.0)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize every row, split long documents, and assign each piece a position in a sequence."""
    return recipe.pack_documents(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mix_to_target_weights", mix_domains),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the dataset's ``documents``, materializing intermediate results as Parquet."""
    docs = recipe.read_corpus_table(spark, data_dir, "documents")
    *preprocessing_stages, (_, last_stage) = STAGES
    with workspace(spark) as save:
        for _, stage in preprocessing_stages:
            docs = save(stage(spark, docs, data_dir))
        return materialize(last_stage(spark, docs, data_dir))


def run_resumably(
    spark: SparkSession, data_dir: str, stage_dir: str
) -> dict[str, DataFrame]:
    """Like ``run``, but persist each stage's output under ``stage_dir`` and return them by name, in stage order.

    A rerun with the same corpus and directory skips completed stages.
    """
    stage_tables = StageTables(
        spark,
        stage_dir,
        [f"{data_dir}/{table}.parquet" for table in ("documents", "labels")],
    )
    docs = recipe.read_corpus_table(spark, data_dir, "documents")
    outputs = {}
    for name, stage in STAGES:
        docs = outputs[name] = stage_tables.read_or_build(
            name, partial(stage, spark, docs, data_dir)
        )
    return outputs


def main() -> None:
    """Run the pipeline from the command line. With ``--stages``, also print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Filter, de-duplicate, mix and pack a corpus."
    )
    parser.add_argument(
        "dataset", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    parser.add_argument(
        "--stages",
        help="keep each stage's table in this folder, and resume from those already there",
    )
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    if args.stages:
        outputs = run_resumably(spark, args.dataset, args.stages)
        print(json.dumps({name: df.count() for name, df in outputs.items()}))
        *_, packed_df = outputs.values()
    else:
        packed_df = run(spark, args.dataset)
    packed_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
