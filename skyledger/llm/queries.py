"""Queries that apply each corpus operator to a dataset directory with its production settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding), each as ``<table>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
    transform,
)

from skyledger.llm import (
    line_dedup,
    neighbours,
    ppm,
    pseudonyms,
    quality,
    recipe,
    secrets,
    simhash,
    unigram,
)
from skyledger.llm.recipe import read_corpus_table
from skyledger.llm.text import repeat_rows
from skyledger.llm.warc.pages import archive_pages, list_pages
from skyledger.scratch import new_scratch_path

# Spark redacts settings with "secret" in their name from its logs and web UI.
PSEUDONYM_KEY_SETTING = "spark.skyledger.pseudonyms.secret"
LEDGER_SETTING = "spark.skyledger.scan.ledger"

# This key is public so that trial runs are reproducible. Pseudonyms generated with it are not secure.
TRIAL_KEY = "trial run"

NEIGHBOURS = 20
QUERY_ID_DIVISOR = 20
FOLDS, HELD_OUT_FOLD = 7, 2


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the card, account and phone numbers, addresses and dates in every document."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, TRIAL_KEY)
    return pseudonyms.pseudonymize(read_corpus_table(spark, data_dir, "documents"), key)


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, and its sampling rate and copy count for the target mixture."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    plan = recipe.plan_language_mixture(docs, labels, recipe.MAX_EPOCHS)
    return repeat_rows(plan, col("n_rows")).drop("text_hash", "n_rows")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    return quality.assess_quality(read_corpus_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC files, with duplicate payloads as revisit records, and list the archived pages."""
    archive_dir = new_scratch_path(spark, "archives")
    archive_pages(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return list_pages(spark, archive_dir)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for every 20th id, excluding self-matches."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_ID_DIVISOR == 0)
    return neighbours.search(neighbours.build_index(vectors), queries, NEIGHBOURS)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near duplicates of earlier lines from every text, and report the removed line numbers."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = line_dedup.remove_similar_lines(docs, report_as="removed_lines")
    return cleaned.withColumn("n_removed", size("removed_lines").cast("long"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under PPM and a unigram baseline, both trained on six of seven folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = coalesce(
        crc32(col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD, lit(False)
    )
    unigram_model = unigram.train_unigram(docs.filter(~held_out))
    unigram_scores = unigram.score_unigram(docs, unigram_model).withColumnRenamed(
        "score", "base_score"
    )
    ppm_scores = ppm.score_ppm(docs, ppm.train_ppm(docs.filter(~held_out)))

    def add_join_key(scores: DataFrame) -> DataFrame:
        return scores.withColumn("key", struct("doc_id", "text_hash"))

    joined = add_join_key(unigram_scores).join(
        add_join_key(ppm_scores).select("key", "score", "bits_per_byte"), "key"
    )
    return repeat_rows(joined, col("n_rows")).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(unigram_model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the secrets in each document. If a ledger directory is configured, later runs scan only new texts."""
    ledger_dir = spark.conf.get(LEDGER_SETTING, None) or new_scratch_path(
        spark, "ledger"
    )
    scanned = secrets.scan_versions(
        read_corpus_table(spark, data_dir, "documents"), ledger_dir, keys=["doc_id"]
    )
    base_kinds = [rule.kind for rule in secrets.BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document chunk after packing into 2048-token training sequences."""
    return recipe.pack_documents(read_corpus_table(spark, data_dir, "documents"))
