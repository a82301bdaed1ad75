"""Settings shared by the queries and the pipeline: the target mixture, the tokenizer and the sequence length."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from skyledger.llm.domains import fit_classifier
from skyledger.llm.mixing import plan_mixture
from skyledger.llm.packing import pack
from skyledger.llm.tokens import cut_into_pieces
from skyledger.operators.joins import broadcast_if_small
from skyledger.sources.files import escape_glob

# Each domain's share of the training tokens.
DOMAIN_WEIGHTS = {"en": 0.5, "de": 0.175, "fr": 0.175, "es": 0.15, "junk": 0.0}
MAX_EPOCHS = 4.0

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_ID = 0


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a dataset directory without enforcing a schema."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def plan_language_mixture(
    docs: DataFrame, labels: DataFrame, max_rate: float
) -> DataFrame:
    """Run ``plan_mixture`` for ``DOMAIN_WEIGHTS`` with a classifier trained on the labelled documents.

    A document's training label is its ``lang`` if its ``quality`` is 1, and ``junk`` if it is 0.
    """
    labelled = docs.select("doc_id", "text", "lang").join(
        broadcast_if_small(labels.select("doc_id", "quality")), "doc_id"
    )
    domain = when(col("quality") == 0, "junk").when(col("quality") == 1, col("lang"))
    classifier = fit_classifier(
        labelled.withColumn("domain", domain), list(DOMAIN_WEIGHTS)
    )
    return plan_mixture(docs, classifier, DOMAIN_WEIGHTS, max_rate)


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Tokenize, chunk and pack ``docs`` using the tokenizer in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = cut_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_ID, by_word=True, with_ids=with_ids
    )
    return pack(pieces, SEQUENCE_TOKENS)
