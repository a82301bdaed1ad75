"""Near-duplicate detection using SimHash fingerprints and exact range search over vantage-point trees.

The upper levels of a tree, fitted on a sample, partition the distinct fingerprints into shards. Each
fingerprint is indexed in one home shard and probes the shards that its Hamming ball overlaps. A task
builds a local tree over a shard's fingerprints and streams the probes through it. The sample only
affects shard balance: every pair within the distance threshold is found.
"""

import itertools
import math
import sys
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, count, expr, lit, pmod, xxhash64

from skyledger.llm.text import document_text, document_join_condition, text_hash
from skyledger.llm.vantage import VantageTree, spanning_links
from skyledger.operators.graph.blocks import GROWING_EDGES_PER_BLOCK
from skyledger.operators.graph.components import connected_components
from skyledger.operators.joins import broadcast_if_small
from skyledger.scratch import materialize, workspace

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SHARD_FINGERPRINTS = 2**20

_HASH_SEED = 42
_SAMPLE_PER_SHARD = 32
_SHINGLE_BATCH_SIZE = 2**15
_PROBE_BATCH_SIZE = 2**18


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash from the bits that are set in over half of the shingles' XXH64 hashes.

    Shingles are word n-grams, with A to Z lowercased, joined by spaces. A text with too few
    words forms a single shingle, and a text with no words has a fingerprint of zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            itertools.islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(
            xxhash.xxh64_intdigest,
            map(b" ".join, shingles),
            itertools.repeat(_HASH_SEED),
        ),
        "<u8",
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_fingerprints: int = SHARD_FINGERPRINTS,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. ``component_id`` is the
    smallest id in the connected component, or null if all its ids are null. Null and empty texts have a
    fingerprint of zero and are matched like any other. Fingerprints are deduplicated before the search.
    Shards hold up to roughly ``shard_fingerprints``, and are fitted on a sample of 32 fingerprints each.
    """

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                fingerprint(text.as_buffer().to_pybytes(), shingle_words)
                for text in texts
            ],
            pa.int64(),
        )

    hashed = materialize(
        docs.select(
            "doc_id", text_hash(), simhash_udf(document_text()).alias("fingerprint")
        )
    )
    with workspace(docs.sparkSession) as save:
        distinct = save(
            hashed.groupBy("fingerprint").agg(
                F.min("doc_id").alias("first_id"), count("*").alias("n")
            )
        )
        links = link_fingerprints(
            distinct.select("fingerprint"), max_distance, shard_fingerprints
        )
        edges = links.selectExpr(
            "'' AS graph", "string(src) AS src", "string(dst) AS dst"
        )
        components = connected_components(edges, GROWING_EDGES_PER_BLOCK).selectExpr(
            "bigint(node) AS fingerprint", "bigint(component) AS component"
        )
        duplicates = distinct.join(components, "fingerprint", "left").where(
            "n > 1 OR component IS NOT NULL"
        )
        duplicates = save(
            duplicates.withColumn("component", coalesce("component", "fingerprint"))
        )
        labels = save(
            duplicates.groupBy("component").agg(F.min("first_id").alias("component_id"))
        )
        labelled = materialize(
            duplicates.join(broadcast_if_small(labels), "component").select(
                "fingerprint", "component_id"
            )
        )
    return hashed.join(broadcast_if_small(labelled), "fingerprint", "left").select(
        "doc_id",
        "text_hash",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by their ``near_duplicate_groups``, preserving all columns.

    The row with the smallest id in each group is kept. Rows tied on that id are all kept, except that
    rows with the same id and text are kept only once.
    """
    counts = groups.groupBy(
        "doc_id", "text_hash", expr("doc_id <=> component_id AS stays")
    ).count()
    duplicate_keys = materialize(counts.where("NOT stays OR count > 1"))
    unique_docs = docs.join(
        broadcast_if_small(duplicate_keys),
        document_join_condition(docs, duplicate_keys),
        "left_anti",
    )
    retained_keys = duplicate_keys.where("stays")
    if retained_keys.isEmpty():
        return unique_docs
    exact_duplicates = docs.join(
        broadcast_if_small(retained_keys),
        document_join_condition(docs, retained_keys),
        "left_semi",
    )
    return unique_docs.union(exact_duplicates.dropDuplicates(["doc_id", "text"]))


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_fingerprints: int = SHARD_FINGERPRINTS,
) -> DataFrame:
    """Return edges (``src``, ``dst``) over distinct fingerprints that give the same components as all near pairs."""
    spark = fingerprints.sparkSession
    total = fingerprints.count()
    n_shards = max(
        math.ceil(total / shard_fingerprints), spark.sparkContext.defaultParallelism
    )
    sample_size = n_shards * _SAMPLE_PER_SHARD
    sample_df = fingerprints.where(
        pmod(xxhash64("fingerprint"), lit(max(total, 1))) < sample_size
    )
    sample = np.sort(
        sample_df.limit(2 * sample_size).toArrow()["fingerprint"].to_numpy()
    )
    router = VantageTree(sample, _SAMPLE_PER_SHARD)

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            home_shards = np.empty(len(values), np.int32)
            for shard, indices in router.visits(values, 0):
                home_shards[indices] = shard
            for shard, indices in router.visits(values, max_distance):
                # Two neighbours each overlap the other's shard, so probing in one direction is enough.
                indices = indices[home_shards[indices] <= shard]
                columns = [
                    np.full(len(indices), shard, np.int32),
                    home_shards[indices] != shard,
                    values[indices],
                ]
                yield pa.record_batch(columns, ["shard", "is_visitor", "fingerprint"])

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for indexed, probes in _iter_shards(batches):
            for endpoints in spanning_links(indexed, probes, max_distance):
                yield pa.record_batch(list(endpoints), ["src", "dst"])

    routed = fingerprints.mapInArrow(
        route_to_shards, "shard int, is_visitor boolean, fingerprint long"
    )
    partitioned = routed.repartition(len(router.leaves), "shard").sortWithinPartitions(
        *routed.columns
    )
    return partitioned.mapInArrow(search_shards, "src long, dst long")


def _iter_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, Iterator[np.ndarray]]]:
    """Yield each shard's fingerprints to index and an iterator over its probes. The input must be sorted."""
    for _, groups in itertools.groupby(
        _iter_fingerprint_groups(batches), itemgetter(0)
    ):
        indexed, probes = [np.empty(0, np.int64)], ()
        for _, is_probe, values in groups:
            if is_probe:
                probes = itertools.chain([values], map(itemgetter(2), groups))
                break
            indexed.append(values)
        yield np.concatenate(indexed), _rebatch(probes)


def _iter_fingerprint_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bool, np.ndarray]]:
    for batch in batches:
        for (shard, is_probe), values in batch.to_pandas().groupby(
            ["shard", "is_visitor"]
        )["fingerprint"]:
            yield shard, is_probe, values.to_numpy()


def _rebatch(arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate arrays into larger batches to amortize each tree traversal over more queries."""
    buffer = []
    for values in arrays:
        buffer.append(values)
        if sum(map(len, buffer)) >= _PROBE_BATCH_SIZE:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)
