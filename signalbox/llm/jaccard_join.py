"""Self-join a corpus on the Jaccard similarity of word shingles.

1. Deduplicate identical texts, keeping a count of copies.
2. Bucket texts by MinHash signature band (LSH) and prune unlikely pairs with a Bayesian test. The
   connected components of the remaining candidate pairs form candidate groups.
3. Fetch only the texts in a candidate group, and verify their pairs with exact Jaccard similarity.
4. Cluster texts by the connected components of the verified links.

No step emits the full list of pairs. Each task compares two size-bounded blocks of a bucket or
candidate group, and returns each text's link count and one edge that preserves connectivity. Each
member is first compared with its group's leader. Members close to the leader form the core and are
linked without pairwise comparison, so a large group of near-identical texts takes linear time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.llm.bloom import BloomFilteredTable
from signalbox.llm.columns import doc_id, unique_column_name
from signalbox.llm.minhash import SIGNATURE_VALUE_BYTES, MinHashSimilarity
from signalbox.llm.text_arrays import pieces
from signalbox.operators.graph import components_from_edges
from signalbox.session import materialize, materialize_and_clean_up

_LINK_SCHEMA = "source long, target long, links long"


@dataclass(frozen=True)
class BlockSize:
    """Approximate size limits for each of the two blocks that a task compares."""

    rows: int = 512
    bytes: int = 2 << 20


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: MinHashSimilarity = MinHashSimilarity(),
    block: BlockSize = BlockSize(),
) -> DataFrame:
    """Return ``doc_id, class_id, n_links, n_rows`` for each document in ``docs``.

    ``n_links`` counts the other documents similar to this one, including exact duplicates. A
    cluster is a connected component of the links, and ``class_id`` is its lowest ``doc_id``. There
    are no false positive links. A pair exactly at the threshold is missed with a probability of a
    few times the tolerance.

    Words are lowercased and compared over the full text. A text shorter than a shingle counts as
    one shingle; a null text or a text without words has no links. Rows sharing an id are counted in
    ``n_rows`` and treated as one document, using the text with the lowest digest. Rows with a null
    id are dropped. Empty input gives an empty result. Other columns are ignored.
    """
    return materialize_and_clean_up(
        docs.sparkSession, lambda: _assign_clusters(docs, similarity, block)
    )


def deduplicate_by_jaccard(
    docs: DataFrame, similarity: MinHashSimilarity = MinHashSimilarity()
) -> DataFrame:
    """Keep one lowest-id row per `cluster_near_duplicates` cluster, plus all rows with a null id."""
    duplicates = cluster_near_duplicates(docs, similarity).filter(
        "doc_id != class_id OR n_rows > 1"
    )
    unique_docs = BloomFilteredTable(duplicates.selectExpr("doc_id AS key")).without(
        docs, F.col("doc_id")
    )
    repeated_ids = BloomFilteredTable(
        duplicates.filter("doc_id = class_id").selectExpr("doc_id AS key")
    )
    if repeated_ids.entries.isEmpty():
        return unique_docs
    entry_col = unique_column_name(docs, "entry")
    repeated_rows = repeated_ids.matches(docs, F.col("doc_id"), entry_col).drop(
        entry_col
    )
    deduplicated = repeated_rows.groupBy("doc_id").agg(
        F.min_by(F.struct("*"), _text_digest()).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _text_digest() -> Column:
    return F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("digest")


def _assign_clusters(
    docs: DataFrame, similarity: MinHashSimilarity, block: BlockSize
) -> DataFrame:
    docs = docs.select(doc_id(), "text").filter("doc_id IS NOT NULL")
    row_signatures = docs.select("doc_id", _text_digest(), "text").mapInArrow(
        partial(_compute_signatures, similarity),
        "doc_id long, digest binary, signature binary",
    )
    doc_signatures = materialize(
        row_signatures.groupBy("doc_id")
        .agg(
            F.min(F.struct("digest", "signature")).alias("own"),
            F.count("*").alias("n_rows"),
        )
        .select("doc_id", "own.*", "n_rows")
    )
    distinct_texts = materialize(
        doc_signatures.filter("signature IS NOT NULL")
        .groupBy("digest", "signature")
        .agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    )
    spark = docs.sparkSession
    groups = materialize_and_clean_up(
        spark, lambda: _find_candidate_groups(distinct_texts, similarity, block)
    )
    links = materialize_and_clean_up(
        spark,
        lambda: _verify_links(
            _fetch_texts(docs, distinct_texts.join(groups, "id")), similarity, block
        ),
    )
    degrees = links.groupBy(F.col("source").alias("id")).agg(
        F.sum("links").alias("links")
    )
    text_clusters = materialize(
        distinct_texts.join(
            components_from_edges(links).toDF("id", "class_id"), "id", "left"
        )
        .join(degrees, "id", "left")
        .selectExpr(
            "digest",
            "coalesce(class_id, id) AS class_id",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
    )
    return doc_signatures.join(text_clusters, "digest", "left").selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
        "n_rows",
    )


def _compute_signatures(
    similarity: MinHashSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        signatures = similarity.signatures(batch["text"])
        yield batch.drop_columns("text").append_column("signature", signatures)


def _find_candidate_groups(
    texts: DataFrame, similarity: MinHashSimilarity, block: BlockSize
) -> DataFrame:
    """Return each text ``id`` in a candidate pair, with its connected component as ``group``."""
    band_bytes = similarity.band_values * SIGNATURE_VALUE_BYTES
    bucket_keys = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
        )
        for band in range(similarity.hashes // similarity.band_values)
    ]
    bucket_assignments = texts.select(
        "id", F.explode(F.array(*bucket_keys)).alias("group")
    )
    # Near-duplicates collide in most bands, so deduplicate buckets that have the same members.
    buckets = materialize(
        bucket_assignments.groupBy("group")
        .agg(F.min("id").alias("leader"), F.bit_xor(F.xxhash64("id")).alias("members"))
        .filter(F.col("members") != F.xxhash64("leader"))
        .groupBy("leader", "members")
        .agg(F.min("group").alias("group"))
        .drop("members")
    )
    signatures = texts.select("id", "signature")
    members = materialize(
        bucket_assignments.join(buckets.hint("shuffle_hash"), "group")
        .join(signatures.toDF("leader", "leader_signature"), "leader")
        .join(signatures, "id")
        .select("group", "id", "leader", "signature", "leader_signature")
        .mapInArrow(
            partial(_screen_against_leader, similarity),
            "group long, id long, leader long, signature binary, core boolean",
        )
    )

    def link_candidates(tile: pa.Table) -> pa.Table:
        return _build_spanning_forest(
            tile, *_find_candidate_pairs(tile, similarity), np.ones(tile.num_rows)
        )

    tile_edges = _compare_blocks(members, "signature", block, link_candidates).drop(
        "links"
    )
    edges = tile_edges.union(members.filter("core").select("id", "leader"))
    return components_from_edges(edges).toDF("id", "group")


def _screen_against_leader(
    similarity: MinHashSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        signature_matrix = similarity.matrix(
            pa.chunked_array([batch["signature"], batch["leader_signature"]])
        )
        rows = np.arange(batch.num_rows)
        is_core = np.isin(
            rows, similarity.survivors(signature_matrix, rows, rows + batch.num_rows)
        )
        yield batch.drop_columns("leader_signature").append_column(
            "core", pa.array(is_core)
        )


def _fetch_texts(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join ``candidates`` to their texts. The rest of the corpus is scanned but not shuffled."""
    lookup = BloomFilteredTable(candidates.withColumn("key", F.col("id")))
    matched = lookup.matches(docs, F.col("doc_id"), "entry").filter(
        F.col("entry.digest") == _text_digest()
    )
    return (
        matched.select("entry.*", "text").drop("key", "digest").dropDuplicates(["id"])
    )


def _verify_links(
    candidates: DataFrame, similarity: MinHashSimilarity, block: BlockSize
) -> DataFrame:
    """Verify candidate pairs and return edges that preserve the connectivity of the verified links.

    Summing ``links`` by ``source`` gives each text's link count.
    """
    candidates = materialize(candidates)
    # The most duplicated text is most likely the original, and so the closest to all the others.
    leader = F.max_by(F.struct("id", "text"), F.struct("copies", F.bitwise_not("id")))
    leaders = materialize(candidates.groupBy("group").agg(leader.alias("leader")))
    members = materialize(
        candidates.join(leaders, "group")
        .withColumns(
            {"leader_text": F.col("leader.text"), "leader": F.col("leader.id")}
        )
        .select("group", "id", "leader", "copies", "signature", "text", "leader_text")
        .mapInArrow(
            partial(_verify_against_leader, similarity),
            "group long, id long, leader long, copies long, signature binary, text string,"
            "core boolean",
        )
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        left, right = _find_candidate_pairs(tile, similarity)
        is_similar = similarity.exact(tile["text"], left, right) >= similarity.threshold
        return _build_spanning_forest(
            tile, left[is_similar], right[is_similar], tile["copies"].to_numpy()
        )

    core_members = members.filter("core")
    core_totals = materialize(
        core_members.groupBy("group").agg(F.sum("copies").alias("total"))
    )
    core_links = core_members.join(core_totals, "group").selectExpr(
        "id", "leader", "total - copies"
    )
    return _compare_blocks(members, "text", block, verify_tile).union(core_links)


def _verify_against_leader(
    similarity: MinHashSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Flag texts within half the distance threshold of their leader as ``core``.

    Jaccard distance satisfies the triangle inequality, so a group's core texts are all linked.
    """
    for batch in pieces(batches):
        rows = np.arange(batch.num_rows)
        leaders = batch["leader_text"].dictionary_encode()
        texts = pa.chunked_array([batch["text"], leaders.dictionary])
        leader_similarity = similarity.exact(
            texts, rows, batch.num_rows + leaders.indices.to_numpy()
        )
        is_core = pa.array(leader_similarity >= (1 + similarity.threshold) / 2)
        yield batch.drop_columns("leader_text").append_column("core", is_core)


def _compare_blocks(
    members: DataFrame,
    payload_col: str,
    block_size: BlockSize,
    compare: Callable[[pa.Table], pa.Table],
) -> DataFrame:
    """Split each group into blocks and ``compare`` every block pair that has a non-core block."""

    def count_blocks(condition: Column) -> Column:
        total_bytes = F.sum(F.when(condition, F.octet_length(payload_col)))
        return F.ceil(
            F.greatest(
                F.count_if(condition) / block_size.rows, total_bytes / block_size.bytes
            )
        )

    is_core = F.col("core")
    n_outer = F.col("outer_blocks")
    n_core = F.col("core_blocks")
    block_counts = members.groupBy("group").agg(
        count_blocks(~is_core).alias("outer_blocks"),
        count_blocks(is_core).alias("core_blocks"),
    )
    id_hash = F.xxhash64("id")
    block_id = F.when(is_core, n_outer + F.pmod(id_hash, n_core)).otherwise(
        F.pmod(id_hash, n_outer)
    )
    paired_block_ids = F.sequence(
        F.lit(0), F.when(is_core, n_outer).otherwise(n_outer + n_core) - 1
    )
    return (
        members.join(materialize(block_counts.filter(n_outer > 0)), "group")
        .select(
            *members.columns,
            block_id.alias("block"),
            F.explode(paired_block_ids).alias("other"),
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("other", "leader", "core")
        .groupBy("group", "low", "high")
        .applyInArrow(compare, _LINK_SCHEMA)
    )


def _find_candidate_pairs(
    tile: pa.Table, similarity: MinHashSimilarity
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs, across two blocks or within one, that pass the Bayesian test."""
    if tile["low"][0] == tile["high"][0]:
        left, right = np.triu_indices(tile.num_rows, 1)
    else:
        in_low_block = tile["block"].to_numpy() == tile["low"][0].as_py()
        left, right = np.nonzero(in_low_block[:, None] & ~in_low_block)
    passed = similarity.survivors(similarity.matrix(tile["signature"]), left, right)
    return left[passed], right[passed]


def _build_spanning_forest(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, copies: np.ndarray
) -> pa.Table:
    """Reduce pairs to one row per linked text, with its component root and link count."""
    n_rows = tile.num_rows
    degrees = np.bincount(left, copies[right], n_rows) + np.bincount(
        right, copies[left], n_rows
    )
    root = np.arange(n_rows)
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
    ids = tile["id"].to_numpy()
    linked_rows = np.flatnonzero(degrees)
    link_counts = degrees[linked_rows].astype(np.int64)
    return pa.table(
        {
            "source": ids[linked_rows],
            "target": ids[root[linked_rows]],
            "links": link_counts,
        }
    )
