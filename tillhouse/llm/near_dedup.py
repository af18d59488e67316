"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Identical shingle sets are deduplicated to one representative, so copies add no further cost.
2. Chosen-path trees generate candidate links, whose connected components are called families.
3. Each family's texts are fetched once and compared on their full sets, in blocks of bounded size.

No step enumerates all pairs in a group. Each task emits only enough links to connect its matches.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    min_by,
    monotonically_increasing_id,
)
from xxhash import xxh3_128_digest

from tillhouse.llm.batches import Batches, map_batches, slice_by_text_bytes
from tillhouse.llm.chosen_path import (
    ForestConfig,
    find_candidate_links,
    assign_final_nodes,
)
from tillhouse.llm.columns import DOCUMENT_KEY, select_key_and_text
from tillhouse.llm.families import SimilarityVerifier
from tillhouse.llm.links import find_component_roots
from tillhouse.llm.shingles import (
    compute_minhash_signature,
    compute_shingle_sets,
    signature_to_sketch,
)
from tillhouse.operators.joins import null_safe_join, lookup
from tillhouse.session import materialize, release, replace_materialized

_SIGNATURE_SCHEMA = "doc_id long, text_hash long, n_shingles long, content binary, tokens binary, sketch binary"


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    *,
    recall: float = 0.99999,
    leaf_size: int = 256,
    block_size: int = 1024,
) -> DataFrame:
    """Link documents with a similarity of at least ``min_percent`` and assign component ids.

    Every link is verified on the full shingle sets. A text that is null or has no words has an empty
    set and is never linked. A row with a null id is not linked either: it is kept, with a null
    component. Duplicate rows get the same result, and different texts with the same id are evaluated
    independently. Other columns are dropped.

    Args:
        docs: Rows with ``doc_id`` and ``text``.
        shingle_words: The number of words per shingle; see ``shingles.compute_shingle_sets``.
        min_percent: The minimum Jaccard similarity, as a percentage.
        recall: The minimum probability of finding a pair exactly at the similarity threshold.
        leaf_size: Tree nodes with at most this many documents are compared exhaustively.
        block_size: Larger families are split into blocks of about this many documents.

    Returns:
        One row per input row, with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in
        its component), ``kept`` (whether that is its own id) and ``text_hash``.
    """
    texts = select_key_and_text(docs).withColumn("doc_id", col("doc_id").cast("long"))
    signatures = materialize(
        map_batches(
            texts, partial(_compute_signatures, shingle_words), _SIGNATURE_SCHEMA
        )
    )
    can_link = expr("n_shingles > 0 AND doc_id IS NOT NULL")
    # Ids may be duplicated, so links use a surrogate key per distinct set. Materializing keeps it stable.
    representatives = materialize(
        signatures.filter(can_link)
        .groupBy("content", "n_shingles", "tokens", "sketch")
        .agg(
            min_by("text_hash", "doc_id").alias("text_hash"),
            F.min("doc_id").alias("doc_id"),
        )
        .withColumn("set_id", monotonically_increasing_id())
    )
    doc_metadata = replace_materialized(signatures, signatures.drop("tokens", "sketch"))

    forest = ForestConfig(min_percent / 100, recall, leaf_size)
    nodes = assign_final_nodes(representatives, forest)
    families = find_component_roots(
        find_candidate_links(nodes, representatives, forest)
    )
    families = families.union(families.select("root", "root").distinct()).toDF(
        "set_id", "family"
    )
    candidates = families.join(
        representatives.select("set_id", *DOCUMENT_KEY, "n_shingles"), "set_id"
    )
    # Deduplicate: blocks are assigned by id, so all copies of a row would land in the same block.
    members = materialize(
        null_safe_join(texts, candidates, DOCUMENT_KEY, "inner").distinct()
    )
    roots = SimilarityVerifier(shingle_words, min_percent, block_size).roots(
        members, nodes
    )
    release(members)

    linked = lookup(
        doc_metadata.filter(can_link),
        _get_component_min_ids(representatives, roots),
        ["content"],
    )
    component_id = coalesce("least_id", "doc_id")
    return linked.unionByName(
        doc_metadata.filter(~can_link), allowMissingColumns=True
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
        "text_hash",
    )


def _get_component_min_ids(representatives: DataFrame, roots: DataFrame) -> DataFrame:
    """Map each set's ``content`` hash to the minimum ``doc_id`` in its component."""
    with_roots = representatives.join(roots, "set_id", "left").select(
        "content", "doc_id", coalesce("root", "set_id").alias("root")
    )
    min_ids = with_roots.groupBy("root").agg(F.min("doc_id").alias("least_id"))
    return lookup(with_roots, min_ids, ["root"]).select("content", "least_id")


def _compute_signatures(shingle_words: int, batches: Batches) -> Batches:
    for batch in slice_by_text_bytes(batches):
        sets = compute_shingle_sets(batch["text"], shingle_words)
        signatures = [compute_minhash_signature(shingles) for shingles in sets]
        yield pa.record_batch(
            {
                **{name: batch[name] for name in DOCUMENT_KEY},
                "n_shingles": [len(shingles) for shingles in sets],
                "content": [xxh3_128_digest(shingles.tobytes()) for shingles in sets],
                "tokens": [signature.tobytes() for signature in signatures],
                "sketch": [signature_to_sketch(signature) for signature in signatures],
            }
        )
