"""Near-duplicate detection by Jaccard similarity of word shingle sets.

1. Compute a SetSketch of each text without shuffling it. Identical sets are deduplicated to their minimum `doc_id`.
2. Put sets that match on a band of registers in the same LSH bucket, and prune unlikely pairs using the joint
   estimate. The remaining connected components are the candidate clusters.
3. Fetch only the texts in candidate clusters, once each, and verify the links against their full shingle sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    isnull,
    lit,
    nvl,
    octet_length,
    struct,
    to_json,
    when,
)

from spanloom.llm.arrays import (
    Tokens,
    flatten_to_bytes,
    mix64,
    hash_shingles,
    expand_ranges,
    iter_text_chunks,
    hash_words,
)
from spanloom.llm.components import connected_components
from spanloom.llm.corpus import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    DocumentFrame,
    join_null_safe,
)
from spanloom.llm.linking import Test, link_within_groups
from spanloom.llm.set_sketch import (
    NUM_REGISTERS,
    JointEstimate,
    band_width,
    min_matching_registers,
    compute_sketches,
)
from spanloom.operators.sizing import materialize

_SHINGLE_SET_KEY = ["n_shingles", "set_hash_a", "set_hash_b"]

# Each row counts as at least this many bytes of a block, which bounds the number of comparisons per block.
_MIN_WEIGHT = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose shingle sets have a Jaccard similarity of at least `similarity`.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words`
    words forms a single shingle. There are no false positives, and a pair exactly at the threshold is
    missed with a probability of about `miss_rate`.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    miss_rate: float = 1e-5

    def sets_of(self, texts: pa.Array) -> Tokens:
        return hash_shingles(
            hash_words(pc.ascii_lower(texts)), self.shingle_words
        ).distinct()

    def sketch_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                sets = self.sets_of(batch["text"][chunk])
                padded_hashes = (
                    np.concatenate(([0], hashes.view(np.int64)))
                    for hashes in (sets.hashes, mix64(sets.hashes))
                )
                fingerprint = [
                    np.diff(sets.bounds),
                    *(
                        np.diff(hashes.cumsum()[sets.bounds])
                        for hashes in padded_hashes
                    ),
                ]
                registers = pa.array(map(bytes, compute_sketches(sets)), pa.binary())
                keys = [batch[name][chunk] for name in DOC_KEY_COLUMNS]
                yield pa.record_batch(
                    [*keys, *fingerprint, registers],
                    [*DOC_KEY_COLUMNS, *_SHINGLE_SET_KEY, "registers"],
                )

    def test_by_sketch(self, block: pa.RecordBatch) -> Test:
        registers = flatten_to_bytes(block["registers"])[0].reshape(-1, NUM_REGISTERS)
        sizes = block["n_shingles"].to_numpy()
        min_matches = min_matching_registers(self.similarity, self.miss_rate / 100)

        def may_be_similar(row: int, candidates: np.ndarray) -> np.ndarray:
            # Accept or reject clear cases by match count, and use the likelihood estimate only for borderline ones.
            n_matches = np.count_nonzero(
                registers[candidates] == registers[row], axis=1
            )
            accepted = n_matches >= self.similarity * NUM_REGISTERS
            borderline = np.flatnonzero(~accepted & (n_matches >= min_matches))
            if len(borderline):
                estimate = JointEstimate(
                    registers[row],
                    sizes[row],
                    registers[candidates[borderline]],
                    sizes[candidates[borderline]],
                )
                accepted[borderline] = estimate.may_reach(
                    self.similarity, self.miss_rate
                )
            return accepted

        return may_be_similar

    def test_by_set(self, block: pa.RecordBatch) -> Test:
        sets = self.sets_of(block["text"])
        vocabulary, shingle_ids = np.unique(sets.hashes, return_inverse=True)
        sizes = np.diff(sets.bounds)
        threshold = Fraction(self.similarity).limit_denominator(10**6)

        def is_similar(row: int, candidates: np.ndarray) -> np.ndarray:
            in_row = np.zeros(len(vocabulary), bool)
            in_row[shingle_ids[sets.bounds[row] : sets.bounds[row + 1]]] = True
            candidate_idx, positions = expand_ranges(
                sets.bounds[candidates], sizes[candidates]
            )
            n_shared = np.bincount(
                candidate_idx[in_row[shingle_ids[positions]]], minlength=len(candidates)
            )
            return threshold.denominator * n_shared >= threshold.numerator * (
                sizes[row] + sizes[candidates] - n_shared
            )

        return is_similar


def _assign_lsh_buckets(sets: DataFrame, band_size: int) -> DataFrame:
    """Map each `node` to its LSH buckets (`group`), dropping singletons and deduplicating buckets by membership."""
    bands = [
        f"xxhash64({n}, substring(registers, {n * band_size + 1}, {band_size}))"
        for n in range(NUM_REGISTERS // band_size)
    ]
    entries = sets.selectExpr("node", f"explode(array({', '.join(bands)})) AS group")
    membership_aggs = map(
        expr,
        (
            "count(*) AS size",
            "bit_xor(xxhash64(node)) AS members",
            "min(node) AS first",
        ),
    )
    shared_buckets = entries.groupBy("group").agg(*membership_aggs).where("size > 1")
    distinct_buckets = shared_buckets.groupBy("size", "members", "first").agg(
        F.min("group").alias("group")
    )
    return entries.join(distinct_buckets, "group", "left_semi")


def _find_components(
    texts: DataFrame, sets: DataFrame, config: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Map each non-root `node` to its `root`, the minimum node in its connected component."""
    buckets = _assign_lsh_buckets(sets, band_width(config.similarity, config.miss_rate))
    sketches = sets.select(
        "node", "n_shingles", "registers", lit(_MIN_WEIGHT).alias("weight")
    )
    candidate_edges = link_within_groups(
        buckets.join(sketches, "node"), config.test_by_sketch, block_bytes
    )
    non_roots = connected_components(candidate_edges).selectExpr(
        "node", "root AS group"
    )
    clusters = non_roots.unionByName(
        non_roots.selectExpr("group AS node", "group").distinct()
    )
    candidate_keys = clusters.join(
        sets.select("node", "text_hash"), "node"
    ).withColumnRenamed("node", "doc_id")
    candidate_texts = (
        texts.join(candidate_keys, list(DOC_KEY_COLUMNS))
        .selectExpr("group", "doc_id AS node", "text")
        .distinct()
    )
    weighted_texts = candidate_texts.withColumn(
        "weight", greatest(octet_length("text"), lit(_MIN_WEIGHT))
    )
    return connected_components(
        link_within_groups(weighted_texts, config.test_by_set, block_bytes)
    )


def _assign_component_ids(
    doc_frame: DocumentFrame, config: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Return each document key with its `n_shingles` and `component_id`."""
    texts = doc_frame.texts()
    schema = f"{DOC_KEY_SCHEMA}, n_shingles bigint, set_hash_a bigint, set_hash_b bigint, registers binary"
    sketches = materialize(texts.mapInArrow(config.sketch_batches, schema))
    is_eligible = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    representative = F.min(
        struct(col("doc_id").alias("node"), "text_hash", "registers")
    ).alias("first")
    sets = materialize(
        sketches.where(is_eligible)
        .groupBy(*_SHINGLE_SET_KEY)
        .agg(representative)
        .select(*_SHINGLE_SET_KEY, "first.*")
    )
    roots = sets.select(*_SHINGLE_SET_KEY, "node").join(
        _find_components(texts, sets, config, block_bytes), "node", "left"
    )
    component_id = when(is_eligible, nvl("root", "node")).otherwise(col("doc_id"))
    members = (
        sketches.select(*DOC_KEY_COLUMNS, *_SHINGLE_SET_KEY)
        .distinct()
        .join(roots, _SHINGLE_SET_KEY, "left")
    )
    return members.select(
        *DOC_KEY_COLUMNS, "n_shingles", component_id.alias("component_id")
    )


def group_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = 2**21,
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the minimum connected `doc_id`) and `kept` (true if that is the row's own id).

    Null or blank text has no shingles and is never linked. A row with a null `doc_id` is never linked either: it has a
    null component and is kept. If one id has several texts, their links are merged. Texts are compared in full,
    regardless of length, in blocks of about `block_bytes`.
    """
    doc_frame = DocumentFrame(docs)
    return doc_frame.restore(
        join_null_safe(
            doc_frame.rows, _assign_component_ids(doc_frame, config, block_bytes)
        ),
        n_shingles=col("n_shingles"),
        component_id=col("component_id"),
        kept=col("doc_id").eqNullSafe(col("component_id")),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = 2**21,
) -> DataFrame:
    """Return the rows `group_near_duplicates` marks as `kept`, one per document, breaking ties by row content."""
    doc_frame = DocumentFrame(docs)
    kept_keys = _assign_component_ids(doc_frame, config, block_bytes).where(
        col("doc_id").eqNullSafe(col("component_id"))
    )
    tiebreaker = to_json(struct(*doc_frame.rows.drop("text").columns))
    # Spark pushes the window's first-row limit below the shuffle, and the join reuses the same partitioning.
    join_keys = ["lane", "lacks_id", "text_hash"]
    null_safe_id_columns = {"lane": nvl("doc_id", lit(0)), "lacks_id": isnull("doc_id")}
    row_number = F.row_number().over(Window.partitionBy(*join_keys).orderBy(tiebreaker))
    deduplicated = (
        doc_frame.rows.withColumns(null_safe_id_columns)
        .withColumn("copy", row_number)
        .where("copy = 1")
    )
    return doc_frame.restore(
        deduplicated.join(
            kept_keys.withColumns(null_safe_id_columns), join_keys, "left_semi"
        )
    )
