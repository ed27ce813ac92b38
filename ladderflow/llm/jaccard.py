"""Exact Jaccard similarity join on word shingles, using prefix filtering.

See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). When all shingle
sets are sorted in the same rarest-first order, two similar sets must share a shingle in their
prefixes. Documents are joined on prefix shingles, pruned by length, position and suffix, and verified.

Most shingles occur in only one document. They sort first and cannot be in any intersection, so a
set is stored as its size and its ``shared`` shingles, and a document with no shared shingle in its
prefix is excluded from the join. Each shared shingle is encoded as one sortable integer: its log
document frequency in the high bits, followed by 57 bits of its hash.
"""

import hashlib
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from ladderflow.llm.arrays import (
    binary_array,
    get_bytes_and_offsets,
    list_array,
    lengths_to_offsets,
    run_offsets,
    slice_batches,
    concat_ranges,
)
from ladderflow.llm.corpus import estimate_partitions, select_unique_texts, workspace
from ladderflow.llm.words import TokenizedTexts
from ladderflow.operators.components import connected_components
from ladderflow.operators.frames import aliased_columns
from ladderflow.operators.lookup import join_salted
from ladderflow.session import Materializer, materialize
from ladderflow.tasks import Batches, map_batches, distribute_library

_HASH_BITS = 57
_SUFFIX_PIVOTS = 15
_POSTINGS_PER_PIECE = 64
_SETS_PER_PIECE = 64
_MAX_COUNTING_TASKS = 50_000
_SIGNATURE = tuple(f"signature_{word}" for word in range(4))

# Run the full join once it would compare each posting with at most this many others on average.
_AFFORDABLE_COMPARISONS = 64


class SimilarPairs(NamedTuple):
    """The result of a similarity join.

    ``members`` maps each ``doc_id`` to its ``representative``, the smallest id with the same shingle set.
    ``pairs`` has ``doc_id``, a larger ``other_id`` and their ``jaccard`` for each pair of similar representatives.
    """

    members: DataFrame
    pairs: DataFrame


def find_similar_pairs(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    min_percent: int = 80,
    block_bytes: int = 2**23,
) -> SimilarPairs:
    """Find all similar pairs, as defined by :func:`cluster_near_duplicates`. Use that if you only need clusters."""
    with workspace(docs.sparkSession) as materializer:
        join = _PrefixJoin(docs, materializer, shingle_words, min_percent, block_bytes)
        # The smaller of two similar sets has their first common shingle in an even shorter prefix.
        probes = join.postings().filter(
            f"rest * {100 + min_percent} >= size * {2 * min_percent}"
        )
        pairs = join.verified(materializer(join.candidates(probes, join.postings()))[0])
        members = join.sets.join(join.copies, "doc_id", "left")
        members = members.selectExpr(
            "doc_id", "coalesce(original, doc_id) AS representative"
        )
        return SimilarPairs(materialize(members), materialize(pairs))


def cluster_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    min_percent: int = 80,
    block_bytes: int = 2**23,
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A document's shingles are its distinct n-grams of ``shingle_words`` words, with A-Z lowercased. A
    shorter text is one shingle; a null or blank text has none and matches nothing. Two documents are
    similar if their Jaccard similarity is at least ``min_percent`` percent. Texts are not truncated.
    Rows with a null id and extra columns are ignored, rows are deduplicated by id, and an empty
    input returns no rows.

    A large cluster of near-duplicates has quadratically many edges, but few are needed to connect it.
    Each document is therefore first compared with one candidate per round, until further rounds stop
    helping. The full join then covers only the pairs still in different components, so no edge is missed.
    """
    with workspace(docs.sparkSession) as materializer:
        join = _PrefixJoin(docs, materializer, shingle_words, min_percent, block_bytes)
        components, comparisons = join.copies.toDF("node", "component"), 0
        for iteration in count():
            components = join.merged(
                components, join.one_partner_each(components, iteration)
            )
            cross_component_shingles, _ = materializer(
                join.contested_shingles(components)
            )
            previous_comparisons = comparisons
            comparisons, posting_count = cross_component_shingles.selectExpr(
                "sum(double(outsiders) * postings)", "sum(postings)"
            ).first()
            stalled = (
                iteration and posting_count and comparisons > previous_comparisons / 2
            )
            if (
                not posting_count
                or stalled
                or comparisons <= _AFFORDABLE_COMPARISONS * posting_count
            ):
                break
        if posting_count:
            components = join.merged(
                components, join.pairs_across(components, cross_component_shingles)
            )
        labelled = join.sets.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        return materialize(
            labelled.selectExpr(
                "doc_id",
                "size AS n_shingles",
                "coalesce(component, doc_id) AS component_id",
            )
        )


class _PrefixJoin:
    """The intermediate tables and steps of one prefix-filtered similarity join.

    ``sets`` has one row per document. ``copies`` maps each document with a duplicate shingle set to its
    ``original``, the smallest id with that set. Duplicates inherit its component and are excluded from the join.
    """

    def __init__(
        self,
        docs: DataFrame,
        keep: Materializer,
        shingle_words: int,
        percent: int,
        block_bytes: int,
    ):
        self._percent = percent
        self._keep = keep
        self._tried = []
        self.sets, _ = keep(
            _build_sorted_shingle_sets(
                select_unique_texts(docs)[0], shingle_words, percent, block_bytes
            )
        )

        digests = self.sets.select("digest", "doc_id").dropna()
        originals = digests.groupBy("digest").agg(F.min("doc_id").alias("original"))
        matched = join_salted(
            digests,
            originals,
            ["digest"],
            spread_by="doc_id",
            rows_per_piece=_POSTINGS_PER_PIECE,
        )
        self.copies, _ = keep(
            matched.filter("doc_id > original").select("doc_id", "original")
        )

        prefix = f"slice(shared, 1, int(cardinality(shared) + 1 - (size * {percent} + 99) div 100))"
        self._prefixes = (
            self.sets.filter("cardinality(shared) > 0")
            .selectExpr(
                "doc_id",
                "size",
                "size - cardinality(shared) AS n_own",
                *_SIGNATURE,
                f"{prefix} AS prefix",
            )
            .join(self.copies, "doc_id", "left_anti")
        )
        # Each shingle encodes its document frequency, so its postings can be salted without counting them.
        frequency = f"pow(2, shiftright(shingle, {_HASH_BITS}) / 2D)"
        shuffle_partitions = docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        self._pieces = (
            f"least({shuffle_partitions}, ceil({frequency} / {_POSTINGS_PER_PIECE}))"
        )

    def postings(self, components: DataFrame | None = None) -> DataFrame:
        """Return one row per shared prefix shingle, with its document's component.

        ``rest`` is the size of the suffix that starts at that shingle.
        """
        if components is None:
            labelled = self._prefixes.withColumn("component", col("doc_id"))
        else:
            labelled = self._prefixes.join(
                components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
            )
            labelled = labelled.withColumn("component", coalesce("component", "doc_id"))
        exploded = labelled.selectExpr(
            "* EXCEPT (prefix)", "posexplode(prefix) AS (place, shingle)"
        )
        return exploded.selectExpr("* EXCEPT (place)", "size - n_own - place AS rest")

    def one_partner_each(self, components: DataFrame, iteration: int) -> DataFrame:
        """Pair each document with at most one candidate from another component, using one probe per shingle.

        The first iteration picks the likeliest cluster centre: the document with the fewest unshared shingles.
        Later iterations pick at random, so they almost surely hit the bulk of any cluster not yet merged.
        """
        sort_key = xxhash64("doc_id", lit(iteration)) if iteration else col("n_own")
        postings = self.postings(components).withColumn("preference", sort_key)
        fields = [
            name for name in postings.columns if name not in ("shingle", "preference")
        ]
        probes = postings.groupBy("shingle").agg(
            F.min(struct("preference", *fields)).alias("best")
        )
        matches = self._meetings(probes.select("shingle", "best.*"), postings)
        best_candidates = matches.groupBy("b.doc_id").agg(
            expr("min(struct(a.preference, a.doc_id)).doc_id AS partner")
        )
        return best_candidates.select(
            *_ordered_pair_columns("doc_id", "partner")
        ).distinct()

    def contested_shingles(self, components: DataFrame) -> DataFrame:
        """Return the shingles whose postings span multiple components.

        Each has its ``postings`` count, its ``largest`` component, and the number of postings outside it (``outsiders``).
        """
        component_counts = (
            self.postings(components).groupBy("shingle", "component").count()
        )
        count_exprs = {"postings": "sum(count)", "outsiders": "sum(count) - max(count)"}
        aggregations = aliased_columns(
            {"largest": "max(struct(count, component)).component", **count_exprs}
        )
        return (
            component_counts.groupBy("shingle")
            .agg(*aggregations)
            .filter("outsiders > 0")
        )

    def pairs_across(
        self, components: DataFrame, cross_component_shingles: DataFrame
    ) -> DataFrame:
        """Return all candidate pairs whose documents are in different components.

        For any shingle, at least one document of such a pair is outside the largest component. Only those
        postings are used as probes, so pairs within the largest component are never enumerated.
        """
        postings = self.postings(components)
        largest = self._in_every_piece(
            cross_component_shingles.select("shingle", "largest")
        )
        probes = (
            self._in_one_piece(postings)
            .join(largest, ["shingle", "piece"])
            .filter("component != largest")
        )
        return self.candidates(probes.select(*postings.columns), postings)

    def candidates(self, probes: DataFrame, postings: DataFrame) -> DataFrame:
        """Return the distinct document pairs that share a prefix shingle and pass the join filters."""
        return (
            self._meetings(probes, postings)
            .select(*_ordered_pair_columns("a.doc_id", "b.doc_id"))
            .distinct()
        )

    def merged(self, components: DataFrame, pairs: DataFrame) -> DataFrame:
        """Verify the pairs that no earlier call has checked and return the updated components."""
        for checked_pairs in self._tried:
            pairs = pairs.join(checked_pairs, checked_pairs.columns, "left_anti")
        pairs, pair_count = self._keep(pairs)
        if pair_count:
            self._tried.append(pairs)
            pairs, pair_count = self._keep(self.verified(pairs).drop("jaccard"))
        return (
            connected_components(pairs.union(components)) if pair_count else components
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that meet the similarity threshold, with their ``jaccard``."""
        endpoints = pairs.selectExpr(
            "doc_id", "other_id", "explode(array(doc_id, other_id)) AS member"
        )
        sets = self.sets.filter("cardinality(shared) > 0").selectExpr(
            "doc_id AS member", "size", "shared"
        )
        with_sets = join_salted(
            endpoints,
            sets,
            ["member"],
            spread_by="doc_id ^ other_id",
            rows_per_piece=_SETS_PER_PIECE,
        )
        by_pair = with_sets.repartition("doc_id", "other_id").groupBy(
            "doc_id", "other_id"
        )
        by_pair = by_pair.agg(
            F.sum("size").alias("sizes"), collect_list("shared").alias("shared")
        )
        return map_batches(
            by_pair,
            _verify_candidates,
            "doc_id bigint, other_id bigint, jaccard double",
            percent=self._percent,
        )

    def _meetings(self, probes: DataFrame, postings: DataFrame) -> DataFrame:
        """Join probes ``a`` to postings ``b`` with the same shingle and a different component, applying three filters.

        Length: the set sizes must be close. Position: the whole intersection lies in the suffixes starting
        at the first common shingle, so a similar pair passes there. Signature: each differing bit, like each
        unshared shingle, implies a shingle that is in only one of the two sets.
        """
        percent = self._percent
        hamming_distance = " + ".join(
            f"bit_count(a.{word} ^ b.{word})" for word in _SIGNATURE
        )
        conditions = (
            "a.shingle = b.shingle AND a.piece = b.piece AND a.component != b.component",
            f"100 * least(a.size, b.size) >= {percent} * greatest(a.size, b.size)",
            f"{100 + percent} * least(a.rest, b.rest) >= {percent} * (a.size + b.size)",
            f"{100 + percent} * (a.n_own + b.n_own + {hamming_distance}) <= {100 - percent} * (a.size + b.size)",
        )
        probes = self._in_every_piece(probes).alias("a")
        postings = self._in_one_piece(postings).alias("b")
        return postings.join(probes, expr(" AND ".join(conditions)))

    def _in_one_piece(self, postings: DataFrame) -> DataFrame:
        return postings.withColumn(
            "piece", expr(f"pmod(xxhash64(doc_id), {self._pieces})")
        )

    def _in_every_piece(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "piece", expr(f"explode(sequence(0L, {self._pieces} - 1))")
        )


def _ordered_pair_columns(one: str, other: str) -> list[Column]:
    return aliased_columns(
        {"doc_id": f"least({one}, {other})", "other_id": f"greatest({one}, {other})"}
    )


def _build_sorted_shingle_sets(
    texts: DataFrame, shingle_words: int, percent: int, block_bytes: int
) -> DataFrame:
    """Return ``doc_id``, ``size``, sorted ``shared`` shingles, their signature, and a ``digest`` for possible duplicates.

    Documents are hash-partitioned into blocks. Each block counts its shingles and sends the packed
    counts to the buckets that own them; each bucket sums them and returns the frequencies above one.
    A shingle is therefore shuffled once per block however common it is, and without any document ids.

    If there are more blocks than the task limit, each task processes several in sequence, so both
    the block size and the number of partitions stay bounded as the corpus grows.
    """
    spark = texts.sparkSession
    num_blocks, _ = estimate_partitions(texts, block_bytes)
    num_tasks = min(num_blocks, _MAX_COUNTING_TASKS)

    def to_counter_ids(hashes: np.ndarray) -> np.ndarray:
        # The upper 32 bits hold the bucket number. Collisions only overestimate frequencies, which is harmless.
        return hashes % np.uint64(num_blocks << 32)

    def count_block_shingles(block: pa.Table) -> pa.Table:
        batch_hashes = (
            _compute_shingle_sets(batch["text"], shingle_words)[0]
            for batch in slice_batches(block.to_batches())
        )
        counter_ids, counts = np.unique(
            np.concatenate(list(map(to_counter_ids, batch_hashes))), return_counts=True
        )
        offsets = run_offsets(counter_ids >> 32)
        return pa.table(
            {
                "bucket": (counter_ids[offsets[:-1]] >> 32).astype(np.int32),
                "sender": pa.repeat(block["block"][0], len(offsets) - 1),
                "counters": binary_array(counter_ids.astype(np.uint32), offsets),
                "counts": binary_array(counts.astype(np.uint32), offsets),
            }
        )

    def aggregate_bucket_counts(bucket: pa.Table) -> pa.Table:
        counter_ids, offsets = _unpack_binary_column(bucket["counters"], np.uint32)
        _, inverse = np.unique(counter_ids, return_inverse=True)
        frequencies = np.bincount(
            inverse, _unpack_binary_column(bucket["counts"], np.uint32)[0]
        )[inverse]
        shared = np.flatnonzero(frequencies > 1)
        offsets = np.searchsorted(shared, offsets)
        levels = np.minimum(2 * np.log2(frequencies[shared]), 63).astype(np.uint8)
        packed_columns = {
            "counters": binary_array(counter_ids[shared], offsets),
            "levels": binary_array(levels, offsets),
        }
        return pa.table(
            {"bucket": bucket["bucket"], "sender": bucket["sender"], **packed_columns}
        )

    def build_block_sets(block: pa.Table, frequency_table: pa.Table) -> pa.Table:
        frequency_table = frequency_table.sort_by("bucket")
        counter_ids, offsets = _unpack_binary_column(
            frequency_table["counters"], np.uint32
        )
        buckets = np.repeat(
            frequency_table["bucket"].to_numpy().astype(np.uint64), np.diff(offsets)
        )
        counter_ids = np.append(buckets << 32 | counter_ids, np.uint64(2**64 - 1))
        levels = np.append(
            _unpack_binary_column(frequency_table["levels"], np.uint8)[0], 0
        )
        set_batches = []
        for batch in slice_batches(block.to_batches()):
            hashes, offsets = _compute_shingle_sets(batch["text"], shingle_words)
            lookup_ids = to_counter_ids(hashes)
            indices = np.searchsorted(counter_ids, lookup_ids)
            set_batches.append(
                _build_set_batch(
                    batch,
                    hashes,
                    offsets,
                    levels[indices] * (counter_ids[indices] == lookup_ids),
                    percent,
                )
            )
        return pa.Table.from_batches(set_batches)

    distribute_library(spark)
    with_block_id = texts.withColumn(
        "block", pmod(xxhash64("doc_id"), num_blocks).cast("int")
    )
    blocks = with_block_id.repartitionById(num_tasks, "block").groupBy("block")
    counts = blocks.applyInArrow(
        count_block_shingles, "bucket int, sender int, counters binary, counts binary"
    )
    buckets = counts.repartitionById(num_tasks, "bucket").groupBy("bucket")
    frequency_levels = buckets.applyInArrow(
        aggregate_bucket_counts,
        "bucket int, sender int, counters binary, levels binary",
    )
    by_sender = frequency_levels.repartitionById(num_tasks, "sender").groupBy("sender")
    schema = f"doc_id bigint, size bigint, shared array<bigint>, digest binary, {' bigint, '.join(_SIGNATURE)} bigint"
    return blocks.cogroup(by_sender).applyInArrow(build_block_sets, schema)


def _compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, and the per-text offsets."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    lengths = np.minimum(words.counts, shingle_words)
    counts = words.counts - lengths + (lengths > 0)
    hashes = words.run_hashes(
        concat_ranges(words.first, counts), np.repeat(lengths, counts)
    )
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct_indices = run_offsets(hashes, np.repeat(np.arange(len(counts)), counts))[
        :-1
    ]
    return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _build_set_batch(
    batch: pa.RecordBatch,
    hashes: np.ndarray,
    offsets: np.ndarray,
    levels: np.ndarray,
    percent: int,
) -> pa.RecordBatch:
    sizes = np.diff(offsets)
    n_shared = np.diff(lengths_to_offsets(levels > 0)[offsets])
    can_match = 100 * n_shared >= percent * sizes
    shared_indices = np.flatnonzero((levels > 0) & np.repeat(can_match, sizes))
    shared = levels[shared_indices].astype(np.int64) << _HASH_BITS | (
        hashes[shared_indices] >> 64 - _HASH_BITS
    ).astype(np.int64)
    shared_offsets = lengths_to_offsets(n_shared * can_match)
    digests = [None] * len(sizes)
    for row in np.flatnonzero(can_match & (sizes > 0)):
        (doc_shingles := shared[shared_offsets[row] : shared_offsets[row + 1]]).sort()
        if len(doc_shingles) == sizes[row]:
            digests[row] = hashlib.blake2b(doc_shingles, digest_size=16).digest()
    # Each shared shingle flips one bit of its document's signature.
    num_bits = 64 * len(_SIGNATURE)
    bit_indices = (
        np.repeat(np.arange(len(sizes)) * num_bits, np.diff(shared_offsets))
        + shared % num_bits
    )
    signatures = np.packbits(
        np.bincount(bit_indices, minlength=len(sizes) * num_bits) & 1
    ).view(np.int64)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "size": sizes,
            "shared": list_array(shared, shared_offsets),
            "digest": pa.array(digests, pa.binary()),
            **dict(zip(_SIGNATURE, signatures.reshape(len(sizes), -1).T)),
        }
    )


def _unpack_binary_column(
    column: pa.ChunkedArray, kind: type
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_bytes_and_offsets(column.combine_chunks())
    return data.view(kind), offsets // np.dtype(kind).itemsize


def _verify_candidates(batches: Batches, percent: int) -> Batches:
    for batch in batches:
        shingle_lists = batch["shared"].flatten()
        sets = np.split(
            shingle_lists.flatten().to_numpy(),
            np.cumsum(pc.list_value_length(shingle_lists).to_numpy()),
        )
        sizes = batch["sizes"].to_numpy()
        min_overlap = -(-percent * sizes // (100 + percent))
        overlap = np.fromiter(
            map(overlap_if_enough, sets[0::2], sets[1::2], min_overlap), np.int64
        )
        scored_pairs = batch.select(["doc_id", "other_id"]).append_column(
            "jaccard", pa.array(overlap / (sizes - overlap))
        )
        yield scored_pairs.filter(overlap >= min_overlap)


def overlap_if_enough(one: np.ndarray, other: np.ndarray, needed: int) -> int:
    """Return the intersection size of two sorted sets, or 0 if the suffix filter proves it is below ``needed``.

    The prefixes are intersected first. Pivots then split both suffixes into corresponding segments,
    and the overlap of two segments is bounded by the length of the shorter one.
    """
    if min(len(one), len(other)) < needed:
        return 0
    prefix_end = min(one[-needed], other[-needed])
    pivots = one[one.searchsorted(prefix_end) :: len(one) // _SUFFIX_PIVOTS + 1]
    pivots = np.concatenate([[prefix_end], pivots, [max(one[-1], other[-1])]])
    one_splits = one.searchsorted(pivots, "right")
    other_splits = other.searchsorted(pivots, "right")
    prefix_overlap = _intersection_size(one[: one_splits[0]], other[: other_splits[0]])
    if (
        prefix_overlap + np.minimum(np.diff(one_splits), np.diff(other_splits)).sum()
        < needed
    ):
        return 0
    return prefix_overlap + _intersection_size(
        one[one_splits[0] :], other[other_splits[0] :]
    )


def _intersection_size(one: np.ndarray, other: np.ndarray) -> int:
    return len(np.intersect1d(one, other, assume_unique=True))
