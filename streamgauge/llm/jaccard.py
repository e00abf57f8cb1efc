"""Exact Jaccard similarity self-join of documents on their sets of word n-grams (shingles).

Let A be the incidence matrix with one row per document and one column per n-gram. The pairwise
overlaps are A times its transpose, computed in tiles that each pair two row blocks. Bounds derived
from the set sizes prune nearly all of that product:

* Rows with too many n-grams that occur nowhere else cannot reach the threshold and are dropped.
* Prefix filtering: similar rows share one of their rarest columns, so a row is sent to a tile only
  if it shares such a column with the other block.
* Pairs are dropped if their overlap is below the minimum required by the two set sizes.

Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than n
words yields a single n-gram. A text with no words matches nothing. N-grams are identified by 64-bit
hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    approx_count_distinct,
    array,
    avg,
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    getbit,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from streamgauge.llm.arrays import (
    sizes_to_offsets,
    hash_ngrams,
    hash_words,
    segment_ids,
    concat_ranges,
    run_start_mask,
    split_words,
    utf8_buffers,
)
from streamgauge.llm.blocks import Block, CountLookup, TextBlocks
from streamgauge.llm.components import EDGE_SCHEMA, connected_components, local_roots
from streamgauge.llm.frames import (
    keep_documents,
    store,
    summarize,
    with_group_aggregates,
)
from streamgauge.session import task_count

BLOCK_WEIGHT = 2**18
# Fixed overhead added to each row's entry count, so that blocks of short rows are bounded too.
_ROW_WEIGHT = 256
_DENSE_COLUMNS = 4096
_PROFILE_SCHEMA = """doc_id bigint, n_shingles bigint, digest binary, family bigint, weight bigint,
    prefix array<bigint>, n_rarest bigint, shared binary"""
_PAIR_SCHEMA = "left_id bigint, right_id bigint, overlap bigint, jaccard double"
_LEADS, _RAREST = 1, 2


def jaccard_classes(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each document.

    ``component_id`` is the smallest id in the document's connected component. Two documents are
    linked if their sets of ``width``-word n-grams have a Jaccard similarity of at least ``threshold``.

    Diagonal tiles are processed first. Likely near-duplicates share a block, or are in blocks that
    all contain their group's first row, so this connects most of even a very large group in linear
    time. The other tiles then cover pairs still in different components, so no link is missed.
    """
    matrix = _IncidenceMatrix(docs, width, threshold)
    rows = matrix.diagonal_classes()
    entries = _prefix_entries(rows.filter("at_home"))
    root_counts = entries.groupBy("column", "root").count()
    most_common_root = F.max(struct("count", "root"))["root"].alias("commonest")
    column_stats = summarize(
        root_counts, ["column"], most_common_root, count("*").alias("classes")
    )
    unresolved_entries = entries.join(column_stats.filter(col("classes") > 1), "column")
    has_minority_root = col("root") != col("commonest")
    edges = matrix.product(
        unresolved_entries, has_minority_root, _spanning_edges, EDGE_SCHEMA
    )

    roots = connected_components(
        edges.union(rows.select("doc_id", "root")).union(matrix.members)
    )
    components = matrix.profiles.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    component_id = coalesce("root", "doc_id").alias("component_id")
    return components.select("doc_id", "n_shingles", component_id)


def jaccard_pairs(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping of duplicates to their set.

    Pairs have ``left_id`` < ``right_id``, ``overlap`` and ``jaccard``, and identify each set by its
    smallest document id. The second DataFrame maps every other ``doc_id`` with the same set to that
    ``set_id``. A large group of near-duplicates produces a quadratic number of pairs, which
    :func:`jaccard_classes` avoids.
    """
    matrix = _IncidenceMatrix(docs, width, threshold)
    pairs = matrix.product(
        _prefix_entries(matrix.rows), lit(True), _all_edges, _PAIR_SCHEMA
    )
    return pairs, matrix.members.filter(col("doc_id") != col("set_id"))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each component, with its columns unchanged."""
    components = jaccard_classes(docs, width, threshold)
    return keep_documents(docs, components.filter(col("doc_id") == col("component_id")))


class _IncidenceMatrix:
    """The document-shingle matrix, reduced to distinct candidate rows and shared columns.

    Rows with the same min-hash form a ``family``, which is split into parts of bounded weight.
    """

    def __init__(self, docs: DataFrame, width: int, threshold: float):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "n-grams need a word, and the threshold must be above 0 and at most 1"
            )
        self._threshold = exact_threshold = Fraction(threshold).limit_denominator(
            1_000_000
        )
        self._tasks = task_count(docs.sparkSession)
        profiles = TextBlocks(docs).with_counts(
            lambda block: _shingle_sets(block.texts, width)[0],
            lambda block, lookup_counts: _build_incidence_rows(
                block, lookup_counts, width, exact_threshold
            ),
            _PROFILE_SCHEMA,
        )
        self.profiles = store(profiles, "shingle-sets")
        candidates = self.profiles.filter(col("digest").isNotNull())
        set_columns = [
            name for name in candidates.columns if name not in ("doc_id", "digest")
        ]
        distinct_sets = candidates.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            *(any_value(name).alias(name) for name in set_columns),
        )
        self._sets = store(distinct_sets, "distinct-sets")
        set_ids = self._sets.select("digest", col("doc_id").alias("set_id"))
        self.members = candidates.join(set_ids.hint("merge"), "digest").select(
            "doc_id", "set_id"
        )

        total_weight = self._sets.agg(F.sum("weight")).first()[0] or 1
        self._diagonal = max(
            2 * self._tasks, math.ceil(2 * total_weight / BLOCK_WEIGHT)
        )
        n_parts = ceil(F.sum("weight") / (total_weight / self._diagonal)).alias("parts")
        family_rows = with_group_aggregates(
            self._sets, ["family"], n_parts, F.min("doc_id").alias("first_id")
        )
        self.rows = family_rows.withColumn(
            "part", pmod(xxhash64("doc_id"), col("parts"))
        )

    def diagonal_classes(self) -> DataFrame:
        """Return each row with the ``root`` of its connected component within its block.

        A family's first row is replicated to all of its parts; ``at_home`` marks the primary copy.
        """
        is_first = col("doc_id") == col("first_id")
        target_parts = when(is_first, expr("sequence(0, parts - 1)")).otherwise(
            array("part")
        )
        replicated = self.rows.withColumn("visited", explode(target_parts)).withColumns(
            {
                "at_home": col("visited") == col("part"),
                "block": pmod(xxhash64("family", "visited"), lit(self._diagonal)),
            }
        )
        projected = replicated.select(
            "doc_id", "at_home", "family", "part", "weight", "prefix", "n_rarest"
        )
        output_columns = projected.columns
        threshold = self._threshold

        def add_roots(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("doc_id")
            return tile.select(output_columns).append_column(
                "root", pa.array(_component_roots(tile, threshold))
            )

        schema = f"{projected.schema.toNullable().toDDL()}, root bigint"
        return store(
            replicated.groupBy("block").applyInArrow(add_roots, schema), "block-classes"
        )

    def product(
        self,
        entries: DataFrame,
        is_probe: Column,
        process_tile: Callable[[pa.Table, Fraction], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``process_tile`` to tiles covering every similar pair with at least one probe entry.

        ``is_probe`` selects the probe entries and is stored as the ``leads`` column.
        """
        columns = [
            "doc_id",
            "family",
            "part",
            "weight",
            "column",
            "is_rarest",
            is_probe.alias("leads"),
        ]
        entries = store(entries.select(columns), "prefix-entries")
        role = (
            col("leads").cast("int") * _LEADS + col("is_rarest").cast("int") * _RAREST
        )
        assignments = _assign_tiles(
            entries.withColumns({"role": role, "block": self._block_of(entries)})
        )
        sets = self._sets.select("doc_id", "n_shingles", "shared")
        tiles = assignments.join(sets, "doc_id").groupBy("low", "high")
        threshold = self._threshold
        return tiles.applyInArrow(
            lambda tile: process_tile(tile.sort_by("doc_id"), threshold), schema
        )

    def _block_of(self, entries: DataFrame) -> Column:
        """Assign block ids, making blocks as large as memory allows while giving every task a tile.

        Probe entries get separate blocks, so most rows of a component are compared with few others.
        """
        weights = [
            approx_count_distinct(when(condition, col("doc_id")))
            * avg(when(condition, col("weight")))
            for condition in (col("leads"), ~col("leads"))
        ]
        n_probe_blocks, n_other_blocks = (
            max(math.isqrt(self._tasks), math.ceil((weight or 0) / BLOCK_WEIGHT))
            for weight in entries.agg(*weights).first()
        )
        part_hash = xxhash64("family", "part")
        return when(col("leads"), pmod(part_hash, lit(n_probe_blocks))).otherwise(
            pmod(part_hash, lit(n_other_blocks)) + n_probe_blocks
        )


def _prefix_entries(rows: DataFrame) -> DataFrame:
    entries = rows.select("*", posexplode("prefix").alias("place", "column"))
    return entries.withColumn("is_rarest", col("place") < col("n_rarest"))


def _assign_tiles(entries: DataFrame) -> DataFrame:
    """Emit each row's ``doc_id`` and ``block`` once per tile (``low``, ``high``) that needs it.

    Two entries in the same column require a tile if either is a probe (``leads``) and either is
    among the rarest in its row. A row's columns mostly require the same tiles, so block ids are
    shuffled as bitsets.
    """
    all_flags = _LEADS | _RAREST
    roles = lit(list(range(all_flags + 1)))
    matching_roles = F.filter(
        roles, lambda other_role: other_role.bitwiseOR(col("role")) == all_flags
    )
    block_bitsets = (
        entries.withColumn("role", explode(matching_roles))
        .groupBy("column", "role", expr("block - block % 64").alias("base"))
        .agg(expr("bit_or(shiftleft(1L, int(block % 64)))").alias("bits"))
    )
    matches = entries.join(block_bitsets.hint("merge"), ["column", "role"])
    matches = matches.groupBy("doc_id", "block", "base").agg(
        bit_or("bits").alias("bits")
    )
    bit_positions = F.filter(
        sequence(lit(0), lit(63)), lambda pos: getbit("bits", pos) == 1
    )
    other_block = col("base") + col("place")
    return matches.withColumn("place", explode(bit_positions)).select(
        "doc_id",
        "block",
        least("block", other_block).alias("low"),
        greatest("block", other_block).alias("high"),
    )


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct n-gram hashes as a flat array with per-text offsets."""
    words, offsets = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(offsets)
    # Zero padding stops n-grams from spanning texts and completes the single n-gram of a short text.
    starts = offsets[:-1] + np.arange(len(texts)) * (width - 1)
    padded = np.zeros(len(words) + len(texts) * (width - 1), np.uint64)
    padded[concat_ranges(starts, word_counts)] = hash_words(words)
    sizes = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    shingles = hash_ngrams(padded, width)[concat_ranges(starts, sizes)]
    offsets = sizes_to_offsets(sizes)
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    is_distinct = run_start_mask(shingles) | run_start_mask(segment_ids(offsets))
    return shingles[is_distinct], sizes_to_offsets(is_distinct)[offsets]


def _build_incidence_rows(
    block: Block, lookup_counts: CountLookup, width: int, threshold: Fraction
) -> pa.Table:
    """Return each document's shingle count and, if enough shingles are shared, its matrix row.

    With columns ordered by ascending frequency, a row shares a ``prefix`` column with every similar
    row, and one of its first ``n_rarest`` columns with every similar row of equal or greater size.
    """
    shingles, offsets = _shingle_sets(block.texts, width)
    doc_freqs = lookup_counts(shingles)
    sizes = np.diff(offsets)
    n_shared = np.diff(sizes_to_offsets(doc_freqs > 1)[offsets])
    prefix_sizes = n_shared - _ceil_fraction(sizes, threshold) + 1
    digests, min_hashes, prefixes, sets = ([None] * len(sizes) for _ in range(4))
    for row in np.flatnonzero((sizes > 0) & (prefix_sizes > 0)):
        span = slice(offsets[row], offsets[row + 1])
        shared = shingles[span][
            np.argsort(doc_freqs[span], kind="stable")[-n_shared[row] :]
        ].view("i8")
        digests[row] = xxhash.xxh3_128_digest(shingles[span].tobytes())
        min_hashes[row] = shared.min()
        prefixes[row] = shared[: prefix_sizes[row]]
        sets[row] = shared.tobytes()
    return pa.table(
        {
            "doc_id": block.ids,
            "n_shingles": sizes,
            "digest": pa.array(digests, pa.binary()),
            "family": pa.array(min_hashes, pa.int64()),
            "weight": n_shared + _ROW_WEIGHT,
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "n_rarest": n_shared
            - _ceil_fraction(sizes, 2 * threshold / (1 + threshold))
            + 1,
            "shared": pa.array(sets, pa.binary()),
        }
    )


def _ceil_fraction(sizes: np.ndarray, share: Fraction) -> np.ndarray:
    """Compute ``ceil(sizes * share)`` using exact integer arithmetic."""
    return -(-sizes * share.numerator // share.denominator)


def _pairwise_overlaps(sets: pa.Array) -> np.ndarray:
    """Return pairwise intersection sizes: the upper triangle of the sparse rows' Gram matrix."""
    data, offsets = utf8_buffers(sets)
    columns = (
        pa.array(data.copy().view(np.int64)).dictionary_encode().indices.to_numpy()
    )
    order = np.argsort(columns, kind="stable")
    columns = columns[order]
    rows = segment_ids(offsets // 8)[order]
    is_dense = np.bincount(columns)[columns] > max(2, len(sets) // 16)
    overlaps = np.zeros((len(sets), len(sets)), np.int32)

    # For sparse columns, increment each entry's overlap with every later entry in the same column.
    positions, step = np.flatnonzero(~is_dense), 1
    padded = np.append(columns, -1)
    while len(positions := positions[padded[positions + step] == padded[positions]]):
        np.add.at(
            overlaps.ravel(),
            rows[positions] * len(sets) + rows[positions + step],
            np.int32(1),
        )
        step += 1

    rows = rows[is_dense]
    columns = np.cumsum(run_start_mask(columns[is_dense])) - 1
    panel_starts = np.flatnonzero(run_start_mask(columns // _DENSE_COLUMNS))
    for start, end in pairwise([*panel_starts, len(columns)]):
        panel = np.zeros((len(sets), columns[end - 1] % _DENSE_COLUMNS + 1), np.float32)
        panel[rows[start:end], columns[start:end] % _DENSE_COLUMNS] = 1
        overlaps += (panel @ panel.T).astype(np.int32)
    return np.triu(overlaps, 1)


def _find_similar_pairs(
    tile: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the two row indices and the overlap of each pair that meets the threshold."""
    sizes = tile["n_shingles"].to_numpy()
    overlaps = _pairwise_overlaps(tile["shared"].combine_chunks())
    left, right = np.nonzero(overlaps >= _ceil_fraction(sizes, threshold))
    overlap = overlaps[left, right]
    is_similar = overlap >= _ceil_fraction(
        sizes[left] + sizes[right], threshold / (1 + threshold)
    )
    return left[is_similar], right[is_similar], overlap[is_similar].astype(np.int64)


def _component_roots(tile: pa.Table, threshold: Fraction) -> np.ndarray:
    """Return the smallest id in each row's tile-local component. The tile must be sorted by id."""
    left, right, _ = _find_similar_pairs(tile, threshold)
    return tile["doc_id"].to_numpy()[local_roots(len(tile), left, right)]


def _spanning_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return a minimal set of edges that preserves the tile's connected components."""
    ids = tile["doc_id"].to_numpy()
    roots = _component_roots(tile, threshold)
    return pa.table({"node": ids, "root": roots}).filter(ids != roots)


def _all_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the tile's similar pairs: within-block for a diagonal tile, otherwise cross-block."""
    ids, sizes, blocks = (
        tile[name].to_numpy() for name in ("doc_id", "n_shingles", "block")
    )
    left, right, overlap = _find_similar_pairs(tile, threshold)
    jaccard = overlap / (sizes[left] + sizes[right] - overlap)
    pairs = {
        "left_id": ids[left],
        "right_id": ids[right],
        "overlap": overlap,
        "jaccard": jaccard,
    }
    is_diagonal = tile["low"][0] == tile["high"][0]
    return pa.table(pairs).filter((blocks[left] != blocks[right]) | is_diagonal)
