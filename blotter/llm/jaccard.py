"""Exact Jaccard self-join on word shingles, using size-banded tiles and bitmap signatures.

1. Deduplicate identical texts and prune those with too many exclusive shingles.
2. Group the remaining texts by anchor. Each shared shingle has one text as its anchor, and each text is
   assigned to the anchors of its rarest shingles. Prefix filtering guarantees that similar texts share an anchor.
3. Partition each anchor's texts into bands of similar size, and large bands into blocks. A tile is a pair of
   blocks from the same or adjacent bands, compared by ``tiles``. No other pairs can reach the threshold.
4. Merge the per-tile groups into connected components.

The number of tiles would grow quadratically with the size of a near-duplicate cluster, so links within its core
are counted without tiling (see ``crowds``), and only non-core texts are compared with the rest. When only the
groups are needed, texts already known to be connected are not compared.

Texts and shingles are compared by 64-bit hash, so the result is exact up to hash collisions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.evaluation import named
from blotter.llm.crowds import build_core_links, find_cluster_cores
from blotter.llm.shingles import count_exclusive_shingles, with_shingles
from blotter.llm.tasks import Store, as_text, map_batches, scratch_tables
from blotter.llm.tiles import LINKS_SCHEMA, TILE_KEY, link_tiles
from blotter.operators.components import connected_components
from blotter.operators.joins import broadcast_if_small, join_lookup
from blotter.storage import cut_lineage

SHINGLE_WORDS = 5
DEFAULT_SIMILARITY_THRESHOLD = 0.75

# Approximate per-block limits. A task holds at most two blocks in memory, regardless of group size.
BLOCK_TEXTS = 400
BLOCK_SHINGLES = 1_000_000


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    similarity: float = DEFAULT_SIMILARITY_THRESHOLD,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and, if ``count_links`` is set, ``n_links`` for each row.

    Two rows are linked if the Jaccard similarity of their full-text shingle sets is at least ``similarity``.
    ``n_links`` is the number of other rows linked to a row, and ``component_id`` is the smallest id in its
    connected component, including its own. Null texts and texts without words have no shingles or links; a text
    of fewer than ``width`` words has one shingle. Duplicate rows link to each other and each produce an output
    row. Rows with a null id are excluded, other columns are ignored, and empty input produces empty output.
    """
    if width < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "the width must be positive, and the similarity above 0 and at most 1"
        )
    threshold = Fraction(similarity).limit_denominator(10_000)
    rows = docs.filter(F.isnotnull("doc_id")).select(
        "doc_id", as_text("text").alias("text")
    )
    rows = rows.withColumn("key", F.xxhash64("text"))

    with scratch_tables(docs.sparkSession) as store:
        doc_keys = store(
            rows.select("doc_id", "key", F.octet_length("text").alias("bytes"))
        )
        exclusive_counts = count_exclusive_shingles(
            rows, doc_keys.agg(F.sum("bytes")).first()[0] or 0, width, threshold
        )
        distinct_texts = doc_keys.groupBy("key").agg(
            *named(doc_id="min(doc_id)", copies="count(*)")
        )
        texts = store(distinct_texts.join(exclusive_counts, "key", "left"))

        candidates = texts.filter(
            f"size IS NULL OR {_min_overlap_sql('size - private', threshold)}"
        ).select("doc_id", "key")
        candidate_rows = rows.join(
            broadcast_if_small(candidates), ["doc_id", "key"], "left_semi"
        ).distinct()
        shingle_sets = store(with_shingles(candidate_rows, width))
        anchored = store(
            _select_anchors(shingle_sets, threshold, store).join(
                texts.select("key", "copies"), "key"
            )
        )
        tiled_join = _TiledSimilarityJoin(shingle_sets, anchored, threshold, store)
        links = tiled_join.all_links() if count_links else tiled_join.connecting_links()

        text_stats = texts.drop("private").join(
            shingle_sets.selectExpr("key", "size AS suspect_size"), "key", "left"
        )
        text_stats = text_stats.join(
            links.groupBy("key").agg(F.sum("links").alias("links")), "key", "left"
        )
        text_stats = text_stats.join(
            _assign_component_ids(links, texts, store), "key", "left"
        ).select(
            "key",
            *named(
                n_shingles="coalesce(size, suspect_size)",
                component_id="coalesce(component_id, doc_id)",
                n_links="coalesce(links, 0) + copies - 1",
            ),
        )
        empty_text_overrides = named(
            component_id="if(n_shingles = 0, doc_id, component_id)",
            n_links="if(n_shingles = 0, 0, n_links)",
        )
        result = join_lookup(doc_keys, store(text_stats), ["key"]).select(
            "doc_id", "n_shingles", *empty_text_overrides
        )
        return cut_lineage(result if count_links else result.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    similarity: float = DEFAULT_SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with a null id or no words are always kept.
    An id with multiple texts is dropped if any of them belongs to a group with a smaller id.
    """
    groups = find_near_duplicate_groups(
        docs, width, similarity, count_links=False
    ).filter("n_shingles > 0")
    decisions = groups.groupBy("doc_id").agg(
        *named(stays="min(component_id) = doc_id", repeated="count(*) > 1")
    )
    decisions = cut_lineage(decisions.filter("repeated OR NOT stays"))

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select(F.col("doc_id").alias("id")))
        return docs.join(ids, docs["doc_id"] == ids["id"], how)

    retained_docs = filter_by_ids(decisions, "left_anti")
    duplicate_ids = decisions.filter("stays")
    return (
        retained_docs
        if duplicate_ids.isEmpty()
        else retained_docs.union(
            filter_by_ids(duplicate_ids, "left_semi").dropDuplicates(["doc_id", "text"])
        )
    )


def _min_overlap_sql(overlap: str, threshold: Fraction) -> str:
    """Build a SQL predicate for whether ``overlap`` shared shingles out of ``size`` can meet the threshold."""
    return f"({overlap}) * {threshold.denominator} >= size * {threshold.numerator}"


def _select_anchors(
    shingle_sets: DataFrame, threshold: Fraction, store: Store
) -> DataFrame:
    """Return ``key``, ``size`` and ``anchors`` for the texts that may have a link, using prefix filtering.

    Shingles are ordered by document frequency, then by anchor. The entire overlap of two linked texts lies at or
    after their first shared shingle, so a text only needs the anchors of shingles whose suffix is long enough to
    meet the threshold. Boilerplate sorts last and therefore generates no candidates.
    """
    postings = shingle_sets.select(
        "key", "size", F.explode("shingles").alias("shingle")
    )
    shared_shingles = store(
        postings.groupBy("shingle")
        .agg(*named(texts="count(*)", anchor="min(key)"))
        .filter("texts > 1")
    )
    shingle_counts = (
        join_lookup(postings, shared_shingles, ["shingle"])
        .groupBy("key", "size", "texts", "anchor")
        .count()
    )
    suffix_window = Window.partitionBy("key").orderBy(F.desc("texts"), F.desc("anchor"))
    prefixes = shingle_counts.withColumn(
        "remaining", F.sum("count").over(suffix_window)
    ).filter(_min_overlap_sql("remaining", threshold))
    return prefixes.groupBy("key", "size").agg(F.collect_set("anchor").alias("anchors"))


@dataclass(frozen=True)
class _TiledSimilarityJoin:
    """Self-join of the ``anchored`` texts at similarity threshold ``least``. Results use the ``link_tiles`` schema."""

    sets: DataFrame
    anchored: DataFrame
    least: Fraction
    store: Store

    def all_links(self) -> DataFrame:
        """Find every link exactly once. A text is only eligible for the core of its largest cluster."""
        assignments = self._visits()
        if self._crowded.isEmpty():
            return self._compare(assignments.withColumn("passive", F.lit(False)))
        cluster_sizes = self.store(
            self._crowded.groupBy("anchor").agg(*named(blocks="sum(blocks)"))
        )
        largest_cluster = named(crowd="max(struct(blocks, anchor)).anchor")
        clusters = self.store(
            join_lookup(assignments, cluster_sizes, ["anchor"])
            .groupBy("key")
            .agg(*largest_cluster)
        )
        cores = self.store(
            find_cluster_cores(self.sets, clusters, self.least, self.store)
        )
        core_links = build_core_links(
            cores.join(self.anchored.select("key", "copies"), "key"), self.store
        )
        assignments = assignments.drop("core").join(cores, "key", "left")
        return self._compare(self._largest_passive(assignments, "core")).union(
            core_links
        )

    def connecting_links(self) -> DataFrame:
        """Find enough links to preserve the connected components, in near-linear time for a mostly similar group.

        Each oversized band is first compared with a one-block sample of its texts. Texts still disconnected
        from an anchor's largest component are then compared with all texts assigned to that anchor.
        """
        if self._crowded.isEmpty():
            return self.all_links()
        assignments = self._visits()
        is_passive = F.expr("pmod(xxhash64(key, 1), coalesce(blocks, 1)) > 0")
        flagged = join_lookup(
            assignments, self._crowded, ["anchor", "band"], "left"
        ).withColumn("passive", is_passive)
        sample_links = self._compare(flagged.drop("blocks"))

        assignments = join_lookup(
            assignments, self._crowded.select("anchor").distinct(), ["anchor"]
        )
        assignments = assignments.join(
            _find_link_components(sample_links), "key", "left"
        )
        return sample_links.union(
            self._compare(self._largest_passive(assignments, "component"))
        )

    @cached_property
    def _crowded(self) -> DataFrame:
        """``anchor``, ``band`` and ``blocks`` for oversized bands, which span more than one block."""
        bands = (
            self._visits()
            .groupBy("anchor", "band")
            .agg(*named(blocks=_block_count_sql("true")))
        )
        return self.store(bands.filter("blocks > 1"))

    def _visits(self) -> DataFrame:
        """Return one row per (text, anchor) assignment.

        Bands are slightly wider than the maximum size ratio of linked texts to allow for rounding error.
        """
        band = F.floor(F.log("size") / (math.log(1 / self.least) + 0.001)).alias("band")
        return self.anchored.select(
            "key", "size", band, *named(anchor="explode(anchors)", core="bigint(NULL)")
        )

    def _largest_passive(self, assignments: DataFrame, group_col: str) -> DataFrame:
        """For each anchor, flag the texts with the most common non-null value of ``group_col`` as ``passive``."""
        assignments = self.store(assignments)
        group_sizes = (
            assignments.filter(F.isnotnull(group_col))
            .groupBy("anchor", group_col)
            .count()
        )
        largest_groups = self.store(
            group_sizes.groupBy("anchor").agg(
                F.max_by(group_col, "count").alias("largest")
            )
        )
        in_largest_group = F.expr(f"coalesce({group_col} = largest, false)")
        return join_lookup(assignments, largest_groups, ["anchor"], "left").withColumn(
            "passive", in_largest_group
        )

    def _compare(self, assignments: DataFrame) -> DataFrame:
        """Compare the texts assigned to each anchor, skipping pairs where both are ``passive``.

        A pair that shares a ``core`` or a lower anchor is evaluated there instead, to avoid double counting.
        """
        tile_assignments = self._places(assignments).join(
            self.anchored.drop("size"), "key"
        )
        priority_anchors = F.expr(
            "filter(anchors, other -> other < anchor OR other <=> core)"
        )
        tile_assignments = self.store(
            tile_assignments.withColumn("elsewhere", priority_anchors).drop(
                "anchors", "core"
            )
        )
        members = self.sets.drop("size").join(
            broadcast_if_small(tile_assignments), "key"
        )
        # Tiles are compute-heavy relative to their size in bytes, so Spark must not coalesce these partitions.
        num_partitions = int(
            members.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        tiled = members.repartition(num_partitions, *TILE_KEY).sortWithinPartitions(
            *TILE_KEY, "block"
        )
        return self.store(
            map_batches(tiled, partial(link_tiles, similarity=self.least), LINKS_SCHEMA)
        )

    def _places(self, assignments: DataFrame) -> DataFrame:
        """Return one row per (text, tile). Blocks are numbered by band, with active blocks first within each band."""
        band_aggs = named(
            texts="count(*)",
            active=_block_count_sql("NOT passive"),
            others=_block_count_sql("passive"),
        )
        neighbor_window = (
            Window.partitionBy("anchor").orderBy("band").rangeBetween(-1, 1)
        )
        neighbor_aggs = {
            "nearby": F.collect_list(F.struct("band", "active", "others")),
            "texts": F.sum("texts"),
        }
        bands = assignments.groupBy("anchor", "band").agg(*band_aggs)
        bands = bands.withColumns(
            {
                name: aggregate.over(neighbor_window)
                for name, aggregate in neighbor_aggs.items()
            }
        )
        banded = join_lookup(
            assignments, self.store(bands.filter("texts > 1")), ["anchor", "band"]
        )

        block_sql = "shiftleft(band, 32) + if(passive, active + pmod(xxhash64(key), others), pmod(xxhash64(key), active))"
        banded = banded.selectExpr(
            "key",
            "anchor",
            "core",
            "passive",
            f"{block_sql} AS block",
            "inline(nearby)",
        )
        banded = banded.withColumn(
            "partners", F.expr("if(passive, active, active + others)")
        ).filter("partners > 0")
        other_block = F.explode(
            F.expr("sequence(shiftleft(band, 32), shiftleft(band, 32) + partners - 1)")
        )
        block_pair = named(
            low_block="least(block, other)", high_block="greatest(block, other)"
        )
        return banded.withColumn("other", other_block).select(
            "key", "anchor", "core", "block", *block_pair
        )


def _block_count_sql(predicate: str) -> str:
    """Build a SQL aggregate for the number of blocks needed by a band's texts that match ``predicate``."""
    return f"ceil(greatest(count_if({predicate}) / {BLOCK_TEXTS}, sum(if({predicate}, size, 0)) / {BLOCK_SHINGLES}))"


def _find_link_components(links: DataFrame) -> DataFrame:
    return connected_components(
        links.selectExpr("key AS a", "root AS b")
    ).withColumnRenamed("node", "key")


def _assign_component_ids(
    links: DataFrame, texts: DataFrame, store: Store
) -> DataFrame:
    """Return ``key`` and ``component_id`` for each text that links to another text."""
    components = _find_link_components(links)
    component_ids = (
        components.join(texts, "key")
        .groupBy("component")
        .agg(F.min("doc_id").alias("component_id"))
    )
    return join_lookup(components, store(component_ids), ["component"]).select(
        "key", "component_id"
    )
