"""Group near-duplicate documents using bottom-k MinHash sketches.

1. Link documents with identical shingle sets to the one with the lowest id, their representative.
2. Build an inverted index of sketch values to find candidates with enough overlap to have a match.
3. Split the candidates into size-bounded blocks (packs) by anchor, the document they overlap most.
   Within a pack, estimate each similarity from the sketches and verify it with the full sets.
4. Where a posting list still spans several groups, compare its documents' packs in the same way.

Step 3 resolves groups of any size in linear time, and step 4 finds every link it missed. Posting
lists are never truncated, and pairwise document comparisons stay within a task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.llm.arrays import RaggedArray, make_struct_array
from cardloom.llm.bounds import broadcast_if_small, join_aggregate
from cardloom.llm.sketches import (
    SimilarityConfig,
    bottom_k,
    merge_similar,
    shingle_sets,
)
from cardloom.llm.tasks import map_batches, with_text_fields
from cardloom.runtime.scratch import materialize
from cardloom.scaling.components import connected_components

# Approximate number of shingles per pack. Each document adds a fixed overhead to its shingle count.
PACK_SHINGLES = 1 << 17
_SHINGLES_PER_DOCUMENT = 256


def find_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (lowest connected id) and `kept`.

    A text with fewer words than a shingle counts as one shingle. Rows with a null id, a null text
    or no words are never linked and are always kept. Rows that share an id are treated as one
    document with several texts. Long texts are not truncated, other columns are ignored, and empty
    input gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = materialize(_compute_sketches(texts, rule))
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    exact_duplicates = materialize(_find_exact_duplicates(valid_sketches))
    unique_sketches = valid_sketches.join(
        broadcast_if_small(exact_duplicates), ["doc_id", "digest"], "left_anti"
    )

    candidates = materialize(_find_candidates(unique_sketches, rule))
    packs = materialize(_packs_by_anchor(texts, candidates, rule))
    groups = _resolve_components(_links(_with_first_pack(packs), rule))
    cross_group_candidates = _find_cross_group_candidates(
        candidates, groups, packs.select(F.inline("members")), rule
    )

    links = exact_duplicates.select("doc_id", "linked").union(groups)
    if not cross_group_candidates.isEmpty():
        links = links.union(_links(_overlapping_packs(cross_group_candidates), rule))
    component_id = F.coalesce("linked", "doc_id")
    return sketches.join(_resolve_components(links), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.equal_null("doc_id", component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, with all its columns.

    Rows with the same id, including null, are deduplicated by text, keeping the lowest row hash.
    """
    status_counts = find_near_duplicates(docs, rule).groupBy("doc_id", "kept").count()
    duplicate_ids = materialize(status_counts.filter("NOT kept OR count > 1"))

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select("doc_id"))
        return docs.join(ids, F.equal_null(docs["doc_id"], ids["doc_id"]), how)

    unique_docs = filter_by_ids(duplicate_ids, "left_anti")
    repeated_ids = duplicate_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    rows = filter_by_ids(repeated_ids, "left_semi").select(F.struct("*").alias("row"))
    lowest_hash_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias(
        "row"
    )
    return unique_docs.union(
        rows.groupBy("row.doc_id", "row.text").agg(lowest_hash_row).select("row.*")
    )


def _compute_sketches(texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.StringArray) -> pa.StructArray:
        shingles = shingle_sets(batch, rule.shingle_words)
        return make_struct_array(
            n_shingles=shingles.lengths,
            digest=[
                xxhash.xxh3_128_digest(shingles[row]) for row in range(len(shingles))
            ],
            sketch=bottom_k(shingles, rule.sketch_size).to_arrow(),
        )

    fields = "n_shingles long, digest binary, sketch array<long>"
    return with_text_fields(texts, sketch_batch, fields).drop("text")


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    digests = sketches.select("doc_id", "digest")
    id_ranges = digests.groupBy("digest").agg(
        F.min("doc_id").alias("linked"), F.max("doc_id").alias("last")
    )
    duplicate_digests = id_ranges.filter("linked < last").drop("last")
    return join_aggregate(digests, duplicate_digests, "digest").filter(
        "linked < doc_id"
    )


def _find_candidates(sketches: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Find documents that share enough sketch values with others to pass the similarity estimate.

    Prefix filtering: sketches sharing n values still overlap without their n - 1 most frequent, so
    `values` omits those, which also removes most boilerplate. `anchor` is the most common minimum
    id across a document's posting lists.
    """
    postings = sketches.select(
        "doc_id", "n_shingles", F.explode("sketch").alias("value")
    )
    posting_stats = postings.groupBy("value").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("head")
    )
    min_overlap = F.least(
        F.ceil(F.min("n_shingles") * rule.min_percent / 100), F.lit(rule.min_matches)
    )
    shared_by_doc = join_aggregate(
        postings, posting_stats.filter("size > 1"), "value"
    ).groupBy("doc_id")
    summary = shared_by_doc.agg(
        F.mode("head", deterministic=True).alias("anchor"),
        (F.max("n_shingles") + _SHINGLES_PER_DOCUMENT).alias("weight"),
        F.sort_array(F.collect_set(F.struct("size", "value")))["value"].alias("values"),
        min_overlap.cast("int").alias("needed"),
    )
    prefix_values = F.slice("values", 1, F.size("values") - F.col("needed") + 1)
    return (
        summary.filter("size(values) >= needed")
        .withColumn("values", prefix_values)
        .drop("needed")
    )


def _assign_blocks(rows: DataFrame, family: str) -> DataFrame:
    """Hash-partition the rows of each `family` key into as many `blocks` as their weight requires."""
    block_counts = rows.groupBy(family).agg(
        F.ceil(F.sum("weight") / PACK_SHINGLES).alias("blocks")
    )
    with_counts = join_aggregate(
        rows, block_counts.filter("blocks > 1"), family, "left"
    ).fillna({"blocks": 1})
    return with_counts.withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))


def _packs_by_anchor(
    texts: DataFrame, candidates: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Group candidates and their full shingle sets into packs by anchor.

    Only candidates need full sets, so recomputing them is cheaper than storing them for all rows.
    """

    def compute_shingles(batch: pa.StringArray) -> pa.StructArray:
        return make_struct_array(
            shingles=shingle_sets(batch, rule.shingle_words).to_arrow()
        )

    assignments = materialize(_assign_blocks(candidates.drop("values"), "anchor"))
    candidate_texts = texts.join(broadcast_if_small(assignments), "doc_id")
    doc_shingles = with_text_fields(
        candidate_texts, compute_shingles, "shingles array<long>"
    )
    members = F.collect_set(F.struct("doc_id", "shingles")).alias("members")
    return doc_shingles.groupBy("anchor", "block", "blocks").agg(members)


def _with_first_pack(packs: DataFrame) -> DataFrame:
    """Prepend each anchor's first pack to its other packs, so they can all connect through it."""
    first_packs = packs.filter("block = 0")
    shared_packs = first_packs.filter("blocks > 1").selectExpr(
        "anchor", "members AS first"
    )
    other_packs = packs.filter("block > 0").join(shared_packs, "anchor", "left")
    extended_packs = other_packs.selectExpr(
        "coalesce(concat(first, members), members) AS members"
    )
    return first_packs.select("members").union(extended_packs)


def _links(packs: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return (doc_id, linked) rows linking each member to the lowest connected id in its pack."""

    def compare_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"]
            ids = members.flatten().field("doc_id")
            merged_labels = []
            for pack in members:
                labels, shingles = pack.values.flatten()
                merged_labels.append(
                    merge_similar(
                        RaggedArray.from_arrow(shingles), labels.to_numpy(), rule
                    )
                )
            yield pa.record_batch(
                {"doc_id": ids, "linked": np.concatenate(merged_labels)}
            )

    return map_batches(packs, compare_members, "doc_id long, linked long").filter(
        "linked < doc_id"
    )


def _find_cross_group_candidates(
    candidates: DataFrame,
    groups: DataFrame,
    doc_shingles: DataFrame,
    rule: SimilarityConfig,
) -> DataFrame:
    """Return the candidates that could still link to another group, with their shingle sets.

    A candidate must share a posting list and enough of its shingles with other groups. The exact
    shingle count filters out documents that only quote the same passage, however many there are.
    """
    labelled = candidates.join(groups, "doc_id", "left")
    labelled = materialize(labelled.withColumn("label", F.coalesce("linked", "doc_id")))
    unresolved = materialize(
        _find_cross_group_values(labelled, "values")
        .select("doc_id", "label")
        .distinct()
    )
    members = doc_shingles.join(broadcast_if_small(unresolved), "doc_id")
    overlap_counts = (
        _find_cross_group_values(members, "shingles").groupBy("doc_id").count()
    )
    meets_threshold = 100 * F.col("count") >= rule.min_percent * F.size(
        "shingles"
    ).cast("long")
    with_overlap = candidates.join(overlap_counts, "doc_id")
    return materialize(
        members.join(with_overlap, "doc_id").filter(meets_threshold).drop("count")
    )


def _find_cross_group_values(rows: DataFrame, array_column: str) -> DataFrame:
    """Return (doc_id, label, value) for array elements that occur under more than one label."""
    exploded = rows.select("doc_id", "label", F.explode(array_column).alias("value"))
    value_flags = exploded.groupBy("value").agg(
        (F.min("label") < F.max("label")).alias("several")
    )
    return join_aggregate(exploded, value_flags.filter("several"), "value", "left_semi")


def _overlapping_packs(candidates: DataFrame) -> DataFrame:
    """Return the members of each pair of packs sharing a posting list, with group labels as ids.

    A large group gets dedicated packs, marked by `whole`, which are never paired with each other.
    In each posting list, only packs outside the largest group probe for matches.
    """
    group_weights = candidates.groupBy("label").agg(F.sum("weight").alias("total"))
    large_groups = group_weights.filter(F.col("total") > PACK_SHINGLES // 4)
    large_groups = large_groups.select(
        "label", F.struct("total", "label").alias("whole")
    )
    grouped = join_aggregate(candidates.drop("shingles"), large_groups, "label", "left")
    blocking_key = F.xxhash64("whole", F.when(F.isnull("whole"), F.col("anchor")))
    assignments = _assign_blocks(grouped.withColumn("family", blocking_key), "family")
    assignments = materialize(
        assignments.withColumn("pack", F.xxhash64("family", "block")).distinct()
    )

    postings = assignments.select(
        F.explode("values").alias("value"), "pack", "whole"
    ).distinct()
    largest_groups = postings.groupBy("value").agg(F.max("whole").alias("leader"))
    probe_postings = postings.join(largest_groups, "value").filter(
        "(whole = leader) IS NOT TRUE"
    )
    other_postings = postings.toDF("value", "other", "other_whole")
    matches = probe_postings.join(other_postings, "value").filter(
        "(whole = other_whole) IS NOT TRUE"
    )
    pairs = matches.selectExpr(
        "least(pack, other) AS pack", "greatest(pack, other) AS other"
    )

    member = F.struct(F.col("label").alias("doc_id"), "shingles")
    packs = candidates.join(assignments.select("doc_id", "pack"), "doc_id").groupBy(
        "pack"
    )
    packs = materialize(packs.agg(F.collect_set(member).alias("members")))
    paired_packs = (
        pairs.distinct()
        .join(packs, "pack")
        .join(packs.toDF("other", "others"), "other")
    )
    return paired_packs.selectExpr(
        "if(pack = other, members, concat(members, others)) AS members"
    )


def _resolve_components(links: DataFrame) -> DataFrame:
    """Collapse links to lower ids into one link from each document to its component's lowest id.

    Most links already form star graphs. Only the centres of stars that are linked to each other
    need the general connected components algorithm.
    """
    links = materialize(links)
    parents = materialize(links.groupBy("doc_id").agg(F.min("linked").alias("hook")))
    branch_edges = (
        links.join(parents, "doc_id").filter("linked > hook").select("linked", "hook")
    )
    chain_edges = parents.join(
        links.selectExpr("linked AS doc_id").distinct(), "doc_id", "left_semi"
    )
    centre_edges = branch_edges.union(chain_edges).selectExpr(
        "stack(2, linked, hook, hook, hook) AS (node, shared)"
    )
    centre_edges = materialize(centre_edges.distinct())
    if centre_edges.isEmpty():
        return parents.toDF("doc_id", "linked")

    components = connected_components(centre_edges)
    min_ids = components.groupBy("component").agg(F.min("node").alias("least"))
    centre_roots = join_aggregate(components, min_ids, "component").selectExpr(
        "node AS hook", "least"
    )
    resolved = join_aggregate(parents, centre_roots, "hook", "left")
    resolved = resolved.selectExpr("doc_id", "coalesce(least, hook)")
    return resolved.union(centre_roots).toDF("doc_id", "linked").distinct()
