"""Exact Jaccard self-join on word shingles using a token-group matrix (based on Li, Yu and Koudas, 2021).

1. Filter out documents with too many unshared shingles to reach the threshold, and deduplicate identical sets.
2. Assign sets with the same two smallest shared tokens to a family, and split each family into groups of bounded
   size. Each group is self-joined and stores the union of its tokens.
3. Use the sparse matrix of rare tokens by groups to find the other groups that each group's members must query.
4. A query's overlap with a group's union is an upper bound on its overlap with any member. Compare against
   individual members only when that bound reaches the threshold.

The most representative set of a large family, its anchor, is replicated to each of the family's partitions. Groups
connected to the same anchor need not be compared, so a large cluster of near-duplicates takes linear time.
Tokens are 63-bit shingle hashes; the result is exact unless two shingles of a compared pair collide.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from daycast.llm import token_groups
from daycast.llm.components import connected_components
from daycast.llm.corpus import DOC_ID, TEXT, sanitize_text
from daycast.llm.private_shingles import count_private_shingles
from daycast.llm.shingles import SHINGLE_WORDS, shingle_sets
from daycast.llm.tasks import map_batches, map_texts
from daycast.llm.token_groups import Threshold
from daycast.operators.joins import broadcast_if_small
from daycast.storage import Materializer, scratch_tables, stored

SIMILARITY_THRESHOLD = 0.8
SETS_PER_GROUP = 256
TOKENS_PER_GROUP = 1 << 17


def jaccard_components(
    docs: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    sets_per_group: int = SETS_PER_GROUP,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the connected component's smallest id) for each row.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``similarity``. Null and blank
    texts never match. Rows that share an id are treated as one document with several texts, so they share a
    component. Rows with a null id never match and get a null component. Other columns are ignored.
    """
    threshold = Threshold.of(similarity)
    texts = docs.select(F.col(DOC_ID).cast("bigint"), sanitize_text().alias(TEXT))
    with scratch_tables(docs.sparkSession) as store:
        shingle_counts = store(count_private_shingles(texts, shingle_words))
        n_shared = F.col("n_shingles") - F.col("n_private")
        candidate_ids = shingle_counts.where(
            (n_shared > 0) & threshold.within_reach(n_shared, F.col("n_shingles"))
        ).select(DOC_ID)
        candidates = texts.join(broadcast_if_small(candidate_ids), DOC_ID, "left_semi")

        sets, duplicate_edges = _deduplicate_sets(candidates, shingle_words, store)
        groups = store(
            _group_sets(
                store(_sort_tokens_by_frequency(sets, threshold, store)),
                threshold,
                sets_per_group,
                store,
            )
        )
        intra_group_edges = groups.select(
            F.inline(F.arrays_zip("doc_ids", "members.labels"))
        )
        edges = duplicate_edges.union(intra_group_edges).union(
            _find_cross_group_edges(groups, threshold, store)
        )

        roots = connected_components(edges, store).toDF(DOC_ID, "root")
        component_id = F.coalesce("root", DOC_ID).alias("component_id")
        return stored(
            shingle_counts.join(roots, DOC_ID, "left").select(
                DOC_ID, "n_shingles", component_id
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    If several rows share that id, only one is kept. All rows with a null id are kept.
    """
    components = jaccard_components(docs, similarity, shingle_words).dropna(
        subset=[DOC_ID]
    )
    doc_stats = components.groupBy(DOC_ID).agg(
        F.count("*").alias("rows"), F.min("component_id").alias("first")
    )
    is_canonical = F.col("first") == F.col(DOC_ID)
    duplicates = stored(doc_stats.where(~is_canonical | (F.col("rows") > 1)))
    unique_docs = docs.join(
        broadcast_if_small(duplicates.select(DOC_ID)), DOC_ID, "left_anti"
    ).select(*docs.columns)
    repeated_ids = duplicates.where(is_canonical).select(DOC_ID)
    if repeated_ids.isEmpty():
        return unique_docs
    row = F.struct(*docs.columns)
    deduplicated = (
        docs.join(repeated_ids, DOC_ID, "left_semi")
        .groupBy(DOC_ID)
        .agg(F.min_by(row, F.to_json(row)).alias("row"))
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _deduplicate_sets(
    texts: DataFrame, shingle_words: int, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct shingle sets, each with its smallest document id, and edges from its documents to that id."""
    tokens = map_texts(
        lambda batch: shingle_sets(batch, shingle_words).to_lists(),
        pa.list_(pa.int64()),
        TEXT,
    )
    digest_cols = {
        "digest_1": F.xxhash64(F.lit(1), "tokens"),
        "digest_2": F.xxhash64(F.lit(2), "tokens"),
    }
    sets = store(texts.select(DOC_ID, tokens.alias("tokens")).withColumns(digest_cols))
    deduplicated = sets.groupBy(*digest_cols).agg(
        F.min(DOC_ID).alias(DOC_ID), F.first("tokens").alias("tokens")
    )
    metadata_cols = {
        "set_no": F.monotonically_increasing_id(),
        "size": F.array_size("tokens").cast("bigint"),
    }
    distinct_sets = store(deduplicated.withColumns(metadata_cols))
    duplicate_edges = sets.join(
        distinct_sets.select(*digest_cols, F.col(DOC_ID).alias("partner")),
        list(digest_cols),
    )
    return distinct_sets, duplicate_edges.select(DOC_ID, "partner")


def _sort_tokens_by_frequency(
    sets: DataFrame, threshold: Threshold, store: Materializer
) -> DataFrame:
    """Sort each set's shared tokens by ascending frequency, dropping sets with too few to reach the threshold."""
    postings = sets.select("set_no", F.explode("tokens").alias("token"))
    frequencies = store(
        postings.groupBy("token")
        .agg(F.count("*").alias("holders"))
        .where("holders > 1")
    )
    shared_tokens = (
        postings.join(frequencies, "token")
        .repartition("set_no")
        .groupBy("set_no")
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "token")))["token"].alias(
                "tokens"
            ),
            F.sum("holders").alias("holders"),
        )
        .join(sets.select("set_no", DOC_ID, "size"), "set_no")
    )
    family_key = F.xxhash64(F.slice(F.sort_array("tokens"), 1, 2))
    return shared_tokens.where(
        threshold.within_reach(F.array_size("tokens").cast("bigint"), F.col("size"))
    ).withColumns(
        {"family": family_key, "typicality": F.col("holders") / F.col("size")}
    )


def _group_sets(
    sets: DataFrame, threshold: Threshold, sets_per_group: int, store: Materializer
) -> DataFrame:
    """Hash-partition each family, scaling the partition count with its size, and build each partition's groups."""
    n_parts = F.ceil(
        F.greatest(F.count("*") / sets_per_group, F.sum("size") / TOKENS_PER_GROUP)
    )
    anchor = F.max_by("set_no", "typicality")
    families = store(
        sets.groupBy("family").agg(
            F.least(n_parts, F.count("*")).alias("parts"), anchor.alias("anchor")
        )
    )
    all_parts = F.sequence(F.lit(0), F.col("parts") - 1)
    assigned_part = F.pmod(F.xxhash64("set_no"), "parts")
    part_id = F.explode(
        F.when(F.col("set_no") == F.col("anchor"), all_parts).otherwise(
            F.array(assigned_part)
        )
    )
    return (
        sets.join(families, "family")
        .select("anchor", part_id.alias("part"), "set_no", DOC_ID, "size", "tokens")
        .groupBy("anchor", "part")
        .applyInArrow(
            lambda batch: token_groups.build_groups(threshold, batch),
            from_arrow_schema(token_groups.GROUP_SCHEMA),
        )
        .withColumn("group_id", F.monotonically_increasing_id())
    )


def _groups_to_query(groups: DataFrame, store: Materializer) -> DataFrame:
    """Return (``query_id``, ``group_id``) pairs with a shared rare token, compatible sizes and no shared anchor.

    A cluster is all groups with the same anchor, or a single group with no anchor. Each token is joined to its
    clusters before its groups, so the join never generates pairs among the many groups of a single cluster.
    """
    cluster_id = F.coalesce("anchor", -1 - F.col("group_id")).alias("cluster")
    matrix = groups.select("group_id", cluster_id, F.inline("entries"))
    clusters = matrix.groupBy("token", "cluster").agg(
        F.min("smallest").alias("smallest"),
        F.max("largest_partner").alias("largest_partner"),
    )
    queries = matrix.toDF(
        "query_id", "query_cluster", "token", "query_smallest", "query_largest_partner"
    )
    size_filter = F.expr(
        "smallest <= query_largest_partner AND query_smallest <= largest_partner"
    )
    cluster_matches = queries.join(store(clusters), "token").where(
        (F.col("query_cluster") < F.col("cluster")) & size_filter
    )
    pairs = (
        cluster_matches.drop("smallest", "largest_partner")
        .join(matrix, ["token", "cluster"])
        .where(size_filter)
    )
    return store(pairs.select("query_id", "group_id").distinct())


def _find_cross_group_edges(
    groups: DataFrame, threshold: Threshold, store: Materializer
) -> DataFrame:
    queries = groups.select("group_id", "union", "members").toDF(
        "query_id", "query_union", "queries"
    )
    size_bounds = F.array_min("members.sizes").alias("smallest"), F.array_max(
        "members.sizes"
    ).alias("largest")
    unions = groups.select("group_id", "union", *size_bounds)
    group_pairs = (
        _groups_to_query(groups, store)
        .join(queries, "query_id")
        .join(unions, "group_id")
    )
    candidates = map_batches(
        group_pairs,
        partial(token_groups.bound_overlaps, threshold),
        token_groups.CANDIDATE_SCHEMA,
    )
    # Materialize so that pruning and verification run as separate stages and no task needs two Python workers at once.
    to_verify = store(candidates).join(groups.select("group_id", "members"), "group_id")
    return map_batches(
        to_verify,
        partial(token_groups.open_groups, threshold),
        token_groups.EDGE_SCHEMA,
    )
