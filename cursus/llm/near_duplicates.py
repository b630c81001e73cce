"""Near-duplicate document clustering with circulant MinHash, LSH banding and exact verification.

1. Sketch all texts in one pass. Deduplicate identical shingle sets, keeping the lowest id.
2. Group the remaining documents into LSH buckets and compare each bucket's shortest member with
   the rest. This resolves even very large groups of near duplicates in linear time.
3. In buckets that still span multiple components, check all remaining cross-component pairs.

This finds every link within a bucket and verifies each one against the full shingle sets.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cursus.llm.frames import deduplicate_by_id, read_table, split_by_bloom_filter
from cursus.llm.jaccard import SHINGLES_PER_BLOCK, verify_candidate_links
from cursus.llm.minhash import sketch
from cursus.llm.words import SHINGLE_WORDS
from cursus.operators.components import connected_components
from cursus.operators.joins import lookup, salted_join, make_unique_column_name
from cursus.runtime.scratch import materialize, materialize_result

SIMILARITY_PERCENT = 80

DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS list
    FROM documents
), numbered AS (
    SELECT doc_id, len(list) AS n_words, unnest(list) AS word, generate_subscripts(list, 1) AS place
    FROM words
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w,
                                      lead(word, 3) OVER w, lead(word, 4) OVER w) AS shingle
    FROM numbered WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = one JOIN sizes y ON y.doc_id = other
    WHERE 100 * common >= 85 * (x.n + y.n - common)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM sizes
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def cluster_near_duplicates(
    documents: DataFrame,
    threshold_pct: int = SIMILARITY_PERCENT,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    width: int = SHINGLE_WORDS,
    shingles_per_block: int = SHINGLES_PER_BLOCK,
    seed: int = 0,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each document with an integer id.

    Two documents are linked if the ``width``-word shingle sets of their full texts have a Jaccard
    similarity of at least ``threshold_pct`` percent. ``component_id`` is the lowest id in the
    connected component, and that document is marked ``kept``. Shingles are compared by 64-bit
    hashes. The false negative rate of LSH banding is at most 1 in 100,000 at the threshold, and
    much lower for more similar pairs.

    Null or blank texts have no shingles or links. Rows are deduplicated by id, keeping the text
    that sorts first. Rows with a null id are dropped, other columns are ignored, and empty input
    produces empty output.
    """
    if not 0 < threshold_pct <= 100:
        raise ValueError("percent must lie above 0 and not above 100")
    spark = documents.sparkSession
    valid_docs = documents.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text).alias("text")
    ).filter(F.col("doc_id").isNotNull())
    texts = deduplicate_by_id(valid_docs, "doc_id", "text")

    def compute_clusters() -> DataFrame:
        sketch_col = sketch(spark, "text", threshold_pct / 100, width, seed).alias(
            "sketch"
        )
        sketches = _with_original_id(
            materialize(texts.select("doc_id", sketch_col).select("doc_id", "sketch.*"))
        )
        members = materialize(
            _find_candidate_buckets(sketches.filter("doc_id = original_id"))
        )
        member_ids = members.select("doc_id").distinct()
        prefiltered_texts, _ = split_by_bloom_filter(texts, F.col("doc_id"), member_ids)
        candidates = materialize(
            prefiltered_texts.join(member_ids.hint("merge"), "doc_id")
        )
        verify_args = (candidates, threshold_pct, width, shingles_per_block)
        leader_links = materialize(
            verify_candidate_links(
                _group_by_leader(members, threshold_pct), *verify_args
            )
        )
        unresolved = _find_unresolved_buckets(
            members, connected_components(leader_links)
        )
        links = leader_links.union(verify_candidate_links(unresolved, *verify_args))
        return _assign_cluster_ids(sketches, connected_components(links))

    return materialize_result(spark, compute_clusters)


def drop_near_duplicates(
    documents: DataFrame,
    threshold_pct: int = SIMILARITY_PERCENT,
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row per cluster from :func:`cluster_near_duplicates`, with its columns unchanged.

    Rows with a null id are not clustered and are always kept.
    """
    documents = deduplicate_by_id(documents, id_column, text)
    clusters = cluster_near_duplicates(
        documents, threshold_pct, id_column=id_column, text=text
    )
    join_key = make_unique_column_name("dropped_id", documents)
    duplicates = clusters.filter(~F.col("kept")).select(F.col("doc_id").alias(join_key))
    doc_id = F.col(id_column).cast("long")
    candidates, unmatched = split_by_bloom_filter(documents, doc_id, duplicates)
    return unmatched.union(
        candidates.join(
            duplicates.hint("merge"), doc_id == F.col(join_key), "left_anti"
        )
    )


def _with_original_id(sketches: DataFrame) -> DataFrame:
    """Add ``original_id``, the lowest id among documents with the same shingle set."""
    duplicate_sets = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("original_id"), F.count("*").alias("n_copies"))
        .filter("n_copies > 1")
    )
    return lookup(
        sketches, duplicate_sets, "set_key", "left", spread="doc_id"
    ).withColumn("original_id", F.coalesce("original_id", "doc_id"))


def _find_candidate_buckets(unique_sketches: DataFrame) -> DataFrame:
    """Return the members of multi-document buckets, each with its bucket's ``leader``."""
    entries = unique_sketches.select(
        F.explode("buckets").alias("group"), "doc_id", "n_shingles"
    )
    shared_buckets = materialize(
        entries.groupBy("group").count().filter("count > 1").select("group")
    )
    members = materialize(
        split_by_bloom_filter(entries, F.col("group"), shared_buckets)[0]
    )
    leaders = (
        members.groupBy("group")
        .agg(
            F.min(F.struct("n_shingles", "doc_id")).alias("leader"),
            F.count("*").alias("size"),
        )
        .filter("size > 1")
        .drop("size")
    )
    return salted_join(
        members, leaders.hint("merge"), ["group"], "inner", spread="doc_id"
    )


def _group_by_leader(members: DataFrame, threshold_pct: int) -> DataFrame:
    """Group candidates by leader across all buckets, with the leader as the group's probe."""
    is_leader = F.col("doc_id") == F.col("leader.doc_id")
    return (
        members.filter(
            100 * F.col("leader.n_shingles") >= threshold_pct * F.col("n_shingles")
        )
        .select(
            F.col("leader.doc_id").alias("group"),
            "doc_id",
            "n_shingles",
            F.col("doc_id").alias("component"),
            is_leader.alias("is_probe"),
        )
        .distinct()
    )


def _find_unresolved_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Find buckets whose non-leader members span multiple components.

    Members outside the bucket's largest component are marked as probes.
    """
    non_leaders = materialize(
        members.filter(F.col("doc_id") != F.col("leader.doc_id"))
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id"))
        .drop("leader")
    )
    unresolved_buckets = materialize(
        non_leaders.groupBy("group", "component")
        .agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("doc_id")).alias("roll"))
        .groupBy("group")
        .agg(
            F.count("*").alias("n_components"),
            F.max(F.struct("size", "component"))["component"].alias("largest"),
            F.bit_xor("roll").alias("roll"),
        )
        .filter("n_components > 1")
        # The same documents often collide in many bands, so deduplicate buckets by membership hash.
        .groupBy("roll", "largest")
        .agg(F.min("group").alias("group"))
        .drop("roll")
    )
    return (
        lookup(non_leaders, unresolved_buckets, "group", spread="doc_id")
        .withColumn("is_probe", F.col("component") != F.col("largest"))
        .drop("largest")
    )


def _assign_cluster_ids(sketches: DataFrame, components: DataFrame) -> DataFrame:
    min_ids = materialize(
        components.groupBy("component").agg(F.min("node").alias("component_id"))
    )
    cluster_ids = materialize(
        lookup(components, min_ids, "component", spread="node").select(
            F.col("node").alias("original_id"), "component_id"
        )
    )
    documents = materialize(sketches.select("doc_id", "n_shingles", "original_id"))
    component_id = F.coalesce("component_id", "original_id")
    return lookup(
        documents, cluster_ids, "original_id", "left", spread="doc_id"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (F.col("doc_id") == component_id).alias("kept"),
    )


def duplicate_classes(
    spark: SparkSession, source: str, threshold_pct: int = 85
) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return cluster_near_duplicates(
        read_table(spark, source, "documents"), threshold_pct
    )
