"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Uses prefix filtering: two sets that meet the threshold share a prefix shingle under any global
ordering. Candidates are generated with shingles ordered by ascending frequency, and are verified
only if their prefixes also overlap under several other orderings (Rong et al., "Efficient and
Scalable Processing of String Similarity Join", 2013).
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartledger.llm.corpus import match_documents, store, unit_hash
from cartledger.llm.shingles import build_ordered_sets
from cartledger.operators.frames import union_by_name
from cartledger.operators.joins import build_lookup_table
from cartledger.operators.linking import connected_components

# Candidates per set and shingle in the first pass, and the growth factor for each later pass.
_PARTNERS = 64


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus prepared for the join: its ``documents`` and their distinct shingle ``sets``.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A text shorter than the
    shingle size forms a single shingle. Null or blank texts have no shingles and never match, even
    each other. The threshold is inclusive. Each row is evaluated on its own text, even if its ID is
    null or duplicated. Empty input produces empty results. Other columns are ignored.
    """

    documents: DataFrame
    sets: DataFrame
    threshold: Fraction

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        orders: int = 3,
        block_bytes: int = 8 * 2**20,
    ) -> JaccardJoin:
        """Shingle the texts in batches of ``block_bytes`` per task and deduplicate the sets."""
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        exact_threshold = Fraction(threshold).limit_denominator(10_000)
        documents = store(
            build_ordered_sets(
                docs, shingle_words, exact_threshold, orders, block_bytes
            )
        )
        set_cols = [
            name
            for name in documents.columns
            if name not in ("document", "fingerprint")
        ]
        sets = (
            documents.filter(F.col("fingerprint").isNotNull())
            .groupBy("fingerprint")
            .agg(
                F.min(_dedup_sort_key()).alias("first"),
                *(F.first(c).alias(c) for c in set_cols),
            )
            .withColumns(
                {
                    "set_id": F.monotonically_increasing_id(),
                    "n_shared": F.size("shared"),
                }
            )
        )
        return cls(
            documents.select("document", "size", "fingerprint"),
            store(sets),
            exact_threshold,
        )

    def groups(self) -> DataFrame:
        """Return each row's ``n_shingles`` and ``component_id``, the smallest ID in its component.

        ``class_id`` is the smallest ID with an identical set, and ``leads`` flags the component's
        representative document. Pairs that are already connected are never compared, so the number
        of comparisons is roughly linear in the size of a near-duplicate group.
        """
        labelled = _add_component_labels(
            self.sets.select("set_id", "fingerprint", "first"), self._roots()
        )
        representatives = build_lookup_table(labelled, ["label"], leader=F.min("first"))
        assignments = labelled.join(representatives, "label").select(
            "fingerprint", "first", "leader"
        )
        empty_docs = self.documents.filter(F.col("fingerprint").isNull())
        empty_docs = empty_docs.withColumns(
            {"first": _dedup_sort_key(), "leader": _dedup_sort_key()}
        )
        return (
            self.documents.join(assignments, "fingerprint")
            .unionByName(empty_docs)
            .select(
                "document.doc_id",
                F.col("size").alias("n_shingles"),
                F.col("leader.document.doc_id").alias("component_id"),
                F.col("first.document.doc_id").alias("class_id"),
                (F.col("document") == F.col("leader.document")).alias("leads"),
                "document",
            )
        )

    def pairs(self) -> DataFrame:
        """Return matching pairs of distinct sets: ``class_id``, ``other_class_id``, ``similarity``.

        Unlike ``groups``, this is quadratic in the size of a near-duplicate group.
        """
        ids = F.col("first.document.doc_id"), F.col("other_first.document.doc_id")
        return self._links().select(
            F.least(*ids).alias("class_id"),
            F.greatest(*ids).alias("other_class_id"),
            "similarity",
        )

    def link_counts(self) -> DataFrame:
        """Return each row's ``class_id`` and ``n_links``, the number of other rows it matches.

        Runs the same comparisons as ``pairs``. Rows with identical sets are counted without being
        expanded into pairs.
        """
        has_shingles = F.col("fingerprint").isNotNull()
        nonempty_docs = self.documents.filter(has_shingles)
        set_keys = self.sets.select("set_id", "fingerprint", "first")
        classes = store(
            set_keys.join(nonempty_docs.groupBy("fingerprint").count(), "fingerprint")
        )
        class_sizes = classes.select("set_id", "count")
        edges = store(self._links().select("set_id", "other"))
        symmetric_edges = union_by_name(edges, edges.toDF("other", "set_id"))
        match_counts = union_by_name(
            symmetric_edges.join(class_sizes.toDF("other", "count"), "other"),
            class_sizes,
        )
        totals = match_counts.groupBy("set_id").agg(
            (F.sum("count") - 1).alias("n_links")
        )
        doc_link_counts = nonempty_docs.join(
            classes.join(totals, "set_id"), "fingerprint"
        ).select(
            "document.doc_id",
            F.col("first.document.doc_id").alias("class_id"),
            "n_links",
        )
        empty_docs = self.documents.filter(~has_shingles)
        return doc_link_counts.union(
            empty_docs.select("document.doc_id", "document.doc_id", F.lit(0))
        )

    def _links(self) -> DataFrame:
        postings = self._postings(self.sets.withColumn("label", F.col("set_id")))
        return self._verified(
            _find_candidate_pairs(_build_cross_component_probes(postings), postings)
        )

    def _roots(self) -> DataFrame:
        """Compute the connected components of the sets.

        Each set is first compared with the set of highest ``commonness`` for each of its prefix
        shingles, which clusters near-duplicates around their original. The remaining
        cross-component candidates are then verified in growing batches until all are covered.
        """
        star_edges = self._verified(_star_candidates(self._postings(self.sets)))
        roots = connected_components(store(star_edges.select("set_id", "other")))
        processed_fraction = 0.0
        while processed_fraction < 1:
            postings = self._postings(_add_component_labels(self.sets, roots))
            probes = store(_build_cross_component_probes(postings))
            max_candidates = probes.agg(F.max("partners")).first()[0]
            if max_candidates is None:
                break
            target_fraction = _PARTNERS * max(processed_fraction, 1 / max_candidates)
            set_hash = unit_hash("set_id")
            batch = postings.filter(
                (set_hash >= processed_fraction) & (set_hash < target_fraction)
            )
            edges = store(
                self._verified(_find_candidate_pairs(probes, batch)).select(
                    "set_id", "other"
                )
            )
            if not edges.isEmpty():
                roots = connected_components(roots.union(edges))
            processed_fraction = target_fraction
        return roots

    def _postings(self, sets: DataFrame) -> DataFrame:
        """Explode each set's frequency-ordered prefix into one row per shingle.

        ``reach`` is the size of the largest set that can meet the threshold if this is the first
        shared shingle. It combines the length filter and the positional filter.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        max_match_size = F.expr(
            f"(n_shared - place) * {numerator + denominator}L div {numerator} - size"
        )
        exploded = sets.select("*", F.posexplode("prefix").alias("place", "shingle"))
        return exploded.withColumn("reach", max_match_size)

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Keep candidates that pass the prefix filter in all other orderings and meet the threshold."""
        left_sets = self.sets.select(
            "set_id", "first", "size", "shared", "other_prefixes"
        )
        right_prefixes = self.sets.select("set_id", "other_prefixes").toDF(
            "other", "theirs"
        )
        right_sets = self.sets.select("set_id", "first", "size", "shared").toDF(
            "other", "other_first", "other_size", "other_shared"
        )
        prefixes_overlap = F.forall(
            F.zip_with("other_prefixes", "theirs", F.arrays_overlap), lambda x: x
        )
        intersection_size = F.size(F.array_intersect("shared", "other_shared")).cast(
            "long"
        )
        union_size = F.col("size") + F.col("other_size") - intersection_size
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            candidates.join(right_prefixes, "other")
            .join(left_sets, "set_id")
            .filter(prefixes_overlap)
            .join(right_sets, "other")
            .filter(
                intersection_size * (numerator + denominator)
                >= (F.col("size") + F.col("other_size")) * numerator
            )
            .withColumn("similarity", intersection_size / union_size)
        )


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Keep one row per ``JaccardJoin`` group, leaving all columns unchanged.

    The row with the smallest ID is kept, with nulls last and ties broken by text hash. Rows with
    the same ID and text are deduplicated.
    """
    groups = (
        JaccardJoin.of(docs, **options).groups().groupBy("document", "leads").count()
    )
    duplicates = store(groups.filter(~F.col("leads") | (F.col("count") > 1)))
    unique_docs = match_documents(docs, duplicates, "left_anti")
    repeated_representatives = duplicates.filter("leads")
    if repeated_representatives.isEmpty():
        return unique_docs
    exact_duplicates = match_documents(docs, repeated_representatives, "left_semi")
    return unique_docs.union(exact_duplicates.dropDuplicates(["doc_id", "text"]))


def _dedup_sort_key() -> Column:
    return F.struct(F.col("document.doc_id").isNull().alias("unnamed"), "document")


def _add_component_labels(sets: DataFrame, roots: DataFrame) -> DataFrame:
    """Add a ``label`` column identifying each set's connected component."""
    labelled = sets.join(roots.toDF("set_id", "label"), "set_id", "left")
    return labelled.withColumn("label", F.coalesce("label", "set_id"))


def _star_candidates(postings: DataFrame) -> DataFrame:
    centre = F.max(F.struct("commonness", "set_id", "size", "reach"))
    return (
        postings.join(
            build_lookup_table(postings, ["shingle"], centre=centre), "shingle"
        )
        .filter(
            (F.col("size") <= F.col("centre.reach"))
            & (F.col("centre.size") <= F.col("reach"))
        )
        .filter(F.col("set_id") != F.col("centre.set_id"))
        .select("set_id", F.col("centre.set_id").alias("other"))
        .distinct()
    )


def _build_cross_component_probes(postings: DataFrame) -> DataFrame:
    """Pair each posting with the set sizes, up to its own, that may match in another component.

    Joins to one aggregate row per shingle and size instead of self-joining the postings, so the
    cost of a frequent shingle stays linear in the number of sets that contain it.
    """
    summaries = build_lookup_table(
        _smaller_side_postings(postings),
        ["shingle", "other_size"],
        partners=F.count("*"),
        longest_reach=F.max("other_reach"),
        lowest=F.min("other_label"),
        highest=F.max("other_label"),
    )
    return (
        postings.join(summaries, "shingle")
        .filter(F.col("other_size") <= F.least("size", "reach"))
        .filter(F.col("size") <= F.col("longest_reach"))
        .filter(
            (F.col("lowest") != F.col("label")) | (F.col("highest") != F.col("label"))
        )
        .select("shingle", "set_id", "size", "label", "other_size", "partners")
    )


def _find_candidate_pairs(probes: DataFrame, partners: DataFrame) -> DataFrame:
    id_cols = "set_id", "other"
    return (
        probes.join(_smaller_side_postings(partners), ["shingle", "other_size"])
        .filter(
            (F.col("label") != F.col("other_label"))
            & (F.col("size") <= F.col("other_reach"))
        )
        .select(F.greatest(*id_cols).alias("set_id"), F.least(*id_cols).alias("other"))
        .distinct()
    )


def _smaller_side_postings(postings: DataFrame) -> DataFrame:
    """Return the postings in the shorter prefix used when a set is the smaller of a pair."""
    smaller_side = postings.filter(F.col("reach") >= F.col("size"))
    return smaller_side.select("shingle", "set_id", "size", "reach", "label").toDF(
        "shingle", "other", "other_size", "other_reach", "other_label"
    )
