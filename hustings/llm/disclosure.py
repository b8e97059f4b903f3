"""Measure how much each term discloses about protected entities, using built-in Spark functions.

This is the measure of C-sanitisation (Sánchez and Batet, JASIST 2016), with the corpus as the
attacker's knowledge. An entity ``c``, such as one address, has information content ``-log p(c)``. A
term ``t`` discloses ``log(p(c, t) / (p(c) p(t)))`` of that, their pointwise mutual information. A
term's *disclosure* is the ratio of the two: 0 if it is independent of the entity, and 1 if it
never occurs without it. All probabilities are fractions of the corpus's documents, regardless of
the distance between the term and the entity within a document.

Pairing every entity of a text with each of its words would be quadratic for a list of addresses.
These optimisations skip most pairs without changing the result:

- Entities and terms in too few texts are dropped, as are terms too common to reach the threshold.
- Entities that occur in the same texts are deduplicated, as are equally frequent terms that do.
- A term that occurs in exactly the texts of one entity has disclosure 1 and needs no pairing.
- An entity's text with the most terms is handled by a lookup join, since each pair must also occur
  in another text.

The remaining pairs of a long text are generated in blocks, spread across many tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_union,
    bit_xor,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    first,
    inline,
    least,
    lit,
    log,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from hustings.functions.text import words
from hustings.llm.documents import text_hash, sanitised_text, with_struct_fields
from hustings.llm.personal_data import ENTITY_TYPES, EntityType, find_mentions
from hustings.llm.spans import replace_spans
from hustings.operators.sizing import is_small
from hustings.operators.skew import salted_join
from hustings.scratch import Workspace

_BLOCK = 1024


@dataclass(frozen=True)
class DisclosurePolicy:
    """The protected entity types and the limits on how much a term may disclose about them."""

    kinds: Sequence[EntityType] = ENTITY_TYPES
    # Disclosure thresholds at or above which a term is generalised or removed.
    generalise_from: float = 0.8
    remove_from: float = 0.95
    # Minimum number of distinct texts in which a term must co-occur with an entity, outside all
    # mentions. Any rare word co-occurs with something once by chance.
    min_texts: int = 2
    # Whether disclosing terms are also redacted from documents that mention no entity.
    everywhere: bool = False

    @property
    def threshold(self) -> float:
        return min(self.generalise_from, self.remove_from)


def find_texts_with_mentions(docs: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return the hash, ``copies``, ``entities`` and ``terms`` of each distinct text with mentions.

    The first ``exposed`` terms occur outside the mentions, and the others only inside one.
    """
    mentions_struct = struct(
        sort_array(find_mentions(sanitised_text(), policy.kinds)).alias("mentions")
    )
    blank_spans = transform(
        "mentions", lambda span: span.withField("replacement", lit(" "))
    )
    return (
        with_struct_fields(docs.select("text"), mentions_struct)
        .filter(size("mentions") > 0)
        .groupBy(text_hash().alias("text_hash"))
        .agg(
            count("*").alias("copies"),
            *(first(c).alias(c) for c in ("text", "mentions"))
        )
        .withColumn("words", words("text"))
        .withColumn(
            "outside",
            array_intersect(
                "words", words(replace_spans(sanitised_text(), blank_spans))
            ),
        )
        .select(
            "text_hash",
            "copies",
            array_distinct("mentions.entity").alias("entities"),
            array_union("outside", "words").alias("terms"),
            size("outside").alias("exposed"),
        )
    )


def find_disclosing_terms(
    docs: DataFrame,
    policy: DisclosurePolicy,
    workspace: Workspace,
    texts: DataFrame | None = None,
) -> DataFrame:
    """Return each ``term`` reaching the threshold, its ``documents`` count and max ``disclosure``.

    ``texts`` is the saved output of :func:`find_texts_with_mentions`, if the caller already has it.
    """
    num_docs = max(docs.count(), 1)
    texts = (
        workspace.save(find_texts_with_mentions(docs, policy))
        if texts is None
        else texts
    )
    entities = workspace.save(_find_frequent_entities(texts, policy, num_docs))
    if entities.isEmpty():
        schema = "term string, documents long, disclosure double"
        return docs.sparkSession.createDataFrame([], schema).limit(0)
    entities_by_text = workspace.save(_group_entities_by_text(texts, entities))
    occurrences = _explode_term_occurrences(texts, entities_by_text)
    frequent_terms = workspace.save(_find_frequent_terms(occurrences, policy))
    terms = workspace.save(
        _find_candidate_terms(docs, frequent_terms, entities, policy, num_docs)
    )

    deduplicated_terms = workspace.save(
        _deduplicate_equivalent_terms(terms.filter("NOT is_certain"))
    )
    unscored_occurrences = salted_join(
        occurrences, deduplicated_terms, "term", "inner", "beside", col("text_hash")
    )
    max_cooccurrences = least("beside", "most_mentioned")
    unscored_occurrences = unscored_occurrences.filter(
        _can_reach_threshold(max_cooccurrences, policy, num_docs)
    )
    unscored_occurrences = workspace.save(
        unscored_occurrences.drop("term", "beside", "most_mentioned")
    )

    information_content = -log(col("mentioning") / num_docs)
    disclosure = 1 + log(col("together") / col("documents")) / information_content
    disclosure_by_kind = workspace.save(
        _pairs(entities_by_text, unscored_occurrences, policy, num_docs)
        .groupBy("kind", "alike")
        .agg(F.max(disclosure).alias("disclosure"))
        .filter(col("disclosure") >= policy.threshold)
    )
    return workspace.save(
        salted_join(
            terms.filter("NOT is_certain"),
            disclosure_by_kind,
            "kind",
            "inner",
            "alike",
            col("term"),
        )
        .select("term", "documents", "disclosure")
        .union(terms.filter("is_certain").select("term", "documents", lit(1.0)))
        .filter(col("disclosure") >= policy.threshold)
    )


def explode_distinct_terms() -> Column:
    return explode(array_distinct(words("text"))).alias("term")


def _find_frequent_entities(
    texts: DataFrame, policy: DisclosurePolicy, num_docs: int
) -> DataFrame:
    """Return entities in at least ``min_texts`` texts, keeping one per distinct set of texts.

    ``mentioning`` is the entity's document frequency. An entity that every document mentions is
    dropped, because it carries no information to disclose.
    """
    largest_text_hash = F.max(struct("size", "text_hash"))["text_hash"]
    return (
        texts.select("text_hash", "copies", "entities", size("terms").alias("size"))
        .withColumn("entity", explode("entities"))
        .groupBy("entity")
        .agg(
            count("*").alias("texts"),
            bit_xor("text_hash").alias("hash_of_texts"),
            F.sum("copies").alias("mentioning"),
            largest_text_hash.alias("wordiest"),
        )
        .filter((col("texts") >= policy.min_texts) & (col("mentioning") < num_docs))
        .groupBy("hash_of_texts", "mentioning", "wordiest")
        .agg(F.min("entity").alias("entity"))
    )


def _group_entities_by_text(texts: DataFrame, entities: DataFrame) -> DataFrame:
    """Collect each text's frequent ``entities``, keyed from here on by the hash of their texts."""
    exploded_entities = texts.select("text_hash", explode("entities").alias("entity"))
    entity_struct = struct(
        col("hash_of_texts").alias("entity"), "mentioning", "wordiest"
    )
    return (
        salted_join(
            exploded_entities,
            entities,
            "entity",
            "inner",
            "mentioning",
            col("text_hash"),
        )
        .groupBy("text_hash")
        .agg(collect_list(entity_struct), F.max("mentioning"))
        .toDF("text_hash", "entities", "most_mentioned")
    )


def _explode_term_occurrences(
    texts: DataFrame, entities_by_text: DataFrame
) -> DataFrame:
    """Return a row per term of each text that has a frequent entity, with an ``exposed`` flag."""
    # Use sort-merge joins for terms: they compress so well that Spark would broadcast far too many.
    return (
        texts.drop("entities")
        .join(entities_by_text.drop("entities").hint("merge"), "text_hash")
        .select("*", posexplode("terms").alias("place", "term"))
        .withColumn("exposed", (col("place") < col("exposed")).cast("int"))
        .drop("terms", "place")
    )


def _find_frequent_terms(occurrences: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return terms exposed in enough texts. ``beside`` counts documents shared with any entity."""
    return (
        occurrences.groupBy("term")
        .agg(
            F.sum("exposed").alias("texts"),
            F.sum("copies").alias("beside"),
            F.max("most_mentioned").alias("most_mentioned"),
            bit_xor("text_hash").alias("hash_of_texts"),
            bit_xor(xxhash64("text_hash", "exposed")).alias("hash_of_uses"),
        )
        .filter(col("texts") >= max(policy.min_texts, 1))
    )


def _find_candidate_terms(
    docs: DataFrame,
    frequent_terms: DataFrame,
    entities: DataFrame,
    policy: DisclosurePolicy,
    num_docs: int,
) -> DataFrame:
    """Return terms rare enough to reach the threshold. Terms of one ``kind`` score identically."""
    doc_terms = docs.select(explode_distinct_terms())
    if is_small(frequent_terms):
        doc_terms = doc_terms.join(
            broadcast(frequent_terms.select("term")), "term", "left_semi"
        )
    frequencies = doc_terms.groupBy("term").agg(count("*").alias("documents"))
    return (
        frequent_terms.join(frequencies, "term")
        .filter(
            _can_reach_threshold(least("beside", "most_mentioned"), policy, num_docs)
        )
        .join(entities.select("hash_of_texts", "mentioning"), "hash_of_texts", "left")
        .select(
            "term",
            "documents",
            "beside",
            xxhash64("hash_of_uses", "documents").alias("kind"),
            col("documents").eqNullSafe(col("mentioning")).alias("is_certain"),
        )
    )


def _can_reach_threshold(
    max_cooccurrences: Column, policy: DisclosurePolicy, num_docs: int
) -> Column:
    """Check whether a term can reach the threshold, given an upper bound on its co-occurrences.

    Disclosure peaks at ``log p(t) / log p(c)``, when the entity never occurs without the term.
    """
    max_doc_frequency = num_docs * F.pow(
        max_cooccurrences / num_docs, max(policy.threshold, 0)
    )
    return col("documents") <= max_doc_frequency * (1 + 1e-9)


def _deduplicate_equivalent_terms(terms: DataFrame) -> DataFrame:
    by_kind = terms.groupBy("kind", "documents", "beside")
    return by_kind.agg(F.min("term").alias("term"), count("*").alias("alike"))


def _pairs(
    entities_by_text: DataFrame,
    occurrences: DataFrame,
    policy: DisclosurePolicy,
    num_docs: int,
) -> DataFrame:
    """Count co-occurrences (``together``) of each entity and term ``kind`` sharing enough texts."""

    def explode_blocks(col_name: str) -> Column:
        starts = sequence(lit(1), size(col_name), lit(_BLOCK))
        return explode(
            transform(starts, lambda start: F.slice(col_name, start, _BLOCK))
        )

    def should_pair(entity: Column) -> Column:
        return (entity["wordiest"] != col("text_hash")) | lit(policy.min_texts < 2)

    kinds = collect_list(struct("kind", "alike", "documents", "exposed")).alias("kinds")
    lookup_key = when(lit(policy.min_texts > 1), col("wordiest")).alias("text_hash")
    partial_counts = (
        entities_by_text.select(
            "text_hash", F.filter("entities", should_pair).alias("entities")
        )
        .filter(size("entities") > 0)
        .join(
            occurrences.groupBy("text_hash", "copies").agg(kinds).hint("merge"),
            "text_hash",
        )
        .withColumn("entities", explode_blocks("entities"))
        .withColumn("kinds", explode_blocks("kinds"))
        # An explicit partition count stops AQE coalescing the blocks, which are small until paired.
        .repartition(
            int(occurrences.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        .select("copies", "kinds", inline("entities"))
        .select("copies", "entity", "mentioning", "wordiest", inline("kinds"))
        .filter(_can_reach_threshold(col("mentioning"), policy, num_docs))
        .groupBy("entity", "mentioning", lookup_key, "kind", "alike", "documents")
        .agg(F.sum("copies").alias("together"), F.sum("exposed").alias("texts"))
    )
    occurrence_lookup = occurrences.select(
        "text_hash", "kind", "copies", "exposed"
    ).hint("merge")
    return (
        partial_counts.join(occurrence_lookup, ["text_hash", "kind"], "left")
        .fillna(0, ["copies", "exposed"])
        .filter(col("texts") + col("exposed") >= max(policy.min_texts, 1))
        .withColumn("together", col("together") + col("copies"))
    )
