"""Detect and redact passwords, keys and tokens using only built-in Spark functions.

Each rule's pattern is compiled to a Boolean trigram query and evaluated against an inverted index.
The pattern then runs only on the candidate documents, so additional rules are cheap. A rule with no
required trigrams runs on every document.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    flatten,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from hustings.functions.columns import unique_column_name
from hustings.llm.documents import sanitised_text, with_struct_fields
from hustings.llm.spans import let, find_spans, replace_spans
from hustings.llm.trigram_index import (
    find_candidates,
    document_hash,
    build_posting_lists,
    get_query_vocabulary,
)
from hustings.llm.trigram_queries import build_trigram_query
from hustings.operators.lookup import SIEVE_SATURATION, split_by_bloom_filter
from hustings.operators.sizing import broadcast_if_small, is_small
from hustings.scratch import materialize


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret."""

    kind: str
    # A Java regular expression that must not match the empty string. Its leftmost non-overlapping
    # matches are reported as findings.
    pattern: str
    # Minimum length of capture group ``group``. Matches that fall short are dropped, not rescanned.
    min_length: int = 1
    group: int = 0


# Generic secrets: assignments to sensitive names, access key ids and hex keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}+"),
    SecretRule("hex", r"[0-9a-f]{24,}+"),
)
# Documented formats of common credentials.
FORMAT_RULES = (
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}+|github_pat_\w{22,}+"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}+"),
    SecretRule("google", r"AIza[\w-]{35}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}+"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]*+"),
    SecretRule("url_login", r"://[^\s:/@]++:[^\s/@]++@"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----(?:\s++[A-Za-z0-9+/=]{40,}+)*+"
        r"(?:\s*+[A-Za-z0-9+/=]*+\s*+-----END [A-Z ]{0,16}PRIVATE KEY-----)?",
    ),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Add ``secrets``: the ``start``, ``end`` and ``kind`` of every finding in each text.

    A finding covers the full match, with offsets in code points and an exclusive end. Findings are
    sorted by start and then by rule, and those from different rules may overlap. A null or empty
    text has no findings, and the package's rules for edge-case rows apply.

    ``postings`` is the saved output of :func:`trigram_index.build_posting_lists` for these
    documents. Unindexed documents are never candidates, so append the output of
    :func:`trigram_index.build_missing_postings` whenever the corpus changes. If it is omitted, an
    index of only the trigrams the rules need is built first. Texts are shuffled only if the
    candidate set is too large to broadcast, and then mainly the candidates' texts.
    """
    if not rules:
        raise ValueError("there must be a rule to scan for")
    rule_queries = [build_trigram_query(rule.pattern) for rule in rules]
    queries = {rule_id: query for rule_id, query in enumerate(rule_queries) if query}
    full_scan_ids = lit(
        [rule_id for rule_id, query in enumerate(rule_queries) if not query]
    )
    rules_col = unique_column_name("rules", docs)
    if queries:
        postings = (
            build_posting_lists(docs, get_query_vocabulary(queries))
            if postings is None
            else postings
        )
        docs = _with_candidate_rules(
            docs,
            materialize(find_candidates(postings, queries), "candidates"),
            rules_col,
        )
    rule_ids = (
        concat(full_scan_ids, coalesce(rules_col, array()))
        if queries
        else full_scan_ids
    )
    findings = let(sanitised_text(), lambda text: _apply_rules(text, rules, rule_ids))
    return with_struct_fields(docs, struct(findings.alias("secrets"))).drop(rules_col)


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Run :func:`find_secrets` and replace each finding in ``text`` with ``[SECRET]``.

    Overlapping findings are replaced together. Null texts and texts with no findings are unchanged.
    """
    replacements = transform(
        "secrets", lambda span: span.withField("replacement", lit("[SECRET]"))
    )
    redacted = when(size("secrets") > 0, replace_spans(sanitised_text(), replacements))
    return find_secrets(docs, rules, postings).withColumn(
        "text", coalesce(redacted, "text")
    )


def _with_candidate_rules(
    docs: DataFrame, candidates: DataFrame, rules_col: str
) -> DataFrame:
    """Add ``rules_col`` with each document's candidate rule ids, or null if it has none."""
    join_key = unique_column_name("document", docs)
    keyed_df = docs.withColumn(join_key, document_hash())
    candidates = candidates.toDF(join_key, rules_col)
    if is_small(candidates) or candidates.count() > SIEVE_SATURATION:
        return keyed_df.join(broadcast_if_small(candidates), join_key, "left").drop(
            join_key
        )
    possible_matches, non_matches = split_by_bloom_filter(
        keyed_df, candidates, join_key
    )
    unmatched_df = non_matches.drop(join_key).withColumn(rules_col, lit(None))
    return (
        possible_matches.join(candidates, join_key, "left")
        .drop(join_key)
        .union(unmatched_df)
    )


def _apply_rules(text: Column, rules: Sequence[SecretRule], rule_ids: Column) -> Column:
    """Apply the rules in ``rule_ids``, passing them as data to one fixed-size expression."""
    fields = (
        [lit(value).alias(name) for name, value in asdict(rule).items()]
        for rule in rules
    )
    rule_table = array(*map(struct, fields))

    def apply_rule(rule_id: Column) -> Column:
        rule = rule_table[rule_id]

        def to_finding_or_null(span: Column, secret: Column) -> Column:
            finding = dict(
                start=span["start"], rule=rule_id, end=span["end"], kind=rule["kind"]
            )
            finding_struct = struct(
                *(value.alias(name) for name, value in finding.items())
            )
            return when(length(secret) >= rule["min_length"], finding_struct)

        def build_findings(spans: Column) -> Column:
            captures = regexp_extract_all(text, rule["pattern"], rule["group"])
            secrets = when(rule["group"] == 0, spans["value"]).otherwise(captures)
            return array_compact(zip_with(spans, secrets, to_finding_or_null))

        return let(find_spans(text, rule["pattern"]), build_findings)

    sorted_findings = sort_array(flatten(transform(rule_ids, apply_rule)))
    return transform(sorted_findings, lambda finding: finding.dropFields("rule"))
