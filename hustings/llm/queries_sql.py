"""Brute-force reference implementations of the corpus queries expressible in DuckDB SQL."""

from hustings.llm.shingles import UNSPACED_SCRIPT_PATTERN


def shingle_sets_sql(table: str, key: str) -> str:
    return rf"""
        SELECT DISTINCT {key}, unnest([array_to_string(words[i:i + 4], ' ')
                                       FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
        FROM (SELECT *, regexp_replace(lower(text), '{UNSPACED_SCRIPT_PATTERN}', ' \0 ', 'g') AS spaced,
                     regexp_extract_all(spaced, '[\pL\pM\pN]+') AS words FROM {table})
        WHERE len(words) > 0"""


BENCHMARK_CONTAMINATION = f"""
    WITH items AS (
        SELECT *, count(*) OVER (PARTITION BY item_id, text) AS size
        FROM ({shingle_sets_sql("benchmark", "item_id, text")})),
    contained AS (
        SELECT doc_id, item_id, count(*) / size AS containment
        FROM ({shingle_sets_sql("documents", "doc_id")}) JOIN items USING (shingle)
        GROUP BY doc_id, item_id, text, size HAVING containment >= 0.8)
    SELECT doc_id, count(containment) > 0 AS contaminated,
           coalesce(max(containment), 0) AS containment,
           coalesce(list(item_id ORDER BY item_id NULLS FIRST) FILTER (containment > 0), [])
               AS item_ids
    FROM documents LEFT JOIN contained USING (doc_id) GROUP BY doc_id"""


def term_counts_sql(table: str, key: str) -> str:
    lowercased = (
        "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
    terms = (
        rf"regexp_extract_all({lowercased}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')"
    )
    return f"""
        SELECT {key}, term, count(*) AS uses, sum(count(*)) OVER (PARTITION BY {key}) AS length
        FROM (SELECT {key}, unnest({terms}) AS term FROM {table}) GROUP BY {key}, term"""


RANKED_DOCUMENTS = f"""
    WITH held AS ({term_counts_sql("documents", "doc_id")}),
    asked AS ({term_counts_sql("(SELECT DISTINCT item_id, text FROM benchmark)", "item_id, text")}),
    corpus AS (SELECT count(DISTINCT doc_id) AS documents, sum(uses) AS terms FROM held),
    gains AS (
        SELECT doc_id, term, count(*) OVER (PARTITION BY term) AS holders,
               floor(1000 * ln((2 * documents + 2) / (2 * holders + 1)))::BIGINT AS weight,
               1000000000 * uses // (1000 * uses + 12 * (75 + 25 * length * documents // terms))
                   AS impact
        FROM held, corpus),
    scored AS (
        SELECT item_id, text, doc_id, sum(uses * weight * impact)::BIGINT AS score
        FROM asked JOIN gains USING (term) GROUP BY item_id, text, doc_id HAVING score > 0)
    SELECT item_id,
           row_number() OVER (PARTITION BY item_id, text ORDER BY score DESC, doc_id)::INT AS rank,
           doc_id, score
    FROM scored QUALIFY rank <= 20"""
