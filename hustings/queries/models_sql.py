"""DuckDB SQL equivalents of the models that have a closed-form solution."""

from hustings.queries.search_sql import words

LEARN_WORD_VALENCES = f"""
    WITH sided AS (
        SELECT * FROM labelled_posts WHERE text IS NOT NULL AND label IN ('Positive', 'Negative')),
    counts AS (
        SELECT word, count(*) FILTER (label = 'Positive') AS p,
               count(*) FILTER (label = 'Negative') AS n
        FROM (SELECT DISTINCT row_ord, label, unnest({words("text")}) AS word FROM sided)
        GROUP BY word HAVING count(*) >= 5)
    SELECT *, coalesce(sign(learned_valence) * sign(lexicon_valence) = -1, false) AS conflict
    FROM (SELECT word, p AS positive_posts, n AS negative_posts,
                 ln((p + 1) * (SELECT count(*) + 2 FROM sided WHERE label = 'Negative')
                    / ((n + 1) * (SELECT count(*) + 2 FROM sided WHERE label = 'Positive')))
                     AS learned_valence,
                 valence::DOUBLE AS lexicon_valence
          FROM counts LEFT JOIN lexicon USING (word))"""
