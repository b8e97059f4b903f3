"""DuckDB SQL equivalents of the scoring queries, using exact decimal arithmetic."""

from hustings.queries.search_sql import EARLIEST_SNAPSHOTS, words

LIVE_TEXT = "if(length(selftext) > 1, title || ': ' || selftext, title)"


def with_scores(source_sql: str, key: str) -> str:
    """Wrap a query to add ``polarity``, ``subjectivity`` and ``scored_words`` for its ``text``."""
    return f"""
        WITH texts AS ({source_sql}),
        tokens AS (
            SELECT id, unnest(list) AS word, generate_subscripts(list, 1) AS place
            FROM (SELECT {key} AS id, {words("text")} AS list FROM texts)),
        looked_up AS (
            SELECT id, place, valence::DECIMAL(38, 3) AS valence, subjectivity AS personal,
                   coalesce(boost, 0) AS boost, coalesce(intensity, 1) AS intensity,
                   if(negates, -0.74, 1.00) AS flip,
                   min(place) FILTER (word = 'but') OVER (PARTITION BY id) AS turn
            FROM tokens LEFT JOIN lexicon USING (word) LEFT JOIN modifiers USING (word)),
        valued AS (
            SELECT id,
                   (valence + sign(valence) * (lag(boost, 1, 0) OVER w
                       + 0.95 * lag(boost, 2, 0) OVER w + 0.9 * lag(boost, 3, 0) OVER w))
                   * lag(flip, 1, 1) OVER w * lag(flip, 2, 1) OVER w * lag(flip, 3, 1) OVER w
                   * CASE WHEN place < turn THEN 0.5 WHEN place > turn THEN 1.5 ELSE 1.0 END
                       AS feeling,
                   if(personal IS NULL, NULL, least(1, personal * lag(intensity, 1, 1) OVER w))
                       AS worth
            FROM looked_up WINDOW w AS (PARTITION BY id ORDER BY place)),
        sums AS (
            SELECT id, sum(feeling) AS feeling, sum(worth) AS worth, count(worth) AS worths
            FROM valued GROUP BY id),
        pushed AS (
            SELECT *, length(text) - length(replace(text, '!', '')) AS bangs,
                   length(text) - length(replace(text, '?', '')) AS asks,
                   (feeling + sign(feeling) * (0.292 * least(bangs, 4) + CASE
                        WHEN asks > 3 THEN 0.96 WHEN asks > 1 THEN 0.18 * asks
                        ELSE 0 END))::DOUBLE AS s
            FROM texts LEFT JOIN sums ON id = {key})
        SELECT * EXCLUDE (id, feeling, worth, worths, bangs, asks, s),
               coalesce(round(s / sqrt(s * s + 15), 4), 0) + 0 AS polarity,
               coalesce((worth * 1000000)::BIGINT / (worths * 1000000), 0) AS subjectivity,
               coalesce(worths, 0) AS scored_words
        FROM pushed"""


SCORED_POSTS = with_scores(
    f"SELECT post_id, {LIVE_TEXT} AS text FROM ({EARLIEST_SNAPSHOTS})", "post_id"
)

SCORE_POLARITY = f"SELECT post_id, polarity FROM ({SCORED_POSTS})"

SCORE_SUBJECTIVITY = f"SELECT post_id, scored_words, subjectivity FROM ({SCORED_POSTS})"

SCORE_WITH_CUSTOM_SCORER = r"""
    WITH pieces AS (
        SELECT pk, unnest(regexp_extract_all(lower(text), '[^ \t\r\n]+')) AS word
        FROM stored_posts),
    counts AS (
        SELECT pk, count(*) AS t, count(*) FILTER (valence > 0) AS p,
               count(*) FILTER (valence < 0) AS n
        FROM pieces LEFT JOIN lexicon USING (word) GROUP BY pk)
    SELECT pk, if(text IS NULL, NULL, coalesce((p - n) / nullif(p + n, 0), 0)) AS polarity,
           if(text IS NULL, NULL, coalesce((p + n) / t, 0)) AS subjectivity
    FROM stored_posts LEFT JOIN counts USING (pk)"""

CANDIDATE_SENTENCES = rf"""
    SELECT pk, candidate, text, number || ' ' || pk AS sentence_id
    FROM (SELECT pk, candidate, unnest(parts) AS text, generate_subscripts(parts, 1) AS number
          FROM (SELECT pk, candidate,
                       string_split(regexp_replace(text, '([.!?]) ', '\1' || chr(10), 'g'), chr(10))
                           AS parts
                FROM stored_posts)) s
    WHERE EXISTS (FROM (SELECT candidate, {words("query_text")} AS terms FROM entity_queries) q
                  WHERE q.candidate = s.candidate AND len(terms) > 0
                    AND list_has_all({words("s.text")}, terms))"""

CANDIDATE_SENTENCE_POLARITY = f"""
    SELECT pk, candidate, count(*) AS sentences, avg(polarity::DECIMAL(5, 4)) AS polarity
    FROM ({with_scores(CANDIDATE_SENTENCES, "sentence_id")}) GROUP BY pk, candidate"""

LABELS_WITHOUT_FOOTER = """
    SELECT * FROM labelled_posts WHERE row_ord <> (SELECT max(row_ord) FROM labelled_posts)"""

LOAD_LABELLED_SHEET = f"""
    SELECT row_ord, nullif(text, '') AS text, nullif(label, '') AS label,
           coalesce(label IN ('Positive', 'Negative', 'Neutral'), false) AS label_valid
    FROM ({LABELS_WITHOUT_FOOTER})"""

PREDICTED_LABELS = f"""
    SELECT row_ord, label, polarity, subjectivity,
           CASE sign(polarity) WHEN 1 THEN 'Positive' WHEN -1 THEN 'Negative' ELSE 'Neutral' END
               AS pred_label,
           polarity <> 0 AND subjectivity < 0.5 AND label IS DISTINCT FROM 'Neutral' AS evaluable,
           if(label = 'Positive', 1, 0) AS y, if(polarity > 0, 1, 0) AS pred
    FROM ({with_scores(LABELS_WITHOUT_FOOTER, "row_ord")})"""

EVALUATE_SCORER = f"""
    SELECT evaluated, correct / nullif(evaluated, 0) AS accuracy,
           round_even(100 * correct / nullif(evaluated, 0), 0) / 100 AS accuracy_rounded,
           tpr, fpr, (1 + tpr - fpr) / 2 AS auc
    FROM (SELECT count(*) AS evaluated, count(*) FILTER (label = pred_label) AS correct,
                 sum(y * pred) / nullif(sum(y), 0) AS tpr,
                 sum((1 - y) * pred) / nullif(sum(1 - y), 0) AS fpr
          FROM ({PREDICTED_LABELS}) WHERE evaluable)"""

CONFUSION_MATRIX = f"""
    WITH cells AS (
        SELECT true_label, unnest(['Positive', 'Negative', 'Neutral']) AS pred_label
        FROM (SELECT unnest(['Positive', 'Negative', 'Neutral', 'Other']) AS true_label)),
    verdicts AS (
        SELECT *, if(label IN ('Positive', 'Negative', 'Neutral'), label, 'Other') AS true_label
        FROM ({PREDICTED_LABELS}))
    SELECT *, posts / nullif(sum(posts) OVER (PARTITION BY true_label), 0) AS share_of_true,
           posts / nullif(sum(posts) OVER (PARTITION BY pred_label), 0) AS share_of_pred
    FROM (SELECT true_label, pred_label, count(row_ord) AS posts
          FROM cells LEFT JOIN verdicts USING (true_label, pred_label) GROUP BY ALL)"""

POLARITY_ROC_CURVE = f"""
    WITH kept AS (SELECT * FROM ({PREDICTED_LABELS}) WHERE evaluable),
    points AS (
        SELECT DISTINCT dense_rank() OVER down::INT AS point_no, polarity AS threshold,
               sum(1 - y) OVER down / nullif(sum(1 - y) OVER (), 0) AS fpr,
               sum(y) OVER down / nullif(sum(y) OVER (), 0) AS tpr
        FROM kept WINDOW down AS (ORDER BY polarity DESC)),
    strips AS (
        SELECT *, (fpr - lag(fpr, 1, 0) OVER along) * (tpr + lag(tpr, 1, 0) OVER along) / 2 AS strip
        FROM points WINDOW along AS (ORDER BY point_no))
    SELECT point_no, threshold, fpr, tpr, sum(strip) OVER (ORDER BY point_no) AS area FROM strips
    UNION ALL SELECT 0, NULL, 0, 0, 0"""

SUBJECTIVITY_CUTOFF_SWEEP = f"""
    WITH eligible AS (SELECT * FROM ({PREDICTED_LABELS}) WHERE label IS DISTINCT FROM 'Neutral')
    SELECT *, correct / nullif(evaluated, 0) AS accuracy,
           evaluated / (SELECT nullif(count(*), 0) FROM eligible) AS coverage
    FROM (SELECT cutoff_pct::INT AS cutoff_pct, count(row_ord) AS evaluated,
                 count(*) FILTER (label = pred_label) AS correct
          FROM range(5, 101, 5) cutoffs(cutoff_pct)
          LEFT JOIN eligible ON polarity <> 0 AND subjectivity < cutoff_pct / 100 GROUP BY ALL)"""
