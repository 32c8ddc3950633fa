"""Reference SQL (DuckDB) for the text jobs, over views of the raw tables.

Used only by the tests, which compare each text job with the statement of
the same name.
"""

from revlens.functions.text import ENGLISH_STOP_WORDS
from revlens.plans.sql import _CLEAN

_STOP_LIST = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"

# Documents: every review row, with its tokens and stop-word-free terms.
_DOCS = f"""
WITH docs AS (
  SELECT reviewerID, asin, unixReviewTime, reviewText,
         row_number() OVER () AS doc_id,
         coalesce(list_filter(regexp_split_to_array(lower(reviewText), '[^a-zA-Z0-9_]+'), lambda x: x <> ''),
                  CAST([] AS VARCHAR[])) AS tokens
  FROM reviews),
termed AS (
  SELECT *, list_filter(tokens, lambda x: NOT list_contains({_STOP_LIST}, x)) AS terms FROM docs)
"""

_LEXICON = """
lex AS (
  SELECT DISTINCT lower(regexp_replace(word, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS word,
         lower(trim(polarity)) AS polarity
  FROM opinion_lexicon),
lexsets AS (
  SELECT coalesce(list(word) FILTER (WHERE polarity = 'positive'), CAST([] AS VARCHAR[])) AS pos,
         coalesce(list(word) FILTER (WHERE polarity = 'negative'), CAST([] AS VARCHAR[])) AS neg
  FROM lex WHERE word <> '')
"""

_LEXICON_SCORED = _DOCS + "," + _LEXICON + """,
counted AS (
  SELECT t.*, CAST(len(list_distinct(list_filter(t.tokens, lambda x: list_contains(l.pos, x)))) AS INTEGER) AS pos_count,
         CAST(len(list_distinct(list_filter(t.tokens, lambda x: list_contains(l.neg, x)))) AS INTEGER) AS neg_count
  FROM termed t CROSS JOIN lexsets l),
scored AS (
  SELECT *, CAST(pos_count - neg_count AS DOUBLE) / greatest(pos_count + neg_count, 1) AS lexicon_sentiment
  FROM counted),
labelled AS (
  SELECT *, CASE WHEN lexicon_sentiment > 0.3 THEN 'positive' WHEN lexicon_sentiment < -0.3 THEN 'negative'
                 ELSE 'neutral' END AS sentiment_category
  FROM scored)
"""

_VOCAB = _DOCS + """,
occ AS (SELECT unnest(terms) AS term FROM termed),
pres AS (SELECT unnest(list_distinct(terms)) AS term FROM termed),
totals AS (SELECT term, count(*) AS total_count FROM occ GROUP BY term),
dfs AS (SELECT term, count(*) AS doc_freq FROM pres GROUP BY term),
vocab AS (
  SELECT t.term, CAST(row_number() OVER (ORDER BY t.total_count DESC, t.term) - 1 AS INTEGER) AS term_index,
         t.total_count, d.doc_freq
  FROM totals t JOIN dfs d USING (term)
  ORDER BY t.total_count DESC, t.term LIMIT 10000),
ndocs AS (SELECT count(*) AS n FROM termed),
doc_terms AS (
  SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, unnest(terms) AS term FROM termed) GROUP BY doc_id, term),
weighted AS (
  SELECT dt.doc_id, dt.term, v.term_index, dt.tf,
         dt.tf * ln((ndocs.n + 1.0) / (v.doc_freq + 1.0)) AS tfidf
  FROM doc_terms dt JOIN vocab v USING (term) CROSS JOIN ndocs),
per_doc AS (
  SELECT doc_id,
         list({'term': term, 'tf': tf, 'tfidf': tfidf} ORDER BY term) AS terms,
         list(term ORDER BY tf DESC, term_index) AS by_count,
         list(term ORDER BY tfidf DESC, term_index) AS by_tfidf
  FROM weighted GROUP BY doc_id)
"""

_MEASURES = """
  CAST(length(reviewText) AS INTEGER) AS text_length,
  CAST(len(regexp_split_to_array(reviewText, '[ \\t\\n\\x0b\\f\\r]+')) AS INTEGER) AS word_count,
  CASE WHEN reviewText IS NULL OR len(regexp_extract_all(reviewText, '[\\p{L}\\p{N}_]+')) = 0 THEN 0.0
       ELSE CAST(list_sum(list_transform(regexp_extract_all(reviewText, '[\\p{L}\\p{N}_]+'), lambda w: length(w))) AS DOUBLE)
            / len(regexp_extract_all(reviewText, '[\\p{L}\\p{N}_]+')) END AS avg_word_length,
  CAST(len(regexp_split_to_array(reviewText, '[.!?]')) AS INTEGER) AS sentence_count,
  CASE WHEN reviewText IS NULL OR len(regexp_extract_all(reviewText, '[^\\p{Zs}\\t-\\r\\x1c-\\x1f\\x{85}]+')) = 0 THEN 0.0
       ELSE CAST(length(reviewText) - length(regexp_replace(reviewText, '[.!?]', '', 'g')) AS DOUBLE)
            / len(regexp_extract_all(reviewText, '[^\\p{Zs}\\t-\\r\\x1c-\\x1f\\x{85}]+')) END AS punctuation_ratio,
  CASE WHEN reviewText IS NULL OR len(regexp_extract_all(reviewText, '[\\p{L}\\p{N}_]+')) = 0 THEN NULL
       ELSE 0.39 * (CAST(len(regexp_extract_all(reviewText, '[\\p{L}\\p{N}_]+')) AS DOUBLE)
                    / len(list_filter(regexp_split_to_array(reviewText, '[.!?]+'), lambda p: regexp_matches(p, '[\\p{L}\\p{N}_]'))))
            + 11.8 * (CAST(list_sum(list_transform(regexp_extract_all(reviewText, '[\\p{L}\\p{N}_]+'),
                                                   lambda w: greatest(len(regexp_extract_all(lower(w), '[aeiouy]+')), 1))) AS DOUBLE)
                      / len(regexp_extract_all(reviewText, '[\\p{L}\\p{N}_]+')))
            - 15.59 END AS readability_grade
"""

WORD_COUNT_SQL = """
SELECT reviewerID, asin, unixReviewTime, CAST(length(reviewText) AS INTEGER) AS text_length,
       CAST(len(regexp_split_to_array(reviewText, '[ \\t\\n\\x0b\\f\\r]+')) AS INTEGER) AS word_count
FROM reviews
"""

AVG_WORD_LENGTH_SQL = f"SELECT reviewerID, asin, unixReviewTime, avg_word_length FROM (SELECT *, {_MEASURES} FROM reviews)"

SENTENCE_COUNT_SQL = f"SELECT reviewerID, asin, unixReviewTime, sentence_count FROM (SELECT *, {_MEASURES} FROM reviews)"

PUNCTUATION_RATIO_SQL = (
    f"SELECT reviewerID, asin, unixReviewTime, punctuation_ratio FROM (SELECT *, {_MEASURES} FROM reviews)"
)

READABILITY_GRADE_SQL = (
    f"SELECT reviewerID, asin, unixReviewTime, readability_grade FROM (SELECT *, {_MEASURES} FROM reviews)"
)

SUBSTRING_SENTIMENT_SQL = """
SELECT reviewerID, asin, unixReviewTime, reviewText,
       CAST(CASE WHEN reviewText IS NULL OR p + n = 0 THEN 0 ELSE (p - n) / (p + n) END AS DOUBLE) AS sentiment_score
FROM (
  SELECT *,
    (CASE WHEN contains(lt, 'great') THEN 1 ELSE 0 END + CASE WHEN contains(lt, 'good') THEN 1 ELSE 0 END
     + CASE WHEN contains(lt, 'excellent') THEN 1 ELSE 0 END + CASE WHEN contains(lt, 'amazing') THEN 1 ELSE 0 END
     + CASE WHEN contains(lt, 'love') THEN 1 ELSE 0 END + CASE WHEN contains(lt, 'perfect') THEN 1 ELSE 0 END
     + CASE WHEN contains(lt, 'best') THEN 1 ELSE 0 END) AS p,
    (CASE WHEN contains(lt, 'bad') THEN 1 ELSE 0 END + CASE WHEN contains(lt, 'poor') THEN 1 ELSE 0 END
     + CASE WHEN contains(lt, 'terrible') THEN 1 ELSE 0 END + CASE WHEN contains(lt, 'worst') THEN 1 ELSE 0 END
     + CASE WHEN contains(lt, 'hate') THEN 1 ELSE 0 END + CASE WHEN contains(lt, 'disappointing') THEN 1 ELSE 0 END
     + CASE WHEN contains(lt, 'awful') THEN 1 ELSE 0 END) AS n
  FROM (SELECT *, lower(reviewText) AS lt FROM reviews))
"""

TOKENIZE_SQL = _DOCS + "SELECT reviewerID, asin, unixReviewTime, tokens FROM termed"

REMOVE_STOP_WORDS_SQL = _DOCS + "SELECT reviewerID, asin, unixReviewTime, terms FROM termed"

LEXICON_COUNTS_SQL = _LEXICON_SCORED + (
    "SELECT reviewerID, asin, unixReviewTime, reviewText, pos_count, neg_count FROM labelled"
)

LEXICON_SENTIMENT_SQL = _LEXICON_SCORED + (
    "SELECT reviewerID, asin, unixReviewTime, pos_count, neg_count, lexicon_sentiment FROM labelled"
)

SENTIMENT_CATEGORY_SQL = _LEXICON_SCORED + (
    "SELECT reviewerID, asin, unixReviewTime, lexicon_sentiment, sentiment_category FROM labelled"
)

RATING_SENTIMENT_AGREEMENT_SQL = _CLEAN + "," + _LEXICON + f""",
ct AS (
  SELECT rating, coalesce(list_filter(regexp_split_to_array(lower(reviewText), '[^a-zA-Z0-9_]+'), lambda x: x <> ''),
                          CAST([] AS VARCHAR[])) AS tokens
  FROM clean),
counted AS (
  SELECT rating, len(list_distinct(list_filter(tokens, lambda x: list_contains(l.pos, x)))) AS pc,
         len(list_distinct(list_filter(tokens, lambda x: list_contains(l.neg, x)))) AS nc
  FROM ct CROSS JOIN lexsets l),
labelled AS (
  SELECT rating, CASE WHEN s > 0.3 THEN 'positive' WHEN s < -0.3 THEN 'negative' ELSE 'neutral' END AS sentiment_category
  FROM (SELECT rating, CAST(pc - nc AS DOUBLE) / greatest(pc + nc, 1) AS s FROM counted))
SELECT rating, sentiment_category, count(*) AS row_count FROM labelled GROUP BY rating, sentiment_category
"""

TERM_VOCABULARY_SQL = _VOCAB + "SELECT term, term_index, total_count, doc_freq FROM vocab"

TFIDF_SQL = _VOCAB + """
SELECT t.reviewerID, t.asin, t.unixReviewTime, coalesce(p.terms, []) AS terms
FROM termed t LEFT JOIN per_doc p USING (doc_id)
"""

KEYWORDS_SQL = _VOCAB + """
SELECT t.reviewerID, t.asin, t.unixReviewTime, coalesce(p.by_count[1:5], CAST([] AS VARCHAR[])) AS keywords
FROM termed t LEFT JOIN per_doc p USING (doc_id)
"""

KEYWORDS_BY_TFIDF_SQL = _VOCAB + """
SELECT t.reviewerID, t.asin, t.unixReviewTime, coalesce(p.by_tfidf[1:5], CAST([] AS VARCHAR[])) AS keywords
FROM termed t LEFT JOIN per_doc p USING (doc_id)
"""

ITEM_TOP_TERMS_SQL = _CLEAN + f""",
ct AS (
  SELECT asin, list_filter(coalesce(list_filter(regexp_split_to_array(lower(reviewText), '[^a-zA-Z0-9_]+'), lambda x: x <> ''),
                                    CAST([] AS VARCHAR[])), lambda x: NOT list_contains({_STOP_LIST}, x)) AS terms
  FROM clean),
counts AS (SELECT asin, term, count(*) AS term_count FROM (SELECT asin, unnest(terms) AS term FROM ct) GROUP BY asin, term)
SELECT asin, rank, term, term_count FROM (
  SELECT asin, CAST(row_number() OVER (PARTITION BY asin ORDER BY term_count DESC, term) AS INTEGER) AS rank,
         term, term_count FROM counts)
WHERE rank <= 10
"""

TEXT_PROFILE_SQL = (
    _VOCAB
    + ","
    + _LEXICON
    + f""",
counted AS (
  SELECT t.*, CAST(len(list_distinct(list_filter(t.tokens, lambda x: list_contains(l.pos, x)))) AS INTEGER) AS pos_count,
         CAST(len(list_distinct(list_filter(t.tokens, lambda x: list_contains(l.neg, x)))) AS INTEGER) AS neg_count
  FROM termed t CROSS JOIN lexsets l),
scored AS (
  SELECT *, CAST(pos_count - neg_count AS DOUBLE) / greatest(pos_count + neg_count, 1) AS lexicon_sentiment
  FROM counted)
SELECT s.reviewerID, s.asin, s.unixReviewTime, s.reviewText, s.pos_count, s.neg_count, s.lexicon_sentiment,
       CASE WHEN s.lexicon_sentiment > 0.3 THEN 'positive' WHEN s.lexicon_sentiment < -0.3 THEN 'negative'
            ELSE 'neutral' END AS sentiment_category,
       coalesce(p.by_count[1:5], CAST([] AS VARCHAR[])) AS keywords,
       {_MEASURES.replace('reviewText', 's.reviewText')}
FROM scored s LEFT JOIN per_doc p USING (doc_id)
"""
)

# Terms named by a larger share of a product's liked reviews than of its others, and the reverse.
PRAISE_AND_COMPLAINTS_SQL = _CLEAN + f""",
rated AS (
  SELECT row_number() OVER () AS id, asin, rating >= 4 AS liked,
         regexp_split_to_array(lower(reviewText), '[^a-zA-Z0-9_]+') AS tokens
  FROM clean WHERE rating IS NOT NULL),
products AS (
  SELECT asin, count(*) FILTER (WHERE liked) AS l, count(*) FILTER (WHERE NOT liked) AS o
  FROM rated GROUP BY asin HAVING l > 5 AND o > 5),
named AS (SELECT DISTINCT id, asin, liked, unnest(tokens) AS term FROM rated),
shares AS (
  SELECT asin, term, count(*) FILTER (WHERE liked) / any_value(l) AS liked_share,
         count(*) FILTER (WHERE NOT liked) / any_value(o) AS other_share
  FROM named JOIN products USING (asin)
  WHERE term <> '' AND NOT list_contains({_STOP_LIST}, term) GROUP BY asin, term),
sided AS (
  SELECT *, 'praise' AS side, round(liked_share - other_share, 9) AS gap FROM shares
  UNION ALL SELECT *, 'complaint', round(other_share - liked_share, 9) FROM shares),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY asin, side ORDER BY gap DESC, term) AS INTEGER) AS rank
  FROM sided WHERE gap > 0)
SELECT asin, side, rank, term, liked_share, other_share FROM ranked WHERE rank <= 10
"""
