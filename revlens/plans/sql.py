"""Reference SQL for the exact queries, written for DuckDB.

Each constant states what one job returns, over views named ``reviews``,
``rec_requests`` and ``opinion_lexicon`` of the raw tables.  The tests run
them and compare with the Spark jobs; they are not used by the jobs.
"""

# Cleaned reviews: text longer than 5 characters, UTC date, recency to 2018-10-01,
# verification weight, weighted rating, length and substring sentiment.
_CLEAN = """
WITH base AS (
  SELECT reviewerID, asin, CAST(overall AS DOUBLE) AS rating, reviewText, summary,
         unixReviewTime, verified,
         CAST(DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER) AS DATE) AS review_date,
         CASE WHEN verified THEN CAST(1.2 AS DOUBLE) ELSE CAST(0.8 AS DOUBLE) END AS verified_weight,
         lower(reviewText) AS lt
  FROM reviews
  WHERE reviewText IS NOT NULL AND length(reviewText) > 5),
hits AS (
  SELECT *,
    (CASE WHEN contains(lt, 'great') THEN 1 ELSE 0 END + CASE WHEN contains(lt, 'good') THEN 1 ELSE 0 END
     + CASE WHEN contains(lt, 'excellent') THEN 1 ELSE 0 END + CASE WHEN contains(lt, 'amazing') THEN 1 ELSE 0 END
     + CASE WHEN contains(lt, 'love') THEN 1 ELSE 0 END + CASE WHEN contains(lt, 'perfect') THEN 1 ELSE 0 END
     + CASE WHEN contains(lt, 'best') THEN 1 ELSE 0 END) AS p,
    (CASE WHEN contains(lt, 'bad') THEN 1 ELSE 0 END + CASE WHEN contains(lt, 'poor') THEN 1 ELSE 0 END
     + CASE WHEN contains(lt, 'terrible') THEN 1 ELSE 0 END + CASE WHEN contains(lt, 'worst') THEN 1 ELSE 0 END
     + CASE WHEN contains(lt, 'hate') THEN 1 ELSE 0 END + CASE WHEN contains(lt, 'disappointing') THEN 1 ELSE 0 END
     + CASE WHEN contains(lt, 'awful') THEN 1 ELSE 0 END) AS n
  FROM base),
clean AS (
  SELECT reviewerID, asin, rating, reviewText, summary, unixReviewTime, verified, review_date,
         CAST(date_diff('day', review_date, DATE '2018-10-01') AS INTEGER) AS recency,
         verified_weight, rating * verified_weight AS weighted_rating,
         CAST(length(reviewText) AS INTEGER) AS review_length,
         CAST(CASE WHEN p + n = 0 THEN 0 ELSE (p - n) / (p + n) END AS DOUBLE) AS sentiment_score
  FROM hits)
"""

# Model frame: statistics over cleaned rows, dense dictionaries, z-score and engagement.
_FRAME = _CLEAN + """,
users AS (
  SELECT reviewerID, count(rating) AS user_review_count, avg(rating) AS user_avg_rating,
         stddev_samp(rating) AS user_rating_stddev,
         count(*) FILTER (WHERE asin IS NOT NULL AND rating IS NOT NULL) AS review_rows
  FROM clean WHERE reviewerID IS NOT NULL GROUP BY reviewerID),
items AS (
  SELECT asin, count(rating) AS review_count,
         count(*) FILTER (WHERE reviewerID IS NOT NULL AND rating IS NOT NULL) AS review_rows
  FROM clean WHERE asin IS NOT NULL GROUP BY asin),
user_dict AS (
  SELECT reviewerID, CAST(row_number() OVER (ORDER BY review_rows DESC, reviewerID) - 1 AS INTEGER) AS user_id,
         review_rows
  FROM users WHERE review_rows > 0),
item_dict AS (
  SELECT asin, CAST(row_number() OVER (ORDER BY review_rows DESC, asin) - 1 AS INTEGER) AS item_id,
         review_rows
  FROM items WHERE review_rows > 0),
frame AS (
  SELECT ud.user_id AS userId, idt.item_id AS itemId, c.rating, c.weighted_rating, c.sentiment_score,
         coalesce(c.review_length / 100 * CAST(0.3 AS DOUBLE) + u.user_review_count / 10 * CAST(0.3 AS DOUBLE)
                  + (1 - c.recency / 365) * CAST(0.4 AS DOUBLE), CAST(0.5 AS DOUBLE)) AS engagement_score,
         (c.rating - u.user_avg_rating) / CASE WHEN u.user_rating_stddev IS NULL OR u.user_rating_stddev = 0
                                               THEN 1.0 ELSE u.user_rating_stddev END AS user_zscore,
         i.review_count, u.user_review_count, c.reviewerID, c.asin
  FROM clean c
  JOIN users u ON u.reviewerID = c.reviewerID
  JOIN items i ON i.asin = c.asin
  JOIN user_dict ud ON ud.reviewerID = c.reviewerID
  JOIN item_dict idt ON idt.asin = c.asin
  WHERE c.rating IS NOT NULL)
"""

# Split label from the MD5 of '42|reviewerID|asin'.
_SPLIT = _FRAME + """,
split_frame AS (
  SELECT *, CASE WHEN h < 0.7 THEN 'train' WHEN h < 0.85 THEN 'validation' ELSE 'test' END AS split
  FROM (SELECT *, CAST(('0x' || substr(md5('42|' || reviewerID || '|' || asin), 1, 8)) AS BIGINT)
                  / 4294967296.0 AS h FROM frame))
"""

PROJECT_REVIEWS_SQL = """
SELECT reviewerID, asin, CAST(overall AS DOUBLE) AS rating, reviewText, summary, unixReviewTime, verified
FROM reviews
"""

CLEAN_REVIEWS_SQL = _CLEAN + "SELECT * FROM clean"

QUARANTINE_REVIEWS_SQL = """
SELECT * FROM (
  SELECT reviewerID, asin, CAST(overall AS DOUBLE) AS rating, reviewText, summary, unixReviewTime, verified,
         CASE WHEN reviewText IS NULL THEN 'no_text'
              WHEN length(reviewText) <= 5 THEN 'short_text'
              WHEN reviewerID IS NULL THEN 'no_user'
              WHEN overall IS NULL THEN 'no_rating' END AS reason
  FROM reviews) WHERE reason IS NOT NULL
"""

ITEM_STATS_SQL = _CLEAN + """
SELECT asin, count(rating) AS review_count, avg(rating) AS avg_rating,
       coalesce(stddev_samp(rating), 0.0) AS rating_stddev
FROM clean GROUP BY asin
"""

USER_STATS_SQL = _CLEAN + """
SELECT reviewerID, count(rating) AS user_review_count, avg(rating) AS user_avg_rating,
       coalesce(stddev_samp(rating), 0.0) AS user_rating_stddev
FROM clean GROUP BY reviewerID
"""

RATING_DISTRIBUTION_SQL = _CLEAN + "SELECT rating, count(*) AS row_count FROM clean GROUP BY rating"

ITEM_RATING_DISTRIBUTION_SQL = _CLEAN + (
    "SELECT asin, rating, count(*) AS row_count FROM clean GROUP BY asin, rating"
)

MONTHLY_TRENDS_SQL = _CLEAN + """
SELECT CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month, m AS month_start,
       avg(rating) AS avg_rating, count(rating) AS review_count
FROM (SELECT CAST(date_trunc('month', review_date) AS DATE) AS m, rating FROM clean)
GROUP BY m
"""

MONTHLY_SENTIMENT_TRENDS_SQL = _CLEAN + """
SELECT CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month, count(*) AS rows,
       avg(rating) AS avg_rating, avg(sentiment_score) AS avg_sentiment
FROM (SELECT CAST(date_trunc('month', review_date) AS DATE) AS m, rating, sentiment_score FROM clean)
GROUP BY m
"""

RATING_BY_VERIFIED_SQL = _CLEAN + """
SELECT verified, avg(rating) AS avg_rating, count(*) AS row_count FROM clean GROUP BY verified
"""

ITEM_SENTIMENT_SUMMARY_SQL = _CLEAN + """
SELECT asin, count(*) AS rows, avg(rating) AS avg_rating, avg(sentiment_score) AS avg_sentiment,
       count(*) FILTER (WHERE sentiment_score > 0) AS positive_rows,
       count(*) FILTER (WHERE sentiment_score < 0) AS negative_rows
FROM clean GROUP BY asin
"""

LENGTH_HISTOGRAM_SQL = _CLEAN + """,
b AS (SELECT min(review_length) AS lo, max(review_length) AS hi FROM clean),
e AS (SELECT lo, hi,
             CASE WHEN lo = hi THEN lo - 0.5 ELSE CAST(lo AS DOUBLE) END AS elo,
             CASE WHEN lo = hi THEN hi + 0.5 ELSE CAST(hi AS DOUBLE) END AS ehi
      FROM b WHERE lo IS NOT NULL),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(50)),
counts AS (
  SELECT CASE WHEN e.lo = e.hi THEN 25
              ELSE least(((c.review_length - e.lo) * 50) // (e.hi - e.lo), 49) END AS bin,
         count(*) AS row_count
  FROM clean c, e GROUP BY 1)
SELECT bins.bin, e.elo + bins.bin * (e.ehi - e.elo) / 50 AS lower,
       e.elo + (bins.bin + 1) * (e.ehi - e.elo) / 50 AS upper,
       coalesce(counts.row_count, 0) AS row_count
FROM bins CROSS JOIN e LEFT JOIN counts ON counts.bin = bins.bin
"""

REVIEW_FEATURES_SQL = _FRAME + "SELECT * FROM frame"

INDEX_USERS_SQL = _FRAME + "SELECT reviewerID, user_id, review_rows FROM user_dict"

INDEX_ITEMS_SQL = _FRAME + "SELECT asin, item_id, review_rows FROM item_dict"

SPLIT_DATASET_SQL = _SPLIT + """
SELECT userId, itemId, reviewerID, asin, weighted_rating, split FROM split_frame
"""

DATASET_SUMMARY_SQL = _FRAME + """
SELECT count(DISTINCT userId) AS total_users, count(DISTINCT itemId) AS total_items,
       count(*) AS total_ratings, avg(rating) AS avg_rating
FROM frame
"""

REPEATED_PAIRS_SQL = _FRAME + """
SELECT reviewerID, asin, count(*) AS rows, count(DISTINCT rating) AS distinct_ratings,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM frame GROUP BY reviewerID, asin HAVING count(*) >= 2
"""

MOST_REVIEWED_ITEMS_SQL = _CLEAN + """
SELECT CAST(row_number() OVER (ORDER BY review_count DESC, asin) AS INTEGER) AS rank,
       asin, review_count, avg_rating
FROM (SELECT asin, count(rating) AS review_count, avg(rating) AS avg_rating FROM clean GROUP BY asin)
WHERE review_count > 5
ORDER BY review_count DESC, asin LIMIT 10
"""

TOP_RATED_ITEMS_SQL = _CLEAN + """
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, review_count DESC, asin) AS INTEGER) AS rank,
       asin, review_count, avg_rating
FROM (SELECT asin, count(rating) AS review_count, avg(rating) AS avg_rating FROM clean GROUP BY asin)
WHERE review_count > 10
ORDER BY avg_rating DESC, review_count DESC, asin LIMIT 10
"""

TOP_N_ITEMS_SQL = _CLEAN + """
SELECT CAST(row_number() OVER (ORDER BY review_count DESC NULLS LAST, asin) AS INTEGER) AS rank,
       asin, review_count, avg_rating, rating_stddev
FROM (SELECT asin, count(rating) AS review_count, avg(rating) AS avg_rating,
             coalesce(stddev_samp(rating), 0.0) AS rating_stddev FROM clean GROUP BY asin)
ORDER BY review_count DESC NULLS LAST, asin LIMIT 10
"""

COLD_START_ITEMS_SQL = _FRAME + """
SELECT CAST(row_number() OVER (ORDER BY exact_avg DESC, item_id) AS INTEGER) AS rank,
       item_id, asin, avg_rating, count
FROM (SELECT itemId AS item_id, asin, avg(weighted_rating) AS avg_rating, count(rating) AS count,
             avg(CAST(weighted_rating AS DECIMAL(20, 6))) AS exact_avg
      FROM frame GROUP BY itemId, asin)
WHERE count > 5
ORDER BY exact_avg DESC, item_id LIMIT 10
"""

MOST_ACTIVE_USERS_SQL = _FRAME + """
SELECT CAST(row_number() OVER (ORDER BY review_count DESC, reviewerID) AS INTEGER) AS rank,
       reviewerID, user_id, review_count
FROM (SELECT reviewerID, userId AS user_id, count(rating) AS review_count FROM frame GROUP BY reviewerID, userId)
ORDER BY review_count DESC, reviewerID LIMIT 5
"""

# Request resolution: exact key first, then an all-digit reference as a user index.
_RESOLVED = _SPLIT + """,
resolved AS (
  SELECT r.request_id, r.user_ref,
         coalesce(k.user_id, i.user_id) AS user_id,
         CASE WHEN k.user_id IS NOT NULL THEN 'key' WHEN i.user_id IS NOT NULL THEN 'index' ELSE 'unknown' END AS how,
         CAST(coalesce(r.num_recs, 10) AS INTEGER) AS num_recs_used
  FROM rec_requests r
  LEFT JOIN user_dict k ON k.reviewerID = r.user_ref
  LEFT JOIN user_dict i ON k.user_id IS NULL AND regexp_full_match(r.user_ref, '[0-9]+')
                        AND i.user_id = TRY_CAST(r.user_ref AS BIGINT))
"""

RESOLVE_REQUEST_USERS_SQL = _RESOLVED + "SELECT * FROM resolved"

USER_HISTORY_SQL = _RESOLVED + """
SELECT userId, itemId, rating, weighted_rating, reviewerID, asin FROM frame
WHERE userId IN (SELECT user_id FROM resolved WHERE user_id IS NOT NULL)
"""

ACTIVITY_LEVELS_SQL = _SPLIT + """
SELECT userId AS user_id, count(*) AS test_rows,
       CASE WHEN count(*) < 5 THEN 'low' WHEN count(*) < 20 THEN 'medium' ELSE 'high' END AS level
FROM split_frame WHERE split = 'test' GROUP BY userId
"""


USER_PROFILES_SQL = _FRAME + """
SELECT userId AS user_id, avg(rating) AS avg_rating, avg(sentiment_score) AS avg_sentiment,
       avg(engagement_score) AS avg_engagement, count(rating) AS review_count
FROM frame GROUP BY userId
"""

SCALE_PROFILES_SQL = _FRAME + """,
profiles AS (
  SELECT userId AS user_id, avg(rating) AS a, avg(sentiment_score) AS s, avg(engagement_score) AS e,
         CAST(count(rating) AS DOUBLE) AS c
  FROM frame GROUP BY userId),
bounds AS (
  SELECT min(a) AS a0, max(a) AS a1, min(s) AS s0, max(s) AS s1, min(e) AS e0, max(e) AS e1,
         min(c) AS c0, max(c) AS c1 FROM profiles)
SELECT user_id,
       CASE WHEN a1 = a0 THEN 0.5 ELSE (a - a0) / (a1 - a0) END AS s_avg_rating,
       CASE WHEN s1 = s0 THEN 0.5 ELSE (s - s0) / (s1 - s0) END AS s_avg_sentiment,
       CASE WHEN e1 = e0 THEN 0.5 ELSE (e - e0) / (e1 - e0) END AS s_avg_engagement,
       CASE WHEN c1 = c0 THEN 0.5 ELSE (c - c0) / (c1 - c0) END AS s_review_count
FROM profiles CROSS JOIN bounds
"""

# Ten most related products: the share of users of either product who reviewed both.
ALSO_REVIEWED_PRODUCTS_SQL = _FRAME + """,
seen AS (SELECT DISTINCT userId, asin FROM frame),
sizes AS (SELECT asin, count(*) AS users FROM seen GROUP BY asin),
both_seen AS (
  SELECT a.asin, b.asin AS other_asin, count(*) AS shared_users
  FROM seen a JOIN seen b ON a.userId = b.userId AND a.asin <> b.asin GROUP BY ALL),
scored AS (
  SELECT p.asin, other_asin, shared_users,
         CAST(shared_users AS DOUBLE) / (s.users + o.users - shared_users) AS score
  FROM both_seen p JOIN sizes s ON s.asin = p.asin JOIN sizes o ON o.asin = p.other_asin),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY asin ORDER BY score DESC, other_asin) AS INTEGER) AS rank FROM scored)
SELECT asin, rank, other_asin, shared_users, score FROM ranked WHERE rank <= 10
"""

# Twelve months per product with more than ten dated ratings, against the months of all products.
SEASONAL_PATTERNS_SQL = _CLEAN + """,
dated AS (SELECT asin, month(review_date) AS month, rating FROM clean WHERE rating IS NOT NULL AND review_date IS NOT NULL),
site AS (SELECT month, count(*) AS n FROM dated GROUP BY month),
listed AS (SELECT asin, count(*) AS n FROM dated GROUP BY asin HAVING count(*) > 10),
cells AS (SELECT asin, month, count(*) AS n, avg(rating) AS avg_rating FROM dated GROUP BY asin, month)
SELECT l.asin, CAST(m.month AS INTEGER) AS month, coalesce(c.n, 0) AS review_count, c.avg_rating,
       (coalesce(c.n, 0) / l.n) / (s.n / (SELECT sum(n) FROM site)) AS seasonal_index
FROM listed l CROSS JOIN range(1, 13) m(month)
LEFT JOIN cells c ON c.asin = l.asin AND c.month = m.month
LEFT JOIN site s ON s.month = m.month
"""

# Each dated review with the ratings of its product and its user on earlier days.
POINT_IN_TIME_FEATURES_SQL = _CLEAN + """,
dated AS (
  SELECT reviewerID, asin, review_date, rating, weighted_rating FROM clean
  WHERE reviewerID IS NOT NULL AND rating IS NOT NULL AND review_date IS NOT NULL)
SELECT reviewerID, asin, review_date, rating, weighted_rating,
       count(*) OVER item AS item_count, avg(rating) OVER item AS item_avg,
       coalesce(stddev_samp(rating) OVER item, 0) AS item_stddev,
       count(*) OVER usr AS user_count, avg(rating) OVER usr AS user_avg,
       coalesce(stddev_samp(rating) OVER usr, 0) AS user_stddev,
       CAST(date_diff('day', max(review_date) OVER usr, review_date) AS INTEGER) AS days_since_last
FROM dated
WINDOW item AS (PARTITION BY asin ORDER BY review_date
                RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
       usr AS (PARTITION BY reviewerID ORDER BY review_date
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""

# Current review per user and product after a delivery of reviews since 2017 meets those before 2018.
MERGE_REVIEWS_SQL = _CLEAN + """,
ranked AS (
  SELECT *, bool_or(review_date IS NULL OR review_date < DATE '2018-01-01') OVER (PARTITION BY reviewerID, asin) AS stored,
         row_number() OVER (PARTITION BY reviewerID, asin ORDER BY review_date DESC NULLS LAST, rating DESC NULLS LAST,
                            weighted_rating DESC NULLS LAST, reviewText DESC) AS place
  FROM clean WHERE reviewerID IS NOT NULL)
SELECT reviewerID, asin, review_date, rating, weighted_rating, reviewText,
       CASE WHEN NOT stored THEN 'new' WHEN review_date >= DATE '2018-01-01' THEN 'replaced' ELSE 'kept' END AS change
FROM ranked WHERE place = 1
"""

# Per product the date that splits its ratings into the two parts with the least squared error.
RATING_SHIFTS_SQL = _CLEAN + """,
dated AS (SELECT asin, review_date, rating FROM clean WHERE rating IS NOT NULL AND review_date IS NOT NULL),
dates AS (SELECT DISTINCT asin, review_date AS shift_date FROM dated),
parts AS (
  SELECT asin, shift_date, count(*) FILTER (WHERE review_date < shift_date) AS rows_before,
         count(*) FILTER (WHERE review_date >= shift_date) AS rows_after,
         avg(rating) FILTER (WHERE review_date < shift_date) AS avg_before,
         avg(rating) FILTER (WHERE review_date >= shift_date) AS avg_after,
         var_pop(rating) FILTER (WHERE review_date < shift_date) AS var_before,
         var_pop(rating) FILTER (WHERE review_date >= shift_date) AS var_after, var_pop(rating) AS var_all
  FROM dated JOIN dates USING (asin) GROUP BY asin, shift_date),
scored AS (
  SELECT *, round(1 - (rows_before * var_before + rows_after * var_after) / ((rows_before + rows_after) * var_all), 9) AS explained
  FROM parts WHERE rows_before > 5 AND rows_after > 5 AND var_all > 0)
SELECT asin, shift_date, rows_before, rows_after, avg_before, avg_after, explained FROM scored
QUALIFY row_number() OVER (PARTITION BY asin ORDER BY explained DESC, shift_date) = 1
"""
