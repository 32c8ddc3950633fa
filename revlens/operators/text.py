"""Text analytics: lexicon sentiment, tokens, stop words, vocabulary, TF-IDF and keywords.

Plan notes:

* Lexicon counts look each token up in two hash sets that every task builds
  once; the cost of a review does not depend on the size of the lexicon.
* The corpus vocabulary is one explode and one partially aggregated
  ``groupBy(term)``; every document contributes each occurrence and, once,
  its presence.  Explodes are outer explodes followed by a NULL filter: a
  plain explode lets the optimizer infer a "non-empty array" filter and push
  it, with the whole tokenizer, below the repartition into the scan task.
* Per-document term frequencies use MLlib's count vectorizer built from the
  fitted vocabulary (hash lookups in the JVM, at most ``vocab_size`` terms);
  the review rows are never shuffled and no Python runs per row.
"""

from __future__ import annotations

import pandas as pd
from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions import text as tx
from revlens.operators.ranking import top_n, top_n_per_group
from revlens.sources.storage import new_run_dir, write_and_reload

DEFAULT_VOCAB_SIZE = 10000
# Largest vocabulary that per-document scoring ships to the tasks (MLlib's default vocabulary size).
MAX_BROADCAST_VOCAB = 1 << 18
DEFAULT_KEYWORDS = 5
WHITESPACE_EDGES = r"^[\s\p{Z}]+|[\s\p{Z}]+$"

TERM_STATS_TYPE = "array<struct<term:string,term_index:int,tf:bigint,tfidf:double>>"
# JSON form of an MLlib vector: its SQL representation.
VECTOR_JSON_TYPE = "struct<_tf_vector:struct<type:tinyint,size:int,indices:array<int>,values:array<double>>>"


# ---------------------------------------------------------------- measures

def with_text_measures(df: DataFrame, text_col: str = "reviewText") -> DataFrame:
    """Add length, word, sentence, punctuation and readability measures of ``text_col``."""
    t = F.col(text_col)
    return df.select(
        "*",
        tx.text_length(t).alias("text_length"),
        tx.word_count(t).alias("word_count"),
        tx.avg_word_length(t).alias("avg_word_length"),
        tx.sentence_count(t).alias("sentence_count"),
        tx.punctuation_ratio(t).alias("punctuation_ratio"),
        tx.readability_grade(t).alias("readability_grade"),
    )


# ---------------------------------------------------------------- lexicon

def normalized_lexicon(lexicon: DataFrame) -> DataFrame:
    """Distinct ``(word, polarity)`` entries, trimmed of white space and lower-cased; blanks dropped."""
    word = F.lower(F.regexp_replace(F.col("word"), WHITESPACE_EDGES, ""))
    polarity = F.lower(F.trim(F.col("polarity")))
    return (
        lexicon.select(word.alias("word"), polarity.alias("polarity"))
        .where((F.col("word") != "") & F.col("polarity").isin("positive", "negative"))
        .distinct()
    )


def with_lexicon_counts(df: DataFrame, lexicon: DataFrame, text_col: str = "reviewText",
                        tokens_col: str | None = None) -> DataFrame:
    """Add ``pos_count`` and ``neg_count``: distinct words of the text in each polarity.

    The lexicon, a word list that does not grow with the reviews, is turned
    into two hash sets once per task, so the work per review depends on its
    text alone.  ``tokens_col`` names a column that already holds the text's
    tokens, to avoid tokenizing twice.
    """
    words = {"positive": set(), "negative": set()}
    for entry in normalized_lexicon(lexicon).collect():
        words[entry["polarity"]].add(entry["word"])
    positive, negative = words["positive"], words["negative"]

    @F.pandas_udf("pos_count int, neg_count int")
    def hits(tokens: pd.Series) -> pd.DataFrame:
        found = [set() if t is None else set(t) for t in tokens]
        return pd.DataFrame(
            {
                "pos_count": [len(positive & f) for f in found],
                "neg_count": [len(negative & f) for f in found],
            }
        )

    token_expr = F.col(tokens_col) if tokens_col else tx.tokens(F.col(text_col))
    return df.select("*", hits(token_expr).alias("_hits")).select(
        *df.columns, "_hits.pos_count", "_hits.neg_count"
    )


def lexicon_score(pos="pos_count", neg="neg_count") -> Column:
    """(pos - neg) / (pos + neg), dividing by 1 when there is no hit."""
    p, n = F.col(pos), F.col(neg)
    return ((p - n) / F.greatest(p + n, F.lit(1))).cast("double")


def sentiment_category(score) -> Column:
    """'positive' above 0.3, 'negative' below -0.3, else 'neutral' (also for NULL)."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s > 0.3, "positive").when(s < -0.3, "negative").otherwise("neutral")


def with_lexicon_sentiment(df: DataFrame, lexicon: DataFrame, text_col: str = "reviewText",
                           tokens_col: str | None = None) -> DataFrame:
    """Add counts, ``lexicon_sentiment`` and ``sentiment_category``."""
    counted = with_lexicon_counts(df, lexicon, text_col, tokens_col)
    scored = counted.withColumn("lexicon_sentiment", lexicon_score())
    return scored.withColumn("sentiment_category", sentiment_category("lexicon_sentiment"))


# ---------------------------------------------------------------- terms

def with_tokens(df: DataFrame, text_col: str = "reviewText", out_col: str = "tokens") -> DataFrame:
    """Add lower-cased ASCII word tokens; NULL text has none."""
    return df.withColumn(out_col, tx.tokens(F.col(text_col)))


def with_terms(df: DataFrame, text_col: str = "reviewText", out_col: str = "terms",
               stop_words: list[str] | None = None, tokens_col: str | None = None) -> DataFrame:
    """Add tokens minus English stop words (case-insensitive), order and repeats kept.

    With ``tokens_col`` the tokens are kept in that column as well.
    """
    tokenized = with_tokens(df, text_col, "_tokens")
    words = list(stop_words) if stop_words is not None else list(tx.ENGLISH_STOP_WORDS)
    remover = StopWordsRemover(
        inputCol="_tokens", outputCol=out_col, caseSensitive=False, stopWords=words
    )
    removed = remover.transform(tokenized)
    if tokens_col:
        return removed.withColumnRenamed("_tokens", tokens_col)
    return removed.drop("_tokens")


def term_vocabulary(docs: DataFrame, terms_col: str = "terms",
                    vocab_size: int | None = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """Most frequent terms: ``(term, term_index, total_count, doc_freq)``.

    Ordered by total count descending, then term (binary order); the first
    ``vocab_size`` are kept (all when None) and numbered from 0.
    """
    terms = F.col(terms_col)
    contributions = F.concat(
        F.transform(terms, lambda t: F.struct(t.alias("term"), F.lit(1).alias("occ"), F.lit(0).alias("doc"))),
        F.transform(F.array_distinct(terms),
                    lambda t: F.struct(t.alias("term"), F.lit(0).alias("occ"), F.lit(1).alias("doc"))),
    )
    counts = (
        docs.select(F.explode_outer(contributions).alias("c"))
        .where(F.col("c").isNotNull())
        .groupBy(F.col("c.term").alias("term"))
        .agg(F.sum("c.occ").alias("total_count"), F.sum("c.doc").alias("doc_freq"))
    )
    ranked = top_n(counts, [F.col("total_count").desc(), F.col("term").asc()], vocab_size, "_rank")
    return ranked.select(
        "term",
        (F.col("_rank") - 1).cast("int").alias("term_index"),
        F.col("total_count").cast("bigint").alias("total_count"),
        F.col("doc_freq").cast("bigint").alias("doc_freq"),
    )


def with_term_stats(docs: DataFrame, vocabulary: DataFrame, n_docs: int,
                    terms_col: str = "terms", out_col: str = "_term_stats") -> DataFrame:
    """Add vocabulary terms of each document with index, tf and TF-IDF, sorted by term.

    ``tfidf = tf * ln((n_docs + 1) / (doc_freq + 1))``.  Counting runs in the
    JVM: a count vectorizer built from the fitted vocabulary (a model of at
    most ``vocab_size`` terms, collected once like any fitted vectorizer)
    turns each document into a sparse vector of counts; the vector's indices
    and values are read back as arrays through its JSON form, and each index
    looks up its term and document frequency in the vocabulary arrays.
    """
    entries = vocabulary.select("term", "term_index", "doc_freq").orderBy("term_index").collect()
    if not entries:
        return docs.withColumn(out_col, F.array().cast(TERM_STATS_TYPE))
    terms = [r["term"] for r in entries]
    doc_freqs = [int(r["doc_freq"]) for r in entries]
    counter = CountVectorizerModel.from_vocabulary(terms, inputCol=terms_col, outputCol="_tf_vector")
    parsed = F.from_json(F.to_json(F.struct("_tf_vector")), VECTOR_JSON_TYPE)["_tf_vector"]
    vocab_terms, vocab_dfs = F.lit(terms), F.lit(doc_freqs)
    numerator = float(n_docs + 1)
    values = F.col("_tf_counts.values")
    stats = F.transform(F.col("_tf_counts.indices"), lambda idx, pos: F.struct(
        vocab_terms[idx].alias("term"),
        idx.alias("term_index"),
        values[pos].cast("bigint").alias("tf"),
        (values[pos] * F.log(F.lit(numerator) / (vocab_dfs[idx] + 1))).alias("tfidf"),
    ))
    counted = counter.transform(docs).withColumn("_tf_counts", parsed).drop("_tf_vector")
    return counted.withColumn(out_col, F.sort_array(stats)).drop("_tf_counts")


def tfidf_terms(stats_col: str = "_term_stats") -> Column:
    """``array<struct<term, tf, tfidf>>`` from the term statistics column."""
    return F.transform(
        F.col(stats_col),
        lambda x: F.struct(x["term"].alias("term"), x["tf"].alias("tf"), x["tfidf"].alias("tfidf")),
    )


def keywords_by_count(stats_col: str = "_term_stats", n: int = DEFAULT_KEYWORDS) -> Column:
    """Top ``n`` terms by tf descending, then vocabulary index ascending."""
    keyed = F.transform(
        F.col(stats_col), lambda x: F.struct((-x["tf"]).alias("k1"), x["term_index"].alias("k2"), x["term"].alias("t"))
    )
    return F.transform(F.slice(F.array_sort(keyed), 1, n), lambda x: x["t"])


def keywords_by_tfidf(stats_col: str = "_term_stats", n: int = DEFAULT_KEYWORDS) -> Column:
    """Top ``n`` terms by TF-IDF descending, then vocabulary index ascending.

    Weights that differ by less than about 1e-9 of their size are ties: they
    are compared by their rounded logarithm, and a zero weight comes last.
    """
    def rank(weight: Column) -> Column:
        return -F.coalesce(F.round(F.ln(weight), 9), F.lit(-1e300))

    keyed = F.transform(
        F.col(stats_col),
        lambda x: F.struct(rank(x["tfidf"]).alias("k1"), x["term_index"].alias("k2"), x["term"].alias("t")),
    )
    return F.transform(F.slice(F.array_sort(keyed), 1, n), lambda x: x["t"])


def corpus_term_stats(docs: DataFrame, text_col: str = "reviewText",
                      vocab_size: int | None = DEFAULT_VOCAB_SIZE,
                      tokens_col: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Terms of every document plus ``_term_stats``, and the fitted vocabulary.

    ``docs`` should be a stored table: it is read once to fit the vocabulary
    and the document count and once more to score the documents.  The
    vocabulary is broadcast, so its size must be bounded.
    """
    if vocab_size is None or vocab_size > MAX_BROADCAST_VOCAB:
        raise ValueError(f"vocab_size must be at most {MAX_BROADCAST_VOCAB} to score documents")
    with_t = with_terms(docs, text_col, tokens_col=tokens_col)
    vocabulary = term_vocabulary(with_t, "terms", vocab_size)
    n_docs = docs.count()
    return with_term_stats(with_t, vocabulary, n_docs), vocabulary


def item_top_terms(clean: DataFrame, n: int = 10, text_col: str = "reviewText") -> DataFrame:
    """Per product, its ``n`` most frequent review terms (count descending, then term)."""
    terms = with_terms(clean.select("asin", text_col), text_col)
    counts = (
        terms.select("asin", F.explode_outer("terms").alias("term"))
        .where(F.col("term").isNotNull())
        .groupBy("asin", "term")
        .agg(F.count(F.lit(1)).alias("term_count"))
    )
    ranked = top_n_per_group(counts, ["asin"], [F.col("term_count").desc(), F.col("term").asc()], n)
    return ranked.select("asin", "rank", "term", "term_count")


# ---------------------------------------------------------------- praise and complaints

LIKED_RATING = 4.0
MIN_SIDE_REVIEWS = 6


def praise_and_complaints(clean: DataFrame, n: int = 10) -> DataFrame:
    """Terms that set a product's liked reviews apart from the others, and the reverse.

    A review likes the product if its rating is at least :data:`LIKED_RATING`.  Per
    product with at least :data:`MIN_SIDE_REVIEWS` reviews of both kinds, terms are ranked by the
    difference between the shares of reviews that name them.  Returns
    ``(asin, side, rank, term, liked_share, other_share)``.
    """
    liked = F.col("rating") >= LIKED_RATING
    rated = clean.where("rating IS NOT NULL").select("asin", "reviewText", liked.alias("liked"))
    sides = [F.count_if("liked").alias("liked"), F.count_if(~F.col("liked")).alias("other")]
    products = rated.groupBy(F.col("asin").alias("_asin")).agg(*[s.alias(f"all_{k}") for s, k in zip(sides, ("liked", "other"))])
    products = products.where((F.col("all_liked") >= MIN_SIDE_REVIEWS) & (F.col("all_other") >= MIN_SIDE_REVIEWS))
    named = with_terms(rated).select("asin", "liked", F.explode_outer(F.array_distinct("terms")).alias("term"))
    counts = named.where("term IS NOT NULL").groupBy("asin", "term").agg(*sides)
    shares = counts.join(products, F.col("asin") == F.col("_asin")).select(
        "asin", "term", (F.col("liked") / F.col("all_liked")).alias("liked_share"),
        (F.col("other") / F.col("all_other")).alias("other_share"))
    gap = F.round(F.col("liked_share") - F.col("other_share"), 9)
    sided = shares.withColumn("gap", gap).where("gap <> 0").withColumn(
        "side", F.when(F.col("gap") > 0, "praise").otherwise("complaint"))
    ranked = top_n_per_group(sided, ["asin", "side"], [F.abs("gap").desc(), F.col("term").asc()], n)
    return ranked.select("asin", "side", "rank", "term", "liked_share", "other_share")
