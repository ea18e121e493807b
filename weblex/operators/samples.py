"""Labeled posts -> tokens -> word samples, and a column profile of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblex.functions.text import (
    CONTRACTION_PATTERN,
    REPLACEMENT_CHAR,
    TOKEN_PATTERN,
    sql_literal,
    tokenize,
)
from weblex.session import checked_broadcast

# The placeholder label of posts that carry no emotion.
PLACEHOLDER_LABEL = "empty"
MIN_TOKEN_LENGTH = 3


def post_tokens(posts: DataFrame, id_col: str = "tweet_id", text_col: str = "content") -> DataFrame:
    """One row per token of every post with text: ``doc_id, pos, token`` (pos is 0-based)."""
    return posts.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"),
        F.posexplode(tokenize(text_col)).alias("pos", "token"),
    ).select("doc_id", F.col("pos").cast("int"), "token")


def word_samples(
    posts: DataFrame,
    stop_words: DataFrame,
    id_col: str = "tweet_id",
    label_col: str = "sentiment",
    text_col: str = "content",
    placeholder: str = PLACEHOLDER_LABEL,
    min_length: int = MIN_TOKEN_LENGTH,
) -> DataFrame:
    """Word samples ``doc_id, pos, word, label``: one per kept token occurrence.

    Posts without text or label, or with the placeholder label, give nothing. Tokens shorter
    than ``min_length`` characters (counted before lowercasing) are dropped, the rest are
    lowercased, and stop words are removed with an anti join against the (small, size-checked)
    stop list. ``pos`` is the token's index before any filter.
    """
    labeled = posts.where(
        F.col(text_col).isNotNull() & F.col(label_col).isNotNull() & (F.col(label_col) != placeholder)
    )
    tokens = labeled.select(
        F.col(id_col).alias("doc_id"),
        F.col(label_col).alias("label"),
        F.posexplode(tokenize(text_col)).alias("pos", "token"),
    )
    words = tokens.where(F.length("token") >= min_length).select(
        "doc_id", F.col("pos").cast("int").alias("pos"), F.lower("token").alias("word"), "label"
    )
    stop = checked_broadcast(stop_words.select("word").where(F.col("word").isNotNull()).distinct())
    return words.join(stop, on="word", how="left_anti").select("doc_id", "pos", "word", "label")


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: name, SQL type name, non-null count and table row count.

    All counts come from a single aggregation pass; the result is unpivoted with ``stack``.
    """
    names = df.columns
    types = dict(df.dtypes)
    counts = df.agg(
        F.count(F.lit(1)).alias("__n_rows"),
        *[F.count(F.col(f"`{c}`")).alias(f"__nn_{i}") for i, c in enumerate(names)],
    )
    pairs = ", ".join(
        f"{sql_literal(c)}, {sql_literal(types[c].lower())}, __nn_{i}" for i, c in enumerate(names)
    )
    return counts.selectExpr(
        f"stack({len(names)}, {pairs}) AS (column_name, data_type, non_null)", "__n_rows AS n_rows"
    ).select("column_name", "data_type", F.col("non_null").cast("bigint"), F.col("n_rows").cast("bigint"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the same results, used by the tests as an independent check.
# ---------------------------------------------------------------------------------------


def tokens_sql(where: str = "content IS NOT NULL") -> str:
    """DuckDB query: ``doc_id, label, pos, token`` for posts matching ``where``."""
    return f"""
SELECT doc_id, label, (generate_subscripts(toks, 1) - 1)::INTEGER AS pos, unnest(toks) AS token
FROM (
  SELECT tweet_id AS doc_id, sentiment AS label,
         regexp_extract_all(
           regexp_replace(replace(content, {sql_literal(REPLACEMENT_CHAR)}, ''),
                          {sql_literal(CONTRACTION_PATTERN)}, ' \\1\\2', 'g'),
           {sql_literal(TOKEN_PATTERN)}, 0) AS toks
  FROM posts WHERE {where})
"""


POST_TOKENS_SQL = f"SELECT doc_id, pos, token FROM ({tokens_sql()})"

WORD_SAMPLES_SQL = f"""
SELECT doc_id, pos, lower(token) AS word, label
FROM ({tokens_sql("content IS NOT NULL AND sentiment IS NOT NULL AND sentiment <> 'empty'")})
WHERE length(token) >= 3 AND lower(token) NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
"""

PROFILE_POSTS_SQL = """
SELECT * FROM (VALUES
  ('tweet_id', 'bigint', (SELECT count(tweet_id) FROM posts)::BIGINT, (SELECT count(*) FROM posts)::BIGINT),
  ('sentiment', 'string', (SELECT count(sentiment) FROM posts)::BIGINT, (SELECT count(*) FROM posts)::BIGINT),
  ('author', 'string', (SELECT count(author) FROM posts)::BIGINT, (SELECT count(*) FROM posts)::BIGINT),
  ('content', 'string', (SELECT count(content) FROM posts)::BIGINT, (SELECT count(*) FROM posts)::BIGINT)
) AS t(column_name, data_type, non_null, n_rows)
"""
