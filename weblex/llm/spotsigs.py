"""Document fingerprints from spot signatures.

A spot is a very common word with the content words that follow it. Common words are spread
over running text but rare in menus and lists, so the spots stand for what a page says. The
fingerprint is the set of spot hashes; two documents are as alike as their sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from weblex.session import collect_bounded, new_run_dir, store_table

# Most frequent words of each language and script that serve as anchors.
ANCHORS = 25
CHAIN = 2
# Words after an anchor among which its chain is looked for.
REACH = 8
# Characters of scripts without spaces between words; each counts as a word.
UNSPACED_SCRIPTS = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
# All of them lie above U+0E00. Looking up a character's script is slow, so the range comes first.
UNSPACED = rf"[\x{{E00}}-\x{{10FFFF}}&&{UNSPACED_SCRIPTS}]"


def once(value: Column) -> Column:
    """The value in a step of its own, so that later uses don't compute it again."""
    return F.explode(F.array(value))


def short_hash(*values: Column) -> Column:
    """32-bit hash of the values."""
    return F.shiftright(F.xxhash64(*values), 32).cast("int")


def split_words(text: Column) -> Column:
    """Lower-case words of a text, and perhaps empty ones at its ends."""
    text = F.lower(F.coalesce(text, F.lit("")))
    spaced = F.when(text.rlike(UNSPACED), F.regexp_replace(text, UNSPACED, " $0 ")).otherwise(text)
    return F.split(spaced, r"[^\p{L}\p{M}\p{N}]+")


def common_words(documents: DataFrame) -> list[str]:
    """The words that most documents of each language hold, for each script it is written in.

    Without a column ``lang``, scripts alone count. Scripts are told by ranges of code points.
    """
    lang = F.col("lang") if "lang" in documents.columns else F.lit(None).cast("string")
    held = documents.select(
        lang.alias("lang"), F.explode(F.array_distinct(split_words(F.col("text")))).alias("word")
    )
    code = F.ascii("word")
    script = (
        F.when(code < 0x250, 0)
        .when(code < 0x2E80, F.shiftright(code, 7))
        .otherwise(-F.shiftright(code, 13))
    )
    counts = held.groupBy("lang", "word").agg(F.count("*").alias("n"))
    counts = counts.where(F.col("word").rlike(r"^\p{L}")).withColumn("script", script)
    order = Window.partitionBy("lang", "script").orderBy(F.desc("n"), "word")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= ANCHORS)
    found = collect_bounded(top.select("word").distinct(), what="anchors")
    return sorted(row["word"] for row in found)


def with_signature(documents: DataFrame, text: str, name: str, anchors: list[str]) -> DataFrame:
    """Add the sorted distinct 32-bit hashes (int) of the spots in column ``text`` as ``name``.

    A text without any anchor has the hashes of all its runs of ``CHAIN`` + 1 words, or of all
    its words if they are fewer; a null or empty text has the hash of no words.
    """
    words = F.col("_words")

    def spot(place: Column) -> Column:
        reached = F.array(*[F.get(words, place + i) for i in range(1, REACH + 1)])
        # Places past the end are null, which the filter leaves out as well.
        after = F.filter(reached, lambda word: ~word.isin(anchors))
        return short_hash(F.get(words, place), F.slice(after, 1, CHAIN))

    places = F.filter(
        F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.get(words, i).isin(anchors)
    )
    runs = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - CHAIN, F.lit(1))),
        lambda i: short_hash(F.slice(words, i, CHAIN + 1)),
    )
    spots = F.sort_array(F.array_distinct(F.transform(places, spot)))
    return (
        documents.select("*", once(split_words(F.col(text))).alias("_words"))
        .select("*", once(spots).alias(name))
        .withColumn(name, F.when(F.size(name) > 0, F.col(name)).otherwise(F.sort_array(F.array_distinct(runs))))
        .drop("_words")
    )


def fingerprint(signature: Column) -> Column:
    """The signature as text: eight hexadecimal digits for each spot."""
    return F.array_join(
        F.transform(signature, lambda x: F.lower(F.right(F.hex(x + F.lit(1 << 32)), F.lit(8)))), ""
    )


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signatures, or 0 where it is under ``least``.

    Sets whose sizes already rule out ``least`` aren't compared.
    """
    bound = F.least(F.size(a), F.size(b)) / F.greatest(F.size(a), F.size(b))
    both = F.size(F.array_intersect(a, b))
    exact = both / (F.size(a) + F.size(b) - both)
    return F.when((bound >= least) & (exact >= least), exact).otherwise(0.0)


def text_key() -> list[Column]:
    """Two columns without nulls, ``id_key`` and ``text_hash``, that tell different rows apart."""
    return [
        F.coalesce("doc_id", F.lit(0)).alias("id_key"),
        F.xxhash64(F.col("doc_id").isNull(), "text").alias("text_hash"),
    ]


def next_documents(documents: DataFrame) -> DataFrame:
    """The document after each by ascending ``doc_id``; the first follows the last.

    Returns ``doc_id``, ``n_chars``, and the keys of each document (``id_key``, ``text_hash``)
    and of the next (``next_key``, ``next_hash``). A null id
    comes first, equal ids are ordered by the hash of their text, and repeated rows are one.
    Only ids and lengths are sorted: in ranges, each of which then meets the head of the next.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ("doc_id", "text_hash", "id_key")
    ranged = (
        documents.select(
            "doc_id",
            *text_key(),
            F.length(F.coalesce("text", F.lit(""))).alias("n_chars"),
        )
        .distinct()
        .repartitionByRange(parts, *order)
        .withColumn("range", F.spark_partition_id())
    )
    ranged = store_table(ranged, f"{new_run_dir(spark, 'next-documents')}/ranges")
    # One row for each range, so this order over all of them stays small.
    heads = ranged.groupBy("range").agg(F.min(F.struct(*order)).alias("head"))
    first = heads.agg(F.min("head").alias("first"))
    heads = heads.select(
        "range", F.lead("head").over(Window.orderBy("range")).alias("after")
    ).crossJoin(F.broadcast(first))
    within = F.lead(F.struct(*order)).over(Window.partitionBy("range").orderBy(*order))
    return (
        ranged.withColumn("after_this", within)
        .join(heads, "range")
        .withColumn("follower", F.coalesce("after_this", "after", "first"))
        .select(
            *order,
            "n_chars",
            F.col("follower.id_key").alias("next_key"),
            F.col("follower.text_hash").alias("next_hash"),
        )
    )


def compare_with_next(documents: DataFrame) -> DataFrame:
    """Signatures of each document, of an edited copy of it, and of the document after it.

    The edited copy ends with the start of the next document in place of its own second half.
    Returns ``doc_id``, ``n_chars``, ``edited``, ``signature``, ``edited_signature`` and
    ``next_signature``. A null text counts as empty; repeated rows give a row each. Other
    columns are left out.
    """
    anchors = common_words(documents)
    texts = documents.select(*text_key(), F.coalesce("text", F.lit("")).alias("text"))
    # Both joins below take the same columns by the same keys, so Spark computes and shuffles this once.
    signed = with_signature(texts, "text", "signature", anchors)
    half = F.floor(F.col("n_chars") / 2).cast("int")
    pairs = next_documents(documents).withColumnsRenamed(
        {"id_key": "this_key", "text_hash": "this_hash"}
    )
    follows = (F.col("id_key") == F.col("next_key")) & (F.col("text_hash") == F.col("next_hash"))
    starts = (
        signed.join(pairs, follows)
        .select(
            F.col("this_key").alias("id_key"),
            F.col("this_hash").alias("text_hash"),
            "doc_id",
            "n_chars",
            F.substring("text", F.lit(1), half).alias("start"),
            F.col("signature").alias("next_signature"),
        )
        # A repeated next document comes more than once.
        .dropDuplicates(["id_key", "text_hash"])
    )
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars") - half), "start")
    joined = signed.join(starts, ["id_key", "text_hash"]).withColumn("edited", edited)
    compared = with_signature(joined, "edited", "edited_signature", anchors)
    return compared.select(
        "doc_id", "n_chars", "edited", "signature", "edited_signature", "next_signature"
    )


def run_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and how alike its edited copy and its successor are."""
    found = compare_with_next(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(
        "doc_id",
        F.col("n_chars").cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("signature")).alias("fingerprint"),
        fingerprint(F.col("edited_signature")).alias("edited_fingerprint"),
        likeness(F.col("signature"), F.col("edited_signature")).alias("near_edited"),
        likeness(F.col("signature"), F.col("next_signature")).alias("near_next"),
    )
