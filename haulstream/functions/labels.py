"""Synthetic group keys and fixed-width text labels for the window workloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The vocabulary table holds 101 words (word_id 0-100); a label set cannot be larger.
MAX_LABELS = 101


def validate_label_params(count: int, width: int | None) -> None:
    """Reject label parameters before any row is read."""
    if not isinstance(count, int) or count < 1 or count > MAX_LABELS:
        raise ValueError(f"label count must be between 1 and {MAX_LABELS}, got {count!r}")
    if width is not None and (not isinstance(width, int) or width <= 0 or width % 10 != 0):
        raise ValueError(f"label width must be a positive multiple of 10, got {width!r}")


def stretched(word_col: str, width: int) -> Column:
    """The word repeated and cut to ``width``."""
    return F.rpad(word_col, width, F.col(word_col))


def label_table(vocabulary: DataFrame, count: int, width: int | None) -> DataFrame:
    """``(label_id, word)`` for label ids 0..count-1: the word ``stretched`` to ``width``, or as it is for None."""
    validate_label_params(count, width)
    word = F.col("word") if width is None else stretched("word", width)
    return (vocabulary.where(F.col("word_id") < count)
            .select(F.col("word_id").cast("int").alias("label_id"), word.alias("word")))


def label_id(bucket: Column, count: int) -> Column:
    """Buckets 0..count-2 keep their number; everything else (negative, too big, null) is count-1."""
    return F.when((bucket >= 0) & (bucket <= count - 2), bucket).otherwise(F.lit(count - 1)).cast("int")


def bucket_label(df: DataFrame, bucket_col: str, vocabulary: DataFrame, count: int = 50, width: int | None = 10,
                 name: str = "word") -> DataFrame:
    """Append ``name``: the vocabulary label of a signed bucket, of a fixed width unless that is None.

    The label set has at most 101 rows, so it is broadcast; the join adds
    no shuffle of the input.
    """
    return label_words(df.withColumn("_label_id", label_id(F.col(bucket_col), count)), "_label_id", vocabulary, count, width, name)


def label_words(df: DataFrame, id_col: str, vocabulary: DataFrame, count: int, width: int | None, name: str = "word") -> DataFrame:
    """Replace the label ids in ``id_col`` by ``name``, the labels themselves, as the last column."""
    labels = label_table(vocabulary, count, width).withColumnRenamed("word", name)
    return df.join(F.broadcast(labels), df[id_col] == labels["label_id"], "left").drop(id_col, "label_id")


def stand_in_bucket(value_col: str = "value") -> Column:
    """Repeatable signed bucket used in place of the random one: ((value div 100) % 99) - 49."""
    return F.expr(f"CAST((({value_col} div 100) % 99) - 49 AS INT)")


def synthetic_keys(ticks: DataFrame, modulus: int = 100, buckets: int = 50, seed: int = 0,
                   value_col: str = "value") -> DataFrame:
    """Add ``mod`` = value % modulus and ``bucket``, a skewed signed random bucket.

    bucket = trunc(1000 * z) % buckets with z a seeded standard normal draw
    and a remainder that keeps the dividend's sign, so about half the rows
    are negative. The draw depends on partitioning, so it is repeatable
    only for a fixed layout.
    """
    return ticks.select(F.col(value_col), (F.col(value_col) % modulus).alias("mod"),
                        gaussian_bucket(buckets, seed).alias("bucket"))


def gaussian_bucket(buckets: int = 50, seed: int = 0) -> Column:
    """trunc(1000 * z) % buckets for a seeded standard normal z; the sign of the dividend is kept."""
    return ((F.randn(seed) * 1000).cast("int") % buckets).cast("int")


def offset_columns(df: DataFrame, base: Column | str, count: int = 20, prefix: str = "mod_ex_") -> DataFrame:
    """Add ``<prefix>i`` = base + i for i = 1..count in one projection."""
    col = F.col(base) if isinstance(base, str) else base
    return df.withColumns({f"{prefix}{i}": col + F.lit(i) for i in range(1, count + 1)})
