"""Transliteration of any script to ASCII, using the ICU library that ships with Spark."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.functions.text import is_ascii
from martsmith.operators.joins import lookup_join
from martsmith.session import materialize

ICU_TRANSFORM = "NFKC; Any-Latin; Latin-ASCII; NFD; [[:Mark:][:Format:]] Remove"

# Placeholder for characters that have no Latin transliteration.
REPLACEMENT_CHAR = "?"

# Tokens transliterated as a unit: a Greek digraph, a kana with its modifying small kana and length
# mark, or any character with its vowel signs. Accents do not affect the transliteration.
_UNIT_PATTERN = (
    r"(?s)(?iu:[αεηο][υύ]|γ[γκξχ])"
    r"|[っッ]?[\p{IsHiragana}\p{IsKatakana}][ぁぃぅぇぉゃゅょァィゥェォャュョ]?ー?"
    r"|\p{L}[\p{M}&&\P{IsInherited}]{1,3}|."
)


def with_transliteration(df: DataFrame, output_col: str, text_col: str) -> DataFrame:
    """Add ``text_col`` transliterated to ASCII: Велория becomes Veloria, and ニッポン becomes nippon.

    Only distinct non-ASCII strings are split, into tokens of one to four characters. ICU is called
    once per distinct token, and each script has a limited number of those.
    """
    non_ascii = materialize(
        df.select(text_col).filter(~is_ascii(F.col(text_col))).distinct()
    )
    exploded_tokens = F.posexplode(
        F.regexp_extract_all(text_col, F.lit(_UNIT_PATTERN), 0)
    )
    tokens = non_ascii.select(text_col, exploded_tokens.alias("place", "unit"))
    vocabulary = tokens.select("unit").distinct().toArrow()["unit"].to_pylist()
    transliterated = (
        tokens.join(_build_transliteration_table(df.sparkSession, vocabulary), "unit")
        .groupBy(text_col)
        .agg(F.sort_array(F.collect_list(F.struct("place", "reading"))).alias("parts"))
        .select(text_col, F.array_join("parts.reading", "").alias(output_col))
    )
    return lookup_join(df, transliterated, [text_col]).withColumn(
        output_col, F.coalesce(output_col, text_col)
    )


def _build_transliteration_table(
    spark: SparkSession, vocabulary: list[str]
) -> DataFrame:
    icu = getattr(spark._jvm, "com.ibm.icu.text.Transliterator").getInstance(
        ICU_TRANSFORM
    )

    def transliterate(token: str) -> str:
        latin = token if token.isascii() else icu.transliterate(token)
        return latin.encode("ascii", "ignore").decode() or (
            REPLACEMENT_CHAR if latin else ""
        )

    columns = {
        "unit": vocabulary,
        "reading": [transliterate(token) for token in vocabulary],
    }
    return spark.createDataFrame(
        pa.table(
            {name: pa.array(values, pa.string()) for name, values in columns.items()}
        )
    )
