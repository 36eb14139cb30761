"""Quality rules whose thresholds follow the data, per language and source.

Four shape measures of each text are compared with what is usual among texts of the same
language and source. What is usual comes from mergeable quantile sketches: one sketch per
group, built where the rows are and merged, so a source with a third of all rows costs no
more than others. A text fails when a measure lies far outside its group's middle half.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The measures that are judged, and the least distance from the quartile that counts as far.
MEASURES = {"word_length": 0.5, "symbol_share": 0.05, "dup_line_share": 0.3, "repeat_share": 0.3}
REACH = 6.0  # how many times the distance between the quartiles is far
LEAN = 20  # a group of so many texts counts as much as all texts of its language


_SPACE = r" \t-\r"


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of each whole text.

    Words are separated by space and ASCII controls 9 to 13. Repeated words are those in
    three-word windows that occur twice or more in the text. Null counts as no words.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    words = F.array_remove(F.split(body, f"[{_SPACE}]+"), "")
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(f"[^{_SPACE}]"))
    last = F.greatest(F.size("_words") - 2, F.lit(0))
    hashes = F.transform(F.arrays_zip(*[F.slice("_words", i, last) for i in (1, 2, 3)]), lambda w: F.xxhash64(w))
    # Only texts with a repeated window need to know where their windows are.
    placed = F.sort_array(F.transform(F.col("_hashes"), lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    repeated = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    twice = F.filter(F.col("_windows"), lambda w, i: F.coalesce(
        (w["h"] == F.get(F.col("_windows"), i - 1)["h"]) | (w["h"] == F.get(F.col("_windows"), i + 1)["h"]),
        w["h"] == F.get(F.col("_windows"), i - 1)["h"], w["h"] == F.get(F.col("_windows"), i + 1)["h"]))
    covered = F.aggregate(  # windows overlap: each adds the words after the last one's end
        F.sort_array(F.transform(F.col("_twice"), lambda w: w["at"])),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda s, at: F.struct((at + 3).alias("end"), (s["n"] + at + 3 - F.greatest(s["end"], at)).alias("n")),
        lambda s: s["n"])
    return (docs.withColumn("_words", words)
            .withColumn("n_words", F.size("_words").cast("bigint"))
            .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("bigint"))
            .withColumn("n_symbols",
                        (F.length(body) - F.length(F.regexp_replace(body, "[#*$%&|<>]", ""))).cast("bigint"))
            .withColumn("_lines", lines)
            .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"))
            .withColumn("_hashes", hashes)
            .withColumn("_windows", F.when(repeated, placed))
            .withColumn("_twice", F.when(F.col("_windows").isNotNull(), twice))
            .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("bigint"))
            .drop("_words", "_lines", "_hashes", "_windows", "_twice"))


def judge(measured: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to the output of ``text_measures`` with ``lang`` and ``source``.

    ``base_failed``: under 50 words, or over half of them repeated. Others are kept unless a
    measure is further from its group's quartile than ``REACH`` times the distance between
    the quartiles. The least distances in ``MEASURES`` only keep texts apart from outliers where
    most have the same value, so that the quartiles are equal. The smaller a group, the more its quartiles
    lean towards those of its language. Null languages and sources are groups like any other; an
    empty table gives no rows.
    """
    words = F.greatest(F.col("n_words"), F.lit(1))
    measured = (measured
                .withColumn("word_length", F.col("word_chars") / words)
                .withColumn("symbol_share", F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)))
                .withColumn("dup_line_share", F.col("n_dup_lines") / words)
                .withColumn("repeat_share", F.col("n_repeat_words") / words)
                .withColumn("base_failed", (F.col("n_words") < 50)
                            | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))))
    groups = measured.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("_n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES])
    languages = groups.groupBy("lang").agg(*[F.kll_merge_agg_double(m).alias(f"_all_{m}") for m in MEASURES])
    limits = groups.alias("g").join(languages.alias("l"), F.col("g.lang").eqNullSafe(F.col("l.lang")))
    fences = []
    for m, least in MEASURES.items():
        own = F.col("_n") / (F.col("_n") + LEAN)
        low, high = (own * F.kll_sketch_get_quantile_double(F.col(m), F.lit(q))
                     + (1 - own) * F.kll_sketch_get_quantile_double(F.col(f"_all_{m}"), F.lit(q)) for q in (0.25, 0.75))
        reach = F.greatest(F.lit(least), REACH * (high - low))
        fences += [(low - reach).alias(f"_low_{m}"), (high + reach).alias(f"_high_{m}")]
    limits = limits.select(F.col("g.lang").alias("_lang"), F.col("g.source").alias("_source"), *fences)
    usual = F.lit(True)
    for m in MEASURES:
        usual = usual & F.col(m).between(F.col(f"_low_{m}"), F.col(f"_high_{m}"))
    return (measured.join(limits, F.col("lang").eqNullSafe(F.col("_lang"))
                          & F.col("source").eqNullSafe(F.col("_source")), "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(False)))
            .drop("_lang", "_source", *[f"_{side}_{m}" for m in MEASURES for side in ("low", "high")]))
