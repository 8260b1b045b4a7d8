"""Line-first cleaning: judge every line, drop the bad ones, then judge the document.

A document that loses too much of its text to the line rules isn't worth
keeping; one that loses little stays, without the bad lines.  Whole-text counts
(too few words, too much repetition) reject a document before its lines matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.columns import WORD, let, words_of

SYMBOLS = r"[#*$%&|<>]"
SEPARATOR = "[|»›•·→]"
# Phrases of page furniture and notices; a short line that has one is boilerplate.
BOILERPLATE = (
    "all rights reserved", "privacy policy", "terms of use", "terms of service", "cookie", "javascript",
    "click here", "read more", "sign up", "log in", "subscribe", "newsletter", "share this", "copyright",
    "alle rechte vorbehalten", "datenschutz", "impressum", "tous droits réservés", "mentions légales",
    "todos los derechos reservados", "política de privacidad", "aviso legal",
)


def repeated_words(words: Column) -> Column:
    """Number of words that stand in a run of three words found twice or more."""

    def width(starts: Column) -> Column:
        return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda p: F.array(p, p + 1, p + 2)))))

    def covered(runs: Column) -> Column:
        def same(r: Column, i: Column, j: Column) -> Column:
            return F.coalesce(F.get(r, i)["h"] == F.get(r, j)["h"], F.lit(False))

        def by_sorting(r: Column) -> Column:
            hits = F.filter(F.sequence(F.lit(0), F.size(r) - 1), lambda i: same(r, i, i - 1) | same(r, i, i + 1))
            return width(F.transform(hits, lambda i: F.get(r, i)["i"]))

        def by_value(found: Column) -> Column:
            # A few repeated runs are looked up one by one; many are found next to each other after a sort.
            return F.when(
                F.size(found) <= 24,
                width(F.filter(F.transform(runs, lambda h, i: F.when(F.array_contains(found, h), i)), F.isnotnull)),
            ).otherwise(let(F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), by_sorting))

        repeated = let(F.sort_array(runs), lambda r: F.array_distinct(F.filter(r, lambda h, i: h == F.get(r, i - 1))))
        return let(repeated, by_value)

    def runs_of(w: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
        )

    def count(w: Column) -> Column:
        return F.when(
            F.size(w) >= 3,
            let(runs_of(w), lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(0)),
        ).otherwise(0)

    return let(words, count)


def line_passes(line: Column) -> Column:
    """Whether a line with words is running text.

    It fails if no sentence ends in it or a tenth of it is symbols
    (punctuation), if separators stand between most of its words (navigation),
    or if it is short and names a notice or a page control (boilerplate).
    """
    # Sentence ends of Latin, CJK, Arabic, Urdu, Indic, Armenian, Ethiopic, Burmese and Khmer texts; Thai and Lao have none.
    sentence = line.rlike(r"""[.!?…。！？:;؟؛۔।॥։።။។]["'”’»)\]]*(?:\s|$)|[\p{IsThai}\p{IsLao}]{8}""")
    symbols = line.rlike(SYMBOLS) & (F.regexp_count(line, F.lit(SYMBOLS)) * 10 >= F.length(line))
    separated = line.rlike(f"(?:{SEPARATOR}[^|»›•·→]*){{3}}") & (
        F.regexp_count(line, F.lit(SEPARATOR)) * 4 >= F.regexp_count(line, F.lit(WORD))
    )
    notice = (F.length(line) <= 100) & line.rlike("(?iu)" + "|".join(BOILERPLATE))
    return sentence & ~symbols & ~separated & ~notice


def judge_documents(
    docs: DataFrame, min_words: int = 50, max_repeated: float = 0.5, max_lost: float = 0.3
) -> DataFrame:
    """Add the counts, ``clean_text`` and the verdict ``kept`` to every row of ``docs``.

    New columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``clean_text`` (the text without failing
    and repeated lines) and ``kept``; columns of these names are replaced.  A null
    text has no words, stays null and isn't kept; repeated rows are judged alike.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.split(text, "\n", -1)
    words = F.col("_words")
    counted = docs.withColumn("_words", words_of(text)).withColumns({
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": let(
            F.filter(lines, lambda x: x.rlike(WORD)), lambda x: F.size(x) - F.size(F.array_distinct(x))
        ).cast("long"),
        "n_repeat_words": repeated_words(words).cast("long"),
        "clean_text": F.when(
            F.col("text").isNotNull(), F.array_join(F.array_distinct(F.filter(lines, line_passes)), "\n")
        ),
    }).drop("_words")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    left = F.length(F.coalesce("clean_text", F.lit("")))
    return counted.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (left >= (1 - max_lost) * F.length(text))
    )
