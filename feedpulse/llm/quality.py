"""Line-first cleaning: drop failing lines, then reject documents that lose too much text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.words import WORD, words

MIN_WORDS = 50
MAX_REPEATED_WORDS_PCT = 50
MAX_LOST_PCT = 40  # share of a document's characters that failing lines may hold

SYMBOLS = r"[^#*$%&|<>]+"
# A line of running text has little of these signs; three or more separators make a menu.
NOT_NOISE = r"[^#*$%&|<>{}\\~^=+_@!?»›•·]+"
NOT_SEPARATOR = r"[^|»›•·]+"
MAX_NOISE_PCT = 10
MENU_SEPARATORS = 3
# A longer line must end as a sentence does; closing quotes or brackets may follow.
LONG_LINE_CHARS = 120
SENTENCE_END = r"[.!?…:;。！？؟।]"
# Phrases of site notices in English, French, German and Spanish.
NOTICES = (
    r"cookie (policy|settings)|accept (all )?cookies|enable javascript|privacy policy|terms of (use|service)",
    r"all rights reserved|sign (in|up) (to|for)|subscribe to our|share (this|on) (facebook|twitter)|lorem ipsum",
    r"accepter (tous )?les cookies|gestion des cookies|activer javascript|politique de confidentialité|mentions légales",
    r"conditions (générales )?d['’]utilisation|tous droits réservés|abonnez-vous à|partager sur (facebook|twitter)",
    r"(alle )?cookies akzeptieren|cookie-einstellungen|javascript aktivieren|datenschutzerklärung|nutzungsbedingungen",
    r"alle rechte vorbehalten|newsletter abonnieren|auf (facebook|twitter) teilen",
    r"aceptar (todas )?las cookies|política de (cookies|privacidad)|active javascript|aviso legal|(términos|condiciones) de uso",
    r"todos los derechos reservados|suscríbete a|compartir en (facebook|twitter)",
)
NOTICE = rf"(?iu)(?<!\p{{L}})({'|'.join(NOTICES)})(?!\p{{L}})"
LONGEST_NOTICE_CHARS = 200


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(found: Column, window: int = 3) -> Column:
    """Words inside a window of ``window`` words whose sequence occurs twice or more.

    A sort of numbers that hold part of a window's hash and its position brings equal windows
    together; the few windows next to an equal number are then compared as texts.
    """
    low = (1 << 31) - 1  # the bits of a position
    high = ((1 << 63) - 1) ^ low

    def near_equal(keys: Column) -> Column:
        def same(x: Column, i: Column) -> Column:
            return x.bitwiseXOR(F.get(keys, i)) <= low

        return F.filter(keys, lambda x, i: same(x, i + 1) | same(x, i - 1))

    def covered(windows: Column) -> Column:
        def same(x: Column, i: Column) -> Column:
            return x["words"] == F.get(windows, i)["words"]

        repeated = F.filter(windows, lambda x, i: same(x, i + 1) | same(x, i - 1))
        return F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda x: F.sequence(x["at"], x["at"] + (window - 1))))))

    def count(all_words: Column) -> Column:
        keys = F.transform(
            all_words,
            lambda word, i: F.xxhash64(word, *(F.get(all_words, i + k) for k in range(1, window)))
            .bitwiseAND(F.lit(high))
            .bitwiseOR(i.cast("long")),
        )
        complete = F.slice(keys, 1, F.greatest(F.size(all_words) - (window - 1), F.lit(0)))
        suspects = _let(F.sort_array(complete), near_equal)

        def as_text(key: Column) -> Column:
            at = key.bitwiseAND(F.lit(low)).cast("int")
            return F.struct(F.slice(all_words, at + 1, window).alias("words"), at.alias("at"))

        return _let(F.sort_array(F.transform(suspects, as_text)), covered)

    return _let(found, count).cast("long")


def line_passes(line: Column) -> Column:
    """Whether a line reads as running text rather than as symbols, a menu or a notice."""
    quiet = _let(
        F.regexp_replace(line, NOT_NOISE, ""),
        lambda noise: (F.length(noise) * 100 <= F.length(line) * MAX_NOISE_PCT)
        & (F.length(F.regexp_replace(noise, NOT_SEPARATOR, "")) < MENU_SEPARATORS),
    )
    ended = (F.length(line) < LONG_LINE_CHARS) | F.substring(F.rtrim(line), -4, 4).rlike(SENTENCE_END)
    return quiet & ended & ~((F.length(line) < LONGEST_NOTICE_CHARS) & line.rlike(NOTICE))


def judge(text: Column) -> Column:
    """A struct of a text's counts, whether it is kept, and its lines that pass.

    A null or blank text has no words and is rejected.
    """
    whole = F.coalesce(text, F.lit(""))

    def measures(found: Column, lines: Column) -> Column:
        worded = F.filter(lines, lambda x: x.rlike(WORD))
        return F.struct(
            F.size(found).cast("long").alias("n_words"),
            F.length(F.array_join(found, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(whole, SYMBOLS, "")).cast("long").alias("n_symbols"),
            (F.size(worded) - F.size(F.array_distinct(worded))).cast("long").alias("n_dup_lines"),
            repeated_words(found).alias("n_repeat_words"),
            F.array_join(F.filter(lines, line_passes), "\n").alias("clean_text"),
        )

    def verdict(m: Column) -> Column:
        base_failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_WORDS_PCT * m["n_words"])
        lost = F.length(whole) - F.length(m["clean_text"])
        return m.withField("base_failed", base_failed).withField(
            "kept", ~base_failed & (100 * lost <= MAX_LOST_PCT * F.length(whole))
        )

    return _let(_let(words(text), lambda w: _let(F.split(whole, "\n"), lambda lines: measures(w, lines))), verdict)


def clean_documents(documents: DataFrame) -> DataFrame:
    """The documents worth keeping, without their failing lines; columns as given."""
    # Exploding one struct computes it once for both the filter and the new text.
    judged = documents.select(F.struct("*").alias("document"), F.explode(F.array(judge(F.col("text")))).alias("judged"))
    clean = F.col("judged.clean_text")
    changed = {"text": clean, "n_chars": F.length(clean).cast("long")}
    return judged.where("judged.kept").select(*[changed.get(c, F.col("document")[c]).alias(c) for c in documents.columns])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether it is kept."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    judged = documents.select("doc_id", F.explode(F.array(judge(F.col("text")))).alias("_judged"))
    return judged.select("doc_id", "_judged.*").drop("clean_text")
