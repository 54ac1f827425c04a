"""Find phrases whose words stand together far more often than their parts do elsewhere."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedpulse.llm.sketch import CountLevels, count_levels
from feedpulse.llm.words import Words, mix64, split_words, text_slices
from feedpulse.session import checkpointed

MOST_WORDS = 4
LEAST_COUNT = 30
CONTAINED_PCT = 80
TOP = 2000
SCORE_SCALE = 2_000_000
TRIGGER = 64  # one in so many words begins a chunk, besides the first of each piece
SALTS = 64  # parts of a language that are ranked on their own first

_U64 = np.uint64
# Upper case to lower case, tabs to spaces, and everything that ends a piece to line ends.
_CLEANED = np.arange(256, dtype=np.uint8)
_CLEANED[65:91] += 32
_CLEANED[9] = 32
_CLEANED[list(b".,;:!?\n\x0b\x0c\r")] = 10


def _joined(words: Words) -> tuple[bytes, np.ndarray]:
    """All words with one space after each, and where each begins there, with the end at last."""
    lengths = words.end - words.start + 1
    at = np.append(0, np.cumsum(lengths))
    source = np.arange(at[-1]) + np.repeat(words.start - at[:-1], lengths)
    body = np.append(words.data, np.uint8(32))[source]
    body[at[1:] - 1] = 32
    return body.tobytes(), at


def _chunks(texts: pa.Array, overlap: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Cut texts where their content says so: the chunks, how many words each owns, and its text.

    A chunk begins with every piece between marks and at words whose hash is a trigger, so equal
    passages are cut alike wherever they stand. It owns the words up to the next chunk and
    carries up to ``overlap`` more of the same piece.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, body = texts.buffers()
    if body is not None:
        cleaned = pa.py_buffer(_CLEANED[np.frombuffer(body, np.uint8)])
        texts = pa.Array.from_buffers(pa.large_string(), len(texts), [None, offsets, cleaned], offset=texts.offset)
    words = split_words(texts)
    n = len(words.code)
    if not n:
        return [], np.zeros(0, np.int64), np.zeros(0, np.int64)
    line = np.cumsum(words.data == 10)[words.start]
    opens = np.append(True, line[1:] != line[:-1])
    opens[words.first[:-1][words.first[:-1] < n]] = True
    piece_end = np.append(np.flatnonzero(opens)[1:], n)[np.cumsum(opens) - 1]
    begins = np.flatnonzero(opens | (mix64(words.code) % _U64(TRIGGER) == 0))
    own = np.diff(np.append(begins, n))
    end = np.minimum(begins + own + overlap, piece_end[begins])
    joined, at = _joined(words)
    chunks = [joined[a:b] for a, b in zip(at[begins].tolist(), (at[end] - 1).tolist())]
    return chunks, own, np.searchsorted(words.first, begins, side="right") - 1


def phrase_counts(documents: DataFrame, most_words: int = MOST_WORDS, least: int = LEAST_COUNT, sketch_bits: int = 28) -> tuple[DataFrame, DataFrame]:
    """Exact counts of all phrases of up to ``most_words`` words that occur ``least`` times or more in their language.

    Returns (``lang``, ``phrase``, ``n_words``, ``count``) and the number of all words of each
    language (``lang``, ``n``). Phrases never reach over ``.,;:!?`` or a line end.

    Texts become chunks first, cut by content, so a passage that stands in many documents is
    one entry of a dictionary with its frequency. Phrases are counted in distinct chunks only,
    times their frequency; one that lies in two chunks belongs to the chunk that owns its first
    word. Sketches of fixed size tell which phrases may reach ``least``, first those of one and
    two words, then the longer ones made of such pairs. Only those are spelled out and counted
    exactly.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                chunks, own, row = _chunks(rows["text"], most_words - 1)
                columns = [rows["lang"].take(pa.array(row)), pa.array(chunks, pa.binary()).cast(pa.string()), pa.array(own)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "text", "own"])

    chunks = (
        documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
        .mapInArrow(parse, "lang string, text string, own long")
        .groupBy("lang", "text", "own")
        .count()
    )
    dictionary = checkpointed(chunks)

    def phrases(rows: pa.RecordBatch, sizes: range, pairs: CountLevels | None) -> Iterator[tuple[int, Words, np.ndarray, np.ndarray, np.ndarray]]:
        """For each number of words: that number, the chunks' words, and the hash, chunk and first
        word of each phrase owned. Longer phrases come only if all their pairs may be frequent."""
        words = split_words(rows["text"])
        own = np.asarray(rows["own"])
        coded = rows["lang"].dictionary_encode()
        lang_codes = np.array([_hash_text(x) for x in coded.dictionary.to_pylist()], _U64)[np.asarray(coded.indices)]
        rare_pairs = None
        for size in sizes:
            hashes, at = words.windows(size)
            row = np.repeat(np.arange(len(own)), np.diff(at))
            place = np.arange(len(hashes)) - at[row]
            hashes, first = mix64(hashes ^ lang_codes[row]), words.first[row] + place
            chosen = place < own[row]
            if size == 2 and pairs:
                rare = np.zeros(len(words.code) + 1, np.int64)
                rare[first + 1] = ~pairs.at_least(hashes, least)
                rare_pairs = np.cumsum(rare)
            if size > 2:
                chosen &= rare_pairs[first + size - 1] == rare_pairs[first]
            yield size, words, hashes[chosen], row[chosen], first[chosen]

    def sketched(sizes: range, pairs: Broadcast[CountLevels] | None) -> Broadcast[CountLevels]:
        def repeated_hashes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            for rows in text_slices(batch):
                times = np.minimum(np.asarray(rows["count"]), least)
                for size, _, hashes, row, _ in phrases(rows, sizes, pairs and pairs.value):
                    if not pairs or size > 2:
                        yield np.repeat(hashes, times[row])

        return documents.sparkSession.sparkContext.broadcast(count_levels(dictionary, repeated_hashes, (least,), sketch_bits))

    short = sketched(range(1, 3), None)
    long = sketched(range(2, most_words + 1), short)

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                times = np.asarray(rows["count"])
                for size, words, hashes, row, first in phrases(rows, range(1, most_words + 1), short.value):
                    likely = (long if size > 2 else short).value.at_least(hashes, least)
                    row, first = row[likely], first[likely]
                    # Words of a chunk are joined by single spaces already.
                    text = words.data.tobytes()
                    found = [text[a:b] for a, b in zip(words.start[first].tolist(), words.end[first + size - 1].tolist())]
                    table = pa.table({"lang": rows["lang"].take(pa.array(row)), "phrase": pa.array(found, pa.binary()), "count": times[row]})
                    table = table.group_by(["lang", "phrase"], use_threads=False).aggregate([("count", "sum")])
                    yield from pa.table(
                        {
                            "lang": table["lang"],
                            "phrase": table["phrase"].cast(pa.string()),
                            "n_words": pa.array(np.full(len(table), size, np.int32)),
                            "count": table["count_sum"],
                        }
                    ).to_batches()

    counts = (
        dictionary.mapInArrow(spelled, "lang string, phrase string, n_words int, count long")
        .groupBy("lang", "phrase", "n_words")
        .agg(F.sum("count").alias("count"))
        .where(F.col("count") >= least)
    )
    return checkpointed(counts), dictionary.groupBy("lang").agg(F.sum(F.col("own") * F.col("count")).alias("n"))


def _hash_text(text: str) -> int:
    """A 64-bit hash of a short text that is the same in every process."""
    code = np.array([len(text)], _U64)
    for byte in text.encode():
        code = mix64(code ^ _U64(byte))
    return int(code[0])


def collocations(documents: DataFrame, top: int = TOP, least: int = LEAST_COUNT, contained_pct: int = CONTAINED_PCT) -> DataFrame:
    """The ``top`` phrases of 2 to 4 words of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``a`` counts the phrase. It is cut in two where that makes the best case against it:
    ``l`` and ``r`` count the parts, and ``score`` is the floor of ``SCORE_SCALE * a / (l + r)``,
    the lowest of all cuts; the first one of equals counts. Phrases that mostly occur inside one
    longer phrase (``contained_pct`` of the time or more) are left out. ``n`` counts all words of
    the language. A null ``lang`` is ``und``; a null text has no words. All numbers are exact.
    """
    counts, totals = phrase_counts(documents, least=least)
    phrases = counts.where("n_words > 1").select("lang", "phrase", "n_words", F.col("count").alias("a"))
    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, n_words - 1)"))).select(
        "*",
        F.expr("substring_index(phrase, ' ', k)").alias("first"),
        F.expr("substring_index(phrase, ' ', k - n_words)").alias("rest"),
    )
    left = counts.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r"))
    # Both parts of a frequent phrase are at least as frequent, so they are always found.
    score = F.expr(f"cast({SCORE_SCALE} as decimal(10,0)) * cast(a as decimal(20,0)) div cast(l + r as decimal(20,0))")
    scored = (
        cuts.join(left, ["lang", "first"])
        .join(right, ["lang", "rest"])
        .select("lang", "phrase", "a", F.struct(score.alias("score"), "k", "l", "r").alias("cut"))
    )
    # The longer phrases that each shorter one lies in.
    inner = """explode(flatten(transform(sequence(2, n_words - 1), size ->
        transform(sequence(1, n_words - size + 1), at -> array_join(slice(words, at, size), ' ')))))"""
    inside = (
        phrases.where("n_words > 2")
        .withColumn("words", F.split("phrase", " "))
        .select("lang", F.expr(inner).alias("phrase"), F.col("a").alias("longer"))
    )
    judged = (
        scored.unionByName(inside, allowMissingColumns=True)
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("a"), F.min("cut").alias("cut"), F.max("longer").alias("longer"))
        .where(f"longer is null or 100 * longer < {contained_pct} * a")
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)).alias("salt"))
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Each part of a language hands on its best only, so a large language isn't sorted in one task.
    best = judged.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "salt").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of every language of the documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
