"""Find credentials in texts: known forms, and strings too random to be words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The known forms: kind, pattern, group whose length counts, least length.
FORMS = [
    (
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]

WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
# Character classes of candidates and the bits per character that a window must reach.
CLASSES = [
    (r"^[0-9]+$", None),
    (r"^[0-9A-Fa-f]+$", 3.0),
    (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])", 3.6),
    (r"^(?=.*[0-9])(?=.*[A-Za-z])", 3.8),
]
# Random-looking strings that are no secrets: UUIDs, subresource hashes, samples, paths of words.
ALLOWED = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|^sha(256|384|512)-|example|sample|placeholder|x{6}|0123456789"
    r"|abcdefgh|^/?([a-z]+[/_=-])+([a-z]+|[0-9]+)/?$"
)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches of a pattern, left to right: ``start``, ``end`` in characters, ``value`` of the group.

    The texts between the matches give the positions.
    """

    def located(between: Column, whole: Column, value: Column) -> Column:
        def step(found: Column, i: Column) -> Column:
            before = F.coalesce(F.get(found, F.size(found) - 1)["end"], F.lit(0))
            start = before + F.length(F.get(between, i))
            span = F.struct(
                start.alias("start"), (start + F.length(F.get(whole, i))).alias("end"), F.get(value, i).alias("value")
            )
            return F.concat(found, F.array(span))

        none = F.array().cast("array<struct<start:int,end:int,value:string>>")
        return F.aggregate(F.sequence(F.lit(0), F.size(whole) - 1), none, step)

    found = _let(
        F.split(text, pattern, -1),
        lambda between: _let(
            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
            lambda whole: _let(
                F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), lambda value: located(between, whole, value)
            ),
        ),
    )
    return F.when(text.rlike(pattern), found).otherwise(F.array())


def window_entropy(value: Column, size: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``size`` characters in a row.

    Each step adds one character's count and takes one away, so only two terms of the sum change.
    """

    def term(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(F.greatest(n, F.lit(1)))).otherwise(0.0)

    def count(window: Column, char: Column) -> Column:
        return F.length(window) - F.length(F.replace(window, char, F.lit("")))

    def step(state: Column, i: Column) -> Column:
        window = F.substring(value, F.greatest(i - size, F.lit(1)), F.least(i - 1, F.lit(size)))
        added = F.substring(value, i, F.lit(1))
        more = _let(count(window, added), lambda n: term(n + 1) - term(n))
        gone = F.substring(value, i - size, F.lit(1))
        less = _let(count(F.concat(window, added), gone), lambda n: term(n) - term(n - 1))
        total = state["total"] + more - F.when(i > size, less).otherwise(0.0)
        return _let(
            total,
            lambda t: F.struct(
                t.alias("total"),
                F.when(i >= size, F.greatest(state["best"], F.log2(F.lit(size)) - t / size))
                .otherwise(state["best"])
                .alias("best"),
            ),
        )

    start = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
    return F.aggregate(F.sequence(F.lit(1), F.length(value)), start, step, lambda s: s["best"])


def _is_random(value: Column) -> Column:
    """Whether a window of the string reaches the entropy its character class asks for."""
    least = None
    for pattern, bits in CLASSES:
        least = (F if least is None else least).when(value.rlike(pattern), F.lit(bits).cast("double"))
    return F.when(least.isNotNull() & ~value.rlike(ALLOWED), window_entropy(value) >= least).otherwise(False)


def find_secrets(text: Column) -> Column:
    """Spans of secrets in a text, by start: an array of ``start``, ``kind``, ``end``.

    Kinds are ``assign``, ``access``, ``hex`` for the known forms and ``entropy`` for other
    random strings that touch none of them. A null text has no secrets.
    """
    whole = F.coalesce(text, F.lit(""))

    def spans(found: Column, order: int) -> Column:
        return F.transform(found, lambda m: F.struct(m["start"], F.lit(order).alias("order"), m["end"]))

    def long_enough(least: int):
        return lambda m: F.length(m["value"]) >= least

    known = F.concat(
        *(
            spans(F.filter(matches(whole, pattern, group), long_enough(least)), order)
            for order, (_, pattern, group, least) in enumerate(FORMS)
        )
    )

    def with_random(base: Column) -> Column:
        random = F.filter(
            matches(whole, CANDIDATE),
            lambda m: _is_random(m["value"])
            & ~F.exists(base, lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])),
        )
        return F.concat(base, spans(random, len(FORMS)))

    kinds = F.array(*(F.lit(form[0]) for form in FORMS), F.lit("entropy"))
    return F.transform(
        F.sort_array(_let(known, with_random)),
        lambda s: F.struct(s["start"], F.get(kinds, s["order"]).alias("kind"), s["end"]),
    )


def scan_documents(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets`` of every document, as found by :func:`find_secrets`."""
    return documents.select("doc_id", F.explode(F.array(find_secrets(F.col("text")))).alias("secrets"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts of the known forms, their digest, and all spans as text."""
    found = scan_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))

    def text(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id",
        *(count(form[0]) for form in FORMS),
        F.sha2(text(base), 256).alias("base_sha256"),
        text(F.col("secrets")).alias("spans"),
        count("entropy"),
    )
