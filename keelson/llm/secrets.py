"""Find credentials in documents, by pattern and by entropy.

Three patterns catch assignments of a secret, access keys and long hexadecimal
strings. Any other long run of key characters is judged by the Shannon entropy
of its most random window: the window slides over the string while the counts of its characters are kept up to date, and the highest value
is compared with the limit of the string's character class. Strings that look
random but are harmless (the allow-list, and paths made of words) are passed over.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.common import let, read_table

ASSIGNED = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"([A-Za-z0-9+/_.=-]+)")
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "entropy")

# Whole runs of key characters, at least one window long.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
WINDOW = 20
# Bits per character above which a window counts as random, by character class.
# A random window of 20 has about 3.4 bits over 16 symbols and 4.1 over 64.
# Names made of several words, such as those of functions, reach 3.9.
HEX_LIMIT, TEXT_LIMIT, NAME_LIMIT = 3.1, 3.7, 4.0
# Words, abbreviations and numbers in names and paths have this many characters
# on average or more; in random strings such pieces have about two.
PIECE = r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+"
PIECE_LENGTH = 3
PATH = r"^/|/.*/.*/"
# Harmless: numbers and dates, UUIDs, placeholders.
ALLOWED = (r"^[0-9+/_=-]+$"
           r"|^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
           r"|(?i)example|placeholder|xxxx|0123456789|abcdefgh")

# Numbers run through at a time.
BLOCK = 256
SPAN = "struct<start: int, kind: int, end: int>"


def _running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running sums, or another associative ``combine``, of an array of numbers
    from 0 up. Blocks are run through on their own first, so that the time
    follows the length of the array and not its square."""
    def run(values: Column) -> Column:
        start = F.struct(F.lit(0).alias("last"), F.array().cast("array<int>").alias("all"))
        return F.aggregate(values, start, lambda s, x: let(combine(s["last"], x), lambda last: F.struct(
            last.alias("last"), F.concat(s["all"], F.array(last)).alias("all"))), lambda s: s["all"])

    def joined(blocks: Column) -> Column:
        ends = F.transform(blocks, lambda b: F.element_at(b, -1))
        return let(run(ends), lambda before: F.flatten(F.transform(blocks, lambda b, i: F.when(i == 0, b).otherwise(
            F.transform(b, lambda x: combine(F.get(before, i - 1), x))))))

    split = F.transform(F.sequence(F.lit(0), F.size(numbers) - 1, F.lit(BLOCK)),
                        lambda at: run(F.slice(numbers, at + 1, BLOCK)))
    return F.when(F.size(numbers) == 0, F.array().cast("array<int>")).otherwise(let(split, joined))


def _found(text: Column, pattern: str, kind: int, group: int = 0, least: int = 0) -> Column:
    """Spans of the pattern's matches whose ``group`` has ``least`` characters.

    The pieces between matches and the matches themselves add up to the text,
    so running lengths give the positions.
    """
    none = F.array().cast(f"array<{SPAN}>")

    def place(lengths: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), lambda p: F.length(p))
        steps = let(gaps, lambda g: F.transform(lengths, lambda n, i: F.get(g, i) + n))
        return let(_running(steps, lambda a, b: a + b), lambda ends: F.transform(lengths, lambda n, i: F.struct(
            (F.get(ends, i) - n).alias("start"), F.lit(kind).alias("kind"), F.get(ends, i).alias("end"))))

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    spans = let(F.transform(matches, lambda m: F.length(m)),
                lambda n: F.when(F.size(n) == 0, none).otherwise(place(n)))
    if not least:
        return spans
    valued = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    return let(F.struct(spans.alias("s"), valued.alias("v")), lambda x: F.when(
        F.size(x["s"]) == 0, none).otherwise(
            F.filter(x["s"], lambda _, i: F.length(F.get(x["v"], i)) >= least)))


def window_entropy(string: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any ``window``
    characters in a row of an ASCII string at least that long."""
    weight = lambda n: F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0)
    codes = F.transform(F.split(string, ""), lambda c: F.ascii(c))
    counts = F.array_repeat(F.lit(0), 128)
    start = F.struct(counts.alias("counts"), F.lit(0.0).alias("total"), F.lit(float("inf")).alias("least"))

    def slide(codes: Column) -> Column:
        def step(s: Column, i: Column) -> Column:
            new, old = F.get(codes, i), F.when(i >= window, F.get(codes, i - window)).otherwise(-1)
            n_new, n_old = F.get(s["counts"], new), F.coalesce(F.get(s["counts"], old), F.lit(0))
            moved = F.when(new == old, 0.0).otherwise(
                weight(n_new + 1) - weight(n_new) + weight(n_old - 1) - weight(n_old))
            kept = F.when(new == old, s["counts"]).otherwise(F.transform(
                s["counts"], lambda n, k: n + (k == new).cast("int") - (k == old).cast("int")))
            return let(s["total"] + moved, lambda total: F.struct(
                kept.alias("counts"), total.alias("total"),
                F.when(i >= window - 1, F.least(s["least"], total)).otherwise(s["least"]).alias("least")))

        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, step,
                           lambda s: F.lit(math.log2(window)) - s["least"] / window)

    return let(codes, slide)


def _made_of_words(string: Column) -> Column:
    n = F.regexp_count(string, F.lit(PIECE))
    return (n > 1) & (F.length(F.regexp_replace(string, "[^A-Za-z0-9]", "")) >= PIECE_LENGTH * n)


def _random(string: Column) -> Column:
    limit = F.when(string.rlike("^[0-9a-fA-F]+$"), HEX_LIMIT).when(
        ~string.rlike("[0-9]") & _made_of_words(string), NAME_LIMIT).otherwise(TEXT_LIMIT)
    return window_entropy(string) >= limit


def _harmless_path(string: Column) -> Column:
    """Whether a string is a path of words, none of its parts being random.
    Random strings can hold slashes too."""
    return string.rlike(PATH) & _made_of_words(string) & ~F.exists(
        F.split(string, "/"), lambda part: (F.length(part) >= WINDOW) & ~_made_of_words(part) & _random(part))


def _covered(text: Column, spans: Column, cover: Callable[[Column, bool], Column]) -> Column:
    """The text with every span covered: by ``cover`` of a length and whether it
    starts a covered stretch or goes on with one. Spans are sorted by start."""
    def parts(reach: Column) -> Column:
        def part(s: Column, i: Column) -> Column:
            before = F.when(i == 0, 0).otherwise(F.get(reach, i - 1))
            return let(before, lambda at: F.concat(
                F.substring(text, at + 1, F.greatest(s["start"] - at, F.lit(0))),
                F.when(s["start"] < at, cover(F.greatest(s["end"] - at, F.lit(0)), False))
                .otherwise(cover(s["end"] - s["start"], True))))

        return F.concat(F.array_join(F.transform(spans, part), ""),
                        F.substring(text, F.element_at(reach, -1) + 1, F.length(text)))

    return let(_running(F.transform(spans, lambda s: s["end"]), F.greatest), parts)


def _random_strings(text: Column, known: Column) -> Column:
    """Strings of high entropy outside the ``known`` spans, which are blanked
    out first: a key next to a known one is judged by itself."""
    blanks = lambda n, first: F.repeat(F.lit(" "), n)
    rest = F.when(F.size(known) == 0, text).otherwise(_covered(text, known, blanks))
    return let(rest, lambda rest: F.filter(_found(rest, CANDIDATE, KINDS.index("entropy")), lambda s: let(
        F.substring(rest, s["start"] + 1, s["end"] - s["start"]),
        lambda c: ~c.rlike(ALLOWED) & _random(c) & ~_harmless_path(c))))


def secret_spans(text: Column) -> Column:
    """All spans found in a text: an array of (start, kind, end), in code
    points with the end exclusive, sorted by start and kind."""
    base = F.concat(_found(text, ASSIGNED, 0, group=1, least=6), _found(text, ACCESS_KEY, 1),
                    _found(text, HEX, 2))
    return let(F.array_sort(base), lambda known: F.array_sort(F.concat(known, _random_strings(text, known))))


def find_secrets(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """``docs`` with the spans of secrets in a column named by ``spans``; a
    missing text has none. Every row and every other column is kept."""
    return docs.withColumn(spans, secret_spans(F.coalesce(F.col(text), F.lit(""))))


def mask_secrets(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with every span replaced by ``mask``; overlapping spans are
    replaced together."""
    masks = lambda n, first: F.lit(mask if first else "")
    return F.when(F.size(spans) > 0, _covered(text, spans, masks)).otherwise(text)


def _joined(spans: Column) -> Column:
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Secrets per document of (doc_id, text), one row per input row.

    Returns doc_id, the number of each base kind, a digest of the base spans
    and all spans written as kind:start:end. A missing or empty text has none;
    other columns are ignored and an empty table gives no rows.
    """
    found = find_secrets(docs.select("doc_id", "text"))
    of_kind = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("bigint")
    base = F.filter("spans", lambda s: s["kind"] < KINDS.index("entropy"))
    return found.select("doc_id", of_kind(0).alias("n_assign"), of_kind(1).alias("n_access"),
                        of_kind(2).alias("n_hex"), F.sha2(_joined(base), 256).alias("base_sha256"),
                        _joined(F.col("spans")).alias("spans"))


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents of a data folder."""
    return secret_report(read_table(spark, data_dir, "documents"))
