"""Filter pages by their address: explicit rules first, then character models.

Addresses that a rule allows or blocks train two variable-order Markov models
over characters. Every other address is judged by the difference of its two
log-likelihoods per character, against a limit calibrated on addresses that
the models have not seen.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.common import read_table
from keelson.session import written

# Host suffix and path prefix, written together, and the verdict.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
         "com/de/": "block"}
ORDER = 5
# Character runs that a task holds at a time. Larger models are applied part by
# part, each to the characters that it can predict.
RUNS_AT_ONCE = 1 << 19
# Of the accepted addresses kept for calibration, the share that may be blocked.
WRONGLY_BLOCKED = 0.01
CALIBRATED_ON = 5


def address_parts(url: Column) -> tuple[Column, Column, Column]:
    """Host (A-Z in lower case), path, and query with fragment of an address;
    all are empty without '://'."""
    whole = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    place = F.substring_index(F.substring_index(whole, "?", 1), "#", 1)
    host = F.substring_index(place, "/", 1)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return (lowered, F.substring(place, F.length(host) + 1, F.length(place)),
            F.substring(whole, F.length(place) + 1, F.length(whole)))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the host or a parent domain of it and
    whose path starts the path, else NULL."""
    found = F.when(F.lit(False), F.lit(""))
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, start = rule.partition("/")
        found = found.when(((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start),
                           F.lit(rule))
    return found


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of all character runs of up to ORDER + 1 characters, by verdict."""
    for batch in batches:
        counts: dict[bool, Counter[str]] = {True: Counter(), False: Counter()}
        for address, allowed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            text, count = "^" + address + "$", counts[allowed]
            for n in range(1, ORDER + 2):
                count.update(text[i:i + n] for i in range(len(text) - n + 1))
        runs = list(counts[True].keys() | counts[False].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(runs, pa.string()), *(pa.array([counts[k][r] for r in runs], pa.int64()) for k in (True, False))],
            ["run", "accepted", "rejected"])


@dataclass
class CharacterModel:
    """Counts of character runs, and for each context its total and how many
    different characters follow it."""

    counts: dict[str, int]
    followers: dict[str, tuple[int, int]]

    @classmethod
    def of(cls, counts: dict[str, int]) -> "CharacterModel":
        followers: dict[str, tuple[int, int]] = {}
        for run, n in counts.items():
            total, kinds = followers.get(run[:-1], (0, 0))
            followers[run[:-1]] = total + n, kinds + 1
        return cls(counts, followers)

    def log_chance(self, text: str, i: int) -> float:
        """Character ``i`` is predicted from the longest known context, mixed
        with the shorter ones by how varied the context's followers are."""
        chance = 1 / 256
        for n in range(min(i, ORDER) + 1):
            total, kinds = self.followers.get(text[i - n:i], (0, 0))
            if not total:
                break
            chance = (self.counts.get(text[i - n:i + 1], 0) + kinds * chance) / (total + kinds)
        return math.log(chance)


def _added(counts: DataFrame, part: int, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds to each address's difference what one part of the models says. All
    contexts of a character end in the same two characters, which name its part;
    runs of one or two characters are in every part."""
    of_part = F.pmod(F.crc32(F.substring("run", -3, 2).cast("binary")), F.lit(parts)) == part
    table = counts.filter((F.length("run") < 3) | of_part).toArrow().to_pydict()
    accepted, rejected = (CharacterModel.of({r: c for r, c in zip(table["run"], table[k]) if c})
                          for k in ("accepted", "rejected"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for address, before in zip(batch.column("address").to_pylist(), batch.column("difference").to_pylist()):
                text = f"^{address}$"
                known = [i for i in range(1, len(text)) if address and (
                    parts == 1 or zlib.crc32(text[max(0, i - 2):i].encode()) % parts == part)]
                out.append(before + sum(accepted.log_chance(text, i) - rejected.log_chance(text, i)
                                        for i in known) / (len(text) - 1))
            yield batch.set_column(batch.schema.get_field_index("difference"), "difference", pa.array(out, pa.float64()))

    return compute


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None, runs_at_once: int = RUNS_AT_ONCE) -> DataFrame:
    """Verdict on every page of (page_id, url), one row per input row.

    Returns page_id, host, path, rule (NULL if none fits), verdict (allow or
    block) and difference: by how much per character the address, query and
    fragment included, is likelier among accepted than rejected ones. A missing or malformed address has an
    empty host and path, fits no rule and has difference 0. Without addresses
    of both kinds to learn from, all others are allowed. Other columns are
    ignored.
    """
    rules = RULES if rules is None else rules
    host, path, query = address_parts(F.col("url"))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else None
    addressed = pages.select("page_id", host.alias("host"), path.alias("path"), F.concat(host, path, query).alias("address"))
    addressed = addressed.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    ruled = F.get(F.array(verdicts), F.lit(0))[F.col("rule")] if rules else F.lit(None).cast("string")
    addressed = addressed.withColumn("ruled", F.when(F.col("rule").isNotNull(), ruled))

    known = addressed.filter("ruled is not null").select("address", (F.col("ruled") == "allow").alias("ok"))
    held = F.pmod(F.xxhash64("address"), F.lit(CALIBRATED_ON)) == 0
    counts = written(known.filter(~held).mapInArrow(_runs, "run string, accepted long, rejected long").groupBy("run").agg(
        F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")), "urls")
    n = counts.agg(F.sum("accepted"), F.sum("rejected"), F.count("*")).first()
    parts = max(1, -(-n[2] // runs_at_once))
    scored = addressed.withColumn("difference", F.lit(0.0))
    for part in range(parts):
        scored = written(scored.mapInArrow(_added(counts, part, parts), scored.schema), "urls")
    limit = scored.filter("ruled = 'allow'").filter(held).agg(
        F.percentile_approx("difference", F.lit(WRONGLY_BLOCKED))).first()[0]
    if limit is None or not n[1]:
        limit = float("-inf")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("ruled", F.when(
        F.col("difference") >= min(limit, 0.0), "allow").otherwise("block")).alias("verdict"), "difference")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the addresses of all pages of a data folder."""
    return judge_urls(read_table(spark, data_dir, "pages"))
