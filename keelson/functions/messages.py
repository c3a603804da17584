"""Rules that read chat questions: which customer a question names, and
which topics it touches. Both are Spark column expressions over a table of
questions, so a day of chat logs is labelled in one scan."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Phrases that introduce a customer name, tried in this order.
NAME_TRIGGERS = ["tell me about", "history for", "profile of", "details for",
                 "about customer", "for customer"]
# Words that end a name.
NAME_STOPWORDS = ["is", "the", "a", "an", "their", "his", "her", "and", "with"]

# Hints that a question wants the full customer view.
CUSTOMER_360_HINTS = ["history", "profile", "tell me about", "everything about", "purchases",
                      "calls", "complaining", "issue", "concern", "help", "support"]
# Phrases that name business accounts outright.
B2B_PHRASES = ["b2b account", "b2b_account", "business account", "business_account",
               "recordtype", "record type", "business-to-business"]
# Business-account fields, which count only together with an account word.
B2B_FIELD_PHRASES = ["annual revenue", "annualrevenue", "number of employees",
                     "numberofemployees", "parent account", "parent_id", "owner_id",
                     "account owner", "shipping address", "shipping_", "billing address",
                     "billing_"]
B2B_ACCOUNT_WORDS = ["account", "company", "companies", "organization"]
# Catalog questions: an object word plus a listing or database word.
METADATA_OBJECT_WORDS = ["objects", "tables", "views", "schema", "database objects",
                         "db objects", "relations"]
METADATA_ASK_WORDS = ["list", "show", "what are", "display", "crm", "database", "db",
                      "postgres", "postgresql"]

# Whitespace as Python's str.split sees it: Unicode spaces plus U+001C..U+001F.
WHITESPACE = r"(?U)[\s\x{1C}-\x{1F}]+"
_PY_WHITESPACE = re.compile(r"[\s\x1c-\x1f]+")


def split_words(text: str) -> list[str]:
    """Split a parameter string on whitespace the way the column rules do."""
    return [w for w in _PY_WHITESPACE.split(text or "") if w]


def words(c: Column) -> Column:
    """Non-empty whitespace-separated words of a string column."""
    return F.filter(F.split(c, WHITESPACE), lambda w: w != F.lit(""))


def _any_contains(q: Column, phrases: list[str]) -> Column:
    cond = F.lit(False)
    for p in phrases:
        cond = cond | q.contains(p)
    return cond


# Splits text at every boundary between a letter and a non-letter.
_LETTER_RUNS = r"(?<=\P{L})(?=\p{L})|(?<=\p{L})(?=\P{L})"


def title_case(c: Column) -> Column:
    """Upper-case a letter at the start or after a non-letter, lower-case the
    other letters; everything else is kept. The text is cut into runs of
    letters and runs of non-letters, and each run gets an upper-case first
    character and lower-case rest (a no-op on non-letters)."""
    runs = F.split(c, _LETTER_RUNS)
    fixed = F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)),
                                                 F.lower(F.substring(r, 2, 1 << 30))))
    return F.array_join(fixed, "")


def _name_after(q: Column, trigger: str) -> Column:
    after = F.substring_index(q, trigger, -1)
    ws = words(after)
    stop = F.array(*[F.lit(w) for w in NAME_STOPWORDS])
    first_stop = F.array_position(F.transform(ws, lambda w: F.array_contains(stop, w)), True)
    kept = F.when(first_stop == 0, ws).otherwise(F.slice(ws, 1, first_stop - 1))
    return F.when(q.contains(trigger) & (F.size(kept) >= 2),
                  title_case(F.array_join(kept, " ")))


def extract_customer_name(text) -> Column:
    """Customer name a question asks about, or NULL.

    The question is lower-cased; for the first trigger phrase (in
    ``NAME_TRIGGERS`` order) that occurs and is followed by at least two
    words before a stopword, those words title-cased are the name.
    """
    q = F.lower(F.col(text) if isinstance(text, str) else text)
    return F.coalesce(*[_name_after(q, t) for t in NAME_TRIGGERS])


def tag_message_topics(text) -> dict[str, Column]:
    """Four boolean topic flags of a question, by substring tests on its
    lower-cased text."""
    raw = F.col(text) if isinstance(text, str) else text
    q = F.lower(raw)
    b2b = _any_contains(q, B2B_PHRASES) | (
        _any_contains(q, B2B_FIELD_PHRASES) & _any_contains(q, B2B_ACCOUNT_WORDS))
    return {
        "customer_360": F.coalesce(extract_customer_name(raw).isNotNull()
                                   & _any_contains(q, CUSTOMER_360_HINTS), F.lit(False)),
        "b2b": F.coalesce(b2b, F.lit(False)),
        "metadata": F.coalesce(_any_contains(q, METADATA_OBJECT_WORDS)
                               & _any_contains(q, METADATA_ASK_WORDS), F.lit(False)),
        "sentiment": F.coalesce(q.contains("sentiment"), F.lit(False)),
    }
