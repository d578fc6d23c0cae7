"""Secrets inside texts: known forms, and strings too random to be words.

Known forms are assignments to names such as ``password``, access keys and long hex runs.
Beyond these, every long run of one character class is a candidate. A window of
``WINDOW`` characters slides over it; how often each character occurs in the window is
kept up to date as one enters and one leaves, and with it the window's Shannon entropy.
Stretches of windows above the class's threshold are secrets, unless the candidate is on
the allow-list of harmless strings or the stretch touches a known form.

Places count code points from 0, ends exclusive. Null and empty texts hold nothing. All
rows and columns are kept in struct ``row``, so repeated rows, null ids and any column
names are allowed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.storage import text_or_empty

# Kind: pattern, the group that must have a least length, and that length.
KNOWN_FORMS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}+", 0, 24),
}

WINDOW = 24
# Kind: characters of the class, and bits a character from which a window counts as random.
CHARACTER_CLASSES = {
    "random_hex": ("0123456789ABCDEFabcdef", 3.0),
    "random_text": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-", 4.05),
}
# Candidates that look random but are public: identifiers, checksums of packages, alphabets, and words or numbers
# without a digit beside a letter.
ALLOWED = [
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"^sha(1|256|384|512)[-_]",
    r"(?i)abcdefghijkl|0123456789",
    r"^(?!.*([A-Za-z][0-9]|[0-9][A-Za-z]))",
]

_SPAN = "struct<start:int,order:int,end:int,kind:string>"
KINDS = [*KNOWN_FORMS, *CHARACTER_CLASSES]


def _span(start: Column, end: Column, kind: str) -> Column:
    return F.struct(start.cast("int").alias("start"), F.lit(KINDS.index(kind)).alias("order"), end.cast("int").alias("end"), F.lit(kind).alias("kind"))


def match_places(text: Column, pattern: str, group: int = 0) -> Column:
    """start, end, whole match and the given group of every match, in order; null if there is none."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.length)
    lengths = F.transform(whole, F.length)
    # A match begins after all text between earlier matches, and after those matches.
    starts = F.aggregate(
        F.arrays_zip(F.slice(between, 1, F.size(whole)).alias("gap"), lengths.alias("length")),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")),
        lambda acc, x: F.struct((acc["at"] + x["gap"] + x["length"]).alias("at"), F.array_append(acc["starts"], acc["at"] + x["gap"]).alias("starts")),
        lambda acc: acc["starts"],
    )
    wanted = whole if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    places = F.transform(F.arrays_zip(starts.alias("start"), whole.alias("whole"), wanted.alias("part")), lambda m: F.struct(m["start"].alias("start"), (m["start"] + F.length(m["whole"])).alias("end"), m["whole"].alias("whole"), m["part"].alias("part")))
    return F.when(F.regexp_like(text, F.lit(pattern)), places)


def known_secrets(text: Column, kind: str) -> Column:
    """Spans of one known form."""
    pattern, group, least = KNOWN_FORMS[kind]
    long_enough = F.filter(match_places(text, pattern, group), lambda m: F.length(m["part"]) >= least)
    return F.coalesce(F.transform(long_enough, lambda m: _span(m["start"], m["end"], kind)), F.array().cast(f"array<{_SPAN}>"))


def random_stretches(candidate: Column, alphabet: str, bits: float) -> Column:
    """start and end, within the candidate, of each stretch of windows with at least ``bits`` of entropy a character."""
    letters = F.transform(F.split(candidate, ""), lambda c: F.instr(F.lit(alphabet), c))
    # With n occurrences of each character in a window of w, its entropy is log2(w) - sum(n log2 n) / w.
    weight = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(WINDOW + 2)])
    most = WINDOW * (math.log2(WINDOW) - bits)

    def slide(acc: Column, x: Column) -> Column:
        entering, leaving = x["entering"], x["leaving"]
        counts = acc["counts"]
        gained = F.get(counts, entering)
        after = F.transform(counts, lambda n, i: n + F.when(i == entering, 1).otherwise(0) - F.when(i == leaving, 1).otherwise(0))
        left = F.get(counts, leaving) + F.when(entering == leaving, 1).otherwise(0)
        total = acc["total"] + F.get(weight, gained + 1) - F.get(weight, gained)
        total = total + F.when(leaving > 0, F.get(weight, left - 1) - F.get(weight, left)).otherwise(0.0)
        begin, end = x["at"] - (WINDOW - 1), x["at"] + 1
        last = F.try_element_at(acc["found"], F.lit(-1))
        joined = F.concat(F.slice(acc["found"], 1, F.size(acc["found"]) - 1), F.array(F.struct(last["start"].alias("start"), end.alias("end"))))
        added = F.concat(acc["found"], F.array(F.struct(begin.alias("start"), end.alias("end"))))
        random = (begin >= 0) & (total <= most)
        found = F.when(random & (last["end"] >= begin), joined).when(random, added).otherwise(acc["found"])
        return F.struct(after.alias("counts"), total.alias("total"), found.alias("found"))

    # The character that leaves as one enters is the one a window's length before.
    earlier = F.concat(F.array_repeat(F.lit(0), WINDOW), F.slice(letters, 1, F.greatest(F.size(letters) - WINDOW, F.lit(0))))
    steps = F.transform(F.arrays_zip(letters.alias("entering"), earlier.alias("leaving")), lambda x, i: F.struct(i.alias("at"), x["entering"].alias("entering"), x["leaving"].alias("leaving")))
    start = F.struct(F.array_repeat(F.lit(0), len(alphabet) + 1).alias("counts"), F.lit(0.0).alias("total"), F.array().cast("array<struct<start:int,end:int>>").alias("found"))
    return F.aggregate(steps, start, slide, lambda acc: acc["found"])


def random_strings(text: Column, kind: str) -> Column:
    """Spans that one character class's entropy gives away."""
    alphabet, bits = CHARACTER_CLASSES[kind]
    letter = "[" + "".join("\\" + c if c in "-+/_" else c for c in alphabet) + "]"
    allowed = lambda s: s.rlike("|".join(f"(?:{p})" for p in ALLOWED))
    candidates = F.filter(match_places(text, f"(?<!{letter}){letter}{{{WINDOW},}}+"), lambda m: ~allowed(m["whole"]))
    spans = F.transform(candidates, lambda m: F.transform(random_stretches(m["whole"], alphabet, bits), lambda s: _span(m["start"] + s["start"], m["start"] + s["end"], kind)))
    return F.coalesce(F.flatten(spans), F.array().cast(f"array<{_SPAN}>"))


def find_secrets(documents: DataFrame) -> DataFrame:
    """All documents in struct ``row``, with the known forms (``known``) and all secrets (``secrets``), in order of place."""
    text = text_or_empty(F.col("text"))
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), F.concat(*[known_secrets(text, k) for k in KNOWN_FORMS]).alias("known"), F.concat(*[random_strings(text, k) for k in CHARACTER_CLASSES]).alias("random"))
    apart = F.filter("random", lambda r: ~F.exists("known", lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"])))
    return rows.select("row", F.array_sort("known").alias("known"), F.array_sort(F.concat("known", apart)).alias("secrets"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(documents: DataFrame) -> DataFrame:
    """Per document: how many secrets of each known form it holds, their digest, and the places of all secrets."""
    found = find_secrets(documents)
    kinds = F.transform("known", lambda s: s["kind"])
    counts = [(F.size("known") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KNOWN_FORMS]
    return found.select("row.doc_id", *counts, F.sha2(_listed(F.col("known")), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
