"""Different spellings of one home's address, brought together under its main spelling.

An address is compared by its postcode and its words, flat before house, so that "Flat 3,
10" in one field equals "3" and "10" in two. Two addresses are linked if their words are
equal, or if one long word differs by a single letter. Nothing is compared pair by pair:
each address is written down once for every letter that might be wrong, and those that
agree on such a key are linked through it, however many homes a postcode has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow import schemas as S
from parcelflow.session import stored

# Words that only say what kind of home it is.
KIND_WORDS = ["FLAT", "APARTMENT", "UNIT"]
# Shorter words, and those with a digit, must be equal: "10" and "11" are two homes.
LEAST_LETTERS = 5


def _words(text: Column) -> Column:
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return F.filter(F.transform(found, F.upper), lambda w: ~w.isin(KIND_WORDS))


def _spelling(code: Column, words: Column) -> Column:
    return F.concat_ws(" ", code, words)


def one_letter_links(homes: DataFrame) -> DataFrame:
    """Edges a-b between spellings that differ by one letter of one long word; ``homes`` has ``spelling``, ``code`` and ``words``."""
    long_word = lambda w: (F.length(w) >= LEAST_LETTERS) & ~w.rlike(r"\p{N}")
    placed = homes.select("spelling", "code", "words", F.posexplode("words").alias("at", "word")).filter(long_word(F.col("word")))
    with_word = lambda w: _spelling(F.col("code"), F.transform("words", lambda x, i: F.when(i == F.col("at"), w).otherwise(x)))
    # Each letter in turn is taken out.
    letters = placed.select("*", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("letter"))
    without = F.concat(F.col("word").substr(F.lit(1), F.col("letter") - 1), F.col("word").substr(F.col("letter") + 1, F.length("word")))
    shorter = letters.select("spelling", "letter", "at", with_word(without).alias("rest"))

    # Equal but for the letter at one place: all that share the rest are linked, through the first of them.
    replaced = shorter.groupBy("at", "letter", "rest").agg(F.min("spelling").alias("b"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    replaced = shorter.join(replaced, ["at", "letter", "rest"]).select(F.col("spelling").alias("a"), "b")
    # One letter more: what is left without it is itself an address.
    whole = placed.select(F.col("spelling").alias("b"), F.col("at").alias("b_at"))
    added = shorter.join(whole, (F.col("rest") == F.col("b")) & (F.col("at") == F.col("b_at"))).select(F.col("spelling").alias("a"), "b")
    return replaced.unionByName(added).filter("a <> b").distinct()


def linked_groups(edges: DataFrame) -> DataFrame:
    """``member`` and ``first``, the least member linked to it directly or through others.

    Every node in turn links its neighbours to the least of them, first the greater ones,
    then the lesser, until all hang directly on the least of their group.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "address-edges")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("member"), F.col("b").alias("first"))
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), F.least("a", "m").alias("m"))
        larger = stored(both.filter("b > a").join(least, F.col("a") == F.col("u")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "address-edges")
        lower = larger.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), "m")
        joined = larger.join(lower, F.col("a") == F.col("u"))
        edges = stored(joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(lower.select(F.col("u").alias("a"), F.col("m").alias("b"))).filter("a <> b").distinct(), "address-edges")


def address_links(enriched: DataFrame) -> DataFrame:
    """Each address with the main one of its home: that with most sales, or else the first in order.

    Addresses without postcode or words stand alone.
    """
    code, words = F.replace(F.coalesce("postcode", F.lit("")), F.lit(" "), F.lit("")), F.concat(_words(F.col("saon")), _words(F.col("paon")))
    counted = enriched.groupBy(*S.ADDRESS).agg(F.count(F.lit(1)).alias("sales")).select("*", code.alias("code"), words.alias("words"))
    known = (F.trim("code") != "") & (F.size("words") > 0)
    addresses = stored(counted.withColumn("spelling", F.when(known, _spelling(F.col("code"), F.col("words")))), "addresses")

    homes = addresses.filter("spelling is not null").select("spelling", "code", "words").distinct()
    groups = linked_groups(one_letter_links(homes))
    named = addresses.join(groups, F.col("spelling") == F.col("member"), "left").withColumn("home", F.coalesce("first", "spelling"))
    order = F.struct((-F.col("sales")).alias("n"), *[x for c in S.ADDRESS for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    main = named.filter("home is not null").groupBy(F.col("home").alias("of_home")).agg(F.min(order).alias("main"))
    joined = named.join(main, F.col("home") == F.col("of_home"), "left")
    return joined.select(*S.ADDRESS, *[F.when(F.col("home").isNull(), F.col(c)).otherwise(F.col("main")[c]).alias(f"main_{c}") for c in S.ADDRESS])
