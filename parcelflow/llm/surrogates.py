"""Replacement of personal data by keyed surrogates of the same kind.

Mail addresses, phone, card, social security and bank account numbers, network
addresses and secrets are found by pattern, names by what introduces them: a title, a
greeting, words such as "my name is", or a common given name before a surname. Each part
of such a name is then replaced wherever its document holds it. Each value gets a made-up
one drawn from a keyed digest of its own: digits stay digits, letters stay vowels or
consonants of their script and case, separators stay in place. A name keeps its title
and its last letter, which carry the gender; a mail address ends in the reserved
``.example``; a phone number keeps its country code.

The same value always gets the same surrogate, also where it is written with other
separators or in other case, so references stay intact. Surrogates are checked against
each other and against all real values, and drawn anew until they are distinct. Where
short values leave too few surrogates, a name's last letter changes too, and then
surrogates grow longer.

Without the key nobody can link a surrogate to its value. Null texts stay null, and
texts without personal data are returned as they are.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.storage import store

_TITLE = (
    "Mr|Mrs|Ms|Miss|Mister|Dr|Prof|Professor|Doctor|Sir|Lord|Lady|Rev|Herr|Herrn|Frau|Doktor|Señor|Señora|Señorita|Sr|Sra|Srta|Doña|Doctora|Profesor|Profesora"
    "|Monsieur|Madame|Mademoiselle|Mme|Mlle|Docteur|Professeur|Signor|Signora|Dott|Господин|Госпожа|Доктор|Профессор"
)
_CUE = (
    "[Mm]y name is|[Ss]igned by|[Ss]incerely|[Rr]egards|Dear|Name|[Ii]ch heiße|[Mm]ein Name ist|Liebe|Lieber|[Jj]e m['’]appelle|[Mm]on nom est|Cher|Chère"
    "|[Mm]e llamo|[Mm]i nombre es|Querido|Querida|Estimado|Estimada|Nombre|Nom|[Мм]еня зовут|Уважаемый|Уважаемая|Дорогой|Дорогая"
)
_GIVEN = (
    "James|John|Robert|Michael|William|David|Richard|Joseph|Thomas|Charles|Daniel|Matthew|Anthony|Steven|Andrew|Paul|Joshua|Kevin|Brian|George|Peter|Henry|Jack|Oliver|Harry"
    "|Mary|Patricia|Jennifer|Linda|Elizabeth|Barbara|Susan|Jessica|Sarah|Karen|Lisa|Nancy|Margaret|Sandra|Ashley|Emily|Emma|Jane|Alice|Anna|Maria|Laura|Julia|Olivia|Sophie"
    "|Hans|Jürgen|Klaus|Stefan|Wolfgang|Ursula|Monika|Sabine|Petra|Heike|Jean|Pierre|Michel|François|Jacques|Nicolas|Marie|Nathalie|Isabelle|Camille|Claire"
    "|José|Juan|Carlos|Luis|Miguel|Javier|Pedro|Pablo|María|Carmen|Ana|Lucía|Elena|Ivan|Sergei|Dmitri|Olga|Natalia|Иван|Сергей|Дмитрий|Александр|Анна|Мария|Ольга|Елена"
)
# Capitalised words that follow a greeting or a title and are no names.
_NO_NAME = rf"(?:{_TITLE}|Madam|All|Team|Customer|Customers|Friend|Friends|Colleague|Colleagues|Reader|Readers|Editor|The|Damen|Kollegen|Kunde|Freunde|Collègues|Client|Amigos|Cliente)(?!\p{{L}})"
_WORD = r"\p{Lu}(?:['’]\p{Lu})?\p{L}+"
# Kind and pattern, in order of precedence. Lookarounds keep matches from starting inside a longer run.
KINDS = {
    "mail": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]+@(?:[\p{L}\p{N}-]+\.)+\p{L}{2,}",
    "secret": r"(?<![0-9A-Za-z])(?:(?=[a-fA-F]*[0-9])(?:[0-9a-f]{32,}|[0-9A-F]{32,})|(?:AKIA|ASIA)[0-9A-Z]{16}|(?:ghp_|sk-|xox[bp]-)[0-9A-Za-z-]{16,})(?![0-9A-Za-z])",
    "network": r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(?!\.?[0-9])",
    "account": r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2}(?: ?[0-9]{4}){1,4}(?: ?[0-9]{1,3})?(?![0-9A-Za-z])",
    "card": r"(?<![0-9])(?:[0-9]{4}[ -]?){3}[0-9]{4}(?![0-9])|(?<![0-9])3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5}(?![0-9])",
    "social": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "phone": r"(?<![0-9+])\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])"
    r"|(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    "name": rf"(?=\p{{Lu}})(?<!\p{{L}})(?:(?<=(?<!\p{{L}})(?:{_TITLE})\.? |(?<!\p{{L}})(?:{_CUE})[,:]?[ \n])(?!{_NO_NAME})(?:\p{{Lu}}\. ?)*{_WORD}(?:[ -](?:\p{{Lu}}\. ?)*{_WORD}){{0,2}}"
    rf"|(?:{_GIVEN})(?: \p{{Lu}}\.)?(?:[ -]{_WORD}){{1,2}})",
}
ANY_KIND = "|".join(KINDS.values())
_NO_NAMES = "|".join(v for k, v in KINDS.items() if k != "name")
# Every match has one of these; looking for them first is far cheaper.
_MARKS = rf"[0-9@]|AKIA|ASIA|ghp_|sk-|xox|(?<!\p{{L}})(?:{_TITLE}|{_CUE}|{_GIVEN})[.,: \n-]"
_DIGITS_ONLY = ("card", "social", "phone")

# Letters by script, vowels and consonants. A letter is replaced by one of its own group.
_LETTERS = [
    ("aeiou", "bcdfghjklmnpqrstvwxyz"),
    ("аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ"),
    ("αεηιουω", "βγδζθκλμνξπρστφχψ"),
]


def _plain_letters() -> dict[str, str]:
    """Each small letter with a mark or stroke, and the plain letter of the groups above that it is based on."""
    known, out = {c for group in _LETTERS for chars in group for c in chars}, {"æ": "a", "œ": "o", "ß": "s", "ς": "σ"}
    for c in map(chr, range(0xDF, 0x2000)):
        if c.islower() and c not in known and c not in out:
            words = unicodedata.name(c, "").split(" WITH ")[0].split()
            base = words[-1].lower() if words[:3] == ["LATIN", "SMALL", "LETTER"] and len(words) == 4 else unicodedata.normalize("NFD", c)[0]
            if base in known:
                out[c] = base
    return out


_PLAIN = _plain_letters()
# Country calling codes of one and two digits; all others have three.
_COUNTRY = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
# Draws after which a name's last letter is free, and after which values grow.
_FREE_ENDING, _LONGER, _LONGER_NUMBER = 3, 5, 12


def _may_hold(text: Column) -> Column:
    """Whether a text can have a match at all."""
    return F.coalesce(text.rlike(_MARKS), F.lit(False))


def _name_parts(values: Column) -> Column:
    """The single words of all names among the values found in a text."""
    names = F.filter(values, lambda v: _kind(v) == "name")
    return F.array_distinct(F.flatten(F.transform(names, lambda v: F.regexp_extract_all(v, F.lit(_WORD), F.lit(0)))))


def _with_parts(parts: Column) -> Column:
    """Pattern of all personal data in a text whose names have these parts, each also in capitals."""
    part = F.concat(F.lit("(?:"), F.array_join(F.array_distinct(F.concat(parts, F.transform(parts, F.upper))), "|"), F.lit(r")(?!\p{L})"))
    names = F.concat(F.lit(_NO_NAMES + r"|(?<!\p{L})"), part, F.lit("(?:[ -]"), part, F.lit(")*"))
    return F.when(F.size(parts) == 0, F.lit(_NO_NAMES)).otherwise(names)


def _normal(kind: Column, value: Column) -> Column:
    """What two spellings of one value have in common."""
    return F.when(kind.isin(*_DIGITS_ONLY), F.regexp_replace(value, "(?!^\\+)[^0-9]", "")).when(kind == "account", F.regexp_replace(value, " ", "")).otherwise(F.lower(value))


def _kind(value: Column) -> Column:
    """The first kind whose pattern fits; a name is what fits no other."""
    kind = None
    for name, pattern in KINDS.items():
        if name != "name":
            fits = value.rlike(f"^(?:{pattern})$")
            kind = F.when(fits, name) if kind is None else kind.when(fits, name)
    return kind.otherwise("name")


def _plain(value: Column) -> Column:
    return F.translate(value, "".join(_PLAIN), "".join(_PLAIN.values()))


def _draw(kind: Column, value: Column, key: str, attempt: int) -> Column:
    """A surrogate for a normalised value, of the same make-up and, in the first attempts, the same length."""
    digest = F.sha2(F.concat_ws("\0", F.lit(key), kind, value, F.lit(str(attempt))), 512)
    number = lambda i, k: F.conv(F.substring(digest, F.pmod(2 * i + k, F.lit(126)) + 1, F.lit(3)), 16, 10).cast("int")
    plain = _plain(value)
    more = F.when(kind.isin(*_DIGITS_ONLY, "account"), max(0, attempt - _LONGER_NUMBER)).otherwise(max(0, attempt - _LONGER))
    plain = F.when(kind == "mail", F.concat(F.repeat(F.lit("a"), more), plain)).otherwise(F.concat(plain, F.repeat(F.right(plain, F.lit(1)), more)))
    country = F.length(F.regexp_extract(value, _COUNTRY, 0))

    def letter(c: Column, i: Column) -> Column:
        pick = lambda chars: F.substring(F.lit(chars), F.pmod(number(i, 0), F.lit(len(chars))) + 1, F.lit(1))
        out = F.when((kind == "secret") & F.lower(c).rlike("[0-9a-f]"), pick("0123456789abcdef")).when(c.rlike("[0-9]"), pick("0123456789"))
        for group in _LETTERS:
            for chars in group:
                out = out.when(F.contains(F.lit(chars), F.lower(c)), pick(chars))
        # Letters of other scripts: one of the 32 or 8 characters around it, if that is a letter.
        code = F.ascii(c)
        near = lambda n: F.lower(F.decode(F.unhex(F.lpad(F.hex(code - F.pmod(code, F.lit(n)) + F.pmod(number(i, 0), F.lit(n))), 8, "0")), "UTF-32"))
        other = F.when(near(32).rlike(r"^\p{L}$"), near(32)).when(near(8).rlike(r"^\p{L}$"), near(8)).otherwise(pick("".join(_LETTERS[0])))
        out = out.when(c.rlike(r"\p{L}"), other)
        # A name's ending, the letters of an account's country and a phone number's country code stay.
        kept = ((kind == "account") & (i < 2)) | ((kind == "phone") & (i < country))
        if attempt < _FREE_ENDING:
            kept = kept | ((kind == "name") & (i == F.length(value) - 1))
        return F.when(kept, c).otherwise(out.otherwise(c))

    letters = F.array_join(F.transform(F.split(plain, ""), letter), "")
    octets = F.array_join(F.array(*[F.pmod(number(F.lit(3 * k), 0), F.lit(254)) + 1 for k in range(4)]), ".")
    host = F.concat(F.regexp_extract(letters, r"^(.*)\.[^.]*$", 1), F.lit(".example"))
    return F.when(kind == "network", octets).when(kind == "mail", host).when(kind == "account", F.upper(letters)).otherwise(letters)


def _dress(kind: Column, value: Column, surrogate: Column) -> Column:
    """The surrogate in the spelling of one occurrence: its separators and capitals."""
    compact = kind.isin(*_DIGITS_ONLY, "account")
    drawn = F.regexp_replace(surrogate, r"^\+", "")
    length = lambda part: F.when(compact, F.length(F.regexp_replace(part, "[^0-9A-Za-z]", ""))).otherwise(F.length(part))

    def char(c: Column, i: Column) -> Column:
        new = F.substring(drawn, length(F.substring(value, F.lit(1), i)) + 1, F.lit(1))
        new = F.when((c != F.lower(c)) | (kind == "account"), F.upper(new)).otherwise(new)
        return F.when(compact & ~c.rlike("[0-9A-Za-z]"), c).otherwise(new)

    longer = F.substring(drawn, length(value) + 1, F.length(drawn))
    longer = F.when(value == F.upper(value), F.upper(longer)).otherwise(longer)
    spelled = F.concat(F.array_join(F.transform(F.split(value, ""), char), ""), longer)
    return F.when(kind.isin("network", "mail"), surrogate).otherwise(spelled)


def surrogate_table(values: DataFrame, key: str) -> DataFrame:
    """kind, normal and surrogate of each distinct value (kind, normal); surrogates are distinct and never real values."""
    waiting, taken, attempt = values.select("kind", "normal").distinct(), None, 0
    # A real value without its accents would still give it away.
    real = values.select("kind", F.explode(F.array("normal", _plain(F.col("normal")))).alias("surrogate")).distinct()
    while True:
        drawn = waiting.select("kind", "normal", _draw(F.col("kind"), F.col("normal"), key, attempt).alias("surrogate"))
        drawn = store(drawn, "drawn")
        used = real if taken is None else real.union(taken.select("kind", "surrogate"))
        # Of those that drew the same, the first keeps it.
        winners = drawn.join(used, ["kind", "surrogate"], "left_anti").groupBy("kind", "surrogate").agg(F.min("normal").alias("normal")).select("kind", "normal", "surrogate")
        taken = store(winners if taken is None else taken.union(winners), "surrogates")
        waiting = store(drawn.join(taken, ["kind", "normal"], "left_anti").select("kind", "normal"), "undecided")
        if waiting.isEmpty():
            return taken
        attempt += 1


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """doc_id, its text with surrogates, and how many values were replaced, one row per document."""
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    likely, others = texts.where(_may_hold(F.col("text"))), texts.where(~_may_hold(F.col("text")))
    touched = likely.where(F.col("text").rlike(ANY_KIND))
    parts = _name_parts(F.regexp_extract_all("text", F.lit(ANY_KIND), F.lit(0)))
    found = touched.select("doc_id", "text", F.monotonically_increasing_id().alias("row"), _with_parts(parts).alias("pattern"))
    found = store(found.withColumn("values", F.regexp_extract_all("text", F.col("pattern"), F.lit(0))), "personal-texts")

    # A name's parts have surrogates of their own, so that it is known by any of them.
    single = F.flatten(F.transform("values", lambda v: F.when(_kind(v) == "name", F.split(v, "[ -]")).otherwise(F.array(v))))
    by_value = found.select("row", F.explode(F.array_distinct(single)).alias("value"))
    value = by_value.select("value").distinct()
    typed = store(value.select("value", _kind(F.col("value")).alias("kind")).select("value", "kind", _normal(F.col("kind"), F.col("value")).alias("normal")), "personal-values")
    table = surrogate_table(typed, key)
    spelled = store(typed.join(table, ["kind", "normal"]).select("value", _dress(F.col("kind"), F.col("value"), F.col("surrogate")).alias("replacement")), "replacements")
    by_row = by_value.join(spelled, "value").groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("value", "replacement"))).alias("replacements"))
    # What lies between the values, and the replacements, take turns.
    between = F.split("text", F.col("pattern"), -1)
    new = lambda value: F.element_at("replacements", value)
    by_part = lambda value: F.array_join(F.transform(F.split(value, "(?<=[ -])|(?=[ -])"), lambda x: F.coalesce(new(x), x)), "")
    turns = F.transform("between", lambda part, i: F.concat(part, F.coalesce(new(F.get("values", i)), by_part(F.get("values", i)), F.lit(""))))
    replaced = found.join(by_row, "row").withColumn("between", between).select("doc_id", F.array_join(turns, "").alias("text"), F.size("values").cast("long").alias("n_replaced"))
    others = others.union(likely.where(~F.col("text").rlike(ANY_KIND)))
    return replaced.unionByName(others.withColumn("n_replaced", F.lit(0).cast("long")))
