"""Replacing personal data with surrogates.

Detected entities are replaced by made-up ones of the same kind and format:
an address stays an address, a phone number keeps its country code and
punctuation, a card number its length and the truth of its check digit, a
name its script and the gender that the form of address gives.  A surrogate
follows from a secret key and the entity's normal form, the digits of a number
or an address in lower case, and is then written as the entity was.  An entity
so has one surrogate throughout the corpus, however it is spelt.  All surrogates
are compared: where two entities
would share one, or one equals an entity that really occurs, all but one
entity draw again, so different entities stay different.

Only distinct entities are shuffled and compared.  Texts without an entity
pass through untouched; the others are joined to their surrogates by a digest
of the text, so copies of a text are looked up once.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.tables import documents, stored

KEY_SETTING = "spark.linkrank.surrogateKey"

# What each kind of entity looks like, as Java patterns.  No alternative
# starts inside a word or number, so scanning takes linear time.
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
KINDS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "ip": rf"(?<![\p{{N}}.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)",
    "phone": r"(?<![\p{N}+])(?:\+\d{1,3}[ .-]?\(\d{1,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}|\+\d{7,15}|\+\d{1,3}(?:[ .-]\d{2,4}){2,5}"
             r"|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4})(?!\d)",
    "card": r"(?<![\p{L}\p{N}.])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?![\p{L}\p{N}])",
    "national_id": r"(?<![\p{N}-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "secret": r"(?<![\p{L}\p{N}])(?:AKIA[0-9A-Z]{12,}|(?=[0-9]*[a-fA-F])(?=[a-fA-F]*[0-9])[0-9a-fA-F]{16,})(?![\p{L}\p{N}])",
}
ENTITY = "|".join(KINDS.values())

# Dialling codes of countries; those not listed have three digits.
COUNTRY_CODE = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

# Forms of address that announce a name: of women, of men, of anybody.
TITLES = {"f": "Mrs|Ms|Miss|Madam|Frau|Madame|Mme|Señora|Sra|Signora|г-жа|госпожа",
          "m": "Mr|Sir|Herr|Monsieur|Señor|Sr|Signor|г-н|господин",
          "n": "Dr|Prof|Professor|Doctor|Doktor|Rev"}
# What follows a greeting without being a name.
UNNAMED = "Sir|Madam|Mrs?|Ms|Miss|Dr|Prof|All|Everyone|Team|Friends?|Colleagues?|Customers?|Readers?|Members?|Neighbou?rs?|Parents|Editor|Damen|Herren?|Frau|World"
# Every cue begins a word with one of these letters; looking for them first
# makes texts without names quick to pass.
_BEGIN = r"(?=[A-ZÀ-ÞА-Яг])(?<!\p{L})"
_WORD = r"\p{Lu}\p{L}+"
_NAME = rf"({_WORD}(?:[ -]{_WORD})?)"
_FULL_NAME = rf"({_WORD}[ -]{_WORD})"
NAMED = {gender: [rf"{_BEGIN}(?:{titles}|{titles.upper()})\.? {_NAME}"] for gender, titles in TITLES.items()}
# Greetings, the line after a closing formula, and fields of letters and forms.
CUES = [rf"{_BEGIN}(?:Dear|DEAR|Liebe|Lieber|Cher|Chère|Querida|Querido) (?!(?i:{UNNAMED})(?!\p{{L}})){_NAME}(?=\s*[,!:\n])",
        rf"{_BEGIN}(?:(?:(?:Best|Kind|Warm) r|R)egards|(?:Yours s|S)incerely|Yours faithfully|(?:Viele|Beste|Liebe) Grüße|Mit freundlichen Grüßen"
        rf"|Saludos|Cordialement),?\s*\n\s*{_NAME}(?=\s*(?:\n|\z))",
        rf"{_BEGIN}(?:From|Name|Contact|Patient|Signed|Von|Nom|Nombre): *{_FULL_NAME}(?!\p{{L}})"]
NAMED["n"] += CUES
PERSON = _BEGIN + "(?:" + "|".join(pattern.removeprefix(_BEGIN) for patterns in NAMED.values() for pattern in patterns) + ")"

# A character is replaced by one of the same line.
ALPHABETS = [
    "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "àáâãäåçèéêëìíîïñòóôõöùúûüýß", "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝ",
    "αβγδεζηθικλμνξοπρσςτυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
    "абвгдежзийклмнопрстуфхцчшщъыьэюяё", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯЁ",
]
HEX = ["0123456789", "abcdef", "ABCDEF"]

# Syllables and endings of made-up names, by script.
SYLLABLES = {
    "latin": "ba be bi bo da de di do fa fe ga go ha he ja jo ka ke ki ko la le li lo ma me mi mo na ne ni no pa pe ra re ri ro sa se ta te ti to va ve vi",
    "cyrillic": "ба бе бо ва ве ви га го да де до жа за зе ка ке ко ла ле ли ло ма ме ми мо на не ни но па пе по ра ре ри ро са се та те ти то фа ха",
}
ENDINGS = {
    "latin": {"f": "lina rina nella tia", "m": "ldo rtin nus mar", "n": "ris len xi ven", "family": "ller nsen rton ndez"},
    "cyrillic": {"f": "рина лина ния стя", "m": "слав мир рил тан", "n": "ша ли шу ким", "family": "ренко льчук нич гян"},
}

# A draw lengthens names after this many attempts, and gives up keeping the
# format after so many: the entity then gets a tag that no other can have.
LONGER_AFTER, TAG_AFTER = 4, 32
DRAWN_PER_TASK = 2_000


def _number(digest: Column, at: Column | int) -> Column:
    """A number from 0 to 65535 out of a hexadecimal digest."""
    start = F.pmod(F.lit(at) * 4 if isinstance(at, int) else at * 4, F.lit(120)) + 1
    return F.conv(F.substring(digest, start, F.lit(4)), 16, 10).cast("int")


def _letter_by_letter(value: Column, digest: Column, alphabets: list[str] = ALPHABETS) -> Column:
    def other(at: Column) -> Column:
        char, out = F.substring(value, at, F.lit(1)), F.substring(value, at, F.lit(1))
        for letters in alphabets:
            pick = F.substring(F.lit(letters), F.pmod(_number(digest, at), F.lit(len(letters))) + 1, F.lit(1))
            out = F.when(F.instr(F.lit(letters), char) > 0, pick).otherwise(out)
        return out
    return F.when(F.length(value) > 0, F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), other), "")).otherwise("")


def _check_sum(digits: Column) -> Column:
    """Luhn's sum of a string of digits; 0 for valid card numbers."""
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, at, F.lit(1)).cast("int")
        doubled = F.when(F.pmod(F.length(digits) - at, F.lit(2)) == 1, digit * 2).otherwise(digit)
        return total + F.when(doubled > 9, doubled - 9).otherwise(doubled)
    return F.pmod(F.aggregate(places, F.lit(0), add), F.lit(10))


def _card(value: Column, digest: Column) -> Column:
    body = F.concat(F.substring(value, F.lit(1), F.lit(1)),
                    _letter_by_letter(F.substring(value, F.lit(2), F.length(value) - 2), digest))
    plain = lambda c: F.regexp_replace(c, r"\D", "")
    last = F.pmod(_check_sum(plain(value)) - _check_sum(F.concat(plain(body), F.lit("0"))), F.lit(10))
    return F.concat(body, last.cast("string"))


def _ip(value: Column, digest: Column) -> Column:
    kept = F.regexp_extract(value, r"^(?:192\.168|172\.\d+|\d+)", 0)
    parts = [F.pmod(_number(digest, n), F.lit(254)) + 1 for n in range(3)]
    return F.concat_ws(".", kept, F.when(F.instr(kept, ".") == 0, parts[0].cast("string")), *[p.cast("string") for p in parts[1:]])


def _name(value: Column, role: Column, digest: Column, attempt: int) -> Column:
    def of(script: str) -> Column:
        syllables = F.split(F.lit(SYLLABLES[script]), " ")
        count = len(SYLLABLES[script].split())
        stem = F.concat(*[F.get(syllables, F.pmod(_number(digest, n), F.lit(count))) for n in range(2 + attempt // LONGER_AFTER)])
        ending = F.lit(None).cast("string")
        for gender, endings in ENDINGS[script].items():
            ending = F.when(role == gender, F.get(F.split(F.lit(endings), " "), F.pmod(_number(digest, 29), F.lit(4)))).otherwise(ending)
        return F.initcap(F.concat(stem, ending))
    return F.when(value.rlike(r"\p{IsCyrillic}"), of("cyrillic")).otherwise(of("latin"))


def _normal(kind: Column, written: Column) -> Column:
    """What the spellings of one entity have in common."""
    digits = F.concat(F.regexp_extract(written, r"^\+", 0), F.regexp_replace(written, r"\D", ""))
    return F.when(kind.isin("phone", "card", "national_id"), digits).when((kind == "email") | kind.startswith("name_"), F.lower(written)).otherwise(written)


def _as_written(kind: Column, written: Column, surrogate: Column) -> Column:
    """A surrogate of a normal form, spelt like the entity: with the same
    marks between its digits, or with capitals in the same places."""
    places = F.sequence(F.lit(1), F.length(written))
    at = lambda text, place: F.substring(text, place, F.lit(1))
    digits = F.regexp_replace(surrogate, r"\D", "")
    so_far = lambda place: F.length(F.regexp_replace(F.substring(written, F.lit(1), place), r"\D", ""))
    spaced = F.array_join(F.transform(places, lambda p: F.when(at(written, p).rlike("[0-9]"), at(digits, so_far(p))).otherwise(at(written, p))), "")
    raised = F.array_join(F.transform(places, lambda p: F.when(at(written, p).rlike(r"\p{Lu}"), F.upper(at(surrogate, p))).otherwise(at(surrogate, p))), "")
    return (F.when(surrogate.startswith("["), surrogate).when(kind.isin("phone", "card", "national_id"), spaced).when(kind == "email", raised)
            .otherwise(surrogate))


def _surrogate(key: str, attempt: int) -> Column:
    """The surrogate of an entity of the columns ``kind`` and ``value``."""
    kind, value = F.col("kind"), F.col("value")
    digest = F.sha2(F.concat(F.lit(f"{key}/{attempt}/"), kind, F.lit("/"), F.lower(value)), 512)
    if attempt >= TAG_AFTER:
        return F.concat(F.lit("["), kind, F.lit(" "), F.substring(digest, 1, 32), F.lit("]"))
    domain = F.regexp_extract(value, r"@(.*)\.[^.]*$", 1)
    email = F.concat(_letter_by_letter(F.substring_index(value, "@", 1), digest), F.lit("@"),
                     _letter_by_letter(domain, F.sha2(F.concat(F.lit(f"{key}/"), F.lower(domain)), 512)),
                     F.regexp_extract(value, r"\.[^.]*$", 0))
    country = F.regexp_extract(value, COUNTRY_CODE, 0)
    phone = F.concat(country, _letter_by_letter(F.substring(value, F.length(country) + 1, F.length(value)), digest))
    access_key = F.concat(F.lit("AKIA"), _letter_by_letter(F.substring(value, F.lit(5), F.length(value)), digest))
    secret = F.when(value.startswith("AKIA"), access_key).otherwise(_letter_by_letter(value, digest, HEX))
    return (F.when(kind == "email", email).when(kind == "ip", _ip(value, digest)).when(kind == "phone", phone)
            .when(kind == "card", _card(value, digest)).when(kind == "secret", secret)
            .when(kind.startswith("name_"), _name(value, F.substring_index(kind, "_", -1), digest, attempt))
            .otherwise(_letter_by_letter(value, digest)))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``value, surrogate`` for distinct ``kind, value`` rows, one kind a value.

    No two values share a surrogate and no surrogate is itself a value.  Each
    round keeps the smallest value of those that drew the same and lets the
    rest draw again; rounds end when every value has a surrogate.
    """
    real = entities.select(F.col("value").alias("surrogate"))
    # Drawing takes about a millisecond a value.
    waiting, done, attempt = entities.repartition(1 + entities.count() // DRAWN_PER_TASK, "value"), None, 0
    while True:
        drawn = waiting.withColumn("surrogate", _surrogate(key, attempt)).join(real, "surrogate", "left_anti")
        if done is not None:
            drawn = drawn.join(done.select("surrogate"), "surrogate", "left_anti")
        kept = stored(drawn.groupBy("surrogate").agg(F.min("value").alias("value")), "surrogates")
        done = kept if done is None else done.unionByName(kept)
        waiting = stored(waiting.join(kept.select("value"), "value", "left_anti"), "waiting")
        if waiting.isEmpty():
            return done.select("value", "surrogate")
        attempt += 1


def _entities(texts: DataFrame) -> DataFrame:
    """``digest, pos, kind, written, value``: each entity of each distinct text
    as it stands there and in its normal form, by its place among the text's
    entities; parts of names have no place."""
    kind = F.lit("national_id")
    for name in ("secret", "card", "phone", "ip", "email"):
        kind = F.when(F.col("written").rlike(f"^(?:{KINDS[name]})$"), name).otherwise(kind)
    formal = texts.select("digest", F.posexplode(F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))).alias("pos", "written")).select(
        "digest", "pos", kind.alias("kind"), "written")
    found = formal
    for gender, patterns in NAMED.items():
        names = F.flatten(F.array(*[F.regexp_extract_all("text", F.lit(pattern), F.lit(1)) for pattern in patterns]))
        people = texts.select("digest", F.explode(names).alias("name"))
        parts = people.select("digest", F.posexplode(F.split("name", "[ -]")).alias("nth", "written"), F.size(F.split("name", "[ -]")).alias("n"))
        found = found.unionByName(parts.select(
            "digest", F.lit(-1).alias("pos"),
            F.when(F.col("nth") < F.col("n") - 1, f"name_{gender}").otherwise("name_family").alias("kind"), "written"))
    return found.distinct().withColumn("value", _normal(F.col("kind"), F.col("written")))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text`` and their count in ``n_replaced``.

    Kinds: see ``KINDS``, and names after a form of address, a greeting, a
    closing formula or a field like ``From:``, of which every mention in the
    text is replaced.  A name without such a cue stays.  An existing
    ``n_replaced`` is replaced; other columns may have any names.  Rows whose text is NULL, empty or without an entity stay as
    they are, with a count of 0; repeated rows stay repeated.
    """
    docs = docs.drop("n_replaced")
    columns = docs.columns
    # No pattern matches a text without a digit, an @ or a form of address.
    has_entity = F.coalesce((F.col("text").rlike("[0-9@]") & F.col("text").rlike(ENTITY)) | F.col("text").rlike(PERSON), F.lit(False))
    clean = docs.where(~has_entity).withColumn("n_replaced", F.lit(0).cast("bigint"))
    touched = docs.where(has_entity).withColumn("_text", F.md5("text"))

    found = stored(_entities(touched.select(F.col("_text").alias("digest"), "text")), "entities")
    named = stored(found.groupBy("value").agg(F.min("kind").alias("kind")), "values")
    drawn = found.join(assign_surrogates(named, key), "value").withColumn("spelt", _as_written(F.col("kind"), F.col("written"), F.col("surrogate")))
    # A name is found in any of these spellings.  Sorting puts capitals first,
    # so one written in capitals stays so.
    spellings = F.array(*[F.struct(known.alias("known"), new.alias("new")) for known, new in (
        (F.upper("value"), F.upper("surrogate")), (F.initcap("value"), F.col("surrogate")), (F.col("written"), F.col("surrogate")))])
    by_text = drawn.groupBy(F.col("digest").alias("_digest")).agg(
        F.transform(F.sort_array(F.collect_list(F.when(F.col("pos") >= 0, F.struct("pos", "spelt")))), lambda x: x["spelt"]).alias("_formal"),
        F.sort_array(F.flatten(F.collect_set(F.when(F.col("pos") < 0, spellings)))).alias("_names"),
        F.size(F.collect_set(F.when(F.col("pos") < 0, F.col("value")))).alias("_named"))
    by_text = by_text.withColumn("_known", F.col("_names.known")).withColumn("_new", F.col("_names.new"))

    def with_names(part: Column) -> Column:
        words = F.split(part, r"(?<=\p{L})(?=\P{L})|(?<=\P{L})(?=\p{L})")
        place = lambda word: F.nullif(F.array_position("_known", word), F.lit(0)).cast("int")
        renamed = F.array_join(F.transform(words, lambda w: F.coalesce(F.try_element_at("_new", place(w)), w)), "")
        return F.when(F.col("_named") > 0, renamed).otherwise(part)

    parts = F.arrays_zip(F.split("text", ENTITY, -1).alias("between"), F.col("_formal").alias("formal"))
    text = F.array_join(F.transform(parts, lambda p: F.concat(with_names(p["between"]), F.coalesce(p["formal"], F.lit("")))), "")
    replaced = (touched.join(by_text, F.col("_text") == F.col("_digest"))
                .withColumn("n_replaced", (F.size("_formal") + F.col("_named")).cast("bigint")).withColumn("text", text))
    if "n_chars" in columns:
        replaced = replaced.withColumn("n_chars", F.length("text").cast("bigint"))
    return clean.unionByName(replaced.select(*columns, "n_replaced"))


def surrogate_key(spark: SparkSession) -> str:
    """The key of the session setting ``KEY_SETTING``; without one, a new key,
    whose surrogates can't be matched with those of another run."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def replace_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced, ready to share."""
    docs = documents(spark, folder).select("doc_id", "text")
    return replace_personal_data(docs, surrogate_key(spark))
