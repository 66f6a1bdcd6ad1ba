"""Replace personal data by made-up values of the same kind and form.

Every entity gets one surrogate, drawn with a secret key from its normal form:
the digits of a phone or card number, an address in lower case, a given or a
family name. Each mention then takes that surrogate in its own format, so
mentions of one person or number still belong together. Names keep their
title, gender and script, cards and bank accounts a valid check number. Within
a document, names found beside a title are replaced wherever they stand alone.
Two entities never share a surrogate, and none is a value that really occurs:
such draws are repeated.

Everything runs as built-in DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.tables import TEXT_ID, join_groups, read_documents, stored, with_text_ids

EMAIL = r"(?<![\p{L}\w.+-])[\p{L}\w.+-]++@[\p{L}\w][\p{L}\w-]*+(?:\.[\p{L}\w][\p{L}\w-]*+)+"
# Long tokens that mix letters and digits: keys, passwords, access tokens.
SECRET = r"(?<![\w-])(?=[\w-]{20})(?=[A-Za-z_-]*+\d)(?=[\d_-]*+[A-Za-z])[\w-]++"
ACCOUNT = r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)"
CARD = r"(?<!\d)\d{4}(?:[ -]?\d{4}){3}(?!\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
PHONE = (
    r"(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|(?<!\d)\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\d)"
    r"|\+\d{1,3}(?:[ .-]?(?:\(\d{1,4}\)|\d{2,4})){2,5}(?!\d)|(?<!\d)0\d(?:[ .-]\d{2}){4}(?!\d))"
)
# In this order: an account number may look like a secret, and a secret may hold the digits of a phone number.
PATTERNS = {"email": EMAIL, "account": ACCOUNT, "secret": SECRET, "address": ADDRESS, "card": CARD, "social": SOCIAL, "phone": PHONE}
ENTITY = "|".join(PATTERNS.values())

FEMALE = "Mrs|Ms|Miss|Frau|Mme|Madame|Sra|Señora|Госпожа|госпожа"
MALE = "Mr|Herr|Monsieur|Sr|Señor|Господин|господин"
NEUTRAL = "Dr|Prof|Professor|Dra"
NAME = r"\p{Lu}[\p{L}'’-]++"
PERSON = rf"(?<![\p{{L}}\w])(?:(?:{FEMALE}|{MALE}|{NEUTRAL})\.? )++{NAME}(?: {NAME})?"
NAMES = rf"(?<![\p{{L}}\w]){NAME}(?: {NAME})*+"

# Surrogate names are made of syllables; the endings show the gender.
SYLLABLES = {"latin": "ba de fi go ka le mi no pa re si to va we zi lu", "cyrillic": "ба де фи го ка ле ми но па ре си то ва ну зи лу"}
ENDINGS = {("latin", "female"): "na", ("latin", "male"): "n", ("cyrillic", "female"): "на", ("cyrillic", "male"): "н"}


def kind_of(value: Column) -> Column:
    """The type of a matched entity, by the first pattern that it matches."""
    whole = [F.when(value.rlike(rf"^(?:{pattern})$"), F.lit(kind)) for kind, pattern in PATTERNS.items()]
    return F.coalesce(*whole, F.lit("phone"))


def normal_form(kind: Column, value: Column) -> Column:
    """What all formats of one entity share. Phone numbers count by their last nine digits, without any prefix."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(kind == "email", F.lower(value)).when(kind == "account", F.replace(value, F.lit(" "), F.lit("")))
        .when(kind == "phone", F.right(digits, F.lit(9))).when(kind.isin("card", "social"), digits).otherwise(value)
    )


def _number(draw: Column, at: int | Column, below: int) -> Column:
    """A number below ``below`` from two hexadecimal digits of a draw."""
    return F.conv(F.substr(draw, F.lit(at), F.lit(2)), 16, 10).cast("int") % below


def _same_form(value: Column, draw: Column) -> Column:
    """``value`` with other letters and digits of the same case at the same places; hexadecimal text stays so."""
    letters, of = F.lit("abcdefghijklmnopqrstuvwxyz"), F.when(value.rlike("^[0-9a-fA-F]+$"), 6).otherwise(26)

    def change(char: Column, i: Column) -> Column:
        n = _number(draw, 1 + (2 * i) % 62, 250) + F.floor(i / 31).cast("int")
        letter = F.substr(letters, n % of + 1, F.lit(1))
        return (
            F.when(char.rlike("[0-9]"), (n % 10).cast("string"))
            .when(char.rlike("[a-z]"), letter).when(char.rlike("[A-Z]"), F.upper(letter))
            .when(char.rlike(r"\p{L}"), letter).otherwise(char)
        )

    return F.array_join(F.transform(F.split(value, ""), change), "")


def _with_check_digit(card: Column) -> Column:
    """A card number whose last digit is replaced so that the Luhn sum holds."""
    digits = F.reverse(card)

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(2), F.length(digits)), F.lit(0), add)
    return F.concat(F.left(card, F.length(card) - 1), ((10 - total % 10) % 10).cast("string"))


def _with_check_number(account: Column, country: Column) -> Column:
    """An account number in ``country`` whose check number leaves 1 when divided by 97, letters counting from 10."""
    rest = F.substr(account, F.lit(5), F.length(account))
    codes = F.transform(F.split(F.concat(rest, country, F.lit("00")), ""), lambda c: F.conv(c, 36, 10))
    left = F.aggregate(F.split(F.array_join(codes, ""), ""), F.lit(0), lambda r, d: (r * 10 + d.cast("int")) % 97)
    return F.concat(country, F.lpad((98 - left).cast("string"), 2, "0"), rest)


def _name(kind: Column, value: Column, draw: Column, attempt: Column) -> Column:
    """A given name of the gender in ``kind``, or a family name, in the script of ``value``.

    Every further attempt adds a syllable, so there are enough names for any corpus.
    """
    def made(script: str) -> Column:
        pool = F.split(F.lit(SYLLABLES[script]), " ")
        size = F.when(kind == "family", 4).otherwise(2) + attempt
        syllables = F.transform(F.sequence(F.lit(1), size), lambda i: F.element_at(pool, _number(draw, 1 + (2 * i) % 62, 16) + 1))
        ending = F.when(kind == "female", ENDINGS[script, "female"]).when(kind == "male", ENDINGS[script, "male"]).otherwise("")
        return F.initcap(F.concat(F.array_join(syllables, ""), ending))

    return F.when(value.rlike(r"\p{IsCyrillic}"), made("cyrillic")).otherwise(made("latin"))


def _draw(entities: DataFrame, key: str) -> DataFrame:
    """Add ``surrogate`` to rows of kind, value (in normal form) and attempt."""
    kind, value = F.col("kind"), F.col("value")
    draw = F.sha2(F.concat_ws("\n", F.lit(key), "kind", "value", F.col("attempt").cast("string")), 256)
    octets = F.concat_ws(".", *[_number(draw, at, 254) + 1 for at in (1, 3, 5, 7)])
    address = F.concat(
        _same_form(F.substring_index("value", "@", 1), draw), F.lit("@mail"), _number(draw, 61, 100), F.lit(".example."),
        F.element_at(F.array(F.lit("com"), F.lit("net"), F.lit("org")), _number(draw, 63, 3) + 1),
    )
    drawn = entities.withColumn(
        "drawn",
        F.when(kind == "email", address).when(kind == "address", octets)
        .when(kind.isin("family", "female", "male"), _name(kind, value, draw, F.col("attempt"))).otherwise(_same_form(value, draw)),
    )
    surrogate = (
        F.when(kind == "card", _with_check_digit(F.col("drawn")))
        .when(kind == "account", _with_check_number(F.col("drawn"), F.left(value, F.lit(2)))).otherwise(F.col("drawn"))
    )
    return drawn.withColumn("surrogate", surrogate).drop("drawn")


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate of its own for each distinct (kind, value) of ``entities``.

    Draws that two values of a kind share, or that equal a real value, are
    repeated for all but the first value, until none is left.
    """
    both = ["kind", "value"]
    real = entities.select("kind", F.col("value").alias("surrogate"))
    current = stored(_draw(entities.select(*both).withColumn("attempt", F.lit(0)), key), "surrogates")
    while True:
        first = current.groupBy("kind", "surrogate").agg(F.min(F.struct(-F.col("attempt"), "value")).alias("owner"), F.count("*").alias("n"))
        clash = (
            current.join(first.where("n > 1"), ["kind", "surrogate"]).where("value != owner.value").select(*both)
            .unionByName(current.join(real, ["kind", "surrogate"], "left_semi").select(*both)).distinct()
        )
        clash = stored(clash, "surrogate_clashes")
        if clash.isEmpty():
            return current.select(*both, "surrogate")
        again = current.join(clash, both, "left_semi").drop("surrogate").withColumn("attempt", F.col("attempt") + 1)
        current = stored(current.join(clash, both, "left_anti").unionByName(_draw(again, key)), "surrogates")


def in_format(value: Column, kind: Column, surrogate: Column) -> Column:
    """``surrogate`` written as the mention ``value`` is: its separators, prefix and capitals."""
    chars = F.split(value, "")
    # Characters that the surrogate fills, from the end; those before them, such as a country code, stay.
    filled = F.regexp_replace(value, F.when(kind == "account", " ").otherwise("[^0-9]"), "")
    skip = F.length(filled) - F.length(surrogate)

    def fill(state: Column, char: Column) -> Column:
        counts = F.when(kind == "account", char != " ").otherwise(char.rlike("[0-9]"))
        at = state["at"] + F.when(counts, 1).otherwise(0)
        new = F.when(counts & (at > skip), F.substr(surrogate, at - skip, F.lit(1))).otherwise(char)
        return F.struct(at.alias("at"), F.concat(state["text"], new).alias("text"))

    filled_in = F.aggregate(chars, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), fill)["text"]
    local = F.length(F.substring_index(value, "@", 1))
    capitals = F.array_join(
        F.transform(F.split(surrogate, ""), lambda c, i: F.when((i < local) & F.get(chars, i).rlike(r"\p{Lu}"), F.upper(c)).otherwise(c)), ""
    )
    return F.when(kind == "email", capitals).when(kind.isin("phone", "card", "social", "account"), filled_in).otherwise(surrogate)


def _name_parts(texts: DataFrame) -> DataFrame:
    """Names beside a title, for each text: TEXT_ID, word, kind (family, female or male).

    A title that fits both genders takes that of another mention in the text,
    else the usual ending of a given name decides.
    """
    person = texts.select(TEXT_ID, F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(PERSON), F.lit(0)))).alias("person"))
    gender = F.when(F.col("person").rlike(rf"(?:^| )(?:{FEMALE})\.? "), "female").when(F.col("person").rlike(rf"(?:^| )(?:{MALE})\.? "), "male")
    names = F.split(F.regexp_replace("person", rf"^(?:(?:{FEMALE}|{MALE}|{NEUTRAL})\.? )++", ""), " ")
    words = person.select(TEXT_ID, gender.alias("gender"), F.size(names).alias("parts"), F.posexplode(names).alias("at", "word"))
    family = F.col("at") == F.col("parts") - 1
    kinds = words.groupBy(TEXT_ID, "word").agg(F.max(family).alias("family"), F.max(F.when(~family, F.col("gender"))).alias("gender"))
    usual = F.when(F.col("word").rlike("[aeаяе]$"), "female").otherwise("male")
    return kinds.select(TEXT_ID, "word", F.when(F.col("family"), "family").otherwise(F.coalesce("gender", usual)).alias("kind"))


def _maps(mentions: DataFrame, new: DataFrame, keys: list[str], name: str) -> DataFrame:
    """For each text, a map from its mentions to what replaces them. ``new`` has a row for each value of ``keys``."""
    counts = mentions.groupBy(*keys).agg(F.count("*").alias("_mentions"))
    key = F.concat_ws(":", *keys).alias("_key")
    named = join_groups(
        stored(mentions.select(TEXT_ID, F.col(keys[0]).alias("_old"), key), f"{name}_mentions"),
        stored(new.join(counts, keys).select(key, "_new", "_mentions"), f"{name}_surrogates"),
        "_key", "_mentions", mentions.count(),
    )
    return named.groupBy(TEXT_ID).agg(F.map_from_entries(F.collect_list(F.struct("_old", "_new"))).alias(name))


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """One row per document: doc_id, text with surrogates, n_replaced.

    Null texts stay null. ``key`` decides the surrogates; keep it secret, as
    whoever knows it can test guesses. Ids may be missing or repeated. A name
    without a title anywhere in its document is not detected.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    texts = with_text_ids(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")))
    mentions = stored(
        texts.select(TEXT_ID, F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)))).alias("mention")), "mentions"
    )
    kind = kind_of(F.col("mention"))
    values = mentions.select("mention").distinct().select("mention", kind.alias("kind"), normal_form(kind, F.col("mention")).alias("value"))
    values = stored(values, "entities")
    drawn = values.join(surrogates(values.select("kind", "value").distinct(), key), ["kind", "value"])
    written = drawn.select("mention", in_format(F.col("mention"), F.col("kind"), F.col("surrogate")).alias("_new"))

    parts = stored(_name_parts(texts), "name_parts")
    people = surrogates(parts.select("kind", F.col("word").alias("value")).distinct(), key)
    names = people.select(F.col("value").alias("word"), "kind", F.col("surrogate").alias("_new"))
    maps = _maps(mentions, written, ["mention"], "entities").join(_maps(parts, names, ["word", "kind"], "names"), TEXT_ID, "full")

    def renamed(run: Column) -> Column:
        return F.array_join(F.transform(F.split(run, " "), lambda w: F.coalesce(F.try_element_at("names", w), w)), " ")

    def woven(text: Column, pattern: str, change) -> Column:
        """``text`` with every match of ``pattern`` changed."""
        new = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), change)
        return F.array_join(F.zip_with(F.split(text, pattern, -1), new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")

    def with_names(text: Column) -> Column:
        return F.when(F.col("names").isNull(), text).otherwise(woven(text, NAMES, renamed))

    # Names are replaced between the other entities, never inside them.
    found = F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))
    between = F.transform(F.split("text", ENTITY, -1), with_names)
    text = F.array_join(F.zip_with(between, found, lambda a, b: F.concat(a, F.coalesce(F.try_element_at("entities", b), b, F.lit("")))), "")
    runs = F.flatten(F.transform(F.split("text", ENTITY, -1), lambda t: F.regexp_extract_all(t, F.lit(NAMES), F.lit(0))))
    people_found = F.when(F.col("names").isNull(), 0).otherwise(F.size(F.filter(runs, lambda run: renamed(run) != run)))
    touched = F.col("entities").isNotNull() | F.col("names").isNotNull()
    return texts.join(maps, TEXT_ID, "left").select(
        "doc_id", F.when(touched, text).otherwise(F.col("text")).alias("text"),
        F.when(touched, F.size(found) + people_found).otherwise(0).cast("long").alias("n_replaced"),
    )


def surrogates_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in ``folder`` with surrogates, under the session's key ``spark.wardstat.surrogate.key``."""
    return replace_entities(read_documents(spark, folder), spark.conf.get("spark.wardstat.surrogate.key", ""))
