"""Replace personal data and secrets by keyed surrogates of the same form.

E-mail and IP addresses, phone, card, account and identity numbers, keys and
passwords are found by one pattern. Each is replaced character by character: digits
by digits, letters by letters of the same case, script and kind (vowel or consonant),
while separators, country codes and top-level domains stay. Names are found after a
title and replaced word by word, wherever the document has them (see ``names``).

The replacement depends only on a secret key and the entity's normal form, so one
entity gets one surrogate in all documents and spellings. Surrogates that two
entities share, or that are themselves in the corpus, are drawn again until all
are distinct; only those exceptions are joined back to the documents. What is stored
on the way is encrypted with the key.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.names import FEMALE, GIVEN_NAMES, MALE, NAME, name_words
from tessera.llm.text_statistics import free_name
from tessera.session import checkpoint_root, materialize, run_id

# "secret:" and "token:" also stand in ordinary text, so what follows them must be quoted or have a digit.
SECRET_WORDS = (r"(?i:\b(?:(?:password|passwd|pwd|api[_-]?key|access[_-]?key)\b[\"']?\s{0,3}[:=]\s{0,3}[\"']?"
                r"|(?:secret|token)\b[\"']?\s{0,3}(?:=\s{0,3}[\"']?|:\s{0,3}(?:[\"']|(?=[^\s\"']*\d)))))")
PASSWORD = SECRET_WORDS + r"[^\s\"']{6,}"
# Phone numbers as written within a country, and with 00 or + and single-digit area codes.
ALONE, ENDS = r"(?<![\p{L}\p{N}_]|\d[.,/-])", r"(?![.,]?\d|[\p{L}_])"
PHONES = [
    r"(?:\+|(?<![\p{L}\p{N}])00)[1-9]\d{0,2}[ .-](?:\(0\)[ .-]?)?(?=\d(?:[ .-]?\d){7,11}(?!\d))\d{1,9}(?:[ .-]?\d{2,9}){0,5}(?!\d)",
    # French: five pairs, or ten digits together as elsewhere in Europe
    ALONE + r"0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4}|\d{8,9})" + ENDS,
    # German and British: area code, then the number in one to five groups
    ALONE + r"\(?(?=0[1-9](?:[ ()/-]{0,3}\d){6,11}(?!\d))0[1-9]\d{1,4}(?:\) ?| ?[/-] ?| )(?:\d{5,9}(?:[ -]\d{1,4})?|\d{2,4}(?:[ -]\d{2,4}){1,4})" + ENDS,
    # Spanish: nine digits from 6 on; with a group before or behind, or a unit, they are part of a large number
    r"(?<![\p{L}\p{N}_]|\d[.,/ -]|[$€£] ?)(?:[6-9]\d\d(?: \d{3} \d{3}|-\d{3}-\d{3}|(?: \d\d){3}|(?:-\d\d){3}|\d{6})"
    r"|[89]\d \d{3} (?:\d\d \d\d|\d{4}))(?![.,/ -]?\d| ?[%$€£]|[\p{L}_])",
]
# Together or in the groups printed on cards; four years in a row are none, and of 13 digits only numbers that begin as cards do.
CARDS = (r"(?<![\d.])(?:\d{14,19}|4\d{12}|3\d{3}(?: \d{6} |-\d{6}-)\d{5}"
         r"|(?!(?:(?:19|20)\d\d[ -]){3}(?:19|20)\d\d)\d{4}(?:(?: \d{4}){3}|(?:-\d{4}){3}))(?!\d)")
IPV6 = r"(?<![\p{L}\p{N}:])(?=[A-Fa-f:]*\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\p{L}\p{N}:])"
PATTERN = "|".join([
    PASSWORD,
    r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)",
    r"(?<![\d(])\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\d)",
    r"(?<!\d)\d{3}-\d{2}-\d{4}(?!\d)",
    CARDS, IPV6,
    r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    *PHONES,
    r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+\d)(?=[\d_-]*+[A-Za-z])[A-Za-z0-9_-]{24,}+",
])
# What stays in front of a replaced value and behind it.
KEPT_BEFORE = rf"^(?:{SECRET_WORDS}|\+\d{{1,2}}(?=[ .(-]))"
KEPT_AFTER = r"(?<=@.{1,250})\.\p{L}+$"

# Letters that replace letters of the same group, by pattern of the group.
ALPHABETS = [
    ("[0-9]", "0123456789"), ("[aeiou]", "aeiou"), ("[AEIOU]", "AEIOU"),
    ("[a-z]", "bcdfghjklmnpqrstvwxyz"), ("[A-Z]", "BCDFGHJKLMNPQRSTVWXYZ"),
    (r"[\p{IsLatin}&&\p{Ll}]", "àáâäèéêëìíîïòóôöùúûüñç"), (r"[\p{IsLatin}&&\p{Lu}]", "ÀÁÂÄÈÉÊËÌÍÎÏÒÓÔÖÙÚÛÜÑÇ"),
    (r"[\p{IsCyrillic}&&\p{Ll}]", "абвгдежзиклмнопрстуфхцчшэюя"), (r"[\p{IsCyrillic}&&\p{Lu}]", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ"),
    (r"[\p{IsGreek}&&\p{Ll}]", "αβγδεζηθικλμνξοπρστυφχψω"), (r"[\p{IsGreek}&&\p{Lu}]", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ"),
    (r"\p{IsHan}", "明国文海山田中林高金木水火土石天光花春秋"),
]
HEX = [("[0-9]", "0123456789"), ("[a-f]", "abcdef"), ("[A-F]", "ABCDEF")]
WIDEN_AFTER = 4  # draws after which a surrogate is made longer, so that small spaces cannot run out
MAX_DRAWS = 40


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once and written once in the plan, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _sealed(key: str) -> Column:
    """The key that stored values are encrypted with."""
    return F.unhex(F.sha2(F.lit(f"storage|{key}"), 256))


def keep_sealed(df: DataFrame, key: str) -> DataFrame:
    """Compute ``df`` once, as ``materialize`` does, but store its texts encrypted."""
    texts = [name for name, kind in df.dtypes if kind == "string"]
    stored = materialize(df.withColumns({c: F.aes_encrypt(F.col(c), _sealed(key)) for c in texts}))
    return stored.withColumns({c: F.aes_decrypt(F.col(c), _sealed(key)).cast("string") for c in texts})


def _store_maps(df: DataFrame, name: str, column: str, kind: str, key: str) -> DataFrame:
    """Store the map ``column`` encrypted, next to ``name``. A stored table has a known size, so Spark broadcasts it only if it is small."""
    folder = f"{checkpoint_root(df.sparkSession)}/surrogates-{run_id()}"
    df.select(name, F.aes_encrypt(F.to_json(column), _sealed(key)).alias(column)).write.parquet(folder)
    opened = F.from_json(F.aes_decrypt(F.col(column), _sealed(key)).cast("string"), kind)
    return df.sparkSession.read.parquet(folder).select(name, opened.alias(column))


def check_sum(digits: Column) -> Column:
    """Luhn's sum of a number, modulo 10: 0 for card numbers with a right check digit."""
    def value(digit: Column, at: Column) -> Column:
        twice = digit.cast("int") * (1 + at % 2)
        return twice - F.when(twice > 9, 9).otherwise(0)
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda a, b: a + b) % 10


def _keep_check_digit(value: Column, put: Column) -> Column:
    """``put`` with its last digit set so that a card number that was valid stays valid."""
    number = lambda text: F.regexp_replace(text, "[ -]", "")
    last = (F.right(put, F.lit(1)).cast("int") + 10 - check_sum(number(put))) % 10
    fixed = F.concat(F.substring(put, F.lit(1), F.length(put) - 1), last.cast("string"))
    card = value.rlike(r"^\d{4}[\d -]{9,15}$") & number(value).rlike(r"^\d{13,19}$")
    return F.when(F.when(card, check_sum(number(value)) == 0), fixed).otherwise(put)


def _parts(match: Column) -> tuple[Column, Column, Column]:
    """What stays before, the value to replace, and what stays after it."""
    before, after = F.regexp_extract(match, KEPT_BEFORE, 0), F.regexp_extract(match, KEPT_AFTER, 0)
    value = F.substring(match, F.length(before) + 1, F.length(match) - F.length(before) - F.length(after))
    return before, value, after


def entity_of(match: Column) -> Column:
    """The normal form shared by all spellings of an entity: lower case, and digits only for numbers."""
    _, value, after = _parts(match)
    number = ~match.rlike(r"\p{L}") & ~value.rlike(r"^(\d{1,3}\.){3}\d{1,3}$")
    return F.when(number, F.regexp_replace(value, r"\D", "")).otherwise(F.lower(F.concat(value, after)))


def _replace_letters(value: Column, seed: Column, alphabets: list[tuple[str, str]]) -> Column:
    """Replace each letter and digit; the n-th one depends on the seed and n only, whatever stands between."""
    def replaced(letter: Column, draw: Column) -> Column:
        put = letter
        for group, alphabet in reversed(alphabets):
            at = F.pmod(draw, F.lit(len(alphabet))).cast("int") + 1
            put = F.when(letter.rlike(group), F.substring(F.lit(alphabet), at, F.lit(1))).otherwise(put)
        return put

    def step(state: Column, letter: Column) -> Column:
        moved = F.when(letter.rlike(r"[\p{L}\p{N}]"), state["n"] + 1).otherwise(state["n"])
        put = _let(F.xxhash64(seed, state["n"]), lambda draw: replaced(letter, draw))
        return F.struct(moved.alias("n"), F.concat(state["out"], put).alias("out"))

    start = F.struct(F.lit(0).alias("n"), F.lit("").alias("out"))
    return F.aggregate(F.split(value, ""), start, step, lambda state: state["out"])


def surrogate(match: Column, key: str, draw: Column) -> Column:
    """The ``draw``-th surrogate of a matched entity, in the form of ``match``."""
    before, value, after = (part.alias(name) for part, name in zip(_parts(match), ("before", "value", "after")))
    seed = F.sha2(F.concat(F.lit(key), F.lit("|"), entity_of(match), F.lit("|"), draw.cast("string")), 256)
    return _let(F.struct(before, value, after, seed.alias("seed"), (draw >= WIDEN_AFTER).alias("widen")), _put)


def _put(x: Column) -> Column:
    """The surrogate from a match's parts and seed."""
    value, seed = x["value"], x["seed"]
    octets = F.concat_ws(".", *[(F.pmod(F.xxhash64(seed, F.lit(i)), F.lit(254)) + 1).cast("string") for i in range(4)])
    hexadecimal = value.rlike("^(?:[0-9a-fA-F]{16,}|[0-9a-fA-F]{1,4}:[0-9a-fA-F:]+)$")
    letters = F.when(hexadecimal, _replace_letters(value, seed, HEX)).otherwise(_replace_letters(value, seed, ALPHABETS))
    letters = _let(letters, lambda put: _keep_check_digit(value, put))
    wider = F.when(x["widen"] & F.concat(value, x["after"]).rlike(r"\p{L}"),
                   F.translate(F.substring(seed, 1, 6), "0123456789", "ghijklmnop")).otherwise("")
    put = F.when(value.rlike(r"^(\d{1,3}\.){3}\d{1,3}$"), octets).otherwise(F.concat(letters, wider))
    return F.concat(x["before"], put, x["after"])


def _matches(text: str) -> Column:
    """All matches of PATTERN; texts without digits and @ can only match its first part."""
    found = lambda pattern: F.regexp_extract_all(F.col(text), F.lit(pattern), F.lit(0))
    return F.when(F.col(text).rlike("[0-9@]"), found(PATTERN)).otherwise(found(PASSWORD))


def distinct_draws(entities: DataFrame, form: Callable[[Column], Column], key: str) -> DataFrame:
    """The first draw of each entity whose surrogate is free: entity, draw.

    ``entities`` has unique values ``entity`` and what ``form`` needs to give the
    normal form of a draw's surrogate. A surrogate is free if no other entity has
    it and it is not an entity of the corpus itself.
    """
    known = entities.select(F.col("entity").alias("form"))
    pending, settled = entities.withColumn("draw", F.lit(0)), None
    for _ in range(MAX_DRAWS):
        drawn = keep_sealed(pending.withColumn("form", form(F.col("draw"))), key)
        taken = known if settled is None else known.union(settled.select("form"))
        free = drawn.join(taken, "form", "left_anti")
        first = free.groupBy("form").agg(F.min("entity").alias("entity"))
        won = keep_sealed(free.join(first, ["form", "entity"], "left_semi").select("entity", "form", "draw"), key)
        settled = won if settled is None else settled.union(won)
        pending = keep_sealed(drawn.join(won, "entity", "left_anti").withColumn("draw", F.col("draw") + 1).drop("form"), key)
        if pending.isEmpty():
            return settled.select("entity", "draw")
    raise ValueError(f"no distinct surrogates after {MAX_DRAWS} draws")


def repeated_draws(mentions: DataFrame, key: str) -> DataFrame:
    """Entities among the column ``match`` whose first surrogate was not free, with the draw that is: entity, draw."""
    entities = keep_sealed(mentions.groupBy(entity_of(F.col("match")).alias("entity")).agg(F.min("match").alias("match")), key)
    return distinct_draws(entities, lambda draw: entity_of(surrogate(F.col("match"), key, draw)), key).filter("draw > 0")


def name_surrogate(kind: Column, word: Column, key: str, draw: Column) -> Column:
    """The ``draw``-th surrogate of a word of a name.

    A given name becomes another one of its gender and script, with a second part
    once the list may have run out. A surname keeps its last letter, which can
    carry its gender.
    """
    seed = F.sha2(F.concat_ws("|", F.lit(key), kind, F.lower(word), draw.cast("string")), 256)
    wide = draw >= WIDEN_AFTER
    letters = F.concat(_replace_letters(F.substring(word, F.lit(1), F.length(word) - 1), seed, ALPHABETS),
                       F.when(wide, F.translate(F.substring(seed, 1, 4), "0123456789", "ghijklmnop")).otherwise(""), F.right(word, F.lit(1)))
    names = F.lit(None).cast("array<string>")
    for script, lists in GIVEN_NAMES.items():
        for gender in (FEMALE, MALE):
            names = F.when((kind == gender) & word.rlike(script), F.array(*map(F.lit, lists[gender]))).otherwise(names)

    def put(x: Column) -> Column:
        given = F.get(x["others"], F.pmod(F.xxhash64(x["seed"]), F.size(x["others"])).cast("int"))
        return F.when(x["others"].isNull(), x["letters"]).when(wide, F.concat_ws("-", given, x["letters"])).otherwise(given)

    return _let(F.struct(F.array_remove(names, word).alias("others"), letters.alias("letters"), seed.alias("seed")), put)


def replace_names(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with the names that follow a title replaced, there and wherever else the same document has them."""
    columns = docs.columns
    name, put = free_name(docs, "_text_key"), free_name(docs, "_names")
    named = docs.filter(F.col(text).rlike(NAME)).select(F.xxhash64(text).alias(name), F.explode(name_words(F.col(text))).alias("found"))
    words = keep_sealed(named.select(name, "found.kind", "found.word").distinct().withColumn("entity", F.concat_ws(":", "kind", F.lower("word"))), key)
    entities = keep_sealed(words.groupBy("entity").agg(F.min("kind").alias("kind"), F.min("word").alias("word")), key)
    made = lambda draw: name_surrogate(F.col("kind"), F.col("word"), key, draw)
    # Surrogates of given names are common names, so they may occur in the corpus; they only differ from one another.
    taken = F.when(F.col("kind").isin(FEMALE, MALE), F.lit("new ")).otherwise("")
    draws = distinct_draws(entities, lambda draw: F.concat(taken, F.col("kind"), F.lit(":"), F.lower(made(draw))), key)
    settled = entities.join(draws, "entity").select("entity", made(F.col("draw")).alias("new"))
    # A word that is both a given name and a surname in a document gets one surrogate there.
    surrogates = words.join(settled, "entity").groupBy(name, "word").agg(F.min_by("new", "kind").alias("new")).groupBy(name).agg(
        F.map_from_entries(F.collect_list(F.struct("word", "new"))).alias(put))
    marked = docs.withColumn(name, F.xxhash64(text)).join(_store_maps(surrogates, name, put, "map<string,string>", key), name, "left")
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join(F.map_keys(put), "|"), F.lit(r")(?![\p{L}\p{N}])"))
    new = F.transform(F.regexp_extract_all(F.col(text), pattern, F.lit(0)), lambda word: F.element_at(F.col(put), word))
    joined = F.array_join(F.zip_with(F.split(F.col(text), pattern, -1), new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return marked.withColumn(text, F.when(F.col(put).isNotNull(), joined).otherwise(F.col(text))).select(*columns)


def replace_entities(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with every detected entity in ``text`` replaced; all else, and null texts, unchanged."""
    docs = replace_names(docs, key, text)
    columns = docs.columns
    name = free_name(docs, "_text_key")
    found = docs.select(F.xxhash64(text).alias(name), F.explode(_matches(text)).alias("match"))
    mentions = keep_sealed(found.distinct(), key)
    again = mentions.withColumn("entity", entity_of(F.col("match"))).join(repeated_draws(mentions, key), "entity")
    draws, matches = free_name(docs, "_draws"), free_name(docs, "_matches")
    repeated = again.select(name, "entity", "draw").distinct().groupBy(name).agg(
        F.map_from_entries(F.collect_list(F.struct("entity", "draw"))).alias(draws))
    marked = (docs.withColumn(name, F.xxhash64(text)).join(_store_maps(repeated, name, draws, "map<string,int>", key), name, "left")
              .withColumn(matches, _matches(text)))
    draw = lambda m: F.coalesce(F.element_at(F.col(draws), entity_of(m)), F.lit(0))
    put = F.transform(matches, lambda m: surrogate(m, key, draw(m)))
    joined = F.array_join(F.zip_with(F.split(text, PATTERN, -1), put, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return marked.withColumn(text, F.when(F.size(matches) > 0, joined).otherwise(F.col(text))).select(*columns)


def private_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with personal data and secrets replaced."""
    return replace_entities(spark.read.parquet(f"{source_dir}/documents.parquet"), surrogate_key(spark))


def surrogate_key(spark: SparkSession) -> str:
    """The secret that surrogates depend on, from the setting spark.tessera.surrogateKey; without it one drawn for this run."""
    return spark.conf.get("spark.tessera.surrogateKey", None) or secrets.token_hex(32)
