"""Replace personal data by surrogates, in DataFrame functions only.

Every detected value gets a replacement of its own kind and format, derived
from a secret key, so that the same value reads the same everywhere (with the
same key also in another run) and different values stay different. Candidates
are checked for collisions with each other and with values found in the texts;
those that collide are derived anew until none is left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlake.llm.components import staged
from wagerlake.llm.rows import without
from wagerlake.sources.tables import read_table

_FEMALE_TITLES = r"(?:Mrs|Ms|Miss|Frau|Mme|Madame|Señora|Sra|Госпожа)"
_MALE_TITLES = r"(?:Mr|Herr|Monsieur|Señor|Sr|Господин)"
_NAME = r"\p{Lu}\p{Ll}\p{L}*(?:-\p{L}+|'(?!s\b)\p{L}+)*"
_LOCAL = r"[\p{L}\p{N}._%+-]"
#: Numbers without a country code: (443) 555-5793, 443-555-5793, 030 1234567, 01 23 45 67 89.
_NATIONAL = (r"(?:\(\d{2,5}\)[ -]?\d{2,4}(?:[ .-]?\d{2,4}){1,3}"
             r"|(?<![\w.,$-])(?:(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
             r"|0\d{2,4}[ /-]\d{2,4}(?:[ -]?\d{2,4}){1,3}|0\d(?:[ .]\d{2}){4}))(?!-?\d| \d{3})")

#: What is looked for, by kind, in order of precedence. The values of a title
#: followed by two names are the given name and, after it, the family name.
_PATTERNS = {
    "secret": r"(?i:[\w-]{0,40}?(?:token|secret(?:[_-]?key)?|password|passwd|api[_-]?key|access[_-]?key)[\"']?)"
              # Quoted or after an equals sign, any value; in running text ("token: required"), none that is a plain word.
              r"(?:(?:\s?=\s?[\"']?|\s?:\s?[\"'])(?=[+/_-]*[A-Za-z0-9])|\s?:\s?(?=[A-Za-z+/_-]*(?:\d|[a-z][A-Z])))"
              r"[A-Za-z0-9+/_-]{8,}",
    "email": rf"(?<!{_LOCAL}){_LOCAL}++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)",
    "phone": r"\+\d{1,3}[ -]?\(?\d{2,4}\)?(?:[ -]?\d{2,4}){2,4}(?!\d)|" + _NATIONAL,
    "number": r"(?<![\w.])\d(?:[ -]?\d){12,18}(?!\d)",
    "female": rf"\b{_FEMALE_TITLES}\.? {_NAME}(?= \p{{Lu}}\p{{Ll}})",
    "male": rf"\b{_MALE_TITLES}\.? {_NAME}(?= \p{{Lu}}\p{{Ll}})",
    "family": rf"\b(?:{_FEMALE_TITLES}|{_MALE_TITLES})\.? {_NAME}"
              rf"|(?<=\p{{L}} )(?=\p{{Lu}}\p{{Ll}})(?<=\b(?:{_FEMALE_TITLES}|{_MALE_TITLES})\.? \p{{Lu}}[\p{{L}}'-]{{1,30}} ){_NAME}",
}
#: What may be a name without a title.
_WORD = rf"(?<![\p{{L}}\d]){_NAME}"
#: Mentions begin at a word's start, which rules out most positions at once.
_ANY = r"(?<![a-z\p{L}\d])(?:" + "|".join(_PATTERNS.values()) + ")"

#: Every mention holds a digit, one of these characters or the start of a title.
_SIGNS = "[0-9@=:]"
_TITLE_STARTS = ["Mr", "Ms", "Miss", "Frau", "Herr", "Mme", "Madame", "Monsieur", "Señor", "Sr", "Госпо"]

#: Given names by kind and script; longer ones are joined from several.
_GIVEN = {
    ("female", "latin"): "Anna Clara Elena Emma Eva Ida Julia Laura Lea Lina Maria Mia Nora Olga Paula Sara".split(),
    ("male", "latin"): "Adam Bruno Daniel David Emil Felix Hugo Jan Leo Luis Martin Oskar Paul Simon Thomas Victor".split(),
    ("female", "cyrillic"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга".split(),
    ("male", "cyrillic"): "Антон Борис Виктор Иван Павел Роман Сергей Юрий".split(),
    ("female", "greek"): "Άννα Ελένη Ζωή Ηρώ Ιωάννα Κατερίνα Μαρία Σοφία".split(),
    ("male", "greek"): "Αλέξης Γιώργος Δημήτρης Κώστας Νίκος Παύλος Πέτρος Στέφανος".split(),
    ("female", "armenian"): "Անահիտ Անի Գայանե Լիլիթ Մարիամ Նարե Շուշան Սոնա".split(),
    ("male", "armenian"): "Արամ Արմեն Գագիկ Դավիթ Կարեն Հայկ Սուրեն Տիգրան".split(),
}
_SYLLABLES = {"latin": "ba be da do fa fe ga ka ke la le li ma me mo na ne no pa ra re ri ro sa se ta te to va ve".split(),
              "cyrillic": "ба ва га да за ка ла ма на па ра са та фа ша ко ло мо но ро".split(),
              "greek": "βα γα δα ζα θα κα λα μα να πα ρα σα τα φα χα κο λο μο νο ρο".split(),
              "armenian": "բա գա դա զա լա կա մա նա պա սա տա րա կո լո մո նո րո սո տո վա".split()}


def _script(name: Column) -> Column:
    """The script of a name; those without surrogates of their own count as Latin."""
    return reduce(lambda rest, script: F.when(name.rlike(rf"\p{{Is{script.capitalize()}}}"), script).otherwise(rest),
                  [s for s in _SYLLABLES if s != "latin"], F.lit("latin"))


def _may_hold_mentions(text: Column) -> Column:
    """False only for texts without mentions; much cheaper than to search them."""
    return F.coalesce(reduce(lambda found, title: found | text.contains(title), _TITLE_STARTS, text.rlike(_SIGNS)),
                      F.lit(False))


def _kind(value: Column) -> Column:
    """The first kind whose pattern matches the whole value."""
    return reduce(lambda rest, kind: F.when(value.rlike(f"^(?:{_PATTERNS[kind]})$"), kind).otherwise(rest),
                  ["phone", "ip", "number", "email", "secret"], F.lit("name"))


def _number(root: Column, at: Column | int, below: int) -> Column:
    """The ``at``-th number below a bound that the keyed ``root`` yields."""
    return F.pmod(F.xxhash64(root, F.lit(at) if isinstance(at, int) else at), F.lit(below)).cast("int")


def _one_of(values: list[str], root: Column, at: Column | int) -> Column:
    return F.get(F.array(*[F.lit(v) for v in values]), _number(root, at, len(values)))


def _same_shape(value: Column, root: Column) -> Column:
    """``value`` with every letter and digit replaced by another of its class;
    a value of hexadecimal digits stays one."""
    letters = F.when(value.rlike("^[0-9a-fA-F]+$"), 6).otherwise(26)

    def swap(char: Column, i: Column) -> Column:
        letter = F.char(F.lit(97) + F.pmod(F.xxhash64(root, i), letters).cast("int"))
        return (F.when(char.rlike("[0-9]"), _number(root, i, 10).cast("string"))
                .when(char.rlike(r"\p{Lu}"), F.upper(letter)).when(char.rlike(r"\p{L}"), letter).otherwise(char))

    return F.array_join(F.transform(F.split(value, ""), swap), "")


def _name_surrogate(kind: Column, script: Column, root: Column, attempt: int) -> Column:
    """A given name of the same gender or a family name, in the same script.
    Later attempts have more parts, so the choice never runs out."""
    parts = range(1 + attempt)
    choices = F.lit(None).cast("string")
    for (gender, letters), names in _GIVEN.items():
        given = F.concat_ws("-", *[_one_of(names, root, i) for i in parts])
        choices = F.when((kind == gender) & (script == letters), given).otherwise(choices)
    for letters, syllables in _SYLLABLES.items():
        family = F.initcap(F.concat(*[_one_of(syllables, root, i) for i in range(3 + attempt)]))
        choices = F.when((kind == "family") & (script == letters), family).otherwise(choices)
    return choices


def _surrogate(key: str, attempt: int) -> Column:
    """The candidate for (kind, script, value). Digit strings of phone and card
    numbers keep their length; the formatting is put back per mention."""
    kind, value = F.col("kind"), F.col("value")
    root = F.sha2(F.concat_ws("\x1f", F.lit(key), F.lit(str(attempt)), kind, value), 256)
    octets = F.concat_ws(".", (_number(root, 0, 223) + 1).cast("string"),
                         *[_number(root, i, 256).cast("string") for i in (1, 2, 3)])
    local = _same_shape(F.substring_index(value, "@", 1), root)
    domain = F.array_join(F.transform(F.sequence(F.lit(101), F.lit(106)),
                                      lambda i: F.char(F.lit(97) + _number(root, i, 26))), "")
    return (F.when(kind == "email", F.concat(local, F.lit("@"), domain, F.lit(".example.com")))
            .when(kind == "ip", octets)
            .when(kind.isin("female", "male", "family"), _name_surrogate(kind, F.col("script"), root, attempt))
            # Values with few letters and digits have few surrogates of their shape, so late attempts are longer.
            .when(kind == "secret", F.concat(_same_shape(value, root), F.substring(root, 1, max(0, attempt - 4))))
            .otherwise(_same_shape(value, root)))


def _parsed(mention: Column) -> Column:
    """(lead, kind, script, value, mention): what stays in front, and what is
    replaced. Mentions of one phone or card number share their digits."""
    def of(kind: Column) -> Column:
        titled = mention.rlike(rf"^(?:{_FEMALE_TITLES}|{_MALE_TITLES})\.? ")
        lead = (F.when(kind == "secret", F.regexp_extract(mention, r"^([^=:]*[=:]\s?[\"']?)", 1))
                .when(kind == "phone", F.regexp_extract(mention, r"^(\+\d{1,3}(?=[ (-])|\+\d|1(?=[ .-])|0)", 1))
                .when((kind == "name") & titled, F.regexp_extract(mention, r"^(\S+ )", 1)).otherwise(""))
        rest = F.substring(mention, F.length(lead) + 1, F.length(mention))
        value = (F.when(kind.isin("phone", "number"), F.regexp_replace(rest, r"\D", ""))
                 .when(kind == "email", F.lower(rest)).otherwise(rest))
        return F.struct(lead.alias("lead"), kind.alias("kind"), value.alias("value"), rest.alias("rest"),
                        _script(rest).alias("script"))
    return of(_kind(mention))


def _mentions(text: str) -> Column:
    """The detected mentions of a text in order, with kinds resolved. A name
    after a title is a given name if another name follows it."""
    found = F.when(_may_hold_mentions(F.col(text)), F.regexp_extract_all(F.col(text), F.lit(_ANY), F.lit(0)))

    def resolved(mentions: Column) -> Column:
        def one(m: Column, i: Column) -> Column:
            following = F.get(mentions, i + 1)
            given = (m["kind"] == "name") & (m["lead"] != "") & (following["kind"] == "name") & (following["lead"] == "")
            kind = (F.when(m["kind"] != "name", m["kind"]).when(~F.coalesce(given, F.lit(False)), "family")
                    .when(m["lead"].rlike(f"^{_FEMALE_TITLES}"), "female").otherwise("male"))
            return F.struct(m["lead"].alias("lead"), kind.alias("kind"), m["script"].alias("script"),
                            m["value"].alias("value"), m["rest"].alias("rest"))
        return F.transform(mentions, one)

    return F.transform(F.array(F.transform(found, _parsed)), resolved).getItem(0)


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """A surrogate for each distinct (kind, script, value), unlike any other
    surrogate and any value of its kind."""
    pending = staged(values.select("kind", "script", "value").distinct(), "values")
    originals, assigned, attempt = pending.select("kind", F.col("value").alias("surrogate")), None, 0
    while True:
        candidates = staged(pending.withColumn("surrogate", _surrogate(key, attempt)), "candidates")
        taken = originals if assigned is None else originals.union(assigned.select("kind", "surrogate"))
        first = (candidates.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
                 .join(taken, ["kind", "surrogate"], "left_anti"))
        won = staged(candidates.join(first, ["kind", "surrogate", "value"], "left_semi")
                     .select("kind", "script", "value", "surrogate"), "surrogates")
        assigned = won if assigned is None else assigned.union(won)
        pending = candidates.join(won, ["kind", "script", "value"], "left_anti").select("kind", "script", "value")
        if not pending.limit(1).count():
            return assigned
        attempt += 1


def _formatted(rest: Column, digits: Column) -> Column:
    """``rest`` with its digits replaced in order."""
    step = lambda acc, char: F.when(char.rlike(r"\d"), F.struct(
        F.concat(acc["text"], F.substring(digits, acc["used"] + 1, F.lit(1))).alias("text"), (acc["used"] + 1).alias("used"))
    ).otherwise(F.struct(F.concat(acc["text"], char).alias("text"), acc["used"].alias("used")))
    return F.aggregate(F.split(rest, ""), F.struct(F.lit("").alias("text"), F.lit(0).alias("used")), step,
                       lambda acc: acc["text"])


def _renamed(gap: Column, names: Column) -> Column:
    """(text, count): the text between two mentions with the ``names`` (kind,
    value, surrogate) in it replaced, and how many there were."""
    words = F.transform(F.regexp_extract_all(gap, F.lit(_WORD), F.lit(0)), lambda word: F.struct(
        word.alias("old"), F.get(F.filter(names, lambda name: name["value"] == word), F.lit(0))["surrogate"].alias("new")))
    woven = lambda found: F.struct(
        F.array_join(F.transform(F.arrays_zip(F.split(gap, _WORD).alias("gap"), found.alias("word")), lambda part: F.concat(
            part["gap"], F.coalesce(part["word"]["new"], part["word"]["old"], F.lit("")))), "").alias("text"),
        F.size(F.filter(found, lambda word: word["new"].isNotNull())).alias("count"))
    return F.transform(F.array(words), woven).getItem(0)


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace e-mail and IP addresses, phone and card numbers, secrets given
    as ``token = ...``, and names after a title, wherever else in the text they stand.

    Returns ``docs`` with the text replaced and n_surrogates, the mentions
    replaced. Phone numbers keep their country code, secrets and names what
    stands before them. Null and empty texts stay as they are. Equal values get
    equal surrogates in all rows and columns of one call; other columns are
    untouched, but for one called n_surrogates, which is replaced.
    """
    plain = without(docs, ["n_surrogates", "__key", "__mentions", "__new", "__names", "__gaps"])
    columns = plain.columns
    found = (plain.select(F.xxhash64(*_identity(plain, text)).alias("__key"), _mentions(text).alias("mentions"))
             .where(F.size("mentions") > 0))
    each = staged(found.select("__key", F.posexplode("mentions").alias("at", "m")).select("__key", "at", "m.*").distinct(),
                  "mentions")
    surrogates = assign_surrogates(each, key)
    new = F.concat("lead", F.when(F.col("kind").isin("phone", "number"), _formatted(F.col("rest"), F.col("surrogate")))
                   .otherwise(F.col("surrogate")))
    name = F.when(F.col("kind").isin("female", "male", "family"), F.struct("kind", "value", "surrogate"))
    by_text = (each.join(surrogates, ["kind", "script", "value"])
               .select("__key", F.struct("at", new.alias("new")).alias("s"), name.alias("name")).groupBy("__key")
               .agg(F.sort_array(F.collect_set("s")).alias("__new"), F.sort_array(F.collect_set("name")).alias("__names")))
    has = _may_hold_mentions(F.col(text)) & F.coalesce(F.col(text).rlike(_ANY), F.lit(False))
    gaps = F.transform(F.split(F.col(text), _ANY), lambda gap: F.when(F.size("__names") > 0, _renamed(gap, F.col("__names")))
                       .otherwise(F.struct(gap.alias("text"), F.lit(0).alias("count"))))
    woven = F.array_join(F.transform(F.arrays_zip(F.col("__gaps.text").alias("gap"), F.col("__new.new").alias("new")),
                                     lambda part: F.concat(part["gap"], F.coalesce(part["new"], F.lit("")))), "")
    count = F.size("__new") + F.aggregate("__gaps.count", F.lit(0), lambda total, n: total + n)
    changed = (plain.where(has).withColumn("__key", F.xxhash64(*_identity(plain, text))).join(by_text, "__key")
               .withColumn("__gaps", gaps).withColumn("n_surrogates", count.cast("long")).withColumn(text, woven))
    return changed.select(*columns, "n_surrogates").union(
        plain.where(~has).select(*columns, F.lit(0).cast("long").alias("n_surrogates")))


def _identity(docs: DataFrame, text: str) -> list[str]:
    """What tells rows apart: equal rows may share their surrogates."""
    return [c for c in ("doc_id", text) if c in docs.columns]


def documents_without_personal_data(spark: SparkSession, folder: str, key: str = "documents") -> DataFrame:
    """``documents`` with surrogates for personal data. Pass a secret ``key``
    where the originals must not be guessed from their surrogates."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return replace_personal_data(docs, key)


def replace_with_surrogates(spark: SparkSession, docs: DataFrame, folder: str, key: str | None = None) -> DataFrame:
    """``docs`` with surrogates for personal data. The key is ``key`` or the
    session's ``spark.wagerlake.surrogateKey``; set one to keep the originals
    from being guessed."""
    replaced = replace_personal_data(docs, key or spark.conf.get("spark.wagerlake.surrogateKey", "documents"))
    return replaced.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns])
