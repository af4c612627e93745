"""Keyed pseudonyms for personal numbers, dates and addresses in texts.

Each value found is checked (card numbers by their check digit, dates by the
calendar, network addresses by their range) and replaced by another valid
value of the same form.  The replacement is a Feistel permutation under a
secret key: equal values get equal pseudonyms in every document, different
values different ones, and nothing is looked up or stored.  Only the digits of
a number and the lower-case letters of an address are permuted; spaces, hyphens
and capitals are put back afterwards, so a value is linked however it is written.

Only built-in SQL functions run here, and no rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 6
#: The kinds, each with the form its values have; the first that fits names a value.
FORMS = {
    "email": r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}",
    "address": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])",
    "date": r"(?<![0-9-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9-])",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])",
    "phone": r"(?<![0-9+])(?:\+1[ .()-]*[0-9]{3}[ .()-]*[0-9]{3}[ .()-]*[0-9]{4}"
    r"|(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{3})[ .-][0-9]{3,4}[ .-][0-9]{3,4})(?![0-9])",
    "social": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
#: Digits that follow each other with at most one space or hyphen between them, as many as there are.
DIGIT_RUN = r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,}+"
#: How card numbers are printed; where two of them fit at one place, the first counts.
CARD_GROUPS = (
    r"[0-9]{13,19}",
    r"[0-9]{4}([ -])[0-9]{4}\2[0-9]{4}\2[0-9]{4}",
    r"[0-9]{4}([ -])[0-9]{6}\2[0-9]{4,5}",
    r"[0-9]{4}([ -])[0-9]{4}\2[0-9]{4}\2[0-9]{4}\2[0-9]{3}",
    r"[0-9]{6}[ -][0-9]{13}",
)
FIRST_DAY, DAYS = "1900-01-01", 73049
#: Factors of the number of days from 1900 to 2099.
DAY_HALVES = (17, 4297)
#: Social security numbers: areas 001 to 899 without 666, times groups 01 to 99; and serials 0001 to 9999.
SOCIAL_HALVES = (898 * 99, 9999)


def _digest(key: Column, kind: str, turn: Column, value: Column) -> Column:
    return F.sha2(F.concat_ws("|", key, F.lit(kind), turn.cast("string"), value), 256)


def _byte(digest: Column, at: Column) -> Column:
    return F.conv(F.substring(digest, F.pmod(at, F.lit(31)) * 2 + 1, F.lit(4)), 16, 10).cast("int")


def _moved(text: Column, digest: Column) -> Column:
    """Each digit and letter of A-Z moved within its kind by a part of ``digest``; other characters stay."""

    def one(c: Column, at: Column) -> Column:
        code, by = F.ascii(c), _byte(digest, at)
        turned = lambda first, size: F.char(F.pmod(code - first + by, F.lit(size)) + first)
        return (
            F.when(c.between("0", "9"), turned(48, 10))
            .when(c.between("a", "z"), turned(97, 26))
            .when(c.between("A", "Z"), turned(65, 26))
            .otherwise(c)
        )

    return F.array_join(F.transform(F.split(text, ""), one), "")


def permuted_text(text: Column, key: Column, kind: str) -> Column:
    """A permutation of all texts of the same form: digits stay digits, letters stay letters."""
    half = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substring(text, F.lit(1), half).alias("a"), F.substring(text, half + 1, F.length(text)).alias("b"))
    turn = lambda s, n: F.struct(s["b"].alias("a"), _moved(s["a"], _digest(key, kind, n, s["b"])).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: F.concat(s["a"], s["b"]))


def permuted_number(value: Column, halves: tuple[int, int], key: Column, kind: str) -> Column:
    """A permutation of the numbers from 0 below the product of ``halves``."""
    start = F.struct(F.floor(value / halves[1]).cast("long").alias("a"), F.pmod(value, F.lit(halves[1])).cast("long").alias("b"))
    part = lambda n, x: F.conv(F.substring(_digest(key, kind, n, x.cast("string")), 1, 12), 16, 10).cast("long")

    def turn(s: Column, n: Column) -> Column:
        a = F.pmod(s["a"] + part(n, s["b"]), F.lit(halves[0]))
        return F.struct(a.alias("a"), s["b"].alias("b"))

    def turn_back(s: Column, n: Column) -> Column:
        b = F.pmod(s["b"] + part(-n, s["a"]), F.lit(halves[1]))
        return F.struct(s["a"].alias("a"), b.alias("b"))

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start, lambda s, n: F.when(n % 2 == 1, turn(s, n)).otherwise(turn_back(s, n)), lambda s: s["a"] * halves[1] + s["b"]
    )


def check_sum(digits: Column) -> Column:
    """The Luhn sum of a string of digits, modulo 10."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda c, i: c.cast("int") * (1 + i % 2))
    return F.aggregate(each, F.lit(0), lambda total, x: total + F.floor(x / 10).cast("int") + x % 10) % 10


def _cards(text: Column) -> Column:
    """The distinct card numbers in a text whose check digit is right, as they are written.

    Every group of digits may begin one, so numbers beside a card do not hide
    it.  Digits grouped in another way than cards are printed count only where
    they stand alone and hold no date or phone number.
    """
    runs = F.regexp_extract_all(text, F.lit(DIGIT_RUN), F.lit(0))
    size = lambda x: F.length(F.translate(x, " -", ""))
    alone = F.filter(runs, lambda x: (size(x) <= 19) & ~x.rlike(f"{FORMS['date']}|{FORMS['phone']}"))
    printed = [
        F.regexp_extract_all(F.array_join(runs, "|"), F.lit(f"(?<![0-9])(?=({groups})(?![0-9]))"), F.lit(1)) for groups in CARD_GROUPS
    ]
    right = F.filter(F.concat(*printed, alone), lambda x: check_sum(F.translate(x, " -", "")) == 0)
    return F.when(text.rlike(DIGIT_RUN), F.array_distinct(right))


def _any_form(cards: Column) -> Column:
    """The pattern of all forms in a text that holds ``cards``; no other number may run into one of them."""
    forms = FORMS | {"card": "(?<![0-9])(?:CARDS)(?![0-9])"}
    forms["phone"] = forms["phone"].replace("[ .-][0-9]{3,4}", "[ .-](?!(?:CARDS)(?![0-9]))[0-9]{3,4}")
    with_cards = "|".join(f"(?:{form})" for form in forms.values()).split("CARDS")
    known = F.array_join(cards, "|")
    pattern = F.concat(*[x for part in with_cards for x in (known, F.lit(part))][1:])
    return F.when(F.size(cards) > 0, pattern).otherwise("|".join(f"(?:{form})" for kind, form in FORMS.items() if kind != "card"))


def _in_form(new: Column, old: Column) -> Column:
    """The digits of ``new`` in the places of the digits of ``old``."""
    before = lambda i: F.length(F.regexp_replace(F.substring(old, F.lit(1), i + 1), "[^0-9]", ""))
    placed = F.transform(F.split(old, ""), lambda c, i: F.when(c.between("0", "9"), F.substring(new, before(i), F.lit(1))).otherwise(c))
    return F.array_join(placed, "")


def _card(found: Column, key: Column) -> Column:
    digits = F.translate(found, " -", "")
    body = permuted_text(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
    check = (10 - check_sum(F.concat(body, F.lit("0")))) % 10
    return F.when(check_sum(digits) == 0, _in_form(F.concat(body, check.cast("string")), found))


def _social(found: Column, key: Column) -> Column:
    area, group, serial = [F.split(found, "-")[i].cast("long") for i in range(3)]
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    areas = area - F.when(area > 666, 2).otherwise(1)
    new = permuted_number((areas * 99 + group - 1) * 9999 + serial - 1, SOCIAL_HALVES, key, "social")
    area = F.floor(new / (99 * 9999)).cast("long")
    area = area + F.when(area >= 665, 2).otherwise(1)
    parts = [(area, 3), (F.pmod(F.floor(new / 9999), F.lit(99)) + 1, 2), (F.pmod(new, F.lit(9999)) + 1, 4)]
    return F.when(valid, F.concat_ws("-", *[F.lpad(x.cast("string"), n, "0") for x, n in parts]))


def _address(found: Column, key: Column) -> Column:
    parts = F.transform(F.split(found, r"\."), lambda x: x.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda n, x: n * 256 + x)
    new = permuted_number(number, (1 << 16, 1 << 16), key, "address")
    text = F.transform(F.array(*[F.lit(1 << s) for s in (24, 16, 8, 0)]), lambda s: F.pmod(F.floor(new / s), F.lit(256)).cast("string"))
    return F.when(F.forall(parts, lambda x: x < 256), F.array_join(text, "."))


def _date(found: Column, key: Column) -> Column:
    day = F.datediff(F.try_to_date(found, "yyyy-MM-dd"), F.lit(FIRST_DAY).cast("date"))
    new = F.date_add(F.lit(FIRST_DAY).cast("date"), permuted_number(day, DAY_HALVES, key, "date").cast("int"))
    return F.when(day.between(0, DAYS - 1), F.date_format(new, "yyyy-MM-dd"))


def _email(found: Column, key: Column) -> Column:
    name = F.substring_index(found, "@", 1)
    new = F.split(permuted_text(F.lower(name), key, "email"), "")
    capitals = F.zip_with(new, F.split(name, ""), lambda c, old: F.when(old.between("A", "Z"), F.upper(c)).otherwise(c))
    return F.concat(F.array_join(capitals, ""), F.substring(found, F.length(name) + 1, F.length(found)))


def _phone(found: Column, key: Column) -> Column:
    country = F.regexp_extract(found, r"^\+(?:1|[0-9]{1,3}(?=[ .(-]))", 0)
    rest = F.substring(found, F.length(country) + 1, F.length(found))
    return F.concat(country, _in_form(permuted_text(F.regexp_replace(rest, "[^0-9]", ""), key, "phone"), rest))


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal values in ``text`` replaced, and ``pseudonyms``: how many of each kind.

    ``pseudonyms`` is a map from kind to count, in place of a column of that
    name; it is empty where nothing was replaced.  Values that fail their check
    stay as they are, and so does the domain of an e-mail address.  A null text
    stays null, and repeated rows are changed alike.

    ``key`` must be kept secret, as the pseudonyms can be undone with it.  It
    reaches the expressions as a row of a table, so plans and logs don't show it.
    """
    makers = {"email": _email, "address": _address, "date": _date, "card": _card, "phone": _phone, "social": _social}
    secret = docs.sparkSession.createDataFrame([(key,)], "secret string")

    def replaced(found: Column) -> Column:
        kinds = F.lit(None).cast("string")
        for kind, form in reversed(FORMS.items()):
            kinds = F.when(found.rlike(f"^(?:{form})$"), F.lit(kind)).otherwise(kinds)
        return F.struct(found.alias("old"), kinds.alias("kind"))

    def renewed(x: Column) -> Column:
        new = F.lit(None).cast("string")
        for kind, make in makers.items():
            new = F.when(x["kind"] == kind, make(x["old"], F.col("secret"))).otherwise(new)
        return F.struct(x["old"].alias("old"), x["kind"].alias("kind"), new.alias("new"))

    text = F.col("text").cast("string")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    held = docs.select(row, text.alias("body"), secret.scalar().alias("secret"), _cards(text).alias("cards")).withColumn("form", _any_form(F.col("cards")))
    found = held.withColumn("found", F.regexp_extract_all("body", F.col("form"), F.lit(0)))
    marked = found.withColumn("values", F.when(F.size("found") > 0, F.transform(F.transform("found", replaced), renewed)))
    rest = F.split("body", F.col("form"), -1)
    joined = F.array_join(
        F.zip_with(rest, "values", lambda a, b: F.concat(a, F.coalesce(b["new"], b["old"], F.lit("")))), ""
    )
    changed = F.filter("values", lambda x: x["new"].isNotNull())
    count = lambda kind: F.size(F.filter(changed, lambda x: x["kind"] == kind))
    counts = F.map_filter(F.create_map(*[x for kind in FORMS for x in (F.lit(kind), count(kind))]), lambda _, n: n > 0)
    return marked.select(
        *[F.col(f"doc.`{c}`") for c in docs.columns if c not in ("text", "pseudonyms")],
        F.when(F.col("values").isNull(), F.col("body")).otherwise(joined).alias("text"),
        F.when(F.col("values").isNull(), F.create_map().cast("map<string,int>")).otherwise(counts).alias("pseudonyms"),
    )
