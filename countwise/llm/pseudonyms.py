"""Pseudonyms for personal data that keep the format of what they replace.

E-mail addresses, phone numbers, IP addresses, credentials, and valid payment card numbers, bank
account numbers (IBAN), social security numbers and dates are found in texts and permuted within
their own format by a keyed Feistel network: digits stay digits, a card or account number keeps
valid check digits, a date stays a date of its century.  The same value gets the same pseudonym in
every document, however it is written, so records stay linked; no two values of a format share
one; and without the key none can be turned back.

Everything is a column expression, so texts never leave the JVM.  The key is a column too, read from
a one-row table: as a literal it would stand in query plans and event logs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.llm.tables import free_name

ROUNDS = 8

_EMAIL = r"(?<![\w.%+-])[\w.%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
_ACCESS_KEY = r"\bAKIA[0-9A-Z]{16}\b"
#: Names of credentials; the name may be the end of a longer one, as in client_secret.
_SECRET_NAME = (r"(?i:password|passwd|passphrase|secret|token|(?:api|access|secret|private|auth)[_.-]?key)[\"']?\s{0,3}")
#: A value in quotes or after =; after a colon, which is also found in prose, one with a digit or sign in it, or the
#: only word up to the end of a line that starts with the name.
_CREDENTIAL = (rf"{_SECRET_NAME}(?:[=:]\s{{0,3}}(?:\"[^\s\"][^\"\n]{{3,}}\"|'[^\s'][^'\n]{{3,}}')|=\s{{0,3}}[\"']?[^\s\"']{{4,}}"
               rf"|:\s{{0,3}}[\"']?(?=[^\s\"']*[0-9!@#$%^&*_+=~])[^\s\"']{{4,}})"
               rf"|(?<![^\n])[\w.-]{{0,40}}{_SECRET_NAME}:[ \t]{{0,3}}[^\s\"']{{4,}}(?![^\n])")
_IP = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)"
#: Groups of hexadecimal digits; clock times look alike and are told apart by their number of groups.
_IP6 = r"(?<![\w:.])(?=[A-Fa-f:]*[0-9])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])"
#: A time of day may follow after a T.
_DATE = r"(?<![\w-])(?:\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})(?!-|(?!T\d)\w)"
_SOCIAL = r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\w-])"
#: In one piece or in groups of four; groups after the second hold a digit, unlike a word that follows.
_IBAN = (r"\b[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4})(?: (?=[A-Z]{0,3}\d)[A-Z0-9]{4}){1,7}"
         r"(?: (?=[A-Z]{0,2}\d)[A-Z0-9]{1,3})?)(?!\w)")
_PHONE = r"(?:\+\d{1,3}[ .-]?)?(?<!\w)\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}\b|\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}\b|\b\d{3}-\d{3}-\d{4}\b"
_CARD = (r"(?<![\w.-])(?:\d{13,19}|\d{4}(?: \d{4}){2} \d{1,7}|\d{4}(?:-\d{4}){2}-\d{1,7}|\d{4} \d{6} \d{5})(?![\w-])")
#: Tried in this order at each place of a text.
PERSONAL = "|".join([_EMAIL, _ACCESS_KEY, _CREDENTIAL, _IP, _IP6, _DATE, _SOCIAL, _IBAN, _PHONE, _CARD])


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _feistel(left: Column, right: Column, step: Callable[[Column, Column], Column], key: Column, kind: str) -> Column:
    """Both halves after ROUNDS rounds; in each, one half is shifted by a digest of the other."""
    def turn(halves: Column, number: Column) -> Column:
        def shifted(half: str, other: str) -> Column:
            said = F.concat_ws("|", key, F.lit(kind), number.cast("string"), halves[other].cast("string"))
            return _let(F.sha2(said, 256), lambda digest: step(halves[half], digest))
        return F.when(number % 2 == 0, F.struct(shifted("left", "right").alias("left"), halves["right"].alias("right"))
                      ).otherwise(F.struct(halves["left"].alias("left"), shifted("right", "left").alias("right")))
    start = F.struct(left.alias("left"), right.alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def _number(digest: Column, at: Column | int, length: int) -> Column:
    start = at if isinstance(at, Column) else F.lit(at)
    return F.conv(F.substring(digest, start, F.lit(length)), 16, 10).cast("long")


def _shift_letters(text: Column, digest: Column) -> Column:
    """Each ASCII letter or digit moved within its class by a part of the digest."""
    def moved(letter: Column, at: Column) -> Column:
        code, by = F.ascii(letter), _number(digest, (at * 4) % 60 + 1, 4)
        def within(first: int, size: int) -> Column:
            return F.char(first + (code - first + by) % size)
        return (F.when(letter.rlike("^[0-9]$"), within(48, 10)).when(letter.rlike("^[a-z]$"), within(97, 26))
                .when(letter.rlike("^[A-Z]$"), within(65, 26)).otherwise(letter))
    return F.when(F.length(text) == 0, text).otherwise(F.array_join(F.transform(F.split(text, ""), moved), ""))


def _shift_hex(text: Column, digest: Column) -> Column:
    """Each hexadecimal digit moved by one of the digest."""
    def moved(letter: Column, at: Column) -> Column:
        return F.lower(F.hex((_number(letter, 1, 1) + _number(digest, at + 1, 1)) % 16))
    return F.array_join(F.transform(F.split(text, ""), moved), "")


def permute_text(value: Column, key: Column, kind: str,
                 shift: Callable[[Column, Column], Column] = _shift_letters) -> Column:
    """A text of the same length with the same classes of characters in the same places."""
    half = F.floor(F.length(value) / 2).cast("int")
    halves = _feistel(F.substring(value, F.lit(1), half), F.substring(value, half + 1, F.length(value)),
                      shift, key, kind)
    return _let(halves, lambda h: F.concat(h["left"], h["right"]))


def permute_number(value: Column, high: int, low: int, key: Column, kind: str) -> Column:
    """A number from 0 to high * low - 1, for a number of that range."""
    # The two halves have sizes of their own, so each is kept with its size.
    def half(number: Column, size: int) -> Column:
        return F.struct(number.cast("long").alias("number"), F.lit(size).cast("long").alias("size"))

    def step(part: Column, digest: Column) -> Column:
        return F.struct(((part["number"] + _number(digest, 1, 12)) % part["size"]).alias("number"),
                        part["size"].alias("size"))
    halves = _feistel(half(F.floor(value / low), high), half(value % low, low), step, key, kind)
    return _let(halves, lambda h: h["left"]["number"] * low + h["right"]["number"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _check_sum(digits: Column) -> Column:
    """The Luhn sum of digits whose last one is a check digit."""
    def part(digit: Column, at: Column) -> Column:
        twice = digit.cast("int") * F.when(at % 2 == 1, 2).otherwise(1)
        return F.when(twice > 9, twice - 9).otherwise(twice)
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), part), F.lit(0), lambda total, x: total + x)


def _laid_out(value: Column, digits: Column) -> Column:
    """``digits`` in the places of the digits of ``value``."""
    def placed(letter: Column, at: Column) -> Column:
        before = F.length(_digits(F.substring(value, F.lit(1), at + 1)))
        return F.when(letter.rlike("^[0-9]$"), F.substring(digits, before, F.lit(1))).otherwise(letter)
    return F.array_join(F.transform(F.split(value, ""), placed), "")


def _card(value: Column, key: Column) -> Column:
    def with_check(payload: Column) -> Column:
        check = (10 - _check_sum(F.concat(payload, F.lit("0"))) % 10) % 10
        return F.concat(payload, check.cast("string"))
    digits = _digits(value)
    payload = permute_text(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
    return F.when(_check_sum(digits) % 10 == 0,
                  _let(_let(payload, with_check), lambda new: _laid_out(value, new))).otherwise(value)


def _phone(value: Column, key: Column) -> Column:
    """The country code stays; the other digits are permuted together."""
    country = F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0)
    rest = F.substring(value, F.length(country) + 1, F.length(value))
    return F.concat(country, _let(permute_text(_digits(rest), key, "phone"), lambda new: _laid_out(rest, new)))


def _ip(value: Column, key: Column) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("long"))
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda total, o: total * 256 + o)
    new = _let(permute_number(number, 1 << 16, 1 << 16, key, "ip"), lambda n: F.concat_ws(
        ".", *[(F.floor(n / (1 << shift)) % 256).cast("string") for shift in (24, 16, 8, 0)]))
    return F.when(F.forall(octets, lambda o: o < 256), new).otherwise(value)


def _ip6(value: Column, key: Column) -> Column:
    """Written in full, so that short and long forms of an address get the same pseudonym."""
    def groups(part: Column) -> Column:
        return F.filter(F.split(F.coalesce(part, F.lit("")), ":"), lambda group: group != "")

    def full(sides: Column) -> Column:
        left, right = groups(sides[0]), groups(F.get(sides, F.lit(1)))
        count, short = F.size(left) + F.size(right), F.size(sides) == 2
        every = F.concat(left, F.array_repeat(F.lit("0"), 8 - count), right)
        return F.when(F.when(short, count < 8).otherwise((count == 8) & (F.size(sides) == 1)),
                      F.array_join(F.transform(every, lambda group: F.lpad(F.lower(group), 4, "0")), ""))
    new = _let(_let(F.split(value, "::"), full), lambda digits: permute_text(digits, key, "ip6", _shift_hex))
    return F.coalesce(F.regexp_replace(new, "(.{4})(?=.)", "$1:"), value)


def _social(value: Column, key: Column) -> Column:
    """Numbers of areas, groups and serials that are in use stay so."""
    area, group, serial = (F.substring(value, at, size).cast("long") for at, size in ((1, 3), (5, 2), (8, 4)))
    number = ((area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1) * 9999 + serial - 1

    def text(n: Column) -> Column:
        place = F.floor(n / (99 * 9999))
        return F.format_string("%03d-%02d-%04d", place + F.when(place > 664, 2).otherwise(1),
                               F.floor(n / 9999) % 99 + 1, n % 9999 + 1)
    return _let(permute_number(number, 898 * 99, 9999, key, "social"), text)


def _rest_of_97(text: Column) -> Column:
    """The remainder by 97 of a text's number, in which A to Z are 10 to 35."""
    def step(total: Column, letter: Column) -> Column:
        code = F.ascii(letter)
        return F.when(code < 58, (total * 10 + code - 48) % 97).otherwise((total * 100 + code - 55) % 97)
    return F.aggregate(F.split(text, ""), F.lit(0), step)


def _iban(value: Column, key: Column) -> Column:
    """The country stays; the account is permuted and gets new check digits."""
    def changed(plain: Column) -> Column:
        country = F.substring(plain, 1, 2)
        account = F.substring(plain, F.lit(5), F.length(plain))
        new = _let(permute_text(account, key, "iban"), lambda a: F.concat(
            country, F.lpad((98 - _rest_of_97(F.concat(a, country, F.lit("00")))).cast("string"), 2, "0"), a))
        return F.when(_rest_of_97(F.concat(account, F.substring(plain, 1, 4))) == 1, new)
    new = _let(F.replace(value, F.lit(" "), F.lit("")), changed)
    spaced = F.when(F.contains(value, F.lit(" ")), F.regexp_replace(new, "(.{4})(?=.)", "$1 ")).otherwise(new)
    return F.coalesce(spaced, value)


def _date(value: Column, key: Column) -> Column:
    """Valid dates from 1900 to 2099 move within their century; others stay.  A date with slashes
    starts with the day, unless it is valid only with the month first."""
    result = value
    for form in ("MM/dd/yyyy", "dd/MM/yyyy", "dd.MM.yyyy", "yyyy-MM-dd"):
        day = F.to_date(F.try_to_timestamp(value, F.lit(form)))
        # 36,524 and 36,525 days, each a product of two sizes of similar magnitude.
        for first, after, high, low in (("1900-01-01", "2000-01-01", 92, 397), ("2000-01-01", "2100-01-01", 75, 487)):
            start = F.lit(first).cast("date")
            moved = F.date_add(start, permute_number(F.datediff(day, start), high, low, key, "date").cast("int"))
            result = F.when((day >= start) & (day < F.lit(after).cast("date")), F.date_format(moved, form)).otherwise(result)
    return result


def _credential(value: Column, key: Column) -> Column:
    name = F.regexp_extract(value, r"^[^=:]+[=:]\s*[\"']?", 0)
    quote = F.regexp_extract(value, "[\"']$", 0)
    secret = F.substring(value, F.length(name) + 1, F.length(value) - F.length(name) - F.length(quote))
    return F.concat(name, permute_text(secret, key, "credential"), quote)


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one found value; a number or date that isn't valid stays as it is."""
    def whole(pattern: str) -> Column:
        return value.rlike(rf"^(?:{pattern})$")
    return (F.when(whole(_EMAIL), permute_text(F.lower(value), key, "email"))
            .when(whole(_ACCESS_KEY), F.concat(F.lit("AKIA"), permute_text(F.substring(value, 5, 16), key, "access key")))
            .when(whole(_CREDENTIAL), _credential(value, key)).when(whole(_IP), _ip(value, key))
            .when(whole(_IP6), _ip6(value, key)).when(whole(_DATE), _date(value, key))
            .when(whole(_SOCIAL), _social(value, key)).when(whole(_IBAN), _iban(value, key))
            .when(whole(_PHONE), _phone(value, key)).otherwise(_card(value, key)))


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """The documents with personal data in ``text`` replaced, and n_replaced, the number of values
    that changed.  Other columns stay (one named n_replaced is overwritten); a null text stays null
    with 0 replaced.
    """
    secret, result = free_name(documents, "secret"), free_name(documents, "result")

    def joined(text: Column, found: Column) -> Column:
        new = F.transform(found, lambda value: pseudonym(value, F.col(secret)))
        return _let(new, lambda values: F.struct(
            F.array_join(F.flatten(F.zip_with(F.split(text, PERSONAL, -1), values, lambda gap, value: F.array(
                gap, F.coalesce(value, F.lit(""))))), "").alias("text"),
            F.size(F.filter(F.zip_with(found, values, lambda a, b: a != b), lambda x: x)).cast("long").alias("n")))
    # Only a text with a digit or an @ can hold any of these, or a credential's sign.
    found = F.regexp_extract_all("text", F.lit(PERSONAL), F.lit(0))
    done = F.when(F.col("text").rlike("[0-9@=:]"), _let(found, lambda values: F.when(
        F.size(values) > 0, joined(F.col("text"), values))))
    keys = documents.sparkSession.createDataFrame([(key,)], "key string")
    return (documents.withColumn(secret, keys.scalar()).withColumn(result, done)
            .withColumns({"text": F.coalesce(F.col(result)["text"], "text"),
                          "n_replaced": F.coalesce(F.col(result)["n"], F.lit(0).cast("long"))}).drop(secret, result))
