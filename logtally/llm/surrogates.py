"""Replacing personal data by surrogates of the same kind, form and, for names, gender and script.

E-mail addresses, phone, card, account (IBAN) and social security numbers, IPv4 addresses and
names of persons, after a title or from a common given name on, are found by their
form.  A surrogate is computed from a secret key and the entity alone, so an entity
has the same one in every document and run.
All different entities of the corpus are then checked against each other: of two
that would share a surrogate, or of which one would become what another is, one is
computed again.  Only these few exceptions are joined back to their documents.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm.given_names import GIVEN_NAMES
from logtally.llm.work import saved
from logtally.session import python_workers_import_logtally

TITLES = frozenset("Mr. Mrs. Ms. Dr. Prof. Herr Frau Monsieur Madame Señor Señora Sr. Sra.".split())
_SYLLABLES = {"latin": "ba den for gar hol kin lam mor nel par ros sten tal ver wick zan".split(), "cyrillic": "бар вол гор дан зар кол лам мор нес пет рад сав тар фед".split()}
# Endings of Cyrillic surnames of women and of all others.
_ENDINGS = ("ова", "ов")
_NAMES = {name: names for names in GIVEN_NAMES.values() for name in names}  # a surrogate is another name of the same list

_LETTERS = [chr(c) for c in (*range(0x41, 0x180), *range(0x400, 0x460))]
_CAPITAL, _SMALL = (f"[{''.join(filter(kind, _LETTERS))}]" for kind in (str.isupper, str.islower))
_NAME = f"{_CAPITAL}{_SMALL}+"
_SURNAME = re.compile(rf"(?:{_CAPITAL}\.\s*)*((?:[DO]['’]|Ma?c(?={_CAPITAL}))?{_NAME}(?:[-’']{_NAME})*)")
# A title or capitalised word in front of another one; what stands before it is looked at last, as a search for capitals is fast.
_BEFORE_NAME = re.compile(rf"({_CAPITAL}(?<!\w.){_SMALL}+(?:-{_NAME})*\.?)\s+(?={_CAPITAL})")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL = re.compile(r"(?P<email>[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})")
# Country codes, and how many digits follow those with numbers of one length.
_COUNTRY = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_NATIONAL_DIGITS = {10: "1|7|30|44|52|57|63|90|91|92", 9: r"27|31|32(?=\D*(?:0\D*)?4)|33|34|41|48|61|212|213|351|380|420", 8: "32|45|47|65|852"}
_ABROAD = r"(?:\+|00(?=[1-9]\d{0,2}[ .-]))"
_PHONE = "|".join([
    *(rf"{_ABROAD}(?:{codes})(?:[ .-]?\(0\))?(?:[ .()-]{{0,3}}\d){{{digits}}}" for digits, codes in _NATIONAL_DIGITS.items()),
    r"\+[2-689]\d{7,14}",
    rf"{_ABROAD}[2-689]\d(?:[ .()-]{{0,3}}\d){{6,11}}",
    r"0[1-9](?:[ .-]\d\d){4}",
    r"0(?:\d[ .-]\d{3}|\d{2,3}[ .-]\d{2,3})(?:[ .-]\d\d){2}",
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4}",
])
# What stands before the number that is the same from everywhere: the country code and a zero for calls within the country.
_DIALLED_FIRST = re.compile(rf"(?:{_ABROAD}(?:\d{{1,3}}(?=[ .(-])|{_COUNTRY}))?[ .()-]*0?[ .()-]*")
NUMBER = re.compile(
    r"(?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d))"
    r"|(?P<card>(?<![\w-])[3-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\w-]))"
    r"|(?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))"
    rf"|(?P<phone>(?<![\w+])(?:{_PHONE})(?![\w-]))"
)
# Length of an account number (IBAN) by country.
_IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AT": 20, "BE": 16, "BG": 22, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20, "ES": 24, "FI": 18, "FR": 27, "GB": 22, "GR": 27, "HR": 21, "HU": 28, "IE": 22,
    "IS": 26, "IT": 27, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "MC": 27, "MT": 31, "NL": 18, "NO": 15, "PL": 28, "PT": 25, "RO": 24, "RS": 22, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "TR": 26, "UA": 29,
}
_IBAN_START = re.compile(r"(?<!\w)([A-Z]{2})\d\d(?= ?[A-Z0-9]{4})")
_NUMBER_RUN = re.compile(r"[+(\d][\d ().-]{5,}\d")

def _is_given(name: str) -> bool:
    return name.rpartition("-")[2] in _NAMES


def _persons(text: str):
    """(kind, start, end) of given names that a capitalised word follows, and of surnames after them or a title."""
    for before in _BEFORE_NAME.finditer(text):
        if _is_given(before[1]):
            at = before.start()
            for part in before[1].split("-"):
                if part in _NAMES:
                    yield "given", at, at + len(part)
                at += len(part) + 1
        elif before[1] not in TITLES:
            continue
        following = _BEFORE_NAME.match(text, before.end())
        if not (following and _is_given(following[1])) and (surname := _SURNAME.match(text, before.end())):
            yield "surname", *surname.span(1)


def _iban_rest(account: str) -> int:
    """The remainder that is 1 for valid account numbers."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def _accounts(text: str):
    """(kind, start, end) of account numbers with right check digits, in groups or without spaces."""
    for start in _IBAN_START.finditer(text):
        length = _IBAN_LENGTHS.get(start[1])
        if length and (rest := re.compile(rf"(?: ?[A-Z0-9]){{{length - 4}}}(?!\w)", re.ASCII).match(text, start.end())):
            if _iban_rest(text[start.start() : rest.end()].replace(" ", "")) == 1:
                yield "iban", start.start(), rest.end()


def _matches(text: str):
    """(kind, start, end) of every entity, looked for only where its kind can begin: most text has no such place."""
    at = text.find("@")
    while at >= 0:
        start = at
        while start and text[start - 1] in _LOCAL:
            start -= 1
        while start < at and not text[start].isalnum():
            start += 1
        if match := EMAIL.match(text, start):
            yield match.lastgroup, *match.span()
        at = text.find("@", match.end() if match else at + 1)
    for run in _NUMBER_RUN.finditer(text):
        at = run.start()
        while at < run.end():
            if match := NUMBER.match(text, at):
                yield match.lastgroup, *match.span()
            at = match.end() if match else at + 1
    yield from _accounts(text)
    yield from _persons(text)


@dataclass(frozen=True)
class Entity:
    kind: str
    start: int
    end: int
    written: str

    @property
    def value(self) -> str:
        """What all ways of writing the entity have in common."""
        if self.kind == "phone":
            return re.sub(r"\D", "", self.written[_DIALLED_FIRST.match(self.written).end() :])
        if self.kind == "iban":
            return self.written.replace(" ", "")
        return re.sub(r"\D", "", self.written) if self.kind in ("card", "ssn") else self.written.lower()


def find_entities(text: str) -> list[Entity]:
    """All entities in order; of two that overlap, the one that starts first."""
    found = []
    for kind, start, end in _matches(text):
        written = text[start:end]
        if kind != "card" or 13 <= len(re.sub(r"\D", "", written)) <= 19:
            found.append(Entity(kind, start, end, written))
    apart: list[Entity] = []
    for entity in sorted(found, key=lambda e: (e.start, -e.end)):
        if not apart or entity.start >= apart[-1].end:
            apart.append(entity)
    return apart


class Surrogates:
    """Surrogates under one secret key."""

    def __init__(self, key: bytes):
        self.key = hashlib.sha256(key).digest()

    def _number(self, *parts) -> int:
        return int.from_bytes(hashlib.blake2b("\0".join(map(str, parts)).encode("utf-8", "surrogatepass"), key=self.key).digest())

    def _digits(self, digits: str, *parts) -> str:
        """As many digits, the first of them 2 to 9, or from 0 or 1 on if it was that."""
        number, new = self._number(*parts), ""
        for i, old in enumerate(digits):
            low = min(int(old), 2) if i == 0 else 0
            number, digit = divmod(number, 10 - low)
            new += str(digit + low)
        return new

    def _letters(self, text: str, *parts) -> str:
        number, new = self._number(*parts), ""
        for old in text:
            if old.isdigit() or old.isalpha():
                alphabet = "0123456789" if old.isdigit() else "abcdefghijklmnopqrstuvwxyz"
                number, at = divmod(number or self._number(new, *parts), len(alphabet))
                old = alphabet[at]
            new += old
        return new

    def of(self, kind: str, value: str, attempt: int = 0) -> str:
        """The surrogate of an entity's value, in the same normal form."""
        parts = (kind, value, attempt)
        if kind == "email":
            local, domain = value.split("@")
            host = self._letters(domain.split(".")[0], "domain", domain)
            return f"{self._letters(local, *parts)}@{host}.example.{('com', 'net', 'org')[self._number('zone', domain) % 3]}"
        if kind == "ip":
            number = self._number(*parts)
            return ".".join(str(number // 200**i % 200 + (11 if i == 0 else 1)) for i in range(4))
        if kind == "iban":  # country and letters' places stay, and the check digits are right
            body = self._letters(value[4:], *parts).upper() if not value[4:].isdigit() else self._digits(value[4:], *parts)
            return f"{value[:2]}{98 - _iban_rest(value[:2] + '00' + body):02}{body}"
        if kind == "card":  # the issuer's digit stays, and the check digit is right if it was
            body = value[0] + self._digits(value[1:-1], *parts)
            return body + str((-_luhn(body + "0") + _luhn(value)) % 10)
        if kind == "surname":
            script = "cyrillic" if re.search("[а-яё]", value) else "latin"
            number, name = self._number(*parts), ""
            while len(name) < max(6, len(value) - 2) or attempt and len(name) < 6 + 2 * attempt:
                number, at = divmod(number, len(_SYLLABLES[script]))
                name += _SYLLABLES[script][at]
            return name + (_ENDINGS[0 if value.endswith("а") else 1] if script == "cyrillic" else "")
        return self._digits(value, *parts)

    def written(self, entity: Entity, attempt: int = 0) -> str:
        """The surrogate in the form in which the entity is written."""
        if entity.kind == "given":  # a turn of the whole list: different names stay different
            names = _NAMES[entity.written]
            turn = self._number("given", names[0]) % (len(names) - 1) + 1
            return names[(names.index(entity.written) + turn) % len(names)]
        new = self.of(entity.kind, entity.value, attempt)
        if entity.kind in ("phone", "card", "ssn"):
            start = _DIALLED_FIRST.match(entity.written).end() if entity.kind == "phone" else 0
            digits = iter(new)
            return entity.written[:start] + re.sub(r"\d", lambda _: next(digits), entity.written[start:])
        if entity.kind == "iban":
            characters = iter(new)
            return "".join(" " if old == " " else next(characters) for old in entity.written)
        if entity.kind == "surname":
            return new.capitalize()
        return new.upper() if entity.written.isupper() else new


def _luhn(digits: str) -> int:
    """The checksum that is 0 for valid card numbers."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10


def _attempts(entities: DataFrame, surrogates: Surrogates) -> DataFrame:
    """(kind, value, attempt) of the entities whose first surrogate was taken, with the first attempt that is free."""

    @F.arrow_udf("string")
    def surrogate(kinds: pa.Array, values: pa.Array, attempts: pa.Array) -> pa.Array:
        return pa.array([surrogates.of(*row) for row in zip(kinds.to_pylist(), values.to_pylist(), attempts.to_pylist())], pa.string())

    tried = entities.withColumn("attempt", F.lit(0))
    while True:
        named = saved(tried.withColumn("surrogate", surrogate("kind", "value", "attempt")), "surrogates")
        first = named.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "value")).alias("first"))
        real = entities.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("real"))
        checked = named.join(first, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left")
        taken = F.col("real").isNotNull() | (F.col("first.value") != F.col("value"))
        tried = saved(checked.select("kind", "value", F.when(taken, F.col("attempt") + 1).otherwise(F.col("attempt")).alias("attempt"), taken.alias("taken")), "attempts")
        if tried.filter("taken").isEmpty():
            return tried.filter("attempt > 0").drop("taken")
        tried = tried.drop("taken")


def replace_personal_data(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in the text and ``replaced``, the number of entities found.

    All columns stay; one named ``replaced`` is overwritten.  Texts without
    entities, empty and null texts are unchanged.  Who has ``key`` can recompute
    surrogates from guessed entities, so keep it secret; the same key gives the
    same surrogates.
    """
    python_workers_import_logtally(docs.sparkSession)
    surrogates = Surrogates(key)

    @F.arrow_udf("array<struct<kind: string, value: string>>")
    def entities(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())]))
        return pa.array([[{"kind": e.kind, "value": e.value} for e in find_entities(text.as_py() or "") if e.kind != "given"] for text in texts], kind)

    @F.arrow_udf("text string, replaced int")
    def replace(texts: pa.Array, retries: pa.Array) -> pa.Array:
        rows = []
        for text, again in zip(texts, retries):
            text, attempts = text.as_py(), {(r["kind"], r["value"]): r["attempt"] for r in again.as_py() or ()}
            found, parts, at = find_entities(text or ""), [], 0
            for e in found:
                parts += [text[at : e.start], surrogates.written(e, attempts.get((e.kind, e.value), 0))]
                at = e.end
            rows.append({"text": "".join([*parts, text[at:]]) if found else text, "replaced": len(found)})
        return pa.array(rows, pa.struct([("text", pa.string()), ("replaced", pa.int32())]))

    own = "_" * (1 + max(map(len, docs.columns)))  # longer than any column's name
    id_, retries_, new_ = f"{own}id", f"{own}retries", f"{own}new"
    found = saved(docs.select(F.col(id_col).alias(id_), F.explode(F.array_distinct(entities(F.col(text_col)))).alias("e")).select(id_, "e.*"), "entities")
    again = _attempts(found.select("kind", "value").distinct(), surrogates)
    retries = saved(found.join(again, ["kind", "value"]).groupBy(id_).agg(F.collect_set(F.struct("kind", "value", "attempt")).alias(retries_)), "retries")
    new = docs.drop("replaced").join(retries, F.col(id_col).eqNullSafe(F.col(id_)), "left").withColumn(new_, replace(F.col(text_col), F.col(retries_)))
    columns = [F.col(f"{new_}.text").alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns if c != "replaced"]
    return new.select(*columns, F.col(f"{new_}.replaced").alias("replaced"))
