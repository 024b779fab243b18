"""Replaces personal data by keyed surrogates of the same type and format, the same one for every mention.

Numbers go through a keyed permutation of all numbers of their length, so two numbers never share a surrogate.
Names, addresses and secrets get keyed codes; a check over the whole corpus finds the shortest codes that keep
all of them distinct.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timebill.llm.first_names import FIRST_NAMES, NO_SURNAMES
from timebill.llm.text_arrays import bounded_slices

SYLLABLES = {"latin": "ba be bo da de do ka ke ko la le lo ma me mo na ne no ra re ro sa se so ta te to va ve vo za zo".split(),
             "cyrillic": "ба бе бо да де до ка ке ко ла ле ло ма ме мо на не но ра ре ро са се со та те то ва ве во за зо".split()}
TITLES = "Mr Mrs Ms Dr Prof Herr Frau Monsieur Madame Señor Señora Господин Госпожа".split()
_LIST_OF = {name: key for key, names in FIRST_NAMES.items() for name in names}

# A match begins where a run of such characters does, or long texts without spaces would take ages.
_EMAIL = re.compile(r"(?<![\w.%+-])[\w.%+-]+@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,}")
_NUMBERS = re.compile(
    r"(?P<secret>(?<!\w)(?=[a-f]*\d)(?=\d*[a-f])[0-9a-f]{32,}(?!\w)|(?<=[=:] [\"'])[\w+/-]{16,}(?=[\"'])"
    r"|(?<=[=:][\"'])[\w+/-]{16,}(?=[\"'])"
    # Keys after their name, and those that known services begin in their own way.
    r"|(?:(?<=key=)|(?<=token=)|(?<=secret=)|(?<=password=))[\w+/.~-]{8,}"
    r"|(?<![\w-])(?-i:(?:sk|pk|rk|ghp|gho|xoxb|xoxp|glpat)[-_][\w-]{16,}|A[KS]IA[0-9A-Z]{16}(?!\w)))"
    r"|(?P<ip6>(?<![\w:.])(?:(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}|(?=[0-9a-f:]*\d)(?:[0-9a-f]{1,4}:){1,6}(?::[0-9a-f]{1,4}){1,6})(?![\w:]))"
    r"|(?P<iban>(?<!\w)(?-i:[A-Z]{2}\d\d(?: ?[A-Z]{4})?(?: ?\d{4}){2,6}(?: ?\d{1,3})?)(?!\w))"
    r"|(?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d))"
    r"|(?P<social>(?<![\w.-])(?:\d{3}-\d\d-\d{4}|\d{3} \d\d \d{4})(?![\w-]))"
    r"|(?P<phone>(?<![\w+])(?:(?:\+\d{1,3}[ .-]?|00\d{1,3}[ .-])(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,4}"
    r"|8[ -]?\(\d{3}\)[ -]?\d{3}[ -]\d\d[ -]\d\d"
    r"|(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    # With the 0 of a trunk call: 9 to 12 digits that are no date.
    r"|(?<![.,/-])(?!\d\d[./-]\d\d[./-](?:19|20)\d\d)(?=\(?0[1-9](?:[ )/.-]{0,2}\d){7,10}(?![ .-]?\d))"
    r"(?:\(0\d{1,4}\)|0\d{1,4})[ /.-]?\d+(?:[ .-]\d+)*)(?!\w))"
    r"|(?P<card>(?<![\w.-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?!\w))", re.IGNORECASE)
_CAPITALISED = r"[A-ZÀ-ÖØ-ÞŁŚŠŽČА-ЯЁ][^\W\d_]+"
_FIRST = "|".join(form for name in _LIST_OF for form in (name, name.upper()))
_NO_SURNAME = "|".join(form for word in NO_SURNAMES for form in {word, word.upper()})
_SURNAME = (rf"(?:(?:van|von|der|den|de|del|della|di|da|du|la|le|zu|ten) ){{0,3}}(?:[DLO]['’])?(?!(?:{_NO_SURNAME})\b)"
            rf"{_CAPITALISED}(?:-{_CAPITALISED})*")
_NAME = re.compile(rf"\b(?=[A-ZÀ-ÖØ-ÞА-ЯЁ])(?:(?P<title>(?:(?:{'|'.join(TITLES)})\.? )+)"
                   rf"(?P<given>(?:(?:{_FIRST})[ -])*(?:[A-ZА-Я]\. ?)*(?:{_CAPITALISED} )?)"
                   rf"|(?P<first>(?:(?:{_FIRST})[ -])+(?:[A-ZА-Я]\. ?)*))(?P<last>{_SURNAME})\b")
_WORD = re.compile(_CAPITALISED)
_FAMILY = re.compile("(?:[оеё]в|[иы]н)$")
_DIGIT = re.compile("[0-9]")
# Social security numbers that are never given out.
_UNUSED = re.compile(r"000|666|9|...[ -]00|.*0000$")
WIDTHS = (4, 6, 8, 12)


class Surrogates:
    """The surrogates that belong to one key. ``width`` is the length of the codes for names and addresses."""

    def __init__(self, key: str, width: int = WIDTHS[-1]):
        self.key, self.width = hashlib.sha256(key.encode()).digest(), width
        self.first = {}
        for (script, gender), names in FIRST_NAMES.items():
            order = sorted(names, key=lambda name: self.number("first", name))
            self.first |= dict(zip(order, order[1:] + order[:1]))

    def number(self, kind: str, value: str) -> int:
        return int.from_bytes(hashlib.blake2b(f"{kind}\0{value}".encode(), key=self.key, digest_size=16).digest())

    def code(self, kind: str, value: str, script: str = "latin") -> str:
        """A pronounceable code of ``width`` syllables; a longer code begins with the shorter one."""
        number = self.number(kind, value)
        return "".join(SYLLABLES[script][number >> 5 * i & 31] for i in range(self.width))

    def permuted(self, kind: str, value: int, left: int, right: int) -> int:
        """A keyed permutation of the numbers below left * right, by rounds that change one half at a time."""
        a, b = divmod(value, right)
        for turn in range(4):
            a = (a + self.number(f"{kind} {turn} a", str(b))) % left
            b = (b + self.number(f"{kind} {turn} b", str(a))) % right
        return a * right + b

    def digits(self, kind: str, text: str) -> str:
        """``text`` with other digits in the same places."""
        found = re.sub(r"\D", "", text)
        half = len(found) // 2
        new = iter(str(self.permuted(f"{kind} {len(found)}", int(found), 10 ** half, 10 ** (len(found) - half))).zfill(len(found)))
        return re.sub(r"\d", lambda _: next(new), text)

    def email(self, match: re.Match) -> str:
        name, _, domain = match[0].lower().partition("@")
        new = f"{self.code('email', match[0].lower())}@{self.code('domain', domain)}.example.org"
        return new.upper() if match[0].isupper() else new

    def numeric(self, match: re.Match) -> str:
        kind, text = match.lastgroup, match[0]
        if kind == "ip":
            a, b, c, d = map(int, text.split("."))
            return ".".join(map(str, self.permuted("ip", a << 24 | b << 16 | c << 8 | d, 1 << 16, 1 << 16).to_bytes(4)))
        if kind == "phone":
            prefix = re.match(r"(?:\+|00)\d{1,3}(?=[ .(-])|1(?=[ .-])|8(?=[ -]?\()|\(?0|", text)[0]
            return prefix + self.digits("phone", text[len(prefix):])
        if kind == "social":
            new = self.digits("social", text)
            while bool(_UNUSED.match(new)) != bool(_UNUSED.match(text)):
                new = self.digits("social", new)
            return new
        if kind == "card":
            return self.card(text)
        if kind == "iban":
            return self.iban(text)
        letters = "0123456789abcdef" if re.fullmatch("[0-9a-fA-F:]+", text) else "0123456789abcdefghijklmnopqrstuvwxyz"
        stream = hashlib.shake_256(self.key + text.lower().encode()).digest(len(text))
        new = "".join(letters[byte % len(letters)] if c.isalnum() else c for byte, c in zip(stream, text))
        return new.upper() if text.isupper() else new

    def card(self, text: str) -> str:
        """Other digits with the same check: a valid card number stays valid, and an invalid one invalid."""
        def check(body: str) -> int:
            doubled = (2 * int(c) if i % 2 == 0 else int(c) for i, c in enumerate(reversed(body)))
            return -sum(n - 9 * (n > 9) for n in doubled) % 10

        old, new = re.sub(r"\D", "", text)[:-1], self.digits("card", text[:-1])
        return new + str((int(text[-1]) - check(old) + check(re.sub(r"\D", "", new))) % 10)

    def iban(self, text: str) -> str:
        """Another account of the same country and bank letters; a valid check number stays valid."""
        def rest(account: str) -> int:
            account = re.sub(" ", "", account)
            return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97

        new = text[:2] + "00" + self.digits("iban", text[4:])
        return f"{new[:2]}{(98 - rest(new) + rest(text) - 1) % 97:02d}{new[4:]}"

    def surname(self, name: str) -> str:
        """A code for the family, with the ending that Russian surnames have for men and women."""
        family = family_name(name)
        new = self.code("surname", family, "cyrillic" if name[0] >= "\u0400" else "latin")
        if _FAMILY.search(family):
            new += "в" + name.lower()[len(family):]
        return new.upper() if name.isupper() else new.capitalize()

    def given(self, name: str) -> str:
        """Another first name of the same script and gender."""
        new = self.first.get(name) or self.first.get(name.capitalize())
        return self.surname(name) if new is None else new.upper() if name.isupper() else new

    def names(self, text: str) -> tuple[str, int]:
        """Replaces full names, and the first names and surnames in them wherever else the text mentions them."""
        people = list(_NAME.finditer(text))
        if not people:
            return text, 0
        given, surnames = name_words(people)
        new = {word: self.given(word) for word in given} | {word: self.surname(word) for word in surnames}
        alone = re.compile(rf"\b(?:{'|'.join(new)})\b")
        parts, end, n = [], 0, len(people)
        for match in people:
            between, found = alone.subn(lambda word: new[word[0]], text[end:match.start()])
            first = _WORD.sub(lambda word: self.given(word[0]), match["given"] or match["first"] or "")
            last = _WORD.sub(lambda word: self.surname(word[0]), match["last"])
            parts += [between, match["title"] or "", first, last]
            end, n = match.end(), n + found
        rest, found = alone.subn(lambda word: new[word[0]], text[end:])
        return "".join([*parts, rest]), n + found

    def replace(self, text: str) -> tuple[str, int]:
        """The text with every entity replaced, and how many there were."""
        text, n = _each(text, self.email, self.numeric)
        text, people = self.names(text)
        return text, n + people


def family_name(name: str) -> str:
    """The surname in lower case, Russian ones in the form for men."""
    name = name.lower()
    return name[:-1] if name.endswith("а") and _FAMILY.search(name[:-1]) else name


def name_words(people: list[re.Match]) -> tuple[set[str], set[str]]:
    """The first names and the surnames in the full names of a text."""
    return ({word for match in people for word in _WORD.findall(match["given"] or match["first"] or "")},
            {word for match in people for word in _WORD.findall(match["last"])})


def _each(text: str, email: Callable, numeric: Callable) -> tuple[str, int]:
    n = 0
    if "@" in text:
        text, found = _EMAIL.subn(email, text)
        n += found
    if _DIGIT.search(text):
        text, found = _NUMBERS.subn(numeric, text)
        n += found
    return text, n


def coded_entities(text: str) -> set[tuple[str, str]]:
    """Kind and value of the entities whose surrogate is a code."""
    found: set[tuple[str, str]] = set()

    def email(match: re.Match) -> str:
        found.update({("email", match[0].lower()), ("domain", match[0].lower().partition("@")[2])})
        return " "

    text, _ = _each(text, email, lambda match: match[0])
    given, surnames = name_words(list(_NAME.finditer(text)))
    found.update(("surname", family_name(name)) for name in surnames | {n for n in given if n.capitalize() not in _LIST_OF})
    return found


def distinct_width(docs: DataFrame, key: str) -> int:
    """The shortest code width that gives no two entities of the corpus one code."""
    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key)
        for rows in bounded_slices(batches, "text"):
            found = set().union(*(coded_entities(text or "") for text in rows.column("text").to_pylist()))
            coded = [(kind, value, surrogates.code(kind, value)) for kind, value in found]
            kinds, values, new = zip(*coded) if coded else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in (kinds, values, new)],
                                             ["kind", "value", "code"])

    entities = docs.select("text").mapInArrow(codes, "kind string, value string, code string").distinct()
    counts = entities.agg(F.count("*"), *(F.count_distinct("kind", F.substring("code", 1, 2 * w)) for w in WIDTHS)).first()
    for width, distinct in zip(WIDTHS, counts[1:]):
        if distinct == counts[0]:
            return width
    raise ValueError("two entities have the same surrogate: use another key")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the entities in ``text`` replaced, and their number as ``n_replaced``.

    E-mail addresses, phone, card, account (IBAN) and social security numbers, IP addresses, secrets and names are replaced. A name
    is known by a title or a first name before it, and then also where the text mentions a part of it alone. With one key, an
    entity has the same surrogate in all documents, whatever its letter case or (for numbers) its punctuation.
    Null texts stay null with 0 entities; all other columns and rows are kept as they are.
    """
    width = distinct_width(docs, key)
    names = [name for name in docs.columns if name != "n_replaced"]

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key, width)
        for rows in bounded_slices(batches, "text"):
            done = [(None, 0) if text is None else surrogates.replace(text) for text in rows.column("text").to_pylist()]
            texts, counts = zip(*done)
            columns = [pa.array(texts, pa.string()) if name == "text" else rows.column(name) for name in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64())], [*names, "n_replaced"])

    rows = docs.select(*names)
    return rows.mapInArrow(replace, rows.withColumn("n_replaced", F.lit(0).cast("long")).schema)
