"""Personal data replaced by keyed surrogates.

Detected names, e-mail addresses, phone and card numbers, IP addresses and access tokens are
replaced by made-up ones of the same type: names keep gender and script, numbers keep grouping,
country code and a valid check digit, everything keeps its length and case where that is part of
the format. The same entity gets the same surrogate in every document and spelling, and two
entities never share one: all surrogates are checked against each other and against the real
entities, and a clash is drawn again, in the end with more characters, so that even a format with
few possible values never runs out. Without the key, surrogates cannot be traced back.

A person is found by a known given name (:mod:`tidemark.llm.given_names`) and the capitalised words
after it, with initials and particles, up to the last one; in upper-case text up to the first that
is no given name. First given name and last word are the person's identity, so ``John F. Miller`` is
``John Miller``. Single parts of a name elsewhere in the same document get the matching part of the
surrogate. Not detected: people never called by a known given name and a surname in the document
(``J. Miller``, ``Ms Miller``, ``Miller, John``), names broken over lines or in lower case, inflected
Cyrillic names, scripts other than Latin and Cyrillic, postal addresses, and phone numbers in
unusual groups without a country code or a word such as "phone" before them.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import secrets

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.given_names import KNOWN_NAMES, NOT_SURNAMES
from tidemark.llm.columns import free_names
from tidemark.llm.storage import read_table, stored

# Given names that surrogates are drawn from, by script and gender.
GIVEN_NAMES = {
    ("latin", "f"): "Alice Anna Carla Clara Elena Emma Eva Helen Ingrid Julia Laura Lena Lucia Maria Marta Nina Olivia Paula Sarah Sofia".split(),
    ("latin", "m"): "Adam Andreas Carlos Daniel David Emil Felix George Hugo James John Jonas Lucas Marco Martin Oscar Paul Peter Robert Thomas".split(),
    ("cyrillic", "f"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга Софья Татьяна".split(),
    ("cyrillic", "m"): "Алексей Борис Виктор Дмитрий Иван Михаил Николай Олег Павел Сергей".split(),
}
ATTEMPTS_PER_LENGTH = 3
# Syllables that surnames are made of, and the ending a woman's surname takes.
SURNAME_PARTS = {
    "latin": ("ba bel cor dan del fer gar hol kel lan lor mar mon nor pel ran ros sel tar vin".split(), {"f": "", "m": ""}),
    "cyrillic": ("бар бел вол гор дан зор кар лан мар мол нов пар рад сел тар фил".split(), {"f": "ова", "m": "ов"}),
}
GENDER_OF = {name: kind for known in (KNOWN_NAMES, GIVEN_NAMES) for kind, names in known.items() for name in names}
# Alternatives are tried in this order; the group's name is the kind.
ENTITY = re.compile(
    r"(?<![\w.+-])(?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,})"
    r"|(?<![\w.])(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?![\w]|\.\d)"
    r"|(?<!\w)(?P<card>\d{4}(?P<gap>[ -]?)\d{4}(?P=gap)\d{4}(?P=gap)\d{4}|3[47]\d\d(?P<space>[ -]?)\d{6}(?P=space)\d{5})(?!\w)"
    r"|(?<!\w)(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,3}|\(\d{3}\) ?\d{3}-\d{4})(?!\w)"
    # National numbers: 212-555-0147, 01 23 45 67 89, 030 1234567, 020 7946 0958, 8 (495) 123-45-67.
    r"|(?<![\w.,/-])(?P<national>\d{3}[ .-]\d{3}[ .-]\d{4}|0\d(?:[ .-]\d\d){4}|0\d{2,4}[ /-](?:\d{5,8}|\d{3,4}[ -]\d{3,4})|8[ -]?\(?\d{3}\)?[ -]?\d{3}-\d\d-\d\d)(?![\w-])"
    r"|(?i:\b(?:phone|tel|telephone|mobile|cell|fax|telefon|handy|tel[ée]fono|m[óo]vil|t[ée]l[ée]phone|тел|телефон)\b\.?(?: (?:number|no\.?))?(?: is)?:? *)(?P<called>\(?\d(?:[ ()./-]{0,2}\d){6,14})(?!\w)"
    r"|(?i:\b(?:token|secret|password|api[_-]?key)\b[\"']?\s*[:=]\s*[\"']?)(?P<secret>[A-Za-z0-9_/+-]{16,})"
)
CAPITAL = "A-ZÀ-ÖØ-ÞĆČĐĞİŁŃŐŒŘŚŞŠŰŸŹŻŽА-ЯЁ"
# A capitalised word, without a possessive ending.
PART = rf"[{CAPITAL}]\w*(?:['’-](?![sS]\b)\w+)*"
GIVEN = re.compile(rf"{PART}(?= )")
PARTICLES = r"(?:(?:van|von)(?: de[rnm]?)?|de(?: la| las| los)?|del|della|di|da|do|dos|du|ten|ter|bin|ibn) "
# What can follow a given name: initials, or a word with its particles.
NEXT_PART = re.compile(rf" (?:(?:[{CAPITAL}]\.[ -]?)*[{CAPITAL}](?:\.|(?= [{CAPITAL}]\w))|(?:{PARTICLES})?(?P<word>(?=\w['’\w]){PART}))")
# Groups of ENTITY and their kinds.
KINDS = {"email": "email", "ip": "ip", "card": "card", "phone": "phone", "national": "phone", "called": "phone", "secret": "secret"}
FOUND = "array<struct<start:int,end:int,kind:string,value:string,part:int>>"


def gender_of(given: str) -> tuple[str, str] | None:
    """Script and gender of a given name; a double name goes by its first half."""
    name = given.title()
    return GENDER_OF.get(name) or GENDER_OF.get(name.split("-")[0])


def find_names(text: str) -> list[tuple[int, int, str, int | None]]:
    """(start, end, person, part) of each name; ``part`` is 0 for a given name alone, 1 for another part alone."""
    full, upto = [], 0
    for m in GIVEN.finditer(text):
        if m.start() < upto or not gender_of(m[0]) or text[max(m.start() - 1, 0) : m.start()].isalnum():
            continue
        words, end = [m[0]], m.end()
        while following := NEXT_PART.match(text, end):
            end = following.end()
            if following["word"]:
                words.append(following["word"])
                if m[0].isupper() and not gender_of(words[-1]):
                    break
        if len(words) > 1 and words[-1].title() not in NOT_SURNAMES:
            person = f"{words[0]} {words[-1]}".title()
            parts = {w.title(): (person, 0 if gender_of(w) else 1) for w in words[:-1]}
            full.append((m.start(), end, person, parts | {words[-1].title(): (person, 1)}))
            upto = end
    if not full:
        return []
    # A part alone means the last person before it who has that part, or else the first after it.
    owner: dict[str, tuple[str, int]] = {}
    for *_, parts in reversed(full):
        owner |= parts
    found, upto, upcoming = [], 0, iter([*full, (len(text), 0, "", {})])
    start, end, person, parts = next(upcoming)
    for m in re.finditer(PART, text):
        if m.start() >= start:
            found.append((start, end, person, None))
            owner, upto = owner | parts, end
            start, end, person, parts = next(upcoming)
        elif m.start() >= upto and m[0].title() in owner and not text[max(m.start() - 1, 0) : m.start()].isalnum():
            found.append((*m.span(), *owner[m[0].title()]))
    return found


def find_entities(text: str | None) -> list[tuple[int, int, str, str, int | None]]:
    """(start, end, kind, value, part) of each entity; ``value`` is the same for all its spellings."""
    if not text:
        return []
    spans = []
    if re.search(r"[\d@=:]", text):
        for m in ENTITY.finditer(text):
            group = next(k for k in KINDS if m[k])
            spans.append((*m.span(group), KINDS[group], canonical(KINDS[group], m[group]), None))
    spans += [(start, end, "name", person, part) for start, end, person, part in find_names(text)]
    found, upto = [], 0
    for span in sorted(spans, key=lambda s: s[:2]):
        if span[0] >= upto:
            found.append(span)
            upto = span[1]
    return found


def canonical(kind: str, shown: str) -> str:
    if kind in ("card", "phone"):
        code = re.match(r"\+\d{1,3}(?=\D)", shown)
        digits = re.sub(r"\D", "", shown)
        return f"{code[0]} {digits[len(code[0]) - 1 :]}" if code else digits
    return shown if kind == "ip" else shown.lower()


class Draws:
    """An endless keyed sequence of numbers for one entity."""

    def __init__(self, key: bytes, *what: object):
        self.key, self.what, self.count, self.pool = key, "\0".join(map(str, what)).encode(), 0, b""

    def below(self, n: int) -> int:
        if len(self.pool) < 4:
            self.pool += hmac.new(self.key, self.what + self.count.to_bytes(4, "big"), hashlib.sha256).digest()
            self.count += 1
        value, self.pool = int.from_bytes(self.pool[:4], "big"), self.pool[4:]
        return value % n

    def like(self, shown: str) -> str:
        """Other letters for letters and digits for digits; hexadecimal stays hexadecimal."""
        letters = "abcdef" if re.fullmatch(r"[0-9a-f]+", shown) else "abcdefghijklmnopqrstuvwxyz"
        return "".join(str(self.below(10)) if c.isdigit() else letters[self.below(len(letters))] if c.isalpha() else c for c in shown)


def check_digit(digits: str) -> str:
    """Luhn check digit of a number without its last digit."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """The replacement of ``value``, in canonical form; each attempt draws another one."""
    draws = Draws(key, kind, value, attempt)
    # Clashes that go on mean that the format has hardly any values left: allow it more characters.
    longer = attempt // ATTEMPTS_PER_LENGTH
    if kind == "email":
        local, _, domain = value.partition("@")
        local += "x" * longer
        *labels, top = domain.split(".")
        # A domain keeps one surrogate, so that colleagues stay colleagues.
        return f"{draws.like(local)}@{'.'.join(Draws(key, 'domain', part).like(part) for part in labels)}.{top}"
    if kind == "ip":
        return ".".join(str(1 + draws.below(254)) for _ in range(4 + longer))
    if kind == "card":
        number = draws.like(value + "0" * longer)
        return number[:-1] + check_digit(number[:-1]) if value[-1] == check_digit(value[:-1]) else number
    if kind == "phone":
        code, _, number = value.rpartition(" ")
        return f"{code} {draws.like(number + '0' * longer)}".strip()
    if kind == "name":
        script, gender = gender_of(value.split(" ")[0])
        parts, endings = SURNAME_PARTS[script]
        names = GIVEN_NAMES[script, gender]
        surname = "".join(parts[draws.below(len(parts))] for _ in range(3 + attempt // 2))
        return f"{names[draws.below(len(names))]} {(surname + endings[gender]).title()}"
    return draws.like(value + "x" * longer)


def in_format_of(shown: str, kind: str, new: str, part: int | None = None) -> str:
    """``new`` written the way the entity was: its digit grouping, its upper case, or one part of a name."""
    if part is not None:
        new = new.split(" ")[part]
    if kind in ("card", "phone"):
        digits = iter(re.sub(r"\D", "", new))
        return re.sub(r"\d", lambda _: next(digits), shown) + "".join(digits)
    return new.upper() if shown.isupper() else new


def _draw(key: bytes):
    @F.arrow_udf("string")
    def draw(kinds: pa.Array, values: pa.Array, attempts: pa.Array) -> pa.Array:
        return pa.array([surrogate(key, *row) for row in zip(kinds.to_pylist(), values.to_pylist(), attempts.to_pylist())], pa.string())

    return draw("kind", "value", "attempt")


def distinct_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """(kind, value, surrogate) with no surrogate used twice or equal to a real entity."""
    entities = stored(entities.select("kind", "value").distinct(), "entities")
    drawn = stored(entities.withColumn("attempt", F.lit(0)).withColumn("surrogate", _draw(key)), "surrogates")
    real = entities.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("real"))
    while True:
        owner = drawn.groupBy("kind", "surrogate").agg(F.min("value").alias("owner"))
        checked = drawn.join(owner, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left")
        clash = F.col("real").isNotNull() | (F.col("value") != F.col("owner"))
        if checked.where(clash).isEmpty():
            return drawn.drop("attempt")
        again = checked.withColumn("attempt", F.col("attempt") + clash.cast("int")).select("kind", "value", "attempt")
        drawn = stored(again.withColumn("surrogate", _draw(key)), "surrogates")


def with_surrogates(docs: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_entities``, the number of replacements.

    Documents without any keep their text and are never shuffled; null texts stay null. Repeated
    rows are treated alike; an input column named ``n_entities`` is replaced.
    """

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        names = ("start", "end", "kind", "value", "part")
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("value", pa.string()), ("part", pa.int32())]))
        return pa.array([[dict(zip(names, e)) for e in find_entities(t.as_py())] for t in texts], kind)

    found, row, own_changes = free_names(docs, "_found", "_row", "_changes")
    marked = docs.withColumn(found, find(F.col(text))).withColumn("n_entities", F.size(found))
    holders = stored(marked.where("n_entities > 0").withColumn(row, F.monotonically_increasing_id()), "entity_documents")
    uses = holders.select(F.col(row).alias("_row"), F.inline(found))
    named = uses.join(distinct_surrogates(uses, key), ["kind", "value"])
    changes = named.groupBy(F.col("_row").alias(row)).agg(F.array_sort(F.collect_list(F.struct("start", "end", "kind", "surrogate", "part"))).alias(own_changes))

    @F.arrow_udf("string")
    def replaced(texts: pa.Array, changes: pa.Array) -> pa.Array:
        out = []
        for shown, own in zip(texts.to_pylist(), changes.to_pylist()):
            pieces, upto = [], 0
            for c in own:
                pieces += [shown[upto : c["start"]], in_format_of(shown[c["start"] : c["end"]], c["kind"], c["surrogate"], c["part"])]
                upto = c["end"]
            out.append("".join(pieces) + shown[upto:])
        return pa.array(out, pa.string())

    columns = [*(c for c in docs.columns if c != "n_entities"), "n_entities"]
    changed = holders.join(changes, row).withColumn(text, replaced(F.col(text), F.col(own_changes)))
    return marked.where("n_entities = 0").select(columns).unionByName(changed.select(columns))


KEY_SETTING = "spark.tidemark.surrogateKey"


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced; the key comes from ``spark.tidemark.surrogateKey``.

    Without that setting each run draws a key of its own, so that its surrogates match no others.
    """
    key = spark.conf.get(KEY_SETTING, secrets.token_hex(32)).encode()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_surrogates(docs, key)
