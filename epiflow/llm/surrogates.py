"""Personal data replaced by keyed surrogates of the same type, format, script and gender."""

from __future__ import annotations

import hashlib
import re
import secrets
import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.llm.tables import documents, saved
from epiflow.session import ship_package

_NAME = r"[^\W\d_a-zа-яα-ω][^\W\d_]+"
# Titles tell a name, and the gender of a given name.
_TITLES = {
    "m": ("Mr", "Herr", "Herrn", "Monsieur", "Señor", "господин", "κύριος"),
    "f": ("Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "Señorita", "госпожа", "κυρία"),
}
_KINDS = {
    "email": r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@(?:[A-Za-z0-9-]{1,63}\.)+[A-Za-z]{2,}",
    "secret": r"(?<![^\W_])(?=[A-Fa-f]*\d)(?=\d*[A-Fa-f])[0-9A-Fa-f]{32,}(?![^\W_])",
    "iban": r"(?<![^\W_])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![^\W_])",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "number": r"(?<![^\W_])(?:\d{4}(?:[ -]\d{4}){3}(?!\d)|\d{3}-\d{2}-\d{4}(?!\d)|\d{7,})",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}(?![\d-])",
    "m": rf"(?:{'|'.join(_TITLES['m'])})\.? {_NAME}(?: {_NAME})?",
    "f": rf"(?:{'|'.join(_TITLES['f'])})\.? {_NAME}(?: {_NAME})?",
}
_FIND = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in _KINDS.items()))
_OTHER_DIGIT = re.compile(r"(?![0-9])\d")
# Without one of these a text has nothing to find; Arrow looks for them quickly.
_HINT = r"\p{Nd}{3}|@|\p{Nd}\.\p{Nd}|[0-9A-Fa-f]{32}|[A-Z]{2}\p{Nd}{2} ?[A-Z0-9]{4}|" + "|".join(t for titles in _TITLES.values() for t in titles)

# Names that stand in for others, by script, for each gender and as surnames.
_NAMES = {
    "latin": {
        "m": "Adam Bruno Carl Daniel Erik Felix Hugo Ivan Jonas Leo Martin Noel Oscar Paul Simon Victor",
        "f": "Alice Bella Clara Diana Emma Flora Helena Irene Julia Laura Maria Nora Olivia Paula Sonia Vera",
        "surname": "Albers Berger Costa Duval Ekman Ferro Garner Holm Jansen Keller Lang Moreau Novak Ortega Palmer Rossi",
    },
    "cyrillic": {
        "m": "Андрей Борис Виктор Глеб Денис Егор Иван Максим",
        "f": "Анна Вера Галина Дарья Елена Ирина Мария Ольга",
        "surname": "Беленко Ткаченко Шевчук Коваль Мельник Бондарь Кравец Лысенко",
    },
    "greek": {
        "m": "Αλέξης Γιώργος Δημήτρης Κώστας Νίκος Πέτρος Σπύρος Φώτης",
        "f": "Άννα Ελένη Ζωή Ιωάννα Κατερίνα Μαρία Σοφία Χριστίνα",
        "surname": "Αγγέλου Βασιλείου Γεωργίου Δήμου Ιωάννου Λάμπρου Παύλου Χρήστου",
    },
}


def _script(name: str) -> str:
    return "cyrillic" if "Ѐ" <= name[-1] <= "ӿ" else "greek" if "Ͱ" <= name[-1] <= "Ͽ" else "latin"


def _plain_digits(text: str) -> str:
    """Digits of any script as 0 to 9."""
    return text if text.isascii() else _OTHER_DIGIT.sub(lambda m: str(unicodedata.digit(m[0])), text)


def _in_script_of(new: str, old: str) -> str:
    """The digit ``new`` in the script of the digit ``old``; other characters as they are."""
    return chr(ord(old) - unicodedata.digit(old) + int(new)) if old.isdecimal() and new.isdecimal() else new


def _parts(kind: str, found: str) -> list[tuple[str, str, int]]:
    """The entities in a match: kind, normal form and place. Titles stay; the same name or number has one form."""
    if kind in _TITLES:
        names = found.split(" ")[1:]
        kinds = [kind, "surname"] if len(names) == 2 else ["surname"]
        at, out = len(found.split(" ")[0]) + 1, []
        for part, name in zip(kinds, names):
            out.append((part, name.lower(), at))
            at += len(name) + 1
        return out
    if kind == "ip":
        return [(kind, "".join(f"{int(x):02x}" for x in found.split(".")), 0)]
    if kind in ("phone", "number", "iban"):
        return [(kind, re.sub(r"[^0-9A-Za-z]", "", found), 0)]
    return [(kind, found.lower(), 0)]


def entities(text: str) -> list[tuple[str, str, int, int]]:
    """``(kind, normal form, start, end)`` of all personal data in a text, in order."""
    out = []
    for match in _FIND.finditer(_plain_digits(text)):
        parts = _parts(match.lastgroup, match[0])
        for i, (kind, form, at) in enumerate(parts):
            end = parts[i + 1][2] - 1 if i + 1 < len(parts) else len(match[0])
            out.append((kind, form, match.start() + at, match.start() + end))
    return out


def _turns(values: list[int], sizes: list[int], seed: bytes, back: bool) -> None:
    """A Feistel network over digits of mixed sizes, or its inverse: in each turn, one half shifts the other."""
    half = len(values) // 2
    for turn in reversed(range(8)) if back else range(8):
        own, other = (slice(half), slice(half, None)) if turn % 2 else (slice(half, None), slice(half))
        shift = hashlib.shake_256(seed + bytes([turn]) + bytes(values[other])).digest(2 * len(values[own]))
        for k, i in enumerate(range(*own.indices(len(values)))):
            step = int.from_bytes(shift[2 * k:2 * k + 2], "big")
            values[i] = (values[i] + (-step if back else step)) % sizes[i]


def _permuted(text: str, seed: bytes, hexadecimal: bool) -> str:
    """A keyed permutation of all texts of the same shape: letters stay letters, digits digits, the rest as it is.

    No text stays the same: between the network and its inverse lies a step to the next value.
    """
    sets = ("0123456789abcdef",) if hexadecimal else ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    alphabets = [next((s for s in sets if c in s), "") for c in text]
    places = [i for i, s in enumerate(alphabets) if s]
    values, sizes = [alphabets[i].index(text[i]) for i in places], [len(alphabets[i]) for i in places]
    _turns(values, sizes, seed, back=False)
    for k in range(len(values)):
        values[k] = (values[k] + 1) % sizes[k]
        if values[k]:
            break
    _turns(values, sizes, seed, back=True)
    out = list(text)
    for i, value in zip(places, values):
        out[i] = alphabets[i][value]
    return "".join(out)


def _luhn(digits: str) -> int:
    """The check digit that ``digits`` would need."""
    return -sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def surrogate(key: bytes, kind: str, form: str, attempt: int = 0) -> str:
    """An entity's surrogate in normal form.

    Numbers and addresses have one that no other entity has. Names may collide;
    each further ``attempt`` joins one more name.
    """
    seed = key + f"{kind}:{attempt}:".encode()
    if kind in ("m", "f", "surname"):
        pool = _NAMES[_script(form)][kind].split()
        draw = hashlib.shake_256(seed + form.encode()).digest(2 * attempt + 2)
        picks = [int.from_bytes(draw[i:i + 2], "big") % len(pool) for i in range(0, len(draw), 2)]
        return "-".join(pool[p] for p in picks).lower()
    if kind == "email":
        name, _, ending = form.rpartition(".")
        return f"{_permuted(name, seed, False)}.{ending}"
    if kind == "number":  # a valid check digit stays valid, another one stays wrong
        body = _permuted(form[:-1], seed, False)
        return body + str((int(form[-1]) - _luhn(form[:-1]) + _luhn(body)) % 10)
    if kind == "phone":  # the country and area stay plausible: only the last seven digits change
        return form[:-7] + _permuted(form[-7:], seed, False)
    if kind == "iban":
        return form[:2] + _permuted(form[2:], seed, False)
    return _permuted(form, seed, kind in ("ip", "secret"))


def rendered(kind: str, form: str, original: str) -> str:
    """A surrogate's normal form written like the original: same separators and case."""
    if kind in ("m", "f", "surname"):
        return form.upper() if original.isupper() else form.title()
    if kind == "ip":
        octets = ".".join(str(int(form[i:i + 2], 16)) for i in range(0, 8, 2))
        return "".join(_in_script_of(c, original[0]) for c in octets)
    chars = iter(form)
    if kind in ("phone", "number", "iban"):
        return "".join(_in_script_of(next(chars), c) if c.isalnum() else c for c in original)
    return "".join(new.upper() if old.isupper() else new for new, old in zip(form, original))


def _hinted(texts: pa.Array) -> list[bool]:
    return pc.match_substring_regex(texts, _HINT).fill_null(False).to_pylist()


def _mentions(batches):
    for batch in batches:
        rows = []
        for key, text, hint in zip(batch.column(0).to_pylist(), batch.column(1), _hinted(batch.column(1))):
            if hint:
                rows += {(key, kind, form) for kind, form, _, _ in entities(text.as_py())}
        columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.string(), pa.string()))]
        yield pa.RecordBatch.from_arrays(columns, ["__row", "kind", "form"])


def _with_mentions(place: int, wanted: bool):
    def split(batches):
        for batch in batches:
            texts = batch.column(place)
            has = [bool(hint and entities(text.as_py())) == wanted for text, hint in zip(texts, _hinted(texts))]
            yield batch.filter(pa.array(has, pa.bool_()))

    return split


def _replaced(place: int):
    def replace(batches):
        for batch in batches:
            texts = []
            for text, pairs in zip(batch.column(place).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
                known = {(p["kind"], p["form"]): p["surrogate"] for p in pairs}
                out, done = [], 0
                for kind, form, start, end in entities(text):
                    out += [text[done:start], rendered(kind, known[kind, form], text[start:end])]
                    done = end
                texts.append("".join(out) + text[done:])
            columns = batch.columns[:-1]
            columns[place] = pa.array(texts, batch.column(place).type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1])

    return replace


def assigned(found: DataFrame, key: bytes) -> DataFrame:
    """``(kind, form, surrogate)`` for distinct entities, each with a surrogate of its own, and never itself.

    The surrogates of numbers and addresses are a permutation of all values of
    the same shape, so they are distinct however many of these occur. Names
    draw from a list: of those that draw the same one, the first keeps it and
    the others draw again, with one more name each time. Proposals of different
    length never meet, so every pass settles at least one name, and the passes
    grow with the logarithm of the number of names.
    """

    def propose(attempt: int):
        def run(batches):
            for batch in batches:
                proposals = [surrogate(key, k, f, attempt) for k, f in zip(*(c.to_pylist() for c in batch.columns[:2]))]
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(proposals, pa.string())], ["kind", "form", "surrogate"])

        return run

    schema, attempt = "kind string, form string, surrogate string", 0
    named = F.col("kind").isin(*_TITLES, "surname")
    done, waiting = found.where(~named).mapInArrow(propose(0), schema), found.where(named)
    while not waiting.isEmpty():
        proposed = waiting.mapInArrow(propose(attempt), schema).where("surrogate <> form")
        free = saved(proposed.groupBy("kind", "surrogate").agg(F.min("form").alias("form")), "surrogates")
        done = done.unionByName(free)
        waiting = saved(waiting.join(free, ["kind", "form"], "left_anti"), "waiting-entities")
        attempt += 1
    return done


def with_surrogates(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; all other columns and rows stay.

    Found are e-mail, IP and bank addresses, phone and long numbers, hexadecimal
    secrets, and names after a title. With the same ``key``, an entity has the
    same surrogate in every document and spelling, and different entities have
    different ones. Digits of any script are found, and stay in their script.
    Null and empty texts stay as they are.
    """
    ship_package(docs.sparkSession)
    place = docs.columns.index("text")
    keyed = docs.select(F.xxhash64("text").alias("__row"), "text")
    mentions = saved(keyed.mapInArrow(_mentions, "__row long, kind string, form string").distinct(), "mentions")
    known = assigned(saved(mentions.select("kind", "form").distinct(), "entities"), key)
    of_text = mentions.join(known, ["kind", "form"]).groupBy("__row")
    of_text = of_text.agg(F.collect_list(F.struct("kind", "form", "surrogate")).alias("__known"))
    clean = docs.mapInArrow(_with_mentions(place, False), docs.schema)
    found = docs.mapInArrow(_with_mentions(place, True), docs.schema).withColumn("__row", F.xxhash64("text"))
    found = found.join(of_text, "__row").drop("__row")
    return clean.union(found.mapInArrow(_replaced(place), docs.schema))


def private_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' ids and texts with surrogates, under a key made for this run and kept nowhere."""
    return with_surrogates(documents(spark, folder).select("doc_id", "text"), secrets.token_bytes(32))
