"""Secrets in texts: candidate strings, judged by a random forest.

A string in a format that only one provider's secrets have is a secret, and so is a private key
block.  Any other run of key-like characters is a candidate if it has a digit or is assigned to a
password.  A scan that stopped there would report order numbers, checksums and addresses, so a
forest trained on labelled findings removes the false positives.  It sees a candidate's length, how its characters follow each
other, how much of it is made of dictionary words, the path it was found at and the words
around it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haat.llm.storage import materialise
from haat.llm.words import WordHasher, text_slices

#: Characters that keys, tokens and passwords are written with.
KEY_BYTES = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_-+/=.~$"
SHORTEST = 8
#: Words that announce a secret, and words that announce some other identifier.
SECRET_WORDS = regex.compile(r"(?i)(?:pass(?:word|wd|phrase)?|pwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|auth|credential|bearer)")
OTHER_WORDS = regex.compile(r"(?i)\b(?:commit|revision|sha\d*|md5|checksum|digest|uuid|guid|order|invoice|phone|tel|version|example|sample|dummy|mail)")
TEST_PATHS = regex.compile(r"(?i)(?:^|[/_.-])(?:tests?|examples?|samples?|mocks?|fixtures?|docs?)(?:$|[/_.-])")
#: Formats that only one provider's secrets have, by name: how they start and go on.
PROVIDER_FORMATS = {
    "aws access key id": (r"A[KS]IA", r"[0-9A-Z]{16}"), "github token": (r"gh[pousr]_", r"[0-9A-Za-z]{36}"), "slack token": (r"xox[abprs]-", r"[0-9A-Za-z-]{10,}"),
    "stripe key": (r"[sr]k_live_", r"[0-9A-Za-z]{16,}"), "google api key": (r"AIza", r"[0-9A-Za-z_-]{35}"),
    "json web token": (r"eyJ", r"[\w-]{10,}\.eyJ[\w-]{10,}\.[\w-]+"),
}
FORMAT = regex.compile("(?<![0-9A-Za-z])(?:" + "|".join(
    f"(?P<{name.replace(' ', '_')}>{start}{rest})" for name, (start, rest) in PROVIDER_FORMATS.items()) + ")(?![0-9A-Za-z])")
FORMAT_START = regex.compile("|".join(start for start, _ in PROVIDER_FORMATS.values()).encode())
#: A block of text that holds a private key, and what both its ends have in common.
PRIVATE_KEY = regex.compile(rb"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?)-----.+?-----END \1-----", regex.DOTALL)
KEY_BLOCK_MARK = b"PRIVATE KEY"
#: What stands before a password.  People choose passwords without digits; other secrets have some.
PASSWORD_IS = regex.compile(rb"(?i)(?:pass(?:word|wort|wd|phrase)|pwd)[\"']?[ \t]*[:=][ \t]*[\"']?")
FEATURES = ("length", "digits", "capitals", "small letters", "distinct characters", "changes of character kind", "vowels among letters",
            "longest run of letters", "dictionary coverage", "dots and slashes", "assigned", "secret word before", "other word before", "test path")
MOST_FINDINGS, MOST_WORDS = 20_000, 5000


def known_kind(value: str) -> str | None:
    """What a string is if its format alone tells."""
    if value.startswith("-----BEGIN "):
        return "private key"
    found = FORMAT.fullmatch(value)
    return found.lastgroup.replace("_", " ") if found else None


def inner_value(part_text: bytes, start: int, end: int) -> tuple[int, int, bytes]:
    """Value inside a run of key characters: the part behind an assignment, without the
    punctuation around it."""
    at = part_text.find(b"=", start, end)
    if 0 <= at < end - SHORTEST:
        start = at + 1
    while end > start and part_text[end - 1] in b".=-+/":
        end -= 1
    return start, end, part_text[start:end]


def describe(value: str, before: str, path: str, dictionary: frozenset[str]) -> list[float]:
    """The candidate's ``FEATURES``."""
    n, kinds = len(value), ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "o" for c in value]
    letters = [w for w in regex.split(r"[^a-z]+", value.lower()) if w]
    covered = at = 0
    low = value.lower()
    while at < n:  # longest word first
        size = next((k for k in range(min(12, n - at), 3, -1) if low[at:at + k] in dictionary), 0)
        covered, at = covered + size, at + max(1, size)
    near = before[-24:]
    return [n, kinds.count("d") / n, kinds.count("u") / n, kinds.count("l") / n, len(set(value)) / n,
            sum(a != b for a, b in zip(kinds, kinds[1:])) / n, sum(c in "aeiou" for c in low) / max(1, sum(map(len, letters))),
            max(map(len, letters), default=0), covered / n, sum(c in "./" for c in value) / n, float(near.rstrip(" \"'“”„‘’«»").endswith(("=", ":"))),
            float(bool(SECRET_WORDS.search(near))), float(bool(OTHER_WORDS.search(near))), float(bool(TEST_PATHS.search(path)))]


def starter_label(value: str, before: str, facts: list[float]) -> int | None:
    """1 for what is surely a secret, 0 for what surely is none, else None."""
    if known_kind(value):
        return 1
    fact = dict(zip(FEATURES, facts))
    random_looking = fact["digits"] > 0.1 and fact["digits"] < 1 and fact["distinct characters"] > 0.25 and fact["dictionary coverage"] < 0.4
    if fact["other word before"] or fact["test path"] or fact["digits"] == 1 or not random_looking:
        return 0
    return 1 if fact["secret word before"] and fact["assigned"] else None


class Finder:
    """All candidates of a column of texts."""

    def __init__(self, dictionary: frozenset[str]):
        self.hasher, self.dictionary = WordHasher(bytes(b for b in range(256) if b not in KEY_BYTES)), dictionary

    def find(self, texts: pa.Array, paths: list[str | None]) -> Iterator[tuple[int, int, int, str, str, list[float]]]:
        """Row, first and last byte, value, text before it and features."""
        for part in text_slices(texts):
            words = self.hasher.split(part)
            digits = np.r_[0, np.cumsum((part.data >= 48) & (part.data <= 57))]
            data = part.data.tobytes()
            blocks = self._key_blocks(data, part.offsets)
            passwords = {m.end() for m in PASSWORD_IS.finditer(data)}
            marks = np.sort(np.array([*passwords, *(m.start() for m in FORMAT_START.finditer(data))], np.int64))
            marked = np.searchsorted(marks, words.ends) > np.searchsorted(marks, words.starts)
            outside = np.searchsorted(blocks[:, 0], words.ends) == np.searchsorted(blocks[:, 1], words.starts, side="right")
            good = (words.ends - words.starts >= SHORTEST) & (marked | (digits[words.ends] > digits[words.starts])) & outside
            places = [(start, end) for first, last in zip(words.starts[good].tolist(), words.ends[good].tolist())
                      for start, end in self._values(data, first, last, passwords)]
            for start, end in [*places, *blocks.tolist()]:
                row = int(np.searchsorted(part.offsets, start, side="right")) - 1
                begin, value = int(part.offsets[row]), data[start:end].decode()
                before = data[max(begin, start - 40):start].decode("utf-8", "ignore")
                facts = [] if value.startswith("-----BEGIN ") else describe(value, before, paths[part.first + row] or "", self.dictionary)
                yield part.first + row, start - begin, end - begin, value, before, facts

    @staticmethod
    def _key_blocks(data: bytes, offsets: np.ndarray) -> np.ndarray:
        """First and last byte of each private key block; a block lies within one text."""
        marks = [m.start() for m in regex.finditer(KEY_BLOCK_MARK, data)]
        rows = np.unique(np.searchsorted(offsets, marks, side="right") - 1).astype(int)
        return np.array([m.span() for row in rows for m in PRIVATE_KEY.finditer(data, int(offsets[row]), int(offsets[row + 1]))], np.int64).reshape(-1, 2)

    @staticmethod
    def _values(data: bytes, start: int, end: int, passwords: set[int]) -> Iterator[tuple[int, int]]:
        """Places of the strings of a provider's format in a run of key characters, and of the
        values in what is left of it.  ``passwords``: places where one starts."""
        at = start
        for found in [*FORMAT.finditer(data[start:end].decode()), None]:
            first, last = (start + found.start(), start + found.end()) if found else (end, end)
            left, right, value = inner_value(data, at, first)
            if right - left >= SHORTEST and (left in passwords or any(48 <= b <= 57 for b in value)):
                yield left, right
            if found:
                yield first, last
            at = last


class Forest:
    """Random forest for 0/1 labels; a tree is a list of (feature, limit, left, right, share of ones)."""

    def __init__(self, table: np.ndarray, label: np.ndarray, trees: int = 40, depth: int = 8, seed: int = 3):
        rng, self.trees = np.random.default_rng(seed), []
        for _ in range(trees):
            tree: list[tuple] = []
            self._grow(tree, table, label, rng.integers(len(label), size=len(label)), depth, rng)
            self.trees.append(tree)

    def _grow(self, tree, table, label, rows, depth, rng) -> int:
        at, share, best = len(tree), float(label[rows].mean()), None
        tree.append((-1, 0.0, 0, 0, share))
        if depth and 0 < share < 1 and len(rows) > 3:
            for f in rng.choice(table.shape[1], 4, replace=False):
                values = table[rows, f]
                for limit in np.unique(np.quantile(values, np.linspace(0.05, 0.95, 10))):
                    left = values <= limit
                    n = left.sum()
                    if 0 < n < len(rows):
                        a, b = label[rows[left]].mean(), label[rows[~left]].mean()
                        impurity = n * a * (1 - a) + (len(rows) - n) * b * (1 - b)
                        if best is None or impurity < best[0]:
                            best = impurity, int(f), float(limit), left
        if best:
            _, f, limit, left = best
            low = self._grow(tree, table, label, rows[left], depth - 1, rng)
            high = self._grow(tree, table, label, rows[~left], depth - 1, rng)
            tree[at] = (f, limit, low, high, share)
        return at

    def score(self, facts: list[float]) -> float:
        total = 0.0
        for tree in self.trees:
            f, limit, low, high, share = tree[0]
            while f >= 0:
                f, limit, low, high, share = tree[low if facts[f] <= limit else high]
            total += share
        return total / len(self.trees)


class SecretModel:
    def __init__(self, dictionary: frozenset[str], forest: Forest | None):
        self.dictionary, self.forest = dictionary, forest

    def secrets(self, finder: Finder, texts: pa.Array, paths: list[str | None], least: float):
        for row, start, end, value, before, facts in finder.find(texts, paths):
            kind = known_kind(value)
            score = 1.0 if kind else self.forest.score(facts) if self.forest else float(starter_label(value, before, facts) or 0)
            if score >= least:
                yield row, start, end, value, kind or "credential", score


def _plain(docs: DataFrame, path: str | None) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                       (F.col(path) if path else F.lit(None)).cast("string").alias("path"))


def labelled_findings(docs: DataFrame, dictionary: frozenset[str], path: str | None = None) -> DataFrame:
    """Findings to start from where no hand-labelled ones exist: ``facts`` and ``label`` of the
    candidates in ``docs`` that the words around them settle.  Strings of a provider's format are
    no examples: they are reported without the forest and look unlike other secrets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(dictionary)
        for batch in batches:
            found = [(facts, label) for _, _, _, value, before, facts in finder.find(batch.column("text"), batch.column("path").to_pylist())
                     if not known_kind(value) and (label := starter_label(value, before, facts)) is not None]
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in found], pa.list_(pa.float64())), pa.array([y for _, y in found], pa.int32())],
                                             names=["facts", "label"])

    return _plain(docs, path).mapInArrow(run, "facts array<double>, label int")


def planted_findings(dictionary: frozenset[str], each: int = 300, seed: int = 5) -> list[tuple[list[float], int]]:
    """Made-up secrets and look-alikes, as facts and label: kinds that a corpus rarely settles.

    Passwords without digits are several words written together, or random letters; a single word
    behind ``password:`` is part of a sentence.  Checksums look like keys but for the words before."""
    rng, words = np.random.default_rng(seed), sorted(w for w in dictionary if len(w) >= 5)
    if not words:
        return []
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"

    def random(characters: str, least: int, most: int) -> str:
        return "".join(rng.choice(list(characters), rng.integers(least, most + 1)))

    def one(*choices: str) -> str:
        return str(rng.choice(choices))

    found = []
    for _ in range(each):
        first, second, third = map(str, rng.choice(words, 3))
        word, code = first + one("", "s", "ing", "ation"), random("0123456789abcdef", 16, 40)
        password = f"{one('the', 'your', 'db', 'user')} {one('password', 'passwd', 'pwd', 'passphrase')}{one(': ', '=', ' = ')}"
        other = f"{one('see', 'the', 'from', second)} {one('commit', 'checksum', 'revision', 'md5', 'digest')}{one(' ', ': ', ' ')}"
        key = f"{one('the', 'my', 'set')} {one('token', 'api_key', 'secret', 'access_key')}{one('=', ': ', ' = ')}"
        found += [(describe(value, before, "", dictionary), label) for value, before, label in (
            (first + second.title() + third.title(), password, 1), (one("-", "_", ".").join((first, second, third)), password, 1),
            (random(letters, 10, 24), password, 1), (word, password, 0), (word.title(), password, 0), (word.upper(), password, 0),
            (code, key, 1), (code, other, 0), (random("0123456789", 8, 16), f"{second} {one('order', 'invoice', 'phone')} ", 0),
        ) if len(value) >= SHORTEST]
    return found


def train(docs: DataFrame, findings: DataFrame | None = None, path: str | None = None) -> SecretModel:
    """Learn the dictionary from the words of all documents, and the forest from
    ``findings`` (``facts``, ``label``), ``MOST_FINDINGS`` at most; by default from
    ``labelled_findings``.  ``planted_findings`` are added to both.  Without findings of both labels,
    the starting rules decide alone."""
    words = docs.select(F.explode(F.array_distinct(F.split(F.lower("text"), "[^a-z]+"))).alias("word")).where("length(word) between 4 and 12")
    dictionary = frozenset(r.word for r in words.groupBy("word").count().where("count > 3").orderBy(F.desc("count"), "word").limit(MOST_WORDS).collect())
    if findings is None:
        findings = materialise(labelled_findings(docs, dictionary, path), "findings")
    rows = [r for label in (0, 1) for r in findings.where(F.col("label") == label).orderBy(F.xxhash64("facts")).limit(MOST_FINDINGS // 2).collect()]
    if len({r.label for r in rows}) < 2:
        return SecretModel(dictionary, None)
    planted = planted_findings(dictionary)
    label = np.array([r.label for r in rows] + [y for _, y in planted], float)
    return SecretModel(dictionary, Forest(np.array([r.facts for r in rows] + [x for x, _ in planted]), label))


def find_secrets(docs: DataFrame, model: SecretModel, path: str | None = None, least: float = 0.5) -> DataFrame:
    """Secrets in whole texts (``doc_id``, ``text``), one row for each: ``doc_id``, ``start`` and
    ``end`` (bytes of the UTF-8 text), ``kind``, ``value`` and ``score`` (``least`` to 1).

    ``path``: name of a column with the place each text comes from.  Null and empty texts have
    no secrets; repeated rows report theirs again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(model.dictionary)
        for batch in batches:
            found = list(model.secrets(finder, batch.column("text"), batch.column("path").to_pylist(), least))
            ids = batch.column("doc_id").take(pa.array([x[0] for x in found], pa.int64()))
            columns = [pa.array([x[k] for x in found], kind) for k, kind in ((1, pa.int64()), (2, pa.int64()), (4, pa.string()), (3, pa.string()), (5, pa.float64()))]
            yield pa.RecordBatch.from_arrays([ids, *columns], names=["doc_id", "start", "end", "kind", "value", "score"])

    return _plain(docs, path).mapInArrow(run, "doc_id long, start long, end long, kind string, value string, score double")


def redact_secrets(docs: DataFrame, model: SecretModel, path: str | None = None, least: float = 0.5, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret of ``text`` replaced by ``mask``; other columns stay."""
    schema, place = docs.schema, path or "text"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(model.dictionary)
        for batch in batches:
            paths = batch.column(place).to_pylist() if path else [None] * batch.num_rows
            spans: dict[int, list[tuple[int, int]]] = {}
            for row, start, end, *_ in model.secrets(finder, batch.column("text"), paths, least):
                spans.setdefault(row, []).append((start, end))
            if spans:
                texts = batch.column("text").to_pylist()
                for row, found in spans.items():
                    raw = texts[row].encode()
                    for start, end in sorted(found, reverse=True):
                        raw = raw[:start] + mask.encode() + raw[end:]
                    texts[row] = raw.decode()
                batch = batch.set_column(batch.schema.get_field_index("text"), batch.schema.field("text"), pa.array(texts, batch.schema.field("text").type))
            yield batch

    return docs.mapInArrow(run, schema)
