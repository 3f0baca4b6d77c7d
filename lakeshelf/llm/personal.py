"""Personal data in texts: fixed patterns, and a conditional random field for what they miss.

The patterns find e-mail and IP addresses, card numbers with a valid check digit and
international phone numbers.  A linear-chain conditional random field over word
shapes, learned from a small labelled table, adds other spellings, such as national
phone numbers.  It reads every line that holds a digit or an at sign (all these kinds
do) and is decoded by Viterbi in numpy batches.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lakeshelf.sources.tables import read_input

KINDS = ("email", "ip", "card", "phone")
_TAGS = ("other", *KINDS)

# Sentences with marked personal data, all made up for training.  The unmarked numbers are what must stay.
LABELLED = """
call me at {phone:(212) 555-0147} after six
her number is {phone:(415) 555-0188} or {phone:(415) 555-0199}
office {phone:(646) 555-0123} , fax {phone:(646) 555-0124} .
phone {phone:212-555-0161} for details
tel. {phone:303-555-0175} or ask at the desk
reach us on {phone:720.555.0134} at any time
mobile {phone:07700 900123} before noon
telefon {phone:030 5550123} bitte
appelez le {phone:01 55 50 12 34} demain
llame al {phone:(919) 555-0101} hoy
write to {email:anna.berg@intranet} about the keys
mail {email:root@localhost} if it fails
send it to {email:j.doe@mailhost} and {email:info@office} today
ask {email:support@helpdesk} for help
on 2021-03-04 we met 12 people in room 7
version 2.10.3 of the program was released in 2019
it costs 1,299.00 or 45.50 a month
order 4471-22 has 3 parts and 15 screws
the years 1999-2004 and 1914 to 1918
see pages 101-115 and table 4
token = "9f86d081884c7d659a2feaa0c55ad015" was removed
key "a3f5c0de99" and id 1234567890123456
number 7782341190 in the list of 10000000 rows
item 550029931277 and item 88120045
the score was 3-2 and then 21-19
at 10:45 on 04/05/2020 the train left
chapter 12 and section 3.4.1 of the book
population 8336817 in 2020
$$$ 100 %%% 20 *** 5 ###
follow @anna and @tom for news
isbn 978-3-16-148410-0 is the book
he ran 100 m in 9.58 s
they sold 12 of 40 boxes , 30 %
from 9 to 5 on 6 days
copyright 2015 by the authors
the sum of 5550123 and 4 is odd
model x-200-10 weighs 14 kg
"""

_LUHN = [int(c) for c in "0246813579"]  # a doubled digit's digit sum
_TAIL = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
# A run of digits is tried from its first digit only: later starts can't match where the first doesn't.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[^0-9]+")
_LINE = re.compile(r"^[^\n0-9@]*+[0-9@][^\n]*", re.MULTILINE)
_WORD = re.compile(r"[^ \t-\r]+")
_EDGES = " .,;:!?\"'#*$%&|<>=[]{}"

Span = tuple[int, int, str]


def passes_luhn(digits: str) -> bool:
    return (sum(map(int, digits[-1::-2])) + sum(_LUHN[int(c)] for c in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> list[Span]:
    """Searches from each at sign outwards, which takes linear time on long runs of letters."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (tail := _TAIL.match(text, at + 1)):
            found.append((start, tail.end(), "email"))
            done = tail.end()
        else:
            done = max(done, at + 1)
        at = text.find("@", max(done, at + 1))
    return found


def base_spans(text: str) -> list[Span]:
    """What the patterns find, as (start, end, kind) in code points, by start and then kind."""
    found = _emails(text)
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), m.end(), "ip"))
    for m in _CARD.finditer(text):
        digits = _DIGITS.sub("", m[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), m.end(), "card"))
    for m in _PHONE.finditer(text):
        if 10 <= len(_DIGITS.sub("", m[0])) <= 15:
            found.append((m.start(), m.end(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def shape_of(word: str) -> str:
    """Letters as one ``a`` for each run, digits as ``9``, signs as they are; long shapes are cut."""
    return re.sub(r"9{8,}", "N", re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", word.strip(_EDGES))))[:24]


def _shape_features(shape: str) -> list[str]:
    digits = shape.count("9")
    return ["bias", f"shape {shape}", f"digits {min(digits, 11)}", f"kinds {'9' in shape}{'a' in shape}{'@' in shape}{'N' in shape}",
            f"signs {''.join(sorted(set(shape) - set('9aN')))[:6]}"]


@dataclass
class Field:
    """Weights of the random field: for features of the word itself and of its neighbours, and between tags."""

    features: dict[str, int]
    weights: np.ndarray
    steps: np.ndarray
    known: dict[tuple[int, str], np.ndarray] = field(default_factory=dict, repr=False)

    def emissions(self, shapes: list[str]) -> np.ndarray:
        if len(self.known) > 100_000:
            self.known.clear()
        out = np.zeros((len(shapes), len(_TAGS)))
        for side, near in ((0, shapes), (-1, ["^", *shapes[:-1]]), (1, [*shapes[1:], "$"])):
            for row, shape in zip(out, near):
                if (side, shape) not in self.known:
                    ids = [self.features[f"{side} {f}"] for f in _shape_features(shape) if f"{side} {f}" in self.features]
                    self.known[side, shape] = self.weights[ids].sum(0)
                row += self.known[side, shape]
        return out

    def decode(self, lines: list[list[str]]) -> list[np.ndarray]:
        """The best tags of each line of shapes, for up to 256 lines of similar length at a time."""
        best: list[np.ndarray] = [np.zeros(0, int)] * len(lines)
        order = sorted((i for i in range(len(lines)) if lines[i]), key=lambda i: len(lines[i]))
        for at in range(0, len(order), 256):
            part = order[at:at + 256]
            lengths = np.array([len(lines[i]) for i in part])
            emissions = np.zeros((lengths.max(), len(part), len(_TAGS)))
            for k, i in enumerate(part):
                emissions[:lengths[k], k] = self.emissions(lines[i])
            score, came = emissions[0], np.zeros(emissions.shape, np.int8)
            for t in range(1, len(emissions)):
                paths = score[:, :, None] + self.steps
                came[t] = paths.argmax(1)
                score = np.where((t < lengths)[:, None], paths.max(1) + emissions[t], score)
            tags, rows = np.zeros(emissions.shape[:2], int), np.arange(len(part))
            now = score.argmax(1)
            for t in range(len(emissions) - 1, -1, -1):
                tags[t] = now
                now = np.where((t > 0) & (t < lengths), came[t, rows, now], now)
            for k, i in enumerate(part):
                best[i] = tags[:lengths[k], k]
        return best


def _parse(line: str) -> tuple[list[str], np.ndarray]:
    """Shapes and tags of a marked sentence."""
    shapes, tags = [], []
    for m in re.finditer(r"\{(\w+):([^}]+)\}|\S+", line):
        words = (m[2] or m[0]).split()
        shapes += map(shape_of, words)
        tags += [_TAGS.index(m[1] or "other")] * len(words)
    return shapes, np.array(tags)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


def likelihood_gradient(emissions: np.ndarray, steps: np.ndarray, tags: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood of a sentence's tags, and its gradient by emissions and steps (forward-backward)."""
    n = len(tags)
    ahead, behind = emissions.copy(), np.zeros_like(emissions)
    for t in range(1, n):
        ahead[t] += _log_sum(ahead[t - 1][:, None] + steps, 0)
    for t in range(n - 2, -1, -1):
        behind[t] = _log_sum(steps + emissions[t + 1] + behind[t + 1], 1)
    total = _log_sum(ahead[-1], 0)
    by_word = -np.exp(ahead + behind - total)
    by_word[np.arange(n), tags] += 1
    by_step = -np.exp(ahead[:-1, :, None] + steps + (emissions[1:] + behind[1:])[:, None, :] - total).sum(0)
    np.add.at(by_step, (tags[:-1], tags[1:]), 1)
    value = emissions[np.arange(n), tags].sum() + steps[tags[:-1], tags[1:]].sum() - total
    return float(value), by_word, by_step


def train(labelled: str = LABELLED, epochs: int = 60, rate: float = 0.2, decay: float = 0.002) -> Field:
    """Learn from marked sentences, one in each line."""
    sentences = [_parse(line) for line in labelled.strip().splitlines()]
    features: dict[str, int] = {}
    rows = []
    for shapes, _ in sentences:
        near = ((0, shapes), (-1, ["^", *shapes[:-1]]), (1, [*shapes[1:], "$"]))
        rows.append(np.array([[features.setdefault(f"{side} {f}", len(features)) for side, around in near
                               for f in _shape_features(around[t])] for t in range(len(shapes))]))
    weights, steps = np.zeros((len(features), len(_TAGS))), np.zeros((len(_TAGS), len(_TAGS)))
    for _ in range(epochs):
        for ids, (_, tags) in zip(rows, sentences):
            _, by_word, by_step = likelihood_gradient(weights[ids].sum(1), steps, tags)
            np.add.at(weights, ids, rate * by_word[:, None, :])
            steps += rate * by_step
        weights *= 1 - decay
        steps *= 1 - decay
    return Field(features, weights, steps)


def find_spans(texts: list[str], model: Field) -> list[tuple[list[Span], list[Span]]]:
    """For each text what the patterns find, and that together with what the random field adds beside it."""
    base = [base_spans(t) for t in texts]
    lines = [(i, m.start(), [(w.start(), w.end(), shape_of(w[0])) for w in _WORD.finditer(m[0])])
             for i, t in enumerate(texts) for m in _LINE.finditer(t)]
    added: list[list[Span]] = [[] for _ in texts]
    for (i, start, words), tags in zip(lines, model.decode([[w[2] for w in words] for _, _, words in lines])):
        cuts = np.flatnonzero(np.diff(tags)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(tags)]):
            if a < b and tags[a]:
                first, last = start + words[a][0], start + words[b - 1][1]
                part = texts[i][first:last]
                first, last = first + len(part) - len(part.lstrip(_EDGES)), last - len(part) + len(part.rstrip(_EDGES))
                if first < last and re.search("[0-9@]", texts[i][first:last]) and all(last <= s or e <= first for s, e, _ in base[i]):
                    added[i].append((first, last, _TAGS[tags[a]]))
    return [(b, sorted(b + x, key=lambda s: (s[0], KINDS.index(s[2])))) for b, x in zip(base, added)]


def personal_spans(text: Column, model: Field) -> Column:
    """Spans of personal data in a text column, as two arrays of (``start``, ``end``, ``kind``): ``base`` and ``all``.

    Places count code points, the end is exclusive.  Null and empty texts have none.
    """
    one = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    @F.arrow_udf("struct<base: array<struct<start: int, end: int, kind: string>>, all: array<struct<start: int, end: int, kind: string>>>")
    def of(texts: pa.Array) -> pa.Array:
        found = []
        for at in range(0, len(texts), 256):
            found += find_spans([t or "" for t in texts.slice(at, 256).to_pylist()], model)
        as_rows = lambda spans: [dict(zip(("start", "end", "kind"), s)) for s in spans]
        return pa.array([{"base": as_rows(b), "all": as_rows(a)} for b, a in found], pa.struct([("base", one), ("all", one)]))

    return of(text)


def redact(text: Column, model: Field) -> Column:
    """The text with every span of personal data replaced by its kind in angle brackets; null stays null."""

    @F.arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        out = []
        for at in range(0, len(texts), 256):
            part = texts.slice(at, 256).to_pylist()
            for text, (_, spans) in zip(part, find_spans([t or "" for t in part], model)):
                pieces, done = [], 0
                for start, end, kind in spans:
                    if start >= done:  # else it runs on from the span before, and its rest goes too
                        pieces += [text[done:start], f"<{kind.upper()}>"]
                    done = max(done, end)
                out.append(None if text is None else "".join(pieces) + text[done:])
        return pa.array(out, pa.string())

    return of(text)


def _is_kind(kind: str):
    return lambda span: span["kind"] == kind


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    found = read_input(spark, tables_dir, "documents").select("doc_id", personal_spans(F.col("text"), train()).alias("s"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter("s.base", _is_kind(kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("s.base")), 256).alias("base_sha256"), listed(F.col("s.all")).alias("spans"))
