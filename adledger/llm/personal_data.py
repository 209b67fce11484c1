"""Personal data in texts: strict patterns, plus numbers that only context gives away.

Patterns find e-mail addresses, IP addresses, payment cards and international phone
numbers.  A linear-chain conditional random field adds local phone numbers (kind
``contact``) and identity numbers (``identity``) by the shapes of words and their
neighbours.  A word with letters but no digit is never part of such a number, so the
chain falls apart there into runs, which are decoded together by length.  Words of marks
alone, such as a spaced dash, stay in the chain.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adledger.llm.texts import map_texts
from adledger.sources.landing import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
LEARNED_KINDS = ("contact", "identity")
KINDS = BASE_KINDS + LEARNED_KINDS
LABELS = ("", *(f"{part}-{kind}" for kind in LEARNED_KINDS for part in "BI"))

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SPACE = frozenset(" \t\n\v\f\r")
WORD = re.compile(r"[^ \t\n\v\f\r]+")
LETTER = re.compile(r"[^\W_]")
DIGIT = re.compile("[0-9]")

# Made-up sentences to learn from: numbers to find stand in brackets with their kind.
LABELLED_LINES = """
call me at [contact (212) 555-0147] after six
phone [contact (212) 555-0147] or write
tel [contact 212-555-0147] ask for the desk
my number is [contact 212.555.0147] since May
reach us on [contact 555-0147] today
office [contact 020 7946 0018] and mobile [contact 07700 900123]
please ring [contact 07700 900123] tonight
fax: [contact (030) 901820] in Berlin
call me at [contact (212) 555 - 0147] after six
tel [contact 212 - 555 - 0147] ask for the desk
fax: [contact 030 / 901820] in Berlin
appelez le [contact 01 99 00 12 34] avant midi
llame al [contact 912 345 678] por favor
telefon [contact 030 901820] bis morgen
her social security number is [identity 078-05-1120] she said
ssn [identity 078-05-1120] on file
ssn [identity 078 - 05 - 1120] on file
the form lists [identity 219-09-9999] as the holder
passport no [identity X1234567] was issued
tax id [identity 12-3456789] of the firm
dni [identity 12345678Z] y firma
the meeting on 2024-05-01 was moved
on 01/05/2024 at 10:30 we left
from 1998 to 2004 sales rose 12% each year
it cost $1,200.50 in all
the 3 of them ate 12 apples
version 3.11.2 of the tool was released
page 12 lines 100-200 of the report
chapter 4 section 2.1 table 7
about 1 000 000 people live there
scores of 21-19 and 21-17 were enough
order 4711 was sent on 12 May 2023
key a1b2c3d4e5f6 was rotated
password=a1b2c3d4 is no longer valid
token = "9f8e7d6c5b4a" in the file
room 101 on floor 3 is free
a ratio of 0.25 against 0.75
born in 1984 she moved in 2001
the server 10.0.0.12 answered
card 4111111111111111 was charged
write to joe.99@example.com today
ring +1 (212) 555-0147 now
isbn 978-3-16-148410-0 is out of print
the years 1914-1918 and 1939-1945
the years 1914 - 1918 and 1939 - 1945
scores of 21 - 19 and 21 - 17 were enough
pages 100 - 200 of the report
we know that 2 + 2 = 4 holds
the row | 12 | 340 | 5 | of the table
""".strip().splitlines()


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every pattern match that passes its kind's check."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            found.append((start, done, "email"))
        at = text.find("@", max(done, at + 1))
    for match in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in match[0].split(".")):
            found.append((*match.span(), "ip"))
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((*match.span(), "card"))
    if "+" in text:
        for match in PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in match[0]) <= 15:
                found.append((*match.span(), "phone"))
    return found


def number_runs(text: str) -> list[list[tuple[int, int]]]:
    """Spans of neighbouring words that hold a digit, and of marks between them, run by run."""
    runs, end = [], 0
    for match in re.finditer("[0-9]+", text):
        if match.start() < end:
            continue
        start = match.start()
        while start > end and text[start - 1] not in SPACE:
            start -= 1
        near = bool(runs) and not LETTER.search(text, end, start)
        if near:
            runs[-1] += [m.span() for m in WORD.finditer(text, end, start)]
        end = match.end()
        while end < len(text) and text[end] not in SPACE:
            end += 1
        if near:
            runs[-1].append((start, end))
        else:
            runs.append([(start, end)])
    return runs


def shape(word: str) -> str:
    """Letters as one ``a``, digits as zeros, marks as they are."""
    return re.sub("[0-9]", "0", re.sub(r"[^\W\d_]+", "a", word))[:24]


def run_features(text: str, run: list[tuple[int, int]]) -> list[list[str]]:
    """What the model sees of each word: its shape, its neighbours, the words around the run."""
    start, end = run[0][0], run[-1][1]
    before = (text[max(0, start - 40) : start].split() or ["<"])[-1].lower().strip(".,:;=")
    after = (text[end : end + 40].split() or [">"])[0].lower().strip(".,:;=")
    shapes = [f"<{before}", *(shape(text[a:b].strip(".,;:!?\"'")) for a, b in run), f">{after}"]
    return [
        [f"0{shapes[i]}", f"-{shapes[i - 1]}", f"+{shapes[i + 1]}", f"={shapes[i - 1]} {shapes[i]}"]
        for i in range(1, len(shapes) - 1)
    ]


@dataclass
class NumberTagger:
    """A linear-chain conditional random field over LABELS."""

    known: dict[str, int]
    weights: np.ndarray  # feature, label; the last row stands for unknown features
    moves: np.ndarray  # label before, label

    def scores(self, features: list[list[str]]) -> np.ndarray:
        unknown = len(self.known)
        ids = [[self.known.get(f, unknown) for f in word] for word in features]
        return self.weights[np.array(ids)].sum(1)

    def decode(self, runs: list[list[list[str]]]) -> list[np.ndarray]:
        """The likeliest labels of every run (Viterbi), all runs of one length at a time."""
        out: list[np.ndarray] = [np.empty(0)] * len(runs)
        order = sorted(range(len(runs)), key=lambda i: len(runs[i]))
        for length, group in groupby(order, key=lambda i: len(runs[i])):
            members = list(group)
            words = [word for i in members for word in runs[i]]
            score = self.scores(words).reshape(len(members), length, len(LABELS))
            best, back = score[:, 0] + self.moves[0], []
            for at in range(1, length):
                paths = best[:, :, None] + self.moves
                back.append(paths.argmax(1))
                best = paths.max(1) + score[:, at]
            label = best.argmax(1)
            labels = [label]
            for step in reversed(back):
                label = step[np.arange(len(members)), label]
                labels.append(label)
            for i, found in zip(members, np.stack(labels[::-1], 1)):
                out[i] = found
        return out

    def spans(self, texts: list[str]) -> list[list[tuple[int, int, str]]]:
        """(start, end, kind) of the numbers found in each text."""
        runs = [(i, run) for i, text in enumerate(texts) for run in number_runs(text)]
        decoded = self.decode([run_features(texts[i], run) for i, run in runs])
        out: list[list[tuple[int, int, str]]] = [[] for _ in texts]
        for (i, run), labels in zip(runs, decoded):
            for (start, end), label in zip(run, labels.tolist()):
                part, _, kind = LABELS[label].partition("-")
                end -= len(texts[i][start:end]) - len(texts[i][start:end].rstrip(".,;:!?\"'"))
                if part == "B":
                    out[i].append((start, end, kind))
                elif part == "I" and DIGIT.search(texts[i], start, end):
                    out[i][-1] = (out[i][-1][0], end, kind)
        return [[s for s in found if DIGIT.search(t, *s[:2])] for t, found in zip(texts, out)]


def labelled_runs(lines: list[str]) -> list[tuple[list[list[str]], list[int]]]:
    """Features and labels of the runs in bracketed lines."""
    rows = []
    for line in lines:
        text, wanted = "", []
        for plain, kind, number in re.findall(r"([^\[]*)(?:\[(\w+) ([^\]]*)\])?", line):
            text += plain
            if kind:
                wanted.append((len(text), len(text) + len(number), kind))
            text += number
        for run in number_runs(text):
            labels = []
            for start, _ in run:
                inside = [(a, kind) for a, b, kind in wanted if a <= start < b]
                part = "B" if inside and inside[0][0] == start else "I"
                labels.append(LABELS.index(f"{part}-{inside[0][1]}") if inside else 0)
            rows.append((run_features(text, run), labels))
    return rows


def train_tagger(
    lines: list[str] | None = None, rounds: int = 150, rate: float = 0.3, decay: float = 0.02
) -> NumberTagger:
    """Fit the field to bracketed lines by gradient ascent on their log-likelihood."""
    rows = labelled_runs(lines or LABELLED_LINES)
    known = {f: i for i, f in enumerate(dict.fromkeys(f for r, _ in rows for w in r for f in w))}
    size = len(LABELS)
    # A number may only go on after its own kind has begun.
    allowed = np.array(
        [[not b.startswith("I") or a[1:] == b[1:] for b in LABELS] for a in LABELS]
    )
    tagger = NumberTagger(known, np.zeros((len(known) + 1, size)), np.where(allowed, 0.0, -1e9))
    ids = [np.array([[known[f] for f in word] for word in run]) for run, _ in rows]
    for _ in range(rounds):
        slope, turn = -decay * tagger.weights, np.where(allowed, -decay * tagger.moves, 0.0)
        for features, (_, labels) in zip(ids, rows):
            score, n = tagger.weights[features].sum(1), len(labels)
            ahead, behind = np.empty((n, size)), np.zeros((n, size))
            ahead[0] = tagger.moves[0] + score[0]
            for i in range(1, n):
                ahead[i] = np.logaddexp.reduce(ahead[i - 1][:, None] + tagger.moves, 0) + score[i]
            for i in range(n - 2, -1, -1):
                behind[i] = np.logaddexp.reduce(tagger.moves + score[i + 1] + behind[i + 1], 1)
            total = np.logaddexp.reduce(ahead[-1])
            gap = np.eye(size)[labels] - np.exp(ahead + behind - total)
            np.add.at(slope, features, gap[:, None, :])
            turn[0] += gap[0]
            for i in range(1, n):
                pairs = ahead[i - 1][:, None] + tagger.moves + score[i] + behind[i] - total
                turn -= np.exp(pairs)
                turn[labels[i - 1], labels[i]] += 1
        tagger.weights += rate * slope / (1 + len(rows) / 20)
        tagger.moves = np.where(allowed, tagger.moves + rate * turn / (1 + len(rows) / 20), -1e9)
    return tagger


def joined(spans: list[tuple[int, int, str]]) -> str:
    """``kind:start:end`` of every span, by start, then kind, joined with commas."""
    ordered = sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in ordered)


def personal_data(documents: DataFrame, tagger: NumberTagger | None = None) -> DataFrame:
    """Counts per pattern kind and all spans (in characters) of every whole text.

    ``base_sha256`` digests the pattern spans alone.  Numbers that the tagger finds are
    added where no pattern matched.  Null texts count as empty.
    """
    tagger = tagger or train_tagger()
    fields = [T.StructField(f"n_{kind}", T.LongType()) for kind in BASE_KINDS]
    fields += [T.StructField(name, T.StringType()) for name in ("base_sha256", "spans")]

    def prepare():
        def measure(texts: list[bytes], _):
            read = [text.decode("utf-8", "replace") for text in texts]
            for base, more in zip(map(pattern_spans, read), tagger.spans(read)):
                counts = [sum(s[2] == kind for s in base) for kind in BASE_KINDS]
                digest = hashlib.sha256(joined(base).encode()).hexdigest()
                new = [s for s in more if all(s[1] <= b[0] or b[1] <= s[0] for b in base)]
                yield *counts, digest, joined(base + new)

        return measure

    return map_texts(documents, prepare, fields)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents of a tables folder."""
    return personal_data(read_table(spark, tables_dir, "documents"))
