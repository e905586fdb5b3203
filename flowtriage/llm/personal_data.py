"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Well-formed items are found by pattern and check (``find_patterns``).  A
linear-chain conditional random field over word shapes adds items that are written
in other ways, such as a phone number without its country code.  It is trained
from a small table of made-up items and sentences; its best labelling is found by Viterbi's
algorithm for many chains at once.  Found patterns always stay, and the field only adds
items that touch none of them.

Spans count code points, end exclusive.  Every item holds a digit or an at-sign, which may
be written as "(at)" or "[at]", so texts without either have none.

Odd input: null and empty texts have no items.  Repeated rows are treated alike, and
long texts are searched whole, in time linear in their length.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from flowtriage.llm.batches import text_slices
from flowtriage.llm.language_id import forward_backward

KINDS = ("email", "ip", "card", "phone")
CHAIN_WORDS = 64
# Words that a chain also reads of its neighbours, so that no item is cut in two.
MARGIN = 8
#: What every item holds.
SIGNS = r"[0-9@]|[(\[][aA][tT][)\]]"
Span = tuple[str, int, int]

# Made-up items and the sentences they stand in, for each kind and for numbers that are no personal data.
ITEMS = {
    "phone": """555 010 4477|555-010-2231|(020) 7946 0018|0301 555 0199|020 7946 0735|(555) 010-8890|555.010.3345|07700 900123
        07700 900 456|(0301) 5550123|555-0142|030/5550177|1-555-010-9934|0555 01 02 03|06 55 50 10 22
        0171 496 0444|555 018 9021|0800 555 017|0121 496 0818|555 016 7040|01632 960 001|555-012-4455|555.011.9090""",
    "email": """anna.b (at) example.org|t.berg [at] example.net|info@localhost|lee@intranet|o.smith(at)example.com|kim [at] example [dot] org
        jo@mailhost|sales (at) example.com|r_diaz[at]example.org|web.master (at) example (dot) net""",
    "card": """4000-0012 3456 7899|5100 0000 1111 222|4000 1234 5678 9010|4000-1234-5678-9011|5100 1111 2222 3334|3700 000000 00003
        4000123456789012|5100-0000-1111-2223|4000 0000 0000 1111""",
    "ip": "10.1.2.x|192.168.0.0/16|10.0.x.x|172.16.4.*|10.20.30.0/24|192.168.7.x|10.1.*.*|172.16.0.0/12",
    "": """3|1998|2004|40|10.30|250|12.50|2.4.1|2019-05-04|18:45|3.2|14.|20931|1500 g|1,250,000|3.5 percent|1 200 000|3-1|2001-2015
        8840221093317|ab12cd34ef56ab78|"9f8a7b6c5d4e3f2a1b0c"|12/05/2011|04.05.2019|978-0-00-000000-2|1914-1918|60 000|2 + 2|5 x 7|1.
        10:30 12:45|2010 2011 2012|100 200 300|12 34|v1.2.3.4b|#4471|7th|1,5|0.001|20 000 000|3 4 5|15 June 2010|A4|MP3|3 @ 5 dollars each|12 05 1970|31 12 1999
        2019-000123|17/2004|433/1998|4471002938|20019384|2018-77341|7 11 1981|1200 x 800|50 000 000 km""",
}
FRAMES = {
    "phone": """please call {} before noon|my number is {} and I am home after six|phone {} or write|tel {} on weekdays
        you can reach her at {} today|call {} now|fax {} for orders|mobile {} only in the evening|{}|phone: {}
        contact us at {} for more information|ring {} if you are late|text me on {} when you arrive|our office ( {} ) is open""",
    "email": """write to {} about it|send mail to {} please|contact {} for help|the account {} was closed|e-mail: {}|{}
        questions go to {} until Friday|mail {} and we will answer|his address is {} since May""",
    "card": """card {} was charged|paid with card {} last week|my credit card is {} thanks|use {} for the hotel|card number: {}
        the visa {} has expired|{}|charge {} and send the bill""",
    "ip": """the server {} did not answer|host {} is internal|block {} at once|all of {} is ours|traffic from {} was dropped
        address: {}|connect to {} first""",
    "": """we met {} times|in {} and later|about {} people came and others stayed|chapter {} has many pages|version {} was released
        the train leaves at {} from here|see section {} and the figure|order {} has items|it costs {} dollars or more|set key= {} in the file
        the token {} expires soon|score {} after a while|copyright {} by the authors|the id {} belongs to a parcel|{}|the number of {} grew to
        they said that {} was enough and the rest would wait|(see {} )|call it {} or so|between {} and the end|on {} at home|number {} on the list""",
}

# Words around any kind of item, so that they speak for none.
ANYWHERE = "on {} to|at {} and|for {} the|is {} in|of {} was|with {} if|from {} today|and {} or|to {} at|a {} on"


def labelled_sentences(every: int = 3) -> list[str]:
    """Each frame with every third item of its kind; an item of personal data stands in brackets behind its kind."""
    split = lambda text: [part.strip() for line in text.splitlines() for part in line.split("|")]
    return [frame.replace("{}", f"[{kind} {item}]" if kind else item)
            for kind in FRAMES for i, frame in enumerate(split(FRAMES[kind] + "|" + ANYWHERE))
            for item in split(ITEMS[kind])[i % every::every]]


LABELS = ("O", *(f"{part}-{kind}" for kind in KINDS for part in "BI"))

# Signs that end a sentence or a remark rather than an item.
CLOSING = ".,;:!?\"'"
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile("[^0-9]+")
_WORD = re.compile(r"[^ \t\n\x0b\x0c\r]+")


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        local = len(before) - len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if local else None
        if domain:
            done = domain.end()
            yield "email", at - local, done
        at = text.find("@", max(at + 1, done))


def find_patterns(text: str) -> list[Span]:
    """Well-formed items by kind, then by start."""
    found = list(_emails(text))
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", match[0])
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 8 <= len(_NOT_DIGIT.sub("", match[0])) <= 15:
            found.append(("phone", *match.span()))
    return found


def _inner(text: str) -> tuple[int, int]:
    """Start and end of ``text`` without closing signs and without a bracket that has no partner in it."""
    inner = text.rstrip(CLOSING)
    if inner.endswith(")") and inner.count(")") > inner.count("("):
        inner = inner[:-1].rstrip(CLOSING)
    start = inner.startswith("(") and inner.count("(") > inner.count(")")
    return int(start), len(inner)


def word_shape(word: str) -> list[str]:
    """Features of a word without the signs around it: its shape with and without lengths, its digits and signs."""
    word = word[:64]
    start, end = _inner(word)
    word = word[start:end] or word
    shape = re.sub("[0-9]", "9", re.sub(r"[^\W\d_]", lambda m: "A" if m[0].isupper() else "a", word))
    digits = shape.count("9")
    short = re.sub(r"(.)\1+", r"\1", shape)
    return ["short " + short, "shape " + (shape if digits else short), f"digits {digits}",
            "at" if "@" in word else "no at", "word " + (word.lower() if not digits else "")]


class ShapeChain:
    """The field: weights of word features here, before and behind, and of label changes."""

    def __init__(self, sentences: list[str] | None = None, steps: int = 150, rate: float = 0.3,
                 penalty: float = 0.1):
        self.features: dict[str, int] = {}
        chains, labels = [], []
        for sentence in labelled_sentences() if sentences is None else sentences:
            words, tags, kind = [], [], None
            for word in sentence.split():
                if word[0] == "[" and word[1:] in KINDS:
                    kind, first = word[1:], True
                    continue
                ends = kind is not None and word.count("]") > word.count("[")
                words.append(word[:-1] if ends else word)
                tags.append(LABELS.index(f"{'B' if first else 'I'}-{kind}") if kind else 0)
                first = False
                kind = None if ends else kind
            chains.append(words)
            labels.append(tags)
        for name in sorted({f for words in chains for word in words for f in word_shape(word)}):
            self.features[name] = len(self.features) + 1
        lengths = np.array([len(words) for words in chains])
        place = np.arange(lengths.max()) < lengths[:, None]
        index = np.zeros((*place.shape, 5), np.int64)
        index[place] = [self._index(word) for words in chains for word in words]
        truth = np.zeros(place.shape, np.int64)
        truth[place] = [tag for tags in labels for tag in tags]
        # Which features hold at each word itself, before it and behind it.
        active = np.zeros((3, int(lengths.sum()), len(self.features) + 1), np.float32)
        for k, shifted in enumerate((index, *self._neighbours(index))):
            active[k, np.arange(active.shape[1])[:, None], shifted[place]] = 1
        self.weights = np.zeros((3, len(self.features) + 1, len(LABELS)))
        self.moves = np.zeros((len(LABELS), len(LABELS)))
        inner = place[:, 1:]
        moved = np.zeros_like(self.moves)
        np.add.at(moved, (truth[:, :-1][inner], truth[:, 1:][inner]), 1)
        seen, seen_moves = np.full_like(self.weights, 1e-3), np.full_like(self.moves, 1e-3)
        for _ in range(steps):
            chance, expected = forward_backward(self.scores(index), lengths, self.moves, pairs=True)
            error = np.eye(len(LABELS))[truth] - chance
            gradient = active.transpose(0, 2, 1) @ error[place].astype(np.float32) - penalty * self.weights
            gradient[:, 0] = 0
            seen += gradient ** 2
            self.weights += rate * gradient / np.sqrt(seen)
            step = moved - expected - penalty * self.moves
            seen_moves += step ** 2
            self.moves += rate * step / np.sqrt(seen_moves)

    def _index(self, word: str) -> list[int]:
        return [self.features.get(f, 0) for f in word_shape(word)]

    @staticmethod
    def _neighbours(index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        before, behind = np.zeros_like(index), np.zeros_like(index)
        before[:, 1:], behind[:, :-1] = index[:, :-1], index[:, 1:]
        return before, behind

    def scores(self, index: np.ndarray) -> np.ndarray:
        return sum(self.weights[k][shifted].sum(axis=2)
                   for k, shifted in enumerate((index, *self._neighbours(index))))

    def label(self, chains: list[list[str]]) -> np.ndarray:
        """Best labels of each chain, found for all chains at once (Viterbi)."""
        lengths = np.array([len(words) for words in chains])
        distinct = {word: i for i, word in enumerate(dict.fromkeys(w for words in chains for w in words))}
        table = np.array([self._index(word) for word in distinct])
        place = np.arange(lengths.max()) < lengths[:, None]
        index = np.zeros((*place.shape, table.shape[1]), np.int64)
        index[place] = table[[distinct[w] for words in chains for w in words]]
        scores = self.scores(index)
        scores[~place] = 0
        best = scores[:, 0]
        came = np.zeros(scores.shape, np.int8)
        for t in range(1, scores.shape[1]):
            ways = best[:, :, None] + self.moves * place[:, t, None, None]
            came[:, t] = ways.argmax(axis=1)
            best = ways.max(axis=1) + scores[:, t]
            # Behind a chain's end the state stands still.
            came[~place[:, t], t] = np.arange(len(LABELS))
            best = np.where(place[:, t, None], best, ways[:, np.arange(len(LABELS)), np.arange(len(LABELS))])
        out = np.zeros(place.shape, np.int8)
        out[:, -1] = best.argmax(axis=1)
        for t in range(scores.shape[1] - 1, 0, -1):
            out[:, t - 1] = came[np.arange(len(chains)), t, out[:, t]]
        return out


def _plausible(kind: str, text: str) -> bool:
    digits = len(_NOT_DIGIT.sub("", text))
    return {"email": "@" in text or "at" in text, "ip": 2 <= digits <= 14,
            "card": 13 <= digits <= 19, "phone": 7 <= digits <= 15}[kind]


def add_spans(model: ShapeChain, texts: list[str], known: list[list[Span]]) -> list[list[Span]]:
    """Items the field finds apart from the known ones, for each text."""
    chains, where = [], []
    for i, text in enumerate(texts):
        words = [(m.start(), m.end()) for m in _WORD.finditer(text)]
        for first in range(0, len(words), CHAIN_WORDS):
            before = min(first, MARGIN)
            part = words[first - before:first + CHAIN_WORDS + MARGIN]
            if re.search(SIGNS, text[part[0][0]:part[-1][1]]):
                chains.append([text[a:b] for a, b in part])
                where.append((i, part, before))
    out: list[list[Span]] = [[] for _ in texts]
    if not chains:
        return out
    for (i, part, before), labels in zip(where, model.label(chains)):
        k = 0
        while k < len(part):
            kind, last = (int(labels[k]) - 1) // 2, k + 1
            if labels[k] == 0:
                k += 1
                continue
            while last < len(part) and labels[last] == 2 * kind + 2:
                last += 1
            start, end = part[k][0], part[last - 1][1]
            left, right = _inner(texts[i][start:end])
            start, end = start + left, start + right
            if KINDS[kind] in ("card", "phone"):
                end = start + max((m.end() for m in re.finditer("[0-9]", texts[i][start:end])), default=0)
            # An item belongs to the chain it starts in.
            if (before <= k < before + CHAIN_WORDS and (not out[i] or out[i][-1][2] <= start)
                    and _plausible(KINDS[kind], texts[i][start:end])
                    and not any(a < end and start < b for _, a, b in known[i])):
                out[i].append((KINDS[kind], start, end))
            k = last
    return out


def write_spans(spans: list[Span]) -> str:
    """``kind:start:end`` by kind, then by start."""
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), *s[1:])))


def find_personal_data(docs: DataFrame, model: ShapeChain | None = None, text: str = "text",
                       key: str = "doc_id") -> DataFrame:
    """Per row: key, number of well-formed items of each kind, SHA-256 of their spans, and all spans."""
    shared = docs.sparkSession.sparkContext.broadcast(model or ShapeChain())
    narrow = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = narrow.schema["key"].dataType.simpleString()
    counts = [f"n_{k}" for k in KINDS]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = hashlib.sha256(b"").hexdigest()
        for batch in batches:
            for rows in text_slices(batch):
                column = pc.fill_null(rows.column("text"), "")
                some = np.flatnonzero(np.asarray(pc.match_substring_regex(column, SIGNS)))
                texts = column.take(pa.array(some)).to_pylist()
                known = [find_patterns(t) for t in texts]
                added = add_spans(shared.value, texts, known)
                number = np.zeros((len(KINDS), len(rows)), np.int64)
                digests, spans = [nothing] * len(rows), [""] * len(rows)
                for i, base, more in zip(some.tolist(), known, added):
                    each = Counter(span[0] for span in base)
                    number[:, i] = [each[k] for k in KINDS]
                    digests[i] = hashlib.sha256(write_spans(base).encode()).hexdigest()
                    spans[i] = write_spans(base + more)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("key"), *map(pa.array, number), pa.array(digests, pa.string()),
                     pa.array(spans, pa.string())], names=["key", *counts, "base_sha256", "spans"])

    schema = f"key {kind}, {', '.join(f'{c} long' for c in counts)}, base_sha256 string, spans string"
    return narrow.mapInArrow(search, schema).withColumnRenamed("key", key)
