"""Find personal data with fixed patterns and a character-level recurrent network."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from probelens.llm.language_id import forward_backward
from probelens.llm.personal_samples import KINDS, luhn, sample_lines
from probelens.llm.storage import send_package

Span = tuple[int, int, int]  # number of the kind, start, end

#: Characters that the network sees at once. Windows overlap by half.
WINDOW = 96
UNITS = 20
#: Every kind holds a digit or a sign for "at"; windows without one hold no span.
SIGN = re.compile(r"[0-9@]|[\[(]at[\])]")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match from inside a run of digits would fail as the run's start does.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_AT = re.compile(r"\s?(?:@|[\[(]at[\])])\s?")
_HOST = re.compile(r"[\w-]+(?:(?:\.|\s?[\[(]dot[\])]\s?)[\w-]+)+")
_NO_DIGIT = re.compile(r"[^0-9]+")


def _digits(text: str) -> str:
    return _NO_DIGIT.sub("", text)


def pattern_spans(text: str) -> list[Span]:
    """Addresses, card and phone numbers in their usual forms, by start and kind.

    Per kind the leftmost matches that do not overlap; a match that fails its
    test (parts up to 255, check digit, number of digits) is dropped.
    """
    spans, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            end = match.end()
            spans.append((0, start, end))
        at = text.find("@", max(at + 1, end))
    if re.search("[0-9]", text):
        spans += [(1, m.start(), m.end()) for m in _IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
        spans += [(2, m.start(), m.end()) for m in _CARD.finditer(text)
                  if 14 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
        spans += [(3, m.start(), m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[1], s[0]))


def _codes(lines: list[str]) -> np.ndarray:
    """Numbers of the characters: printable ASCII, line break, other letters, the rest."""
    letters = np.array(lines, f"U{WINDOW}").view(np.uint32).reshape(len(lines), WINDOW).astype(np.int64)
    return np.where((letters >= 32) & (letters < 127), letters - 32,
                    np.where(letters == 10, 95, np.where(letters >= 192, 96, 97)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class SpanNetwork:
    """A bidirectional LSTM over characters with transitions between tags on top.

    Tag 0 is no personal data; each kind has a tag for its first character and
    one for the others.
    """

    tags = 1 + 2 * len(KINDS)

    def __init__(self, seed: int = 1):
        random = np.random.default_rng(seed)
        n = UNITS

        def matrix(*shape: int, scale: float = 0.2) -> np.ndarray:
            return random.normal(0, scale, shape).astype(np.float32)

        self.weights = {"moves": matrix(self.tags, self.tags, scale=0.01),
                        "out": matrix(2 * n, self.tags), "bias": np.zeros(self.tags, np.float32)}
        for way in "fb":  # forward, backward
            self.weights |= {f"in_{way}": matrix(98, 4 * n), f"rec_{way}": matrix(n, 4 * n)}
            self.weights[f"in_{way}"][:, n:2 * n] += 1  # remember at first

    def _read(self, codes: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States after each character (time first), and what learning needs of each step."""
        n, recurrent = UNITS, self.weights[f"rec_{way}"]
        inputs = self.weights[f"in_{way}"][codes.T]
        state, memory = (np.zeros((len(codes), n), np.float32) for _ in range(2))
        states, steps = np.empty((codes.shape[1], len(codes), n), np.float32), []
        for t in range(len(inputs)) if way == "f" else range(len(inputs) - 1, -1, -1):
            gates = inputs[t] + state @ recurrent
            gates[:, :3 * n] = _sigmoid(gates[:, :3 * n])
            gates[:, 3 * n:] = np.tanh(gates[:, 3 * n:])
            before = (state, memory)
            memory = gates[:, n:2 * n] * memory + gates[:, :n] * gates[:, 3 * n:]
            squashed = np.tanh(memory)
            state = gates[:, 2 * n:3 * n] * squashed
            states[t] = state
            steps.append((t, gates, before, squashed))
        return states, steps

    def _learn(self, slope: np.ndarray, steps: list, codes: np.ndarray, way: str) -> dict[str, np.ndarray]:
        """Gradients of one direction from those of its states."""
        n, recurrent = UNITS, self.weights[f"rec_{way}"]
        into, through = np.zeros_like(self.weights[f"in_{way}"]), np.zeros_like(recurrent)
        d_state, d_memory = (np.zeros((len(codes), n), np.float32) for _ in range(2))
        for t, gates, (state, memory), squashed in reversed(steps):
            d_state = d_state + slope[t]
            enter, keep, leave, new = (gates[:, i * n:(i + 1) * n] for i in range(4))
            d_memory = d_memory + d_state * leave * (1 - squashed ** 2)
            d_gates = np.hstack([d_memory * new * enter * (1 - enter), d_memory * memory * keep * (1 - keep),
                                 d_state * squashed * leave * (1 - leave), d_memory * enter * (1 - new ** 2)])
            through += state.T @ d_gates
            np.add.at(into, codes[:, t], d_gates)
            d_state, d_memory = d_gates @ recurrent.T, d_memory * keep
        return {f"in_{way}": into, f"rec_{way}": through}

    def scores(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        """Score of each tag for each character, time first."""
        (ahead, ahead_steps), (back, back_steps) = self._read(codes, "f"), self._read(codes, "b")
        states = np.concatenate([ahead, back], 2)
        return states @ self.weights["out"] + self.weights["bias"], states, [ahead_steps, back_steps]

    def fit(self, rounds: int = 240, batch: int = 64, rate: float = 0.02) -> "SpanNetwork":
        """Maximise the likelihood of the tags of made-up lines, with Adam."""
        lines = sample_lines(batch * rounds // 4, WINDOW)
        codes = _codes([text for text, _ in lines])
        truth = np.zeros(codes.shape, np.int64)
        for row, (_, spans) in enumerate(lines):
            for kind, start, end in spans:
                truth[row, start:end] = 2 + 2 * kind
                truth[row, start] = 1 + 2 * kind
        first, second = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        random = np.random.default_rng(2)
        for step in range(1, rounds + 1):
            rows = random.choice(len(codes), batch, replace=False)
            scores, states, steps = self.scores(codes[rows])
            flat = scores.transpose(1, 0, 2).reshape(-1, self.tags)
            beliefs, expected = forward_backward(
                np.exp(flat - flat.max(1, keepdims=True)) + 1e-12, np.full(batch, WINDOW), np.exp(self.weights["moves"]))
            target = truth[rows]
            beliefs[np.arange(len(flat)), target.ravel()] -= 1
            np.subtract.at(expected, (target[:, :-1].ravel(), target[:, 1:].ravel()), 1)
            slope = (beliefs.reshape(batch, WINDOW, -1).transpose(1, 0, 2) / batch).astype(np.float32)
            back = slope @ self.weights["out"].T
            slopes = {"moves": expected / batch, "bias": slope.sum((0, 1)),
                      "out": np.einsum("tbs,tbo->so", states, slope, optimize=True)}
            slopes |= self._learn(back[..., :UNITS], steps[0], codes[rows], "f")
            slopes |= self._learn(back[..., UNITS:], steps[1], codes[rows], "b")
            size = np.sqrt(sum((s ** 2).sum() for s in slopes.values()))
            pace = rate * min(1, 2 * (1 - step / (rounds + 1)))
            for k, s in slopes.items():
                s = s * min(1.0, 5 / size)
                first[k] += 0.1 * (s - first[k])
                second[k] += 0.01 * (s ** 2 - second[k])
                self.weights[k] -= (pace * first[k] / (1 - 0.9 ** step)
                                    / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
        return self

    def tag(self, lines: list[str]) -> np.ndarray:
        """The most likely sequence of tags of each line."""
        scores = self.scores(_codes(lines))[0]
        best, came = scores[0], []
        for t in range(1, WINDOW):
            ways = best[:, :, None] + self.weights["moves"]
            came.append(ways.argmax(1))
            best = ways.max(1) + scores[t]
        path = [best.argmax(1)]
        for step in reversed(came):
            path.append(step[np.arange(len(lines)), path[-1]])
        return np.stack(path[::-1], 1)

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """Spans in texts of any length.

        Windows that overlap by half cover each text; those without a sign of
        personal data are passed over. Each character takes its tag from the window in which it
        is farther from the edge, and spans are read from the tags of the whole text.
        """
        half, places = WINDOW // 2, []
        for i, text in enumerate(texts):
            signs = {m.start() // half for m in SIGN.finditer(text)}
            places += [(i, w * half) for w in sorted(signs | {s - 1 for s in signs})]
        found: list[list[Span]] = [[] for _ in texts]
        open_: dict[int, tuple[int, int]] = {}  # by text: kind and start of a span that goes on
        last: dict[int, int] = {}
        for at in range(0, len(places), 2048):
            part = places[at:at + 2048]
            lines = [" " * -s + texts[i][max(s, 0):s + WINDOW] for i, s in part]
            for (i, start), tags in zip(part, self.tag(lines).tolist(), strict=True):
                begin = start + half // 2
                if i in open_ and last[i] != begin:
                    kind, first = open_.pop(i)
                    found[i].append((kind, first, last[i]))
                for place in range(begin, begin + half):
                    tag = tags[place - start] if 0 <= place < len(texts[i]) else 0
                    kind = (tag - 1) // 2
                    if i in open_ and (tag == 0 or tag % 2 or open_[i][0] != kind):
                        found[i].append((*open_.pop(i), place))
                    if tag and i not in open_:
                        open_[i] = (kind, place)
                last[i] = begin + half
        for i, (kind, first) in open_.items():
            found[i].append((kind, first, min(last[i], len(texts[i]))))
        return found


def plausible(kind: int, text: str) -> bool:
    """Whether a span found by the network can be what it is taken for."""
    digits = _digits(text)
    if kind == 0:
        return re.fullmatch(r"[\w.%+-]+\s?(?:@|[\[(]at[\])])\s?[\w-]+(?:\s?(?:\.|[\[(]dot[\])])\s?[\w-]+)+", text) is not None
    if kind == 1:
        parts = re.split(r"[^0-9]+", text)
        return len(parts) == 4 and all(p and len(p) <= 3 and int(p) <= 255 for p in parts)
    if kind == 2:
        return 14 <= len(digits) <= 19 and luhn(digits)
    return 9 <= len(digits) <= 15 and re.fullmatch(r"[(+]?[0-9]+(?:[ ().-]+[0-9]+)+", text) is not None


def whole_address(text: str, start: int, end: int) -> tuple[int, int]:
    """Start and end of the address whose sign for "at" lies within a span of the network.

    The network sees a few characters on either side of the sign for certain; names and hosts of
    any length go on as long as their characters do. Without such a sign the span stays as it is.
    """
    sign = _AT.search(text, start + 1, end)
    if not sign:
        return start, end
    start = sign.start()
    while start and (text[start - 1].isalnum() or text[start - 1] in "_.%+-"):
        start -= 1
    host = _HOST.match(text, sign.end())
    return start, host.end() if host else end


def all_spans(texts: list[str], network: SpanNetwork) -> list[tuple[list[Span], list[Span]]]:
    """For each text the spans of the patterns, and these with what the network adds beside them."""
    results = []
    for text, learned in zip(texts, network.spans(texts), strict=True):
        base = pattern_spans(text)
        taken = [(a, b) for _, a, b in base]
        more = []
        for kind, start, end in sorted(learned):  # addresses first, as they can reach over other finds
            if kind == 0:
                start, end = whole_address(text, start, end)
            own = text[start:end]
            start, end = start + len(own) - len(own.lstrip(" .,|\n")), end - len(own) + len(own.rstrip(" .,|\n"))
            if all(end <= a or start >= b for a, b in taken) and plausible(kind, text[start:end]):
                more.append((kind, start, end))
                if kind == 0:
                    taken.append((start, end))
        results.append((base, sorted(base + more, key=lambda s: (s[1], s[0]))))
    return results


SPANS = "array<struct<kind:string,start:int,end:int,by_pattern:boolean>>"


def with_personal_data(docs: DataFrame, network: SpanNetwork | None = None) -> DataFrame:
    """Add ``personal_data``: kind, start and end of each span in ``text``, in order.

    Places count characters from 0, the end is exclusive. ``by_pattern`` tells
    the usual forms from what the network adds. Null and empty texts have no spans; texts of any
    length are read whole; repeated rows are searched each, and an empty table stays empty. A column of
    that name is replaced.
    """
    send_package(docs.sparkSession)
    network = network or SpanNetwork().fit()

    @F.arrow_udf(SPANS)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())])
        for batch in batches:
            rows: list[list[tuple]] = [[] for _ in batch]
            some = [(i, text) for i, x in enumerate(batch) if SIGN.search(text := x.as_py() or "")]
            for (i, _), (base, spans) in zip(some, all_spans([t for _, t in some], network), strict=True):
                rows[i] = [(KINDS[k], a, b, (k, a, b) in base) for k, a, b in spans]
            yield pa.array([[dict(zip(kind.names, s, strict=True)) for s in row] for row in rows], pa.list_(kind))

    return docs.withColumn("personal_data", find.asNondeterministic()(F.col("text")))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of the usual forms, and all spans."""
    docs = with_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    base = F.filter("personal_data", lambda s: s["by_pattern"])

    def count(kind: str) -> Column:
        own = F.filter("personal_data", lambda s: s["by_pattern"] & (s["kind"] == kind))
        return F.size(own).cast("long").alias(f"n_{kind}")

    return docs.select("doc_id", *map(count, KINDS), F.sha2(_listed(base), 256).alias("base_sha256"),
                       _listed(F.col("personal_data")).alias("spans"))
