"""Made-up sentences with labelled personal data, to learn from.

All names, numbers and addresses are random. Besides the usual forms there are
spellings that fixed patterns miss, and numbers that are no personal data.
"""

from __future__ import annotations

import random

KINDS = ("email", "ip", "card", "phone")


def _digits(r: random.Random, n: int) -> str:
    return "".join(r.choice("0123456789") for _ in range(n))


def _word(r: random.Random) -> str:
    return "".join(r.choice("etaoinshrdlucmfwyp") for _ in range(r.randint(2, 8)))


def luhn(digits: str) -> bool:
    """Whether the check digit at the end of a card number is right."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _card(r: random.Random) -> str:
    start = r.choice("3456") + _digits(r, 14)
    digits = next(start + d for d in "0123456789" if luhn(start + d))
    groups = [digits[i:i + 4] for i in range(0, 16, 4)]
    return r.choice(("", "", " ", "-", ".", "/")).join(groups)


def _personal(r: random.Random, kind: str) -> str:
    if kind == "email":
        at, dot = r.choice((("@", "."), ("@", "."), (" @ ", "."), (" [at] ", "."), (" (at) ", " (dot) "), ("[at]", "[dot]")))
        return f"{_word(r)}{r.choice(('', '.' + _word(r), _digits(r, 2)))}{at}{_word(r)}{dot}{r.choice(('com', 'org', 'net', 'de', 'fr'))}"
    if kind == "ip":
        return r.choice((".", ".", ".", " . ", "[.]")).join(str(r.randint(0, 255)) for _ in range(4))
    if kind == "card":
        return _card(r)
    area, middle, last = _digits(r, 3), _digits(r, 3), _digits(r, 4)
    return r.choice((f"+{r.randint(1, 99)} ({area}) {middle}-{last}", f"+{r.randint(1, 99)} {area} {middle} {last}",
                     f"({area}) {middle}-{last}", f"{area}-{middle}-{last}", f"{area}.{middle}.{last}",
                     f"00{r.randint(1, 99)} {area} {middle}{last}"))


def _other(r: random.Random) -> str:
    """Numbers that are nothing personal."""
    return r.choice((
        str(r.randint(0, 3000)), f"{r.randint(1, 99)}.{r.randint(0, 99)}", f"{r.randint(1, 28):02}.{r.randint(1, 12):02}.{r.randint(1990, 2030)}",
        f"{r.randint(1990, 2030)}-{r.randint(1, 12):02}-{r.randint(1, 28):02}", f"{r.randint(0, 23)}:{r.randint(0, 59):02}",
        f"v{r.randint(1, 9)}.{r.randint(0, 20)}.{r.randint(0, 20)}", f"${_digits(r, r.randint(1, 6))}", f"#{_digits(r, r.randint(2, 9))}",
        "".join(r.choice("0123456789abcdef") for _ in range(r.randint(8, 40))), _digits(r, r.randint(5, 24)), f"@{_word(r)}"))


def sample_lines(count: int, length: int, seed: int = 3) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """Lines of ``length`` characters with their spans: number of the kind, start and end."""
    r = random.Random(seed)
    lines = []
    for _ in range(count):
        text, spans = "", []
        while len(text) < length + 20:
            chance = r.random()
            if chance < 0.12:
                kind = r.randrange(len(KINDS))
                part = _personal(r, KINDS[kind])
                spans.append((kind, len(text), len(text) + len(part)))
            else:
                part = _other(r) if chance < 0.22 else r.choice((str.lower, str.lower, str.capitalize))(_word(r))
            text += part + r.choice((" ", " ", " ", " ", ". ", ", ", "\n", " | "))
        begin = r.randint(0, 20)
        lines.append((text[begin:begin + length], [
            (k, max(a - begin, 0), min(b - begin, length)) for k, a, b in spans if b > begin and a < begin + length]))
    return lines
