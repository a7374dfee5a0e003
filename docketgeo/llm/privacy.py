"""Personal data in texts: fixed patterns and a semi-Markov conditional random field."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketgeo.llm.common import map_batches, read_table
from docketgeo.session import ship_package

#: Kinds of spans, in the order in which spans at one place are listed.
KINDS = ("email", "ip", "card", "phone", "secret")
Span = tuple[int, int, str]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits begins, so long runs are tried once.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]")


def _luhn(digits: str) -> bool:
    twice = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in twice)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> list[Span]:
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        local = text[free:at]
        start = free + len(local.rstrip(_LOCAL))
        free = at + 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            found.append((start, m.end(), "email"))
            free = m.end()
        at = text.find("@", free)
    return found


def pattern_spans(text: str) -> list[Span]:
    """E-mail addresses, IP addresses, card numbers and telephone numbers, by start and kind.

    Matches of one kind do not overlap and are taken from the left.  A part of
    an IP address is at most 255, a card number has 14 to 19 digits and a
    valid check digit, and a telephone number has 10 to 15 digits.
    """
    if not _HINT.search(text):
        return []
    found = _emails(text)
    for m in _IP.finditer(text):
        if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        if 14 <= len(d := _digits(m[0])) <= 19 and _luhn(d):
            found.append((*m.span(), "card"))
    for m in _PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


# ---- the random field

_TOKEN = re.compile(r"[^\s=\"'<>|;,]+")
_CUES = {"password", "passwd", "pwd", "token", "secret", "key", "apikey", "api_key", "bearer", "credential"}
#: What the field looks around: digits, @ signs and cue words that a value is given to.
_OPENS = re.compile(r"[0-9@]|[=:](?:(?<=word[=:])|(?<=wd[=:])|(?<=oken[=:])|(?<=ecret[=:])|(?<=key[=:])|(?<=earer[=:])|(?<=ential[=:]))")
#: Most tokens in one span, tokens around such a place that are looked at, and tokens whose features are held at once.
MAX_TOKENS, CONTEXT, BLOCK = 5, 3, 2000
N_FEATURES = 29


def _features(text: str, start: int, end: int, tokens: int, before: str) -> np.ndarray:
    """What a whole candidate span looks like; ``before`` is the word in front of it."""
    s = text[start:end]
    n, d = len(s), len(_digits(s))
    low, up = any("a" <= c <= "z" for c in s), any("A" <= c <= "Z" for c in s)
    at, dots = s.count("@"), s.count(".")
    plain = all(c.isalnum() for c in s)
    switches = sum(a.isdigit() != b.isdigit() for a, b in zip(s, s[1:]))
    quoted = start > 0 and text[start - 1] in "=\"'"
    only = not (low or up)
    given = before in _CUES and (quoted or text[max(0, start - 2):start] == ": ")
    f = [True, d == 0, 1 <= d < 5, 5 <= d < 9, 9 <= d < 14, 14 <= d < 20, d >= 20, at == 1, at == 1 and "." in s[s.find("@"):],
         at > 1, dots == 3 and only and d + 3 == n, dots > 0 and not at, s[:1] == "+", "(" in s, "-" in s, only,
         low and up, up and not low and d > 0 and plain, plain and switches > 3, plain and n >= 16 and d > 2 and not only,
         n < 6, 6 <= n < 12, n >= 24, tokens == 1, tokens > 3, before in _CUES, quoted and d > 0, given,
         14 <= d < 20 and only and _luhn(_digits(s))]
    return np.array(f, dtype=float)


def _candidates(text: str, tokens: list[tuple[int, int]], first: int = 0, stop: int | None = None) -> np.ndarray:
    """Features of the span of each length that ends at each token from ``first`` to ``stop``."""
    stop = len(tokens) if stop is None else min(stop, len(tokens))
    out = np.zeros((stop - first, MAX_TOKENS, N_FEATURES))
    base = max(0, first - MAX_TOKENS)
    words = [text[a:b].lower() for a, b in tokens[base:stop]]
    for j in range(first, stop):
        for k in range(min(MAX_TOKENS, j + 1)):
            i = j - k
            out[j - first, k] = _features(text, tokens[i][0], tokens[j][1], k + 1, words[i - 1 - base] if i else "")
    return out


def _scores(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Score of each candidate for each type; type 0 is plain text, one token at a time."""
    s = x @ weights.T
    s[:, 1:, 0] = -np.inf
    return s


def _best(blocks: Iterable[np.ndarray], follow: np.ndarray) -> list[tuple[int, int, int]]:
    """The best segmentation as (first token, last token, type), by bounded dynamic programming.

    ``blocks`` are the scores of any number of tokens at a time.  A step only
    looks back over the longest span, so what is held of each earlier token is
    where its best spans begin: a few bytes.
    """
    kinds = np.arange(len(follow))
    value = np.where(kinds == 0, 0.0, -np.inf)
    enter, source = np.full((MAX_TOKENS, len(kinds)), -np.inf), np.zeros((MAX_TOKENS, len(kinds)), np.int8)
    back = []
    for scores in blocks:
        steps = np.zeros((len(scores), 2, len(kinds)), np.int8)
        for score, step in zip(scores, steps):
            ways = value[:, None] + follow
            enter[1:], source[1:] = enter[:-1].copy(), source[:-1].copy()
            enter[0], source[0] = ways.max(axis=0), ways.argmax(axis=0)
            total = enter + score
            k = total.argmax(axis=0)
            value = total[k, kinds]
            step[:] = k, source[k, kinds]
            top = value.max()  # only differences matter, and small numbers keep them exact
            value, enter = value - top, enter - top
        back.append(steps)
    back = np.concatenate(back)
    out, j, kind = [], len(back), int(value.argmax())
    while j:
        k, before = back[j - 1, :, kind].tolist()
        out.append((j - 1 - k, j - 1, kind))
        j, kind = j - 1 - k, before
    return out[::-1]


def _log_sum(a: np.ndarray, axis: int) -> np.ndarray:
    top = np.maximum(a.max(axis=axis), -1e300)
    with np.errstate(divide="ignore"):
        return top + np.log(np.exp(a - np.expand_dims(top, axis)).sum(axis=axis))


def _expected(scores: np.ndarray, follow: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each candidate with each type, and expected changes of type."""
    n, _, kinds = scores.shape
    ahead = np.full((n + 1, kinds), -np.inf)
    ahead[0, 0] = 0
    enter = np.full((n, kinds), -np.inf)
    for j in range(n):
        enter[j] = _log_sum(ahead[j][:, None] + follow, 0)
        longest = min(MAX_TOKENS, j + 1)
        ahead[j + 1] = _log_sum(enter[j - longest + 1:j + 1][::-1] + scores[j, :longest], 0)
    behind = np.full((n + 1, kinds), -np.inf)
    behind[n] = 0
    leave = np.full((n, kinds), -np.inf)
    for i in range(n - 1, -1, -1):
        ends = range(i, min(n, i + MAX_TOKENS))
        leave[i] = _log_sum(np.array([scores[j, j - i] + behind[j + 1] for j in ends]), 0)
        behind[i] = _log_sum(follow + leave[i][None, :], 1)
    total = _log_sum(ahead[n], 0)
    spans = np.zeros_like(scores)
    for j in range(n):
        for k in range(min(MAX_TOKENS, j + 1)):
            spans[j, k] = np.exp(enter[j - k] + scores[j, k] + behind[j + 1] - total)
    steps = sum(np.exp(ahead[i][:, None] + follow + leave[i][None, :] - total) for i in range(n))
    return spans, steps


def _example(rng: random.Random) -> tuple[str, list[Span]]:
    """A made-up sentence with marked personal data and look-alikes that are none."""
    def digits(n: int) -> str:
        return "".join(rng.choice("0123456789") for _ in range(n))

    def word(lo: int = 2, hi: int = 9) -> str:
        return "".join(rng.choice("abcdefghilmnoprstuvwé") for _ in range(rng.randint(lo, hi)))

    def card() -> str:
        body = rng.choice("3456") + digits(14)
        number = body + next(c for c in "0123456789" if _luhn(body + c))
        sep = rng.choice(["", "", " ", "-"])
        return sep.join(number[i:i + 4] for i in range(0, 16, 4))

    def phone() -> str:
        a, b, c = digits(3), digits(3), digits(4)
        return rng.choice([f"+1 ({a}) {b}-{c}", f"({a}) {b}-{c}", f"+{digits(2)} {a} {b} {c}", f"+1{a}{b}{c}", f"{a}-{b}-{c}"])

    def secret() -> tuple[str, str]:
        value = rng.choice([
            "".join(rng.choice("0123456789abcdef") for _ in range(rng.choice([18, 32, 40]))),
            "AK" + "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567") for _ in range(18)),
            "".join(rng.choice("ABCDEFGHabcdefgh0123456789") for _ in range(rng.randint(16, 36)))])
        lead = rng.choice(["password=", 'token = "', "secret: ", "api_key=", "", ""])
        if lead and rng.random() < 0.3:  # letters alone
            value = "".join(word(4, 9).capitalize() for _ in range(rng.randint(2, 3)))
        return lead, value

    text, spans = "", []
    for _ in range(rng.randint(1, 3)):
        text += "".join(word() + rng.choice([" ", " ", ", ", ". "]) for _ in range(rng.randint(1, 4)))
        kind = rng.choice([*KINDS, "secret", "none", "none", "none"])
        lead, close = "", ""
        if kind == "email":
            value = f"{word()}.{digits(2)}@{rng.choice(['mail', 'post', 'web'])}{digits(1)}.{rng.choice(['example.com', 'example.org'])}"
        elif kind == "ip":
            value = ".".join(str(rng.randint(0, 255)) for _ in range(4))
        elif kind == "card":
            value = card()
        elif kind == "phone":
            value = phone()
        elif kind == "secret":
            lead, value = secret()
            close = '"' if lead.endswith('"') else ""
        else:
            value = rng.choice([
                f"version {digits(1)}.{digits(1)}", str(rng.randint(1900, 2030)), digits(rng.randint(1, 6)), f"{digits(2)}%",
                f"20{digits(2)}-0{rng.randint(1, 9)}-1{digits(1)}", f"{digits(1)}.{digits(1)}.{digits(1)}", f"${digits(2)}.{digits(2)}",
                f"{digits(2)}:{digits(2)}", f"{word()}{digits(1)}", f"{digits(3)} {digits(3)}", f"@{word()}",
                f"{digits(2)} {digits(2)} {digits(3)} {digits(2)}", f"secret {word(8, 12)}", f"key {word()}", f"{word()}: {word(8, 12)}", f"{word(9, 9)}{word(9, 9)}", f"{digits(4)} to {digits(4)}"])
        text += lead
        if kind != "none":
            spans.append((len(text), len(text) + len(value), kind))
        text += value + close + rng.choice([" ", " ", ". ", ", "])
    return text + word(), spans


def _tokens(text: str, start: int = 0, end: int | None = None) -> list[tuple[int, int]]:
    """Tokens without white space, quotes or equals signs, and without closing marks."""
    found = ((m.start(), m.start() + len(m[0].rstrip(".:!?"))) for m in _TOKEN.finditer(text, start, len(text) if end is None else end))
    return [t for t in found if t[0] < t[1]]


@lru_cache(maxsize=2)
def train(examples: int = 500, rounds: int = 6, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Fit span weights and type changes to made-up sentences by conditional likelihood.

    Each step moves weights by the features of the marked segmentation less
    those expected under the field.  The same arguments give the same weights.
    """
    rng = random.Random(seed)
    kinds = len(KINDS) + 1
    weights, follow = np.zeros((kinds, N_FEATURES)), np.zeros((kinds, kinds))
    size_w, size_f = np.full_like(weights, 1e-2), np.full_like(follow, 1e-2)
    data = []
    for _ in range(examples):
        text, spans = _example(rng)
        tokens = _tokens(text)
        starts, ends = {a: i for i, (a, _) in enumerate(tokens)}, {b: i for i, (_, b) in enumerate(tokens)}
        gold, steps = np.zeros((len(tokens), MAX_TOKENS, kinds)), np.zeros((kinds, kinds))
        segments = {starts[a]: (ends[b], KINDS.index(k) + 1) for a, b, k in spans}
        i, before = 0, 0
        while i < len(tokens):
            j, kind = segments.get(i, (i, 0))
            gold[j, j - i, kind] = 1
            steps[before, kind] += 1
            i, before = j + 1, kind
        data.append((_candidates(text, tokens), gold, steps))
    for _ in range(rounds):
        for x, gold, steps in data:
            spans, moves = _expected(_scores(x, weights), follow)
            by_weight = np.einsum("jkt,jkf->tf", gold - spans, x) - 1e-3 * weights
            by_step = steps - moves - 1e-3 * follow
            size_w += by_weight ** 2
            size_f += by_step ** 2
            weights = weights + 0.3 * by_weight / np.sqrt(size_w)
            follow = follow + 0.3 * by_step / np.sqrt(size_f)
    return weights, follow


def field_spans(text: str, weights: np.ndarray, follow: np.ndarray) -> list[Span]:
    """Spans that the random field marks around digits, @ signs and values of cue words in a whole text.

    Stretches without such places are passed over.  A stretch may be of any
    length; its tokens are scored a block at a time.
    """
    found: list[Span] = []
    hint, free = _OPENS.search(text), 0
    while hint:
        # from CONTEXT tokens in front of the hint, until as many tokens in a row have none
        start = hint.start()
        for _ in range(CONTEXT + 1):
            start = max(text.rfind(" ", free, start), text.rfind("\n", free, start), free)
        tokens: list[tuple[int, int]] = []
        idle, free = 0, hint.end()
        for m in _TOKEN.finditer(text, start):
            stop = m.start() + len(m[0].rstrip(".:!?"))
            if m.start() < stop:
                tokens.append((m.start(), stop))
            if _OPENS.search(text, m.start(), m.end() + 1):
                idle, free = 0, m.end()
            elif m.start() > hint.start():
                idle += 1
            if idle >= CONTEXT:
                break
        if tokens:
            scores = (_scores(_candidates(text, tokens, at, at + BLOCK), weights) for at in range(0, len(tokens), BLOCK))
            for i, j, kind in _best(scores, follow):
                if kind:
                    found.append((tokens[i][0], tokens[j][1], KINDS[kind - 1]))
        hint = _OPENS.search(text, free)
    return found


def personal_data(text: str, weights: np.ndarray, follow: np.ndarray) -> list[tuple[int, int, str, bool]]:
    """All spans by start and kind; the last item says whether a fixed pattern found it.

    Pattern matches always stay.  The field adds spans that touch none of them.
    """
    base = pattern_spans(text)
    out = [(*s, True) for s in base]
    taken = 0
    ends = sorted((a, b) for a, b, _ in base)
    for a, b, kind in sorted(set(field_spans(text, weights, follow))):
        if a >= taken and not any(x < b and a < y for x, y in ends):
            out.append((a, b, kind, False))
            taken = b
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[2])))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (``kind``, ``start``, ``end``, ``by_pattern``) of every text.

    Places are code points and ends are exclusive.  Null and empty texts have
    no spans, repeated rows are searched each, and an empty table gives none.
    """
    weights, follow = train()

    def run(batch: pa.RecordBatch) -> dict[str, object]:
        names = ("start", "end", "kind", "by_pattern")
        return {"doc_id": batch.column("doc_id"), "spans": [
            [dict(zip(names, s)) for s in personal_data(t, weights, follow)] if t else []
            for t in batch.column("text").to_pylist()]}

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run,
                       "doc_id long, spans array<struct<kind: string, start: int, end: int, by_pattern: boolean>>")


def redact(text: str, spans: list[tuple[int, int, str, bool]]) -> str:
    """``text`` with each span replaced by its kind in angle brackets; spans that overlap become one."""
    out, done = [], 0
    for a, b, kind, _ in spans:
        if a >= done:
            out += [text[done:a], f"<{kind.upper()}>"]
        done = max(done, b)
    return "".join(out) + text[done:]


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced and ``n_chars``, if there, counted anew.

    All rows and other columns stay; a null text stays null.
    """
    ship_package(docs.sparkSession)
    weights, follow = train()

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: t and redact(t, personal_data(t, weights, follow)), na_action="ignore")

    out = docs.withColumn("text", clean("text"))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    place = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["by_pattern"])
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(count(k) for k in KINDS[:4]),
                        F.sha2(F.array_join(F.transform(base, place), ","), 256).alias("base_sha256"),
                        F.array_join(F.transform("spans", place), ",").alias("spans"))
