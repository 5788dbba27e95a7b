"""Brute-force Python models of the library's rules, used as test oracles.

They are deliberately simple and slow: a small tolerant JSON reader, the
field typing rule, ISO/epoch time parsing and a batch-by-batch replay of a
stream's watermark, lateness and panes.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal, InvalidOperation

EPOCH = dt.datetime(1970, 1, 1)


class Bad(Exception):
    pass


class Reader:
    """Tolerant JSON: unquoted keys and single-quoted strings are allowed."""

    def __init__(self, s):
        self.s, self.i = s, 0

    def ws(self):
        while self.i < len(self.s) and self.s[self.i] in " \t\n\r":
            self.i += 1

    def peek(self):
        self.ws()
        if self.i >= len(self.s):
            raise Bad("eof")
        return self.s[self.i]

    def value(self):
        c = self.peek()
        if c == "{":
            return self.obj()
        if c == "[":
            return self.arr()
        if c in "\"'":
            return ("str", self.string())
        m = re.compile(r"-?\d+(\.\d+)?([eE][+-]?\d+)?").match(self.s, self.i)
        if m:
            self.i = m.end()
            return ("num", m.group(0))
        for word, v in (("true", ("bool", "true")), ("false", ("bool", "false")), ("null", None)):
            if self.s.startswith(word, self.i):
                self.i += len(word)
                return v
        raise Bad("value")

    def string(self):
        q = self.s[self.i]
        self.i += 1
        out = []
        while True:
            if self.i >= len(self.s):
                raise Bad("eof in string")
            c = self.s[self.i]
            if c == q:
                self.i += 1
                return "".join(out)
            if c == "\\":
                nxt = self.s[self.i + 1]
                if nxt == "u":
                    out.append(chr(int(self.s[self.i + 2 : self.i + 6], 16)))
                    self.i += 6
                    continue
                out.append({"n": "\n", "t": "\t", "r": "\r", "b": "\b", "f": "\f"}.get(nxt, nxt))
                self.i += 2
                continue
            out.append(c)
            self.i += 1

    def key(self):
        c = self.peek()
        if c in "\"'":
            return self.string()
        m = re.compile(r"[A-Za-z_$][A-Za-z0-9_$]*").match(self.s, self.i)
        if not m:
            raise Bad("key")
        self.i = m.end()
        return m.group(0)

    def obj(self):
        self.i += 1
        out = {}
        if self.peek() == "}":
            self.i += 1
            return ("obj", out)
        while True:
            k = self.key()
            if self.peek() != ":":
                raise Bad(":")
            self.i += 1
            out[k] = self.value()
            c = self.peek()
            self.i += 1
            if c == "}":
                return ("obj", out)
            if c != ",":
                raise Bad(",")

    def arr(self):
        self.i += 1
        out = []
        if self.peek() == "]":
            self.i += 1
            return ("arr", out)
        while True:
            out.append(self.value())
            c = self.peek()
            self.i += 1
            if c == "]":
                return ("arr", out)
            if c != ",":
                raise Bad(",")


def _as_long(v):
    if v is None:
        return None
    kind, text = v
    if kind not in ("num", "str"):
        raise Bad("long")
    t = text.strip()
    if re.fullmatch(r"[+-]?\d+", t):
        n = int(t)
    else:
        # As written: a double would round whole numbers beyond 2**53.
        try:
            d = Decimal(t)
        except InvalidOperation:
            raise Bad("long") from None
        if not d.is_finite() or d != d.to_integral_value():
            raise Bad("long")
        n = int(d)
    if not -(2**63) <= n < 2**63:
        raise Bad("range")
    return n


def _as_double(v):
    if v is None:
        return None
    kind, text = v
    if kind not in ("num", "str"):
        raise Bad("double")
    try:
        return float(text)
    except ValueError:
        raise Bad("double") from None


def _as_string(v):
    if v is None:
        return None
    kind, text = v
    if kind in ("str", "num", "bool"):
        return text
    raise Bad("nested value (not in the test data)")


def decode(text, fields):
    """Typed dict for an accepted payload, or None when malformed."""
    if text is None or text.strip(" \t\n\r\x0b\f") == "":
        return None
    try:
        r = Reader(text)
        top = r.value()
        if top is None or top[0] != "obj":
            return None
        obj = top[1]
        out = {}
        for name, kind in fields:
            v = obj.get(name)
            out[name] = _as_long(v) if kind == "bigint" else _as_double(v) if kind == "double" else _as_string(v)
        return out
    except (Bad, IndexError):
        return None


ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)")


def parse_iso(text):
    """ISO-8601 instant with zone to a naive UTC datetime cut to milliseconds, else None."""
    if text is None:
        return None
    m = ISO.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    frac = m.group(7) or ""
    micros = int((frac[1:] + "000000")[:6]) if frac else 0
    try:
        t = dt.datetime(y, mo, d, h, mi, s, micros)
    except ValueError:
        return None
    z = m.group(8)
    if z != "Z":
        sign = 1 if z[0] == "+" else -1
        digits = z[1:].replace(":", "")
        hh, mm = int(digits[:2]), int(digits[2:4] or 0)
        t -= sign * dt.timedelta(hours=hh, minutes=mm)
    return t.replace(microsecond=t.microsecond // 1000 * 1000)


def parse_attr(text):
    if text is not None and re.fullmatch(r"-?\d{1,18}", text):
        return EPOCH + dt.timedelta(milliseconds=int(text))
    return parse_iso(text)


def floor_to(t, seconds):
    micros = (t - EPOCH) // dt.timedelta(microseconds=1)
    size = int(seconds * 1_000_000)
    return EPOCH + dt.timedelta(microseconds=micros - micros % size)


def replay(rows, window_seconds, lateness_seconds, batch_seconds=3600):
    """Replay a stream batch by batch.

    ``rows``: dicts with ``arrival``, ``event`` (or None), ``moves`` (moves the
    watermark) and ``counts`` (takes part in windows).  Adds ``watermark``,
    ``window_start``, ``window_end`` and ``status`` to counted rows and
    returns them with the pane list ``{window_end: [(timing, value, delta)]}``.
    """
    batches = {}
    for r in rows:
        batches.setdefault(floor_to(r["arrival"], batch_seconds), []).append(r)
    wm = None
    out = []
    state = {}
    panes = {}
    for b in sorted(batches):
        rows_b = batches[b]
        late_adds = {}
        for r in rows_b:
            if not r["counts"]:
                continue
            start = floor_to(r["event"], window_seconds)
            end = start + dt.timedelta(seconds=window_seconds)
            if wm is None or wm < end:
                st = "on_time"
            elif wm < end + dt.timedelta(seconds=lateness_seconds):
                st = "late"
            else:
                st = "dropped"
            out.append({**r, "watermark": wm, "window_start": start, "window_end": end, "status": st})
            if st == "on_time":
                state.setdefault(end, [0, 0])[0] += 1
            elif st == "late":
                late_adds[end] = late_adds.get(end, 0) + 1
        for end, n in sorted(late_adds.items()):
            s = state.setdefault(end, [0, 0])
            p = panes.setdefault(end, [])
            if not p and s[0] > 0:
                p.append(("ON_TIME", s[0], s[0]))
            s[1] += n
            p.append(("LATE", s[0] + s[1], n))
        mx = [r["event"] for r in rows_b if r["moves"] and r["event"] is not None]
        if mx:
            wm = max([wm] + mx) if wm is not None else max(mx)
    for end, s in state.items():
        if s[0] > 0 and end not in panes:
            panes[end] = [("ON_TIME", s[0], s[0])]
    return out, panes
