"""Secrets in texts: known formats, and strings that pass a battery of randomness tests.

Known formats are found by pattern. Any other long token gets an alphabet from its characters
(hexadecimal, base 32, letters and digits, or base 64) and must pass three tests for random use
of that alphabet: chi-squared uniformity, runs about the middle, and serial correlation. How often
its characters coincide then gives the probability that ordinary text of that length looks as even;
a limit on the rate of false discoveries over all tokens of the corpus decides how small it must
be. Short tokens rarely get there, whatever they look like.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = (
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
TOKEN = r"[A-Za-z0-9+/_-]{20,}+={0,2}"
KINDS = ("assign", "access", "hex", "random")

FALSE_DISCOVERIES = 0.01
"""Share of ordinary tokens allowed among those reported as random."""
LIMIT = 3.0
"""Standard deviations by which a random string may miss what a test expects."""

_ALPHABETS = {
    "^[0-9]+$": "0123456789",
    "^[0-9a-f]+$": "0123456789abcdef",
    "^[0-9A-F]+$": "0123456789ABCDEF",
    "^[A-Z2-7]+=*$": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "^[A-Za-z0-9]+$": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
}
_BASE_64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def _matches(pattern: str, group: int = 0) -> str:
    """SQL for all matches in `text` as structs of start, end and the group's text.

    What lies between matches gives their places; lengths count code points.
    """
    found = f"regexp_extract_all(text, r'{pattern}', 0)"
    value = f"regexp_extract_all(text, r'{pattern}', {group})"
    return f"""
    if(text rlike r'{pattern}', aggregate(
        arrays_zip(split(text, r'{pattern}', -1), {found}, {value}),
        cast(struct(0 as at, array() as spans) as struct<at: int, spans: array<struct<start: int, stop: int, value: string>>>),
        (a, x) -> if(x.`1` is null, a, struct(
            a.at + length(x.`0`) + length(x.`1`) as at,
            array_append(a.spans, struct(
                a.at + length(x.`0`) as start, a.at + length(x.`0`) + length(x.`1`) as stop, x.`2` as value)) as spans)),
        a -> a.spans), array())"""


def _sql(pattern: str) -> str:
    """The pattern inside a raw SQL string in single quotes."""
    return pattern.replace("'", r"\x27")


def known_formats() -> Column:
    """Spans (start, kind, stop) in `text` of assignments, access keys and long hexadecimal strings."""
    spans = []
    for kind, pattern, group, keep in (
        (0, ASSIGN, 2, "length(m.value) >= 6"), (1, ACCESS, 0, "true"), (2, HEX, 0, "true")
    ):
        found = f"filter({_matches(_sql(pattern), group)}, m -> {keep})"
        spans.append(f"transform({found}, m -> struct(m.start as start, {kind} as kind, m.stop as stop))")
    return F.expr(f"concat({', '.join(spans)})")


def tested_tokens() -> Column:
    """Tokens of `text` that look random: structs of start, stop and p, the chance in ordinary text."""
    alphabet = "case " + " ".join(f"when m.value rlike '{p}' then '{a}'" for p, a in _ALPHABETS.items()) + f" else '{_BASE_64}' end"
    codes = (  # + and - as well as / and _ are the same digit in the two base 64 alphabets
        "transform(split(translate(rtrim('=', m.value), '-_', '+/'), ''), c -> instr(alphabet, c) - 1)"
    )
    mean, n = "(k - 1) / 2D", "size(v)"
    # v: codes, k: size of the alphabet, s: sum of squared counts
    squares = "aggregate(array_distinct(v), 0D, (a, c) -> a + pow(size(filter(v, x -> x = c)), 2))"
    high = f"aggregate(v, 0, (a, x) -> a + int(x > {mean}))"
    turns = f"aggregate(sequence(1, {n} - 1), 1, (a, i) -> a + int((v[i] > {mean}) <> (v[i - 1] > {mean})))"
    serial = f"aggregate(sequence(1, {n} - 1), 0D, (a, i) -> a + (v[i] - {mean}) * (v[i - 1] - {mean}))"
    tokens = _matches(_sql(TOKEN))
    named = f"transform({tokens}, m -> struct(m.start as start, m.stop as stop, m.value as value, {alphabet} as alphabet))"
    coded = f"transform({named}, m -> struct(m.start as start, m.stop as stop, length(m.alphabet) as k, {codes.replace('alphabet', 'm.alphabet')} as v))"

    def of(sql: str) -> str:
        """The formula for a struct t that has v and k."""
        return re.sub(r"\bk\b", "t.k", re.sub(r"\bv\b", "t.v", sql))

    measured = (
        f"transform({coded}, t -> struct(t.start as start, t.stop as stop, double(t.k) as k, double({of(n)}) as n, "
        f"{of(squares)} as s, double({of(high)}) as high, double({of(turns)}) as turns, {of(serial)} as serial))"
    )
    uniform = "(t.k * t.s / t.n - t.n - (t.k - 1)) / sqrt(2 * (t.k - 1) * (t.n - 1) / t.n)"
    expected = "(1 + 2 * t.high * (t.n - t.high) / t.n)"
    runs = f"(t.turns - {expected}) / sqrt(greatest(({expected} - 1) * ({expected} - 2) / (t.n - 1), 0.25))"
    correlation = "t.serial / sqrt(t.n - 1) / ((t.k * t.k - 1) / 12)"
    random = " and ".join(f"abs({x}) <= {LIMIT}" for x in (uniform, runs, correlation))
    # characters of ordinary text coincide at least this often: letters 0.065, digits 0.1
    usual = "if(t.k <= 16, 0.1D, 0.065D)"
    pairs = "(t.n * (t.n - 1) / 2)"
    z = f"((t.s - t.n) / 2 + 0.5 - {pairs} * {usual}) / sqrt({pairs} * {usual} * (1 - {usual}))"
    chance = f"1 / (1 + exp(-(1.5976 * {z} + 0.070565 * pow({z}, 3))))"  # the normal distribution function
    return F.expr(f"transform(filter({measured}, t -> {random}), t -> struct(t.start as start, t.stop as stop, {chance} as p))")


def discovery_limit(documents: DataFrame, rate: float = FALSE_DISCOVERIES) -> float:
    """The largest p at which at most `rate` of the reported tokens are expected to be ordinary.

    Counts all tokens of all texts by size of p, in halves of powers of two; at most 121 rows leave
    the cluster.
    """
    text = documents.select(F.col("text").cast("string"))
    tokens = F.expr(f"size(regexp_extract_all(text, r'{_sql(TOKEN)}', 0))")
    likely = text.where(F.col("text").rlike(TOKEN)).select(tokens.alias("n"), tested_tokens().alias("t"))
    size = F.least(F.lit(120), F.floor(-2 * F.log2(F.greatest(F.col("x.p"), F.lit(1e-300))))).cast("int")
    sizes = likely.select(F.explode_outer("t").alias("x"), "n").groupBy(size.alias("bin")).count().collect()
    tested = likely.agg(F.sum("n")).first()[0] or 0
    found, limit = 0, 0.0
    for row in sorted((r for r in sizes if r.bin is not None), key=lambda r: -r.bin):
        found += row["count"]
        most = math.pow(2.0, -row.bin / 2)
        if tested * most <= rate * found:
            limit = most
    return limit


def secret_spans(limit: float) -> Column:
    """All spans of `text` as an array of (start, kind, stop), in order; kinds count from assign."""
    known = known_formats()
    random = F.filter(tested_tokens(), lambda t: t["p"] <= limit)
    # a token inside a known format is not reported again
    both = F.struct(known.alias("known"), random.alias("random"))
    return F.transform(F.array(both), lambda b: F.array_sort(F.concat(b["known"], F.transform(
        F.filter(b["random"], lambda t: ~F.exists(b["known"], lambda s: (s["start"] < t["stop"]) & (t["start"] < s["stop"]))),
        lambda t: F.struct(t["start"].alias("start"), F.lit(3).alias("kind"), t["stop"].alias("stop")),
    ))))[0]


def find_secrets(documents: DataFrame) -> DataFrame:
    """Adds `secret_spans` to every row: structs (start, kind, stop) in code points, stop exclusive.

    Kinds are places in KINDS. Null and empty texts have none. All other columns and all rows are
    kept as they are; an earlier column of that name is replaced.
    """
    limit = discovery_limit(documents)
    rows = documents.drop("secret_spans")
    return rows.withColumn("secret_spans", F.when(F.length("text") > 0, secret_spans(limit)).otherwise(F.expr(_NONE)))


_NONE = "cast(array() as array<struct<start: int, kind: int, stop: int>>)"


def describe(spans: Column, kinds: int = len(KINDS)) -> Column:
    """Spans of the first `kinds` kinds as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    chosen = F.filter(spans, lambda s: s["kind"] < kinds)
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["stop"])), ",")


def redact(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Replace every secret in `text` by a mark; overlapping ones become one. Nothing else changes."""
    found = find_secrets(documents)
    text = F.expr(f"""
        aggregate(secret_spans, struct('' as done, 0 as at), (a, s) -> case
            when s.start >= a.at then struct(concat(a.done, substring(text, a.at + 1, s.start - a.at), '{mark}') as done, s.stop as at)
            else struct(a.done as done, greatest(a.at, s.stop) as at) end,
        a -> concat(a.done, substring(text, a.at + 1)))""")
    return found.withColumn("text", F.when(F.size("secret_spans") > 0, text).otherwise(F.col("text"))).drop("secret_spans")
