"""Secrets in text: known forms, and strings too random to be words.

Known forms are found by patterns. Any other long run of letters, digits and ``+/_-`` is
tested against its likely encoding (base 16, 32 or 64, from the characters it uses):

* a chi-squared test of whether all characters of the alphabet are equally frequent;
* a runs test of whether characters from the alphabet's halves alternate as by chance;
* a serial-correlation test of neighbouring characters.

A string that fails any of them is no random key. For the others, the likelihood of their
characters under the uniform alphabet is divided by that under a model of ordinary
identifiers: some letters are frequent, and capitals, small letters, digits and signs come
in runs. This ratio bounds the chance of an ordinary string to look this random. Among strings
of similar length these chances are held to a false-discovery rate (Benjamini-Hochberg).

Everything is Spark SQL; positions are code points.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text import stored
from tillroll.sources.tables import read_table

KINDS = ("assign", "access", "hex", "random")
ASSIGN = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS, HEX = r"AKIA[A-Z0-9]{14,}", r"[0-9a-f]{16,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
ASSIGN_VALUE = 12
# Two-sided limit of each randomness test (about 1 in 1000 random strings fails it).
LIMIT = 3.3
FALSE_DISCOVERIES = 0.01
# Highest density of the log-likelihood ratio of random strings, times the root of their length
# (simulated with 4,000 strings each of 20, 32 and 40 characters: 0.25 to 0.38).
PEAK = 0.4
# Lengths are compared within bands that end before these.
BANDS = (24, 32, 48, 64, 128)

_UPPER, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
_BASE16, _BASE32 = _DIGITS + "abcdef", _UPPER + "234567"
_BASE64 = _UPPER + _UPPER.lower() + _DIGITS + "+/"

# Ordinary identifiers: per cent of each letter from a to z in running text, a fifth of which
# is spread evenly for other languages, and how capitals, small letters, digits and signs
# (rows) are followed by each other (columns).
_LETTERS = (8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.15, 0.8, 4.0, 2.4,
            6.7, 7.5, 1.9, 0.1, 6.0, 6.3, 9.1, 2.8, 1.0, 2.4, 0.15, 2.0, 0.07)
_FOLLOWS = ((0.45, 0.45, 0.04, 0.06), (0.05, 0.82, 0.04, 0.09),
            (0.08, 0.08, 0.68, 0.16), (0.20, 0.50, 0.25, 0.05))
_CLASSES = (0,) * 26 + (1,) * 26 + (2,) * 10 + (3,) * 2
_SHARES = tuple(0.8 * x / sum(_LETTERS) + 0.2 / 26 for x in _LETTERS) * 2 + (0.1,) * 10 + (0.5,) * 2


def match_spans(text: Column, pattern: str, kind: str) -> Column:
    """Leftmost non-overlapping matches as an array of (start, kind, end, found).

    The pieces between the matches give their positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    empty = F.array().cast("array<struct<start:int,kind:int,end:int,found:string>>")

    def step(done: Column, pair: Column) -> Column:
        start = done["end"] + pair["gap"]
        end = start + F.length(pair["found"])
        return F.struct(end.alias("end"), F.concat(done["spans"], F.array(F.struct(
            start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"),
            pair["found"].alias("found")))).alias("spans"))

    pairs = F.zip_with(found, F.slice(gaps, 1, F.size(found)),
                       lambda f, g: F.struct(f.alias("found"), g.alias("gap")))
    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("end"), empty.alias("spans")), step)["spans"]
    return F.when(text.rlike(pattern), spans).otherwise(empty)


def _with_alphabet(found: Column) -> Column:
    """Add the likely alphabet to each candidate span."""
    return F.expr(f"""
        transform({found}, s -> struct(s.start, s.kind, s.end, s.found,
            CASE WHEN s.found RLIKE '^[0-9a-fA-F]+$' THEN '{_BASE16}'
                 WHEN s.found RLIKE '^[A-Z2-7]+$' THEN '{_BASE32}' ELSE '{_BASE64}' END AS alphabet))
    """)


def _codes(span: Column) -> Column:
    """Place of each character in the alphabet; base 16 ignores case, URL signs count as + and /."""
    text = F.when(F.length(span["alphabet"]) == 16, F.lower(span["found"])) \
        .otherwise(F.translate(span["found"], "-_", "+/"))
    return F.transform(F.split(text, ""), lambda c: F.instr(span["alphabet"], c).cast("double"))


def _ordinary(found: Column) -> Column:
    """Log-likelihood of a string under the model of ordinary identifiers."""
    table = lambda values: F.array(*map(F.lit, values))
    shares, classes = table(map(math.log, _SHARES)), table(_CLASSES)
    follows = table(math.log(x) for row in _FOLLOWS for x in row)
    places = F.transform(F.split(F.translate(found, "-_", "+/"), ""),
                         lambda c: F.instr(F.lit(_BASE64), c) - 1)
    kinds = F.transform(places, lambda p: F.get(classes, p))
    steps = F.zip_with(F.slice(kinds, 1, F.length(found) - 1), F.slice(kinds, 2, F.length(found) - 1),
                       lambda a, b: F.get(follows, 4 * a + b))
    return _sum(F.transform(places, lambda p: F.get(shares, p))) + _sum(steps) + math.log(1 / 4)


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def _tests(span: Column) -> Column:
    """Standard scores of the three tests, and the evidence against an ordinary string."""
    return F.transform(F.array(F.struct(
        _codes(span).alias("x"), F.length(span["alphabet"]).cast("double").alias("k"),
        _ordinary(span["found"]).alias("ordinary"))), lambda s: _scores(s))[0]


def _scores(s: Column) -> Column:
    x, k = s["x"], s["k"]
    n = F.size(x).cast("double")
    squares = _sum(F.transform(F.array_distinct(x), lambda c: F.pow(
        F.size(F.filter(x, lambda y: y == c)).cast("double"), 2)))
    chi = k / n * squares - n
    # Wilson and Hilferty's normal form of a chi-squared value.
    spread = 2 / (9 * (k - 1))
    uniform = (F.pow(F.greatest(chi, F.lit(0.0)) / (k - 1), 1 / 3) - (1 - spread)) / F.sqrt(spread)
    pairs = F.zip_with(F.slice(x, 1, F.size(x) - 1), F.slice(x, 2, F.size(x) - 1),
                       lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    half = k / 2
    changes = F.size(F.filter(pairs, lambda p: (p["a"] <= half) != (p["b"] <= half)))
    runs = (changes - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
    middle, variance = (k + 1) / 2, (k * k - 1) / 12
    serial = _sum(F.transform(pairs, lambda p: (p["a"] - middle) * (p["b"] - middle))) \
        / (variance * F.sqrt(n - 1))
    # An ordinary string has a log-likelihood ratio of r or more with a chance of at most exp(-r)
    # times the highest density of that ratio among random strings.
    evidence = -n * F.log(k) - s["ordinary"] - F.log(PEAK / F.sqrt(n))
    return F.struct(n.alias("n"), uniform.alias("uniform"), runs.alias("runs"),
                    serial.alias("serial"), evidence.alias("evidence"))


def _band(n: Column) -> Column:
    return sum(((n >= least).cast("int") for least in BANDS), F.lit(0))


def _limits(rows: DataFrame) -> dict[int, int]:
    """Per length band, the lowest score that holds the false-discovery rate.

    ``rows`` has a score in tenths for each candidate, rounded down, so only counts are needed.
    """
    counts = rows.groupBy("band", "score").count().collect()  # at most 6 bands of 501 scores
    limits = {}
    for band in {r["band"] for r in counts}:
        mine = sorted(((r["score"], r["count"]) for r in counts if r["band"] == band), reverse=True)
        total, seen = sum(n for _, n in mine), 0
        for score, n in mine:
            seen += n
            if math.exp(-score / 10) * total <= FALSE_DISCOVERIES * seen:
                limits[band] = score
    return limits


def _joined(spans: Column) -> Column:
    """``kind:start:end`` of spans by start, then kind, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every text, known forms first.

    Returns one row per document: ``id_col``; ``n_assign``, ``n_access`` and ``n_hex``, the
    counts of known forms; ``base_sha256``, a digest of their spans; ``spans``, all spans as
    ``kind:start:end``; and ``n_random``, the strings found by the randomness tests (those
    that overlap a known form are left to it). A null or empty text has none.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    value = lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 2)) >= ASSIGN_VALUE
    found = docs.select(
        F.col(id_col).alias("doc"), F.filter(match_spans(text, ASSIGN, "assign"), value)
        .alias("assign"), match_spans(text, ACCESS, "access").alias("access"),
        match_spans(text, HEX, "hex").alias("hex"),
        match_spans(text, CANDIDATE, "random").alias("random"))
    free = F.filter("random", lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"])
                                                  & (s["start"] < b["end"]))
                    & s["found"].rlike("[0-9]") & s["found"].rlike("[A-Za-z]"))
    tested = stored(found.withColumn("base", F.concat("assign", "access", "hex")).select(
        "doc", *(F.size(k).cast("bigint").alias(f"n_{k}") for k in KINDS[:3]), "base",
        free.alias("free")).withColumn("free", _with_alphabet("free")).withColumn(
            "free", F.transform("free", lambda s: F.struct(s["start"], s["kind"], s["end"],
                                                           s["found"], _tests(s).alias("t")))),
        "secrets")
    passed = lambda t: ((F.abs(t["uniform"]) < LIMIT) & (F.abs(t["runs"]) < LIMIT)
                        & (F.abs(t["serial"]) < LIMIT))
    score = lambda t: F.floor(F.greatest(F.least(t["evidence"], F.lit(50.0)), F.lit(0.0)) * 10)
    limits = _limits(tested.select(F.explode("free.t").alias("t"))
                     .select(_band(F.col("t.n")).alias("band"), score(F.col("t")).alias("score")))
    least = F.array(*(F.lit(limits.get(band, 1000)) for band in range(len(BANDS) + 1)))
    random = F.transform(F.filter("free", lambda s: passed(s["t"])
                                  & (score(s["t"]) >= F.get(least, _band(s["t"]["n"])))),
                         lambda s: F.struct(s["start"], s["kind"], s["end"], s["found"]))
    return tested.withColumn("random", random).select(
        F.col("doc").alias(id_col), "n_assign", "n_access", "n_hex",
        F.sha2(_joined(F.col("base")), 256).alias("base_sha256"),
        _joined(F.concat("base", "random")).alias("spans"),
        F.size("random").cast("bigint").alias("n_random"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in the whole documents table."""
    return find_secrets(read_table(spark, tables_dir, "documents"))
