r"""Secrets in texts: known shapes, and long tokens that pass a battery of randomness tests.

Three fixed shapes are reported as they are: assignments to a secret's name, access keys, and long
lower-case hex strings. Besides, every token of 20 or more characters is tested for being drawn at
random from its encoding (decimal, hex, base 32 or base 64, inferred from its characters):

- chi-squared: are characters, and kinds of characters, as frequent as in a uniform draw?
- runs: does the token change between the lower and upper half of its alphabet as often as chance would?
- serial correlation: is a character independent of the one before?

A structured token (a long word, a ruler of dashes) fails at least one. Which tokens count as
structured is decided by Benjamini-Hochberg over all tokens of similar length, as a test's power
depends on length; what isn't structured is reported as ``random``. The share of real secrets among
the tokens dismissed is thereby held below the given rate. All of it runs as built-in expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vinrich.llm.expressions import let
from vinrich.llm.storage import stored

ASSIGN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{32,}"
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")
#: Alphabets in code order, the narrowest first, and a pattern of the tokens written in each.
ENCODINGS = (
    ("0123456789", "[0-9]+"),
    ("0123456789abcdef", "[0-9a-f]+"),
    ("0123456789ABCDEF", "[0-9A-F]+"),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "[A-Z2-7]+"),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", ".+"),
)
#: Kinds of characters within an alphabet.
CLASSES = ("[A-Z]", "[a-z]", "[0-9]", "[+/]")
#: Share of random tokens that may be dismissed as structured.
RATE = 0.01
#: Upper ends of the length classes, but for the last.
LENGTHS = (24, 32, 48, 64)
#: Deviations are counted on a grid of this width, up to this end.
GRID, FAR = 0.05, 12.0
#: Matches that are placed together; lists of spans grow by so many at once.
TOGETHER = 256
_SPANS = "array<struct<start:bigint,kind:int,end:bigint,value:string>>"


def matches(text: Column, pattern: str, kind: str, group: int = 0, least: int = 1) -> Column:
    """Leftmost matches that don't overlap: start, kind (place in ``KINDS``), end (exclusive), value.

    The value is that of ``group``. Matches with a value shorter than ``least`` are left out, but
    still use up their text.
    """
    none = F.array().cast(_SPANS)
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(
        F.slice(F.split(text, pattern), 1, F.size(hits)).alias("gap"), hits.alias("hit"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def step(s: Column, x: Column) -> Column:
        start = s.end + F.length(x.gap)
        end = start + F.length(x.hit)
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), x.value.alias("value"))
        return F.struct(F.concat(s.spans, F.array(span)).alias("spans"), end.alias("end"))

    def place(s: Column, group: Column) -> Column:
        done = F.aggregate(group, F.struct(none.alias("spans"), s.end.alias("end")), step)
        return let(lambda d: F.struct(F.concat(s.spans, F.array(d.done.spans)).alias("spans"), d.done.end.alias("end")), done=done)

    begin = F.struct(F.array().cast(f"array<{_SPANS}>").alias("spans"), F.lit(0).cast("long").alias("end"))
    groups = lambda p: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(p.all), F.lit(1)), F.lit(TOGETHER)), lambda k: F.slice(p.all, k, F.lit(TOGETHER)))
    placed = let(lambda p: F.flatten(F.aggregate(groups(p), begin, place, lambda s: s.spans)), all=parts)
    return F.when(F.regexp_like(text, F.lit(pattern)), F.filter(placed, lambda s: F.length(s.value) >= least)).otherwise(none)


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda s, x: s + x)


def _chi_deviation(squares: Column, freedom: Column) -> Column:
    """Standard normal deviation of a chi-squared value (Wilson and Hilferty)."""
    v = 2 / (9 * freedom)
    return (F.pow(squares / freedom, F.lit(1 / 3)) - (1 - v)) / F.sqrt(v)


def tail(deviation: Column) -> Column:
    """Odds of a standard normal value beyond ``deviation`` (0 or more), within some percent."""
    return F.exp(-0.717 * deviation - 0.416 * deviation * deviation) / 2


def deviations(tokens: DataFrame) -> DataFrame:
    """Add n (length) and deviation: that of the worst statistic of column ``value`` from a random token's.

    Each character is looked at once, whatever the length of the token.
    """
    plain = F.translate("value", "-_", "+/")
    alphabet = F.lit(ENCODINGS[-1][0])
    for letters, pattern in reversed(ENCODINGS[:-1]):
        alphabet = F.when(F.regexp_like(plain, F.lit(f"^{pattern}$")), letters).otherwise(alphabet)

    def add(s: Column, x: Column) -> Column:
        changed = (s.last.isNotNull() & ((s.last * 2 >= s.size) != (x * 2 >= s.size))).cast("double")
        return F.struct(
            s.size.alias("size"), x.alias("last"), F.coalesce(s.first, x).alias("first"), (s.sum + x).alias("sum"), (s.squares + x * x).alias("squares"),
            (s.products + F.coalesce(s.last, F.lit(0.0)) * x).alias("products"), (s.high + (x * 2 >= s.size).cast("double")).alias("high"),
            (s.changes + changed).alias("changes"))

    def totals(t: Column) -> Column:
        nothing, none = F.lit(0.0), F.lit(None).cast("double")
        begin = F.struct(
            F.length(t.alphabet).cast("double").alias("size"), none.alias("last"), none.alias("first"),
            *(nothing.alias(c) for c in ("sum", "squares", "products", "high", "changes")))
        characters = F.regexp_extract_all(t.plain, F.lit("."), F.lit(0))
        codes = F.transform(characters, lambda c: (F.instr(t.alphabet, c) - 1).cast("double"))
        counts = F.transform(F.split(t.alphabet, "(?!^)"), lambda c: (F.length(t.plain) - F.length(F.replace(t.plain, c, F.lit("")))).cast("double"))
        return F.struct(
            t.plain.alias("plain"), t.alphabet.alias("alphabet"), F.aggregate(codes, begin, add).alias("s"),
            _sum(F.transform(counts, lambda c: c * c)).alias("counts"))

    coded = tokens.withColumn("t", let(totals, plain=plain, alphabet=alphabet)).select(*tokens.columns, "t.*").select("*", F.length("plain").alias("n"))
    n, size, s = F.col("n").cast("double"), F.col("s.size"), F.col("s")
    letters = size / n * F.col("counts") - n
    kinds, freedom = F.lit(0.0), F.lit(-1)
    for pattern in CLASSES:
        due = n * F.regexp_count("alphabet", F.lit(pattern)) / size
        seen = F.regexp_count("plain", F.lit(pattern))
        kinds = kinds + F.when(due > 0, (seen - due) * (seen - due) / due).otherwise(0.0)
        freedom = freedom + F.when(due > 0, 1).otherwise(0)
    high, low = s.high, n - s.high
    product = 2 * high * low
    runs = F.abs(s.changes - product / n) / F.sqrt(product * (product - n) / (n * n * (n - 1.0)))
    mean = s["sum"] / n
    spread = s.squares - mean * s["sum"]
    neighbours = s.products - mean * (2 * s["sum"] - s["first"] - s["last"]) + (n - 1) * mean * mean
    serial = F.abs(neighbours) / spread * F.sqrt(n)
    worst = F.greatest(
        _chi_deviation(letters, size - 1),
        F.when(freedom > 0, _chi_deviation(kinds, F.greatest(freedom, F.lit(1)))).otherwise(0.0),
        # One half of the alphabet, or one character, alone: as structured as can be.
        F.when((high > 1) & (low > 1), runs).otherwise(FAR), F.when(spread > 1e-9, serial).otherwise(FAR))
    return coded.select(*tokens.columns, "n", F.greatest(F.lit(0.0), F.least(worst, F.lit(FAR))).alias("deviation"))


def random_tokens(tokens: DataFrame, rate: float = RATE) -> DataFrame:
    """The rows of ``tokens`` whose ``value`` isn't shown to be structured."""
    length = F.lit(len(LENGTHS))
    for k, end in reversed(list(enumerate(LENGTHS))):
        length = F.when(F.col("n") <= end, k).otherwise(length)
    tested = deviations(tokens).withColumns({"length": length, "step": F.floor(F.col("deviation") / GRID)})
    # The table of counts has one row for each length class and grid step.
    by_length = Window.partitionBy("length")
    counts = tested.groupBy("length", "step").count().select(
        "length", "step", F.sum("count").over(by_length).alias("all"),
        F.sum("count").over(by_length.orderBy(F.desc("step"))).alias("beyond"))
    # Four statistics are taken, two of them on both sides.
    odds = 6 * tail(F.col("step") * GRID)
    bounds = counts.where(odds <= rate * F.col("beyond") / F.col("all")).groupBy("length").agg(F.min("step").alias("bound"))
    judged = tested.join(F.broadcast(bounds), "length", "left")
    return judged.where(F.col("bound").isNull() | (F.col("step") < F.col("bound"))).select(*tokens.columns)


def find_secrets(docs: DataFrame, rate: float = RATE) -> DataFrame:
    """A row for each document: doc_id, text_hash and spans (start, kind, end, value) by start and kind.

    Starts and ends count characters of the whole text; ``kind`` is a place in ``KINDS``. Random
    tokens that overlap a span of a fixed shape aren't reported again. A null text is empty and has no
    spans, repeated rows each get a row, and other columns of ``docs`` are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    shaped = F.concat(matches(text, ASSIGN, "assign", 1, 8), matches(text, ACCESS, "access", 0, 16), matches(text, HEX, "hex"))
    found = stored(docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.monotonically_increasing_id().alias("row"), F.sort_array(shaped).alias("shaped"),
        matches(text, TOKEN, "random").alias("tokens")), "secrets")
    apart = F.filter("tokens", lambda t: ~F.exists("shaped", lambda s: (s.start < t.end) & (t.start < s.end)))
    tokens = found.select("row", F.explode(apart).alias("token")).select("row", "token", "token.value")
    more = random_tokens(tokens, rate).groupBy("row").agg(F.collect_list("token").alias("more"))
    both = F.concat("shaped", F.coalesce("more", F.array().cast(_SPANS)))
    return found.join(more, "row", "left").select("doc_id", "text_hash", F.sort_array(both).alias("spans"))


def mask(text: Column, spans: Column, instead: str = "[secret]") -> Column:
    """The text with all characters of ``spans``, which are sorted by start, replaced."""
    begin = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("end"))

    def step(s: Column, x: Column) -> Column:
        gap = F.substr(text, (s.end + 1).cast("int"), F.greatest(x.start - s.end, F.lit(0)).cast("int"))
        fresh = F.when(x.start >= s.end, F.concat(s.done, gap, F.lit(instead))).otherwise(s.done)
        return F.struct(fresh.alias("done"), F.greatest(s.end, x.end).alias("end"))

    rest = lambda s: F.concat(s.done, F.substr(text, (s.end + 1).cast("int")))
    return F.when(F.size(spans) > 0, F.aggregate(spans, begin, step, rest)).otherwise(text)


def without_secrets(docs: DataFrame, rate: float = RATE) -> DataFrame:
    """The rows of ``docs`` with all secrets masked in text, and n_chars set anew where one was."""
    found = find_secrets(docs, rate).where(F.size("spans") > 0)
    found = found.select(F.xxhash64("doc_id", "text_hash").alias("key"), "spans").dropDuplicates(["key"])
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", F.xxhash64("text")).alias("key"))
    masked = keyed.join(found, "key", "left").withColumn(
        "masked", F.when(F.col("spans").isNotNull(), mask(F.col("row.text"), F.col("spans"))))
    fresh = {
        "text": F.coalesce("masked", "row.text"),
        "n_chars": F.when(F.col("masked").isNotNull(), F.length("masked").cast("long")).otherwise(F.col("row.n_chars")),
    } if "n_chars" in docs.columns else {"text": F.coalesce("masked", "row.text")}
    return masked.select(*(fresh.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
