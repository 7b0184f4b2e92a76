"""Secrets in documents: known formats, and strings too random to be words.

Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")  # in the order in which spans with one start are listed

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"

CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}+"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
WINDOW = 20
# Character class, and the bits per character that 99% of windows of random characters of it reach.
CLASSES = (("[0-9a-fA-F]+", 2.9), ("[a-z0-9]+|[A-Z0-9]+", 3.4), (".+", 3.64))

# Random-looking strings that are no secrets: UUIDs, and placeholders of documentation.
ALLOWED = ("(?i)[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", "(?i).*(example|placeholder|dummy|xxxx).*")


BLOCK = 256    # numbers that are summed up one by one before the next block starts
CHUNK = 4096   # characters of a text that are joined again at once when secrets are masked


def _once(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _before(numbers: Column, plus) -> Column:
    """For each number, the ones before it combined by ``plus``, starting from 0.

    An aggregate copies its state at each step, so one array that grows to the full
    length would take time with the square of it. Blocks are combined first, and then
    each block goes on from where the last one ended.
    """
    def scan(values: Column, start: Column) -> Column:
        return F.aggregate(values, F.array(start), lambda done, n: F.array_append(done, plus(F.element_at(done, -1), n)))

    def join(blocks: Column) -> Column:
        ends = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), plus))
        return F.flatten(F.zip_with(blocks, F.slice(scan(ends, F.lit(0)), 1, F.size(blocks)),
                                    lambda b, start: F.slice(scan(b, start), 1, F.size(b))))

    return _once(numbers, lambda all_: _once(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(all_) - 1, F.lit(0)), F.lit(BLOCK)), lambda i: F.slice(all_, i + 1, BLOCK)), join))


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """All matches in order as structs of start, rank of the kind, end, kind and value.

    Positions count characters. They come from the lengths of the matches and of the
    text between them, since Spark's functions return the strings only.
    """
    def place(upto: Column, piece: Column) -> Column:
        start = upto + piece.gap
        return F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), (start + piece.size).alias("end"),
                        F.lit(kind).alias("kind"), piece.value.alias("value"))

    pieces = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda gap, value: F.struct(
        F.char_length(gap).alias("gap"), F.char_length(value).alias("size"), value.alias("value")))
    return _once(F.filter(pieces, lambda p: p.value.isNotNull()),  # the text after the last match has none
                 lambda found: F.zip_with(_before(F.transform(found, lambda p: p.gap + p.size), lambda a, b: a + b), found, place))


def _apart(spans: Column) -> Column:
    """Sorted spans without the candidates that touch a span of a known format.

    Candidates don't overlap each other, so a known span that starts inside one is the next in order.
    """
    def mark(s: Column, upto: Column) -> Column:
        return F.struct(s.alias("span"), (s.start >= upto).alias("free"))

    def keep(marked: Column, after: Column) -> Column:
        cut = (after.kind != "entropy") & (after.start < marked.span.end)
        return F.when((marked.span.kind != "entropy") | (marked.free & ~F.coalesce(cut, F.lit(False))), marked.span)

    upto = _before(F.transform(spans, lambda s: F.when(s.kind == "entropy", 0).otherwise(s.end)), lambda a, b: F.greatest(a, b))
    return F.filter(F.zip_with(F.zip_with(spans, upto, mark), F.slice(spans, 2, F.greatest(F.size(spans) - 1, F.lit(0))), keep),
                    lambda s: s.isNotNull())


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any ``window`` consecutive characters.

    Moving the window by one character changes two counts, so only their shares of
    the sum of n * log2(n) are computed anew. Characters outside ``ALPHABET`` count
    as one. Strings shorter than the window, and null, give 0.
    """
    def share(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(0.0)

    def move(state: Column, step: Column) -> Column:
        gained, lost = F.get(state.counts, step.new), F.get(state.counts, step.old)
        total = (state.total + F.when(step.new == step.old, 0.0)
                 .when(step.old < 0, share(gained + 1) - share(gained))
                 .otherwise(share(gained + 1) - share(gained) + share(lost - 1) - share(lost)))
        counts = F.transform(state.counts, lambda n, k: n + (k == step.new).cast("int") - (k == step.old).cast("int"))
        entropy = F.when(state.at + 1 >= window, F.log2(F.lit(window)) - total / window).otherwise(0.0)
        return F.struct(counts.alias("counts"), total.alias("total"), (state.at + 1).alias("at"),
                        F.greatest(state.best, entropy).alias("best"))

    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    leaving = F.slice(F.concat(F.array_repeat(F.lit(-1), window), codes), 1, F.size(codes))
    steps = F.zip_with(codes, leaving, lambda new, old: F.struct(new.alias("new"), old.alias("old")))
    start = F.struct(F.array_repeat(F.lit(0), len(ALPHABET) + 1).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(0).alias("at"), F.lit(0.0).alias("best"))
    return F.coalesce(F.aggregate(steps, start, move, lambda s: s.best), F.lit(0.0))


def _is_random(value: Column) -> Column:
    """Letters and digits mixed, not on the allow-list, and as random as its character class can be."""
    limit = F.lit(None).cast("double")
    for characters, bits in reversed(CLASSES):
        limit = F.when(value.rlike(f"^({characters})$"), bits).otherwise(limit)
    plain = value.rlike("[0-9]") & value.rlike("[A-Za-z]") & ~value.rlike("^(" + "|".join(ALLOWED) + ")$")
    return F.when(plain, window_entropy(value) >= limit).otherwise(False)


def secret_spans(docs: DataFrame, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """Add an array of the secrets in each whole text to ``docs``.

    Three formats are found by pattern: values assigned to names such as password or
    token (6 characters or more), cloud access keys, and long hexadecimal strings;
    matches of one kind don't overlap. Other strings of 20 characters or more count
    as kind ``entropy`` if some window of them is random and they touch no span of
    the first three kinds. Spans have ``start``, ``rank``, ``end`` (in characters, end
    exclusive) and ``kind``, and are sorted by start, then kind. A null or empty text
    has none. A column already named ``spans_col`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    assigned = F.filter(_matches(text, ASSIGN, "assign"),
                        lambda s: F.char_length(F.regexp_extract(s.value, ASSIGN, 1)) >= 6)
    found = F.array_sort(F.concat(assigned, _matches(text, ACCESS, "access"), _matches(text, HEX, "hex"),
                                  _matches(text, CANDIDATE, "entropy")))
    secret = F.filter(_once(found, _apart), lambda s: (s.kind != "entropy") | _is_random(s.value))
    return docs.withColumn(spans_col, F.transform(secret, lambda s: F.struct(
        s.start.alias("start"), s.rank.alias("rank"), s.end.alias("end"), s.kind.alias("kind"))))


def redact_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """Replace each secret in ``docs`` by ``mask``; overlapping secrets share one. Other columns stay."""
    spans, text = "spans", F.col(text_col)
    while spans in {c.lower() for c in docs.columns}:
        spans += "_"

    def between(chunks: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / CHUNK).cast("int")
        near = F.array_join(F.slice(chunks, first + 1, F.floor(end / CHUNK).cast("int") - first + 1), "")
        return F.substring(near, start - first * CHUNK + 1, end - start)

    def masked(chunks: Column) -> Column:
        upto = _before(F.transform(F.col(spans), lambda s: s.end), lambda a, b: F.greatest(a, b))
        parts = F.zip_with(F.col(spans), upto, lambda s, upto: F.when(
            s.start >= upto, F.concat(between(chunks, upto, s.start), F.lit(mask))).otherwise(""))
        return F.concat(F.array_join(parts, ""), F.substring(text, F.array_max(F.transform(F.col(spans), lambda s: s.end)) + 1, F.char_length(text)))

    clean = _once(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0)), masked)
    return secret_spans(docs, text_col, spans).withColumn(text_col, F.when(F.size(spans) > 0, clean).otherwise(text)).drop(spans)
