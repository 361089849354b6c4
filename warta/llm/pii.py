"""Personal data: fixed patterns, and identifiers found by their context.

E-mail and IP addresses, card and phone numbers have patterns of their own.
Other identifiers, such as access tokens, have no fixed form but stand in
typical surroundings.  These are learnt by bootstrapping: tokens that are
certainly identifiers are the seeds; the words or names before them become
lexical patterns; a pattern is trusted when most of the different tokens it introduces
are known; and a trusted pattern makes its other tokens known, which supports
further patterns in the next round.

Everything is a DataFrame expression, a join or an aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warta.llm.common import checkpointed

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

#: Possessive loops and look-behinds keep the search linear in very long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    # A token of eight or more characters with a digit, outside addresses.
    "secret": (r"(?<![A-Za-z0-9_@.+-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{8,}+"
               r"(?![@.][A-Za-z0-9])"),
}
KINDS = list(PATTERNS)
BASE_KINDS = KINDS[:4]

#: Seeds: digests and keys written in hexadecimal, with letters and digits.
SEED = r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]{32,}$"
#: A token's patterns, each with what stands directly before the token: the two words
#: before it, the one word before it, and a name joined to it by = or :.
CONTEXTS = (
    r"(\S{1,30}\s+\S{1,30}\s+\S{0,3})$",
    r"((?=\S*\p{L})\S{1,30}\s+\S{0,3})$",
    r"([\p{L}_][\p{L}\p{N}_.-]{0,29}[\"']?[=:][^\p{L}\p{N}\s]{0,3})$",
)
#: Characters before a token that its patterns can reach; long white space counts as one.
REACH = 70
MIN_INSTANCES, MIN_KNOWN_SHARE = 3, 0.5


def valid(kind: str, hit: Column) -> Column:
    """Whether a match of ``kind`` counts."""
    digits = F.regexp_replace(hit, "[^0-9]", "")
    if kind == "ip":
        return hit.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _pieces(text: Column, kind: str) -> Column:
    """The text cut at its matches: each ``hit`` with the ``gap`` before it; last a null hit."""
    pattern = PATTERNS[kind]
    return F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))


def _matches(df: DataFrame) -> DataFrame:
    """(row, key, kind, start, end, hit, before) for (row, key, text); texts without matches too."""
    def tail(gap: Column) -> Column:
        end = F.right(gap, F.lit(REACH))
        return F.when(end.rlike(r"\s\s"), F.right(F.regexp_replace(gap, r"\s+", " "), F.lit(REACH))
                      ).otherwise(end)

    text = F.coalesce(F.col("text"), F.lit(""))

    def of(n: int, kind: str) -> Column:
        found = F.transform(_pieces(text, kind), lambda piece, i: F.struct(
            F.lit(n).alias("n"), i.alias("i"), F.length(piece["gap"]).alias("gap"),
            piece["hit"].alias("hit"),
            (tail(piece["gap"]) if kind == "secret" else F.lit("")).alias("tail")))
        return F.when(text.rlike(PATTERNS[kind]), found)

    found = df.select("row", "key", F.explode_outer(F.flatten(F.array_compact(F.array(
        *(of(n, kind) for n, kind in enumerate(KINDS)))))).alias("m")).select("row", "key", "m.*")
    own = Window.partitionBy("row", "n").orderBy("i")
    upto = F.sum(F.col("gap") + F.coalesce(F.length("hit"), F.lit(0))).over(own)
    # What stands before a token includes earlier tokens.  Each takes nine characters
    # or more with its border, so eight of them fill the reach.
    piece = F.right(F.concat("tail", F.coalesce("hit", F.lit(""))), F.lit(REACH))
    earlier = F.array_join(F.collect_list(F.when(F.col("n") == KINDS.index("secret"), piece)).over(
        own.rowsBetween(-8, -1)), "")
    before = F.right(F.concat(earlier, "tail"), F.lit(REACH))
    return found.withColumns({"end": upto, "before": before}).select(
        "row", "key", "n", "hit", "before", (F.col("end") - F.length("hit")).alias("start"), "end")


def trusted_patterns(tokens: DataFrame) -> DataFrame:
    """The patterns of (pattern, token, known) that introduce identifiers.

    Every round counts, for each pattern, its different tokens and how many are
    known; then every token of a trusted pattern becomes known.  Known tokens only
    grow, so the patterns have settled when a round trusts no further one.
    """
    edges = checkpointed(tokens.groupBy("pattern", "token").agg(F.max("known").alias("known")))
    n_trusted = 0
    while True:
        trusted = (edges.groupBy("pattern")
                   .agg(F.count("*").alias("n"), F.avg(F.col("known").cast("int")).alias("share"))
                   .where((F.col("n") >= MIN_INSTANCES) & (F.col("share") >= MIN_KNOWN_SHARE))
                   .select("pattern"))
        trusted = checkpointed(trusted)
        n_before, n_trusted = n_trusted, trusted.count()
        if n_trusted == n_before:
            return trusted
        found = (edges.join(trusted, "pattern").groupBy("token")
                 .agg(F.lit(True).alias("found")))
        edges = checkpointed(edges.join(found, "token", "left").select(
            "pattern", "token", (F.col("known") | F.col("found").isNotNull()).alias("known")))


def find_spans(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, spans) for every row of ``df``.

    ``spans`` lists kind, start, end (code points, end exclusive) and hit, by
    start and then by kind in the order of ``KINDS``.  Matches of one kind never
    overlap; a ``secret`` never overlaps another kind.  A null text is empty and
    rows that repeat a key are searched one by one.
    """
    return _spans(df.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
                            F.col(text).alias("text"))).select(F.col("key").alias(key), "spans")


def _spans(rows: DataFrame) -> DataFrame:
    """(row, key, spans) for (row, key, text).

    A span's ``covered`` is the furthest end of all spans before it, or 0.
    """
    found = checkpointed(_matches(rows))
    secret = KINDS.index("secret")
    patterns = F.array(*(F.lower(F.regexp_extract("before", c, 1)) for c in CONTEXTS))
    tokens = found.where((F.col("n") == secret) & F.col("hit").isNotNull()).select(
        "row", "n", "start", "hit", F.explode(patterns).alias("pattern")).where("pattern != ''")
    trusted = trusted_patterns(tokens.select(
        "pattern", F.col("hit").alias("token"), F.col("hit").rlike(SEED).alias("known")))
    introduced = tokens.join(trusted, "pattern", "left_semi").select("row", "n", "start").distinct()
    found = found.join(introduced.withColumn("trusted", F.lit(True)), ["row", "n", "start"], "left")

    counts = F.lit(False)
    for n, kind in enumerate(KINDS):
        ok = valid(kind, F.col("hit"))
        if n == secret:
            ok = F.col("trusted").isNotNull() | F.col("hit").rlike(SEED)
        counts = F.when(F.col("n") == n, ok).otherwise(counts)
    found = found.withColumn("counts", F.coalesce(F.col("hit").isNotNull() & counts, F.lit(False)))

    own = Window.partitionBy("row").orderBy("start", "end")
    base = F.col("counts") & (F.col("n") != secret)
    before = F.max(F.when(base, F.col("end"))).over(own.rowsBetween(Window.unboundedPreceding, 0))
    after = F.min(F.when(base, F.col("start"))).over(own.rowsBetween(0, Window.unboundedFollowing))
    overlaps = F.coalesce((before > F.col("start")) | (after < F.col("end")), F.lit(False))
    found = found.withColumn("counts", F.col("counts") & (base | ~overlaps))
    earlier = Window.partitionBy("row").orderBy("start", "n").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max(F.when(F.col("counts"), F.col("end"))).over(earlier), F.lit(0))
    kind = F.get(F.array(*map(F.lit, KINDS)), F.col("n"))
    return found.withColumn("covered", covered).groupBy("row").agg(
        F.first("key").alias("key"),
        F.array_sort(F.collect_list(F.when(F.col("counts"), F.struct(
            "start", "n", kind.alias("kind"), "end", "hit", "covered")))).alias("spans"))


def redact(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with every span of ``find_spans`` replaced by its kind, such as ``[EMAIL]``.

    Rows are told apart by number, so ids play no part.  Where spans overlap, the first
    gives the kind and all their characters go.  Null texts stay null.
    """
    others = [c for c in df.columns if c != text]
    rows = checkpointed(df.select(F.monotonically_increasing_id().alias("row"), F.struct(
        F.lit(0).alias("_"), *others).alias("others"), F.col(text).alias("text")))
    spans = _spans(rows.select("row", F.lit(None).alias("key"), "text")).where(
        F.size("spans") > 0).select("row", "spans")

    def after(at: Column, length: Column) -> Column:
        return F.substring("text", at + 1, length)

    def redacted(span: Column) -> Column:
        return F.when(span["start"] < span["covered"], "").otherwise(F.concat(
            after(span["covered"], span["start"] - span["covered"]), F.lit("["),
            F.upper(span["kind"]), F.lit("]")))

    last = F.element_at("spans", -1)
    rest = after(F.greatest(last["end"], last["covered"]), F.length("text"))
    clean = F.when(F.col("spans").isNull(), F.col("text")).otherwise(
        F.concat(F.array_join(F.transform("spans", redacted), ""), rest))
    return rows.join(spans, "row", "left").select(
        *(clean.alias(c) if c == text else F.col("others")[c].alias(c) for c in df.columns))
