"""Personal data in texts: fixed patterns, and patterns learned from their contexts.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
their form.  They also serve as seeds: the words before them become lexical
patterns, patterns and the values that follow them form a graph, and scores
pass over it.  Patterns that mostly introduce known identifiers of one kind then
reveal values that the fixed patterns miss, such as a mistyped card number, and
these are seeds for further patterns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignkit.sources.staging import stage

#: In the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone")
#: Possessive, and tried only where a run begins, so that long runs take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What may stand between the digit groups of a number: blanks, brackets, dots, dashes and the like.
_JOINT = r"(?:[.:/-]++|\x20[/-]\x20|\)[./-]|\)?\x20?\(?)"
#: Digits that no letter follows.
_GROUP = r"[0-9]++(?![A-Za-z_@])"
#: Possible identifiers: words around an at sign, four groups of four digits, and digit groups that belong together.
_CANDIDATE = (
    r"""(?<![^\s<>()\[\]{}"',;:=])[^\s<>()\[\]{}"',;:=@]++@[^\s<>()\[\]{}"',;=@]++(?!@)"""
    r"|(?<![\w@]|[\w@][.-])(?:[0-9]{4}(?:[\x20.-][0-9]{4}){3}(?![\w@])"
    rf"|(?:\((?=[0-9]++\))|\+)?{_GROUP}(?:{_JOINT}{_GROUP})*+)"
)
#: What a newly found value of a kind must look like, without punctuation around it.
_SHAPES = {
    "email": r"^[^@\s]+@[^@\s]+$", "ip": r"^[0-9]+([.:][0-9]+){3,}$",
    "card": r"^[0-9](?:\x20*+[0-9()./-]){11,}+(?<=[0-9])$", "phone": r"^[(+]?[0-9](?:\x20*+[0-9()./-]){6,}+(?<=[0-9])$",
}
ROUNDS = 3
#: A pattern counts if it introduces so many distinct seeds and has so high a score.
LEAST_SEEDS = 5
LEAST_CONFIDENCE = 0.8
#: For each number that fails the card checksum, so many arbitrary numbers pass it.
CHANCE_CARDS = 1 / 9

_SPANS = "array<struct<start:int,end:int,value:string>>"


def _spans(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` with their places in code points, end exclusive."""
    gaps, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(values)).alias("gap"), values.alias("value"))
    return F.aggregate(pairs, start, add, lambda done: done["spans"])


def _passes_luhn(digits: Column) -> Column:
    """Card-number checksum: from the right, every second digit counts twice, less 9 above 9."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int") * (2 - place % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        # Parts are compared as text padded to one length, however many digits they have.
        return F.forall(F.split(value, r"\."), lambda part: F.length(F.ltrim(F.lit("0"), part)) <= 3) & F.forall(
            F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("long"), F.lit(999)) <= 255
        )
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _passes_luhn(digits)).otherwise(False)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def find_spans(text: Column) -> Column:
    """A struct with the valid matches of every kind, and ``tokens``: other possible identifiers."""
    empty = F.array().cast(_SPANS)
    needs = {"email": text.contains("@"), "phone": text.contains("+")}

    def matches(kind: str) -> Column:
        valid = F.filter(_spans(text, PATTERNS[kind]), lambda span: _valid(kind, span["value"]))
        return F.when(needs.get(kind, F.lit(True)), valid).otherwise(empty)

    found = {kind: matches(kind) for kind in KINDS}
    return F.struct(*[spans.alias(kind) for kind, spans in found.items()], _spans(text, _CANDIDATE).alias("tokens"))


def _context(text: Column, start: Column) -> Column:
    """The two words before a place, in lower case with digits as 9; empty at the start of a text.

    Punctuation between them and the place, such as an opening bracket, is left out.
    """
    before = F.substring(text, F.greatest(start - 79, F.lit(1)), F.least(start, F.lit(80)))
    words = F.regexp_replace(before, r"(?<![^\p{L}\p{N}])[^\p{L}\p{N}]++$", "")
    return F.regexp_replace(F.lower(F.regexp_extract(words, r"(?<!\S)\S++\s++\S++$", 0)), "[0-9]+", "9")


def _placed(text: Column, spans: Column, place: int) -> Column:
    """Spans of one kind with the kind's place in ``KINDS`` and the words before them."""
    return F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(place).alias("place"), s["end"].alias("end"),
            s["value"].alias("value"), _context(text, s["start"]).alias("context"),
        ),
    )


def _count(spans: Column, place: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["place"] == place)).cast("long")


def _score_patterns(known: DataFrame) -> DataFrame:
    """``context``, ``kind`` and ``score`` of all patterns with enough seeds of a kind."""
    def count(kind: str) -> Column:
        is_open = F.col("kind").isNull() & F.array_contains("fits", kind)
        return F.struct(F.lit(kind).alias("kind"), F.count_if(F.col("kind") == kind).alias("seeds"), F.count_if(is_open).alias("open"))

    counted = known.groupBy("context").agg(F.count("*").alias("values"), F.array(*map(count, KINDS)).alias("kinds"))
    chance = F.when(F.col("kind") == "card", F.col("open") * CHANCE_CARDS).otherwise(0.0)
    patterns = counted.select("context", "values", F.inline("kinds")).where(F.col("seeds") >= LEAST_SEEDS).select(
        "context", "kind", (F.col("seeds") - chance).alias("sure"), (F.col("values") - F.col("open")).alias("judged")
    )
    patterns = stage(patterns.withColumn("score", F.col("sure") / F.col("judged")), "patterns")
    unknown = known.where("kind is null").select("context", "value", F.explode("fits").alias("kind"))
    unknown = unknown.join(patterns.select("context", "kind", "score"), ["context", "kind"])
    shared = unknown.groupBy("value", "kind").agg(F.sum("score").alias("total"), F.count("*").alias("n")).where("n > 1")
    gained = unknown.join(shared, ["value", "kind"]).groupBy("context", "kind").agg(
        F.sum((F.col("total") - F.col("score")) / (F.col("n") - 1)).alias("gained"), F.count("*").alias("more")
    )
    score = (F.col("sure") + F.coalesce("gained", F.lit(0.0))) / (F.col("judged") + F.coalesce("more", F.lit(0)))
    return patterns.join(gained, ["context", "kind"], "left").select("context", "kind", score.alias("score"))


def learn_patterns(occurrences: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``context`` and ``kind`` of the patterns that introduce identifiers of a kind.

    ``occurrences`` has ``context``, ``value`` and the seeds' ``kind`` (null for
    other tokens).  A pattern's score for a kind is the mean over the distinct
    values after it: 1 for seeds of the kind, 0 for those of other kinds and for
    values that don't look like the kind.  An unknown value that does has the mean
    score of its other patterns, and doesn't count if it has none.  Numbers that
    pass the card checksum by chance are deducted.  Values after accepted patterns
    are seeds in the next round.
    """
    edges = stage(occurrences.where("context <> ''").groupBy("context", "value").agg(F.max("kind").alias("kind")), "edges")
    frequent = edges.groupBy("context").count().where(F.col("count") >= LEAST_SEEDS)
    fits = F.array_compact(F.array(*[F.when(F.col("value").rlike(shape), kind) for kind, shape in _SHAPES.items()]))
    known = stage(edges.join(frequent, "context", "left_semi").withColumn("fits", fits), "known_values")
    learned = []
    for _ in range(rounds):
        learned.append(stage(_score_patterns(known).where(F.col("score") >= LEAST_CONFIDENCE), "accepted"))
        unknown = known.where("kind is null").select("context", "value", F.explode("fits").alias("kind"))
        found = stage(
            unknown.join(learned[-1], ["context", "kind"]).groupBy("value").agg(F.max_by("kind", "score").alias("found")), "found"
        )
        if found.isEmpty():
            break
        kind = F.coalesce("kind", "found").alias("kind")
        known = stage(known.join(found, "value", "left").select("context", "value", kind, "fits"), "known_values")
    return reduce(DataFrame.unionByName, learned).select("context", "kind").distinct()


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end`` by start, then kind, joined by commas."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["place"], s["end"])))
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(ordered, lambda s: F.concat_ws(":", kinds[s["place"]], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text of ``docs``, one row per document.

    ``doc_id``; ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` (found by form);
    ``base_sha256``, the digest of those spans as a list; and ``spans``, the list
    with what the learned patterns add.  Places count code points.

    Null and empty texts have no spans.  Repeated rows give repeated results (a
    value counts once for a pattern), other columns are ignored, and an empty
    table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = F.when(F.col("text").rlike("[0-9@]"), find_spans(F.col("text")))
    scanned = texts.withColumn("found", found)
    none = F.array().cast(_SPANS)
    kept = [F.coalesce(F.col(f"found.{kind}"), none) for kind in KINDS]
    base = F.concat(*[_placed(F.col("text"), spans, place) for place, spans in enumerate(kept)])
    others = F.transform(
        F.filter(
            F.coalesce("found.tokens", none),
            lambda t: ~F.exists("base", lambda s: (s["start"] < t["end"]) & (s["end"] > t["start"])),
        ),
        lambda t: F.struct(
            t["start"].alias("start"), F.regexp_replace(t["value"], r"[^\w)]+$", "").alias("value"),
            _context(F.col("text"), t["start"]).alias("context"),
        ),
    )
    rows = stage(
        scanned.withColumn("base", base).select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "base", others.alias("others")
        ),
        "scanned",
    )
    kinds = F.array(*map(F.lit, KINDS))
    seeds = rows.select(F.explode("base").alias("s")).select("s.context", "s.value", kinds[F.col("s.place")].alias("kind"))
    tokens = rows.select("row", F.explode("others").alias("s")).select("row", "s.*")
    patterns = learn_patterns(seeds.unionByName(tokens.select("context", "value", F.lit(None).cast("string").alias("kind"))))
    fits = reduce(lambda a, b: a | b, [(F.col("kind") == k) & F.col("value").rlike(s) for k, s in _SHAPES.items()])
    added = tokens.join(patterns, "context").where(fits).select(
        "row", "start", F.array_position(kinds, F.col("kind")).cast("int").alias("place"),
        (F.col("start") + F.length("value")).alias("end"),
    ).groupBy("row").agg(F.collect_set(F.struct("start", (F.col("place") - 1).alias("place"), "end")).alias("added"))
    places = F.transform("base", lambda s: F.struct(s["start"], s["place"], s["end"]))
    counts = [_count(F.col("base"), place).alias(f"n_{kind}") for place, kind in enumerate(KINDS)]
    nothing = F.array().cast("array<struct<start:int,place:int,end:int>>")
    return rows.join(added, "row", "left").select(
        "doc_id", *counts, F.sha2(_listed(places), 256).alias("base_sha256"),
        _listed(F.concat(places, F.coalesce("added", nothing))).alias("spans"),
    )
