"""Personal data: fixed formats first, then contexts learned from them.

Emails, IP addresses, card and phone numbers are found by their format. They seed a
bootstrap: the words in front of them become lexical patterns, patterns and the values
behind them form a graph, and scores pass back and forth over it. Patterns that stand in
front of personal data nearly always then mark further values that no format covers.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.llm.tables import save, whole_text
from sparkbars.sources.klines import read_table

# What a match must look like. Possessive runs and the tests of what stands before a match
# change no result; they keep the time linear in texts that nearly match for long.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# A word between blanks without the marks around it, as it is looked for behind known contexts.
VALUE = r"(?<=(?:^|\s)[^\p{L}0-9\s\x01]{0,3})[\p{L}0-9](?:[^\s\x01]*[\p{L}0-9])?(?![^\s\x01]*\x01)"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
MASK = "\x01"  # stands for each character of personal data that was found by its format
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~\u00a1\u00ab\u00bb\u00bf\u201c\u201d\u201e"
CONTEXT_LENGTH = 40

KINDS = ("email", "ip", "card", "phone")
FOUND_BY_CONTEXT = "other"
ROUNDS = 3
MIN_SEEDS = 5  # different known values that a pattern must stand in front of
MIN_CONFIDENCE = 0.8  # share of its values that must be personal data


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(16, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def find_matches(text: Column, pattern: str, kind: str) -> Column:
    """All valid matches with code-point offsets (end exclusive) and their value.

    Matches are counted off against the pieces between them: Spark returns no offsets itself.
    """
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def step(seen: Column, piece: Column) -> Column:
        start = seen["at"] + F.length(piece["before"])
        end = start + F.coalesce(F.length(piece["value"]), F.lit(0))
        match = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        keep = piece["value"].isNotNull() & _valid(kind, piece["value"])
        return F.struct(end.alias("at"), F.when(keep, F.concat(seen["found"], F.array(match))).otherwise(seen["found"]).alias("found"))

    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda seen: seen["found"])


def _pattern(first: Column, second: Column) -> Column:
    """Two words in front of a value as a lexical pattern; personal data among them counts by its presence only."""
    words = F.right(F.lower(F.concat_ws(" ", first, second)), F.lit(CONTEXT_LENGTH))
    return F.when(F.contains(words, F.lit(MASK)), F.regexp_replace(words, f"{MASK}+", MASK)).otherwise(words)


def words_in_context(texts: DataFrame) -> DataFrame:
    """Every word of every text (``masked``) with the pattern in front of it, but for known personal data."""
    words = texts.select("row", F.split("masked", r"\s+").alias("words"))
    shifted = F.arrays_zip(
        F.concat(F.array(F.lit(None), F.lit(None)), "words").alias("first"), F.concat(F.array(F.lit(None)), "words").alias("second"), F.col("words").alias("word")
    )
    each = words.select("row", F.explode(shifted).alias("w")).filter(F.col("w.word").isNotNull() & ~F.contains("w.word", F.lit(MASK)))
    value = F.btrim("w.word", F.lit(MARKS))
    return each.select("row", _pattern(F.col("w.first"), F.col("w.second")).alias("pattern"), value.alias("value")).filter(
        "pattern <> '' AND value <> ''"
    ).withColumn("value", F.xxhash64("value"))


def spans_in_context(texts: DataFrame, found: Column) -> DataFrame:
    """Each of the spans `found` with the pattern in front of it."""
    before = F.expr(f"substring(masked, greatest(1, m.start - {3 * CONTEXT_LENGTH} + 1), least(m.start, {3 * CONTEXT_LENGTH}))")
    words = texts.select("row", "masked", F.explode(found).alias("m")).withColumn("before", F.split(before, r"\s+"))
    pattern = _pattern(F.get("before", F.size("before") - 3), F.get("before", F.size("before") - 2))
    return words.select("row", "m.start", "m.end", pattern.alias("pattern"), F.xxhash64("m.value").alias("value")).filter("pattern <> ''")


def confident_patterns(edges: DataFrame) -> DataFrame:
    """Patterns that stand in front of personal data nearly always.

    `edges` has pattern, value and `seed` (known personal data), each pair once. A pattern
    scores the mean of its values; an unknown value scores what its best pattern does. If
    even the best pattern's share of known values is too small to get any pattern there in
    the turns left, none is confident, and no score is passed on.
    """
    scored = edges.select("pattern", "value", "seed", F.col("seed").cast("double").alias("score"))
    for turn in range(ROUNDS):
        patterns = scored.groupBy("pattern").agg(
            (F.sum("score") / F.count(F.lit(1))).alias("confidence"), F.sum(F.col("seed").cast("int")).alias("seeds")
        )
        patterns = save(patterns.filter(F.col("seeds") >= MIN_SEEDS), "private-patterns")
        if turn == 0:
            best = patterns.agg(F.max("confidence")).first()[0] or 0.0
            # Unknown values score at most `best` at first; each turn closes at most that share of the gap to 1.
            if 1 - (1 - best) ** ROUNDS < MIN_CONFIDENCE - 1e-9:
                return patterns.filter(F.lit(False)).select("pattern")
        if turn < ROUNDS - 1:
            values = edges.filter(~F.col("seed")).join(patterns, "pattern").groupBy("value").agg(F.max("confidence").alias("best"))
            score = F.when(F.col("seed"), 1.0).otherwise(F.coalesce("best", F.lit(0.0)))
            scored = save(edges.join(values, "value", "left").select("pattern", "value", "seed", score.alias("score")), "private-scores")
    return patterns.filter(F.col("confidence") >= MIN_CONFIDENCE).select("pattern")


def grow_patterns(standing: DataFrame, known: DataFrame) -> DataFrame:
    """Confident patterns, where values found behind them count as known in the next turn, until nothing new is found.

    `standing` has pattern and value of every other word, `known` those of personal data. Only patterns in front of enough known values are followed, so few pairs are kept.
    """
    values = save(known.select("value").distinct(), "private-known")
    before = known
    while True:
        likely = before.groupBy("pattern").agg(F.count_distinct("value").alias("seeds")).filter(F.col("seeds") >= MIN_SEEDS)
        likely = save(likely.select("pattern"), "private-likely")
        pairs = known.unionByName(standing.select("pattern", "value")).join(likely, "pattern", "left_semi").distinct()
        edges = save(pairs.join(values.withColumn("seed", F.lit(True)), "value", "left").fillna(False, "seed"), "private-edges")
        patterns = save(confident_patterns(edges), "private-confident")
        new = save(edges.filter(~F.col("seed")).join(patterns, "pattern", "left_semi").select("value").distinct(), "private-new")
        if new.isEmpty():
            return patterns
        values = save(values.unionAll(new), "private-known")
        before = known.unionByName(standing.select("pattern", "value").join(values, "value", "left_semi"))


def find_private_data(documents: DataFrame) -> DataFrame:
    """Find personal data in every whole text.

    `documents` has doc_id and text; other columns are ignored. Returns one row per input
    row: doc_id, one array of `start` and `end` per kind, and `other` for values found by
    their context. Offsets count code points, end exclusive. NULL counts as empty; a text
    without personal data has empty arrays.
    """
    matches = documents.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        whole_text().alias("text"),
        *(find_matches(whole_text(), p, k).alias(k) for k, p in zip(KINDS, (EMAIL, IP, CARD, PHONE), strict=True)),
    )
    known = F.concat(*KINDS)
    masked = F.aggregate(known, F.col("text"), lambda text, m: F.replace(text, m["value"], F.repeat(F.lit(MASK), m["end"] - m["start"])))
    matches = save(matches.withColumn("masked", F.when(F.size(known) > 0, masked).otherwise(F.col("text"))).drop("text"), "private-matches")

    words = words_in_context(matches)
    seeds = spans_in_context(matches, known).select("pattern", "value")
    patterns = grow_patterns(words, seeds)
    span = F.struct("start", "end")
    # Only texts with a confident pattern are searched for the places of its values.
    rows = words.join(patterns, "pattern", "left_semi").select("row").distinct() if not patterns.isEmpty() else matches.select("row").limit(0)
    likely = save(matches.select("row", "masked").join(rows, "row", "left_semi"), "private-likely-texts")
    others = spans_in_context(likely, find_matches(F.col("masked"), VALUE, "value"))
    more = others.join(patterns, "pattern", "left_semi").groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("other"))
    none = F.array().cast("array<struct<start:int,end:int>>")
    spans = (F.transform(k, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))).alias(k) for k in KINDS)
    return matches.join(more, "row", "left").select("doc_id", *spans, F.coalesce("other", none).alias(FOUND_BY_CONTEXT))


def _labelled(kind: str) -> Column:
    return F.transform(kind, lambda m: F.concat_ws(":", F.lit(kind), m["start"].cast("string"), m["end"].cast("string")))


def spelled(*kinds: str) -> Column:
    """Spans as text, kind:start:end, joined by commas."""
    return F.array_join(F.concat(*map(_labelled, kinds)), ",")


def private_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, and all spans."""
    found = find_private_data(read_table(spark, sf_dir, "documents"))
    return found.select(
        "doc_id",
        *(F.size(k).cast("long").alias(f"n_{k}") for k in KINDS),
        F.sha2(spelled(*KINDS), 256).alias("base_sha256"),
        spelled(*KINDS, FOUND_BY_CONTEXT).alias("spans"),
    )
