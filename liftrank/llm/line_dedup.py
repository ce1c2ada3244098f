"""Near-duplicate lines across documents by an exact set-similarity join.

Lines are compared as sets of lower-case words, ordered from the rarest.  Two lines whose Jaccard similarity
reaches the threshold must share a word among the first few of each (prefix filter), their numbers of
words must be close (length filter), and where the shared word stands in each bounds how many they can
share in all (positional filter).  Each line also carries 64 parities of its words' hashes, and no two
lines differ in more of those than in words.  What passes is verified on the whole sets.  A line goes if
an earlier line matches it, by document id and then by place.  All joins only ask whether there is a
match, so they never make the pairs of a group.

Equal lines are one before anything else, and only lines that have a candidate are read a second time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.8
#: Words are counted in so many hashed groups, which is all that the driver holds of them.
COUNTERS = 1 << 16
#: Lines with candidates are marked by hash in a fixed number of bits, in blocks of 4 KB: 8 MB in all.
_MARK_BITS, _BLOCK_BITS = 26, 15
#: Columns with the parities of 256 groups of words, for lines that already have a candidate.
_WIDE = ("wide0", "wide1", "wide2", "wide3")


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with a word, in lower case: ``doc_id``, a key of the text, its place there, and 128 bits that equal lines share."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(F.split(F.lower("text"), "\n")).alias("place", "line"))
    return lines.where(F.ltrim("line") != "").withColumn("node", F.struct(F.xxhash64("line").alias("a"), F.xxhash64(F.lit("b"), "line").alias("b")))


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _counter(word_hash: Column) -> Column:
    return F.shiftrightunsigned(word_hash, 16)


def rarity_classes(lines: DataFrame) -> Column:
    """An array literal with a class for each counter: twice the logarithm of its count of words."""
    counts = lines.select(F.explode(F.split("line", " ")).alias("word")).groupBy(_counter(F.hash("word")).alias("counter")).count()
    classes = ["0"] * COUNTERS
    for row in counts.selectExpr("counter", "int(2 * log2(count)) AS class").collect():  # at most COUNTERS rows
        classes[row["counter"]] = str(row["class"])
    return F.split(F.lit(",".join(classes)), ",").cast("array<long>")


def _hashes(line: Column) -> Column:
    """A line's distinct words as 32-bit hashes."""
    return F.array_remove(F.array_distinct(F.transform(F.split(line, " "), lambda word: F.hash(word))), F.hash(F.lit("")))


def _rare_first(hashes: Column, classes: Column) -> Column:
    """The hashes from rare to frequent words, each in the lower half of a number that has the word's class above."""
    return F.sort_array(F.transform(hashes, lambda h: F.shiftleft(classes[_counter(h)], 32) + h))


def _parities(hashes: Column) -> Column:
    """64 bits: for each, whether an odd number of the words fall on it."""
    flip = lambda h: F.call_function("shiftleft", F.lit(1).cast("long"), h.bitwiseAND(63).cast("int"))
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda bits, h: bits.bitwiseXOR(flip(h)))


def _bits(line: Column, hashes: Column, parities: Column) -> Column:
    """``parities``, but for up to three words a hash of the whole set.

    Such sets match only equal ones, and the hash makes up for the words' short hashes.
    """
    words = F.array_distinct(F.transform(F.array_remove(F.split(line, " "), ""), lambda word: F.xxhash64(word)))
    return F.when(F.size(hashes) <= 3, F.aggregate(words, F.lit(0).cast("long"), lambda all, h: all.bitwiseXOR(h))).otherwise(parities)


def _may_match(x: str, y: str, parities: tuple[str, ...] = ("bits",)) -> Column:
    """Whether two sets' sizes ``n`` and ``parities`` let them reach the threshold."""
    n_x, n_y, t = F.col(f"{x}.n"), F.col(f"{y}.n"), THRESHOLD
    close = (n_x >= t * n_y - 1e-9) & (n_y >= t * n_x - 1e-9)
    differ = sum((F.bit_count(F.col(f"{x}.{p}").bitwiseXOR(F.col(f"{y}.{p}"))) for p in parities), F.lit(0))
    return close & (differ <= (1 - t) / (1 + t) * (n_x + n_y) + 1e-9)


def _candidates(lines: DataFrame, classes: Column) -> DataFrame:
    """``(word, a)`` for the words by which distinct lines meet a line that may match; ``a`` is half of the line's ``node``."""

    def about(keys: Column) -> Column:
        rarest = F.slice(keys, 1, F.floor((1 - THRESHOLD) * F.size(keys) + 1e-9).cast("int") + 1)
        words = F.transform(rarest, lambda key: F.shiftright(F.shiftleft(key, 32), 32).cast("int"))
        return F.struct(F.size(keys).alias("n"), _bits(F.col("line"), keys, _parities(keys)).alias("bits"), words.alias("rarest"))

    of = _with(_rare_first(_hashes(F.col("line")), classes), about)
    # Equal lines are one before their words are spread.
    distinct = lines.select("node", of.alias("of")).groupBy("node").agg(F.first("of").alias("of"))
    spread = distinct.select(F.col("node.a").alias("a"), "of.n", "of.bits", F.posexplode("of.rarest").alias("before", "word"))
    x, y, n_x, n_y = spread.alias("x"), spread.alias("y"), F.col("x.n"), F.col("y.n")
    enough = F.least(n_x - F.col("x.before"), n_y - F.col("y.before")) >= THRESHOLD / (1 + THRESHOLD) * (n_x + n_y) - 1e-9
    met = x.join(y, (F.col("x.word") == F.col("y.word")) & (F.col("x.a") != F.col("y.a")) & enough & _may_match("x", "y"), "left_semi")
    met = met.select("word", "a").checkpoint()
    # Words that the same lines share lead to the same pairs, so one of them will do.
    groups = met.groupBy("word").agg(F.count("*").alias("size"), F.bit_xor("a").alias("p"), F.bit_xor(F.xxhash64("a")).alias("q"))
    return met.join(groups.groupBy("size", "p", "q").agg(F.min("word").alias("word")).select("word"), "word", "left_semi").select("word", "a").checkpoint()


def _marked(lines: DataFrame, met: DataFrame) -> DataFrame:
    """The ``lines`` in ``met``, and a few others: a fixed table of bits tells, so that the rest is not shuffled."""
    mark = F.col("a").bitwiseAND((1 << _MARK_BITS) - 1)
    blocks = met.select(F.shiftright(mark, _BLOCK_BITS).alias("block"), mark.bitwiseAND((1 << _BLOCK_BITS) - 1).alias("at"))
    blocks = blocks.groupBy("block").agg(F.bitmap_construct_agg("at").alias("bits"))
    placed = lines.withColumn("a", F.col("node.a")).withColumn("block", F.shiftright(mark, _BLOCK_BITS)).join(F.broadcast(blocks), "block")  # at most 2048 blocks of 4 KB
    at = mark.bitwiseAND((1 << _BLOCK_BITS) - 1).cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(at, 3) + 1, F.lit(1))), 16, 10).cast("int")
    return placed.where(F.call_function("shiftright", byte, at.bitwiseAND(7)).bitwiseAND(1) == 1).select("a", *lines.columns)


def _matched(lines: DataFrame, classes: Column) -> DataFrame:
    """``node`` of every distinct line that a different, earlier line matches."""

    def whole(words: Column) -> Column:
        wide = [_parities(F.filter(words, lambda h: F.shiftright(h, 6).bitwiseAND(3) == k)) for k in range(4)]
        wide[0] = _bits(F.col("line"), words, wide[0])
        return F.struct(F.size(words).alias("n"), words.alias("words"), *(bits.alias(name) for name, bits in zip(_WIDE, wide, strict=True)))

    met = _candidates(lines, classes)
    texts = _marked(lines, met).groupBy("a", "node").agg(F.min(F.struct("doc_id", "text_key", "place")).alias("first"), F.first("line").alias("line"))
    sets = texts.select("a", "node", "first", _with(_hashes(F.col("line")), whole).alias("of")).select("a", "node", "first", "of.*").checkpoint()

    # Who has an earlier candidate, and who is one, shows without the sets, from more parities than before.
    keys = met.join(sets.drop("node", "words"), "a").checkpoint()
    l, e = keys.alias("l"), keys.alias("e")
    earlier = (F.col("l.word") == F.col("e.word")) & (F.col("l.a") != F.col("e.a")) & (F.col("e.first") < F.col("l.first"))
    later = l.join(e, earlier & _may_match("l", "e", _WIDE), "left_semi").checkpoint()
    roles = later.union(e.join(later.alias("l"), earlier & _may_match("l", "e", _WIDE), "left_semi")).select("word", "a").distinct().checkpoint()

    # Nearly all of them match under any one of their words; only the others send their sets under all words.
    shared = F.size(F.array_intersect("l.words", "e.words")) >= THRESHOLD / (1 + THRESHOLD) * (F.col("l.n") + F.col("e.n")) - 1e-9
    earlier = earlier & (F.col("l.node") != F.col("e.node")) & _may_match("l", "e", ("wide0",)) & shared
    found = None
    for asked in (later.groupBy("a").agg(F.min("word").alias("word")), later):
        words = (asked if found is None else asked.join(found, "a", "left_anti")).select("word").distinct()
        side = sets.join(roles.join(words, "word", "left_semi"), "a")
        matches = side.alias("l").join(side.alias("e"), earlier, "left_semi").select("a", "node").distinct().checkpoint()
        found = matches if found is None else found.union(matches)
    return found.select("node")


def _repeated(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(doc_id, text_key, places)``: ids may be null or shared by different texts, so the text's key tells rows apart."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    lines = _lines(texts)
    occurrence = F.struct("doc_id", "text_key", "place")
    matched = _matched(lines, rarity_classes(lines)).withColumn("matched", F.lit(True))
    nodes = lines.groupBy("node").agg(F.min(occurrence).alias("first"), F.count("*").alias("copies"))
    judged = nodes.join(matched, "node", "left").where("copies > 1 or matched")
    gone = lines.select("doc_id", "text_key", "place", "node").join(judged, "node").where(F.col("matched").isNotNull() | ~occurrence.eqNullSafe(F.col("first")))
    return gone.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set("place")).alias("places"))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, places)`` of the lines that repeat an earlier one, for documents that have any.

    Lines without a word never count as repeated.  Equal texts under one id are one document, so they
    do not repeat each other; different texts under one id get a row each.  Null ids come before all
    others.  ``docs`` is read several times.
    """
    return _repeated(docs, id_col, text_col).select("doc_id", "places")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the repeated lines taken out of each text; all rows and columns stay."""
    gone = _repeated(docs, id_col, text_col).select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"), F.col("places").alias("__places"))
    kept = F.array_join(F.filter(F.split(text_col, "\n"), lambda _, place: ~F.array_contains("__places", place)), "\n")
    joined = docs.join(gone, docs[id_col].eqNullSafe(gone["__id"]) & (F.xxhash64(docs[text_col]) == gone["__key"]), "left")
    return joined.withColumn(text_col, F.when(F.col("__places").isNull(), F.col(text_col)).otherwise(kept)).select(*docs.columns)
