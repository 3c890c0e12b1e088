"""SimHash fingerprints of whole texts, and a search for fingerprints that differ in few bits.

Every word votes on 128 bits with the bits of its hash, weighted by its length, since long words
say more about a text than short ones. A bit is set where the votes for it outweigh those against. Votes are
plain sums: Spark combines them where the text is read and moves one row per text. Two bits share
one sum, 32 binary digits each, which holds texts of up to two billion characters.

All of it is made of built-in column functions.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
LANES = (1 << 32) + 1
BITS = 128


def _votes() -> list[Column]:
    """Sums that hold the votes of two bits each, 32 apart."""
    return [
        F.sum(F.shiftrightunsigned(code, i).bitwiseAND(F.lit(LANES)) * F.col("weight")).alias(f"{code}{i}")
        for code in ("a", "b") for i in range(32)
    ]


def _bits(code: str) -> Column:
    """The 64 bits for which more than half of all weight has voted."""
    def bit(i: int) -> Column:
        total = F.col(f"{code}{i % 32}")
        votes = F.shiftrightunsigned(total, 32) if i > 31 else total.bitwiseAND(F.lit((1 << 32) - 1))
        return F.when(2 * votes > F.col("weight"), F.lit(1 << i if i < 63 else -(1 << 63))).otherwise(F.lit(0))
    return reduce(Column.bitwiseOR, map(bit, range(64)))


def simhash(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """keys and text -> keys, a, b: the halves of each text's fingerprint.

    ``keys`` must tell texts apart. Texts that are null, empty or blank have fingerprint 0.
    """
    words = texts.select(*keys, F.explode(F.split(F.coalesce(F.col(text), F.lit("")), BLANKS)).alias("word"))
    voted = words.select(
        *keys, F.length("word").cast("long").alias("weight"), F.xxhash64("word").alias("a"), F.xxhash64("word", F.lit(1)).alias("b")
    ).groupBy(*keys).agg(*_votes(), F.sum("weight").alias("weight"))
    return voted.select(*keys, _bits("a").alias("a"), _bits("b").alias("b"))


def apart(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Number of bits in which the fingerprints (a, b) and (c, d) differ."""
    return F.bit_count(a.bitwiseXOR(c)) + F.bit_count(b.bitwiseXOR(d))


def as_text(a: Column, b: Column) -> Column:
    return F.lower(F.concat(*(F.lpad(F.hex(x), 16, "0") for x in (a, b))))


def near_fingerprints(queries: DataFrame, prints: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs of a query and a fingerprint that differ in at most ``radius`` bits.

    Both inputs have distinct rows of a, b -> query_a, query_b, a, b, distance. The bits are cut into
    radius + 2 blocks. Two fingerprints within the radius agree in at least two whole blocks, so one
    table per pair of blocks, keyed by their bits, leads to every match.
    """
    blocks = radius + 2
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    full = (1 << 64) - 1

    def signed(x: int) -> int:
        return x - (1 << 64) if x >> 63 else x

    masks = []
    for pair in combinations(range(blocks), 2):
        mask = sum((1 << edges[k + 1]) - (1 << edges[k]) for k in pair)
        masks.append((signed(mask & full), signed(mask >> 64)))

    def tables(x: DataFrame, a: str, b: str) -> DataFrame:
        rows = F.array(*(
            F.struct(F.lit(n).alias("table"), F.col("a").bitwiseAND(F.lit(p)).alias("ka"), F.col("b").bitwiseAND(F.lit(q)).alias("kb"))
            for n, (p, q) in enumerate(masks)
        ))
        return x.select(F.col("a").alias(a), F.col("b").alias(b), F.inline(rows))

    distance = apart(F.col("query_a"), F.col("query_b"), F.col("a"), F.col("b"))
    return (
        tables(queries, "query_a", "query_b").join(tables(prints, "a", "b"), ["table", "ka", "kb"])
        .withColumn("distance", distance).where(F.col("distance") <= radius)
        .select("query_a", "query_b", "a", "b", "distance").distinct()
    )


def id_ranges(documents: DataFrame, rows_per_range: int = 500, cuts: int = 256, most: int = 400) -> Column:
    """Number of the range that a doc_id falls in: about ``rows_per_range`` rows each, ``cuts * most`` ranges at most.

    Quantiles cut the ids into parts with as many rows each, however far some ids lie from the rest, and each
    part is cut into ranges of equal width.
    """
    edges, n = documents.agg(F.percentile_approx("doc_id", [k / cuts for k in range(cuts + 1)], 10 * cuts), F.count("*")).first()
    edges = sorted(set(edges or [0]))
    split = min(most, n // (rows_per_range * cuts) + 1)
    part = F.greatest(F.lit(1), F.size(F.filter(F.array(*map(F.lit, edges)), lambda edge: edge <= F.col("doc_id"))))
    spans = F.array(*(F.struct(F.lit(low).alias("low"), F.lit(max(1, high - low)).alias("width")) for low, high in zip(edges, [*edges[1:], edges[-1] + 1])))
    within = (F.col("doc_id").cast("double") - spans[part - 1]["low"]) / spans[part - 1]["width"]
    return (part * split + F.greatest(F.lit(0), F.least(F.floor(within * split), F.lit(split - 1)))).cast("int")


def with_next_text(documents: DataFrame) -> DataFrame:
    """range, again, doc_id, text, next_text: each text with that of the document with the next smaller id; the
    smallest id is followed by the largest.

    A text moves once, to the range of its id. The largest id of each range also goes to the range above it, at its
    end (``again`` is 1 there), so rows of a range have their next text beside them. The list of those ids is
    short and goes to every task. Of rows that share an id the last text in order stays.
    """
    documents = documents.select("doc_id", "text")
    number = id_ranges(documents)
    tops = documents.groupBy(number.alias("range")).agg(F.max("doc_id").alias("doc_id"))
    above, lowest = F.lead("range").over(Window.orderBy("range")), F.min("range").over(Window.partitionBy())
    tops = F.broadcast(tops.select("doc_id", F.coalesce(above, lowest).alias("above")))
    placed = documents.join(tops, "doc_id", "left").select("doc_id", "text", F.inline(F.array_compact(F.array(
        F.struct(number.alias("range"), F.lit(0).alias("again")),
        F.when(F.col("above").isNotNull(), F.struct(F.col("above").alias("range"), F.lit(1).alias("again"))),
    ))))
    order = Window.partitionBy("range").orderBy("again", F.desc("doc_id"), "text")
    following = F.lead(F.struct("again", "doc_id")).over(order)
    return placed.withColumns({"next_text": F.lead("text").over(order), "following": following}).where(
        ~F.col("following").eqNullSafe(F.struct("again", "doc_id"))).drop("following")


def fingerprint_edits(documents: DataFrame) -> DataFrame:
    """Fingerprints of every text and of the text after an edit.

    documents (doc_id, text) -> doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next. The edit replaces the last half of a text (rounded down, in code
    points) by as many from the start of the next document's, or all it has. ``near_*`` is the
    share of equal bits with the edited text's and the next document's fingerprint. Null texts
    count as empty. Rows that share an id give one row, with the last of their texts in order. Other
    columns are ignored.

    Everything after the texts' one move happens within their range, so no votes or fingerprints move.
    """
    texts = with_next_text(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    half = F.floor(F.length("text") / 2).cast("int")
    keys = ["range", "again", "doc_id", "n_chars", "edited_sha256"]
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    both = texts.select(
        "range", "again", "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
        F.posexplode(F.array("text", edited)).alias("edited", "text"),
    )
    pair = simhash(both, [*keys, "edited"]).groupBy(*keys).agg(*(
        F.max(F.when(F.col("edited") == n, F.col(code))).alias(f"{code}{n}") for n in (0, 1) for code in ("a", "b")
    ))
    order = Window.partitionBy("range").orderBy("again", F.desc("doc_id"))
    following = pair.withColumns({f"{code}2": F.lead(f"{code}0").over(order) for code in ("a", "b")}).where("again = 0")
    a0, b0, a1, b1, a2, b2 = map(F.col, ("a0", "b0", "a1", "b1", "a2", "b2"))
    return following.select(
        "doc_id", "n_chars", "edited_sha256", as_text(a0, b0).alias("fingerprint"), as_text(a1, b1).alias("edited_fingerprint"),
        (1 - apart(a0, b0, a1, b1) / BITS).alias("near_edited"), (1 - apart(a0, b0, a2, b2) / BITS).alias("near_next"),
    )
