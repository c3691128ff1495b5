"""Lines that repeat across documents, exactly or with a few words changed.

A segment-partition edit join over words. A line is cut into one segment more
than the allowed edits, so a line within that distance holds at least one of
them unchanged. Each line looks for the segments of all lengths that could
match, only where they could lie, and lines that meet on a segment are verified
with a banded, bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagmart.llm.components import connected_components
from tagmart.llm.tables import light, sized, store

# Allowed edits of lines from so many words on. Of two lines, the shorter counts.
EDITS = ((20, 2),)


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether arrays ``a`` and ``b`` (plain columns whose sizes differ by at
    most ``edits``) are within ``edits`` insertions, deletions or changes.

    The columns of the distance table are bit vectors of the vertical steps
    between neighbouring cells (+1: ``up``, -1: ``down``), cut to the band that
    can matter. The band's last cell is followed down the diagonal and then
    along the last row.
    """
    width = 2 * edits + 2
    full, top = (1 << width) - 1, 1 << (width - 1)

    def bits(column: Column) -> Column:
        return column.bitwiseAND(F.lit(full))

    def flag(column: Column) -> Column:
        return (column != 0).cast("long")

    def same(i: Column) -> Column:
        terms = [F.coalesce((F.get(a, i + (edits - j)) == F.get(b, i)).cast("long"), F.lit(0))
                 * (1 << (width - 1 - j)) for j in range(width)]
        return sum(terms[1:], terms[0])

    def step(state: Column, i: Column) -> Column:
        s = F.struct(state["up"].alias("up"), state["down"].alias("down"), same(i).alias("same"))
        d0 = F.transform(F.array(s), lambda s: F.struct(
            s["up"].alias("up"), s["down"].alias("down"),
            bits(((s["same"].bitwiseAND(s["up"]) + s["up"]).bitwiseXOR(s["up"]))
                 .bitwiseOR(s["same"]).bitwiseOR(s["down"])).alias("d0")))
        h = F.transform(d0, lambda s: F.struct(
            s["d0"].alias("d0"),
            bits(s["down"].bitwiseOR(F.bitwise_not(s["d0"].bitwiseOR(s["up"])))).alias("hp"),
            s["d0"].bitwiseAND(s["up"]).alias("hn")))
        diagonal = i < F.size(a) - edits
        # Along the last row, the row's bit moves down as the band moves on.
        row = F.call_function("shiftright", F.lit(top),
                              F.greatest(i - (F.size(a) - edits) + 1, F.lit(0))).cast("long")
        return F.transform(h, lambda s: F.struct(
            bits(s["hn"].bitwiseOR(F.bitwise_not(
                F.shiftright(s["d0"], 1).bitwiseOR(s["hp"])))).alias("up"),
            F.shiftright(s["d0"], 1).bitwiseAND(s["hp"]).alias("down"),
            (state["distance"] + F.when(diagonal, 1 - flag(s["d0"].bitwiseAND(F.lit(top))))
             .otherwise(flag(s["hp"].bitwiseAND(row)) - flag(s["hn"].bitwiseAND(row)))).alias("distance")))[0]

    start = F.struct(F.lit(full ^ ((1 << (edits + 1)) - 1)).cast("long").alias("up"),
                     F.lit(0).cast("long").alias("down"), F.lit(edits).cast("long").alias("distance"))
    return F.aggregate(F.sequence(F.lit(0), F.size(b) - 1), start, step)["distance"] <= edits


def edits_of(n: Column, allowed: Sequence[tuple[int, int]]) -> Column:
    """How many edits a line of ``n`` words may have."""
    out = F.lit(0)
    for least, edits in allowed:
        out = F.when(n >= least, edits).otherwise(out)
    return out


def segment_keys(w: Column, allowed: Sequence[tuple[int, int]]) -> Column:
    """Hashes under which a line, given by its words' hashes ``w`` (a plain column),
    meets others: (key, own), where ``own`` marks the line's own segments. The others
    are those of lines up to the allowed edits shorter, at every place where such a
    line's segment can lie in this one.

    Each key has a condition of its own: one around them all would make a piece of
    code too large for the JVM to compile. So would many more edits."""
    n, keys = F.size(w), []
    for (least, edits), (end, _) in zip(allowed, [*allowed[1:], (1 << 30, 0)]):
        parts = edits + 1
        for less in range(edits + 1):
            other = n - less  # words of the line looked for
            for i in range(parts):
                # The last segments take the words that are left over.
                size = F.greatest(F.floor((other + i) / parts).cast("int"), F.lit(0))
                before = sum([F.floor((other + j) / parts).cast("int") for j in range(i)], F.lit(0))
                for shift in range(max(-i, less - (edits - i)), min(i, less + edits - i) + 1):
                    key = F.xxhash64(F.slice(w, F.greatest(before + shift + 1, F.lit(1)), size), other, F.lit(i))
                    keys.append(F.when((other >= least) & (other < end), F.struct(
                        key.alias("key"), F.lit(less == 0 and shift == 0).alias("own"))))
    return F.array_compact(F.array(*keys))


def telling_words(w: Column, common: Column, edits: Column) -> Column:
    """The first ``edits`` + 1 different words of a line, those that ``common``
    lacks before all others.

    An edit takes at most one word from a line. So lines within ``edits`` that
    share a word at all also share one of these, if ``common`` is the same for
    both. Variants of one line, each changed in its own way, seldom do.
    """
    own = F.array_sort(F.array_except(w, common))
    return F.slice(F.concat(own, F.array_sort(F.array_intersect(w, common))), 1, edits + 1)


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc, of, at, text, line) for every line with words: ``of`` tells apart rows
    that repeat an id, ``text`` has one space between words, ``line`` is its hash."""
    plain = F.col(text_col)
    for space in "\t\x0b\f\r":
        plain = F.replace(plain, F.lit(space), F.lit(" "))
    # The outer form keeps Spark from splitting each text twice, to filter empty ones.
    lines = docs.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("of"),
                        F.posexplode_outer(F.split(plain, "\n")).alias("at", "text"))
    single = F.trim(F.when(F.col("text").contains("  "), F.regexp_replace("text", " +", " ")).otherwise(F.col("text")))
    return lines.withColumn("text", single).where("text <> ''").withColumn("line", F.xxhash64("text"))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   allowed: Sequence[tuple[int, int]] = EDITS) -> DataFrame:
    """Every line that repeats, with its class: one row per place.

    Columns: the document's id, ``line_no`` (from 0), ``class_id``, the place of
    the class's first line (``first_id``, ``first_line_no``), ``n_lines`` of the
    class, ``is_first`` and ``of``, which tells apart rows that repeat an id. Lines
    are in one class if a chain of lines connects them, each within the edits that
    ``allowed`` gives for its length: pairs of a number of words and the changed
    words allowed from there on, which must be fewer. Shorter lines are alike only
    if all their words are. Lines without words do not count. White space within a
    line does not matter. First means the smallest id, then the first line; NULL ids
    come last. Rows that repeat both id and text count as one document. NULL texts
    have no lines. Other columns are not read.
    """
    lines = _lines(docs, id_col, text_col)
    hashed = F.transform(F.split("text", " "), lambda word: F.xxhash64(word))
    places = store(lines.withColumn("w", hashed).select("doc", "of", "at", "line", segment_keys(
        F.col("w"), allowed).alias("keys")), "lines")
    met = places.select("line", F.inline("keys"))
    # All lines that repeat exactly, and the segments that different lines share.
    copied = places.groupBy("line").count().where("count > 1").select("line")
    keys = sized(store(met.groupBy("key").agg(F.min("line").alias("low"), F.max("line").alias("high"),
                                              F.max("own").alias("any_own"))
                       .where("any_own and low <> high").select("key"), "shared-keys"))
    shared = store(met.join(keys, "key").groupBy("key", "line").agg(
        F.count("*").alias("n"), F.max("own").alias("own")), "met-segments")
    # The commonest line of a segment is most likely the original of the others.
    common = shared.where("own").groupBy("key").agg(F.max(F.struct("n", "line"))["line"].alias("common"))
    asked = sized(store(shared.select("line").distinct(), "asked-lines"))
    shared = store(shared.join(common, "key").select("key", "line", "own", "common"), "shared-segments")
    texts = store(lines.join(asked, "line", "left_semi").select("line", hashed.alias("w"))
                  .groupBy("line").agg(F.first("w").alias("w")), "line-words")

    def verified(pairs: DataFrame) -> DataFrame:
        both = pairs.distinct().join(texts.toDF("a", "a_words"), "a").join(texts.toDF("b", "b_words"), "b")
        a, b = F.col("a_words"), F.col("b_words")
        edits = edits_of(F.least(F.size(a), F.size(b)), allowed)
        # An edit takes at most one word, so most other pairs need no distance.
        alike = (F.abs(F.size(a) - F.size(b)) <= edits) & (F.size(F.array_except(a, b)) <= edits)
        near = F.lit(False)
        for most in {edits for _, edits in allowed}:
            near = F.when(alike & (edits == most), within_edits(a, b, most)).otherwise(near)
        return both.where(near).select(*pairs.columns)

    stars = store(verified(shared.where("line <> common").select(
        F.least("line", "common").alias("a"), F.greatest("line", "common").alias("b"))), "near-lines")
    groups = store(connected_components(stars), "line-groups")
    # Lines that a common line has joined need no more comparing with each other.
    part = F.coalesce("component", "line")
    grouped = shared.join(groups.withColumnRenamed("node", "line"), "line", "left").withColumn("part", part)
    parts = grouped.groupBy("key").agg(F.max(F.when(F.col("line") == F.col("common"), F.col("part"))).alias("main"),
                                       F.min("part").alias("low"), F.max("part").alias("high"))
    split = grouped.join(parts.where("low <> high").select("key", "main"), "key")
    marked = split.join(texts, "line").join(texts.toDF("common", "common_w"), "common")
    split = store(marked.select("key", "line", "own", "part", "main",
                                F.explode(telling_words(F.col("w"), F.col("common_w"), edits_of(F.size("w"), allowed))).alias("mark")),
                  "split-segments")
    # Of two lines in different parts, one at least is outside the common line's.
    apart = split.where("part <> main").select("key", "mark", *[F.col(c).alias(f"x_{c}") for c in ("line", "own", "part")])
    rest = apart.join(split, ["key", "mark"]).where("x_part <> part and (own or x_own)") \
        .select(F.least("x_line", "line").alias("a"), F.greatest("x_line", "line").alias("b"),
                F.least("x_part", "part").alias("a_part"), F.greatest("x_part", "part").alias("b_part")) \
        .join(stars, ["a", "b"], "left_anti")
    links = verified(rest).select(F.col("a_part").alias("a"), F.col("b_part").alias("b"))
    joined = store(connected_components(links).toDF("part", "whole"), "joined-groups")

    # All lines of any class: near ones, exact copies, and single lines joined last.
    near = groups.toDF("line", "part")
    alone = copied.union(joined.select("part")).distinct().join(near, "line", "left_anti")
    members = near.unionByName(alone.withColumn("part", F.col("line"))).join(sized(joined), "part", "left") \
        .select("line", F.coalesce("whole", "part").alias("class_id"))
    found = store(places.select("doc", "of", "at", "line").join(sized(store(members, "line-classes")), "line").drop("line"),
                  "repeated-places")
    place = F.struct(F.col("doc").isNull().alias("no_id"), "doc", "at", "of")  # NULL ids come last
    classes = sized(store(found.groupBy("class_id").agg(F.count("*").alias("n_lines"), F.min(place).alias("first")),
                          "classes"))
    return found.join(classes, "class_id").select(
        F.col("doc").alias(id_col), F.col("at").alias("line_no"), "class_id",
        F.col("first")["doc"].alias("first_id"), F.col("first")["at"].alias("first_line_no"), "n_lines",
        (place == F.col("first")).alias("is_first"), "of")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        allowed: Sequence[tuple[int, int]] = EDITS) -> DataFrame:
    """``docs`` with only the first line left of each class of repeated lines.
    All rows and columns stay; other lines and their order do not change."""
    found = repeated_lines(docs, id_col, text_col, allowed).where("not is_first")
    drop = light(store(found.groupBy(F.col(id_col).alias("doc"), "of").agg(F.collect_set("line_no").alias("drop")),
                       "dropped-lines"), 32 << 20)
    rows = docs.select(F.struct(*[docs[c].alias(f"c{i}") for i, c in enumerate(docs.columns)]).alias("row"))
    own = {c: F.col("row")[f"c{i}"] for i, c in enumerate(docs.columns)}
    text = own[text_col]
    joined = rows.join(drop, own[id_col].eqNullSafe(F.col("doc")) & (F.xxhash64(text) == F.col("of")), "left")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("drop", i)), "\n")
    return joined.select(*[(F.when(F.col("drop").isNull(), text).otherwise(kept) if c == text_col else own[c]).alias(c)
                           for c in docs.columns])
