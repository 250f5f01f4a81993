"""Near-identical lines by a segment-partition edit join, in built-in expressions.

Two lines within k edits share one of k + 1 segments unchanged. Every distinct
line is filed under its segments, and probes the substrings of its own that a
line of the same or a slightly smaller length could have as a segment, given
how far k edits can move it. Candidates are verified by a banded automaton that
keeps one bit for each diagonal and one integer for each number of edits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from occurro.llm.common import stored

VISIBLE = r"[^\x20\x09-\x0D]"
# Frequent letters, whose counts two similar lines almost share.
LETTERS = "etanirhosd"


def _bound(value: Column, use) -> Column:
    """``use`` applied to a value that is worked out once, not at every step of a loop over it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _from_first_difference(pair: Column) -> Column:
    """The word lists ``a`` and ``b`` of a pair, reversed, without the words that both begin with."""
    at = F.array_position(F.zip_with(pair["a"], pair["b"], lambda x, y: x.eqNullSafe(y)), False)
    at = F.when(at == 0, F.size(pair["a"]) + 1).otherwise(at).cast("int")
    return _bound(F.struct(pair["a"].alias("a"), pair["b"].alias("b"), at.alias("at")), lambda p: F.struct(*[
        F.reverse(F.slice(p[x], p["at"], F.greatest(F.size(p[x]) - p["at"] + 1, F.lit(0)))).alias(x) for x in "ab"]))


def _close(a: Column, b: Column, edits: int) -> Column:
    """Whether two lines are within ``edits`` edits; words that both begin or end with need no comparison."""
    words = F.struct(F.split(a, " ").alias("a"), F.split(b, " ").alias("b"))
    rest = _bound(_bound(words, _from_first_difference), _from_first_difference)
    letters = _bound(rest, lambda p: F.struct(*[
        F.filter(F.split(F.array_join(p[x], " "), ""), lambda c: c != "").alias(x) for x in "ab"]))
    return _bound(letters, lambda p: within_edits(p["a"], p["b"], edits))


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether two character arrays are within ``edits`` insertions, deletions and substitutions.

    Bit d of the e-th state says that, after i characters of ``b``, e edits can
    lead to position i + d - ``edits`` of ``a``.
    """
    band = (1 << 2 * edits + 1) - 1

    def step(state: Column, i: Column) -> Column:
        own = F.get(b, i)
        same = reduce(Column.bitwiseOR, [
            F.when((i + d - edits >= 0) & (F.get(a, F.greatest(i + d - edits, F.lit(0))) == own), 1 << d).otherwise(0)
            for d in range(2 * edits + 1)])
        out: list[Column] = []
        for e in range(edits + 1):
            bits = state[f"e{e}"].bitwiseAND(same)
            if e:
                before = state[f"e{e - 1}"]
                bits = (bits.bitwiseOR(before).bitwiseOR(F.shiftright(before, 1))
                        .bitwiseOR(F.shiftleft(out[-1], 1))).bitwiseAND(band)
            out.append(bits)
        # Once no state is left, the lines are too far apart whatever follows.
        return F.when(state[f"e{edits}"] == 0, state).otherwise(
            F.struct(*[x.cast("int").alias(f"e{e}") for e, x in enumerate(out)]))

    start = F.struct(*[F.lit(sum(1 << edits + k for k in range(e + 1))).cast("int").alias(f"e{e}")
                       for e in range(edits + 1)])
    steps = F.when(F.size(b) > 0, F.sequence(F.lit(0), F.size(b) - 1)).otherwise(F.array().cast("array<int>"))
    end = F.size(a) - F.size(b) + edits
    reached = F.aggregate(steps, start, step, lambda s: s[f"e{edits}"])
    return F.when((end < 0) | (end > 2 * edits), False).otherwise(
        reached.bitwiseAND(F.call_function("shiftleft", F.lit(1), F.greatest(end, F.lit(0)))) != 0)


def _segment(text: Column, size: Column, part: int, parts: int, moved: int = 0) -> Column:
    """Key of the ``part``-th of ``parts`` segments of a line of ``size`` characters, read ``moved`` further on."""
    short = F.lit(parts) - size % parts  # the first so many segments are a character shorter
    length = F.floor(size / parts) + (F.lit(part) >= short).cast("int")
    start = F.floor(size / parts) * part + F.greatest(F.lit(part) - short, F.lit(0))
    return F.xxhash64(F.substr(text, (start + moved + 1).cast("int"), length.cast("int")), size.cast("int"), F.lit(part))


def _traits(text: Column, size: Column) -> Column:
    """The lowest bits of the length (two) and of every letter count (three) in one integer."""
    counts = [F.shiftleft(((F.octet_length(text) - F.octet_length(F.replace(text, F.lit(x), F.lit("")))) % 8).cast("int"), 3 * i + 2)
              for i, x in enumerate(LETTERS)]
    return reduce(Column.bitwiseOR, counts, (size % 4).cast("int"))


def _alike(a: Column, b: Column, edits: int) -> Column:
    """Whether the letter counts allow so few edits."""
    apart = []
    for i in range(len(LETTERS)):
        gap = F.pmod(F.shiftright(a, 3 * i + 2).bitwiseAND(7) - F.shiftright(b, 3 * i + 2).bitwiseAND(7), F.lit(8))
        apart.append(F.least(gap, 8 - gap))
    return reduce(Column.__add__, apart) <= 2 * edits


def _mark(at: Column, code: Column) -> Column:
    """A line's position with half of its code, which tells apart the rows that share an id."""
    return F.shiftleft(code, 32).bitwiseOR(at.cast("long"))


def deduplicate_lines(docs: DataFrame, edits: int = 2, min_chars: int = 20, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """(id, text, n_lines, n_removed): the texts without the lines that an earlier line repeats.

    A line repeats an earlier one (of a smaller id, or higher up in the same
    text) if they are equal, or if both have ``min_chars`` characters and are
    within ``edits`` edits. Shorter lines are compared exactly, as few edits
    make another word of them. Lines without a visible character stay. A null
    text stays null with no lines. Rows with a null id stay as they are. Rows
    that share an id each lose their own repeated lines; where they hold the same line at
    the same position, all of them keep it or none.
    """
    # A null text has no lines. Lines are never null, so all uses read them alike and share one shuffle.
    lines = (docs.where(F.col(id_col).isNotNull())
             .select(F.col(id_col).alias("id"), F.coalesce(F.split(F.col(text_col).cast("string"), "\n"),
                                                           F.array().cast("array<string>")).alias("lines")))
    codes = F.transform("lines", lambda x: F.when(x.rlike(VISIBLE), F.xxhash64(x)))
    seen = lines.select("id", F.posexplode(codes).alias("at", "code")).where("code IS NOT NULL")
    firsts = stored(seen.groupBy("code").agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("times"))
                    .select("code", "first.id", "first.at", "times"), "first-lines")

    def with_text(places: DataFrame, name: str) -> DataFrame:
        """Adds the line at (id, at)."""
        return places.join(lines, "id").select(*places.columns, F.get("lines", F.col("at")).alias(name))

    size = F.col("size")
    long_lines = (with_text(firsts.select("id", "at"), "line").withColumn("size", F.length("line")).where(size >= min_chars)
                  .withColumn("traits", _traits(F.col("line"), size)))
    filed = long_lines.select("id", "at", "traits", F.explode(F.array(*[
        _segment(F.col("line"), size, i, edits + 1) for i in range(edits + 1)])).alias("key"))
    probes = long_lines.select("id", "at", "traits", F.explode(F.array(*[
        _segment(F.col("line"), size - less, i, edits + 1, moved)
        for less in range(edits + 1) for i in range(edits + 1) for moved in range(-i, i + 1)
        if abs(moved - less) <= edits - i])).alias("key"))
    first = F.col("a.id") < F.col("b.id")
    first = first | (F.col("a.id") == F.col("b.id")) & (F.col("a.at") < F.col("b.at"))
    other = (F.col("a.id") != F.col("b.id")) | (F.col("a.at") != F.col("b.at"))
    # Lengths that differ by four or more can look equal, so further edits need both directions.
    longer = F.col("a.traits").bitwiseAND(3) != F.col("b.traits").bitwiseAND(3) if edits < 4 else F.lit(True)
    # Of two lines of one length, each could find the other; one direction is enough.
    pairs = (filed.alias("a").join(probes.alias("b"), (F.col("a.key") == F.col("b.key")) & other & (longer | first)
                                   & _alike(F.col("a.traits"), F.col("b.traits"), edits))
             .select(F.col("a.id").alias("id"), F.col("a.at").alias("at"), F.col("b.id").alias("id_2"), F.col("b.at").alias("at_2"))
             .distinct())
    one = with_text(pairs, "one").select(F.struct("id", "at").alias("place"), "one", F.col("id_2").alias("id"), F.col("at_2").alias("at"))
    later = (with_text(one, "two").where(_close(F.col("one"), F.col("two"), edits))
             .select(F.greatest(F.struct(F.col("place.id").alias("id"), F.col("place.at").alias("at"), F.col("one").alias("line")),
                                F.struct("id", "at", F.col("two").alias("line"))).alias("later"))
             .select(F.xxhash64("later.line").alias("code"), F.struct("later.id", "later.at").alias("place"))
             .distinct())
    # Where rows share an id, another row's line can stand at the place; only the line that is first there counts.
    marked = (firsts.alias("f").join(later.alias("l"), (F.col("f.code") == F.col("l.code"))
                                     & (F.struct("f.id", "f.at") == F.col("l.place")), "left")
              .select("f.code", F.col("f.id").alias("first_id"), F.col("f.at").alias("first_at"), "times",
                      F.col("l.code").isNotNull().alias("near")).where("times > 1 OR near").drop("times"))
    removed = (seen.join(marked, "code").where("near OR id <> first_id OR at <> first_at")
               .groupBy("id").agg(F.collect_set(_mark(F.col("at"), F.col("code"))).alias("removed")))
    stay = F.array_except(F.transform("lines", lambda x, i: _mark(i, F.xxhash64(x))), F.col("removed"))
    kept = F.when(F.col("removed").isNull(), F.col("lines")).otherwise(
        F.transform(stay, lambda m: F.get("lines", m.bitwiseAND(0x7FFFFFFF).cast("int"))))
    some = F.size("lines") > 0
    edited = lines.join(removed, "id", "left").select("id", "lines", kept.alias("kept")).select(
        F.col("id").alias(id_col),
        F.when(some, F.array_join("kept", "\n")).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_removed")).withColumnRenamed("text", text_col)
    if not docs.schema[id_col].nullable:
        return edited  # still dealt out by id, so that a join on it moves no text again
    without_id = docs.where(F.col(id_col).isNull()).select(
        id_col, F.col(text_col).cast("string").alias("text"),
        F.coalesce(F.size(F.split(F.col(text_col).cast("string"), "\n")), F.lit(0)).cast("long").alias("n_lines"),
        F.lit(0).cast("long").alias("n_removed"))
    return edited.union(without_id)
