"""Personal data in text: exact formats, and identifiers found by the contexts they appear in.

Formats (e-mail, IP address, payment card, phone) are found by pattern and
checked. They seed a bootstrap: the word before and the word after an
identifier are lexical patterns. A pattern is trusted by the share of its
distinct instances that are known, an instance by the patterns it occurs in;
trusted instances become known, round by round over aggregated tables of
patterns and instances, until no instance is new. Identifier-like strings that no format matches are
then added where their instance became known through trusted patterns.

Everything is DataFrame functions; no Python runs on executors. Patterns use
possessive matching and start only where a run of characters starts, so
matching stays linear on very long texts; places are summed up in blocks, so
that a text may hold very many matches too.

Defined cases: a NULL or empty text has no spans; matches that fail a check are
dropped and not retried; spans are code points, ends exclusive; each row is
scanned on its own, repeated rows alike; spans found by context never overlap
format spans; they depend on the text alone, so rows without an id have them
too; other columns pass through ``without_personal_data``, save for names that
start with an underscore.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sillon.sources.storage import WorkTables

KINDS = ("email", "ip", "card", "phone")
_PART = "[A-Za-z0-9-]++"
FORMATS = {
    "email": rf"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@{_PART}(?:\.{_PART})++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Identifier-like strings, whether or not they have one of the formats.
CANDIDATE = r"(?:(?<!\S)|\G)[^\s@]++@\S++|(?:(?<![0-9])|\G)[+(]?[0-9][0-9().-]*+(?: [0-9(][0-9().-]*+)*+"
_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

SPAN = "array<struct<kind:int,start:int,end:int>>"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        return found.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(_digits(found)).between(13, 19) & F.call_function("luhn_check", _digits(found))
    if kind == "phone":
        return F.length(_digits(found)).between(9, 15)
    return F.lit(True)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once; inside a lambda, Spark computes an expression anew for every element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _before(values: Column, join: Callable[[Column, Column], Column], block: int = 64) -> Column:
    """For each of the integers ``values``, what ``join`` makes of 0 and those before it.

    Spark copies a fold's state at every step, so a single fold would take
    quadratic time. Blocks are folded on their own, each from where the last one ends.
    """
    def run(xs: Column, start: Column) -> Column:
        first = F.struct(start.alias("at"), F.array().cast("array<int>").alias("out"))
        return F.aggregate(xs, first, lambda state, x: F.struct(
            join(state["at"], x).alias("at"), F.concat(state["out"], F.array(state["at"])).alias("out")), lambda state: state["out"])

    def long(xs: Column) -> Column:
        blocks = F.transform(F.sequence(zero, F.floor((F.size(xs) - 1) / block).cast("int")), lambda n: F.slice(xs, n * block + 1, block))
        return _let(blocks, lambda bs: F.flatten(F.zip_with(bs, run(F.transform(bs, lambda b: F.aggregate(b, zero, join)), zero), run)))

    zero = F.lit(0)
    return _let(values, lambda xs: F.when(F.size(xs) > block, long(xs)).otherwise(run(xs, zero)))


def _matches(text: Column, pattern: str) -> Column:
    """``found, before, after, start, end`` of every match; ``before`` and ``after`` are the text up to the next ones."""
    def match(m: Column) -> Column:
        start = m["at"] + F.length(m["before"])
        return F.struct(m["found"].alias("found"), m["before"].alias("before"), m["after"].alias("after"),
                        start.alias("start"), (start + F.length(m["found"])).alias("end"))

    def placed(both: Column) -> Column:
        found, gaps = both["found"], both["gaps"]
        sizes = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda f, g: F.length(f) + F.length(g))
        return F.transform(F.arrays_zip(found.alias("found"), F.slice(gaps, 1, F.size(found)).alias("before"),
                                        F.slice(gaps, 2, F.size(found)).alias("after"), _before(sizes, lambda a, b: a + b).alias("at")), match)

    return _let(F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("gaps")),
                lambda both: F.when(F.size(both["found"]) > 0, placed(both)))


def _kind_spans(text: Column, k: int) -> Column:
    """The checked matches of one kind; texts without its characters are not searched."""
    kind = KINDS[k]
    may = {"email": text.contains("@"), "ip": text.rlike("[0-9][.]"), "card": text.rlike("[0-9][ -]?[0-9]"),
           "phone": text.contains("+")}[kind]
    good = F.filter(_matches(text, FORMATS[kind]), lambda m: _valid(kind, m["found"]))
    spans = F.transform(good, lambda m: F.struct(F.lit(k).alias("kind"), m["start"], m["end"])).cast(SPAN)
    return F.coalesce(F.when(may, spans), F.array().cast(SPAN))


def format_spans(text: Column) -> Column:
    """All checked format matches of a text, by kind and then place."""
    return F.concat(*(_kind_spans(text, k) for k in range(len(KINDS))))


def _word(text: Column, last: bool) -> Column:
    """The last or first word of a text, lower-cased; its place is kept in the pattern by a mark."""
    near = F.substring(text, -80, 80) if last else F.substring(text, 1, 80)
    whole, word = (r"\s\S++\s*+$", r"(?<!\S)(\S++)\s*+$") if last else (r"^\s*+\S++\s", r"^\s*+(\S++)")
    # Most words lie within the nearest characters; only longer ones take a search of the text.
    return F.concat(F.lit("<" if last else ">"), F.lower(F.regexp_extract(F.when(near.rlike(whole), near).otherwise(text), word, 1)))


TEXT_KEY = ["text_hash", "text_hash2"]
FOUND = "array<struct<start:int,end:int,instance:string,patterns:array<string>,kind:int>>"


def _candidates(scanned: DataFrame, work: WorkTables, block: int = 64) -> DataFrame:
    """Identifier-like strings of each distinct text, with the kind of a format they overlap.

    ``text_hash, text_hash2, start, end, instance, patterns, known``.
    """
    like = F.filter(_matches(F.col("text"), CANDIDATE), lambda m: m["found"].contains("@") | (F.length(_digits(m["found"])) >= 7))
    strings = F.transform(like, lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), F.lower(m["found"]).alias("instance"),
        F.array(_word(m["before"], True), _word(m["after"], False)).alias("patterns"), F.lit(None).cast("int").alias("kind")))
    formats = F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.lit(None).cast("string").alias("instance"),
        F.lit(None).cast("array<string>").alias("patterns"), s["kind"].alias("kind")))
    found = work.save(scanned.where(F.col("text").rlike("[0-9][ ().-]*+[0-9]|@"))
                      .select(*TEXT_KEY, F.inline(F.concat(F.coalesce(strings, F.array().cast(FOUND)), formats))).distinct(), "found")
    touched = F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((F.col("end") - 1) / block)))
    own = found.where("instance IS NOT NULL").drop("kind")
    known = found.where("instance IS NULL").select(*TEXT_KEY, F.col("start").alias("_start"), F.col("end").alias("_end"), "kind",
                                                   touched.alias("_block"))
    kinds = (own.select(*TEXT_KEY, "start", "end", touched.alias("_block")).join(known, [*TEXT_KEY, "_block"])
             .where("_start < end AND _end > start").groupBy(*TEXT_KEY, "start", "end").agg(F.min("kind").alias("known")))
    return own.join(kinds, [*TEXT_KEY, "start", "end"], "left")


def bootstrap(candidates: DataFrame, work: WorkTables, min_known: int = 5, min_trust: float = 0.8) -> DataFrame:
    """``instance, kind`` of instances that trusted patterns reveal.

    A pattern is trusted with at least ``min_known`` distinct known instances
    making up ``min_trust`` of all its instances; an instance becomes known
    when the chance that all its patterns err is at most ``1 - min_trust``.
    """
    graph = work.save(candidates.select("instance", "known", F.explode("patterns").alias("pattern"))
                      .groupBy("pattern", "instance").agg(F.max("known").alias("known")), "graph")
    revealed = work.save(graph.select("instance", F.col("known").alias("kind")).limit(0), "revealed0")
    for n in count(1):
        now = graph.join(revealed, "instance", "left").withColumn("kind", F.coalesce("known", "kind"))
        each = [F.count_if(F.col("kind") == k) for k in range(len(KINDS))]
        most = F.greatest(*each)
        trusted = work.save(
            now.groupBy("pattern").agg(F.count(F.lit(1)).alias("n"), most.alias("hits"),
                                       F.array_position(F.array(*each), most).cast("int").alias("kind"))
            .where((F.col("hits") >= min_known) & (F.col("hits") >= min_trust * F.col("n")))
            .select("pattern", (F.col("kind") - 1).alias("kind"), (F.col("hits") / (F.col("n") + 1)).alias("trust")),
            f"trusted{n}")
        doubt = F.exp(F.sum(F.log1p(-F.col("trust"))))
        new = work.save(graph.where("known IS NULL").join(revealed, "instance", "left_anti").join(trusted, "pattern")
                        .groupBy("instance", "kind").agg(doubt.alias("doubt")).where(F.col("doubt") <= 1 - min_trust)
                        .groupBy("instance").agg(F.min_by("kind", F.struct("doubt", "kind")).alias("kind")), f"new{n}")
        if new.isEmpty():
            return revealed
        revealed = work.save(revealed.union(new), f"revealed{n}")
        work.drop(f"revealed{n - 1}", f"trusted{n}", f"new{n}")


def _text_key(text: Column) -> dict[str, Column]:
    """128 bits that tell texts apart."""
    return dict(zip(TEXT_KEY, (F.xxhash64(text), F.xxhash64(F.lit(1), text))))


def _scanned(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, text, spans`` and the text's key."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), text.alias("text"), *(c.alias(k) for k, c in _text_key(text).items()),
                       format_spans(text).alias("spans"))


def _context_spans(scanned: DataFrame, work: WorkTables) -> DataFrame:
    """``more``, the spans that contexts reveal, by the key of the texts that have any."""
    candidates = work.save(_candidates(scanned, work), "candidates")
    kinds = bootstrap(candidates, work)
    return work.save(candidates.where("known IS NULL").join(kinds, "instance").groupBy(*TEXT_KEY)
                     .agg(F.collect_set(F.struct(F.col("kind").cast("int"), "start", "end")).cast(SPAN).alias("more")), "more")


def _all_spans(base: Column, more: Column) -> Column:
    return F.array_sort(F.concat(base, F.coalesce(more, F.array().cast(SPAN))))


def personal_data(docs: DataFrame, work: WorkTables, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, base, spans`` per row: format spans, and those with the ones found by context, by kind and place."""
    scanned = _scanned(docs, id_col, text_col)
    base = work.save(scanned.select("id", *TEXT_KEY, F.col("spans").alias("base")), "base")
    return base.join(_context_spans(scanned, work), TEXT_KEY, "left").select(
        "id", "base", _all_spans(F.col("base"), F.col("more")).alias("spans"))


def _cut(parts: Column, size: int, start: Column, end: Column) -> Column:
    """The code points from ``start`` to ``end`` of a text given in parts of ``size``; a long text is not walked through each time."""
    first, last = F.floor(start / size).cast("int"), F.floor(end / size).cast("int")
    head = F.coalesce(F.get(parts, first), F.lit(""))
    several = F.concat(head.substr(start % size + 1, F.lit(size)), F.array_join(F.slice(parts, first + 2, F.greatest(last - first - 1, F.lit(0))), ""),
                       F.coalesce(F.get(parts, last), F.lit("")).substr(F.lit(1), end % size))
    return F.when(first == last, head.substr(start % size + 1, end - start)).otherwise(several)


def masked(text: Column, spans: Column, size: int = 1_024) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one."""
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])

    def replaced(given: Column) -> Column:
        parts, ordered = given["parts"], given["ordered"]
        covered = _before(F.transform(ordered, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
        out = F.zip_with(ordered, covered, lambda s, to: F.when(
            s["start"] >= to, F.concat(_cut(parts, size, to, s["start"]), F.get(names, s["kind"]))).otherwise(""))
        return F.concat(F.array_join(out, ""), _cut(parts, size, F.array_max(F.transform(ordered, lambda s: s["end"])), F.length(text)))

    given = F.struct(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), F.lit(0)).alias("parts"),
                     F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"]))).alias("ordered"))
    return F.when(F.size(spans) > 0, _let(given, replaced)).otherwise(text)


def without_personal_data(docs: DataFrame, work: WorkTables, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with all personal data masked in the text; other columns as they are."""
    more = _context_spans(_scanned(docs, id_col, text_col), work).select(
        *(F.col(k).alias(f"_{k}") for k in TEXT_KEY), F.col("more").alias("_more"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.withColumns({f"_{k}": c for k, c in _text_key(text).items()})
    return (keyed.join(more, [f"_{k}" for k in TEXT_KEY], "left")
            .withColumn("_spans", _all_spans(format_spans(text), F.col("_more")))
            .withColumn(text_col, masked(F.col(text_col), F.col("_spans"))).select(*docs.columns))
