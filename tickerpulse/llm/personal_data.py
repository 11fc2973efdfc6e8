"""Find personal data: known forms first, then further identifiers by their context.

E-mail addresses, IP addresses, card numbers and phone numbers have forms that expressions
and checks can tell. They are the seeds of a bootstrapped search, together with long
strings of mixed letters and digits, which only keys and other secrets have. Every word with a digit
is a possible identifier; the word before it is a pattern, and so are the two words before
it, with ``^`` for words
missing at the start of a text and 0 for any number. A pattern earns
confidence by the share of trusted ones among the different identifiers that follow it,
and an identifier earns trust from confident patterns; after ``ROUNDS`` rounds over this
graph, confident patterns point out identifiers of no known form, reported as kind ``id``
without the signs around them.

Nulls and odd rows: a null text counts as empty and has no spans; null and repeated ids
are reported once per row; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpulse.llm.rows import read_table, stored

# For each kind: signs that cannot start a match, how a match starts, and how it goes on.
FORMS = {
    "email": (r"[^\w.%+-]", r"[\w.%+-]++", r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (r"[^0-9]", r"[0-9]++", r"\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": (r"[^0-9]", r"[0-9]", r"(?:[\x20-]?[0-9]){15,}+"),
    "phone": (r"[^+]", r"\+", r"[0-9][\x20().0-9-]+[0-9]"),
    "id": (r"\s", r"[^\s0-9]*+", r"[0-9]\S*+"),
}
KINDS = list(FORMS)
KNOWN = KINDS[:4]
SECRET = r"(?i)(?=[a-z]*[0-9])(?=[0-9]*[a-z])[a-z0-9]{20}"
CONTEXT_LETTERS = 80
ROUNDS = 3
CONFIDENT = 0.8
SUPPORT = 5

LUHN_SUM = """aggregate(sequence(1, length(digits)), 0, (total, i) -> total + cast(
    if(i % 2 = 1, 1, 2) * cast(substr(digits, -i, 1) as int) % 10
    + if(i % 2 = 0 and substr(digits, -i, 1) >= '5', 1, 0) as int))"""


def matches(text: Column, kind: str) -> Column:
    """All matches of a form from left to right, each with the part of the text that leads
    from the end of the match before to its own end.

    Whatever starts like a match and does not go on like one is passed over as a whole, so
    long runs are read once and not from each of their letters.
    """
    other, start, rest = FORMS[kind]
    form = rf"\G(?:{other}++|{start}(?!{rest}))*+({start}{rest})"
    return F.transform(
        F.regexp_extract_all(text, F.lit(form), F.lit(0)),
        lambda part, i: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"),
            i.alias("nth"),
            part.alias("part"),
            F.regexp_extract(part, form, 1).alias("found"),
        ),
    )


def is_valid() -> Column:
    """Whether a match (columns kind, found, digits) passes its kind's check."""
    count = F.length("digits")
    parts = F.forall(F.split("found", r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike("^([0-9]{0,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$"))
    luhn = F.when(count.between(16, 19), F.expr(LUHN_SUM) % 10 == 0).otherwise(False)
    kind = F.col("kind")
    return F.when(kind == 1, parts).when(kind == 2, luhn).when(kind == 3, count.between(8, 15)).otherwise(True)


def located(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A row per valid match: row, doc_id, kind, start, end, found, before; and for every
    document one row without a kind."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), text.alias("text"), text.rlike("[0-9]").alias("has_digit"))
    # A form is searched only in texts that have a sign it needs.
    signs = {"email": F.col("text").contains("@"), "phone": F.col("has_digit") & F.col("text").contains("+")}
    every = [matches(F.when(signs.get(k, F.col("has_digit")), F.col("text")).otherwise(""), k) for k in KINDS]
    found = rows.select("row", "doc_id", F.explode(F.concat(F.array(F.lit(None)), *every)).alias("m")).select("row", "doc_id", "m.*")
    between = F.left("part", F.length("part") - F.length("found"))
    found = found.select("row", "doc_id", "kind", "nth", "found", F.length("part").alias("letters"), F.right(between, F.lit(CONTEXT_LETTERS)).alias("before"))
    in_turn = Window.partitionBy("row", "kind").orderBy("nth")
    so_far = F.sum("letters").over(in_turn)
    # the two matches before are words of the context too
    earlier = [F.lag("found", 2).over(in_turn), F.lag("before").over(in_turn), F.lag("found").over(in_turn)]
    before = F.right(F.concat_ws("", *earlier, "before"), F.lit(CONTEXT_LETTERS))
    placed = found.withColumns({"end": so_far, "digits": F.regexp_replace("found", "[^0-9]", ""), "before": before})
    placed = placed.withColumn("start", F.col("end") - F.length("found"))
    return placed.filter(F.col("kind").isNull() | is_valid()).select("row", "doc_id", "kind", "start", "end", "found", "before")


def confident_patterns(candidates: DataFrame, rounds: int = ROUNDS, confident: float = CONFIDENT, support: int = SUPPORT) -> DataFrame:
    """From candidates (pattern, found, seed), the patterns to trust."""
    graph = stored(candidates.groupBy("pattern", "found").agg(F.max(F.col("seed").cast("double")).alias("seed")), "pattern_graph")
    trust = graph.select("pattern", "found", F.col("seed").alias("trust"))
    for _ in range(rounds):
        scored = trust.groupBy("pattern").agg(F.avg("trust").alias("confidence"), F.sum("trust").alias("trusted"))
        patterns = stored(scored.filter((F.col("trusted") >= support) & (F.col("confidence") >= confident)).select("pattern", "confidence"), "trusted_patterns")
        named = graph.join(patterns, "pattern").groupBy("found").agg((1 - F.product(1 - F.col("confidence"))).alias("earned"))
        trust = graph.join(named, "found", "left").select("pattern", "found", F.greatest("seed", F.coalesce("earned", F.lit(0.0))).alias("trust"))
    return patterns.select("pattern")


def with_discoveries(spans: DataFrame) -> DataFrame:
    """Replace the possible identifiers among the spans by those that context points out."""
    known = F.col("kind") < len(KNOWN)
    earlier = Window.partitionBy("row").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy("row").orderBy(F.desc("end"), "start").rowsBetween(Window.unboundedPreceding, 0)
    seen = spans.filter("kind is not null").withColumns(
        {"reach": F.max(F.when(known, F.col("end"))).over(earlier), "back": F.min(F.when(known, F.col("start"))).over(later)}
    )
    meets = F.coalesce(F.col("reach") > F.col("start"), F.lit(False)) | F.coalesce(F.col("back") < F.col("end"), F.lit(False))
    pattern = F.lower(F.regexp_extract(F.concat(F.lit("^ ^ "), "before"), r"(\S+\s+\S+)\s*$", 1))
    pattern = F.regexp_replace(F.regexp_replace(pattern, r"\s+", " "), "[0-9]+", "0")
    signs = [F.length(F.regexp_extract("found", form, 0)) for form in (r"^[^\p{L}\p{N}]*", r"[^\p{L}\p{N}]*$")]
    possible = seen.filter(~known).select("row", "doc_id", "kind", (F.col("start") + signs[0]).alias("start"), (F.col("end") - signs[1]).alias("end"), "found", pattern.alias("pattern"), meets.alias("known"))
    patterns = F.array("pattern", F.substring_index("pattern", " ", -1))
    possible = stored(possible.withColumns({"pattern": F.explode(patterns), "seed": F.col("known") | F.col("found").rlike(SECRET)}), "possible_identifiers")
    columns = ["row", "doc_id", "kind", "start", "end"]
    new = possible.filter("not known").join(confident_patterns(possible), "pattern").select(columns).distinct()
    return spans.filter(F.col("kind").isNull() | known).select(columns).union(new)


def personal_data_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: counts of each known kind, and all spans as kind:start:end."""
    every = located(docs, id_col, text_col)
    spans = with_discoveries(stored(every, "identifier_spans"))
    by_row = spans.groupBy("row", "doc_id").agg(F.array_sort(F.collect_list(F.when(F.col("kind").isNotNull(), F.struct("kind", "start", "end")))).alias("spans"))
    names = F.array(*[F.lit(k) for k in KINDS])

    def told(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(KNOWN)]
    base = F.filter("spans", lambda s: s["kind"] < len(KNOWN))
    return by_row.select("doc_id", *counts, F.sha2(told(base), 256).alias("base_sha256"), told(F.col("spans")).alias("spans"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the personal data in all documents."""
    return personal_data_report(read_table(spark, sf_dir, "documents"))
