"""Find licences in texts: notice phrases, identifier tags and the expressions behind them.

One pass of a multi-pattern automaton over the words of a text finds all notice phrases
and the tag that announces a licence expression, such as
``SPDX-License-Identifier: (MIT OR GPL-2.0-only WITH Classpath-exception-2.0)``.
Expressions are read with an operator stack: "with" binds closer than "and", and "and"
closer than "or". An expression is permitted if it leaves a choice in which every licence
is permitted; a licence with an exception is permitted if the licence or the pair is.

Words are runs of ASCII letters and digits and of all non-ASCII signs, with A-Z in lower
case. Nulls and odd rows: a null text counts as empty and holds nothing; a broken
expression is left out, and one followed by other words ends before them; repeated rows
are reported alike; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm.rows import once_per_worker, read_table, small_arrow_batches

# The phrases that every report counts.
BASE = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Further phrases that give a licence away.
NOTICES = {
    "permission is hereby granted free of charge to any person": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "permission to use copy modify and or distribute this software": "isc",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "boost software license": "bsl",
    "bsd license": "bsd",
    "isc license": "isc",
    "creative commons attribution": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc0": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "proprietary",
}
TAG = "spdx license identifier"
PERMITTED = frozenset({"mit", "apache", "bsd", "isc", "bsl", "cc-by", "cc0", "public-domain", "unlicense"})

TAGGED = re.compile(r"(?i)spdx[\W_]+license[\W_]+identifier[ \t]*:?([^\r\n]*)")
SIGN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
BINDING = {"or": 1, "and": 2, "with": 3}
SEPARATED = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
FOUND = pa.struct([("label", pa.string()), ("word", pa.int64()), ("base", pa.bool_())])
STATED = pa.struct([("expression", pa.string()), ("labels", pa.list_(pa.string())), ("permitted", pa.bool_())])
REPORT = pa.struct([("n_words", pa.int64()), ("found", pa.list_(FOUND)), ("stated", pa.list_(STATED))])
REPORT_SQL = (
    "n_words long, found array<struct<label: string, word: long, base: boolean>>, "
    "stated array<struct<expression: string, labels: array<string>, permitted: boolean>>"
)


def label_of(identifier: str) -> str:
    """The licence that an identifier is a version of: the longest known label it begins with."""
    name = identifier.lower().rstrip("+")
    known = {*BASE.values(), *NOTICES.values(), *PERMITTED}
    return max((x for x in known if name == x or name.startswith(x + "-")), key=len, default=name)


def evaluate(text: str, permitted: frozenset[str] = PERMITTED) -> tuple[list[str], bool] | None:
    """The labels of the licence expression at the start of ``text`` and whether it is
    permitted; None if there is no whole expression."""
    values: list[tuple[set[str], bool]] = []
    waiting: list[str] = []
    open_brackets, value_next = 0, True

    def apply(operator: str) -> None:
        (right, right_ok), (left, left_ok) = values.pop(), values.pop()
        if operator == "with":
            pair = f"{min(left)} with {min(right)}"
            values.append((left, left_ok or pair in permitted))
        else:
            values.append((left | right, left_ok and right_ok if operator == "and" else left_ok or right_ok))

    for sign in SIGN.findall(text):
        operator = sign.lower() if sign.lower() in BINDING else None
        if value_next:
            if sign == "(":
                waiting.append(sign)
                open_brackets += 1
                continue
            if sign == ")" or operator:
                return None
            exception = bool(waiting) and waiting[-1] == "with"
            label = sign.lower() if exception else label_of(sign)
            values.append(({label}, label in permitted))
            value_next = False
        elif operator:
            while waiting and waiting[-1] != "(" and BINDING[waiting[-1]] >= BINDING[operator]:
                apply(waiting.pop())
            waiting.append(operator)
            value_next = True
        elif sign == ")" and open_brackets:
            while (last := waiting.pop()) != "(":
                apply(last)
            open_brackets -= 1
        else:
            break  # other words follow the expression
    if value_next or open_brackets:
        return None
    while waiting:
        apply(waiting.pop())
    labels, ok = values[0]
    return sorted(labels), ok


class Scanner:
    """The automaton of all phrases and the tag."""

    def __init__(self, permitted: frozenset[str]):
        self.permitted = permitted
        self.phrases = ahocorasick.Automaton()
        for phrase, label in [*NOTICES.items(), *BASE.items(), (TAG, "")]:
            self.phrases.add_word(f" {phrase} ", (len(phrase) + 1, label, phrase in BASE))
        self.phrases.make_automaton()

    def scan(self, text: str | None) -> dict:
        words = (text or "").encode().translate(SEPARATED).split()
        line = (b" " + b" ".join(words) + b" ").decode("latin-1")
        hits = sorted((end - size, label, base) for end, (size, label, base) in self.phrases.iter(line))
        found, stated, word, at = [], [], 0, 0
        for start, label, base in hits:
            word += line.count(" ", at, start)
            at = start
            if label:
                found.append({"label": label, "word": word, "base": base})
        if len(found) < len(hits):
            for tagged in TAGGED.finditer(text):
                if result := evaluate(tagged[1], self.permitted):
                    stated.append({"expression": tagged[1].strip(), "labels": result[0], "permitted": result[1]})
        return {"n_words": len(words), "found": found, "stated": stated}


def licence_scan(text: Column, permitted: frozenset[str] = PERMITTED) -> Column:
    """A struct for each text: its number of words, the phrases found (label, first word,
    whether it is a base phrase) and the licence expressions stated."""

    @F.arrow_udf(REPORT_SQL)
    def of(texts: pa.Array) -> pa.Array:
        scanner = once_per_worker(f"licences {sorted(permitted)}", Scanner, permitted)
        return pa.array([scanner.scan(t.as_py()) for t in texts], REPORT)

    return of(text)


def licence_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", permitted: frozenset[str] = PERMITTED) -> DataFrame:
    """One row per document: its phrases and expressions, the labels of both, and
    ``score``, how sure it is that a licence is stated: 1 for an expression, otherwise
    1/2 for one phrase, 3/4 for two, and so on."""
    small_arrow_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), licence_scan(F.col(text_col), permitted).alias("scan")).select("doc_id", "scan.*")
    phrases = F.transform("found", lambda f: f["label"])
    stated = F.flatten(F.transform("stated", lambda s: s["labels"]))
    score = F.when(F.size("stated") > 0, 1.0).otherwise(1 - F.pow(F.lit(0.5), F.size("found")))
    return rows.withColumns({"labels": F.array_sort(F.array_distinct(F.concat(phrases, stated))), "score": score})


def licensed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the licences named in all documents."""
    base = F.filter("found", lambda f: f["base"])
    places = F.transform(base, lambda f: f["word"])
    return licence_report(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform(base, lambda f: f["label"]))), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )
