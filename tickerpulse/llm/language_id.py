"""Language identification by words first, and by ever shorter letter groups for new words.

The model holds the log frequency of each language's most frequent words and of their
letter groups of one to four letters. A document's score for a language is the mean over
its words; a word missing from the table is scored by its four-letter groups, or by
shorter ones if none of those is known. The model is fitted on a bounded sample of
labelled rows (``FIT_ROWS``, an equal number for each language, chosen by a hash of the
id) and has at most ``MODEL_WORDS`` words, an equal number for each language;
prediction reads every document whole.

Nulls and odd rows: a null text or one without letters is ``und`` with score 0, as is
every text if no row can be learned from (the filter then keeps all texts with letters);
rows without a language or an id are not learned from; ties go to the language first in
the alphabet; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpulse.llm.rows import drawn, once_per_worker, packed, read_table, small_arrow_batches, stored

WORD = re.compile(r"[^\W\d_]+")
FIT_ROWS = 10_000
MODEL_WORDS = 30_000
GROUP_LETTERS = 4
KNOWN_NEW_WORDS = 500_000
TRUSTED_WORDS = 30
UNKNOWN = "und"


def words_of(text: str | None) -> list[str]:
    """Runs of letters; signs such as ½ may be part of a word, but are none alone."""
    return [w for w in WORD.findall((text or "").lower()) if any(map(str.isalpha, w))]


def letter_groups(word: str, n: int) -> list[str]:
    marked = f" {word} "
    return [marked[i : i + n] for i in range(len(marked) - n + 1)] if n > 1 else list(word)


class LanguageModel:
    """Log frequencies per language of words and letter groups; picklable."""

    def __init__(self, counts: dict[str, dict[str, int]]):
        """counts: word to language to number of occurrences."""
        self.languages = sorted({lang for by in counts.values() for lang in by})
        place = {lang: i for i, lang in enumerate(self.languages)}
        tables: list[dict[str, np.ndarray]] = [defaultdict(lambda: np.zeros(len(place))) for _ in range(GROUP_LETTERS + 1)]
        for word, by in counts.items():
            seen = np.zeros(len(place))
            for lang, n in by.items():
                seen[place[lang]] = n
            tables[0][word] = seen
            for n in range(1, GROUP_LETTERS + 1):
                for group in letter_groups(word, n):
                    tables[n][group] = tables[n][group] + seen
        self.words, *self.groups = [self._logs(t) for t in tables]

    @staticmethod
    def _logs(table: dict[str, np.ndarray]) -> dict[str, tuple[float, ...]]:
        if not table:
            return {}
        seen = np.array(list(table.values())) + 0.5
        return dict(zip(table, map(tuple, np.log(seen / seen.sum(axis=0)).tolist())))

    def new_word(self, word: str) -> list[float]:
        """Scores of a word outside the table, from its longest known letter groups."""
        for n in range(GROUP_LETTERS, 0, -1):
            get = self.groups[n - 1].get
            if known := [scores for g in letter_groups(word, n) if (scores := get(g))]:
                return [sum(column) / len(known) for column in zip(*known)]
        return [0.0] * len(self.languages)


class Scorer(dict):
    """Word to row of a growing score matrix; scores each new word once."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model, self.rows = model, np.zeros((1024, len(model.languages)), np.float32)

    def __missing__(self, word: str) -> int:
        if len(self) == len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        known = self.model.words.get(word)
        self.rows[len(self)] = self.model.new_word(word) if known is None else known
        self[word] = row = len(self)
        return row

    def predict(self, text: str | None) -> tuple[str, float]:
        words = words_of(text)
        if not words or not self.model.languages:
            return UNKNOWN, 0.0
        if len(self) > KNOWN_NEW_WORDS:
            self.clear()
        found = [self[w] for w in words]  # may grow the matrix
        mean = self.rows[found].mean(axis=0, dtype=np.float64)
        odds = np.exp((mean - mean.max()) * min(len(words), TRUSTED_WORDS))
        best = int(mean.argmax())
        return self.model.languages[best], float(odds[best] / odds.sum())


def held_out(id_col: str) -> Column:
    """Documents that are never learned from: a quarter of them, by their id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", rows: int = FIT_ROWS, words: int = MODEL_WORDS) -> LanguageModel:
    """Learn from about ``rows`` labelled documents that are not held out."""
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter(
        F.col("lang").isNotNull() & F.col("id").isNotNull() & ~held_out("id")
    )
    held = labelled.groupBy("lang").count().withColumn("share", rows / F.count("*").over(Window.partitionBy()) / F.col("count"))
    sample = labelled.join(F.broadcast(held.select("lang", "share")), "lang").filter(drawn(F.col("share"), "id"))  # a row per language

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[str, Counter] = defaultdict(Counter)
            for text, lang in zip(batch["text"], batch["lang"]):
                seen[lang.as_py()].update(words_of(text.as_py()))
            found = [(lang, w, n) for lang, c in seen.items() for w, n in c.items()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*found)) or [[]] * 3, (pa.string(), pa.string(), pa.int64()))], ["lang", "word", "n"])

    by_lang = sample.select("text", "lang").mapInArrow(count, "lang string, word string, n long").groupBy("word", "lang").agg(F.sum("n").alias("n"))
    by_lang = stored(by_lang, "language_words")
    nth = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    top = by_lang.withColumn("nth", nth).filter(F.col("nth") <= max(1, words // max(1, by_lang.select("lang").distinct().count())))
    counts: dict[str, dict[str, int]] = defaultdict(dict)
    for r in by_lang.join(top.select("word").distinct(), "word").collect():  # at most ``words`` words
        counts[r["word"]][r["lang"]] = r["n"]
    return LanguageModel(counts)


def predicted(model: LanguageModel, text: Column) -> Column:
    """A struct (lang_pred, score) for each text."""
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])
    token = uuid4().hex

    @F.arrow_udf("lang_pred string, score double")
    def of(texts: pa.Array) -> pa.Array:
        scorer = once_per_worker(token, Scorer, model)
        return pa.array([dict(zip(("lang_pred", "score"), scorer.predict(t.as_py()))) for t in texts], kind)

    return of(text)


def has_words(text: Column) -> Column:
    """Whether a text has letters."""

    @F.arrow_udf("boolean")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([any(map(str.isalpha, t.as_py() or "")) for t in texts], pa.bool_())

    return of(text)


def language_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    small_arrow_batches(docs.sparkSession)
    found = docs.select(F.col(id_col).alias("doc_id"), held_out(id_col).alias("held_out"), predicted(fit(docs, id_col, text_col, lang_col), F.col(text_col)).alias("p"))
    return found.select("doc_id", "held_out", "p.lang_pred", "p.score")


def with_language(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The input rows, unchanged, whose text is in some language; without a model to tell
    languages apart, those whose text has letters."""
    small_arrow_batches(docs.sparkSession)
    model = fit(docs, text_col=text_col)
    if not model.languages:
        return docs.filter(has_words(F.col(text_col)))
    found = packed(docs, p=predicted(model, F.col(text_col)))
    return found.filter(F.col("p.lang_pred") != UNKNOWN).select("row.*")


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document, a quarter of them held out from learning."""
    return language_report(read_table(spark, sf_dir, "documents"))
