"""Document quality from weak labels.

Overlapping heuristics vote good, bad or abstain on each document. Expectation
maximisation over the counts of all vote patterns (at most 3 to the number of heuristics)
estimates how each heuristic votes on good and on bad documents, without any hand label,
and gives each pattern its probability of being good. A logistic model over hashed words and word endings
then learns from these soft labels on about ``FIT_ROWS`` documents, and scores every whole document.

Nulls and odd rows: null and wordless texts score 0 and are not kept; repeated rows score
alike; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm.rows import drawn, read_table

FIT_ROWS = 8_000
HASHED_WORDS = 1 << 15
KEEP_FROM = 0.5
DOUBT = 0.05
WRONGLY_BAD = 0.002
ROUNDS = 50


def votes(text: Column) -> dict[str, Column]:
    """Each heuristic's vote: 1 good, -1 bad, 0 abstains."""
    size = F.greatest(F.length(text), F.lit(1))
    tokens = F.split(F.trim(text), r"\s+")
    words = F.size(tokens)
    variety = F.ln(F.size(F.array_distinct(tokens))) / F.greatest(F.ln(words), F.lit(1.0))
    lines = F.split(text, "\n")
    without = lambda signs: F.length(F.translate(text, signs, ""))
    symbols = (size - without("#$%&*|{}<>=~^\\_@")) / size
    capitals = (size - without("ABCDEFGHIJKLMNOPQRSTUVWXYZ")) / size
    digits = (size - without("0123456789")) / size
    shouts = (size - without("!?")) / words

    def vote(bad: Column, good: Column) -> Column:
        return F.when(bad, -1).when(good, 1).otherwise(0)

    return {
        "long_enough": vote(words < 5, words >= 60),
        "word_length": vote((size / words < 3) | (size / words > 14), (size / words).between(4.5, 9)),
        "few_symbols": vote(symbols > 0.02, symbols < 0.004),
        "few_digits": vote(digits > 0.15, digits < 0.03),
        "calm": vote((shouts > 0.2) | (capitals > 0.3), (shouts < 0.02) & (capitals < 0.08)),
        "fresh_words": vote((words >= 20) & (variety < 0.8), (words >= 20) & (variety > 0.88)),
        "fresh_lines": vote(F.size(F.array_distinct(lines)) < 0.75 * F.size(lines), (F.size(lines) > 3) & (F.size(F.array_distinct(lines)) > 0.95 * F.size(lines))),
    }


def estimate(patterns: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation maximisation: how often a vote that a heuristic casts is bad and
    good, on bad and on good documents (to abstain says nothing), and each pattern's probability of being good. It starts from
    doubt about any pattern with a bad vote, and holds that a heuristic calls at most
    ``WRONGLY_BAD`` of the good documents bad."""
    cast = np.stack([patterns == v for v in (-1, 1)], axis=2).astype(float)
    chance = np.where((patterns < 0).any(axis=1), DOUBT, 1 - DOUBT)
    for _ in range(ROUNDS):
        sides = np.stack([1 - chance, chance]) * counts
        rates = np.einsum("sp,phv->shv", sides, cast) + 0.5
        rates /= rates.sum(axis=2, keepdims=True)
        rates[1, :, 0] = np.minimum(rates[1, :, 0], WRONGLY_BAD)
        share = (sides.sum(axis=1) + 1) / (counts.sum() + 2)
        odds = np.einsum("phv,shv->sp", cast, np.log(rates)) + np.log(share)[:, None]
        chance = 1 / (1 + np.exp(np.clip(odds[0] - odds[1], -50, 50)))
    return rates, chance


def quality_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fit_rows: int = FIT_ROWS) -> DataFrame:
    """Per row: doc_id, weak_label (the pattern's probability), quality and keep."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("votes", F.array(*[v.cast("int") for v in votes(F.col("text")).values()]))
    counted = rows.groupBy("votes").count().collect()  # at most 3^7 patterns
    spark = docs.sparkSession
    chances = [0.0] * len(counted)
    if counted:
        chances = estimate(np.array([r["votes"] for r in counted], float), np.array([r["count"] for r in counted], float))[1].tolist()
    table = spark.createDataFrame([(r["votes"], c) for r, c in zip(counted, chances)], "votes array<int>, weak_label double")
    words = F.filter(F.split("text", r"\s+"), lambda w: w != "")
    rows = rows.join(F.broadcast(table), "votes").withColumn("words", words)
    rows = rows.withColumn("words", F.concat("words", F.transform("words", lambda w: F.concat(F.lit("~"), F.right(w, F.lit(2))))))
    hashed = HashingTF(inputCol="words", outputCol="counts", numFeatures=HASHED_WORDS)
    scaled = Normalizer(inputCol="counts", outputCol="features")
    share = min(1.0, fit_rows / max(1, sum(r["count"] for r in counted)))
    sample = rows.filter(drawn(share, "doc_id", "text")).filter(F.size("words") > 0)
    sides = F.array(F.struct(F.lit(1.0).alias("label"), F.col("weak_label").alias("weight")), F.struct(F.lit(0.0).alias("label"), (1 - F.col("weak_label")).alias("weight")))
    examples = scaled.transform(hashed.transform(sample)).select("features", F.explode(sides).alias("side")).select("features", "side.*")
    if not counted or examples.isEmpty():
        return rows.select("doc_id", "weak_label", F.lit(0.0).alias("quality"), F.lit(False).alias("keep"))
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=30).fit(examples)
    scored = model.transform(scaled.transform(hashed.transform(rows)))
    quality = F.when(F.size("words") > 0, vector_to_array("probability")[1]).otherwise(0.0)
    return scored.select("doc_id", "weak_label", quality.alias("quality")).withColumn("keep", F.col("quality") >= KEEP_FROM)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents."""
    return quality_scores(read_table(spark, sf_dir, "documents"))
