"""Sentiment weights for the forums' own words, learned from labeled threads and all texts.

A word's weight balances two things: the labels of the examples that hold it, and the mean
weight of the words it shares texts with. So a few labels reach words that no annotator saw.
For a word in ``N`` examples, ``S`` more of them positive than negative, and with neighbours of
mean weight ``M``:

``weight = (S + pull * M) / (N + pull + 1)``

All weights hold at once, which makes one linear system with a row per word. Multiplied by a
word's number of neighbours it is symmetric and positive definite, so conjugate gradients
solve it in about ten passes over the texts. A pass never forms pairs of words: each text
adds up the weights of its words and hands every word that sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.operators import training as tr
from tickerpulse.sources.dictionaries import merge_lexicon

# How strongly the neighbours count against one labeled example.
PULL = 5.0
# Learned words weaker than this say too little to be scored.
LEAST_WEIGHT = 0.2


def labeled_words(examples: DataFrame) -> DataFrame:
    """``word, examples, balance``: the examples that hold a word, and how many more of them are
    positive than negative. A label outside the three classes fails the job."""
    valid = tr.require_valid_labels(examples)
    sign = F.when(F.col("sentiment_label") == "positive", 1).when(F.col("sentiment_label") == "negative", -1).otherwise(0)
    # The outer form keeps examples without words, so their labels are checked too.
    words = valid.select(sign.alias("sign"), F.explode_outer(F.array_distinct(tr.tokens_expr(tr.example_text(valid)))).alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("examples"), F.sum("sign").alias("balance"))
    return counts.where(F.col("word").isNotNull())


def word_sets(texts: DataFrame) -> DataFrame:
    """``words, copies``: the distinct words of each text, texts with equal words as one row."""
    words = F.array_sort(F.array_distinct(tr.tokens_expr(F.col("text"))))
    return texts.select(words.alias("words")).where(F.size("words") > 0).groupBy("words").agg(F.count("*").alias("copies"))


def learn_weights(examples: DataFrame, texts: DataFrame, folder: str, pull: float = PULL, within: float = 1e-6) -> DataFrame:
    """``word, examples, weight`` for every word of the examples and of ``texts`` (column
    ``text``), each weight within ``within`` of the exact solution.

    ``folder`` must be new and shared: each pass stores its vectors there, a row per word,
    so a lost executor costs one pass, and Spark sees their size when it picks the joins.
    """
    spark = texts.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sets = stored(word_sets(texts).withColumn("text", F.monotonically_increasing_id()), "texts")
    held = sets.select("text", "copies", (F.size("words") - 1).alias("others"), F.explode("words").alias("word"))
    links = held.groupBy("word").agg(F.sum("copies").alias("texts"), F.sum(F.col("copies") * F.col("others")).alias("links"))
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    words = links.join(labeled_words(examples), "word", "full").select("word", *map(count, ("texts", "links", "examples", "balance")))
    words = stored(words.withColumn("alone", F.col("balance") / (F.col("examples") + pull + 1)), "words")

    def shared_sums(vector: DataFrame) -> DataFrame:
        """Per word, the sum of ``step`` over all words of all its texts, itself included."""
        of_text = F.sum("step").over(Window.partitionBy("text"))
        sums = held.join(vector.select("word", "step"), "word").select("word", (F.col("copies") * of_text).alias("shared"))
        return sums.groupBy("word").agg(F.sum("shared").alias("shared"))

    def size_of(state: DataFrame) -> tuple[float, float]:
        """The residual's squared norm and the largest change that it still asks of a weight."""
        row = state.agg(F.sum(F.col("rest") * F.col("rest") / F.col("scale")), F.max(F.abs(F.col("rest") / F.col("scale")))).first()
        return row[0] or 0.0, row[1] or 0.0

    state = words.where("links > 0").select(
        "word",
        "texts",
        (F.col("links") * (F.col("examples") + pull + 1)).alias("scale"),
        F.lit(0.0).alias("weight"),
        (F.col("links") * F.col("balance")).cast("double").alias("rest"),
        F.col("alone").alias("step"),
    )
    norm, change = size_of(state)
    passes = 0
    # Neighbours pass on at most pull / (pull + 1) of an error, so the weights are off by at
    # most pull + 1 times the largest change still asked for. Half of that is left for rounding.
    while change * (pull + 1) > within / 2:
        image = F.col("scale") * F.col("step") - pull * (F.col("shared") - F.col("texts") * F.col("step"))
        state = stored(state.join(shared_sums(state), "word").withColumn("image", image).drop("shared"), f"pass_{passes}")
        length = norm / state.agg(F.sum(F.col("step") * F.col("image"))).first()[0]
        state = state.withColumn("weight", F.col("weight") + length * F.col("step")).withColumn("rest", F.col("rest") - length * F.col("image")).drop("image")
        before = norm
        norm, change = size_of(state)
        state = state.withColumn("step", F.col("rest") / F.col("scale") + (norm / before) * F.col("step"))
        passes += 1
    solved = words.join(state.select("word", "weight"), "word", "left")
    return solved.select("word", "examples", F.coalesce("weight", "alone").alias("weight"))


def with_current_weight(learned: DataFrame, lexicon_terms: DataFrame) -> DataFrame:
    """Add ``current_weight``: what the fixed lexicon gives the word, null if nothing."""
    fixed = merge_lexicon(lexicon_terms).groupBy(F.col("term").alias("word")).agg(F.min("weight").alias("current_weight"))
    return learned.join(fixed, "word", "left")


def extended_lexicon(lexicon_terms: DataFrame, learned: DataFrame, least: float = LEAST_WEIGHT) -> DataFrame:
    """The fixed lexicon plus the learned words that it lacks and that weigh at least ``least``
    either way, as finance terms, whose weights have the same scale."""
    new = learned.where(F.col("current_weight").isNull() & (F.abs("weight") >= least))
    return lexicon_terms.unionByName(
        new.select(F.lit("finance").alias("source"), F.col("word").alias("term"), "weight"), allowMissingColumns=True
    )
