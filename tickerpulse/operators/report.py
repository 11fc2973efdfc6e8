"""The report that ends a run: totals, busiest posts, labels, average scores and top companies.

It is read from a run's stored threads, so no text is scored again. Each row describes one group of a
run's threads, and all groups are counted in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions.numbers import mean_rounded

RUN = ["date", "run_id"]
AVERAGES = ("post_score", "post_word_score", "comment_score", "overall_score")
LABELS = {"post_label": "post_sentiment", "comment_label": "comment_sentiment", "overall_label": "overall_sentiment"}
# The sections in the order in which they are read, with their headings.
HEADINGS = {
    "all": "Threads",
    "with_tickers": "Threads that name a ticker",
    "top_posts": "Busiest posts",
    "post_label": "Mood of the posts",
    "comment_label": "Mood of the comments",
    "overall_label": "Overall mood",
    "top_tickers": "Top companies",
}
TITLE_CHARS = 60


def run_reports(posts: DataFrame, mentions: DataFrame, top_posts: int = 5, top_tickers: int = 10) -> DataFrame:
    """Per run, ``section`` and ``item``: the group's threads, comments and mean scores.

    ``posts`` are stored threads, ``mentions`` their tickers. Groups without threads have no
    row. Ties in a ranking go to the smaller ``post_id`` or ticker.
    """
    tickers = mentions.groupBy(*RUN, "post_id").agg(F.collect_set("ticker").alias("tickers"))
    group = lambda section, item: F.struct(F.lit(section).alias("section"), item.alias("item"))
    named = F.coalesce("tickers", F.array().cast("array<string>"))
    groups = F.concat(
        F.array(group("all", F.lit("")), *[group(s, F.col(c)) for s, c in LABELS.items()]),
        F.when(F.size(named) > 0, F.array(group("with_tickers", F.lit("")))).otherwise(F.array()),
        F.transform(named, lambda t: group("top_tickers", t)),
    )
    busiest = Window.partitionBy(*RUN).orderBy(F.desc("num_comments"), "post_id")
    busy = posts.withColumn("_rank", F.row_number().over(busiest)).where(F.col("_rank") <= top_posts)
    measures = ["num_comments", *AVERAGES]
    rows = (
        posts.join(tickers, [*RUN, "post_id"], "left")
        .select(*RUN, *measures, F.explode(groups).alias("g"))
        .unionByName(busy.select(*RUN, *measures, group("top_posts", F.col("post_id").cast("string")).alias("g")))
    )
    counted = rows.groupBy(*RUN, "g.section", "g.item").agg(
        F.count("*").alias("threads"), F.sum("num_comments").alias("comments"), *[mean_rounded(F.col(c), 1).alias(f"avg_{c}") for c in AVERAGES]
    )
    best = Window.partitionBy(*RUN, "section").orderBy(F.desc("threads"), "item")
    ranked = counted.withColumn("_rank", F.row_number().over(best))
    return ranked.where((F.col("section") != "top_tickers") | (F.col("_rank") <= top_tickers)).drop("_rank")


def report_texts(reports: DataFrame, posts: DataFrame) -> DataFrame:
    """``date, run_id, text``: each run's report to read, with the busiest posts' titles."""
    titles = posts.select(*RUN, F.col("post_id").cast("string").alias("item"), F.lit("top_posts").alias("section"), F.substring("post_title", 1, TITLE_CHARS).alias("title"))
    order = F.array_position(F.array(*map(F.lit, HEADINGS)), F.col("section"))
    heading = F.create_map(*[F.lit(x) for pair in HEADINGS.items() for x in pair])[F.col("section")]
    what = F.concat_ws(": ", heading, F.when(F.col("item") != "", F.coalesce("title", "item")))
    counts = F.format_string("%d threads, %d comments", "threads", "comments")
    scores = F.concat_ws(", ", *[F.concat(F.lit(c.replace("_", " ") + " "), F.col(f"avg_{c}").cast("string")) for c in AVERAGES])
    busier = F.when(F.col("section") == "top_posts", -F.col("comments")).otherwise(-F.col("threads"))
    line = F.struct(order, busier, F.col("item"), F.concat_ws(" | ", what, counts, scores).alias("line"))
    lines = reports.join(titles, [*RUN, "section", "item"], "left").groupBy(*RUN).agg(F.sort_array(F.collect_list(line)).alias("lines"))
    return lines.select(*RUN, F.array_join("lines.line", "\n").alias("text"))
