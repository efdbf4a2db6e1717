"""Reports on what users do across their visits: the channels behind a checkout, and products viewed together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmark.context import read_table
from trailmark.functions.time import utc_date
from trailmark.operators import dedup
from trailmark.operators.chunks import with_chunks
from trailmark.plans.sessions import clicks
from trailmark.plans.visits import AUTOMATED_USERS_SQL, find_automated, plain

DAY_SECONDS = 86_400

CHECKOUT_ATTRIBUTION_SQL = """
WITH c AS (
  SELECT click_id, min(user_id) AS user_id, min(click_ts) AS click_ts, min(page) AS page FROM click_history
  WHERE user_id IS NOT NULL AND CAST(timezone('UTC', click_ts) AS DATE) <> DATE '1970-01-01' GROUP BY 1),
t AS (SELECT c.*, nullif(lower(trim(channel)), '') AS channel FROM c LEFT JOIN click_tags USING (click_id)),
j AS (
  SELECT *, first_value(channel IGNORE NULLS) OVER w AS first_channel,
         last_value(nullif(channel, 'direct') IGNORE NULLS) OVER w AS last_channel
  FROM t WINDOW w AS (PARTITION BY user_id ORDER BY click_ts, click_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT CAST(timezone('UTC', click_ts) AS DATE) AS checkout_date, first_channel,
       CASE WHEN first_channel IS NOT NULL THEN coalesce(last_channel, 'direct') END AS last_channel,
       count(*)::BIGINT AS checkouts
FROM j WHERE split_part(page, '?', 1) = '/checkout' GROUP BY 1, 2, 3"""


def checkout_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkouts per date and the channels that first and last brought the user, however long before.

    Direct visits count as the last channel only if there was no other. Clicks dated 1970-01-01 come from clocks
    that were reset and don't count. A user's history is worked through in chunks: each passes its latest
    channel on to the next, so no task needs all clicks of one user."""
    feed = clicks(spark, data_dir)
    day = utc_date("click_ts", feed.schema["click_ts"].dataType)
    known = feed.where(F.col("user_id").isNotNull() & (day != F.lit("1970-01-01").cast("date")))
    once = dedup.any_per_key(known.select("click_id", "user_id", "click_ts", "page"), ["click_id"])
    tags = read_table(spark, data_dir, "click_tags").select("click_id", F.nullif(plain("channel"), F.lit("")).alias("channel"))
    steps = (once.join(tags, "click_id", "left")
             .select("user_id", "click_ts", "click_id", "channel", day.alias("checkout_date"), F.unix_seconds("click_ts").alias("sec"),
                     F.coalesce(F.substring_index("page", "?", 1) == "/checkout", F.lit(False)).alias("is_checkout"))
             .where("is_checkout OR channel IS NOT NULL"))
    touch = F.struct("click_ts", "click_id", "channel")
    chunks = with_chunks(steps, "user_id", "sec", DAY_SECONDS).withColumns({
        "touch": F.when(F.col("channel").isNotNull(), touch), "sent": F.when(F.col("channel") != "direct", touch)})

    user = Window.partitionBy("user_id")
    carried = (chunks.groupBy("user_id", "_chunk").agg(F.min("touch").alias("first"), F.max("sent").alias("last"))
               .select("user_id", "_chunk", F.min("first").over(user).alias("first"),
                       F.max("last").over(user.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)).alias("before")))
    so_far = Window.partitionBy("user_id", "_chunk").orderBy("click_ts", "click_id").rowsBetween(Window.unboundedPreceding, 0)
    checkouts = (chunks.withColumn("within", F.max("sent").over(so_far)).where("is_checkout")
                 .join(carried, ["user_id", "_chunk"]))
    came = F.struct("first.click_ts", "first.click_id") <= F.struct("click_ts", "click_id")
    first = F.when(F.col("first").isNotNull() & came, F.col("first.channel"))
    last = F.coalesce("within.channel", "before.channel", F.when(first.isNotNull(), F.lit("direct")))
    return (checkouts.groupBy("checkout_date", first.alias("first_channel"), last.alias("last_channel"))
            .agg(F.count(F.lit(1)).alias("checkouts")))


PRODUCTS_VIEWED_TOGETHER_SQL = f"""
WITH a AS ({AUTOMATED_USERS_SQL}),
v AS (
  SELECT DISTINCT user_id, CAST(timezone('UTC', click_ts) AS DATE) AS day, split_part(page, '?', 1) AS product
  FROM click_history WHERE user_id IS NOT NULL AND click_ts IS NOT NULL AND split_part(page, '?', 1) LIKE '/product/%'
  AND user_id NOT IN (SELECT user_id FROM a)),
p AS (
  SELECT v.product, o.product AS other_product, count(*)::BIGINT AS together
  FROM v JOIN v AS o ON v.user_id = o.user_id AND v.day = o.day AND v.product <> o.product GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY product ORDER BY together DESC, other_product) AS rank FROM p)
SELECT product, rank::INTEGER AS rank, other_product, together FROM r WHERE rank <= 10"""


def products_viewed_together(spark: SparkSession, data_dir: str, best: int = 10) -> DataFrame:
    """For every product, the ``best`` others that most users viewed on the same day, for recommendations.

    Automated users are left out: they say nothing about interest, and a crawler that visits the whole catalogue
    in a day would pair every product with every other. Each pair is counted in one direction only and turned
    round after the count."""
    feed = clicks(spark, data_dir)
    product = F.substring_index("page", "?", 1)
    views = (feed.where(F.col("user_id").isNotNull() & F.col("click_ts").isNotNull() & product.startswith("/product/"))
             .select("user_id", utc_date("click_ts", feed.schema["click_ts"].dataType).alias("day"), product.alias("product"))
             .distinct().join(find_automated(feed).select("user_id"), "user_id", "left_anti"))
    pairs = (views.join(views.withColumnRenamed("product", "other_product"), ["user_id", "day"])
             .where("product < other_product").groupBy("product", "other_product").agg(F.count(F.lit(1)).alias("together")))
    both = pairs.unionByName(pairs.select(F.col("other_product").alias("product"), F.col("product").alias("other_product"), "together"))
    order = Window.partitionBy("product").orderBy(F.desc("together"), "other_product")
    return (both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("product", "rank", "other_product", "together"))
