"""Visit reports over the typed click feed: automated users, channels, the way to the checkout, and return.

Sessions follow the 30/120-minute rule of ``trailmark.operators.sessions``. Clicks are reduced to one
row per session or per user and day before anything is joined, so a crawler's clicks never meet in
one task of a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmark.context import checkpoint_root, fresh_table, read_table
from trailmark.functions.time import utc_date
from trailmark.operators import dedup
from trailmark.plans.sessions import SESSIONS_CTE_SQL, clicks, sessions_of
from trailmark.sources import tables

BUSY_HOUR_CLICKS = 20
AUTOMATED_HOURS = 6

# Reference SQL: users with enough busy hours.
AUTOMATED_USERS_SQL = f"""
WITH c AS (SELECT DISTINCT click_id, user_id, click_ts FROM click_history
           WHERE user_id IS NOT NULL AND click_ts IS NOT NULL),
h AS (SELECT user_id, epoch_us(click_ts) // 3600000000 AS hour, count(*) AS n FROM c GROUP BY 1, 2)
SELECT user_id, sum(n)::BIGINT AS clicks, count(*) FILTER (n >= {BUSY_HOUR_CLICKS})::BIGINT AS busy_hours
FROM h GROUP BY 1 HAVING count(*) FILTER (n >= {BUSY_HOUR_CLICKS}) >= {AUTOMATED_HOURS}
"""


def find_automated(feed: DataFrame, min_clicks: int = BUSY_HOUR_CLICKS,
                   min_hours: int = AUTOMATED_HOURS) -> DataFrame:
    """Users with at least ``min_clicks`` clicks in each of at least ``min_hours`` UTC clock hours,
    with all their clicks and the number of those hours. Rows sharing a ``click_id`` count once."""
    known = feed.where("user_id IS NOT NULL AND click_ts IS NOT NULL")
    once = dedup.any_per_key(known.select("click_id", "user_id", "click_ts"), ["click_id"])
    hours = (once.groupBy("user_id", F.floor(F.unix_seconds("click_ts") / 3600).alias("hour"))
             .agg(F.count(F.lit(1)).alias("n")))
    return (hours.groupBy("user_id")
            .agg(F.sum("n").alias("clicks"), F.count_if(F.col("n") >= min_clicks).alias("busy_hours"))
            .where(F.col("busy_hours") >= min_hours))


def activity_by_user_kind(feed: DataFrame, automated: DataFrame) -> DataFrame:
    """Per user and UTC date: sessions begun, active minutes, and whether the user is automated."""
    days = (sessions_of(feed, start_col="session_start")
            .groupBy("user_id", utc_date("click_ts", feed.schema["click_ts"].dataType).alias("activity_date"))
            .agg(F.count_if("session_start").alias("sessions"), F.sum("active_minutes").alias("active_minutes")))
    flags = automated.select("user_id", F.lit(True).alias("automated"))
    return days.join(flags, "user_id", "left").withColumn("automated", F.coalesce("automated", F.lit(False)))


def sessions_per_day_by_kind(activity: DataFrame) -> DataFrame:
    """Sessions per UTC date of their first click, with and without those of automated users."""
    people = F.when(~F.col("automated"), F.col("sessions")).otherwise(0)
    return (activity.where("sessions > 0").groupBy(F.col("activity_date").alias("session_date"))
            .agg(F.sum("sessions").alias("sessions"), F.sum(people).alias("sessions_without_automated")))


def automated_users(spark: SparkSession, data_dir: str, users_table: str | None = None,
                    activity_table: str | None = None, per_day_table: str | None = None) -> DataFrame:
    """Store the automated users and two reports, and return the users.

    ``activity_table`` holds the time per user and date, where the flag ``automated`` tells users to
    leave out; ``per_day_table`` holds the sessions per day with and without them. Existing tables of
    these names are replaced; without names, new tables are made."""
    feed = clicks(spark, data_dir)
    users_table = users_table or fresh_table("automated_users")
    activity_table = activity_table or fresh_table("user_activity")
    tables.overwrite_table(find_automated(feed), users_table)
    tables.overwrite_table(activity_by_user_kind(feed, spark.table(users_table)), activity_table)
    tables.overwrite_table(sessions_per_day_by_kind(spark.table(activity_table)),
                           per_day_table or fresh_table("sessions_per_day_by_kind"))
    return spark.table(users_table).select("user_id", "clicks", "busy_hours")


# --- channels -------------------------------------------------------------------------------

SESSIONS_PER_CHANNEL_SQL = SESSIONS_CTE_SQL.format(gap=30, cap=120, unit=60) + """,
s AS (
  SELECT min(click_ts) AS begun, max(click_id) FILTER (opens) AS click_id, count(*) AS clicks,
         sum(active) AS active
  FROM sessions GROUP BY session_id),
t AS (
  SELECT click_id, min(lower(trim(channel))) AS channel, min(lower(trim(device))) AS device
  FROM click_tags GROUP BY 1)
SELECT CAST(timezone('UTC', begun) AS DATE) AS session_date, channel, device,
       count(*)::BIGINT AS sessions, sum(clicks)::BIGINT AS clicks, sum(active)::BIGINT AS active_minutes
FROM s LEFT JOIN t USING (click_id) GROUP BY 1, 2, 3"""


def plain(label: str) -> Column:
    """A label in lower case without outer spaces."""
    return F.lower(F.trim(label))


def sessions_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, clicks and active minutes per start date, channel and device. The tag of a session's
    opening click decides; a missing tag gives nulls, which are a group of their own."""
    feed = clicks(spark, data_dir)
    visits = (sessions_of(feed, start_col="session_start").groupBy("session_id")
              .agg(F.min("click_ts").alias("begun"), F.max(F.when(F.col("session_start"), F.col("click_id"))).alias("click_id"),
                   F.count(F.lit(1)).alias("clicks"), F.sum("active_minutes").alias("active_minutes")))
    tags = (read_table(spark, data_dir, "click_tags").groupBy("click_id")
            .agg(F.min(plain("channel")).alias("channel"), F.min(plain("device")).alias("device")))
    return (visits.join(tags, "click_id", "left")
            .groupBy(utc_date("begun", feed.schema["click_ts"].dataType).alias("session_date"), "channel", "device")
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("clicks").alias("clicks"),
                 F.sum("active_minutes").alias("active_minutes")))


# --- the way to the checkout ----------------------------------------------------------------

CHECKOUT_FUNNEL_SQL = SESSIONS_CTE_SQL.format(gap=30, cap=120, unit=60) + """,
steps AS (SELECT session_id, row(click_ts, click_id) AS place, split_part(page, '?', 1) AS path FROM sessions),
views AS (SELECT session_id, min(place) AS place FROM steps WHERE path LIKE '/product/%' GROUP BY 1),
carts AS (SELECT session_id, min(steps.place) AS place FROM steps JOIN views USING (session_id)
          WHERE path = '/cart' AND steps.place > views.place GROUP BY 1),
checkouts AS (SELECT DISTINCT session_id FROM steps JOIN carts USING (session_id)
              WHERE path = '/checkout' AND steps.place > carts.place),
begun AS (SELECT session_id, min(click_ts) AS click_ts FROM sessions GROUP BY 1)
SELECT CAST(timezone('UTC', click_ts) AS DATE) AS session_date, count(*)::BIGINT AS sessions,
       count(views.place)::BIGINT AS viewed, count(carts.place)::BIGINT AS carted,
       count(checkouts.session_id)::BIGINT AS checked_out
FROM begun LEFT JOIN views USING (session_id) LEFT JOIN carts USING (session_id)
LEFT JOIN checkouts USING (session_id) GROUP BY 1"""


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per start date: sessions, those that view a product, that open the cart later on, and that reach
    the checkout after that.

    The first view and the last checkout of a session are plain aggregates. A session checks out if one
    of its cart clicks lies between the two, so its clicks need not be gathered or sorted."""
    feed = clicks(spark, data_dir)
    checkpoint_root(spark)
    path = F.substring_index("page", "?", 1)
    steps = sessions_of(feed, active_col=None).select(
        "session_id", "click_ts", F.struct("click_ts", "click_id").alias("at"),
        F.when(path.startswith("/product/"), "view").when(path == "/cart", "cart")
        .when(path == "/checkout", "checkout").alias("step")).checkpoint(eager=True)

    def of(step: str) -> Column:
        return F.when(F.col("step") == step, F.col("at"))

    visits = steps.groupBy("session_id").agg(
        F.min("click_ts").alias("begun"), F.min(of("view")).alias("first_view"),
        F.max(of("cart")).alias("last_cart"), F.max(of("checkout")).alias("last_checkout"))
    between = (steps.where("step = 'cart'").select("session_id", "at").distinct()
               .join(visits.where("last_checkout > first_view"), "session_id")
               .where("at > first_view AND at < last_checkout")
               .select("session_id", F.lit(True).alias("checked_out")).distinct())
    return (visits.join(between, "session_id", "left")
            .groupBy(utc_date("begun", feed.schema["click_ts"].dataType).alias("session_date"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.count("first_view").alias("viewed"),
                 F.count_if(F.col("last_cart") > F.col("first_view")).alias("carted"),
                 F.count("checked_out").alias("checked_out")))


# --- returning users ------------------------------------------------------------------------

USER_RETENTION_SQL = """
WITH w AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', click_ts)) AS DATE) AS week
  FROM click_history
  WHERE user_id IS NOT NULL AND CAST(timezone('UTC', click_ts) AS DATE) <> DATE '1970-01-01'),
c AS (SELECT user_id, week, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM w),
n AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM c GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_since, count(*)::BIGINT AS active_users,
       cohort_users::BIGINT AS cohort_users, count(*) / cohort_users AS retention
FROM c JOIN n USING (cohort_week) GROUP BY cohort_week, week, cohort_users"""


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users who first came in a week, how many come in each later week; weeks begin on Monday, UTC.

    A user is reduced to the set of weeks with a click, so that the only wide step moves a few dates for
    each user. Clicks dated 1970-01-01 come from clocks that were reset and don't count."""
    feed = clicks(spark, data_dir).where("user_id IS NOT NULL")
    day = utc_date("click_ts", feed.schema["click_ts"].dataType)
    monday = F.date_sub(day, F.weekday(day))
    weeks = (feed.where(day != F.lit("1970-01-01").cast("date")).groupBy("user_id")
             .agg(F.collect_set(monday).alias("weeks")).select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")))
    since = F.floor(F.date_diff("week", "cohort_week") / 7).cast("int")
    active = weeks.groupBy("cohort_week", since.alias("weeks_since")).agg(F.count(F.lit(1)).alias("active_users"))
    # In their first week all users of a cohort are active.
    whole = Window.partitionBy("cohort_week")
    return (active.withColumn("cohort_users", F.max(F.when(F.col("weeks_since") == 0, F.col("active_users"))).over(whole))
            .withColumn("retention", F.col("active_users") / F.col("cohort_users")))
