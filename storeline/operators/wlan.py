"""Access-point status from captured controller walks.

Input ``walk``: ``poll_id, controller, polled_at, metric, pos, value`` where
metric ``name`` and ``status`` rows at the same ``(poll_id, pos)`` belong to
one access point.  Rows equal in ``(metric, poll_id, pos)`` are copies.

Plan shape:

1. One shuffle pivots names and statuses per ``(poll_id, pos)`` (copies merge
   in the map-side partial aggregate).
2. Sites are assigned once per distinct AP name with an equi-join of every
   name prefix against the sites' ``match_prefix`` (a literal, case-sensitive
   prefix test with no wildcard); the resulting name -> sites mapping is
   joined back to the positions.
3. Per-site counts group by ``(poll_id, site)``; the offline list is built
   from ``(pos, name)`` pairs sorted inside each group, so the walk order
   survives distribution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline.functions.text import utc_date
from storeline.operators.common import ordered_join, with_every

OFFLINE_STATUS = "2"


def pivot_walk(walk: DataFrame) -> DataFrame:
    """One row per ``(poll_id, pos)``: ``controller, polled_at, ap_name, status``."""
    is_name = F.col("metric") == F.lit("name")
    is_status = F.col("metric") == F.lit("status")
    return walk.groupBy("poll_id", "pos").agg(
        F.max("controller").alias("controller"),
        F.max("polled_at").alias("polled_at"),
        F.max(F.when(is_name, F.col("value"))).alias("ap_name"),
        F.max(F.when(is_status, F.col("value"))).alias("status"))


def name_prefixes(name):
    """All non-empty prefixes of ``name`` (empty array for an empty or null name)."""
    lengths = F.when(F.length(name) > 0, F.sequence(F.lit(1), F.length(name))).otherwise(F.array())
    return F.transform(lengths, lambda n: F.substring(name, 1, n))


def site_mapping(names: DataFrame, sites: DataFrame) -> DataFrame:
    """``ap_name -> sites``: site names, in ``site_order``, whose ``match_prefix`` starts the name.

    Every prefix of each distinct name is equi-joined with the site prefixes
    (broadcast after a size check), so no name is compared with every site.
    """
    site_keys = sites.select(
        F.col("match_prefix").alias("prefix"), "site_order", "site")
    exploded = names.select("ap_name", F.explode_outer(name_prefixes(F.col("ap_name"))).alias("prefix"))
    site = F.when(F.col("site").isNotNull(), F.struct("site_order", "site"))
    return (exploded.join(site_keys, "prefix", "left")
            .groupBy("ap_name")
            .agg(F.array_sort(F.collect_set(site)).alias("site_list"))
            .select("ap_name", F.transform("site_list", lambda s: s["site"]).alias("sites")))


def assign_sites(positions: DataFrame, sites: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Add ``sites`` (in ``site_order``; empty when none) to rows carrying ``ap_name``.

    Names repeat in every poll, so sites are worked out once per distinct
    name; the mapping grows with the number of access points, not polls, and
    adaptive execution broadcasts it when its measured size is small.
    ``names`` are the distinct names where they can be had without working
    out the positions a second time; further names do no harm.
    """
    if names is None:
        names = positions.where(F.col("ap_name").isNotNull()).select("ap_name").distinct()
    mapping = site_mapping(names, sites)
    joined = positions.join(mapping, "ap_name", "left")
    return (joined.withColumn("sites", F.coalesce(F.col("sites"), F.array().cast("array<string>")))
            .select(*positions.columns, "sites"))


def per_site(rows: DataFrame) -> DataFrame:
    """The rows of :func:`assign_sites`, once for each of their sites, as ``site``.

    The outer explode keeps the join with the mapping an outer one, of which
    only the mapping can be broadcast.  Of an inner join Spark may broadcast
    the positions of all polls, whose compressed files look small.
    """
    return rows.withColumn("site", F.explode_outer("sites")).where(F.col("site").isNotNull())


def ap_status_rows(walk: DataFrame, sites: DataFrame) -> DataFrame:
    """Every access point in every poll with status, offline flag and sites."""
    positions = pivot_walk(walk)
    return (assign_sites(positions.where(F.col("ap_name").isNotNull()), sites)
            .withColumn("offline", F.coalesce(F.col("status") == F.lit(OFFLINE_STATUS), F.lit(False)))
            .select("poll_id", "pos", "controller", "polled_at", "ap_name", "status", "offline", "sites"))


def polls(walk: DataFrame) -> DataFrame:
    """Every poll of the walk with its controller and time."""
    return walk.groupBy("poll_id").agg(F.max("controller").alias("controller"),
                                       F.max("polled_at").alias("polled_at"))


def site_status(walk: DataFrame, sites: DataFrame) -> DataFrame:
    """Per poll and site: online and offline counts and the ordered offline list.

    Every poll of the walk is paired with every site, so empty sites report
    zeros; the (size-checked) site list is exploded per poll, with no join.
    """
    rows = ap_status_rows(walk, sites)
    site_info = sites.select("site", "strip_text")
    per_ap = per_site(rows).select("poll_id", "pos", "ap_name", "offline", "site").join(site_info, "site")
    stripped = F.replace(F.col("ap_name"), F.col("strip_text"), F.lit(""))
    grid = (with_every(polls(walk).select("poll_id", "polled_at"), sites, F.col("site"), "site")
            .select("poll_id", "site", "polled_at",
                    F.lit(None).cast("bigint").alias("pos"), F.lit(None).cast("string").alias("text"),
                    F.lit(None).cast("boolean").alias("offline")))
    members = per_ap.select("poll_id", "site", F.lit(None).cast("timestamp").alias("polled_at"),
                            "pos", stripped.alias("text"), "offline")
    counted = grid.unionByName(members).groupBy("poll_id", "site").agg(
        F.max("polled_at").alias("polled_at"),
        F.count("pos").alias("aps"),
        F.count_if(F.col("offline")).alias("offline"),
        F.collect_list(F.when(F.col("offline"), F.struct("pos", "text"))).alias("down"))
    return counted.select(
        "poll_id", "polled_at", "site",
        (F.col("aps") - F.col("offline")).alias("online"),
        "offline",
        ordered_join(F.col("down")).alias("offline_aps"))


def recipient_sites(recipients: DataFrame, sites: DataFrame) -> DataFrame:
    """Sites of each recipient: all sites when any of its rows has no site.

    Named sites are an equi-join with the site list; recipients of all sites
    get the whole (size-checked) site list exploded, with no join.
    """
    distinct = recipients.dropDuplicates(["recipient", "site"])
    all_sites = (distinct.groupBy("recipient")
                 .agg(F.max(F.col("site").isNull()).alias("all_sites")))
    named = (distinct.where(F.col("site").isNotNull())
             .join(all_sites.where(~F.col("all_sites")), "recipient")
             .join(sites.select("site", "site_order"), "site")
             .select("recipient", "site", "site_order"))
    everything = with_every(all_sites.where(F.col("all_sites")).select("recipient"), sites,
                            F.struct("site_order", "site"), "s")
    return named.unionByName(everything.select("recipient", F.col("s.site").alias("site"),
                                               F.col("s.site_order").alias("site_order")))


def status_alerts(status: DataFrame, recipients: DataFrame, sites: DataFrame) -> DataFrame:
    """One message per poll and recipient: the poll time once, then one line per site."""
    targets = recipient_sites(recipients, sites)
    line = F.format_string("%s: online %d, offline %d, offline APs: %s",
                           F.col("site"), F.col("online"), F.col("offline"), F.col("offline_aps"))
    per_site = status.join(targets, "site").select(
        "poll_id", "recipient", "polled_at",
        F.struct("site_order", F.col("site"), line.alias("line")).alias("block"))
    grouped = per_site.groupBy("poll_id", "recipient").agg(
        F.max("polled_at").alias("polled_at"),
        F.array_sort(F.collect_list("block")).alias("blocks"))
    header = F.concat(F.lit("AP status at "), F.date_format("polled_at", "yyyy-MM-dd HH:mm:ss XXX"))
    return grouped.select(
        "poll_id", "recipient",
        F.transform("blocks", lambda b: b["site"]).alias("sites"),
        F.concat_ws("\n", header, F.array_join(F.transform("blocks", lambda b: b["line"]), "\n"))
        .alias("content"))


def ap_poll_states(walk: DataFrame) -> DataFrame:
    """One row per (controller, ap_name, poll_id): the AP is offline if any position is.

    Grouping hashes on all three keys: many access points can share one
    default name, and the per-poll reduction must not gather such a name's
    rows in one task.  What follows per access point sees at most one row per
    poll.
    """
    positions = pivot_walk(walk).where(F.col("ap_name").isNotNull())
    offline = F.coalesce(F.col("status") == F.lit(OFFLINE_STATUS), F.lit(False))
    return (positions.select("controller", "ap_name", "poll_id", "polled_at", offline.alias("offline"))
            .groupBy("controller", "ap_name", "poll_id")
            .agg(F.max("polled_at").alias("polled_at"), F.max("offline").alias("offline")))


def availability_by_ap(walk: DataFrame) -> DataFrame:
    """Per access point: polls seen, polls offline, offline share, first and last offline time."""
    states = ap_poll_states(walk)
    down_at = F.when(F.col("offline"), F.col("polled_at"))
    out = states.groupBy("controller", "ap_name").agg(
        F.count(F.lit(1)).alias("polls_seen"),
        F.count_if(F.col("offline")).alias("polls_offline"),
        F.min(down_at).alias("first_offline_at"),
        F.max(down_at).alias("last_offline_at"))
    return out.select("controller", "ap_name", "polls_seen", "polls_offline",
                      (F.col("polls_offline") / F.col("polls_seen")).alias("offline_share"),
                      "first_offline_at", "last_offline_at")


def controller_polls(walk: DataFrame) -> DataFrame:
    """Every poll of every controller with its time: ``controller, poll_id, polled_at``."""
    return walk.groupBy("controller", "poll_id").agg(F.max("polled_at").alias("polled_at"))


def poll_sequence(polls: DataFrame) -> DataFrame:
    """Number each controller's polls in time order (then poll id): ``controller, poll_id, seq``.

    The window holds one row per poll of a controller, a table that grows
    with time (six polls an hour), not with the number of access points.
    """
    order = Window.partitionBy("controller").orderBy("polled_at", "poll_id")
    return polls.select("controller", "poll_id", F.row_number().over(order).alias("seq"))


def episodes_from_states(states: DataFrame, polls: DataFrame) -> DataFrame:
    """Outage episodes from per-access-point poll states and the controllers' polls.

    ``states``: ``controller, ap_name, poll_id, polled_at, offline``;
    ``polls``: ``controller, poll_id, polled_at``.  Gaps and islands: within
    one access point's offline polls, ``seq`` minus the running row number is
    constant exactly along a run of consecutive polls of its controller.
    """
    down = states.where(F.col("offline")).select("controller", "ap_name", "poll_id", "polled_at")
    numbered = down.join(poll_sequence(polls), ["controller", "poll_id"])
    run = Window.partitionBy("controller", "ap_name").orderBy("seq")
    islands = numbered.withColumn("island", F.col("seq") - F.row_number().over(run))
    return islands.groupBy("controller", "ap_name", "island").agg(
        F.min("polled_at").alias("started_at"),
        F.max("polled_at").alias("ended_at"),
        F.count(F.lit(1)).alias("polls")).drop("island")


def offline_episodes(walk: DataFrame) -> DataFrame:
    """Maximal runs of consecutive polls of a controller in which an AP is present and offline."""
    return episodes_from_states(ap_poll_states(walk), controller_polls(walk))


def site_daily_availability(status: DataFrame) -> DataFrame:
    """Per site and calendar date: polls, mean online and offline, worst offline."""
    return status.groupBy("site", utc_date(F.col("polled_at")).alias("poll_date")).agg(
        F.count(F.lit(1)).alias("polls"),
        F.avg("online").alias("avg_online"),
        F.avg("offline").alias("avg_offline"),
        F.max("offline").alias("max_offline"))


def poll_integrity(walk: DataFrame, sites: DataFrame) -> DataFrame:
    """Per poll: names, statuses, names without status, unmatched names, repeated rows."""
    # Names come from the walk's rows, where each task ships a name once, whatever the number of polls.
    names = (walk.where((F.col("metric") == F.lit("name")) & F.col("value").isNotNull())
             .select(F.col("value").alias("ap_name")).distinct())
    positions = pivot_walk(walk).select("poll_id", "ap_name", F.col("status").isNotNull().alias("has_status"))
    named = F.col("ap_name").isNotNull()
    per_poll = assign_sites(positions, sites, names).groupBy("poll_id").agg(
        F.count("ap_name").alias("names"),
        F.count_if("has_status").alias("statuses"),
        F.count_if(named & ~F.col("has_status")).alias("missing_statuses"),
        F.count_if(named & (F.size("sites") == 0)).alias("unmatched_names"))
    # Repeats are counted first, so that the distinct rows need no shuffle of their own.
    # They hold the controller and time of the poll, which so need not travel with each position.
    # Grouped by both first, the rows need no sorting for the greatest text.
    raw = (walk.groupBy(*walk.columns).count()
           .groupBy("poll_id", "controller", "polled_at").agg(F.sum(F.col("count") - 1).alias("repeated"))
           .groupBy("poll_id").agg(
               F.max("controller").alias("controller"),
               F.max("polled_at").alias("polled_at"),
               F.sum("repeated").alias("repeated_rows")))
    return (per_poll.join(raw, "poll_id")
            .select("poll_id", "controller", "polled_at", "names", "statuses", "missing_statuses",
                    "unmatched_names",
                    "repeated_rows"))


def flapping(walk: DataFrame) -> DataFrame:
    """Per access point and calendar date: polls seen, offline polls and state changes.

    A state change is a poll whose offline flag differs from the access
    point's previous poll in which it was present (ordered by time, then poll
    id); it counts on the date of the later poll.  Rows stay partitioned by
    ``(controller, ap_name)`` from :func:`ap_poll_states`, so the window and
    the aggregate need no new shuffle.
    """
    states = ap_poll_states(walk)
    order = Window.partitionBy("controller", "ap_name").orderBy("polled_at", "poll_id")
    previous = F.lag("offline").over(order)
    changed = F.coalesce(previous != F.col("offline"), F.lit(False))
    return (states.withColumn("changed", changed)
            .groupBy("controller", "ap_name", utc_date(F.col("polled_at")).alias("poll_date"))
            .agg(F.count(F.lit(1)).alias("polls_seen"),
                 F.count_if(F.col("offline")).alias("offline_polls"),
                 F.count_if(F.col("changed")).alias("state_changes")))
