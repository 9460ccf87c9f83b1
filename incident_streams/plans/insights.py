"""What alerts and sessions tell about incidents: outcomes and numbers of alerts, patterns, and what changed since."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incident_streams.operators import sessions as S
from incident_streams.operators.folds import fold_sessions
from incident_streams.plans.common import incident_events, keyed_clock, keyed_records
from incident_streams.plans.incidents import GAP_MS, DEFAULT_GRACE_MS, _sessions_sql, session_patterns
from incident_streams.plans.reports import FOLLOWUP_GAP_MS, FOLLOWUP_HOLD_MS, MISSING_FOLLOWUP_SQL
from incident_streams.sources.topics import ENVELOPE_SCHEMA, distinct_records, epoch_ms, read_table, utf8_text


def alert_outcomes(spark: SparkSession, tables_dir: str, *, gap_ms: int = FOLLOWUP_GAP_MS,
                   hold_ms: int = FOLLOWUP_HOLD_MS) -> DataFrame:
    """When each key that raised a missing-follow-up alert was next heard of.

    The next record after a session is the first of the key's next session, so
    sessions, not records, are put in order.  Without one, the key stayed silent.
    """
    sessions = S.sessions(keyed_records(spark, tables_dir, "report_records"), ["session_key"], "time_ms", gap_ms)
    following = F.lead("start_ms").over(Window.partitionBy("session_key").orderBy("start_ms"))
    alerts = S.singletons(S.closed(sessions.withColumn("next_ms", following),
                                   keyed_clock(spark, tables_dir, "report_records"), hold_ms))
    return alerts.select("session_key", F.col("start_ms").alias("alert_ms"), "next_ms",
                         (F.col("next_ms") - F.col("start_ms")).alias("delay_ms"))


def retry_hidden_alerts(spark: SparkSession, tables_dir: str, *, gap_ms: int = FOLLOWUP_GAP_MS,
                        hold_ms: int = FOLLOWUP_HOLD_MS) -> DataFrame:
    """Missing follow-ups without an alert, because a retry of the report passed for its follow-up.

    Retries repeat partition, key, value and time of a report under another
    offset.  Only sessions of one instant can consist of them, so each
    instant's records are compared by digest, without gathering them.
    """
    raw = read_table(spark, tables_dir, "report_records", ENVELOPE_SCHEMA).where(F.col("record_key").isNotNull())
    report = F.sha2(F.concat_ws("/", "topic_partition", F.hex("record_key"), F.unix_micros("record_ts"),
                                F.coalesce(F.sha2("record_value", 256), F.lit("null"))), 256)
    records = distinct_records(raw.select("topic", "topic_partition", "record_offset", utf8_text("record_key").alias("session_key"),
                                          epoch_ms("record_ts").alias("time_ms"), report.alias("report")))
    instants = (records.groupBy("session_key", "time_ms").agg(F.count("*").alias("n_records"), F.min("report").alias("a"), F.max("report").alias("b"))
                .where("n_records > 1 and a = b").select("session_key", F.col("time_ms").alias("start_ms"), "n_records"))
    sessions = S.closed(S.sessions(records, ["session_key"], "time_ms", gap_ms), keyed_clock(spark, tables_dir, "report_records"), hold_ms)
    return (sessions.where("start_ms = end_ms").join(instants, ["session_key", "start_ms"])
            .select("session_key", F.col("start_ms").alias("alert_ms"), "n_records"))


def pattern_frequencies(spark: SparkSession, tables_dir: str, *, gap_ms: int = GAP_MS) -> DataFrame:
    """Which sequences of event types incidents go through in a session, and how often."""
    steps = F.array_sort(F.transform(F.map_entries("state"), lambda e: F.struct(e["key"].cast("long").alias("at"), e["value"].alias("type"))))
    pattern = F.array_join(F.transform(steps, lambda e: e["type"].cast("string")), ",")
    return (session_patterns(spark, tables_dir, gap_ms=gap_ms).groupBy(pattern.alias("pattern"))
            .agg(F.count("*").alias("n_sessions"), F.count_distinct("incidence_id").alias("n_incidents"),
                 F.min("start_ms").alias("first_ms"), F.max("end_ms").alias("last_ms")))


# Reference SQL for the jobs above.
_REPORTS = """
r AS (SELECT DISTINCT topic_partition, record_offset, decode(record_key) AS k, epoch_ms(record_ts) AS t, record_value AS v
      FROM report_records WHERE record_key IS NOT NULL)"""

ALERT_OUTCOMES_SQL = "WITH a AS (" + MISSING_FOLLOWUP_SQL + ")," + _REPORTS + """
SELECT a.session_key, a.start_ms AS alert_ms, min(r.t) AS next_ms, min(r.t) - a.start_ms AS delay_ms
FROM a LEFT JOIN r ON r.k = a.session_key AND r.t > a.start_ms GROUP BY a.session_key, a.start_ms"""

RETRY_HIDDEN_ALERTS_SQL = "WITH" + _REPORTS + """,
m AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY k ORDER BY t, topic_partition, record_offset) <= 10000 THEN 0 ELSE 1 END AS opens FROM r),
g AS (SELECT *, sum(opens) OVER (PARTITION BY k ORDER BY t, topic_partition, record_offset) AS g FROM m)
SELECT k AS session_key, min(t) AS alert_ms, count(*) AS n_records FROM g GROUP BY k, g
HAVING count(*) > 1 AND min(t) = max(t) AND count(DISTINCT (topic_partition, coalesce(hex(v), 'null'))) = 1
   AND max(t) + 10000 <= (SELECT max(t) FROM r)"""


REPLAY = ["topic_partition", "record_offset"]


def _typed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = incident_events(spark, tables_dir, columns=["record_ts", "incidence_id", "incidence_type"])
    return events.select("incidence_id", *REPLAY, epoch_ms("record_ts").alias("time_ms"), F.coalesce("incidence_type", F.lit(0)).alias("incidence_type"))


def session_fold(spark: SparkSession, tables_dir: str, *, gap_ms: int = GAP_MS, bucket_ms: int = S.DEFAULT_BUCKET_MS) -> DataFrame:
    """How often which event type directly follows which in each incident session, as a map from ``a>b`` to its count."""
    counts = F.create_map().cast("map<string,bigint>")

    def plus(a: Column, b: Column) -> Column:
        return F.map_zip_with(a, b, lambda _, x, y: F.coalesce(x, F.lit(0).cast("long")) + F.coalesce(y, F.lit(0).cast("long")))

    def value(first: Column, last: Column, before: Column, after: Column, so_far: Column) -> Column:
        step = F.create_map(F.concat(before.cast("string"), F.lit(">"), after.cast("string")), F.lit(1).cast("long"))
        return F.struct(first.alias("first"), last.alias("last"), F.when(before.isNull() | after.isNull(), so_far).otherwise(plus(so_far, step)).alias("counts"))

    nothing = F.lit(None).cast("int")
    folded = fold_sessions(
        _typed_events(spark, tables_dir), ["incidence_id"], "time_ms", gap_ms, REPLAY, F.col("incidence_type"), bucket_ms=bucket_ms,
        start=F.struct(nothing.alias("first"), nothing.alias("last"), counts.alias("counts")),
        adder=lambda a, kind: value(F.coalesce(a["first"], kind), kind, a["last"], kind, a["counts"]),
        merger=lambda a, b: value(F.coalesce(a["first"], b["first"]), F.coalesce(b["last"], a["last"]), a["last"], b["first"], plus(a["counts"], b["counts"])))
    return folded.select("incidence_id", "start_ms", "end_ms", "n_events", F.col("folded.counts").alias("transitions"))


def pattern_matches(spark: SparkSession, tables_dir: str, *, types: Sequence[int] = (0, 1, 2), gap_ms: int = GAP_MS,
                    bucket_ms: int = S.DEFAULT_BUCKET_MS) -> DataFrame:
    """Where incidents go through a sequence of event types within a session; other events may lie in between.

    A match starts at the first event of the first type, and the search goes on
    behind its last event.  A stretch of a session is folded once for each number
    of types met before it, so stretches can be read apart from each other.
    """
    if not types:
        raise ValueError("a pattern needs at least one type")
    sought, last = F.array(*[F.lit(int(t)) for t in types]), len(types) - 1
    no_time, none = F.lit(None).cast("long"), F.array().cast("array<struct<first_ms: bigint, last_ms: bigint>>")

    def at(met: Column, first: Column, done: Column) -> Column:
        return F.struct(met.cast("int").alias("met"), first.alias("first"), done.alias("done"))

    def match(first: Column, last_ms: Column) -> Column:
        return F.struct(first.alias("first_ms"), last_ms.alias("last_ms"))

    def add(so_far: Column, event: Column) -> Column:
        def one(x: Column) -> Column:
            first = F.when(x["met"] == 0, event["time_ms"]).otherwise(x["first"])
            return (F.when(event["incidence_type"] != F.element_at(sought, x["met"] + 1), x)
                    .when(x["met"] == last, at(F.lit(0), no_time, F.concat(x["done"], F.array(match(first, event["time_ms"])))))
                    .otherwise(at(x["met"] + 1, first, x["done"])))
        return F.transform(so_far, one)

    def merge(left: Column, right: Column) -> Column:
        def one(x: Column) -> Column:
            y = F.element_at(right, x["met"] + 1)
            done = F.transform(y["done"], lambda d: match(F.coalesce(d["first_ms"], x["first"]), d["last_ms"]))
            return at(y["met"], F.when(y["met"] > 0, F.coalesce(y["first"], x["first"])), F.concat(x["done"], done))
        return F.transform(left, one)

    folded = fold_sessions(_typed_events(spark, tables_dir), ["incidence_id"], "time_ms", gap_ms, REPLAY, F.struct("time_ms", "incidence_type"),
                           start=F.array(*[at(F.lit(met), no_time, none) for met in range(len(types))]), adder=add, merger=merge, bucket_ms=bucket_ms)
    found = folded.select("incidence_id", "start_ms", F.posexplode(F.element_at("folded", 1)["done"]).alias("_at", "_match"))
    return found.select("incidence_id", "start_ms", (F.col("_at") + 1).cast("long").alias("match_no"), "_match.first_ms", "_match.last_ms")


def gap_alert_counts(spark: SparkSession, tables_dir: str, *, gaps_ms: Sequence[int] = (1_000, 5_000, 10_000, 30_000, 60_000, 300_000)) -> DataFrame:
    """How many sessions and missing-follow-up alerts each candidate gap would give.

    Sessions of the smallest gap are built once; for the others, only the
    pauses between those count.
    """
    wanted = spark.createDataFrame([(int(g),) for g in sorted(set(gaps_ms))], "gap_ms long")
    smallest = S.sessions(keyed_records(spark, tables_dir, "report_records"), ["session_key"], "time_ms", min(gaps_ms))
    order = Window.partitionBy("session_key").orderBy("start_ms")
    pauses = smallest.select("session_key", "n_events", "end_ms", (F.col("start_ms") - F.lag("end_ms").over(order)).alias("before"),
                             (F.lead("start_ms").over(order) - F.col("end_ms")).alias("after"))
    opens = F.coalesce(F.col("before") > F.col("gap_ms"), F.lit(True))
    alone = opens & F.coalesce(F.col("after") > F.col("gap_ms"), F.lit(True)) & (F.col("n_events") == 1)
    alerts = alone & (F.col("end_ms") + F.col("gap_ms") <= keyed_clock(spark, tables_dir, "report_records"))
    per_key = (pauses.withColumn("gap_ms", F.explode(F.array(*[F.lit(int(g)).cast("long") for g in sorted(set(gaps_ms))])))
               .groupBy("gap_ms", "session_key").agg(F.count_if(opens).alias("sessions"), F.count_if(alerts).alias("alerts")))
    counted = per_key.groupBy("gap_ms").agg(F.sum("sessions").alias("n_sessions"), F.sum("alerts").alias("n_alerts"),
                                            F.count_if(F.col("alerts") > 0).alias("n_alert_keys"))
    return wanted.join(counted, "gap_ms", "left").na.fill(0)


def session_state_changes(spark: SparkSession, tables_dir: str, *, since: dict[int, int] | None = None, gap_ms: int = GAP_MS,
                          grace_ms: int = DEFAULT_GRACE_MS) -> DataFrame:
    """Which incident sessions opened, grew or closed since an earlier position in the topic.

    ``since`` has the last offset of each partition that was read by then; by
    default half of its largest one.
    """
    events = incident_events(spark, tables_dir, columns=["record_ts", "incidence_id"])
    if since is None:
        position = events.groupBy("topic_partition").agg((F.max("record_offset") / 2).alias("_read"))
    else:
        position = spark.createDataFrame(list(since.items()), "topic_partition int, _read double")
    events = events.join(F.broadcast(position), "topic_partition", "left").select(
        "incidence_id", epoch_ms("record_ts").alias("time_ms"), F.coalesce(F.col("record_offset") > F.col("_read"), F.lit(True)).cast("long").alias("n_new"))
    sessions = S.sessions(events, ["incidence_id"], "time_ms", gap_ms, sums=["n_new"])
    final = F.col("end_ms") + grace_ms
    now, then = events.select(F.max("time_ms")).scalar(), events.where("n_new = 0").select(F.max("time_ms")).scalar()
    change = F.when(F.col("n_new") == F.col("n_events"), "opened").when(F.col("n_new") > 0, "grown").otherwise("closed")
    changed = sessions.withColumn("closed", final <= now).where((F.col("n_new") > 0) | F.col("closed") & (final > then))
    return changed.select("incidence_id", "start_ms", "end_ms", "n_events", "n_new", change.alias("change"), "closed")


SESSION_FOLD_SQL = _sessions_sql("epoch_ms(record_ts)", GAP_MS) + """,
steps AS (
  SELECT incidence_id, sid, lag(incidence_type) OVER (PARTITION BY incidence_id, sid ORDER BY time_ms, topic_partition, record_offset)
         || '>' || incidence_type AS step FROM tagged),
counted AS (SELECT incidence_id, sid, step, count(*) AS n FROM steps WHERE step IS NOT NULL GROUP BY ALL),
maps AS (SELECT incidence_id, sid, map_from_entries(list((step, n))) AS transitions FROM counted GROUP BY ALL)
SELECT s.incidence_id, s.start_ms, s.end_ms, s.n_events, coalesce(m.transitions, MAP {}) AS transitions
FROM sess s LEFT JOIN maps m USING (incidence_id, sid)"""

GAP_ALERT_COUNTS_SQL = """
WITH rec AS (SELECT DISTINCT topic_partition, record_offset, record_key AS k, epoch_ms(record_ts) AS t
             FROM report_records WHERE record_key IS NOT NULL),
near AS (SELECT k, t, t - lag(t) OVER w AS before, lead(t) OVER w - t AS after FROM rec WINDOW w AS (PARTITION BY k ORDER BY t, topic_partition, record_offset)),
gaps AS (SELECT unnest([1000, 5000, 10000, 30000, 60000, 300000])::BIGINT AS gap_ms),
judged AS (SELECT gap_ms, k, coalesce(before > gap_ms, true) AS opens,
                  coalesce(before > gap_ms, true) AND coalesce(after > gap_ms, true) AND t + gap_ms <= (SELECT max(t) FROM rec) AS alert
           FROM near, gaps)
SELECT gap_ms, count(*) FILTER (opens) AS n_sessions, count(*) FILTER (alert) AS n_alerts, count(DISTINCT k) FILTER (alert) AS n_alert_keys
FROM judged GROUP BY gap_ms"""

SESSION_STATE_CHANGES_SQL = _sessions_sql("epoch_ms(record_ts)", GAP_MS) + """,
cut AS (SELECT topic_partition, max(record_offset) / 2 AS upto FROM rec GROUP BY ALL),
aged AS (SELECT t.*, record_offset > upto AS is_new FROM tagged t JOIN cut USING (topic_partition)),
s AS (SELECT incidence_id, min(time_ms) AS start_ms, max(time_ms) AS end_ms, count(*) AS n_events, count(*) FILTER (is_new) AS n_new
      FROM aged GROUP BY incidence_id, sid),
clocks AS (SELECT max(time_ms) AS now, max(time_ms) FILTER (NOT is_new) AS then_ms FROM aged)
SELECT incidence_id, start_ms, end_ms, n_events, n_new,
       CASE WHEN n_new = n_events THEN 'opened' WHEN n_new > 0 THEN 'grown' ELSE 'closed' END AS change, end_ms + 86395000 <= now AS closed
FROM s, clocks WHERE n_new > 0 OR (end_ms + 86395000 <= now AND end_ms + 86395000 > then_ms)"""
