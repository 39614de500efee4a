"""Batch jobs over the queue feed (``feed_messages``).

Each job reads the whole feed, decodes payloads in quarantine mode (rejected
payloads are left out, every delivered row counts, redeliveries included) and
returns a DataFrame. Only the columns a job needs survive to the JSON parse:
Catalyst prunes the ``from_json`` schema and the unused field extractions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentflow.functions import batch_time as bt
from incidentflow.functions.packed import indexed_entries, piece_value, pieces, value_at
from incidentflow.functions.status import counts_as_stolen_or_unknown, stolen_or_unknown
from incidentflow.functions.text import decode_utf8, scrub_nan_literal, scrub_nan_token
from incidentflow.functions.json_decode import field_names
from incidentflow.operators.partitioning import dealt, feed_partitions
from incidentflow.operators.ranking import count_by, top_n_per_group
from incidentflow.operators.sketches import approx_distinct, approx_distinct_by, approx_quantiles, heavy_hitters
from incidentflow.schema import INCIDENT_FIELDS, PARTICIPANT_FIELDS
from incidentflow.sources.feed import TEXT_COL, decode_messages, payload_health, rejected_messages, with_decoded_payload
from incidentflow.sources import tables as stored
from incidentflow.workspace import new_job_dir

TOP_N = 10


def read_feed(spark: SparkSession, tables: str) -> DataFrame:
    """The feed, in as many partitions as the session's ``incidentflow.feed.partitions`` says."""
    return dealt(stored.read_feed(spark, tables), feed_partitions(spark))


def incidents(
    spark: SparkSession, tables: str, keep=("message_id", "publish_time"), fields: tuple[str, ...] | None = None
) -> DataFrame:
    """Decoded incidents of the whole feed (all fields, or only ``fields``);
    undecodable payloads left out."""
    return decode_messages(read_feed(spark, tables), on_error="quarantine", keep=tuple(keep), fields=fields)


def with_batch(df: DataFrame, ts: str = "publish_time") -> DataFrame:
    """Add ``batch_end`` (epoch s) and its text ``time`` for the hourly batch of ``ts``."""
    end = bt.batch_end_seconds(F.col(ts))
    return df.withColumn("batch_end", end).withColumn("time", bt.format_batch_time(F.col("batch_end")))


# Text views of the payload -------------------------------------------------------


def decode_utf8_text(spark: SparkSession, tables: str) -> DataFrame:
    return read_feed(spark, tables).select("message_id", decode_utf8(F.col("payload")).alias("text"))


def nan_token_scrubbed(spark: SparkSession, tables: str) -> DataFrame:
    return read_feed(spark, tables).select("message_id", scrub_nan_token(decode_utf8(F.col("payload"))).alias("text"))


def nan_literal_scrubbed(spark: SparkSession, tables: str) -> DataFrame:
    return read_feed(spark, tables).select(
        "message_id", scrub_nan_literal(decode_utf8(F.col("payload"))).alias("text")
    )


def parsed_incidents(spark: SparkSession, tables: str) -> DataFrame:
    """Typed incidents with message_id and publish_time, decoded in one pass that also
    sets rejected payloads aside: both land in one table partitioned by ``outcome``,
    and the decoded partition is read back."""
    location = new_job_dir(spark, "parsed_feed")
    decoded = with_decoded_payload(read_feed(spark, tables))
    outcome = F.when(F.col("reject_reason").isNull(), F.lit("decoded")).otherwise(F.lit("rejected"))
    routed = decoded.select(
        "message_id",
        "publish_time",
        F.when(F.col("reject_reason").isNotNull(), F.col("payload")).alias("payload"),
        "reject_reason",
        *INCIDENT_FIELDS,
        outcome.alias("outcome"),
    )
    routed.write.partitionBy("outcome").parquet(location)
    stored = spark.read.schema(routed.schema).parquet(location)
    return stored.where(F.col("outcome") == "decoded").select("message_id", "publish_time", *INCIDENT_FIELDS)


def quarantined_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected messages as received, written to quarantine and read back from it."""
    location = new_job_dir(spark, "quarantine")
    rejected = rejected_messages(read_feed(spark, tables)).select(
        "message_id", "publish_time", "producer", "payload", "reason"
    )
    rejected.write.mode("overwrite").parquet(location)
    return spark.read.schema(rejected.schema).parquet(location)


def decode_failures_by_producer(spark: SparkSession, tables: str) -> DataFrame:
    health = payload_health(read_feed(spark, tables))
    return health.groupBy("producer").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("rejected"), 1)).alias("rejected"),
        F.count(F.when(~F.col("valid_utf8"), 1)).alias("invalid_utf8"),
    )


def decode_trend_by_producer(spark: SparkSession, tables: str) -> DataFrame:
    """Per producer and UTC arrival day: messages, rejected payloads and invalid UTF-8,
    to spot a producer that starts sending bad messages."""
    health = payload_health(read_feed(spark, tables)).withColumn("day", bt.utc_date(F.col("publish_time")))
    return health.groupBy("producer", "day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("rejected"), 1)).alias("rejected"),
        F.count(F.when(~F.col("valid_utf8"), 1)).alias("invalid_utf8"),
    )


# Batch time ----------------------------------------------------------------------


def _batch_text(spark: SparkSession, tables: str, fmt, name: str) -> DataFrame:
    feed = read_feed(spark, tables)
    return feed.select("message_id", fmt(bt.batch_end_seconds(F.col("publish_time"))).alias(name))


def batch_dates(spark: SparkSession, tables: str) -> DataFrame:
    return _batch_text(spark, tables, bt.format_batch_date, "batch_date")


def batch_hours(spark: SparkSession, tables: str) -> DataFrame:
    return _batch_text(spark, tables, bt.format_batch_hour, "batch_hour")


def batch_times(spark: SparkSession, tables: str) -> DataFrame:
    return _batch_text(spark, tables, bt.format_batch_time, "batch_time")


# Counts and rankings -------------------------------------------------------------


def state_counts(spark: SparkSession, tables: str) -> DataFrame:
    return count_by(incidents(spark, tables, keep=(), fields=("state",)), "state")


def city_counts(spark: SparkSession, tables: str) -> DataFrame:
    return count_by(incidents(spark, tables, keep=(), fields=("city_or_county",)), "city_or_county")


def field_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Records per value of ``state`` and of ``city_or_county``, as ``(field, key, count)``."""
    decoded = incidents(spark, tables, keep=(), fields=("state", "city_or_county"))
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("key")) for f in ("state", "city_or_county")])
    exploded = decoded.select(F.explode(pairs).alias("_p")).select("_p.field", "_p.key")
    return count_by(exploded, "field", "key")


def leaderboard(spark: SparkSession, tables: str, n: int = TOP_N) -> DataFrame:
    """The N states and the N cities with the most records, ranked per field."""
    return top_n_per_group(field_counts(spark, tables), "field", "key", n).select("field", "rank", "key", "count")


def hourly_state_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Full per-state counts of each hourly batch, stamped with the batch time."""
    decoded = with_batch(incidents(spark, tables, keep=("publish_time",), fields=("state",)))
    return count_by(decoded, "time", "state").select("state", "count", "time")


def top_states_per_batch(spark: SparkSession, tables: str, n: int = TOP_N) -> DataFrame:
    counts = hourly_state_counts(spark, tables)
    return top_n_per_group(counts, "time", "state", n).select("time", "rank", "state", "count")


def top_cities_per_state(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    decoded = incidents(spark, tables, keep=(), fields=("state", "city_or_county"))
    counts = count_by(decoded, "state", "city_or_county")
    return top_n_per_group(counts, "state", "city_or_county", n).select("state", "rank", "city_or_county", "count")


def hot_key_share(spark: SparkSession, tables: str) -> DataFrame:
    """Per hourly batch, its largest state and that state's share of the batch's
    records: the skew that sizes partitions and drives top-N truncation."""
    counts = hourly_state_counts(spark, tables)
    top = top_n_per_group(counts, "time", "state", 1)
    totals = counts.groupBy("time").agg(F.sum("count").cast("long").alias("records"))
    return top.join(totals, "time").select(
        "time",
        "records",
        F.col("state").alias("top_state"),
        F.col("count").alias("top_count"),
        (F.col("count") / F.col("records")).alias("share"),
    )


def batch_vs_all_gap(spark: SparkSession, tables: str, n: int = TOP_N) -> DataFrame:
    """Exact per-state totals against the lower bound that per-batch top-N lists give."""
    counts = hourly_state_counts(spark, tables)
    ranked = counts.withColumn(
        "_rank",
        F.row_number().over(Window.partitionBy("time").orderBy(F.col("count").desc(), F.col("state").asc_nulls_first())),
    )
    per_state = ranked.groupBy("state").agg(
        F.sum("count").cast("long").alias("exact"),
        F.sum(F.when(F.col("_rank") <= n, F.col("count")).otherwise(F.lit(0))).cast("long").alias("truncated"),
    )
    return per_state.withColumn("gap", F.col("exact") - F.col("truncated"))


# Gun status ----------------------------------------------------------------------


def status_matches(spark: SparkSession, tables: str) -> DataFrame:
    decoded = incidents(spark, tables, keep=("message_id",), fields=("incident_id", "gun_stolen"))
    return decoded.where(stolen_or_unknown(F.col("gun_stolen"), final_break=True)).select("message_id", "incident_id", "gun_stolen")


def stolen_or_unknown_count(spark: SparkSession, tables: str) -> DataFrame:
    decoded = incidents(spark, tables, keep=(), fields=("incident_id", "gun_stolen"))
    hit = counts_as_stolen_or_unknown(F.col("incident_id"), F.col("gun_stolen"))
    return decoded.agg(F.count(F.when(hit, 1)).alias("count"))


def stolen_or_unknown_by_state(spark: SparkSession, tables: str) -> DataFrame:
    decoded = incidents(spark, tables, keep=(), fields=("incident_id", "gun_stolen", "state"))
    hit = counts_as_stolen_or_unknown(F.col("incident_id"), F.col("gun_stolen"))
    per_state = decoded.groupBy("state").agg(
        F.count(F.when(hit, 1)).alias("count"), F.count(F.lit(1)).alias("total")
    )
    return per_state.where(F.col("count") > 0)


def gun_status_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    """Guns and incidents per status of the unpacked ``gun_stolen`` lists.

    Each row contributes its distinct statuses with their multiplicity, so one
    explode and one aggregation give both measures.
    """
    decoded = incidents(spark, tables, keep=(), fields=("gun_stolen",)).where(F.col("gun_stolen").isNotNull())
    statuses = F.transform(pieces(F.col("gun_stolen")), piece_value)
    per_row = decoded.select(statuses.alias("_s")).select(
        F.explode(
            F.transform(
                F.array_distinct("_s"),
                lambda s: F.struct(
                    s.alias("status"), F.size(F.filter("_s", lambda x: x.eqNullSafe(s))).alias("guns")
                ),
            )
        ).alias("_e")
    )
    return per_row.groupBy(F.col("_e.status").alias("status")).agg(
        F.sum("_e.guns").cast("long").alias("guns"), F.count(F.lit(1)).alias("incidents")
    )


# Other packed fields ---------------------------------------------------------------


def characteristics_counts(spark: SparkSession, tables: str) -> DataFrame:
    decoded = incidents(spark, tables, keep=(), fields=("incident_characteristics",))
    exploded = decoded.select(F.explode(F.array_distinct(pieces(F.col("incident_characteristics")))).alias("characteristic"))
    return exploded.groupBy("characteristic").agg(F.count(F.lit(1)).alias("records"))


def participant_rows(spark: SparkSession, tables: str) -> DataFrame:
    """One row per decoded record and participant index found in any packed field."""
    decoded = incidents(spark, tables, keep=("message_id",), fields=tuple(PARTICIPANT_FIELDS))
    entries = {f: indexed_entries(F.col(f)) for f in PARTICIPANT_FIELDS}
    staged = decoded.select("message_id", *[entries[f].alias(f"_{f}") for f in PARTICIPANT_FIELDS])
    all_idx = F.array_distinct(F.flatten(F.array(*[F.col(f"_{f}.idx") for f in PARTICIPANT_FIELDS])))
    exploded = staged.select("*", F.explode(all_idx).alias("idx")).where(F.col("idx").isNotNull())
    values = {f: value_at(F.col(f"_{f}"), F.col("idx")) for f in PARTICIPANT_FIELDS}
    age = values["participant_age"]
    return exploded.select(
        "message_id",
        "idx",
        F.when(age.rlike(r"^[0-9]+\z"), age.try_cast("int")).alias("age"),
        values["participant_age_group"].alias("age_group"),
        values["participant_gender"].alias("gender"),
        values["participant_name"].alias("name"),
        values["participant_relationship"].alias("relationship"),
        values["participant_status"].alias("status"),
        values["participant_type"].alias("type"),
    )


# Drift and validation ------------------------------------------------------------


def unknown_and_absent_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Per decoded row, top-level names beyond the 28 fields and fields left out."""
    decoded = with_decoded_payload(read_feed(spark, tables)).where(F.col("reject_reason").isNull())
    keys = F.array_distinct(field_names(F.col(TEXT_COL)))
    schema_names = F.array(*[F.lit(f) for f in INCIDENT_FIELDS])
    kinds = F.array(
        F.struct(F.lit("unknown").alias("kind"), F.array_except(keys, schema_names).alias("fields")),
        F.struct(F.lit("absent").alias("kind"), F.array_except(schema_names, keys).alias("fields")),
    )
    per_row = decoded.select(F.explode(kinds).alias("_k")).select(
        F.col("_k.kind").alias("kind"), F.explode("_k.fields").alias("field")
    )
    return per_row.groupBy("kind", "field").agg(F.count(F.lit(1)).alias("rows"))


def ordering_key_mismatches(spark: SparkSession, tables: str) -> DataFrame:
    decoded = incidents(spark, tables, keep=("message_id", "ordering_key"), fields=("state",))
    return decoded.where(~F.col("ordering_key").eqNullSafe(F.col("state"))).select("message_id", "ordering_key", "state")


def arrival_lag_profile(spark: SparkSession, tables: str) -> DataFrame:
    decoded = incidents(spark, tables, keep=("publish_time",), fields=("date",))
    day = F.try_to_date(F.col("date"), "yyyy-MM-dd")
    lag = F.datediff(bt.utc_date(F.col("publish_time")), day).cast("int")
    return decoded.select(lag.alias("lag_days")).groupBy("lag_days").agg(F.count(F.lit(1)).alias("rows"))


# City keys -------------------------------------------------------------------------


def city_namesakes(spark: SparkSession, tables: str) -> DataFrame:
    decoded = incidents(spark, tables, keep=(), fields=("state", "city_or_county")).where(
        F.col("city_or_county").isNotNull()
    )
    per_pair = decoded.groupBy("city_or_county", "state").agg(F.count(F.lit(1)).alias("_n"))
    per_city = per_pair.groupBy("city_or_county").agg(
        F.count("state").alias("states"), F.sum("_n").cast("long").alias("count")
    )
    return per_city.where(F.col("states") >= 2)


def city_spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Raw city texts grouped by canonical form (NFC, collapsed spaces, lower case).

    Counting per raw value first shrinks the data to its distinct cities before the
    small Python normalisation step runs on them.
    """
    from incidentflow.functions.unicode import canonical_text

    decoded = incidents(spark, tables, keep=(), fields=("city_or_county",)).where(F.col("city_or_county").isNotNull())
    per_raw = count_by(decoded, "city_or_county").withColumn("canonical", canonical_text(F.col("city_or_county")))
    grouped = per_raw.groupBy("canonical").agg(
        F.array_sort(F.collect_list("city_or_county")).alias("variants"), F.sum("count").cast("long").alias("count")
    )
    return grouped.where(F.size("variants") >= 2)


# Incident versions -----------------------------------------------------------------


def latest_record_per_incident(spark: SparkSession, tables: str) -> DataFrame:
    cols = ["message_id", "publish_time", "date", "state", "city_or_county", "n_killed", "n_injured", "gun_stolen"]
    decoded = incidents(spark, tables, fields=("incident_id", *cols[2:])).where(F.col("incident_id").isNotNull())
    newest = F.max_by(F.struct(*cols), F.struct("publish_time", "message_id")).alias("_r")
    return decoded.groupBy("incident_id").agg(newest).select("incident_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def casualty_totals_by_state(spark: SparkSession, tables: str) -> DataFrame:
    """Killed and injured per state, each incident once in its newest version and each
    row without an incident id as an incident of its own.

    One decode and one grouping serve both kinds of row: rows with an id group by id
    and keep their newest version; rows without one group by state and contribute
    their row count and sums directly.
    """
    decoded = incidents(
        spark, tables, keep=("message_id", "publish_time"), fields=("incident_id", "state", "n_killed", "n_injured")
    )
    anonymous = F.col("incident_id").isNull()
    groups = decoded.groupBy("incident_id", F.when(anonymous, F.col("state")).alias("_anon_state")).agg(
        F.max_by(F.struct("state", "n_killed", "n_injured"), F.struct("publish_time", "message_id")).alias("_newest"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum("n_killed").alias("_killed"),
        F.sum("n_injured").alias("_injured"),
    )
    keyed = F.col("incident_id").isNotNull()
    per_group = groups.select(
        F.when(keyed, F.col("_newest.state")).otherwise(F.col("_anon_state")).alias("state"),
        F.when(keyed, F.lit(1)).otherwise(F.col("_rows")).alias("incidents"),
        F.when(keyed, F.col("_newest.n_killed")).otherwise(F.col("_killed")).alias("killed"),
        F.when(keyed, F.col("_newest.n_injured")).otherwise(F.col("_injured")).alias("injured"),
    )
    return per_group.groupBy("state").agg(
        F.sum("incidents").cast("long").alias("incidents"),
        F.coalesce(F.sum("killed"), F.lit(0)).cast("long").alias("killed"),
        F.coalesce(F.sum("injured"), F.lit(0)).cast("long").alias("injured"),
    )


def republished_incidents(spark: SparkSession, tables: str) -> DataFrame:
    decoded = incidents(spark, tables, fields=("incident_id",)).where(F.col("incident_id").isNotNull())
    per_message = decoded.groupBy("incident_id", "message_id").agg(
        F.min("publish_time").alias("_first"), F.max("publish_time").alias("_last")
    )
    per_incident = per_message.groupBy("incident_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("_first").alias("first_publish"),
        F.max("_last").alias("last_publish"),
    )
    return per_incident.where(F.col("messages") >= 2)


# Estimates -------------------------------------------------------------------------


def approx_distinct_cities_per_state(spark: SparkSession, tables: str) -> DataFrame:
    decoded = incidents(spark, tables, keep=(), fields=("state", "city_or_county"))
    return approx_distinct_by(decoded, "state", "city_or_county", "cities")


def approx_distinct_incidents(spark: SparkSession, tables: str) -> DataFrame:
    return approx_distinct(incidents(spark, tables, keep=(), fields=("incident_id",)), "incident_id", "incidents")


def approx_heavy_hitter_cities(spark: SparkSession, tables: str, share: float = 0.01) -> DataFrame:
    return heavy_hitters(incidents(spark, tables, keep=(), fields=("city_or_county",)), "city_or_county", share)


def approx_batch_size_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    sizes = count_by(with_batch(incidents(spark, tables, keep=("publish_time",), fields=("state",))), "batch_end")
    return approx_quantiles(sizes.withColumnRenamed("count", "batch_rows"), "batch_rows", [0.5, 0.9, 0.99], "batch_rows")


def late_arrivals_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Per hourly batch its deliveries, and how many came after one of a later batch had
    arrived, to size reprocessing. The latest batch so far is found within each day of
    arrival, and over the days before it, so no task gets the whole log."""
    log = spark.read.parquet(f"{tables}/deliveries.parquet")
    arrivals = log.groupBy("delivered_at", bt.batch_end_seconds(F.col("publish_time")).alias("batch")).agg(F.count("*").alias("n"))
    day = F.floor(F.unix_seconds("delivered_at") / 86400)
    moments = arrivals.groupBy("delivered_at", day.alias("day")).agg(F.max("batch").alias("latest"))
    before = (Window.unboundedPreceding, -1)
    days = moments.groupBy("day").agg(F.max("latest").alias("latest"))
    days = days.select("day", F.max("latest").over(Window.orderBy("day").rowsBetween(*before)).alias("earlier_days"))
    same_day = F.max("latest").over(Window.partitionBy("day").orderBy("delivered_at").rowsBetween(*before))
    seen = moments.select("delivered_at", "day", same_day.alias("same_day")).join(days, "day")
    seen = seen.select("delivered_at", F.greatest("same_day", "earlier_days").alias("seen"))
    late = F.sum(F.when(F.col("batch") < F.col("seen"), F.col("n")).otherwise(0))
    counts = arrivals.join(seen, "delivered_at").groupBy("batch").agg(F.sum("n").alias("deliveries"), late.alias("late"))
    return counts.select(bt.format_batch_time(F.col("batch")).alias("time"), "deliveries", "late")
