"""Analytics over the current documents: resubmissions, staff activity, duplicates,
sync lag, reconciliation with the clinical records, sync pages and missing ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxgrid.functions.dates import wall_clock_date, month_start
from vaxgrid.plans.document_views import CLIENT_FIELDS, current_event_documents, documents_with, view_client, view_event
from vaxgrid.sources.documents import narrow_schema, parse_documents, read_doc_store
from vaxgrid.sources.messages import read_messages, validation_claims
from vaxgrid.sources.tables import read_table


def resubmitted_events(events: DataFrame) -> DataFrame:
    """Form submissions stored as two or more event documents, and the copy to keep."""
    ev = events.filter(F.col("form_submission_id").isNotNull()).select(
        "form_submission_id", "event_id", F.col("server_version").try_cast("bigint").alias("sv"))
    repeated = (ev.groupBy("form_submission_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
                .select("form_submission_id"))
    return (ev.join(repeated, "form_submission_id", "left_semi")
            .groupBy("form_submission_id")
            .agg(F.count_distinct("event_id").alias("copies"),
                 F.array_sort(F.collect_set("event_id")).alias("event_ids"),
                 F.max_by("event_id", F.struct(F.coalesce("sv", F.lit(-(2**63))), "event_id")).alias("kept_event_id"))
            .filter(F.col("copies") >= 2))


def resubmitted_events_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return resubmitted_events(view_event(current_event_documents(spark, sf_dir)))


def provider_monthly_activity(events: DataFrame) -> DataFrame:
    """Events, children and locations per login and wall-clock month."""
    loc = F.when(F.col("location_id") != "", F.col("location_id"))
    return (events.groupBy(F.lower("provider_id").alias("provider_key"),
                           month_start(wall_clock_date(F.col("event_date"))).alias("month"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("base_entity_id").alias("children"),
                 F.count_distinct(loc).alias("locations")))


def provider_monthly_activity_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return provider_monthly_activity(view_event(current_event_documents(spark, sf_dir)))


def _norm_name(c) -> F.Column:
    return F.lower(F.trim(F.regexp_replace(c, r"\s+", " ")))


MATCH_KEY = ["k1", "k2", "k3", "k4"]


def with_match_key(clients: DataFrame) -> DataFrame:
    """Clients with the columns of ``MATCH_KEY``: normalised names, birth date and sex. Those lacking one are left out."""
    return clients.withColumns({
        "k1": _norm_name(F.col("first_name")), "k2": _norm_name(F.col("last_name")),
        "k3": wall_clock_date(F.col("birth_date")), "k4": F.upper(F.substring("gender", 1, 1)),
    }).dropna(subset=MATCH_KEY)


def duplicate_client_candidates(clients: DataFrame) -> DataFrame:
    """Pairs of client records with equal normalised names, birth date and sex (id_a < id_b).

    The match key is exact, so this is an equi-join on the key, not a comparison of all pairs.
    """
    keyed = with_match_key(clients.filter(F.col("base_entity_id").isNotNull())).select("base_entity_id", "mother", *MATCH_KEY)
    a = keyed.alias("a")
    b = keyed.alias("b")
    pairs = a.join(b, MATCH_KEY).filter(F.col("a.base_entity_id") < F.col("b.base_entity_id"))
    same = F.col("a.mother").isNotNull() & F.col("b.mother").isNotNull() & (F.col("a.mother") == F.col("b.mother"))
    return (pairs.select(F.col("a.base_entity_id").alias("id_a"), F.col("b.base_entity_id").alias("id_b"),
                         same.alias("same_mother"))
            .groupBy("id_a", "id_b").agg(F.max("same_mother").alias("same_mother")))


def duplicate_client_candidates_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return duplicate_client_candidates(view_client(documents_with(spark, sf_dir, CLIENT_FIELDS)))


def sync_lag_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of service-to-server delay per event type and month."""
    instant = F.col("event_date").try_cast("timestamp")
    sv = F.col("server_version").try_cast("bigint")
    rows = events.select(
        "event_type", month_start(wall_clock_date(F.col("event_date"))).alias("month"),
        ((sv - F.unix_millis(instant)) / F.lit(3_600_000.0)).alias("lag_hours"),
    ).filter(instant.isNotNull() & sv.isNotNull())
    q = F.percentile_approx("lag_hours", [0.5, 0.95], accuracy)
    return (rows.groupBy("event_type", "month").agg(F.count(F.lit(1)).alias("events"), q.alias("q"))
            .select("event_type", "month", "events", F.col("q")[0].alias("p50_hours"),
                    F.col("q")[1].alias("p95_hours")))


def sync_lag_quantiles_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    events = view_event(current_event_documents(spark, sf_dir))
    return sync_lag_quantiles(events.filter(F.col("event_date").isNotNull()))


def encounter_document_reconciliation(encounters: DataFrame, events: DataFrame) -> DataFrame:
    """Encounters no event document carries, and event documents naming no encounter."""
    ev = events.filter(F.col("uuid").isNotNull()).select("uuid", "event_id")
    enc = encounters.select("encounter_id", "uuid")
    enc_only = enc.join(ev.select("uuid"), "uuid", "left_anti").select(
        F.lit("encounter_only").alias("side"), "encounter_id", "uuid", F.lit(None).cast("string").alias("event_id"))
    ev_only = ev.join(enc.select("uuid").filter(F.col("uuid").isNotNull()), "uuid", "left_anti").select(
        F.lit("event_only").alias("side"), F.lit(None).cast("bigint").alias("encounter_id"), "uuid", "event_id")
    return enc_only.unionByName(ev_only)


def encounter_document_reconciliation_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return encounter_document_reconciliation(
        read_table(spark, sf_dir, "encounter", ["encounter_id", "uuid"]),
        view_event(current_event_documents(spark, sf_dir)))


def sync_changes_since(events: DataFrame, locations: DataFrame, cursor: int, page_size: int = 500) -> DataFrame:
    """A device's next sync page: events at its locations after the version cursor.

    ``locations`` holds the device's location uuids (column ``uuid``); it is a short list,
    joined as a semi-join. The page is a top-k, so only ``page_size`` rows leave each task.
    """
    sv = F.col("server_version").try_cast("bigint")
    rows = (events.select("event_id", sv.alias("server_version"), "base_entity_id", "event_type", "location_id")
            .filter(F.col("server_version") > F.lit(cursor)))
    rows = rows.join(locations.select(F.col("uuid").alias("location_id")), "location_id", "left_semi")
    page = rows.orderBy("server_version", "event_id").limit(page_size)
    # The page holds at most page_size rows, so numbering it in one partition is cheap.
    return page.select(F.row_number().over(Window.orderBy("server_version", "event_id")).alias("position"),
        "event_id", "server_version", "base_entity_id", "event_type", "location_id")


# A device's standing request: the locations with ids 301 to 307, and a version cursor
# at 2019-01-01 00:00 UTC (epoch milliseconds).
DEFAULT_SYNC_LOCATION_IDS = list(range(301, 308))
DEFAULT_SYNC_CURSOR = 1546300800000


def sync_changes_since_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    locs = read_table(spark, sf_dir, "location", ["location_id", "uuid"]).filter(
        F.col("location_id").isin(*DEFAULT_SYNC_LOCATION_IDS))
    events = view_event(current_event_documents(spark, sf_dir))
    return sync_changes_since(events, locs, DEFAULT_SYNC_CURSOR)


def held_ids(parsed: DataFrame) -> DataFrame:
    """(kind, id) the server holds: client baseEntityIds; event ids and form submission ids."""
    ids = (F.when(F.col("type") == "Client", F.array("baseEntityId"))
           .when(F.col("type") == "Event", F.array("_id", "formSubmissionId")))
    return (parsed.filter("doc_ok").select(F.lower("type").alias("kind"), F.explode(ids).alias("id"))
            .filter(F.col("id").isNotNull()).distinct())


def missing_sync_ids(claims: DataFrame, parsed: DataFrame) -> DataFrame:
    """Claimed (msg_id, kind, id) rows the server does not hold."""
    return claims.join(held_ids(parsed), ["kind", "id"], "left_anti").select("msg_id", "kind", "id").distinct()


def missing_sync_ids_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    fields = narrow_schema({"type", "baseEntityId", "formSubmissionId"}, set())
    return missing_sync_ids(validation_claims(read_messages(spark, sf_dir)),
                            parse_documents(read_doc_store(spark, sf_dir), schema=fields))
