"""Flattened views of the document store.

Each view reads the current documents (one winning revision per ``_id``) and keeps
every value as text. Header views give one row per selected event; observation views
explode ``obs[]`` (no row when it is missing or empty) and keep only ``values[0]``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxgrid.sources.documents import current_documents, narrow_schema, parse_documents, read_doc_store


def _event_type_is(*types: str, require_event: bool = True) -> Column:
    pred = F.col("eventType").isin(*types)
    return (F.col("type") == F.lit("Event")) & pred if require_event else pred


@dataclass(frozen=True)
class EventView:
    """An event family: how its documents are selected and what its id columns are called."""

    name: str
    id_column: str
    obs_id_column: str
    predicate_types: tuple
    require_event: bool
    obs_has_base: bool

    def predicate(self) -> Column:
        return _event_type_is(*self.predicate_types, require_event=self.require_event)


EVENT_VIEWS = {
    "birth_event": EventView("birth_event", "birth_event_id", "birth_event_obs_id",
                             ("Birth Registration",), True, True),
    "vaccination": EventView("vaccination", "vaccination_id", "vaccination_obs_id",
                             ("Vaccination", "Out of Area Service - Vaccination"), False, False),
    "growth_monitoring": EventView("growth_monitoring", "growth_monitoring_id", "growth_monitoring_obs_id",
                                   ("Growth Monitoring", "Out of Area Service - Growth Monitoring"), False, False),
    "recurring_service": EventView("recurring_service", "service_id", "recurring_service_obs_id",
                                   ("Recurring Service",), True, False),
    "death_event": EventView("death_event", "death_event_id", "death_event_obs_id", ("Death",), True, True),
    "aefi_event": EventView("aefi_event", "aefi_event_id", "aefi_event_obs_id", ("AEFI",), True, True),
}

HEADER_COLUMNS = [
    ("base_entity_id", "baseEntityId"), ("event_date", "eventDate"), ("provider_id", "providerId"),
    ("location_id", "locationId"), ("date_created", "dateCreated"),
]


def view_event(docs: DataFrame) -> DataFrame:
    """Every event document as one header row, with its clinical-record uuid."""
    return docs.filter(F.col("type") == F.lit("Event")).select(
        F.col("_id").alias("event_id"),
        F.col("serverVersion").alias("server_version"),
        F.col("formSubmissionId").alias("form_submission_id"),
        F.col("baseEntityId").alias("base_entity_id"),
        F.col("eventDate").alias("event_date"),
        F.col("eventType").alias("event_type"),
        F.col("providerId").alias("provider_id"),
        F.col("locationId").alias("location_id"),
        F.col("dateCreated").alias("date_created"),
        F.try_element_at("identifiers", F.lit("OPENMRS_UUID")).alias("uuid"),
    )


def view_client(docs: DataFrame) -> DataFrame:
    """Client documents (children and mothers): identifiers, names, dates, first address, mother."""
    def ident(key: str) -> Column:
        return F.try_element_at("identifiers", F.lit(key))

    first_address = F.try_element_at("addresses", F.lit(1))
    fields = first_address.getField("addressFields")
    return docs.filter(F.col("type") == F.lit("Client")).select(
        F.col("_id").alias("client_id"),
        F.col("serverVersion").alias("server_version"),
        F.col("baseEntityId").alias("base_entity_id"),
        F.col("dateCreated").alias("date_created"),
        ident("ZEIR_ID").alias("zeir_id"),
        ident("EPI ID").alias("epi_id"),
        ident("Program Client ID").alias("program_client_id"),
        ident("M_ZEIR_ID").alias("m_zeir_id"),
        F.col("firstName").alias("first_name"),
        F.col("middleName").alias("middle_name"),
        F.col("lastName").alias("last_name"),
        F.col("gender"),
        F.col("birthdate").alias("birth_date"),
        F.col("deathdate").alias("death_date"),
        F.try_element_at(fields, F.lit("address3")).alias("health_facility"),
        F.try_element_at(fields, F.lit("address2")).alias("residential_address"),
        F.try_element_at("attributes", F.lit("Home_Facility")).alias("home_facility"),
        F.try_element_at(F.try_element_at("relationships", F.lit("mother")), F.lit(1)).alias("mother"),
    )


def newest_per_entity(clients: DataFrame, fields: list[str]) -> DataFrame:
    """``base_entity_id`` and ``fields`` of the client document that speaks for each entity id.

    That is the one with the highest numeric server version, then the lowest document id.
    """
    version = F.col("server_version").try_cast("bigint")
    newest_first = F.struct(version.isNull(), F.bitwise_not(version), F.col("client_id"))
    return (clients.filter("base_entity_id IS NOT NULL").groupBy("base_entity_id")
            .agg(F.min_by(F.struct(*fields), newest_first).alias("c")).select("base_entity_id", "c.*"))


def event_header(docs: DataFrame, kind: str) -> DataFrame:
    """Header rows of one event family: its id, then the shared header columns."""
    spec = EVENT_VIEWS[kind]
    return docs.filter(spec.predicate()).select(
        F.col("_id").alias(spec.id_column), *[F.col(src).alias(dst) for dst, src in HEADER_COLUMNS]
    )


def event_obs(docs: DataFrame, kind: str, with_position: bool = False) -> DataFrame:
    """Observation rows of one event family: one per ``obs[]`` element, value = ``values[0]``."""
    spec = EVENT_VIEWS[kind]
    base = [F.col("baseEntityId").alias("base_entity_id")] if spec.obs_has_base else []
    exploded = docs.filter(spec.predicate()).select(
        F.col("_id").alias(spec.obs_id_column), *base, F.posexplode("obs").alias("obs_pos", "o")
    )
    out = [spec.obs_id_column] + (["base_entity_id"] if spec.obs_has_base else [])
    extra = ["obs_pos"] if with_position else []
    return exploded.select(
        *out, *extra,
        F.col("o.formSubmissionField").alias("form_submission_field"),
        F.try_element_at("o.values", F.lit(1)).alias("value"),
    )


# Members each view reads; parsing against only these skips the rest of every document.
EVENT_FIELDS = {"type", "eventType", "formSubmissionId", "baseEntityId", "eventDate", "providerId", "locationId",
                "dateCreated", "identifiers"}
CLIENT_FIELDS = {"type", "baseEntityId", "dateCreated", "identifiers", "firstName", "middleName", "lastName",
                 "gender", "birthdate", "deathdate", "addresses", "attributes", "relationships"}
HEADER_FIELDS = {"type", "eventType", "baseEntityId", "eventDate", "providerId", "locationId", "dateCreated"}
OBS_VIEW_FIELDS = {"type", "eventType", "baseEntityId", "obs"}
OBS_VIEW_MEMBERS = {"formSubmissionField", "values"}


def documents_with(spark: SparkSession, sf_dir: str, fields: set[str] | None = None,
          obs_members: set[str] = frozenset()) -> DataFrame:
    """Current documents, parsed against only ``fields`` when given."""
    raw = read_doc_store(spark, sf_dir)
    parsed = parse_documents(raw) if fields is None else parse_documents(
        raw, schema=narrow_schema(fields, obs_members))
    return current_documents(parsed)


def current_event_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current documents with the members the event view reads."""
    return documents_with(spark, sf_dir, EVENT_FIELDS)


def view_event_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return view_event(current_event_documents(spark, sf_dir))


def view_client_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return view_client(documents_with(spark, sf_dir, CLIENT_FIELDS))


def header_query(kind: str):
    def run(spark: SparkSession, sf_dir: str) -> DataFrame:
        return event_header(documents_with(spark, sf_dir, HEADER_FIELDS), kind)
    run.__name__ = f"view_{kind}_query"
    run.__doc__ = f"Header rows of {kind.replace('_', ' ')} event documents."
    return run


def obs_query(kind: str):
    def run(spark: SparkSession, sf_dir: str) -> DataFrame:
        return event_obs(documents_with(spark, sf_dir, OBS_VIEW_FIELDS, OBS_VIEW_MEMBERS), kind)
    run.__name__ = f"view_{kind}_obs_query"
    run.__doc__ = f"Observation rows of {kind.replace('_', ' ')} event documents."
    return run


def all_views(docs: DataFrame) -> dict[str, DataFrame]:
    """The fourteen flattened views over one frame of current documents, by short name."""
    views = {"event": view_event(docs), "client": view_client(docs)}
    for kind in EVENT_VIEWS:
        views[kind] = event_header(docs, kind)
        views[f"{kind}_obs"] = event_obs(docs, kind)
    return views


# Column order of each view, for writers that must emit all fourteen.
VIEW_ORDER = [
    "event", "client", "birth_event", "birth_event_obs", "vaccination", "vaccination_obs",
    "growth_monitoring", "growth_monitoring_obs", "recurring_service", "recurring_service_obs",
    "death_event", "death_event_obs", "aefi_event", "aefi_event_obs",
]
