"""Vaccine stock reports from the synced stock movements.

Movements are matched to staff by login (case-insensitive) and to the locations of
their team memberships. Quantities are listed, never summed, except in the monthly
facility roll-up and the running balance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxgrid import codes
from vaxgrid.functions.dates import epoch_ms_to_local, month_start
from vaxgrid.functions.text import decode, strip_prefix
from vaxgrid.operators.dimensions import read_locations, read_provider_directory
from vaxgrid.operators.running import running_sum
from vaxgrid.sources.sinks import export_csv, overwrite_table
from vaxgrid.sources.tables import dimensions_fit, maybe_broadcast, read_table
from vaxgrid.session import work_dir

STOCK_COLUMNS = ["_id", "_rev", "type", "providerid", "vaccine_type_id", "transaction_type", "value",
                 "date_created", "to_from", "date_updated", "version"]


def read_stock(spark: SparkSession, base_dir: str, columns=None) -> DataFrame:
    return read_table(spark, base_dir, "stock", columns)


def vaccine_name(type_id) -> F.Column:
    return decode(type_id, codes.STOCK_VACCINES, "other")


def _known_users(stock: DataFrame, directory: DataFrame, fits: bool) -> DataFrame:
    """Stock rows of known, non-demo users, with ``person_id`` and ``display_name``."""
    users = maybe_broadcast(directory.filter(F.col("username_key") != F.lit(codes.DEMO_USERNAME)), fits)
    return stock.join(users, F.lower(stock.providerid) == users.username_key, "inner")


def stock_movements(stock: DataFrame, directory: DataFrame, team_members: DataFrame,
                    locations: DataFrame, fits: bool = False) -> DataFrame:
    """Distinct movements with date, vaccine, transaction, value, provider, location and to/from."""
    rows = _known_users(stock, directory, fits)
    memberships = team_members.filter(F.col("voided") == 0).select(
        F.col("person_id").alias("tm_person"), F.explode_outer("location_ids").alias("tm_location"))
    rows = rows.join(maybe_broadcast(memberships, fits), rows.person_id == F.col("tm_person"), "left")
    names = maybe_broadcast(locations.select(F.col("location_id").alias("tm_location"),
                                               strip_prefix(F.col("name")).alias("location")), fits)
    rows = rows.join(names, "tm_location", "left")
    return rows.select(
        epoch_ms_to_local(F.col("date_created"), codes.STOCK_TIME_ZONE).alias("date"),
        vaccine_name(F.col("vaccine_type_id")).alias("vaccine_type"),
        "transaction_type", "value",
        F.col("person_id").alias("provider_id"),
        F.col("display_name").alias("provider_name"),
        "location", "to_from",
    ).distinct()


def _inputs(spark: SparkSession, sf_dir: str):
    stock = read_stock(spark, sf_dir, ["providerid", "vaccine_type_id", "transaction_type", "value",
                                       "date_created", "to_from"])
    team = read_table(spark, sf_dir, "team_member", ["person_id", "voided", "location_ids"])
    return (stock, read_provider_directory(spark, sf_dir), team, read_locations(spark, sf_dir),
            dimensions_fit(spark, sf_dir))


def stock_activity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stock_movements(*_inputs(spark, sf_dir))


def stock_contact_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The movement listing without vaccine and quantity (rows stay separated by them)."""
    return stock_movements(*_inputs(spark, sf_dir)).select(
        "date", "transaction_type", "provider_id", "provider_name", "location", "to_from")


def run_stock_activity_job(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole job: list the movements and export them as an undated CSV."""
    root = work_dir(spark, "stock_activity_report", out_dir)
    table = overwrite_table(stock_activity_report(spark, sf_dir), f"{root}/facility_stock_activity")
    export_csv(table, f"{root}/exports", "facility_stock_activity")
    return table


def unique_movements(stock: DataFrame) -> DataFrame:
    """Stock rows equal in (_id, _rev) are copies of one sync: keep one."""
    return stock.dropDuplicates(["_id", "_rev"])


def stock_by_facility_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly received, issued and adjusted quantities per facility, vaccine and kind."""
    stock = unique_movements(read_stock(spark, sf_dir, ["_id", "_rev", "providerid", "vaccine_type_id",
                                                        "transaction_type", "value", "date_created"]))
    fits = dimensions_fit(spark, sf_dir)
    rows = _known_users(stock, read_provider_directory(spark, sf_dir), fits)
    team = read_table(spark, sf_dir, "team_member", ["person_id", "voided", "location_ids"])
    facility = (team.filter(F.col("voided") == 0)
                .select("person_id", F.explode("location_ids").alias("loc"))
                .groupBy("person_id").agg(F.min("loc").alias("facility_id")))
    rows = rows.join(maybe_broadcast(facility, fits), "person_id", "left")
    local = epoch_ms_to_local(F.col("date_created"), codes.STOCK_TIME_ZONE)
    return (
        rows.groupBy(
            "facility_id",
            month_start(local.cast("date")).alias("month"),
            vaccine_name(F.col("vaccine_type_id")).alias("vaccine"),
            F.lower("transaction_type").alias("kind"),
        )
        .agg(F.sum("value").alias("quantity"), F.count(F.lit(1)).alias("movements"))
    )


def stock_running_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Balance per provider and vaccine after each movement, in (date_created, date_updated, _id, _rev) order."""
    stock = unique_movements(read_stock(spark, sf_dir, ["_id", "_rev", "providerid", "vaccine_type_id",
                                                        "value", "date_created", "date_updated"]))
    rows = stock.withColumn("provider_key", F.lower(F.trim("providerid")))
    order = [F.col(c).asc_nulls_first() for c in ["date_created", "date_updated", "_id", "_rev"]]
    # Blocks are whole days of date_created (NULL first), so a busy account spreads over many tasks.
    block = F.floor(F.col("date_created") / F.lit(86_400_000))
    out = running_sum(rows, ["provider_key", "vaccine_type_id"], block, order, F.col("value"), "balance")
    return out.select("_id", "_rev", "provider_key", "vaccine_type_id", "date_created", "value", "balance")


def negative_stock_balances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accounts and vaccines whose running balance ever drops below zero.

    One row per (provider_key, vaccine_type_id) with at least one movement leaving a
    negative balance: how many such movements, the lowest balance, and the local time
    (UTC+2) of the first movement that went negative. Negative stock means issues were
    recorded before receipts, so these accounts need a stock count.
    """
    balances = stock_running_balance(spark, sf_dir).filter(F.col("balance") < 0)
    first = F.min_by("date_created", F.struct(F.col("date_created").isNull(), "date_created", "_id", "_rev"))
    return (balances.groupBy("provider_key", "vaccine_type_id")
            .agg(F.count(F.lit(1)).alias("negative_movements"), F.min("balance").alias("lowest_balance"),
                 first.alias("_first_ms"))
            .select("provider_key", "vaccine_type_id", "negative_movements", "lowest_balance",
                    epoch_ms_to_local(F.col("_first_ms"), codes.STOCK_TIME_ZONE).alias("first_negative_at")))


def stock_changes_since(stock: DataFrame, provider: str, cursor: int) -> DataFrame:
    """A device's stock sync: its provider's movements after its version cursor, stored copies once."""
    columns = ["_id", "_rev", "serverVersion", "identifier", "vaccine_type_id", "transaction_type", "providerid", "value",
               "date_created", "to_from", "date_updated", "version"]
    mine = (F.lower("providerid") == F.lower(F.lit(provider))) & (F.col("serverVersion") > cursor)
    return stock.filter(mine).select(*columns).dropDuplicates(["_id", "_rev"])


def stock_changes_since_query(spark: SparkSession, sf_dir: str, provider: str = "tablet.hc301",
                              cursor: int = 1546300800000) -> DataFrame:
    """The request of one health centre's tablet, last synced at the start of 2019."""
    return stock_changes_since(read_table(spark, sf_dir, "stock"), provider, cursor)
