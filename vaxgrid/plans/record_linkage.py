"""Find the clinical record behind each client document from names, birth date and sex alone.

Probabilistic record linkage (Fellegi and Sunter, 1969): each field of a pair agrees fully, nearly or not at all. How often
that happens by chance is measured on random pairs; how often within true pairs is fitted to the data by expectation
maximisation. No known pair is used. Only pairs that share parts of two fields are compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from vaxgrid.functions.dates import wall_clock_date
from vaxgrid.functions.text import normalize_gender
from vaxgrid.plans.document_views import view_client_query
from vaxgrid.session import stage, work_dir
from vaxgrid.sources.sinks import overwrite_table
from vaxgrid.sources.tables import read_table

FIELDS = ("given", "family", "birth", "sex")
LEVELS = (0, 1, 2)  # different, nearly equal, equal
FIRST_GUESS = (0.05, 0.05, 0.9)  # shares of these levels within true pairs, before fitting
MIN_PROBABILITY = 0.5
RANDOM_PARTNERS = 20  # persons that a client is compared with to learn what agrees by chance
PREFIX = 3


def _name(text: Column) -> Column:
    """Letters of a name in lower case, its parts one blank apart; NULL if there are none."""
    letters = F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\s]", "")
    return F.nullif(F.trim(F.regexp_replace(letters, r"\s+", " ")), F.lit(""))


def described(rows: DataFrame, key: str, given: str, family: str, birth: Column, sex: str) -> DataFrame:
    """``key`` and the fields by which records are compared."""
    return rows.select(key, _name(F.col(given)).alias("given"), _name(F.col(family)).alias("family"), birth.alias("birth"),
                       normalize_gender(F.col(sex)).alias("sex"))


def _name_level(a: Column, b: Column) -> Column:
    near = F.levenshtein(a, b) <= F.least(F.lit(2), F.floor(F.least(F.length(a), F.length(b)) / 3))
    return F.when(a == b, 2).when(near | a.startswith(b) | b.startswith(a), 1).when(a.isNotNull() & b.isNotNull(), 0)


def _date_level(a: Column, b: Column) -> Column:
    same = sum((part(a) == part(b)).cast("int") for part in (F.year, F.month, F.dayofmonth))
    swapped = (F.year(a) == F.year(b)) & (F.month(a) == F.dayofmonth(b)) & (F.dayofmonth(a) == F.month(b))
    return F.when(a == b, 2).when((same == 2) | swapped, 1).when(a.isNotNull() & b.isNotNull(), 0)


def _compared(pairs: DataFrame) -> DataFrame:
    """Levels of agreement per client and person; of several names of a person the best fitting counts."""
    a, b = (lambda f: F.col(f"c.{f}")), (lambda f: F.col(f"p.{f}"))
    return pairs.groupBy("c.client_id", "p.person_id").agg(
        F.max(_name_level(a("given"), b("given"))).alias("given"), F.max(_name_level(a("family"), b("family"))).alias("family"),
        F.max(_date_level(a("birth"), b("birth"))).alias("birth"), F.max(F.when(a("sex") == b("sex"), 2).when(a("sex") != b("sex"), 0)).alias("sex"))


def _keys(other_side_nameless: str, nameless: str) -> Column:
    """Parts of two fields that a pair must share. Records without any name are found by birth date."""
    def both(kind: str, x: Column, y: Column) -> Column:
        return F.concat(F.lit(kind), x.cast("string"), F.lit("|"), y)

    given, family, birth = F.col("given"), F.col("family"), F.col("birth")
    unnamed = given.isNull() & family.isNull()
    return F.explode(F.array_distinct(F.array_compact(F.array(
        both("a", birth, F.left(given, F.lit(PREFIX))), both("b", birth, F.left(family, F.lit(PREFIX))),
        both("c", given, F.left(family, F.lit(PREFIX))), both("d", family, F.left(given, F.lit(PREFIX))),
        both(other_side_nameless, birth, F.lit("")), F.when(unnamed, both(nameless, birth, F.lit("")))))))


def _joined(clients: DataFrame, persons: DataFrame, client_key: Column, person_key: Column) -> DataFrame:
    return (clients.withColumn("key", client_key).alias("c")
            .join(persons.withColumn("key", person_key).alias("p"), F.col("c.key") == F.col("p.key")))


def chance_levels(clients: DataFrame, persons: DataFrame, n_persons: int) -> dict[str, list[float]]:
    """Share of each level of agreement among random pairs. The draw depends on what records say, not on their ids."""
    buckets = max(1, n_persons // RANDOM_PARTNERS)
    draw = lambda side: F.pmod(F.xxhash64(F.lit(side), *FIELDS), F.lit(buckets))
    pairs = _compared(_joined(clients, persons, draw("client"), draw("person")))
    counts = pairs.agg(*[F.count_if(F.col(f) == level).alias(f"{f}{level}") for f in FIELDS for level in LEVELS]).first()
    return {f: _shares([counts[f"{f}{level}"] for level in LEVELS]) for f in FIELDS}


def _shares(counts: list[float]) -> list[float]:
    """Shares of the counts, none of them 0."""
    return [(n + 0.5) / (sum(counts) + 0.5 * len(counts)) for n in counts]


def fit_weights(patterns: list[Row], chance: dict[str, list[float]], n_pairs: float, rounds: int = 200) -> tuple[dict[str, list[float]], float]:
    """Log-odds that each level of agreement adds, and those of a random pair to be a true one.

    ``patterns`` counts the compared pairs by their levels, at most 192 rows; ``n_pairs`` is the number of all possible pairs.
    """
    within, true_pairs = {f: list(FIRST_GUESS) for f in FIELDS}, sum(r["n"] for r in patterns) / 2
    for _ in range(rounds):
        weights = {f: [math.log(w / c) for w, c in zip(within[f], chance[f])] for f in FIELDS}
        prior = math.log(max(true_pairs, 0.5) / n_pairs)
        seen, true_pairs = {f: [0.0] * len(LEVELS) for f in FIELDS}, 0.0
        for r in patterns:
            odds = prior + sum(weights[f][r[f]] for f in FIELDS if r[f] is not None)
            share = r["n"] / (1 + math.exp(-odds))
            true_pairs += share
            for f in FIELDS:
                if r[f] is not None:
                    seen[f][r[f]] += share
        within = {f: _shares(seen[f]) for f in FIELDS}
    return weights, prior


def link_records(clients: DataFrame, persons: DataFrame) -> DataFrame:
    """(client_id, person_id, match_probability) of the person whom each client most probably describes.

    A client is left out if no person reaches ``MIN_PROBABILITY``, as when two fit equally well.
    """
    n_clients, n_persons = clients.count(), persons.select("person_id").distinct().count()
    pairs = stage(_compared(_joined(clients, persons, _keys("n", "m"), _keys("m", "n"))), "compared_pairs")
    patterns = pairs.groupBy(*FIELDS).agg(F.count(F.lit(1)).alias("n")).collect()
    weights, prior = fit_weights(patterns, chance_levels(clients, persons, n_persons), max(1, n_clients * n_persons))
    level = lambda f: F.coalesce(F.get(F.array(*map(F.lit, weights[f])), F.col(f)), F.lit(0.0))
    odds = F.exp(F.lit(prior) + sum(level(f) for f in FIELDS))
    # One of the persons or none is the right one, so each competes with all others.
    return (pairs.withColumn("odds", odds).groupBy("client_id")
            .agg(F.max_by("person_id", "odds").alias("person_id"), (F.max("odds") / (1 + F.sum("odds"))).alias("match_probability"))
            .filter(F.col("match_probability") >= MIN_PROBABILITY))


def link_clients_to_persons_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole job: write and return the links, and write the clients left without one for review by hand."""
    root = work_dir(spark, "link_clients_to_persons", out_dir)
    documents = stage(view_client_query(spark, base_dir).select("client_id", "first_name", "last_name", "birth_date", "gender"), "clients")
    clients = described(documents, "client_id", "first_name", "last_name", wall_clock_date(F.col("birth_date")), "gender")
    names = read_table(spark, base_dir, "person_name", ["person_id", "given_name", "family_name"])
    people = read_table(spark, base_dir, "person", ["person_id", "birthdate", "gender"]).join(names, "person_id", "left")
    persons = described(people, "person_id", "given_name", "family_name", F.col("birthdate"), "gender").distinct()
    links = overwrite_table(link_records(clients, persons), f"{root}/links")
    overwrite_table(documents.join(links, "client_id", "left_anti"), f"{root}/unlinked")
    return links
