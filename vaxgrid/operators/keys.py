"""Discovery of all minimal keys of a table.

Two rows that agree in a set of columns prove that no part of the set is a key: every key has a column in which they differ.
So the candidates are the smallest sets that meet all differences seen so far. Grouping the rows confirms them or finds
further pairs of rows that agree, until every candidate is confirmed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from vaxgrid.session import stage

# Most candidates fail on few rows already, so a larger table is searched in a sample of about this size first.
SAMPLE_ROWS = 100_000
# Sets of columns checked in one pass.
SETS_PER_PASS = 16
# Repeated values of a candidate whose rows are compared in one pass over a larger table.
REPEATS_PER_PASS = 1000

Columns = frozenset[str]


def smallest_hitting_sets(sets: Iterable[Columns]) -> set[Columns]:
    """All minimal sets that share a column with each of ``sets``; none if one of them is empty."""
    found = {frozenset()}
    for columns in sorted(sets, key=lambda s: (len(s), sorted(s))):
        hit = {f for f in found if f & columns}
        longer = {f | {c} for f in found - hit for c in columns}
        found = hit | {f for f in longer if not any(h <= f for h in hit)}
    return found


def _differences(rows: DataFrame, names: list[str], candidates: list[Columns]) -> DataFrame:
    """In which columns two rows differ that agree in a candidate, for one pair of each group of such rows.

    Every candidate makes a copy of the rows, and a task sorts its copies.
    """
    whole = F.struct(*names)
    groups = (rows.groupingSets([[F.col(c) for c in sorted(s)] for s in candidates], *names)
              .agg(F.count(F.lit(1)).alias("_n"), F.min(whole).alias("_low"), F.max(whole).alias("_high")).filter("_n > 1"))
    differ = F.array_compact(F.array(*[F.when(~F.col(f"_low.{c}").eqNullSafe(F.col(f"_high.{c}")), F.lit(c)) for c in names]))
    return groups.select(differ.alias("differ")).distinct()


def _differences_of_repeats(rows: DataFrame, names: list[str], candidates: list[Columns]) -> DataFrame:
    """The same for large tables, for some of the groups: at least one of each candidate that has any.

    Each candidate's values are counted apart, without the other columns. Only rows with repeated values are compared whole.
    """
    def found(candidate: Columns) -> DataFrame:
        if not candidate:  # any two rows agree in no column
            return _differences(rows.limit(2), names, [candidate])
        columns = sorted(candidate)
        repeats = (rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").limit(REPEATS_PER_PASS)
                   .select("_n", *[F.col(c).alias(f"_{c}") for c in columns]))
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns])
        return _differences(rows.join(F.broadcast(repeats), same, "left_semi"), names, [candidate])

    return reduce(DataFrame.unionAll, map(found, candidates))


def _search(rows: DataFrame, names: list[str], differences: set[Columns], compare: Callable[..., DataFrame] = _differences) -> set[Columns]:
    """The minimal keys of ``rows``; ``differences`` gains what was found on the way.

    At most one result per candidate and set of columns is collected, however many rows there are.
    """
    confirmed: set[Columns] = set()
    while open_sets := sorted(smallest_hitting_sets(differences) - confirmed, key=lambda s: (len(s), sorted(s)))[:SETS_PER_PASS]:
        new = {frozenset(r.differ) for r in compare(rows, names, open_sets).collect()}
        differences |= new
        confirmed |= {s for s in open_sets if all(s & d for d in new)}
    return smallest_hitting_sets(differences)


def minimal_keys(rows: DataFrame) -> list[list[str]]:
    """Every smallest set of columns in which no two rows agree, each sorted by name.

    Columns that hold lists take no part. NULL equals NULL. A table with repeated rows has no key; one with fewer than two
    rows has the empty one.
    """
    names = sorted(f.name for f in rows.schema.fields if not isinstance(f.dataType, ArrayType))
    rows = rows.select(*names)
    differences: set[Columns] = set()
    compare = _differences
    if (n := rows.count()) > SAMPLE_ROWS:
        _search(stage(rows.sample(SAMPLE_ROWS / n, seed=1), "key_sample"), names, differences)
        compare = _differences_of_repeats
    return sorted(sorted(key) for key in _search(rows, names, differences, compare))
