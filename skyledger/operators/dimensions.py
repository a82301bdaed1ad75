"""Merge staged airports and airlines with the stored dimensions, keeping the first valid row per IATA code."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from skyledger.operators.constraints import CONSTRAINTS, first_violation
from skyledger.operators.duplicates import first_per_key
from skyledger.operators.joins import broadcast_if_small
from skyledger.schemas import Table

UNKNOWN_CITY = "city not found in cities table"


def _is_valid(table: Table) -> Column:
    return first_violation(CONSTRAINTS[table]).isNull()


def _cast_to_table_types(staged: DataFrame, table: Table) -> DataFrame:
    numeric_types = {
        name: sql_type
        for name, sql_type in table.columns.items()
        if sql_type != "string"
    }
    return staged.withColumns(
        {name: col(name).try_cast(sql_type) for name, sql_type in numeric_types.items()}
    )


def _attribute_struct(table: Table) -> Column:
    return struct(*(name for name in table.columns if name != "iata"))


def filter_valid_rows(staged: DataFrame, table: Table) -> DataFrame:
    """Return the staged rows that satisfy the constraints of ``table``, cast to its column types."""
    return _cast_to_table_types(staged.filter(_is_valid(table)), table)


def find_rows_to_insert(
    staged: DataFrame,
    stored: DataFrame,
    table: Table,
    order: Sequence[str] = ("row_no",),
) -> DataFrame:
    """Return the first valid row by ``order`` for each code that is not already stored."""
    new_rows = filter_valid_rows(staged, table).join(
        broadcast_if_small(stored.select("iata")), "iata", "left_anti"
    )
    return first_per_key(new_rows, ["iata"], order)


def with_known_from(staged: DataFrame, stored: DataFrame, table: Table) -> DataFrame:
    """Return the dimension after loading every drop in order, with each code's effective date.

    ``known_from`` is null for codes that were already stored.
    """
    inserted = find_rows_to_insert(staged, stored, table, order=("drop_date", "row_no"))
    return stored.unionByName(
        inserted.selectExpr(*table.columns, "drop_date AS known_from"),
        allowMissingColumns=True,
    )


def conflict_statistics(
    staged: DataFrame, stored: DataFrame, table: Table
) -> DataFrame:
    """Return a one-row summary counting the ``staged`` rows by insert outcome.

    Each row is ``invalid``, ``conflicted`` (code already stored), ``inserted``, or ``repeated`` (duplicate
    of an inserted code). ``changed`` counts conflicted rows whose attributes differ; those updates are discarded.
    """
    validated = _cast_to_table_types(
        staged.withColumn("is_valid", _is_valid(table)), table
    )
    lookup = broadcast_if_small(stored).select(
        "iata", _attribute_struct(table).alias("stored")
    )
    is_conflicted = col("is_valid") & isnotnull("stored")
    is_new = col("is_valid") & isnull("stored")
    inserted_count = count_distinct(when(is_new, col("iata")))
    return validated.join(lookup, "iata", "left").agg(
        lit(table.name).alias("table_name"),
        count("*").alias("staged"),
        count_if(~col("is_valid")).alias("invalid"),
        count_if(is_conflicted).alias("conflicted"),
        inserted_count.alias("inserted"),
        (count_if(is_new) - inserted_count).alias("repeated"),
        count_if(is_conflicted & (_attribute_struct(table) != col("stored"))).alias(
            "changed"
        ),
    )


def version_history(staged: DataFrame, stored: DataFrame, table: Table) -> DataFrame:
    """Build the SCD Type 2 history of each code from its stored row and the changes in each drop."""
    by_drop = first_per_key(
        filter_valid_rows(staged, table), ["iata", "drop_date"], ["row_no"]
    )
    snapshots = stored.unionByName(by_drop, allowMissingColumns=True).select(
        "iata",
        _attribute_struct(table).alias("details"),
        col("drop_date").alias("valid_from"),
    )
    window = Window.partitionBy("iata").orderBy(asc_nulls_first("valid_from"))
    compared = snapshots.withColumn(
        "is_same", col("details").eqNullSafe(lag("details").over(window))
    )
    return compared.filter(~col("is_same")).select(
        "iata",
        row_number().over(window).alias("version_no"),
        "details.*",
        "valid_from",
        lead("valid_from").over(window).alias("valid_to"),
    )


def city_names(airports: DataFrame) -> DataFrame:
    """Return the distinct non-null airport cities as ``name``."""
    return airports.selectExpr("city AS name").dropna().distinct()


def filter_unknown_city_airports(airports: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the airports whose city is null or missing from the lookup table."""
    return airports.join(
        broadcast_if_small(cities.selectExpr("name AS city")), "city", "left_anti"
    )


def airports_to_quarantine(
    staged: DataFrame, cities: DataFrame, load_date: datetime.date
) -> DataFrame:
    """Return staged airports in unknown cities, with a reject reason and date. They are still loaded."""
    rejection_columns = {
        "reject_reason": lit(UNKNOWN_CITY),
        "rejected_at": lit(load_date),
    }
    return filter_unknown_city_airports(staged, cities).withColumns(rejection_columns)


def new_cities(airports: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the airport cities missing from the lookup table, with surrogate ids following the existing ones.

    The ids may have gaps, which lets each task generate them independently.
    """
    names = city_names(
        filter_unknown_city_airports(airports, cities)
    ).sortWithinPartitions("name")
    return names.select(
        (_first_free_id(cities) + monotonically_increasing_id()).alias("id"), "name"
    )


def _first_free_id(cities: DataFrame) -> Column:
    """Return the start of a range of 2**48 unused ids: the maximum id plus one, unless there are outlier ids."""
    used_blocks = cities.groupBy(shiftright("id", 48).alias("block")).agg(
        F.max("id").alias("last")
    )
    has_next = col("block") < 2**15 - 1
    before_gap = used_blocks.filter(has_next).join(
        used_blocks.selectExpr("block - 1 AS block"), "block", "left_anti"
    )
    return before_gap.agg(zeroifnull(F.min("last")) + 1).scalar()
