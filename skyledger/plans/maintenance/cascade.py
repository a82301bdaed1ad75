"""Cascade airport and airline deletes and code updates to the flights that reference them.

The dimension and the flights are updated atomically, so readers never see orphaned rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, count, isnotnull, isnull, length

from skyledger.functions.conditions import any_of
from skyledger.operators.constraints import CONSTRAINTS, first_violation
from skyledger.operators.joins import broadcast_if_small
from skyledger.operators.profiling import union_labelled
from skyledger.schemas import AIRPORT_CODE_LENGTH, FLIGHTS, FOREIGN_KEYS, Table
from skyledger.sources.store import Replace, Store


def delete_codes(store: Store, dimension: Table, codes: DataFrame) -> None:
    """Delete the ``dimension`` rows whose ``iata`` is in ``codes``, and all flights that reference them."""
    delete_keys = codes.selectExpr("iata AS old_iata", "iata").distinct()
    fk_columns = _get_foreign_key_columns(dimension)

    def exclude_deleted(df: DataFrame, columns: list[str]) -> DataFrame:
        return _lookup_new_codes(df, columns, delete_keys).filter(
            ~_has_new_code(columns)
        )

    months = store.months_touched(
        FLIGHTS,
        _lookup_new_codes(store.read(FLIGHTS), fk_columns, delete_keys).filter(
            _has_new_code(fk_columns)
        ),
    )
    store.commit(
        Replace(dimension, exclude_deleted(store.read(dimension), ["iata"])),
        Replace(
            FLIGHTS, exclude_deleted(store.read(FLIGHTS, months), fk_columns), months
        ),
    )


def update_codes(store: Store, dimension: Table, code_mapping: DataFrame) -> None:
    """Apply ``code_mapping`` (``old_iata`` to ``iata``) to ``dimension`` and the flights that reference it.

    Raises ValueError before writing if a code would be too long, missing, ambiguous or duplicated.
    """
    fk_columns = _get_foreign_key_columns(dimension)

    def remap_codes(df: DataFrame, columns: list[str]) -> DataFrame:
        return _lookup_new_codes(df, columns, code_mapping).withColumns(
            {name: coalesce(f"new_{name}", name) for name in columns}
        )

    updated_df = remap_codes(store.read(dimension), ["iata"])
    _validate_code_changes(updated_df, dimension, code_mapping)
    months = store.months_touched(
        FLIGHTS,
        _lookup_new_codes(store.read(FLIGHTS), fk_columns, code_mapping).filter(
            _has_new_code(fk_columns)
        ),
    )
    store.commit(
        Replace(dimension, updated_df),
        Replace(FLIGHTS, remap_codes(store.read(FLIGHTS, months), fk_columns), months),
    )


def _validate_code_changes(
    updated_df: DataFrame, dimension: Table, code_mapping: DataFrame
) -> None:
    is_valid = isnull("new_iata") | first_violation(CONSTRAINTS[dimension]).isNull()
    codes_by_side = {
        "new": updated_df.select("iata", is_valid.alias("is_valid")),
        "old": code_mapping.select("old_iata", isnotnull("iata")),
    }
    is_unique_and_valid = (count("*") == 1) & bool_and("is_valid")
    codes = (
        union_labelled("side", codes_by_side)
        .groupBy("side", "iata")
        .agg(is_unique_and_valid.alias("is_sound"))
    )
    if violation := codes.filter("NOT is_sound").first():
        raise ValueError(
            f"Changes must map one to one onto valid codes; see the {violation.side} code {violation.iata!r}."
        )


def detect_code_changes(airports: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return ``old_iata`` and ``iata`` for stored airports that arrive with a new code, matched on name and city.

    Only one-to-one matches between an airport and a new code are returned. Both sides are first
    aggregated by name and city, which avoids a many-to-many join between airports with the same name.
    """
    join_keys = ["name", "city"]
    stored_df = airports.groupBy(*join_keys).agg(
        F.min("iata").alias("old_iata"), count("*").alias("airports")
    )
    new_codes = incoming_df.filter(length("iata") == AIRPORT_CODE_LENGTH).join(
        airports, "iata", "left_anti"
    )
    candidates = (
        new_codes.select("iata", *join_keys).distinct().join(stored_df, join_keys)
    )
    candidate_counts = candidates.groupBy(*join_keys).agg(count("*").alias("codes"))
    matches_per_code = (
        candidates.join(candidate_counts, join_keys)
        .groupBy("iata")
        .agg(
            F.min("old_iata").alias("old_iata"),
            F.sum("airports").alias("airports"),
            F.max("codes").alias("codes"),
        )
    )
    return matches_per_code.filter("airports = 1 AND codes = 1").select(
        "old_iata", "iata"
    )


def detect_name_changes(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the stored airports or airlines whose code appears in ``incoming_df`` with a different name."""
    is_renamed = (stored_df["iata"] == incoming_df["iata"]) & (
        stored_df["name"] != incoming_df["name"]
    )
    return stored_df.join(incoming_df, is_renamed, "left_semi")


def _get_foreign_key_columns(dimension: Table) -> list[str]:
    if dimension not in FOREIGN_KEYS.values():
        raise ValueError(f"No column of the flights refers to {dimension.name}.")
    return [column for column, table in FOREIGN_KEYS.items() if table == dimension]


def _lookup_new_codes(
    df: DataFrame, columns: list[str], code_mapping: DataFrame
) -> DataFrame:
    """Add ``new_<column>`` for each of ``columns``, null where the code has no match in ``code_mapping``."""
    code_mapping = broadcast_if_small(code_mapping)
    for name in columns:
        df = df.join(
            code_mapping.selectExpr(f"old_iata AS {name}", f"iata AS new_{name}"),
            name,
            "left",
        )
    return df


def _has_new_code(columns: list[str]) -> Column:
    return any_of(isnotnull(f"new_{name}") for name in columns)
