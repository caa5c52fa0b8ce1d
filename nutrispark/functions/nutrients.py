"""Pivoting nested nutrient lists into per-100 g measure columns.

Each measure is the last list entry of its name. The list is first narrowed to the entries
of the wanted names, then folded once (``aggregate``) into a struct holding the latest value
per name, so each row's list is traversed twice in all rather than once per measure. No
shuffle and no Python is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nutrispark.catalog import MEASURES, USDA_MEASURES


def null_nan(c: Column) -> Column:
    """NaN becomes null, so that it counts as missing."""
    return F.nanvl(c, F.lit(None).cast("double"))


def usda_nutrient_entries(food_nutrients: Column, unit_aware: bool = False) -> Column:
    """Entries of the 16 used names whose amount is present, as ``{name, unit, amount}``.

    With ``unit_aware`` the 'Energy' entries not given in kcal are left out.
    """
    names = [m.usda_name for m in USDA_MEASURES]

    def keep(e: Column) -> Column:
        cond = e["nutrient"]["name"].isin(names) & e["amount"].isNotNull()
        if unit_aware:
            cond = cond & ((e["nutrient"]["name"] != "Energy") | (F.upper(e["nutrient"]["unit_name"]) == "KCAL"))
        return cond

    return F.transform(
        F.filter(food_nutrients, keep),
        lambda e: F.struct(e["nutrient"]["name"].alias("name"), e["amount"].alias("amount")),
    )


def last_values(entries: Column, names: dict[str, str], value_field: str) -> Column:
    """Fold ``entries`` into a struct: for each column, the ``value_field`` of the last entry named ``names[column]``."""
    init = F.struct(*[F.lit(None).cast("double").alias(col) for col in names])

    def step(acc: Column, e: Column) -> Column:
        return F.struct(*[F.when(e["name"] == src, e[value_field]).otherwise(acc[col]).alias(col)
                          for col, src in names.items()])

    return F.aggregate(entries, init, step)


def usda_measures(entries: Column) -> Column:
    """Struct of the 16 measures: amount of the last entry of each name (null when absent)."""
    return last_values(entries, {m.column: m.usda_name for m in USDA_MEASURES}, "amount")


def usda_measure_columns(measures: Column) -> dict[str, Column]:
    """Measure column -> value from the ``usda_measures`` struct, NaN counted as missing."""
    return {m.column: null_nan(measures[m.column]) for m in USDA_MEASURES}


def off_nutriment_entries(nutriments: Column) -> Column:
    """Entries of the 17 used names (values may be null), as ``{name, per_100g}``."""
    names = [m.off_name for m in MEASURES]
    return F.transform(
        F.filter(nutriments, lambda e: e["name"].isin(names)),
        lambda e: F.struct(e["name"].alias("name"), e["per_100g"].alias("per_100g")),
    )


def off_measures(entries: Column) -> Column:
    """Struct of the 17 measures: per-100 g value of the last entry of each name, even if null."""
    return last_values(entries, {m.column: m.off_name for m in MEASURES}, "per_100g")


def off_measure_columns(measures: Column, unit_aware: bool = False) -> dict[str, Column]:
    """Measure column -> value from the ``off_measures`` struct, scaled to the column's unit.

    Values stay null when missing (NaN included); the caller decides how to fill them. With
    ``unit_aware`` vitamins A and D (grams in the source) are turned into micrograms.
    """
    out = {}
    for m in MEASURES:
        value = null_nan(measures[m.column])
        factor = m.off_factor
        if unit_aware and m.column in ("vitamin_a_ug", "vitamin_d_ug"):
            factor = 1_000_000.0
        out[m.column] = value * F.lit(factor) if factor != 1.0 else value
    return out
