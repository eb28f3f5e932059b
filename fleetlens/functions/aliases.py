"""Header vocabulary of fleet report workbooks and spreadsheet missing tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical column name -> accepted header spellings (lower-cased, trimmed).
HEADER_ALIASES = {
    "entity_name": ["reporting_entity_name", "entity name", "company name"],
    "operator_id": ["operator", "operator id", "operator_id"],
    "type": ["vehicle_type", "truck type", "type"],
    "size": ["size", "gross_mass", "mass"],
    "age": ["age"],
    "year_built": ["year_built", "manufacturing_year"],
    "fuel": ["fuel_consumption", "fuel", "fuel_liters", "fuel_kl"],
    "co2": ["co2_emissions", "co2", "co2_tonnes"],
    "km": ["distance", "kilometers", "km", "distance_km"],
    "year": ["year", "reporting_year", "period"],
}

# Columns a fleet file must have to be loaded.
REQUIRED_COLUMNS = ["entity_name", "year", "co2", "km"]

# Canonical columns parsed as numbers.
NUMERIC_COLUMNS = ["fuel", "co2", "km", "size", "age", "year"]

# Tokens a spreadsheet reader takes as missing when they are a cell's exact text.
READER_MISSING_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
                         "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
                         "n/a", "nan", "null"]

# Texts taken as missing after stripping white space.
STRIPPED_MISSING_TOKENS = ["", "nan", "NaN", "None", "N/A", "n/a"]

# Error texts of spreadsheet formulas that stand for "no number".
NUMERIC_SENTINELS = ["division by zero", "Division by zero", "DIVISION BY ZERO", "#DIV/0!",
                     "#VALUE!", "-"]

# Texts taken as missing after sentinels are removed, commas dropped and trimmed.
COERCED_MISSING_TOKENS = ["", "nan", "None"]


def alias_lookup() -> Column:
    """A literal map from accepted header spelling to canonical name."""
    pairs = []
    for canonical, spellings in HEADER_ALIASES.items():
        for s in spellings:
            pairs += [F.lit(s), F.lit(canonical)]
    return F.create_map(*pairs)


def all_aliases() -> list[str]:
    return [s for spellings in HEADER_ALIASES.values() for s in spellings]
