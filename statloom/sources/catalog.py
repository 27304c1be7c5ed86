"""Load tables stored in a data directory as ``<name>.parquet``, ``<name>.csv``, ``<name>.xlsx`` or ``<name>.shp``.

The first three may be single files or directories of files. Parquet embeds its own schema; the other formats use
:data:`SCHEMAS`, falling back to schema inference for tables that are not listed there.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from statloom.plans.placement import as_schema
from statloom.sources.csv import (
    DEFAULT_NULL_VALUES,
    SOURCE_FILE,
    read_csv_by_position,
    read_csv_text,
)
from statloom.sources.fields import apply_types
from statloom.sources.files import list_directory, exists
from statloom.sources.shapefile import read_shapefiles
from statloom.sources.xlsx import read_xlsx

MONTHS = range(1, 13)

SCHEMAS = {
    "flights": """year int, month int, day int, dep_time int, sched_dep_time int, dep_delay double, arr_time int,
        sched_arr_time int, arr_delay double, carrier string, flight int, tailnum string, origin string, dest string,
        distance double""",
    "planes": "tailnum string, year int, manufacturer string, model string, seats int",
    "airlines": "carrier string, name string",
    "airports": "code string, name string, tz int",
    "players": "player_id string, name_first string, name_last string",
    "player_seasons": """player_id string, year_id int, stint int, team_id string, lg_id string, ab int, r int, h int,
        hr int, sb int, bb int, so int, w int, l int, pitch_so int, ra int""",
    "housing": """block_id bigint, median_age string, total_rooms string, total_bedrooms string, population string,
        households string, median_income string, ocean_prox string, median_house_value string""",
    "salaries": """report_id bigint, company string, title string, location string, total_comp string,
        base_salary double, stock_grants double, bonus double, years_experience string, time_with_company double,
        gender string, deg_masters int, deg_bachelors int, deg_doctorate int, deg_highschool int, deg_somecollege int,
        race_asian int, race_white int, race_multi int, race_black int, race_hispanic int, race string,
        education string, age int, height string, zodiac int, sat int, gpa double""",
    "health_survey": """respondent_id bigint, diabetes int, high_bp int, high_chol int, bmi double, smoker int,
        stroke int, heart_attack int, phys_active int, fruit_daily int, veg_daily int, heavy_drinker int,
        has_healthcare int, not_afford_doctor int, general_health int, mental_health_days double,
        physical_health_days double, hard_climb_stairs int, sex int, age_bracket int, education_bracket int,
        income_bracket int, zodiac int""",
    "wines": """wine_id bigint, alcohol double, malic_acid double, ash double, ash_alkalinity double, magnesium double,
        total_phenols double, flavonoids double, stilbenes double, proanthocyanins double, color_intensity double,
        hue double, od280 double, proline double""",
    "inspections": """inspection_id bigint, business_name string, license_id bigint, facility_type string,
        inspection_date string, inspection_type string, results string, violations string, latitude double,
        longitude double, logged_at string""",
    "community_areas": "comarea bigint, community string",
    "energy_use": f"""community_area_name string, census_block bigint, building_type string, building_subtype string,
        {", ".join(f"kwh_{month} double" for month in MONTHS)}, total_kwh double,
        {", ".join(f"therm_{month} double" for month in MONTHS)}, total_therms double,
        electricity_accounts string, average_stories double, average_building_age double""",
    "daily_cases": """district_id bigint, case_date string, reported_at timestamp_ntz, total int, female int, male int,
        age_0_17 int, age_18_29 int, age_30_39 int, age_40_49 int, age_50_59 int, age_60_69 int, age_70_79 int,
        age_80_plus int, age_unknown int""",
}

# Salary survey exports use the question text as headers, so their columns are mapped by position.
_POSITIONAL_TABLES = {"salaries"}
_MULTILINE_TABLES = {"inspections"}
# "NA" is a baseball league ID here, so it must not be read as null.
_NULL_VALUE_OVERRIDES = {"player_seasons": ("",)}


def _read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    if name in _POSITIONAL_TABLES:
        return read_csv_by_position(spark, path, SCHEMAS[name], header=True)
    raw_df = read_csv_text(
        spark,
        path,
        name in _MULTILINE_TABLES,
        _NULL_VALUE_OVERRIDES.get(name, DEFAULT_NULL_VALUES),
    )
    if name not in SCHEMAS:
        return apply_types(raw_df.drop(SOURCE_FILE), None)
    # Omit columns missing from the files, so a job that needs one fails instead of reporting on nulls.
    source_columns = set(raw_df.columns)
    return apply_types(
        raw_df,
        StructType(
            [
                field
                for field in as_schema(SCHEMAS[name])
                if field.name in source_columns
            ]
        ),
    )


_READERS = {
    "parquet": lambda spark, path, name: spark.read.parquet(path),
    "csv": _read_csv_table,
    "xlsx": lambda spark, path, name: read_xlsx(spark, path, SCHEMAS.get(name)),
    "shp": lambda spark, path, name: read_shapefiles(spark, path, SCHEMAS.get(name)),
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table from the data directory, using the first supported format found."""
    for extension, reader in _READERS.items():
        path = f"{data_dir}/{name}.{extension}"
        if exists(spark, path):
            return reader(spark, path, name)
    raise FileNotFoundError(f"{data_dir} has no table {name} as {', '.join(_READERS)}.")


def table_names(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the sorted names of the tables in the data directory."""
    entries = (entry.rpartition(".") for entry in list_directory(spark, data_dir))
    return sorted(
        {name for name, _, extension in entries if name and extension in _READERS}
    )


def load_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """Load the named tables from the data directory, or all tables by default."""
    return {
        name: load_table(spark, data_dir, name)
        for name in names or table_names(spark, data_dir)
    }


def run_sql(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    statement: str,
    params: dict[str, Any] | None = None,
) -> DataFrame:
    """Register the tables as temporary views and run a SQL statement with optional ``:name`` parameters."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return spark.sql(statement, params)
