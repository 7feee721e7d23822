"""Schemas for the flat extract that the city publishes and the eight tables it is normalized into."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_TEXT_LENGTH = 255
MAX_CODE_LENGTH = 2


@dataclass(frozen=True, eq=False, repr=False)
class Table:
    """A table's schema (column name to Spark SQL type) and constraints.

    `key` is the primary key, `references` maps each foreign key column to its parent table, and
    `label` is the column that holds a row's human-readable description.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    references: dict[str, Table] = field(default_factory=dict)
    max_lengths: dict[str, int] = field(default_factory=dict)
    label: str | None = None

    def __repr__(self) -> str:
        return f"Table({self.name})"

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def id(self) -> str:
        """The name of the primary key column. Requires a single-column key."""
        (column,) = self.key
        return column

    @property
    def depth(self) -> int:
        """The length of the longest foreign key chain starting from this table."""
        return max((parent.depth + 1 for parent in self.references.values()), default=0)

    def empty(self, spark: SparkSession) -> DataFrame:
        return self.conform(
            spark.range(0).withColumns(dict.fromkeys(self.columns, F.lit(None)))
        ).limit(0)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            )
        )


Tables = dict[Table, DataFrame]


def group_by_dependency_tier(tables: Iterable[Table]) -> list[list[Table]]:
    """Group tables into tiers so that each table references only tables in earlier tiers."""
    sorted_tables = sorted(tables, key=lambda table: table.depth)
    return [
        list(tier) for _, tier in groupby(sorted_tables, key=lambda table: table.depth)
    ]


def _define_dimension(
    name: str, key: str, label: str, key_type: str = "bigint"
) -> Table:
    key_length_limit = {key: MAX_CODE_LENGTH} if key_type == "string" else {}
    columns = {key: key_type, label: "string"}
    return Table(
        name,
        columns,
        (key,),
        max_lengths={**key_length_limit, label: MAX_TEXT_LENGTH},
        label=label,
    )


# Table and column names match the database, including the misspelled premisis, date_occured and victim_decent.
AREA = _define_dimension("area", "area_id_pk", "area_name")
PREMISES = _define_dimension("premisis", "premisis_id_pk", "premisis_desc")
WEAPON = _define_dimension("weapon", "weapon_id_pk", "weapon")
STATUS = _define_dimension("status", "status_code", "status_desc", key_type="string")
CRIME = _define_dimension("crime", "crime_id_pk", "crime_desc")
LOCATION = _define_dimension("location", "location_id_pk", "location_name")
REPORT = Table(
    "report",
    {
        "report_id_pk": "bigint",
        "date_reported": "date",
        "date_occured": "timestamp_ntz",
        "victim_age": "int",
        "victim_sex": "string",
        "victim_decent": "string",
        "area_id_fk": "bigint",
        "premisis_id_fk": "bigint",
        "weapon_id_fk": "bigint",
        "location_id_fk": "bigint",
        "status_code": "string",
        "latitude": "double",
        "longitude": "double",
    },
    key=("report_id_pk",),
    references={
        "location_id_fk": LOCATION,
        "area_id_fk": AREA,
        "premisis_id_fk": PREMISES,
        "weapon_id_fk": WEAPON,
        "status_code": STATUS,
    },
    max_lengths={
        "victim_sex": MAX_CODE_LENGTH,
        "victim_decent": MAX_CODE_LENGTH,
        "status_code": MAX_CODE_LENGTH,
    },
)
LINK = Table(
    "crime_report",
    {"report_id_fk": "bigint", "crime_id_fk": "bigint"},
    key=("report_id_fk", "crime_id_fk"),
    references={"report_id_fk": REPORT, "crime_id_fk": CRIME},
)

CODE_TABLES = (AREA, PREMISES, WEAPON, STATUS, CRIME)
DIMENSIONS = (*CODE_TABLES, LOCATION)
ENTITIES = (*DIMENSIONS, REPORT)
TABLES = (*ENTITIES, LINK)

OPEN_STATUS = "OP"
ARREST_STATUSES = ("AR", "YA")

# The source CSV header, in order, with the type each field is read as. TIME OCC is a string
# because reading it as a number would drop its leading zeros.
CSV_FIELDS = {
    "DR_NO": "bigint",
    "Date Rptd": "string",
    "DATE OCC": "string",
    "TIME OCC": "string",
    "AREA": "bigint",
    "AREA NAME": "string",
    "Crm Cd": "bigint",
    "Crm Cd Desc": "string",
    "Vict Age": "int",
    "Vict Sex": "string",
    "Vict Descent": "string",
    "Premis Cd": "bigint",
    "Premis Desc": "string",
    "Weapon Used Cd": "bigint",
    "Weapon Desc": "string",
    "Status": "string",
    "Status Desc": "string",
    "Crm Cd 1": "bigint",
    "Crm Cd 2": "bigint",
    "Crm Cd 3": "bigint",
    "Crm Cd 4": "bigint",
    "LOCATION": "string",
    "LAT": "double",
    "LON": "double",
}
COLUMN_TO_HEADER = {header.lower().replace(" ", "_"): header for header in CSV_FIELDS}

EXTRACT = Table(
    "incident_extract",
    {name: CSV_FIELDS[header] for name, header in COLUMN_TO_HEADER.items()},
)
FEED = Table(
    "incident_feed",
    {
        "change_id": "bigint",
        "load_no": "int",
        "published_at": "timestamp_ntz",
        **EXTRACT.columns,
    },
)
CSV_LINES = Table(
    "incident_csv_lines", {"line_id": "bigint", "file_name": "string", "line": "string"}
)
WIDE_CSV_LINES = Table("wide_csv_lines", CSV_LINES.columns)
KEY_REQUESTS = Table(
    "key_requests",
    {
        "request_id": "bigint",
        "action": "string",
        "report_id": "bigint",
        "location_id": "bigint",
        "crime_id": "bigint",
        "area_id": "bigint",
        "premisis_id": "bigint",
        "weapon_id": "bigint",
        "status_code": "string",
        "new_report_id": "bigint",
        "new_location_id": "bigint",
        "new_crime_id": "bigint",
    },
)

# Tables for rows that maintenance jobs reject or archive.
REJECTED_MAPPINGS = Table(
    "refused_mapping",
    {
        "table_name": "string",
        "request_id": "bigint",
        "old_key": "bigint",
        "new_key": "bigint",
        "refusal": "string",
    },
)
WITHDRAWN_REPORTS = Table("withdrawn_report", REPORT.columns, REPORT.key)
WITHDRAWN_LINKS = Table("withdrawn_crime_report", LINK.columns, LINK.key)

# The (code, description) extract columns that populate each code table.
CODE_COLUMNS = {
    AREA.name: ("area", "area_name"),
    PREMISES.name: ("premis_cd", "premis_desc"),
    WEAPON.name: ("weapon_used_cd", "weapon_desc"),
    STATUS.name: ("status", "status_desc"),
    CRIME.name: ("crm_cd", "crm_cd_desc"),
}
CRIME_COLUMNS = ("crm_cd_1", "crm_cd_2", "crm_cd_3", "crm_cd_4")

# The extract columns that become foreign keys to a code table.
CODE_REFERENCES = {
    "area": AREA,
    "premis_cd": PREMISES,
    "weapon_used_cd": WEAPON,
    "status": STATUS,
    **dict.fromkeys(CRIME_COLUMNS, CRIME),
}
