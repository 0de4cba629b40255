"""Table contracts: one declaration drives the DDL, the parse schema and the required-field list.

A contract is read from a contract table with one row per declared column
(``table_name, field_name, ordinal, declared_type, required, primary_key``).
The generated primary key is part of the table but never parsed from payloads.
A topic finds its contract by dropping the hyphens from its name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared model types and the Spark column type a payload field parses to;
# any other declared type (AutoString, big integers, JSON, ...) is text.
SPARK_TYPES = {
    "Integer": T.IntegerType(),
    "Float": T.DoubleType(),
    "Date": T.DateType(),
    "DateTime": T.TimestampType(),
    "Boolean": T.BooleanType(),
}
# Database column type created for each declared type.
DATABASE_TYPES = {
    "Integer": "integer",
    "AutoString": "character varying",
    "Date": "date",
    "Float": "double precision",
    "DateTime": "timestamp without time zone",
    "Boolean": "boolean",
}
# Database types that hold each declared type without a change of kind.
COMPATIBLE_DATABASE_TYPES = {
    "Integer": ("integer", "bigint"),
    "AutoString": ("character varying", "text"),
    "Date": ("date",),
    "Float": ("double precision", "real", "numeric"),
    "DateTime": ("timestamp without time zone", "timestamp with time zone"),
    "Boolean": ("boolean",),
}


class MissingContractError(LookupError):
    """A topic's destination table has no declared contract."""


@dataclass(frozen=True)
class Field:
    name: str
    declared_type: str
    required: bool
    ordinal: int

    @property
    def spark_type(self) -> T.DataType:
        return SPARK_TYPES.get(self.declared_type, T.StringType())


@dataclass(frozen=True)
class Contract:
    """A declared table: payload fields in declaration order, plus its generated key."""

    table: str
    fields: tuple[Field, ...]
    primary_key: str | None = "row_id"

    @property
    def schema(self) -> T.StructType:
        """Parse schema of the payload; the required flag is kept as ``nullable=False``."""
        return T.StructType([T.StructField(f.name, f.spark_type, not f.required) for f in self.fields])

    @property
    def text_schema(self) -> T.StructType:
        """The same fields all as text: a text field takes any JSON value."""
        return T.StructType([T.StructField(f.name, T.StringType()) for f in self.fields])

    @property
    def required(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.fields if f.required)

    @property
    def optional(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.fields if not f.required)

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.fields)

    def with_fields(self, names) -> "Contract":
        """The same contract parsing only the required fields and ``names``.

        Validity depends on the required fields alone, so a report that reads
        a few fields parses a smaller schema and gets the same outcomes.
        """
        keep = set(self.required) | set(names)
        return Contract(self.table, tuple(f for f in self.fields if f.name in keep), self.primary_key)

    @property
    def has_typed_fields(self) -> bool:
        return any(not isinstance(f.spark_type, T.StringType) for f in self.fields)


def table_for_topic(topic: str) -> str:
    """Destination table of a topic: the topic name with every hyphen removed."""
    return topic.replace("-", "")


def table_for_topic_col(topic: Column) -> Column:
    return F.translate(topic, "-", "")


def spark_type_name_col(declared_type: Column) -> Column:
    """SQL name of the Spark type each declared type parses to."""
    expr = F.lit("STRING")
    for name, dtype in reversed(list(SPARK_TYPES.items())):
        expr = F.when(declared_type == name, F.lit(dtype.simpleString().upper())).otherwise(expr)
    return expr


def database_type_col(declared_type: Column) -> Column:
    """Database type created for a declared type; unknown declared types become text."""
    expr = F.lit("character varying")
    for name, db_type in DATABASE_TYPES.items():
        expr = F.when(declared_type == name, F.lit(db_type)).otherwise(expr)
    return expr


def compatible_type_col(declared_type: Column, data_type: Column) -> Column:
    """Whether an existing column's database type holds the declared type."""
    expr = data_type.isin(*COMPATIBLE_DATABASE_TYPES["AutoString"])
    for name, db_types in COMPATIBLE_DATABASE_TYPES.items():
        expr = F.when(declared_type == name, data_type.isin(*db_types)).otherwise(expr)
    return expr


def load_contracts(contract_fields: DataFrame) -> dict[str, Contract]:
    """Every table declared in the given rows, a few for each column."""
    rows = contract_fields.select("table_name", "field_name", "ordinal", "declared_type", "required", "primary_key").collect()
    by_table: dict[str, dict[str, object]] = {}
    for r in rows:
        entry = by_table.setdefault(r.table_name, {"fields": {}, "pk": None})
        if r.primary_key:
            entry["pk"] = r.field_name
        else:
            entry["fields"][r.field_name] = Field(r.field_name, r.declared_type, bool(r.required), int(r.ordinal))
    return {
        name: Contract(name, tuple(sorted(e["fields"].values(), key=lambda f: (f.ordinal, f.name))), e["pk"])
        for name, e in by_table.items()
    }


def contract_for_topic(contracts: dict[str, Contract], topic: str) -> Contract:
    """The topic's contract, or an error naming the missing table (raised before any data is read)."""
    table = table_for_topic(topic)
    try:
        return contracts[table]
    except KeyError:
        raise MissingContractError(f"topic {topic!r} routes to table {table!r}, which has no contract") from None
