"""JSON formats and record headers for published messages."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADERS_TYPE = "array<struct<header_key: string, header_value: string>>"

# Header containing an incident's event time in epoch milliseconds.
EVENT_TIME_HEADER = "record-timestamp"

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Simple JSON literals: no escapes, signs or exponents, and guaranteed not to overflow their type.
SIMPLE_VALUE_PATTERNS = {
    "string": r'"[^"\\\x00-\x1f]*+"',
    "bigint": r"(?:0|[1-9][0-9]{0,17}+)",
    "double": r"(?:0|[1-9][0-9]{0,17}+)\.[0-9]{1,20}+",
}


class Field(NamedTuple):
    """Mapping from a JSON field to a column name and Spark SQL type."""

    name: str
    column: str
    type: str


@dataclass(frozen=True)
class MessageFormat:
    """Schema of a flat JSON message: its required typed fields and the columns that form its key."""

    key_columns: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    def key(self) -> Column:
        """Build the message key by joining the key columns with underscores."""
        return F.concat_ws("_", *self.key_columns)

    def encode(self) -> Column:
        """Serialize a row as compact JSON."""
        struct_args = ", ".join(
            f"'{field.name}', {field.column}" for field in self.fields
        )
        return F.to_json(
            F.expr(f"named_struct({struct_args})"), {"ignoreNullFields": "false"}
        )

    def is_plain(self, json_col: str) -> Column:
        """Return whether a message exactly matches the layout ``encode`` produces for simple values.

        Nearly all messages do, which allows a fast path: splitting on quotes is much cheaper than parsing JSON.
        """
        fields_regex = ",".join(
            f'"{name}":{SIMPLE_VALUE_PATTERNS[data_type]}'
            for name, _, data_type in self.fields
        )
        return F.expr(rf"coalesce({json_col} RLIKE r'^\{{{fields_regex}\}}\z', false)")

    def plain_values(self, tokens_col: str) -> dict[str, Column]:
        """Extract typed columns from a message that satisfies ``is_plain`` and has been split on quotes."""
        values, token_index = {}, 2
        for _, column, data_type in self.fields:
            if data_type == "string":
                values[column] = F.expr(f"{tokens_col}[{token_index + 1}]")
                token_index += 4
            else:
                # Strip the leading colon and the trailing comma or brace from a numeric token.
                token = f"{tokens_col}[{token_index}]"
                values[column] = F.expr(
                    f"CAST(substr({token}, 2, length({token}) - 2) AS {data_type})"
                )
                token_index += 2
        return values

    def parse(self, json_col: str) -> Column:
        """Parse an arbitrary message into the array expected by ``members``.

        Spark's JSON reader ignores content after the first value and coerces any value to a string
        on request. To detect trailing content, the message is wrapped in an array and followed by a
        hash sentinel that it cannot spoof. To prevent coercion, string fields are read as variants.
        """
        fields_ddl = ", ".join(
            f"`{name}`: {'variant' if data_type == 'string' else data_type}"
            for name, _, data_type in self.fields
        )
        wrapped_json = f"""concat('[', {json_col}, ',{{"{self._seal_field}":', string(xxhash64({json_col})), '}}]')"""
        return F.from_json(
            F.expr(wrapped_json), f"array<struct<{fields_ddl}>>", STRICT_JSON
        )

    def members(self, parsed_col: str, json_col: str) -> Column:
        """Return a struct of typed columns, or null unless the message is a single object matching the schema."""
        checks = [
            f"size({parsed_col}) = 2",
            f"get({parsed_col}, 1).`{self._seal_field}` = xxhash64({json_col})",
        ]
        values = []
        for name, column, data_type in self.fields:
            value = f"get({parsed_col}, 0).`{name}`"
            checks.append(
                f"schema_of_variant({value}) = 'STRING'"
                if data_type == "string"
                else f"{value} IS NOT NULL"
            )
            values.append(f"CAST({value} AS {data_type}) AS {column}")
        return F.expr(
            f"CASE WHEN {' AND '.join(checks)} THEN struct({', '.join(values)}) END"
        )

    @property
    def _seal_field(self) -> str:
        return next(field.name for field in self.fields if field.type == "bigint")


# Wire formats that consumers of the output topics rely on. Fields are listed in serialization order.
STATS = MessageFormat(
    key_columns=("month", "category", "district"),
    fields=(
        Field("Month", "month", "string"),
        Field("District", "district", "string"),
        Field("PrimaryDescription", "category", "string"),
        Field("TotalCrimes", "total", "bigint"),
        Field("Arrests", "arrests", "bigint"),
        Field("DomesticCrimes", "domestic", "bigint"),
        Field("FBICrimes", "index_crimes", "bigint"),
    ),
)
ALERT = MessageFormat(
    key_columns=("district",),
    fields=(
        Field("start", "window_start", "string"),
        Field("end", "window_end", "string"),
        Field("district", "district", "string"),
        Field("fbiCrimes", "index_crimes", "bigint"),
        Field("totalCrimes", "total", "bigint"),
        Field("percentage", "percentage", "double"),
    ),
)
THRESHOLD_CROSSING = MessageFormat(
    key_columns=ALERT.key_columns,
    fields=(
        *ALERT.fields,
        Field("change", "change", "string"),
        Field("changeNo", "change_no", "bigint"),
    ),
)


def headers(expressions: dict[str, str]) -> Column:
    """Build an array of record headers from a mapping of header names to SQL expressions."""
    structs = (
        f"named_struct('header_key', '{key}', 'header_value', string({sql}))"
        for key, sql in expressions.items()
    )
    return F.expr(f"CAST(array({', '.join(structs)}) AS {HEADERS_TYPE})")


def build_event_time_header(event_ts_col: str = "event_ts") -> Column:
    """Return a header array containing the event time, or an empty array if the event time is null."""
    event_time_headers = headers({EVENT_TIME_HEADER: f"unix_millis({event_ts_col})"})
    return F.when(F.isnull(event_ts_col), headers({})).otherwise(event_time_headers)


def header_value(key: str, headers_col: str = "msg_headers") -> Column:
    """Return the value of the last header with the given key, or null if there is none."""
    keys, values = (
        F.reverse(f"{headers_col}.{field}") for field in ("header_key", "header_value")
    )
    return F.get(values, F.array_position(keys, key).cast("int") - 1)


def parse_event_time_header(headers_col: str = "msg_headers") -> Column:
    """Parse the event time header as a timestamp; null unless it is an integer of at most 13 digits."""
    millis_str = F.regexp_substr(
        header_value(EVENT_TIME_HEADER, headers_col), F.lit(r"^-?[0-9]{1,13}\z")
    )
    return F.timestamp_millis(millis_str.cast("bigint"))
