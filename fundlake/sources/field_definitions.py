"""The payload fields of each raw table in DuckDB SQL, as the base of ``fundlake.definitions``.

DuckDB's JSON reader is the more lenient one: it lets trailing commas, NaN and keys repeated in
nested objects through. Payloads like those are tested against stated results instead.
"""

from collections.abc import Mapping

from fundlake.functions.payload import Field
from fundlake.sources.fields import FIELDS_BY_TABLE

_PARSE_NUMBER_SQL = r"""try_cast(regexp_extract(replace({}, ',', '.'),
    '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DECIMAL(38, 10))"""
_PARSE_DATE_SQL = (
    r"try_cast(regexp_extract({}, '^(\d\d\d\d-\d\d-\d\d)([T ]|$)', 1) AS DATE)"
)
_PARSE_TIMESTAMP_SQL = r"""try_cast(regexp_extract({},
    '^(\d\d\d\d-\d\d-\d\d([T ][\d:.]+)?)( ?(Z|UTC|[+-][\d:]+))?$', 1) AS TIMESTAMP)"""


def _field_columns(name: str, field: Field) -> list[str]:
    texts = [f"json_extract_string(doc, '$.{key}')" for key in field.keys]
    types = [f"json_type(doc, '$.{key}')" for key in field.keys]
    first_text = f"coalesce({', '.join(texts)})"
    first_valid = f"coalesce({', '.join(map(_PARSE_NUMBER_SQL.format, texts))})"
    if field.kind == "number":
        cases = " ".join(map("WHEN {} IS NOT NULL THEN {}".format, types, texts))
        return [
            f"{_PARSE_NUMBER_SQL.format(f'CASE {cases} END')} AS {name}",
            f"coalesce({', '.join(types)}) AS {name}_json_type",
            f"{first_valid} AS {name}_under_any_key",
        ]
    value = {
        "text": first_text,
        "upper_text": f"upper({first_text})",
        "digits": f"regexp_replace({first_text}, '[^0-9]', '', 'g')",
        "flag": f"regexp_full_match({first_text}, '(?i)false|f|no|n|off|0') IS NOT TRUE",
        "time": _PARSE_TIMESTAMP_SQL.format(first_text),
        "date": f"coalesce({', '.join(map(_PARSE_DATE_SQL.format, texts))})",
        "first_number": first_valid,
    }
    return [f"{value[field.kind]} AS {name}"]


def _fields_sql(table: str, fields: Mapping[str, Field]) -> str:
    columns = ",\n".join(
        sql for item in fields.items() for sql in _field_columns(*item)
    )
    return f"""
SELECT '{table}' AS source, payload, loaded_at, doc IS NOT NULL AS readable,
{columns}
FROM (
    SELECT *, CASE WHEN NOT json_valid(payload) THEN NULL
                   WHEN json_type(payload) != 'OBJECT' THEN NULL
                   WHEN len(json_keys(payload)) = list_unique(json_keys(payload)) THEN payload
              END AS doc
    FROM {table}
    WHERE loaded_at < (FROM load_cutoff)
)"""


FIELDS_SQL = {
    table.replace("raw_", "typed_"): _fields_sql(table, fields)
    for table, fields in FIELDS_BY_TABLE.items()
}
