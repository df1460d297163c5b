"""Helpers for SQL quoting, full-string regex matching and hash keys."""


def literal(value: str) -> str:
    """Escape and quote ``value`` as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_identifier(name: str) -> str:
    """Escape and quote ``name`` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def matches_fully(value: str, pattern: str) -> str:
    """Check whether all of ``value`` matches; unlike ``$``, this includes a trailing newline."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({value} RLIKE {literal(anchored_pattern)})"


def hash_key(*parts: str) -> str:
    """Return the MD5 hex digest of the parts joined by ``|``, or null if any part is null."""
    concat_args = ", '|', ".join(f"cast({part} AS string)" for part in parts)
    return f"md5(concat({concat_args}))"
