"""Shared DuckDB SQL fragments for the ``*_sql`` modules.

Those modules define each job's expected output as simply as possible, ignoring scale and state.
They read the input tables as views and return times as timezone-naive UTC timestamps.
"""

# DuckDB's upper() maps characters one-to-one, so multi-character mappings are applied first.
_MULTICHAR_UPPER_LETTERS = [
    letter for letter in map(chr, range(0x80, 0x10000)) if len(letter.upper()) > 1
]


def floor_to(number: str, step: int) -> str:
    return f"({number} - ({number} % {step} + {step}) % {step})"


def at(epoch_ms: str) -> str:
    return f"make_timestamp(({epoch_ms})::BIGINT * 1000)"


def utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def bounds(size_ms: int) -> str:
    """Return SQL for the bounds of the window that begins at the ``start`` column."""
    return f"{at('start')} AS window_start, {at(f'start + {size_ms}')} AS window_end"


def starts(epoch_ms: str, size_ms: int, slide_ms: int | None = None) -> str:
    """Return SQL that yields one row, with a ``start`` column, per window containing a timestamp."""
    last_start = floor_to(epoch_ms, slide_ms or size_ms)
    return f"unnest(range({last_start}, {last_start} - {size_ms}, -{slide_ms or size_ms})) AS start"


def full_upper(text: str) -> str:
    expansions = ", ".join(
        f"['{letter}', '{letter.upper()}']" for letter in _MULTICHAR_UPPER_LETTERS
    )
    replace_lambda = "lambda done, pair: [replace(done[1], pair[1], pair[2])]"
    return f"upper(list_reduce([{expansions}], {replace_lambda}, [{text}])[1])"


def json_object(text: str) -> str:
    """Return SQL that parses ``text`` into a ``doc`` column, null unless it is a JSON object."""
    return (
        f"CASE WHEN json_type(try_cast({text} AS JSON)) = 'OBJECT' "
        f"THEN try_cast({text} AS JSON) END AS doc"
    )


def json_text(path: str, doc: str = "doc") -> str:
    return f"json_extract_string({doc}, '$.{path}')"


def json_integer(path: str, sql_type: str = "BIGINT", doc: str = "doc") -> str:
    return (
        f"CASE WHEN json_type({doc}, '$.{path}') IN ('BIGINT', 'UBIGINT') "
        f"THEN try_cast({json_text(path, doc)} AS {sql_type}) END"
    )


def integer(text: str, sql_type: str = "BIGINT") -> str:
    return f"if(regexp_full_match({text}, '-?[0-9]+'), try_cast({text} AS {sql_type}), NULL)"


def sessions(query: str, keys: str, time: str, gap: int) -> str:
    """Return SQL that sessionizes ``query``, adding a per-key ``session`` number."""
    window_spec = f"PARTITION BY {keys} ORDER BY {time}"
    return f"""(
        SELECT *, count(*) FILTER (breaks) OVER ({window_spec}) AS session
        FROM (SELECT *, {time} - lag({time}) OVER ({window_spec}) > {gap} AS breaks FROM ({query}))
    )"""
