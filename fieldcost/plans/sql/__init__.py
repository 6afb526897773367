"""What each job returns, stated in plain DuckDB SQL over the input tables.

The statements take the obvious route, with whole-group windows, joins of all pairs and integer
arithmetic. They share no logic with the jobs, and the tests compare the two.

In a statement, `{name}` stands for another statement or an input table, and
`{name with other as input}` for the same with one of its inputs exchanged.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\{([a-z_]+)(?: with (\w+) as (\w+))?\}")
# Shorthands whose arguments are column names or numbers. `half_even` divides two integers.
_MACROS = {
    "stripped": r"regexp_replace({0}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')",
    "half_even": (
        "(sign({0}) * sign({1}) * ((2 * abs({0}) + abs({1})) // (2 * abs({1}))"
        " - ((2 * abs({0}) + abs({1})) % (4 * abs({1})) = 2 * abs({1}))::INT))"
    ),
}
_MACRO_PATTERN = re.compile(rf"\b({'|'.join(_MACROS)})\(([\w., ]+)\)")


def has_statement(name: str) -> bool:
    """Whether SQL states the named job's result."""
    return (_SQL_DIR / f"{name}.sql").exists()


def render_statement(name: str) -> str:
    """The named statement as one query, with all that it builds on."""
    aliases: dict[str, str] = {}
    last = _resolve_include(name, {}, aliases)
    steps = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{text})" for text, alias in aliases.items()
    )
    return f"WITH {steps}\nSELECT * FROM {last}"


def _resolve_include(
    name: str, exchanged: dict[str, str], aliases: dict[str, str]
) -> str:
    exchanged = dict(exchanged)
    name = exchanged.pop(name, name)
    if not has_statement(name):
        return name
    text = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    text = _MACRO_PATTERN.sub(
        lambda use: _MACROS[use[1]].format(*use[2].split(", ")), text
    )
    text = _INCLUDE_PATTERN.sub(
        lambda use: _resolve_include(use[1], exchanged | {use[3]: use[2]}, aliases),
        text,
    )
    return aliases.setdefault(text, f"{name}_{len(aliases)}")
