"""Reference SQL for cross-checking the reports against a second engine (DuckDB).

Each ``<name>.sql`` file sits next to the code it mirrors and reads the input tables by name. It can also
reference another file's result by file name. The placeholder ``${name run_date kind}`` expands to a file's
result for a different run, where ``kind`` is ``initial`` or ``ongoing``.
"""

import re
from datetime import date
from functools import cache
from pathlib import Path

from alertctl.period import DEFAULT_RUN, ControlRun

_RELATION_PATTERN = re.compile(r"\b(?:from|join)\s+(\w+)")
_RUN_REFERENCE_PATTERN = re.compile(r"\$\{(\w+) ([\d-]+) (initial|ongoing)\}")


@cache
def statements() -> dict[str, str]:
    """Return the contents of every SQL file in the package, keyed by file stem."""
    return {
        file.stem: file.read_text(encoding="utf-8")
        for file in Path(__file__).parent.rglob("*.sql")
    }


def complete(statement: str, run: ControlRun = DEFAULT_RUN) -> str:
    """Return ``statement`` with its dependencies prepended as CTEs and its run placeholders substituted."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _RELATION_PATTERN.findall(sql):
            if name in statements() and name not in dependencies:
                collect_dependencies(statements()[name])
                dependencies[name] = statements()[name]

    def expand_run_reference(match: re.Match) -> str:
        return f"({render_sql(match[1], ControlRun(date.fromisoformat(match[2]), match[3] == 'initial'))})"

    collect_dependencies(statement)
    ctes = ",\n".join(
        f"{name} as (\n{sql})"
        for name, sql in {**dependencies, "answer": f"{statement}\n"}.items()
    )
    sql = _RUN_REFERENCE_PATTERN.sub(
        expand_run_reference, f"with {ctes}\nselect * from answer"
    )
    return sql.replace("${run_date}", str(run.run_date)).replace(
        "${initial}", str(run.initial)
    )


def render_sql(name: str, run: ControlRun = DEFAULT_RUN) -> str:
    """Render the named SQL file as a self-contained statement."""
    return complete(statements()[name], run)
