"""What the ready-made queries return, stated plainly in DuckDB's SQL. The tests compare the two.

``<query>.sql`` is named after the query's function and reads the input tables under their own names,
in a session whose time zone is UTC. ``{{part}}`` stands for the subquery in ``parts/<part>.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files


def has_statement(query: str) -> bool:
    """Whether SQL states the result of this query. Trained models and estimates have none."""
    return files(__name__).joinpath(f"{query}.sql").is_file()


def get_statement(query: str) -> str:
    """The complete SQL for a query."""
    text = files(__name__).joinpath(f"{query}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda part: f"(\n{get_statement(f'parts/{part[1]}')})", text
    )
