"""Reference SQL of the jobs, for checking them against a second engine (DuckDB).

Each file states what one job returns over the raw tables, registered as
views under their own names. `$name` placeholders are filled from the job's
parameters; `$bid_load_rows` expands to the shared definition of the rows the
bid rules count.
"""

from __future__ import annotations

import datetime as dt
from importlib import resources
from string import Template


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql(name: str, **params) -> str:
    values = {k: (v.isoformat() if isinstance(v, (dt.date, dt.datetime)) else v) for k, v in params.items()}
    for fragment in ["valid_readings", "valid_prices", "bid_load_rows", "bids"]:
        values[fragment] = Template(_text(fragment)).substitute(values)
    return Template(_text(name)).substitute(values)
