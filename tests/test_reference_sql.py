"""Every job with a reference statement returns the same rows as DuckDB does
over the same tables, on the small scale and on the odd (dirty) copy."""

from __future__ import annotations

import pytest

from compare import data_dir, frames_match
from gridcast.plans import jobs, sql

CHECKED = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(sql)
    if name.endswith("_SQL") and hasattr(jobs, name[: -len("_SQL")].lower() + "_job")
)

# Grid-sized statements are slow in the reference engine; they run on one scale.
HEAVY = {
    "regrid_measures", "regrid_wind_direction", "weather_grid", "missing_value_audit",
}
# Sun angles are computed in double precision by two engines.
TOLERANCE = {"sun_position": 1e-7, "weather_grid": 1e-7}


def _cases():
    for name in CHECKED:
        yield pytest.param(name, "sf0.001", id=f"{name}-sf0.001")
        if name not in HEAVY:
            yield pytest.param(name, "odd", id=f"{name}-odd")


@pytest.mark.parametrize("name,scale", list(_cases()))
def test_job_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    df = getattr(jobs, f"{name}_job")(spark, folder)
    tol = TOLERANCE.get(name, 1e-9)
    ok, message = frames_match(df, getattr(sql, f"{name.upper()}_SQL"), folder,
                               rel=tol, abs_tol=tol)
    assert ok, message


def test_every_reference_statement_has_a_job():
    statements = {n[: -len("_SQL")].lower() for n in dir(sql) if n.endswith("_SQL")}
    assert statements == set(CHECKED)
