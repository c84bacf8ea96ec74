"""Jobs return the same rows as their reference SQL on the small data sets."""

import pytest

from ledgerwise.plans import jobs
from ledgerwise.reference_sql import reference_queries
from tests.support import bag, duck

SQL = reference_queries()
# These two save predictions together with the importance tables of a full
# training run; they are covered by the slower end-to-end checks.
SLOW = {"predictions_save_reload", "segment_csv_export"}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(set(SQL) - SLOW))
def test_job_matches_reference_sql(spark, data_root, name, sf):
    import os

    sf_dir = f"{data_root}/{sf}"
    if not os.path.isdir(sf_dir):
        pytest.skip(f"{sf_dir} absent")
    got_df = getattr(jobs, name)(spark, sf_dir)
    cur = duck(sf_dir).execute(SQL[name])
    assert got_df.columns == [d[0] for d in cur.description]
    assert bag(tuple(r) for r in got_df.collect()) == bag(cur.fetchall())
