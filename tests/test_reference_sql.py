"""Each job equals its DuckDB reference statement on the small and the odd tables."""
import os

import pytest

from parcelhouse import jobs
from parcelhouse.reference import reference_statements
from tests.compare import duck, same_rows

STATEMENTS = reference_statements()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference(spark, name, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = getattr(jobs, name)(spark, path)
    cols, expected = duck(path, STATEMENTS[name])
    assert list(df.columns) == list(cols)
    ok, msg = same_rows([tuple(r) for r in df.collect()], expected)
    assert ok, msg
