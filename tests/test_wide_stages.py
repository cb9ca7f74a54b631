"""Tests for the codegen method size limit, which keeps per-row cost low in stages with many columns."""

import pytest
from pyspark.sql import DataFrame

from creditloom.jobs import lending_chain
from creditloom.scale import with_short_methods
from creditloom.sources.storage import setting_in_force

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


def test_huge_method_limit_is_job_scoped_and_respects_session_override(spark):
    get_job_limit = with_short_methods(
        lambda rows: spark.conf.get(HUGE_METHOD_LIMIT_KEY)
    )
    assert (
        get_job_limit(rows=spark.range(1)) == "8000"
        and spark.conf.get(HUGE_METHOD_LIMIT_KEY, None) is None
    )
    with setting_in_force(spark, HUGE_METHOD_LIMIT_KEY, "9000"):
        assert (
            get_job_limit(spark.range(1))
            == spark.conf.get(HUGE_METHOD_LIMIT_KEY)
            == "9000"
        )


@pytest.fixture
def fail_with_limit(spark):
    def raise_with_current_limit(*_):
        raise InterruptedError(spark.conf.get(HUGE_METHOD_LIMIT_KEY))

    return raise_with_current_limit


def test_lending_chain_sets_huge_method_limit_and_unsets_it_on_failure(
    spark, monkeypatch, tmp_path, fail_with_limit
):
    monkeypatch.setattr(lending_chain, "build_cluster_labels", fail_with_limit)
    with pytest.raises(InterruptedError, match="^8000$"):
        lending_chain.run_lending_chain(spark, spark.range(1), str(tmp_path))
    assert spark.conf.get(HUGE_METHOD_LIMIT_KEY, None) is None
