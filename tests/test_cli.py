"""The job catalog and the command line."""

from __future__ import annotations

import inspect

from triagekit.__main__ import main
from triagekit.plans.catalog import jobs


def test_catalog_lists_jobs_taking_spark_and_root():
    catalog = jobs()
    assert len(catalog) >= 80
    for name, fn in catalog.items():
        params = list(inspect.signature(fn).parameters)
        assert params[:2] == ["spark", "root"], name
        assert all(p.default is not inspect.Parameter.empty for p in inspect.signature(fn).parameters.values()
                   if p.name not in ("spark", "root")), name


def test_list_prints_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "confusion_review" in out and "classify_tickets" in out


def test_unknown_job_is_refused(capsys):
    assert main(["run", "no_such_job", "/nowhere"]) == 2


def test_params_take_the_type_of_the_default():
    from triagekit.__main__ import job_params
    from triagekit.plans import inference_jobs

    got = job_params(inference_jobs.resume_from_offset, ["run_id=r1", "offset=5"])
    assert got == {"run_id": "r1", "offset": 5}
    import pytest

    with pytest.raises(ValueError):
        job_params(inference_jobs.resume_from_offset, ["nope=1"])
