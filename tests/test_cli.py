import pytest

from quarry.__main__ import JOBS, main


def test_cli_runs_a_job(spark, data_dir, capsys, scratch):
    assert main(["mean_variance_integer", f"{data_dir}/sf0.001", "--out", f"{scratch}/mvi", "--show", "1"]) == 0
    assert "mean_int" in capsys.readouterr().out


def test_cli_refuses_out_for_jobs_that_do_not_write(data_dir):
    with pytest.raises(SystemExit):
        main(["tracked_posts", f"{data_dir}/sf0.001", "--out", "/nonexistent"])


def test_every_cli_job_takes_a_folder():
    import inspect

    for name, job in JOBS.items():
        params = list(inspect.signature(job).parameters)
        assert params[:2] == ["spark", "folder"], name
