import pytest

from rollbook.cli import main
from rollbook.jobs import JOBS
from tests.support.tables import make_signup, user


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(capsys.readouterr().out.split()) >= set(JOBS)


def test_passes_options_to_job_and_writes_output(spark, delivered, tmp_path):
    data_dir = delivered(usuario=map(user, range(9)))
    output_dir = str(tmp_path / "result")
    main(["users_by_id_list", data_dir, "--ids", "4", "7", "--output", output_dir])
    assert sorted(
        row.id_usuario for row in spark.read.parquet(output_dir).collect()
    ) == [4, 7]
