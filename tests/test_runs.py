import pytest

from fareloom import Study
from fareloom.plans.runs import full_year_run, monthly_cell_merge, yearly_report_run
from tests.support import to_pandas


@pytest.mark.parametrize("job", [monthly_cell_merge, yearly_report_run, full_year_run])
def test_resuming_with_different_settings_raises(spark, empty_dir, tmp_path, job):
    job(spark, empty_dir, out_dir=str(tmp_path))
    with pytest.raises(ValueError, match="other settings"):
        job(spark, empty_dir, Study(year=2023), out_dir=str(tmp_path))


def test_full_run_without_training_data_still_summarizes_outputs(spark, empty_dir):
    summary = to_pandas(full_year_run(spark, empty_dir))
    assert summary.groupby("stage").size().to_dict() == {"load": 2, "reports": 12}
