import pytest

from tillbook.llm.__main__ import REPORTS, main


def test_prints_or_saves_report(spark, small_dir, tmp_path, capsys):
    main(["benchmark_contamination", small_dir])
    assert "contaminated" in capsys.readouterr().out
    main(["benchmark_contamination", small_dir, "--save", str(tmp_path / "found")])
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert spark.read.parquet(str(tmp_path / "found")).count() == documents.count()


def test_help_describes_every_report(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and report.__doc__ in help_text
        for name, report in REPORTS.items()
    )
