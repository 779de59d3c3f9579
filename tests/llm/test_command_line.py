from tidewatch import cli
from tidewatch.llm.__main__ import main


def test_text_job_accepts_parameters_as_cli_options(
    spark, samples, tmp_path, monkeypatch
):
    options = (
        "--data-dir",
        samples / "sf0.001",
        "--output",
        tmp_path,
        "--max-bytes",
        100_000,
    )
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    monkeypatch.setattr(
        "sys.argv", ["tidewatch.llm", "document_shards", *map(str, options)]
    )
    main()
    assert len(list(tmp_path.glob("shards/shard_id=*"))) > 4
