import inspect

import pytest

from listenlake.cli import JOBS, build_parser, main
from listenlake.sources.landing import RECENT_PAGES
from tests.building import (
    make_export_record,
    append_jsonl_file,
    poll,
    track,
    write_export_file,
    values,
)


@pytest.mark.parametrize("job", JOBS)
def test_parser_accepts_required_job_arguments(job):
    parameters = inspect.signature(job).parameters.values()
    required = [
        p.name for p in parameters if p.default is p.empty and p.name != "spark"
    ]
    arguments = vars(
        build_parser().parse_args([job.__name__.replace("_", "-"), *required])
    )
    assert arguments["run"] is job
    assert [arguments[name] for name in required] == required


def test_cli_loads_and_queries_end_to_end(
    spark, landing, location, checkpoint, tmp_path, capsys
):
    write_export_file(
        landing, 1, "Audio_1", [make_export_record(0, acme_track_uri="acme:track:t")]
    )
    append_jsonl_file(
        landing, RECENT_PAGES, poll(1, (5, track("u", "a")), (9, track("u", "a")))
    )
    output_path = str(tmp_path / "answer")

    main(["load-history", landing, location, "--dialect", "acme"], spark)
    assert "found=1, distinct=1, inserted=1" in capsys.readouterr().out
    main(
        [
            "stream-recent-plays",
            landing,
            location,
            checkpoint,
            "--files-per-batch",
            "5",
        ],
        spark,
    )
    main(["sql", "SELECT count(*) * 111 FROM plays", location], spark)
    assert "333" in capsys.readouterr().out
    main(["query", "top_artists", location, "--output", output_path], spark)
    ranked = values(spark.read.parquet(output_path), "rank", "artist_name")
    assert ranked == [(1, "A"), (2, "album artist")]
    main(["query", "top_artists", location, "--listener-id", "2"], spark)
    assert "album artist" not in capsys.readouterr().out
    with pytest.raises(SystemExit, match="must start with SELECT"):
        main(["sql", "DELETE FROM plays", location], spark)
