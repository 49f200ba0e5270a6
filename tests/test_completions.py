"""Test building the autocomplete table and retrieving suggestions through the CLI."""

from factatlas import cli
from factatlas.schemas import REQUESTS_SCHEMA
from factatlas.search.completions import complete, read_completions
from factatlas.sources.index_files import read_index, write_index
from tests.support.build import make_df, make_request, write_parquet
from tests.support.compare import assert_rows_equal


def test_completions_are_ranked_by_distinct_session_count(spark, tmp_path, capsys):
    texts = ["port pond pole", "port pond", "port poem posy pope"]
    path = str(tmp_path / "index")
    log_path = tmp_path / "requests.parquet"
    write_index(
        make_df(spark, enumerate(texts), "doc_id BIGINT, content STRING"),
        path,
        ["content"],
    )
    lines = [
        ("-cap posy", 1),
        ("-pop POSY", 2),
        ("-cap pope pope", 1),
        ("-cap pope", 1),
    ]
    lines += [("-cap pole", None), ("-cap pole*", 3), ("-cap pot", 3)]
    requests = [
        make_request(n, line, session=session)
        for n, (line, session) in enumerate(lines)
    ]
    write_parquet(log_path, requests, REQUESTS_SCHEMA)

    assert cli.main(["build-completions", path, str(log_path)]) == 0
    assert cli.main(["tune-index", path]) == 0
    assert cli.main(["complete", path, "new Po"]) == 0
    assert capsys.readouterr().out.split() == ["posy", "pope", "port", "pond", "poem"]
    assert_rows_equal(
        complete(read_completions(spark, path), "pop"), [("pop", 1, "pope", 1, 1, 1)]
    )
    assert read_index(spark, path).trigrams is not None
